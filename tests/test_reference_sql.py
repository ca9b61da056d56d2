"""Every job that SQL can state is compared with its DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duckdb_result
from tickdeck.plans import dashboard, feed, indicators, polling, store, ticks

CASES = [
    ("tick_indicators", indicators.tick_indicators, indicators.TICK_INDICATORS_SQL, ["seq"]),
    ("tick_price_delta", indicators.tick_price_delta, indicators.TICK_PRICE_DELTA_SQL, ["seq"]),
    ("tick_gain_loss", indicators.tick_gain_loss, indicators.TICK_GAIN_LOSS_SQL, ["seq"]),
    ("tick_moving_averages", indicators.tick_moving_averages, indicators.TICK_MOVING_AVERAGES_SQL, ["seq"]),
    ("tick_rsi", indicators.tick_rsi, indicators.TICK_RSI_SQL, ["seq"]),
    ("symbol_current_zone", indicators.symbol_current_zone, indicators.SYMBOL_CURRENT_ZONE_SQL, ["symbol"]),
    ("minute_close_bars", dashboard.minute_close_bars, dashboard.MINUTE_CLOSE_BARS_SQL, ["symbol", "bar_start"]),
    ("bar_moving_averages", dashboard.bar_moving_averages, dashboard.BAR_MOVING_AVERAGES_SQL, ["symbol", "bar_start"]),
    ("bar_ema", dashboard.bar_ema, dashboard.BAR_EMA_SQL, ["symbol", "bar_start"]),
    ("dashboard_timeseries", dashboard.dashboard_timeseries, dashboard.DASHBOARD_TIMESERIES_SQL, ["symbol", "timestamp"]),
    ("dashboard_panel", dashboard.dashboard_panel, dashboard.DASHBOARD_PANEL_SQL, ["symbol", "timestamp"]),
    ("ema_gap", dashboard.ema_gap, dashboard.EMA_GAP_SQL, ["symbol", "timestamp"]),
    ("trend_label", dashboard.trend_label, dashboard.TREND_LABEL_SQL, ["symbol", "timestamp"]),
    ("signal_label", dashboard.signal_label, dashboard.SIGNAL_LABEL_SQL, ["symbol", "timestamp"]),
    ("label_tally", dashboard.label_tally, dashboard.LABEL_TALLY_SQL, ["symbol"]),
    ("recent_history", dashboard.recent_history, dashboard.RECENT_HISTORY_SQL, ["symbol", "idx"]),
    ("history_extent", dashboard.history_extent, dashboard.HISTORY_EXTENT_SQL, ["symbol"]),
    ("history_scaled", dashboard.history_scaled, dashboard.HISTORY_SCALED_SQL, ["symbol", "idx"]),
    ("bar_close_quantiles", dashboard.bar_close_quantiles, dashboard.BAR_CLOSE_QUANTILES_SQL, ["symbol"]),
    ("poll_grid_samples", polling.poll_grid_samples, polling.POLL_GRID_SAMPLES_SQL, ["symbol", "poll_time"]),
    ("poll_replay", polling.poll_replay, polling.POLL_REPLAY_SQL, ["symbol", "poll_time"]),
    ("snapshot_change", polling.snapshot_change, polling.SNAPSHOT_CHANGE_SQL, ["symbol", "poll_time"]),
    ("snapshot_direction", polling.snapshot_direction, polling.SNAPSHOT_DIRECTION_SQL, ["symbol", "poll_time"]),
    ("snapshot_update_count", polling.snapshot_update_count, polling.SNAPSHOT_UPDATE_COUNT_SQL, ["symbol", "poll_time"]),
    ("tick_epoch_seconds", ticks.tick_epoch_seconds, ticks.TICK_EPOCH_SECONDS_SQL, None),
    ("tick_validation", ticks.tick_validation, ticks.TICK_VALIDATION_SQL, None),
    ("latest_tick_per_symbol", ticks.latest_tick_per_symbol, ticks.LATEST_TICK_PER_SYMBOL_SQL, ["symbol"]),
    ("batch_last_tick", ticks.batch_last_tick, ticks.BATCH_LAST_TICK_SQL, ["batch_id"]),
    ("subscribed_ticks", ticks.subscribed_ticks, ticks.SUBSCRIBED_TICKS_SQL, None),
    ("timestamp_text_seconds", ticks.timestamp_text_seconds, ticks.TIMESTAMP_TEXT_SECONDS_SQL, None),
    ("timestamp_text_full", ticks.timestamp_text_full, ticks.TIMESTAMP_TEXT_FULL_SQL, None),
    ("utc_header_text", ticks.utc_header_text, ticks.UTC_HEADER_TEXT_SQL, None),
    ("late_tick_drop", ticks.late_tick_drop, ticks.LATE_TICK_DROP_SQL, None),
    ("rsi_gauge", store.rsi_gauge, store.RSI_GAUGE_SQL, ["symbol"]),
    ("rsi_zone", store.rsi_zone, store.RSI_ZONE_SQL, ["symbol"]),
    ("amount_text", store.amount_text, store.AMOUNT_TEXT_SQL, ["symbol"]),
    ("quote_store_merge", store.quote_store_merge, store.QUOTE_STORE_MERGE_SQL, ["symbol"]),
    ("ticker_channel_filter", feed.ticker_channel_filter, feed.TICKER_CHANNEL_FILTER_SQL, ["line_id"]),
    ("tick_parse", feed.tick_parse, feed.TICK_PARSE_SQL, ["line_id", "pos"]),
    ("tick_ingest", feed.tick_ingest, feed.TICK_INGEST_SQL, ["line_id"]),
    ("feed_history_load", feed.feed_history_load, feed.FEED_HISTORY_LOAD_SQL, ["line_id"]),
    ("summary_dashboard", dashboard.summary_dashboard, dashboard.SUMMARY_DASHBOARD_SQL, ["symbol"]),
    ("finite_price_coercion", feed.finite_price_coercion, feed.FINITE_PRICE_COERCION_SQL, ["line_id", "pos"]),
]

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, job, sql, keys):
    tables = os.path.join(data_dir, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    assert_same(job(spark, tables), duckdb_result(sql, tables), keys)
