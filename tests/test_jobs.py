"""Jobs whose results SQL does not state exactly: tolerances, round trips, equalities."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_result
from tickdeck.plans import dashboard, indicators, ticks
from tickdeck.schema import INDICATOR_ROW


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_delay_quantiles_within_one_percent_of_rank(spark, tables):
    got = {r["symbol"]: r for r in ticks.arrival_delay_quantiles(spark, tables).collect()}
    raw = (spark.read.parquet(f"{tables}/ticks.parquet")
           .where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
           .select("symbol", ((F.unix_micros("received_at") - F.unix_micros("timestamp")) / 1e6).alias("d"))
           .toPandas())
    for symbol, group in raw.groupby("symbol"):
        delays = sorted(group["d"])
        n = len(delays)
        row = got[symbol]
        assert row["n"] == n and row["max_delay"] == delays[-1]
        slack = max(1, int(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = math.ceil(q * n)
            allowed = delays[max(0, rank - 1 - slack): rank + slack]
            assert row[col] in allowed, (symbol, col)


def test_backfill_equals_full_run(spark, tables):
    start, end = dt.datetime(2025, 6, 2, 4, 0), dt.datetime(2025, 6, 2, 5, 30)
    part = indicators.backfill_rows(spark.read.parquet(f"{tables}/ticks.parquet"), start, end).toPandas()
    full = indicators.indicator_rows(spark.read.parquet(f"{tables}/ticks.parquet"))
    full = full.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))).toPandas()
    assert len(part) == len(full) > 0
    merged = part.merge(full, on="seq", suffixes=("_p", "_f"))
    assert len(merged) == len(full)
    for c in ["ma30s", "ma1m", "ma3m", "rsi1m"]:
        a, b = merged[f"{c}_p"], merged[f"{c}_f"]
        assert all((x == y) or (math.isclose(x, y, rel_tol=1e-9)) or (x != x and y != y) for x, y in zip(a, b)), c


def test_backfill_heeds_deliveries_outside_the_range(spark):
    # Made-up ticks: seq 2 first arrives with a time before the range and seq 4 with one after it.
    schema = ("seq long, symbol string, bid double, bid_qty double, ask double, ask_qty double, last double, volume double, vwap double, "
              "low double, high double, change double, change_pct double, timestamp timestamp, received_at timestamp")
    start = dt.datetime(2025, 6, 2, 10)

    def tick(seq, second, price, arrival):
        return (seq, "A", *[None] * 4, price, *[None] * 6, start + dt.timedelta(seconds=second), start + dt.timedelta(seconds=arrival))

    rows = [tick(1, 5, 30.0, 5), tick(2, -500, 10.0, 6), tick(2, 10, 20.0, 7), tick(3, 12, 30.0, 12), tick(4, 900, 1.0, 13),
            tick(4, 14, 2.0, 14), tick(5, -900, 50.0, 15), tick(5, 16, 7.0, 9)]
    ticks = spark.createDataFrame(rows, schema)
    part = indicators.backfill_rows(ticks, start, start + dt.timedelta(seconds=60)).collect()
    full = indicators.indicator_rows(ticks).where(F.col("timestamp").between(start, start + dt.timedelta(seconds=59))).collect()
    assert sorted(part) == sorted(full) and [r["seq"] for r in sorted(part)] == [1, 3, 5]


def test_label_moves_cross_days(spark):
    # Made-up bars of one symbol over several days with gaps, and of another with a price of 0.
    rows = [("A", dt.datetime(2025, 6, 1 + k // 4, k % 4, 0), 100.0 + (k * 7) % 11, ("MIXED", "--")[k % 5 == 0], "HOLD") for k in range(60)]
    rows += [("B", dt.datetime(2025, 6, 2, 0, k), float(k), "MIXED", "HOLD") for k in range(8)]
    bars = spark.createDataFrame(rows, "symbol string, timestamp timestamp, last double, trend string, signal string")
    expected = []
    for own in (rows[:60], rows[60:]):
        for k, bar in enumerate(own):
            for h in (5, 10, 30):
                if k + h < len(own) and bar[2]:
                    expected += [(label, h, round((own[k + h][2] - bar[2]) / bar[2] * 100, 9)) for label in bar[3:] if label != "--"]
    assert sorted((r[0], r[1], round(r[2], 9)) for r in dashboard.label_moves(bars).collect()) == sorted(expected)


def test_backtest_equals_sql_within_its_tolerance(spark, tables):
    got = {(r["label"], r["horizon"]): r for r in dashboard.signal_backtest(spark, tables).collect()}
    expected = duckdb_result(dashboard.SIGNAL_BACKTEST_SQL, tables)
    assert len(got) == len(expected) > 0
    for r in expected.itertuples():
        row, slack = got[r.label, r.horizon], max(1, 0.01 * r.n)
        assert abs(row["n"] - r.n) <= slack and abs(row["up_share"] * row["n"] - r.up_share * r.n) <= slack
        assert row["median_pct"] == pytest.approx(r.median_pct, abs=0.02)


def test_json_lines_round_trip(spark, tables):
    lines = {r["seq"]: json.loads(r["line"]) for r in indicators.indicator_json_lines(spark, tables).collect()}
    rows = indicators.indicator_rows(spark.read.parquet(f"{tables}/ticks.parquet")).collect()
    assert len(lines) == len(rows)
    for r in rows[:500]:
        obj = lines[r["seq"]]
        assert list(obj) == INDICATOR_ROW
        assert obj["timestamp"].endswith("Z")
        parsed = dt.datetime.strptime(obj["timestamp"], "%Y-%m-%dT%H:%M:%S.%fZ")
        assert parsed == r["timestamp"]
        for c in ["last", "ma30s", "rsi1m", "bid"]:
            assert obj[c] == r[c] or (obj[c] is None and r[c] is None)


def test_publish_is_newest_row_per_batch_and_symbol(spark, tables):
    got = indicators.indicator_publish(spark, tables).toPandas()
    assert not got.duplicated(["batch_id", "symbol"]).any()
    rows = indicators.indicators(indicators.clean_ticks(spark.read.parquet(f"{tables}/ticks.parquet"))).toPandas()
    newest = rows.sort_values(["timestamp", "seq"]).groupby(["batch_id", "symbol"]).tail(1)
    assert set(zip(got.batch_id, got.symbol, got.seq)) == set(zip(newest.batch_id, newest.symbol, newest.seq))
    sample = json.loads(got.payload.iloc[0])
    assert list(sample) == INDICATOR_ROW[1:] and len(sample["timestamp"]) == 19
