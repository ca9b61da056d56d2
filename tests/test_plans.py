"""Plan properties: no single-partition exchange under the big windows, no
row-at-a-time Python, pruned scans, and time filters pushed to the scan."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tickdeck.plans import dashboard, feed, indicators, polling


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [indicators.tick_moving_averages, indicators.tick_rsi, polling.poll_replay,
                                 dashboard.dashboard_panel, feed.tick_parse])
def test_no_single_partition_or_row_python(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan


def test_scan_reads_only_used_columns(spark, data_dir):
    plan = _plan(indicators.tick_moving_averages(spark, os.path.join(data_dir, "sf0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("bid_qty" not in s and "vwap" not in s for s in schemas)


def test_backfill_pushes_time_filters(spark, data_dir):
    ticks = spark.read.parquet(os.path.join(data_dir, "sf0.001", "ticks.parquet"))
    rows = indicators.backfill_rows(ticks, dt.datetime(2025, 6, 2, 4), dt.datetime(2025, 6, 2, 5))
    pushed = [line for line in _plan(rows).splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(timestamp,2025-06-02 03:58:00" in p and "LessThan(timestamp,2025-06-02 05:00:00" in p
               for p in pushed)
