"""Alerts on label changes against a plain loop, and the upkeep of stored tick files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.test_streams import SCHEMA, _tick, many_partitions, state_folders
from tickdeck.session import new_work_dir
from tickdeck.streaming.alerts import SignalAlerts
from tickdeck.streaming.compaction import TickFiles


def files_of(rows):
    return {f: os.path.getmtime(f.removeprefix("file://").removeprefix("file:")) for f in rows.inputFiles()}


def test_compaction_touches_only_dates_with_new_ticks(spark):
    """Made-up ticks on three dates and one without a time; seq 2 comes again, first later, then earlier received."""
    schema = "seq long, symbol string, last double, timestamp timestamp, received_at timestamp, batch_id long"
    day = dt.datetime(2025, 6, 2, 12)

    def tick(seq, days, arrival, batch):
        return seq, "A/B", float(arrival), None if days is None else day + dt.timedelta(days=days), day + dt.timedelta(seconds=arrival), batch

    files = TickFiles(spark, new_work_dir(spark, "test_compaction"), spark.createDataFrame([], schema).schema)
    files.append(spark.createDataFrame([tick(1, 0, 1, 0), tick(2, 1, 50, 0), tick(2, 1, 60, 1), tick(3, None, 3, 1)], schema))
    assert files.read().count() == 4
    assert set(files.compact()) == {day.date(), day.date() + dt.timedelta(days=1), None}
    before = files_of(files.read())
    assert files.compact() == [] and files_of(files.read()) == before

    files.append(spark.createDataFrame([tick(2, 2, 70, 2), tick(4, 0, 4, 2)], schema))
    assert files.compact() == [day.date()]
    files.append(spark.createDataFrame([tick(2, 2, 40, 3)], schema))
    assert set(files.compact()) == {day.date() + dt.timedelta(days=1), day.date() + dt.timedelta(days=2)}
    rows = sorted((r["seq"], r["last"], r["event_date"]) for r in files.read().where("seq <> 3").collect())
    assert rows == [(1, 1.0, day.date()), (2, 40.0, day.date() + dt.timedelta(days=2)), (4, 4.0, day.date())]
    assert [r["event_date"] for r in files.read().where("seq = 3").collect()] == [None]


def test_alerts_come_with_the_micro_batch_that_closes_their_bar(spark):
    """Made-up prices that rise for five minutes and fall for ten, all in one micro-batch."""
    ticks = spark.createDataFrame([_tick(k, "A/B", 30 * k, 100.0 + min(k, 20 - k), 6 * k) for k in range(30)], SCHEMA)
    job = SignalAlerts(spark, new_work_dir(spark, "test_prompt_alerts"))
    job.process(ticks, 0)
    zones = job.results().where("label = 'rsi_zone'").orderBy("timestamp").collect()
    assert zones[0]["old_value"] == "OVERBOUGHT" and zones[-1]["new_value"] == "OVERSOLD"


def test_alert_state_has_one_partition_per_core(spark, many_partitions):
    root = new_work_dir(spark, "test_alert_state")
    job = SignalAlerts(spark, root)
    job.process(spark.createDataFrame([_tick(k, "A/B", 30 * k, 100.0 + k, 6 * k) for k in range(30)], SCHEMA), 0)
    assert len(state_folders(f"{root}/alerts_checkpoint")) == many_partitions
