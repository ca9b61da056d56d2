"""Streams equal their batch twins, across a restart and any batch split.

The ticks are made up for the tests: two symbols, arrival batches of 5 s,
late deliveries, redelivered copies and rows without a symbol.
"""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tickdeck.operators.clean import clean_ticks
from tickdeck.operators.indicators import tick_indicators
from tickdeck.operators.lateness import first_on_time_deliveries
from tickdeck.schema import INDICATOR_ROW
from tickdeck.session import new_work_dir
from tickdeck.streaming.indicators import LiveIndicators

T0 = dt.datetime(2025, 6, 2, 0, 0, 0)
SCHEMA = ("seq long, symbol string, bid double, bid_qty double, ask double, ask_qty double, last double, "
          "volume double, vwap double, low double, high double, change double, change_pct double, "
          "timestamp timestamp, received_at timestamp, batch_id long")


def made_up_ticks(n=600, seed=7):
    rng = random.Random(seed)
    rows, seq = [], 1000
    for i in range(n):
        seq += 1
        event = T0 + dt.timedelta(seconds=i * 1.3 + rng.random())
        delay = rng.choice([0.2, 0.4, 0.3, 0.5, 150.0]) if i % 17 == 0 else 0.3
        received = event + dt.timedelta(seconds=delay)
        symbol = rng.choice(["AAA/USD", "AAA/USD", "BBB/EUR"]) if i % 53 else None
        price = None if i % 41 == 0 else round(100 + rng.gauss(0, 1), 2)
        rows.append([seq, symbol, None, None, None, None, price, None, None, None, None, None, None,
                     event, received, 0])
        if i % 29 == 0:  # a redelivery of the same tick, later
            rows.append([*rows[-1][:14], received + dt.timedelta(seconds=7), 0])
    for r in rows:
        r[15] = int((r[14] - T0).total_seconds() // 5)
    return [tuple(r) for r in rows]


@pytest.fixture(scope="module")
def ticks(spark):
    return spark.createDataFrame(made_up_ticks(), SCHEMA)


def _frame(df, keys):
    return df.toPandas().sort_values(keys).reset_index(drop=True)


def _assert_equal(got: pd.DataFrame, expected: pd.DataFrame):
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    pd.testing.assert_frame_equal(got, expected, check_dtype=False, rtol=1e-9)


def test_late_rows_are_dropped(spark, ticks):
    kept = first_on_time_deliveries(ticks)
    assert kept.count() < ticks.where(F.col("symbol").isNotNull()).count()
    assert kept.groupBy("seq").count().where("count > 1").count() == 0


def test_retried_epoch_rewrites_same_output(spark, ticks):
    root = new_work_dir(spark, "test_retry")
    job = LiveIndicators(spark, f"{root}/job")
    first = ticks.where("batch_id < 60")
    job.process(first, 0)
    job.process(first, 0)
    assert job.results().groupBy("seq").count().where("count > 1").count() == 0


def _same_multiset(a, b):
    a = a.toPandas().astype(str).sort_values(list(a.columns)).reset_index(drop=True)
    b = b.toPandas().astype(str).sort_values(list(b.columns)).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def _assert_rows_equal(got, expected, keys):
    g = got.toPandas().sort_values(keys).reset_index(drop=True)
    e = expected.toPandas().sort_values(keys).reset_index(drop=True)
    pd.testing.assert_frame_equal(g, e, check_dtype=False, rtol=1e-9)


def _tick(seq, symbol, second, price, batch):
    event = T0 + dt.timedelta(seconds=second)
    return (seq, symbol, *[None] * 4, price, *[None] * 6, event, T0 + dt.timedelta(seconds=5 * batch), batch)


def test_null_and_nan_fields_pass_through(spark):
    row = list(_tick(1, "A", 1, 1.5, 0))
    row[2], row[3], row[4] = float("nan"), None, 0.1 + 0.2
    job = LiveIndicators(spark, new_work_dir(spark, "test_fields"))
    job.process(spark.createDataFrame([tuple(row)], SCHEMA), 0)
    job.flush()
    got = job.results().selectExpr("isnan(bid) AS nan", "bid_qty IS NULL AS missing", "ask").first()
    assert got["nan"] and got["missing"] and got["ask"] == 0.1 + 0.2


def test_repaired_history_equals_the_full_run(spark, ticks):
    from tickdeck.plans.indicators import read_indicator_table, repair_indicator_table, write_indicator_table

    full = tick_indicators(clean_ticks(ticks)).select(*INDICATOR_ROW)
    live = tick_indicators(clean_ticks(first_on_time_deliveries(ticks))).select(*INDICATOR_ROW)
    path = new_work_dir(spark, "test_repair")
    write_indicator_table(live, path)
    found = repair_indicator_table(spark, path, full).groupBy("problem").count().collect()
    missing = full.count() - live.count()
    assert {r["problem"]: r["count"] for r in found}["missing"] == missing > 0 and len(found) == 2
    _assert_rows_equal(read_indicator_table(spark, path), full, ["seq"])
    assert repair_indicator_table(spark, path, full).isEmpty()


def test_upserts_keep_the_source_of_earlier_ones(spark):
    from tickdeck.operators.store import merge_latest

    def rows(*items):
        return spark.createDataFrame([(s, n, T0) for s, n in items], "symbol string, seq long, timestamp timestamp")

    store = merge_latest(rows(("A", 1), ("B", 1), ("C", 1)), rows(("A", 2), ("D", 1)))
    store = merge_latest(store, rows(("B", 2), ("A", 1)))
    assert {r.symbol: r.source for r in store.collect()} == {"A": "ticks", "B": "ticks", "C": "store", "D": "ticks"}


def test_ticks_are_final_in_the_micro_batch_that_passes_them(spark, ticks):
    """Only ticks newer than the watermark wait in the state, not all those of a micro-batch."""
    job = LiveIndicators(spark, new_work_dir(spark, "test_final"))
    job.process(ticks.where("batch_id < 100"), 0)
    first = ticks.where("batch_id < 100").agg(F.max("timestamp")).first()[0] - dt.timedelta(seconds=120)
    on_time = clean_ticks(first_on_time_deliveries(ticks.where("batch_id < 100")))
    expected = on_time.where(F.timestamp_seconds(F.col("sec") + 1) <= first)
    assert {r["seq"] for r in job.results().collect()} == {r["seq"] for r in expected.collect()} != set()


def test_recent_seconds_do_not_grow_with_the_ticks_in_them():
    from tickdeck.streaming.symbols import MICROS, SECONDS, with_indicators

    # Made-up prices: 50 ticks in each of 200 seconds, one price in 7 missing.
    at = np.arange(200).repeat(50) * MICROS
    price = np.where(np.arange(len(at)) % 7 == 0, np.nan, 100 + np.arange(len(at)) % 11)
    empty = [np.array([], np.int64 if kind == "long" else float) for kind in SECONDS.values()]
    ticks = pd.DataFrame({"at": at, "last": price})
    whole, recent, _ = with_indicators(empty, float("nan"), ticks)
    assert {len(r) for r in recent} == {121}
    head, kept, before = with_indicators(empty, float("nan"), ticks[:7500])
    tail, _, _ = with_indicators(kept, before, ticks[7500:])
    pd.testing.assert_frame_equal(pd.concat([head, tail]), whole)
    assert whole["ma30s"].iloc[-1] == pytest.approx(np.nanmean(price[-31 * 50:]))


def state_folders(checkpoint):
    """The folders in which a stream keeps its first keyed state, one for each partition."""
    return list(Path(checkpoint.removeprefix("file:"), "state", "0").glob("[0-9]*"))


@pytest.fixture
def many_partitions(spark):
    """A session set up for large tables; returns the number of cores."""
    before, cores = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", 3 * cores)
    yield cores
    assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * cores)
    spark.conf.set("spark.sql.shuffle.partitions", before)
