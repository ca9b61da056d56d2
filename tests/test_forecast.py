"""The forecast of price moves: what it learns from, and what it is worth on later ticks."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_result
from tickdeck.operators.clean import clean_ticks
from tickdeck.operators.forecast import time_of_share, train, with_next_change
from tickdeck.plans import market
from tickdeck.plans.reference_sql import CLEAN_TICKS_CTE


def next_changes(tables: str) -> dict:
    """By a plain loop: each tick's time, whether the next different price is higher, and when it came."""
    ticks = duckdb_result(f"""WITH {CLEAN_TICKS_CTE} SELECT seq, symbol, "last", epoch_us("timestamp") AS us FROM clean
                              WHERE "last" IS NOT NULL ORDER BY symbol, us, seq""", tables)
    rows, out = list(ticks.itertuples(index=False)), {}
    for k, row in enumerate(rows):
        for later in rows[k + 1 :]:
            if later.symbol != row.symbol:
                break
            if later.last != row.last:
                out[row.seq] = (row.us, later.last > row.last, later.us)
                break
    return out


def test_next_changes_equal_a_plain_loop_for_any_block_size(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    clean = clean_ticks(spark.read.parquet(os.path.join(tables, "ticks.parquet")))
    expected, features = next_changes(tables), []
    for size in (4096, 11):
        rows = with_next_change(clean, size).withColumn("us", F.unix_micros("timestamp")).withColumn("then", F.unix_micros("changed_at")).collect()
        assert {r["seq"]: (r["us"], r["up"], r["then"]) for r in rows if r["up"] is not None} == expected
        features.append({r["seq"]: r["features"] for r in rows})
    assert features[0] == features[1] and len(expected) > 500


def test_features_know_nothing_of_later_ticks(spark, data_dir):
    clean = clean_ticks(spark.read.parquet(os.path.join(data_dir, "sf0.001", "ticks.parquet")))
    until = clean.where("timestamp < '2025-06-02 06:00:00'")
    seen = {r["seq"]: r["features"] for r in with_next_change(until).collect()}
    whole = {r["seq"]: r["features"] for r in with_next_change(clean).collect()}
    assert seen and all(whole[seq] == own for seq, own in seen.items())


def test_time_of_share_takes_ties_whole(spark):
    start = dt.datetime(2025, 6, 1, 23, 59, 59, 999_998)
    steps = [0, 0, 1, 3, 3, 3, 90_000_000_000, None]
    rows = spark.createDataFrame([(None if s is None else start + dt.timedelta(microseconds=s),) for s in steps], "timestamp timestamp")
    first = rows.agg(F.min(F.unix_micros("timestamp"))).first()[0]
    assert [time_of_share(rows, n, 7) - first for n in range(1, 8)] == [0, 0, 1, 3, 3, 3, 90_000_000_000]
    assert time_of_share(rows.limit(0), 2, 3) is None


def test_one_sided_and_missing_training(spark):
    rows = spark.createDataFrame([([0.5], True), ([0.1], True)], "features array<double>, up boolean")
    for known, chance in ((rows, 0.999), (rows.limit(0), 0.5)):
        assert {r["p_up"] for r in train(known).with_chance(rows).collect()} == {chance}


def test_no_ticks(spark, data_dir, tmp_path):
    spark.read.parquet(os.path.join(data_dir, "sf0.001", "ticks.parquet")).limit(0).write.parquet(str(tmp_path / "ticks.parquet"))
    assert market.price_move_forecast(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("scale,gain", [("sf0.01", None), ("sf0.1", 0.005)])
def test_forecast_of_the_last_third(spark, data_dir, scale, gain):
    tables = os.path.join(data_dir, scale)
    rows = market.price_move_forecast(spark, tables).toPandas()
    assert rows["p_up"].between(0, 1, inclusive="neither").all() and rows["seq"].is_unique
    if gain is None:
        known = next_changes(tables)
        times = sorted(us for us, _, _ in known.values())
        split = times[-(-2 * len(times) // 3) - 1]
        assert dict(zip(rows["seq"], rows["up"])) == {seq: up for seq, (us, up, _) in known.items() if us > split}
    else:
        loss = -np.log(np.where(rows["up"], rows["p_up"], 1 - rows["p_up"])).mean()
        assert loss < np.log(2) - gain  # no constant forecast of these ticks is much better than one half
