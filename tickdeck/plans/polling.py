"""Poll replay jobs: what the dashboard reads every 2 seconds and shows for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdeck.operators.clean import clean_ticks
from tickdeck.operators.polling import explode_samples, poll_reactions, sampled_ticks
from tickdeck.plans.reference_sql import SAMPLES_CTE
from tickdeck.session import use_utc
from tickdeck.sources.tables import read_ticks


def _reactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    ticks = read_ticks(spark, tables_dir).select("seq", "symbol", "last", "timestamp", "received_at")
    return poll_reactions(explode_samples(sampled_ticks(clean_ticks(ticks))))


def poll_grid_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and 2-second grid instant, the newest tick at that instant."""
    use_utc(spark)
    ticks = read_ticks(spark, tables_dir).select("seq", "symbol", "last", "timestamp", "received_at")
    return explode_samples(sampled_ticks(clean_ticks(ticks))).select("symbol", "poll_time", "seq", "last")


def poll_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 2-second sample with health, change, direction and update count."""
    return _reactions(spark, tables_dir).select(
        "symbol", "poll_time", "health", "last", "delta", "delta_pct", "is_up", "updates")


def snapshot_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid sample, change and percent change from the previous valid one."""
    r = _reactions(spark, tables_dir).where(F.col("health") == "LIVE")
    return r.select("symbol", "poll_time", "last", "delta", "delta_pct")


def snapshot_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid sample, whether the price moved up or held against the previous one."""
    r = _reactions(spark, tables_dir).where(F.col("health") == "LIVE")
    return r.select("symbol", "poll_time", "last", "is_up")


def snapshot_update_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid sample, the running count of valid samples of its symbol."""
    r = _reactions(spark, tables_dir).where(F.col("health") == "LIVE")
    return r.select("symbol", "poll_time", "updates")


# Reference SQL (DuckDB, over a ``ticks`` view) for the jobs above.
POLL_GRID_SAMPLES_SQL = f'WITH {SAMPLES_CTE} SELECT symbol, poll_time, seq, "last" FROM samples'
SNAPSHOT_CHANGE_SQL = f"""WITH {SAMPLES_CTE}
SELECT symbol, poll_time, "last", "last" - prev AS delta,
       CASE WHEN prev <> 0 THEN ("last" - prev) / prev * 100 END AS delta_pct
FROM valid_samples"""
SNAPSHOT_DIRECTION_SQL = f"""WITH {SAMPLES_CTE}
SELECT symbol, poll_time, "last", coalesce("last" >= prev, true) AS is_up FROM valid_samples"""
SNAPSHOT_UPDATE_COUNT_SQL = f"""WITH {SAMPLES_CTE}
SELECT symbol, poll_time, updates FROM valid_samples"""
POLL_REPLAY_SQL = f"""WITH {SAMPLES_CTE}
SELECT s.symbol, s.poll_time,
       CASE WHEN s."last" IS NOT NULL THEN 'LIVE' ELSE 'INVALID PAYLOAD' END AS health,
       s."last", v."last" - v.prev AS delta,
       CASE WHEN v.prev <> 0 THEN (v."last" - v.prev) / v.prev * 100 END AS delta_pct,
       CASE WHEN v.symbol IS NOT NULL THEN coalesce(v."last" >= v.prev, true) END AS is_up,
       count(s."last") OVER (PARTITION BY s.symbol ORDER BY s.poll_time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS updates
FROM samples s LEFT JOIN valid_samples v ON s.symbol = v.symbol AND s.poll_time = v.poll_time"""
