"""Tick-level jobs: validation, latest values, arrival batches, text renderings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdeck.functions import text
from tickdeck.operators.clean import validate, with_epoch_seconds
from tickdeck.operators.latest import last_per_batch, latest_per_symbol
from tickdeck.operators.lateness import late_rows
from tickdeck.schema import TICK_FIELDS
from tickdeck.session import new_work_dir, use_utc
from tickdeck.sources.tables import read_pairs, read_rate_rows, read_ticks


def tick_epoch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick with the whole epoch seconds of its event time."""
    ticks = read_ticks(spark, tables_dir).select("seq", "timestamp")
    return with_epoch_seconds(ticks, out="epoch_seconds")


def tick_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick marked LIVE or INVALID PAYLOAD by whether its price is finite.

    The table is written with one folder per mark, so later steps read the LIVE
    rows and the rejected ones stay apart for inspection.
    """
    ticks = read_ticks(spark, tables_dir).select("seq", "received_at", "last")
    path = new_work_dir(spark, "tick_validation")
    validate(ticks).write.partitionBy("health").parquet(path)
    return spark.read.parquet(path).select("seq", "received_at", "health")


def latest_tick_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current tick per symbol: greatest (timestamp, seq)."""
    ticks = read_ticks(spark, tables_dir).select("seq", *TICK_FIELDS)
    return latest_per_symbol(ticks)


def batch_last_tick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arrival micro-batch reduced to its last-arrived row."""
    return last_per_batch(read_ticks(spark, tables_dir))


def subscribed_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks of the pairs the collector subscribes to, symbols matched exactly."""
    ticks = read_ticks(spark, tables_dir)
    subscribed = read_pairs(spark, tables_dir).where(F.col("subscribed")).select("symbol").distinct()
    return ticks.join(subscribed, "symbol", "left_semi").select(*ticks.columns)


def timestamp_text_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick's timestamps as zone-less UTC text cut to whole seconds."""
    use_utc(spark)
    ticks = read_ticks(spark, tables_dir).select("seq", "timestamp", "received_at")
    return ticks.select("seq", text.seconds_text("timestamp").alias("timestamp_text"),
                        text.seconds_text("received_at").alias("received_at_text"))


def timestamp_text_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate rows with their timestamps as UTC text keeping the fraction."""
    use_utc(spark)
    rows = read_rate_rows(spark, tables_dir)
    return rows.select("run_id", "value", "batch_id", text.full_text("timestamp").alias("timestamp_text"))


def utc_header_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick's event time as the dashboard's UTC header text."""
    use_utc(spark)
    ticks = read_ticks(spark, tables_dir).select("seq", "timestamp")
    return ticks.select("seq", text.utc_header("timestamp").alias("header"))


def arrival_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: count, p50/p90/p99 and max of arrival delay in seconds.

    Percentiles come from Spark's mergeable quantile sketch (partial per task,
    merged after the shuffle), whose rank error is 1/``accuracy`` of the
    count; the count and the maximum are exact.
    """
    ticks = read_ticks(spark, tables_dir).select("symbol", "timestamp", "received_at")
    kept = ticks.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
    delay = (F.unix_micros("received_at") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (kept.select("symbol", delay.alias("delay"))
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("delay").alias("max_delay"))
            .select("symbol", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "max_delay"))


def late_tick_drop(spark: SparkSession, tables_dir: str, delay_seconds: int = 120) -> DataFrame:
    """Ticks a two-minute event-time watermark drops when read batch by batch."""
    ticks = read_ticks(spark, tables_dir).select("seq", "batch_id", "timestamp", "received_at")
    return late_rows(ticks, delay_seconds).select("seq", "batch_id", "timestamp", "received_at", "watermark")



_TICK = 'seq, symbol, bid, bid_qty, ask, ask_qty, "last", volume, vwap, low, high, change, change_pct, "timestamp"'

# Reference SQL (DuckDB, over views named like the stored tables) for the jobs above.
TICK_EPOCH_SECONDS_SQL = 'SELECT seq, "timestamp", floor(epoch_us("timestamp") / 1000000)::BIGINT AS epoch_seconds FROM ticks'
TICK_VALIDATION_SQL = """SELECT seq, received_at,
       CASE WHEN "last" IS NOT NULL AND isfinite("last") THEN 'LIVE' ELSE 'INVALID PAYLOAD' END AS health
FROM ticks"""
LATEST_TICK_PER_SYMBOL_SQL = f"""SELECT {_TICK} FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, seq DESC) AS r
    FROM ticks WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL) WHERE r = 1"""
BATCH_LAST_TICK_SQL = f"""SELECT {_TICK}, received_at, batch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY received_at DESC, seq DESC) AS r FROM ticks)
WHERE r = 1"""
SUBSCRIBED_TICKS_SQL = f"""SELECT {_TICK}, received_at, batch_id FROM ticks
WHERE symbol IN (SELECT symbol FROM pairs WHERE subscribed)"""
TIMESTAMP_TEXT_SECONDS_SQL = """SELECT seq, strftime("timestamp", '%Y-%m-%d %H:%M:%S') AS timestamp_text,
       strftime(received_at, '%Y-%m-%d %H:%M:%S') AS received_at_text FROM ticks"""
TIMESTAMP_TEXT_FULL_SQL = """SELECT run_id, value, batch_id,
       rtrim(rtrim(strftime("timestamp", '%Y-%m-%d %H:%M:%S.%f'), '0'), '.') AS timestamp_text FROM rate_rows"""
UTC_HEADER_TEXT_SQL = """SELECT seq, coalesce(strftime("timestamp", '%a, %d %b %Y %H:%M:%S') || ' GMT', '--') AS header
FROM ticks"""
LATE_TICK_DROP_SQL = """WITH per_batch AS (
    SELECT batch_id, max("timestamp") AS mx FROM ticks GROUP BY batch_id
), marks AS (
    SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 120 SECONDS AS watermark
    FROM per_batch
)
SELECT t.seq, t.batch_id, t."timestamp", t.received_at, m.watermark
FROM ticks t JOIN marks m ON t.batch_id = m.batch_id WHERE t."timestamp" <= m.watermark"""
