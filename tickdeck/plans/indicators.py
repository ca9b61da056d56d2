"""Tick indicator jobs: price change, gain/loss, trailing means and RSI.

These are the live job's calculations on stored ticks: clean the ticks
(``tickdeck.operators.clean``), then one pass of per-symbol windows split by
time bucket (``tickdeck.operators.indicators``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdeck.functions.labels import rsi_zone
from tickdeck.functions.numeric import SAME_WITHIN, gain_loss
from tickdeck.functions.text import json_line
from tickdeck.operators.clean import clean_ticks
from tickdeck.operators.indicators import price_delta, tick_indicators as indicators
from tickdeck.operators.latest import latest_by
from tickdeck.plans.reference_sql import INDICATORS_CTE
from tickdeck.schema import INDICATOR_COLUMNS, INDICATOR_ROW
from tickdeck.session import new_work_dir, use_utc
from tickdeck.sources.tables import read_ticks


_ROW = "seq, symbol, bid, bid_qty, ask, ask_qty, \"last\", volume, vwap, low, high, change, change_pct, \"timestamp\""

# Reference SQL (DuckDB, over a ``ticks`` view) for the jobs below.
TICK_INDICATORS_SQL = f"WITH {INDICATORS_CTE} SELECT {_ROW}, ma30s, ma1m, ma3m, rsi1m FROM ind"
TICK_PRICE_DELTA_SQL = f'WITH {INDICATORS_CTE} SELECT seq, symbol, "timestamp", "last", delta_last FROM ind'
TICK_GAIN_LOSS_SQL = f"WITH {INDICATORS_CTE} SELECT seq, delta_last, gain, loss FROM ind"
TICK_MOVING_AVERAGES_SQL = f'WITH {INDICATORS_CTE} SELECT seq, symbol, "timestamp", ma30s, ma1m, ma3m FROM ind'
TICK_RSI_SQL = f'WITH {INDICATORS_CTE} SELECT seq, symbol, "timestamp", avg_gain_1m, avg_loss_1m, rsi1m FROM ind'
SYMBOL_CURRENT_ZONE_SQL = f"""WITH {INDICATORS_CTE}
SELECT symbol, seq, "timestamp", "last", ma30s, ma1m, ma3m, rsi1m,
       CASE WHEN rsi1m IS NULL OR NOT isfinite(rsi1m) THEN 'NO DATA' WHEN rsi1m >= 70 THEN 'OVERBOUGHT'
            WHEN rsi1m <= 30 THEN 'OVERSOLD' ELSE 'NEUTRAL' END AS rsi_zone
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, seq DESC) AS r FROM ind)
WHERE r = 1"""

INDICATOR_DATE = "event_date"


def indicator_rows(ticks: DataFrame, **options) -> DataFrame:
    """Indicator rows (seq, 13 tick fields, ma30s, ma1m, ma3m, rsi1m) of raw ticks."""
    return indicators(clean_ticks(ticks), **options).select(*INDICATOR_ROW)


def write_indicator_table(rows: DataFrame, path: str) -> None:
    """Store indicator rows by UTC event date, for pruned reads; dates without rows stay as they are."""
    (rows.withColumn(INDICATOR_DATE, F.to_date("timestamp"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(INDICATOR_DATE).parquet(path))


def read_indicator_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*INDICATOR_ROW)


def tick_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tick: trailing 30/60/120 s mean prices and the one-minute RSI.

    Writes the rows as a table partitioned by event date and returns it.
    """
    use_utc(spark)
    path = new_work_dir(spark, "tick_indicators")
    write_indicator_table(indicator_rows(read_ticks(spark, tables_dir)), path)
    return read_indicator_table(spark, path)


def _differs(a: Column, b: Column) -> Column:
    """Whether one number is missing or they are further apart than rounding explains."""
    apart = F.abs(a - b) > SAME_WITHIN * F.greatest(F.abs(a), F.abs(b))
    return F.coalesce(apart, a.isNull() != b.isNull())


def repair_indicator_table(spark: SparkSession, path: str, full: DataFrame, marked: Column | None = None) -> DataFrame:
    """Put the rows of ``full`` over those that the table at ``path`` lacks or contradicts; returns them with ``problem``.

    Rows are matched by ``seq`` and compared by their indicators. Only the dates that hold a difference are written
    anew, each at once. A second run finds nothing to correct. Rows that are ``marked`` are returned even if equal.
    """
    stored = spark.read.parquet(path)
    live = stored.select("seq", F.col(INDICATOR_DATE).alias("_date"), F.struct(*INDICATOR_COLUMNS).alias("_live"))
    wrong = reduce(lambda a, b: a | b, [_differs(F.col(c), F.col(f"_live.{c}")) for c in INDICATOR_COLUMNS])
    problem = F.when(F.col("_live").isNull(), "missing").when(wrong if marked is None else wrong | marked, "wrong")
    found_path, dates_path = new_work_dir(spark, "repairs"), new_work_dir(spark, "repaired_dates")
    full.join(live, "seq", "left").withColumn("problem", problem).where("problem IS NOT NULL").drop("_live").write.parquet(found_path)
    found = spark.read.parquet(found_path)
    dates = [r[0] for r in found.select(F.explode(F.array("_date", F.to_date("timestamp"))).alias("d")).where("d IS NOT NULL").distinct().collect()]
    if dates:
        kept = stored.where(F.col(INDICATOR_DATE).isin(dates)).join(found.select("seq"), "seq", "left_anti").select(*INDICATOR_ROW)
        kept.unionByName(found.select(*INDICATOR_ROW)).write.parquet(dates_path)  # the table cannot be read while it is written
        write_indicator_table(spark.read.parquet(dates_path), path)
    return found.drop("_date")


def tick_price_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean tick: change of last price from the symbol's previous tick."""
    use_utc(spark)
    clean = clean_ticks(read_ticks(spark, tables_dir).select("seq", "symbol", "last", "timestamp", "received_at"))
    return price_delta(clean).select("seq", "symbol", "timestamp", "last", "delta_last")


def tick_gain_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean tick: the price change split into non-negative gain and loss."""
    use_utc(spark)
    clean = clean_ticks(read_ticks(spark, tables_dir).select("seq", "symbol", "last", "timestamp", "received_at"))
    gain, loss = gain_loss("delta_last")
    return price_delta(clean).select("seq", "delta_last", gain.alias("gain"), loss.alias("loss"))


def _slim_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    ticks = read_ticks(spark, tables_dir).select("seq", "symbol", "last", "timestamp", "received_at")
    return indicators(clean_ticks(ticks))


def tick_moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean tick: mean price over the trailing 30, 60 and 120 seconds."""
    use_utc(spark)
    return _slim_indicators(spark, tables_dir).select("seq", "symbol", "timestamp", "ma30s", "ma1m", "ma3m")


def tick_rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean tick: one-minute mean gain and loss and the simple-mean RSI."""
    use_utc(spark)
    return _slim_indicators(spark, tables_dir).select(
        "seq", "symbol", "timestamp", "avg_gain_1m", "avg_loss_1m", "rsi1m")


def symbol_current_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's newest indicator row with its RSI zone."""
    use_utc(spark)
    current = latest_by(_slim_indicators(spark, tables_dir), "symbol", ["timestamp", "seq"])
    return current.select(
        "symbol", "seq", "timestamp", "last", "ma30s", "ma1m", "ma3m", "rsi1m",
        rsi_zone("rsi1m").alias("rsi_zone"),
    )



def indicator_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each indicator row as one JSON object, NULL fields kept, ISO UTC times."""
    use_utc(spark)
    rows = indicator_rows(read_ticks(spark, tables_dir))
    return rows.select("seq", json_line(*INDICATOR_ROW).alias("line"))


PUBLISH_KEYS = INDICATOR_ROW[1:]


def publish_rows(rows: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Per (batch, symbol), the newest indicator row as the JSON the store receives.

    Times are written 'yyyy-MM-dd HH:mm:ss' (fraction cut); NULLs stay null.
    A batch without rows publishes nothing.
    """
    newest = latest_by(rows, [batch, "symbol"], ["timestamp", "seq"])
    return newest.select(batch, "symbol", "seq",
                         json_line(*PUBLISH_KEYS, timestamp_format="yyyy-MM-dd HH:mm:ss").alias("payload"))


def indicator_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each arrival batch posts to the latest-value store, per symbol."""
    use_utc(spark)
    rows = indicators(clean_ticks(read_ticks(spark, tables_dir)))
    return publish_rows(rows.select("batch_id", *INDICATOR_ROW))


def clean_ticks_between(ticks: DataFrame, lower, upper) -> DataFrame:
    """The clean ticks with ``lower <= timestamp < upper`` (NULL for no bound), as a full run finds them.

    Which delivery of a seq counts depends on all of them: one in the range
    gives way to an earlier one that lies outside. Of the ticks outside, only
    arrivals of the seqs in the range are looked up.
    """
    inside = F.lit(True)
    if lower is not None:
        inside = inside & (F.col("timestamp") >= lower)
    if upper is not None:
        inside = inside & (F.col("timestamp") < upper)
    own = clean_ticks(ticks.where(inside))
    outside = (ticks.where(~inside & F.col("symbol").isNotNull()).select("seq", "received_at")
               .join(own.select("seq"), "seq", "left_semi").groupBy("seq").agg(F.min("received_at").alias("_earlier")))
    return (own.join(outside, "seq", "left").where("_earlier IS NULL OR _earlier >= received_at").drop("_earlier")
            .select(*own.columns))


# History searched first for the tick before a backfill range.
ANCHOR_SEARCH_SECONDS = 86_400


def backfill_rows(ticks: DataFrame, start, end, lookback_seconds: int = 120, **options) -> DataFrame:
    """Indicator rows with ``start <= timestamp < end``, equal to a full run.

    Reads the range plus ``lookback_seconds`` of history (the time filters
    reach the Parquet scan), and for each symbol the last clean tick before
    that: first within ``ANCHOR_SEARCH_SECONDS``, and only for symbols still
    without one, in the older history.
    """
    start_ts, end_ts = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    lower = F.timestamp_seconds(F.unix_seconds(start_ts) - lookback_seconds)
    search_from = lower - F.expr(f"INTERVAL {ANCHOR_SEARCH_SECONDS} SECONDS")
    # Ticks of one second share their frames, so the last second is read whole.
    upper = F.timestamp_seconds(F.ceil(F.unix_micros(end_ts) / 1_000_000))
    window = clean_ticks_between(ticks, lower, upper)
    newest = ["timestamp", "seq"]
    found = latest_by(clean_ticks_between(ticks, search_from, lower), "symbol", newest)
    missing = window.select("symbol").distinct().join(found.select("symbol"), "symbol", "left_anti")
    if missing.limit(1).count() > 0:
        older = clean_ticks_between(ticks, None, search_from).join(missing, "symbol", "left_semi")
        found = found.unionByName(latest_by(older, "symbol", newest))
    rows = indicators(window.unionByName(found), **options)
    return rows.where((F.col("timestamp") >= start_ts) & (F.col("timestamp") < end_ts)).select(*INDICATOR_ROW)


def indicator_range_backfill(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Indicator rows for one time range, computed from the range and its look-back.

    Without explicit bounds the middle third of the stored span, in whole
    minutes, is recomputed.
    """
    use_utc(spark)
    ticks = read_ticks(spark, tables_dir)
    if start is None or end is None:
        lo, hi = ticks.agg(F.min("timestamp"), F.max("timestamp")).first()
        third = (hi - lo) / 3
        start = (lo + third).replace(second=0, microsecond=0)
        end = (lo + 2 * third).replace(second=0, microsecond=0)
    return backfill_rows(ticks, start, end)
