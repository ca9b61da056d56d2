"""Jobs on the market itself and on the feed's health: trading costs, trades by
signal, a forecast of price moves, stray prices and how completely each followed
pair arrives."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickdeck.functions.labels import steady_labels
from tickdeck.functions.numeric import is_finite
from tickdeck.operators import trades
from tickdeck.operators.clean import clean_ticks
from tickdeck.operators.forecast import time_of_share, train, with_next_change
from tickdeck.operators.indicators import tick_indicators as indicators
from tickdeck.operators.lateness import batch_watermarks
from tickdeck.operators.ordered import DEFAULT_BUCKET_SECONDS
from tickdeck.operators.quotes import hourly_spreads
from tickdeck.operators.spikes import price_spikes
from tickdeck.plans.dashboard import series
from tickdeck.plans.indicators import indicator_rows, repair_indicator_table, write_indicator_table
from tickdeck.plans.reference_sql import CLEAN_TICKS_CTE, INDICATORS_CTE
from tickdeck.schema import INDICATOR_COLUMNS, INDICATOR_ROW
from tickdeck.session import new_work_dir, use_utc
from tickdeck.sources.tables import read_pairs, read_ticks


def hourly_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and hour, the mean bid-ask spread in percent, each quote weighted by how long it stood."""
    use_utc(spark)
    return hourly_spreads(clean_ticks(read_ticks(spark, tables_dir).select(
        "seq", "symbol", "bid", "ask", "last", "timestamp", "received_at")))


def signal_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase and sale that the dashboard's signals would have made, per symbol.

    Values that differ by rounding only count as equal, so that noise decides no trade.
    """
    use_utc(spark)
    bars = series(read_ticks(spark, tables_dir), carry=("bid", "ask"))
    return trades.signal_trades(bars.select("symbol", "timestamp", steady_labels()["signal"].alias("signal"), "bid", "ask"))


def price_spike_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stray prices and every indicator row that they distorted, with the corrected indicators.

    The corrections are put over the stored indicator rows, whose tick fields stay as received.
    """
    use_utc(spark)
    ticks = read_ticks(spark, tables_dir)
    path = new_work_dir(spark, "spike_repair")
    write_indicator_table(indicator_rows(ticks), path)
    clean = clean_ticks(ticks)
    marked = clean.join(price_spikes(clean).withColumn("_hit", F.lit(True)), "seq", "left").withColumn(
        "is_spike", F.coalesce("_hit", F.lit(False))).drop("_hit")
    repaired = indicators(marked.withColumn("_price", F.when(~F.col("is_spike"), F.col("last"))), price="_price")
    found = repair_indicator_table(spark, path, repaired.select(*INDICATOR_ROW, "is_spike"), marked=F.col("is_spike"))
    return found.select("seq", "symbol", "timestamp", "is_spike", *INDICATOR_COLUMNS)


def price_move_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each tick of the last third, the chance that its symbol's next price change goes up, and whether it did.

    The forecast learns from the first two thirds. Ticks there whose next price
    came later are left out, so nothing after the split is known to it. One
    folder keeps the ticks, the model (``model``) and the log loss of the
    forecast and of the plain share of rises (``report``), which is also logged.
    """
    use_utc(spark)
    path = new_work_dir(spark, "price_move_forecast")
    ticks = clean_ticks(read_ticks(spark, tables_dir).select("seq", "symbol", "last", "timestamp", "received_at"))
    with_next_change(ticks).where("up IS NOT NULL").write.parquet(f"{path}/ticks")
    rows = spark.read.parquet(f"{path}/ticks")
    split = F.timestamp_micros(F.lit(time_of_share(rows, 2, 3)).cast("long"))
    forecast = train(rows.where(F.col("changed_at") <= split))
    if forecast.model is not None:
        forecast.model.write().save(f"{path}/model")
    scored = forecast.with_chance(rows.where(F.col("timestamp") > split))
    forecast.losses(scored).write.parquet(f"{path}/report")
    logging.getLogger(__name__).info("Price forecast in %s: %s", path, spark.read.parquet(f"{path}/report").first())
    return scored.select("seq", "symbol", "timestamp", "up", "p_up")


def _spelling(symbol) -> Column:
    """A symbol without outer spaces, A to Z in lower case: what misspelt deliveries share with their pair."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(symbol), upper, upper.lower())


def _longest_silences(deliveries: DataFrame, start: int, end: int, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``symbol, _silence``: the longest gap between delivery times, from ``start`` to ``end`` (microseconds).

    Gaps are found within time buckets, then between the buckets' ends.
    """
    times = deliveries.select("symbol", F.unix_micros("timestamp").alias("us")).where("us IS NOT NULL")
    times = times.withColumn("_bucket", F.floor(F.col("us") / (bucket_seconds * 1_000_000)))
    before = F.lag("us").over(Window.partitionBy("symbol", "_bucket").orderBy("us"))
    buckets = times.withColumn("gap", F.col("us") - before).groupBy("symbol", "_bucket").agg(
        F.min("us").alias("first"), F.max("us").alias("last"), F.max("gap").alias("gap"))
    earlier = F.lag("last", 1).over(Window.partitionBy("symbol").orderBy("_bucket"))
    gaps = buckets.withColumn("gap", F.greatest("gap", F.col("first") - F.coalesce(earlier, F.lit(start))))
    return gaps.groupBy("symbol").agg(F.greatest(F.max("gap"), F.lit(end) - F.max("last")).alias("_silence"))


def subscription_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each followed pair arrives complete, valid and on time: deliveries, faults and longest silence.

    Deliveries whose symbol differs from the pair's in outer spaces or the case of A to Z count for it as misspelt.
    """
    use_utc(spark)
    ticks = read_ticks(spark, tables_dir).select("seq", "symbol", "last", "timestamp", "batch_id")
    pairs = read_pairs(spark, tables_dir).where("subscribed").select("symbol")
    start, end = ticks.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    late = F.coalesce(F.col("timestamp") <= F.col("watermark"), F.lit(False))
    deliveries = (ticks.withColumn("_key", _spelling("symbol")).withColumnRenamed("symbol", "_symbol")
                  .join(pairs.withColumn("_key", _spelling("symbol")), "_key"))

    def count_if(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    counts = deliveries.join(batch_watermarks(ticks), "batch_id").groupBy("symbol").agg(
        F.count("*").alias("deliveries"), count_if(F.col("_symbol") != F.col("symbol")).alias("misspelt"),
        (F.count("*") - F.count_distinct("seq")).alias("repeats"), count_if(~is_finite("last")).alias("invalid"), count_if(late).alias("late"))
    names = ["deliveries", "misspelt", "repeats", "invalid", "late"]
    whole = F.lit(None if start is None else end - start).cast("long")
    rows = pairs.join(counts, "symbol", "left")
    if start is None:
        rows = rows.withColumn("_silence", whole)
    else:
        rows = rows.join(_longest_silences(deliveries, start, end), "symbol", "left")
    return rows.select("symbol", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in names],
                       (F.coalesce("_silence", whole) / 1_000_000).alias("longest_silence"))


# Reference SQL (DuckDB, over views named like the stored tables) for the jobs above.
HOURLY_SPREAD_SQL = f"""WITH {CLEAN_TICKS_CTE}, stood AS (
    SELECT symbol, bid, ask, epoch_us("timestamp") AS a,
           least(epoch_us("timestamp") + 120000000,
                 coalesce(lead(epoch_us("timestamp")) OVER (PARTITION BY symbol ORDER BY "timestamp", seq), 9000000000000000000)) AS b
    FROM clean
), parts AS (
    SELECT symbol, (ask - bid) / ((ask + bid) / 2) * 100 AS spread, h,
           least(b, (h + 1) * 3600000000) - greatest(a, h * 3600000000) AS us
    FROM (SELECT *, unnest(range(a // 3600000000, b // 3600000000 + 1)) AS h FROM stood
          WHERE isfinite(bid) AND isfinite(ask) AND bid > 0 AND ask > 0))
SELECT symbol, to_timestamp(h * 3600) AS hour, sum(us)::DOUBLE / 1000000 AS quoted_seconds, sum(spread * us) / sum(us) AS spread_pct
FROM parts WHERE us > 0 GROUP BY symbol, h"""

_REPAIRED_CTE = CLEAN_TICKS_CTE + """, near AS (
    SELECT seq, "last", list("last") OVER (PARTITION BY symbol ORDER BY "timestamp", seq ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING) AS l,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM clean WHERE "last" IS NOT NULL
), typical AS (
    SELECT *, list_aggregate(l, 'median') AS m FROM near
), spikes AS (
    SELECT seq FROM typical
    WHERE n >= 11 AND abs("last" - m) > 0.01 * abs(m)
      AND abs("last" - m) > 10 * list_aggregate(list_transform(l, lambda x: abs(x - m)), 'median')
), repaired AS (
    SELECT * REPLACE (CASE WHEN seq NOT IN (SELECT seq FROM spikes) THEN "last" END AS "last"), seq IN (SELECT seq FROM spikes) AS is_spike
    FROM clean
)""" + INDICATORS_CTE.removeprefix(CLEAN_TICKS_CTE).replace("FROM clean\n", "FROM repaired\n")
PRICE_SPIKE_REPAIR_SQL = f"""SELECT n.seq, n.symbol, n."timestamp", n.is_spike, n.ma30s, n.ma1m, n.ma3m, n.rsi1m
FROM (WITH {_REPAIRED_CTE} SELECT * FROM ind) n JOIN (WITH {INDICATORS_CTE} SELECT * FROM ind) o ON n.seq = o.seq
WHERE n.is_spike OR """ + " OR ".join(
    f"coalesce(abs(n.{c} - o.{c}) > 1e-9 * greatest(abs(n.{c}), abs(o.{c})), (n.{c} IS NULL) <> (o.{c} IS NULL))" for c in INDICATOR_COLUMNS)

SUBSCRIPTION_HEALTH_SQL = """WITH followed AS (
    SELECT symbol, translate(trim(symbol, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS k FROM pairs WHERE subscribed
), marks AS (
    SELECT batch_id, max(max("timestamp")) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 120 SECONDS AS mark
    FROM ticks GROUP BY batch_id
), arrived AS (
    SELECT p.symbol, t.symbol AS written, seq, "last", epoch_us("timestamp") AS us, coalesce("timestamp" <= mark, false) AS is_late
    FROM ticks t JOIN marks USING (batch_id)
    JOIN followed p ON p.k = translate(trim(t.symbol, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
), bounds AS (
    SELECT epoch_us(min("timestamp")) AS lo, epoch_us(max("timestamp")) AS hi FROM ticks
), points AS (
    SELECT symbol, us FROM arrived WHERE us IS NOT NULL
    UNION ALL SELECT symbol, lo FROM followed, bounds UNION ALL SELECT symbol, hi FROM followed, bounds
), silences AS (
    SELECT symbol, max(gap) AS gap FROM (SELECT symbol, us - lag(us) OVER (PARTITION BY symbol ORDER BY us) AS gap FROM points) GROUP BY symbol)
SELECT f.symbol, count(seq) AS deliveries, count(seq) FILTER (WHERE written <> f.symbol) AS misspelt,
       count(seq) - count(DISTINCT seq) AS repeats, count(seq) FILTER (WHERE "last" IS NULL OR NOT isfinite("last")) AS invalid,
       count(seq) FILTER (WHERE is_late) AS late, any_value(gap)::DOUBLE / 1000000 AS longest_silence
FROM followed f LEFT JOIN arrived a ON a.symbol = f.symbol JOIN silences s ON s.symbol = f.symbol GROUP BY f.symbol"""
