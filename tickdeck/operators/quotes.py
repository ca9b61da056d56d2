"""The cost of trading: bid-ask spreads, weighted by how long each quote stood."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickdeck.functions.numeric import is_finite
from tickdeck.operators.ordered import DEFAULT_BUCKET_SECONDS

STAND_SECONDS = 120
HOUR = 3_600_000_000


def usable_quote(price) -> Column:
    """Whether a bid or ask is a price at which one can trade: finite and above 0."""
    return is_finite(price) & (F.col(price) > 0)


def standing_quotes(clean: DataFrame, most_seconds: int = STAND_SECONDS,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Clean ticks with ``_from`` and ``_to``, the microseconds between which each one's quote stood.

    A quote stands until the symbol's next tick, ``most_seconds`` at most. So
    each time bucket only needs copies of the next bucket's first seconds.
    """
    if bucket_seconds < most_seconds:
        raise ValueError("a bucket must be at least as long as a quote may stand")
    early = F.pmod(F.col("sec"), F.lit(bucket_seconds)) <= most_seconds
    buckets = F.when(early, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    rows = (clean.withColumn("_back", F.explode(buckets)).withColumn("_from", F.unix_micros("timestamp"))
            .withColumn("_bucket", F.floor(F.col("sec") / bucket_seconds) - F.col("_back")))
    following = F.lead("_from").over(Window.partitionBy("symbol", "_bucket").orderBy("timestamp", "seq"))
    longest = F.col("_from") + most_seconds * 1_000_000
    return rows.withColumn("_to", F.least(following, longest)).where("_back = 0").drop("_back", "_bucket")


def hourly_spreads(clean: DataFrame) -> DataFrame:
    """``symbol, hour, quoted_seconds, spread_pct`` for each hour in which a quote of the symbol stood.

    A quote without a usable bid and ask has no spread, yet ends the one before.
    Times are added up as whole microseconds, so an hour never exceeds 3,600 seconds.
    """
    middle = (F.col("ask") + F.col("bid")) / 2
    quotes = (standing_quotes(clean.select("symbol", "seq", "timestamp", "sec", "bid", "ask"))
              .where(usable_quote("bid") & usable_quote("ask"))
              .withColumn("_spread", (F.col("ask") - F.col("bid")) / middle * 100))
    first = F.floor(F.col("_from") / HOUR)
    turn = (first + 1) * HOUR
    parts = F.array(F.struct(first.alias("hour"), (F.least("_to", turn) - F.col("_from")).alias("us")),
                    F.struct((first + 1).alias("hour"), (F.col("_to") - turn).alias("us")))
    stood = quotes.select("symbol", "_spread", F.explode(parts).alias("p")).where("p.us > 0")
    return (stood.groupBy("symbol", F.timestamp_seconds(F.col("p.hour") * 3600).alias("hour"))
            .agg(F.sum("p.us").alias("_us"), F.sum(F.col("_spread") * F.col("p.us")).alias("_weighted"))
            .select("symbol", "hour", (F.col("_us") / 1_000_000).alias("quoted_seconds"),
                    (F.col("_weighted") / F.col("_us")).alias("spread_pct")))
