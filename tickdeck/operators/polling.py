"""What a dashboard polling every few seconds reads, and how it reacts.

Grid points are the instants whose epoch microseconds are multiples of the
poll step. For each symbol, every grid point from its first clean tick to its
last reads the newest tick at that instant. A tick is read at the grid points
in ``[its time, next tick's time)``; the symbol's last tick only at its own
time if that is a grid point.

The dashboard's reactions to a sample (change from the previous valid
sample, direction, update count) only depend on the previous valid sample
and on how many valid samples came before, so they are computed once per
tick, not per sample, and the samples are generated last with ``sequence``,
a narrow step with no shuffle after it.

Per-symbol order is kept with ``(symbol, time bucket)`` partitions: the next
tick across a bucket edge and the running totals of earlier buckets come from
small per-bucket tables (see ``tickdeck.operators.ordered``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickdeck.functions.numeric import pct_change
from tickdeck.operators.ordered import DEFAULT_BUCKET_SECONDS, key_seq, key_timestamp, order_key

POLL_STEP_MICROS = 2_000_000
_NEXT = 3


def _with_next_time(clean: DataFrame, key: str, ts: str, seq: str, bucket_seconds: int) -> DataFrame:
    """Add ``_next_us``: epoch micros of the symbol's next tick (NULL for its last)."""
    t = clean.withColumn("_bucket", F.floor(F.col("sec") / F.lit(bucket_seconds))).withColumn("_role", F.lit(0))
    firsts = t.groupBy(key, "_bucket").agg(F.min(order_key(ts, seq)).alias("_first"))
    w = Window.partitionBy(key).orderBy("_bucket")
    anchors = (firsts.select(key, "_bucket", F.lead("_first").over(w).alias("_n"))
               .where(F.col("_n").isNotNull())
               .select(key, "_bucket", key_timestamp(F.col("_n")).alias(ts), key_seq(F.col("_n")).alias(seq),
                       F.lit(_NEXT).alias("_role")))
    rows = t.unionByName(anchors, allowMissingColumns=True)
    ordered = Window.partitionBy(key, "_bucket").orderBy(ts, seq)
    rows = rows.withColumn("_next_us", F.lead(F.unix_micros(F.col(ts))).over(ordered))
    return rows.where(F.col("_role") == 0).drop("_role")


def _grid_span(step: int):
    us = F.unix_micros(F.col("timestamp"))
    first = F.ceil(us / F.lit(step)).cast("long") * step
    last = F.when(F.col("_next_us").isNull(), F.when(us % step == 0, us)).otherwise(
        F.floor((F.col("_next_us") - 1) / F.lit(step)).cast("long") * step)
    n = F.when(last >= first, ((last - first) / step).cast("long") + 1).otherwise(F.lit(0))
    return first, F.coalesce(n, F.lit(0))


def sampled_ticks(clean: DataFrame, step_micros: int = POLL_STEP_MICROS, key: str = "symbol",
                  ts: str = "timestamp", seq: str = "seq",
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per clean tick: ``_g0`` (first grid point, micros), ``_n`` (points read),
    ``_prev_valid`` (last price of the previous valid sample) and
    ``_valid_before`` (valid samples before this tick), with ``_bucket``."""
    rows = _with_next_time(clean, key, ts, seq, bucket_seconds)
    first, n = _grid_span(step_micros)
    rows = rows.withColumn("_g0", first).withColumn("_n", n)
    valid_n = F.when(F.col("last").isNotNull(), F.col("_n")).otherwise(F.lit(0))
    sampled_price = F.when(F.col("last").isNotNull() & (F.col("_n") > 0), F.col("last"))
    rows = rows.withColumn("_vn", valid_n).withColumn("_vp", sampled_price)

    per_bucket = rows.groupBy(key, "_bucket").agg(
        F.sum("_vn").alias("_bn"),
        F.max_by("_vp", F.when(F.col("_vp").isNotNull(), order_key(ts, seq))).alias("_bp"),
    )
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        key, "_bucket",
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_count_before_bucket"),
        F.last("_bp", ignorenulls=True).over(earlier).alias("_price_before_bucket"),
    )
    before = Window.partitionBy(key, "_bucket").orderBy(ts, seq).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(carried, [key, "_bucket"], "left")
    return rows.select(
        *[c for c in rows.columns if c not in ("_vn", "_vp", "_count_before_bucket", "_price_before_bucket")],
        F.coalesce(F.last("_vp", ignorenulls=True).over(before), F.col("_price_before_bucket")).alias("_prev_valid"),
        (F.coalesce(F.sum("_vn").over(before), F.lit(0)) + F.col("_count_before_bucket")).cast("long")
        .alias("_valid_before"),
    )


def explode_samples(sampled: DataFrame, step_micros: int = POLL_STEP_MICROS) -> DataFrame:
    """One row per grid point: ``poll_time`` and ``_i`` (index within its tick)."""
    points = F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)
    return (sampled.where(F.col("_n") > 0)
            .select("*", F.explode(points).alias("_i"))
            .withColumn("poll_time", F.timestamp_micros(F.col("_g0") + F.col("_i") * step_micros)))


def poll_reactions(samples: DataFrame) -> DataFrame:
    """Add health, delta, delta_pct, is_up and updates to exploded samples.

    Invalid samples (price not finite) get NULL reactions, repeat the count so
    far and never become the previous price.
    """
    valid = F.col("last").isNotNull()
    prev = F.when(F.col("_i") == 0, F.col("_prev_valid")).otherwise(F.col("last"))
    delta = F.col("last") - prev
    return samples.select(
        "*",
        F.when(valid, F.lit("LIVE")).otherwise(F.lit("INVALID PAYLOAD")).alias("health"),
        F.when(valid, delta).alias("delta"),
        F.when(valid, pct_change(delta, prev)).alias("delta_pct"),
        F.when(valid, F.coalesce(F.col("last") >= prev, F.lit(True))).alias("is_up"),
        F.when(valid, F.col("_valid_before") + F.col("_i") + 1).otherwise(F.col("_valid_before"))
        .cast("bigint").alias("updates"),
    )
