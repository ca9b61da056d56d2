"""Event-time watermarks per arrival batch.

When ticks are read as a stream one arrival batch at a time, the watermark of
batch ``b`` is the greatest event time seen in all earlier batches minus the
allowed delay (none for the first batch); a row at or before it is late. The
rule depends only on per-batch maxima, so it is computed on a small table of
one row per batch and joined back (AQE broadcasts it when it is small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Batches per group when carrying running maxima in two levels.
BATCHES_PER_GROUP = 4096


def batch_watermarks(rows: DataFrame, delay_seconds: int = 120, batch: str = "batch_id",
                     ts: str = "timestamp") -> DataFrame:
    """One row per batch: ``batch_id`` and its ``watermark`` (NULL for none).

    The running maximum over batches is taken in two levels, within groups of
    ``BATCHES_PER_GROUP`` batches and across group totals, so no window puts
    every batch into one partition.
    """
    per_batch = rows.groupBy(batch).agg(F.max(ts).alias("_mx"))
    per_batch = per_batch.withColumn("_g", F.floor(F.col(batch) / BATCHES_PER_GROUP))
    within = Window.partitionBy("_g").orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    per_batch = per_batch.withColumn("_before_in_group", F.max("_mx").over(within))
    groups = per_batch.groupBy("_g").agg(F.max("_mx").alias("_gmx"))
    earlier = Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_before_group", F.max("_gmx").over(earlier)).drop("_gmx")
    seen = F.greatest(F.col("_before_in_group"), F.col("_before_group"))
    return (per_batch.join(groups, "_g")
            .select(batch, (seen - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")).alias("watermark")))


def late_rows(rows: DataFrame, delay_seconds: int = 120, batch: str = "batch_id",
              ts: str = "timestamp") -> DataFrame:
    """Rows at or before their batch's watermark, with the ``watermark`` column."""
    return rows.join(batch_watermarks(rows, delay_seconds, batch, ts), batch).where(F.col(ts) <= F.col("watermark"))


def first_on_time_deliveries(ticks: DataFrame, delay_seconds: int = 120) -> DataFrame:
    """What the live stream keeps, computed on a stored table.

    Only the first arrival of each ``seq`` counts (by batch, then arrival time), and only if
    it has a symbol and a time after its arrival batch's watermark. All rows move the watermark.
    """
    first = Window.partitionBy("seq").orderBy("batch_id", "received_at")
    on_time = F.col("watermark").isNull() | (F.col("timestamp") > F.col("watermark"))
    return (ticks.withColumn("_n", F.row_number().over(first)).where("_n = 1 AND symbol IS NOT NULL AND timestamp IS NOT NULL")
            .join(batch_watermarks(ticks, delay_seconds), "batch_id").where(on_time).select(*ticks.columns))
