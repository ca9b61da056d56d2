"""One-minute bars closed on the tick stream, each emitted once, when the watermark has passed its minute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickdeck.streaming.arrivals import TickStream

BAR_COLUMNS = ["symbol", "bar_start", "seq", "timestamp", "last"]


class MinuteBars(TickStream):
    def computed(self, kept: DataFrame) -> DataFrame:
        # Ticks without a price still move the watermark, so they are passed over here instead of filtered.
        newest = F.when(F.col("last").isNotNull(), F.struct("at", "seq"))
        close = F.max_by(F.struct("seq", F.col("at").alias("timestamp"), "last"), newest)
        return (kept.withColumn("at", F.timestamp_micros(F.unix_micros("timestamp")))
                .groupBy("symbol", F.window("timestamp", "1 minute").alias("w")).agg(close.alias("c")).where("c IS NOT NULL")
                .select("symbol", F.col("w.start").alias("bar_start"), "c.*"))
