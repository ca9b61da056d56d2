"""The whole live application: feed lines arrive as a stream, and a store keeps every symbol's newest indicator row.

The first stream passes each frame's first tick on as one line of text, after the line's number, the time the tick
has to exceed and the time up to which ticks are final. The second reads those lines with the fixed tick schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickdeck.functions.numeric import finite_or_null
from tickdeck.sources.feed import decode_ticks, parse_ticks, read_lines, tick_elements, tick_text
from tickdeck.streaming.arrivals import END_OF_TIME, NEVER_KEPT, Arrivals, TickStream
from tickdeck.streaming.indicators import stream_indicators

BATCH_SECONDS = 5


class FeedLines(Arrivals):
    """Feed lines (``line_id, received_at, value``) in, lines of ticks out. Repeated lines are ticks of their own."""

    def ticks(self, batch: DataFrame) -> DataFrame:
        first = tick_elements(batch.select("line_id", "received_at", "value")).withColumn("text", tick_text())
        return decode_ticks(first).select(
            "line_id", "text", "symbol", "timestamp", F.floor(F.unix_seconds("received_at") / BATCH_SECONDS).alias("batch_id"))

    def passed_on(self, rows: DataFrame) -> DataFrame:
        return rows.select(F.concat_ws("\t", "line_id", "late_until", "final_until", "text").alias("value"))

    def last_row(self, schema: StructType) -> DataFrame:
        return self.spark.range(1).select(F.lit(f'\t{NEVER_KEPT}\t{NEVER_KEPT}\t{{"timestamp": "{END_OF_TIME.isoformat()}"}}').alias("value"))


class FeedToStore(TickStream):
    def first_stream(self) -> Arrivals:
        return FeedLines(self.spark, f"{self.root}/arrivals", self.delay, "text")

    def kept(self) -> DataFrame:
        def part(n: int):
            return F.split_part("value", F.lit("\t"), F.lit(n))

        lines = read_lines(self.spark, f"{self.arrivals.out.path}/epoch=*", streaming=True).select(
            part(1).try_cast("long").alias("line_id"), part(2).cast("long").alias("late_until"), part(3).cast("long").alias("final_until"),
            part(4).alias("value"))
        return (parse_ticks(lines).withWatermark("timestamp", f"{self.delay} seconds")
                .where(F.unix_micros("timestamp") > F.col("late_until")).withColumn("last", finite_or_null("last")))

    def computed(self, kept: DataFrame) -> DataFrame:
        return stream_indicators(kept, "line_id")
