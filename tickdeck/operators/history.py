"""A dated tick history loaded from raw feed lines, and the lines that gave no tick.

``<path>/ticks`` holds the typed ticks of usable lines by the UTC date of their event
time; ``<path>/rejected`` holds every other line unchanged, with the reason, by the UTC
date of its arrival. A line is known by its ``line_id``, and a load adds only lines that
its dates do not hold yet. Loading the same lines again adds nothing, and a load that
stopped halfway is completed by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdeck.schema import TICK_FIELDS
from tickdeck.session import new_work_dir
from tickdeck.sources.feed import LIVE, judged_lines
from tickdeck.sources.tables import stored_or_empty

EVENT_DATE, ARRIVAL_DATE = "event_date", "arrival_date"


class FeedHistory:
    """The tables of one history under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.ticks_path, self.rejected_path = f"{path.rstrip('/')}/ticks", f"{path.rstrip('/')}/rejected"

    def load(self, lines: DataFrame) -> None:
        """Add ``lines`` (``line_id, received_at, value``) that are not stored yet; every line is decoded once."""
        staged_path = new_work_dir(self.spark, "feed_history")
        judged = judged_lines(lines.select("line_id", "received_at", "value"))
        judged.withColumns({
            EVENT_DATE: F.when(F.col("outcome") == LIVE, F.to_date("timestamp")), ARRIVAL_DATE: F.to_date("received_at"),
            "value": F.when(F.col("outcome") != LIVE, F.col("value"))}).write.partitionBy("outcome").parquet(staged_path)
        staged = self.spark.read.parquet(staged_path)
        live = staged.where(F.col("outcome") == LIVE).select("line_id", "received_at", *TICK_FIELDS, "corrupt", EVENT_DATE)
        self._add(live, self.ticks_path, EVENT_DATE)
        rejected = staged.where(F.col("outcome") != LIVE).select("line_id", "received_at", "value", "outcome", ARRIVAL_DATE)
        self._add(rejected, self.rejected_path, ARRIVAL_DATE)

    def _add(self, rows: DataFrame, path: str, date: str) -> None:
        """Append the rows whose ``line_id`` is not among those stored for the same dates."""
        dates = [r[0] for r in rows.select(date).distinct().collect()]
        stored = stored_or_empty(self.spark, path, rows.schema).where(F.col(date).isin(dates)).select("line_id")
        (rows.join(stored, "line_id", "left_anti").repartition(date, F.pmod(F.xxhash64("line_id"), F.lit(8)))
         .write.mode("append").partitionBy(date).parquet(path))

    def ticks(self) -> DataFrame:
        return self.spark.read.parquet(self.ticks_path)

    def rejected(self) -> DataFrame:
        return self.spark.read.parquet(self.rejected_path)

    def outcomes(self) -> DataFrame:
        """Every loaded line: ``line_id, outcome, event_date`` (null for rejected lines)."""
        live = self.ticks().select("line_id", F.lit(LIVE).alias("outcome"), EVENT_DATE)
        return live.unionByName(self.rejected().select("line_id", "outcome", F.lit(None).cast("date").alias(EVENT_DATE)))
