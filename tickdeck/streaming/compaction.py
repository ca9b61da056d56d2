"""Upkeep of the files a tick stream leaves: many small ones become few sorted ones.

``<path>/arrived`` holds ticks as they came, by UTC date, in files for each trigger of the stream. A
compaction writes the dates it touches anew under ``<path>/compact/run=<n>`` and
then names, in one log entry, the run that holds each date and the last arrival
batch that is in them. Readers follow the newest entry, so they see a date's old
files or its new ones, never both. A run that stops halfway leaves no entry and
is done again. Files that no entry names any more are left for the store's own
retention, as readers may still have them open.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tickdeck.operators.clean import first_delivery
from tickdeck.session import new_work_dir
from tickdeck.streaming.epochs import EpochLog

EVENT_DATE = "event_date"
TRIGGER_BATCHES = 60  # five minutes of 5-second arrival batches


class TickFiles:
    """The ticks under ``path``, with the columns of ``schema`` and ``event_date``, null for ticks without a time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = StructType([*schema.fields, StructField(EVENT_DATE, DateType())])
        self.log = EpochLog(spark, f"{self.path}/commits", "last_batch long, dates array<date>, runs array<long>")

    def append(self, ticks: DataFrame, trigger_batches: int = TRIGGER_BATCHES) -> None:
        """Add ticks as a stream would: each ``trigger_batches`` successive arrival batches become files of their own.

        ``batch_id`` must rise from one call to the next.
        """
        ticks = ticks.withColumn("_trigger", F.floor(F.col("batch_id") / trigger_batches))
        triggers = ticks.select("_trigger").distinct().withColumn("_task", (F.row_number().over(Window.orderBy("_trigger")) - 1).cast("int"))
        (ticks.join(triggers, "_trigger").repartitionById(max(1, triggers.count()), F.col("_task")).drop("_trigger", "_task")
         .withColumn(EVENT_DATE, F.to_date("timestamp")).write.mode("append").partitionBy(EVENT_DATE).parquet(f"{self.path}/arrived"))

    def _arrived(self, entry: Row | None) -> DataFrame:
        """What came after the newest compaction."""
        rows = self.spark.read.schema(self.schema).parquet(f"{self.path}/arrived").select(*self.schema.names)
        return rows if entry is None else rows.where(F.col("batch_id") > entry["last_batch"])

    def _compacted(self, entry: Row, dates: list | None = None) -> DataFrame:
        """The compacted rows of all dates or of some; only their folders are read."""
        own: dict[int, list] = {}
        for date, run in zip(entry["dates"], entry["runs"]):
            if dates is None or date in dates:
                own.setdefault(run, []).append(date)
        current = reduce(lambda a, b: a | b, [(F.col("run") == run) & _among(EVENT_DATE, d) for run, d in own.items()], F.lit(False))
        schema = StructType([*self.schema.fields, StructField("run", LongType())])
        return self.spark.read.schema(schema).parquet(f"{self.path}/compact").where(current).select(*self.schema.names)

    def read(self) -> DataFrame:
        """Every stored tick. Only those that arrived since the last compaction may hold repeats."""
        entry = self.log.latest_before()
        return self._arrived(entry) if entry is None else self._compacted(entry).unionByName(self._arrived(entry))

    def compact(self) -> list:
        """Rewrite the dates touched by new batches; returns them.

        Of the ticks that share a ``seq``, on whatever dates, the earliest received stays. An arrival that
        is earlier than the stored one takes its place, so the stored one's date is rewritten too.
        """
        entry = self.log.latest_before()
        arrived = self._arrived(entry)
        last_batch = arrived.agg(F.max("batch_id")).first()[0]
        if last_batch is None:
            return []
        new = first_delivery(arrived.where(F.col("batch_id") <= last_batch))
        if entry is None:
            new = new.withColumn("_replaced", F.lit(None).cast(f"struct<{EVENT_DATE}: date>"))
        else:
            stored = self._compacted(entry).select("seq", F.col("received_at").alias("_at"), F.struct(EVENT_DATE).alias("_replaced"))
            new = new.join(stored, "seq", "left").where("_at IS NULL OR received_at < _at").drop("_at")
        staged_path = new_work_dir(self.spark, "compaction")
        new.write.parquet(staged_path)
        new = self.spark.read.parquet(staged_path)
        replaced = new.where("_replaced IS NOT NULL")
        touched = [r[0] for r in new.select(EVENT_DATE).union(replaced.select(f"_replaced.{EVENT_DATE}")).distinct().collect()]
        run, runs = 0, {}
        rows = new.select(*self.schema.names)
        if entry is not None:
            run, runs = entry["epoch"] + 1, dict(zip(entry["dates"], entry["runs"]))
            rows = rows.unionByName(self._compacted(entry, touched).join(replaced.select("seq"), "seq", "left_anti"))
        if touched:
            order = [EVENT_DATE, "symbol", "timestamp", "seq"]
            (rows.repartitionByRange(*order).sortWithinPartitions(*order)
             .write.mode("overwrite").partitionBy(EVENT_DATE).parquet(f"{self.path}/compact/run={run}"))
        runs.update(dict.fromkeys(touched, run))
        self.log.commit(run, last_batch, list(runs), list(runs.values()))
        return touched


def _among(column: str, values: list) -> Column:
    """Whether a column has one of the values, null being one like any other."""
    known = F.col(column).isin([v for v in values if v is not None])
    return F.coalesce(known, F.lit(False)) | F.col(column).isNull() if None in values else known
