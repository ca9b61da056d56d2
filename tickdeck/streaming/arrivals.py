"""Two chained streams: which ticks are late, then what is computed from the others.

A tick is late if its time is at or before the greatest time among all earlier
arrival batches minus two minutes. One trigger may read many arrival batches, so
the first stream applies that rule batch by batch and passes every tick on with
the time it has to exceed. The second reads what the first wrote and keeps its state in
Spark: numbers seen before, the watermark, and whatever the job carries for each
symbol. It runs to its end after every micro-batch of the first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickdeck.functions.numeric import finite_or_null
from tickdeck.streaming.epochs import EpochFolders, EpochLog
from tickdeck.streaming.runner import ROCKSDB, stream_settings

DELAY_SECONDS = 120
NEVER_KEPT = (1 << 63) - 1
# No tick comes later than this; a row with this time ends a finite stream.
END_OF_TIME = dt.datetime(9000, 1, 1)


def batch_watermarks(batch: DataFrame, carried_max_us: int | None, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """One row per arrival batch of a micro-batch: ``batch_id`` and its watermark ``_wm_us`` in epoch microseconds."""
    per_batch = batch.groupBy("batch_id").agg(F.max(F.unix_micros("timestamp")).alias("_mx"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("_mx").over(earlier), F.lit(carried_max_us).cast("long"))
    return per_batch.select("batch_id", (seen - F.lit(delay_seconds * 1_000_000)).alias("_wm_us"))


class Arrivals:
    """The first stream: every arrival with ``late_until`` and ``final_until``, less the copies that came in the same micro-batch.

    Both are epoch microseconds. A tick is kept if its time is after ``late_until``; ticks without a symbol never are.
    No tick up to ``final_until`` is kept in a later micro-batch.
    """

    def __init__(self, spark: SparkSession, root: str, delay_seconds: int = DELAY_SECONDS, form: str = "parquet"):
        self.spark, self.delay = spark, delay_seconds
        self.log = EpochLog(spark, f"{root}/commits", "max_us long")
        self.out = EpochFolders(spark, f"{root}/ticks", form)

    def process(self, batch: DataFrame, epoch: int) -> None:
        last = self.log.latest_before(epoch + 1)
        if last is not None and last["epoch"] == epoch:
            return  # a retry of an epoch that the second stream may have read
        carried = None if last is None else last["max_us"]
        batch = self.ticks(batch).persist()
        newest = max((v for v in (batch.agg(F.max(F.unix_micros("timestamp"))).first()[0], carried) if v is not None), default=None)
        final_until = F.lit(-NEVER_KEPT if newest is None else newest - self.delay * 1_000_000).cast("long")
        late_until = F.when(F.col("symbol").isNull(), NEVER_KEPT).otherwise(F.coalesce("_wm_us", F.lit(-NEVER_KEPT)))
        rows = batch.join(batch_watermarks(batch, carried, self.delay), "batch_id").withColumns(
            {"late_until": late_until, "final_until": final_until})
        self.out.write(self.passed_on(rows.select(*batch.columns, "late_until", "final_until")), epoch)
        batch.unpersist()
        self.log.commit(epoch, newest)

    def ticks(self, batch: DataFrame) -> DataFrame:
        """The arrivals of a micro-batch with at least ``batch_id, symbol, timestamp``."""
        return batch

    def passed_on(self, rows: DataFrame) -> DataFrame:
        """What the second stream reads of the judged ticks."""
        first = Window.partitionBy("seq").orderBy("batch_id", "received_at")
        return rows.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")

    def last_row(self, schema: StructType) -> DataFrame:
        """A row without symbol or number, later than every tick."""
        return self.spark.range(1).select(*[
            F.lit(END_OF_TIME if f.name == "timestamp" else None).cast(f.dataType).alias(f.name) for f in schema],
            F.lit(NEVER_KEPT).alias("late_until"), F.lit(NEVER_KEPT).alias("final_until"))

    def end(self, schema: StructType) -> None:
        """Move the watermark past every tick."""
        last = self.log.latest_before()
        if last is not None:
            self.out.write(self.last_row(schema), last["epoch"] + 1)
            self.log.commit(last["epoch"] + 1, last["max_us"])


class TickStream:
    """Both streams under ``root``. ``process`` takes one micro-batch of ticks, ``flush`` ends a finite stream.

    Subclasses say what is computed from the kept ticks. Rows are appended once
    each to a Parquet table by Spark's own file sink, or handed to ``write``
    with the number of their micro-batch.
    """

    def __init__(self, spark: SparkSession, root: str, delay_seconds: int = DELAY_SECONDS,
                 write: Callable[[DataFrame, int], None] | None = None):
        self.spark, self.root, self.delay, self.write = spark, root.rstrip("/"), delay_seconds, write
        self.arrivals = self.first_stream()
        self.schema: StructType | None = None

    def first_stream(self) -> Arrivals:
        return Arrivals(self.spark, f"{self.root}/arrivals", self.delay)

    def computed(self, kept: DataFrame) -> DataFrame:
        """The output rows of the stream of kept ticks."""
        raise NotImplementedError

    def kept(self) -> DataFrame:
        """On-time first deliveries with symbol, time and ``final_until``, as a stream with its watermark.

        Numbers are remembered before lateness is judged: a copy of a tick that was dropped stays out too.
        All rows move the watermark, as the filter reads the time itself and thus stays above it.
        """
        schema = StructType([*self.schema.fields, StructField("late_until", LongType()), StructField("final_until", LongType())])
        rows = self.spark.readStream.schema(schema).parquet(f"{self.arrivals.out.path}/epoch=*")
        return (rows.dropDuplicates(["seq"]).withWatermark("timestamp", f"{self.delay} seconds")
                .where(F.unix_micros("timestamp") > F.col("late_until")).drop("late_until").withColumn("last", finite_or_null("last")))

    def drain(self, ends: bool = False) -> None:
        """Run the second stream until it has read all that the first wrote; at the end also without further ticks.

        Its state holds every number seen, so it lies in RocksDB, on disk, and not on the executors' heap.
        """
        writer = (self.computed(self.kept()).writeStream.outputMode("append")
                  .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True))
        with stream_settings(self.spark, **{"spark.sql.streaming.noDataMicroBatches.enabled": str(ends).lower(),
                                            "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
                                            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}):
            query = writer.foreachBatch(self.write).start() if self.write else writer.format("parquet").start(f"{self.root}/out")
        query.awaitTermination()

    def process(self, batch: DataFrame, epoch: int) -> None:
        self.schema = batch.schema
        self.arrivals.process(batch, epoch)
        self.drain()

    def flush(self) -> None:
        if self.schema is not None:
            self.arrivals.end(self.schema)
            self.drain(ends=True)

    def results(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/out")
