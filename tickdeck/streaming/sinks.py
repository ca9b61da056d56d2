"""Stream sinks: exactly-once batch writes, latest quotes and store upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdeck.operators.latest import latest_by
from tickdeck.operators.store import VersionedTable, merge_latest
from tickdeck.streaming.epochs import EpochFolders, EpochLog


class ExactlyOnceFolder:
    """``foreachBatch`` writer: each micro-batch's rows, written once per epoch.

    A retried epoch overwrites its own folder; the commit log lists finished
    epochs, and readers take committed epochs only.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.log = EpochLog(spark, f"{root}/commits", "rows long")
        self.out = EpochFolders(spark, f"{root}/out")

    def process(self, batch: DataFrame, epoch: int) -> None:
        self.out.write(batch, epoch)
        self.log.commit(epoch, None)

    def results(self) -> DataFrame | None:
        rows = self.out.read_committed(self.log)
        return None if rows is None else rows.drop("epoch")


class StoreUpsert:
    """``foreachBatch`` writer: upsert each batch's newest row per symbol into a store.

    The store is a ``VersionedTable``; epoch ``e`` writes version ``e`` from
    the newest version below it (the starting table is version -1). A retried
    epoch rewrites the same version; an empty batch writes nothing.
    """

    def __init__(self, store: VersionedTable, columns: list[str], order: tuple[str, ...] = ("timestamp", "seq")):
        self.store = store
        self.columns = columns
        self.order = order

    def process(self, batch: DataFrame, epoch: int) -> None:
        newest = latest_by(batch.select(*self.columns), "symbol", list(self.order)).persist()
        if not newest.isEmpty():
            base = self.store.read(self.store.latest_version_before(epoch))
            merged = newest if base is None else merge_latest(base, newest, order=self.order)
            self.store.write(merged, epoch)
        newest.unpersist()


def latest_quotes(ticks: DataFrame, symbol: str = "symbol", ts: str = "timestamp", seq: str = "seq") -> DataFrame:
    """Streaming aggregate: per symbol the row with the greatest (timestamp, seq).

    Runs in update mode with Spark's state store: only changed symbols are
    emitted per trigger; state holds one row per symbol. No row is late.
    """
    kept = ticks.where(F.col(symbol).isNotNull() & F.col(ts).isNotNull())
    cols = [c for c in kept.columns]
    return (kept.groupBy(symbol)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col(ts), F.col(seq))).alias("_r"))
            .select("_r.*"))


class QuoteTable:
    """``foreachBatch`` writer for ``latest_quotes`` updates: a versioned table per epoch."""

    def __init__(self, store: VersionedTable):
        self.store = store

    def process(self, changed: DataFrame, epoch: int) -> None:
        if changed.limit(1).count() == 0:
            return
        version = epoch
        prev = self.store.latest_version_before(version)
        base = None if prev is None else self.store.read(prev)
        merged = changed if base is None else base.join(changed.select("symbol"), "symbol", "left_anti").unionByName(changed)
        self.store.write(merged, version)
