"""Reading the text tables and keeping intermediate ones."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdeck.session import new_work_dir
from tickdeck.sources.tables import read_table


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, tables_dir, "documents")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    What follows reads the files, so a lost executor never repeats the work
    that made them.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: str, folds: int, fold: int):
    """Whether a row lies in the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def bounded_sample(df: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows, or all if there are fewer, picked by a hash of ``key``.

    The choice depends only on the keys, so a rerun fits the same model.
    """
    total = df.count()
    if total <= rows:
        return df
    share = int(rows / total * (1 << 31))
    return df.filter(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 31)) < share).limit(rows)


def balanced_sample(df: DataFrame, column: str, rows: int, least: int = 20, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows, with all rows of rare values of ``column`` and equally many of each frequent one.

    A value keeps about ``least`` rows or more, even if the sample grows by it.
    """
    counts = sorted(df.groupBy(column).count().collect(), key=lambda r: r["count"])
    left, most = rows, least
    for k, (_, count) in enumerate(counts):
        most = max(least, left // (len(counts) - k))
        left = max(0, left - min(count, most))
    cut = [(F.lit(value), F.lit(int(most / count * (1 << 31)))) for value, count in counts if count > most]
    if not cut:
        return df
    share = F.coalesce(F.create_map(*[x for pair in cut for x in pair])[F.col(column)], F.lit(1 << 31))
    bound = sum(min(count, most) for _, count in counts)
    return df.filter(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 31)) < share).limit(2 * bound)


def expect_long_texts(spark: SparkSession) -> None:
    """Send at most 1,000 rows at once to Python: whole documents are long, and a batch is held several times over."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= 1000:
        spark.conf.set(setting, 1000)


def shared(spark: SparkSession, model: Any) -> Callable[[], Any]:
    """Broadcast a model of bounded size; the returned function gives it inside a task.

    The model's class travels with it, as the package's functions do.
    """
    expect_long_texts(spark)
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    def received() -> Any:
        gc.collect()  # a worker runs many tasks, and what earlier ones left in cycles can be large
        return pickle.loads(sent.value)

    return received
