"""Readers for the stored tables of a tick collector.

Every reader takes the folder that holds the tables, so the same job runs on
any copy of them. Column pruning and filter pushdown are left to Catalyst: the
jobs select only what they use and the Parquet scan reads only those columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table by name (``ticks``, ``ticker_frames``, ``pairs`` ...)."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table that a job adds to, without rows before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ticks as delivered: one row per delivery, copies included."""
    return read_table(spark, tables_dir, "ticks")


def read_ticker_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw feed lines: ``line_id, received_at, conn_id, value``."""
    return read_table(spark, tables_dir, "ticker_frames")


def read_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The venue's pair list with the collector's subscription flags."""
    return read_table(spark, tables_dir, "pairs")


def read_quote_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-value table left by a previous run, one row per symbol."""
    return read_table(spark, tables_dir, "quote_store")


def read_rate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of rate-source runs as delivered, restart copies included."""
    return read_table(spark, tables_dir, "rate_rows")
