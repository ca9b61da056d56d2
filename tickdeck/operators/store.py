"""The latest-value store: one row per symbol, kept as numbered versions.

Parquet has no MERGE, so every upsert writes a whole new version of the
store under ``<path>/version=<n>`` and then appends ``n`` to a small commit log
(``<path>/_commits``). Readers take the greatest committed version, so a
version being written is never visible, and the previous version stays intact.
Writing version ``n`` again (a retried micro-batch) overwrites the same folder
with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE = "store"
TICKS = "ticks"


def merge_latest(stored: DataFrame, candidates: DataFrame, key: str = "symbol",
                 order: tuple[str, ...] = ("timestamp", "seq")) -> DataFrame:
    """Per ``key``, the newest of stored rows and candidates, whole row.

    On an exact tie of ``order`` the candidate wins. ``source`` says whether
    the stored row stayed ('store', or the source it already had) or was
    replaced ('ticks'). NULL fields of the winner are kept, never filled from
    older rows.
    """
    cols = [c for c in stored.columns if c != "source"]
    source = F.col("source") if "source" in stored.columns else F.lit(STORE)
    both = (stored.select(*cols, source.alias("source"), F.lit(False).alias("_new"))
            .unionByName(candidates.select(*cols, F.lit(TICKS).alias("source"), F.lit(True).alias("_new"))))
    rank = F.struct(*[F.col(c) for c in order], "_new")
    row = F.struct(*[F.col(c) for c in [*cols, "source"]])
    return both.groupBy(key).agg(F.max_by(row, rank).alias("_r")).select("_r.*")


class VersionedTable:
    """A table written as whole numbered versions with a commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _version_path(self, version: int) -> str:
        return f"{self.path}/version={int(version)}"

    def _log(self) -> str:
        return f"{self.path}/_commits"

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version`` (overwriting a failed or retried attempt), then commit it."""
        df.write.mode("overwrite").parquet(self._version_path(version))
        (self.spark.createDataFrame([(int(version),)], "version long")
         .coalesce(1).write.mode("append").parquet(self._log()))

    def latest_version(self) -> int | None:
        """Greatest committed version, or None for an empty store."""
        try:
            row = self.spark.read.parquet(self._log()).agg(F.max("version")).first()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
                return None
            raise
        return None if row is None else row[0]

    def latest_version_before(self, version: int) -> int | None:
        """Greatest committed version below ``version`` (for retried writers)."""
        try:
            log = self.spark.read.parquet(self._log())
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
                return None
            raise
        return log.where(F.col("version") < int(version)).agg(F.max("version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given version, or the newest committed one; None when empty."""
        v = self.latest_version() if version is None else version
        return None if v is None else self.spark.read.parquet(self._version_path(v))
