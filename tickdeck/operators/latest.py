"""Latest-value reductions: newest row per key, last row per micro-batch.

All are ``groupBy(...).agg(max_by(struct(row), struct(order)))``: a partial
aggregate on every executor before the shuffle, so a key with a third of the
rows still sends one candidate per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys, order: list[str]) -> DataFrame:
    """Per ``keys``, the whole row with the greatest ``order`` tuple."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = df.columns
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_row"))
        .select("_row.*")
    )


def latest_per_symbol(ticks: DataFrame, symbol: str = "symbol", ts: str = "timestamp",
                      seq: str = "seq") -> DataFrame:
    """One current row per symbol: greatest (timestamp, seq); rows without
    symbol or time are ignored. Prices do not matter, NULL or NaN included."""
    kept = ticks.where(F.col(symbol).isNotNull() & F.col(ts).isNotNull())
    return latest_by(kept, symbol, [ts, seq])


def last_per_batch(df: DataFrame, batch: str = "batch_id", order: tuple[str, ...] = ("received_at", "seq")) -> DataFrame:
    """Each micro-batch reduced to its last-arrived row; empty batches give none."""
    return latest_by(df, batch, list(order))
