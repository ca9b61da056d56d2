"""Cleaning rules shared by every per-tick calculation.

A clean tick has a symbol and an event time, appears once per ``seq`` (the
earliest-received delivery wins) and has ``last`` read through the NaN rule.
Symbols are matched exactly: case and spaces make different symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickdeck.functions.numeric import finite_or_null


def with_epoch_seconds(df: DataFrame, ts: str = "timestamp", out: str = "sec") -> DataFrame:
    """Whole epoch seconds of ``ts``, rounded toward the past; the frame key."""
    return df.withColumn(out, F.unix_seconds(F.col(ts)))


def first_delivery(df: DataFrame, key: str = "seq", arrival: str = "received_at") -> DataFrame:
    """One row per ``key``: the earliest-received delivery.

    One shuffle on ``key`` and a sort within it; redeliveries are rare, so a
    map-side partial aggregate would not shrink anything. The shuffle is spread
    evenly by the sequence number, never by symbol.
    """
    first = Window.partitionBy(key).orderBy(F.col(arrival))
    return df.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")


def clean_ticks(ticks: DataFrame, symbol: str = "symbol", ts: str = "timestamp",
                price: str = "last") -> DataFrame:
    """Drop rows without symbol or time, keep the first delivery of each seq,
    read NaN and infinite prices as NULL and add ``sec``."""
    kept = ticks.where(F.col(symbol).isNotNull() & F.col(ts).isNotNull())
    once = first_delivery(kept) if "received_at" in ticks.columns else kept
    return with_epoch_seconds(once.withColumn(price, finite_or_null(price)), ts)


def validate(df: DataFrame, price: str = "last") -> DataFrame:
    """Add ``health``: LIVE when the price is finite, else INVALID PAYLOAD."""
    live = F.col(price).isNotNull() & ~F.isnan(price) & (F.abs(price) != F.lit(float("inf")))
    return df.withColumn(
        "health", F.when(F.coalesce(live, F.lit(False)), F.lit("LIVE")).otherwise(F.lit("INVALID PAYLOAD"))
    )


def filter_symbols(ticks: DataFrame, symbols, symbol: str = "symbol") -> DataFrame:
    """Keep the ticks of the given symbols, matched exactly (a subscription list)."""
    return ticks.where(F.col(symbol).isin(list(symbols)))
