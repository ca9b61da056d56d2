"""One-minute bars and the averages the dashboard reads from them.

A bar is a symbol's UTC minute holding at least one tick with a price; its
close is that minute's priced tick with the greatest (timestamp, seq). Empty
minutes are skipped, not filled. ``maN`` averages the last N closes and
``emaN`` folds ``e + 2 / (N + 1) * (close - e)`` from the first close on.

Bars are bounded by time, not by tick volume: a symbol has at most 1,440 bars a
day however many ticks it trades, so per-symbol windows over bars stay small.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAR_PERIODS = (5, 10, 30)
EMA_PERIODS = (5, 10, 30)


def bar_start(sec: str = "sec", width_seconds: int = 60):
    """Start of the bar holding epoch second ``sec``; UTC, whole minutes."""
    return F.timestamp_seconds(F.floor(F.col(sec) / width_seconds) * width_seconds)


def close_bars(clean: DataFrame, width_seconds: int = 60, key: str = "symbol",
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Closing tick per symbol and bar: symbol, bar_start, seq, timestamp, last, *carry.

    ``clean`` comes from ``clean_ticks``; ticks without a price never close a
    bar. A partial aggregate keeps one candidate per task before the shuffle.
    """
    priced = clean.where(F.col("last").isNotNull()).withColumn("bar_start", bar_start("sec", width_seconds))
    close = F.max_by(F.struct("seq", "timestamp", "last", *carry), F.struct("timestamp", "seq"))
    return (priced.groupBy(key, "bar_start").agg(close.alias("_c"))
            .select(key, "bar_start", "_c.*"))


SEGMENT_SECONDS = 86_400
_OWN, _HALO = 0, 1


def _segment(order: str, segment_seconds: int = SEGMENT_SECONDS):
    return F.floor(F.unix_seconds(F.col(order)) / segment_seconds)


def _segment_ranks(bars: DataFrame, key: str) -> DataFrame:
    """One row per (key, non-empty day): ``_seg`` and its 0-based ``_rank`` per key."""
    segs = bars.select(key, "_seg").distinct()
    w = Window.partitionBy(key).orderBy("_seg")
    return segs.withColumn("_rank", F.row_number().over(w) - 1)


def with_bar_halo(bars: DataFrame, depth: int, key: str = "symbol", order: str = "bar_start",
                  segment_seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Bars partitioned by (key, day) plus copies of the ``depth`` bars before each day.

    Every bar among the last ``depth`` of its day is copied into each of the
    next ``depth`` non-empty days of its key; together these hold the
    ``depth`` bars that precede any day, however sparse the days before it.
    Adds ``_seg`` and ``_role`` (0 own, 1 copy).
    """
    t = bars.withColumn("_seg", _segment(order, segment_seconds))
    ranks = _segment_ranks(t, key)
    newest = Window.partitionBy(key, "_seg").orderBy(F.col(order).desc())
    tails = t.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= depth).drop("_r")
    copies = (tails.join(ranks, [key, "_seg"])
              .withColumn("_to", F.explode(F.sequence(F.col("_rank") + 1, F.col("_rank") + depth)))
              .drop("_seg", "_rank")
              .join(ranks.withColumnRenamed("_rank", "_to"), [key, "_to"])
              .drop("_to"))
    return (t.withColumn("_role", F.lit(_OWN))
            .unionByName(copies.withColumn("_role", F.lit(_HALO))))


def bar_averages(bars: DataFrame, periods=BAR_PERIODS, key: str = "symbol", order: str = "bar_start",
                 price: str = "last", segment_seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Add ``maN``: mean of this close and up to N-1 closes before it.

    Windows run per (key, day) with the preceding bars copied in
    (``with_bar_halo``), so no task holds a key's whole history.
    """
    rows = with_bar_halo(bars, max(periods) - 1, key, order, segment_seconds)
    w = Window.partitionBy(key, "_seg").orderBy(order)
    rows = rows.withColumns({f"ma{n}": F.avg(price).over(w.rowsBetween(1 - n, 0)) for n in periods})
    return rows.where(F.col("_role") == _OWN).drop("_role", "_seg")


def with_previous_and_count(bars: DataFrame, key: str = "symbol", order: str = "bar_start",
                            value: str = "last", segment_seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Add ``_prev`` (the previous row's ``value``) and ``_count`` (running row count).

    Runs per (key, day); the last value and the row count of earlier days come
    from a per-day table with one row per key and day.
    """
    t = bars.withColumn("_seg", _segment(order, segment_seconds))
    per_day = t.groupBy(key, "_seg").agg(F.count(F.lit(1)).alias("_n"),
                                         F.max_by(F.col(value), F.col(order)).alias("_lastv"))
    earlier = Window.partitionBy(key).orderBy("_seg")
    per_day = per_day.select(
        key, "_seg",
        F.lag("_lastv").over(earlier).alias("_before_value"),
        F.coalesce(F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_before_count"),
    )
    w = Window.partitionBy(key, "_seg").orderBy(order)
    rn = F.row_number().over(w)
    rows = t.join(per_day, [key, "_seg"], "left")
    return rows.select(
        *[c for c in rows.columns if not c.startswith("_before")],
        F.when(rn == 1, F.col("_before_value")).otherwise(F.lag(value).over(w)).alias("_prev"),
        (F.col("_before_count") + rn).cast("bigint").alias("_count"),
    ).drop("_seg")


# The functions below run in Python workers; they only use pandas and their
# own arguments, so executors need nothing but pandas installed.

def _chain(periods, key: str):
    """Per key, the EMA value entering each day: E(next) = (1 - a)^m E + B."""
    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_seg", kind="stable").reset_index(drop=True)
        out = {key: pdf[key], "_seg": pdf["_seg"]}
        for n in periods:
            a = 2.0 / (n + 1.0)
            e = float(pdf["_x0"].iloc[0])
            entering = []
            for m, b in zip(pdf["_m"], pdf[f"_b{n}"]):
                entering.append(e)
                e = (1.0 - a) ** int(m) * e + float(b)
            out[f"_in{n}"] = entering
        return pd.DataFrame(out)

    return chain


def _apply_from(periods, order: str, price: str, columns: list[str]):
    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        closes = pdf[price].to_numpy(dtype="float64")
        for n in periods:
            a, e = 2.0 / (n + 1.0), float(pdf[f"_in{n}"].iloc[0])
            values = closes.copy()
            for i, x in enumerate(closes):
                e = e + a * (x - e)
                values[i] = e
            pdf[f"ema{n}"] = values
        return pdf[columns + [f"ema{n}" for n in periods]]

    return apply


def bar_emas(bars: DataFrame, periods=EMA_PERIODS, key: str = "symbol", order: str = "bar_start",
             price: str = "last", segment_seconds: int = SEGMENT_SECONDS) -> DataFrame:
    """Add ``emaN`` per bar: starts at the first close, then ``e + 2/(N+1) * (x - e)``.

    The recursion has no window form. It is an affine map per bar, so it is
    run as a segmented scan with Arrow-batched pandas functions: each (key,
    day) is folded from 0 into one map ``e -> (1 - a)^m e + B``; per key the
    small table of day maps is chained into the value entering each day; each
    day is then folded again from its entering value. No task holds more than
    one key-day of bars (at most 1,440).
    """
    columns = bars.columns
    # An explicit partition count keeps the pandas steps spread over every
    # core; adaptive execution would merge small shuffles into one task.
    cores = bars.sparkSession.sparkContext.defaultParallelism
    t = bars.withColumn("_seg", _segment(order, segment_seconds)).repartition(cores, key, "_seg")
    key_type = bars.schema[key].dataType
    # Each day's fold from 0 is a * sum(c^(m-1-j) * x_j) with c = 1 - a: weights
    # are at most 1, so the sum is a plain aggregate on the JVM.
    in_day = Window.partitionBy(key, "_seg").orderBy(order)
    maps = (t.select(key, "_seg", order, price)
            .withColumn("_j", F.row_number().over(in_day) - 1)
            .withColumn("_m", F.count(F.lit(1)).over(Window.partitionBy(key, "_seg")))
            .groupBy(key, "_seg")
            .agg(F.first("_m").cast("long").alias("_m"),
                 F.min_by(F.col(price), F.col(order)).alias("_x0"),
                 *[(F.sum(F.col(price) * F.pow(F.lit(1.0 - 2.0 / (n + 1.0)), F.col("_m") - 1 - F.col("_j")))
                    * F.lit(2.0 / (n + 1.0))).alias(f"_b{n}") for n in periods]))
    chain_schema = T.StructType([T.StructField(key, key_type), T.StructField("_seg", T.LongType()),
                                 *[T.StructField(f"_in{n}", T.DoubleType()) for n in periods]])
    entering = maps.repartition(cores, key).groupBy(key).applyInPandas(_chain(periods, key), chain_schema)
    out_schema = T.StructType(list(bars.schema.fields) + [T.StructField(f"ema{n}", T.DoubleType()) for n in periods])
    return (t.join(entering, [key, "_seg"])
            .groupBy(key, "_seg")
            .applyInPandas(_apply_from(periods, order, price, columns), out_schema))
