"""The live indicator job: every kept tick with its indicators, written once, when final."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickdeck.schema import INDICATOR_COLUMNS, TICK_FIELDS
from tickdeck.streaming.arrivals import TickStream
from tickdeck.streaming.symbols import CARRIED, TICK_STATE, WHOLE_TICK, final_ticks


def by_symbol(kept: DataFrame, step, types: str, state: str, key: str = "seq", carried: tuple = ()) -> DataFrame:
    """Run ``step`` on each symbol's ticks and state; ``key`` orders ticks of equal time, ``carried`` columns come along."""
    ticks = kept.select("symbol", F.col(key).alias("seq"), F.unix_micros("timestamp").alias("at"), "last", *carried,
                        "final_until", "timestamp")
    return ticks.groupBy("symbol").applyInPandasWithState(step, types, state, "append", "EventTimeTimeout")


def stream_indicators(kept: DataFrame, key: str = "seq") -> DataFrame:
    """Indicator rows of a stream of ticks with a watermark."""
    types = ", ".join(["symbol string", *[f"{c} {kind}" for c, kind in WHOLE_TICK.items()], *[f"{c} double" for c in INDICATOR_COLUMNS]])
    bits = {c: F.lit(1 << n) for n, c in enumerate(CARRIED)}
    nans = reduce(lambda a, b: a + b, [F.when(F.isnan(c), bit).otherwise(0) for c, bit in bits.items()]).cast("long")
    rows = by_symbol(kept, final_ticks, types, TICK_STATE, key, (*CARRIED, nans.alias("nans")))
    fields = {c: F.when(F.col("nans").bitwiseAND(bit) != 0, float("nan")).otherwise(F.col(c)) for c, bit in bits.items()}
    rows = rows.withColumns({**fields, "timestamp": F.timestamp_micros("at")})
    return rows.withColumnRenamed("seq", key).select(key, *TICK_FIELDS, *INDICATOR_COLUMNS)


class LiveIndicators(TickStream):
    def computed(self, kept: DataFrame) -> DataFrame:
        return stream_indicators(kept)
