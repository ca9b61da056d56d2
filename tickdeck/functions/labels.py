"""Dashboard labels: RSI zone, EMA gap, trend stack and trading bias.

Every input is first read through ``finite_or_null``: NULL, NaN and the
infinities are missing, and a missing input gives the "no data" label rather
than a comparison result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickdeck.functions.numeric import finite_or_null, settled

# Label texts shown by the dashboard.
NO_DATA = "NO DATA"
OVERBOUGHT = "OVERBOUGHT"
OVERSOLD = "OVERSOLD"
NEUTRAL = "NEUTRAL"

TREND_MISSING = ("--", "Waiting for valid MA/EMA values")
TREND_BULLISH = ("BULLISH STACK", "Last > MA5 > MA10 and EMA5 > EMA10")
TREND_BEARISH = ("BEARISH STACK", "Last < MA5 < MA10 and EMA5 < EMA10")
TREND_MIXED = ("MIXED", "Indicators are crossing or diverging")

SIGNAL_MISSING = ("--", "Signal unavailable (insufficient data)")
SIGNAL_BUY = ("BUY BIAS", "Price above trend while RSI is low")
SIGNAL_SELL = ("SELL BIAS", "Price below trend while RSI is high")
SIGNAL_HOLD = ("HOLD", "No strong directional confluence")

# RSI thresholds: zone bounds (inclusive) and signal bounds (strict).
OVERBOUGHT_AT = 70.0
OVERSOLD_AT = 30.0
BUY_RSI_BELOW = 35.0
SELL_RSI_ABOVE = 65.0


def rsi_zone(rsi) -> Column:
    """OVERBOUGHT at >= 70, OVERSOLD at <= 30, NEUTRAL between, NO DATA if missing."""
    r = finite_or_null(rsi)
    return (
        F.when(r.isNull(), F.lit(NO_DATA))
        .when(r >= OVERBOUGHT_AT, F.lit(OVERBOUGHT))
        .when(r <= OVERSOLD_AT, F.lit(OVERSOLD))
        .otherwise(F.lit(NEUTRAL))
    )


def indicator_gap(last, ema) -> tuple[Column, Column]:
    """``last - ema`` and whether it is >= 0; both NULL if either is missing."""
    gap = finite_or_null(last) - finite_or_null(ema)
    return gap, gap >= 0


def trend(last, ma5, ma10, ema5, ema10) -> Column:
    """Trend stack as ``struct(trend, reason, up)``; strict comparisons."""
    l, m5, m10, e5, e10 = (finite_or_null(c) for c in (last, ma5, ma10, ema5, ema10))
    missing = l.isNull() | m5.isNull() | m10.isNull() | e5.isNull() | e10.isNull()
    bullish = (l > m5) & (m5 > m10) & (e5 > e10)
    bearish = (l < m5) & (m5 < m10) & (e5 < e10)

    def pick(i):
        return (
            F.when(missing, F.lit(TREND_MISSING[i]))
            .when(bullish, F.lit(TREND_BULLISH[i]))
            .when(bearish, F.lit(TREND_BEARISH[i]))
            .otherwise(F.lit(TREND_MIXED[i]))
        )

    up = F.when(missing, F.lit(None).cast("boolean")).when(bullish, F.lit(True)).when(bearish, F.lit(False))
    return F.struct(pick(0).alias("trend"), pick(1).alias("reason"), up.alias("up"))


def signal(last, ma5, ema5, rsi) -> Column:
    """Trading bias as ``struct(signal, reason, dir)``; RSI 35 and 65 give HOLD."""
    l, m, e, r = (finite_or_null(c) for c in (last, ma5, ema5, rsi))
    missing = l.isNull() | m.isNull() | e.isNull() | r.isNull()
    buy = (l > m) & (l > e) & (r < BUY_RSI_BELOW)
    sell = (l < m) & (l < e) & (r > SELL_RSI_ABOVE)

    def pick(i):
        return (
            F.when(missing, F.lit(SIGNAL_MISSING[i]))
            .when(buy, F.lit(SIGNAL_BUY[i]))
            .when(sell, F.lit(SIGNAL_SELL[i]))
            .otherwise(F.lit(SIGNAL_HOLD[i]))
        )

    direction = F.when(missing, F.lit(None).cast("string")).when(buy, F.lit("up")).when(sell, F.lit("down"))
    return F.struct(pick(0).alias("signal"), pick(1).alias("reason"), direction.alias("dir"))


def steady_labels(last="last", ma5="ma5", ma10="ma10", ema5="ema5", ema10="ema10", rsi="rsi") -> dict[str, Column]:
    """``rsi_zone``, ``trend`` and ``signal``, where values that differ by rounding only count as equal.

    For what acts on a label, such as an alert or a trade: noise in the last digit must not set one off.
    """
    m5 = settled(ma5, last)
    zone, bias = F.col(rsi), F.col(rsi)
    for bound in (OVERSOLD_AT, OVERBOUGHT_AT):
        zone = settled(zone, F.lit(bound))
    for bound in (BUY_RSI_BELOW, SELL_RSI_ABOVE):
        bias = settled(bias, F.lit(bound))
    return {"rsi_zone": rsi_zone(zone), "trend": trend(last, m5, settled(ma10, m5), ema5, settled(ema10, ema5))["trend"],
            "signal": signal(last, m5, settled(ema5, last), bias)["signal"]}
