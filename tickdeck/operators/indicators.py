"""Per-tick indicators: price change, trailing means and the simple-mean RSI.

Semantics, per symbol with ticks ordered by (timestamp, seq):

- ``delta_last`` is ``last`` minus the previous tick's ``last``, however old;
  NULL on the first tick or when either price is NULL.
- ``gain``/``loss`` split the change; a NULL change gives 0 and 0.
- Frame F(n) holds the ticks whose whole epoch second lies in
  ``[sec - n, sec]``, later ticks of the same second included.
- ``ma30s``, ``ma1m``, ``ma3m`` are means of non-NULL ``last`` over F(30),
  F(60) and F(120) (``ma3m`` spans 120 seconds).
- ``rsi1m`` uses the means of gain and loss over every tick of F(60).

Computed with one exchange on ``(symbol, time bucket)`` and one sort that both
the ``lag`` and the range frames share (see ``tickdeck.operators.ordered``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickdeck.functions.numeric import gain_loss, rsi_from_means
from tickdeck.operators.ordered import DEFAULT_BUCKET_SECONDS, own_rows, with_lookback
from tickdeck.schema import INDICATOR_COLUMNS, TICK_FIELDS

MOVING_AVERAGE_FRAMES = {"ma30s": 30, "ma1m": 60, "ma3m": 120}
RSI_SECONDS = 60


def _windows(key: str, sec: str, ts: str, seq: str):
    part = [key, "_bucket"]
    ordered = Window.partitionBy(*part).orderBy(sec, ts, seq)

    def trailing(n):
        return Window.partitionBy(*part).orderBy(sec).rangeBetween(-n, 0)

    return ordered, trailing


def price_delta(clean: DataFrame, key: str = "symbol", ts: str = "timestamp", seq: str = "seq",
                price: str = "last", sec: str = "sec",
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``delta_last``: change from the symbol's previous tick, however old."""
    rows = with_lookback(clean, key, sec, ts, seq, [price], bucket_seconds, halo=0)
    ordered, _ = _windows(key, sec, ts, seq)
    out = rows.withColumn("delta_last", F.col(price) - F.lag(price).over(ordered))
    return own_rows(out)


def tick_indicators(clean: DataFrame, key: str = "symbol", ts: str = "timestamp", seq: str = "seq",
                    price: str = "last", sec: str = "sec",
                    frames: dict[str, int] | None = None, rsi_seconds: int = RSI_SECONDS,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add delta_last, gain, loss, the trailing means, avg_gain_1m, avg_loss_1m, rsi1m.

    ``clean`` must come from ``clean_ticks`` (or have its columns, ``sec``
    included). Frame lengths are parameters; the halo covers the longest.
    """
    frames = dict(MOVING_AVERAGE_FRAMES if frames is None else frames)
    halo = max([rsi_seconds, *frames.values()])
    rows = with_lookback(clean, key, sec, ts, seq, [price], bucket_seconds, halo=halo)
    ordered, trailing = _windows(key, sec, ts, seq)
    delta = F.col(price) - F.lag(price).over(ordered)
    gain, loss = gain_loss("delta_last")
    out = (
        rows.withColumn("delta_last", delta)
        .withColumn("gain", gain)
        .withColumn("loss", loss)
    )
    aggs = {name: F.avg(price).over(trailing(n)) for name, n in frames.items()}
    aggs["avg_gain_1m"] = F.avg("gain").over(trailing(rsi_seconds))
    aggs["avg_loss_1m"] = F.avg("loss").over(trailing(rsi_seconds))
    out = out.withColumns(aggs).withColumn("rsi1m", rsi_from_means("avg_gain_1m", "avg_loss_1m"))
    return own_rows(out)


def moving_averages(clean: DataFrame, frames: dict[str, int] | None = None, **options) -> DataFrame:
    """Add only the trailing means (``ma30s``, ``ma1m``, ``ma3m`` by default)."""
    frames = dict(MOVING_AVERAGE_FRAMES if frames is None else frames)
    out = tick_indicators(clean, frames=frames, **options)
    return out.select(*clean.columns, *frames)


def average_gain_loss(clean: DataFrame, seconds: int = RSI_SECONDS, **options) -> DataFrame:
    """Add ``delta_last``, ``gain``, ``loss`` and their trailing means ``avg_gain_1m``, ``avg_loss_1m``."""
    out = tick_indicators(clean, frames={}, rsi_seconds=seconds, **options)
    return out.select(*clean.columns, "delta_last", "gain", "loss", "avg_gain_1m", "avg_loss_1m")


def rsi(clean: DataFrame, seconds: int = RSI_SECONDS, **options) -> DataFrame:
    """Add ``rsi1m``: 100 when the mean loss is 0, else 100 - 100 / (1 + gain / loss)."""
    out = tick_indicators(clean, frames={}, rsi_seconds=seconds, **options)
    return out.select(*clean.columns, "avg_gain_1m", "avg_loss_1m", "rsi1m")


def select_indicators(rows: DataFrame) -> DataFrame:
    """The published indicator row: the 13 tick fields and ma30s, ma1m, ma3m, rsi1m."""
    return rows.select(*TICK_FIELDS, *INDICATOR_COLUMNS)
