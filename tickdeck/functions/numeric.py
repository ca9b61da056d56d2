"""Numeric column rules: finiteness, gain/loss split and the RSI formula."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a finite double; false for NULL, NaN and the infinities."""
    c = _col(c)
    return F.coalesce(~F.isnan(c) & (F.abs(c) != F.lit(INF)), F.lit(False))


def finite_or_null(c) -> Column:
    """The value when finite, else NULL: NaN and infinities count as missing.

    Spark orders NaN above every number, so labels must apply this first.
    """
    c = _col(c).cast("double")
    return F.when(is_finite(c), c)


# A plain decimal number: optional sign, digits with an optional point, an
# optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def finite_from_text(raw) -> Column:
    """A finite double from JSON-ish text, else NULL (see ``finite_or_null``)."""
    t = F.trim(_col(raw))
    return finite_or_null(F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double")))


def gain_loss(delta) -> tuple[Column, Column]:
    """Split a price change into non-negative gain and loss.

    Both are 0 for a zero or NULL change, never NULL.
    """
    d = _col(delta)
    gain = F.when(d > 0, d).otherwise(F.lit(0.0))
    loss = F.when(d < 0, -d).otherwise(F.lit(0.0))
    return gain, loss


def rsi_from_means(avg_gain, avg_loss) -> Column:
    """Simple-mean RSI: 100 when the mean loss is 0, else 100 - 100 / (1 + g / l)."""
    g, l = _col(avg_gain), _col(avg_loss)
    return F.when(l == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / l)
    )


def clamp_rsi(rsi) -> Column:
    """RSI held to the 0..100 gauge; a missing (NULL, NaN, infinite) value reads 0."""
    return F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.coalesce(finite_or_null(rsi), F.lit(0.0))))


def pct_change(delta, previous) -> Column:
    """``delta / previous * 100``; NULL when previous is 0 or missing."""
    return F.try_divide(_col(delta), _col(previous)) * F.lit(100.0)


# Two numbers closer than this share of the larger magnitude differ by rounding only.
SAME_WITHIN = 1e-9


def settled(value, other) -> Column:
    """``value``, or ``other`` itself when both differ by rounding only."""
    v, o = _col(value), _col(other)
    return F.when(F.abs(v - o) < F.lit(SAME_WITHIN) * F.greatest(F.abs(v), F.abs(o)), o).otherwise(v)
