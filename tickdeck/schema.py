"""Fixed schemas of the tick data model.

A tick carries 13 fields as the exchange sends them. Only ``last`` and
``timestamp`` feed calculations; ``symbol`` keys every per-symbol operation.
The 24-hour figures (volume, vwap, low, high, change) pass through untouched.
"""

from pyspark.sql import types as T

# The eleven double fields of a tick, in feed order.
TICK_DOUBLES = [
    "bid", "bid_qty", "ask", "ask_qty", "last", "volume", "vwap",
    "low", "high", "change", "change_pct",
]

# The 13 tick fields, in feed order.
TICK_FIELDS = ["symbol", *TICK_DOUBLES, "timestamp"]

TICK_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType())]
    + [T.StructField(name, T.DoubleType()) for name in TICK_DOUBLES]
    + [T.StructField("timestamp", T.TimestampType())]
)

# Indicator columns appended to a tick by the live indicator job.
INDICATOR_COLUMNS = ["ma30s", "ma1m", "ma3m", "rsi1m"]

# seq, the 13 tick fields and the four indicators.
INDICATOR_ROW = ["seq", *TICK_FIELDS, *INDICATOR_COLUMNS]
