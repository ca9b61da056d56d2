"""tickdeck: market-tick analytics on Spark.

Parse exchange ticker feeds into typed ticks, compute per-symbol price changes,
trailing moving averages and RSI, close one-minute bars with simple and
exponential averages, label trend and trading bias, keep the latest value of
every symbol, and run the same logic on Structured Streaming inputs.

Sub-packages:

- ``sources``: readers for stored tables, raw feed lines and stream replays.
- ``functions``: column expressions (NaN rules, labels, text formats).
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: complete jobs of ``(spark, tables_dir)`` that read the stored
  tables and return (and where needed write) their results.
- ``streaming``: micro-batch jobs with checkpointed, epoch-versioned state.
"""

__version__ = "0.1.0"
