"""Live alerts on label changes: a third stream that reads the final bars of the second."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from tickdeck.functions.labels import steady_labels
from tickdeck.streaming.arrivals import TickStream
from tickdeck.streaming.indicators import by_symbol
from tickdeck.streaming.runner import stream_settings
from tickdeck.streaming.symbols import BAR_STATE, SNAPSHOT_TYPES, final_bars

WATCHED = ("rsi_zone", "trend", "signal")
ALERTS = "symbol string, timestamp timestamp, label string, old_value string, new_value string, held_bars long, last double"


def label_changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One row for each watched label that differs from the symbol's bar before; a first bar has none.

    The state holds each label's value and for how many bars it has stood.
    """
    values, held = state.get if state.exists else ([], [])
    alerts = []
    for bar in pd.concat(frames).sort_values("timestamp").itertuples():
        new = [getattr(bar, name) for name in WATCHED]
        if not values:
            values, held = new, [0] * len(new)
        changed = [old != now for old, now in zip(values, new)]
        alerts += [(key[0], bar.timestamp, name, old, now, n, bar.last)
                   for name, old, now, n, other in zip(WATCHED, values, new, held, changed) if other]
        values, held = new, [1 if other else n + 1 for n, other in zip(held, changed)]
    state.update((list(values), list(held)))
    if alerts:
        yield pd.DataFrame(alerts, columns=["symbol", "timestamp", "label", "old_value", "new_value", "held_bars", "last"])


class SignalAlerts(TickStream):
    """Bars become final in time order, and a run of this stream reads all that are new, so no bar is seen before an older one."""

    def computed(self, kept: DataFrame) -> DataFrame:
        return by_symbol(kept, final_bars, SNAPSHOT_TYPES, BAR_STATE)

    def drain(self, ends: bool = False) -> None:
        super().drain(ends)
        bars = self.spark.readStream.schema(SNAPSHOT_TYPES).parquet(f"{self.root}/out")
        labels = [label.alias(name) for name, label in steady_labels().items()]
        alerts = bars.select("symbol", "timestamp", "last", *labels).groupBy("symbol").applyInPandasWithState(
            label_changes, ALERTS, "labels array<string>, held array<long>", "append", "NoTimeout")
        writer = (alerts.writeStream.outputMode("append").option("checkpointLocation", f"{self.root}/alerts_checkpoint")
                  .trigger(availableNow=True).format("parquet"))
        with stream_settings(self.spark):
            query = writer.start(f"{self.root}/alerts")
        query.awaitTermination()

    def results(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/alerts")
