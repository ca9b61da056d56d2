"""The dashboard's readings as a stream: closes, averages and counts are carried for each symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickdeck.plans.dashboard import panel
from tickdeck.streaming.arrivals import TickStream
from tickdeck.streaming.indicators import by_symbol
from tickdeck.streaming.symbols import BAR_STATE, SNAPSHOT_TYPES, final_bars


class DashboardSignals(TickStream):
    def computed(self, kept: DataFrame) -> DataFrame:
        return panel(by_symbol(kept, final_bars, SNAPSHOT_TYPES, BAR_STATE))
