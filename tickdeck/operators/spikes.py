"""Stray prices: valid numbers, such as zeros, far from the prices around them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickdeck.operators.ordered import with_position

REACH = 10  # prices looked at on either side
SPREADS = 10.0  # how many times the usual distance a spike exceeds
SHARE = 0.01  # and which share of the typical price
BLOCK_PRICES = 4096


def _medians(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Median of the first ``counts`` values of each sorted row; of an even number, the mean of the middle two."""
    row = np.arange(len(values))
    return (values[row, (counts - 1) // 2] + values[row, counts // 2]) / 2


def _spikes_of_block(reach: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def find(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("_pos")
        last = block["last"].to_numpy()
        near = np.sort(np.lib.stride_tricks.sliding_window_view(np.pad(last, reach, constant_values=np.nan), 2 * reach + 1), axis=1)
        counts = (~np.isnan(near)).sum(axis=1)  # NaN stands for places beyond the ends and is sorted last
        typical = _medians(near, counts)
        spread = _medians(np.sort(np.abs(near - typical[:, None]), axis=1), counts)
        off = np.abs(last - typical)
        spike = (counts > reach) & (off > SPREADS * spread) & (off > SHARE * np.abs(typical))
        return block.loc[spike & (block["_shift"] == 0).to_numpy(), ["seq"]]
    return find


def price_spikes(clean: DataFrame, reach: int = REACH, block_prices: int = BLOCK_PRICES) -> DataFrame:
    """The ``seq`` of every clean tick whose price is a spike.

    A price is judged by the median of itself and up to ``reach`` prices on
    either side, and by the median distance from it. Symbols with no more than
    ``reach`` prices have no spikes. Each symbol's prices are cut into blocks of
    equal size that receive copies of their neighbours' edges, so a busy symbol
    is many tasks and a quiet one is not copied around.
    """
    prices = with_position(clean.where("last IS NOT NULL").select("symbol", "seq", "timestamp", "sec", "last"),
                           "symbol", "sec", "timestamp", "seq")
    place = F.pmod(F.col("_pos"), F.lit(block_prices))
    blocks = F.array_compact(F.array(F.lit(0), F.when(place < reach, F.lit(-1)), F.when(place >= block_prices - reach, F.lit(1))))
    rows = (prices.withColumn("_shift", F.explode(blocks))
            .withColumn("_block", F.floor(F.col("_pos") / block_prices) + F.col("_shift")))
    return (rows.select("symbol", "_block", "_shift", "_pos", "seq", "last").groupBy("symbol", "_block")
            .applyInPandas(_spikes_of_block(reach), "seq long"))
