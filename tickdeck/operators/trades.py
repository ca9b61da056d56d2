"""What following buy and sell signals would have earned, at quoted prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickdeck.functions.labels import SIGNAL_BUY, SIGNAL_SELL
from tickdeck.operators.bars import with_previous_and_count
from tickdeck.operators.latest import latest_by
from tickdeck.operators.quotes import usable_quote


def signal_trades(bars: DataFrame) -> DataFrame:
    """Every purchase of each symbol and the sale that ended it.

    ``bars`` has ``symbol, timestamp, signal, bid, ask``. A symbol is held or
    not: the first buy signal after a sale buys at the ask, the first sell signal
    after that sells at the bid. Only bars with the price that their signal needs
    count, so the last one that counts tells whether the symbol is held. What
    precedes a bar is looked up by day, never over a symbol's whole history.
    """
    buys = (F.col("signal") == SIGNAL_BUY[0]) & usable_quote("ask")
    sells = (F.col("signal") == SIGNAL_SELL[0]) & usable_quote("bid")
    acts = bars.where(buys | sells).select("symbol", "timestamp", buys.alias("buys"), F.when(buys, F.col("ask")).otherwise(F.col("bid")).alias("price"))
    turns = with_previous_and_count(acts, "symbol", "timestamp", "buys").where(
        F.col("buys") != F.coalesce("_prev", F.lit(False))).drop("_prev", "_count")
    turns = turns.withColumn("act", F.struct("timestamp", "price"))
    sold = with_previous_and_count(turns, "symbol", "timestamp", "act").where("NOT buys").select(
        "symbol", F.col("_prev").alias("bought"), F.col("act").alias("sold"))
    held = latest_by(turns, "symbol", ["timestamp"]).where("buys").select("symbol", F.col("act").alias("bought"))
    return sold.unionByName(held, allowMissingColumns=True).select(
        "symbol", F.col("bought.timestamp").alias("bought_at"), F.col("bought.price").alias("buy_price"),
        F.col("sold.timestamp").alias("sold_at"), F.col("sold.price").alias("sell_price"),
        ((F.col("sold.price") - F.col("bought.price")) / F.col("bought.price") * 100).alias("return_pct"))
