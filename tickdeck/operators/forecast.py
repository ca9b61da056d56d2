"""Forecast of a symbol's next price change, learned from its last few moves.

Prices that moved within a few seconds tend to bounce back, moves of the last
minutes tend to go on, and old ones say little. So each recent move, measured
against the symbol's usual one, is a feature once for every time scale, fading
with its age. A logistic regression weighs them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickdeck.operators.ordered import with_position

MOVES = 3  # moves that are features: from each of the last prices to the current one
USUAL_MOVES = 8  # steps between prices that tell how far the symbol usually moves
FADING_SECONDS = (2, 5, 10, 20, 60, 180)
BLOCK_PRICES = 4096
SURE = 0.999  # no forecast is surer than this
PENALTY = 30.0  # how many ticks' worth of evidence large weights need


def _features(recent: Column) -> Column:
    """Features from an array of ``last, us``, the current price first; a missing earlier price gives zeros."""
    now = recent[0]
    steps = F.transform(F.sequence(F.lit(1), F.size(recent) - 1), lambda i: F.abs(F.get(recent, i)["last"] - F.get(recent, i - 1)["last"]))
    middle = F.element_at(F.array_sort(steps), F.floor(F.size(steps) / 2).cast("int") + 1)
    usual = F.when(F.size(recent) > 1, F.greatest(middle, F.abs(now["last"]) * 1e-5))
    out = []
    for k in range(1, MOVES + 1):
        before = F.get(recent, F.lit(k))
        move = F.tanh((now["last"] - before["last"]) / F.nullif(usual, F.lit(0.0)) / 2)
        age = (now["us"] - before["us"]) / 1_000_000
        out += [F.coalesce(x, F.lit(0.0)) for x in (move, *[move * F.exp(-age / s) for s in FADING_SECONDS])]
    return F.array(*out)


def with_next_change(clean: DataFrame, block_prices: int = BLOCK_PRICES) -> DataFrame:
    """``seq, symbol, timestamp, features, up, changed_at`` of each clean tick with a price.

    ``up`` tells whether the symbol's next different price is higher, and
    ``changed_at`` when it came; both are NULL where none came. Features use
    the tick and earlier ones only. Each symbol's prices are cut into blocks of
    equal size. A block receives copies of the few prices before it, and the
    first change after it comes from a table with one row for each block.
    """
    prices = with_position(clean.where("last IS NOT NULL").select("symbol", "seq", "timestamp", "sec", "last"),
                           "symbol", "sec", "timestamp", "seq")
    edge = F.pmod(F.col("_pos"), F.lit(block_prices)) >= block_prices - USUAL_MOVES
    rows = (prices.withColumn("_copy", F.explode(F.when(edge, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
            .withColumn("_block", F.floor(F.col("_pos") / block_prices) + F.col("_copy")))
    block = Window.partitionBy("symbol", "_block")
    price = F.struct("last", F.unix_micros("timestamp").alias("us"))
    rows = rows.withColumn("_recent", F.reverse(F.collect_list(price).over(block.orderBy("_pos").rowsBetween(-USUAL_MOVES, 0))))
    rows = rows.where("_copy = 0").withColumn(
        "_change", F.when(F.col("last") != F.get("_recent", F.lit(1))["last"], F.struct("_pos", "last", "timestamp")))
    from_end = Window.orderBy(F.desc("_block")).partitionBy("symbol").rowsBetween(Window.unboundedPreceding, -1)
    later = rows.groupBy("symbol", "_block").agg(F.min("_change").alias("_first")).select(
        "symbol", "_block", F.last("_first", ignorenulls=True).over(from_end).alias("_later"))
    backwards = block.orderBy(F.desc("_pos")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_next", F.last("_change", ignorenulls=True).over(backwards)).join(later, ["symbol", "_block"])
    following = F.coalesce("_next", "_later")
    return rows.select("seq", "symbol", "timestamp", _features(F.col("_recent")).alias("features"),
                       (following["last"] > F.col("last")).alias("up"), following["timestamp"].alias("changed_at"))


def time_of_share(rows: DataFrame, numerator: int, denominator: int, ts: str = "timestamp") -> int | None:
    """The earliest time, in microseconds, with at least that share of the rows at or before it; None without rows.

    Found by counting rows by day, then by second of that day, then by microsecond of that second.
    """
    times = rows.select(F.unix_micros(ts).alias("us")).where("us IS NOT NULL")
    left = -(-times.count() * numerator // denominator)
    if not left:
        return None
    for width in (86_400_000_000, 1_000_000, 1):
        counts = times.groupBy(F.floor(F.col("us") / width).alias("part")).count()
        total = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0))
        part, count, total = counts.withColumn("total", total).where(F.col("total") >= left).orderBy("part").first()
        left -= total - count
        times = times.where((F.col("us") >= part * width) & (F.col("us") < (part + 1) * width))
    return part


@dataclass
class Forecast:
    """A trained forecast. ``share`` is how many of the training ticks went up; ``model`` is None if all or none did."""

    share: float
    model: LogisticRegressionModel | None

    def with_chance(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``p_up``, the chance that the next different price is higher."""
        if self.model is None:
            return rows.withColumn("p_up", self._bounded(F.lit(self.share)))
        scored = self.model.transform(rows.withColumn("_vector", array_to_vector("features")))
        return scored.withColumn("p_up", self._bounded(vector_to_array("_chance")[1])).select(*rows.columns, "p_up")

    @staticmethod
    def _bounded(chance: Column) -> Column:
        return F.least(F.greatest(chance, F.lit(1 - SURE)), F.lit(SURE))

    def losses(self, scored: DataFrame) -> DataFrame:
        """One row: how many ticks were forecast, the mean log loss, and that of always giving ``share``."""
        def loss(chance: Column) -> Column:
            return F.avg(-F.ln(F.when(F.col("up"), chance).otherwise(1 - chance)))

        return scored.agg(F.count("*").alias("ticks"), loss(F.col("p_up")).alias("log_loss"),
                          loss(self._bounded(F.lit(self.share))).alias("log_loss_of_share"))


def train(rows: DataFrame) -> Forecast:
    """Learn from ``features`` and ``up``; without rows every forecast is one half."""
    ticks, ups = rows.agg(F.count("*"), F.count_if("up")).first()
    if ups in (0, ticks):
        return Forecast(ups / ticks if ticks else 0.5, None)
    learner = LogisticRegression(featuresCol="_vector", labelCol="_label", probabilityCol="_chance", predictionCol="_called",
                                 rawPredictionCol="_raw", regParam=PENALTY / ticks, maxIter=50)
    return Forecast(ups / ticks, learner.fit(rows.select(array_to_vector("features").alias("_vector"), F.col("up").cast("double").alias("_label"))))
