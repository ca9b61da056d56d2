"""Quality rules learned as a decision list.

Texts are described by plain statistics: symbols, capitals, repeated lines and
passages, word lengths. From labelled documents, sequential covering learns
rules such as "symbols per character above 0.1 and words below 400": a rule
grows by the threshold that best separates poor texts from good ones, is pruned
on rows it did not grow on, and the next rule learns from what is left. The
list becomes one ordered conditional expression that Spark evaluates.

Everything runs as DataFrame functions and aggregates. The driver only sees
counts for each statistic and threshold, however many labelled rows there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdeck.llm.storage import read_documents, saved
from tickdeck.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8
# What rules may test, as expressions over the statistics of a text.
MEASURES = {
    "symbols_per_char": "n_symbols / greatest(word_chars, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "digits_per_char": "n_digits / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words": "cast(n_words as double)",
}
THRESHOLDS = 24
MOST_RULES, MOST_CONDITIONS = 12, 3
# A rule must be right on at least this share of the pruning rows that it rejects, and reject this many.
LEAST_PRECISION, LEAST_ROWS = 0.95, 5
FEWEST_WORDS, MOST_REPEATED_PERCENT = 20, 30


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _count(characters: str) -> Column:
    """How many characters of a class a text has."""
    return F.char_length(F.regexp_replace("text", f"[^{characters}]+", "")).cast("long")


def _covered(starts: Column) -> Column:
    """How many words lie in windows that begin at these positions, given in ascending order."""
    begin = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def add(so_far: Column, start: Column) -> Column:
        end = start + F.lit(WINDOW)
        return F.struct((so_far["n"] + end - F.greatest(start, so_far["end"])).alias("n"), end.alias("end"))

    return F.aggregate(starts, begin, add, lambda total: total["n"])


def _repeated(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that occur twice or more, given the words' hashes."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def positions(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(placed, lambda p: F.filter(p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"])))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    counted = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(positions(w))).otherwise(0))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every whole text, one row for each row of ``docs``.

    A null or blank text has zeros. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    trimmed = F.regexp_replace("text", f"^{SPACE}+|{SPACE}+$", "")
    words = F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(trimmed, f"{SPACE}+"), lambda w: F.xxhash64(w)))
    lines = F.transform(F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE[1:-1]}]")), lambda line: F.xxhash64(line))
    of_words = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
        _repeated(w).cast("long").alias("n_repeat_words")))
    of_lines = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return texts.select(
        "doc_id", of_words.alias("w"), of_lines.alias("x"),
        (F.char_length("text") - _count(SPACE[1:-1])).cast("long").alias("word_chars"), _count("#*$%&|<>").alias("n_symbols"),
        _count("A-Z").alias("n_capitals"), _count("!?").alias("n_marks"), _count("0-9").alias("n_digits"),
    ).select("doc_id", "w.*", "x.*", "word_chars", "n_symbols", "n_capitals", "n_marks", "n_digits")


@dataclass(frozen=True)
class Condition:
    """A measure above or at most a threshold."""

    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.6g}"

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [c.column() for c in rule])


def verdict(rules: list[Rule]) -> Column:
    """The list as one expression: false at the first rule that matches, true if none does."""
    found = F
    for rule in rules:
        found = found.when(matches(rule), False)
    return found.otherwise(True) if rules else F.lit(True)


def _gain(poor: float, good: float, all_poor: float, all_good: float) -> float:
    """What a condition tells: the poor rows it keeps times the bits by which they become purer."""
    if not poor:
        return 0.0
    return poor * (math.log2(poor / (poor + good)) - math.log2(all_poor / (all_poor + all_good)))


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that reject poor texts, from rows with statistics, ``doc_id`` and ``quality`` (0 poor, 1 good, null ignored).

    A third of the rows, picked by their id, prunes. Without rows of both kinds there are no rules.
    """
    rows = labelled.where(F.col("quality").isin(0, 1)).select(
        (F.col("quality") == 0).alias("poor"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grows"),
        *[F.expr(e).alias(m) for m, e in MEASURES.items()])
    rows = saved(rows, "labelled_statistics")
    shares = [k / THRESHOLDS for k in range(1, THRESHOLDS)]
    cuts = rows.groupBy("poor").agg(*[F.percentile_approx(m, shares, 1000).alias(m) for m in MEASURES]).collect()
    if len(cuts) < 2:
        return []
    edges = {}
    for m in MEASURES:  # halfway between values, so that a rule keeps its distance from both kinds
        values = sorted({v for r in cuts for v in r[m]})
        edges[m] = [(a + b) / 2 for a, b in zip(values, values[1:])] or values

    def place(measure: str) -> Column:
        """How many edges a row's value exceeds."""
        return F.size(F.filter(F.lit(edges[measure]), lambda e: F.col(measure) > e))

    places = [place(m).alias(m) for m in MEASURES]
    counts = saved(rows.select("poor", "grows", *places).groupBy("poor", "grows", *MEASURES).count(), "labelled_statistics")

    def holds(c: Condition) -> Column:
        edge = edges[c.measure].index(c.threshold)
        return F.col(c.measure) > edge if c.above else F.col(c.measure) <= edge

    def all_hold(rule) -> Column:
        return reduce(lambda a, b: a & b, [holds(c) for c in rule], F.lit(True))

    def best_condition(left: DataFrame, rule: list[Condition]) -> Condition | None:
        measures = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("place")) for m in MEASURES])).alias("m")
        found = (left.where(F.col("grows") & all_hold(rule)).select("poor", "count", measures)
                 .groupBy("m.measure", "m.place").agg(F.sum(F.when(F.col("poor"), F.col("count")).otherwise(0)), F.sum("count")).collect())
        best, most = None, 1e-9
        for m in MEASURES:
            own = {place: (poor, n - poor) for measure, place, poor, n in found if measure == m}
            all_poor, all_good = (sum(v[k] for v in own.values()) for k in (0, 1))
            if not all_poor or not all_good:
                return None
            poor = good = 0
            for place, edge in enumerate(edges[m]):
                poor, good = poor + own.get(place, (0, 0))[0], good + own.get(place, (0, 0))[1]
                for above, p, g in ((False, poor, good), (True, all_poor - poor, all_good - good)):
                    if (gain := _gain(p, g, all_poor, all_good)) > most:
                        best, most = Condition(m, above, edge), gain
        return best

    rules: list[Rule] = []
    left = counts
    while len(rules) < MOST_RULES:
        rule: list[Condition] = []
        while len(rule) < MOST_CONDITIONS and (condition := best_condition(left, rule)):
            rule.append(condition)
        if not rule:
            break
        cut = [F.sum(F.when(all_hold(rule[:k]) & (F.col("poor") == poor), F.col("count")).otherwise(0))
               for k in range(1, len(rule) + 1) for poor in (True, False)]
        held = [n or 0 for n in left.where(~F.col("grows")).agg(*cut).first()]
        worth = [((p - g) / max(1, p + g), p + g, k) for k, (p, g) in enumerate(zip(held[::2], held[1::2]), 1)]
        value, covered, length = max(worth, key=lambda w: (w[0], w[1]))
        if covered < LEAST_ROWS or (value + 1) / 2 < LEAST_PRECISION:
            break
        rules.append(tuple(rule[:length]))
        left = left.where(~all_hold(rule[:length]))
    return rules


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every stored document and whether it is kept.

    Texts that are very short or mostly repeat themselves always fail; the
    learned rules judge the others.
    """
    statistics = saved(text_statistics(read_documents(spark, tables_dir)), "text_statistics")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    rules = learn_rules(statistics.where(~failed).join(labels, "doc_id"))
    return statistics.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                             failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"))
