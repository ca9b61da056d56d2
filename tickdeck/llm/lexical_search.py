"""Ranked lexical search: the best documents for each of many stated queries.

Scores are whole numbers: a term's weight falls with the number of documents that
hold it, and its impact grows with its occurrences and shrinks with the length
of the document. Only terms of the queries matter, so a tile of documents is a
dense matrix of impacts over that compact vocabulary, and one matrix product
with the weights scores the tile for all queries at once.

Doubles hold whole numbers below 2^53 exactly. An impact is at most a million and
a weight at most 44,000, so a product over ``TERMS_PER_TILE`` terms stays below
that; wider vocabularies are multiplied tile by tile and added as integers.

Queries are taken in groups of bounded size, each against all documents in two
passes: one for the corpus statistics, one for the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickdeck.llm.arrays import slices, word_hashes
from tickdeck.llm.storage import read_documents, shared
from tickdeck.sources.tables import read_table

TOP = 10
TERMS_PER_TILE = 1 << 16
CELLS_PER_TILE = 1 << 20
# Characters of query text sent to all tasks at once.
GROUP_CHARS = 1 << 20
MOST_CANDIDATES = 1 << 16


class Queries:
    """A group of queries: ids, sorted term hashes, and which term belongs to which query."""

    def __init__(self, rows: list[tuple[int | None, str | None]]):
        self.ids = sorted({r[0] for r in rows}, key=lambda i: (i is not None, i))
        hashes, at = word_hashes(pa.array([r[1] for r in rows], pa.string()), fold_accents=False)
        self.terms, which = np.unique(hashes, return_inverse=True)
        number = {i: k for k, i in enumerate(self.ids)}
        owner = np.repeat([number[r[0]] for r in rows], np.diff(at)).astype(np.int64)
        self.asks = np.zeros((len(self.terms), len(self.ids)), bool)
        self.asks[which, owner] = True

    def tiles(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Successive documents: the first one's row, their lengths in terms, and the occurrences of each query term."""
        hashes, at = word_hashes(texts, fold_accents=False)
        lengths, width = np.diff(at), max(1, len(self.terms))
        found = np.searchsorted(self.terms, hashes)
        found[found == len(self.terms)] = 0
        known = self.terms[found] == hashes if len(self.terms) else np.zeros(len(hashes), bool)
        height = max(1, CELLS_PER_TILE // width)
        for row in range(0, len(texts), height):
            own, a, b = lengths[row : row + height], at[row], at[min(len(texts), row + height)]
            cells = np.repeat(np.arange(len(own)) * width, own)[known[a:b]] + found[a:b][known[a:b]]
            yield row, own, np.bincount(cells, minlength=len(own) * width).reshape(len(own), width)


class Ranking:
    """Weights and length norms of a corpus for a group of queries."""

    def __init__(self, queries: Queries, documents: int, terms: int, holding: np.ndarray):
        self.queries, self.documents, self.terms = queries, documents, terms
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding]
        self.weights = queries.asks * np.array(weights, np.float64)[:, None]

    def scores(self, lengths: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
        """Documents by queries, as exact integers."""
        norms = 10 + 90 * lengths.astype(np.int64) * self.documents // max(1, self.terms)
        doc, term = np.nonzero(occurrences)
        times = occurrences[doc, term]
        impacts = np.zeros(occurrences.shape)
        impacts[doc, term] = 1_000_000_000 * times // (1000 * times + 8 * norms[doc])
        total = np.zeros((len(lengths), len(self.queries.ids)), np.int64)
        for a in range(0, len(self.weights), TERMS_PER_TILE):
            tile = slice(a, a + TERMS_PER_TILE)
            total += (impacts[:, tile] @ self.weights[tile]).astype(np.int64)
        return total


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` highest scores of each query; of equal ones, those with the smaller doc_id."""
    order = np.lexsort((doc, -score, query))
    query, doc, score = query[order], doc[order], score[order]
    first = np.searchsorted(query, query)
    kept = np.arange(len(query)) - first < top
    return query[kept], doc[kept], score[kept]


def _statistics(docs: DataFrame, queries: Queries) -> Ranking:
    """One pass over all texts: how many have terms, how many terms they have, and how many hold each query term."""
    received = shared(docs.sparkSession, queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = received()
        held, documents, terms = np.zeros(len(own.terms), np.int64), 0, 0
        for part in slices(batches):
            for _, lengths, occurrences in own.tiles(part.column("text")):
                documents, terms = documents + int((lengths > 0).sum()), terms + int(lengths.sum())
                held += (occurrences > 0).sum(axis=0)[: len(held)]
        counts = np.concatenate([[documents, terms], held])
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(counts[some], pa.int64())], ["number", "n"])

    counts = np.zeros(len(queries.terms) + 2, np.int64)
    for number, n in docs.select("text").mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n")).collect():
        counts[number] = n
    return Ranking(queries, int(counts[0]), int(counts[1]), counts[2:])


def _candidates(docs: DataFrame, ranking: Ranking, top: int) -> DataFrame:
    """Each task's best documents for each query: ``item_id, doc_id, score``."""
    received = shared(docs.sparkSession, ranking)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = received()
        ids = own.queries.ids
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(ids), np.int64)  # a score below this cannot be among the best
        for part in slices(batches):
            doc_ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            for row, lengths, occurrences in own.queries.tiles(part.column("text")):
                scores = own.scores(lengths, occurrences)
                doc, query = np.nonzero(scores >= least)
                best = tuple(np.concatenate(pair) for pair in zip(best, (query, doc_ids[row + doc], scores[doc, query])))
                if len(best[0]) > MOST_CANDIDATES:
                    best = _best(*best, top)
                    full = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == top)
                    least[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        query, doc, score = _best(*best, top)
        yield pa.RecordBatch.from_arrays([pa.array([ids[q] for q in query], pa.int64()), pa.array(doc, pa.int64()),
                                          pa.array(score, pa.int64())], ["item_id", "doc_id", "score"])

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    return own.mapInArrow(search, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of ``docs`` for each item: ``item_id, rank, doc_id, score``.

    Equal scores are ordered by ``doc_id``; documents without any of an item's
    terms are left out. Null texts have no terms, documents without an id are
    counted but not ranked, repeated document rows are ranked one by one, and items
    with the same id are one item with the terms of all. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.char_length("text")), F.lit(0))).first()[0]
    groups = -(-size // GROUP_CHARS)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for group in range(groups):
        queries = Queries([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()])
        found = found.unionByName(_candidates(docs, _statistics(docs, queries), top))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best stored documents for every benchmark item."""
    return search(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
