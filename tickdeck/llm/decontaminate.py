"""Find benchmark items inside documents, however long the documents are.

An item is found if a document holds at least 80% of its five-word shingles. In
scripts without spaces, every character counts as a word. An item of fewer than
five words has all its words in a row as its only shingle. If
so, at most a fifth of the item's shingles are missing, and one of its smallest
shingle hashes must be in the document as soon as there are more of them than may
be missing. Items are therefore partitioned by size, and each partition has its
own number of minimum hashes. A document is a candidate for the items whose
minimum hashes it contains, and the exact containment decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdeck.llm.arrays import _mixed, slices, word_hashes
from tickdeck.llm.storage import read_documents, saved, shared
from tickdeck.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
FILTER_BITS = 24
"""The filter sent to every task has 2^24 bits (2 MB), whatever the number of items."""


def shingle_hashes(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the number of the text each is from."""
    starts = np.arange(max(0, len(words) - size + 1))
    text = np.searchsorted(at, starts, side="right") - 1
    own = np.flatnonzero(starts + size <= at[text + 1]) if len(starts) else starts
    total = np.zeros(len(own), np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[own + k]
    return _mixed(total), text[own]


def item_shingles(items: DataFrame, containment: float = CONTAINMENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """``item_id, shingle, n_shingles, is_minimum, n_words``: the distinct shingles of every item, its minimum hashes marked.

    Items of 2^k to 2^(k+1)-1 shingles form a partition and keep as many
    minimum hashes as its largest item needs. Shingles have ``size`` words, or all
    words of a shorter item. An item without any word is never found.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, at = word_hashes(part.column("text"), split_unspaced=True)
            lengths = np.minimum(np.diff(at), size)
            found = [(h[own], t[own]) for n in range(1, size + 1) for h, t in [shingle_hashes(words, at, n)] for own in [lengths[t] == n]]
            hashes, text = (np.concatenate(c) for c in zip(*found))
            ids, rows = part.column("item_id").to_numpy(zero_copy_only=False), []
            for k in np.unique(text):
                own = np.unique(hashes[text == k])
                largest = (1 << int(len(own)).bit_length()) - 1
                minima = int((1 - containment) * largest + 1e-9) + 1
                rows.append((np.full(len(own), ids[k]), own.view(np.int64), np.full(len(own), len(own)), np.arange(len(own)) < minima,
                             np.full(len(own), lengths[k])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)],
                                                 ["item_id", "shingle", "n_shingles", "is_minimum", "n_words"])

    own = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("item_id is not null")
    return own.mapInArrow(run, "item_id long, shingle long, n_shingles long, is_minimum boolean, n_words long")


def hash_filter(shingles: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit for each possible value of a hash's first ``bits`` bits, set if some shingle has it."""
    place = F.shiftrightunsigned("shingle", 64 - bits)
    words = shingles.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(shingle, {64 - bits}) & 63 as int))")).alias("bits")).toPandas()
    out = np.zeros(1 << (bits - 6), np.uint64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def passes(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = np.uint64(64 - (len(marks).bit_length() + 5))
    place = hashes >> bits
    return (marks[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def find_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, item_id, containment`` for every document that holds at least that share of an item's shingles.

    Whole texts are searched. Null and empty texts hold nothing. Equal items are
    each reported, equal rows of ``items`` once. Rows of ``docs`` with the same
    ``doc_id`` are one document. Other columns are ignored.
    """
    shingles = saved(item_shingles(items, containment, size).groupBy("item_id", "shingle").agg(
        F.max("n_shingles").alias("n_shingles"), F.max("is_minimum").alias("is_minimum"), F.max("n_words").alias("n_words")), "items")
    sizes = [r["n_words"] for r in shingles.select("n_words").distinct().collect()] or [size]
    received = shared(docs.sparkSession, (hash_filter(shingles), hash_filter(shingles.filter("is_minimum"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        any_shingle, minimum = received()
        for part in slices(batches):
            words, at = word_hashes(part.column("text"), split_unspaced=True)
            near = [(h[own], t[own]) for n in sizes for h, t in [shingle_hashes(words, at, n)] for own in [passes(any_shingle, h)]]
            hashes, text = (np.concatenate(c) for c in zip(*near))
            candidates = np.zeros(part.num_rows, bool)
            candidates[text[passes(minimum, hashes)]] = True
            own = candidates[text]
            order = np.lexsort((hashes[own], text[own]))
            hashes, text = hashes[own][order], text[own][order]
            first = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(hashes)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(text[first])), pa.array(hashes[first].view(np.int64))], ["doc_id", "shingle"])

    hits = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, shingle long")
    return (hits.join(shingles, "shingle").groupBy("doc_id", "item_id")
            .agg(F.count_distinct("shingle").alias("held"), F.max("n_shingles").alias("n"), F.max("is_minimum").alias("candidate"))
            .filter(F.col("candidate") & (F.col("held") >= F.lit(containment) * F.col("n") - 1e-9))
            .select("doc_id", "item_id", (F.col("held") / F.col("n")).alias("containment")))


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold any of the items."""
    found = saved(find_items(docs, items).select("doc_id").distinct(), "items")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_items(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
