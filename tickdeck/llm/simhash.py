"""Near-duplicate documents by SimHash, found through the codewords of a covering code.

A document's 64-bit fingerprint takes each bit by majority over the hashes of its
word shingles, so similar texts differ in few bits. Fingerprints that differ in
at most three bits are linked. Comparing all pairs is avoided like this: one
32-bit half of two linked fingerprints differs in at most one bit. The codewords
of a Hamming code on 32 bits serve as anchors: every half lies within distance 1
(the covering radius) of one. Each fingerprint is sent to all anchors within
radius plus 1, and only fingerprints at the same anchor are compared. A busy
anchor is split by the bits of the other half: of its four bytes, two linked
fingerprints share one at least.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickdeck.llm.arrays import slices
from tickdeck.llm.components import connected_components
from tickdeck.llm.storage import expect_long_texts, read_documents, saved

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BUSY_ANCHOR = 10_000
"""An anchor with more fingerprints than this is split."""


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text. Only A-Z are lower-cased and only ASCII white space
    separates words. Fewer words than a shingle form one; no word gives 0."""
    words = text.encode().lower().split()
    if len(words) > shingle_words:
        words = list(map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))))
    elif words:
        words = [b" ".join(words)]
    else:
        return 0
    hashes = np.fromiter(map(xxh64_intdigest, words, repeat(SEED)), np.uint64, len(words))
    set_in = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_in += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, simhash`` of every document, as a signed long; null text counts as empty. Other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            prints = [fingerprint(t or "", shingle_words) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "simhash"])

    expect_long_texts(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, simhash long")


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All codewords within distance 2 of either half: rows of ``prints`` and anchor numbers.

    A codeword is a half whose set bits' positions have exclusive or 0. The same
    sum over any other half names the bit to flip, or the pairs of bits.
    """
    rows, keys = [], []
    for half in range(2):
        part = (prints >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        total = np.zeros(len(part), np.uint64)
        for k in range(5):
            mask = np.uint64(sum(1 << p for p in range(32) if p >> k & 1))
            total |= (np.bitwise_count(part & mask).astype(np.uint64) & np.uint64(1)) << np.uint64(k)
        one = np.uint64(1)
        codeword = total == 0
        near = [(np.flatnonzero(codeword), part[codeword]), (np.arange(len(part)), part ^ (one << total))]
        for p in range(32):
            other = total ^ np.uint64(p)
            own = other > p
            near.append((np.flatnonzero(own & ~codeword), (part ^ (one << np.uint64(p)) ^ (one << other))[own & ~codeword]))
        for own, words in near:
            rows.append(own)
            keys.append(words | np.uint64(half << 32))
    return np.concatenate(rows), np.concatenate(keys)


def links_at_anchor(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all pairs within ``max_bits`` do, one for each fingerprint at most.

    A search from each fingerprint only looks at those not reached yet, so a
    dense group costs little more than its size.
    """
    links, left = [], prints
    while len(left):
        start, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= max_bits
            if near.any():
                links += [(start, x) for x in left[near]]
                queue += list(left[near])
                left = left[~near]
    return links


def _split_keys(anchor: Column, simhash: Column) -> Column:
    """Four keys of a fingerprint at a busy anchor, one for each byte of its other half, all apart from plain anchors."""
    other = F.when(anchor < 1 << 32, F.shiftrightunsigned(simhash, 32)).otherwise(simhash)
    return F.array(*[anchor.bitwiseOR(F.lit((1 + k) << 33)).bitwiseOR(
        F.shiftleft(F.shiftright(other, 8 * k).bitwiseAND(F.lit(0xFF).cast("long")), 36)) for k in range(4)])


def links_between(prints: DataFrame, max_bits: int = MAX_BITS, busy_anchor: int = BUSY_ANCHOR) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints (column ``simhash``) exactly as all pairs within ``max_bits`` (3 at most) do."""
    if not 0 <= max_bits <= 3:
        raise ValueError("anchors of this code reach fingerprints that differ in 3 bits at most")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("simhash").to_numpy().view(np.uint64)
            rows, keys = anchors(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(own[rows].view(np.int64))], ["anchor", "simhash"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = prints = np.zeros(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column("anchor").to_numpy().view(np.uint64)])
            prints = np.concatenate([prints, batch.column("simhash").to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            yield from found(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
        yield from found(keys, prints)

    def found(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
        sizes = np.diff(np.append(starts, len(keys)))
        pair = starts[sizes == 2]
        pair = pair[np.bitwise_count(prints[pair] ^ prints[pair + 1]) <= max_bits]
        links = [np.stack([prints[pair], prints[pair + 1]], axis=1)]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            if own := links_at_anchor(prints[start : start + size], max_bits):
                links.append(np.array(own, np.uint64))
        both = np.concatenate(links).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy())], ["a", "b"])

    sent = prints.select("simhash").mapInArrow(send, "anchor long, simhash long")
    busy = saved(sent.groupBy("anchor").count().where(F.col("count") > busy_anchor).select("anchor", F.lit(True).alias("busy")), "anchors")
    keys = F.when(F.col("busy"), _split_keys(F.col("anchor"), F.col("simhash"))).otherwise(F.array("anchor"))
    sent = sent.join(busy, "anchor", "left").select(F.explode(keys).alias("anchor"), "simhash")
    return sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, simhash, component_id``: the smallest ``doc_id`` that a chain of links reaches, for every document.

    Documents with equal fingerprints count once in the search, however many
    there are.
    """
    prints = saved(with_fingerprints(docs, shingle_words), "simhash")
    distinct = saved(prints.groupBy("simhash").agg(F.min("doc_id").alias("first")), "simhash")
    groups = connected_components(links_between(distinct, max_bits)).withColumnRenamed("node", "simhash")
    linked = saved(distinct.join(groups, "simhash"), "simhash")
    least = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = saved(linked.join(least, "component").select("simhash", "component_id"), "simhash")
    every = saved(distinct.join(named, "simhash", "left").select(
        "simhash", F.coalesce("component_id", "first").alias("component_id")), "simhash")
    return prints.join(every, "simhash").select("doc_id", "simhash", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest ``doc_id``.

    Of rows that repeat a ``doc_id`` one stays. Rows without a ``doc_id`` cannot
    be named by a group and all stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    copies = saved(groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max(F.col("doc_id") > F.col("component_id")).alias("copy"))
                   .filter("doc_id is not null and (copy or rows > 1)"), "simhash")
    kept = docs.join(copies.filter("copy").select("doc_id"), "doc_id", "left_anti")
    if not copies.filter("not copy").isEmpty():
        kept = kept.filter("doc_id is null").unionByName(kept.filter("doc_id is not null").dropDuplicates(["doc_id"]))
    return kept.select(docs.columns)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of all documents."""
    return near_duplicates(read_documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
