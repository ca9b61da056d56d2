"""Pack tokenized documents into training sequences of fixed length.

Best-fit decreasing: the longest piece comes first, and each goes into the open
sequence with the least room that still holds it. A segment tree over the
possible amounts of room finds that sequence in logarithmic time. Pieces of equal
length are interchangeable, so the plan is made from the number of pieces of each
length, which has at most as many rows as a sequence has tokens. Spark then numbers the
pieces of each length and looks up their places in the plan.
"""

from __future__ import annotations

import base64
import json
import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickdeck.llm.arrays import slices
from tickdeck.llm.storage import read_documents, saved, shared

CAPACITY = 1024
END_TOKEN = 2
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 400_000


class Words(dict):
    """Token ids, as little-endian 32-bit numbers, of words seen before; emptied when full."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self.encoding.encode_ordinary(word)
        ids = self[word] = struct.pack(f"<{len(found)}I", *found)
        return ids


@dataclass
class Vocabulary:
    ranks: bytes  # a line for each byte-level token: base64, then its id
    added: dict[str, int]  # ids of texts that are always one token, such as <|endoftext|>


def tokenizer(vocabulary: Vocabulary):
    """A function from text to token ids (bytes of 32-bit numbers) for a byte-level vocabulary.

    Added tokens cut a text first. No other token reaches from one word over a
    single space or line end into the next, so what lies between them is encoded
    word by word, and frequent words only once.
    """
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
    added = {token: struct.pack("<I", number) for token, number in vocabulary.added.items()}
    cuts = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
    words = Words(tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=table, special_tokens={}))
    other_space = re.compile(r"[^\S \n]")

    def encode(text: str) -> bytes:
        if any(token in text for token in added):
            return b"".join(added[part] if part in added else encode(part) for part in cuts.split(text))
        # White space of several characters can be one unit, but for two line ends before a word.
        if any(run in text for run in ("  ", " \n", "\n ", "\n\n\n", "\0")) or text.endswith("\n\n") or other_space.search(text):
            parts = re.split(r"(?<=\S)(?= \S)", text)
        else:
            parts = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
        return b"".join(map(words.__getitem__, parts))

    return encode


def pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """``doc_id, piece, start, length, ids``: every document's token ids and the end token, cut only if over ``capacity``.

    A cut document has pieces of ``capacity`` ids; its first piece has what is
    left over. ``ids`` are little-endian 32-bit numbers. A null or empty text
    has the end token alone. Other columns are ignored.
    """
    received = shared(docs.sparkSession, vocabulary)
    end = np.array([end_token], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(received())
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = (encode(text) if text else b"") + end
                count = len(ids) // 4
                cuts = [0, *range((count - 1) % capacity + 1, count + 1, capacity)]
                rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"])

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return own.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


class RoomTree:
    """Segment tree over amounts of room: which is the least, at least a given one, that some open sequence has?"""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)

    def add(self, room: int, count: int) -> None:
        at = room + self.size
        while at:
            self.open[at] += count
            at >>= 1

    def tightest(self, least: int) -> int | None:
        at = least + self.size
        if self.open[at]:
            return least
        while at > 1 and not (at % 2 == 0 and self.open[at + 1]):  # up to the first right neighbour that is not empty
            at >>= 1
        if at <= 1:
            return None
        at += 1
        while at < self.size:  # down to its leftmost open leaf
            at = 2 * at if self.open[2 * at] else 2 * at + 1
        return at - self.size


def best_fit(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for all pieces, given how many there are of each length, just as if they were placed one by one.

    Each row ``length, first, sequence, each, offset`` says: from the piece numbered
    ``first`` of this length on, ``each`` pieces go into every sequence from
    ``sequence`` on, beginning at ``offset``.
    """
    tree, groups, plan, sequences = RoomTree(capacity), [[] for _ in range(capacity + 1)], [], 0
    for length in sorted(counts, reverse=True):
        number, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, each = capacity, capacity // length
                start, count = sequences, -(-left // each)
                sequences += count
            else:
                start, count = groups[room].pop()
                tree.add(room, -count)
                each = room // length
            plan.append((length, number, start, each, capacity - room))
            full = min(count, left // each)
            rest = min(left - full * each, each) if full < count else 0
            for first, size, now in ((start, full, room - each * length), (start + full, int(rest > 0), room - rest * length),
                                     (start + full + (rest > 0), count - full - (rest > 0), room)):
                if size and now:
                    groups[now].append((first, size))
                    tree.add(now, size)
            number += full * each + rest
            left -= full * each + rest
    return plan


def pack(lengths: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The rows of a written table with ``length`` (1 to ``capacity``), with ``sequence_id`` and ``offset`` added.

    Columns of these names are replaced. Pieces of one length are numbered in
    runs dealt out by a hash, so no task holds all pieces of a frequent length.
    """
    spark = lengths.sparkSession
    deals = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = lengths.drop("sequence_id", "offset")
    dealt = own.withColumn("_deal", F.pmod(F.xxhash64(*own.columns), F.lit(deals)).cast("int"))
    counts = saved(dealt.groupBy("length", "_deal").agg(F.count("*").alias("count")), "packing")
    plan = best_fit({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}, capacity)
    rows = np.array(sorted(plan), np.int64).reshape(-1, 5)
    received = shared(spark, (rows, rows[:, 0] << 44 | rows[:, 1]))
    before = counts.select("length", "_deal", (F.sum("count").over(
        Window.partitionBy("length").orderBy("_deal")) - F.col("count")).alias("_before"))
    within = Window.partitionBy("length", "_deal").orderBy(*[c for c in own.columns if c != "length"])
    numbered = dealt.withColumn("_number", F.row_number().over(within) - 1).join(before, ["length", "_deal"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        rows, keys = received()
        for length, number in parts:
            length, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
            own = rows[np.searchsorted(keys, length << 44 | number, side="right") - 1]
            number = number - own[:, 1]
            yield pd.DataFrame({"sequence_id": own[:, 2] + number // own[:, 3], "offset": own[:, 4] + number % own[:, 3] * length})

    placed = numbered.withColumn("_place", place(F.col("length"), F.col("_before") + F.col("_number")))
    return placed.select(*own.columns, "_place.sequence_id", "_place.offset")


def packed_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """All documents' pieces with a checksum of their ids and their place in the sequences."""
    cut = pieces(docs, vocabulary).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(saved(cut, "packing"))


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """A file of ranks, and the added tokens from the tokenizer's JSON file beside it.

    By default these are the byte-level ones in the folder ``TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as ranks, open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as settings:
        return Vocabulary(ranks.read(), {token["content"]: token["id"] for token in json.load(settings)["added_tokens"]})


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return packed_documents(read_documents(spark, tables_dir), read_vocabulary())
