"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into phrases: each is the shortest run of pieces not yet in the
text's dictionary (LZ78). Pieces are words, or single characters in scripts that
write no spaces. Texts that compress well together share many phrases. A
fingerprint holds the smallest hashes of the phrase set, and two fingerprints
estimate the share of phrases that their texts have in common.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tickdeck.llm.arrays import slices
from tickdeck.llm.storage import expect_long_texts, read_documents

PIECES = re.compile(r"[\u2e80-\uffff]|[^\s\u2e80-\uffff]{1,12}\s?|\s")
HASHES = 64
"""Smallest phrase hashes kept: likeness has a standard error of at most 0.07, and is exact for texts with fewer phrases."""

EDITED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])
SPARK_TYPES = {pa.int64(): "long", pa.string(): "string", pa.float64(): "double"}


def phrases(text: str) -> set[str]:
    """The LZ78 dictionary of a text: each phrase is a known one (or nothing) and the piece that made it new."""
    seen: set[str] = set()
    current = ""
    for piece in PIECES.findall(text):
        current += piece
        if current not in seen:
            seen.add(current)
            current = ""
    return seen


def fingerprint(text: str, size: int = HASHES) -> list[int]:
    """The ``size`` smallest 32-bit hashes of the phrases of a whole text, ascending; none for an empty text."""
    return sorted(set(map(xxh32_intdigest, phrases(text))))[:size]


def likeness(a: list[int], b: list[int], size: int = HASHES) -> float:
    """Estimated share of common phrases, 0 to 1; two empty texts are alike."""
    either = sorted({*a, *b})[:size]
    return len({*a}.intersection(b).intersection(either)) / len(either) if either else 1.0


def as_text(hashes: list[int]) -> str:
    """Eight hex digits for each hash."""
    return "".join(map("{:08x}".format, hashes))


def fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a ``fingerprint`` column for every whole text; null counts as empty. A column of that name is replaced."""

    @F.pandas_udf("string")
    def run(texts):
        return texts.fillna("").map(lambda t: as_text(fingerprint(t)))

    return docs.withColumn("fingerprint", run(F.col(text)))


def with_next(docs: DataFrame, columns: list[str], key: str = "doc_id") -> DataFrame:
    """Rows dealt out so that each partition holds runs of ascending keys, each run ending with the first row of the next.

    Adds ``run`` (number of the run) and ``place`` (0 for a run's own rows,
    1 for the copied row at its end). The last run ends with the very first row.
    Runs are cut at quantiles of the key: no task sees more than a few of them.
    """
    own = docs.select(*columns).filter(F.col(key).isNotNull())
    count = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.unique(own.approxQuantile(key, [k / count for k in range(1, count)], 0.25 / count))

    def run_of(starts: np.ndarray) -> Column:
        return F.pandas_udf(lambda keys: pd.Series(np.searchsorted(starts, keys, side="right")), "int")(F.col(key))

    firsts = np.array(sorted(r[0] for r in own.groupBy(run_of(cuts)).agg(F.min(key).alias("first")).select("first").collect()))
    runs = max(1, len(firsts))
    numbered = own.withColumn("own_run", run_of(firsts) - 1)
    starts = numbered.join(F.broadcast(docs.sparkSession.createDataFrame(
        [(int(k),) for k in firsts], "run_start long")), F.col(key) == F.col("run_start"), "left")
    copies = F.when(F.col("run_start").isNull(), F.array("own_run")).otherwise(
        F.array(F.col("own_run"), F.pmod(F.col("own_run") - 1, F.lit(runs))))
    dealt = starts.select(*columns, F.posexplode(copies).alias("place", "run"))
    return dealt.repartition("run").sortWithinPartitions("run", "place", key)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and the same document with its second half replaced by the next document's beginning.

    The last ``floor(n_chars / 2)`` code points give way to as many (or all) of
    the first ones of the next document in order of ``doc_id``; after the last
    comes the first. ``doc_id`` is unique; rows without one have no place in the order and
    are left out. One shuffle moves each text once.
    """
    def compare(doc_id, text, own, next_text, next_own):
        half = len(text) // 2
        edited = text[: len(text) - half] + next_text[:half]
        other = fingerprint(edited)
        return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), as_text(own), as_text(other),
                likeness(own, other), likeness(own, next_own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, run_before = None, None
        for batch in slices(batches):
            out = []
            for doc_id, text, place, at in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "place", "run"))):
                row = (doc_id, text or "", fingerprint(text or ""))
                if waiting and run_before == at:
                    out.append(compare(*waiting, *row[1:]))
                waiting, run_before = (None if place else row), at
            columns = zip(*out) if out else [[]] * len(EDITED)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, EDITED)], schema=EDITED)

    expect_long_texts(docs.sparkSession)
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return with_next(own, ["doc_id", "text"]).mapInArrow(run, ", ".join(f"{f.name} {SPARK_TYPES[f.type]}" for f in EDITED))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, with their likeness to each other."""
    return edited_fingerprints(read_documents(spark, tables_dir))
