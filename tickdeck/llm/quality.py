"""Document quality by co-training.

One classifier reads the text, as hashed three-byte pieces. The other reads what
describes the page: source, language, length and layout. Each is trained on a few
labelled documents. In every round both judge unlabelled documents, and each
hands those it is surest of to the other as further examples. At last both are
calibrated on labelled documents kept aside and combined into one score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdeck.llm.arrays import hashed_pieces, piece_shares, slices, sums_by_text, utf8, word_hashes
from tickdeck.llm.fitting import even_scale, fit_logistic, kept_aside, sigmoid
from tickdeck.llm.storage import bounded_sample, held_out, read_documents, shared
from tickdeck.sources.tables import read_table

PIECE_BITS = 12
BYTES = np.arange(256, dtype=np.uint8)
BINS = 64
SAMPLE_ROWS = 3000
"""Labelled documents, and as many without label, that the classifiers are fitted on, at most."""

SHARE_EDGES = np.concatenate([[1e-9], np.geomspace(0.002, 0.9, 14)])


def page_bins(texts: pa.Array, source: list, lang: list) -> np.ndarray:
    """What describes each page, as numbers of bins: one column each for source, language, length and layout."""
    data, at = utf8(texts)
    length = np.maximum(1, np.diff(at))
    words, first = word_hashes(texts)
    count = np.maximum(1, np.diff(first))
    again = np.zeros(len(words), np.int64)
    again[1:] = words[1:] == words[:-1]
    columns = [np.array([zlib.crc32(str(x).encode()) % BINS for x in values], np.int64) for values in (source, lang)]
    columns += [np.minimum(BINS - 1, 2 * np.log2(length)).astype(np.int64), np.minimum(BINS - 1, 4 * length / count).astype(np.int64)]
    capital, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    sign = (data > 32) & (data < 127) & ~capital & ~digit & ~((data >= 97) & (data <= 122))
    for share in (*(sums_by_text(mask.astype(np.int64), at) / length for mask in (capital, digit, sign, data == 10)),
                  sums_by_text(again, first) / count):
        columns.append(np.searchsorted(SHARE_EDGES, share))
    return np.stack(columns, axis=1) + BINS * np.arange(len(columns))


@dataclass
class QualityModel:
    pieces: np.ndarray
    pieces_bias: float
    bins: np.ndarray
    bins_bias: float
    mix: np.ndarray  # weight of either classifier's logit in the score
    offset: float

    def scores(self, texts: pa.Array, source: list, lang: list) -> np.ndarray:
        numbers, at = hashed_pieces(texts, BYTES, PIECE_BITS)
        count = np.maximum(1, sums_by_text((numbers > 0).astype(np.int64), at))
        by_text = sums_by_text(self.pieces[numbers], at) / count + self.pieces_bias
        by_page = self.bins[page_bins(texts, source, lang)].sum(axis=1) + self.bins_bias
        return sigmoid(self.mix[0] * by_text + self.mix[1] * by_page + self.offset)


def fit(labelled: pd.DataFrame, unlabelled: pd.DataFrame, rounds: int = 4, share: float = 0.05) -> QualityModel:
    """Co-train on ``text, source, lang, quality`` rows and rows without ``quality``.

    In each round either classifier passes on the ``share`` of unlabelled rows
    it is surest of, good and bad in the proportion of the labelled ones; they
    then leave the pool, so that no row is passed on twice. With
    labels of one kind only, every score is that kind's share.
    """
    both = pd.concat([labelled, unlabelled], ignore_index=True)
    texts = pa.array(both["text"], pa.string())
    labels = labelled["quality"].to_numpy(np.float32)
    good = float(labels.mean()) if len(labels) else 0.5
    aside = kept_aside(labels, 3)
    model = QualityModel(np.zeros(1 << PIECE_BITS, np.float32), 0.0, np.zeros(9 * BINS, np.float32), 0.0, np.zeros(2),
                         float(np.log((good + 1e-3) / (1 - good + 1e-3))))
    if not 0 < labels[~aside].sum() < (~aside).sum() or not 0 < labels[aside].sum() < aside.sum():
        return model
    by_text = piece_shares(texts, BYTES, PIECE_BITS)
    scale = even_scale(by_text)
    by_text *= scale
    by_page = np.zeros((len(both), len(model.bins)), np.float32)
    for start in range(0, len(both), 500):
        part = slice(start, start + 500)
        rows = page_bins(texts[part], both["source"][part].tolist(), both["lang"][part].tolist())
        np.put_along_axis(by_page[part], rows, 1, axis=1)
    views = (by_text, by_page)
    known = np.flatnonzero(~aside)
    rows, given = [known, known], [labels[known], labels[known]]
    pool = np.arange(len(labels), len(both))
    fitted = [fit_logistic(x[known], labels[known]) for x in views]
    for _ in range(rounds):
        for giver, taker in ((0, 1), (1, 0)):
            weights, bias = fitted[giver]
            order = np.argsort(views[giver][pool] @ weights + bias, kind="stable")
            bad, well = (round(share * p * len(pool)) for p in (1 - good, good))
            sure = np.concatenate([order[:bad], order[len(order) - well :]])
            rows[taker] = np.concatenate([rows[taker], pool[sure]])
            given[taker] = np.concatenate([given[taker], np.arange(len(sure)) >= bad]).astype(np.float32)
            pool = np.delete(pool, sure)
        fitted = [fit_logistic(x[r], y) for x, r, y in zip(views, rows, given)]
    checks = np.flatnonzero(aside)
    logits = np.stack([x[checks] @ w + b for x, (w, b) in zip(views, fitted)], axis=1).astype(np.float32)
    mix, offset = fit_logistic(logits, labels[checks])
    (pieces, pieces_bias), (bins, bins_bias) = fitted
    pieces = pieces * scale
    pieces[0] = 0
    return QualityModel(pieces, pieces_bias, bins, bins_bias, mix, offset)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` (0 to 1, higher is better) for every whole text; null texts, sources and languages are scored too."""
    received = shared(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = received()
        for part in slices(batches):
            scores = model.scores(part.column("text"), part.column("source").to_pylist(), part.column("lang").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "source", "lang")
    return own.mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents: ``doc_id, held_out, score, predicted``; labels of held-out documents are never used."""
    docs = read_documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").filter("quality is not null")
    view = ["doc_id", "text", "source", "lang"]
    labelled = docs.join(bounded_sample(labels.filter(~held_out("doc_id", 5, 0)), SAMPLE_ROWS), "doc_id").select(*view, "quality")
    others = bounded_sample(docs.select("doc_id").join(labels, "doc_id", "left_anti"), SAMPLE_ROWS)
    unlabelled = docs.join(others, "doc_id").select(*view)
    return score(docs, fit(*[rows.toPandas().sort_values("doc_id") for rows in (labelled, unlabelled)])).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
