"""Toxicity scores from a small convolutional network over hashed words.

Every word is hashed to one of ``BUCKETS`` embeddings. Filters of one, two and
three words slide over the whole text, each keeps its largest response, and a
linear layer turns these into one logit. The network is trained in numpy on a
bounded sample of labelled documents. Part of the sample is kept aside to find,
for each language, the logit from which a document counts as toxic. At scoring
time the language is told from the words themselves, so a score depends on the
text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdeck.llm.arrays import all_word_hashes, slices, sums_by_text, word_hashes
from tickdeck.llm.fitting import Adam, best_threshold, fit_logistic, kept_aside, sigmoid
from tickdeck.llm.storage import bounded_sample, held_out, read_documents, shared
from tickdeck.sources.tables import read_table

BUCKET_BITS = 20
WIDTHS = (1, 2, 3)
FILTERS = 8
EMBEDDING = 12
SAMPLE_ROWS = 5000
"""Labelled documents the network is fitted on, at most."""


@dataclass
class ToxicityModel:
    """Row 0 of each table stands for words too rare to learn from."""

    rows: np.ndarray  # table row of each hash bucket
    responses: list[list[np.ndarray]]  # per width and word position: each row's share of the filters' responses
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    language_words: np.ndarray  # log-likelihood of each row by language
    thresholds: np.ndarray  # logit by language from which a text is toxic
    slope: float

    def word_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, at = word_hashes(texts)
        return self.rows[(hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)], at

    def logits(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        pooled = np.concatenate([strongest(ids, at, r) for r in self.responses], axis=1)
        return np.maximum(pooled + self.bias, 0) @ self.weights + self.offset

    def languages(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.argmax(sums_by_text(self.language_words[ids], at), axis=1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        ids, at = self.word_rows(texts)
        return sigmoid(self.slope * (self.logits(ids, at) - self.thresholds[self.languages(ids, at)]))


def windows(ids: np.ndarray, at: np.ndarray, responses: list[np.ndarray]) -> np.ndarray:
    """The filters' responses at every word. A window that leaves the text sees rare words there."""
    out = responses[0][ids]
    left = np.repeat(at[1:], np.diff(at)) - np.arange(len(ids)) if len(responses) > 1 else None
    for k, table in enumerate(responses[1:], 1):
        following = np.zeros(len(ids), ids.dtype)
        following[: max(0, len(ids) - k)] = ids[k:]
        out += table[np.where(left > k, following, 0)]
    return out


def strongest(ids: np.ndarray, at: np.ndarray, responses: list[np.ndarray]) -> np.ndarray:
    """Max pooling: each filter's largest response in each text, 0 in a text without words."""
    out = np.zeros((len(at) - 1, responses[0].shape[1]), np.float32)
    some = at[:-1] < at[1:]
    if some.any():
        out[some] = np.maximum.reduceat(windows(ids, at, responses), at[:-1][some], axis=0)
    return out


def _strongest_places(ids: np.ndarray, at: np.ndarray, responses: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Max pooling that also tells the word at which each response was largest."""
    seen = windows(ids, at, responses)
    top, place = np.zeros((len(at) - 1, seen.shape[1]), np.float32), np.zeros((len(at) - 1, seen.shape[1]), np.int64)
    for text, (start, stop) in enumerate(zip(at[:-1], at[1:])):
        if start < stop:
            place[text] = start + np.argmax(seen[start:stop], axis=0)
            top[text] = seen[place[text], np.arange(seen.shape[1])]
    return top, place


def fit(sample: pd.DataFrame, epochs: int = 6, batch: int = 64) -> ToxicityModel:
    """Train on ``text, lang, toxic`` rows. Without both labels every score is the share of toxic rows."""
    hashes, at = all_word_hashes(pa.array(sample["text"], pa.string()))
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    toxic = sample["toxic"].to_numpy(np.float32)
    rng = np.random.default_rng(7)
    aside = kept_aside(toxic, 7)

    text_of = np.repeat(np.arange(len(toxic)), np.diff(at))
    pairs = np.unique(text_of.astype(np.int64) << BUCKET_BITS | buckets)
    word, text = (pairs & ((1 << BUCKET_BITS) - 1)).astype(np.int32), pairs >> BUCKET_BITS
    texts_with = np.bincount(word[~aside[text]], minlength=1 << BUCKET_BITS)
    known = np.flatnonzero(texts_with >= 3)
    rows = np.zeros(1 << BUCKET_BITS, np.int32)
    rows[known] = np.arange(1, len(known) + 1)
    ids = rows[buckets]

    codes, languages = pd.factorize(sample["lang"].fillna("und"), sort=True)
    counts = np.zeros((len(known) + 1, max(1, len(languages))), np.float32)
    used = ~aside[text] & (rows[word] > 0)
    np.add.at(counts, (rows[word[used]], codes[text[used]]), 1)
    language_words = np.log((counts + 0.1) / (counts.sum(axis=0) + 1))
    language_words -= language_words.mean(axis=1, keepdims=True)
    language_words[0] = 0

    share = float(toxic.mean()) if len(toxic) else 0.0
    embedding = rng.normal(0, 0.05, (len(known) + 1, EMBEDDING)).astype(np.float32)
    filters = [[rng.normal(0, 0.2, (EMBEDDING, FILTERS)).astype(np.float32) for _ in range(w)] for w in WIDTHS]
    bias, weights = np.zeros(FILTERS * len(WIDTHS), np.float32), np.full(FILTERS * len(WIDTHS), 0.1, np.float32)
    offset = np.array([np.log((share + 1e-3) / (1 - share + 1e-3))], np.float32)
    embedding[0] = 0
    model = ToxicityModel(rows, [], bias, weights, float(offset[0]), language_words,
                          np.zeros(max(1, len(languages)), np.float32), 1.0)
    learn = np.flatnonzero(~aside)
    if len(learn) and 0 < toxic[learn].sum() < len(learn):
        # The first embedding number starts as the word's log-odds of being in a toxic text.
        hit = np.bincount(rows[word[used]], weights=toxic[text[used]], minlength=len(known) + 1)
        seen = np.bincount(rows[word[used]], minlength=len(known) + 1)
        base = toxic[learn].mean()
        odds = (hit + 4 * base) / (seen - hit + 4 * (1 - base)) * (1 - base) / base
        embedding[:, 0] = np.clip(np.log(odds), -1, 4)
        embedding[0] = 0
        for group in filters:
            group[0][0, : FILTERS // 2] += 1
        weights[:] = np.tile(np.repeat([0.5, 0.0], FILTERS // 2), len(WIDTHS))
        adam = Adam([embedding, bias, weights, offset, *(f for group in filters for f in group)], 0.005)
        for _ in range(epochs):
            for part in np.array_split(rng.permutation(learn), max(1, len(learn) // batch)):
                lengths = np.diff(at)[part]
                begins = np.concatenate([[0], np.cumsum(lengths)])
                own = ids[np.repeat(at[part] - begins[:-1], lengths) + np.arange(begins[-1])]
                adam.update(_gradients(own, begins, toxic[part], embedding, filters, bias, weights, offset))
                embedding[0] = 0
    model.responses = [[embedding @ f for f in group] for group in filters]
    model.offset = float(offset[0])
    if aside.any() and 0 < toxic[aside].sum() < aside.sum():
        _calibrate(model, ids, at, toxic, codes, np.flatnonzero(aside))
    return model


def _gradients(ids, at, toxic, embedding, filters, bias, weights, offset) -> list[np.ndarray]:
    """Of the mean log loss plus a small penalty; only the word with the largest response learns."""
    pools = [_strongest_places(ids, at, [embedding @ f for f in group]) for group in filters]
    hidden = np.maximum(np.concatenate([top for top, _ in pools], axis=1) + bias, 0)
    error = ((sigmoid(hidden @ weights + offset[0]) - toxic) / len(toxic)).astype(np.float32)
    back = error[:, None] * weights * (hidden > 0)
    d_embedding, d_filters, last = 1e-5 * embedding, [], at[1:, None]
    for k, (group, (_, place)) in enumerate(zip(filters, pools)):
        own = back[:, k * FILTERS : (k + 1) * FILTERS]
        for step, f in enumerate(group):
            there = place + step < last
            words = np.where(there, ids[np.minimum(place + step, max(0, len(ids) - 1))], 0) if len(ids) else place * 0
            d_filters.append(np.einsum("tf,tfe->ef", own, embedding[words]) + 1e-4 * f)
            np.add.at(d_embedding, words, own[:, :, None] * f.T)
    return [d_embedding, back.sum(axis=0), hidden.T @ error + 1e-4 * weights, np.array([error.sum()], np.float32), *d_filters]


def _calibrate(model: ToxicityModel, ids, at, toxic, codes, aside, least: int = 12) -> None:
    """Thresholds by language from the rows kept aside; one with few toxic rows uses the threshold of all."""
    logits = np.concatenate([model.logits(ids[at[k] : at[k + 1]], at[k : k + 2] - at[k]) for k in aside])
    labels, codes = toxic[aside], codes[aside]
    model.thresholds[:] = best_threshold(logits, labels)
    for code in range(len(model.thresholds)):
        own = codes == code
        if labels[own].sum() >= least and (1 - labels[own]).sum() >= least:
            model.thresholds[code] = best_threshold(logits[own], labels[own])
    slope, _ = fit_logistic((logits - model.thresholds[codes])[:, None].astype(np.float32), labels)
    model.slope = max(0.1, float(slope[0]))


def score(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` for every whole text; null and empty texts are scored too. Other columns are ignored."""
    received = shared(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = received()
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(model.scores(part.column("text")), pa.float64())], ["doc_id", "score"])

    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return own.mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents: ``doc_id, held_out, score, predicted``.

    Labels of the fifth of documents marked ``held_out`` are never used, so
    they measure the scores.
    """
    docs = read_documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").filter(
        F.col("toxic").isNotNull() & ~held_out("doc_id", 5, 0))
    sample = docs.join(bounded_sample(labels, SAMPLE_ROWS), "doc_id").select("doc_id", "text", "lang", "toxic").toPandas()
    scored = score(docs, fit(sample.sort_values("doc_id", ignore_index=True)))
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
