"""Language identification in two steps: the family first, then the language in it.

Texts are counted as hashed three-byte pieces of lower-cased letters. A linear
support vector machine for each family (one against the rest) picks the family.
In it, one for each pair of languages votes for one of the two, and most votes
win. All are trained in numpy on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdeck.llm.arrays import hashed_pieces, piece_shares, slices, sums_by_text
from tickdeck.llm.fitting import Adam, even_scale, sigmoid
from tickdeck.llm.storage import balanced_sample, held_out, read_documents, shared

UNKNOWN = "und"
PIECE_BITS = 12
SAMPLE_ROWS = 4000
"""About how many documents the classifiers are fitted on; frequent languages have equally many."""

# Closely related languages by family (ISO 639-1); a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "finnic": "et fi",
    "turkic": "az kk ky tr uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "malayic": "id ms",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}

# Letters keep their lower-case byte, all else is a space.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed piece that starts at every byte of every text, and where texts begin. Runs of spaces give piece 0."""
    return hashed_pieces(texts, LETTERS, PIECE_BITS)


@dataclass
class LanguageModel:
    languages: list[str]
    family: np.ndarray  # number of each language's family
    pairs: np.ndarray  # numbers of every two related languages
    weights: np.ndarray  # by piece: families, then pairs
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each text's language, and a score from 0 to 1."""
        numbers, at = pieces(texts)
        count = np.maximum(1, sums_by_text((numbers > 0).astype(np.int64), at))[:, None]
        sums = [sums_by_text(self.weights[:, k : k + 8][numbers], at) for k in range(0, len(self.bias), 8)]  # few at once, for memory
        margins = np.concatenate(sums, axis=1) / count + self.bias
        families = margins[:, : self.family.max() + 1]
        family = np.argmax(families, axis=1)
        votes = np.where(self.family == family[:, None], 0.0, -np.inf)
        least = np.full(votes.shape, np.inf)  # a language's margin over its closest relative
        for (a, b), margin in zip(self.pairs, margins[:, families.shape[1] :].T):
            votes[:, a] += margin >= 0
            votes[:, b] += margin < 0
            least[:, a] = np.minimum(least[:, a], margin)
            least[:, b] = np.minimum(least[:, b], -margin)
        sure = np.where(np.isinf(least), 1, sigmoid(2 * np.where(np.isinf(least), 0, least)))
        language = np.argmax(votes + sure / 2, axis=1)  # of languages with as many votes, the surest
        rows = np.arange(len(language))
        return language, sigmoid(2 * families[rows, family]) * sure[rows, language]


def fit_one_against_rest(x: np.ndarray, classes: np.ndarray, count: int, steps: int = 120) -> tuple[np.ndarray, np.ndarray]:
    """Linear machines with squared hinge loss, one column for each class; every class weighs the same."""
    w, b = np.zeros((x.shape[1], count), np.float32), np.zeros(count, np.float32)
    sign = np.where(classes[:, None] == np.arange(count), 1, -1).astype(np.float32)
    sizes = (sign > 0).sum(axis=0)
    weight = np.where(sign > 0, 0.5 / np.maximum(1, sizes), 0.5 / np.maximum(1, len(x) - sizes)).astype(np.float32)
    adam = Adam([w, b], 0.05)
    for _ in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ w + b)) * -sign * weight
        adam.update([x.T @ slack + 1e-5 * w, slack.sum(axis=0)])
    return w, b


def fit(sample: pd.DataFrame) -> LanguageModel:
    """Train on ``text, lang`` rows. From an empty sample comes a model that only knows ``und``."""
    codes, languages = pd.factorize(sample["lang"], sort=True)
    if not len(languages):
        return LanguageModel([UNKNOWN], np.zeros(1, int), np.zeros((0, 2), int), np.zeros((1 << PIECE_BITS, 1), np.float32), np.zeros(1, np.float32))
    family, names = pd.factorize(np.array([FAMILY_OF.get(x, x) for x in languages], object))
    x = piece_shares(pa.array(sample["text"], pa.string()), LETTERS, PIECE_BITS)
    scale = even_scale(x)
    x *= scale
    pairs = np.array([p for p in combinations(range(len(languages)), 2) if family[p[0]] == family[p[1]]], int).reshape(-1, 2)
    weights = np.zeros((x.shape[1], len(names) + len(pairs)), np.float32)
    bias = np.zeros(weights.shape[1], np.float32)
    weights[:, : len(names)], bias[: len(names)] = fit_one_against_rest(x, family[codes], len(names))
    for k, pair in enumerate(pairs, len(names)):
        rows = np.isin(codes, pair)
        weights[:, k : k + 1], bias[k : k + 1] = fit_one_against_rest(x[rows], np.searchsorted(pair, codes[rows]), 1)
    weights *= scale[:, None]
    weights[0] = 0
    return LanguageModel(list(languages), family, pairs, weights, bias)


def has_letters():
    """Whether ``text`` holds a letter; false for null."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` for every whole text; columns of these names are replaced.

    A null text or one without any letter is ``und`` with score 0.
    """
    received = shared(docs.sparkSession, model)

    @F.arrow_udf("lang_pred string, lang_score double")
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = received()
        names = pa.array(model.languages)
        for texts in parts:
            out = [model.predict(b.column("text")) for b in slices([pa.RecordBatch.from_arrays([texts], ["text"])])]
            numbers, scores = (np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, int), np.zeros(0))
            yield pa.StructArray.from_arrays([names.take(pa.array(numbers)), pa.array(scores, pa.float64())], ["lang_pred", "lang_score"])

    found = run(F.col("text"))
    return docs.withColumn("lang_pred", found).withColumns({
        "lang_score": F.when(has_letters(), F.col("lang_pred.lang_score")).otherwise(0.0),
        "lang_pred": F.when(has_letters(), F.col("lang_pred.lang_pred")).otherwise(UNKNOWN)})


def fitted_model(docs: DataFrame) -> LanguageModel:
    """A model of the documents' own languages; the fourth of them that is held out is never read for it."""
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("doc_id", 4, 2))
    return fit(balanced_sample(known.select("doc_id", "text", "lang"), "lang", SAMPLE_ROWS).toPandas())


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without null texts and texts without letters; a missing ``lang`` is filled in if the model knows any language."""
    told = identify(docs.filter(has_letters()), model)
    return told.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(UNKNOWN)))).select(docs.columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all documents: ``doc_id, held_out, lang_pred, score``."""
    docs = read_documents(spark, tables_dir)
    return identify(docs.select("doc_id", "text"), fitted_model(docs)).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
