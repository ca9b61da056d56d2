"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)``. All but the last return
documents with the columns they got; the last returns where every piece of every
document lies in the sequences. Each stage's result is written before the next
one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickdeck.llm import decontaminate, language_id, packing, secret_scan, simhash
from tickdeck.llm.storage import read_documents, saved
from tickdeck.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without text in any language."""
    return language_id.with_known_language(docs, language_id.fitted_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return decontaminate.without_items(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secret_scan.without_secrets(docs, secret_scan.fitted_tagger(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.packed_documents(docs, packing.read_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_documents(spark, tables_dir)
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), "pipeline")
    return STAGES[-1][1](spark, docs, tables_dir)
