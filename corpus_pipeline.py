"""The corpus pipeline: from raw documents to piece ids of a deduplicated, balanced text collection.

Every stage takes (spark, docs, tables folder) and returns a DataFrame, which is written as Parquet and
read again as the next stage's documents. All but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm.language_id import fit_languages, keep_identified
from tallyline.llm.mixing import mix
from tallyline.llm.piece_codec import read_model, with_piece_ids
from tallyline.llm.quality_rules import keep_good
from tallyline.llm.shingle_join import keep_one_per_group
from tallyline.llm.tables import prepare_tasks, read_table, stored

#: Near copies share at least this percentage of their shingles of this many words.
NEAR_COPY_WORDS, NEAR_COPY_PERCENT = 5, 80


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    prepare_tasks(spark)
    return keep_identified(docs, fit_languages(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    prepare_tasks(spark)
    return keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    prepare_tasks(spark)
    return keep_one_per_group(docs, NEAR_COPY_WORDS, NEAR_COPY_PERCENT)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents at rates that bring poor text down to its target share."""
    prepare_tasks(spark)
    return mix(docs, read_table(spark, folder, "labels"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents as piece ids: doc_id, ids, n_tokens and the text decoded from them."""
    prepare_tasks(spark)
    return with_piece_ids(docs, read_model())


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("mixing", mix_domains),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
