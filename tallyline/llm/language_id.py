"""Language identification of whole documents by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyline.llm import gram_bayes as gb
from tallyline.llm.tables import held_out, read_table

UNDETERMINED = "und"
#: Documents per language that the classifier learns from.
DOCUMENTS_PER_LANGUAGE = 4000
#: Languages it learns, the commonest first; this bounds the broadcast matrix.
MAX_LANGUAGES = 256
#: A document whose best language is less probable than this counts as unidentified.
LEAST_SCORE = 0.5


def fit_languages(
    documents: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE, max_languages: int = MAX_LANGUAGES
) -> gb.GramModel | None:
    """Learn languages from the text and non-null ``lang`` of a bounded number of documents each."""
    return gb.fit(documents, "lang", "text", per_language, max_languages, "doc_id")


def identify(texts: list[str | None], model: gb.GramModel | None) -> tuple[list[str], np.ndarray]:
    """Best language and its probability per text; ``und`` and 0 where there is no letter to go by."""
    found = [UNDETERMINED] * len(texts)
    scores = np.zeros(len(texts))
    lettered = [i for i, text in enumerate(texts) if model and text and any(map(str.isalpha, text))]
    if lettered:
        probable = gb.posteriors([texts[i] for i in lettered], model)
        for i, best, row in zip(lettered, probable.argmax(axis=1), probable):
            found[i], scores[i] = model.labels[best], row[best]
    return found, scores


def with_language(documents: DataFrame, model: gb.GramModel | None) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score (0 to 1).

    Only ``text`` decides. Null texts and texts without letters give ``und`` with score 0; so does
    every text when nothing could be learned. Repeated rows are scored each; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = identify(batch.column("text").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(found, pa.string()), pa.array(scores)],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    rows = documents.select("doc_id", held_out().alias("held_out"), "text")
    return rows.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")


def keep_identified(documents: DataFrame, model: gb.GramModel | None, least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents, with all their columns, whose language is known with at least ``least_score``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at = documents.columns.index("text")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = identify(batch.column(at).to_pylist(), shared.value)
            kept = (np.array(found, dtype=object) != UNDETERMINED) & (scores >= least_score)
            yield batch.filter(pa.array(kept.astype(bool)))

    return documents.mapInArrow(select, documents.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learning from the two thirds that are not held out."""
    documents = read_table(spark, folder, "documents")
    return with_language(documents, fit_languages(documents.where(~held_out())))
