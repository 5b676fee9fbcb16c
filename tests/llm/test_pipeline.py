"""The chain of stages on stored tables, columns with awkward names, and the shares that mixing learns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tallyline.llm import mixing


def test_stages_follow_each_other(spark, tables_root, tokenizer_dir):
    folder = str(tables_root / "sf0.001")
    known = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    done = corpus_pipeline.run(spark, folder).collect()
    assert done and {r.doc_id for r in done} <= known and all(r.n_tokens == len(r.ids.split()) for r in done)


def test_stages_keep_all_columns(spark, tables_root):
    """Made-up columns named like helpers of the stages."""
    folder = str(tables_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = ["_row", "_text", "_m", "_words", "_hash", "document", "row", "rate"]
    docs = docs.select("*", *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        rows = out.collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names), name


def test_domain_shares_come_from_all_labels(spark):
    # Made-up texts: nineteen good ones for each poor one, and far more labels than are learned from.
    texts = [(i, "poor rubbish spam" if i % 20 == 0 else "good careful prose") for i in range(4000)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    labels = documents.select("doc_id", (F.col("doc_id") % 20 != 0).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    model = mixing.fit_domains(documents, labels, per_domain=100)
    assert model.labels == ("good", "poor") and np.allclose(np.exp(model.log_prior), [0.95, 0.05])
