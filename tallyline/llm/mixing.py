"""Mix documents to target amounts per domain, where documents belong to domains in part.

A classifier learned from labelled documents gives each document a probability per domain. A rate
per document, at least zero, is then fitted so that the expected tokens per domain meet the targets.
This is a least-squares problem with one unknown per document, solved by projected gradient steps: each
step sums a few numbers per domain over all documents and moves every rate by its own gradient.
Rates are not stored between steps. They follow from the list of steps, which is a handful of
numbers each.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import gram_bayes as gb
from tallyline.llm.tables import read_table, stored, unused_name

#: Share of the tokens that the mix should have from each domain.
TARGET_SHARES = {"good": 0.85, "poor": 0.05, "toxic": 0.10}
#: The domain of which the mix takes all there is; the other targets follow from it.
WHOLE_DOMAIN = "good"
DOCUMENTS_PER_DOMAIN = 5000
#: Independent n-grams that one document counts for, so that long documents stay soft members.
EVIDENCE = 300.0
MOST_STEPS = 60
TOLERANCE = 1e-3


def labelled_domains(documents: DataFrame, labels: DataFrame, per_domain: int) -> tuple[DataFrame, dict[str, int]]:
    """Text and domain of about ``per_domain`` labelled documents per domain, and the labels of each domain in all.

    A labelled document is toxic, else good or poor.

    Of conflicting labels the worse one counts. Labels are picked by a hash of their ids before they
    meet the documents, so they are few enough to broadcast and no text is shuffled.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    named = labels.select("doc_id", domain.alias("domain")).where("domain is not null and doc_id is not null")
    named = named.groupBy("doc_id").agg(F.max("domain").alias("domain"))
    sizes = {r["domain"]: r["count"] for r in named.groupBy("domain").count().collect()}
    share = F.lit(0.0)
    for name, size in sizes.items():
        share = F.when(F.col("domain") == name, per_domain / size).otherwise(share)
    picked = named.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), sizes


def fit_domains(documents: DataFrame, labels: DataFrame, per_domain: int = DOCUMENTS_PER_DOMAIN) -> gb.GramModel | None:
    """Learn the domains from a bounded number of labelled documents each."""
    taught, sizes = labelled_domains(documents, labels, per_domain)
    return gb.fit(taught, "domain", "text", per_domain, len(TARGET_SHARES), "doc_id", sizes)


def memberships(texts: list[str | None], model: gb.GramModel) -> np.ndarray:
    return gb.posteriors([t or "" for t in texts], model, EVIDENCE) if texts else np.zeros((0, len(model.labels)))


def with_memberships(documents: DataFrame, model: gb.GramModel) -> DataFrame:
    """doc_id, n_tokens (words) and membership (a probability per domain, in the model's order)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            probable = memberships(texts, model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_tokens"), pa.array(list(probable), pa.list_(pa.float64()))],
                ["doc_id", "n_tokens", "membership"],
            )

    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != "")).cast("long")
    return documents.select("doc_id", words.alias("n_tokens"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, membership array<double>"
    )


def rate(membership: Column, steps: list[np.ndarray]) -> Column:
    """A document's rate after the given steps: from 1, against each gradient, never below zero."""
    found = F.lit(1.0)
    for step in steps:
        along = sum((membership[k] * float(step[k]) for k in range(1, len(step))), membership[0] * float(step[0]))
        found = F.greatest(F.lit(0.0), found - along)
    return found


def targets(available: np.ndarray, labels: tuple[str, ...], shares: dict[str, float], whole: str) -> np.ndarray:
    """Target tokens per domain: all that ``whole`` has, and the others in proportion.

    A domain that has less than its share keeps its target: rates above one then repeat its documents.
    """
    wanted = np.array([shares.get(name, 0.0) for name in labels])
    base = labels.index(whole) if whole in labels else int(available.argmax())
    return wanted * available[base] / wanted[base] if wanted[base] else available * wanted


def fit_rates(members: DataFrame, labels: tuple[str, ...], shares: dict[str, float], whole: str) -> list[np.ndarray]:
    """Gradient steps after which the expected tokens per domain meet the targets.

    Residuals are weighed by the inverse of the domains' token overlap, so domains of very different
    size converge alike and a step of length one never overshoots.
    """
    size = len(labels)
    member = F.col("membership")
    overlap = members.agg(
        *[F.sum(F.col("n_tokens") * member[i] * member[j]).alias(f"o{i}_{j}") for i in range(size) for j in range(size)]
    ).first()
    weights = np.linalg.pinv(np.array([x or 0.0 for x in overlap]).reshape(size, size))
    steps: list[np.ndarray] = []
    goal = None
    while len(steps) < MOST_STEPS:
        totals = members.withColumn("rate", rate(member, steps)).agg(
            *[F.sum(F.col("n_tokens") * F.col("rate") * member[k]).alias(f"t{k}") for k in range(size)]
        ).first()
        reached = np.array([x or 0.0 for x in totals])
        goal = targets(reached, labels, shares, whole) if goal is None else goal
        if np.abs(reached - goal).sum() <= TOLERANCE * max(1.0, goal.sum()):
            return steps
        steps.append(weights @ (reached - goal))
    missed = ", ".join(f"{name} {got:.0f} for {want:.0f}" for name, got, want in zip(labels, reached, goal))
    warnings.warn(f"the mix misses its targets after {MOST_STEPS} steps; tokens by domain: {missed}", stacklevel=2)
    return steps


def copies(rates: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whole copies of each document: its rate rounded up or down by a fixed draw from its 64-bit hash."""
    return np.floor(rates + (hashes.view(np.uint64) >> np.uint64(11)) / float(1 << 53)).astype(np.int64)


def mix(documents: DataFrame, labels: DataFrame, shares: dict[str, float] = TARGET_SHARES, whole: str = WHOLE_DOMAIN) -> DataFrame:
    """The documents, with all their columns, each repeated as often as its rate says (or left out).

    Without labelled documents there are no domains to balance and all documents stay.
    """
    model = fit_domains(documents, labels)
    if model is None:
        return documents
    steps = fit_rates(stored(with_memberships(documents, model), "memberships"), model.labels, shares, whole)
    text, width = documents.columns.index("text"), len(documents.columns)

    def repeat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            probable = memberships(batch.column(text).to_pylist(), model)
            rates = np.ones(batch.num_rows)
            for step in steps:
                rates = np.maximum(0.0, rates - probable @ step)
            taken = np.repeat(np.arange(batch.num_rows), copies(rates, batch.column(width).to_numpy()))
            yield batch.select(range(width)).take(pa.array(taken))

    # The text is hashed too, so that rows without an id or with a repeated one get draws of their own.
    return documents.select("*", F.xxhash64("doc_id", "text").alias(unused_name(documents))).mapInArrow(repeat, documents.schema)


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of every document in a mix of good text with little poor or toxic text.

    Returns doc_id, n_tokens, one probability per domain (``membership``), and the fitted rate. A null
    text has no tokens and the average membership.
    """
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_domains(documents, labels)
    if model is None:
        return documents.select(
            "doc_id", F.lit(0).cast("long").alias("n_tokens"), F.create_map().cast("map<string,double>").alias("membership"),
            F.lit(1.0).alias("rate"),
        )
    members = stored(with_memberships(documents, model), "memberships")
    steps = fit_rates(members, model.labels, TARGET_SHARES, WHOLE_DOMAIN)
    named = F.map_from_arrays(F.array(*[F.lit(x) for x in model.labels]), F.col("membership"))
    return members.select("doc_id", "n_tokens", named.alias("membership"), rate(F.col("membership"), steps).alias("rate"))
