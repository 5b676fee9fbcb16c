"""Multinomial naive Bayes over hashed character n-grams.

Counts are gathered by Spark tasks and summed by a shuffle; the fitted matrix has a fixed number of
buckets per label, so it is small enough to broadcast whatever the size of the corpus. Scoring is a
sparse product in numpy: each n-gram of a text picks one column of the log-probability matrix and
the picked values are summed per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 3
BUCKET_BITS = 16
#: Characters that are hashed and scored at a time, which bounds a task's memory for any text length.
SLICE_CHARS = 1 << 19
MULTIPLIERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


@dataclass(frozen=True)
class GramModel:
    """Labels in order, their log priors, and one row of log probabilities per label."""

    labels: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray


def gram_slices(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all n-grams of the texts, slice by slice.

    Yields (buckets, bounds, owners): the n-grams of segment i are ``buckets[bounds[2i]:bounds[2i+1]]``
    and belong to text ``owners[i]``. Long texts are cut into segments that overlap by one n-gram
    less a character, so no n-gram is lost or counted twice. Texts are lower-cased and padded with a
    space on either side.
    """
    segments: list[str] = []
    owners: list[int] = []
    held = 0
    for i, text in enumerate(texts):
        padded = f" {text.lower()} "
        for start in range(0, max(1, len(padded) - GRAM + 1), SLICE_CHARS):
            segment = padded[start : start + SLICE_CHARS + GRAM - 1]
            if len(segment) < GRAM:
                continue
            segments.append(segment)
            owners.append(i)
            held += len(segment)
            if held >= SLICE_CHARS:
                yield _hashed(segments, owners)
                segments, owners, held = [], [], 0
    if segments:
        yield _hashed(segments, owners)


def _hashed(segments: list[str], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(segments).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    mixed = codes[: len(codes) - GRAM + 1] * MULTIPLIERS[0]
    for k in range(1, GRAM):
        mixed ^= codes[k : len(codes) - GRAM + 1 + k] * MULTIPLIERS[k]
    mixed *= MULTIPLIERS[1]
    ends = np.cumsum([len(s) for s in segments])
    bounds = np.empty(2 * len(segments), dtype=np.int64)
    bounds[0], bounds[2::2], bounds[1::2] = 0, ends[:-1], ends - GRAM + 1
    return (mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int64), bounds, np.asarray(owners)


def log_likelihoods(texts: list[str], model: GramModel) -> tuple[np.ndarray, np.ndarray]:
    """Sum of n-gram log probabilities per text and label, and the number of n-grams per text."""
    sums = np.zeros((len(texts), len(model.labels)))
    grams = np.zeros(len(texts))
    for buckets, bounds, owners in gram_slices(texts):
        np.add.at(grams, owners, bounds[1::2] - bounds[::2])
        for k, row in enumerate(model.log_prob):
            picked = row.take(buckets)
            np.add.at(sums[:, k], owners, np.add.reduceat(picked, bounds[:-1], dtype=np.float64)[::2])
    return sums, grams


def posteriors(texts: list[str], model: GramModel, evidence: float | None = None) -> np.ndarray:
    """Label probabilities per text.

    ``evidence`` limits how many independent n-grams a text counts for. Neighbouring n-grams are far
    from independent, so without a limit any long text gets probabilities of 0 and 1.
    """
    sums, grams = log_likelihoods(texts, model)
    if evidence is not None:
        sums *= np.minimum(1.0, evidence / np.maximum(grams, 1))[:, None]
    sums += model.log_prior
    sums -= sums.max(axis=1, keepdims=True)
    odds = np.exp(sums)
    return odds / odds.sum(axis=1, keepdims=True)


def fit(labelled: DataFrame, label: str, text: str, per_label: int, max_labels: int, order_by: str,
        counts: dict[str, int] | None = None) -> GramModel | None:
    """Fit the model on about ``per_label`` documents of each of the ``max_labels`` commonest labels.

    Rows without a label or text teach nothing. Rows are picked by a hash of ``order_by``, so the
    same table always gives the same model. Where ``labelled`` is itself a sample, ``counts`` tells how
    many documents of each label there are in all, which decides the priors. Returns None where there is nothing to learn from.
    """
    usable = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    sizes = (
        usable.groupBy(F.col(label).cast("string").alias("label")).count()
        .orderBy(F.desc("count"), "label").limit(max_labels).collect()
    )
    if not sizes:
        return None
    labels = tuple(sorted(r["label"] for r in sizes))
    resolution = 1 << 20
    cut_off = {r["label"]: min(resolution, -(-per_label * resolution // r["count"])) for r in sizes}
    cuts = F.create_map(*[F.lit(x) for pair in cut_off.items() for x in pair])
    picked = usable.select(
        F.col(label).cast("string").alias("label"), F.col(text).alias("text"),
        F.pmod(F.xxhash64(order_by), F.lit(resolution)).alias("rank"),
    ).where(F.col("rank") < F.try_element_at(cuts, F.col("label")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {name: k for k, name in enumerate(labels)}
        grams = np.zeros((len(labels), 1 << BUCKET_BITS), dtype=np.int64)
        for batch in batches:
            names = np.array([place[x] for x in batch.column("label").to_pylist()], dtype=np.int64)
            for buckets, bounds, owners in gram_slices(batch.column("text").to_pylist()):
                for i, owner in enumerate(owners):
                    own = buckets[bounds[2 * i] : bounds[2 * i + 1]]
                    np.add.at(grams[names[owner]], own, 1)
        for k in range(len(labels)):
            seen = np.flatnonzero(grams[k])
            if len(seen):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(seen), k)), pa.array(seen), pa.array(grams[k][seen])], ["label", "bucket", "n"]
                )

    # At most one row per label and bucket comes back: labels are capped, buckets are fixed.
    totals = (
        picked.select("label", "text").mapInArrow(count, "label long, bucket long, n long")
        .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    grams = np.zeros((len(labels), 1 << BUCKET_BITS))
    grams[totals["label"], totals["bucket"]] = totals["n"]
    grams += 0.5
    counts = counts or {r["label"]: r["count"] for r in sizes}
    documents = np.array([counts[x] for x in labels], dtype=float)
    return GramModel(
        labels,
        np.log(documents / documents.sum()),
        np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32),
    )
