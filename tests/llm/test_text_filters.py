"""Language ID, quality rules and mixing on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyline.llm import language_id, mixing, quality_rules

SYLLABLES = {"aa": ["ko", "lu", "mi", "ta"], "bb": ["strh", "pfen", "ung", "sch"]}


def words(lang, count, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=2)) for _ in range(count))


def test_language_is_learned_from_text_alone(make_documents, odd_texts):
    taught = make_documents([(i, words(lang, 60, i), lang) for i in range(20) for lang in SYLLABLES])
    model = language_id.fit_languages(taught)
    asked = make_documents(
        [(100 + i, words(lang, 60, 100 + i), "bb") for i, lang in enumerate(["aa", "bb"] * 5)] + [(200 + i, t) for i, t in enumerate(odd_texts)]
    )
    found = {r.doc_id: r for r in language_id.with_language(asked, model).collect()}
    assert [found[100 + i].lang_pred for i in range(10)] == ["aa", "bb"] * 5
    for i, text in enumerate(odd_texts):
        row = found[200 + i]
        assert 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not text or not any(map(str.isalpha, text)))
    kept = language_id.keep_identified(asked, model)
    assert kept.columns == asked.columns and {100, 109} <= {r.doc_id for r in kept.collect()}


def test_language_without_labels_or_rows(make_documents):
    docs = make_documents([(1, "some text"), (1, "some text")])
    assert language_id.fit_languages(docs) is None
    assert [r.lang_pred for r in language_id.with_language(docs, None).collect()] == ["und", "und"]
    assert language_id.with_language(docs.limit(0), None).count() == 0


def counts(text):
    """The base counts by their definition."""
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(found, found[1:], found[2:]))
    covered = {i + k for i in range(len(found) - 2) if windows[tuple(found[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_equal_their_definition(make_documents, odd_texts):
    texts = [*odd_texts, "a b c\na b c\na b c", "a b c d a b c", "x y\n\nx y\n x y", words("aa", 80, 1), "a# b*|c"]
    docs = make_documents(list(enumerate(texts)))
    found = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text), repr(text)[:40]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}


def test_mixing_meets_its_targets(spark, make_documents):
    docs = make_documents([(i, words("aa" if i % 3 else "bb", 40 + i % 7, i)) for i in range(300)] + [(900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(i % 3 > 0), None) for i in range(0, 300, 2)], "doc_id long, quality int, toxic int")
    model = mixing.fit_domains(docs, labels)
    members = mixing.with_memberships(docs, model).cache()
    steps = mixing.fit_rates(members, model.labels, {"good": 0.9, "poor": 0.1}, "good")
    rows = members.select("n_tokens", "membership", mixing.rate(F.col("membership"), steps).alias("rate")).collect()
    assert min(r.rate for r in rows) >= 0
    totals = sum(r.n_tokens * r.rate * np.array(r.membership) for r in rows)
    good = dict(zip(model.labels, totals))["good"] / totals.sum()
    assert abs(good - 0.9) < 0.01
    mixed = mixing.mix(docs, labels, {"good": 0.9, "poor": 0.1})
    assert mixed.columns == docs.columns and 0 < mixed.count() < docs.count()
    assert mixing.mix(docs, labels.limit(0)).count() == docs.count()


def test_scarce_domains_reach_their_share(spark, make_documents):
    docs = make_documents([(i, words("aa" if i % 20 else "bb", 40 + i % 7, i)) for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 20 > 0), None) for i in range(400)], "doc_id long, quality int, toxic int")
    model = mixing.fit_domains(docs, labels)
    members = mixing.with_memberships(docs, model).cache()
    steps = mixing.fit_rates(members, model.labels, {"good": 0.8, "poor": 0.2}, "good")
    rows = members.select("n_tokens", "membership", mixing.rate(F.col("membership"), steps).alias("rate")).collect()
    totals = dict(zip(model.labels, sum(r.n_tokens * r.rate * np.array(r.membership) for r in rows)))
    assert abs(totals["poor"] / sum(totals.values()) - 0.2) < 0.01
    mixed = mixing.mix(docs, labels, {"good": 0.8, "poor": 0.2})
    assert mixed.where("doc_id % 20 = 0").count() > 60


def test_rows_without_an_id_are_drawn_one_by_one(spark, make_documents):
    texts = [words("aa" if i % 3 else "bb", 40 + i % 7, i) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), None) for i in range(300)], "doc_id long, quality int, toxic int")
    for doc_id in (None, 500):
        docs = make_documents([*enumerate(texts), *((doc_id, words("bb", 40, 1000 + i)) for i in range(200))])
        kept = mixing.mix(docs, labels, {"good": 0.7, "poor": 0.3}).where(F.col("doc_id").eqNullSafe(F.lit(doc_id))).count()
        assert 20 < kept < 180
