"""Benchmark passages in made-up documents against a direct search."""

from __future__ import annotations

import random
import re

from tallyline.llm.phrase_index import contamination, item_phrases, build_index, near_matches, word_counts

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ITEMS = "item_id long, text string, word string"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def direct(documents, items):
    windows = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add("" if item_id is None else str(item_id))
    out = []
    for doc_id, text in documents:
        w, hit, found = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= owners
        out.append((doc_id, len(w), len(hit), sorted(found)))
    return sorted(out, key=repr)


def test_matches_equal_direct_search(spark, make_documents, odd_texts):
    pick = random.Random(2)
    some = lambda n: [pick.choice(["the", "The", "of", "É", "é", "x1", *[f"w{i}" for i in range(60)]]) for _ in range(n)]
    items = [(i, " ".join(some(pick.choice([1, 2, 9, 10, 11, 30])))) for i in range(12)]
    items += [(50, items[-1][1]), (None, "alone, again"), (51, None), (52, "!?"), (53, "the the the the the the the the the the the"), (54, "never-seen words")]
    documents = []
    for i in range(80):
        w = some(pick.choice([0, 5, 40, 120]))
        for _ in range(pick.choice([0, 0, 1, 3])):
            passage = words(pick.choice(items)[1])
            at = pick.randrange(len(w) + 1)
            w[at:at] = passage[pick.randrange(3):]
        documents.append((i % 70, pick.choice([" ", ", ", "\n"]).join(w)))
    documents += [(None, "Alone again"), (900, "the " * 30)] + [(1000 + i, t) for i, t in enumerate(odd_texts)]
    table = spark.createDataFrame([(*item, "x") for item in items], ITEMS)
    found = contamination(make_documents(documents), table).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=repr) == direct(documents, items)


def test_near_matches_need_no_order(spark, make_documents):
    passage = "amber birch cedar dogwood elm fir ginkgo hazel ivy juniper"
    texts = [passage, "fir elm dogwood x cedar y birch amber", "amber birch cedar " + "x " * 60 + "dogwood elm", "amber birch"]
    phrases = item_phrases(spark.createDataFrame([(1, passage, "x")], ITEMS))
    index = build_index(make_documents(list(enumerate(texts))), phrases)
    ids = index.where("place = 0").select("text", "doc_id")
    near = near_matches(index, word_counts(index), phrases, n=3, span=12).join(ids, "text")
    # The rarest words, ginkgo, hazel and ivy, stand in the first text only.
    assert [(r.doc_id, r.item) for r in near.collect()] == [(0, "1")]


def test_empty_tables(spark, make_documents):
    items = spark.createDataFrame([], ITEMS)
    assert contamination(make_documents([]), items).collect() == []
    assert [tuple(r) for r in contamination(make_documents([(1, "one two")]), items).collect()] == [(1, 2, 0, [], 0)]
