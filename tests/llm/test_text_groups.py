"""Similarity join, components, sharding and vector search against brute force."""

from __future__ import annotations

import random
import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import functions as F

from tallyline.llm import ring_shards, shingle_join, vector_graph
from tallyline.llm.components import connected_components
from tallyline.llm.tables import stored


def brute_groups(rows):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min(rows[i][0] for i, h in enumerate(group) if h == g) for g in set(group)}
    return sorted((rows[i][0], len(s), smallest[group[i]]) for i, s in enumerate(sets))


def test_groups_equal_brute_force(make_documents, odd_texts):
    pick = random.Random(3)
    passage = [f"shared{i}" for i in range(40)]
    rows = []
    for family in range(25):
        base = [f"w{pick.randrange(400)}" for _ in range(pick.choice([5, 30, 90]))] + passage * (family % 2)
        for _ in range(pick.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(pick.choice([0, 1, 2, 4])):
                copy[pick.randrange(len(copy))] = f"new{pick.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy)))
    rows += [(1000 + i, t) for i, t in enumerate(odd_texts)] + [(2000, "A b C d e"), (2001, "a B c D\te"), (2002, "one two"), (2003, "One  TWO")]
    found = shingle_join.similar_groups(make_documents(rows)).collect()
    assert sorted(map(tuple, found)) == brute_groups(rows)


def test_entries_meet_for_all_similar_sets():
    pick = np.random.default_rng(5)
    for n in [2, 3, 7, 20, 60, 200]:
        for _ in range(60):
            universe = np.unique(pick.integers(1, 1 << 47, size=3 * n + 8, dtype=np.uint64))
            frequent = universe[pick.random(len(universe)) < pick.random()]
            a = np.sort(pick.choice(universe, n, replace=False))
            b = np.union1d(np.delete(a, pick.integers(0, n, size=n // 12)), pick.choice(universe, n // 12, replace=False))
            if shingle_join.similar(a, b, 85) and not np.array_equal(a, b):
                x, y = (shingle_join.index_entries(s, frequent, 85)[0] for s in (a, b))
                assert len(np.intersect1d(x, y)), (n, len(frequent))
                assert shingle_join.may_be_similar(shingle_join.parity_bitmap(a), shingle_join.parity_bitmap(b), len(a) + len(b), 85)


def test_texts_just_too_different_are_rarely_compared(make_documents):
    """Made-up copies of one text, all more different from each other than the limit allows, beside two similar ones."""
    pick = random.Random(4)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(80):
        copy = list(base)
        for place in pick.sample(range(0, 150, 5), 6):
            copy[place] = f"new{i}x{place}"
        rows.append((i, " ".join(copy)))
    rows.append((80, rows[7][1] + " more"))
    sets = shingle_join.build_sets(make_documents(rows))
    entries = shingle_join.shared_entries(sets, shingle_join.frequent_shingles(sets), 85)
    alone = sets.sparkSession.createDataFrame([], "node long, root long")
    pairs = {(r.a, r.b) for r in shingle_join.pairs_between(entries, alone, sets, 85).collect()}
    ids = {r.doc_id: r.set_id for r in sets.collect()}
    assert tuple(sorted((ids[7], ids[80]))) in pairs
    assert len(pairs) < 80 * 79 // 2 // 4


def test_entries_are_grouped_in_turns_of_about_equal_size(make_documents):
    pick = random.Random(6)
    sets = shingle_join.build_sets(make_documents([(i, " ".join(f"w{pick.randrange(10**6)}" for _ in range(150))) for i in range(200)]))
    frequent = shingle_join.frequent_shingles(sets)
    turns = [[tuple(r) for r in part.collect()] for part in shingle_join.set_entries(sets, frequent, 85)]
    expected = [
        (int(np.uint64(entry).astype(np.int64)), r.set_id) for r in sets.collect()
        for entry in shingle_join.index_entries(shingle_join.unpacked(r.tokens), frequent, 85)[0]
    ]
    assert sorted(row[:2] for part in turns for row in part) == sorted(expected)
    assert max(map(len, turns)) < 0.6 * len(expected)
    assert not set.intersection(*({row[0] for row in part} for part in turns))


def test_stored_texts_take_little_room(spark, make_documents):
    """Made-up words of a few syllables, which leave no long repeats."""
    pick = random.Random(8)
    texts = [" ".join("".join(pick.choices(["an", "er", "tion", "he", "lo", "es"], k=3)) for _ in range(400)) for _ in range(300)]
    table = stored(make_documents(list(enumerate(texts))).coalesce(1), "texts")
    size = sum(Path(urlparse(f).path).stat().st_size for f in table.inputFiles())
    assert size < 0.35 * sum(map(len, texts)) and table.count() == 300


def test_id_filter_marks_all_ids_and_few_others(spark):
    is_marked = shingle_join._id_filter(spark.range(-500, 500))
    assert is_marked(np.arange(-500, 500)).all() and is_marked(np.arange(10**6, 2 * 10**6)).mean() < 0.01


def test_one_document_of_each_group_stays(make_documents):
    text = " ".join(f"w{i}" for i in range(60))
    docs = make_documents([(5, text), (3, text), (3, text), (9, text + " more"), (7, "another text of its own"), (8, None)])
    kept = shingle_join.keep_one_per_group(docs, 5, 80)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 7, 8]
    assert shingle_join.keep_one_per_group(docs.limit(0)).count() == 0


def test_documents_that_surely_stay_are_not_joined(make_documents):
    kept = shingle_join.keep_one_per_group(make_documents([(1, "a text"), (2, "a text"), (3, "another one")]))
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union") and plan.count("Join") == 1 and kept.count() == 2


def test_near_copies_are_dropped_by_row_and_not_by_id(make_documents):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (None, a + " more"), (None, "clean text without an id"), (None, b), (None, b + " more"), (4, c), (4, "other text, same id"), (None, None)]
    kept = shingle_join.keep_one_per_group(make_documents(rows), 5, 80).collect()
    found = [(r.doc_id, r.text) for r in kept]
    assert len(found) == 6 and {rows[0], rows[2], rows[5], rows[6], rows[7]} < set(found)
    assert len({rows[3], rows[4]} & set(found)) == 1


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}, 200: 200, 201: 200}


def test_shards_are_even_and_gapless(make_documents, odd_texts):
    docs = make_documents([(i, odd_texts[i % len(odd_texts)]) for i in range(403)] + [(None, "x"), (1, "y"), (1, "y")])
    rows = ring_shards.shard_documents(docs, shards=10).toPandas()
    sizes = rows.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(rows) == 406 and len(sizes) == 10 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    assert ring_shards.shard_documents(docs.limit(0), shards=10).count() == 0


def test_vector_search_recall_and_odd_vectors(spark):
    pick = np.random.default_rng(1)
    vectors = pick.normal(size=(1500, 16)).astype(np.float32)
    vectors[700:1000] = vectors[700]  # made-up copies of one vector
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] + [1.0] * 15), (5004, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = vector_graph.search(table, table.where(F.col("vec_id") % 50 == 0), rows_per_shard=600).collect()
    got: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = []
    for query in range(0, 1500, 50):
        apart = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(1500), apart)) if i != query][:10]
        hits.append(len(set(best) & set(got[query])) / 10)
        assert len(got[query]) == 10 and query not in got[query]
    assert np.mean(hits) >= 0.9 and got[700] == list(range(701, 711))
    assert not any(r.query_id >= 5000 or r.vec_id >= 5000 for r in found)


def nearest_recall(spark, values, every):
    """Share of the true ten nearest that the search finds, by brute force on made-up vectors."""
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_graph.search(table, table.where(F.col("vec_id") % every == 0)).collect()
    exact = np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    hits = 0
    for query in range(0, len(rows), every):
        apart = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        true = {int(i) for i in np.lexsort((np.arange(len(rows)), apart))[:10]}
        hits += len(true & {r.vec_id for r in found if r.query_id == query})
    return hits / (10 * len(range(0, len(rows), every)))


def test_far_clusters_and_huge_values_are_searched(spark):
    draw = np.random.default_rng(8)
    clusters = draw.normal(size=(40, 16)) * 100
    values = clusters[draw.integers(0, 40, 4000)] + draw.normal(size=(4000, 16))
    assert nearest_recall(spark, values, 50) >= 0.9
    assert nearest_recall(spark, draw.normal(size=(300, 4)) * 1e25, 30) >= 0.9
