"""Near duplicates, neighbours, languages and toxicity: brute force or held-out accuracy."""

import math
import os
import random
from itertools import combinations

import numpy as np
import pytest

from strata.llm import language, set_join, toxicity, vector_search


def brute_groups(rows, size, percent):
    sets = {}
    for key, text in rows:
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    return {k: (len(sets[k]), root[k]) for k in sets}


@pytest.mark.parametrize("size,threshold", [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_near_duplicates_equal_brute_force(spark, size, threshold):
    rng = random.Random(size)
    rows = [(2**60 + 1, None), (1, ""), (2, "Two words"), (3, "two  WORDS"), (4, "two")]
    for _ in range(12):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([4, 12, 40, 200]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(9)}"
            rows.append((len(rows), " ".join(copy[rng.randrange(2) :])))
    docs = spark.createDataFrame([(k, t, k) for k, t in rows], "doc_id long, text string, node long")
    found = set_join.near_duplicates(docs, size, threshold).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_groups(rows, size, round(threshold * 100))


def test_similar_sets_share_an_index_entry_whatever_the_tolerance():
    rng = np.random.default_rng(3)
    for crowd in (10, 10**9, 10**15):  # a larger crowd makes tolerant segments pay
        index = set_join.bands(0.8, 2000, crowd)
        for n in (5, 11, 60, 300):
            one = np.unique(rng.integers(0, 2**63, n).astype(np.uint64) * np.uint64(2))
            drop = math.floor(n * 0.2)
            other = np.delete(one, rng.choice(len(one), drop, replace=False))
            if drop:
                assert set(set_join.signatures(one, index, 0.8).tolist()) & set(set_join.signatures(other, index, 0.8).tolist())


def test_neighbours_leave_out_unusable_vectors_and_order_ties(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0]), (4, [0.0, 0.0]), (5, None), (6, [float("nan"), 1.0]), (7, [None, 1.0]), (8, [0.0, 1.0]), (8, [0.0, 1.0])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, rank int")
    found = vector_search.search(vectors, vectors.filter("vec_id in (1, 4)"), k=5).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found] == [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 8, 0.0)]


def test_neighbours_equal_brute_force_mostly_and_scores_exactly(spark):
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((12_000, 24))
    rows[:4000] = rows[0] + 0.05 * rows[:4000]  # a third are near copies
    rows[4000:5000] = rows[4000]  # and many are equal
    vectors = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + [(-1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.search(vectors, vectors.filter("vec_id % 100 = 0")).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    unit, hits = rows / np.linalg.norm(rows, axis=1)[:, None], 0
    assert sorted(found) == list(range(0, 12_000, 100))
    for q, ranked in found.items():
        near = unit @ unit[q]
        near[q] = -2
        assert sorted(ranked) == [1, 2, 3, 4, 5] and all(abs(near[v] - score) < 1e-12 for v, score in ranked.values())
        hits += len({v for v, _ in ranked.values()} & set(np.lexsort((np.arange(len(near)), -near.round(13)))[:5]))
    assert hits >= 0.9 * 5 * len(found)


def test_share_of_vectors_compared_falls_as_the_table_grows():
    shares = []
    for n in (1_000, 4_000, 16_000):
        vectors = np.random.default_rng(n).standard_normal((n, 64))
        forest = vector_search.Forest.of(vectors, n)
        low, high = forest.ranges(vectors[:50], vector_search.EFFORT * n**vector_search.GROWTH)
        found = np.zeros((50, n), bool)
        for tree in range(vector_search.TREES):
            own = vector_search.strings(vectors, tree)
            found |= (own >= low[tree][:, None]) & (own <= high[tree][:, None])
        shares.append(found.mean())
    assert shares[0] > shares[1] > shares[2]


def test_neighbours_in_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.search(empty, empty).collect() == []


def test_language_held_out_and_code_switched(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    found = language.run_language(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null")
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.count()
    model = language.learn([("en", "the house and this water".split())] * 40 + [("de", "das haus und dieses wasser".split())] * 40)
    _, chances = model.words(["the water and this house das wasser und dieses haus"])
    assert [model.languages[i] for i in chances.argmax(axis=1)] == ["en"] * 5 + ["de"] * 5
    assert model.predict([None, "", "12 !?", "²½"])["lang_pred"].tolist() == ["und"] * 4
    assert language.learn([]).predict(["word"])["lang_pred"].tolist() == ["und"]


def test_toxicity_held_out(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    found = toxicity.run_toxicity(spark, sf001).join(labels, "doc_id").filter("held_out")
    caught, flagged, toxic = (found.filter(c).count() for c in ("predicted = 1 and toxic = 1", "predicted = 1", "toxic = 1"))
    assert toxic and caught >= 0.6 * toxic and caught >= 0.7 * flagged
    assert found.filter("score < 0 or score > 1 or score is null").count() == 0


def test_toxicity_without_both_classes_gives_the_one_there_is(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    assert [r["score"] for r in toxicity.fit(docs, labels).score(docs).collect()] == [0.0, 0.0]
