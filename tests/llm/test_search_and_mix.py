"""Top-k search and source mixing against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from rehome.llm.mixing import mix, route, share_out
from rehome.llm.topk_search import SortedLists, top_k


def _best(vectors, query_id, k):
    def score(other):
        return sum(a * b for a, b in zip(vectors[query_id], vectors[other]))

    return sorted(((-score(v), v) for v in vectors if v != query_id))[:k]


def test_top_k_matches_brute_force(spark, monkeypatch):
    from rehome.llm import topk_search

    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 64)  # several blocks and query groups from few rows
    monkeypatch.setattr(topk_search, "QUERY_ROWS", 8)
    monkeypatch.setattr(topk_search, "FIRST_BLOCKS", 1)
    rng = random.Random(3)
    vectors = {i: [rng.randint(-3, 3) for _ in range(6)] for i in range(300)}  # small values: many ties
    vectors |= {300: [0] * 6, 301: [], 302: [2, 2], 303: vectors[1], 304: [9] * 9}
    rows = [*vectors.items(), (400, None), (401, [1, None, 2]), (None, [1])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, vector array<long>, score int")
    asked = [i for i in vectors if i % 10 == 0 or i > 299]
    got = defaultdict(list)
    for r in top_k(df.union(df.where("vec_id = 5")), df.where(F.col("vec_id").isin(asked)), 7).collect():
        got[r.query_id].append((r["rank"], -r.score, r.vec_id))
    assert {q: sorted(v) for q, v in got.items()} == {
        q: [(n, *b) for n, b in enumerate(_best(vectors, q, 7), start=1)] for q in asked}
    few = df.where("vec_id < 3")
    assert top_k(few, few, 10).count() == 6 and top_k(few.where("vec_id < 0"), few, 10).count() == 0


def test_search_stops_before_it_has_met_all_vectors():
    """With one telling dimension the bound falls below the k-th score early."""
    rng = np.random.default_rng(0)
    vectors = np.c_[np.arange(20_000), rng.integers(0, 3, (20_000, 3))].astype(np.int64)
    lists = SortedLists(np.arange(20_000), vectors)
    reads = []

    class Counted(np.ndarray):
        def __getitem__(self, rows):
            reads.append(np.size(rows))
            return np.asarray(self)[rows]

    lists.vectors = vectors.view(Counted)
    ids, scores = lists.search(np.array([5, 1, 0, 0]), -1, 10)
    expected = vectors @ np.array([5, 1, 0, 0])
    order = np.lexsort((np.arange(20_000), -expected))[:10]
    assert ids.tolist() == order.tolist() and scores.tolist() == expected[order].tolist()
    assert sum(reads) < 2_000


def test_targets_are_capped_and_shared_again():
    assert share_out(100, {"a": 50, "b": 50}, {"a": 1, "b": 3}) == {"a": 25, "b": 75}
    assert share_out(100, {"a": 90, "b": 10}, {"a": 1, "b": 9}) == {"a": 70, "b": 30}
    assert share_out(12, {"a": 1, "b": 1, "c": 10}, {"a": 5, "b": 5, "c": 1}) == {"a": 3, "b": 3, "c": 6}
    assert share_out(0, {}, {}) == {} and share_out(5, {"a": 5}, {}) == {"a": 0}


def test_flow_prefers_new_text_and_meets_overlapping_quotas():
    groups = {("a",): 100, ("a", "b"): 100, ("b",): 10}
    used = route(groups, {"a": 120, "b": 90})
    assert used == {("a",): 100, ("a", "b"): 100, ("b",): 10}
    used = route(groups, {"a": 0, "b": 320})
    assert sum(used.values()) == 320 and used["a",] == 0 and used["b",] >= 20
    assert route({(): 5, ("a",): 5}, {"a": 99}) == {(): 0, ("a",): 15}


def test_mix_meets_targets(spark, monkeypatch):
    from rehome.llm import mixing

    monkeypatch.setattr(mixing, "DOCS_AT_THE_EDGE", 50)
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "c", "d", None, ""]) if i % 3 else "a", rng.randint(1, 60), "x") for i in range(3000)]
    rows += [(3001, "b", None, "x"), (3002, "b", -5, "x"), (3003, "b", 0, "x"), (None, "c", 7, "x")]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, _base string")
    got = mix(df.repartition(7), "size", "source").collect()
    assert len(got) == len(rows) and all(0 <= r.uses <= 3 for r in got)
    again = mix(df.repartition(2), "size", "source").collect()
    assert {(r.doc_id, r.uses) for r in got} == {(r.doc_id, r.uses) for r in again}
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        size = max(r["size"] or 0, 0)
        sizes[r.source] += size
        taken[r.source] += size * r.uses
        targets[r.source] = r.target
    order = ["", "a", "b", "c", "d", None]
    assert targets == share_out(sum(sizes.values()), sizes, {s: 1 + i % 3 for i, s in enumerate(order)})
    assert all(abs(taken[s] - targets[s]) <= 10 for s in sizes)
    assert all(r.source_size == sizes[r.source] for r in got)
    assert mix(df.where("doc_id < 0"), "size", "source").count() == 0


def test_mix_of_overlapping_sources(spark):
    rows = [(i, [["news"], ["web"], ["news", "web"], []][i % 4], 10) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, tags array<string>, size long")
    uses = defaultdict(int)
    for r in mix(df, "size", "tags", {"news": 3, "web": 1}).collect():
        uses[tuple(r.tags)] += r.uses * 10
    assert uses[()] == 0 and uses[("web",)] == 1000
    assert abs(sum(uses.values()) - 4000) <= 20
