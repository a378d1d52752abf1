"""Exact and near duplicates, repeated passages, and the helpers below them, against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rehome.llm.bloom import fill_filter, hits, join_few
from rehome.llm.components import connected_components
from rehome.llm.exact_dedup import drop_duplicates, mark_duplicates
from rehome.llm.near_dedup import drop_near_duplicates, near_duplicate_groups, simhash
from rehome.llm.passages import WordHasher, remove_repeated_passages

CELLS = 2 ** 12  # so small that false alarms of the filter are common
DOCS = "doc_id long, text string, kept string, _size int"


def _docs(spark, texts):
    """Rows with extra columns whose names clash with those that the operators add or use."""
    return spark.createDataFrame([(i, t, f"own {i}", i) for i, t in texts], DOCS).repartition(5)


def _top(parent, x):
    while parent[x] != x:
        x = parent[x]
    return x


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: random words, copies, near copies, shared passages, odd and very long ones."""
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(120)]
    passage = " ".join(rng.choices(words, k=30))
    out = base + [rng.choice(base) for _ in range(40)] + [b.replace(" ", "\n", 2) for b in base[:20]]
    out += [f"{rng.choice(base)} {passage}\t{rng.choice(base)}" for _ in range(30)]
    out += [b.upper() + " tail" for b in base[:15]]
    out += [None, None, "", " \n", "x", "x", "a b c", "<|", passage, "word " * 30_000, "y" * 100_000]
    return list(enumerate(out, start=3))


def test_components_match_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1200)]
    edges += [(5000, i) for i in range(5001, 5100)] + [(9, 9), (7777, 7777)]
    parent = {n: n for e in edges for n in e}
    for a, b in edges:
        a, b = _top(parent, a), _top(parent, b)
        parent[max(a, b)] = min(a, b)
    df = spark.createDataFrame([*edges, *edges[:5], (None, 3)], "a long, b long")
    got = [tuple(r) for r in connected_components(df).collect()]
    assert len(got) == len(parent) and dict(got) == {n: _top(parent, n) for n in parent}
    assert connected_components(df.where("a < 0")).count() == 0
    names = spark.createDataFrame([("b", "a"), ("c", "b"), ("z", "y")], "a string, b string")
    assert dict(tuple(r) for r in connected_components(names).collect()) == {
        "a": "a", "b": "a", "c": "a", "y": "y", "z": "y"}


def test_filter_never_misses(spark):
    values = spark.range(4000).select((F.col("id") % 3000 * 7919).alias("h")).repartition(7)
    once, twice = fill_filter(values, 2 ** 16), fill_filter(values, 2 ** 16, repeated=True)
    everything = np.arange(3000) * 7919
    assert hits(once, everything).all() and hits(twice, everything[:1000]).all()
    assert hits(twice, everything[1000:]).mean() < 0.2 and hits(once, everything + 1).mean() < 0.2


def test_join_few_is_a_left_join(spark):
    rows = spark.range(500).select(F.when(F.col("id") > 5, F.col("id") % 50).alias("k"), "id")
    few = spark.createDataFrame([(1, "a"), (7, "b"), (99, "c")], "k long, v string")
    got, expected = join_few(rows, few, "k", CELLS), rows.join(few, "k", "left")
    assert got.exceptAll(expected).count() == 0 and got.count() == 500


def test_exact_duplicates(spark, texts):
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(key.encode()).hexdigest())
                for key, g in groups.items() for _, i in g}
    docs = _docs(spark, texts)
    for cells in (CELLS, 2 ** 20):
        rows = mark_duplicates(docs, filter_cells=cells).collect()
        assert len(rows) == len(texts)
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == expected
    kept = drop_duplicates(docs.union(docs), filter_cells=CELLS)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, e in expected.items() if e[2])
    assert mark_duplicates(docs.where("doc_id < 0")).count() == 0


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, texts):
    short = [(i, t) for i, t in texts if len(t or "") < 10_000]
    prints = {i: _plain_fingerprint(t) for i, t in short}
    assert all(simhash((t or "").encode()) == prints[i] for i, t in short)
    parent = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 4:
                x, y = _top(parent, a), _top(parent, b)
                parent[max(x, y)] = min(x, y)
    docs = _docs(spark, short)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", _top(parent, i)) for i in prints}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in prints if _top(parent, i) == i)
    assert near_duplicate_groups(docs.where("doc_id < 0")).count() == 0


def test_links_of_every_small_distance_are_found(spark):
    """Fingerprints at chosen distances, in pairs far from each other; texts play no part."""
    from rehome.llm.near_dedup import _link_runs, variant_keys

    rng = random.Random(2)
    pairs = []
    for distance in [1, 2, 3, 4] * 60 + [5, 6] * 20:
        a = rng.getrandbits(64)
        pairs.append((distance, a, a ^ sum(1 << b for b in rng.sample(range(64), distance))))
    signed = lambda v: v - 2 ** 64 if v >= 2 ** 63 else v
    df = spark.createDataFrame([(signed(v),) for _, a, b in pairs for v in (a, b)], "fingerprint long")
    keyed = df.select(F.explode(F.array(*variant_keys("fingerprint"))).alias("k"), "fingerprint").select("k.*", "fingerprint")
    runs = keyed.repartition(3, "bit", "rest").sortWithinPartitions("bit", "rest")
    links = {frozenset(r) for r in runs.mapInArrow(lambda b: _link_runs(4, b), "a long, b long").collect()}
    assert links == {frozenset((signed(a), signed(b))) for d, a, b in pairs if d <= 4}


def test_repeated_passages(spark, texts):
    texts = texts + [(10 ** 6 + i, f" a  b {end}") for i, end in enumerate(["", "\u2028", "\x85", "\n", "\u2029\n", "\r\n"])]
    first, expected = {}, {}
    for i, t in texts:
        words = (t or "").encode().split()
        gone = np.zeros(len(words), bool)
        for p in range(len(words) - 12):
            if first.setdefault(tuple(words[p:p + 13]), i) < i:
                gone[p:p + 13] = True
        expected[i] = (len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    docs = _docs(spark, texts)
    named = docs.withColumns({"_starts": F.lit(1), "_cut_id": F.lit(2), "a.b": F.lit(3)})
    rows = remove_repeated_passages(named, filter_cells=CELLS * 16).collect()
    assert {(r["_starts"], r["_cut_id"], r["a.b"]) for r in rows} == {(1, 2, 3)}
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == expected
    assert any(e[1] and e[2] for e in expected.values())
    assert remove_repeated_passages(docs.where("doc_id < 0")).count() == 0


def test_word_hashes_depend_on_the_word_only():
    hasher = WordHasher()
    hashes, starts = hasher.word_hashes(b"  one two\tone\n" + b"x" * 3_000_000 + b" two")
    assert starts.tolist() == [2, 6, 10, 14, 3_000_015]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[4] and len(set(hashes.tolist())) == 3
