"""Dataset manifests, vector codes and the word encoder."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rehome.llm import jobs
from rehome.llm.vector_codes import NearestEntry, decode_vector, encode_vectors, fit_codebooks
from rehome.llm.word_bpe import SharedCoder, WordCoder, decode_ids, encode_texts

ODD_TEXTS = [None, "", " ", "  a", "a  b\n\n c ", "<|endoftext|> x<|ENDOFTEXT|><|startoftext|>", "It's WE'LL 'S", "漢字 😀 é É",
             "=" * 5000, "ab" * 20_000, "a\x00b\x1cc\x85d\xa0e", "\r\n\t x", "ΣΑΣ İ ß ՘!", "é"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree, and for each node its siblings as ``before`` and ``after`` in turn."""
    paths, owners = [[] for _ in nodes], [[n] for n in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run in runs:
            for at in run:
                for owner in owners[at]:
                    paths[owner] += ["".join(nodes[run[0]:at]), "".join(nodes[at + 1:run[-1] + 1])]
        owners = [[o for at in run for o in owners[at]] for run in runs]
        nodes = [digest(*[nodes[at] for at in run]) for run in runs]
    return nodes[0], paths


def manifest_by_hand(rows):
    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    leaf = lambda r, text: digest(*[value(x) for x in (r["doc_id"], r["source"], r["lang"], r["n_chars"], text)])
    groups = {}
    for r in sorted(rows, key=lambda r: (r["source"] is not None, (r["source"] or "").encode(), r["doc_id"])):
        groups.setdefault(r["source"], []).append(r)
    trees = [climb([leaf(r, r["text"]) for r in group]) for group in groups.values()]
    root, upper = climb([top for top, _ in trees])
    found = {}
    for group, (top, paths), above in zip(groups.values(), trees, upper):
        for r, path in zip(group, paths):
            node = leaf(r, r["copy"])
            for before, after in zip((path + above)[::2], (path + above)[1::2]):
                node = digest(before, node, after)
            found[r["doc_id"]] = (leaf(r, r["text"]), top, root, digest(*path, *above), node, node == root)
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 17, "ä": 1}, {"a": 300, "b": 256, None: 2, "c": 257},
                                   {f"s{n}": 1 + n % 3 for n in range(300)}, {"a": 4500}])
def test_manifest_matches_trees_built_by_hand(spark, sizes):
    rng = random.Random(1)
    ids = rng.sample(range(-10_000, 10_000), sum(sizes.values()))
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            text = rng.choice([None, "", "Some Text", "é" * 300])
            rows.append({"doc_id": ids.pop(), "text": text, "lang": rng.choice([None, "en"]), "source": source,
                         "n_chars": rng.choice([None, 7]), "copy": text if rng.random() < .8 else "changed", "tree": 1})
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copy string, tree int")
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.verify_copies(docs, "copy").collect()}
    assert found == manifest_by_hand(rows)


def test_manifest_keeps_repeated_rows_and_takes_an_empty_table(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(1, "x", None, None, None)] * 3 + [(None, None, None, None, None)], schema)
    rows = jobs.verify_copies(docs, "text").collect()
    assert len(rows) == 4 and all(r["verified"] for r in rows) and len({r["leaf"] for r in rows}) == 2
    assert jobs.verify_copies(docs.limit(0), "text").collect() == []


def codes_by_hand(vectors: dict[int, list[int]], parts: int, entries: int, rounds: int):
    rows = [np.array(vectors[i], object) for i in sorted(vectors)]
    size = len(rows[0]) // parts
    codes, errors = [""] * len(rows), [0] * len(rows)
    for part in range(parts):
        pieces = [r[part * size:(part + 1) * size] for r in rows]
        book = pieces[:entries]
        for turn in range(rounds + 1):
            distances = [[sum((piece - entry) ** 2) for entry in book] for piece in pieces]
            nearest = [d.index(min(d)) for d in distances]
            if turn < rounds:
                held = Counter(nearest)
                book = [sum(p for p, n in zip(pieces, nearest) if n == e) // held[e] if held[e] else entry
                        for e, entry in enumerate(book)]
        for at, (n, d) in enumerate(zip(nearest, distances)):
            codes[at] += f"{n:02x}"
            errors[at] += d[n]
    return {i: (code, error) for i, code, error in zip(sorted(vectors), codes, errors)}


@pytest.mark.parametrize("count, spread", [(3, 5), (400, 3), (400, 2000)])
def test_vector_codes_match_a_plain_search(spark, count, spread):
    rng = np.random.default_rng(count + spread)
    vectors = {i * 7 - 50: rng.integers(-spread, spread, 8).tolist() for i in range(count)}
    rows = [(i, v, "x", 1) for i, v in vectors.items()] + [(9001, None, "x", 1), (9002, [1, None] * 4, "x", 1), (9003, [1], "x", 1)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, code string, part int").repartition(5)
    books = fit_codebooks(df, parts=4, entries=6, rounds=3)
    coded = encode_vectors(df, books).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded} == {
        **codes_by_hand(vectors, 4, 6, 3), 9001: (None, None), 9002: (None, None), 9003: (None, None)}
    back = encode_vectors(df, books, "vector").join(df.select("vec_id", "vector"), "vec_id").select(
        "error", "vector", decode_vector("code", books).alias("decoded")).where("error is not null").collect()
    assert all(sum((a - b) ** 2 for a, b in zip(r["vector"], r["decoded"])) == r["error"] for r in back)


def test_vector_codes_of_empty_and_extreme_input(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert encode_vectors(none, fit_codebooks(none)).collect() == []
    missing = spark.createDataFrame([(1, None)], "vec_id long, vector array<long>")
    assert [tuple(r) for r in encode_vectors(missing, fit_codebooks(missing)).collect()] == [(1, None, None)]
    empty = spark.createDataFrame([(1, []), (2, [])], "vec_id long, vector array<long>")
    assert {r["code"] for r in encode_vectors(empty, fit_codebooks(empty)).collect()} == {"00" * 8}
    huge = spark.createDataFrame([(1, [2 ** 62] * 3), (2, [-2 ** 62] * 3)], "vec_id long, vector array<long>")
    assert [r["error"] for r in encode_vectors(huge, fit_codebooks(huge)).collect()] == [0, 0]


def test_grid_cells_keep_every_nearest_entry():
    rng = np.random.default_rng(0)
    entries, points = rng.integers(-900, 900, (16, 3)), rng.integers(-1000, 1000, (5000, 3))
    search = NearestEntry(entries)
    for part in np.split(points, 5):
        distances = ((part[:, None] - entries) ** 2).sum(axis=2)
        found, distance = search.find(part)
        assert (found == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
    assert search.candidates.sum() < 0.7 * search.candidates.size


@pytest.fixture(scope="module")
def definition(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_word_encoder_matches_the_tokenizer_library(definition):
    from tokenizers import Tokenizer

    tokenizer, coder, rng = Tokenizer.from_str(definition), WordCoder(definition), random.Random(0)
    parts = ["a", " ", "\n", "The", "'s", "é", "12", "...", "漢", "ation", "<|endoftext|>", "<|", "\x1c", "\xa0", "́", "ß"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(2000)]
    texts += ["".join(map(chr, rng.choices([*range(1, 0x600), *range(0x800, 0xD800)], k=30))) for _ in range(2000)]
    ids, counts = coder.encode(pa.array(texts))
    ends = np.cumsum(counts)
    for text, end, count, decoded in zip(texts, ends, counts, coder.decode(ids, counts).to_pylist()):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids[end - count:end].tolist() == expected, text
        assert decoded == tokenizer.decode(expected, skip_special_tokens=False)


def test_word_encoding_of_a_table(spark, definition):
    from tokenizers import Tokenizer

    tokenizer, coder = Tokenizer.from_str(definition), SharedCoder(spark, definition)
    df = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id int, text string, ids int, `a.b` string")
    rows = decode_ids(encode_texts(df, coder), coder).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        expected = tokenizer.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == expected
        assert r.decoded == tokenizer.decode(expected, skip_special_tokens=False) and r["a.b"] == "x"
    assert encode_texts(df.limit(0), coder).collect() == []
    nothing = df.select("doc_id", F.lit(None).cast("binary").alias("ids"))
    assert {r.decoded for r in decode_ids(nothing, coder).collect()} == {None}
