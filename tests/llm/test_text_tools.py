"""Encoding, token files, toxicity, personal data and page rules."""

from __future__ import annotations

import ipaddress
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rehome.llm.byte_bpe import (SPLIT_PATTERN, BytePairVocabulary, PrefixTable, SharedVocabulary, TextEncoder,
                                 decode_ids, encode_texts, read_ranks)
from rehome.llm.personal_data import _luhn, find_entities, replace_personal_data, surrogate
from rehome.llm.range_coder import decode_block, encode_block
from rehome.llm.toxicity import fit, fit_label_model
from rehome.llm.url_filters import alias_links, judge_pages

ODD_TEXTS = [None, "", " ", "  a", "a  b\n\n c ", "<|endoftext|> x <|endoftext|>", "it's we'll 'S", "漢字 😀 é", "=" * 5000,
             "ab" * 20_000, "a\x00b", "\r\n\t x"]


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return BytePairVocabulary(ranks)


@pytest.fixture(scope="module")
def reference(ranks):
    import tiktoken

    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoder_matches_the_merge_procedure(vocabulary, reference):
    encoder, rng = TextEncoder(vocabulary), random.Random(0)
    parts = ["a", " ", "  ", "\n", "the", "'s", "é", "12", "...", "漢", "-" * 9, "ation", " of", "\t", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)] + [t for t in ODD_TEXTS if t]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == reference.encode_ordinary(text), text


def test_appends_and_edits_agree_with_encoding_afresh(vocabulary):
    rng = random.Random(1)
    for _ in range(300):
        data = "".join(rng.choices("aethionrs漢-=", k=rng.randint(0, 300))).encode()
        table = PrefixTable(vocabulary, data[:40])
        table.append(data[40:])
        assert table.last == PrefixTable(vocabulary, data).last
        start = rng.randint(0, len(data))
        end, new = rng.randint(start, len(data)), b"tion-"[:rng.randint(0, 5)]
        table.replace(start, end, new)
        whole = PrefixTable(vocabulary, data[:start] + new + data[end:])
        assert (table.data, table.last, table.ids()) == (whole.data, whole.last, whole.ids())


def test_encoding_jobs_round_trip(spark, tokenizer_dir, reference):
    shared = SharedVocabulary(spark, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD_TEXTS)], "doc_id int, text string, ids int")
    rows = decode_ids(encode_texts(df, shared), shared).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        text = ODD_TEXTS[r.doc_id] or ""
        assert bytes(r.decoded).decode() == text
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == reference.encode_ordinary(text)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 299), max_size=3000), st.integers(300, 60_000))
def test_range_coder_round_trip(ids, vocabulary_size):
    ids = np.array(ids, np.int64)
    data = encode_block(ids, vocabulary_size)
    back, end = decode_block(data + b"rest")
    assert back.tolist() == ids.tolist() and end == len(data)


def test_range_coder_compresses_and_notices_damage():
    rng = np.random.default_rng(0)
    ids = np.tile(rng.integers(0, 50_000, 500), 400)
    data = encode_block(ids, 50_257)
    assert len(data) * 8 < 6 * len(ids)
    for at in (9, len(data) // 2, len(data) - 9):
        with pytest.raises(ValueError):
            decode_block(data[:at] + bytes([data[at] ^ 1]) + data[at + 1:])


def test_words_with_different_signs_share_their_letters(tokenizer_dir, monkeypatch):
    from tokenizers import Tokenizer

    from rehome.llm.token_files import WordTokenizer

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    coder, merged = WordTokenizer(definition), []
    merge = coder._merge_letters
    monkeypatch.setattr(coder, "_merge_letters", lambda runs: merged.extend(runs.to_pylist()) or merge(runs))
    texts = ["", " ", "So word, word. word; word\nword", "it's 'so, don't!\n\nWell,'s x1,y2 3a.", "a\x0b\nb c.\nD \n e\r\nf",
             "x<|endoftext|>y  <|endoftext|>, <|endof", "\u00e9t\u00e9.\n\u00c8 \u041f\u0440\u0438\u0432\u0435\u0442, \u4e2d\u6587,abc\u3002d a\u0301,b",
             "a\0b c,\0d", "".join(map(chr, range(0x5C))) + "word, b\u00a0\nc"]
    ids, counts = coder.encode(pa.array(texts))
    expected = [e.ids for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected
    assert merged.count(" word") == 1 and len(merged) == len(set(merged))


@pytest.mark.parametrize("remembered", [2 ** 23, 40])
def test_words_of_earlier_texts_are_remembered(tokenizer_dir, monkeypatch, remembered):
    from tokenizers import Tokenizer

    from rehome.llm import token_files

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    monkeypatch.setattr(token_files, "REMEMBERED_BYTES", remembered)
    coder, merged = token_files.WordTokenizer(definition), []
    merge = coder._merge_letters
    monkeypatch.setattr(coder, "_merge_letters", lambda runs: merged.extend(runs.to_pylist()) or merge(runs))
    rng, library = random.Random(3), Tokenizer.from_str(definition)
    parts = [" ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", "\u3000", "\0", "word", "B", "\xe9", "\xd7", "\u0416", "\u0301", "\u4e2d", "'",
             "'s", "'re", ",", ".", "12", "\xb2", "<|endoftext|>", "<|end"]
    for _ in range(3):
        texts = ["some early words"] + ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(2000)]
        # The first text isn't part of the slice.
        ids, counts = coder.encode(pa.array(["before", *texts]).slice(1))
        expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected
    assert merged.count(" early") == 1
    assert pa.compute.sum(pa.compute.binary_length(coder.known)).as_py() <= remembered


def test_token_files_hold_every_document_in_order(spark, tokenizer_dir, tmp_folder):
    from tokenizers import Tokenizer

    from rehome.llm.token_files import read_token_files, write_token_files

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    texts = ODD_TEXTS + [f"some words, number {i}.\nAnd more" for i in range(300)]
    rng, parts = random.Random(2), [" ", "  ", "a", "<|endoftext|>", "\xa0", "\x1c", "\n", "'s", "\0", "é", "\u2003", "."]
    texts += ["".join(rng.choices(parts, k=30)) for _ in range(1000)]
    docs = spark.createDataFrame([(i * 3 - 9, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    write_token_files(docs.repartition(6), definition, os.path.join(tmp_folder, "files"), 2)
    tokenizer, start, expected = Tokenizer.from_str(definition), 0, []
    for i, t in enumerate(texts):
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((i * 3 - 9, start, zlib.crc32(ids.tobytes())))
        start += len(ids)
    rows = read_token_files(spark, os.path.join(tmp_folder, "files")).select("id", "start", F.crc32("ids")).collect()
    assert sorted(map(tuple, rows)) == expected


def test_no_documents_give_no_token_files(spark, tokenizer_dir, tmp_folder):
    from rehome.llm.token_files import read_token_files, write_token_files

    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert write_token_files(docs, definition, os.path.join(tmp_folder, "none"), 2).collect() == []
    assert read_token_files(spark, os.path.join(tmp_folder, "none")).collect() == []


def test_label_model_finds_good_voters_and_discounts_copies():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.2
    vote = lambda hit, false: np.where(truth, rng.random(4000) < hit, rng.random(4000) < false).astype(float)
    good, weak = [vote(0.8, 0.02) for _ in range(3)], vote(0.5, 0.45)
    votes = np.stack([*good, weak, weak, weak, weak], axis=1)
    reviews = np.where(rng.random(4000) < 0.1, truth, np.nan)
    model, belief = fit_label_model(votes, reviews)
    assert ((belief > 0.5) == truth).mean() > 0.97
    assert model.weight[:3].min() > 2 * model.weight[3:].max()


def test_toxicity_on_held_out_documents(spark):
    """Made-up corpus for the test: a tenth of the documents holds words of a made-up offensive list."""
    rng = random.Random(0)
    plain, bad = [f"wort{i}x" for i in range(500)], [f"grob{i}z" for i in range(12)]
    rows = []
    for i in range(1500):
        words, toxic = rng.choices(plain, k=60), i % 10 == 0
        rows.append((i, " ".join(words + (rng.choices(bad, k=4) if toxic else [])), int(toxic), "x"))
    rows += [(2000, None, None, "x"), (2001, "", 0, "x"), (2002, "wort1x " * 50_000, 0, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, label string")
    train = df.where("doc_id % 4 <> 2")
    model = fit(train.drop("toxic"), train.select("doc_id", "toxic").union(df.limit(1).selectExpr("doc_id", "5")))
    got = {r.doc_id: (r.score, r.toxic) for r in df.select("doc_id", "toxic", model.score("text").alias("score")).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s, _ in got.values())
    held = [(s >= 0.3, t) for i, (s, t) in got.items() if i % 4 == 2 and t is not None]
    assert np.mean([p for p, t in held if t]) > 0.95 and np.mean([p for p, t in held if not t]) < 0.02
    none = fit(train.drop("toxic"), train.select("doc_id", "toxic").where("doc_id < 0"))
    assert df.select(none.score("text")).distinct().count() == 1


@pytest.mark.parametrize("reviews", [[], [(1, None), (3, None)], [(1, 1), (3, 0)]])
def test_no_document_is_dropped_without_evidence(spark, tmp_folder, reviews):
    import corpus_pipeline

    docs = spark.createDataFrame([(i, f"plain text {i}") for i in range(20)] + [(20, None)], "doc_id long, text string")
    spark.createDataFrame(reviews, "doc_id long, toxic int").write.parquet(os.path.join(tmp_folder, "labels.parquet"))
    assert corpus_pipeline.remove_toxic(spark, docs, tmp_folder).count() == 21


# Made-up personal data for the tests.
PERSONAL = """Mr. Miller (ann.lee+x@mail.example.org, +1 (017) 555-7713) paid with 4111 1111 1111 1111 from 10.1.2.3.
Maria Ivanova wrote to MILLER; Miller said token = "04dbebab91ab85687d33e04dbebab91ab85687d3" to Анна Петрова."""


def test_entities_and_surrogates_keep_kind_and_layout():
    found = [(PERSONAL[a:b], kind) for a, b, kind in find_entities(PERSONAL)]
    assert [k for _, k in found] == ["surname", "email", "phone", "card", "address", "female name", "surname", "surname",
                                     "surname", "secret", "female name", "surname"]
    for value, kind in found:
        new = surrogate(value, kind, b"k")
        assert new != value and new == surrogate(value, kind, b"k") != surrogate(value, kind, b"other")
        assert [k for _, _, k in find_entities(f"Mr. {new}" if kind == "surname" else f"{new} Zz")][:1] == [kind]
        if kind in ("phone", "card", "secret"):
            assert [c if not c.isalnum() else c.isdigit() for c in new][0] == (value[0] if not value[0].isalnum() else True) \
                or kind == "secret"
            assert len(new) == len(value)
        if kind == "card":
            digits = [int(c) for c in new if c.isdigit()]
            assert digits[-1] == _luhn(digits)
    assert find_entities("Clean text. The End, 12 or 1,234.50 of 2014-03-09") == []


def test_every_part_of_a_name_is_found_and_remembered():
    # Made-up people for the test; "Kelvo" and "Zanto" are no listed given names.
    for text, names in [
            ("Mary Jones called. Mary left.", ["Mary", "Jones", "Mary"]),
            ("Mr. Kelvo Carter met Kevin Zanto. Kelvo and Carter left.", "Kelvo Carter Kevin Zanto Kelvo Carter".split()),
            ("Mrs. O'Brien, Herr von Trapp, Jean-Luc Smith-Lee", ["O'Brien", "Trapp", "Jean-Luc", "Smith-Lee"]),
            ("Mr. J. Miller saw John F. Žižek", ["Miller", "John", "Žižek"]),
            ("Ask Mary. Jones left. Mary I know", [])]:
        assert [text[a:b] for a, b, _ in find_entities(text)] == names
    kinds = [kind for _, _, kind in find_entities("Frau Zanto Carter and Mr. Carter")]
    assert kinds == ["female name", "surname", "surname"]


def test_one_value_written_in_several_ways_stays_one(spark):
    # Made-up values for the test.
    text = ("Ann@x.org ann@x.org +1 (017) 555 7713 +1 017 555 7713 +10175557713 Mr. Miller came. MILLER and Miller left. "
            "Version 1.2.3.4 of 20140309023000")
    new = replace_personal_data(spark.createDataFrame([(text,)], "text string"), b"key").first()["text"]
    mail, same_mail, *rest = new.split()
    assert mail != same_mail == mail.lower() != "ann@x.org"
    digits = ["".join(c for c in part if c.isdigit()) for part in (new[len(mail) * 2 + 2:].split("Mr.")[0].split(" +"))]
    assert len(set(digits)) == 1 and digits[0].startswith("1") and digits[0] != "10175557713"
    name = new.split("Mr. ")[1].split()[0]
    assert name != "Miller" and f"{name} came. {name.upper()} and {name} left. Version 1.2.3.4 of 20140309023000" in new


def test_addresses_never_run_out():
    private, wide = ipaddress.ip_network("10.0.0.0/8"), ipaddress.ip_network("2001:db8::/32")
    drawn = [ipaddress.ip_address(surrogate("192.0.2.7", "address", b"k", attempt)) for attempt in range(40)]
    assert all(a in private for a in drawn[:8]) and all(a in wide for a in drawn[8:]) and len(set(drawn)) == 40


def test_replacement_keeps_people_apart_and_together(spark):
    names = [f"{a}{b}son" for a in "BDFGKLMNPRST" for b in "aeiou"]
    rows = [(i, f"Mr. {n} met Mr. {names[0]}. {n} left 10.0.{i % 7}.9") for i, n in enumerate(names)]
    rows += [(900, None), (901, ""), (902, "nothing here"), (903, PERSONAL), (903, PERSONAL), (None, rows[3][1])]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_replaced int")
    got = replace_personal_data(df, b"key").collect()
    assert len(got) == len(rows)
    texts = defaultdict(set)
    for r in got:
        texts[r.doc_id].add(r.text)
    assert (texts[900], texts[901], texts[902]) == ({None}, {""}, {"nothing here"}) and len(texts[903]) == 1
    seen = defaultdict(set)
    for i, old in rows:
        for new in texts[i] if old else ():
            old_values = [old[a:b] for a, b, _ in find_entities(old)]
            new_values = [new[a:b] for a, b, _ in find_entities(new)]
            assert len(old_values) == len(new_values)
            for o, n in zip(old_values, new_values):
                seen[o].add(n)
    surrogates = [next(iter(s)) for s in seen.values()]
    assert all(len(s) == 1 for s in seen.values()) and len(set(surrogates)) == len(surrogates)
    assert not set(surrogates) & set(seen)


def test_page_rules_and_aliases(spark):
    # Made-up pages: b redirects to the blocked page, c names b as canonical, d is allowed by its own rule.
    pages = spark.createDataFrame([
        (1, "https://Bad.example/x/1?q=1", None, "h"),
        (2, "http://b.example/p", '<META http-equiv="refresh" content="0; url=http://bad.example/x/1">', "h"),
        (3, "http://c.example/dir/p", "<link href='//b.example/p' rel='canonical'>", "h"),
        (4, "http://ok.example/good/p", '<link rel="canonical" href="http://b.example/p">', "h"),
        (5, "http://free.example/", "", "h"), (6, None, None, "h"), (7, "no url", "x" * 50_000, "h"),
        (8, "http://www.sub.bad.example/x", None, "h"), (8, "http://www.sub.bad.example/x", None, "h"),
        (9, "http://notbad.example/x/", None, "h")], "page_id int, url string, html string, host string")
    rules = spark.createDataFrame([("bad.example", "/x", "block"), ("ok.example", "/good", "allow"),
                                   ("ok.example", "/", "block"), ("bad.example", "/", "allow")],
                                  "host string, path string, verdict string")
    got = judge_pages(pages, rules, alias_links(pages)).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got if r.page_id != 8) == [
        (1, "bad.example", "/x/1", "bad.example/x", "block"), (2, "b.example", "/p", None, "block"),
        (3, "c.example", "/dir/p", None, "block"), (4, "ok.example", "/good/p", "ok.example/good", "allow"),
        (5, "free.example", "/", None, "allow"), (6, "", "", None, "allow"), (7, "", "", None, "allow"),
        (9, "notbad.example", "/x/", None, "allow")]
    assert [r.verdict for r in got if r.page_id == 8] == ["block", "block"]
    assert judge_pages(pages.where("page_id < 0"), rules, alias_links(pages).where("a = ''")).count() == 0


def test_pages_keep_columns_with_any_name(spark):
    pages = spark.createDataFrame([("http://a.com/x", 1, 2, 3)], "url string, _host int, `a.b` int, _alias int")
    rules = spark.createDataFrame([("com", "/", "block")], "host string, path string, verdict string")
    judged = judge_pages(pages, rules, spark.createDataFrame([], "a string, b string"))
    assert judged.columns == ["url", "_host", "a.b", "_alias", "host", "path", "rule", "verdict"]
    assert tuple(judged.first())[1:4] == (1, 2, 3) and judged.first()["verdict"] == "block"


def test_pages_that_differ_in_their_query_are_judged_apart(spark):
    # Made-up forum for the test: page 7 redirects to a blocked site, page 8 names page 7 as canonical.
    pages = spark.createDataFrame([
        (7, "http://forum.example/view?id=7&p=1", '<meta http-equiv=refresh content="0; url=http://bad.example">'),
        (8, "http://forum.example/view?id=8", '<link rel="canonical" href="?id=7&amp;p=1">'),
        (9, "http://forum.example/view?id=9", None), (10, "http://forum.example/view", None),
        (11, "http://mirror.example/", '<link rel="canonical" href="http://bad.example/">')],
        "page_id int, url string, html string")
    rules = spark.createDataFrame([("bad.example", "/", "block")], "host string, path string, verdict string")
    got = judge_pages(pages, rules, alias_links(pages)).collect()
    assert {r.page_id: r.verdict for r in got} == {7: "block", 8: "block", 9: "allow", 10: "allow", 11: "block"}
