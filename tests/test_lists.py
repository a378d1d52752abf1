"""List columns: split rules, merge, remap (both physical strategies) and unmapped items."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rehome.functions.lists import split_list
from rehome.operators.lists import explode_list, merge_lists, remap_list, unmapped_items

MAPPING = [("a", "X"), ("b", "X"), ("n", None)]


def _split(spark, value, sep=";"):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(split_list("s", sep).alias("items")).first()["items"]


@pytest.mark.parametrize("value,items", [
    ("a;b", ["a", "b"]),
    ("a; b;  c", ["a", "b", "c"]),
    (" a;b ", [" a", "b "]),
    ("a;;b", ["a", "", "b"]),
    ("a;", ["a"]),
    ("a;;", ["a", ""]),
    ("a; ", ["a"]),
    ("", [""]),
    (";", [""]),
])
def test_split_rules(spark, value, items):
    assert _split(spark, value) == items


def test_split_null_is_null(spark):
    assert _split(spark, None) is None


def test_split_multi_character_separator(spark):
    assert _split(spark, "a||b|| c||", "||") == ["a", "b", "c"]


def test_explode_positions_and_law(spark):
    df = spark.createDataFrame([(1, "x; y;;z;"), (2, ""), (3, None)], "id long, s string")
    rows = explode_list(df, ["id"], "s", ";").orderBy("id", "pos").collect()
    assert [(r.id, r.pos, r.item) for r in rows] == [(1, 1, "x"), (1, 2, "y"), (1, 3, ""), (1, 4, "z"), (2, 1, "")]
    assert ";".join(r.item for r in rows if r.id == 1) == "x;y;;z"


# order-preserving merge with folded repeats removed.
@pytest.mark.parametrize("value,merged", [
    ("Kaz/KM/LMI/Kaz/PBS KIDS/Tommee Tippee/Dorel/Safety 1st", "Kaz/KM/LMI/PBS KIDS/Tommee Tippee/Dorel/Safety 1st"),
    ("Kaz/KM/LMI'Kaz/PBS KIDS/Tommee Tippee/Dorel/Safety 1st/LMI/Kaz/NewVal",
     "Kaz/KM/LMI'Kaz/PBS KIDS/Tommee Tippee/Dorel/Safety 1st/LMI/NewVal"),
    ("b/A/ B/a", "b/A"),
    ("a//b/", "a//b"),
])
def test_merge_fixture(spark, value, merged):
    df = spark.createDataFrame([(1, value, None)], "id int, a string, b string")
    assert merge_lists(df, ["a", "b"], "/", "m").first()["m"] == merged


def test_merge_skips_null_lists(spark):
    df = spark.createDataFrame([(1, "a/b", "B/c"), (2, None, "x"), (3, None, None), (4, "", "a")],
                               "id int, a string, b string")
    got = {r.id: r.m for r in merge_lists(df, ["a", "b"], "/", "m").collect()}
    assert got == {1: "a/b/c", 2: "x", 3: None, 4: "/a"}


@settings(max_examples=40, deadline=None)
@given(st.lists(st.sampled_from(["a", "A", "b ", " b", "c", "", "Ab", "ab"]), min_size=0, max_size=8),
       st.lists(st.sampled_from(["a", "B", "c ", ""]), min_size=0, max_size=4))
def test_merge_laws(spark, first, second):
    # The self-merge law needs a first item without leading spaces: in the
    # second copy that item is not first any more and loses them.
    if first and first[0].startswith(" "):
        first = [first[0].lstrip(" ")] + first[1:]
    df = spark.createDataFrame([(1, "/".join(first), "/".join(second))], "id int, a string, b string")
    merged = merge_lists(df, ["a", "b"], "/", "m").first()["m"]
    keys = [x.rstrip(" ").lower() for x in merged.split("/")]
    if merged.endswith("/"):
        keys = keys[:-1] + [""]
    assert len(keys) == len(set(keys))
    again = spark.createDataFrame([(1, merged, merged)], "id int, a string, b string")
    assert merge_lists(again, ["a", "b"], "/", "m").first()["m"] == merged


def _remap(spark, items, distinct=False):
    df = spark.createDataFrame(list(enumerate(items)), "id long, s string")
    mapping = spark.createDataFrame(MAPPING, "old_name string, new_name string")
    out = remap_list(df, "id", "s", mapping, ";", out="new", distinct=distinct)
    return {r.id: r.new for r in out.collect()}


# remap with a -> X, b -> X, n -> NULL.
def test_remap_fixture(spark):
    items = ["a;c;b", "A; a;;R&D;", "n;c", "c;d", "", None]
    assert _remap(spark, items) == {0: "X;c;X", 1: "X;X;;R&D", 2: "n;c"}


def test_remap_distinct_fixture(spark):
    items = ["a;c;b", "A; a;;R&D;", "n;c", "c;d", "", None]
    assert _remap(spark, items, distinct=True) == {0: "X;c;X", 1: "X;R&D", 2: "n;c"}


def test_remap_repeated_mapping_keys_expand_in_new_name_order(spark):
    df = spark.createDataFrame([(1, "k;z"), (2, "K  ;k")], "id long, s string")
    mapping = spark.createDataFrame([("k", "B"), ("K ", "A"), ("k", None)], "old_name string, new_name string")
    out = remap_list(df, "id", "s", mapping, ";", out="new")
    got = {r.id: r.new for r in out.collect()}
    assert got == {1: "k;A;B;z", 2: "K  ;A;B;k;A;B"}


def test_remap_one_to_one_keeps_item_count(spark):
    df = spark.createDataFrame([(1, "a;q;a;r")], "id long, s string")
    mapping = spark.createDataFrame([("a", "Z")], "old_name string, new_name string")
    out = remap_list(df, "id", "s", mapping, ";", out="new").first()["new"]
    assert out == "Z;q;Z;r" and len(out.split(";")) == 4


def test_unmapped_items_counts_holders_and_occurrences(spark):
    df = spark.createDataFrame([(1, "A;b;a ;;x"), (2, "a"), (3, "B")], "id long, s string")
    mapping = spark.createDataFrame([("X", "Y")], "old_name string, new_name string")
    got = {r.item_key: (r.persons, r.occurrences) for r in unmapped_items(df, "id", "s", mapping).collect()}
    assert got == {"a": (2, 3), "b": (2, 2)}


@pytest.mark.parametrize("n", [5, 33, 400])
def test_long_and_short_lists_dedupe_alike(spark, n):
    import random

    rng = random.Random(n)
    words = ["a", "A ", "b", "B", " c", "c", "dd", "Dd", "e", ""]
    items = [rng.choice(words) for _ in range(n)]
    value = "/".join(items)
    df = spark.createDataFrame([(1, value, None)], "id int, a string, b string")
    got = merge_lists(df, ["a", "b"], "/", "m").first()["m"]
    parts = value.split("/")
    if len(parts) > 1 and parts[-1].lstrip(" ") == "":
        parts = parts[:-1]
    parts = [p if i == 0 else p.lstrip(" ") for i, p in enumerate(parts)]
    seen, kept = set(), []
    for p in parts:
        k = p.rstrip(" ").lower()
        if k not in seen:
            seen.add(k)
            kept.append(p)
    assert got == "/".join(kept)
