"""Windows, updates, pivots, aggregates and joins on small rows built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rehome.operators.aggregates import concat_column, find_duplicates, group_concat, max_lengths
from rehome.operators.filters import add_missing_columns, dense_id, name_columns, search_text
from rehome.operators.joins import match_files_any_rule, match_files_last_first, reach
from rehome.operators.mentions import find_mentions
from rehome.operators.pivots import pivot_named, pivot_ordinal, pivot_two_slots
from rehome.operators.sets import inventory_diff, union_distinct
from rehome.operators.updates import fill_blanks, fill_calendar, insert_missing_keys, repair_text
from rehome.operators.windows import keep_first, rank_with_share, running_total
from rehome.sources.keyed import DuplicateKeyError, KeyedTable

LEDGER = [
    (1, 1, "2011-01-01", "500"), (2, 1, "2011-01-15", "50"), (3, 1, "2011-01-22", "250"), (4, 1, "2011-01-24", "75"),
    (5, 1, "2011-01-26", "125"), (6, 1, "2011-01-26", "175"), (7, 2, "2011-01-01", "500"),
    (8, 2, "2011-01-15", "50"), (9, 2, "2011-01-22", "25"), (10, 3, "2011-01-22", "5000"),
    (11, 3, "2011-01-27", "550"), (12, 3, "2011-01-27", "95"), (13, 3, "2011-01-30", "2500"),
]
BY_DATE = [500, 550, 800, 875, 1175, 1175, 500, 550, 575, 5000, 5645, 5645, 8145]
BY_ROW = [500, 550, 800, 875, 1000, 1175, 500, 550, 575, 5000, 5550, 5645, 8145]


@pytest.fixture
def ledger(spark):
    rows = [(s, a, dt.date.fromisoformat(d), Decimal(v)) for s, a, d, v in LEDGER]
    return spark.createDataFrame(rows, "seq int, account_id int, tran_date date, amount decimal(8,2)")


# running totals with tied dates.
def test_running_totals(spark, ledger):
    by_date = running_total(ledger, ["account_id"], [F.col("tran_date")], F.col("amount"), peers_share=True)
    by_row = running_total(ledger, ["account_id"], [F.col("tran_date"), F.col("seq")], F.col("amount"),
                           peers_share=False)
    assert [int(r.running_total) for r in by_date.orderBy("seq").collect()] == BY_DATE
    assert [int(r.running_total) for r in by_row.orderBy("seq").collect()] == BY_ROW


def test_running_totals_end_on_the_same_total(spark, ledger):
    a = running_total(ledger, ["account_id"], [F.col("tran_date")], F.col("amount"), peers_share=True)
    b = running_total(ledger, ["account_id"], [F.col("tran_date"), F.col("seq")], F.col("amount"), peers_share=False)
    last_a = a.groupBy("account_id").agg(F.max("running_total").alias("t")).orderBy("account_id").collect()
    last_b = b.groupBy("account_id").agg(F.max("running_total").alias("t")).orderBy("account_id").collect()
    assert last_a == last_b


# phones.
@pytest.fixture
def phones(spark):
    return spark.createDataFrame([(1, "a", 1241), (1, "a", 1234), (2, "b", 1251), (3, "c", 3), (3, "c", 1),
                                  (3, "c", 2)], "cid int, name string, phone int")


def test_group_concat(spark, phones):
    got = {r.cid: r.phone_list for r in group_concat(phones, ["cid"], "phone", ", ").collect()}
    assert got == {1: "1234, 1241", 2: "1251", 3: "1, 2, 3"}


def test_pivot_ordinal_width_and_slots(spark, phones):
    out = pivot_ordinal(phones.union(spark.createDataFrame([(2, "b", None)], phones.schema)), ["cid"], "phone")
    assert out.columns == ["cid", "Col1", "Col2", "Col3"]
    got = {r.cid: (r.Col1, r.Col2, r.Col3) for r in out.collect()}
    assert got == {1: (1234, 1241, None), 2: (1251, None, None), 3: (1, 2, 3)}


def test_pivot_two_slots(spark, phones):
    extra = spark.createDataFrame([(4, "d", 7), (4, "d", 7)], phones.schema)
    got = {r.cid: (r.slot_1, r.slot_2) for r in pivot_two_slots(phones.union(extra), ["cid"], "phone", fill=0).collect()}
    assert got == {1: (1234, 1241), 2: (1251, 0), 3: (1, 3), 4: (7, 7)}


def test_pivot_named(spark):
    df = spark.createDataFrame([(1, "m b", 3), (1, "A", 5), (2, "A", 1)], "k int, model string, r int")
    out = pivot_named(df, ["k"], "model", "r", name_columns(df, "model"))
    assert out.columns == ["k", "A", "m b"]


def test_values_that_differ_in_case_have_columns_of_their_own(spark, tmp_folder):
    rows = [(1, m, i) for i, m in enumerate(["resp", "RESP", "Resp", "k", "a.b", "", "RESP_2"])] + [(2, None, 9)]
    df = spark.createDataFrame(rows, "k int, model string, r int")
    names = name_columns(df, "model", {"resp": "resp"}, taken=["k"])
    assert len({n.lower() for n in names.values()} | {"k"}) == len(names) + 1 == 8
    wide = pivot_named(df, ["k"], "model", "r", names)
    wide.write.parquet(tmp_folder + "/wide")
    row = spark.read.parquet(tmp_folder + "/wide").where("k = 1").first()
    assert {model: row[name] for model, name in names.items()} == {m: r for k, m, r in rows if k == 1}
    assert add_missing_columns(df, {"R": "r", "Y": "y"}).columns == ["k", "model", "r", "y"]


def test_pivot_ordinal_of_one_large_group(spark):
    df = spark.range(300).select(F.when(F.col("id") < 290, 1).alias("k"), (F.col("id") * 7 % 300).alias("v")).repartition(9)
    rows = {r.k: [x for x in r[1:] if x is not None] for r in pivot_ordinal(df, ["k"], "v").collect()}
    assert rows == {1: sorted(n * 7 % 300 for n in range(290)), None: sorted(n * 7 % 300 for n in range(290, 300))}
    assert pivot_ordinal(df.limit(0), ["k"], "v").collect() == []


def test_concat_column_quotes_and_sorts(spark):
    df = spark.createDataFrame([("b]x",), ("a",), ("a",), (None,)], "v string")
    assert concat_column(df, "v", ",", quote=True).first()[0] == "[a],[b]]x]"


def test_keyed_table_skips_repeated_keys_or_fails_on_them(spark, tmp_folder):
    rows = spark.createDataFrame([(1, "x"), (2, "x"), (3, None), (4, None)], "id int, name string")
    table = KeyedTable(spark, f"{tmp_folder}/names", rows.schema, ["name"])
    assert table.read().collect() == []
    with pytest.raises(DuplicateKeyError) as error:
        table.append(rows, [], on_duplicate="fail")
    assert spark.table(error.value.table).count() == 2 and table.read().collect() == []
    for _ in range(2):
        table.append(rows, [F.col("id")])
        assert {tuple(r) for r in table.read().collect()} == {(1, "x"), (3, None)}
    with pytest.raises(DuplicateKeyError):
        table.append(rows.where("id = 3"), [], on_duplicate="fail")
    table.append(rows.selectExpr("id", "concat('n', id) AS name"), [], on_duplicate="fail")
    table.append(rows.limit(0), [F.col("id")])
    assert table.read().count() == 6


def test_keyed_table_reads_only_files_that_may_hold_a_key(spark, tmp_folder):
    ids = lambda start, end: spark.range(start, end).selectExpr("id", "concat('k', id) AS name", "id % 3 AS v")
    table = KeyedTable(spark, f"{tmp_folder}/keyed", ids(0, 1).schema, ["id", "name"], buckets=4, sections=2)
    for start in (0, 4000, 8000):
        table.append(ids(start, start + 4000), [F.col("v")])
    assert len(table.files_for(ids(0, 12_000))) == 12
    assert table.files_for(ids(12_000, 20_000)) == []
    assert 1 <= len(table.files_for(ids(5000, 5001))) <= 2
    # None of these keys is stored, though all lie between stored ones; the filters turn nearly all away.
    absent = ids(100, 105).selectExpr("id", "concat('x', id) AS name")
    assert len(table.files_for(absent)) <= 1
    table.append(ids(3990, 4010).union(ids(12_000, 12_005)), [F.col("v")])
    assert table.read().count() == 12_005 and table.read().distinct().count() == 12_005


def test_find_duplicates(spark):
    one = spark.createDataFrame([(1, "x")], "id int, name string")
    assert find_duplicates(one, ["name"]).count() == 0
    many = spark.createDataFrame([(1, None), (2, None), (3, "a"), (4, "a"), (5, "b")], "id int, name string")
    assert {tuple(r) for r in find_duplicates(many, ["name"]).collect()} == {(None, 2), ("a", 2)}


def test_keep_first_with_tie_and_null_date(spark):
    rows = [(1, "EMAIL", dt.datetime(2014, 1, 2), "Y"), (1, "EMAIL", None, "N"), (1, "EMAIL", None, "A"),
            (2, "SMS", dt.datetime(2014, 1, 1), "Y"), (2, "SMS", dt.datetime(2014, 1, 1), "N")]
    df = spark.createDataFrame(rows, "contact_id long, permission_type string, permission_date timestamp_ntz, opt_in string")
    got = {r.contact_id: (r.permission_date, r.opt_in) for r in
           keep_first(df, ["contact_id", "permission_type"], [F.col("permission_date"), F.col("opt_in")]).collect()}
    assert got == {1: (None, "A"), 2: (dt.datetime(2014, 1, 1), "N")}


def test_keep_first_handles_a_hot_key_across_partitions(spark):
    hot = spark.range(0, 20000).select((F.col("id") % 7 == 0).cast("int").alias("k"), F.col("id").alias("v"))
    out = keep_first(hot.repartition(16), ["k"], [-F.col("v")])
    assert sorted(tuple(r) for r in out.collect()) == [(0, 19998), (1, 19999)]


def test_fill_blanks_is_idempotent_and_never_inserts(spark):
    df = spark.createDataFrame([(1, 10, "  "), (2, 10, "b.example"), (3, 10, "a.example"), (4, 20, None),
                                (5, None, None), (6, 10, None)], "pid long, company long, url string")
    once = fill_blanks(df, df, "company", "url", order_by=["pid"])
    got = {r.pid: r.url for r in once.collect()}
    assert got == {1: "b.example", 2: "b.example", 3: "a.example", 4: None, 5: None, 6: "b.example"}
    twice = fill_blanks(once, once, "company", "url", order_by=["pid"])
    assert set(map(tuple, twice.collect())) == set(map(tuple, once.collect()))


def test_repair_text_only_flagged(spark):
    df = spark.createDataFrame([(1, 7, "it???s"), (2, 8, "it???s"), (3, None, "x???")], "pid long, uid long, t string")
    flagged = spark.createDataFrame([(7,), (7,), (None,)], "uid long")
    got = {r.pid: r.t for r in repair_text(df, flagged, "uid", "t", [("???", "'")]).collect()}
    assert got == {1: "it's", 2: "it???s", 3: "x???"}


def test_fill_calendar_july_and_again(spark):
    target = spark.createDataFrame([(dt.date(2014, 7, 4),), (None,)], "skip_date date")
    audit = {"source": F.lit("MIGRATION")}
    out = fill_calendar(target, "skip_date", "2014-07-01", "2014-07-31", audit)
    assert out.where("is_new").count() == 30
    assert out.where("skip_date BETWEEN DATE'2014-07-01' AND DATE'2014-07-31'").count() == 31
    again = fill_calendar(out.select("skip_date"), "skip_date", "2014-07-01", "2014-07-31", audit)
    assert again.where("is_new").count() == 0


def test_insert_missing_keys_skips_null_and_existing(spark):
    target = spark.createDataFrame([(1, "x")], "k long, v string")
    source = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k long")
    out = insert_missing_keys(target, source, "k", {"v": F.lit("default")})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x"), (2, "default")]


def test_dense_id_is_one_to_n_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    out = dense_id(df, ["k"], "id").orderBy("id").collect()
    assert [r.id for r in out] == list(range(1, 5001))
    assert [r.k for r in out] == list(range(5000))


def test_rank_with_share(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("a", 2), ("c", 5)], "k string, v long")
    got = [tuple(r) for r in rank_with_share(df, "k", F.col("v")).orderBy("rank").collect()]
    assert got == [("a", 5, 1, Decimal("45.45")), ("c", 5, 2, Decimal("45.45")), ("b", 1, 3, Decimal("9.09"))]


@pytest.mark.parametrize("totals, shares", [
    ([0, 0], ["0.00", "0.00"]),
    ([10 ** 15, 1], ["100.00", "0.00"]),
    ([2 * 10 ** 15 - 1, 38_000 * 10 ** 15 // 2000 + 1], ["9.52", "90.48"]),
    ([3, -1], ["150.00", "-50.00"])])
def test_shares_of_unusual_totals(spark, totals, shares):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(totals)], "k string, v long")
    got = {r.k: str(r.pct) for r in rank_with_share(df, "k", F.col("v")).collect()}
    assert got == {str(i): share for i, share in enumerate(shares)}


def test_reach_follows_long_chains_and_ends_on_rings(spark):
    chain = [("a", n, n - 1) for n in range(1, 1001)]
    ring = [("a", 2001, 2002), ("a", 2002, 2003), ("a", 2003, 2001), ("b", 2, 1), ("b", 1, 2), ("b", 1, 0)]
    edges = spark.createDataFrame(chain + ring, "s string, member long, target long")
    heads = spark.createDataFrame([("a", 0), ("b", 0), ("b", 7)], "s string, head long")
    expected = {("a", 0, n) for n in range(1, 1001)} | {("b", 0, 1), ("b", 0, 2)}
    assert {tuple(r) for r in reach(edges, heads, "s").collect()} == expected
    assert reach(edges.limit(0), heads, "s").collect() == [] == reach(edges, heads.limit(0), "s").collect()


def test_max_lengths_ignores_trailing_spaces(spark):
    df = spark.createDataFrame([(10002354, "ab  ", None), (7, " a", None)], "n long, s string, e string")
    assert tuple(max_lengths(df).first()) == (8, 2, None)


def test_search_text_is_literal(spark):
    df = spark.createDataFrame([("p1", "proc", "x stage_1"), ("p2", "proc", "stageX1"), ("v1", "view", "STAGE_"),
                                ("tmp_1", "proc", "stage_"), ("p1", "proc", "stage_ again")], "name string, kind string, text string")
    out = search_text(df, "text", ["stage_"], exclude_kinds=["view"], exclude_prefixes=["tmp_"])
    assert [tuple(r) for r in out.collect()] == [("p1", "proc")]


def test_mentions_of_many_terms_match_a_plain_search(spark):
    rng = random.Random(3)
    word = lambda low, high: "".join(rng.choices("abAB1 é%", k=rng.randint(low, high)))
    texts = [(i, word(0, 200)) for i in range(300)] + [(300, None), (301, ""), (302, "aaaa" * 5000)]
    terms = [word(1, 12) for _ in range(400)] + [None, "", "a" * 100]
    docs, wanted = spark.createDataFrame(texts, "id long, t string"), spark.createDataFrame([(t,) for t in terms], "term string")
    lowered = {t.lower() for t in terms if t}
    expected = {(i, term) for i, text in texts if text for term in lowered if term in text.lower()}
    rows = [tuple(r) for r in find_mentions(docs.repartition(5), "id", "t", wanted, "term").collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert find_mentions(docs, "id", "t", wanted.limit(0), "term").collect() == []


def test_places_of_a_long_text_come_in_stretches():
    import numpy as np
    import pyarrow as pa

    from rehome.operators.mentions import FILTER_BITS, SEARCHED_AT_ONCE, find_places

    data = random.Random(4).randbytes(2 * SEARCHED_AT_ONCE + 1000)
    texts = pa.RecordBatch.from_pydict({"key": [7, 8], "text": [data, b"abcdefgh"]})
    everywhere = np.full(FILTER_BITS // 8, 255, np.uint8)
    batches = list(find_places(texts, everywhere, [8], 10))
    assert max(map(len, batches)) <= SEARCHED_AT_ONCE + 1000
    found = pa.Table.from_batches(batches).to_pydict()
    assert found["key"] == [7] * (len(data) - 7) + [8]
    assert all(piece == int.from_bytes(data[at:at + 8], "big", signed=True) for at, piece in enumerate(found["piece"][:-1]))
    assert all(around == data[max(0, at - 2):at + 10] for at, around in enumerate(found["around"][:-1]))


def test_union_distinct_and_diff(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "tmp_y")], "id int, t string")
    b = spark.createDataFrame([(3, "z")], "id int, t string")
    assert union_distinct(a, b).count() == 3


def test_inventory_diff_lists_what_owners_lack(spark):
    held = spark.createDataFrame([("m", "t", "a"), ("m", "t", "b"), ("m", "u", "a"), ("c", "t", "b"), ("c", "t", "z"),
                                  ("d", "u", "a"), ("d", "t", "b"), ("d", "t", "a"), ("e", "v", "x")], "s string, t string, c string")
    lacking = {tuple(r) for r in inventory_diff(held, "s", "t", "c", "m").collect()}
    assert lacking == {("c", "t", "a"), ("c", "u", "a"), ("e", "t", "a"), ("e", "t", "b"), ("e", "u", "a")}
    assert inventory_diff(held, "s", "t", "c", "none").collect() == []


# files and people.
@pytest.fixture
def ann(spark):
    # A made-up person for the test.
    return spark.createDataFrame([(1, 11, "Ann", "Lee", 1)],
                                 "person_id long, user_id long, first_name string, last_name string, record_type int")


@pytest.mark.parametrize("name,last_first,first_last", [
    ("Lee Ann14-02-01.pdf", True, False), ("LEE ann.doc", True, False), ("Ann Lee resume.pdf", False, True),
    ("AnnLee.pdf", False, True), ("Ann Lee.pdf", False, False), ("Lee Ann", False, False),
])
def test_file_rules(spark, ann, name, last_first, first_last):
    files = spark.createDataFrame([("C:\\f", name, ".pdf", "20140201000000")],
                                  "path string, file_name string, extension string, file_date string")
    assert (match_files_last_first(files, ann).count() > 0) == last_first
    assert (match_files_any_rule(files, ann).count() > 0) == first_last


def test_last_first_row_shape(spark, ann):
    files = spark.createDataFrame([("C:\\f", "Lee Ann14-02-01.pdf", ".pdf", "2014x")],
                                  "path string, file_name string, extension string, file_date string")
    row = match_files_last_first(files, ann).first()
    assert tuple(row) == (1, "Resume", "Lee Ann14-02-01.pdf", ".pdf", "C:\\f\\Lee Ann14-02-01.pdf", None)


def test_index_statements(spark):
    from rehome.plans.servers import index_definitions, index_statements

    # Made-up index catalog rows for the test.
    cols = spark.createDataFrame([
        ("dbo.t", "ix_b", "NONCLUSTERED", "b", 1, False), ("dbo.t", "ix_b", "NONCLUSTERED", "a", 2, False),
        ("dbo.t", "ix_b", "NONCLUSTERED", "z", 3, True), ("dbo.u", "cx", "CLUSTERED", "id", 1, None)],
        "table_name string, index_name string, kind string, column_name string, position int, is_included boolean")
    keys = spark.createDataFrame([("core.my table", "PK_]x", "PRIMARY KEY", "a]b", 1, False)], cols.schema)
    got = {r.index_name: (r.drop_statement, r.create_statement) for r in index_statements(index_definitions(cols.union(keys))).collect()}
    assert got == {
        "ix_b": ("DROP INDEX [ix_b] ON [dbo].[t]",
                 "CREATE NONCLUSTERED INDEX [ix_b] ON [dbo].[t] ([b], [a]) INCLUDE ([z])"),
        "cx": ("DROP INDEX [cx] ON [dbo].[u]", "CREATE CLUSTERED INDEX [cx] ON [dbo].[u] ([id])"),
        "PK_]x": ("ALTER TABLE [core].[my table] DROP CONSTRAINT [PK_]]x]",
                  "ALTER TABLE [core].[my table] ADD CONSTRAINT [PK_]]x] PRIMARY KEY ([a]]b])"),
    }


def test_blocking_pairs_beside_blockers(spark):
    from rehome.operators.joins import blocking_pairs

    # Made-up wait log rows for the test.
    waits = spark.createDataFrame([(1, 51, 52, 900, "LCK_M_X"), (1, 53, 0, 10, "LCK_M_S"), (1, 54, 52, 5, "SLEEP"),
                                   (2, 51, 52, 100, "LCK_M_X")],
                                  "snapshot_id int, session_id int, blocking_session_id int, wait_ms long, wait_type string")
    sessions = spark.createDataFrame([(1, 51, "app", "h1"), (1, 52, "etl", "h2"), (2, 51, "app2", "h1"),
                                      (2, 52, "etl2", "h2")], "snapshot_id int, session_id int, login string, host string")
    out = blocking_pairs(waits, sessions, ignored=["SLEEP"])
    got = sorted((r.snapshot_id, r.session_id, r.waiter_login, r.blocker_login) for r in out.collect())
    assert got == [(1, 51, "app", "etl"), (2, 51, "app2", "etl2")]


@pytest.mark.parametrize("within_col", [None, "seq"])
def test_running_total_by_period_matches_plain_window(spark, ledger, within_col):
    from rehome.operators.windows import running_total_by_period

    within = [F.col(within_col)] if within_col else None
    extra = spark.createDataFrame([(14, None, None, Decimal("7")), (15, None, None, None), (16, 4, None, None),
                                   (17, 4, dt.date(2011, 1, 1), Decimal("3"))], ledger.schema)
    data = ledger.unionByName(extra)
    safe = running_total_by_period(data, ["account_id"], "tran_date", F.col("amount"), within=within)
    order = [F.col("tran_date").asc_nulls_first()] + (within or [])
    plain = running_total(data, ["account_id"], order, F.col("amount"), peers_share=within is None)
    assert sorted(map(tuple, safe.select("seq", "running_total").collect())) == \
        sorted(map(tuple, plain.select("seq", "running_total").collect()))


def test_running_total_by_period_splits_a_hot_key(spark):
    from rehome.operators.windows import running_total_by_period

    rows = spark.range(0, 30000).select((F.col("id") % 3 == 0).cast("int").alias("k"),
                                        (F.col("id") % 400).alias("day"), F.col("id"), F.lit(1).alias("v"))
    out = running_total_by_period(rows, ["k"], "day", F.col("v"), within=[F.col("id")])
    last = {r.k: r.t for r in out.groupBy("k").agg(F.max("running_total").alias("t")).collect()}
    assert last == {0: 20000, 1: 10000}
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_dense_id_splits_a_repeated_value(spark):
    df = spark.range(0, 6000).select(F.when(F.col("id") < 3000, F.lit(5)).otherwise(F.col("id")).alias("k"))
    out = dense_id(df.repartition(4), ["k"], "id")
    rows = out.orderBy("id").collect()
    assert [r.id for r in rows] == list(range(1, 6001))
    assert [r.k for r in rows[:3000]] == [5] * 3000 and rows[3000].k == 3000


def test_dedupe_and_missing_keys_are_idempotent(spark, sf001):
    from rehome.operators.windows import dedupe_keep_first
    from rehome.sources.tables import read_input

    perms = read_input(spark, sf001, "contact_permissions")
    order = [F.col("permission_date"), F.col("opt_in"), F.col("source")]
    once = dedupe_keep_first(perms, ["contact_id", "permission_type"], order)
    twice = dedupe_keep_first(once, ["contact_id", "permission_type"], order)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.exceptAll(perms).count() == 0

    target = spark.createDataFrame([(1, "x")], "k long, v string")
    source = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k long")
    first = insert_missing_keys(target, source, "k", {"v": F.lit("new")})
    second = insert_missing_keys(first, source, "k", {"v": F.lit("new")})
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect())) == [
        (1, "x"), (2, "new"), (3, "new")]


def test_dense_ids_are_exactly_one_to_n_for_wide_rows(spark):
    for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        spark.conf.unset(name)
    try:
        rows = spark.range(600_000).select((F.col("id") % 1000).alias("k"), F.repeat(F.lit("wide "), 40).alias("body"))
        got = dense_id(rows, ["k"], "n").agg(F.count("n"), F.count_distinct("n"), F.min("n"), F.max("n")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert tuple(got) == (600_000, 600_000, 1, 600_000)


def test_email_load_keeps_every_qualifying_row(spark, data_root):
    import os

    from rehome.plans.emails import load_valid_emails, qualifying_emails
    from rehome.sources.tables import read_input

    folder = os.path.join(data_root, "sf0.1")
    expected = qualifying_emails(read_input(spark, folder, "email_content"), read_input(spark, folder, "wanted_emails"))
    assert load_valid_emails(spark, folder).count() == expected.count() > 0


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_results_ignore_the_clock_change_of_the_session_zone(spark, new_york):
    """02:30 doesn't exist in New York on 2014-03-09, but does in a column without a zone."""
    from rehome.functions.dates import parse_compact_timestamp
    from rehome.operators.pivots import latest_household_scores
    from rehome.operators.windows import latest_per_key, longest_running

    times = spark.createDataFrame([(1, "20140309024500"), (1, "20140309033000")], "k int, t string").select(
        "k", parse_compact_timestamp("t").alias("t"))
    assert sorted(r.s for r in times.select(F.col("t").cast("string").alias("s")).collect()) == [
        "2014-03-09 02:45:00", "2014-03-09 03:30:00"]
    assert latest_per_key(times, ["k"], "t").first()["t"].hour == 3
    aged = longest_running(times, "t", "2014-03-09 04:00:00")
    assert sorted(r.age_ms for r in aged.collect()) == [30 * 60_000, 75 * 60_000]
    scores = times.selectExpr("k AS contact_id", "'M' AS model_name", "t AS score_date", "minute(t) AS rank")
    homes = spark.createDataFrame([(1, 5)], "contact_id int, address_id int")
    assert latest_household_scores(scores, homes).first()["rank"] == 30


def test_ordinal_dates_beyond_year_9999(spark):
    from rehome.functions.dates import ordinal_to_date

    df = spark.createDataFrame([(10000001,), (12000366,), (12001366,)], "j int")
    got = df.select(ordinal_to_date("j").cast("string").alias("d"))
    assert [r.d for r in got.collect()] == ["+10000-01-01", "+12000-12-31", None]
