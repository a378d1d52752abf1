"""XML shredding and quarantine, file listing and blob export, range loads, and streams."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from rehome.sources.files import export_blobs, file_inventory, write_files
from rehome.sources.ranges import RangeLoad
from rehome.sources.xml import parse_event_log, quarantine, read_xml_files, shred_xml

# Made-up assessment payloads for the test: one complete, one with a missing
# child and an escaped ampersand, one malformed (closing tag case differs),
# one with junk after the root, one empty and one NULL.
ASSESSMENTS = [
    (1, "<AssessmentResult><Results><DetailResult><Description>SalesAPRecommendation</Description><Band>Good</Band>"
        "<Comments> ok </Comments></DetailResult><DetailResult><Description>Typing</Description><Band></Band>"
        "<Comments>R&amp;D</Comments></DetailResult></Results></AssessmentResult>"),
    (2, "<AssessmentResult><Results><DetailResult><Description>CSAPRecommendation</Description>"
        "</DetailResult></Results></AssessmentResult>"),
    (3, "<AssessmentResult><Results><DetailResult><band>x</Band></DetailResult></Results></AssessmentResult>"),
    (4, "<AssessmentResult><Results/></AssessmentResult><extra/>"),
    (5, ""),
    (6, None),
]


@pytest.fixture
def assessments(spark):
    return spark.createDataFrame(ASSESSMENTS, "doc_id long, xml string")


def test_shred_keeps_text_exactly(spark, assessments):
    out = shred_xml(assessments, "xml", ["AssessmentResult", "Results", "DetailResult"],
                    ["Description", "Band", "Comments"], keep=["doc_id"], pos_col="pos")
    got = sorted(tuple(r) for r in out.collect())
    assert got == [(1, 1, "SalesAPRecommendation", "Good", " ok "), (1, 2, "Typing", "", "R&D"),
                   (2, 1, "CSAPRecommendation", None, None)]


def test_element_names_match_with_their_case(spark):
    # Made-up documents for the test: names that differ from the wanted ones only by case.
    docs = spark.createDataFrame([(1, "<Notes><note><Name>a</Name></note><Note><name>b</name><Name>c</Name>"
                                      "<NAME>d</NAME></Note></Notes>"), (2, "<notes><Note/></notes>")],
                                 "doc_id long, xml string")
    got = shred_xml(docs, "xml", ["Notes", "Note"], ["Name"], keep=["doc_id"])
    assert [tuple(r) for r in got.collect()] == [(1, 1, "c")]
    events = spark.createDataFrame([(1, "<event timestamp='2014-03-09T02:30:00Z'><Data name='n'><value>1</value></Data>"
                                        "<data name='n'><Value>2</Value><value>3</value></data></event>"),
                                    (2, "<Event timestamp='2014-03-09T02:30:00Z'/>")], "doc_id long, xml string")
    parsed = parse_event_log(events, "xml", data_fields={"n": "int"}, action_fields={}, keep=["doc_id"])
    assert [(r.doc_id, r.n) for r in parsed.collect()] == [(1, 3)]


def test_records_read_while_parsing_match_those_of_a_tree():
    import random
    from xml.etree import ElementTree

    from rehome.sources.xml import read_records

    rng = random.Random(5)

    def element(depth):
        name = rng.choice("abc")
        inner = "".join(element(depth + 1) if depth < 5 and rng.random() < .6 else rng.choice(["t", " ", "&amp;", "<a/>"])
                        for _ in range(rng.randint(0, 4)))
        return f"<{name}>{inner}</{name}>"

    for _ in range(500):
        doc, path, fields = element(0), rng.choices("abc", k=rng.randint(1, 4)), ["b", "a"]
        root = ElementTree.fromstring(doc)
        found = [root] if root.tag == path[0] else []
        for name in path[1:]:
            found = [child for parent in found for child in parent if child.tag == name]
        text = lambda e: None if e is None else "".join(e.itertext())
        assert read_records(doc, path, fields) == (None, [[text(e.find(f)) for f in fields] for e in found])


def test_quarantine_reasons(spark, assessments):
    got = {r.doc_id: r.problem for r in quarantine(assessments, "xml", ["doc_id"]).collect()}
    assert got == {3: "malformed", 4: "malformed", 5: "empty", 6: "null"}


def test_records_of_many_documents_are_not_held_at_once():
    import pandas as pd

    from rehome.sources.xml import PARSED_AT_ONCE, parse_in_turns

    note = f"<Notes><Note><ID>%d</ID><Name>{'x' * (PARSED_AT_ONCE // 10)}</Name></Note></Notes>"
    docs = pd.Series([note % 0, None, "", "<Notes>", *[note % n for n in range(1, 40)]])
    tables = list(parse_in_turns(docs, ["Notes", "Note"], ["ID"]))
    assert max(map(len, tables)) <= 14
    rows = [tuple(row) for table in tables for row in table.itertuples(index=False)]
    assert [problem for problem, _ in rows[1:4]] == ["null", "empty", "malformed"]
    assert [records for _, records in rows if records] == [[{"f0": str(n)}] for n in range(40)]
    nothing = list(parse_in_turns(pd.Series([None, None]), ["Notes", "Note"], ["ID"]))
    assert [len(table) for table in nothing] == [2]


def test_read_xml_files(spark, tmp_folder):
    for i, body in enumerate(["<Notes><Note><ID>007</ID><Name>A</Name></Note><Note><ID>8</ID></Note></Notes>",
                              "<Notes><Note><ID>9</ID><Name>B &amp; C</Name></Note></Notes>"]):
        with open(os.path.join(tmp_folder, f"notes_{i}.xml"), "w") as f:
            f.write(body)
    got = read_xml_files(spark, tmp_folder, ["Notes", "Note"], ["ID", "Name"])
    assert got.columns == ["file", "pos", "ID", "Name"]
    assert sorted(tuple(r)[1:] for r in got.collect()) == [(1, "007", "A"), (1, "9", "B & C"), (2, "8", None)]


def test_write_files_and_inventory(spark, tmp_folder):
    root = os.path.join(tmp_folder, "tree")
    df = spark.createDataFrame([("a/1", "x.xel.xml", "hello"), ("b/2", "plain", "é"), ("b/3", "n.txt", None)],
                               "folder string, name string, body string")
    written = write_files(df, F.concat_ws("/", "folder", "name"), F.encode("body", "UTF-8"), root)
    assert written.count() == 2
    listing = {(r.folder, r.file_name): (r.extension, r.file_size, len(r.file_date))
               for r in file_inventory(spark, root).collect()}
    assert listing == {("a/1", "x.xel.xml"): (".xml", 5, 14), ("b/2", "plain"): ("", 2, 14)}


def test_export_blobs_twice_gives_same_files(spark, tmp_folder):
    root = os.path.join(tmp_folder, "blobs")
    df = spark.createDataFrame([(1, b"abc"), (2, b""), (3, None)], "doc_id long, content binary")
    first = sorted(tuple(r) for r in export_blobs(df, "doc_id", "content", "xml", root).collect())
    second = sorted(tuple(r) for r in export_blobs(df, "doc_id", "content", "xml", root).collect())
    assert first == second == [(1, "1.xml", 3), (2, "2.xml", 0)]
    assert sorted(os.listdir(root)) == ["1.xml", "2.xml"]
    assert open(os.path.join(root, "1.xml"), "rb").read() == b"abc"


def test_export_blobs_rejects_path_ids(spark, tmp_folder):
    df = spark.createDataFrame([("../x", b"a")], "doc_id string, content binary")
    with pytest.raises(ValueError):
        export_blobs(df, "doc_id", "content", "xml", os.path.join(tmp_folder, "b"))


def test_range_load_continues_after_a_failed_range_and_resumes(spark, tmp_folder):
    numbered = spark.range(1, 2501).select(F.col("id"), (F.col("id") * 2).alias("v"))
    state = {"fail": True}

    def transform(rows):
        if state["fail"]:
            # Fail any batch holding ids of range 2 (ids 1001..2000).
            bad = F.when(F.col("id").between(1001, 2000), F.raise_error(F.lit("bad range"))).otherwise(F.col("v"))
            return rows.withColumn("v", bad)
        return rows

    load = RangeLoad(spark, numbered, "id", 1000, transform, os.path.join(tmp_folder, "out"),
                     os.path.join(tmp_folder, "log"), "Test")
    load.run()
    log = {r.id_from: (r.record_count, r.error != "") for r in load.log_view().collect()}
    assert log == {1: (1000, False), 1001: (0, True), 2001: (500, False)}
    assert load.loaded().count() == 1500
    state["fail"] = False
    load.run()
    log = {r.id_from: (r.record_count, r.error) for r in load.log_view().collect()}
    assert log == {1: (1000, ""), 1001: (1000, ""), 2001: (500, "")}
    assert load.loaded().count() == 2500
    assert load.loaded().select("id").distinct().count() == 2500
    # Neither an attempt that was stopped before its log nor the number of ranges adds to what is read.
    load._write(load._pending(1, 3).union(spark.range(1, 4).toDF("range_id")), "stopped")
    assert load.loaded().count() == 2500
    many = RangeLoad(spark, numbered, "id", 10, transform, os.path.join(tmp_folder, "many"),
                     os.path.join(tmp_folder, "many_log"), "Test")
    many.run()
    assert many.log_view().count() == 250 and len(os.listdir(os.path.join(tmp_folder, "many"))) <= 2


def test_range_load_in_which_no_row_qualifies(spark, tmp_folder):
    numbered = spark.range(1, 25).select("id", F.lit("x").alias("v"))
    load = RangeLoad(spark, numbered, "id", 10, lambda rows: rows.where("v = 'y'"), os.path.join(tmp_folder, "out"),
                     os.path.join(tmp_folder, "log"), "Test")
    load.run()
    assert load.loaded().count() == 0
    assert sorted((r.id_from, r.record_count, r.error) for r in load.log_view().collect()) == [
        (1, 0, ""), (11, 0, ""), (21, 0, "")]


def test_range_load_logs_the_whole_error(spark, tmp_folder):
    message = "long reason " * 400
    fail = F.raise_error(F.concat(F.lit(message), F.col("id").cast("string"))).cast("long")
    load = RangeLoad(spark, spark.range(1, 5).select("id"), "id", 10, lambda rows: rows.withColumn("v", fail),
                     os.path.join(tmp_folder, "out"), os.path.join(tmp_folder, "log"), "Test")
    load.run()
    assert message in load.log_view().first()["error"]


def _emails(spark, folder, first, last):
    """Made-up email rows, all wanted, as one more file of the stored table."""
    ids = spark.range(first, last).select(F.col("id").cast("decimal(22,0)").alias("ecid"))
    rows = ids.select("ecid", F.col("ecid").alias("metadata_key"), F.lit("Quoted-Printable body").alias("journal_content"),
                      F.lit("Y").alias("meets_criteria"))
    rows.write.mode("append").parquet(os.path.join(folder, "email_content.parquet"))
    rows.select("metadata_key", F.lit("l").alias("list_name")).write.mode("append").parquet(
        os.path.join(folder, "wanted_emails.parquet"))


def test_email_load_takes_up_new_files_and_repeats_a_stopped_numbering(spark, tmp_folder):
    from rehome.plans import emails

    _emails(spark, tmp_folder, 1, 6)
    assert emails.load_valid_emails(spark, tmp_folder).count() == 5
    _emails(spark, tmp_folder, 6, 16)
    numbered = emails.valid_email_load(spark, tmp_folder).numbered.inputFiles()[0].removeprefix("file://")
    os.remove(os.path.join(os.path.dirname(numbered), "_SUCCESS"))
    os.remove(numbered)
    loaded = emails.load_valid_emails(spark, tmp_folder)
    assert sorted(r.id for r in loaded.collect()) == list(range(1, 16))


def test_stream_reads_its_own_file_only(spark, tmp_folder):
    from rehome.streaming.common import read_stream_input

    _save(spark.range(3), os.path.join(tmp_folder, "scores.parquet"))
    _save(spark.range(7), os.path.join(tmp_folder, "scores_archive.parquet"))
    query = (read_stream_input(spark, tmp_folder, "scores").writeStream.format("memory").queryName("own_file")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("own_file").count() == 3


def test_deep_folder_tree_is_listed_in_full(spark, tmp_folder):
    folder = tmp_folder
    for level in range(100):
        folder = os.path.join(folder, f"d{level}")
        os.makedirs(folder)
        if level % 9 == 0:
            open(os.path.join(folder, "_f.txt"), "w").close()
    assert file_inventory(spark, tmp_folder).count() == 12


def _save(df, path):
    import pyarrow.parquet as pq

    pq.write_table(df.toArrow(), path, coerce_timestamps="us")


def test_stream_restart_neither_loses_nor_repeats(spark, sf001, tmp_folder):
    from rehome.streaming.jobs import stream_dedupe_permissions, stream_match_new_files
    from rehome.plans.files import attach_resumes_last_first
    from rehome.plans.marketing import dedupe_permissions

    src = os.path.join(tmp_folder, "src")
    os.makedirs(src)
    shutil.copy(os.path.join(sf001, "persons.parquet"), src)
    listing = spark.read.parquet(os.path.join(sf001, "file_listing.parquet"))
    perms = spark.read.parquet(os.path.join(sf001, "contact_permissions.parquet"))
    halves = listing.randomSplit([0.5, 0.5], seed=7)
    phalves = perms.orderBy(F.col("permission_date").desc_nulls_first()).randomSplit([0.5, 0.5], seed=3)
    for table in ("file_listing", "contact_permissions"):
        os.makedirs(os.path.join(src, f"{table}.parquet"))
    _save(halves[0], os.path.join(src, "file_listing.parquet", "1.parquet"))
    _save(phalves[0], os.path.join(src, "contact_permissions.parquet", "1.parquet"))
    first = stream_match_new_files(spark, src).count()
    stream_dedupe_permissions(spark, src).count()
    _save(halves[1], os.path.join(src, "file_listing.parquet", "2.parquet"))
    _save(phalves[1], os.path.join(src, "contact_permissions.parquet", "2.parquet"))
    after = stream_match_new_files(spark, src)
    whole = attach_resumes_last_first(spark, sf001)
    assert first < after.count() == whole.count()
    assert after.exceptAll(whole).count() == 0 and whole.exceptAll(after).count() == 0
    deduped = stream_dedupe_permissions(spark, src)
    batch = dedupe_permissions(spark, sf001)
    assert deduped.exceptAll(batch).count() == 0 and batch.exceptAll(deduped).count() == 0


def test_failed_replace_keeps_the_old_version(spark):
    from rehome.sources.tables import save_table

    save_table(spark.range(3).select(F.col("id").alias("v")), "swap_probe")
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id"))
                                   .alias("v"))
    with pytest.raises(Exception):
        save_table(broken, "swap_probe")
    assert sorted(r.v for r in spark.table("swap_probe").collect()) == [0, 1, 2]
    save_table(spark.range(2).select(F.col("id").alias("v")), "swap_probe")
    assert spark.table("swap_probe").count() == 2


def test_bucketed_table_is_read_back_bucketed(spark):
    from rehome.sources.tables import save_table

    t = save_table(spark.range(100).select(F.col("id").alias("k")), "bucket_probe", bucket_by=["k"], buckets=4)
    plan = t.groupBy("k").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_one_file_for_each_bucket(spark):
    from rehome.sources.tables import save_table

    rows = spark.range(0, 5000, 1, 16).select(F.col("id").alias("k"))
    table = save_table(rows, "bucket_files", bucket_by=["k"], buckets=10)
    assert len(table.inputFiles()) == 10 and table.count() == 5000


def test_xml_check_ignores_declared_encoding_and_rejects_two_roots(spark):
    from rehome.sources.xml import parse_document

    # Made-up documents for the test.
    docs = dict([(1, '<?xml version="1.0" encoding="UTF-16"?><Notes><Note/></Notes>'),
                                  (2, "<Notes/><Notes/>"), (3, "<Notes>é &amp; ü</Notes>"), (4, "<Notes>&nbsp;</Notes>")])
    parsed = {k: parse_document(xml) for k, xml in docs.items()}
    got = {k: (problem, root.tag if root is not None else None) for k, (problem, root) in parsed.items()}
    assert got == {1: (None, "Notes"), 2: ("malformed", None), 3: (None, "Notes"), 4: ("malformed", None)}


def test_latest_scores_stream_ignores_arrival_order(spark, sf001, tmp_folder):
    from rehome.streaming.jobs import stream_latest_scores
    from helpers import duckdb_views, rows_of, sql_rows
    from rehome.plans.marketing import LATEST_SCORES_SQL

    src = os.path.join(tmp_folder, "scores")
    os.makedirs(os.path.join(src, "model_scores.parquet"))
    scores = spark.read.parquet(os.path.join(sf001, "model_scores.parquet"))
    newest_first = scores.where(F.col("score_date") >= "2015-01-01")
    older = scores.where((F.col("score_date") < "2015-01-01") | F.col("score_date").isNull())
    _save(newest_first, os.path.join(src, "model_scores.parquet", "1.parquet"))
    stream_latest_scores(spark, src).count()
    _save(older, os.path.join(src, "model_scores.parquet", "2.parquet"))
    got = stream_latest_scores(spark, src)
    _, expected = sql_rows(duckdb_views(sf001), LATEST_SCORES_SQL)
    assert rows_of(got) == expected


def test_sales_summary_follows_a_growing_log(spark, tmp_folder):
    from rehome.streaming.jobs import stream_sales_summary

    parts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "p_partkey long, p_name string")

    def log(*rows):
        spark.createDataFrame(rows, "l_partkey long, l_extendedprice double, change int").write.mode("append").parquet(
            os.path.join(tmp_folder, "line_changes.parquet"))
        return {r.p_partkey: (r.p_name, None if r.total is None else str(r.total), r.line_count)
                for r in stream_sales_summary(spark, tmp_folder, parts).collect()}

    assert log((1, 1.005, 1), (1, 2.0, 1), (2, None, 1), (3, 5.0, 1), (9, 1.0, 1)) == {
        1: ("a", "3.01", 2), 2: ("b", None, 1), 3: ("c", "5.00", 1)}
    assert log((1, 2.0, -1), (3, 5.0, -1), (2, 7.5, 1), (2, 7.5, 1)) == {1: ("a", "1.01", 1), 2: ("b", "15.00", 3)}
    # The old change folders are no longer read: the snapshot stands for them.
    assert log((2, 7.5, -1), (2, 7.5, -1), (4, 0.0, 1)) == {1: ("a", "1.01", 1), 2: ("b", None, 1), 4: ("d", "0.00", 1)}
