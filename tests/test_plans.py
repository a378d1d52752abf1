"""Physical plans: no cross joins, no row-at-a-time Python, and no exchange where the layout allows it."""

from __future__ import annotations

import os
import xml.etree.ElementTree as ET

import pytest
from helpers import duckdb_views
from pyspark.sql import functions as F

from rehome.operators.joins import files_without_match, match_files_any_rule, match_files_last_first
from rehome.operators.lists import remap_list
from rehome.operators.windows import keep_first, running_total_by_period
from rehome.plans import documents, hospitality, marketing
from rehome.sources.tables import read_input, save_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_cross_join(df):
    plan = plan_of(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan


def test_remap_over_bucketed_work_table_has_no_shuffle(spark, sf001):
    persons = read_input(spark, sf001, "persons").where("record_type = 1 AND desired_locations IS NOT NULL")
    work = save_table(persons.select("person_id", "user_id", "desired_locations"), "plan_work",
                      bucket_by=["person_id"], buckets=8)
    out = remap_list(work, "person_id", "desired_locations", read_input(spark, sf001, "rename_map"))
    out.collect()
    plan = plan_of(out)
    assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan, plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_keep_first_is_a_partial_aggregate(spark, sf001):
    scores = read_input(spark, sf001, "model_scores")
    out = keep_first(scores, ["contact_id", "model_name"], [F.col("score_date")])
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
    assert "partial_min_by" in plan_of(out) or "min_by" in plan_of(out)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = read_input(spark, sf001, "reservations").where(F.col("resv_status") == "RESERVED").select("resv_no")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(resv_status), EqualTo(resv_status,RESERVED)]" in plan
    assert "ReadSchema: struct<resv_no:string,resv_status:string>" in plan


@pytest.mark.parametrize("build", [
    lambda s, d: match_files_last_first(read_input(s, d, "file_listing"), read_input(s, d, "persons")),
    lambda s, d: match_files_any_rule(read_input(s, d, "file_listing"), read_input(s, d, "persons")),
    lambda s, d: files_without_match(read_input(s, d, "file_listing"), read_input(s, d, "persons"),
                                     read_input(s, d, "persons")),
    lambda s, d: hospitality.due_arrivals(read_input(s, d, "reservations"), read_input(s, d, "contacts"),
                                          read_input(s, d, "hotels"), hospitality.DUE_AS_OF),
    lambda s, d: running_total_by_period(read_input(s, d, "orders"), ["o_custkey"], "o_orderdate",
                                         F.col("o_totalprice"), within=[F.col("o_orderkey")]),
    lambda s, d: documents.migration_summary(s, d),
    lambda s, d: marketing.extract_url_params(s, d),
])
def test_no_cross_joins(spark, sf001, build):
    assert_no_cross_join(build(spark, sf001))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_migration_summary_values(spark, data_root, dataset):
    sf001 = os.path.join(data_root, dataset)
    row = documents.migration_summary(spark, sf001).first()
    con = duckdb_views(sf001)
    expected = con.execute("""
        SELECT (SELECT count(*) FROM persons WHERE record_type = 1), (SELECT count(*) FROM persons WHERE record_type = 4),
               (SELECT count(*) FROM file_listing), (SELECT count(DISTINCT path) FROM file_listing),
               (SELECT count(xml) FROM xml_documents),
               (SELECT coalesce(sum(octet_length(encode(xml))), 0) // 1048576 FROM xml_documents)""").fetchone()
    assert tuple(row)[:6] == expected
    notes = 0
    for (doc,) in con.execute("SELECT xml FROM xml_documents WHERE doc_kind IN ('reference_note', 'education_note') "
                              "AND xml IS NOT NULL AND xml <> ''").fetchall():
        try:
            root = ET.fromstring(doc)
        except ET.ParseError:
            continue
        if root.tag == "Notes":
            notes += len(root.findall("Note"))
    assert row.notes == notes > 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_xml_jobs_match_a_standard_library_parse(spark, data_root, dataset):
    sf001 = os.path.join(data_root, dataset)
    """Reference-check notes against ElementTree: same records, same text, NULL for a missing child."""
    got = {(r.doc_id, r.note_pos): tuple(r)[2:] for r in documents.load_reference_notes(spark, sf001).collect()}
    con = duckdb_views(sf001)
    expected = {}
    for doc_id, doc in con.execute("SELECT doc_id, xml FROM xml_documents WHERE doc_kind = 'reference_note' "
                                   "AND xml IS NOT NULL AND xml <> ''").fetchall():
        try:
            root = ET.fromstring(doc)
        except ET.ParseError:
            continue
        for pos, note in enumerate(root.findall("Note"), start=1):
            values = []
            for field in documents.REFERENCE_FIELDS:
                child = note.find(field)
                values.append(None if child is None else (child.text or ""))
            expected[(doc_id, pos)] = tuple(values)
    assert got == expected and len(got) > 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_error_events_match_a_standard_library_parse(spark, data_root, dataset):
    sf001 = os.path.join(data_root, dataset)
    import datetime as dt

    got = {r.doc_id: tuple(r)[1:] for r in documents.parse_error_events(spark, sf001).collect()}
    con = duckdb_views(sf001)
    expected = {}
    for doc_id, doc in con.execute("SELECT doc_id, xml FROM xml_documents WHERE doc_kind = 'error_event' "
                                   "AND xml IS NOT NULL AND xml <> ''").fetchall():
        try:
            root = ET.fromstring(doc)
        except ET.ParseError:
            continue

        def value(tag, name):
            for el in root.findall(tag):
                if el.get("name") == name:
                    v = el.find("value")
                    return None if v is None else (v.text or "")
            return None

        def number(text):
            try:
                return int(text)
            except (TypeError, ValueError):
                return None

        stamp = dt.datetime.fromisoformat(root.get("timestamp").replace("Z", "")) - dt.timedelta(minutes=300)
        row = (stamp, number(value("data", "error_number")), number(value("data", "severity")),
               value("data", "message"), value("action", "sql_text"), number(value("action", "database_id")))
        if row[-1] == 7:
            expected[doc_id] = row
    assert got == expected and len(got) > 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_assessment_results_match_a_standard_library_parse(spark, data_root, dataset):
    sf001 = os.path.join(data_root, dataset)
    got = sorted(tuple(r) for r in documents.shred_assessment_results(spark, sf001).collect())
    con = duckdb_views(sf001)
    people = {}
    for pid, ext in con.execute("SELECT person_id, external_id FROM persons WHERE record_type = 1").fetchall():
        people.setdefault(ext, []).append(pid)
    expected = []
    for doc_id, key, doc in con.execute("SELECT doc_id, source_key, xml FROM xml_documents "
                                        "WHERE doc_kind = 'assessment' AND xml IS NOT NULL AND xml <> ''").fetchall():
        try:
            root = ET.fromstring(doc)
        except ET.ParseError:
            continue
        if root.tag != "AssessmentResult":
            continue
        for pos, det in enumerate(root.findall("Results/DetailResult"), start=1):
            vals = []
            for field in documents.ASSESSMENT_FIELDS:
                child = det.find(field)
                vals.append(None if child is None else (child.text or ""))
            if vals[0] is None or vals[0].rstrip(" ").lower() not in ("salesaprecommendation", "csaprecommendation"):
                continue
            for pid in people.get(key, []):
                expected.append((pid, key, doc_id, pos, *vals))
    assert got == sorted(expected) and len(got) > 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_malformed_documents_match_a_standard_library_parse(spark, data_root, dataset):
    sf001 = os.path.join(data_root, dataset)
    got = {r.doc_id: r.problem for r in documents.malformed_xml_documents(spark, sf001).collect()}
    con = duckdb_views(sf001)
    expected = {}
    for doc_id, doc in con.execute("SELECT doc_id, xml FROM xml_documents").fetchall():
        if doc is None:
            expected[doc_id] = "null"
        elif doc == "":
            expected[doc_id] = "empty"
        else:
            try:
                ET.fromstring(doc)
            except ET.ParseError:
                expected[doc_id] = "malformed"
    assert got == expected and "malformed" in got.values()


def test_jobs_read_only_the_columns_they_use(spark, sf001):
    plan = plan_of(marketing.latest_household_activity(spark, sf001))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "signup_url" not in schema and "first_name" not in schema
    assert "created_date" in schema and "address_id" in schema
