"""Jobs whose output has no SQL statement: checked against brute force over the same tables."""

from __future__ import annotations

import datetime
import math
import os
import re
from collections import Counter
from decimal import Decimal

import pytest
from helpers import duckdb_views

from rehome.plans import cutover, emails, marketing


def test_household_phone_pivot_spreads_sorted_numbers(spark, sf001):
    out = marketing.household_phone_pivot(spark, sf001)
    con = duckdb_views(sf001)
    groups = {}
    for address, contact, phone in con.execute(
            "SELECT address_id, contact_id, phone_number FROM contacts WHERE address_id IS NOT NULL "
            "AND phone_number IS NOT NULL ORDER BY address_id, phone_number, contact_id").fetchall():
        groups.setdefault(address, []).append(phone)
    width = max(len(v) for v in groups.values())
    assert out.columns == ["address_id"] + [f"Col{i}" for i in range(1, width + 1)]
    got = {r.address_id: list(r)[1:] for r in out.collect()}
    assert got == {a: v + [None] * (width - len(v)) for a, v in groups.items()}


def test_valid_email_load_log_has_every_range(spark, sf001):
    log = emails.valid_emails_load_log(spark, sf001).collect()
    loaded = emails.load_valid_emails(spark, sf001)
    con = duckdb_views(sf001)
    n = con.execute("SELECT count(*) FROM email_content").fetchone()[0]
    assert len(log) == math.ceil(n / emails.RANGE_WIDTH)
    assert sorted(r.id_from for r in log) == [r * emails.RANGE_WIDTH + 1 for r in range(len(log))]
    assert all(r.error == "" and r.op_type == "ValidEmails" and r.completed >= r.started for r in log)
    assert sum(r.record_count for r in log) == loaded.count()
    ids = [r.id for r in loaded.select("id").collect()]
    assert len(ids) == len(set(ids)) and all(1 <= i <= n for i in ids)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from helpers import rows_of

    from rehome.plans import reports, staffing

    jobs = [staffing.remap_desired_locations, staffing.unmapped_location_items, marketing.dedupe_permissions,
            marketing.latest_score_per_address, reports.running_total_by_row]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results[parts] = [rows_of(job(spark, sf001)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["1"] == results["13"]


def test_apply_location_remap_swaps_in_the_new_state(spark, sf001):
    from rehome.plans import staffing

    new_state = staffing.apply_location_remap(spark, sf001)
    assert spark.table("persons").count() == new_state.count() == spark.read.parquet(
        f"{sf001}/persons.parquet").count()
    changes = spark.table("candidate_location_changes")
    changed = {r.person_id: r.desired_locations_new for r in changes.collect()}
    current = {r.person_id: r.desired_locations for r in spark.table("persons").collect()}
    assert changed and all(current[p] == v for p, v in changed.items())


def test_command_line_runs_a_job(spark, sf001, capsys):
    from rehome.__main__ import main

    assert main(["plans.staffing:merge_skill_lists", sf001]) == 0
    assert "plans.staffing:merge_skill_lists: 1100 rows" in capsys.readouterr().out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_cutover_holds_what_the_single_jobs_give(spark, data_root, dataset):
    from rehome.plans import cutover, documents, files, staffing

    folder = f"{data_root}/{dataset}"

    def column(job, name):
        return {r.person_id: r[name] for r in job(spark, folder).collect()}

    locations, urls = column(staffing.apply_location_remap, "desired_locations"), column(staffing.backfill_company_url, "company_url")
    skills, resumes = column(staffing.merge_skill_lists, "skills"), column(staffing.repair_resume_text, "resume_text")
    attached = {(r.person_id, r.external_file_name) for r in files.attach_resumes_last_first(spark, folder).collect()}
    attached |= {(r.person_id, f"{r.path}\\{r.file_name}")
                 for r in files.attach_resumes_first_last(spark, folder).collect()}
    n_files = Counter(person for person, _ in attached)
    results = Counter(r.person_id for r in documents.shred_assessment_results(spark, folder).collect())
    persons = spark.read.parquet(f"{folder}/persons.parquet").where("record_type = 1").collect()
    expected = {p.person_id: (p.person_id, p.user_id, p.external_id, p.first_name, p.last_name, locations[p.person_id],
                              skills[p.person_id], urls[p.person_id], resumes[p.person_id], n_files[p.person_id],
                              results[p.person_id]) for p in persons}
    got = cutover.migrate_candidates(spark, folder).collect()
    assert len(got) == len(persons) and {r.person_id: tuple(r) for r in got} == expected


def test_head_blockers_follow_chains_and_rings(spark, tmp_folder):
    from rehome.plans.servers import head_blockers

    # Made-up waits: 60 heads a chain and a ring; 70 and 71 form a closed ring.
    waits = [(1, 61, 60, 5, "LCK_M_X"), (1, 62, 61, 9, "lck_m_x"), (1, 63, 62, 1, "LCK_M_X"), (1, 62, 63, 2, "LCK_M_X"),
             (1, 70, 71, 99, "LCK_M_X"), (1, 71, 70, 99, "LCK_M_X"), (1, 64, 60, 500, "async_network_io"),
             (2, 60, 7, 3, "LCK_M_S")]
    spark.createDataFrame(waits, "snapshot_id long, session_id long, blocking_session_id long, wait_ms long, "
                                 "wait_type string").write.parquet(f"{tmp_folder}/wait_log.parquet")
    spark.createDataFrame([(1, 60, "app")] * 2, "snapshot_id long, session_id long, login string").write.parquet(
        f"{tmp_folder}/sessions.parquet")
    assert sorted(tuple(r) for r in head_blockers(spark, tmp_folder).collect()) == [(1, 60, "app", 3, 9), (2, 7, None, 1, 3)]


def test_decoded_emails_match_a_line_by_line_reader(spark, tmp_folder):
    # Made-up messages with every kind of line end, code and header.
    contents = [
        None, "", "\n", "\r\nonly a body\n", "From: a@x.example\nTo: b", "from:  A B \r\nSUBJECT: =41 \r\n\r\nplain =41\n",
        "To: x\r\nContent-Transfer-Encoding:  Quoted-Printable \r\n\r\nsoft=\r\nbreak =C3=A9 =e9= == =4=\n1 ==41 =3D41 end=",
        "Content-Transfer-Encoding: quoted-printable\n\nvalid =C3=A9\n\nfrom: nobody", "X: 1\nContent-Transfer-Encoding: 8bit\n"
        "Content-Transfer-Encoding: quoted-printable\n\n=41", " From: no\nXFrom: no\nFrom:yes\rstill\nFrom: second\n\n"]
    rows = [(Decimal(i), Decimal(1), c, "Y ") for i, c in enumerate(contents)]
    spark.createDataFrame(rows + rows[5:6], "ecid decimal(22,0), metadata_key decimal(22,0), journal_content string, "
                                            "meets_criteria string").write.parquet(f"{tmp_folder}/email_content.parquet")
    spark.createDataFrame([(Decimal(1),)], "metadata_key decimal(22,0)").write.parquet(f"{tmp_folder}/wanted_emails.parquet")

    def read(content):
        if content is None:
            return (None,) * 4
        lines = re.findall(r"[^\n]*\n|[^\n]+\Z", content)
        bare = [re.sub(r"\r?\n\Z", "", line) for line in lines]
        end = next((n for n, line in enumerate(bare) if not line), len(lines))
        body = "".join(lines[end + 1:])
        value = lambda name: next((b[len(name) + 1:].strip(" ") for b in bare[:end] if b.lower().startswith(name + ":")), None)
        if (value("content-transfer-encoding") or "").lower() == "quoted-printable":
            code = re.compile(rb"=(\r?\n|[0-9A-Fa-f]{2})")
            data = code.sub(lambda m: b"" if m[1].endswith(b"\n") else bytes.fromhex(m[1].decode()), body.encode())
            try:
                body = data.decode()
            except UnicodeDecodeError:
                body = data.decode("latin-1")
        return value("from"), value("to"), value("subject"), body

    from rehome.plans.emails import decode_valid_emails

    got = {int(r.ecid): tuple(r)[2:] for r in decode_valid_emails(spark, tmp_folder).collect()}
    assert got == {i: read(c) for i, c in enumerate(contents)}


def test_notes_go_to_candidates_or_are_set_aside(spark, tmp_folder):
    # Made-up notes: shared, blank, unknown and padded applicant ids, and dates in several forms.
    note = lambda *fields: "<Note>" + "".join(f"<{k}>{v}</{k}>" for k, v in fields) + "</Note>"
    docs = [(1, "reference_note", "<Notes>" + note(("ApplicantID", "A1"), ("Comments", " x "), ("ContactDate", "2014-02-28"))
             + note(("ApplicantID", "A1"), ("ContactDate", "2014-02-30")) + note(("ApplicantID", "A1 "), ("Comments", "")) + "</Notes>"),
            (2, "education_note", "<Notes>" + note(("ApplicantID", "A2"), ("Notes", "")) + note(("ApplicantID", " "))
             + note(("Notes", "n")) + "</Notes>"), (3, "education_note", "<Notes>")]
    spark.createDataFrame(docs, "doc_id long, doc_kind string, xml string").write.parquet(f"{tmp_folder}/xml_documents.parquet")
    people = [(1, 1, "A1"), (2, 1, "A1"), (3, 2, "A1"), (4, 1, "A2"), (5, 1, " "), (6, 1, None)]
    spark.createDataFrame(people, "person_id long, record_type int, external_id string").write.parquet(
        f"{tmp_folder}/persons.parquet")
    got = {tuple(r) for r in cutover.migrate_notes(spark, tmp_folder).collect()}
    date = datetime.date(2014, 2, 28)
    assert got == {(p, "reference_note", 1, n, d, t) for p in (1, 2) for n, d, t in ((1, date, " x "), (2, None, None))} | {
        (4, "education_note", 2, 1, None, "")}
    aside = {(r.doc_id, r.note_pos) for r in spark.table("unclaimed_notes").collect()}
    assert aside == {(1, 3), (2, 2), (2, 3)}


def test_cutover_log_restores_the_old_state(spark, data_root):
    folder = os.path.join(data_root, "odd")
    log = cutover.cutover_change_log(spark, folder)
    after = spark.table("persons_after_cutover")
    back = cutover.put_values(after, log, "person_id", cutover.CUT_OVER, "old_value")
    persons = spark.read.parquet(f"{folder}/persons.parquet")
    assert after.exceptAll(persons).count() > 0
    assert back.exceptAll(persons).count() == 0 == persons.exceptAll(back).count()


def test_index_statements_leave_nothing_to_align(spark, tmp_folder):
    from rehome.plans.servers import align_client_indexes

    # Made-up catalogs: one client lacks an index, one has other columns, one holds a scratch table only.
    model = [("ix", "NONCLUSTERED", "A", 1, False), ("ix", "NONCLUSTERED", "b]", 5, False), ("ix", "NONCLUSTERED", "c", 2, True)]
    rows = [("core.T", *r) for r in model] + [("core.t", "pk", "PRIMARY KEY", "a", 1, False), ("core.temp1", "x", "CLUSTERED", "a", 1, False)]
    rows += [("C1.t", "IX", *r[1:]) for r in model[:2]] + [("c2.t", *r) for r in model] + [("c3.tempx", "x", "CLUSTERED", "a", 1, False)]
    spark.createDataFrame(rows, "table_name string, index_name string, kind string, column_name string, position int, "
                                "is_included boolean").write.parquet(f"{tmp_folder}/index_columns.parquet")
    create = lambda s: f"CREATE NONCLUSTERED INDEX [ix] ON [{s}].[t] ([a], [b]]]) INCLUDE ([c])"
    assert sorted(tuple(r) for r in align_client_indexes(spark, tmp_folder).collect()) == [
        ("c1", "t", "ix", "replace", "DROP INDEX [ix] ON [c1].[t]", create("c1")), ("c3", "t", "ix", "create", None, create("c3"))]
