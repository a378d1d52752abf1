"""The cutover: every candidate with all that the other migration jobs have prepared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehome.functions.ids import key_guid
from rehome.functions.text import not_blank
from rehome.operators.lists import merge_lists
from rehome.operators.sets import union_distinct
from rehome.operators.updates import fill_blanks, repair_text
from rehome.plans.documents import load_education_notes, load_reference_notes, shred_assessment_results
from rehome.plans.files import attach_resumes_first_last, attach_resumes_last_first
from rehome.plans.staffing import (APPLY_LOCATION_REMAP_SQL, BACKFILL_COMPANY_URL_SQL, CANDIDATE, REPAIR_RESUME_TEXT_SQL,
                                   RESUME_REPAIRS, remap_desired_locations)
from rehome.sources.tables import read_input, save_table


def attached_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(person_id, full_name)``: each listed file that either file-name rule ties to a candidate, once."""
    last_first = attach_resumes_last_first(spark, data_dir).select(
        "person_id", F.col("external_file_name").alias("full_name"))
    first_last = attach_resumes_first_last(spark, data_dir).select(
        "person_id", F.concat("path", F.lit("\\"), "file_name").alias("full_name"))
    return save_table(union_distinct(last_first, first_last), "candidate_files")


def migrate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate as the target system takes them over, written as table ``migrated_candidates``.

    Locations are remapped, skill lists merged, blank company URLs filled from
    colleagues and damaged resumes repaired; attached files and recommendations
    are counted. The change set, the files and the recommendations stay as
    tables of their own, and ``persons`` is left as it was.
    """
    persons = read_input(spark, data_dir, "persons")
    candidates = persons.where(F.col("record_type") == CANDIDATE)
    extracted = read_input(spark, data_dir, "resume_parses").where(F.col("is_extracted") == 1).select("user_id")
    whole = repair_text(candidates, extracted, "user_id", "resume_text", RESUME_REPAIRS)
    whole = fill_blanks(whole, persons, "company_id", "company_url", order_by=["person_id"])
    whole = merge_lists(whole, ["skill_set", "skill_set_extra"], "/", "skills")

    locations = remap_desired_locations(spark, data_dir).select("person_id", "desired_locations_new")
    files = attached_files(spark, data_dir).groupBy("person_id").agg(F.count(F.lit(1)).alias("resume_files"))
    results = shred_assessment_results(spark, data_dir).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("recommendations"))
    # The small results are joined first, so the rows with whole resumes are joined once.
    added = locations.join(files, "person_id", "full").join(results, "person_id", "full")
    joined = whole.join(added, "person_id", "left")
    return save_table(joined.select(
        "person_id", "user_id", "external_id", "first_name", "last_name",
        F.coalesce("desired_locations_new", "desired_locations").alias("desired_locations"), "skills", "company_url",
        "resume_text", F.coalesce("resume_files", F.lit(0)).alias("resume_files"),
        F.coalesce("recommendations", F.lit(0)).alias("recommendations")), "migrated_candidates")


CUT_OVER = ["desired_locations", "company_url", "resume_text"]


def value_changes(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key and column whose value differs from that in ``_old_<column>``, with both values."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_old_{c}").alias("old_value"),
                                F.col(c).alias("new_value")) for c in columns])
    changed = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return rows.select(key, F.explode(changed).alias("_change")).select(key, "_change.*")


def put_values(table: DataFrame, changes: DataFrame, key: str, columns: list[str], value: str) -> DataFrame:
    """``table`` with the values that ``changes`` logs: ``new_value`` applies them, ``old_value`` takes them back.

    Only rows with a change are joined, and a row's changes are at most one for each column.
    """
    entries = F.collect_list(F.struct("column_name", value))
    per_row = changes.groupBy(key).agg(F.map_from_entries(entries).alias("_values"))
    logged = lambda c: F.coalesce(F.map_contains_key("_values", F.lit(c)), F.lit(False))
    return table.join(per_row, key, "left").withColumns({
        c: F.when(logged(c), F.col("_values")[c]).otherwise(F.col(c)) for c in columns}).select(*table.columns)


def cutover_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that the cutover changes in ``persons``, old beside new, written as table ``cutover_log``.

    The log is written first. The new state follows from it and ``persons`` and
    is written as ``persons_after_cutover``; ``put_values`` with the old values
    turns it back.
    """
    persons = read_input(spark, data_dir, "persons")
    extracted = read_input(spark, data_dir, "resume_parses").where(F.col("is_extracted") == 1).select("user_id")
    rows = persons.select("person_id", "user_id", "company_id", *CUT_OVER, *[F.col(c).alias(f"_old_{c}") for c in CUT_OVER])
    rows = repair_text(rows, extracted, "user_id", "resume_text", RESUME_REPAIRS)
    rows = fill_blanks(rows, persons, "company_id", "company_url", order_by=["person_id"])
    locations = remap_desired_locations(spark, data_dir).select("person_id", "desired_locations_new")
    changes = value_changes(rows, "person_id", ["company_url", "resume_text"]).unionByName(value_changes(
        persons.select("person_id", F.col("desired_locations").alias("_old_desired_locations")).join(
            locations.withColumnRenamed("desired_locations_new", "desired_locations"), "person_id"),
        "person_id", ["desired_locations"]))
    log = save_table(changes.withColumn("migrate_guid", key_guid("cutover", "person_id", "column_name")), "cutover_log")
    save_table(put_values(persons, log, "person_id", CUT_OVER, "new_value"), "persons_after_cutover")
    return log


def migrate_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reference and education note on its candidate, written as table ``candidate_notes``.

    Notes whose applicant id is blank or no candidate's are written as
    ``unclaimed_notes``. Malformed documents are in the quarantine tables of the two loads.
    """
    written = F.col("ContactDate").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    note = lambda kind, date, text: [
        F.lit(kind).alias("doc_kind"), "doc_id", "note_pos", F.when(not_blank("ApplicantID"), F.col("ApplicantID")).alias(
            "external_id"), date.alias("note_date"), F.col(text).alias("note_text")]
    references = load_reference_notes(spark, data_dir).select(
        *note("reference_note", F.when(written, F.col("ContactDate").try_cast("date")), "Comments"))
    education = load_education_notes(spark, data_dir).select(*note("education_note", F.lit(None).cast("date"), "Notes"))
    notes = references.unionByName(education)
    candidates = read_input(spark, data_dir, "persons").where(F.col("record_type") == CANDIDATE).select(
        "person_id", "external_id")
    save_table(notes.join(candidates, "external_id", "left_anti"), "unclaimed_notes")
    return save_table(notes.join(candidates, "external_id").select(
        "person_id", "doc_kind", "doc_id", "note_pos", "note_date", "note_text"), "candidate_notes")


# ----------------------------------------------------------------------------
# The result of each job stated as SQL (DuckDB dialect, tables registered as views
# under their names); the tests run both and compare.

CUTOVER_CHANGE_LOG_SQL = f"""
WITH new_state AS (
    SELECT person_id, 'desired_locations' AS column_name, desired_locations AS new_value FROM ({APPLY_LOCATION_REMAP_SQL})
    UNION ALL SELECT person_id, 'company_url', company_url FROM ({BACKFILL_COMPANY_URL_SQL})
    UNION ALL SELECT person_id, 'resume_text', resume_text FROM ({REPAIR_RESUME_TEXT_SQL})),
old_state AS (
    SELECT person_id, 'desired_locations' AS column_name, desired_locations AS old_value FROM persons
    UNION ALL SELECT person_id, 'company_url', company_url FROM persons
    UNION ALL SELECT person_id, 'resume_text', resume_text FROM persons)
SELECT person_id, column_name, old_value, new_value,
       regexp_replace(md5('cutover' || chr(1) || person_id || chr(1) || column_name),
                      '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '\\1-\\2-\\3-\\4-') AS migrate_guid
FROM old_state JOIN new_state USING (person_id, column_name)
WHERE old_value IS DISTINCT FROM new_value
"""
