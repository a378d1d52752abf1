"""Jobs over collected XML payloads: shred, quarantine, events, search, sizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehome.functions.text import fold, not_blank
from rehome.operators.filters import search_text
from rehome.operators.mentions import find_mentions
from rehome.sources.tables import read_input, save_table
from rehome.sources.xml import count_records, parse_event_log, quarantine, shred_xml, with_xml_records

ASSESSMENT_PATH = ["AssessmentResult", "Results", "DetailResult"]
ASSESSMENT_FIELDS = ["Description", "Band", "Comments"]
NOTE_PATH = ["Notes", "Note"]
REFERENCE_FIELDS = ["ID", "Name", "Company", "Phone", "Email", "Comments", "ContactDate", "ApplicantID",
                    "EmployeeID", "Verified"]
EDUCATION_FIELDS = ["Institution", "Degree", "Major", "Minor", "Certification", "Notes", "EducationType",
                    "ApplicantID"]
# Assessment results that feed the candidate update.
RECOMMENDATION_RESULTS = ["SalesAPRecommendation", "CSAPRecommendation"]

def _documents(spark: SparkSession, data_dir: str, kind: str | None = None) -> DataFrame:
    docs = read_input(spark, data_dir, "xml_documents")
    return docs.where(F.col("doc_kind") == kind) if kind else docs


def _load_notes(spark: SparkSession, data_dir: str, kind: str, fields: list[str], table: str) -> DataFrame:
    # Documents are parsed once; both outputs read the parsed rows.
    docs = with_xml_records(_documents(spark, data_dir, kind).select("doc_id", "doc_kind", "xml"), "xml",
                            NOTE_PATH, fields).drop("xml").persist()
    try:
        save_table(quarantine(docs, "xml", ["doc_id", "doc_kind"], parsed=True), f"{table}_quarantine")
        notes = shred_xml(docs, "xml", NOTE_PATH, fields, keep=["doc_id"], pos_col="note_pos", parsed=True)
        return save_table(notes, table)
    finally:
        docs.unpersist()


def load_reference_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference-check notes: a row per ``/Notes/Note`` record and a string column per child."""
    return _load_notes(spark, data_dir, "reference_note", REFERENCE_FIELDS, "reference_notes")


def load_education_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education notes: a row per ``/Notes/Note`` record and a string column per child."""
    return _load_notes(spark, data_dir, "education_note", EDUCATION_FIELDS, "education_notes")


def shred_assessment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation results of each assessment, attached to the candidate it belongs to.

    Assessment XML is shredded into one row per ``DetailResult``; rows are
    attached to candidates whose applicant id equals the document's source key
    and only the two recommendation results are kept, written as a table for
    the candidate update. Bad documents are written to a quarantine table.
    """
    docs = with_xml_records(
        _documents(spark, data_dir, "assessment").select("doc_id", "doc_kind", "source_key", "xml"), "xml",
        ASSESSMENT_PATH, ASSESSMENT_FIELDS).drop("xml").persist()
    try:
        return _assessment_results(spark, data_dir, docs)
    finally:
        docs.unpersist()


def _assessment_results(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    save_table(quarantine(docs, "xml", ["doc_id", "doc_kind"], parsed=True), "assessment_quarantine")
    details = shred_xml(docs, "xml", ASSESSMENT_PATH, ASSESSMENT_FIELDS, keep=["doc_id", "source_key"],
                        pos_col="detail_pos", parsed=True)
    wanted = [w.lower() for w in RECOMMENDATION_RESULTS]
    kept = details.where(fold("Description").isin(wanted))
    candidates = read_input(spark, data_dir, "persons").where(F.col("record_type") == 1).select(
        "person_id", F.col("external_id").alias("source_key"))
    out = kept.join(candidates, "source_key", "inner").select(
        "person_id", F.col("source_key").alias("applicant_id"), "doc_id", "detail_pos",
        F.col("Description").alias("description"), F.col("Band").alias("band"), F.col("Comments").alias("comments"))
    return save_table(out, "assessment_recommendations")


def malformed_xml_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are missing, empty or not well-formed, with the reason; written as a table."""
    docs = _documents(spark, data_dir).select("doc_id", "doc_kind", "xml")
    return save_table(quarantine(docs, "xml", ["doc_id", "doc_kind"]), "xml_quarantine")


UTC_OFFSET_MINUTES = -300
EVENT_DATABASE_ID = 7


# Values taken from each error event: data values, then action values, with their types.
EVENT_DATA_FIELDS = {"error_number": "bigint", "severity": "bigint", "message": "string"}
EVENT_ACTION_FIELDS = {"sql_text": "string", "database_id": "int"}


def parse_error_events(spark: SparkSession, data_dir: str, *, utc_offset_minutes: int = UTC_OFFSET_MINUTES,
                       database_id: int = EVENT_DATABASE_ID) -> DataFrame:
    """Error events of one database as rows of local time, number, severity, message and statement."""
    docs = _documents(spark, data_dir, "error_event").select("doc_id", "xml")
    rows = parse_event_log(docs, "xml", data_fields=EVENT_DATA_FIELDS, action_fields=EVENT_ACTION_FIELDS,
                           utc_offset_minutes=utc_offset_minutes, keep=["doc_id"])
    return rows.where(F.col("database_id") == database_id)


# Terms and exclusions of the document search.
SEARCH_NEEDLES = ["&amp; sons", "stage_"]
SEARCH_EXCLUDE_KINDS = ["education_note"]
SEARCH_EXCLUDE_PREFIXES = ["errors_000_1"]


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (name, kind) of stored documents whose raw text mentions any search term."""
    docs = _documents(spark, data_dir).select(F.col("file_name").alias("name"), F.col("doc_kind").alias("kind"),
                                              F.col("xml").alias("text"))
    return search_text(docs, "text", SEARCH_NEEDLES, exclude_kinds=SEARCH_EXCLUDE_KINDS,
                       exclude_prefixes=SEARCH_EXCLUDE_PREFIXES)


def find_applicant_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document, malformed ones included, that mentions a person's old applicant id."""
    docs = _documents(spark, data_dir)
    persons = read_input(spark, data_dir, "persons").where(not_blank("external_id")).select(
        "person_id", "external_id", F.lower("external_id").alias("term"))
    found = find_mentions(docs, "doc_id", "xml", persons, "term")
    return found.join(persons, "term").join(docs.select("doc_id", "doc_kind"), "doc_id").select(
        "doc_id", "doc_kind", "person_id", "external_id")


SUMMARY_METRICS = ["candidates", "users", "files", "folders", "documents", "document_mb", "notes"]


def migration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row sizing the migration: people by type, listed files and folders, document volume.

    Each source is reduced on its own to ``(metric, value)`` rows by partial
    aggregates; the few metric rows are unioned and folded into one row by a
    single conditional aggregate, so no join is needed.
    """
    persons = read_input(spark, data_dir, "persons").agg(
        F.count_if(F.col("record_type") == 1).cast("long").alias("candidates"),
        F.count_if(F.col("record_type") == 4).cast("long").alias("users"))
    files = read_input(spark, data_dir, "file_listing").agg(
        F.count(F.lit(1)).cast("long").alias("files"), F.count_distinct("path").cast("long").alias("folders"))
    docs_all = _documents(spark, data_dir)
    docs = docs_all.agg(
        F.count("xml").cast("long").alias("documents"),
        F.floor(F.coalesce(F.sum(F.octet_length("xml")), F.lit(0)) / F.lit(1048576)).cast("long").alias("document_mb"))
    note_docs = with_xml_records(docs_all.where(F.col("doc_kind").isin("reference_note", "education_note"))
                                 .select("xml"), "xml", NOTE_PATH, ["ID"])
    notes = note_docs.agg(F.coalesce(count_records(), F.lit(0)).cast("long").alias("notes"))
    metrics = None
    for part in (persons, files, docs, notes):
        rows = part.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("metric"), F.col(c).alias("value")) for c in part.columns])).alias("m")
        ).select("m.*")
        metrics = rows if metrics is None else metrics.unionByName(rows)
    return metrics.agg(*[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in SUMMARY_METRICS])


def inventory_tree(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` into the ``file_inventory`` staging table (created or replaced)."""
    from rehome.sources.files import file_inventory

    return save_table(file_inventory(spark, root), "file_inventory")


def export_document_bodies(docs: DataFrame, root: str, *, id_col: str = "doc_id", content_col: str = "content",
                           ext: str = "xml") -> DataFrame:
    """Write each document body to ``root/<id>.<ext>`` from the executors and store the manifest."""
    from rehome.sources.files import export_blobs

    return save_table(export_blobs(docs, id_col, content_col, ext, root), "document_blobs_manifest")


# ----------------------------------------------------------------------------
# The result of each job stated as SQL (DuckDB dialect, tables registered as views
# under their names); the tests run both and compare.

SEARCH_DOCUMENTS_SQL = """
SELECT DISTINCT file_name AS name, doc_kind AS kind
FROM xml_documents
WHERE xml IS NOT NULL
  AND (contains(lower(xml), '&amp; sons') OR contains(lower(xml), 'stage_'))
  AND doc_kind NOT IN ('education_note')
  AND NOT starts_with(file_name, 'errors_000_1')
"""

DOCUMENT_BLOB_MANIFEST_SQL = """
SELECT doc_id, CAST(doc_id AS VARCHAR) || '.xml' AS file_name, octet_length(encode(xml)) AS bytes
FROM xml_documents WHERE xml IS NOT NULL
"""

FIND_APPLICANT_MENTIONS_SQL = """
SELECT doc_id, doc_kind, person_id, external_id
FROM xml_documents JOIN persons ON rtrim(external_id, ' ') <> '' AND contains(lower(xml), lower(external_id))
"""
