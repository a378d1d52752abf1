"""Jobs over journaled email: the valid-email load, its log, and the export audit."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehome.functions.text import decode_quoted_printable, fold, header_line, text_after_marker
from rehome.operators.filters import dense_id
from rehome.operators.joins import keep_listed
from rehome.sources.ranges import RangeLoad
from rehome.sources.storage import exists
from rehome.sources.tables import read_input, save_table, work_path

ENCODING_MARKER = "quoted-printable"
RANGE_WIDTH = 10_000
OP_TYPE = "ValidEmails"


def wanted_emails(emails: DataFrame, wanted: DataFrame) -> DataFrame:
    """Wanted, qualifying rows.

    A row qualifies when ``meets_criteria`` is ``y`` (case and trailing spaces
    ignored) and its message key is wanted; repeats in the wanted list never
    multiply rows (a semi join).
    """
    return keep_listed(emails, wanted, ["metadata_key"], where=fold("meets_criteria") == "y")


def qualifying_emails(emails: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted_emails`` with the body cut after the encoding marker."""
    return wanted_emails(emails, wanted).withColumn(
        "journal_content", text_after_marker("journal_content", ENCODING_MARKER))


def _input_state(*tables: DataFrame) -> str:
    """A digest of the files behind the tables: their names, sizes and times of change."""
    state = []
    for table in tables:
        files = table.select(F.xxhash64("_metadata.file_path", "_metadata.file_size",
                                        "_metadata.file_modification_time").alias("f")).distinct()
        state.append(tuple(files.agg(F.count("f"), F.bit_xor("f")).first()))
    return str(state)


def _load_id(data_dir: str, state: str) -> str:
    import sys

    from rehome.operators import filters
    from rehome.sources import ranges
    from rehome.streaming.common import job_fingerprint

    fingerprint = job_fingerprint(sys.modules[__name__], ranges, filters)
    spec = f"{fingerprint}|{data_dir.rstrip('/')}|{state}|{RANGE_WIDTH}|{OP_TYPE}"
    return hashlib.sha1(spec.encode()).hexdigest()[:12]


def valid_email_load(spark: SparkSession, data_dir: str) -> RangeLoad:
    """The restartable range load of valid emails for the tables in ``data_dir``.

    All email rows are numbered 1..N in ``ecid`` order once, without their
    bodies, and the numbering is written so a resumed load sees the same ids. Only
    qualifying bodies are then joined to it, by ``ecid``; rows that share one are copies. Progress belongs to the input
    files as they are, so new or changed files start a new load; a numbering
    whose write was stopped is written again.
    """
    source, wanted = (read_input(spark, data_dir, name) for name in ("email_content", "wanted_emails"))
    base = work_path(spark, "loads", f"valid_emails_{_load_id(data_dir, _input_state(source, wanted))}")
    numbered_path = f"{base}/numbered"
    if not exists(f"{numbered_path}/_SUCCESS"):
        emails = source.select("ecid", "metadata_key", "meets_criteria")
        dense_id(emails, ["ecid"], "id").write.mode("overwrite").parquet(numbered_path)
    numbered = spark.read.parquet(numbered_path)

    bodies = qualifying_emails(source, wanted).groupBy("ecid").agg(F.min("journal_content").alias("journal_content"))

    def transform(rows: DataFrame) -> DataFrame:
        return wanted_emails(rows, wanted).join(bodies, "ecid").select("id", "ecid", "metadata_key", "journal_content")

    return RangeLoad(spark, numbered, "id", RANGE_WIDTH, transform, f"{base}/loaded", f"{base}/log", OP_TYPE)


def load_valid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wanted, qualifying email bodies loaded range by range of 10,000 ids, written as a table."""
    load = valid_email_load(spark, data_dir)
    load.run()
    return save_table(load.loaded().select("id", "ecid", "metadata_key", "journal_content"), "valid_emails")


def valid_emails_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-range audit log of the valid-email load, one entry per range, as a table."""
    load = valid_email_load(spark, data_dir)
    load.run()
    log = load.log_view().select("op_type", "id_from", "id_to", "started", "completed", "record_count", "error")
    return save_table(log, "valid_emails_load_log")


def wanted_emails_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wanted message keys with no email content, with the lists that asked for them."""
    wanted = read_input(spark, data_dir, "wanted_emails")
    emails = read_input(spark, data_dir, "email_content").select("metadata_key")
    missing = wanted.join(emails, "metadata_key", "left_anti")
    return (
        missing.select("metadata_key", "list_name").distinct()
        .groupBy("metadata_key")
        .agg(F.array_join(F.sort_array(F.collect_list("list_name")), ",").alias("lists"))
    )


def decode_valid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wanted, qualifying emails as readable messages, written as table ``decoded_emails``."""
    emails, wanted = (read_input(spark, data_dir, name) for name in ("email_content", "wanted_emails"))
    valid = wanted_emails(emails, wanted).select("ecid", "metadata_key", "journal_content").dropDuplicates(["ecid"])
    # The header ends with the line before the first empty one.
    end = r"(?s)\A((?:.*?\n)??)\r?\n(.*)\z"
    content, has_body = F.col("journal_content"), F.col("journal_content").rlike(end)
    parts = valid.withColumns({
        "header": F.when(has_body, F.regexp_extract(content, end, 1)).otherwise(content),
        "text": F.when(has_body, F.regexp_extract(content, end, 2)).when(content.isNotNull(), "")})
    coded = F.lower(header_line(F.col("header"), "Content-Transfer-Encoding")) == ENCODING_MARKER
    return save_table(parts.select(
        "ecid", "metadata_key", header_line(F.col("header"), "From").alias("sender"),
        header_line(F.col("header"), "To").alias("recipient"), header_line(F.col("header"), "Subject").alias("subject"),
        F.when(coded, decode_quoted_printable("text")).otherwise(F.col("text")).alias("body")), "decoded_emails")


# ----------------------------------------------------------------------------
# The result of each job stated as SQL (DuckDB dialect, tables registered as views
# under their names); the tests run both and compare.

_QUALIFYING_SQL = """
    SELECT ecid, metadata_key,
           regexp_replace(journal_content, '(?is)^.*?quoted-printable', '') AS journal_content
    FROM numbered
    WHERE lower(rtrim(meets_criteria, ' ')) = 'y'
      AND metadata_key IN (SELECT metadata_key FROM wanted_emails)"""

LOAD_VALID_EMAILS_SQL = f"""
WITH numbered AS (SELECT row_number() OVER (ORDER BY ecid) AS id, * FROM email_content)
SELECT id, ecid, metadata_key, journal_content FROM (
    SELECT id, ecid, metadata_key,
           regexp_replace(journal_content, '(?is)^.*?quoted-printable', '') AS journal_content
    FROM numbered
    WHERE lower(rtrim(meets_criteria, ' ')) = 'y'
      AND metadata_key IN (SELECT metadata_key FROM wanted_emails))
"""

STREAM_VALID_EMAILS_SQL = f"""
WITH numbered AS (SELECT * FROM email_content)
{_QUALIFYING_SQL}
"""

WANTED_EMAILS_MISSING_SQL = """
SELECT metadata_key, string_agg(DISTINCT list_name, ',' ORDER BY list_name) AS lists
FROM wanted_emails
WHERE metadata_key NOT IN (SELECT metadata_key FROM email_content)
GROUP BY metadata_key
"""
