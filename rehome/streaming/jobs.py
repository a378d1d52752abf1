"""Streaming jobs: new files to people, valid emails, latest scores, deduplicated consent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehome.functions.text import fold
from rehome.operators.joins import match_files_last_first
from rehome.plans.emails import qualifying_emails
from rehome.plans.reports import money
from rehome.sources.tables import read_input, save_table
from rehome.streaming.common import read_stream_input, run_append, run_totals, run_upsert


def stream_match_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly listed files matched to people as they arrive, appended to the attachments sink.

    A stream-static inner join against persons; the Parquet file sink commits
    each micro-batch exactly once, so a restart neither loses nor repeats rows.
    """
    files = read_stream_input(spark, data_dir, "file_listing")
    persons = read_input(spark, data_dir, "persons")
    return run_append(match_files_last_first(files, persons), "attachments", data_dir)


def stream_valid_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying wanted email bodies loaded as new email rows arrive (a stream-static semi join)."""
    emails = read_stream_input(spark, data_dir, "email_content")
    wanted = read_input(spark, data_dir, "wanted_emails")
    rows = qualifying_emails(emails, wanted).select("ecid", "metadata_key", "journal_content")
    return run_append(rows, "valid_emails", data_dir)


def stream_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest score per (contact, model) kept while score batches stream in, late rows included.

    A streaming ``max_by`` aggregate: the kept row has the latest date, then
    the smaller rank (NULL last), then the smaller load batch, so arrival
    order never changes it. Each micro-batch's changed keys are upserted into
    the target. State holds one row per key and needs no watermark, since
    late rows may still win.
    """
    scores = read_stream_input(spark, data_dir, "model_scores")
    order = F.struct(
        F.col("score_date"),
        F.coalesce(-F.col("rank").cast("long"), F.lit(-(1 << 40))),
        -F.col("load_batch").cast("long"),
    )
    payload = F.struct("score_date", "rank", "load_batch")
    latest = scores.groupBy("contact_id", "model_name").agg(F.max_by(payload, order).alias("_best")).select(
        "contact_id", "model_name", "_best.score_date", "_best.rank", "_best.load_batch")
    return run_upsert(latest, "latest_scores", data_dir, ["contact_id", "model_name"])


def stream_dedupe_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consent records kept deduplicated while they stream in, late and out-of-order ones included.

    Per contact and folded permission type, the kept row is the first by
    date (NULL first), then type, opt-in and source; a later arrival that
    sorts first replaces it. The result equals the batch deduplication.
    """
    perms = read_stream_input(spark, data_dir, "contact_permissions")
    keyed = perms.withColumn("type_key", fold("permission_type"))
    row = F.struct("permission_date", "permission_type", "opt_in", "source")
    kept = keyed.groupBy("contact_id", "type_key").agg(F.min_by(row, row).alias("_first")).select(
        "contact_id", "type_key", "_first.permission_type", "_first.permission_date", "_first.opt_in", "_first.source")
    state = run_upsert(kept, "deduped_permissions", data_dir, ["contact_id", "type_key"])
    return state.select("contact_id", "permission_type", "permission_date", "opt_in", "source")


def stream_sales_summary(spark: SparkSession, log_dir: str, parts: DataFrame) -> DataFrame:
    """Sales total and line count per product, kept current from a log of added and removed order lines.

    ``line_changes`` in ``log_dir`` holds order lines with ``change`` 1 or -1. A
    product whose lines are all taken out has no row, and one without any price
    left has no total. Later runs read only what the log has gained since.
    """
    lines = read_stream_input(spark, log_dir, "line_changes")
    price = money("l_extendedprice") * F.col("change")
    state = run_totals(lines.select(
        F.col("l_partkey").alias("p_partkey"), price.cast("decimal(38,2)").alias("total"),
        F.when(price.isNotNull(), F.col("change")).cast("long").alias("priced"),
        F.col("change").cast("long").alias("line_count")), "sales_summary", log_dir, ["p_partkey"])
    left = state.where(F.col("line_count") > 0).withColumn("total", F.when(F.col("priced") > 0, F.col("total")))
    return save_table(parts.select("p_partkey", "p_name").join(left, "p_partkey").select(
        "p_partkey", "p_name", "total", "line_count"), "sales_summary")
