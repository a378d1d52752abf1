"""Load checks and reports: row counts, stored summaries, running totals, lookups, readings."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehome.operators.aggregates import materialize_summary, row_counts
from rehome.operators.joins import resolve_attribute_chain
from rehome.operators.windows import latest_snapshot, running_total_range, running_total_rows
from rehome.sources.tables import read_input, save_table, write_once

MIGRATION_TABLES = ["persons", "rename_map", "file_listing", "xml_documents", "resume_parses", "email_content",
                    "wanted_emails", "contacts", "model_scores", "contact_permissions", "reservations", "hotels"]


def table_row_counts(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Row count of every migration table, by name, empty tables kept."""
    names = tables or MIGRATION_TABLES
    return row_counts(spark, {n: read_input(spark, data_dir, n) for n in names})


def money(c: str) -> F.Column:
    """A floating-point amount as a decimal rounded half up to cents."""
    return F.round(F.col(c).cast("decimal(38,10)"), 2).cast("decimal(38,2)")


def product_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sales total and line count per product, written as a table.

    Every call reads all order lines. ``streaming.jobs.stream_sales_summary``
    keeps the same summary from the lines added and removed since its last run.
    """
    lines = read_input(spark, data_dir, "lineitem")
    parts = read_input(spark, data_dir, "part")
    summary = materialize_summary(lines, parts, "l_partkey", "p_partkey", ["p_name"], money("l_extendedprice"))
    return save_table(summary.select("p_partkey", "p_name", F.col("total").cast("decimal(38,2)"), "line_count"),
                      "product_sales_summary")


def running_total_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running order total per customer in which orders on the same date share one total.

    Orders are summed per (customer, date) before the running window, so a
    customer holding a large share of all orders never lands in one task.
    """
    orders = read_input(spark, data_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    out = running_total_range(orders, ["o_custkey"], "o_orderdate", money("o_totalprice"))
    return out.select("o_orderkey", "o_custkey", "o_orderdate", F.col("running_total").cast("decimal(38,2)"))


def running_total_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running order total per customer that advances on every order (date, then order key)."""
    orders = read_input(spark, data_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice")
    out = running_total_rows(orders, ["o_custkey"], "o_orderdate", [F.col("o_orderkey").asc()],
                             money("o_totalprice"))
    return out.select("o_orderkey", "o_custkey", "o_orderdate", F.col("running_total").cast("decimal(38,2)"))


def customer_region_chain(customers: DataFrame, attrs: DataFrame, nation: DataFrame, region: DataFrame,
                          like: str) -> DataFrame:
    """Customers matching ``like`` resolved through their ``nationkey`` attribute to nation and region."""
    out = resolve_attribute_chain(
        customers.select("c_custkey", "c_name"), attrs, "c_custkey", "c_name", like, "nationkey",
        [(nation.select("n_nationkey", "n_name", "n_regionkey"), "_fk", "n_nationkey"),
         (region.select("r_regionkey", "r_name"), "n_regionkey", "r_regionkey")],
    )
    return out.select("c_custkey", "c_name", "n_name", "r_name")


READING_NAME = "purchase"
READING_AS_OF = "2024-01-20 00:00:00"


def _gb(v: F.Column) -> F.Column:
    return F.concat(F.round(v, 2).cast("decimal(38,2)").cast("string"), F.lit("GB"))


def latest_size_reading(spark: SparkSession, data_dir: str, name: str = READING_NAME,
                        as_of: str = READING_AS_OF) -> DataFrame:
    """Newest reading of the past week for one name, with 0.7x and 1.7x estimates in GB."""
    at = F.lit(as_of).cast("timestamp_ntz")
    readings = ((F.col("event_type") == name) & F.col("value").isNotNull()
                & (F.col("ts") > F.timestamp_add("DAY", F.lit(-7), at)) & (F.col("ts") <= at))
    newest = latest_snapshot(read_input(spark, data_dir, "events"), readings,
                             [F.col("ts").desc(), F.col("event_id").desc(), F.col("value").desc()])
    v = F.round(F.col("value").cast("decimal(38,10)"), 2).cast("decimal(38,2)")
    return newest.select(
        "event_id", "ts",
        _gb(v).alias("size_text"),
        _gb(v * F.lit(Decimal("0.7"))).alias("backup_estimate"),
        _gb(v * F.lit(Decimal("1.7"))).alias("restore_estimate"),
    )


#: Child column, parent column, the columns that must agree too, and which child rows count.
REFERENCES = [
    ("resume_parses.user_id", "persons.user_id", [], None),
    ("xml_documents.source_key", "persons.external_id", [], "doc_kind = 'assessment'"),
    ("model_scores.contact_id", "contacts.contact_id", [], None),
    ("contact_permissions.contact_id", "contacts.contact_id", [], None),
    ("reservations.contact_id", "contacts.contact_id", [], None),
    ("reservations.property_id", "hotels.property_id", [], None),
    ("wanted_emails.metadata_key", "email_content.metadata_key", [], None),
    ("wait_log.session_id", "sessions.session_id", ["snapshot_id"], None),
    ("wait_log.blocking_session_id", "sessions.session_id", ["snapshot_id"], None),
]


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows and keys of each reference between the tables lead nowhere.

    Child rows are counted per key before they are looked up, so a key that many
    rows share is one row in the join. The broken keys of all references are written
    as table ``broken_keys``.
    """
    found = []
    for child, parent, scope, which in REFERENCES:
        table, column = child.split(".")
        rows = read_input(spark, data_dir, table).where(F.expr(which or "true") & F.col(column).isNotNull())
        per_key = rows.groupBy(*scope, F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("key_rows"))
        table, column = parent.split(".")
        known = read_input(spark, data_dir, table).select(*scope, F.col(column).alias("value"), F.lit(True).alias("known"))
        looked_up = per_key.join(known.distinct(), [*scope, "value"], "left")
        found.append(looked_up.select(F.lit(child).alias("child"), F.concat_ws("/", *scope, "value").alias("key"),
                                      "key_rows", F.col("known").isNull().alias("broken")))
    keys = write_once(reduce(DataFrame.unionByName, found), "reference_keys")
    save_table(keys.where("broken").drop("broken"), "broken_keys")
    counts = keys.groupBy("child").agg(
        F.sum("key_rows").alias("child_rows"), F.sum(F.when(F.col("broken"), F.col("key_rows"))).alias("broken_rows"),
        F.count_if("broken").alias("broken_keys"))
    names = spark.createDataFrame([(child, parent) for child, parent, *_ in REFERENCES], "child string, parent string")
    return names.join(counts, "child", "left").fillna(0, ["child_rows", "broken_rows", "broken_keys"])


# ----------------------------------------------------------------------------
# The result of each job stated as SQL (DuckDB dialect, tables registered as views
# under their names); the tests run both and compare.

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in MIGRATION_TABLES)

PRODUCT_SALES_SUMMARY_SQL = """
SELECT p.p_partkey, p.p_name, CAST(sum(round(CAST(l.l_extendedprice AS DECIMAL(38, 10)), 2)) AS DECIMAL(38, 2)) AS total,
       count(*) AS line_count
FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
GROUP BY p.p_partkey, p.p_name
"""

RUNNING_TOTAL_BY_DATE_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate,
       CAST(sum(round(CAST(o_totalprice AS DECIMAL(38, 10)), 2)) OVER (
           PARTITION BY o_custkey ORDER BY o_orderdate ASC NULLS FIRST
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS running_total
FROM orders
"""

RUNNING_TOTAL_BY_ROW_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate,
       CAST(sum(round(CAST(o_totalprice AS DECIMAL(38, 10)), 2)) OVER (
           PARTITION BY o_custkey ORDER BY o_orderdate ASC NULLS FIRST, o_orderkey ASC
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS running_total
FROM orders
"""

RESOLVE_ATTRIBUTE_CHAIN_SQL = """
WITH attrs AS (
    SELECT c_custkey AS entity_id, 'nationkey' AS name, CAST(c_nationkey AS VARCHAR) AS value FROM customer
    WHERE c_nationkey IS NOT NULL
    UNION ALL SELECT c_custkey, 'segment', c_mktsegment FROM customer)
SELECT c.c_custkey, c.c_name, n.n_name, r.r_name
FROM customer c
JOIN attrs a ON a.entity_id = c.c_custkey AND a.name = 'nationkey'
JOIN nation n ON TRY_CAST(a.value AS INTEGER) = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
WHERE lower(c.c_name) LIKE '%00000001%'
"""

LATEST_SIZE_READING_SQL = """
SELECT event_id, ts,
       CAST(v AS VARCHAR) || 'GB' AS size_text,
       CAST(CAST(round(v * 0.7, 2) AS DECIMAL(38, 2)) AS VARCHAR) || 'GB' AS backup_estimate,
       CAST(CAST(round(v * 1.7, 2) AS DECIMAL(38, 2)) AS VARCHAR) || 'GB' AS restore_estimate
FROM (SELECT event_id, ts, CAST(round(CAST(value AS DECIMAL(38, 10)), 2) AS DECIMAL(38, 2)) AS v
      FROM events
      WHERE event_type = 'purchase' AND value IS NOT NULL
        AND ts > TIMESTAMP '2024-01-20 00:00:00' - INTERVAL 7 DAY AND ts <= TIMESTAMP '2024-01-20 00:00:00'
      ORDER BY ts DESC, event_id DESC, value DESC LIMIT 1)
"""


def _reference_sql(child: str, parent: str, scope: list[str], which: str | None) -> str:
    (table, column), (other, key) = child.split("."), parent.split(".")
    same = " AND ".join([f"p.{key} = c.{column}", *[f"p.{s} = c.{s}" for s in scope]])
    broken = f"FILTER (NOT EXISTS (SELECT 1 FROM {other} p WHERE {same}))"
    return f"""
SELECT '{child}' AS child, '{parent}' AS parent, count(*) AS child_rows, count(*) {broken} AS broken_rows,
       count(DISTINCT ({", ".join([*scope, column])},)) {broken} AS broken_keys
FROM {table} c WHERE {column} IS NOT NULL AND {which or "true"}"""


BROKEN_REFERENCES_SQL = " UNION ALL ".join(_reference_sql(*reference) for reference in REFERENCES)
