"""Jobs over what was collected from the database servers: sessions, waits and index definitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rehome.functions.text import fold
from rehome.operators import joins
from rehome.operators.sets import inventory_diff
from rehome.sources.tables import read_input, save_table, write_once

# Waits that no session causes for another.
IGNORED_WAITS = ["DBMIRROR_DBM_EVENT", "ASYNC_NETWORK_IO"]
SERVER_SESSIONS = 50  # ids up to this one are the server's own


def blocking_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wait of a user's session beside the session it waits for, with both parties' attributes."""
    waits = read_input(spark, data_dir, "wait_log").where(F.col("session_id") > SERVER_SESSIONS).distinct()
    sessions = read_input(spark, data_dir, "sessions")
    return joins.blocking_pairs(waits, sessions, ignored=IGNORED_WAITS, attributes=["login", "host", "status"])


def head_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that block others and wait for none, with the number of sessions behind each.

    A session is behind another if it waits for it or for one behind it. The
    longest wait is that of any session behind the head, whoever blocks it.
    """
    used = write_once(
        read_input(spark, data_dir, "wait_log")
        .where((F.col("session_id") > SERVER_SESSIONS) & (F.col("blocking_session_id") != F.col("session_id"))
               & ~fold("wait_type").isin([w.lower() for w in IGNORED_WAITS]))
        .groupBy("snapshot_id", F.col("session_id").alias("member"), F.col("blocking_session_id").alias("target"))
        .agg(F.max("wait_ms").alias("wait_ms")), "waits")
    waiting = used.select("snapshot_id", F.col("member").alias("head"))
    heads = used.select("snapshot_id", F.col("target").alias("head")).distinct().join(
        waiting, ["snapshot_id", "head"], "left_anti")
    behind = joins.reach(used.select("snapshot_id", "member", "target"), heads, "snapshot_id")
    longest = used.groupBy("snapshot_id", "member").agg(F.max("wait_ms").alias("wait_ms"))
    counted = behind.join(longest, ["snapshot_id", "member"]).groupBy("snapshot_id", "head").agg(
        F.count(F.lit(1)).alias("blocked_sessions"), F.max("wait_ms").alias("longest_wait_ms"))
    logins = read_input(spark, data_dir, "sessions").groupBy("snapshot_id", F.col("session_id").alias("head")).agg(
        F.min("login").alias("head_login"))
    return counted.join(logins, ["snapshot_id", "head"], "left").select(
        "snapshot_id", F.col("head").alias("head_session_id"), "head_login", "blocked_sessions", "longest_wait_ms")


def quoted(name: str | Column) -> Column:
    """A name in brackets, with closing brackets inside it doubled."""
    name = F.col(name) if isinstance(name, str) else name
    return F.concat(F.lit("["), F.replace(name, F.lit("]"), F.lit("]]")), F.lit("]"))


def index_definitions(index_columns: DataFrame) -> DataFrame:
    """One row per index with ``key_names`` in position order and ``included_names`` after them.

    ``index_columns`` holds ``(table_name, index_name, kind, column_name,
    position, is_included)``, one row per index column.
    """
    included = F.coalesce(F.col("is_included"), F.lit(False))
    names = lambda entries: F.transform(F.array_sort(entries), lambda e: e["column_name"])
    entry = F.struct("position", "column_name")
    return index_columns.groupBy("table_name", "index_name", "kind").agg(
        names(F.collect_list(F.when(~included, entry))).alias("key_names"),
        names(F.collect_list(F.when(included, entry))).alias("included_names"))


def index_statements(definitions: DataFrame) -> DataFrame:
    """``definitions`` with the statements that drop each index and create it again.

    Keys and unique constraints are dropped and added as constraints. The
    statements are text for a later restore and are never run here.
    """
    names = lambda column: F.array_join(F.transform(column, quoted), ", ")
    listed = definitions.withColumns({"key_columns": names("key_names"), "included_columns": names("included_names")})
    parts = F.split("table_name", r"\.", 2)
    table = F.array_join(F.transform(parts, quoted), ".")
    constraint = F.upper("kind").isin(CONSTRAINTS)
    index, keys = quoted("index_name"), F.concat(F.lit(" ("), F.col("key_columns"), F.lit(")"))
    extra = F.when(F.col("included_columns") != "", F.concat(F.lit(" INCLUDE ("), "included_columns", F.lit(")")))
    return listed.withColumns({
        "drop_statement": F.when(constraint, F.concat(F.lit("ALTER TABLE "), table, F.lit(" DROP CONSTRAINT "), index))
        .otherwise(F.concat(F.lit("DROP INDEX "), index, F.lit(" ON "), table)),
        "create_statement": F.when(constraint, F.concat(
            F.lit("ALTER TABLE "), table, F.lit(" ADD CONSTRAINT "), index, F.lit(" "),
            F.regexp_replace(F.upper("kind"), " CONSTRAINT$", ""), keys))
        .otherwise(F.concat(F.lit("CREATE "), F.upper("kind"), F.lit(" INDEX "), index, F.lit(" ON "), table, keys,
                            F.coalesce(extra, F.lit("")))),
    }).drop("key_names", "included_names")


def describe_index_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The definition of every index as drop and create statements, written as a table."""
    return save_table(index_statements(index_definitions(read_input(spark, data_dir, "index_columns"))), "index_statements")


CONSTRAINTS = ["PRIMARY KEY", "UNIQUE CONSTRAINT"]
MODEL_SCHEMA = "core"
SCRATCH_TABLES = ["temp", "pstmp"]


def indexed_columns(index_columns: DataFrame) -> DataFrame:
    """Index columns with schema and table apart and all names in lower case."""
    name = F.lower("table_name")
    return index_columns.where(F.contains(name, F.lit("."))).withColumns({
        "schema_name": F.substring_index(name, ".", 1), "table_name": F.regexp_replace(name, r"^[^.]*\.", ""),
        "index_name": F.lower("index_name"), "column_name": F.lower("column_name")})


def scratch_table(table: str = "table_name") -> Column:
    return F.col(table).rlike(f"^({'|'.join(SCRATCH_TABLES)})")


def index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed columns of the model schema that a client's schema lacks, scratch tables left out."""
    held = indexed_columns(read_input(spark, data_dir, "index_columns"))
    wanted = held.withColumn("column_name", F.when(~scratch_table(), F.col("column_name")))
    return inventory_diff(wanted, "schema_name", "table_name", "column_name", MODEL_SCHEMA)


def align_client_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statements that give client schemas the model schema's indexes, written as table ``index_alignment``.

    A client that lacks an index gets it created; one whose index of that name
    has another kind, other key columns or other included columns gets it replaced.
    Constraints, and indexes that only a client has, are left alone.
    """
    columns = indexed_columns(read_input(spark, data_dir, "index_columns"))
    whole = index_definitions(columns.withColumn("table_name", F.concat_ws(".", "schema_name", "table_name")))
    content = F.to_json(F.struct("index_name", "kind", "key_names", F.array_sort(F.array_distinct("included_names"))))
    indexes = write_once(whole.withColumns({
        "schema_name": F.substring_index("table_name", ".", 1), "table_name": F.regexp_replace("table_name", r"^[^.]*\.", ""),
    }).withColumn("content", F.when(~F.upper("kind").isin(CONSTRAINTS) & ~scratch_table(), content)), "index_definitions")
    lacking = inventory_diff(indexes, "schema_name", "table_name", "content", MODEL_SCHEMA)
    wanted = lacking.join(indexes.where(F.col("schema_name") == MODEL_SCHEMA).drop("schema_name"), ["table_name", "content"])
    same_name = ["schema_name", "table_name", "index_name"]
    held = indexes.select(*same_name).distinct().withColumn("held", F.lit(True))
    named = wanted.join(held, same_name, "left").withColumns({
        "plain_name": F.col("table_name"), "table_name": F.concat_ws(".", "schema_name", "table_name")})
    return save_table(index_statements(named).select(
        "schema_name", F.col("plain_name").alias("table_name"), "index_name",
        F.when(F.col("held"), "replace").otherwise("create").alias("action"),
        F.when(F.col("held"), F.col("drop_statement")).alias("drop_statement"), "create_statement"), "index_alignment")


# ----------------------------------------------------------------------------
# The result of each job stated as SQL (DuckDB dialect, tables registered as views
# under their names); the tests run both and compare.

_USED_WAITS = f"""
    SELECT DISTINCT * FROM wait_log WHERE session_id > {SERVER_SESSIONS} AND blocking_session_id <> session_id
      AND lower(rtrim(wait_type, ' ')) NOT IN ('dbmirror_dbm_event', 'async_network_io')"""

BLOCKING_PAIRS_SQL = f"""
WITH s AS (SELECT DISTINCT snapshot_id, session_id, login, host, status FROM sessions)
SELECT w.snapshot_id, w.blocking_session_id, w.session_id, w.wait_ms, w.wait_type, a.login AS waiter_login,
       a.host AS waiter_host, a.status AS waiter_status, b.login AS blocker_login, b.host AS blocker_host,
       b.status AS blocker_status
FROM ({_USED_WAITS}) w
LEFT JOIN s a ON a.snapshot_id = w.snapshot_id AND a.session_id = w.session_id
LEFT JOIN s b ON b.snapshot_id = w.snapshot_id AND b.session_id = w.blocking_session_id
"""

HEAD_BLOCKERS_SQL = f"""
WITH RECURSIVE used AS ({_USED_WAITS}),
heads AS (SELECT DISTINCT snapshot_id, blocking_session_id AS head FROM used
          WHERE (snapshot_id, blocking_session_id) NOT IN (SELECT (snapshot_id, session_id) FROM used)),
behind AS (SELECT u.snapshot_id, h.head, u.session_id FROM used u JOIN heads h
             ON u.snapshot_id = h.snapshot_id AND u.blocking_session_id = h.head
           UNION
           SELECT u.snapshot_id, b.head, u.session_id FROM used u JOIN behind b
             ON u.snapshot_id = b.snapshot_id AND u.blocking_session_id = b.session_id)
SELECT b.snapshot_id, b.head AS head_session_id,
       (SELECT min(login) FROM sessions s WHERE s.snapshot_id = b.snapshot_id AND s.session_id = b.head) AS head_login,
       count(DISTINCT b.session_id) AS blocked_sessions, max(u.wait_ms) AS longest_wait_ms
FROM behind b JOIN used u ON u.snapshot_id = b.snapshot_id AND u.session_id = b.session_id
GROUP BY 1, 2
"""

INDEX_DRIFT_SQL = """
WITH held AS (SELECT DISTINCT split_part(lower(table_name), '.', 1) AS schema_name,
                     substr(lower(table_name), instr(table_name, '.') + 1) AS table_name, lower(column_name) AS column_name
              FROM index_columns WHERE contains(table_name, '.'))
SELECT c.schema_name, m.table_name, m.column_name
FROM (SELECT DISTINCT schema_name FROM held WHERE schema_name <> 'core') c
JOIN held m ON m.schema_name = 'core' AND NOT starts_with(m.table_name, 'temp') AND NOT starts_with(m.table_name, 'pstmp')
EXCEPT SELECT * FROM held
"""

_DEFINITIONS = """
    SELECT schema_name, table_name, index_name, kind,
           list(column_name ORDER BY position) FILTER (NOT is_included) AS keys,
           list(column_name ORDER BY position) FILTER (is_included) AS included
    FROM (SELECT split_part(lower(table_name), '.', 1) AS schema_name,
                 substr(lower(table_name), instr(table_name, '.') + 1) AS table_name, lower(index_name) AS index_name,
                 lower(column_name) AS column_name, kind, position, is_included
          FROM index_columns WHERE contains(table_name, '.'))
    GROUP BY ALL"""

_BRACKETED = "list_transform({0}, lambda x: '[' || replace(x, ']', ']]') || ']')"

ALIGN_CLIENT_INDEXES_SQL = f"""
WITH d AS ({_DEFINITIONS}),
m AS (SELECT c.client, d.*, array_to_string({_BRACKETED.format("[client, table_name]")}, '.') AS full_name,
             {_BRACKETED.format("[index_name]")}[1] AS name
      FROM d, (SELECT DISTINCT schema_name AS client FROM d WHERE schema_name <> 'core') c
      WHERE schema_name = 'core' AND kind NOT IN ('PRIMARY KEY', 'UNIQUE CONSTRAINT')
        AND NOT starts_with(table_name, 'temp') AND NOT starts_with(table_name, 'pstmp'))
SELECT m.client AS schema_name, m.table_name, m.index_name,
       CASE WHEN o.index_name IS NULL THEN 'create' ELSE 'replace' END AS action,
       CASE WHEN o.index_name IS NOT NULL THEN 'DROP INDEX ' || m.name || ' ON ' || m.full_name END AS drop_statement,
       'CREATE ' || m.kind || ' INDEX ' || m.name || ' ON ' || m.full_name || ' ('
         || array_to_string({_BRACKETED.format("m.keys")}, ', ') || ')'
         || coalesce(' INCLUDE (' || array_to_string({_BRACKETED.format("m.included")}, ', ') || ')', '') AS create_statement
FROM m LEFT JOIN d o ON o.schema_name = m.client AND o.table_name = m.table_name AND o.index_name = m.index_name
WHERE o.kind IS DISTINCT FROM m.kind OR o.keys IS DISTINCT FROM m.keys
   OR list_sort(list_distinct(o.included)) IS DISTINCT FROM list_sort(list_distinct(m.included))
"""
