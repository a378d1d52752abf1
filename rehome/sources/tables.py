"""Tables the jobs write: a shared workspace folder plus catalog names.

Every job output that is a deliverable (a change set, a staging table, a new
state) is written as Parquet under the workspace, into a fresh version folder,
and only then bound to its catalog name. A failed write therefore never leaves
a half-replaced table behind: the old version stays bound until the new one is
complete. Old version folders are kept; pruning them is left to the operator of
the cluster.

The workspace is ``<spark.checkpoint.dir>/rehome``. The checkpoint folder is the
cluster's shared storage, so executors and later sessions can read what a job
wrote. Only a local session without that setting gets a private temporary
folder, which is then also set as its checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SAFE = re.compile(r"[^A-Za-z0-9_]")


def workspace(spark: SparkSession) -> str:
    """Shared folder for job outputs, derived from the session's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rehome-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") + "/rehome"


def table_root(spark: SparkSession, name: str) -> str:
    return f"{workspace(spark)}/tables/{_safe(name)}"


def _safe(name: str) -> str:
    return _SAFE.sub("_", name)


def new_version() -> str:
    return f"v{time.time_ns()}_{uuid.uuid4().hex[:8]}"


def save_table(df: DataFrame, name: str, *, partition_by: list[str] | None = None,
               bucket_by: list[str] | None = None, buckets: int | None = None,
               sort_by: list[str] | None = None) -> DataFrame:
    """Create table ``name`` or replace its contents, then return it read back.

    The rows go to a new version folder; the catalog name moves to it only
    after the write has succeeded. With ``bucket_by`` the table is bucketed and
    sorted for joins on those columns.
    """
    spark = df.sparkSession
    name = _safe(name)
    version = new_version()
    path = f"{table_root(spark, name)}/{version}"
    staged = f"{name}__{version}"
    if bucket_by:
        # One task for each bucket, so a bucket is one file however many tasks computed the rows.
        buckets = min(buckets or 8, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
        df = df.repartition(buckets, *bucket_by)
    writer = df.write.format("parquet").mode("errorifexists").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(buckets, *bucket_by).sortBy(*(sort_by or bucket_by))
    writer.saveAsTable(staged)
    swap_in(spark, staged, name)
    return spark.table(name)


def write_once(df: DataFrame, *parts: str) -> DataFrame:
    """Write ``df`` to a new folder under the workspace and return it read back.

    For a result that several steps use or that must not change between them:
    it is computed once, and a lost executor costs only a re-read.
    """
    path = work_path(df.sparkSession, *parts, new_version())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BUCKET_TARGET_BYTES = 128 * 1024 * 1024


def work_buckets(df: DataFrame, target_bytes: int = BUCKET_TARGET_BYTES) -> int:
    """Bucket count for a table of ``df``: one bucket for every ``target_bytes`` of its values.

    The size is that of the columns in ``df``, whatever else their source
    holds: the bytes of its texts and eight for every other value.
    """
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() in ("string", "binary")]
    row = F.lit(8 * (len(df.columns) - len(texts)))
    for name in texts:
        row = row + F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
    total = df.agg(F.sum(row)).first()[0] or 0
    return max(1, -(-total // target_bytes))


def swap_in(spark: SparkSession, staged: str, name: str) -> None:
    """Bind ``name`` to the already written table ``staged``.

    The swap is two catalog operations and is not atomic: a reader between
    them sees no table rather than a partial one.
    """
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.sql(f"ALTER TABLE `{staged}` RENAME TO `{name}`")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read migration table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the workspace for files other than tables (exports, trees)."""
    return "/".join([workspace(spark)] + [_safe(p) for p in parts])


def analyze_table(spark: SparkSession, name: str) -> None:
    """Compute table and column statistics, so the planner can size joins on it."""
    spark.sql(f"ANALYZE TABLE `{_safe(name)}` COMPUTE STATISTICS FOR ALL COLUMNS")


replace_table = save_table


def write_clustered(df: DataFrame, name: str, keys: list[str], buckets: int | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` bucketed and sorted by ``keys``, then compute its statistics.

    This is the layout a join on ``keys`` wants: a later join with the same
    bucket count reads this side without a shuffle, and the statistics let the
    planner size it. The bucket count defaults to one per 128 MB of input.
    """
    table = save_table(df, name, bucket_by=keys, buckets=buckets or work_buckets(df), sort_by=keys)
    analyze_table(df.sparkSession, name)
    return table
