"""Files as rows: list a folder tree, and write binary values out as files.

Listing reads only file metadata (path, size, modification time), never
contents. ``list_tree`` expands the folder tree on the executors, a level
per job, and lists every file; Spark's ``binaryFile`` source is available as
an alternative but, like every Hadoop file source, skips names starting with
``_`` or ``.``.

Writing runs on the executors (``mapInPandas``): each value goes to a
temporary name next to its target and is then renamed over it, so a retried
task never leaves a partial file. Storage is reached through ``pyarrow.fs``,
which understands local paths and ``hdfs://``/``s3://`` style URIs alike.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

from collections.abc import Iterator
from urllib.parse import urlparse

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rehome.functions.paths import extension_with_dot
from rehome.sources.storage import filesystem_for
from rehome.sources.tables import new_version, work_path

MANIFEST_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("bytes", T.LongType()),
])


def _root_path(root: str) -> str:
    parsed = urlparse(root)
    return (parsed.path if parsed.scheme else root).rstrip("/")


LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("length", T.LongType()),
    T.StructField("mtime_us", T.LongType()),
])


def _list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs as pafs

    for batch in batches:
        out = []
        for folder in batch["path"]:
            filesystem, local = filesystem_for(folder)
            prefix = folder[: len(folder) - len(local)] if folder.endswith(local) else ""
            for info in filesystem.get_file_info(pafs.FileSelector(local)):
                is_dir = info.type == pafs.FileType.Directory
                mtime = info.mtime_ns // 1000 if info.mtime_ns is not None else None
                out.append((prefix + info.path, is_dir, None if is_dir else info.size, mtime))
        yield pd.DataFrame(out, columns=["path", "is_dir", "length", "mtime_us"])


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` at any depth as ``(path, length, modificationTime)``.

    Folders are expanded one level per job on the executors. Each level's
    listing is written to the workspace and the next level starts from it, so
    the time grows with the depth and neither the driver nor one task ever holds
    a whole tree. Nothing is skipped, whatever the file name.
    """
    base, levels = work_path(spark, "listings", new_version()), []
    folders, pending = spark.createDataFrame([(root.rstrip("/"),)], "path string"), 1
    while pending:
        levels.append(f"{base}/{len(levels)}")
        tasks = min(pending, 4 * spark.sparkContext.defaultParallelism)
        folders.repartition(tasks).mapInPandas(_list_folders, LISTING_SCHEMA).write.parquet(levels[-1])
        folders = spark.read.schema(LISTING_SCHEMA).parquet(levels[-1]).where("is_dir").select("path")
        pending = folders.count()
    files = spark.read.schema(LISTING_SCHEMA).parquet(*levels).where("not is_dir")
    return files.select("path", "length", F.timestamp_micros("mtime_us").alias("modificationTime"))


def file_inventory(spark: SparkSession, root: str, *, source: str = "tree") -> DataFrame:
    """One row per file under ``root`` at any depth: folder, name, extension, size, modified time.

    ``folder`` is relative to ``root`` with ``/`` separators, ``extension`` is
    the name from its last dot (dot included) or ``''``, and ``file_date`` is
    the modification time as ``yyyyMMddHHmmss`` in the session time zone.
    ``source="binaryFile"`` lists with Spark's binary file source instead,
    which skips names starting with ``_`` or ``.``.
    """
    if source == "binaryFile":
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
                 .select("path", "length", "modificationTime"))
    else:
        files = list_tree(spark, root)
    marker = _root_path(root) + "/"
    rel = F.substring(F.col("path"), F.locate(marker, F.col("path")) + F.lit(len(marker)), 1 << 30)
    name = F.substring_index(rel, "/", -1)
    folder = F.when(F.instr(rel, "/") > 0,
                    F.substring(rel, F.lit(1), F.length(rel) - F.length(name) - F.lit(1))).otherwise(F.lit(""))
    return files.select(
        folder.alias("folder"),
        name.alias("file_name"),
        extension_with_dot(name).alias("extension"),
        F.col("length").cast("long").alias("file_size"),
        F.date_format("modificationTime", "yyyyMMddHHmmss").alias("file_date"),
    )


def _writer(root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import uuid

        filesystem, base = filesystem_for(root)
        base = base.rstrip("/")
        made: set[str] = set()
        for batch in batches:
            out = []
            for rel, content in zip(batch["_rel"], batch["_content"]):
                if content is None:
                    continue
                target = f"{base}/{rel}"
                folder = target.rsplit("/", 1)[0]
                if folder not in made:
                    filesystem.create_dir(folder, recursive=True)
                    made.add(folder)
                tmp = f"{folder}/.tmp-{uuid.uuid4().hex}"
                data = bytes(content)
                with filesystem.open_output_stream(tmp) as stream:
                    stream.write(data)
                filesystem.move(tmp, target)
                out.append((rel, rel.rsplit("/", 1)[-1], len(data)))
            yield pd.DataFrame(out, columns=["key", "file_name", "bytes"])

    return write


def write_files(df: DataFrame, relpath: Column, content: Column, root: str) -> DataFrame:
    """Write each non-NULL binary ``content`` to ``root/<relpath>``; returns ``(key, file_name, bytes)``.

    ``key`` is the relative path written. Existing files are replaced.
    """
    staged = df.select(relpath.alias("_rel"), content.cast("binary").alias("_content"))
    return staged.mapInPandas(_writer(root), MANIFEST_SCHEMA)


def export_blobs(df: DataFrame, id_col: str, content_col: str, ext: str, root: str) -> DataFrame:
    """Write each non-NULL binary value to ``root/<id>.<ext>``; returns ``(id, file_name, bytes)``.

    Ids holding a path separator are rejected, so no file lands outside ``root``.
    """
    bad = df.where(F.col(id_col).cast("string").rlike("[/\\\\]") | F.col(id_col).cast("string").startswith("."))
    if bad.limit(1).count():
        raise ValueError(f"{id_col} values must not hold path separators")
    rel = F.concat(F.col(id_col).cast("string"), F.lit("." + ext))
    written = write_files(df.where(F.col(content_col).isNotNull()), rel, F.col(content_col), root)
    id_type = df.schema[id_col].dataType
    return written.select(
        F.regexp_replace("key", "\\." + ext + "$", "").cast(id_type).alias(id_col), "file_name", "bytes")


# Executors may not have this package installed; ship this module's code with
# the tasks that run it instead of importing it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
