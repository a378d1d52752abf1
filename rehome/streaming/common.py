"""Stream sources, sinks and keyed upserts shared by the streaming jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import rehome
from rehome.sources.storage import exists, is_dir
from rehome.sources.tables import read_input, save_table, work_path, write_once

def job_fingerprint(*modules) -> str:
    """Digest of the package version and the source of the modules that define a job.

    Checkpoints and load logs are keyed by it, so a changed job definition
    starts afresh instead of resuming progress made by different code.
    """
    import inspect

    h = hashlib.sha1(rehome.__version__.encode())
    for m in modules:
        h.update(inspect.getsource(m).encode())
    return h.hexdigest()[:12]


def stream_key(name: str, data_dir: str) -> str:
    """Folder name for one stream over one source, stable across restarts of the same code."""
    import sys

    fingerprint = job_fingerprint(sys.modules["rehome.streaming.jobs"], sys.modules[__name__])
    digest = hashlib.sha1(f"{fingerprint}|{data_dir.rstrip('/')}".encode()).hexdigest()[:12]
    return f"{name}_{digest}"


MAX_FILES_PER_BATCH = 1000


def read_stream_input(spark: SparkSession, data_dir: str, name: str,
                      max_files: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a stream of appended Parquet files.

    Each micro-batch takes at most ``max_files`` new files, so a large backlog
    (the first run over a full table) is processed in bounded batches.

    A table stored as a folder is streamed as that folder. A table stored as a
    single ``<name>.parquet`` file is streamed as just that file; to append to a
    table, store it as a folder.
    """
    schema = read_input(spark, data_dir, name).schema
    base = data_dir.rstrip("/")
    path = f"{base}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if is_dir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def locations(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    """(checkpoint folder, sink folder) of a stream."""
    key = stream_key(name, data_dir)
    return work_path(spark, "streams", key, "checkpoint"), work_path(spark, "streams", key, "sink")


def run_append(df: DataFrame, name: str, data_dir: str) -> DataFrame:
    """Append the stream's rows to a Parquet sink (exactly once) and return the sink read back."""
    spark = df.sparkSession
    checkpoint, sink = locations(spark, name, data_dir)
    query = (df.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", sink)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(df.schema).parquet(sink)


def write_changes(batch: DataFrame, changes: str, batch_id: int) -> None:
    """Write one micro-batch's changed keys to its own folder of the change log.

    The folder is named by the batch id and overwritten as a whole, so a batch
    re-run after a failure replaces its earlier attempt instead of adding to it.
    """
    batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")


def _latest_snapshot(spark: SparkSession, snapshots: str) -> int | None:
    """Batch id covered by the newest compacted snapshot, or None."""
    if not exists(snapshots):
        return None
    row = spark.read.parquet(snapshots).select(F.max("upto")).first()
    return row[0] if row else None


def read_changes(spark: SparkSession, changes: str, snapshots: str | None = None) -> DataFrame:
    """The change log with its ``batch_id``.

    With ``snapshots``, the newest snapshot stands for every batch up to the id
    it covers, so only that snapshot and later change folders are read
    (partition pruning on ``batch_id``); older folders stay on storage but are
    never scanned again.
    """
    log = spark.read.parquet(changes)
    upto = _latest_snapshot(spark, snapshots) if snapshots else None
    if upto is None:
        return log
    base = spark.read.parquet(snapshots).where(F.col("upto") == upto).drop("upto").withColumn(
        "batch_id", F.lit(upto).cast(log.schema["batch_id"].dataType))
    return base.unionByName(log.where(F.col("batch_id") > upto))


def current_state(spark: SparkSession, changes: str, keys: list[str], schema,
                  snapshots: str | None = None) -> DataFrame:
    """The newest change of every key: ``max_by`` over the batch id (a partial aggregate)."""
    if not exists(changes):
        return spark.createDataFrame([], schema)
    log = read_changes(spark, changes, snapshots)
    rest = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col("batch_id"))
    return log.groupBy(*keys).agg(newest.alias("_n")).select(*keys, *[F.col("_n")[c].alias(c) for c in rest])


def run_upsert(aggregated: DataFrame, name: str, data_dir: str, keys: list[str]) -> DataFrame:
    """Run a streaming aggregate in update mode and upsert its keys into table ``name``.

    Each micro-batch appends its changed keys to a change log (one folder per
    batch id); once the stream has drained, the newest change per key is
    compacted into a new version of the target table and kept as a snapshot
    covering the last batch, so the next run reads the snapshot plus only the
    batches after it. A micro-batch writes only what it changed.
    """
    spark = aggregated.sparkSession
    checkpoint, sink = locations(spark, name, data_dir)
    changes = f"{sink}/changes"
    snapshots = f"{sink}/snapshots"

    def each(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, changes, batch_id)

    query = (aggregated.writeStream.outputMode("update").foreachBatch(each)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    state = save_table(current_state(spark, changes, keys, aggregated.schema, snapshots), name)
    _keep_snapshot(state, query, changes, snapshots)
    return state


def _keep_snapshot(state: DataFrame, query, changes: str, snapshots: str) -> None:
    """Store ``state`` as the snapshot that covers all batches up to the query's last one."""
    last = query.lastProgress["batchId"] if query.lastProgress else None
    covered = _latest_snapshot(state.sparkSession, snapshots)
    if last is not None and last >= 0 and (covered is None or covered < last) and exists(changes):
        state.write.mode("overwrite").parquet(f"{snapshots}/upto={last}")


def run_totals(amounts: DataFrame, name: str, data_dir: str, keys: list[str]) -> DataFrame:
    """Keep the sums of a stream's other columns for each key, and return them.

    Each micro-batch is added up per key and written to a folder named by its id,
    so one that is repeated after a failure still counts once. The
    checkpoint is the ledger of the files already added: a later run reads only
    new files, and adds their sums to the snapshot that the last run left.
    Amounts to be taken out come as negative numbers; NULLs add nothing.
    """
    spark = amounts.sparkSession
    checkpoint, sink = locations(spark, name, data_dir)
    changes, snapshots = f"{sink}/changes", f"{sink}/snapshots"

    def added_up(rows: DataFrame) -> DataFrame:
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in amounts.schema.fields if f.name not in keys]
        return rows.groupBy(*keys).agg(*sums)

    query = (amounts.writeStream.foreachBatch(lambda batch, batch_id: write_changes(added_up(batch), changes, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if not exists(changes):
        return spark.createDataFrame([], amounts.schema)
    state = write_once(added_up(read_changes(spark, changes, snapshots)), "stream_totals")
    _keep_snapshot(state, query, changes, snapshots)
    return state
