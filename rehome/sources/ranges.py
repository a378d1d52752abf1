"""Range-by-range loads with an audit log, restartable after a failure or a stop.

Rows carry a dense id. Ids fall into ranges of ``width`` (``1..width``,
``width+1..2*width``, ...), and a range is the unit of loading and logging:

1. The numbered input is written once per load, so ids stay the same when a
   load is resumed.
2. All ranges not yet logged complete are written in one Spark job into one
   new folder, in which files hold many ranges each.
3. If that job fails, the interval of pending ranges is split in halves and
   retried, down to single ranges; a range that still fails is logged with
   its error and the load carries on with the others.
4. Each attempt appends one log row per range (bounds, start and end time,
   rows loaded, error, folder). The log view keeps the newest row per range.
5. The log is the manifest of what is loaded: rows count only if their range was
   logged complete with the folder that they lie in. So what a stopped attempt
   has left behind is never read, and no range counts twice.

The ranges themselves are DataFrames (``spark.range``) joined to the log and
to the rows; the driver only holds interval bounds and timestamps, so the
number of ranges is not bounded by driver memory.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rehome.sources.storage import exists
from rehome.sources.tables import new_version

LOG_SCHEMA = T.StructType([
    T.StructField("op_type", T.StringType()),
    T.StructField("range_id", T.LongType()),
    T.StructField("id_from", T.LongType()),
    T.StructField("id_to", T.LongType()),
    T.StructField("started", T.TimestampNTZType()),
    T.StructField("completed", T.TimestampNTZType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempt", T.StringType()),
])


def _now() -> _dt.datetime:
    return _dt.datetime.now()


class RangeLoad:
    """A restartable load of ``numbered`` rows into ``target`` in id ranges.

    ``numbered`` must already hold the dense id column ``id_col`` (for example
    from ``operators.filters.dense_id``) and should be a written table, so the
    numbering is fixed. ``transform`` turns the rows of the pending ranges into
    the rows to store; it must keep ``id_col``.
    """

    def __init__(self, spark: SparkSession, numbered: DataFrame, id_col: str, width: int,
                 transform: Callable[[DataFrame], DataFrame], target: str, log: str, op_type: str):
        self.spark = spark
        self.numbered = numbered
        self.id_col = id_col
        self.width = width
        self.transform = transform
        self.target = target
        self.log = log
        self.op_type = op_type
        self.schema = transform(numbered.limit(0)).withColumn("range_id", self._range_of(id_col)).schema

    def _range_of(self, c: str):
        return (F.floor((F.col(c) - 1) / self.width) + 1).cast("long")

    def range_count(self) -> int:
        n = self.numbered.agg(F.max(self.id_col)).first()[0] or 0
        return (n + self.width - 1) // self.width

    @staticmethod
    def latest_log(log: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*[F.col(c) for c in log.columns if c != "range_id"]), F.col("completed"))
        return log.groupBy("range_id").agg(newest.alias("_l")).select("range_id", "_l.*")

    def _log_table(self) -> DataFrame | None:
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log) if exists(self.log) else None

    def _pending(self, lo: int, hi: int) -> DataFrame:
        ranges = self.spark.range(lo, hi + 1).select(F.col("id").alias("range_id"))
        log = self._log_table()
        if log is None:
            return ranges
        done = self.latest_log(log.where(F.col("range_id").between(lo, hi))).where(F.col("error") == "")
        return ranges.join(done.select("range_id"), "range_id", "left_anti")

    def _write(self, pending: DataFrame, attempt: str) -> None:
        rows = self.numbered.withColumn("range_id", self._range_of(self.id_col)).join(pending, "range_id", "left_semi")
        out = self.transform(rows.drop("range_id")).withColumn("range_id", self._range_of(self.id_col))
        out.write.parquet(f"{self.target}/attempt={attempt}")

    def _append_log(self, pending: DataFrame, started, completed, attempt: str, error: str = "") -> None:
        entries = pending.select(
            F.lit(self.op_type).alias("op_type"),
            "range_id",
            ((F.col("range_id") - 1) * self.width + 1).alias("id_from"),
            (F.col("range_id") * self.width).alias("id_to"),
            F.lit(started).cast("timestamp_ntz").alias("started"),
            F.lit(completed).cast("timestamp_ntz").alias("completed"),
            F.lit(error).alias("error"),
            F.lit(attempt).alias("attempt"),
        )
        if error:
            entries = entries.withColumn("record_count", F.lit(0).cast("long"))
        else:
            written = self.spark.read.schema(self.schema).parquet(f"{self.target}/attempt={attempt}")
            counts = written.groupBy("range_id").agg(F.count(F.lit(1)).alias("record_count"))
            entries = entries.join(counts, "range_id", "left").fillna(0, ["record_count"])
        entries.select(*LOG_SCHEMA.fieldNames()).write.mode("append").parquet(self.log)

    def _attempt(self, lo: int, hi: int) -> None:
        pending = self._pending(lo, hi).persist()
        try:
            if pending.limit(1).count() == 0:
                return
            started, attempt = _now(), new_version()
            try:
                self._write(pending, attempt)
            except Exception as exc:
                if lo == hi:
                    self._append_log(pending, started, _now(), attempt, f"{type(exc).__name__}: {exc}")
                    return
                mid = (lo + hi) // 2
                self._attempt(lo, mid)
                self._attempt(mid + 1, hi)
                return
            self._append_log(pending, started, _now(), attempt)
        finally:
            pending.unpersist()

    def run(self) -> None:
        """Load every range not yet logged complete."""
        total = self.range_count()
        if total:
            self._attempt(1, total)

    def loaded(self) -> DataFrame:
        """The rows of all ranges logged complete, each from the attempt that its log names."""
        log = self._log_table()
        if log is None or not exists(self.target):
            return self.spark.createDataFrame([], self.schema)
        complete = self.latest_log(log).where(F.col("error") == "").select("range_id", "attempt")
        stored = self.spark.read.schema(self.schema.add("attempt", "string")).parquet(self.target)
        return stored.join(complete, ["range_id", "attempt"], "left_semi").select(*self.schema.fieldNames())

    def log_view(self) -> DataFrame:
        log = self._log_table()
        return self.latest_log(log) if log is not None else self.spark.createDataFrame([], LOG_SCHEMA)


def load_in_ranges(numbered: DataFrame, id_col: str, width: int, transform: Callable[[DataFrame], DataFrame],
                   target: str, log: str, op_type: str) -> tuple[DataFrame, DataFrame]:
    """Load ``numbered`` range by range into ``target``; returns (loaded rows, per-range log)."""
    load = RangeLoad(numbered.sparkSession, numbered, id_col, width, transform, target, log, op_type)
    load.run()
    return load.loaded(), load.log_view()
