"""Bloom filters of a fixed size, filled by all tasks and sent to all executors.

A filter only spares work: rows that it lets through are checked exactly
afterwards, so its size never changes a result. Sixteen cells for each value
keep out nearly all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Cells of a filter; a task needs a byte or two for each while it fills one, the driver an eighth of one.
FILTER_CELLS = 2 ** 25
CELLS_PER_HASH = 3
CHUNK_CELLS = 2 ** 19
#: Groups of tasks whose filters are merged apart from each other first.
MERGED_APART = 256


def _cells(hashes: np.ndarray, total: int) -> np.ndarray:
    """The cells of each 64-bit hash, one row of the result per probe."""
    h = hashes.astype(np.int64).view(np.uint64)
    step = (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(h + np.uint64(i) * step) % np.uint64(total) for i in range(CELLS_PER_HASH)]).astype(np.int64)


def fill_filter(hashes: DataFrame, total: int = FILTER_CELLS, *, repeated: bool = False) -> np.ndarray:
    """Packed bits of the cells hit by the values of ``hashes`` (one long column).

    With ``repeated`` only cells hit at least twice count. Every task fills its
    own filter and emits it in chunks; chunks are merged in two steps, so that
    no merging task holds more than a small part of the task filters.
    The result has ``total / 8`` bytes at any number of rows.
    """
    chunk = min(CHUNK_CELLS, total)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        once, again = np.zeros(total, bool), np.zeros(total if repeated else 0, bool)
        for batch in batches:
            for probe in _cells(batch.column(0).to_numpy(zero_copy_only=False), total):
                cells, hits = np.unique(probe, return_counts=True)
                if repeated:
                    again[cells] |= once[cells] | (hits > 1)
                once[cells] = True
        task = TaskContext.get().partitionId()
        for at in range(0, total, chunk):
            if once[at:at + chunk].any():
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([at // chunk], pa.int32()), "task": pa.array([task], pa.int32()),
                    "once": [np.packbits(once[at:at + chunk]).tobytes()],
                    "again": [np.packbits(again[at:at + chunk]).tobytes()]})

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        once = np.zeros(chunk // 8, np.uint8)
        again = once.copy()
        for a, b in zip(group["once"], group["again"]):
            a = np.frombuffer(a, np.uint8)
            if repeated:
                again |= np.frombuffer(b, np.uint8) | (once & a)
            once |= a
        return pd.DataFrame({"chunk": group["chunk"].iloc[:1], "task": [0], "once": [once.tobytes()],
                             "again": [again.tobytes()]})

    schema = "chunk int, task int, once binary, again binary"
    filled = hashes.mapInArrow(fill, schema)
    merged = (filled.groupBy("chunk", F.col("task") % MERGED_APART).applyInPandas(merge, schema)
              .groupBy("chunk").applyInPandas(merge, schema))
    bits = np.zeros(total // 8, np.uint8)
    for row in merged.select("chunk", F.col("again" if repeated else "once").alias("bits")).toLocalIterator():
        at = row["chunk"] * (chunk // 8)
        bits[at:at + chunk // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def hits(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether all cells of each hash are set."""
    cells = _cells(hashes, len(bits) * 8)
    return (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool).all(axis=0)


def membership(spark: SparkSession, bits: np.ndarray):
    """A column function: whether a long column's value may be among those of the filter."""
    shared = spark.sparkContext.broadcast(bits.tobytes())

    @pandas_udf("boolean")
    def may_hold(hashes: pd.Series) -> pd.Series:
        return pd.Series(hits(np.frombuffer(shared.value, np.uint8), hashes.to_numpy()))

    return may_hold


def join_few(rows: DataFrame, few: DataFrame, key: str, filter_cells: int = FILTER_CELLS) -> DataFrame:
    """``rows`` left-joined with ``few`` on ``key``; only rows that may find a partner are shuffled.

    For large rows of which few have a partner. ``few`` is read twice and
    should be a stored table with one row for each key.
    """
    may_hold = membership(rows.sparkSession, fill_filter(few.select(F.xxhash64(key)), filter_cells))
    suspect = may_hold(F.xxhash64(key))
    others = {c: F.lit(None).cast(few.schema[c].dataType) for c in few.columns if c != key}
    return rows.where(~suspect).withColumns(others).unionByName(rows.where(suspect).join(few, key, "left"))
