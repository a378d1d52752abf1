"""Tables with a unique key that grow by appends.

A hash of its key puts each row into a bucket, and an append adds one file to
every bucket that it touches. An index holds the smallest and largest key of
each file and a Bloom filter of its keys, both in sections by another part of
the hash. An append looks its keys up there first and reads only the files that
may hold one of them, so its cost follows the rows that arrive and not those
that are stored.

The rows of an append belong to the table once its index rows are written. An
append that fails before that leaves files that nobody reads, and can simply be
repeated. Only one append may run at a time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rehome.operators.aggregates import find_duplicates
from rehome.operators.windows import keep_first
from rehome.sources.storage import exists
from rehome.sources.tables import new_version, save_table

#: Bits of a filter section, as Spark's bitmap functions build them, and bits set for each key.
SECTION_BITS = 32768
BITS_PER_KEY = 3


class DuplicateKeyError(ValueError):
    """Raised by ``KeyedTable.append`` in strict mode; ``table`` holds every repeated key and its count."""

    def __init__(self, columns: list[str], table: str):
        self.columns = columns
        self.table = table
        super().__init__(f"duplicate key on {tuple(columns)}; all repeated keys are in table {table}")


class KeyedTable:
    """A table stored under ``path`` in which no two rows share their ``keys``.

    NULL keys are equal to each other, as in a unique index. ``buckets`` and
    ``sections`` belong to the stored table and must stay as they were when it was first
    written. Good values give a file about a thousand keys for each section;
    with more keys the filters let more files through, and results stay the same.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], *,
                 buckets: int = 32, sections: int = 16):
        self.spark, self.path, self.schema, self.keys = spark, path, schema, keys
        self.buckets, self.sections = buckets, sections

    def _index(self) -> DataFrame | None:
        return self.spark.read.parquet(f"{self.path}/index") if exists(f"{self.path}/index") else None

    def _placed(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their key as one value, its bucket and section, and its places in the filter."""
        place, mark = F.xxhash64(*self.keys), F.xxhash64(F.lit(1), *self.keys)
        places = F.array(*[F.shiftright(mark, 15 * n).bitwiseAND(SECTION_BITS - 1) for n in range(BITS_PER_KEY)])
        return rows.withColumns({
            "_key": F.struct(*self.keys), "_bucket": F.pmod(place, F.lit(self.buckets)).cast("int"),
            "_section": F.pmod(F.shiftright(place, 20), F.lit(self.sections)).cast("int"), "_places": places})

    def read(self) -> DataFrame:
        """All rows."""
        index = self._index()
        appends = [] if index is None else [r[0] for r in index.select("append").distinct().collect()]
        if not appends:
            return self.spark.createDataFrame([], self.schema)
        return self._rows(*[f"{self.path}/rows/{append}" for append in sorted(appends)])

    def _rows(self, *paths: str) -> DataFrame:
        """The stored rows, without taking the names of their folders for columns."""
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(*paths)

    def files_for(self, rows: DataFrame) -> list[str]:
        """The files that may hold a key of ``rows``: its range covers the key, and its filter has all of the key's bits."""
        index = self._index()
        if index is None:
            return []
        wanted = self._placed(rows.select(*self.keys)).select("_key", "_bucket", "_section", "_places")

        def is_set(place: Column) -> Column:
            byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10)
            return F.bit_get(byte.cast("int"), (place % 8).cast("int")) == 1

        held = (F.col("_key") >= F.col("low")) & (F.col("_key") <= F.col("high")) & F.forall("_places", is_set)
        same = (F.col("_bucket") == F.col("bucket")) & (F.col("_section") == F.col("section"))
        return [r[0] for r in index.join(wanted, same & held, "left_semi").select("file").distinct().collect()]

    def _stored_keys(self, rows: DataFrame) -> DataFrame:
        """The keys in all files that may hold a key of ``rows``."""
        files = self.files_for(rows)
        stored = self._rows(*files) if files else self.spark.createDataFrame([], self.schema)
        return stored.select(*self.keys)

    def append(self, rows: DataFrame, order_by: list[Column], on_duplicate: str = "skip") -> None:
        """Add ``rows``; skip repeated keys or fail on them.

        In skip mode the first row of a key by the ascending ``order_by`` (NULL
        first) is added unless the table has the key. In fail mode a repeated key
        raises ``DuplicateKeyError`` and nothing is added.
        """
        if on_duplicate not in ("skip", "fail"):
            raise ValueError(f"unknown duplicate mode {on_duplicate!r}")
        stored = self._stored_keys(rows)
        if on_duplicate == "fail":
            repeated = find_duplicates(rows.select(*self.keys).unionByName(stored), self.keys)
            report = f"repeated_keys_{new_version()}"
            if not save_table(repeated, report).isEmpty():
                raise DuplicateKeyError(self.keys, report)
            fresh = rows
        else:
            known = stored.select(*[F.col(k).alias(f"_known_{k}") for k in self.keys])
            same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_known_{k}")) for k in self.keys])
            fresh = keep_first(rows, self.keys, order_by).join(known, same, "left_anti")
        self._store(fresh.select(*self.schema.fieldNames()))

    def _store(self, rows: DataFrame) -> None:
        append = new_version()
        path = f"{self.path}/rows/{append}"
        placed = self._placed(rows).select(*self.schema.fieldNames(), "_bucket")
        placed.repartition(self.buckets, "_bucket").write.partitionBy("_bucket").parquet(path)
        written = self._rows(path).withColumn("_file", F.col("_metadata.file_path"))
        sections = self._placed(written).select("_file", "_bucket", "_section", "_key", F.explode("_places").alias("_place"))
        (sections.groupBy(F.col("_file").alias("file"), F.col("_bucket").alias("bucket"), F.col("_section").alias("section"))
         .agg(F.min("_key").alias("low"), F.max("_key").alias("high"), F.bitmap_construct_agg("_place").alias("bits"))
         .withColumn("append", F.lit(append)).write.mode("append").parquet(f"{self.path}/index"))
