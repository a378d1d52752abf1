"""Delimited text exports that read back to the same rows.

NULL is written as an empty field and ``''`` as two double quotes; fields
holding the separator, a quote or a line break are quoted with inner quotes
doubled; surrounding white space is kept. Reading an export back with the
same options and the table's schema gives the table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rehome.sources.tables import new_version, work_path

_COMMON = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
}

# Tab-separated UTF-8 with a header line.
TSV_UTF8 = {**_COMMON, "header": "true", "encoding": "UTF-8"}
# Tab-separated UTF-16LE, no header and no byte-order mark, for bulk loaders.
UTF16_BULK = {**_COMMON, "header": "false", "encoding": "UTF-16LE"}


def write_delimited(df: DataFrame, path: str, options: dict[str, str]) -> str:
    df.write.mode("errorifexists").options(**options).csv(path)
    return path


# Stand-in for a quoted empty field while reading, told apart from an empty (NULL) field.
_EMPTY_MARK = "\u0000"


def read_delimited(spark, path: str, schema, options: dict[str, str]) -> DataFrame:
    """Read an export back with its table's schema; ``""`` gives ``''`` and an empty field NULL."""
    read_opts = {**options, "emptyValue": _EMPTY_MARK, "multiLine": "true", "mode": "FAILFAST"}
    df = spark.read.schema(schema).options(**read_opts).csv(path)
    fixes = {f.name: F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
             for f in schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(fixes) if fixes else df


def export_delimited(df: DataFrame, name: str, options: dict[str, str]) -> DataFrame:
    """Write ``df`` in column order to a new export folder and return it read back."""
    spark = df.sparkSession
    path = work_path(spark, "exports", name, new_version())
    write_delimited(df, path, options)
    return read_delimited(spark, path, df.schema, options)
