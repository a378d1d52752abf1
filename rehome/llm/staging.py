"""Intermediate results on shared storage.

A job that uses a result several times, or that iterates, writes it once under
the workspace and goes on from the files. This cuts the lineage, gives the
planner real sizes, and a lost executor costs only a re-read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehome.sources.tables import new_version, work_path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the workspace and return it read back."""
    spark = df.sparkSession
    path = work_path(spark, "llm", name, new_version())
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use yet (letter case ignored)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def set_aside(df: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with numbered names for all columns but the ``used`` ones, and a function that restores them.

    So the columns that an operator merely carries along can have any names,
    those of its own helper columns included.
    """
    names = {f"_aside{n}": c for n, c in enumerate(df.columns) if c not in used}
    short = {c: n for n, c in names.items()}

    def restore(result: DataFrame) -> DataFrame:
        return result.select(*[F.col(f"`{c}`").alias(names.get(c, c)) for c in result.columns])

    return df.select(*[F.col(f"`{c}`").alias(short.get(c, c)) for c in df.columns]), restore
