"""Aggregations and profiles: string aggregation, duplicates, summaries, counts.

All of them are declared as ``groupBy().agg()`` so Spark splits each into a
map-side partial aggregate and a final one; a key holding a large share of
the rows costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def group_concat(df: DataFrame, keys: list[str], value: str, sep: str, order_by: list[Column] | None = None,
                 out: str | None = None) -> DataFrame:
    """One delimited string of the non-NULL values per group, in ``order_by`` order.

    Values are gathered as sortable structs and joined once per group; a
    group's list must fit in one task's memory, like any string aggregate.
    """
    out = out or f"{value}_list"
    order_by = order_by or [F.col(value)]
    parts = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_by)], F.col(value).cast("string").alias("_v"))
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(parts)).alias("_parts"))
        .select(*keys, F.array_join(F.transform("_parts", lambda p: p["_v"]), sep).alias(out))
    )


def concat_column(df: DataFrame, value: str, sep: str = ",", *, distinct: bool = True,
                  quote: bool = False, out: str = "values") -> DataFrame:
    """Fold a whole column into one string, optionally distinct and bracket-quoted.

    Values are sorted by code point. Bracket quoting doubles every ``]``.
    The result is one row, so all values together must fit in one task.
    """
    v = df.select(F.col(value).cast("string").alias("_v")).where(F.col("_v").isNotNull())
    if distinct:
        v = v.distinct()
    if quote:
        v = v.withColumn("_v", F.concat(F.lit("["), F.replace(F.col("_v"), F.lit("]"), F.lit("]]")), F.lit("]")))
    return v.agg(F.array_join(F.sort_array(F.collect_list("_v")), sep).alias(out))


def find_duplicates(df: DataFrame, columns: list[str], count_col: str = "dup_count") -> DataFrame:
    """Key combinations occurring more than once, with their row counts (NULLs group together)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).cast("long").alias(count_col)).where(F.col(count_col) > 1)


def latest_activity(df: DataFrame, keys: list[str], date_cols: list[str], out: str = "latest_date") -> DataFrame:
    """Latest value per group across several date columns, ignoring NULLs."""
    return df.groupBy(*keys).agg(F.greatest(*[F.max(c) for c in date_cols]).alias(out))


def max_lengths(df: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """One row: each atomic column's longest value length after removing trailing spaces."""
    exclude = set(exclude or [])
    atomic = [f.name for f in df.schema.fields
              if f.name not in exclude and not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    return df.agg(*[F.max(F.length(F.rtrim(F.col(c).cast("string")))).cast("int").alias(c) for c in atomic])


def row_counts(spark: SparkSession, tables: dict[str, DataFrame], skip_empty: bool = False) -> DataFrame:
    """Row count of every table by name, in one job with one small shuffle.

    Every table contributes only its name per row (no columns are read), the
    union is counted per name with a partial aggregate, and the list of names
    is joined on so that empty tables keep a count of 0.
    """
    tagged = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("table_name")) for name, df in tables.items()])
    counts = tagged.groupBy("table_name").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    names = spark.createDataFrame([(n,) for n in tables], "table_name string")
    out = names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce(F.col("row_count"), F.lit(0).cast("long")).alias("row_count"))
    return out.where(F.col("row_count") > 0) if skip_empty else out


def materialize_summary(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, labels: list[str],
                        amount: Column, total_col: str = "total", count_col: str = "line_count") -> DataFrame:
    """Sum of ``amount`` and line count per dimension member with at least one fact row.

    The facts are aggregated on the key before the join, so the join sees one
    row per member rather than one per line.
    """
    per_key = fact.groupBy(F.col(fact_key).alias(dim_key)).agg(
        F.sum(amount).alias(total_col), F.count(F.lit(1)).cast("long").alias(count_col))
    return dim.select(dim_key, *labels).join(per_key, dim_key, "inner")
