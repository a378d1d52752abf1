"""Operators over delimited-list columns: explode, merge, remap.

A list packed in a string column is split into an ``array<string>`` inside the
row (``functions.lists.split_list``), so splitting never shuffles. To remap a
list through an old-to-new table, its items are exploded with their positions,
joined to the mapping on the folded key and put together again in position
order. When the input is bucketed on the row key (the staged work tables of the
location jobs are), the whole plan runs without any exchange, and the mapping
side is broadcast or shuffled as the planner's size statistics decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rehome.functions.lists import drop_blank_items, folded_items, split_list
from rehome.functions.text import fold


def with_first_occurrences(df: DataFrame, items: str, out: str) -> DataFrame:
    """Add ``out``: the items of ``items`` without folded repeats, first occurrence kept in place.

    (key, position, item) structs are sorted, the first of each key is kept by
    comparing neighbours, and the survivors are put back in position order, so
    the work grows as n log n. The sorted array is a column of its own, so it is
    built once per row rather than inside the per-item lambda.
    """
    staged = df.withColumn("_sorted", F.array_sort(F.transform(
        folded_items(F.col(items)), lambda k, i: F.struct(k.alias("k"), i.alias("i"), F.get(F.col(items), i).alias("v")))))
    firsts = F.filter(F.col("_sorted"), lambda e, j: (j == 0) | (F.get(F.col("_sorted"), j - 1)["k"] != e["k"]))
    kept = F.array_sort(F.transform(firsts, lambda e: F.struct(e["i"].alias("i"), e["v"].alias("v"))))
    return staged.withColumn(out, F.transform(kept, lambda e: e["v"])).drop("_sorted")


def explode_list(df: DataFrame, keys: list[str], column: str, sep: str,
                 pos_col: str = "pos", item_col: str = "item") -> DataFrame:
    """One row per item of ``column`` with its 1-based position; NULL lists give no rows."""
    items = split_list(column, sep)
    # A non-NULL list always has at least one item; the outer form only keeps
    # Spark from computing the item array a second time in a "non-empty" filter.
    return (
        df.where(F.col(column).isNotNull())
        .select(*keys, F.posexplode_outer(items).alias("_p", item_col))
        .select(*keys, (F.col("_p") + 1).cast("int").alias(pos_col), item_col)
    )


def merge_lists(df: DataFrame, columns: list[str], sep: str, out: str) -> DataFrame:
    """Join list columns in order (skipping NULL lists), then drop folded repeats.

    The first occurrence of each item keeps its spelling and place; all lists
    NULL gives NULL.
    """
    joined = F.concat_ws(sep, *[F.col(c) for c in columns])
    any_present = F.col(columns[0]).isNotNull()
    for c in columns[1:]:
        any_present = any_present | F.col(c).isNotNull()
    staged = with_first_occurrences(df.withColumn("_items", split_list(joined, sep)), "_items", "_kept")
    merged = F.array_join(F.col("_kept"), sep)
    return staged.withColumn(out, F.when(any_present, merged)).drop("_items", "_kept")


def _prepare_mapping(mapping: DataFrame, old: str, new: str) -> DataFrame:
    return mapping.where(F.col(old).isNotNull()).select(fold(old).alias("_k"), F.col(new).alias("_new"))


def remap_list(df: DataFrame, key: str, column: str, mapping: DataFrame, sep: str = ";", *,
               old: str = "old_name", new: str = "new_name", out: str | None = None,
               distinct: bool = False) -> DataFrame:
    """Rewrite each list's items through an old-to-new mapping.

    Items match mapping rows on ``lower(rtrim(.))``. A matched item becomes one
    item per matching row in ascending new-name order (NULL first): the new name,
    or the item as written when the new name is NULL, which still counts as a
    match. Unmatched items stay as written. Returns the input rows that have at
    least one match, with ``out`` (default ``<column>_new``) holding the
    rewritten list in original item order. ``key`` must identify input rows.

    With ``distinct=True`` blank items and folded repeats are dropped before
    matching (the first occurrence keeps its spelling and place).
    """
    out = out or f"{column}_new"
    items = split_list(column, sep)
    if distinct:
        items = drop_blank_items(items)
    staged = df.withColumn("_items", items)
    if distinct:
        staged = with_first_occurrences(staged, "_items", "_kept").drop("_items").withColumnRenamed("_kept", "_items")
    carried = [c for c in df.columns if c != key]
    # The outer form keeps Spark from re-deriving the item array in an inferred
    # "non-empty" filter; a row whose array is empty yields one NULL item that
    # matches nothing.
    exploded = staged.where(F.col(column).isNotNull()).select(
        key, *carried, F.posexplode_outer("_items").alias("_pos", "_item"))
    joined = exploded.join(_prepare_mapping(mapping, old, new), fold("_item") == F.col("_k"), "left")
    return (
        joined.groupBy(key)
        .agg(
            *[F.first(c).alias(c) for c in carried],
            F.sort_array(F.collect_list(F.struct(
                F.col("_pos"), F.col("_new"),
                F.when(F.col("_k").isNotNull(), F.coalesce(F.col("_new"), F.col("_item"))).otherwise(F.col("_item")).alias("_v"),
            ))).alias("_parts"),
            F.max(F.col("_k").isNotNull()).alias("_matched"),
        )
        .where("_matched")
        .select(key, *carried, F.array_join(F.transform("_parts", lambda p: p["_v"]), sep).alias(out))
        .select(*df.columns, out)
    )


def remap_list_distinct(df: DataFrame, key: str, column: str, mapping: DataFrame, sep: str = ";",
                        **options) -> DataFrame:
    """``remap_list`` after dropping blank items and folded repeats from each list."""
    return remap_list(df, key, column, mapping, sep, distinct=True, **options)


def unmapped_items(df: DataFrame, key: str, column: str, mapping: DataFrame, sep: str = ";", *,
                   old: str = "old_name") -> DataFrame:
    """Folded item keys that no mapping row covers, with holder and occurrence counts.

    Items are pre-aggregated per (row, key) before the shuffle so a key carried
    by many rows costs one partial count per task, then an anti join against the
    distinct folded mapping keys removes covered items.
    """
    items = explode_list(df, [key], column, sep).select(key, fold("item").alias("item_key"))
    items = items.where(F.col("item_key") != "")
    per_holder = items.groupBy("item_key", key).agg(F.count(F.lit(1)).alias("_n"))
    covered = mapping.where(F.col(old).isNotNull()).select(fold(old).alias("item_key")).distinct()
    return (
        per_holder.join(covered, "item_key", "left_anti")
        .groupBy("item_key")
        .agg(F.count(F.lit(1)).cast("long").alias("persons"), F.sum("_n").cast("long").alias("occurrences"))
    )
