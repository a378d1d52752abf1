"""Projections, filters and keys: narrow a table, search text, number rows."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rehome.functions.ids import key_guid
from rehome.sources.tables import write_once


def stage_subset(df: DataFrame, columns: list[str], where: Column | None = None,
                 casts: dict[str, str] | None = None) -> DataFrame:
    """The rows, columns and types a later step needs (pushed into the scan)."""
    if where is not None:
        df = df.where(where)
    casts = casts or {}
    return df.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in columns])


def search_text(df: DataFrame, text: str, needles: list[str], *, name: str = "name", kind: str = "kind",
                exclude_kinds: list[str] | None = None, exclude_prefixes: list[str] | None = None) -> DataFrame:
    """Distinct ``(name, kind)`` of rows whose text holds any needle literally, case ignored.

    ``_`` and ``%`` in a needle are ordinary characters. Rows of an excluded
    kind, or whose name starts with an excluded prefix, are dropped.
    """
    lowered = F.lower(F.col(text))
    hit = reduce(lambda a, b: a | b, [F.contains(lowered, F.lit(n.lower())) for n in needles])
    cond = F.col(text).isNotNull() & hit
    if exclude_kinds:
        cond = cond & ~F.col(kind).isin(exclude_kinds)
    for p in exclude_prefixes or []:
        cond = cond & ~F.startswith(F.col(name), F.lit(p))
    return df.where(cond).select(name, kind).distinct()


def assign_keys(df: DataFrame, key: list[str], out: str = "migrate_guid", *, kind: str = "guid",
                namespace: str = "rows") -> DataFrame:
    """Add a repeatable GUID (``kind='guid'``) or a dense 1..N id (``kind='dense'``).

    The dense id is ordered by ``key``. It is computed without a single-task
    window: rows are range-partitioned on the key, numbered within their
    partition, and offset by the counts of the partitions before them.
    """
    if kind == "guid":
        return df.withColumn(out, key_guid(namespace, *key))
    if kind != "dense":
        raise ValueError(f"unknown key kind {kind!r}")
    return dense_id(df, key, out)


def dense_id(df: DataFrame, order_by: list[str], out: str = "id") -> DataFrame:
    """1..N in ``order_by`` order (NULL first) without funnelling rows through one task.

    Rows are range-partitioned, sorted, and written once with their partition
    number and position; ``monotonically_increasing_id`` holds both. The
    partition sizes are counted from that same table, so they always fit the
    rows, and each partition's ids start after all rows before it. Only one row
    per partition reaches the offsets, which are small enough to broadcast.

    Rows that tie on ``order_by`` are numbered in input order. The input
    position is part of the range key, so a value that many rows share is
    spread over several partitions.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by] + [F.col("_seq")]
    placed = write_once(
        df.withColumn("_seq", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id())
        .drop("_seq"), "numbering")
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    position = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + position).cast("long"))
            .drop("_place", "_part", "_offset"))


def name_columns(values: DataFrame, column: str, known: dict[str, str] | None = None,
                 taken: list[str] | None = None) -> dict[str, str]:
    """A column name for every distinct non-NULL value of ``column``, after those ``known`` already.

    Values are compared exactly, but column names ignore case. So a value whose
    name is ``taken`` or differs from an earlier one only by case gets a number,
    as in ``score_2``. Dots and backticks, which have a meaning in column names,
    become underscores. Only the distinct values reach the driver.
    """
    names = dict(known or {})
    used = {name.lower() for name in [*names.values(), *(taken or [])]}
    for (value,) in values.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).collect():
        if value in names:
            continue
        plain = re.sub("[.`]", "_", value) or "blank"
        name, number = plain, 1
        while name.lower() in used:
            number += 1
            name = f"{plain}_{number}"
        used.add(name.lower())
        names[value] = name
    return names


def add_missing_columns(df: DataFrame, names: dict[str, str], default: str = " ") -> DataFrame:
    """Add a string column (value ``default``) for each of ``name_columns``' names not yet in the schema."""
    return df.withColumns({name: F.lit(default) for name in names.values() if name not in df.columns})
