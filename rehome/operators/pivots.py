"""Pivots: spread ordered values over numbered or named columns.

Each pivot is one grouped aggregate. The width of a data-driven pivot is found
first with one small aggregate job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rehome.functions.dates import wall_clock_micros
from rehome.operators.filters import dense_id
from rehome.sources.tables import write_once


def pivot_ordinal(df: DataFrame, keys: list[str], value: str, *, order_by: list[Column] | None = None,
                  prefix: str = "Col") -> DataFrame:
    """Spread each group's non-NULL values, sorted, over ``Col1..ColN``.

    N is the largest count of non-NULL values in one group; NULLs are dropped
    first so they never take a slot. All rows are numbered in one distributed
    sort, and a value's slot is its distance from its group's first number, so
    a group with most of the rows is neither sorted nor gathered in one task.
    """
    order_by = order_by or [F.col(value)]
    present = df.where(F.col(value).isNotNull()).select(
        F.struct(*keys).alias("_group"), F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_by)]).alias("_order"),
        F.col(value).alias("_value"))
    numbered = dense_id(present, ["_group", "_order"], "_number")
    groups = write_once(numbered.groupBy(F.col("_group").alias("_of")).agg(
        F.min("_number").alias("_first"), F.count(F.lit(1)).alias("_size")), "pivot_groups")
    slots = range(groups.agg(F.max("_size")).first()[0] or 0)
    placed = numbered.join(groups, F.col("_group").eqNullSafe(F.col("_of"))).withColumn(
        "_slot", F.col("_number") - F.col("_first"))
    if not slots:
        return placed.select("_group.*")
    spread = placed.groupBy("_group").pivot("_slot", list(slots)).agg(F.first("_value"))
    return spread.select("_group.*", *[F.col(str(slot)).alias(f"{prefix}{slot + 1}") for slot in slots])


def pivot_two_slots(df: DataFrame, keys: list[str], value: str, *, fill, names: tuple[str, str] = ("slot_1", "slot_2")) -> DataFrame:
    """Slot 1 is the smallest value; slot 2 the largest after removing one occurrence of it, else ``fill``.

    With two or more values the largest of the rest is the overall largest, so
    this is a plain ``min``/``max``/``count`` aggregate.
    """
    v = df.where(F.col(value).isNotNull())
    return v.groupBy(*keys).agg(
        F.min(value).alias(names[0]),
        F.when(F.count(F.lit(1)) >= 2, F.max(value)).otherwise(F.lit(fill)).alias(names[1]),
    )


def pivot_named(df: DataFrame, keys: list[str], column: str, value: str, names: dict[str, str], *,
                agg=F.max) -> DataFrame:
    """One column for each value of ``column`` in ``names``, under the name given there, holding ``agg(value)``.

    ``filters.name_columns`` finds the names, so values that differ only in case
    have a column each.
    """
    return df.groupBy(*keys).pivot(column, list(names)).agg(agg(value)).toDF(*keys, *names.values())


def latest_household_scores(scores: DataFrame, contacts: DataFrame, key: str = "address_id",
                            model: str = "model_name", date: str = "score_date", value: str = "rank", *,
                            contact: str = "contact_id") -> DataFrame:
    """The newest score per (household ``key``, model): ``(key, model, date, value)``.

    The newest score per (contact, model) is kept first (ties: smaller value,
    NULL last), which collapses a contact with many scores before any join;
    then the newest per (household, model), ties to the smaller contact id.
    """
    from rehome.operators.windows import keep_first

    newest = -wall_clock_micros(date)
    smaller_value = F.coalesce(F.col(value).cast("long"), F.lit(1 << 40))
    per_contact = keep_first(scores.select(contact, model, date, value), [contact, model], [newest, smaller_value])
    households = contacts.where(F.col(key).isNotNull()).select(contact, key)
    joined = per_contact.join(households, contact, "inner").select(key, model, date, value, contact)
    latest = keep_first(joined, [key, model], [newest, smaller_value, F.col(contact)])
    return latest.select(key, model, date, value)
