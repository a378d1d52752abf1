"""Updates and backfills expressed as "the table's new state".

Parquet tables cannot be updated in place, so every operator here returns the
new state of the target as a DataFrame; the caller writes it as a new version
(``sources.tables.save_table``), which replaces the old one only after the
write succeeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rehome.functions.text import is_blank, not_blank, replace_all


def repair_text(df: DataFrame, flagged: DataFrame, key: str, column: str,
                replacements: list[tuple[str, str]]) -> DataFrame:
    """Apply ordered literal replacements to ``column`` only in rows whose key is flagged.

    The flagged keys are deduplicated before the join, so repeated flag rows
    never multiply target rows; a NULL key is never flagged. Only rows whose text
    would change take part in the join; the others are not moved.
    """
    hits = flagged.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_hit", F.lit(True))
    repaired = replace_all(column, replacements)
    damaged = F.coalesce(repaired != F.col(column), F.lit(False))
    joined = df.where(damaged).join(hits, key, "left")
    changed = joined.withColumn(column, F.when(F.col("_hit"), repaired).otherwise(F.col(column)))
    return df.where(~damaged).unionByName(changed.select(*df.columns))


def fill_blanks(target: DataFrame, source: DataFrame, on: str, column: str, *,
                order_by: list[str], value: str | None = None) -> DataFrame:
    """Fill a blank field from the first non-blank source row of its key.

    Blank is NULL or only spaces. The source value of a key is taken from the
    source row that sorts first by ``order_by`` among rows with a non-blank
    value (``min_by``, a partial aggregate, so a key shared by many rows costs
    one partial row per task). Rows with a NULL key, a non-blank value or no
    source keep their value; nothing is inserted. Only rows with a blank take
    part in the join.
    """
    value = value or column
    order = F.struct(*[F.col(c) for c in order_by])
    src = (
        source.where(F.col(on).isNotNull() & not_blank(value))
        .groupBy(on)
        .agg(F.min_by(F.col(value), order).alias("_fill"))
    )
    open_ = F.coalesce(F.col(on).isNotNull() & is_blank(column), F.lit(False))
    filled = target.where(open_).join(src, on, "left").withColumn(column, F.coalesce("_fill", column))
    return target.where(~open_).unionByName(filled.select(*target.columns))


def insert_missing_keys(target: DataFrame, source: DataFrame, key: str, defaults: dict[str, Column]) -> DataFrame:
    """Append a row of defaults for each distinct non-NULL source key missing from the target."""
    missing = source.where(F.col(key).isNotNull()).select(key).distinct().join(target.select(key), key, "left_anti")
    added = missing.withColumns(defaults)
    for f in target.schema.fields:
        if f.name not in added.columns:
            added = added.withColumn(f.name, F.lit(None).cast(f.dataType))
    return target.unionByName(added.select(*[F.col(f.name).cast(f.dataType) for f in target.schema.fields]))


def fill_calendar(target: DataFrame, date: str, first: str, last: str, audit: dict[str, Column],
                  new_flag: str = "is_new") -> DataFrame:
    """Append each missing day of ``first..last`` (inclusive) to a calendar, with audit values.

    Existing dates keep NULL audit columns and ``new_flag`` false; an anti join
    (not ``NOT IN``) finds the missing days, so a NULL date in the target does
    not block the fill.
    """
    spark = target.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)), F.expr("INTERVAL 1 DAY"))).alias(date))
    existing = target.select(date).distinct()
    missing = days.join(existing, date, "left_anti")
    old = existing.withColumn(new_flag, F.lit(False)).withColumns(
        {name: F.lit(None).cast(_type_of(expr, spark)) for name, expr in audit.items()})
    new = missing.withColumn(new_flag, F.lit(True)).withColumns(audit)
    return old.unionByName(new)


def _type_of(expr: Column, spark) -> str:
    return spark.range(1).select(expr.alias("x")).schema["x"].dataType.simpleString()
