"""Per-key first/latest rows, running totals, ranks and top-k.

Keeping one row per key is written as an aggregate, ``min_by`` over a struct
of sort keys, rather than a ``row_number`` window: an aggregate is split into
map-side partial and final steps, so a key holding a third of all rows is
reduced in every task before the shuffle instead of being sorted in one task.
Sort keys are compared as a struct, ascending, NULL first; callers turn a
descending numeric key into an ascending one by negating it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rehome.functions.dates import wall_clock_micros
from rehome.operators.filters import dense_id
from rehome.sources.tables import write_once


def keep_first(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """The first row of each key by ascending ``order_by`` (NULL first), columns unchanged.

    When rows tie on every sort key, the remaining columns break the tie, so
    the result never depends on partitioning.
    """
    rest = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in rest])
    sort_key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_by)], payload.alias("_row"))
    return (
        df.groupBy(*keys)
        .agg(F.min_by(payload, sort_key).alias("_first"))
        .select(*keys, *[F.col("_first")[c].alias(c) for c in rest])
        .select(*df.columns)
    )


def dedupe_keep_first(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Remove all but the earliest row of each key (see ``keep_first``)."""
    return keep_first(df, keys, order_by)


def latest_per_key(df: DataFrame, keys: list[str], date: str, tiebreak: list[Column] | None = None) -> DataFrame:
    """The newest row of each key by ``date`` (NULL dates last), then ascending ``tiebreak``."""
    newest_first = F.when(F.col(date).isNotNull(), -wall_clock_micros(date))
    # NULL dates sort last: push them behind every real date.
    order = [F.coalesce(newest_first, F.lit(2**62)), *(tiebreak or [])]
    return keep_first(df, keys, order)


def running_total(df: DataFrame, keys: list[str], order: list[Column], value: Column, out: str = "running_total",
                  *, peers_share: bool) -> DataFrame:
    """Running sum of ``value`` per key, with one plain window.

    With ``peers_share`` rows that tie on ``order`` share one total (a RANGE
    frame); otherwise the total advances on every row (a ROWS frame, so
    ``order`` must be a total order). NULL values add nothing; a sum over only
    NULLs is NULL. Every row of a key is sorted in one task; for keys that
    may hold a large share of the rows use ``running_total_by_period``.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    frame = (w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if peers_share
             else w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(value).over(frame))


def running_total_by_period(df: DataFrame, keys: list[str], period: str, value: Column, *,
                            within: list[Column] | None = None, out: str = "running_total") -> DataFrame:
    """Running sum of ``value`` per key over ``period`` (NULL periods first), safe for hot keys.

    The rows are first summed per (key, period) - a partial aggregate, so a
    key holding a third of all rows is reduced in every task - and the running
    window runs over those per-period sums, one row per period, never over
    the raw rows. The sums are joined back on (key, period).

    Without ``within`` rows of one period share one total (peers). With
    ``within`` the total advances on every row: the earlier periods' total
    plus a running sum inside the (key, period) group ordered by ``within``.
    NULL values add nothing; a sum over only NULLs is NULL.
    """
    per = df.groupBy(*keys, period).agg(F.sum(value).alias("_period_sum"), F.count(value).alias("_period_n"))
    w = Window.partitionBy(*keys).orderBy(F.col(period).asc_nulls_first())
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    names = [*keys, period]
    per = per.select(
        *[F.col(c).alias(f"_p{i}") for i, c in enumerate(names)],
        F.sum("_period_sum").over(upto).alias("_upto"),
        F.sum("_period_sum").over(before).alias("_before"),
        F.sum("_period_n").over(before).alias("_before_n"),
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_p{i}")) for i, c in enumerate(names)]
    joined = df.join(per, cond, "inner").drop(*[f"_p{i}" for i in range(len(names))])
    if within is None:
        return joined.withColumn(out, F.col("_upto")).drop("_upto", "_before", "_before_n")
    inside = (Window.partitionBy(*keys, period).orderBy(*within)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running_inside = F.sum(value).over(inside)
    total = F.when(running_inside.isNull() & (F.coalesce(F.col("_before_n"), F.lit(0)) == 0), F.lit(None)) \
        .otherwise(F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(running_inside, F.lit(0)))
    return joined.withColumn(out, total).drop("_upto", "_before", "_before_n")


def rank_with_share(df: DataFrame, key: str, value: Column, *, total_col: str = "total",
                    rank_col: str = "rank", pct_col: str = "pct", exclude: Column | None = None) -> DataFrame:
    """Total per key, rank by total (ties by key), and share of the grand total as ``decimal(5,2)``.

    The totals are aggregated and written once; ranks come from a distributed
    numbering of them, so no task sees all keys. The share is rounded half up with exact
    decimals; it is 0 if the grand total is. Excluded rows count nowhere.
    """
    if exclude is not None:
        df = df.where(~exclude)
    totals = df.groupBy(key).agg(F.sum(value).alias(total_col))
    totals = write_once(totals.withColumn("_falling", -F.col(total_col)), "rank_totals")
    grand = totals.agg(F.sum(F.col(total_col).cast("decimal(19,0)"))).first()[0] or 0
    ranked = dense_id(totals, ["_falling", key], rank_col).withColumn(rank_col, F.col(rank_col).cast("int")).drop("_falling")
    if not grand:
        return ranked.withColumn(pct_col, F.lit(0).cast("decimal(5,2)"))
    # Hundredths are floor(share + 1/2), both sides of the fraction doubled.
    ranked = ranked.withColumn("_share", F.col(total_col).cast("decimal(19,0)") * 20000 + F.lit(grand))
    hundredths = F.expr(f"(_share - pmod(_share, {2 * grand}BD)) div {2 * grand}BD")
    return ranked.withColumn(pct_col, (hundredths.cast("decimal(20,0)") / 100).cast("decimal(5,2)")).drop("_share")


def running_total_range(df: DataFrame, keys: list[str], order: str, value: Column,
                        out: str = "running_total") -> DataFrame:
    """Running sum per key in which rows with the same ``order`` value share one total."""
    return running_total_by_period(df, keys, order, value, out=out)


def running_total_rows(df: DataFrame, keys: list[str], order: str, tiebreak: list[Column], value: Column,
                       out: str = "running_total") -> DataFrame:
    """Running sum per key that advances on every row, ordered by ``order`` then ``tiebreak``."""
    return running_total_by_period(df, keys, order, value, within=tiebreak, out=out)


def longest_running(df: DataFrame, start: str, as_of: str, where: Column | None = None,
                    order_by: list[Column] | None = None, *, ms_col: str = "age_ms",
                    text_col: str = "age_text") -> DataFrame:
    """Rows still running at ``as_of`` with their age in ms and as ``H:mm:ss.SSS``, longest first.

    Hours never wrap at 24. ``order_by`` replaces the default order (age
    descending) when a report sorts by another measure.
    """
    from rehome.functions.dates import duration_text

    at = F.lit(as_of).cast("timestamp_ntz")
    if where is not None:
        df = df.where(where)
    aged = df.withColumn(ms_col, F.floor((wall_clock_micros(at) - wall_clock_micros(start)) / 1000)).withColumn(
        text_col, duration_text(ms_col))
    return aged.orderBy(*(order_by or [F.col(ms_col).desc()]))


def latest_snapshot(df: DataFrame, where: Column, order_by: list[Column]) -> DataFrame:
    """The single newest row that passes ``where`` (top-1 by ``order_by``)."""
    return df.where(where).orderBy(*order_by).limit(1)
