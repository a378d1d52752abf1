"""DataFrame-level text and date cleanups: each adds or replaces columns in one projection.

They apply the column expressions of ``rehome.functions`` to named columns, so
a whole table is cleaned in a single narrow pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehome.functions import dates, paths, text


def mask_non_letters(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace every character outside a-z (either case) with a space in each column."""
    return df.withColumns({c: text.mask_non_letters(c) for c in columns})


def parse_paths(df: DataFrame, column: str, sep: str = "\\", prefix: str = "") -> DataFrame:
    """Add folder, name, stem and extension columns split from a full path."""
    parts = paths.split_path(column, sep)
    return df.withColumns({f"{prefix}{k}": v for k, v in parts.items()})


def extract_url_params(df: DataFrame, column: str, params: dict[str, str],
                       aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Add one column per query key (``params`` maps output column to key).

    ``aliases`` maps an output column to further keys tried in order when its
    own key is absent, such as a misspelt key older links carry.
    """
    cols = {}
    for out, key in params.items():
        value = text.url_param(column, key)
        for alias in (aliases or {}).get(out, []):
            value = F.coalesce(value, text.url_param(column, alias))
        cols[out] = value
    return df.withColumns(cols)


def text_after_marker(df: DataFrame, column: str, marker: str) -> DataFrame:
    """Keep the text after the first ``marker`` (case ignored); text without it is unchanged."""
    return df.withColumn(column, text.text_after_marker(column, marker))


def quote_places(df: DataFrame, column: str, out: str = "places") -> DataFrame:
    """Add ``A (B, C)``, ``A, B`` or ``A`` place strings as adjacent double-quoted parts."""
    return df.withColumn(out, text.quote_places(column))


def normalize_places(df: DataFrame, column: str, out: str = "places", drop_empty: bool = False) -> DataFrame:
    """Add place strings flattened into a ``, `` list; ``drop_empty`` removes empty items."""
    flat = text.normalize_places(column)
    if drop_empty:
        flat = F.array_join(F.filter(F.split(flat, ", "), lambda x: F.trim(x) != ""), ", ")
    return df.withColumn(out, flat)


def parse_compact_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Convert ``yyyyMMddHHmmss`` text columns to timestamps (invalid text gives NULL)."""
    return df.withColumns({c: dates.parse_compact_timestamp(c) for c in columns})


def parse_ordinal_dates(df: DataFrame, columns: list[str]) -> DataFrame:
    """Convert ``YYYYDDD`` integer columns to dates (a day outside its year gives NULL)."""
    return df.withColumns({c: dates.ordinal_to_date(c) for c in columns})


def format_dates(df: DataFrame, column: str, styles: list[int], prefix: str = "style_") -> DataFrame:
    """Add one text column per numbered legacy style of a timestamp column."""
    return df.withColumns({f"{prefix}{s}": dates.format_style(column, s) for s in styles})


def add_period_bounds(df: DataFrame, column: str) -> DataFrame:
    """Add the fourteen reporting anchors (today, yesterday, this/last week, month, year)."""
    return df.withColumns(dates.period_bounds(column))
