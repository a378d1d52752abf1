"""Repeatable identifiers for migration rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rehome.functions.text import col_of


def key_guid(namespace: str, *keys: str | Column) -> Column:
    """36-character GUID derived from the row key, so reruns give the same value.

    It is the MD5 of ``namespace`` and the key values, laid out 8-4-4-4-12.
    """
    h = F.md5(F.concat_ws("\u0001", F.lit(namespace), *[col_of(k).cast("string") for k in keys]))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )
