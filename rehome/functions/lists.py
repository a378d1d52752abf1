"""Delimited-list expressions: split a packed string into an array and back.

Lists packed in strings are split with a literal separator. Items after the
first lose their leading spaces, inner empty items stay, and one final empty
item (left by a trailing separator) is dropped when the list has more than one
item, so ``''`` is a list of one empty item and NULL stays NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rehome.functions.text import col_of, fold


def split_list(c: str | Column, sep: str) -> Column:
    """``array<string>`` of the items of a packed list (NULL for a NULL list).

    A trailing separator followed only by spaces is removed first (it would
    leave one final empty item), then the text is split and every item after
    the first loses its leading spaces. Each item is computed once.
    """
    quoted = re.escape(sep)
    body = F.regexp_replace(col_of(c), quoted + r" *\z", "")
    return F.transform(F.split(body, quoted, -1), lambda x, i: F.when(i == 0, x).otherwise(F.ltrim(x)))


def folded_items(items: Column) -> Column:
    return F.transform(items, lambda x: fold(x))


def drop_blank_items(items: Column) -> Column:
    """Remove items that are empty once spaces are removed."""
    return F.filter(items, lambda x: F.trim(x) != F.lit(""))
