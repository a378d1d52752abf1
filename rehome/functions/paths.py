"""File path expressions: folder, name, stem and extension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rehome.functions.text import col_of


def split_path(c: str | Column, sep: str = "\\") -> dict[str, Column]:
    """Folder (before the last ``sep``), name (after it), stem and extension of a path.

    The stem ends at the name's first dot and the extension follows its last
    dot, without the dot. A missing part is ``''``; a name without a dot is its
    own stem.
    """
    full = col_of(c)
    name = F.substring_index(full, sep, -1)
    has_sep = F.instr(full, sep) > 0
    folder = F.when(has_sep, F.substring(full, F.lit(1), F.length(full) - F.length(name) - F.lit(len(sep)))).otherwise(F.lit(""))
    has_dot = F.instr(name, ".") > 0
    stem = F.when(has_dot, F.substring_index(name, ".", 1)).otherwise(name)
    ext = F.when(has_dot, F.substring_index(name, ".", -1)).otherwise(F.lit(""))
    return {"folder": folder, "name": name, "stem": stem, "ext": ext}


def extension_with_dot(name: str | Column) -> Column:
    """The name from its last dot, dot included, or ``''`` without a dot."""
    n = col_of(name)
    return F.when(F.instr(n, ".") > 0, F.concat(F.lit("."), F.substring_index(n, ".", -1))).otherwise(F.lit(""))
