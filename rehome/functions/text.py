"""Text expressions: folded comparison keys, blanks, masking, markers and URLs.

Every function returns a ``Column`` built from Spark's native string functions,
so the work stays in the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: str | Column) -> Column:
    """Comparison key that ignores case and trailing spaces: ``lower(rtrim(c))``."""
    return F.lower(F.rtrim(col_of(c)))


def is_blank(c: str | Column) -> Column:
    """True for NULL and for strings made only of spaces."""
    c = col_of(c)
    return c.isNull() | (F.rtrim(c) == F.lit(""))


def not_blank(c: str | Column) -> Column:
    c = col_of(c)
    return c.isNotNull() & (F.rtrim(c) != F.lit(""))


def mask_non_letters(c: str | Column) -> Column:
    """Replace every character outside ``a-z``/``A-Z`` with a space, keeping positions."""
    return F.regexp_replace(F.rtrim(col_of(c)), "[^A-Za-z]", " ")


def text_after_marker(c: str | Column, marker: str) -> Column:
    """Text after the first occurrence of ``marker`` (ASCII case ignored).

    Text without the marker is returned unchanged and NULL stays NULL.
    Nothing is decoded.
    """
    return F.regexp_replace(col_of(c), "(?is)^.*?" + _regex_literal(marker), "")


def replace_all(c: str | Column, replacements: list[tuple[str, str]]) -> Column:
    """Apply literal replacements in order, each to every non-overlapping occurrence."""
    out = col_of(c)
    for search, repl in replacements:
        out = F.replace(out, F.lit(search), F.lit(repl))
    return out


def url_param(url: str | Column, key: str) -> Column:
    """Value of query key ``key`` in a link, undecoded.

    The key must follow ``?`` or ``&`` and be followed by ``=``; it matches whole
    and ignores ASCII case. The value runs to the next ``&`` or ``#`` or the end.
    The first occurrence wins; a missing key gives NULL and an empty value ``''``.
    """
    url = col_of(url)
    pattern = url_param_pattern(key)
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))


def url_param_pattern(key: str) -> str:
    return "[?&](?i:" + _regex_literal(key) + ")=([^&#]*)"


def _regex_literal(s: str) -> str:
    out = []
    for ch in s:
        if ch.isalnum() or ch in " _":
            out.append(ch)
        else:
            out.append("\\" + ch)
    return "".join(out)


def header_line(header: Column, name: str) -> Column:
    """What follows ``name:`` in the first line of a mail header that starts so, without spaces around it."""
    pattern = rf"(?imd)^{_regex_literal(name)}:([^\n]*?)(?:\r?\n|\z)"
    return F.when(header.rlike(pattern), F.trim(F.regexp_extract(header, pattern, 1)))


def decode_quoted_printable(c: str | Column) -> Column:
    """Text with its ``=XX`` bytes and soft line breaks decoded, as UTF-8 or else as ISO-8859-1.

    The text is cut before every coded byte. So the code is the first two
    characters of each part but the first, and nothing is decoded twice.
    """
    parts = F.split(col_of(c), "=(?=[0-9A-Fa-f]{2})")
    plain = lambda part: F.hex(F.encode(F.regexp_replace(part, "=\r?\n", ""), "UTF-8"))
    coded = lambda part, at: F.when(at == 0, plain(part)).otherwise(
        F.concat(F.substring(part, 1, 2), plain(F.substring(part, F.lit(3), F.length(part)))))
    data = F.unhex(F.array_join(F.transform(parts, coded), ""))
    return F.when(F.is_valid_utf8(data.cast("string")), data.cast("string")).otherwise(F.decode(data, "ISO-8859-1"))


def quote_places(c: str | Column) -> Column:
    """Turn ``A (B, C)``, ``A, B`` or ``A`` into adjacent double-quoted parts.

    With a ``(`` followed by ``,`` and later ``)``, the parts are the text before
    the first ``(``, the text up to the next ``,`` and the text up to the next
    ``)``. Otherwise a ``,`` splits the text in two at its first occurrence.
    Each part is trimmed of spaces.
    """
    c = col_of(c)
    paren = r"(?s)^([^(]*)\(([^,]*),([^)]*)\)"
    comma = r"(?s)^([^,]*),(.*)$"

    def q(part: Column) -> Column:
        return F.concat(F.lit('"'), F.trim(part), F.lit('"'))

    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(
            c.rlike(paren),
            F.concat(q(F.regexp_extract(c, paren, 1)), q(F.regexp_extract(c, paren, 2)),
                     q(F.regexp_extract(c, paren, 3))),
        )
        .when(c.rlike(comma), F.concat(q(F.regexp_extract(c, comma, 1)), q(F.regexp_extract(c, comma, 2))))
        .otherwise(q(c))
    )


# Literal rewrites that flatten a place string into a comma-and-space list, in order.
PLACE_REWRITES = [("/", ","), ("(", ","), (")", ""), (" ,", ","), (", ", ","), (",", ", ")]


def normalize_places(c: str | Column) -> Column:
    """Flatten slashes and parentheses into a ``, `` separated list; empty items stay."""
    return F.trim(replace_all(c, PLACE_REWRITES))


# Default repairs for damaged resume text, applied in this order: a mis-decoded
# replacement character, then '???' between line feeds, between spaces, between
# tags, and finally any remaining '???' read as an apostrophe.
RESUME_REPAIRS = [
    ("ï¿½", "&#009"),
    ("\n???\n", "&horbar;"),
    (" ??? ", "&horbar;"),
    (">???<", ">&horbar;<"),
    ("???", "'"),
]
