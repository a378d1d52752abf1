"""Date and time expressions for legacy formats.

* Compact ``yyyyMMddHHmmss`` strings and ``YYYYDDD`` ordinal ("Julian") dates.
* The numbered export styles of the old system (``style_101`` and friends).
* Reporting anchors: this and last week, month and year.
* Durations written as ``H:mm:ss.SSS`` with hours that never wrap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rehome.functions.text import col_of


def parse_compact_timestamp(c: str | Column) -> Column:
    """``yyyyMMddHHmmss`` text to ``timestamp_ntz``; anything else gives NULL."""
    written = F.regexp_replace(col_of(c), "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3 $4:$5:$6")
    return F.when(col_of(c).rlike(r"^[0-9]{14}\z"), written.try_cast("timestamp_ntz"))


def wall_clock_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz`` as written, whatever the session's time zone."""
    c = col_of(c)
    days = F.unix_date(c.cast("date")).cast("long")
    seconds = (days * 24 + F.hour(c)) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def ordinal_to_date(c: str | Column) -> Column:
    """``YYYYDDD`` integer to the day-th day of the year; a bad day gives NULL.

    Leap years are counted, and a day outside the year never rolls into the
    next one.
    """
    j = col_of(c).cast("int")
    year = F.floor(j / 1000).cast("int")
    day = (j % 1000).cast("int")
    candidate = F.date_add(F.make_date(year, F.lit(1), F.lit(1)), day - 1)
    valid = (j > 0) & (day >= 1) & (day <= 366) & (year >= 1)
    return F.when(valid, F.when(F.year(candidate) == year, candidate))


# Legacy numbered styles that map onto one datetime pattern each.
STYLE_PATTERNS = {
    1: "MM/dd/yy", 101: "MM/dd/yyyy",
    2: "yy.MM.dd", 102: "yyyy.MM.dd",
    3: "dd/MM/yy", 103: "dd/MM/yyyy",
    4: "dd.MM.yy", 104: "dd.MM.yyyy",
    5: "dd-MM-yy", 105: "dd-MM-yyyy",
    6: "dd MMM yy", 106: "dd MMM yyyy",
    7: "MMM dd, yy", 107: "MMM dd, yyyy",
    8: "HH:mm:ss", 24: "HH:mm:ss", 108: "HH:mm:ss",
    10: "MM-dd-yy", 110: "MM-dd-yyyy",
    11: "yy/MM/dd", 111: "yyyy/MM/dd",
    12: "yyMMdd", 112: "yyyyMMdd",
    13: "dd MMM yyyy HH:mm:ss:SSS", 113: "dd MMM yyyy HH:mm:ss:SSS",
    14: "HH:mm:ss:SSS", 114: "HH:mm:ss:SSS",
    20: "yyyy-MM-dd HH:mm:ss", 120: "yyyy-MM-dd HH:mm:ss",
    21: "yyyy-MM-dd HH:mm:ss.SSS", 25: "yyyy-MM-dd HH:mm:ss.SSS", 121: "yyyy-MM-dd HH:mm:ss.SSS",
    23: "yyyy-MM-dd",
    126: "yyyy-MM-dd'T'HH:mm:ss.SSS", 127: "yyyy-MM-dd'T'HH:mm:ss.SSS",
}

# English month abbreviations used by the text styles, fixed whatever the locale.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _month_abbr(ts: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.month(ts))


def _space2(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, " ")


def _hour12(ts: Column) -> Column:
    h = F.hour(ts) % 12
    return F.when(h == 0, F.lit(12)).otherwise(h)


def _ampm(ts: Column) -> Column:
    return F.when(F.hour(ts) < 12, F.lit("AM")).otherwise(F.lit("PM"))


def format_style(c: str | Column, style: int) -> Column:
    """Render a timestamp in a numbered legacy style; fractions are truncated."""
    ts = col_of(c)
    if style in (0, 100):
        return F.concat(
            _month_abbr(ts), F.lit(" "), _space2(F.dayofmonth(ts)), F.lit(" "),
            F.date_format(ts, "yyyy"), F.lit(" "), _space2(_hour12(ts)), F.lit(":"),
            F.date_format(ts, "mm"), _ampm(ts),
        )
    if style in (9, 109):
        return F.concat(
            _month_abbr(ts), F.lit(" "), _space2(F.dayofmonth(ts)), F.lit(" "),
            F.date_format(ts, "yyyy"), F.lit(" "), _space2(_hour12(ts)), F.lit(":"),
            F.date_format(ts, "mm:ss:SSS"), _ampm(ts),
        )
    if style == 22:
        return F.concat(
            F.date_format(ts, "MM/dd/yy"), F.lit(" "), _space2(_hour12(ts)), F.lit(":"),
            F.date_format(ts, "mm:ss"), F.lit(" "), _ampm(ts),
        )
    if style == 131:
        return F.concat(_hijri_date(ts), F.lit(" "), _space2(_hour12(ts)), F.lit(":"),
                        F.date_format(ts, "mm:ss:SSS"), _ampm(ts))
    pattern = STYLE_PATTERNS[style]
    if "MMM" in pattern:
        # Month names come from a fixed English list, not the JVM locale.
        head, _, tail = pattern.partition("MMM")
        parts = []
        if head:
            parts.append(F.date_format(ts, head))
        parts.append(_month_abbr(ts))
        if tail:
            parts.append(F.date_format(ts, tail))
        return F.concat(*parts)
    return F.date_format(ts, pattern)


def _hijri_date(ts: Column) -> Column:
    """Tabular Islamic calendar date as ``dd/MM/yyyy`` (the legacy style 131 date)."""
    n = F.unix_date(F.to_date(ts)) + F.lit(492149)
    y = F.floor((n * 30 + 10646) / 10631)
    r = n - (y - 1) * 354 - F.floor((y * 11 + 3) / 30)
    m = F.least(F.lit(12), F.floor((r * 11 + 330) / 325))
    d = r - (m - 1) * 29 - F.floor(m / 2) + 1
    return F.concat(
        F.lpad(d.cast("int").cast("string"), 2, "0"), F.lit("/"),
        F.lpad(m.cast("int").cast("string"), 2, "0"), F.lit("/"),
        y.cast("int").cast("string"),
    )


# Last instant that the legacy reports give a month or a year: 23:59:59.997.
_END_OF_DAY_US = (23 * 3600 + 59 * 60 + 59) * 1_000_000 + 997_000


def _at_midnight(d: Column) -> Column:
    return d.cast("timestamp_ntz")


def _end_of(d: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.lit(_END_OF_DAY_US), d.cast("timestamp_ntz"))


def period_bounds(c: str | Column) -> dict[str, Column]:
    """Fourteen reporting anchors for a timestamp.

    Weeks start on Monday, but a Sunday belongs to the week that starts the next
    day. Week ends are midnight six days after the start; month and year ends
    are the last day at 23:59:59.997.
    """
    ts = col_of(c)
    day = F.to_date(ts)
    week = F.date_trunc("week", F.date_add(day, 1).cast("timestamp_ntz")).cast("date")
    month = F.trunc(day, "month")
    year = F.trunc(day, "year")
    last_month = F.add_months(month, -1)
    last_year = F.add_months(year, -12)
    return {
        "today": ts,
        "yesterday": F.timestamp_add("DAY", F.lit(-1), ts),
        "this_week_start": _at_midnight(week),
        "this_week_end": _at_midnight(F.date_add(week, 6)),
        "last_week_start": _at_midnight(F.date_add(week, -7)),
        "last_week_end": _at_midnight(F.date_add(week, -1)),
        "this_month_start": _at_midnight(month),
        "this_month_end": _end_of(F.last_day(day)),
        "last_month_start": _at_midnight(last_month),
        "last_month_end": _end_of(F.last_day(last_month)),
        "this_year_start": _at_midnight(year),
        "this_year_end": _end_of(F.date_add(F.add_months(year, 12), -1)),
        "last_year_start": _at_midnight(last_year),
        "last_year_end": _end_of(F.date_add(year, -1)),
    }


def duration_text(ms: str | Column) -> Column:
    """Milliseconds as ``H:mm:ss.SSS`` with at least two hour digits, never wrapped."""
    ms = col_of(ms).cast("long")
    return F.format_string(
        "%02d:%02d:%02d.%03d",
        F.floor(ms / 3_600_000).cast("long"),
        F.floor((ms % 3_600_000) / 60_000).cast("long"),
        F.floor((ms % 60_000) / 1000).cast("long"),
        (ms % 1000).cast("long"),
    )
