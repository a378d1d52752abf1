"""Text, URL, place and date expressions on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rehome.functions.dates import duration_text, format_style, ordinal_to_date, parse_compact_timestamp, period_bounds
from rehome.functions.paths import split_path
from rehome.functions.text import (RESUME_REPAIRS, mask_non_letters, normalize_places, quote_places, replace_all,
                                   text_after_marker, url_param)


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first()["out"]


# place strings.
@pytest.mark.parametrize("town,quoted", [
    ("Houghton (Shreveport, Dallas)", '"Houghton""Shreveport""Dallas"'),
    ("Test, Town", '"Test""Town"'),
    ("Town1", '"Town1"'),
    ("A, B, C", '"A""B, C"'),
    ("  A ", '"A"'),
    ("A (B) x, C)", '"A""B) x""C"'),
    ("A (B C)", '"A (B C)"'),
])
def test_quote_places(spark, town, quoted):
    assert _one(spark, quote_places("v"), town) == quoted


@pytest.mark.parametrize("town,flat", [
    ("Wakefield", "Wakefield"),
    ("Seaport (Boston)", "Seaport, Boston"),
    ("Weatherford (Fort Worth/Boston), Dallas", "Weatherford, Fort Worth, Boston, Dallas"),
    ("Houghton (Shreveport, Dallas, town2,town3)", "Houghton, Shreveport, Dallas, town2, town3"),
    ("Wakefield (town1,town2,town3,town4,town5),town6,(town7,town8),town9",
     "Wakefield, town1, town2, town3, town4, town5, town6, , town7, town8, town9"),
    ("A (B/C), D", "A, B, C, D"),
])
def test_normalize_places(spark, town, flat):
    assert _one(spark, normalize_places("v"), town) == flat


# text cleanup.
def test_mask_non_letters(spark):
    assert _one(spark, mask_non_letters("v"), "Lee Ann14.pdf") == "Lee Ann   pdf"


def test_split_path(spark):
    parts = split_path("v", "\\")
    df = spark.createDataFrame([("C:\\in\\cv.final.pdf",), ("noslash",), ("C:\\x\\nodot",)], "v string")
    rows = df.select(*[parts[k].alias(k) for k in ("folder", "name", "stem", "ext")]).collect()
    assert [tuple(r) for r in rows] == [("C:\\in", "cv.final.pdf", "cv", "pdf"), ("", "noslash", "noslash", ""),
                                        ("C:\\x", "nodot", "nodot", "")]


# Made-up signup links for the test.
@pytest.mark.parametrize("url,expected", [
    ("http://example.com/?pid=7&utm_source=s&utm=campaign=c&utm_term=t", ("7", "s", None, "t")),
    ("http://example.com/rapid", (None, None, None, None)),
    ("http://x.example/?rapid=1&PID=9&pid=3#top", ("9", None, None, None)),
    ("http://x.example/?utm_source=&utm_term={kw} a#frag", (None, "", None, "{kw} a")),
    (None, (None, None, None, None)),
])
def test_url_params(spark, url, expected):
    df = spark.createDataFrame([(url,)], "v string")
    row = df.select(*[url_param("v", k).alias(k) for k in ("pid", "utm_source", "utm_campaign", "utm_term")]).first()
    assert tuple(row) == expected


def test_misspelt_campaign_key(spark):
    url = "http://example.com/?pid=7&utm=campaign=c"
    assert _one(spark, url_param("v", "utm=campaign"), url) == "c"


@pytest.mark.parametrize("body,after", [
    ("Encoding: quoted-printableHello", "Hello"),
    ("No marker in this body", "No marker in this body"),
    ("x QUOTED-PRINTABLE\nline\nquoted-printable y", "\nline\nquoted-printable y"),
    (None, None),
])
def test_text_after_marker(spark, body, after):
    assert _one(spark, text_after_marker("v", "quoted-printable"), body) == after


def test_resume_repairs_in_order(spark):
    # Made-up damaged text for the test.
    text = "a\n???\nb ??? c>???<d???e ï¿½"
    assert _one(spark, replace_all("v", RESUME_REPAIRS), text) == "a&horbar;b&horbar;c>&horbar;<d'e &#009"


# dates.
def test_compact_timestamps(spark):
    df = spark.createDataFrame([("20140201134501",), ("2014x",), ("20140231000000",), (None,)], "v string")
    got = [r.out for r in df.select(parse_compact_timestamp("v").alias("out")).collect()]
    assert got == [dt.datetime(2014, 2, 1, 13, 45, 1), None, None, None]


@pytest.mark.parametrize("j,day", [
    (1996247, dt.date(1996, 9, 3)), (1997247, dt.date(1997, 9, 4)), (1996060, dt.date(1996, 2, 29)),
    (1997366, None), (1996001, dt.date(1996, 1, 1)), (1996366, dt.date(1996, 12, 31)), (1996000, None),
    (1996999, None), (0, None), (-5, None), (None, None),
])
def test_ordinal_dates(spark, j, day):
    assert _one(spark, ordinal_to_date("v"), j, "v int") == day


SAMPLE = dt.datetime(2012, 9, 14, 14, 58, 11, 847000)


@pytest.mark.parametrize("style,text", [
    (0, "Sep 14 2012  2:58PM"), (100, "Sep 14 2012  2:58PM"), (22, "09/14/12  2:58:11 PM"),
    (113, "14 Sep 2012 14:58:11:847"), (131, "28/10/1433  2:58:11:847PM"), (101, "09/14/2012"),
    (103, "14/09/2012"), (106, "14 Sep 2012"), (107, "Sep 14, 2012"), (112, "20120914"),
    (120, "2012-09-14 14:58:11"), (121, "2012-09-14 14:58:11.847"), (126, "2012-09-14T14:58:11.847"),
    (9, "Sep 14 2012  2:58:11:847PM"), (14, "14:58:11:847"), (23, "2012-09-14"), (12, "120914"),
])
def test_format_styles(spark, style, text):
    assert _one(spark, format_style("v", style), SAMPLE, "v timestamp_ntz") == text


def test_style_pads_day_and_hour(spark):
    t = dt.datetime(2013, 1, 5, 9, 7, 0, 999999)
    assert _one(spark, format_style("v", 0), t, "v timestamp_ntz") == "Jan  5 2013  9:07AM"
    assert _one(spark, format_style("v", 121), t, "v timestamp_ntz") == "2013-01-05 09:07:00.999"


def test_period_bounds_friday_and_sunday(spark):
    df = spark.createDataFrame([(SAMPLE,), (dt.datetime(2012, 9, 16, 8, 0),)], "v timestamp_ntz")
    b = period_bounds("v")
    rows = df.select(*[c.alias(n) for n, c in b.items()]).collect()
    fri, sun = rows
    assert fri.today == SAMPLE and fri.yesterday == dt.datetime(2012, 9, 13, 14, 58, 11, 847000)
    assert fri.this_week_start == dt.datetime(2012, 9, 10) and fri.this_week_end == dt.datetime(2012, 9, 16)
    assert fri.last_week_start == dt.datetime(2012, 9, 3) and fri.last_week_end == dt.datetime(2012, 9, 9)
    assert fri.this_month_start == dt.datetime(2012, 9, 1)
    assert fri.this_month_end == dt.datetime(2012, 9, 30, 23, 59, 59, 997000)
    assert fri.last_month_start == dt.datetime(2012, 8, 1)
    assert fri.last_month_end == dt.datetime(2012, 8, 31, 23, 59, 59, 997000)
    assert fri.this_year_start == dt.datetime(2012, 1, 1)
    assert fri.this_year_end == dt.datetime(2012, 12, 31, 23, 59, 59, 997000)
    assert fri.last_year_start == dt.datetime(2011, 1, 1)
    assert fri.last_year_end == dt.datetime(2011, 12, 31, 23, 59, 59, 997000)
    assert sun.this_week_start == dt.datetime(2012, 9, 17)


@pytest.mark.parametrize("ms,text", [(0, "00:00:00.000"), (129_600_000, "36:00:00.000"),
                                     (3_723_004, "01:02:03.004"), (360_000_000_001, "100000:00:00.001")])
def test_duration_text_never_wraps(spark, ms, text):
    assert _one(spark, duration_text(F.col("v")), ms, "v long") == text


def test_dataframe_cleanups(spark):
    from rehome.operators import cleanup

    df = spark.createDataFrame([("A (B/C),(D)", "C:\\x\\a.b.txt", "20140201134501", 1996060, "Lee Ann14.pdf")],
                               "city string, p string, c string, j int, n string")
    row = (cleanup.normalize_places(df, "city", drop_empty=True)
           .transform(lambda d: cleanup.parse_paths(d, "p", prefix="p_"))
           .transform(lambda d: cleanup.parse_compact_timestamps(d, ["c"]))
           .transform(lambda d: cleanup.parse_ordinal_dates(d, ["j"]))
           .transform(lambda d: cleanup.mask_non_letters(d, ["n"]))).first()
    assert row.places == "A, B, C, D"
    assert (row.p_folder, row.p_name, row.p_stem, row.p_ext) == ("C:\\x", "a.b.txt", "a", "txt")
    assert row.c == dt.datetime(2014, 2, 1, 13, 45, 1) and row.j == dt.date(1996, 2, 29)
    assert row.n == "Lee Ann   pdf"
