"""Jobs over reservations and hotel properties: arrivals, loads, stays and booking dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehome.functions.dates import ordinal_to_date
from rehome.operators.cleanup import add_period_bounds, format_dates
from rehome.operators.joins import find_unused, usage_by_member
from rehome.operators.windows import longest_running, rank_with_share
from rehome.sources.keyed import KeyedTable
from rehome.sources.tables import new_version, read_input, save_table, work_path

DUE_AS_OF = "2014-07-14 15:20:00"
# Confirmation numbers shown to guests are the reservation number minus this offset.
CONFIRMATION_OFFSET = 300_000_000
MAP_LINK_PREFIX = "maps.example/place/"
CONTACT_FIELDS = ["contact_id", "prof_title", "first_name", "last_name", "primary_email_address", "gsp_yn",
                  "rc_owner_yn", "gender_code"]


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def due_properties(hotels: DataFrame, as_of: str) -> DataFrame:
    """Distinct properties with a hotel row whose check-in message hour is ``as_of``'s hour."""
    label = F.date_format(_ts(as_of), "h:00 a")
    return hotels.where(F.col("checkin_hour") == label).select("property_id").distinct()


def due_arrivals(reservations: DataFrame, contacts: DataFrame, hotels: DataFrame, as_of: str) -> DataFrame:
    """Guests arriving the day after ``as_of`` at properties due this hour, one row per distinct output.

    Stays whose link and detail were added in different years are skipped.
    Each due property is taken once (a semi join on the distinct due ids),
    then joined to every hotel row of the property.
    """
    due = due_properties(hotels, as_of)
    tomorrow = F.date_add(F.to_date(_ts(as_of)), 1)
    stays = (
        reservations.where((F.to_date("reserve_begin_date") == tomorrow)
                           & (F.year("link_add_date") == F.year("detail_add_date")))
        .join(due, "property_id", "left_semi")
        .select("contact_id", "property_id", "resv_no", "reserve_begin_date", "departure_date")
    )
    guests = contacts.select(*CONTACT_FIELDS)
    props = hotels.select("property_id", "hotel_code", "property_name", "address_line1", "address_line2",
                          "address_line3", F.col("phone_number").alias("hotel_phone"))
    joined = stays.join(guests, "contact_id", "inner").join(props, "property_id", "inner")
    return joined.select(
        *CONTACT_FIELDS,
        F.date_format("reserve_begin_date", "MM/dd/yyyy").alias("arrival_date"),
        (F.col("resv_no").try_cast("bigint") - CONFIRMATION_OFFSET).alias("confirmation_number"),
        F.date_format("departure_date", "MM/dd/yyyy").alias("departure_date"),
        "property_id", "hotel_code", "property_name", "address_line1",
        F.concat(F.col("address_line2"), F.lit(", "), F.col("address_line3")).alias("address_line2"),
        F.col("hotel_phone").alias("phone_number"),
        F.concat(F.lit(MAP_LINK_PREFIX), F.col("property_name")).alias("map_link"),
    ).distinct()


def extract_due_arrivals(spark: SparkSession, data_dir: str, as_of: str = DUE_AS_OF) -> DataFrame:
    """The hourly arrivals extract, written over the extraction table, with its per-property log."""
    res = read_input(spark, data_dir, "reservations")
    contacts = read_input(spark, data_dir, "contacts")
    hotels = read_input(spark, data_dir, "hotels")
    extract = save_table(due_arrivals(res, contacts, hotels, as_of), "due_arrivals")
    save_table(_arrival_counts(extract, hotels, as_of), "due_arrivals_log")
    return extract


def _arrival_counts(extract: DataFrame, hotels: DataFrame, as_of: str) -> DataFrame:
    per = extract.groupBy("property_id").agg(F.count(F.lit(1)).cast("long").alias("guests"))
    return due_properties(hotels, as_of).join(per, "property_id", "left").select(
        "property_id", F.coalesce(F.col("guests"), F.lit(0).cast("long")).alias("guests"))


def arrivals_per_property(spark: SparkSession, data_dir: str, as_of: str = DUE_AS_OF) -> DataFrame:
    """Guest rows extracted for each property due this hour (0 when none)."""
    res = read_input(spark, data_dir, "reservations")
    contacts = read_input(spark, data_dir, "contacts")
    hotels = read_input(spark, data_dir, "hotels")
    return _arrival_counts(due_arrivals(res, contacts, hotels, as_of), hotels, as_of)


RESERVATION_KEY = ["resv_no", "contact_id"]
RESERVATION_ORDER = ["link_add_date", "detail_add_date", "booked_julian", "resv_status", "property_id",
                     "reserve_begin_date", "departure_date"]


def append_new_reservations(spark: SparkSession, data_dir: str, mode: str = "skip") -> DataFrame:
    """Reservation links appended to a table unique on (resv_no, contact_id).

    The target starts empty. In skip mode one row per key is stored (earliest
    link, then detail, then booking date, ...); in strict mode a repeated key
    raises ``DuplicateKeyError`` and nothing is written.
    """
    incoming = read_input(spark, data_dir, "reservations")
    links = KeyedTable(spark, work_path(spark, "keyed", "reservation_links", new_version()), incoming.schema, RESERVATION_KEY)
    links.append(incoming, [F.col(c) for c in RESERVATION_ORDER], on_duplicate=mode)
    return links.read()


def property_stay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties ranked by total stay nights, with each one's exact percentage of all nights."""
    res = read_input(spark, data_dir, "reservations").where(F.col("departure_date").isNotNull())
    nights = F.datediff(F.to_date("departure_date"), F.to_date("reserve_begin_date")).cast("long")
    ranked = rank_with_share(res, "property_id", nights, total_col="total_nights", rank_col="stay_rank")
    return ranked.select("property_id", "total_nights", "stay_rank", "pct")


def _in_scope(res: DataFrame, first: str, next_start: str) -> DataFrame:
    return res.where((F.col("resv_status") != "CANCELLED")
                     & (F.col("reserve_begin_date") >= _ts(first)) & (F.col("reserve_begin_date") < _ts(next_start)))


def properties_without_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Properties with no uncancelled arrival in December 2015."""
    hotels = read_input(spark, data_dir, "hotels")
    scope = _in_scope(read_input(spark, data_dir, "reservations"), "2015-12-01 00:00:00", "2016-01-01 00:00:00")
    props = hotels.groupBy("property_id").agg(F.min("property_name").alias("property_name"))
    return find_unused(props, scope, ["property_id"])


def property_usage_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property's 2015 stay and guest counts repeated for every hotel code it is known by."""
    hotels = read_input(spark, data_dir, "hotels").select("property_id", "hotel_code").distinct()
    scope = _in_scope(read_input(spark, data_dir, "reservations"), "2015-01-01 00:00:00", "2016-01-01 00:00:00")
    out = usage_by_member(scope, hotels, "property_id", {
        "stays": F.count(F.lit(1)).cast("long"),
        "guests": F.count_distinct("contact_id").cast("long"),
    })
    return out.select("property_id", "hotel_code", "stays", "guests")


def parse_booking_julian(spark: SparkSession, data_dir: str) -> DataFrame:
    """``YYYYDDD`` booking dates converted to calendar dates; invalid days give NULL."""
    res = read_input(spark, data_dir, "reservations")
    return res.select("resv_no", "booked_julian", ordinal_to_date("booked_julian").alias("booked_date"))


BOOKING_STYLES = [101, 103, 106, 112, 120, 121, 0]


def format_booking_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct booking detail time rendered in the legacy numbered export styles."""
    times = read_input(spark, data_dir, "reservations").select("detail_add_date").distinct()
    return format_dates(times, "detail_add_date", BOOKING_STYLES)


def booking_period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen reporting anchors for each distinct booking detail time."""
    times = read_input(spark, data_dir, "reservations").select("detail_add_date").distinct()
    return add_period_bounds(times, "detail_add_date")


OPEN_AS_OF = "2015-06-30 12:00:00"


def longest_open_stays(spark: SparkSession, data_dir: str, as_of: str = OPEN_AS_OF) -> DataFrame:
    """Stays still open at ``as_of`` with their age in ms and as ``H:mm:ss.SSS``, longest first."""
    at = _ts(as_of)
    open_now = ((F.col("resv_status") == "RESERVED") & (F.col("reserve_begin_date") <= at)
                & (F.col("departure_date").isNull() | (F.col("departure_date") > at)))
    res = read_input(spark, data_dir, "reservations")
    aged = longest_running(res, "reserve_begin_date", as_of, open_now,
                           [F.col("age_ms").desc(), F.col("resv_no"), F.col("contact_id")])
    return aged.select("resv_no", "contact_id", "property_id", "age_ms", "age_text")


SKIP_FIRST = "2014-07-01"
SKIP_LAST = "2014-07-31"
SKIP_AS_OF = "2015-01-01 00:00:00"
SKIP_SOURCE = "MIGRATION"


def fill_skip_days(target: DataFrame, first: str = SKIP_FIRST, last: str = SKIP_LAST, as_of: str = SKIP_AS_OF,
                   source: str = SKIP_SOURCE) -> DataFrame:
    """New state of a campaign skip-day calendar with every missing day of ``first..last`` added.

    ``target`` holds one ``skip_date`` column. Added days carry ``as_of`` and
    ``source`` in the audit columns; existing days keep NULL audit values.
    """
    from rehome.operators.updates import fill_calendar

    at = F.lit(as_of).cast("timestamp_ntz")
    audit = {"add_date": at, "source": F.lit(source), "update_date": at, "update_source": F.lit(source)}
    new_state = fill_calendar(target.select("skip_date"), "skip_date", first, last, audit)
    return save_table(new_state.select("skip_date", "is_new", "add_date", "source", "update_date", "update_source"),
                      "campaign_skip_days")


# ----------------------------------------------------------------------------
# The result of each job stated as SQL (DuckDB dialect, tables registered as views
# under their names); the tests run both and compare.

_DUE_ARRIVALS_SQL = """
    SELECT DISTINCT c.contact_id, c.prof_title, c.first_name, c.last_name, c.primary_email_address, c.gsp_yn,
           c.rc_owner_yn, c.gender_code,
           strftime(r.reserve_begin_date, '%m/%d/%Y') AS arrival_date,
           CAST(r.resv_no AS BIGINT) - 300000000 AS confirmation_number,
           strftime(r.departure_date, '%m/%d/%Y') AS departure_date,
           r.property_id, h.hotel_code, h.property_name, h.address_line1,
           h.address_line2 || ', ' || h.address_line3 AS address_line2,
           h.phone_number, 'maps.example/place/' || h.property_name AS map_link
    FROM reservations r
    JOIN contacts c ON r.contact_id = c.contact_id
    JOIN hotels h ON r.property_id = h.property_id
    WHERE r.property_id IN (SELECT property_id FROM hotels WHERE checkin_hour = '3:00 PM')
      AND CAST(r.reserve_begin_date AS DATE) = DATE '2014-07-15'
      AND year(r.link_add_date) = year(r.detail_add_date)"""

EXTRACT_DUE_ARRIVALS_SQL = _DUE_ARRIVALS_SQL

ARRIVALS_PER_PROPERTY_SQL = f"""
WITH extract AS ({_DUE_ARRIVALS_SQL})
SELECT d.property_id, count(e.property_id) AS guests
FROM (SELECT DISTINCT property_id FROM hotels WHERE checkin_hour = '3:00 PM') d
LEFT JOIN extract e ON d.property_id = e.property_id
GROUP BY d.property_id
"""

APPEND_NEW_RESERVATIONS_SQL = """
SELECT resv_no, contact_id, property_id, link_add_date, detail_add_date, reserve_begin_date, departure_date,
       booked_julian, resv_status FROM (
    SELECT *, row_number() OVER (PARTITION BY resv_no, contact_id
        ORDER BY link_add_date ASC NULLS FIRST, detail_add_date ASC NULLS FIRST, booked_julian ASC NULLS FIRST,
                 resv_status ASC NULLS FIRST, property_id ASC NULLS FIRST, reserve_begin_date ASC NULLS FIRST,
                 departure_date ASC NULLS FIRST) AS rn
    FROM reservations)
WHERE rn = 1
"""

FILL_SKIP_CALENDAR_SQL = """
WITH target AS (SELECT DISTINCT CAST(reserve_begin_date AS DATE) AS skip_date FROM reservations
                WHERE resv_status = 'NO SHOW'),
days AS (SELECT CAST(d AS DATE) AS skip_date
         FROM generate_series(DATE '2014-07-01', DATE '2014-07-31', INTERVAL 1 DAY) t(d))
SELECT skip_date, false AS is_new, CAST(NULL AS TIMESTAMP) AS add_date, CAST(NULL AS VARCHAR) AS source,
       CAST(NULL AS TIMESTAMP) AS update_date, CAST(NULL AS VARCHAR) AS update_source FROM target
UNION ALL
SELECT skip_date, true, TIMESTAMP '2015-01-01 00:00:00', 'MIGRATION', TIMESTAMP '2015-01-01 00:00:00', 'MIGRATION'
FROM days WHERE skip_date NOT IN (SELECT skip_date FROM target WHERE skip_date IS NOT NULL)
"""

PROPERTY_STAY_SHARE_SQL = """
WITH totals AS (
    SELECT property_id,
           CAST(sum(date_diff('day', CAST(reserve_begin_date AS DATE), CAST(departure_date AS DATE))) AS BIGINT)
               AS total_nights
    FROM reservations WHERE departure_date IS NOT NULL GROUP BY property_id),
g AS (SELECT sum(total_nights) AS grand FROM totals)
SELECT property_id, total_nights,
       CAST(row_number() OVER (ORDER BY total_nights DESC, property_id ASC) AS INTEGER) AS stay_rank,
       CAST(CAST(floor((total_nights * 20000 + grand) / (2 * grand)) AS DECIMAL(20, 0)) / 100 AS DECIMAL(5, 2)) AS pct
FROM totals, g
"""

PROPERTIES_WITHOUT_STAYS_SQL = """
SELECT property_id, min(property_name) AS property_name FROM hotels
WHERE property_id NOT IN (
    SELECT property_id FROM reservations
    WHERE resv_status <> 'CANCELLED' AND reserve_begin_date >= TIMESTAMP '2015-12-01'
      AND reserve_begin_date < TIMESTAMP '2016-01-01')
GROUP BY property_id
"""

PROPERTY_USAGE_BY_CODE_SQL = """
WITH scope AS (
    SELECT property_id, count(*) AS stays, count(DISTINCT contact_id) AS guests FROM reservations
    WHERE resv_status <> 'CANCELLED' AND reserve_begin_date >= TIMESTAMP '2015-01-01'
      AND reserve_begin_date < TIMESTAMP '2016-01-01'
    GROUP BY property_id)
SELECT h.property_id, h.hotel_code, s.stays, s.guests
FROM (SELECT DISTINCT property_id, hotel_code FROM hotels) h JOIN scope s ON h.property_id = s.property_id
"""

PARSE_BOOKING_JULIAN_SQL = """
SELECT resv_no, booked_julian,
       CASE WHEN booked_julian > 0 AND booked_julian % 1000 >= 1 AND booked_julian // 1000 >= 1
                 AND booked_julian // 1000 <= 9999
                 AND booked_julian % 1000 <= CASE WHEN ((booked_julian // 1000) % 4 = 0
                                                        AND (booked_julian // 1000) % 100 <> 0)
                                                       OR (booked_julian // 1000) % 400 = 0 THEN 366 ELSE 365 END
            THEN CAST(make_date(CAST(booked_julian // 1000 AS BIGINT), 1, 1)
                      + CAST(booked_julian % 1000 - 1 AS INTEGER) AS DATE) END AS booked_date
FROM reservations
"""

_STYLE_0 = """
    strftime(t, '%b') || ' ' || lpad(CAST(day(t) AS VARCHAR), 2, ' ') || ' ' || strftime(t, '%Y') || ' ' ||
    lpad(CAST(CASE WHEN hour(t) % 12 = 0 THEN 12 ELSE hour(t) % 12 END AS VARCHAR), 2, ' ') || ':' ||
    strftime(t, '%M') || CASE WHEN hour(t) < 12 THEN 'AM' ELSE 'PM' END"""

FORMAT_BOOKING_DATES_SQL = f"""
SELECT t AS detail_add_date,
       strftime(t, '%m/%d/%Y') AS style_101, strftime(t, '%d/%m/%Y') AS style_103,
       strftime(t, '%d %b %Y') AS style_106, strftime(t, '%Y%m%d') AS style_112,
       strftime(t, '%Y-%m-%d %H:%M:%S') AS style_120,
       strftime(t, '%Y-%m-%d %H:%M:%S') || '.' || lpad(CAST(CAST(floor(microsecond(t) / 1000) AS INTEGER) % 1000 AS VARCHAR), 3, '0') AS style_121,
       {_STYLE_0} AS style_0
FROM (SELECT DISTINCT detail_add_date AS t FROM reservations)
"""

BOOKING_PERIOD_BOUNDS_SQL = """
SELECT t AS detail_add_date, t AS today, t - INTERVAL 1 DAY AS yesterday,
       CAST(wk AS TIMESTAMP) AS this_week_start, CAST(wk + INTERVAL 6 DAY AS TIMESTAMP) AS this_week_end,
       CAST(wk - INTERVAL 7 DAY AS TIMESTAMP) AS last_week_start, CAST(wk - INTERVAL 1 DAY AS TIMESTAMP) AS last_week_end,
       CAST(mo AS TIMESTAMP) AS this_month_start,
       CAST(mo + INTERVAL 1 MONTH AS TIMESTAMP) - INTERVAL 3 MILLISECOND AS this_month_end,
       CAST(mo - INTERVAL 1 MONTH AS TIMESTAMP) AS last_month_start,
       CAST(mo AS TIMESTAMP) - INTERVAL 3 MILLISECOND AS last_month_end,
       CAST(yr AS TIMESTAMP) AS this_year_start,
       CAST(yr + INTERVAL 1 YEAR AS TIMESTAMP) - INTERVAL 3 MILLISECOND AS this_year_end,
       CAST(yr - INTERVAL 1 YEAR AS TIMESTAMP) AS last_year_start,
       CAST(yr AS TIMESTAMP) - INTERVAL 3 MILLISECOND AS last_year_end
FROM (SELECT t, CAST(date_trunc('week', CAST(t AS DATE) + INTERVAL 1 DAY) AS DATE) AS wk,
             CAST(date_trunc('month', t) AS DATE) AS mo, CAST(date_trunc('year', t) AS DATE) AS yr
      FROM (SELECT DISTINCT detail_add_date AS t FROM reservations))
"""

LONGEST_OPEN_STAYS_SQL = """
SELECT resv_no, contact_id, property_id, age_ms,
       printf('%02d:%02d:%02d.%03d', age_ms // 3600000, (age_ms % 3600000) // 60000, (age_ms % 60000) // 1000,
              age_ms % 1000) AS age_text
FROM (SELECT resv_no, contact_id, property_id,
             date_diff('millisecond', reserve_begin_date, TIMESTAMP '2015-06-30 12:00:00') AS age_ms
      FROM reservations
      WHERE resv_status = 'RESERVED' AND reserve_begin_date <= TIMESTAMP '2015-06-30 12:00:00'
        AND (departure_date IS NULL OR departure_date > TIMESTAMP '2015-06-30 12:00:00'))
"""
