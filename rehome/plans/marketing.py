"""Jobs over the hospitality marketing system: contacts, scores and consent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehome.functions.text import fold
from rehome.operators import cleanup
from rehome.operators.aggregates import concat_column, group_concat, latest_activity
from rehome.operators.filters import add_missing_columns, name_columns
from rehome.operators.pivots import latest_household_scores, pivot_named, pivot_ordinal, pivot_two_slots
from rehome.operators.updates import insert_missing_keys
from rehome.operators.windows import keep_first
from rehome.sources.delimited import export_delimited, TSV_UTF8, UTF16_BULK
from rehome.sources.tables import read_input, save_table, write_clustered

# Query keys pulled out of signup links, with the misspelt campaign key that
# older links carry.
AD_PARAMS = {"ad_pid": "pid", "utm_source": "utm_source", "utm_campaign": "utm_campaign", "utm_term": "utm_term"}
CAMPAIGN_ALIAS = "utm=campaign"


def extract_url_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad id and campaign-tracking parameters of each contact's signup link, as columns."""
    contacts = read_input(spark, data_dir, "contacts").select("contact_id", "signup_url")
    out = cleanup.extract_url_params(contacts, "signup_url", AD_PARAMS, {"utm_campaign": [CAMPAIGN_ALIAS]})
    return out.select("contact_id", *AD_PARAMS)


def quote_contact_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact place strings turned into adjacent double-quoted parts."""
    contacts = read_input(spark, data_dir, "contacts").where(F.col("city").isNotNull())
    return cleanup.quote_places(contacts, "city").select("contact_id", "places")


def normalize_contact_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact place strings flattened into a comma-and-space list."""
    contacts = read_input(spark, data_dir, "contacts").where(F.col("city").isNotNull())
    return cleanup.normalize_places(contacts, "city").select("contact_id", "places")


def _household_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "contacts").where(
        F.col("address_id").isNotNull() & F.col("phone_number").isNotNull()
    ).select("address_id", "contact_id", "phone_number")


def household_phone_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``, ``-separated string of phone numbers per household address."""
    phones = _household_phones(spark, data_dir)
    return group_concat(phones, ["address_id"], "phone_number", ", ",
                        order_by=[F.col("phone_number"), F.col("contact_id")], out="phone_numbers")


def household_phone_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each household's sorted phone numbers spread over ``Col1..ColN``.

    N is the largest number of phones at one address, found with one small
    aggregate job; slots past an address's own count are NULL.
    """
    phones = _household_phones(spark, data_dir)
    return pivot_ordinal(phones, ["address_id"], "phone_number", order_by=[F.col("phone_number"), F.col("contact_id")])


def household_phone_two_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two phone slots per household: the smallest number, then the largest of the rest or ``'0'``."""
    phones = _household_phones(spark, data_dir)
    return pivot_two_slots(phones, ["address_id"], "phone_number", fill="0", names=("phone_1", "phone_2"))


def latest_household_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest created/modified date per household and brand, ignoring the placeholder contact."""
    contacts = read_input(spark, data_dir, "contacts").where(
        (F.col("contact_id") != 0) & F.col("address_id").isNotNull())
    return latest_activity(contacts, ["address_id", "brand"], ["created_date", "modified_date", "obj_modified_date"])


def export_contacts_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts exported as tab-separated UTF-8 with a header; returns the export read back."""
    contacts = read_input(spark, data_dir, "contacts")
    return export_delimited(contacts, "contacts_tsv", TSV_UTF8)


def export_contacts_utf16(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts exported as UTF-16LE text without header or byte-order mark; read back."""
    contacts = read_input(spark, data_dir, "contacts")
    return export_delimited(contacts, "contacts_utf16", UTF16_BULK)


def latest_score_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest model score per household address and model, written as the staging table.

    Scores are first reduced to the best row per (contact, model) - a partial
    aggregate that collapses the placeholder contact's many rows before any
    shuffle - and only then joined to contacts and reduced per address.
    Ties go to the smaller rank (NULL last), then the smaller contact id.
    """
    scores = read_input(spark, data_dir, "model_scores")
    contacts = read_input(spark, data_dir, "contacts")
    return save_table(latest_household_scores(scores, contacts), "latest_address_scores")


def address_score_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per household address and one column per model, holding the latest rank.

    Built on the staged latest score per (address, model). The wide table is
    written as a table, and which column belongs to which model as
    ``address_score_pivot_columns``; models whose names differ only in case have
    a column each.
    """
    staged = latest_score_per_address(spark, data_dir)
    names = name_columns(staged, "model_name", taken=["address_id"])
    save_names(spark, names, "address_score_pivot_columns")
    return save_table(pivot_named(staged, ["address_id"], "model_name", "rank", names), "address_score_pivot")


def save_names(spark: SparkSession, names: dict[str, str], table: str) -> None:
    """Write which column stands for which model."""
    save_table(spark.createDataFrame(list(names.items()), "model_name string, column_name string"), table)


# The score view as it was first stored: its models, and the last load that it covers.
STORED_MODELS = ["LAPSE_RISK", "LOYALTY_TIER", "RESPONSE_2013"]
STORED_UP_TO_LOAD = 12
NO_SCORE = " "


def stored_score_view(scores: DataFrame, contacts: DataFrame) -> DataFrame:
    """The household score view before its refresh: a row per scored address, a column per stored model."""
    early = scores.where(F.col("load_batch") <= STORED_UP_TO_LOAD)
    homes = contacts.where(F.col("address_id").isNotNull()).join(early.select("contact_id"), "contact_id", "left_semi")
    latest = latest_household_scores(early, contacts).where(F.col("model_name").isin(STORED_MODELS))
    ranks = latest.groupBy("address_id").pivot("model_name", STORED_MODELS).agg(F.max(F.col("rank").cast("string")))
    view = homes.select("address_id").distinct().join(ranks, "address_id", "left")
    return view.fillna(NO_SCORE, STORED_MODELS)


def refresh_score_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The household score view brought up to date, in long form.

    Missing addresses and models are added to the stored view with defaults,
    then every household's latest ranks are filled in. The wide view is written
    as table ``score_view``, its column for each model as ``score_view_columns``
    and the number of addresses added as ``score_view_added``.
    """
    scores, contacts = (read_input(spark, data_dir, t) for t in ("model_scores", "contacts"))
    stored = save_table(stored_score_view(scores, contacts), "score_view_stored")
    names = name_columns(scores, "model_name", {m: m for m in STORED_MODELS}, ["address_id", "address_is_new"])
    save_names(spark, names, "score_view_columns")
    defaults = {name: F.lit(NO_SCORE) for name in names.values()}
    view = insert_missing_keys(add_missing_columns(stored, names, NO_SCORE).withColumn("address_is_new", F.lit(False)),
                               contacts, "address_id", {**defaults, "address_is_new": F.lit(True)})
    latest = latest_household_scores(scores, contacts).withColumn("rank", F.col("rank").cast("string"))
    ranks = pivot_named(latest, ["address_id"], "model_name", "rank", names)
    wide = save_table(view.select("address_id", "address_is_new").join(ranks, "address_id", "left").fillna(
        NO_SCORE, list(names.values())), "score_view")
    save_table(wide.agg(F.count_if("address_is_new").alias("addresses_added")), "score_view_added")
    cells = F.array(*[F.struct(F.lit(model).alias("model_name"), F.col(f"`{name}`").alias("rank"),
                               (F.col("address_is_new") | F.lit(model not in STORED_MODELS)).alias("is_new"))
                      for model, name in names.items()])
    return wide.select("address_id", F.explode(cells).alias("c")).select("address_id", "c.*")


def model_name_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct model names as one bracket-quoted, comma-separated string."""
    scores = read_input(spark, data_dir, "model_scores")
    return concat_column(scores, "model_name", ",", distinct=True, quote=True, out="model_names")


def write_scores_clustered(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Scores rewritten bucketed and sorted by contact, with table and column statistics.

    The bucket count defaults to one bucket per 128 MB of input; pass
    ``buckets`` to match the partition count of the tables it will be joined
    with, so such joins need no shuffle of this side.
    """
    scores = read_input(spark, data_dir, "model_scores")
    return write_clustered(scores, "model_scores_clustered", ["contact_id"], buckets)


def dedupe_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact's earliest consent record per permission type, written as the new state."""
    perms = read_input(spark, data_dir, "contact_permissions")
    keyed = perms.withColumn("_type_key", fold("permission_type"))
    kept = keep_first(keyed, ["contact_id", "_type_key"],
                      [F.col("permission_date"), F.col("permission_type"), F.col("opt_in"), F.col("source")])
    return save_table(kept.select(*perms.columns), "contact_permissions_deduped")


def household_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One marketing profile per household, written as table ``household_profiles``.

    Permissions are reduced to one row per contact and stays to distinct ones
    per household before they are counted, so repeated rows change nothing.
    """
    contacts = read_input(spark, data_dir, "contacts").where((F.col("contact_id") != 0) & F.col("address_id").isNotNull())
    members = contacts.select("contact_id", "address_id")
    emails = read_input(spark, data_dir, "contact_permissions").where(fold("permission_type") == "email")
    # The greatest of these is the newest permission, of equally new ones one that refuses.
    newest = F.max(F.struct("permission_date", F.col("opt_in") != "Y"))
    willing = emails.groupBy("contact_id").agg(newest.alias("newest")).where(~F.col("newest.col2")).select("contact_id")
    consent = members.join(willing, "contact_id").groupBy("address_id").agg(F.count(F.lit(1)).alias("email_contacts"))
    stays = read_input(spark, data_dir, "reservations").where(F.col("resv_status") != "CANCELLED").select(
        "contact_id", "resv_no", "property_id").distinct().join(members, "contact_id")
    counted = stays.groupBy("address_id").agg(F.count_distinct("resv_no").alias("total_stays"),
                                              F.count_distinct("property_id").alias("prop_total"))
    phones = group_concat(contacts, ["address_id"], "phone_number", ", ", out="phone_numbers",
                          order_by=[F.col("phone_number"), F.col("contact_id")])
    activity = latest_activity(contacts, ["address_id"], ["created_date", "modified_date", "obj_modified_date"])
    profile = contacts.groupBy("address_id").agg(F.count(F.lit(1)).alias("contacts"))
    for part in (phones, activity, consent, counted):
        profile = profile.join(part, "address_id", "left")
    return save_table(profile.fillna(0, ["email_contacts", "total_stays", "prop_total"]).select(
        "address_id", "contacts", "phone_numbers", "latest_date", "email_contacts", "total_stays", "prop_total"),
        "household_profiles")


# ----------------------------------------------------------------------------
# The result of each job stated as SQL (DuckDB dialect, tables registered as views
# under their names); the tests run both and compare.

def _param_sql(key_regex: str) -> str:
    pattern = f"[?&](?i:{key_regex})=([^&#]*)"
    return f"CASE WHEN regexp_matches(signup_url, '{pattern}') THEN regexp_extract(signup_url, '{pattern}', 1) END"


EXTRACT_URL_PARAMS_SQL = f"""
SELECT contact_id,
       {_param_sql('pid')} AS ad_pid,
       {_param_sql('utm_source')} AS utm_source,
       coalesce({_param_sql('utm_campaign')}, {_param_sql('utm=campaign')}) AS utm_campaign,
       {_param_sql('utm_term')} AS utm_term
FROM contacts
"""

QUOTE_CONTACT_PLACES_SQL = r"""
SELECT contact_id,
       CASE WHEN regexp_matches(city, '(?s)^([^(]*)\(([^,]*),([^)]*)\)')
            THEN '"' || trim(regexp_extract(city, '(?s)^([^(]*)\(([^,]*),([^)]*)\)', 1), ' ') || '"' ||
                 '"' || trim(regexp_extract(city, '(?s)^([^(]*)\(([^,]*),([^)]*)\)', 2), ' ') || '"' ||
                 '"' || trim(regexp_extract(city, '(?s)^([^(]*)\(([^,]*),([^)]*)\)', 3), ' ') || '"'
            WHEN contains(city, ',')
            THEN '"' || trim(substr(city, 1, instr(city, ',') - 1), ' ') || '"' ||
                 '"' || trim(substr(city, instr(city, ',') + 1), ' ') || '"'
            ELSE '"' || trim(city, ' ') || '"' END AS places
FROM contacts WHERE city IS NOT NULL
"""

NORMALIZE_CONTACT_PLACES_SQL = """
SELECT contact_id,
       trim(replace(replace(replace(replace(replace(replace(city, '/', ','), '(', ','), ')', ''),
                                    ' ,', ','), ', ', ','), ',', ', '), ' ') AS places
FROM contacts WHERE city IS NOT NULL
"""

_PHONES = "SELECT * FROM contacts WHERE address_id IS NOT NULL AND phone_number IS NOT NULL"

HOUSEHOLD_PHONE_LIST_SQL = f"""
SELECT address_id, string_agg(phone_number, ', ' ORDER BY phone_number, contact_id) AS phone_numbers
FROM ({_PHONES}) GROUP BY address_id
"""

HOUSEHOLD_PHONE_TWO_SLOTS_SQL = f"""
SELECT address_id, min(phone_number) AS phone_1,
       CASE WHEN count(*) >= 2 THEN max(phone_number) ELSE '0' END AS phone_2
FROM ({_PHONES}) GROUP BY address_id
"""

LATEST_HOUSEHOLD_ACTIVITY_SQL = """
SELECT address_id, brand,
       greatest(max(created_date), max(modified_date), max(obj_modified_date)) AS latest_date
FROM contacts WHERE contact_id <> 0 AND address_id IS NOT NULL
GROUP BY address_id, brand
"""

EXPORT_CONTACTS_SQL = "SELECT * FROM contacts"

LATEST_SCORE_PER_ADDRESS_SQL = """
SELECT address_id, model_name, score_date, rank FROM (
    SELECT c.address_id, s.model_name, s.score_date, s.rank,
           row_number() OVER (PARTITION BY c.address_id, s.model_name
                              ORDER BY s.score_date DESC, s.rank ASC NULLS LAST, s.contact_id ASC) AS rn
    FROM model_scores s JOIN contacts c ON s.contact_id = c.contact_id
    WHERE c.address_id IS NOT NULL)
WHERE rn = 1
"""

ADDRESS_SCORE_PIVOT_SQL = f"""
PIVOT ({LATEST_SCORE_PER_ADDRESS_SQL}) ON model_name USING max(rank) GROUP BY address_id
"""

MODEL_NAME_LIST_SQL = """
SELECT string_agg('[' || replace(model_name, ']', ']]') || ']', ',' ORDER BY model_name) AS model_names
FROM (SELECT DISTINCT model_name FROM model_scores WHERE model_name IS NOT NULL)
"""

WRITE_SCORES_CLUSTERED_SQL = "SELECT contact_id, model_name, rank, score_date, load_batch FROM model_scores"

LATEST_SCORES_SQL = """
SELECT contact_id, model_name, score_date, rank, load_batch FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id, model_name
                                 ORDER BY score_date DESC, rank ASC NULLS LAST, load_batch ASC) AS rn
    FROM model_scores)
WHERE rn = 1
"""

DEDUPE_PERMISSIONS_SQL = """
SELECT contact_id, permission_type, permission_date, opt_in, source FROM (
    SELECT *, row_number() OVER (PARTITION BY contact_id, lower(rtrim(permission_type, ' '))
                                 ORDER BY permission_date ASC NULLS FIRST, permission_type, opt_in, source) AS rn
    FROM contact_permissions)
WHERE rn = 1
"""

LOOKUP_CONTACTS_BY_ATTRIBUTE_SQL = """
WITH attrs AS (
    SELECT contact_id AS entity_id, 'brand' AS name, brand AS value FROM contacts WHERE brand IS NOT NULL
    UNION ALL SELECT contact_id, 'gender_code', gender_code FROM contacts WHERE gender_code IS NOT NULL
    UNION ALL SELECT contact_id, 'gsp_yn', gsp_yn FROM contacts WHERE gsp_yn IS NOT NULL
    UNION ALL SELECT contact_id, 'city', city FROM contacts WHERE city IS NOT NULL)
SELECT contact_id, first_name, last_name FROM contacts
WHERE contact_id IN (SELECT entity_id FROM attrs WHERE name = 'city' AND starts_with(lower(value), 'fort'))
"""

REFRESH_SCORE_VIEW_SQL = f"""
WITH stored AS (SELECT DISTINCT c.address_id FROM contacts c JOIN model_scores s USING (contact_id)
                WHERE s.load_batch <= 12 AND c.address_id IS NOT NULL),
latest AS ({LATEST_SCORE_PER_ADDRESS_SQL})
SELECT a.address_id, m.model_name, coalesce(CAST(l.rank AS VARCHAR), ' ') AS rank,
       a.address_id NOT IN (SELECT address_id FROM stored)
         OR m.model_name NOT IN ('LAPSE_RISK', 'LOYALTY_TIER', 'RESPONSE_2013') AS is_new
FROM (SELECT DISTINCT address_id FROM contacts WHERE address_id IS NOT NULL) a
CROSS JOIN (SELECT DISTINCT model_name FROM model_scores
            UNION SELECT unnest(['LAPSE_RISK', 'LOYALTY_TIER', 'RESPONSE_2013'])) m
LEFT JOIN latest l ON l.address_id = a.address_id AND l.model_name = m.model_name
"""

HOUSEHOLD_PROFILES_SQL = """
WITH c AS (SELECT * FROM contacts WHERE contact_id <> 0 AND address_id IS NOT NULL),
p AS (SELECT contact_id, bool_and(opt_in = 'Y') AS willing FROM (
        SELECT *, rank() OVER (PARTITION BY contact_id ORDER BY permission_date DESC NULLS LAST) AS r
        FROM contact_permissions WHERE lower(rtrim(permission_type, ' ')) = 'email') WHERE r = 1 GROUP BY contact_id),
s AS (SELECT address_id, count(DISTINCT resv_no) AS total_stays, count(DISTINCT property_id) AS prop_total
      FROM reservations JOIN c USING (contact_id) WHERE resv_status <> 'CANCELLED' GROUP BY address_id)
SELECT address_id, count(*) AS contacts, string_agg(phone_number, ', ' ORDER BY phone_number, contact_id) AS phone_numbers,
       greatest(max(created_date), max(modified_date), max(obj_modified_date)) AS latest_date,
       count(*) FILTER (willing) AS email_contacts, coalesce(any_value(total_stays), 0) AS total_stays,
       coalesce(any_value(prop_total), 0) AS prop_total
FROM c LEFT JOIN p USING (contact_id) LEFT JOIN s USING (address_id)
GROUP BY address_id
"""
