"""Jobs over the staffing system's people: location remaps, skills, cleanup, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rehome.functions.ids import key_guid
from rehome.functions.text import RESUME_REPAIRS
from rehome.operators.aggregates import find_duplicates, max_lengths
from rehome.operators.filters import stage_subset
from rehome.operators.lists import explode_list, merge_lists, remap_list, unmapped_items
from rehome.operators.updates import fill_blanks, repair_text
from rehome.sources.tables import read_input, save_table, work_buckets

CANDIDATE = 1
CLIENT_CONTACT = 2


def _location_change_set(spark: SparkSession, data_dir: str, record_type: int, *, distinct: bool,
                         work_table: str, namespace: str) -> DataFrame:
    persons = read_input(spark, data_dir, "persons")
    rename_map = read_input(spark, data_dir, "rename_map")
    candidates = stage_subset(
        persons,
        ["person_id", "user_id", "desired_locations"],
        (F.col("record_type") == record_type)
        & F.col("desired_locations").isNotNull()
        & (F.col("desired_locations") != ""),
    )
    work = save_table(candidates, work_table, bucket_by=["person_id"], buckets=work_buckets(candidates))
    changed = remap_list(work, "person_id", "desired_locations", rename_map, ";",
                         out="desired_locations_new", distinct=distinct)
    return changed.select(
        "person_id", "user_id",
        F.col("desired_locations").alias("desired_locations_old"),
        "desired_locations_new",
        key_guid(namespace, "person_id").alias("migrate_guid"),
    )


def remap_desired_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change set of candidates' desired-location lists rewritten through the rename map.

    Candidates with a non-empty list are staged into a work table first; the
    change set (old list, new list, migration GUID) is written as a table and
    the persons table is left untouched.
    """
    changes = _location_change_set(spark, data_dir, CANDIDATE, distinct=False,
                                   work_table="candidate_locations_work", namespace="candidate_locations")
    return save_table(changes, "candidate_location_changes")


def remap_desired_locations_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``remap_desired_locations`` but blank and repeated items are dropped before mapping."""
    changes = _location_change_set(spark, data_dir, CANDIDATE, distinct=True,
                                   work_table="candidate_locations_distinct_work",
                                   namespace="candidate_locations_distinct")
    return save_table(changes, "candidate_location_changes_distinct")


def remap_client_contact_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same location remap for client contacts, written as its own change set."""
    changes = _location_change_set(spark, data_dir, CLIENT_CONTACT, distinct=False,
                                   work_table="client_contact_locations_work",
                                   namespace="client_contact_locations")
    return save_table(changes, "client_contact_location_changes")


def apply_location_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """New state of persons with the candidate location change set applied.

    The change set is written (and kept) first. The new state is every persons
    row with ``desired_locations`` taken from the change set where the person
    has a change, joined on the unique ``person_id``; it is written to a new
    version and only then bound to the name ``persons``.
    """
    persons = read_input(spark, data_dir, "persons")
    changes = remap_desired_locations(spark, data_dir).select(
        "person_id", F.col("desired_locations_new").alias("_new_locations"))
    new_state = (
        persons.join(changes, "person_id", "left")
        .withColumn("desired_locations",
                    F.when(F.col("_new_locations").isNotNull(), F.col("_new_locations"))
                    .otherwise(F.col("desired_locations")))
        .select(*persons.columns)
    )
    return save_table(new_state, "persons")


def explode_desired_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of every person's desired-location list, with its position."""
    persons = read_input(spark, data_dir, "persons")
    return explode_list(persons, ["person_id"], "desired_locations", ";")


def merge_skill_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's two skill lists merged without folded repeats, first-seen order kept."""
    persons = read_input(spark, data_dir, "persons").select("person_id", "skill_set", "skill_set_extra")
    return merge_lists(persons, ["skill_set", "skill_set_extra"], "/", "skills").select("person_id", "skills")


def unmapped_location_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate location values that the rename map does not cover, with counts."""
    persons = read_input(spark, data_dir, "persons").where(
        (F.col("record_type") == CANDIDATE) & F.col("desired_locations").isNotNull())
    rename_map = read_input(spark, data_dir, "rename_map")
    return unmapped_items(persons, "person_id", "desired_locations", rename_map, ";")


def repair_resume_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume text with damaged characters repaired for people whose resume was extracted.

    The flag comes from the parser runs: a person whose login has a run with
    ``is_extracted = 1``. The new state of persons is written with no other
    column changed; the result is ``(person_id, resume_text)``.
    """
    persons = read_input(spark, data_dir, "persons")
    parses = read_input(spark, data_dir, "resume_parses")
    flagged = parses.where(F.col("is_extracted") == 1).select("user_id")
    new_state = repair_text(persons, flagged, "user_id", "resume_text", RESUME_REPAIRS)
    return save_table(new_state, "persons_resume_repaired").select("person_id", "resume_text")


def backfill_company_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank company URLs filled from the first person of the same company that has one."""
    persons = read_input(spark, data_dir, "persons")
    new_state = fill_blanks(persons, persons, "company_id", "company_url", order_by=["person_id"])
    return save_table(new_state, "persons_company_url_filled").select("person_id", "company_id", "company_url")


def duplicate_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded (first name, last name) combinations held by more than one person."""
    persons = read_input(spark, data_dir, "persons")
    keyed = persons.select(
        F.lower(F.rtrim("first_name")).alias("first_key"),
        F.lower(F.rtrim("last_name")).alias("last_key"),
    )
    return find_duplicates(keyed, ["first_key", "last_key"], count_col="dup_count")


PROFILED_PERSON_COLUMNS = [
    "person_id", "user_id", "record_type", "first_name", "last_name", "external_id", "company_id",
    "company_url", "desired_locations", "skill_set", "skill_set_extra", "resume_text",
]


def column_max_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the longest value length of each profiled persons column."""
    persons = read_input(spark, data_dir, "persons").select(*PROFILED_PERSON_COLUMNS)
    return max_lengths(persons)


# ----------------------------------------------------------------------------
# The result of each job stated as SQL (DuckDB dialect, tables registered as views
# under their names); the tests run both and compare.

def _items_sql(source: str, key_cols: str, column: str, sep: str) -> str:
    """SQL of a list column's kept items: (keys, pos, item) following the split rules."""
    return f"""
    SELECT {key_cols}, pos, item FROM (
        SELECT {key_cols}, pos, n,
               CASE WHEN pos = 1 THEN raw ELSE ltrim(raw, ' ') END AS item
        FROM (SELECT {key_cols}, unnest(parts) AS raw, generate_subscripts(parts, 1) AS pos, len(parts) AS n
              FROM (SELECT {key_cols}, string_split({column}, '{sep}') AS parts FROM {source}
                    WHERE {column} IS NOT NULL))
    ) WHERE NOT (n > 1 AND pos = n AND item = '')"""


def _remap_sql(record_type: int, distinct: bool, namespace: str) -> str:
    items = _items_sql(f"(SELECT * FROM persons WHERE record_type = {record_type} AND desired_locations IS NOT NULL "
                       f"AND desired_locations <> '')", "person_id, user_id, desired_locations", "desired_locations",
                       ";")
    if distinct:
        items = f"""
    SELECT person_id, user_id, desired_locations, pos, item FROM (
        SELECT *, row_number() OVER (PARTITION BY person_id, lower(rtrim(item, ' ')) ORDER BY pos) AS seen
        FROM ({items}) WHERE trim(item, ' ') <> '') WHERE seen = 1"""
    guid = f"md5('{namespace}' || chr(1) || CAST(person_id AS VARCHAR))"
    return f"""
WITH items AS ({items}),
m AS (SELECT lower(rtrim(old_name, ' ')) AS k, new_name FROM rename_map WHERE old_name IS NOT NULL),
j AS (SELECT items.*, m.k, m.new_name FROM items LEFT JOIN m ON lower(rtrim(items.item, ' ')) = m.k)
SELECT person_id, user_id, desired_locations AS desired_locations_old,
       string_agg(CASE WHEN k IS NULL THEN item ELSE coalesce(new_name, item) END, ';'
                  ORDER BY pos, new_name NULLS FIRST) AS desired_locations_new,
       substr({guid}, 1, 8) || '-' || substr({guid}, 9, 4) || '-' || substr({guid}, 13, 4) || '-' ||
       substr({guid}, 17, 4) || '-' || substr({guid}, 21, 12) AS migrate_guid
FROM j GROUP BY person_id, user_id, desired_locations HAVING count(k) > 0
"""


REMAP_DESIRED_LOCATIONS_SQL = _remap_sql(CANDIDATE, False, "candidate_locations")
REMAP_DESIRED_LOCATIONS_DISTINCT_SQL = _remap_sql(CANDIDATE, True, "candidate_locations_distinct")
REMAP_CLIENT_CONTACT_LOCATIONS_SQL = _remap_sql(CLIENT_CONTACT, False, "client_contact_locations")

APPLY_LOCATION_REMAP_SQL = f"""
WITH changes AS ({REMAP_DESIRED_LOCATIONS_SQL})
SELECT p.person_id, p.user_id, p.record_type, p.first_name, p.last_name, p.external_id, p.company_id,
       p.company_url, coalesce(c.desired_locations_new, p.desired_locations) AS desired_locations,
       p.skill_set, p.skill_set_extra, p.resume_text, p.date_added, p.date_last_modified
FROM persons p LEFT JOIN changes c ON p.person_id = c.person_id
"""

EXPLODE_DESIRED_LOCATIONS_SQL = f"""
SELECT person_id, CAST(pos AS INTEGER) AS pos, item
FROM ({_items_sql("persons", "person_id", "desired_locations", ";")})
"""

MERGE_SKILL_LISTS_SQL = f"""
WITH joined AS (
    SELECT person_id, concat_ws('/', skill_set, skill_set_extra) AS merged
    FROM persons WHERE skill_set IS NOT NULL OR skill_set_extra IS NOT NULL),
items AS ({_items_sql("joined", "person_id", "merged", "/")}),
firsts AS (SELECT *, row_number() OVER (PARTITION BY person_id, lower(rtrim(item, ' ')) ORDER BY pos) AS seen
           FROM items),
merged AS (SELECT person_id, string_agg(item, '/' ORDER BY pos) AS skills FROM firsts WHERE seen = 1
           GROUP BY person_id)
SELECT p.person_id, m.skills FROM persons p LEFT JOIN merged m ON p.person_id = m.person_id
"""

UNMAPPED_LOCATION_ITEMS_SQL = f"""
WITH items AS ({_items_sql("(SELECT * FROM persons WHERE record_type = 1)", "person_id", "desired_locations", ";")}),
keyed AS (SELECT person_id, lower(rtrim(item, ' ')) AS item_key FROM items)
SELECT item_key, count(DISTINCT person_id) AS persons, count(*) AS occurrences
FROM keyed
WHERE item_key <> ''
  AND item_key NOT IN (SELECT lower(rtrim(old_name, ' ')) FROM rename_map WHERE old_name IS NOT NULL)
GROUP BY item_key
"""

REPAIR_RESUME_TEXT_SQL = """
SELECT person_id,
       CASE WHEN user_id IN (SELECT user_id FROM resume_parses WHERE is_extracted = 1 AND user_id IS NOT NULL)
            THEN replace(replace(replace(replace(replace(resume_text,
                    'ï¿½', '&#009'),
                    chr(10) || '???' || chr(10), '&horbar;'),
                    ' ??? ', '&horbar;'),
                    '>???<', '>&horbar;<'),
                    '???', '''')
            ELSE resume_text END AS resume_text
FROM persons
"""

BACKFILL_COMPANY_URL_SQL = """
WITH src AS (
    SELECT company_id, arg_min(company_url, person_id) AS fill
    FROM persons
    WHERE company_id IS NOT NULL AND company_url IS NOT NULL AND rtrim(company_url, ' ') <> ''
    GROUP BY company_id)
SELECT p.person_id, p.company_id,
       CASE WHEN p.company_id IS NOT NULL AND (p.company_url IS NULL OR rtrim(p.company_url, ' ') = '')
                 AND s.fill IS NOT NULL THEN s.fill ELSE p.company_url END AS company_url
FROM persons p LEFT JOIN src s ON p.company_id = s.company_id
"""

DUPLICATE_PERSON_NAMES_SQL = """
SELECT lower(rtrim(first_name, ' ')) AS first_key, lower(rtrim(last_name, ' ')) AS last_key, count(*) AS dup_count
FROM persons GROUP BY 1, 2 HAVING count(*) > 1
"""

COLUMN_MAX_LENGTHS_SQL = "SELECT " + ", ".join(
    f"CAST(max(length(rtrim(CAST({c} AS VARCHAR), ' '))) AS INTEGER) AS {c}" for c in PROFILED_PERSON_COLUMNS
) + " FROM persons"
