"""Jobs that attach listed client files to people and audit the file listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rehome.functions.dates import parse_compact_timestamp
from rehome.functions.paths import split_path
from rehome.operators.aggregates import find_duplicates
from rehome.operators.joins import files_without_match, match_files_any_rule, match_files_last_first, parse_last_first
from rehome.sources.tables import read_input, save_table

CANDIDATE = 1


def staged_file_names(files: DataFrame) -> DataFrame:
    """The listing with parsed ``Last First`` name keys and the parsed file date."""
    return parse_last_first(files).withColumn("date_added", parse_compact_timestamp("file_date"))


def attach_resumes_last_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attachment rows for files named ``Last First...``, one per file row and matching person.

    Names and dates are parsed into a staging table first; the attachment rows
    are written as a table.
    """
    files = read_input(spark, data_dir, "file_listing")
    persons = read_input(spark, data_dir, "persons")
    staged = save_table(staged_file_names(files), "file_names_parsed")
    return save_table(match_files_last_first(staged, persons), "resume_attachments")


def attach_resumes_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate-file pairs for ``First Last ...`` and ``FirstLast.ext`` names, each pair once."""
    files = read_input(spark, data_dir, "file_listing")
    candidates = read_input(spark, data_dir, "persons").where(F.col("record_type") == CANDIDATE)
    return save_table(match_files_any_rule(files, candidates), "resume_pairs_first_last")


def files_without_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed files that tie to no person under any file-name rule, for manual review."""
    files = read_input(spark, data_dir, "file_listing")
    persons = read_input(spark, data_dir, "persons")
    return files_without_match(files, persons, persons.where(F.col("record_type") == CANDIDATE))


def masked(c: str) -> Column:
    """The text with every character other than an ASCII letter replaced by one space."""
    return F.regexp_replace(c, "[^A-Za-z]", " ")


def letter_words(c: str) -> Column:
    """The distinct lower-cased runs of ASCII letters in a text; none for NULL."""
    return F.array_distinct(F.filter(F.split(F.lower(F.coalesce(masked(c), F.lit(""))), " "), lambda w: w != ""))


def suggest_file_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose names occur, in any order, in the name of a file that no file-name rule ties to anyone.

    A file is looked up under every pair of its words, and a person under one
    word of each name, so only people with both words in the file name are
    compared in full.
    """
    words = letter_words("file_name")
    pairs = F.flatten(F.transform(words, lambda a: F.transform(words, lambda b: F.struct(a.alias("a"), b.alias("b")))))
    found = files_without_person(spark, data_dir).select(
        "path", "file_name", masked("file_name").alias("masked_name"), words.alias("_words"), F.explode(pairs).alias("_pair"))
    people = read_input(spark, data_dir, "persons").select(
        "person_id", letter_words("first_name").alias("_first"), letter_words("last_name").alias("_last"))
    people = people.where((F.size("_first") > 0) & (F.size("_last") > 0)).withColumn(
        "_pair", F.struct(F.array_max("_first").alias("a"), F.array_max("_last").alias("b")))
    whole = F.size(F.array_except(F.concat("_first", "_last"), F.col("_words"))) == 0
    return found.join(people, "_pair").where(whole).select("path", "file_name", "masked_name", "person_id")


def parse_file_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full path of every listed file split into folder, name, stem and extension."""
    files = read_input(spark, data_dir, "file_listing")
    full = files.select(F.concat(F.col("path"), F.lit("\\"), F.col("file_name")).alias("full_path"))
    parts = split_path("full_path", "\\")
    return full.select("full_path", *[parts[k].alias(k) for k in ("folder", "name", "stem", "ext")])


def duplicate_file_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded (path, file name) groups listed more than once, with their counts."""
    files = read_input(spark, data_dir, "file_listing")
    keyed = files.select(F.lower(F.rtrim("path")).alias("path_key"), F.lower(F.rtrim("file_name")).alias("name_key"))
    return find_duplicates(keyed, ["path_key", "name_key"], count_col="dup_count")


# ----------------------------------------------------------------------------
# The result of each job stated as SQL (DuckDB dialect, tables registered as views
# under their names); the tests run both and compare.

_LAST_FIRST_KEYS = """
    SELECT *,
           CASE WHEN p > 0 THEN lower(rtrim(trim(substr(file_name, 1, p - 1), ' '), ' ')) END AS last_key,
           CASE WHEN p > 0 THEN lower(rtrim(trim(
               CASE WHEN regexp_matches(substr(file_name, p + 2), '[^A-Za-z]')
                    THEN regexp_extract(substr(file_name, p + 1), '(?s)^(.[A-Za-z]*)', 1) ELSE '' END, ' '), ' '))
           END AS first_key
    FROM (SELECT *, instr(file_name, ' ') AS p FROM file_listing)"""

_NAMED_PERSONS = """
    SELECT person_id, lower(rtrim(first_name, ' ')) AS first_key, lower(rtrim(last_name, ' ')) AS last_key
    FROM persons
    WHERE first_name IS NOT NULL AND rtrim(first_name, ' ') <> '' AND last_name IS NOT NULL
      AND rtrim(last_name, ' ') <> ''"""

ATTACH_RESUMES_LAST_FIRST_SQL = f"""
SELECT pe.person_id, 'Resume' AS doc_type, f.file_name, f.extension AS file_extension,
       f.path || '\\' || f.file_name AS external_file_name,
       CASE WHEN regexp_full_match(f.file_date, '[0-9]{{14}}') THEN try_strptime(f.file_date, '%Y%m%d%H%M%S') END
           AS date_added
FROM ({_LAST_FIRST_KEYS}) f JOIN ({_NAMED_PERSONS}) pe
  ON f.first_key = pe.first_key AND f.last_key = pe.last_key
WHERE f.p > 0
"""

_FIRST_LAST_WORDS = """
    SELECT *,
           lower(trim(CASE WHEN p > 0 THEN substr(file_name, 1, p - 1) ELSE '' END, ' ')) AS w1,
           lower(trim(CASE WHEN p > 0 AND q > 0 THEN substr(post, 1, q - 1) ELSE '' END, ' ')) AS w2,
           lower(trim(CASE WHEN d > 0 THEN substr(file_name, 1, d - 1) ELSE file_name END, ' ')) AS stem
    FROM (SELECT *, instr(post, ' ') AS q FROM (
          SELECT *, instr(file_name, ' ') AS p, instr(file_name, '.') AS d,
                 ltrim(substr(file_name, instr(file_name, ' ') + 1), ' ') AS post
          FROM file_listing))"""

_CANDIDATES = """
    SELECT user_id, person_id, first_name, last_name, lower(trim(first_name, ' ')) AS f,
           lower(trim(last_name, ' ')) AS l
    FROM persons
    WHERE record_type = 1 AND first_name IS NOT NULL AND rtrim(first_name, ' ') <> ''
      AND last_name IS NOT NULL AND rtrim(last_name, ' ') <> ''"""

ATTACH_RESUMES_FIRST_LAST_SQL = f"""
SELECT file_name, path, extension, file_date, user_id, person_id, first_name, last_name
FROM ({_FIRST_LAST_WORDS}) w JOIN ({_CANDIDATES}) c ON w.w1 = c.f AND w.w2 = c.l
WHERE w.w1 <> '' AND w.w2 <> ''
UNION
SELECT file_name, path, extension, file_date, user_id, person_id, first_name, last_name
FROM ({_FIRST_LAST_WORDS}) w JOIN ({_CANDIDATES}) c ON w.stem = c.f || c.l
"""

FILES_WITHOUT_PERSON_SQL = f"""
WITH matched AS (
    SELECT f.file_name FROM ({_LAST_FIRST_KEYS}) f JOIN ({_NAMED_PERSONS}) pe
      ON f.first_key = pe.first_key AND f.last_key = pe.last_key WHERE f.p > 0
    UNION
    SELECT file_name FROM ({ATTACH_RESUMES_FIRST_LAST_SQL}))
SELECT DISTINCT path, file_name FROM file_listing
WHERE file_name NOT IN (SELECT file_name FROM matched)
"""

PARSE_FILE_PATHS_SQL = """
SELECT full_path,
       CASE WHEN instr(full_path, '\\') > 0 THEN substr(full_path, 1, length(full_path) - length(name) - 1)
            ELSE '' END AS folder,
       name,
       CASE WHEN instr(name, '.') > 0 THEN split_part(name, '.', 1) ELSE name END AS stem,
       CASE WHEN instr(name, '.') > 0 THEN reverse(split_part(reverse(name), '.', 1)) ELSE '' END AS ext
FROM (SELECT full_path, reverse(split_part(reverse(full_path), '\\', 1)) AS name
      FROM (SELECT path || '\\' || file_name AS full_path FROM file_listing))
"""

DUPLICATE_FILE_LISTINGS_SQL = """
SELECT lower(rtrim(path, ' ')) AS path_key, lower(rtrim(file_name, ' ')) AS name_key, count(*) AS dup_count
FROM file_listing GROUP BY 1, 2 HAVING count(*) > 1
"""

SUGGEST_FILE_OWNERS_SQL = f"""
WITH f AS (SELECT *, regexp_replace(file_name, '[^A-Za-z]', ' ', 'g') AS masked_name FROM ({FILES_WITHOUT_PERSON_SQL})),
p AS (SELECT person_id, regexp_extract_all(lower(first_name), '[a-z]+') AS fw,
             regexp_extract_all(lower(last_name), '[a-z]+') AS lw
      FROM (SELECT person_id, regexp_replace(first_name, '[^A-Za-z]', ' ', 'g') AS first_name,
                   regexp_replace(last_name, '[^A-Za-z]', ' ', 'g') AS last_name FROM persons))
SELECT f.path, f.file_name, f.masked_name, p.person_id
FROM f JOIN p ON len(fw) > 0 AND len(lw) > 0
 AND list_has_all(regexp_extract_all(lower(masked_name), '[a-z]+'), fw)
 AND list_has_all(regexp_extract_all(lower(masked_name), '[a-z]+'), lw)
"""
