"""Joins: file-to-person matching, attribute lookups, semi/anti joins, member usage.

Every join has an equality key. Matching rules that could be written as one
``OR`` join condition are instead one equi-join per rule followed by a
distinct union, so each rule is a hash or sort-merge join rather than a
nested loop. Small dimension sides are left to Spark's size-based broadcast
decision, which uses the planner's statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rehome.functions.dates import parse_compact_timestamp
from rehome.functions.text import fold, not_blank
from rehome.operators.sets import union_distinct
from rehome.sources.tables import write_once


def _like_ci(value: Column, pattern: str) -> Column:
    """``value`` matches ``pattern`` where only ``%`` is a wildcard, case ignored."""
    escaped = pattern.lower().replace("\\", "\\\\").replace("_", "\\_")
    return F.lower(value).like(escaped)


# ---------------------------------------------------------------- file names


def parse_last_first(files: DataFrame, name: str = "file_name") -> DataFrame:
    """Add ``last_key``/``first_key`` parsed from ``Last First...`` file names.

    ``last`` is the text before the first space. ``first`` is the character
    right after that space followed by the ASCII letters that immediately
    follow it, or ``''`` when no non-letter comes after that character. Both
    are trimmed of spaces and folded. A name without a space gets NULL keys.
    """
    n = F.col(name)
    p = F.instr(n, " ")
    rest = F.substring(n, p + 1, 1 << 30)
    after_first = F.substring(rest, 2, 1 << 30)
    first = F.when(after_first.rlike("[^A-Za-z]"), F.regexp_extract(rest, r"(?s)^(.[A-Za-z]*)", 1)).otherwise(F.lit(""))
    last = F.substring(n, 1, p - 1)
    return files.withColumns({
        "last_key": F.when(p > 0, fold(F.trim(last))),
        "first_key": F.when(p > 0, fold(F.trim(first))),
    })


def person_name_keys(people: DataFrame, first: str = "first_name", last: str = "last_name") -> DataFrame:
    """People with both names present (not blank), keyed by folded names; leading spaces count."""
    return people.where(not_blank(first) & not_blank(last)).withColumns({
        "first_key": fold(first), "last_key": fold(last)})


def match_files_last_first(files: DataFrame, people: DataFrame, *, sep: str = "\\",
                           person_cols: list[str] | None = None) -> DataFrame:
    """Attach files named ``Last First...`` to every person with those names.

    One row per file row and matching person: person id, doc type ``Resume``,
    file name and extension, the full path (folder, one ``sep``, name), and the
    listed ``yyyyMMddHHmmss`` date parsed (NULL when invalid).
    """
    parsed = files if "last_key" in files.columns else parse_last_first(files)
    keyed = person_name_keys(people).select("person_id", "first_key", "last_key")
    return (
        parsed.where(F.col("last_key").isNotNull())
        .join(keyed, ["first_key", "last_key"], "inner")
        .select(
            "person_id",
            F.lit("Resume").alias("doc_type"),
            "file_name",
            F.col("extension").alias("file_extension"),
            F.concat(F.col("path"), F.lit(sep), F.col("file_name")).alias("external_file_name"),
            parse_compact_timestamp("file_date").alias("date_added"),
        )
    )


def first_last_words(files: DataFrame, name: str = "file_name") -> DataFrame:
    """Add rule keys for ``First Last ...`` and ``FirstLast.ext`` names (trimmed, lower-cased)."""
    n = F.col(name)
    p = F.instr(n, " ")
    w1 = F.when(p > 0, F.substring(n, 1, p - 1)).otherwise(F.lit(""))
    post = F.ltrim(F.substring(n, p + 1, 1 << 30))
    q = F.instr(post, " ")
    w2 = F.when((p > 0) & (q > 0), F.substring(post, 1, q - 1)).otherwise(F.lit(""))
    d = F.instr(n, ".")
    stem = F.when(d > 0, F.substring(n, 1, d - 1)).otherwise(n)
    return files.withColumns({
        "_w1": F.lower(F.trim(w1)), "_w2": F.lower(F.trim(w2)), "_stem": F.lower(F.trim(stem))})


def match_files_any_rule(files: DataFrame, people: DataFrame) -> DataFrame:
    """Files matching candidates by ``First Last ...`` or by ``FirstLast`` stem, each pair once.

    People need both names not blank; names are trimmed and compared without
    case. Rule 1 needs a word after the last name (``Ann Lee.pdf`` does not
    match); rule 2 compares first+last to the stem before the first dot.
    """
    cols = ["file_name", "path", "extension", "file_date", "user_id", "person_id", "first_name", "last_name"]
    keyed = first_last_words(files)
    ppl = people.where(not_blank("first_name") & not_blank("last_name")).select(
        "user_id", "person_id", "first_name", "last_name",
        F.lower(F.trim("first_name")).alias("_f"), F.lower(F.trim("last_name")).alias("_l"))
    rule1 = (
        keyed.where((F.col("_w1") != "") & (F.col("_w2") != ""))
        .join(ppl, (F.col("_w1") == F.col("_f")) & (F.col("_w2") == F.col("_l")), "inner")
        .select(*cols)
    )
    rule2 = (
        keyed.join(ppl.withColumn("_fl", F.concat("_f", "_l")), F.col("_stem") == F.col("_fl"), "inner")
        .select(*cols)
    )
    return union_distinct(rule1, rule2)


def files_without_match(files: DataFrame, people_any: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct ``(path, file_name)`` whose name matches no person under any rule.

    The rules depend only on the file name, so each is a semi join of the
    distinct names against the person keys; matched names are removed with an
    anti join.
    """
    names = files.select("file_name").distinct()
    lf = parse_last_first(names).where(F.col("last_key").isNotNull()).join(
        person_name_keys(people_any).select("first_key", "last_key"), ["first_key", "last_key"], "left_semi"
    ).select("file_name")
    keyed = first_last_words(names)
    ppl = candidates.where(not_blank("first_name") & not_blank("last_name")).select(
        F.lower(F.trim("first_name")).alias("_f"), F.lower(F.trim("last_name")).alias("_l"))
    r1 = keyed.where((F.col("_w1") != "") & (F.col("_w2") != "")).join(
        ppl.select("_f", "_l").distinct(), (F.col("_w1") == F.col("_f")) & (F.col("_w2") == F.col("_l")), "left_semi"
    ).select("file_name")
    r2 = keyed.join(ppl.select(F.concat("_f", "_l").alias("_fl")).distinct(), F.col("_stem") == F.col("_fl"),
                    "left_semi").select("file_name")
    matched = lf.unionByName(r1).unionByName(r2).distinct()
    return files.select("path", "file_name").distinct().join(matched, "file_name", "left_anti").select(
        "path", "file_name")


# ------------------------------------------------------------ attribute rows


def lookup_by_attribute(entities: DataFrame, attrs: DataFrame, key: str, name: str, pattern: str, *,
                        attr_key: str = "entity_id", attr_name: str = "name", attr_value: str = "value") -> DataFrame:
    """Entities having an attribute ``name`` whose value matches ``pattern`` (``%`` wildcard, no case)."""
    hits = attrs.where((F.col(attr_name) == name) & _like_ci(F.col(attr_value), pattern)).select(
        F.col(attr_key).alias(key))
    return entities.join(hits, key, "left_semi")


def resolve_attribute_chain(entities: DataFrame, attrs: DataFrame, key: str, name_col: str, like: str,
                            attribute: str, hops: list[tuple[DataFrame, str, str]], *,
                            attr_key: str = "entity_id", attr_name: str = "name",
                            attr_value: str = "value") -> DataFrame:
    """Follow an attribute value used as a foreign key through further tables.

    For entities whose ``name_col`` matches ``like``, the ``attribute`` value is
    cast to an integer and joined to the first hop's key; each hop is
    ``(table, left_column, right_column)`` and is joined inner on
    ``left_column == right_column``.
    """
    picked = entities.where(_like_ci(F.col(name_col), like))
    fk = attrs.where(F.col(attr_name) == attribute).select(
        F.col(attr_key).alias(key), F.col(attr_value).try_cast("int").alias("_fk"))
    out = picked.join(fk, key, "inner")
    first_table, _, first_right = hops[0]
    out = out.join(first_table, F.col("_fk") == first_table[first_right], "inner")
    for table, left, right in hops[1:]:
        out = out.join(table, out[left] == table[right], "inner")
    return out


# ---------------------------------------------------------- semi/anti joins


def keep_listed(df: DataFrame, wanted: DataFrame, keys: list[str], where: Column | None = None) -> DataFrame:
    """Rows that pass ``where`` and have a key in ``wanted``; repeats in ``wanted`` never multiply rows."""
    if where is not None:
        df = df.where(where)
    return df.join(wanted.select(*keys), keys, "left_semi")


def find_unused(entities: DataFrame, usage: DataFrame, keys: list[str], scope: Column | None = None) -> DataFrame:
    """Entities with no usage row in ``scope`` (an anti join)."""
    if scope is not None:
        usage = usage.where(scope)
    return entities.join(usage.select(*keys), keys, "left_anti")


def usage_by_member(usage: DataFrame, members: DataFrame, key: str, counters: dict[str, Column],
                    scope: Column | None = None) -> DataFrame:
    """Per-key usage counters repeated for each member row of the key.

    The usage rows are aggregated per key first (partial aggregation keeps a
    hot key cheap), then joined to the members.
    """
    if scope is not None:
        usage = usage.where(scope)
    per_key = usage.groupBy(key).agg(*[c.alias(n) for n, c in counters.items()])
    return members.join(per_key, key, "inner")


def blocking_pairs(waits: DataFrame, sessions: DataFrame, snapshot: str = "snapshot_id", *,
                   session: str = "session_id", blocker: str = "blocking_session_id",
                   wait_type: str = "wait_type", ignored: list[str] | None = None,
                   attributes: list[str] | None = None) -> DataFrame:
    """Each waiting session beside the session blocking it, with both parties' attributes.

    Waits of an ignored type (case ignored), and waits without a blocker, are
    dropped, and repeated session rows count once. The
    sessions table is joined twice under prefixes (``waiter_`` and
    ``blocker_``); the snapshot id is part of every key so readings from
    different collections never pair up.
    """
    attributes = attributes or [c for c in sessions.columns if c not in (snapshot, session)]
    w = waits.where(F.col(blocker).isNotNull() & (F.col(blocker) != 0) & (F.col(blocker) != F.col(session)))
    if ignored:
        w = w.where(~fold(wait_type).isin([i.lower() for i in ignored]))
    sessions = sessions.select(snapshot, session, *attributes).distinct()
    waiter = sessions.select(F.col(snapshot), F.col(session), *[F.col(a).alias(f"waiter_{a}") for a in attributes])
    blocking = sessions.select(F.col(snapshot), F.col(session).alias(blocker),
                               *[F.col(a).alias(f"blocker_{a}") for a in attributes])
    return w.join(waiter, [snapshot, session], "left").join(blocking, [snapshot, blocker], "left")


def reach(edges: DataFrame, starts: DataFrame, within: str) -> DataFrame:
    """``(within, head, member)``: everything that leads to a start over any number of ``member -> target`` edges.

    ``starts`` holds ``(within, head)``; a head is no member of its own group
    unless it lies on a ring. Paths double in every round: what is known to
    reach a head within n steps is joined to paths of exactly n steps, and those
    to themselves. So the number of rounds grows with the logarithm of the
    longest chain, and rings come to an end. Rounds are written to the workspace.
    """
    jumps = write_once(edges.select(within, "member", "target").distinct(), "reach")
    first = starts.select(within, "head", F.col("head").alias("target")).distinct()
    found = write_once(jumps.join(first, [within, "target"]).select(within, "head", "member").distinct(), "reach")
    count = found.count()
    while True:
        behind = found.select(within, "head", F.col("member").alias("target"))
        longer = jumps.join(behind, [within, "target"]).select(within, "head", "member")
        found = write_once(found.union(longer).distinct(), "reach")
        count, before = found.count(), count
        if count == before:
            return found
        onward = jumps.select(within, F.col("member").alias("target"), F.col("target").alias("next"))
        jumps = write_once(jumps.join(onward, [within, "target"]).select(
            within, "member", F.col("next").alias("target")).distinct(), "reach")
