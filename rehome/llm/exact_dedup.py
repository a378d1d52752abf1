"""Exact duplicates of texts, found with a two-pass Bloom filter.

Most documents of a corpus are unique, yet grouping equal texts shuffles all of
them. Here a first pass sets, for every text hash, a few cells of a filter that
remembers whether a cell was hit once or more often. In the second pass a row
whose cells were not all hit repeatedly cannot have an equal partner and passes
straight through; only the others are shuffled and grouped by the full digest,
so a false alarm of the filter costs a little work and never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rehome.llm.bloom import FILTER_CELLS, fill_filter, membership
from rehome.llm.staging import free_name

def normalized_text(text: str | Column) -> Column:
    """The text without spaces, tabs and line breaks; NULL counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    filter_cells: int = FILTER_CELLS) -> DataFrame:
    """``docs`` plus ``keep_id, group_size, kept, text_sha256``, one row for each input row.

    Texts are equal when they are the same without white space. Of equal texts
    the longest original stays, then the smallest id. A NULL text counts as
    empty, and all empty texts are equal. Rows repeated with their id all carry
    ``kept``; ``drop_duplicates`` returns one of them. An existing column of one
    of the added names is replaced. ``filter_cells`` is a multiple of 8 and sets
    memory only.
    """
    added = ["keep_id", "group_size", "kept", "text_sha256"]
    docs = docs.drop(*[c for c in added if c != id_col and c != text_col])
    size, hashed, best = (free_name(docs, x) for x in ("_size", "_hash", "_best"))
    digest = F.sha2(normalized_text(text_col), 256)
    # The first 15 hex digits of the digest are as good as random and fit a long.
    as_long = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    bits = fill_filter(docs.select(as_long.alias("h")), filter_cells, repeated=True)
    keyed = (docs.withColumn("text_sha256", digest)
             .withColumn(size, F.coalesce(F.length(text_col), F.lit(0)))
             .withColumn(hashed, F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("long")))
    flagged = keyed.withColumn(hashed, membership(docs.sparkSession, bits)(hashed))
    unique = flagged.where(~F.col(hashed)).withColumns({
        "keep_id": F.col(id_col), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    suspects = flagged.where(F.col(hashed))
    groups = suspects.groupBy("text_sha256").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct(F.col(size), -F.col(id_col))).alias(best))
    grouped = (suspects.join(groups, "text_sha256")
               .withColumn("keep_id", (-F.col(f"{best}.col2")).cast(docs.schema[id_col].dataType))
               .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id"))))
    columns = docs.columns + added
    return unique.select(columns).unionByName(grouped.select(columns))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    filter_cells: int = FILTER_CELLS) -> DataFrame:
    """``docs`` with one row for each group of equal texts (see ``mark_duplicates``)."""
    marked = mark_duplicates(docs, id_col, text_col, filter_cells).where("kept")
    alone = marked.where("group_size = 1")
    return alone.unionByName(marked.where("group_size > 1").dropDuplicates(["text_sha256"])).select(docs.columns)
