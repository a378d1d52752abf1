"""A Merkle tree over the rows of a dataset, and a proof for every row.

Rows are leaves, ordered by a key within groups. Runs of sixteen digests are
hashed into one, level by level, up to a digest for each group and on to one for
the dataset. A row's proof holds the other digests of each run on its way up, so
whoever has the row and the proof can recompute the dataset's digest.

Digests are written as 64 hex digits. An aligned block of a level - up to 256
digests - is one string, so parents are hashes of its fixed-width substrings and a
row's siblings are the substrings on both sides of its own. The tops of all
blocks are the next level, treated the same way until each group has one left;
the groups' tops then form a tree of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rehome.llm.staging import stage
from rehome.operators.filters import dense_id

RUN = 16
DIGITS = 64
BLOCK = RUN * RUN


def tagged(name: str | Column) -> Column:
    """A value as it enters a row's digest: its length in bytes, a colon and the value; ``-`` for NULL."""
    text = (F.col(name) if isinstance(name, str) else name).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*columns: str | Column) -> Column:
    """The digest of a row with these values. No two different rows share the text that is hashed."""
    return F.sha2(F.concat(*[tagged(c) for c in columns]), 256)


def fold_path(digest: str | Column, path: str | Column = "path") -> Column:
    """The dataset's digest as it follows from a row's digest and its path."""
    digest = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, digest, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def path_digest(path: str | Column = "path") -> Column:
    """The digest of all siblings on a path, from the row's run up to the topmost."""
    return F.sha2(F.aggregate(path, F.lit(""), lambda text, run: F.concat(text, run["before"], run["after"])), 256)


def _cut(text: Column, start: Column, length: Column | int) -> Column:
    """A substring by its offset from the beginning."""
    return F.substring(text, start + 1, F.lit(length) if isinstance(length, int) else length)


def _runs(level: Column) -> Column:
    """The runs of a level as an array of strings."""
    numbers = F.sequence(F.lit(0), ((F.length(level) - 1) / (RUN * DIGITS)).cast("int"))
    return F.transform(numbers, lambda n: _cut(level, n * (RUN * DIGITS), RUN * DIGITS))


def _sides(run: Column, place: Column) -> Column:
    """What stands before and after one digest of a run."""
    return F.struct(_cut(run, F.lit(0), place * DIGITS).alias("before"),
                    _cut(run, (place + 1) * DIGITS, RUN * DIGITS).alias("after"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """The blocks of a level with their top digest.

    ``nodes`` holds ``(tree, place, width, digest, row)``; ``width`` is the
    number of nodes in the tree's level. A level of one node is its own top, one
    of up to sixteen is hashed once, a longer one twice in every block.
    """
    blocks = nodes.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block")).agg(
        F.first("width").alias("width"),
        F.array_sort(F.collect_list(F.struct("place", "digest", "row"))).alias("nodes"))
    level = F.array_join(F.transform("nodes", lambda n: n["digest"]), "")
    runs = blocks.withColumn("runs", _runs(level))
    parents = runs.withColumn("parents", F.array_join(F.transform("runs", lambda run: F.sha2(run, 256)), ""))
    top = F.when(F.col("width") == 1, F.col("nodes")[0]["digest"]).when(
        F.col("width") <= RUN, F.col("parents")).otherwise(F.sha2("parents", 256))
    return parents.withColumn("top", top)


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The stored blocks of every level, and the level of the trees' tops."""
    levels = []
    while not levels or not nodes.where("width > 1").isEmpty():
        levels.append(stage(_blocks(nodes), "manifest_blocks"))
        nodes = levels[-1].select(
            "tree", F.col("block").alias("place"), F.expr(f"(width + {BLOCK - 1}) div {BLOCK}").alias("width"),
            F.col("top").alias("digest"), F.struct("tree", "block").alias("row"))
    return levels, nodes


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``(row, subroot, path)`` of every node in the lowest level; ``tops`` holds the same of the trees' tops."""
    for blocks in reversed(levels):
        tops = _paths(blocks, tops)
    return tops


def _paths(blocks: DataFrame, above: DataFrame) -> DataFrame:
    held = blocks.join(above.select("row.*", "subroot", F.col("path").alias("above")), ["tree", "block"])

    def path(place: Column) -> Column:
        run, at = F.floor(place / RUN).cast("int"), place % RUN
        lower, upper = _sides(F.col("runs")[run], at), _sides(F.col("parents"), run)
        return F.when(F.col("width") == 1, F.col("above")).when(
            F.col("width") <= RUN, F.concat(F.array(lower), "above")).otherwise(F.concat(F.array(lower, upper), "above"))

    nodes = held.select(F.explode("nodes").alias("node"), "runs", "parents", "width", "subroot", "above")
    return nodes.select("node.row", "subroot", path((F.col("node.place") % BLOCK).cast("int")).alias("path"))


def prove_rows(rows: DataFrame, group: str, order_by: list[str], leaf: str) -> DataFrame:
    """``rows`` plus ``subroot``, ``root`` and ``path``: the digests of group and dataset, and the row's siblings.

    ``leaf`` holds each row's digest. ``path`` is an array with the digests
    ``before`` and ``after`` the row's own in each run on its way up. A NULL
    group is a group of its own and the first; NULLs in ``order_by`` come first,
    and rows equal in it are ordered by their digest. No rows give no result.
    Existing columns of the new names are replaced.

    Rows should be narrow: they are sorted and stored with their digests. A
    group of any size is spread over blocks of 256 rows.
    """
    rows = rows.drop("subroot", "root", "path")
    column = lambda name: F.col(f"`{name}`")
    leaves = dense_id(rows.select(
        column(group).alias("group"), F.struct(*map(column, order_by)).alias("key"), column(leaf).alias("digest"),
        F.struct(*map(column, rows.columns)).alias("row")), ["group", "key", "digest"], "number")
    # A group's first number tells it from the others, and the groups' order by it is that of their names.
    trees = stage(leaves.groupBy(F.col("group").alias("own")).agg(
        F.min("number").alias("tree"), F.count(F.lit(1)).alias("width")), "manifest_groups")
    nodes = leaves.join(trees, F.col("group").eqNullSafe(F.col("own"))).select(
        "tree", (F.col("number") - F.col("tree")).alias("place"), "width", "digest", "row")
    levels, tops = _climb(nodes)
    subroots = dense_id(tops.select("row", "digest"), ["row"], "number").select(
        F.lit(0).cast("long").alias("tree"), (F.col("number") - 1).alias("place"),
        F.lit(trees.count()).alias("width"), "digest", F.struct("row", "digest").alias("row"))
    upper, top = _climb(subroots)
    root = top.first()
    start = top.select("row", F.lit(None).cast("string").alias("subroot"),
                       F.array().cast("array<struct<before: string, after: string>>").alias("path"))
    tops = _descend(upper, start).select("row.row", F.col("row.digest").alias("subroot"), "path")
    return _descend(levels, tops).select(
        "row.*", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "path")
