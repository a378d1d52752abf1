"""Exact top-k search by inner product with the threshold algorithm.

For every dimension the vectors are sorted by their component. A query walks
all lists at once, each from the end that raises its score, and scores every
vector that it meets. The components at the current depth bound the score of
all vectors not met yet; once that bound is below the k-th best score, the
result is final.

The vectors are cut into blocks of bounded size, each with its own lists, and
groups of queries are sent to the blocks. That goes in rounds, each after the first over
as many blocks as all before it. A query takes its k-th best score so far along as a floor:
blocks stop once their bound is below it and return nothing below it, so a round
returns about k vectors for each query, however many blocks it has.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rehome.llm.staging import stage

#: Vectors in a block and queries sent to it together; they bound a task's memory.
BLOCK_ROWS = 8_192
QUERY_ROWS = 32_768
FIRST_DEPTH = 32
#: Blocks searched in the first round, at the same time and without floors.
FIRST_BLOCKS = 16
LEAST = np.iinfo(np.int64).min


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of integers; missing components at the end are zero."""
    lengths = vectors.combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), width), np.int64)
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = flat
    return out


class SortedLists:
    """A block of vectors with one list for each dimension, sorted by component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        self.values = np.sort(vectors, axis=0).T

    def search(self, query: np.ndarray, own_id: int, k: int, floor: int = LEAST) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best that reach ``floor``, the smaller id first where scores are equal."""
        n = len(self.ids)
        rising, falling = np.flatnonzero(query < 0), np.flatnonzero(query > 0)
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        met = self.ids == own_id
        depth, step = 0, FIRST_DEPTH
        while depth < n:
            until = min(n, depth + step)
            new = np.zeros(n, bool)
            if len(rising) + len(falling) and until < n:
                new[self.order[rising, depth:until]] = True
                new[self.order[falling, n - until:n - depth]] = True
            else:
                new[:], until = True, n
            rows = np.flatnonzero(new & ~met)
            met |= new
            best_ids = np.r_[best_ids, self.ids[rows]]
            best = np.r_[best, self.vectors[rows] @ query]
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
            if until < n and (len(best) == k or floor > LEAST):
                bound = (self.values[rising, until] @ query[rising]
                         + self.values[falling, n - 1 - until] @ query[falling])
                if bound < max(floor, best[-1] if len(best) == k else LEAST):
                    break
            depth, step = until, step * 2
        return best_ids[best >= floor], best[best >= floor]


def _search_block(k: int, vectors: pa.Table, queries: pa.Table) -> pa.Table:
    found = {"query_id": [], "vec_id": [], "score": []}
    if len(vectors) and len(queries):
        width = max(int(pc.max(pc.list_value_length(t["vector"])).as_py()) for t in (vectors, queries))
        lists = SortedLists(vectors["id"].to_numpy(), _matrix(vectors["vector"], width))
        floors = pc.fill_null(queries["floor"], LEAST).to_numpy()
        for own_id, query, floor in zip(queries["id"].to_numpy(), _matrix(queries["vector"], width), floors):
            ids, scores = lists.search(query, own_id, k, floor)
            found["query_id"].append(np.full(len(ids), own_id))
            found["vec_id"].append(ids)
            found["score"].append(scores)
    return pa.table({c: np.concatenate([np.empty(0, np.int64), *parts]) for c, parts in found.items()})


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
          vector_col: str = "vector") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest inner product for each query.

    Vectors are arrays of integers, small enough for a product to fit a long;
    where one is shorter, its missing components count as zero. Ties go to the
    smaller id, and a query never finds its own id. Rows without an id or
    vector, or with a NULL component, take no part. Of rows that share an id
    the least vector counts. A query with fewer than ``k`` others finds all.
    """

    def clean(df: DataFrame) -> DataFrame:
        whole = F.col(id_col).isNotNull() & F.forall(vector_col, lambda x: x.isNotNull())
        return df.where(whole).groupBy(F.col(id_col).cast("long").alias("id")).agg(
            F.min(F.col(vector_col).cast("array<long>")).alias("vector"))

    blocks = vectors.count() // BLOCK_ROWS + 1
    groups = queries.count() // QUERY_ROWS + 1
    everywhere = lambda start, end, name: F.explode(F.sequence(F.lit(start), F.lit(end - 1)).cast("array<long>")).alias(name)
    held = stage(clean(vectors).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), "search_vectors")
    asked = stage(clean(queries).withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups))), "search_queries")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best, done = None, 0
    while done < blocks:
        until = min(blocks, max(FIRST_BLOCKS, 2 * done))
        known = asked.withColumn("floor", F.lit(None).cast("long")) if best is None else asked.join(
            best.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor")), "id", "left")
        searched = held.where(F.col("block").between(done, until - 1)).select("id", "vector", "block", everywhere(0, groups, "group"))
        sent = known.select("id", "vector", everywhere(done, until, "block"), "group", "floor")
        found = searched.groupBy("block", "group").cogroup(sent.groupBy("block", "group")).applyInArrow(
            partial(_search_block, k), "query_id long, vec_id long, score long")
        merged = found if best is None else found.union(best.select("query_id", "vec_id", "score"))
        best = stage(merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "search_best")
        done = until
    return best.select("query_id", "rank", "vec_id", "score")
