"""Compression of integer vectors into short codes, one digit for each part of a vector.

A vector is cut into parts, and each part is replaced by the index of the
nearest entry in its position's codebook. Codebooks are learned in rounds that
assign every part and then move each entry to the middle of its parts.

The search for the nearest entry remembers grid cells. All parts in one cell of a
coarse grid share their candidates: an entry is none if another one is nearer
from anywhere in the cell, that is if its smallest distance to the cell exceeds
the other's largest. Only candidates are compared with the part itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Edge of a grid cell. Wider cells are met again more often, narrower ones have fewer candidates.
CELL_WIDTH = 256
#: Cells that a task remembers for each part before it starts afresh, and numbers it works on at once.
REMEMBERED_CELLS = 50_000
NUMBERS_AT_ONCE = 2 ** 22
#: Components are held within this distance of zero, so that squared distances fit into 64 bits.
LARGEST = 2 ** 25


class NearestEntry:
    """Finds the nearest entry of one codebook, of equally near ones the first."""

    def __init__(self, entries: np.ndarray, width: int = CELL_WIDTH):
        self.entries, self.width = entries, width
        self.known: dict[bytes, int] = {}
        self.candidates = np.zeros((0, len(entries)), bool)

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to some point of each cell."""
        low = cells[:, None] * self.width
        below, above = low - self.entries, self.entries - (low + self.width - 1)
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        farthest = (np.minimum(below, above) ** 2).sum(axis=2)
        return nearest <= farthest.min(axis=1, keepdims=True)

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each point's nearest entry, and its squared distance."""
        count, size = points.shape
        if not size:
            return np.zeros(count, np.int64), np.zeros(count, np.int64)
        cells = np.ascontiguousarray(points // self.width)
        keys, first, cell = np.unique(cells.view(f"V{8 * size}").ravel(), return_index=True, return_inverse=True)
        keys = [key.tobytes() for key in keys]
        if len(self.known) + len(keys) > REMEMBERED_CELLS:
            self.known, self.candidates = {}, self.candidates[:0]
        new = [at for at, key in enumerate(keys) if key not in self.known]
        self.known.update((keys[at], len(self.candidates) + n) for n, at in enumerate(new))
        self.candidates = np.concatenate([self.candidates, self._candidates(cells[first[new]])])
        open_ = self.candidates[[self.known[key] for key in keys]][cell]
        point, entry = np.nonzero(open_)
        distance = ((points[point] - self.entries[entry]) ** 2).sum(axis=1)
        starts = np.searchsorted(point, np.arange(count))
        least = np.minimum.reduceat(distance, starts)
        return np.minimum.reduceat(np.where(distance == least[point], entry, len(self.entries)), starts), least


@dataclass
class Codebooks:
    """The entries for each part of a vector, and where the parts begin and end."""

    entries: list[np.ndarray]
    bounds: list[int]

    def digest(self) -> str:
        """SHA-256 of all entries' components in order, written as decimal numbers with commas between them."""
        numbers = [str(x) for part in self.entries for x in part.ravel().tolist()]
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()

    def assigner(self):
        """A function that finds the entry and the squared distance of every part of many vectors."""
        search = [NearestEntry(entries) for entries in self.entries]
        cuts = list(zip(self.bounds, self.bounds[1:]))
        at_once = max(1, NUMBERS_AT_ONCE // max(1, max(entries.size for entries in self.entries)))

        def assign(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            found = [np.stack([np.stack(part.find(vectors[at:at + at_once, a:b])) for part, (a, b) in zip(search, cuts)])
                     for at in range(0, len(vectors), at_once)]
            both = np.concatenate([np.zeros((len(cuts), 2, 0), np.int64), *found], axis=2)
            return both[:, 0].T, both[:, 1].T

        return assign


def _matrix(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have the expected length and no NULL, and those as rows of a matrix."""
    numbers, owner = vectors.flatten(), pc.list_parent_indices(vectors).to_numpy()
    fits = pc.fill_null(pc.list_value_length(vectors), -1).to_numpy() == length
    fits[owner[numbers.is_null().to_numpy(zero_copy_only=False)]] = False
    rows = numbers.fill_null(0).to_numpy()[fits[owner]].reshape(fits.sum(), length)
    return fits, np.clip(rows, -LARGEST, LARGEST)


def _whole(vector: Column) -> Column:
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull())


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", *, parts: int = 8,
                  entries: int = 16, rounds: int = 6) -> Codebooks:
    """Learn a codebook of at most 256 entries for each part from all vectors, an array of longs each.

    The vectors with the smallest ids are the first entries; with fewer vectors
    there are fewer entries. Each round reads ``vectors`` once, so they should be
    a stored table. Vectors that are NULL, hold a NULL or have another length
    than most (of equally frequent lengths the largest) take no part. If the
    length isn't a multiple of ``parts``, some parts are one longer.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    vector = F.col(f"`{vector_col}`")
    used = vectors.select(F.col(f"`{id_col}`").alias("id"), vector.alias("vector")).where(_whole(vector))
    usual = used.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = usual["length"] if usual else 0
    bounds = [part * length // parts for part in range(parts + 1)]
    first = used.where(F.size("vector") == length).orderBy("id", "vector").limit(entries).collect()
    start = np.clip(np.array([row["vector"] for row in first], object).reshape(len(first), length), -LARGEST, LARGEST)
    books = Codebooks([start[:, a:b].astype(np.int64) for a, b in zip(bounds, bounds[1:])], bounds)
    for _ in range(rounds if first else 0):
        books = _moved(used.select("vector"), books)
    return books


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry in the middle of the parts assigned to it. Tasks send sums, whose number only the codebooks bound."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assign = books.assigner()
        numbers = np.zeros((len(books.entries), len(books.entries[0])), np.int64)
        totals = [np.zeros_like(entries) for entries in books.entries]
        for batch in batches:
            _, rows = _matrix(batch.column(0), books.bounds[-1])
            chosen, _ = assign(rows)
            for part, total in enumerate(totals):
                np.add.at(numbers[part], chosen[:, part], 1)
                np.add.at(total, chosen[:, part], rows[:, books.bounds[part]:books.bounds[part + 1]])
        for part, total in enumerate(totals):
            entry, place = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, part)), pa.array(entry), pa.array(place),
                                              pa.array(numbers[part][entry]), pa.array(total.ravel())],
                                             ["part", "entry", "place", "number", "total"])

    sums = vectors.mapInArrow(add_up, "part long, entry long, place long, number long, total long")
    moved = [entries.copy() for entries in books.entries]
    for row in sums.groupBy("part", "entry", "place").agg(F.sum("number"), F.sum("total")).collect():
        part, entry, place, number, total = row
        if number:
            moved[part][entry, place] = total // number
    return Codebooks(moved, books.bounds)


def encode_vectors(df: DataFrame, books: Codebooks, vector_col: str = "vector") -> DataFrame:
    """``df`` with ``code`` and ``error`` in place of ``vector_col``.

    ``code`` holds two hex digits for each part, ``error`` is the squared
    distance from the vector that they stand for. Both are NULL for a vector that is NULL,
    holds a NULL or has another length than the codebooks. Existing columns of
    these names are replaced.
    """
    kept = [field for field in df.schema.fields if field.name not in ("code", "error", vector_col)]
    schema = T.StructType([*kept, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assign = books.assigner()
        for batch in batches:
            fits, rows = _matrix(batch.column(-1), books.bounds[-1])
            if not len(books.entries[0]):
                fits[:] = False
            place = np.where(fits, np.cumsum(fits) - 1, -1)
            codes, errors = [None], [None]
            if fits.any():
                chosen, distances = assign(rows)
                codes = [row.tobytes().hex() for row in chosen.astype(np.uint8)] + codes
                errors = distances.sum(axis=1).tolist() + errors
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([codes[p] for p in place], pa.string()),
                                              pa.array([errors[p] for p in place], pa.int64())], schema.names)

    # Numbered names on the way in, because dots in names would be taken for access to fields.
    columns = [F.col(f"`{field.name}`").alias(f"column{n}") for n, field in enumerate(kept)]
    return df.select(*columns, F.col(f"`{vector_col}`").alias("vector")).mapInArrow(run, schema)


def decode_vector(code: str | Column, books: Codebooks) -> Column:
    """The vector that a code stands for; NULL stays NULL."""
    code = F.col(code) if isinstance(code, str) else code
    entry = lambda part: F.conv(F.substring(code, 2 * part + 1, 2), 16, 10).cast("int") + 1
    parts = [F.element_at(F.lit(entries.tolist()), entry(part)) for part, entries in enumerate(books.entries)
             if entries.shape[1]]
    return F.when(code.isNotNull(), F.concat(*parts) if parts else F.array().cast("array<bigint>"))
