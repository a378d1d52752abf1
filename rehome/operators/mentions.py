"""Search all texts for any number of terms in one pass.

Each term is looked up by its rarest piece: of all its substrings of eight
bytes - or four, two or one if the term is shorter - the one that the fewest terms share.
Every text is read once, and wherever it has a piece that may be some term's, the piece
is emitted with the bytes around it. Only those are joined to the terms and compared in full.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rehome.sources.tables import write_once

PIECE_SIZES = (8, 4, 2, 1)
#: Bits of the filter that tells which pieces are looked for: 4 MB, whatever the number of terms. Beyond some
#: millions of terms more places pass it in vain.
FILTER_BITS = 2 ** 25
#: Odd number that spreads the bits of a piece, by its multiples, over the upper end of 64 bits.
SPREAD = 0x9E3779B97F4A7C15
#: Bytes of text that a Python worker searches at once; a longer text is searched in stretches.
SEARCHED_AT_ONCE = 2 ** 19


def _pieces(data: bytes, size: int) -> np.ndarray:
    """All substrings of ``size`` bytes, as integers."""
    held = np.frombuffer(data, np.uint8).astype(np.uint64)
    count = max(0, len(held) - size + 1)
    found = np.zeros(count, np.uint64)
    for at in range(size):
        found = found << np.uint64(8) | held[at:at + count]
    return found


def _filter_places(pieces: np.ndarray, size: int) -> np.ndarray:
    mixed = (pieces + np.uint64(size)) * np.uint64(SPREAD)
    return (mixed >> np.uint64(64 - (FILTER_BITS.bit_length() - 1))).astype(np.int64)


def _term_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for term in batch.column(0).to_pylist():
            size = next(s for s in PIECE_SIZES if s <= len(term))
            pieces = np.unique(_pieces(term, size))
            rows += zip([term] * len(pieces), [size] * len(pieces), pieces.view(np.int64).tolist(),
                        _filter_places(pieces, size).tolist())
        yield pa.RecordBatch.from_pylist([dict(zip(("term", "size", "piece", "place"), r)) for r in rows], pa.schema([
            ("term", pa.binary()), ("size", pa.int32()), ("piece", pa.int64()), ("place", pa.int64())]))


def find_places(texts: pa.RecordBatch, known: np.ndarray, sizes: list[int], longest: int) -> Iterator[pa.RecordBatch]:
    """Every place in ``texts`` with a piece that passes the filter ``known``, and the bytes around it.

    A batch is returned for about ``SEARCHED_AT_ONCE`` bytes of text, because with
    many terms the places take more memory than the texts.
    """
    owners, found_sizes, found, around, searched = [], [], [], [], 0

    def places() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            texts.column(0).take(pa.array(owners, pa.int64())), pa.array(found_sizes, pa.int32()),
            pa.array(found, pa.int64()), pa.array(around, pa.binary())], ["key", "size", "piece", "around"])

    for at, text in enumerate(texts.column(1)):
        data = text.as_py()
        for start in range(0, len(data), SEARCHED_AT_ONCE):
            for size in sizes:
                here = _pieces(data[start:start + SEARCHED_AT_ONCE + size - 1], size)
                filtered = _filter_places(here, size)
                hits = np.flatnonzero(known[filtered >> 3] >> (filtered & 7).astype(np.uint8) & 1)
                for hit in (hits + start).tolist():
                    owners.append(at)
                    around.append(data[max(0, hit - longest + size):hit + longest])
                found += here[hits].view(np.int64).tolist()
                found_sizes += [size] * len(hits)
            searched += min(len(data) - start, SEARCHED_AT_ONCE)
            if searched >= SEARCHED_AT_ONCE:
                yield places()
                owners, found_sizes, found, around, searched = [], [], [], [], 0
    yield places()


def find_mentions(texts: DataFrame, key: str, text: str, terms: DataFrame, term: str) -> DataFrame:
    """``(key, term)`` for every text and each distinct term that occurs in it, case ignored; ``term`` is in lower case.

    Terms are literal substrings: no character is a wildcard, and spaces count.
    NULL texts and terms, and empty terms, match nothing. The work grows with the
    length of the texts and with the places where a term may occur, not with
    texts times terms.
    """
    wanted = terms.select(F.encode(F.lower(term), "UTF-8").alias("term")).where(F.octet_length("term") > 0).distinct()
    pieces = wanted.mapInArrow(_term_pieces, "term binary, size int, piece long, place long")
    shared = pieces.groupBy("size", "piece").agg(F.count(F.lit(1)).alias("holders"))
    rarest = pieces.join(shared, ["size", "piece"]).groupBy("term").agg(
        F.min_by(F.struct("size", "piece", "place"), F.struct("holders", "piece")).alias("rarest")).select("term", "rarest.*")
    rarest = write_once(rarest, "search_terms")

    # Spark's bitmaps hold 32768 bits each, so the driver receives at most FILTER_BITS / 32768 of them.
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    maps = rarest.groupBy(F.shiftright("place", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("place").bitwiseAND(32767)).alias("bits"))
    for row in maps.toLocalIterator():
        bits[row["part"] * 4096:(row["part"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    longest, sizes = rarest.agg(F.max(F.octet_length("term")), F.collect_set("size")).first()
    looked_for = texts.sparkSession.sparkContext.broadcast(bits.tobytes())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(looked_for.value, np.uint8)
        for batch in batches:
            yield from find_places(batch, known, sizes, longest)

    kind = texts.schema[key].dataType.simpleString()
    read = texts.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.encode(F.lower(text), "UTF-8").alias("text"))
    candidates = read.mapInArrow(scan, f"key {kind}, size int, piece long, around binary")
    met = candidates.join(rarest.drop("place"), ["size", "piece"]).where(F.contains("around", "term"))
    return met.select(F.col("key").alias(key), F.decode("term", "UTF-8").alias(term)).distinct()


# Executors may not have this package installed; ship this module's code with
# the tasks that run it instead of importing it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
