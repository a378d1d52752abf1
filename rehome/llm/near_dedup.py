"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most four bits differ in at most one
bit within one of three segments. Every fingerprint is therefore indexed under
64 keys: one for each bit, made of that bit's segment with the bit left out.
Fingerprints that share a key are compared; all true links share at least one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rehome.llm.components import connected_components
from rehome.llm.staging import stage

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Shingles hashed before their bits are added up, and links kept before they are merged.
SHINGLES_AT_ONCE = 1 << 16
LINKS_AT_ONCE = 1 << 20


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text: a bit is set if over half of the shingle hashes have it.

    ASCII letters are lower-cased, words are separated by ASCII white space,
    shingles keep their repeats. A text with fewer words is one shingle; one
    without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:max(1, len(words) - shingle_words + 1)]
    ends = ends[min(shingle_words, len(words)) - 1:]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = [xxhash.xxh64_intdigest(line[i:j], HASH_SEED)
                  for i, j in zip(starts[part].tolist(), ends[part].tolist())]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fingerprint)``, the 64 bits held in a signed long."""

    @pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        hashes = [simhash(t, shingle_words) for t in texts]
        return pd.Series(np.array(hashes, np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), fingerprint(F.encode(text_col, "UTF-8")).alias("fingerprint"))


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """``(lowest bit, width)`` of the fewest segments of which one differs in at most one bit."""
    count = max_distance // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def variant_keys(fingerprint: str, max_distance: int = MAX_DISTANCE) -> list:
    """The 64 index keys of a fingerprint column: bit number and the rest of that bit's segment."""
    keys = []
    for low, width in _segments(max_distance):
        segment = F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << width) - 1))
        for bit in range(width):
            rest = F.shiftrightunsigned(segment, bit + 1) * (1 << bit) + segment.bitwiseAND(F.lit((1 << bit) - 1))
            keys.append(F.struct(F.lit(low + bit).cast("byte").alias("bit"), rest.alias("rest")))
    return keys


def _merge_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections as the links ``a - b``, as one link from each node to its group's least node."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = index[:len(a)], index[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], least)
        np.minimum.at(new, label[right], least)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _links(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal keys (sorted), between fingerprints at most ``max_distance`` bits apart."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    left = np.arange(len(keys))
    left_over = np.repeat(starts + sizes, sizes) - left  # rows from here to the end of the run
    a = b = np.empty(0, prints.dtype)
    shift = 1
    while len(left := left[left_over[left] > shift]):
        x, y = prints[left], prints[left + shift]
        near = np.bitwise_count(x ^ y) <= max_distance
        a, b = np.concatenate([a, x[near]]), np.concatenate([b, y[near]])
        if len(a) > LINKS_AT_ONCE:
            a, b = _merge_links(a, b)
        shift += 1
    return _merge_links(a, b) if len(a) else (a, b)


def _link_runs(max_distance: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare rows (bit, rest, fingerprint) sorted by key; a run that spans batches is held until it ends."""
    keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

    def found(k, p):
        a, b = _links(k, p, max_distance)
        if len(a):
            yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    for batch in batches:
        bit, rest, own = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        keys = np.r_[keys, bit.astype(np.int64) << 56 | rest]
        prints = np.r_[prints, own.view(np.uint64)]
        if len(keys) and keys[0] != keys[-1]:
            cut = int(np.searchsorted(keys, keys[-1]))
            yield from found(keys[:cut], prints[:cut])
            keys, prints = keys[cut:], prints[cut:]
    if len(keys):
        yield from found(keys, prints)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints link when at most ``max_distance`` bits differ, and a component
    holds all that links reach; ``component_id`` is its smallest id. Equal
    fingerprints are one node from the start, so thousands of copies cost no
    comparisons. Texts that are NULL or have no words have fingerprint zero and
    link like any other. Repeated rows give repeated results, no rows give none.
    """
    prints = stage(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    # A few bytes a row become 64 rows, so the rows are spread before they multiply.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = nodes.repartition(tasks, "fingerprint")
    keyed = spread.select(F.explode(F.array(*variant_keys("fingerprint", max_distance))).alias("key"), "fingerprint")
    runs = keyed.select("key.bit", "key.rest", "fingerprint").repartition("bit", "rest") \
        .sortWithinPartitions("bit", "rest")
    links = runs.mapInArrow(partial(_link_runs, max_distance), "a long, b long")
    linked = connected_components(links).withColumnRenamed("node", "fingerprint")
    joined = nodes.join(linked, "fingerprint", "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component"))
    groups = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = joined.join(groups, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_distance)
    dropped = stage(groups.where(F.col(id_col) > F.col("component_id")).select(id_col), "near_duplicates")
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
