"""Remove passages that an earlier document already has.

The windows of ``k`` words are the edges of a de Bruijn graph over the corpus:
each leads from its first words to its last. Only repeated edges matter, and
they are found without shuffling all windows. Every window has a marker, the
least hash of the shorter word groups in it, and neighbouring windows mostly
share theirs. Windows whose marker occurs in one document only are unique; a
filter built from the other markers tells which windows to compare at all.

Each repeated edge gets the coordinates of its first source by a join.
Where neighbouring edges of a document continue at neighbouring coordinates of
one source, the path does not branch, and they compact into one span. Edges are
equal if two independent hashes of their words are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rehome.llm.bloom import FILTER_CELLS, fill_filter, hits, join_few
from rehome.llm.staging import set_aside, stage

WINDOW = 13
MARKER = 6
U = np.uint64
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
#: Part of a marker that is kept: markers only narrow the search, so a few false matches do no harm.
MARKER_BITS = U(2 ** 40 - 1)
#: Bytes hashed at a time.
BYTES_AT_ONCE = 1 << 18


def _scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


class _Rolling:
    """Hashes of runs within a sequence of 64-bit integers, as polynomials modulo 2^64 in an odd base."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2 ** 64)
        self.powers = self.inverses = np.ones(1, U)

    def grow(self, n: int) -> None:
        if len(self.powers) < n:
            self.powers = np.cumprod(np.r_[U(1), np.full(n - 1, self.base, U)])
            self.inverses = np.cumprod(np.r_[U(1), np.full(n - 1, self.inverse, U)])

    def runs(self, values: np.ndarray, length: int) -> np.ndarray:
        """A hash of every ``length`` neighbours."""
        self.grow(len(values) + 1)
        sums = np.r_[U(0), np.cumsum(values * self.powers[:len(values)])]
        return _scramble((sums[length:] - sums[:-length]) * self.inverses[:len(sums) - length])


def _byte_values() -> np.ndarray:
    values = _scramble(np.arange(1, 257, dtype=U) * U(0x9E3779B97F4A7C15)) | U(1)
    return np.where(SPACES, U(0), values)


class WordHasher:
    """Hashes of words, windows and markers, computed for many words at once."""

    def __init__(self, window: int = WINDOW, marker: int = MARKER):
        self.window, self.marker = window, min(marker, window)
        self.letters, self.words, self.check = (_Rolling(b) for b in (
            0x5851F42D4C957F2D, 0x2545F4914F6CDD1D, 0x369DEA0F31A53F85))
        self.values = _byte_values()

    def word_hashes(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each word of ``text``, and where the words start."""
        hashes, places, at, data = [np.empty(0, U)], [np.empty(0, np.int64)], 0, np.frombuffer(text, np.uint8)
        while at < len(data):
            end = at + BYTES_AT_ONCE
            while end < len(data) and not SPACES[data[end]]:
                end += 1
            part = data[at:end]
            space = SPACES[part]
            starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
            if len(starts):
                self.letters.grow(len(part))
                sums = np.add.reduceat(self.values[part] * self.letters.powers[:len(part)], starts)
                hashes.append(_scramble(sums * self.letters.inverses[starts]))
                places.append(starts + at)
            at = end
        return np.concatenate(hashes), np.concatenate(places)

    def windows(self, texts: list[bytes | None]) -> tuple[np.ndarray, ...]:
        """``(row, position, hash, check, marker)`` of every window of the texts, in order."""
        texts = [t or b"" for t in texts]
        words, starts = self.word_hashes(b" ".join(texts))
        first = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
        row = np.repeat(np.arange(len(texts)), np.diff(first))
        count = max(0, len(words) - self.window + 1)
        at = np.flatnonzero(row[:count] == row[self.window - 1:]) if count else np.empty(0, np.int64)
        if not len(at):
            return at, at, at.view(U), at, at.view(U)
        least = self.words.runs(words, self.marker)
        span, wanted = 1, self.window - self.marker + 1
        while span < wanted:
            step = min(span, wanted - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        hashes, checks = self.words.runs(words, self.window), self.check.runs(words, self.window) >> U(48)
        return row[at], at - first[row[at]], hashes[at], checks[at].astype(np.int64), least[at]


def _some_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes | None]]]:
    """Ids and texts, a bounded number of bytes at a time (at least one text)."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = [0, *(np.flatnonzero(np.diff(sizes // BYTES_AT_ONCE)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            part = batch.slice(start, end - start)
            yield part.column(0).to_numpy(zero_copy_only=False), part.column(1).to_pylist()


def _compact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join edges (doc, pos, source, source_pos), sorted, into spans while both coordinates go on by one."""
    for batch in batches:
        doc, pos, source, source_pos = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if len(doc):
            ends = (np.diff(doc) != 0) | (np.diff(pos) != 1) | (np.diff(source) != 0) | (np.diff(source_pos) != 1)
            first, last = np.flatnonzero(np.r_[True, ends]), np.flatnonzero(np.r_[ends, True])
            yield pa.RecordBatch.from_pydict({
                "id": doc[first], "start": pos[first], "edges": pos[last] - pos[first] + 1,
                "source_id": source[first], "source_start": source_pos[first]})


def _later_copies(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, source_id)`` of every document with exactly the text of one with a smaller id."""
    texts = docs.where(F.col(text_col) != "").select(F.col(id_col).cast("long").alias("id"), F.md5(text_col).alias("digest"))
    first = texts.groupBy("digest").agg(F.min("id").alias("source_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return texts.join(first, "digest").where("id > source_id").select("id", "source_id").distinct()


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                   marker: int = MARKER, filter_cells: int = FILTER_CELLS) -> DataFrame:
    """``(id, start, end, source_id, source_start)``: runs of words that a document with a smaller id also has.

    Positions count words from 0, ``end`` is exclusive, and every span has at
    least ``window`` words. Spans of one document may overlap. A copy of a whole
    earlier text is one span with ``end`` NULL, however short; its windows are
    left out of the search, as those of the first copy stand for them. Ids are
    integers and identify a text. NULL texts have no words.
    """
    hasher = WordHasher(window, marker)
    copies = stage(_later_copies(docs, id_col, text_col), "later_copies")
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = join_few(rows, copies, "id", filter_cells).where("source_id is null").select("id", F.encode("text", "UTF-8"))

    def markers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, some in _some_texts(batches):
            row, _, _, _, marks = hasher.windows(some)
            if len(row):
                new = np.r_[True, (marks[1:] != marks[:-1]) | (row[1:] != row[:-1])]
                yield pa.RecordBatch.from_pydict({"marker": (marks[new] & MARKER_BITS).view(np.int64)})

    shared = texts.mapInArrow(markers, "marker long").groupBy("marker").count().where("count > 1").select("marker")
    bits = docs.sparkSession.sparkContext.broadcast(fill_filter(shared, filter_cells).tobytes())

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(bits.value, np.uint8)
        for ids, some in _some_texts(batches):
            row, pos, hashes, checks, marks = hasher.windows(some)
            if len(row):
                marks &= MARKER_BITS
                keep = hits(table, marks)
                yield pa.RecordBatch.from_pydict({"edge": hashes[keep].view(np.int64), "check": checks[keep].astype(np.int32),
                                                  "id": ids[row[keep]], "pos": pos[keep].astype(np.int32)})

    found = texts.mapInArrow(edges, "edge long, check int, id long, pos int")
    sources = found.groupBy("edge", "check").agg(F.min("id").alias("source_id"), F.min_by("pos", "id").alias("source_pos"))
    repeated = found.join(sources, ["edge", "check"]).where("id > source_id").select(
        "id", F.col("pos").cast("long"), "source_id", F.col("source_pos").cast("long"))
    paths = repeated.repartition("id").sortWithinPartitions("id", "pos").mapInArrow(
        _compact, "id long, start long, edges long, source_id long, source_start long")
    spans = paths.select("id", "start", (F.col("start") + F.col("edges") + (window - 1)).alias("end"),
                         "source_id", "source_start")
    return spans.union(copies.selectExpr("id", "0L", "null", "source_id", "0L"))


def _cut(window: int, texts: pd.Series, starts: pd.Series, copied: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for text, first, copy, last in zip(texts, starts, copied, ends):
        words = (text or b"").split()
        if copy is True and len(words) >= window:
            rows.append((len(words), len(words), b""))
            continue
        if copy is True:
            rows.append((len(words), 0, b" ".join(words)))
            continue
        depth = np.bincount(first, minlength=len(words) + 1) - np.bincount(last, minlength=len(words) + 1)
        keep = np.flatnonzero(np.cumsum(depth)[:len(words)] == 0)
        rows.append((len(words), len(words) - len(keep), b" ".join([words[i] for i in keep.tolist()])))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                             marker: int = MARKER, filter_cells: int = FILTER_CELLS) -> DataFrame:
    """``docs`` plus ``n_words, n_removed, kept_text``, without the words of passages that occur earlier.

    A word goes if it lies in a window of ``window`` words that also starts in a
    document with a smaller id, whether or not that document keeps it. The kept
    words are joined by single spaces. Documents that lose nothing aren't
    shuffled. NULL texts have no words; shorter texts than a window stay whole;
    rows repeated with their id get equal results; existing columns of the
    added names are replaced.
    """
    added = ["n_words", "n_removed", "kept_text"]
    docs, restore = set_aside(docs.drop(*[c for c in added if c not in (id_col, text_col)]), id_col, text_col)
    spans = repeated_spans(docs, id_col, text_col, window, marker, filter_cells)
    cuts = spans.groupBy(F.col("id").alias("_cut_id")).agg(
        F.collect_list("start").alias("_starts"), F.collect_list("end").alias("_ends"),
        F.bool_or(F.col("end").isNull()).alias("_copied"))
    joined = join_few(docs.withColumn("_cut_id", F.col(id_col).cast("long")), stage(cuts, "repeated_spans"),
                      "_cut_id", filter_cells)

    @pandas_udf("n_words long, n_removed long, kept_text binary")
    def cut_words(texts: pd.Series, starts: pd.Series, copied: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return _cut(window, texts, starts, copied, ends)

    cut = joined.where("_starts is not null").withColumn(
        "_cut", cut_words(F.encode(text_col, "UTF-8"), "_starts", "_copied", "_ends"))
    spaces, text = r"[\x20\x09-\x0D]+", F.coalesce(text_col, F.lit(""))
    whole = joined.where("_starts is null").select(
        *docs.columns, F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_words"),
        F.lit(0).cast("long").alias("n_removed"),
        F.regexp_replace(F.regexp_replace(text, rf"^{spaces}|{spaces}\z", ""), spaces, " ").alias("kept_text"))
    return restore(whole.union(cut.select(*docs.columns, "_cut.n_words", "_cut.n_removed",
                                          F.col("_cut.kept_text").cast("string"))))
