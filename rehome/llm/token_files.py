"""Write token ids to compressed binary files in order, and read them back.

A file holds whole documents: a header, a table of document ids and lengths,
and blocks of ids from the range coder, each with its own model and checksum.
File names sort in the order of the documents. Files are written by the
executors under a temporary name and renamed, so a repeated task replaces its
own file and leaves no part of one.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rehome.llm.range_coder import BLOCK_IDS, decode_block, encode_block
from rehome.llm.staging import stage
from rehome.llm.word_bpe import byte_signs, byte_slices, gather_runs, run_starts
from rehome.sources.files import write_files
from rehome.sources.storage import exists

#: Runs of letters that are merged in one call, and bytes of encoded pieces that a Python worker remembers.
WORDS_IN_LINE = 1_000
REMEMBERED_BYTES = 2 ** 23
#: Latin and Cyrillic letters.
LETTERS = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{23F}\x{400}-\x{47F}"
#: Kinds of bytes. Texts are never cut beside an unknown one unless white space is there. The first byte of a letter
#: of two makes the next one a letter, but for two signs among them.
UNKNOWN, LETTER, DIGIT, SIGN, APOSTROPHE, SPACE, BREAK, LEAD = range(8)
NO_LETTERS = ["\u00d7", "\u00f7"]
MAGIC = b"IDS1"
#: Magic, version of the layout, documents, ids in all, and bytes of the document table.
HEADER = "<4sIQQQ"


def pack_file(doc_ids: list[int], documents: list[np.ndarray], vocabulary: int) -> bytes:
    """Documents with their ids as the bytes of one file."""
    lengths = np.array([len(d) for d in documents], "<i8")
    table = zlib.compress(np.diff(np.array(doc_ids, "<i8"), prepend=0).astype("<i8").tobytes() + lengths.tobytes())
    ids = np.concatenate([np.empty(0, np.int64), *documents])
    blocks = [encode_block(ids[at:at + BLOCK_IDS], vocabulary) for at in range(0, len(ids), BLOCK_IDS)]
    return struct.pack(HEADER, MAGIC, 1, len(doc_ids), len(ids), len(table)) + table + b"".join(blocks)


def file_totals(data: bytes) -> tuple[int, int, int]:
    """Documents and ids of a file, and the length of its document table; ValueError if it is none."""
    if len(data) < struct.calcsize(HEADER) or data[:4] != MAGIC:
        raise ValueError("not a token file")
    return struct.unpack_from(HEADER, data)[2:]


def unpack_file(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(document ids, their lengths, all token ids)``; a damaged file raises ValueError."""
    count, total, table = file_totals(data)
    numbers = np.frombuffer(zlib.decompress(data[struct.calcsize(HEADER):struct.calcsize(HEADER) + table]), "<i8")
    ids, at, held = [np.empty(0, np.int64)], struct.calcsize(HEADER) + table, 0
    while held < total:
        block, at = decode_block(data, at)
        ids.append(block)
        held += len(block)
    return np.cumsum(numbers[:count]), numbers[count:], np.concatenate(ids)


def _byte_kinds() -> bytes:
    kinds = np.full(256, UNKNOWN, np.uint8)
    kinds[0x21:0x7F] = SIGN
    for kind, members in ((LETTER, range(0x41, 0x5B)), (LETTER, range(0x61, 0x7B)), (DIGIT, range(0x30, 0x3A)),
                          (BREAK, range(0x09, 0x0E)), (LEAD, [*range(0xC3, 0xC9), 0xD0, 0xD1])):
        kinds[list(members)] = kind
    kinds[ord("'")], kinds[ord(" ")] = APOSTROPHE, SPACE
    return kinds.tobytes()


def _pair_cuts() -> bytes:
    """For two neighbours of kinds ``a`` and ``b``, at ``8 * a + b``: 1 for a cut between them, plus 2 for one before both."""
    cuts = np.zeros(256, np.uint8)
    signs, spaces = (SIGN, APOSTROPHE), (SPACE, BREAK)
    for a in range(LETTER, LEAD):
        for b in range(LETTER, LEAD + 1):
            if a in spaces:
                # The last white space before a word stands apart from the others, and a space belongs to the word.
                cuts[8 * a + b] = 0 if b in spaces else 2 + (a == BREAK)
            else:
                alike = a == b or {a, b} == {LETTER, LEAD} or (a in signs and b in signs)
                # An apostrophe may begin a contraction.
                cuts[8 * a + b] = not alike and not (a == APOSTROPHE and b in (LETTER, LEAD))
    return cuts.tobytes()


BYTE_KINDS, PAIR_CUTS = _byte_kinds(), _pair_cuts()


def cut_texts(texts: pa.Array, whole: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts, which aren't all empty, and their number in each text.

    Texts are cut only where the usual pattern of byte-level tokenizers ends a
    piece whatever else the text holds, and never within or right before one of ``whole``.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2].slice(int(offsets[0]), int(offsets[-1] - offsets[0])).to_pybytes()
    offsets = offsets - offsets[0]
    kinds = np.frombuffer(data.translate(BYTE_KINDS), np.uint8)
    for part in whole:
        if part in data:
            kinds = kinds & np.frombuffer(data.replace(part, bytes(len(part))).translate(BYTE_KINDS), np.uint8)
    kinds = np.append(kinds, np.uint8(UNKNOWN))
    kinds[1:] |= (kinds[:-1] == LEAD).view(np.uint8)
    pairs = np.frombuffer((kinds[:-1] << 3 | kinds[1:]).tobytes().translate(PAIR_CUTS), np.uint8)
    cuts = np.append(pairs >> 1, np.uint8(1))
    cuts[1:-1] |= pairs[:-1] & 1
    # What follows the last white space of a text is another text.
    cuts[offsets[1:] - 1] = 0
    cuts[offsets] = 1
    ends = np.flatnonzero(cuts.view(bool)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(data))
    return pieces, np.diff(np.searchsorted(ends, offsets))


class WordTokenizer:
    """A tokenizer that cuts texts into pieces and encodes each distinct one once.

    Pieces are remembered for the next texts, and runs of letters go straight to
    the merges. This needs a byte-level tokenizer with the usual pattern; others
    encode whole texts.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.whole = [text.encode() for text in [*NO_LETTERS, *(token.content for token in added)]]
        parts = json.loads(definition)
        cutter = parts["pre_tokenizer"] or {}
        self.merges = None
        if (cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True) and not cutter["add_prefix_space"]
                and not parts["normalizer"] and parts["model"]["type"] == "BPE" and not parts["truncation"] and not parts["padding"]
                and not any(t.lstrip or t.rstrip or t.single_word or t.content.isalpha() or re.search(r"\s", t.content)
                            for t in added)):
            self.merges = Tokenizer(self.tokenizer.model)
            self.merges.pre_tokenizer = pre_tokenizers.Sequence([])
            vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
            self.token_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
            self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
            # Line feeds part the runs of letters, and the merges' alphabet has no space.
            self.signs = np.array([ord(" " if b == 10 else sign) for b, sign in enumerate(byte_signs())], "<u4")
        self.known, self.ids, self.counts = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and their number in each text."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def _merge_letters(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for runs of letters, each with a space before it or without."""
        if not len(runs):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(runs)], runs), "\n")[0].as_buffer()
        signs = self.signs[np.frombuffer(text, np.uint8)].tobytes().decode("utf-32-le").split(" ")
        lines = [signs[at:at + WORDS_IN_LINE] for at in range(0, len(signs), WORDS_IN_LINE)]
        ids = np.concatenate([np.array(self.merges.encode_batch_fast([line], is_pretokenized=True)[0].ids, np.uint32)
                              for line in lines])
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(pc.binary_length(runs).to_numpy())) + 1
        return ids, np.diff(ends, prepend=0)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        letters = pc.match_substring_regex(pieces, rf"^ ?[{LETTERS}]+$")
        ids, counts = self._merge_letters(pieces.filter(letters))
        other_ids, other_counts = self._encode_each(pieces.filter(pc.invert(letters)))
        order = np.argsort(np.argsort(~letters.to_numpy(zero_copy_only=False), kind="stable"))
        counts = np.concatenate([counts, other_counts])
        return gather_runs(np.concatenate([ids, other_ids]), run_starts(counts), counts, order)

    def _remember(self, pieces: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        """Keep the first pieces, among which are the most frequent ones."""
        kept = int(np.searchsorted(np.cumsum(pc.binary_length(pieces).to_numpy()), REMEMBERED_BYTES, "right"))
        # Copies, which don't hold on to the memory of the others.
        self.known, self.counts = pa.concat_arrays([pieces.slice(0, kept), pieces.slice(0, 0)]), counts[:kept].copy()
        self.ids = ids[:self.counts.sum()].copy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, without special tokens around them, and their number in each text."""
        if self.merges is None:
            return self._encode_each(texts)
        if not pc.any(pc.greater(pc.binary_length(texts), 0)).as_py():
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        pieces, numbers = cut_texts(texts, self.whole)
        # Known pieces come first, so they keep their places.
        seen = pa.chunked_array([self.known, pieces]).dictionary_encode().chunks[-1]
        new_ids, new_counts = self._encode_pieces(seen.dictionary.slice(len(self.known)))
        ids, counts = np.concatenate([self.ids, new_ids]), np.concatenate([self.counts, new_counts])
        if len(new_counts):
            self._remember(seen.dictionary, ids, counts)
        ids, lengths = gather_runs(ids, run_starts(counts), counts, seen.indices.to_numpy())
        reached = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(reached[np.concatenate([[0], np.cumsum(numbers)])])


def write_token_files(docs: DataFrame, definition: str, root: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Tokenize ``docs`` and write their ids to files under ``root`` in ascending order of ``id_col``.

    ``definition`` is the JSON text of a tokenizer, and ``end_id`` is put after
    every document. NULL texts count as empty; rows with equal ids stay next to
    each other; rows without an id are refused. Returns ``(key, file_name,
    bytes)`` of the files written; no documents, no files.
    """
    from tokenizers import Tokenizer

    vocabulary = max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1)
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held = shared.value
        if "tokenizer" not in held:
            held["tokenizer"] = WordTokenizer(held["definition"])
        doc_ids, documents, size, files = [], [], 0, 0

        def file() -> pa.RecordBatch:
            name = f"part-{TaskContext.get().partitionId():06d}-{files:06d}.ids"
            return pa.RecordBatch.from_pydict({"name": [name], "content": [pack_file(doc_ids, documents, vocabulary)]})

        for batch in batches:
            for part in byte_slices(batch):
                ids, counts = held["tokenizer"].encode(part.column(1))
                for doc_id, own in zip(part.column(0).to_pylist(), np.split(ids, np.cumsum(counts)[:-1])):
                    doc_ids.append(doc_id)
                    documents.append(np.append(own, end_id).astype(np.int32))
                    size += len(documents[-1])
                    if size >= BLOCK_IDS:
                        yield file()
                        doc_ids, documents, size, files = [], [], 0, files + 1
        if doc_ids:
            yield file()

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.raise_error(F.lit("a document has no id"))).alias("id"),
                       F.make_valid_utf8(F.coalesce(text_col, F.lit(""))).alias("text"))
    files = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(pack, "name string, content binary")
    return stage(write_files(files, F.col("name"), F.col("content"), root), "token_files_written")


def read_token_files(spark: SparkSession, root: str) -> DataFrame:
    """``(id, start, ids)`` of every document under ``root``.

    ``start`` counts the ids of all documents before it, and ``ids`` holds its
    own as little-endian unsigned 32-bit integers. Damaged files raise an error;
    a table without documents has no files and gives no rows.
    """

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"path": batch.column(0), "total": pa.array(
                [file_totals(c.as_py())[1] for c in batch.column(1)], pa.int64())})

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids, lengths, ids = unpack_file(content.as_py())
                ends = np.cumsum(lengths)
                packed = ids.astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "path": [path] * len(doc_ids), "id": doc_ids, "before": ends - lengths,
                    "ids": [packed[a:b].tobytes() for a, b in zip((ends - lengths).tolist(), ends.tolist())]})

    if not exists(root):
        return spark.createDataFrame([], "id long, start long, ids binary")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.ids").load(root).select("path", "content")
    # One row for each file of two million ids or more, so a single task can add them up.
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.mapInArrow(totals, "path string, total long").select(
        "path", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    # Stored, so that the planner knows how small they are and leaves the documents where they are read.
    starts = stage(starts, "token_file_starts")
    read = files.mapInArrow(documents, "path string, id long, before long, ids binary")
    return read.join(starts, "path").select("id", (F.col("first") + F.col("before")).alias("start"), "ids")
