"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

For every prefix of a piece of text exactly one token can end the prefix's
encoding. It is the one that covers the end and whose predecessor - the last
token of the shorter prefix - it may follow. So one pass over the bytes fills a
table of last tokens, and walking back through it gives the encoding. The table
of a prefix never changes when bytes are appended, and after an edit it agrees
with the old table again as soon as one token length of entries does.

A token may follow another unless some merge across their border would have
been applied before both were complete.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Splits a text into pieces that are encoded separately: contractions, letters, digits, other
#: signs (each with a leading space if there is one) and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Pieces up to this length share the last tokens of their prefixes; a longer one gets its own table.
WORD_BYTES = 100
#: Bytes of encoded words, and judged token pairs and prefixes, that a Python worker remembers before it
#: starts afresh; a dictionary entry counts for its overhead too.
REMEMBERED_BYTES = 2 ** 26
ENTRY_BYTES = 200
REMEMBERED_PAIRS = 300_000
ROWS_AT_ONCE = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file (base64 token, space, id on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def split_tokens(ranks: dict[bytes, int]) -> dict[int, tuple[int, int]]:
    """The two tokens whose merge makes each longer token.

    A token that no sequence of merges makes is left out; it can only stand
    for a whole piece.
    """
    made = {}
    for token, rank in ranks.items():
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], rank))
            if ranks.get(parts[best] + parts[best + 1], rank) >= rank:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        if len(parts) == 2:
            made[rank] = (ranks[parts[0]], ranks[parts[1]])
    return made


class BytePairVocabulary:
    """Tokens, their merges, and which token may follow which."""

    def __init__(self, ranks: dict[bytes, int], made: dict[int, tuple[int, int]] | None = None):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.made = split_tokens(ranks) if made is None else made
        self.merges = {pair: rank for rank, pair in self.made.items()}
        self.usable = {token: rank for token, rank in ranks.items() if len(token) == 1 or rank in self.made}
        self.endings = {token[i:] for token in self.usable for i in range(len(token))}
        self.longest = max(map(len, self.usable), default=1)
        self.judged: dict[int, bool] = {}
        self._edges: tuple[dict, dict] = ({}, {})

    def tokens_ending(self, data: bytes, end: int) -> list[tuple[int, int]]:
        """Start and id of every token that ends at byte ``end`` of ``data``, the longest first."""
        found, start = [], end - 1
        while start >= 0 and (part := data[start:end]) in self.endings:
            if part in self.usable:
                found.append((start, self.usable[part]))
            start -= 1
        return found[::-1]

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that border on one side while ``token`` is built, each with the merge that ends it."""
        if token not in self._edges[side]:
            edge, inner, until = [], token, float("inf")
            while inner in self.made:
                edge.append((inner, until))
                until, inner = inner, self.made[inner][side]
            self._edges[side][token] = [*edge, (inner, until)]
        return self._edges[side][token]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether ``right`` can come directly after ``left`` in an encoding.

        Equal merges run from left to right, so one inside ``left`` comes before
        one across the border, and that before one inside ``right``.
        """
        pair = left << 32 | right
        known = self.judged.get(pair)
        if known is None:
            known, merges, starts = True, self.merges, self._edge(right, 0)
            for a, a_until in self._edge(left, 1):
                for b, b_until in starts:
                    if (a, b) in merges and merges[a, b] < a_until and merges[a, b] <= b_until:
                        known = False
            if len(self.judged) >= REMEMBERED_PAIRS:
                self.judged.clear()
            self.judged[pair] = known
        return known


class PrefixTable:
    """A piece of text with the last token of each of its prefixes."""

    def __init__(self, vocabulary: BytePairVocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []  # last[i]: the token that ends the encoding of data[:i + 1]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; the table so far stays as it is."""
        done = len(self.data)
        self.data += data
        self._fill(done)

    def _fill(self, done: int, old: list[int] | None = None, old_from: int = 0) -> None:
        """Find the last tokens from byte ``done`` on.

        ``old`` holds the last tokens of a text that agrees with this one from
        byte ``old_from`` on, counted from the end. When as many entries in a
        row agree as the longest token has bytes, the rest of ``old`` holds.
        """
        data, last, longest, agreeing = self.data, self.last, self.vocabulary.longest, 0
        for end in range(done + 1, len(data) + 1):
            for start, token in self.vocabulary.tokens_ending(data, end):
                if start == 0 or self.vocabulary.may_follow(last[start - 1], token):
                    last.append(token)
                    break
            if old is not None and end > old_from:
                back = len(data) - end
                agreeing = agreeing + 1 if old[len(old) - 1 - back] == last[-1] else 0
                if agreeing >= longest and end - old_from >= longest:
                    last.extend(old[len(old) - back:] if back else [])
                    return

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put ``data`` in place of the bytes from ``start`` to ``end``, and re-encode only near them."""
        old = self.last
        self.data = self.data[:start] + data + self.data[end:]
        self.last = old[:start]
        self._fill(start, old, start + len(data))

    def ids(self) -> list[int]:
        """The encoding of the whole piece."""
        found, at, tokens = [], len(self.last), self.vocabulary.tokens
        while at:
            found.append(self.last[at - 1])
            at -= len(tokens[found[-1]])
        return found[::-1]


class TextEncoder:
    """Encodes whole texts, remembering the encodings of words it has met."""

    def __init__(self, vocabulary: BytePairVocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary = vocabulary
        self.pieces = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.held = 0
        self.last: dict[bytes, int] = {}

    def _last_token(self, prefix: bytes) -> int:
        """The token that ends the encoding of ``prefix``; words that begin alike share these."""
        found = self.last.get(prefix)
        if found is None:
            judged = self.vocabulary.judged
            for start, token in self.vocabulary.tokens_ending(prefix, len(prefix)):
                if start:
                    before = self._last_token(prefix[:start])
                    fits = judged.get(before << 32 | token)
                    if fits is None:
                        fits = self.vocabulary.may_follow(before, token)
                    if not fits:
                        continue
                self.last[prefix] = found = token
                break
        return found

    def _piece(self, piece: str) -> list[int]:
        data = piece.encode("utf-8", "replace")
        whole = self.vocabulary.ranks.get(data)
        if whole is not None:
            return [whole]
        if len(data) > WORD_BYTES:
            return PrefixTable(self.vocabulary, data).ids()
        found, tokens = [], self.vocabulary.tokens
        while data:
            found.append(self._last_token(data))
            data = data[:-len(tokens[found[-1]])]
        return found[::-1]

    def _packed(self, text: str) -> bytes:
        return array("I", [i for piece in self.pieces(text) for i in self._piece(piece)]).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers.

        No piece reaches over a single space between two other characters,
        except that the space begins the next piece. So a text is cut there and
        each part, with its space, is looked up before it is encoded.
        """
        known = self.known
        if self.held > REMEMBERED_BYTES:
            known.clear()
            self.held = 0
        if len(self.last) > REMEMBERED_PAIRS:
            self.last.clear()
        first, *rest = LONE_SPACE.split(text)
        parts = [first, *[" " + word for word in rest]]
        for part in parts:
            if part not in known:
                known[part] = ids = self._packed(part)
                self.held += len(part) + len(ids) + ENTRY_BYTES
        return b"".join([known[part] for part in parts])


class SharedVocabulary:
    """A vocabulary for use inside tasks: sent once to every executor, set up once in every worker."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        ranks = read_ranks(ranks_path)
        self._shared = spark.sparkContext.broadcast({"ranks": ranks, "made": split_tokens(ranks)})

    def encoder(self) -> TextEncoder:
        held = self._shared.value
        if "encoder" not in held:
            held["encoder"] = TextEncoder(BytePairVocabulary(held["ranks"], held["made"]))
        return held["encoder"]

    def token_bytes(self) -> list[bytes]:
        held = self._shared.value
        if "tokens" not in held:
            tokens = [b""] * (max(held["ranks"].values(), default=-1) + 1)
            for token, rank in held["ranks"].items():
                tokens[rank] = token
            held["tokens"] = tokens
        return held["tokens"]


def _with_binary(df: DataFrame, name: str, source: Column, worker: Callable[[], Callable],
                 without: str | None = None) -> DataFrame:
    """``df`` plus a binary column computed from ``source``, few rows at a time to bound a worker's memory.

    ``worker`` runs once in every task and returns the function of one value.
    Column ``without`` is left out.
    """
    kept = [field for field in df.schema.fields if field.name not in (name, without)]
    schema = T.StructType([*kept, T.StructField(name, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = worker()
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                *others, values = batch.slice(start, ROWS_AT_ONCE).columns
                new = pa.array([convert(value) for value in values.to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*others, new], schema.names)

    return df.select(*[field.name for field in kept], source.alias(name)).mapInArrow(run, schema)


def encode_texts(docs: DataFrame, vocabulary: SharedVocabulary, text_col: str = "text",
                 ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``ids_col`` in place of ``text_col``: packed ids (little-endian unsigned 32-bit).

    NULL counts as empty and gives no ids. Bytes that are not UTF-8 are read as
    replacement characters. An existing column ``ids_col`` is replaced.
    """

    def worker():
        encode = vocabulary.encoder().encode
        return lambda text: encode(text.decode("utf-8", "replace"))

    text = F.encode(F.coalesce(text_col, F.lit("")), "UTF-8")
    return _with_binary(docs, ids_col, text, worker, without=text_col)


def decode_ids(docs: DataFrame, vocabulary: SharedVocabulary, ids_col: str = "ids",
               bytes_col: str = "decoded") -> DataFrame:
    """``docs`` plus the bytes that packed ids stand for; NULL stays NULL. Unknown ids raise an error."""

    def worker():
        token = vocabulary.token_bytes().__getitem__
        return lambda ids: None if ids is None else b"".join(map(token, np.frombuffer(ids, "<u4").tolist()))

    return _with_binary(docs, bytes_col, F.col(ids_col), worker)
