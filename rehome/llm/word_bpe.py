"""BPE encoding and decoding for tokenizers whose words end in a suffix, with a segment tree per word.

The leaves of a word's tree are the ranks of its adjacent token pairs, and each
inner node holds the smaller of its two children. So the root names the leftmost
pair of the lowest rank. Merging that pair changes three leaves and the nodes
above them; the word is done when no leaf holds a rank.

Texts are cut into words by Arrow, and every distinct word of a slice is encoded
once. Trees of words of similar length lie side by side in one array, and a step
merges one pair in each of them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_PAIR = np.iinfo(np.int64).max
#: Leaves of all trees that are worked on at once, and bytes of text in a slice; both bound a worker's memory.
LEAVES_AT_ONCE = 2 ** 20
SLICE_BYTES = 2 ** 24


def gather_runs(values: np.ndarray, starts: np.ndarray, counts: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` that ``index`` names, one after the other, and their lengths."""
    lengths = counts[index]
    ends = np.cumsum(lengths)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[index] - ends + lengths, lengths)
    return values[at], lengths


def run_starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


class MergeRules:
    """Which adjacent tokens merge, in which order, and into what."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        # Of a pair that is listed twice the later rank counts.
        self.pairs, last = np.unique(pairs[::-1], return_index=True)
        self.ranks = len(pairs) - 1 - last
        self.made = np.array([vocabulary[a + b] for a, b in merges], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; ``NO_PAIR`` where it doesn't merge. Negative ids stand for no token."""
        if not len(self.pairs):
            return np.full(left.shape, NO_PAIR)
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0), self.ranks[at], NO_PAIR)

    def merge(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the tokens of many words; returns all that are left, and their number in each word.

        ``tokens`` has a row for each word and a power of two of columns; free places at the end hold -1.
        """
        words, width = tokens.shape
        tokens = np.column_stack([tokens, np.full(words, -1)])
        place = np.arange(width + 1)
        after, before = np.tile(place + 1, (words, 1)), np.tile(place - 1, (words, 1))

        def leaf(rank, at):  # smaller for a lower rank, then for a place further left
            return np.where(rank < NO_PAIR, np.minimum(rank, NO_PAIR // width - 1) * width + at, NO_PAIR)

        tree = np.full((words, 2 * width), NO_PAIR)
        tree[:, width:] = leaf(self.rank(tokens[:, :-1], tokens[:, 1:]), place[:-1])
        level = width // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2
        open_ = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(open_):
            rank, left = np.divmod(tree[open_, 1], width)
            right, previous = after[open_, left], before[open_, left]
            following = after[open_, right]
            tokens[open_, left], tokens[open_, right] = self.made[rank], -1
            after[open_, left], before[open_, following] = following, left
            # Before the first token comes place -1, which is the last one: free, or without a pair.
            node = np.stack([left, right, previous % width])
            tree[open_, node + width] = np.stack([
                leaf(self.rank(tokens[open_, left], tokens[open_, following]), left),
                np.full(len(open_), NO_PAIR),
                leaf(self.rank(tokens[open_, previous], tokens[open_, left]), previous)])
            node += width
            while node[0, 0] > 1:
                node >>= 1
                tree[open_, node] = np.minimum(tree[open_, 2 * node], tree[open_, 2 * node + 1])
            open_ = open_[tree[open_, 1] < NO_PAIR]
        left_over = tokens[:, :width] >= 0
        return tokens[:, :width][left_over], left_over.sum(axis=1)


class WordCoder:
    """Encodes texts by a definition of the ``tokenizers`` library, and decodes ids.

    It takes definitions that normalise to lower case, cut texts by a pattern,
    and merge bytes into words that end in a suffix. Others raise an error.
    """

    def __init__(self, definition: str):
        from tokenizers import Regex, Tokenizer, pre_tokenizers

        parts = json.loads(definition)
        model, split = parts["model"], parts["pre_tokenizer"]["pretokenizers"][0]
        kinds = [step["type"] for step in parts["normalizer"]["normalizers"]]
        plain = not any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges"))
        added = parts["added_tokens"]
        if (kinds != ["NFC", "Replace", "Lowercase"] or not plain or parts.get("decoder") or split["type"] != "Split"
                or any(t[x] for t in added for x in ("single_word", "lstrip", "rstrip", "normalized"))):
            raise ValueError("this kind of tokenizer is not supported")
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.rules = MergeRules(vocabulary, [m.split(" ") if isinstance(m, str) else m for m in model["merges"]])
        signs = byte_signs()
        self.inner = np.array([vocabulary[sign] for sign in signs])
        self.final = np.array([vocabulary[sign + suffix] for sign in signs])
        self.added = {t["content"]: t["id"] for t in added}
        # No word holds a carriage return, so as many of them as its number stand for a special token.
        self.marks = {t: "\r" * (n + 1) for n, t in enumerate(self.added)}
        self.find_added = regex.compile("|".join(f"({regex.escape(t)})" for t in self.added) or "(?!)").split
        pattern = split["pattern"]["Regex"]
        self.cut_latin = regex.compile(rf"\n|{pattern}").findall
        self.cut_any = pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        self.normalise = Tokenizer.from_str(definition).normalizer.normalize_str
        names = {**{i: t for t, i in vocabulary.items()}, **{i: t for t, i in self.added.items()}}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.large_string())

    def _pieces(self, word: str) -> list[str]:
        """The pieces of a word that are merged separately, with a mark in place of each special token."""
        return [piece for part in self.find_added(word) if part for piece in (
            [self.marks[part]] if part in self.marks else [p for p, _ in self.cut_any(self.normalise(part))])]

    def _cut(self, words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """All words in pieces: the distinct pieces, those of each word in turn, their number in it, and its place.

        Words of Latin letters come first. They are in normal form but for their case, so all are cut at once.
        """
        latin = pc.match_substring_regex(words, r"^[\x00-;=-\xff]*$")
        found = self.cut_latin("\n".join([*words.filter(latin).to_pylist(), ""]).lower())
        for word in words.filter(pc.invert(latin)).to_pylist():
            found += [*self._pieces(word), "\n"]
        found = pa.array(found, pa.large_string()).dictionary_encode()
        parts, border = found.indices.to_numpy(), pc.index(found.dictionary, "\n").as_py()
        per_word = np.diff(np.flatnonzero(parts == border), prepend=-1) - 1
        places = np.argsort(~latin.to_numpy(zero_copy_only=False), kind="stable")
        return found.dictionary, parts[parts != border], per_word, places

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces in any order, and where each piece's ids start and how many there are."""
        lengths = pc.binary_length(pieces).to_numpy().astype(np.int64)
        held = np.frombuffer("".join(pieces.to_pylist()).encode(), np.uint8)
        first = run_starts(lengths)
        tokens = self.inner[held]
        tokens[first + lengths - 1] = self.final[held[first + lengths - 1]]
        for name, mark in self.marks.items():
            if (at := pc.index(pieces, mark).as_py()) >= 0:
                tokens[first[at]], lengths[at] = self.added[name], 1
        widths = 1 << np.ceil(np.log2(lengths)).astype(np.int64)
        starts, counts, ids, done = np.zeros_like(lengths), np.zeros_like(lengths), [], 0
        for width in np.unique(widths).tolist():
            of_width, at_once = np.flatnonzero(widths == width), max(1, LEAVES_AT_ONCE // width)
            for at in range(0, len(of_width), at_once):
                chosen = of_width[at:at + at_once]
                places = np.arange(width)
                inside = places < lengths[chosen, None]
                grid = np.where(inside, tokens[np.where(inside, first[chosen, None] + places, 0)], -1)
                merged, number = self.rules.merge(grid)
                starts[chosen], counts[chosen] = done + run_starts(number), number
                ids.append(merged)
                done += len(merged)
        return np.concatenate([np.zeros(0, np.int64), *ids]), starts, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and the number of ids of each; no text may be NULL.

        White space only separates words, so texts are cut there first.
        """
        words = pc.ascii_split_whitespace(texts)
        seen = words.flatten().dictionary_encode()
        pieces, parts, per_word, places = self._cut(seen.dictionary)
        ids, lengths = gather_runs(*self._encode_pieces(pieces), parts)
        reached, ends = np.concatenate([[0], np.cumsum(lengths)]), np.cumsum(per_word)
        starts, counts = np.zeros_like(ends), np.zeros_like(ends)
        starts[places] = reached[ends - per_word]
        counts[places] = reached[ends] - reached[ends - per_word]
        ids, lengths = gather_runs(ids, starts, counts, seen.indices.to_numpy())
        reached = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum(pc.list_value_length(words).to_numpy())
        return ids, np.diff(reached[np.concatenate([[0], ends])])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts that runs of ids stand for: the tokens as the vocabulary writes them, joined by spaces."""
        tokens = self.names.take(pa.array(ids.astype(np.int64)))
        if tokens.null_count:
            raise ValueError("unknown token id")
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int64())
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), pa.scalar(" ", pa.large_string()))


def byte_signs() -> list[str]:
    """The sign that stands for each byte in a vocabulary: itself if it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(0x100 + hidden.index(b)) for b in range(256)]


class SharedCoder:
    """A coder for use inside tasks: its definition is sent once to every executor, and set up once in every worker."""

    def __init__(self, spark: SparkSession, definition: str):
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> WordCoder:
        held = self._shared.value
        if "coder" not in held:
            held["coder"] = WordCoder(held["definition"])
        return held["coder"]


def byte_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE_BYTES`` in their last column; a longer value has one of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(-1)), 0).to_numpy()
    parts = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(batch)]
    for start, end in zip(bounds, bounds[1:]):
        if start < end:
            yield batch.slice(start, end - start)


def _convert(df: DataFrame, source: Column, out: str, kind: T.DataType, convert: Callable[[pa.Array], pa.Array],
             without: str | None = None) -> DataFrame:
    """``df`` with a last column ``out`` computed from ``source`` a slice at a time; ``without`` is left out."""
    kept = [field for field in df.schema.fields if field.name not in (out, without)]
    schema = T.StructType([*kept, T.StructField(out, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], convert(part.column(-1))], schema.names)

    # Numbered names on the way in, because dots in names would be taken for access to fields.
    columns = [F.col(f"`{field.name}`").alias(f"column{n}") for n, field in enumerate(kept)]
    return df.select(*columns, source.alias("source")).mapInArrow(run, schema)


def encode_texts(docs: DataFrame, coder: SharedCoder, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``ids_col`` in place of ``text_col``: packed ids (little-endian unsigned 32-bit).

    NULL counts as empty and gives no ids. Special tokens written out in a text
    become their ids. Bytes that are not UTF-8 are read as replacement
    characters. An existing column ``ids_col`` is replaced.
    """

    def convert(texts: pa.Array) -> pa.Array:
        ids, counts = coder.get().encode(texts)
        ends = np.concatenate([[0], 4 * np.cumsum(counts)])
        packed = pa.py_buffer(ids.astype("<u4").tobytes())
        return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64)), packed]
                                     ).cast(pa.binary())

    text = F.make_valid_utf8(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    return _convert(docs, text, ids_col, T.BinaryType(), convert, without=text_col)


def decode_ids(docs: DataFrame, coder: SharedCoder, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` plus the text that packed ids stand for; NULL stays NULL. Unknown ids raise an error."""

    def convert(packed: pa.Array) -> pa.Array:
        counts = pc.fill_null(pc.binary_length(packed), 0).to_numpy() // 4
        ids = np.frombuffer(b"".join(x for x in packed.to_pylist() if x), "<u4")
        texts = coder.get().decode(ids, counts).cast(pa.string())
        return pc.if_else(packed.is_valid(), texts, None)

    return _convert(docs, F.col(f"`{ids_col}`"), text_col, T.StringType(), convert)
