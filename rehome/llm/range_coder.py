"""An adaptive range coder for token ids.

Three predictors look at the ids so far: how often each id occurred, what
followed the last id, and what followed the last two. Their predictions are
mixed by how well they did in like situations, and the mix gives each id its
share of the coder's range.

A block is cut into up to ``LANES`` stretches that are coded side by side, one
id of each in every step, with one model for all. So a step is a handful of
array operations, and the decoder can follow it. All arithmetic is on integers,
so any machine decodes what another one wrote. Every block starts afresh and
carries a checksum.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Ids in a block, stretches coded side by side at most, and ids in a stretch at least.
BLOCK_IDS = 1 << 21
LANES = 4096
STRETCH_IDS = 256

U = np.uint64
WORD = U(32)
LOW = U(0xFFFFFFFF)
PARTS = 256  # shares that the mix is made of
MOST = 1 << 22  # the counts are halved beyond this sum
GAIN = 32  # what one occurrence counts; every id counts one from the start
SURE = 7  # the highest confidence in a prediction
PAIRS = 1 << 18
SAME = (SURE + 1) ** 2  # situations in which both predictions are the same come from here on
REFRESH = 8  # steps between updates of the counts
HEADER = "<IIIII"


class _Model:
    """What both sides know before each step."""

    def __init__(self, vocabulary: int, lanes: int):
        self.counts = np.ones(vocabulary, np.int64)
        self.recent: list[np.ndarray] = []
        self._sum()
        # The id expected next, times eight, plus the confidence in it.
        self.next1, self.next2 = np.zeros(vocabulary, np.int32), np.zeros(PAIRS, np.int32)
        self.last = self.before = np.zeros(lanes, np.int64)
        # For each situation, how often the second predictor was right, only the first, and neither.
        self.right = np.ones((3, 2 * SAME), np.int64)

    def _sum(self) -> None:
        self.sums = np.concatenate(([0], np.cumsum(self.counts)))
        self.total = int(self.sums[-1])
        # All shares of the range fit into 32 bits, which are faster to work with.
        self.below, self.own = self.sums.astype(np.int32), self.counts.astype(np.int32)

    def predict(self, lanes: int) -> None:
        """Set the predictions ``a`` (after one id) and ``b`` (after two) and the shares of all three."""
        last, before = self.last[:lanes], self.before[:lanes]
        self.pair = (before * 40503 + last * 9973) & (PAIRS - 1)
        after1, after2 = self.next1[last], self.next2[self.pair]
        self.a, self.sure_a, self.b, self.sure_b = after1 >> 3, after1 & SURE, after2 >> 3, after2 & SURE
        self.situation = ((self.a == self.b) * np.int32(SAME) + self.sure_a * np.int32(SURE + 1) + self.sure_b).astype(np.int64)
        share_b, share_a, _ = (self.right * (PARTS - 1) // self.right.sum(axis=0)).astype(np.int32)
        share_a[SAME:] = 0
        self.share_a, self.share_b = share_a[self.situation], share_b[self.situation]
        self.share = (PARTS - share_a - share_b)[self.situation]

    def learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take in the ids of a step; returns where their parts of the range began, and how wide they were."""
        # Sums of products with conditions, as choosing by unpredictable conditions is much slower.
        short = ids.astype(np.int32)
        hit_a, hit_b = short == self.a, short == self.b
        start = self.share * self.below[ids] + self.total * (self.share_a * (self.a < short) + self.share_b * (self.b < short))
        extent = self.share * self.own[ids] + self.total * (self.share_a * hit_a + self.share_b * hit_b)
        outcome = (2 - hit_a.view(np.int8)) * ~hit_b * np.int64(2 * SAME) + self.situation
        self.right += np.bincount(outcome, minlength=self.right.size).reshape(self.right.shape)
        last = self.last[:len(ids)]
        for at, following, guess, sure, hit in ((last, self.next1, self.a, self.sure_a, hit_a),
                                                (self.pair, self.next2, self.b, self.sure_b, hit_b)):
            following[at] = (guess + (short - guess) * (sure == 0) << 3) + (
                (sure >> 1) + (np.minimum(sure + 1, SURE) - (sure >> 1)) * hit)
        self.before, self.last = last, ids
        self.recent.append(ids)
        if len(self.recent) == REFRESH:
            self.counts += GAIN * np.bincount(np.concatenate(self.recent), minlength=len(self.counts))
            self.recent = []
            while self.counts.sum() > MOST:
                self.counts = (self.counts + 1) >> 1
            self._sum()
        return start, extent


def _steps(n: int) -> tuple[int, int]:
    """Number of stretches and ids in each (the last may have fewer)."""
    lanes = max(1, min(LANES, n // STRETCH_IDS))
    steps = -(-n // lanes)
    return -(-n // steps), steps


def _settle(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Lanes whose range is too narrow to go on; a range across a border of the next word is cut there."""
    narrow = np.flatnonzero(width <= LOW)
    start, extent = low[narrow], width[narrow]
    across = (start ^ (start + extent)) > LOW
    width[narrow] = np.where(across, (~start + U(1)) & LOW, extent)
    return narrow


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """At most ``BLOCK_IDS`` ids, all below ``vocabulary``, as bytes."""
    n = len(ids)
    checksum = zlib.crc32(ids.astype("<u4").tobytes())
    if not n:
        return struct.pack(HEADER, 0, vocabulary, 0, 0, checksum)
    lanes, steps = _steps(n)
    grid = np.zeros(lanes * steps, np.int64)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(vocabulary, lanes)
    low, width = np.zeros(lanes, U), np.full(lanes, 2 ** 64 - 1, U)
    out_lane, out_word = [], []
    for step in range(steps):
        active = lanes if (lanes - 1) * steps + step < n else lanes - 1
        x = grid[step][:active]
        model.predict(active)
        unit = width[:active] // U(model.total * PARTS)
        start, extent = model.learn(x)
        low[:active] += unit * start.astype(U)
        width[:active] = unit * extent.astype(U)
        done = _settle(low[:active], width[:active])
        out_lane.append(done)
        out_word.append((low[done] >> WORD).astype(np.uint32))
        low[done] <<= WORD
        width[done] <<= WORD
    every = np.arange(lanes)
    lane = np.concatenate([*out_lane, every, every])
    word = np.concatenate([*out_word, (low >> WORD).astype(np.uint32), (low & LOW).astype(np.uint32)])
    words = word[np.argsort(lane, kind="stable")].astype("<u4")
    sizes = np.bincount(lane, minlength=lanes).astype("<u4")
    return struct.pack(HEADER, n, vocabulary, lanes, len(words), checksum) + sizes.tobytes() + words.tobytes()


def decode_block(data: bytes, at: int = 0) -> tuple[np.ndarray, int]:
    """The ids of the block at byte ``at``, and where the next one begins. A damaged block raises ValueError."""
    n, vocabulary, lanes, count, checksum = struct.unpack_from(HEADER, data, at)
    at += struct.calcsize(HEADER)
    ids = np.empty(0, np.int64)
    if n:
        if _steps(n)[0] != lanes or len(data) < at + 4 * (lanes + count):
            raise ValueError("damaged block header")
        sizes = np.frombuffer(data, "<u4", lanes, at).astype(np.int64)
        words = np.concatenate([np.frombuffer(data, "<u4", count, at + 4 * lanes), [0]]).astype(U)
        ids = _decode(n, vocabulary, lanes, sizes, words)
        at += 4 * (lanes + count)
    if zlib.crc32(ids.astype("<u4").tobytes()) != checksum:
        raise ValueError("block doesn't match its checksum")
    return ids, at


def _decode(n: int, vocabulary: int, lanes: int, sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
    steps = _steps(n)[1]
    place = np.cumsum(sizes) - sizes
    last_word = len(words) - 1
    code = words[np.minimum(place, last_word)] << WORD | words[np.minimum(place + 1, last_word)]
    place += 2
    model = _Model(vocabulary, lanes)
    low, width = np.zeros(lanes, U), np.full(lanes, 2 ** 64 - 1, U)
    grid = np.zeros((steps, lanes), np.int64)
    for step in range(steps):
        active = lanes if (lanes - 1) * steps + step < n else lanes - 1
        model.predict(active)
        total, below, share = model.total, model.below, model.share
        unit = width[:active] // U(total * PARTS)
        value = np.minimum((code[:active] - low[:active]) // unit, U(total * PARTS - 1)).astype(np.int32)
        first, second = np.minimum(model.a, model.b), np.maximum(model.a, model.b)
        extra1 = total * (model.share_a + (model.share_b - model.share_a) * (model.a > model.b))
        extra2 = total * (PARTS - share)
        # What the predictions before the value take of it; within a prediction the result is known.
        past1 = value >= share * below[first + 1] + extra1
        past2 = value >= share * below[second + 1] + extra2
        in_first = ~past1 & (value >= share * below[first])
        in_second = past1 & ~past2 & (value >= share * below[second] + extra1)
        x = (first + (second - first) * in_second).astype(np.int64)
        others = np.flatnonzero(~(in_first | in_second))
        rest = value - extra1 * past1 - (extra2 - extra1) * past2
        # Sorted values, each with its lane, are found much faster.
        order = np.sort((rest // share)[others].astype(np.int64) * LANES | others)
        x[order & LANES - 1] = np.searchsorted(model.sums, order >> LANES.bit_length() - 1, "right") - 1
        start, extent = model.learn(x)
        low[:active] += unit * start.astype(U)
        width[:active] = unit * extent.astype(U)
        done = _settle(low[:active], width[:active])
        low[done] <<= WORD
        width[done] <<= WORD
        code[done] = code[done] << WORD | words[np.minimum(place[done], last_word)]
        place[done] += 1
        grid[step][:active] = x
    return np.ascontiguousarray(grid.T).ravel()[:n]
