"""Range coding of token ids with mixed id predictions.

A block of ids is cut into lanes that are coded side by side, one id of each at a
time, so that every step is a few array operations.  Three predictions share the
code space of a step: the id that last followed the previous two ids, the id
that last followed the previous one, and the frequencies of all ids so far.  How
much space the first two get follows from how often predictions with the same
record came true.  All of this is learned within the block, which can be read on its own.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Ids in a full block; a document is never split.
BLOCK_IDS = 1 << 20
LANES = 4096
LEAST_STEPS = 256
SPACE = 24  # bits of code space that the predictions share
PAIRS = 1 << 18
LEARN_EVERY = 16
U = np.uint64
_LOW, _WORD, _SHIFT = U(32), U(16), U(SPACE)


class _Predictor:
    """What encoder and decoder know alike after each step."""

    def __init__(self, vocabulary: int, lanes: int):
        self.after_two = np.zeros(PAIRS, np.int32)  # predicted id, then 4 bits of record
        self.after_one = np.zeros(vocabulary, np.int32)
        self.counts = np.zeros(vocabulary)
        self.recent: list[np.ndarray] = []
        self.last = self.pair = np.zeros(lanes, np.int32)
        self.hits = np.full((2, 16), 0.2)
        self.tries = np.full((2, 16), 1.0)
        self._learn_frequencies()
        self._learn_shares()

    def _learn_frequencies(self) -> None:
        if self.recent:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=len(self.counts))
        self.recent = []
        free = (1 << SPACE) - 9 * len(self.counts)
        share = ((self.counts + 0.01) * (free / (self.counts.sum() + 0.01 * len(self.counts)))).astype(np.int64) + 9
        self.ends = np.zeros(len(share) + 1, np.int64)
        np.cumsum(share, out=self.ends[1:])
        self.ends[-1] = 1 << SPACE
        self.coarse = None

    def _learn_shares(self) -> None:
        """The frequencies keep an eighth of the space, so that every id can be coded."""
        first, second = np.minimum(self.hits / self.tries, [[0.75], [0.5]])
        self.first = np.repeat(first * (1 << SPACE), 16).astype(np.int64)
        self.second = self.first + (((1 << SPACE) - self.first) * np.tile(second, 16)).astype(np.int64)

    def predict(self):
        """Both predicted ids, and where their code space ends."""
        self.two, self.one = self.after_two.take(self.pair), self.after_one.take(self.last)
        records = (self.two & 15) << 4 | self.one & 15
        return self.two >> 4, self.one >> 4, self.first.take(records), self.second.take(records)

    def find(self, places: np.ndarray) -> np.ndarray:
        """The ids whose frequencies cover the given places."""
        if self.coarse is None:
            self.coarse = np.searchsorted(self.ends, np.arange(0, 1 << SPACE, 256), "right") - 1
        ids = self.coarse.take(places >> 8)
        later = np.flatnonzero(self.ends.take(ids + 1) <= places)
        ids[later] = np.searchsorted(self.ends, places[later], "right") - 1
        return ids

    def learn(self, ids: np.ndarray, hit_two: np.ndarray, hit_one: np.ndarray) -> None:
        fresh = ids << 4
        count = not self.recent  # one step in a few is enough to know how often predictions come true
        tables = (self.after_two, self.pair, self.two, hit_two), (self.after_one, self.last, self.one, hit_one)
        for k, (table, at, seen, hit) in enumerate(tables):
            record = seen & 15
            kept = seen + np.where(hit, record < 15, -(record + 1 >> 1))
            table[at] = np.where(hit | (record > 0), kept, fresh)
            if count:
                self.tries[k] += np.bincount(record, minlength=16)
                self.hits[k] += np.bincount(record[hit], minlength=16)
        self.pair = (self.last * np.int32(40503) ^ ids * np.int32(9973)) & np.int32(PAIRS - 1)
        self.last = ids
        self.recent.append(ids)
        if len(self.recent) == LEARN_EVERY:
            self._learn_frequencies()
            self._learn_shares()


# Every id needs a part of the code space of its own.
MOST_IDS = (1 << SPACE) // 10


def _lanes(count: int) -> int:
    return max(1, min(LANES, count // LEAST_STEPS))


def encode_ids(ids: np.ndarray) -> bytes:
    """One block: count and vocabulary size, the coded words, and a checksum of all before it."""
    ids = np.asarray(ids, np.int64)
    if len(ids) and not 0 <= ids.min() <= ids.max() < MOST_IDS:
        raise ValueError(f"ids must lie between 0 and {MOST_IDS - 1}")
    lanes = _lanes(len(ids))
    steps = -(-len(ids) // lanes)
    vocabulary = int(ids.max(initial=0)) + 1
    table = np.zeros(lanes * steps, np.int32)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = _Predictor(vocabulary, lanes)
    low, width = np.zeros(lanes, U), np.full(lanes, (1 << 48) - 1, U)
    moved, words = [], []

    def move(at: np.ndarray) -> None:
        moved.append(at)
        words.append(low[at] >> _LOW)
        low[at] = (low[at] & U(0xFFFFFFFF)) << _WORD
        width[at] <<= _WORD

    for row in table:
        two, one, first, second = model.predict()
        hit_two, hit_one = two == row, one == row
        start, end = np.where(hit_two, 0, first), np.where(hit_two, first, second)
        other = np.flatnonzero(~(hit_two | hit_one))
        rare, base = row.take(other), second.take(other)
        room = (1 << SPACE) - base
        start[other] = base + (model.ends.take(rare) * room >> SPACE)
        end[other] = base + (model.ends.take(rare + 1) * room >> SPACE)
        unit = width >> _SHIFT
        low += unit * start.view(U)
        width = unit * (end - start).view(U)
        while len(at := np.flatnonzero(width < U(1 << 32))):
            move(at)
        model.learn(row, hit_two, hit_one)
    shifts = sum(map(len, moved))
    for _ in range(3):
        move(np.arange(lanes))
    lane, words = np.concatenate(moved), np.concatenate(words)
    lane = lane.astype(np.int16)
    order = np.argsort(lane, kind="stable")
    words = words[order]
    while (carry := words >> _WORD).any():  # a sum may run over into the lane's earlier words
        words &= U(0xFFFF)
        words[:-1] += carry[1:]
    # The decoder starts with three words a lane and takes one more at each shift.
    place = np.empty(len(lane), np.int64)
    place[order] = np.arange(len(lane))
    firsts = np.searchsorted(lane[order], np.arange(lanes, dtype=np.int16))
    stream = np.concatenate([words[(firsts[:, None] + np.arange(3)).ravel()], words[place[:shifts] + 3]])
    block = np.array([len(ids), vocabulary], "<u4").tobytes() + stream.astype("<u2").tobytes()
    return block + zlib.crc32(block).to_bytes(4, "little")


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if the block is damaged."""
    if len(block) < 12 or zlib.crc32(block[:-4]) != int.from_bytes(block[-4:], "little"):
        raise ValueError("damaged block of token ids")
    count, vocabulary = np.frombuffer(block, "<u4", 2).tolist()
    stream = np.frombuffer(block[8:-4], "<u2").astype(U)
    lanes = _lanes(count)
    steps = -(-count // lanes)
    model = _Predictor(vocabulary, lanes)
    opening = stream[: 3 * lanes].reshape(lanes, 3)
    value = opening[:, 0] << U(32) | opening[:, 1] << _WORD | opening[:, 2]
    width, read = np.full(lanes, (1 << 48) - 1, U), 3 * lanes
    table = np.empty((steps, lanes), np.int32)
    for step in range(steps):
        two, one, first, second = model.predict()
        unit = width >> _SHIFT
        # Quotients of such sizes are exact enough in double precision to be cut to whole numbers.
        slot = np.minimum((value / unit).astype(np.int64), (1 << SPACE) - 1)
        hit = slot < first
        ids = np.where(hit, two, one)
        start, end = np.where(hit, 0, first), np.where(hit, first, second)
        other = np.flatnonzero(slot >= second)
        base = second.take(other)
        room = (1 << SPACE) - base
        found = model.find((((slot.take(other) - base + 1 << SPACE) - 1) / room).astype(np.int64))
        ids[other] = found
        start[other] = base + (model.ends.take(found) * room >> SPACE)
        end[other] = base + (model.ends.take(found + 1) * room >> SPACE)
        value -= unit * start.view(U)
        width = unit * (end - start).view(U)
        while len(at := np.flatnonzero(width < U(1 << 32))):
            value[at] = value[at] << _WORD | stream[read : read + len(at)]
            width[at] <<= _WORD
            read += len(at)
        table[step] = ids
        model.learn(ids, two == ids, one == ids)
    return table.T.ravel()[:count]
