"""The best segmentations of texts into scored pieces, and back.

Pieces never run across the start of a word, so a text's lattice is a chain of
small lattices, one for each word with the spaces before it.  A forward Viterbi
pass finds the best and the second-best score of every distinct word, for
thousands of words at once.  Only words whose second choice is cheap can
change among the ``n`` best segmentations of a text.  They are searched
backwards with A*: the forward scores are exact estimates of what is left, so no
path is followed in vain.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from farfield.llm.token_files import spread
from farfield.llm.words import text_bytes, text_chunks
from farfield.sources.tables import read_table

SPACE = "▁"
# An unknown character costs this much more than the worst piece, and is written as its bytes.
UNKNOWN_PENALTY = 10.0
KNOWN_WORDS = 3 << 18
KNOWN_CHOICES = 1 << 14
_BASE = 0x9E3779B97F4A7C15


class PieceModel:
    """Pieces and scores of a SentencePiece model file's content."""

    def __init__(self, content: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        every = range(model.get_piece_size())
        self.texts = [model.id_to_piece(i) for i in every]
        self.scores = np.array([model.get_score(i) for i in every])
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        if any(SPACE in self.texts[i].lstrip(SPACE) for i in plain):
            raise ValueError("the model has pieces that run across the start of a word")
        self.plain = {self.texts[i]: i for i in plain}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = float(self.scores[plain].min()) - UNKNOWN_PENALTY
        contents = [t.replace(SPACE, " ").encode() for t in self.texts]
        for b, i in enumerate(self.bytes):
            contents[i] = bytes([b])
        self.data = np.frombuffer(b"".join(contents), np.uint8)
        self.ends = np.cumsum([0, *map(len, contents)])
        self.tables = []
        for length in range(1, max(map(len, self.plain)) + 1):
            own = [t for t in self.plain if len(t) == length]
            hashes = _hashes(np.frombuffer("".join(own).encode("utf-32-le"), np.uint32), length)[::length] if own else np.zeros(0, np.uint64)
            order = np.argsort(hashes)
            may = np.zeros(1 << 16, bool)
            may[hashes >> np.uint64(48)] = True
            self.tables.append((hashes[order], np.array([self.plain[t] for t in own], np.int64)[order], may))

    def n_best(self, text: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of ``text`` with their scores, best first."""
        text = text.replace(" ", SPACE)
        edges: list[list[tuple[int, float, list[int]]]] = [[] for _ in range(len(text) + 1)]
        best = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - len(self.tables)), end):
                piece = self.plain.get(text[start:end])
                if piece is not None:
                    edges[end].append((start, float(self.scores[piece]), [piece]))
                elif end - start == 1:
                    edges[end].append((start, self.unknown, [self.bytes[b] for b in text[start].encode()]))
            best[end] = max(best[start] + score for start, score, _ in edges[end])
        found, order = [], 0
        heap = [(-best[-1], 0, len(text), 0.0, ())]
        while heap and len(found) < n:
            _, _, at, behind, path = heapq.heappop(heap)
            if at == 0:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((behind, ids))
                continue
            for start, score, ids in edges[at]:
                order += 1
                heapq.heappush(heap, (-(best[start] + score + behind), order, start, score + behind, (ids, path)))
        return found

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of some ids, with the space that encoding puts in front."""
        sizes = self.ends[ids + 1] - self.ends[ids]
        return self.data[spread(self.ends[ids], sizes)].tobytes()


def _hashes(characters: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` characters from each position on; none for the last few."""
    total = np.zeros(max(0, len(characters) - length + 1), np.uint64)
    for k in range(length):
        total = (total + characters[k : k + len(total)].astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE)
        total ^= total >> np.uint64(29)
    return total


def best_segmentations(model: PieceModel, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the best segmentation of each word: all ids, their numbers, scores and gaps.

    The gap is what the second-best segmentation loses; it is infinite if there is none.
    """
    words = [w.replace(" ", SPACE) for w in words]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(-lengths, kind="stable")  # words still going on are always the first ones
    text = np.frombuffer("".join(words[k] for k in order).encode("utf-32-le"), np.uint32)
    lengths = lengths[order]
    starts = np.cumsum(lengths) - lengths
    left = np.repeat(starts + lengths, lengths) - np.arange(len(text))
    edges, state = [], np.zeros(len(text), np.uint64)
    for length, (hashes, ids, may) in enumerate(model.tables, 1):
        size = max(0, len(text) - length + 1)
        state = (state[:size] + text[length - 1 :].astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE)
        state ^= state >> np.uint64(29)
        edge = np.full(len(text), -1, np.int64)
        at = np.flatnonzero(may[state >> np.uint64(48)] & (left[:size] >= length))
        if len(hashes) and len(at):
            place = np.minimum(np.searchsorted(hashes, state[at]), len(hashes) - 1)
            edge[at] = np.where(hashes[place] == state[at], ids[place], -1)
        edges.append(edge)

    scores = np.append(model.scores, -np.inf)  # for -1: no piece
    nodes = starts + np.arange(len(words))  # a word has one node more than characters
    first, second = np.full((2, len(text) + len(words)), -np.inf)
    taken = np.zeros(len(first), np.int64)
    first[nodes] = 0
    going = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), "right")
    for end, count in enumerate(going.tolist(), 1):
        node, one, other, by = nodes[:count] + end, np.full(count, -np.inf), np.full(count, -np.inf), np.zeros(count, np.int64)
        for length in range(1, min(end, len(edges)) + 1):
            score = scores[edges[length - 1][starts[:count] + end - length]]
            if length == 1:
                score = np.where(np.isinf(score), model.unknown, score)
            new, next_new = first[node - length] + score, second[node - length] + score
            other = np.maximum(np.minimum(one, new), np.maximum(other, next_new))
            by = np.where(new > one, length, by)
            one = np.maximum(one, new)
        first[node], second[node], taken[node] = one, other, by

    tokens = np.full(len(text), -2, np.int64)
    at, word = lengths.copy(), np.arange(len(words))
    while len(word := word[at[word] > 0]):
        length = taken[nodes[word] + at[word]]
        at[word] -= length
        place = starts[word] + at[word]
        for k in np.unique(length).tolist():
            own = place[length == k]
            tokens[own] = edges[k - 1][own]
    chosen = np.flatnonzero(tokens > -2)
    sizes = np.ones(len(chosen), np.int64)
    ids, owner = tokens[chosen], np.repeat(np.arange(len(words)), lengths)[chosen]
    unknown = np.flatnonzero(ids == -1)
    letters, which = np.unique(text[chosen[unknown]], return_inverse=True)
    spelled = [[model.bytes[b] for b in chr(c).encode()] for c in letters.tolist()]
    sizes[unknown] = np.array([len(x) for x in spelled], np.int64)[which] if len(unknown) else 0
    ids, slots = np.repeat(ids, sizes), np.cumsum(sizes) - sizes
    for k in range(4):
        long = unknown[sizes[unknown] > k]
        if len(long):
            ids[slots[long] + k] = np.array([x[k] if len(x) > k else 0 for x in spelled])[which[sizes[unknown] > k]]
    counts = np.bincount(owner, sizes, len(words)).astype(np.int64)

    back = np.argsort(order)
    ids = ids[spread((np.cumsum(counts) - counts)[back], counts[back])]
    last = nodes + lengths
    gaps = np.where(np.isinf(second[last]), np.inf, first[last] - np.where(np.isinf(second[last]), 0, second[last]))
    return ids, counts[back], first[last][back], gaps[back]


class PieceEncoder:
    """Segments texts; remembers the words it has seen."""

    def __init__(self, content: bytes, n: int):
        self.model, self.n = PieceModel(content), n
        self.choices = lru_cache(KNOWN_CHOICES)(lambda word: self.model.n_best(word, n))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.scores = self.gaps = np.zeros(0)
        self.choices.cache_clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
        """All ids, how many each text has, its best score, and its other segmentations."""
        before, nothing = pa.scalar(" ", texts.type), pa.scalar("", texts.type)
        spaced = pc.binary_join_element_wise(before, texts, nothing)
        data, offsets = text_bytes(pc.if_else(pc.equal(texts, nothing), texts, spaced))
        space = data == 32
        fresh = space.copy()
        fresh[1:] &= ~space[:-1]
        fresh[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(fresh)
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
        words = words.dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        if new := [w for w in distinct if w not in self.known]:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            ids, sizes, scores, gaps = best_segmentations(self.model, new)
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.scores, self.gaps = np.concatenate([self.scores, scores]), np.concatenate([self.gaps, gaps])
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        word = number[words.indices.to_numpy()]
        sizes = self.starts[word + 1] - self.starts[word]
        bounds = np.searchsorted(starts, offsets)
        totals = np.concatenate([[0], np.cumsum(sizes)])
        scores = np.concatenate([[0.0], np.cumsum(self.scores[word])])[bounds]
        gaps, codes, others = self.gaps[word], words.indices.to_numpy(), []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = gaps[a:b]
            near = np.argsort(own, kind="stable") if b - a < self.n else np.argpartition(own, self.n - 2)[: self.n - 1]
            others.append(self._others([(int(totals[a + k] - totals[a]), distinct[codes[a + k]]) for k in near if np.isfinite(own[k])]))
        return self.ids[spread(self.starts[word], sizes)], np.diff(totals[bounds]), np.diff(scores), others

    def _others(self, words: list[tuple[int, str]]) -> list[dict]:
        """The segmentations after the best one, as changes to it."""
        ranked = [(0.0, [])]
        for start, word in words:
            choices = self.choices(word)
            best, ids = choices[0]
            swaps = [(0.0, [])] + [
                (best - score, [{"start": start, "length": len(ids), "ids": other}]) for score, other in choices[1:]
            ]
            ranked = sorted(((a + b, x + y) for a, x in ranked for b, y in swaps), key=lambda x: x[0])[: self.n]
        return [{"loss": loss, "changes": changes} for loss, changes in ranked[1:]]


def segment_texts(docs: DataFrame, content: bytes, n: int = 4) -> DataFrame:
    """The ``n`` best segmentations of each text of ``docs (doc_id, text)``.

    ``content`` is a SentencePiece model file's content; a piece's score counts
    as its log-probability.  Returns ``doc_id``, ``ids`` (best segmentation),
    ``score``, ``others`` (the next ones: what their score loses and which runs of
    the best ids they replace) and ``round_trip`` (the ids decode to the text).  A null
    or empty text has no ids and score 0.
    """
    change = "struct<start: int, length: int, ids: array<int>>"
    schema = f"doc_id long, ids array<int>, score double, others array<struct<loss: double, changes: array<{change}>>>, round_trip boolean"
    run = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])
    kind = pa.list_(pa.struct([("loss", pa.float64()), ("changes", pa.list_(run))]))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(content, n)
        for batch in text_chunks(batches):
            ids, sizes, scores, others = encoder.encode(batch.column(1))
            ends = np.concatenate([[0], np.cumsum(sizes)])
            pairs = zip(batch.column(1), ends[:-1].tolist(), ends[1:].tolist())
            same = [encoder.model.decode(ids[a:b])[1:] == text.as_buffer().to_pybytes() for text, a, b in pairs]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
            columns = [batch.column(0), lists, pa.array(scores), pa.array(others, kind), pa.array(same)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "score", "others", "round_trip"])

    return docs.select("doc_id", "text").mapInArrow(encoded, schema)


def piece_model(path: str | None = None) -> bytes:
    """A model file's content, by default that of ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def segment_documents(spark: SparkSession, root: str) -> DataFrame:
    """The four best segmentations of every text in ``documents``."""
    return segment_texts(read_table(spark, root, "documents"), piece_model())
