"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by their turns, so that those with a common opening are
neighbours.  The length of the opening that two neighbours share is an edge between them;
taking the edges from the longest to the shortest and uniting what they join builds the
trie from its leaves to its root, a branching node for each union.  Each task does so for a
range of conversations.  Only nodes whose conversations reach into other ranges stay open:
they lie on the path of a range's first or last conversation and are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farfield.operators.joins import bounded_broadcast
from farfield.session import cut_lineage
from farfield.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# A turn is known by a digest of role and text, followed by its number of words.
DIGEST, TURN = 16, 20
RANGE_BYTES = 16_000_000
IDS_EACH = 100_000


def packed_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)``: the turns of each conversation, ``TURN`` bytes each, in order.

    Turns are ordered by ``turn``, null first; equal ones by role, then digest.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    words = F.unhex(F.lpad(F.hex(F.regexp_count(text, F.lit(WORD)).cast("long")), 8, "0"))
    packed = F.struct("turn", role.alias("role"), F.concat(digest, words).alias("packed"))
    grouped = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
    ordered = grouped.agg(F.sort_array(F.collect_list(packed)).alias("turns"))
    joined = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["packed"])), ""))
    return ordered.select("conv_id", joined.alias("turns"))


def with_shared_openings(conversations: DataFrame, group: int = 20, most: int = 4) -> DataFrame:
    """Give conversations the opening of the first one of their group of ids.

    The first h turns of a conversation are replaced by those of conversation
    ``conv_id - conv_id % group``, where h is a checksum of the id modulo ``most``.
    """
    first = F.col("conv_id") - F.col("conv_id") % group
    openings = conversations.where(F.col("conv_id") % group == 0).select(
        F.col("conv_id").alias("first"), F.substring("turns", 1, TURN * (most - 1)).alias("opening")
    )
    taken = (F.crc32(F.col("conv_id").cast("string")) % most).cast("int") * TURN
    part = lambda c, begin, size: F.substring(c, begin, size)
    opening = part(F.coalesce("opening", F.lit(b"")), F.lit(1), taken)
    own = part(F.col("turns"), taken + 1, F.greatest(F.length("turns") - taken, F.lit(0)))
    return conversations.withColumn("first", first).join(openings, "first", "left").select(
        "conv_id", F.concat(opening, own).alias("turns")
    )


def _id_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ids of each ``place`` of ``members (place, conv_id)``, ascending and comma-joined.

    A digest has to read its input in order.  So sorted ranges of all ids are first written
    out as text, in pieces of up to ``IDS_EACH`` ids; a task then reads the few pieces of a place.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, ids = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            starts = [i for i in range(len(ids)) if not i or place[i] != place[i - 1] or i % IDS_EACH == 0]
            text = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(starts, [*starts[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([place[i] for i in starts], pa.binary()), pa.array(ids[starts]), pa.array(text, pa.string())],
                ["place", "from_id", "ids"],
            )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, digest = None, None
        for batch in batches:
            done = []
            for now, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if now == place:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((place, digest.hexdigest()))
                place, digest = now, hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        if digest:
            yield _digest_rows([(place, digest.hexdigest())])

    ordered = members.repartitionByRange("place", "conv_id").sortWithinPartitions("place", "conv_id")
    ordered = ordered.select("place", "conv_id").mapInArrow(pieces, "place binary, from_id long, ids string")
    ordered = ordered.repartition("place").sortWithinPartitions("place", "from_id")
    return ordered.mapInArrow(digests, "place binary, ends_sha256 string")


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([p for p, _ in rows], pa.binary()), pa.array([d for _, d in rows], pa.string())], ["place", "ends_sha256"]
    )


class _Trie:
    """The trie of sorted, distinct conversations of one range.

    ``before`` and ``after`` are the turns that the first and the last one share with
    their neighbours in other ranges, -1 where there are none.
    """

    def __init__(self, turns: list[bytes], conv_ids: np.ndarray, counts: np.ndarray, before: int, after: int):
        self.turns, self.before, self.after = turns, before, after
        self.sizes = np.array([len(t) // TURN for t in turns])
        self.start = np.concatenate([[0], np.cumsum(self.sizes)])
        data = np.frombuffer(b"".join(turns), np.uint8).reshape(-1, TURN)
        words = np.ascontiguousarray(data[:, DIGEST:]).view(">u4").ravel().astype(np.int64)
        self.words = np.concatenate([[0], np.cumsum(words)])
        self.shared = self._shared(np.ascontiguousarray(data).view(f"V{TURN}").ravel())
        self._unite(conv_ids.tolist(), counts.tolist())

    def _shared(self, turn: np.ndarray) -> np.ndarray:
        """How many first turns each conversation shares with the next one."""
        both = np.minimum(self.sizes[:-1], self.sizes[1:])
        begin = np.concatenate([[0], np.cumsum(both)])
        at = np.arange(begin[-1]) - np.repeat(begin[:-1], both)
        differ = np.flatnonzero(turn[np.repeat(self.start[:-2], both) + at] != turn[np.repeat(self.start[1:-1], both) + at])
        first = np.concatenate([differ, [begin[-1]]])[np.searchsorted(differ, begin[:-1])]
        return np.minimum(first - begin[:-1], both)

    def words_to(self, of: int | np.ndarray, depth: int | np.ndarray) -> int | np.ndarray:
        """Words in the first ``depth`` turns of a conversation."""
        return self.words[self.start[of] + depth] - self.words[self.start[of]]

    def saved(self, of, top, depth, below, members):
        """Words saved in the subtree of the node at ``depth`` on a stretch of single children.

        The stretch ends in a node at ``top``, whose children save ``below``.  Each node needs its
        last turn once; nodes that an earlier range begins are counted there.
        """
        lead = np.maximum(depth - 1, 0)
        known = np.minimum(np.maximum(lead, np.where(of == 0, self.before, 0)), top)
        all_words = self.words_to(of, top)
        return below + members * (all_words - self.words_to(of, lead)) - (all_words - self.words_to(of, known))

    def _begins(self, of, depth):
        """Whether the node at ``depth`` has its first conversation in this range."""
        return (of != 0) | (depth > self.before)

    def _unite(self, conv_ids: list[int], counts: list[int]) -> None:
        """Unite neighbours by falling length of what they share; keep a stretch for each component left behind.

        A component is known by its first conversation.  Its top node lies at ``top``.
        """
        n = len(conv_ids)
        top, last, low, members = self.sizes.tolist(), list(range(n)), list(conv_ids), list(counts)
        childless = [int(s > x) for s, x in zip(top, [*self.shared.tolist(), self.after])]
        leaves, children, below = childless, [0] * n, [0] * n
        ends = list(range(n))  # the conversation that ends in the top node, -1 if none does
        waiting: list[list[int]] = [[] for _ in range(n)]  # stretches that hang on the top node
        owner = list(range(n))
        stretches: list[tuple] = []
        parent: list[int] = []

        def find(i: int) -> int:
            while owner[i] != i:
                owner[i] = owner[owner[i]]
                i = owner[i]
            return i

        def leave(i: int, depth: int) -> None:
            """Keep the nodes of component i below ``depth`` and make the node there its top."""
            if top[i] == depth:
                return
            for child in waiting[i]:
                parent[child] = len(stretches)
            waiting[i] = [len(stretches)]
            parent.append(-1)
            stretches.append((i, last[i], top[i], depth, low[i], members[i], leaves[i], children[i], below[i], ends[i]))
            if depth >= 0:
                below[i] = int(self.saved(i, top[i], depth + 1, below[i], members[i]))
                children[i] = int(self._begins(i, depth + 1))
            top[i], ends[i] = depth, -1

        for edge in np.argsort(-self.shared, kind="stable").tolist():
            depth, a, b = int(self.shared[edge]), find(edge), find(edge + 1)
            leave(a, depth)
            leave(b, depth)
            owner[b], last[a], low[a] = a, last[b], min(low[a], low[b])
            for values in (members, leaves, children, below):
                values[a] += values[b]
            ends[a] = max(ends[a], ends[b])
            few, many = sorted((waiting[a], waiting[b]), key=len)
            many.extend(few)
            waiting[a], waiting[b] = many, []
        leave(find(0), -1)
        self.stretches, self.parent = np.array(stretches, np.int64), np.array(parent)

    def nodes(self, digests: np.ndarray) -> pa.RecordBatch:
        """A row for each node; open ones have a ``place``, children of open ones a ``parent_place``."""
        first, last, top, above, low, members, leaves, children, below, ends = self.stretches.T
        count = top - above
        stretch = np.repeat(np.arange(len(count)), count)
        depth = top[stretch] - (np.arange(len(stretch)) - np.repeat(np.cumsum(count) - count, count))
        at_top = depth == top[stretch]
        of, end = first[stretch], ends[stretch]
        up = np.where(depth - 1 > above[stretch], stretch, self.parent[stretch])

        final = len(self.turns) - 1
        left = lambda s, d: (first[s] == 0) & (d <= self.before)
        right = lambda s, d: (last[s] == final) & (d <= self.after)
        paths = [self._places(0, self.before), self._places(final, self.after)]

        def places(s: np.ndarray, d: np.ndarray) -> np.ndarray:
            found = np.full(len(d), None, object)
            for path, on_it in zip(paths, (left(s, d), right(s, d))):
                on_it &= d >= 0
                found[on_it] = path[d[on_it]]
            return found

        parent_place = places(up, depth - 1)
        parent_id = pa.array(low[up], mask=np.array([p is not None for p in parent_place], bool) | (depth == 0))
        columns = {
            "place": pa.array(places(stretch, depth), pa.binary()),
            "parent_place": pa.array(parent_place, pa.binary()),
            "conv_id": pa.array(low[stretch]),
            "depth": pa.array(depth),
            "parent_conv_id": parent_id,
            "n_convs": pa.array(members[stretch]),
            "n_children": pa.array(np.where(at_top, children[stretch], self._begins(of, depth + 1).astype(np.int64))),
            "n_leaves": pa.array(leaves[stretch]),
            "saved_tokens": pa.array(self.saved(of, top[stretch], depth, below[stretch], members[stretch])),
            "ends_sha256": pa.array(np.where(at_top & (end >= 0), digests[end], None), pa.string()),
        }
        return pa.RecordBatch.from_pydict(columns)

    def _places(self, of: int, depth: int) -> np.ndarray:
        """What open nodes on a conversation's path are known by: digests of its first 0 to ``depth`` turns."""
        digest, found = hashlib.md5(), np.empty(max(depth + 1, 0), object)
        for d in range(depth + 1):
            digest.update(self.turns[of][max(d - 1, 0) * TURN : d * TURN])
            found[d] = digest.digest()
        return found


NODES = (
    "place binary, parent_place binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def _shared_with_previous(ends: DataFrame) -> dict[int, int]:
    """How many turns the first conversation of each range shares with the last one before it.

    ``ends`` has one row for each range, and one small number of each comes back.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                a, b = (np.frombuffer(x[: min(len(a), len(b))], np.uint8) for x in (a, b))
                differ = np.flatnonzero(a != b)
                found.append((int(differ[0]) if len(differ) else len(a)) // TURN)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["range", "shared"])

    before = F.lag("last").over(Window.orderBy("range"))
    pairs = ends.select("range", "first", before.alias("before")).where("before is not null")
    return {r: n for r, n in pairs.mapInArrow(shared, "range int, shared long").collect()}


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie of ``conversations (conv_id, turns)``, turns packed.

    Each row is a distinct sequence of first turns: ``conv_id``, the smallest id of the
    conversations that begin so; ``depth``, its turns; ``parent_conv_id``; ``n_convs``;
    ``n_children``; ``n_leaves``, childless nodes in its subtree; ``saved_tokens``, the words that
    storing each turn of the subtree once saves; and ``ends_sha256``, a digest of the ids of the
    conversations that end there.  Equal conversations are first counted, so any number of
    copies is one entry.  No conversations give no nodes.
    """
    placed = cut_lineage(conversations.select("conv_id", "turns", F.unhex(F.md5("turns")).alias("place")))
    distinct = placed.groupBy("place").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.min("turns").alias("turns")
    )
    distinct = cut_lineage(distinct.join(_id_digests(placed), "place").drop("place"))
    size = distinct.agg(F.sum(F.length("turns") + 100)).first()[0]
    if size is None:
        return conversations.sparkSession.createDataFrame([], NODES).drop("place", "parent_place")
    ranges = distinct.repartitionByRange(int(size // RANGE_BYTES) + 1, "turns").sortWithinPartitions("turns")
    ranges = cut_lineage(ranges.withColumn("range", F.spark_partition_id()))
    shared = _shared_with_previous(ranges.groupBy("range").agg(F.min("turns").alias("first"), F.max("turns").alias("last")))
    numbers = sorted([ranges.agg(F.min("range")).first()[0], *shared])
    after = {a: shared[b] for a, b in zip(numbers, numbers[1:])}

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if parts:
            rows = pa.Table.from_batches(parts)
            at = rows.column("range")[0].as_py()
            trie = _Trie(
                rows.column("turns").to_pylist(), rows.column("conv_id").to_numpy(), rows.column("copies").to_numpy(),
                shared.get(at, -1), after.get(at, -1),
            )
            yield trie.nodes(np.array([*rows.column("ends_sha256").to_pylist(), None], object))

    columns = ranges.select("range", "turns", "conv_id", "copies", "ends_sha256")
    return _merged(cut_lineage(columns.mapInArrow(built, NODES)))


def _merged(nodes: DataFrame) -> DataFrame:
    """Add up the parts of open nodes and tell their children the parent's id."""
    values = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    parts = nodes.where("place is not null").groupBy("place").agg(
        F.first("parent_place", True).alias("parent_place"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), *[F.sum(v).alias(v) for v in values], F.max("ends_sha256").alias("ends_sha256"),
    )
    parts = cut_lineage(parts)
    whole = nodes.where("place is null").unionByName(parts)
    parents = bounded_broadcast(parts.select(F.col("place").alias("parent_place"), F.col("conv_id").alias("open_parent")))
    none = hashlib.sha256(b"").hexdigest()
    return whole.join(parents, "parent_place", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "open_parent").alias("parent_conv_id"), *values,
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
    )


def shared_openings(spark: SparkSession, root: str) -> DataFrame:
    """The trie of all ``conversations``, each with the opening of the first one of its group."""
    return prefix_trie(with_shared_openings(packed_conversations(read_table(spark, root, "conversations"))))
