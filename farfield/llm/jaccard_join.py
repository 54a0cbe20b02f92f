"""Documents that share most of their word n-grams, found exactly.

A size-aware join in the heavy-light style.  Texts become sets of word shingles,
and equal sets collapse into one class first.  Small sets enumerate their
fixed-size subsets: two of them are similar exactly when they share a subset of
the size that their sizes call for, so equal keys are links and need no check.
Large sets scan inverted lists: each set is listed under its rarest shingles
only, as similar sets must share one of those, and sets that meet in a list are
compared in full.  The size where the one way becomes dearer than the other
is computed from the similarity.

Neither way writes out the pairs of a large group.  A long list is replaced by
its smallest document, and the members around one such document are compared
inside tasks, in tiles of bounded size, which report only links that connect
something new.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.llm.graph import connected_components
from farfield.llm.words import mix, shingle_sets, text_chunks
from farfield.session import cut_lineage
from farfield.sources.tables import read_table

# Cost of one entry of an inverted list (scan, fetch, comparison) in subset keys.
LIST_ENTRY_COST = 16
# Shingles known to be frequent, at most: they come last in the order of rarity.
# Which ones are known changes the speed, never the result.
MAX_FREQUENT = 1 << 20
FREQUENT_IN = 24
COUNT_CHUNK = 1 << 21
# Sets in an inverted list that are matched pair by pair.
SHORT_LIST = 128
# Shingles in a tile of documents that one task compares with another tile.
TILE_SHINGLES = 1 << 18
FILTER_BITS = 1 << 23
# Row numbers, about 100 MB in an executor's memory.
MOST_BROADCAST_COPIES = 4_000_000
SKETCH_SIZE = 256


def least_overlap(a: int, b: int, percent: int) -> int:
    """Shared shingles that sets of sizes ``a`` and ``b`` need to be similar."""
    return -(-percent * (a + b) // (100 + percent))


def _subset_sizes(n: int, percent: int) -> list[int]:
    largest = 100 * n // percent
    return sorted({least_overlap(n, m, percent) for m in range(-(-percent * n // 100), largest + 1)})


def light_limit(percent: int) -> int:
    """The largest set size up to which subsets are cheaper than inverted lists."""
    n = 0
    while True:
        keys = sum(comb(n + 1, c) for c in _subset_sizes(n + 1, percent))
        entries = n + 1 - -(-percent * (n + 1) // 100) + 1
        if keys > entries * LIST_ENTRY_COST or n == 255:
            return n
        n += 1


def _frequent(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Shingles that several different texts of a stretch of the input share."""

    def counted(parts):
        found, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(found[n > 2].view(np.int64)), pa.array(n[n > 2])], ["shingle", "texts"]
        )

    parts, size, seen = [], 0, set()
    for batch in text_chunks(batches):
        values, bounds = shingle_sets(batch.column(0), words)
        sums = np.add.reduceat(np.append(values, 0), bounds[:-1]).tolist() if len(bounds) > 1 else []
        for a, b, key in zip(bounds[:-1].tolist(), bounds[1:].tolist(), sums):
            if a < b and key not in seen:
                seen.add(key)
                parts.append(values[a:b])
                size += b - a
        if size > COUNT_CHUNK:
            yield counted(parts)
            parts, size, seen = [], 0, set()
    if parts:
        yield counted(parts)


def _signatures(
    batches: Iterator[pa.RecordBatch], words: int, percent: int, light: int, frequent: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Per document: set size, a 128-bit set key, its list keys, its subset keys and a sketch.

    The sketch counts the set's shingles by their last byte, up to 255 each.
    """
    chosen = {n: [list(combinations(range(n), c)) for c in _subset_sizes(n, percent)] for n in range(1, light + 1)}
    chosen = {n: [np.array(rows) for rows in by_size] for n, by_size in chosen.items()}
    for batch in text_chunks(batches):
        values, bounds = shingle_sets(batch.column(1), words)
        common = np.zeros(len(values), bool)
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
            common = frequent[at] == values
        again = mix(values)
        keys, lists, subsets = [], [], []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            n, own = b - a, values[a:b]
            keys.append(own.sum().tobytes() + again[a:b].sum().tobytes())
            if n and n * 100 >= percent * (light + 1):
                rare = common[a:b]
                length = n - -(-percent * n // 100) + 1
                lists.append(np.concatenate([own[~rare][:length], own[rare][:length]])[:length].view(np.int64))
            else:
                lists.append(np.zeros(0, np.int64))
            if 0 < n <= light:  # the subset's size stands in the key's last byte
                sums = [(mix(again[a:b][rows].sum(1)) & ~np.uint64(255)) | np.uint64(rows.shape[1]) for rows in chosen[n]]
                subsets.append(np.concatenate(sums).view(np.int64))
            else:
                subsets.append(np.zeros(0, np.int64))
        sizes = np.diff(bounds)
        slots = np.repeat(np.arange(len(sizes)), sizes) * SKETCH_SIZE + (values % np.uint64(SKETCH_SIZE)).astype(np.int64)
        sketches = np.minimum(np.bincount(slots, minlength=len(sizes) * SKETCH_SIZE), 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes),
                pa.array(keys, pa.binary()),
                _lists(lists),
                _lists(subsets),
                pa.array([row.tobytes() for row in sketches.reshape(-1, SKETCH_SIZE)], pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_key", "lists", "subsets", "sketch"],
        )


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(parts)))


def _may_be_similar(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches leave room for enough overlap; no similar pair is lost."""
    for batch in batches:
        if batch.num_rows:
            hub, member, n, own, n2, other = batch.columns
            own, other = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, SKETCH_SIZE) for x in (own, other))
            least = np.minimum(own, other)
            room = np.where(least.max(1) == 255, 2**62 // 200, least.sum(1, dtype=np.int64))
            keep = room * (100 + percent) >= percent * (n.to_numpy() + n2.to_numpy())
            yield pa.RecordBatch.from_arrays([hub, member], ["hub", "member"]).filter(pa.array(keep))


def _forest(ids: np.ndarray, values: np.ndarray, bounds: np.ndarray, side: np.ndarray, percent: int) -> list:
    """Links that connect the given sets, at most one less than there are sets.

    ``side`` is None to compare all sets, else only sets of different sides.
    """
    sizes, n = np.diff(bounds), len(ids)
    if n == 2:
        own, other = values[bounds[0] : bounds[1]], values[bounds[1] : bounds[2]]
        shared = len(own) + len(other) - len(np.unique(np.concatenate([own, other])))
        return [(ids[0], ids[1])] if shared and 100 * shared >= percent * (sizes.sum() - shared) else []
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    ranked, owner_ranked = values[order], owner[order]
    start = np.searchsorted(ranked, values, "left")
    count = np.searchsorted(ranked, values, "right") - start
    root, links = np.arange(n), []
    for i in range(n - 1):
        a, b = bounds[i], bounds[i + 1]
        runs = count[a:b]
        total = int(runs.sum())
        if total == b - a:
            continue
        steps = np.arange(total) - np.repeat(np.cumsum(runs) - runs, runs)
        shared = np.bincount(owner_ranked[np.repeat(start[a:b], runs) + steps], minlength=n)
        similar = (100 * shared >= percent * (sizes[i] + sizes - shared)) & (shared > 0)
        similar[: i + 1] = False
        if side is not None:
            similar &= side != side[i]
        for j in np.flatnonzero(similar).tolist():
            if root[i] != root[j]:
                root[root == root[j]] = root[i]
                links.append((ids[i], ids[j]))
    return links


def _compared(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links within each tile pair; rows of one tile pair arrive one after another."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    cell, ids, sides, sets = None, [], [], []

    def finished():
        if len(ids) < 2 or (cell[1] != cell[2] and len(set(sides)) < 2):
            return []
        side = np.array(sides) if cell[1] != cell[2] else None
        bounds = np.cumsum([0, *map(len, sets)])
        return _forest(np.array(ids), np.concatenate(sets), bounds, side, percent)

    for batch in text_chunks(batches):
        values, bounds = shingle_sets(batch.column("text"), words)
        links = []
        columns = [batch.column(c).to_pylist() for c in ("hub", "tile_a", "tile_b", "member", "tile")]
        for k, (hub, tile_a, tile_b, member, tile) in enumerate(zip(*columns)):
            if (hub, tile_a, tile_b) != cell:
                links += finished()
                cell, ids, sides, sets = (hub, tile_a, tile_b), [], [], []
            if bounds[k] < bounds[k + 1]:
                ids.append(member)
                sides.append(tile)
                sets.append(values[bounds[k] : bounds[k + 1]])
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], schema=schema)
    if links := finished():
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], schema=schema)


def _needed(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Drop most texts that are not in ``members`` before they are shuffled.

    One bitmap of hashed ids, a megabyte whatever the input's size, goes to all
    executors.  It lets some other texts pass; the join after it is exact.
    """
    at = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bits = members.select(F.pmod(F.xxhash64("member"), F.lit(FILTER_BITS)).alias("at"))
    bits = bits.groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bitmap")
    )
    texts = texts.withColumn("at", at)
    texts = texts.join(F.broadcast(bits), F.bitmap_bucket_number("at") == F.col("bucket"))
    place = F.bitmap_bit_position("at")
    byte = F.conv(F.hex(F.expr("substring(bitmap, cast(bitmap_bit_position(at) div 8 as int) + 1, 1)")), 16, 10)
    return texts.where(F.getbit(byte.cast("int"), (place % 8).cast("int")) == 1).select("doc_id", "text")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are runs of anything but ASCII white space, with A-Z taken as a-z.
    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that a chain of similar documents
    reaches.  A text of fewer than ``words`` words is one shingle.  A null or
    blank text has no shingles and is similar to nothing.  Rows that repeat a
    ``doc_id`` are versions of one document and share its component; a row
    without a ``doc_id`` has a null component.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    light = light_limit(percent)
    frequent = (
        docs.select("text")
        .mapInArrow(lambda rows: _frequent(rows, words), "shingle long, texts long")
        .groupBy("shingle")
        .agg(F.sum("texts").alias("texts"))
        .where(F.col("texts") >= FREQUENT_IN)
        .orderBy(F.desc("texts"), "shingle")
        .limit(MAX_FREQUENT)
        .select("shingle")
        .toArrow()
    )
    known = spark.sparkContext.broadcast(np.sort(frequent.column(0).to_numpy().view(np.uint64)))
    signed = docs.mapInArrow(
        lambda rows: _signatures(rows, words, percent, light, known.value),
        "doc_id long, n_shingles long, set_key binary, lists array<long>, subsets array<long>, sketch binary",
    )
    signed = cut_lineage(signed.withColumn("row", F.monotonically_increasing_id()))

    # One row stands for all equal sets.  Few rows are copies as a rule: their numbers then go to all
    # executors, and the sets themselves need not be shuffled.
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    firsts = filled.groupBy("set_key").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    copies = filled.select("set_key", "doc_id", "row").join(firsts, "set_key").where("row <> first.row")
    copies = cut_lineage(copies.select("row", F.col("doc_id").alias("a"), F.col("first.doc_id").alias("b")))
    few = copies.limit(MOST_BROADCAST_COPIES + 1).count() <= MOST_BROADCAST_COPIES
    classes = filled.join(F.broadcast(copies.select("row")) if few else copies.select("row"), "row", "left_anti")
    classes = classes.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "lists", "subsets", "sketch")
    if not few:
        classes = cut_lineage(classes)
    links = copies.where("a <> b").select("a", "b").distinct()
    links = links.union(_light_links(classes, percent)).union(_heavy_links(docs, classes, words, percent))
    found = connected_components(links)
    return (
        signed.select("doc_id", "n_shingles")
        .join(found, F.col("doc_id") == F.col("vertex"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def _light_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links between small sets, from each to the smallest set that has the same subset.

    If any two sets of a key are similar, each is also similar to the smallest
    one, as smaller sizes call for less overlap.
    """
    keyed = classes.where(F.size("subsets") > 0).select(F.explode("subsets").alias("key"), "n", "doc")
    least = keyed.groupBy("key").agg(F.min(F.struct("n", "doc")).alias("least"), F.count("*").alias("sets"))
    met = keyed.join(least.where("sets > 1"), "key").where("doc <> least.doc")
    enough = F.col("key").bitwiseAND(F.lit(255)) * (100 + percent) >= percent * (F.col("n") + F.col("least.n"))
    return met.where(enough).select(F.col("doc").alias("a"), F.col("least.doc").alias("b")).distinct()


def _heavy_links(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that involve a large set."""
    entries = classes.select("n", "doc", F.posexplode("lists").alias("place", "key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1")
    entries = cut_lineage(entries.join(shared, "key"))
    pairs = _met_in_short_lists(entries, percent).distinct()
    sketches = classes.select("doc", "n", "sketch")
    for side in ("hub", "member"):
        pairs = pairs.join(sketches.select(F.col("doc").alias(side), F.struct("n", "sketch").alias(f"{side}_set")), side)
    pairs = pairs.select("hub", "member", "hub_set.*", F.col("member_set.n").alias("n2"), F.col("member_set.sketch").alias("sketch2"))
    pairs = pairs.mapInArrow(lambda rows: _may_be_similar(rows, percent), "hub long, member long")
    members = cut_lineage(pairs.union(_met_in_long_lists(entries, percent)).distinct())
    hubs = members.select("hub").distinct()
    members = members.union(hubs.select("hub", F.col("hub").alias("member")))
    sizes = classes.groupBy(F.col("doc").alias("member")).agg(F.max("n").alias("n"))
    members = members.join(sizes, "member")
    tiles = members.groupBy("hub").agg(F.ceil(F.sum("n") / TILE_SHINGLES).alias("tiles"))
    members = (
        members.join(tiles, "hub")
        .withColumn("tile", F.pmod(F.xxhash64("member"), F.col("tiles")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .select(
            "hub", "member", "tile",
            F.least("tile", "other").alias("tile_a"), F.greatest("tile", "other").alias("tile_b"),
        )
    )
    members = cut_lineage(members)
    texts = _needed(docs, members)
    cells = members.join(texts, F.col("member") == F.col("doc_id")).select("hub", "tile_a", "tile_b", "member", "tile", "text")
    return (
        cells.repartition("hub", "tile_a", "tile_b")
        .sortWithinPartitions("hub", "tile_a", "tile_b")
        .mapInArrow(lambda rows: _compared(rows, words, percent), "a long, b long")
    )


def _met_in_short_lists(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets whose sizes and places in a short list leave room for enough overlap.

    Up to their first common list two sets share nothing, so at most the rest
    of the smaller remainder is shared.
    """
    short = entries.where(F.col("sets") <= SHORT_LIST)
    a, b = short.alias("a"), short.alias("b")
    room = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    enough = room * (100 + percent) >= percent * (F.col("a.n") + F.col("b.n"))
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.doc") < F.col("b.doc")) & enough)
    return met.select(F.col("a.doc").alias("hub"), F.col("b.doc").alias("member"))


def _met_in_long_lists(entries: DataFrame, percent: int) -> DataFrame:
    """Each set of a long list beside the list's smallest document of about its size."""
    # Similar sizes fall into the same or the next band: each set stands in its own and the next.
    band = F.floor(F.log(F.col("n").cast("double")) / float(np.log(100 / percent + 0.01)))
    long = entries.where(F.col("sets") > SHORT_LIST)
    long = long.select("key", "doc", F.explode(F.array(band, band + 1)).alias("band"))
    hubs = long.groupBy("key", "band").agg(F.min("doc").alias("hub"))
    return long.join(hubs, ["key", "band"]).where("doc <> hub").select("hub", F.col("doc").alias("member"))


def group_four_word_shingles(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share 85% of their four-word shingles, over the whole ``documents`` table."""
    return similar_documents(read_table(spark, root, "documents"), words=4, percent=85)
