"""Mixing sources to target weights.

The words of each source, document after document, are packed into blocks of a fixed
length.  Output shards draw how many blocks they take from each source, in
proportion to the targets.  The slots of a source, counted over all shards, run through
a pseudorandom permutation of its blocks, once for every repetition, so that
no block comes a second time before all others came once.  Everything follows
from hashes of positions, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farfield.llm.columns import bound
from farfield.operators.joins import bounded_broadcast
from farfield.session import cut_lineage, materialize
from farfield.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SHARD_SLOTS = 4096
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
# Documents of a source are laid out in so many stretches, each ordered by itself.
STRETCHES = 4096
PERMUTATION_ROUNDS = 24
# Slots that one task unfolds and permutes.
SLOTS_EACH = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = TOTAL_SHARE) -> DataFrame:
    """Add ``number`` and ``target`` to ``sizes (source, source_size)``, one row per source.

    Sources by name, null last, get the weights in turn and share ``share`` times
    the sum of all sizes.  No target is above ``MOST_REPEATS`` times its source's size:
    the excess goes to the others by weight.
    """
    numbered = sizes.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))).cast("long") - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    # A target is the smaller of its cap and weight x level.  With the sources that reach their
    # caps first taken as full, each split gives a level that is too low, but for the right one.
    everyone = Window.partitionBy()
    order = everyone.orderBy("full_at", "number")
    level = (share * F.sum("source_size").over(everyone) - F.sum("cap").over(order) + F.col("cap")) / (
        F.sum("weight").over(everyone) - F.sum("weight").over(order) + F.col("weight")
    )
    return (
        numbered.withColumns({"weight": weight, "cap": F.col("source_size") * float(MOST_REPEATS)})
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everyone)))
        .select("source", "source_size", "number", "target")
    )


def _laid_out(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``size``, the source's ``number``, size and target, and ``start``, the words before it in its source.

    ``docs`` has ``row``, ``doc_id``, ``text`` and ``source``.  Texts are read once and stay where they are.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    stretch = F.pmod(F.xxhash64("doc_id", "text"), F.lit(STRETCHES))
    docs = docs.select("row", "doc_id", "source", size.alias("size"), stretch.alias("stretch"), F.xxhash64("text").alias("tie"))
    docs = cut_lineage(docs)
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(source_targets(sizes)).withColumnRenamed("source", "name")
    docs = docs.join(bounded_broadcast(targets), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")

    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    first = docs.groupBy("number", "stretch").agg(F.sum("size").alias("words"))
    first = first.select("number", "stretch", F.sum("words").over(before.partitionBy("number").orderBy("stretch")).alias("first"))
    own = F.sum("size").over(before.partitionBy("number", "stretch").orderBy("doc_id", "size", "tie"))
    start = F.coalesce("first", F.lit(0)) + F.coalesce("own", F.lit(0))
    docs = docs.withColumn("own", own).join(first, ["number", "stretch"]).withColumn("start", start)
    return cut_lineage(docs.drop("first", "own", "stretch", "tie"))


def _shuffled(index: Column, count: Column, *seed: Column) -> Column:
    """A pseudorandom permutation of 0 to ``count`` - 1: rounds that swap hashed pairs or leave them."""

    def swap(x: Column, step: Column) -> Column:
        other = F.pmod(F.xxhash64(*seed, step) - x, count)
        return F.when(F.xxhash64(*seed, step, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), index, swap)


def drawn_blocks(sources: DataFrame) -> DataFrame:
    """``(shard, number, block, repeat)``: the blocks that each output shard takes.

    ``sources`` has ``number``, ``source_size`` and ``target``.
    """
    spark = sources.sparkSession
    everyone = Window.partitionBy()
    so_far = everyone.orderBy("number")
    sources = (
        sources.where("source_size > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
        .withColumn("slots", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long"))
        .withColumn("end", F.sum("slots").over(so_far))
    )
    sources = cut_lineage(sources)
    total = sources.agg(F.coalesce(F.max("end"), F.lit(0))).first()[0]

    # Each slot draws a source with the chance of its share; a shard's counts are then multinomial.
    cell = lambda place: F.expr(f"({place}) div {SHARD_SLOTS}")
    draws = spark.range(total).select(
        cell("id").alias("shard"), F.pmod(F.xxhash64("id"), F.lit(max(total, 1))).alias("draw")
    ).withColumn("cell", cell("draw"))
    ranges = sources.where("slots > 0").select(
        "number", (F.col("end") - F.col("slots")).alias("begin"), "end",
        F.explode(F.sequence(cell("end - slots"), cell("end - 1"))).alias("cell"),
    )
    counts = (
        draws.join(ranges, "cell").where("draw >= begin and draw < end")
        .groupBy("shard", "number").agg(F.count("*").alias("count"))
    )
    counts = cut_lineage(counts)

    # The draws miss the targets by a little: surplus slots go to the sources that came off short.
    drawn = counts.groupBy("number").agg(F.sum("count").alias("drawn"))
    sources = sources.join(drawn, "number", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0)))
    surplus, short = (F.greatest(F.lit(0), F.col(a) - F.col(b)) for a, b in (("drawn", "slots"), ("slots", "drawn")))
    sources = sources.withColumn("surplus_from", F.sum(surplus).over(so_far) - surplus)
    sources = cut_lineage(sources.withColumn("short_from", F.sum(short).over(so_far) - short).withColumn("short", short))
    running = F.sum("count").over(Window.partitionBy("number").orderBy("shard"))
    runs = counts.withColumn("from", running - F.col("count"))
    runs = runs.join(bounded_broadcast(sources.select("number", "slots", "blocks", "surplus_from")), "number")
    # A source's slots are unfolded by as many tasks as there are shards to share them.
    slots = runs.repartition(total // SLOTS_EACH + 1, "shard", "number").select(
        "shard", "number", "slots", "blocks", "surplus_from",
        F.explode(F.sequence(F.col("from"), F.col("from") + F.col("count") - 1)).alias("slot"),
    )
    moved = slots.where("slot >= slots").select("shard", (F.col("surplus_from") + F.col("slot") - F.col("slots")).alias("rank"))
    wanted = sources.where("short > 0").select(
        "number", "blocks", F.posexplode(F.sequence(F.col("drawn"), F.col("slots") - 1)).alias("at", "slot"), "short_from"
    )
    moved = moved.join(wanted.withColumn("rank", F.col("short_from") + F.col("at")), "rank").select("shard", "number", "blocks", "slot")
    slots = slots.where("slot < slots").select("shard", "number", "blocks", "slot").union(moved)

    repeat = F.expr("slot div blocks")
    return slots.select(
        "shard", "number",
        _shuffled(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("number"), repeat).alias("block"),
        repeat.alias("repeat"),
    )


def _pieces(docs: DataFrame) -> DataFrame:
    """A row for each block that a document has words in: their place in the document and number."""
    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.expr(f"start div {BLOCK_WORDS}"), F.expr(f"(start + size - 1) div {BLOCK_WORDS}"))
    begin = F.greatest("start", F.col("block") * BLOCK_WORDS)
    return (
        docs.where("size > 0")
        .select("number", "start", "size", F.explode(blocks).alias("block"))
        .select(
            "number", "start", "block", (begin - F.col("start")).alias("from"),
            (F.least(end, (F.col("block") + 1) * BLOCK_WORDS) - begin).alias("words"),
        )
    )


def mixed_words(docs: DataFrame) -> DataFrame:
    """How much of each document of ``docs (doc_id, text, source)`` the mix takes.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (words that the mix wants of its source) and ``taken`` (words it takes,
    repeats counted).  A null text has size 0.  Repeated rows count each.
    """
    docs = _laid_out(docs.select(F.lit(0).alias("row"), "doc_id", "text", "source"))
    times = drawn_blocks(docs.select("number", "source_size", "target").distinct())
    times = times.groupBy("number", "block").agg(F.count("*").alias("times"))
    taken = _pieces(docs).join(times, ["number", "block"]).groupBy("number", "start")
    taken = taken.agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    filled = docs.where("size > 0").join(taken, ["number", "start"], "left")
    empty = docs.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    columns = ["doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")]
    return filled.select(*columns).union(empty.select(*columns))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself as documents: each with the words taken of it, once for every repetition.

    ``docs`` has ``doc_id``, ``text``, ``source`` and any other columns, which are
    kept.  A document taken whole keeps its text as it is; else the words taken are
    joined by blanks.  Documents without words are not taken.
    """
    columns = docs.columns
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("kept"))
    rows = materialize(rows, docs.sparkSession, "mixture")  # each pass must see the same numbers
    laid = _laid_out(rows.select("row", "kept.doc_id", "kept.text", "kept.source")).where("size > 0")
    blocks = drawn_blocks(laid.select("number", "source_size", "target").distinct())
    taken = _pieces(laid).join(blocks, ["number", "block"]).groupBy("number", "start", "repeat")
    taken = taken.agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("from", "words"))).alias("runs"))
    taken = laid.join(taken, ["number", "start"]).select("row", F.when(F.col("taken") < F.col("size"), F.col("runs")).alias("runs"))

    def parts(words: Column) -> Column:
        run = lambda r: F.slice(words, (r["from"] + 1).cast("int"), r["words"].cast("int"))
        return F.array_join(F.flatten(F.transform("runs", run)), " ")

    words = F.split(F.regexp_replace("kept.text", f"^{GAP}", ""), GAP)
    text = F.when(F.col("runs").isNull(), F.col("kept.text")).otherwise(bound(words, parts))
    return rows.join(taken, "row").select(*[text.alias(c) if c == "text" else F.col(f"kept.`{c}`").alias(c) for c in columns])


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all ``documents`` by source."""
    return mixed_words(read_table(spark, root, "documents"))
