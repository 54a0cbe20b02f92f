"""Secrets in texts, and credentials whose parts stand apart.

Assignments, access ids and long hexadecimal strings are reported wherever they
are.  Other parts mean little alone: a user name, a long random-looking string, an
address.  They are reported only where parts that complete them stand in the same
scope, that is within ``SCOPE`` characters and without a blank line between.  Parts
are matched by position: sorted within their text, each looks at the last part of
every role before it and the first one after it, so no pairs are written out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farfield.session import cut_lineage
from farfield.sources.tables import read_table

SCOPE = 400


@dataclass(frozen=True)
class Part:
    """A kind of span: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    role: str
    pattern: str
    least: int
    group: int = 0
    alone: bool = False  # reported wherever it is


PARTS = (
    Part(
        "assign", "secret",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6, 1, True,
    ),
    Part("access", "identifier", "AKIA[A-Z0-9]+", 20, alone=True),
    Part("hex", "secret", "[0-9a-f]{24,}", 24, alone=True),
    Part(
        "identifier", "identifier",
        r"""\b(?i:user(?:_?name|_?id)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]+""",
        6,
    ),
    Part("random", "secret", r"\b(?=[A-Za-z+/]*[0-9])(?=[0-9a-z+/]*[A-Z])[A-Za-z0-9+/]{32,}={0,2}", 32),
    Part("endpoint", "endpoint", r"""\b(?i:https?|ftp|jdbc:[a-z]+|mongodb|redis|amqp)://[^\s"'<>]+""", 10),
)
BREAK = Part("break", "break", r"\n[\x20\t\r]*\n", 0)
# What must be in scope for a part of each role that is not reported alone.
COMPLETED_BY = {"identifier": ("secret",), "secret": ("identifier",), "endpoint": ("identifier", "secret")}


def _spans(texts: DataFrame, part: Part, order: int) -> DataFrame:
    """Matches with their length and the length of the text between the last match and this one."""
    pattern = F.lit(part.pattern)
    found = F.arrays_zip(
        F.split("text", part.pattern, -1).alias("gap"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all("text", pattern, F.lit(part.group)).alias("value"),
    )
    return texts.select("doc_id", "digest", F.posexplode(found).alias("place", "found")).where("found.match is not null").select(
        "doc_id", "digest", "place",
        F.lit(order).alias("order"),
        F.length("found.gap").alias("gap"),
        F.length("found.match").alias("length"),
        (F.length("found.value") >= part.least).alias("long_enough"),
    )


def _named(value: str, column: str = "order") -> Column:
    """The given field of the part that a row's number stands for."""
    every = [getattr(p, value) for p in (*PARTS, BREAK)]
    return F.element_at(F.array(*map(F.lit, every)), F.col(column) + 1)


def find_credentials(docs: DataFrame) -> DataFrame:
    """Spans of secrets in the whole ``text`` of each row of ``docs (doc_id, text)``.

    Returns one row per input row: ``doc_id``, the numbers of assignments, access
    ids and hexadecimal strings (``n_assign``, ``n_access``, ``n_hex``),
    ``base_sha256`` (a digest of those spans), ``spans`` (all spans), ``n_linked``
    (spans reported because other parts complete them) and ``text_hash`` (of the text
    that the spans belong to).  A span reads
    ``kind:start:end`` in code points, end exclusive; spans are ordered by start and
    joined by commas.  A null text counts as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.xxhash64("text"))
    may = F.col("text").contains("AKIA")
    for part in PARTS:
        if part.kind in ("assign", "hex", "identifier"):  # the others are nothing without one of these
            may = may | F.col("text").rlike(part.pattern)
    suspects = cut_lineage(texts.where(may).groupBy("doc_id", "digest").agg(F.first("text").alias("text")))

    spans = None
    for order, part in enumerate((*PARTS, BREAK)):
        own = _spans(suspects, part, order)
        spans = own if spans is None else spans.union(own)
    document = ["doc_id", "digest"]
    so_far = Window.partitionBy(*document, "order").orderBy("place")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    spans = spans.withColumn("end", end).withColumn("start", F.col("end") - F.col("length")).where("long_enough")
    spans = spans.select(*document, "order", "start", "end", _named("role").alias("role"), _named("alone").alias("alone"))

    everything = Window.partitionBy(*document).orderBy("start", "order")
    spans = spans.withColumn("section", F.count(F.when(F.col("role") == "break", 1)).over(everything)).where("role <> 'break'")
    # What follows a part comes before it in descending order.  So both frames only ever grow, and
    # a text with very many parts takes time in proportion to them.
    scope = Window.partitionBy(*document, "section")
    before = scope.orderBy("start", "order").rowsBetween(Window.unboundedPreceding, -1)
    after = scope.orderBy(F.desc("start"), F.desc("order")).rowsBetween(Window.unboundedPreceding, -1)

    def near(which: Column, distance: int) -> Column:
        last, next_ = F.max(F.when(which, F.col("end"))).over(before), F.min(F.when(which, F.col("start"))).over(after)
        close = (F.col("start") - last <= distance) | (next_ - F.col("end") <= distance)
        return F.coalesce(close, F.lit(False))

    spans = spans.withColumns({f"near_{role}": near(F.col("role") == role, SCOPE) for role in ("identifier", "secret")})
    spans = spans.withColumn("covered", near(F.col("alone"), -1))
    completed = F.lit(False)
    for role, others in COMPLETED_BY.items():
        enough = F.col("role") == role
        for other in others:
            enough = enough & F.col(f"near_{other}")
        completed = completed | enough
    spans = spans.where(F.col("alone") | (completed & ~F.col("covered")))

    text = F.concat_ws(":", _named("kind"), "start", "end")
    joined = lambda which: F.array_join(F.transform(F.sort_array(F.collect_list(F.when(which, F.struct("start", "order", text.alias("text"))))), lambda x: x["text"]), ",")
    count = lambda order: F.count(F.when(F.col("order") == order, 1))
    found = spans.groupBy(*document).agg(
        count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        joined(F.col("alone")).alias("base"), joined(F.lit(True)).alias("spans"),
        F.count(F.when(~F.col("alone"), 1)).alias("n_linked"),
    )
    found = found.withColumnRenamed("doc_id", "found_id").withColumnRenamed("digest", "found_digest")
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("digest") == F.col("found_digest"))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return texts.select("doc_id", "digest").join(found, same, "left").select(
        "doc_id", number("n_assign"), number("n_access"), number("n_hex"),
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"), number("n_linked"), F.col("digest").alias("text_hash"),
    )


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every text of ``documents``."""
    return find_credentials(read_table(spark, root, "documents"))
