"""From raw documents to training input: a chain of stages over the ``documents`` table.

Each stage takes what its predecessor kept.  Between stages the documents are
written as Parquet to the session's shared folder and read again, so a lost
executor costs at most the work of one stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.llm.credentials import find_credentials
from farfield.llm.jaccard_join import similar_documents
from farfield.llm.language_id import identify_language, learn_languages
from farfield.llm.mixture import mixed_documents
from farfield.llm.pieces import piece_model, segment_texts
from farfield.operators.joins import bounded_broadcast
from farfield.session import cut_lineage, materialize, scratch_path, temporary_tables
from farfield.sources.tables import read_table

MASK = "[secret]"
# Row numbers, about 100 MB in an executor's memory; above them the join shuffles.
MOST_BROADCAST_COPIES = 4_000_000
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """A stage that returns the columns it got, whatever the further ones are called."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        plain = docs.toDF(*[c if c in COLUMNS else f"further_{i}" for i, c in enumerate(docs.columns)])
        return stage(spark, plain, sf_dir).toDF(*docs.columns)

    return run_stage


def _counted(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars``, where there is one, in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


@keeps_columns
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, with ``lang`` set to it."""
    found = identify_language(docs, learn_languages(docs))
    columns = [F.col("lang_pred").alias(c) if c == "lang" else c for c in docs.columns]
    return found.where("not rejected").select(*columns)


@keeps_columns
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group that shares 80% of its five-word shingles.

    Rows are told apart by numbers of their own, whatever their ``doc_id``.  The
    numbered rows are written first, as each pass over them must see the same numbers.
    """
    rows = materialize(docs.withColumn("row_number", F.monotonically_increasing_id()), spark, "numbered")
    groups = similar_documents(rows.select(F.col("row_number").alias("doc_id"), "text"))
    copies = cut_lineage(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row_number")))
    # While the numbers of copies fit every executor, texts need not be shuffled to leave them out.
    return rows.join(bounded_broadcast(copies, MOST_BROADCAST_COPIES), "row_number", "left_anti").select(*docs.columns)


@keeps_columns
def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret replaced by a mark."""
    columns = docs.columns
    found = find_credentials(docs).where("spans <> ''").select(F.col("doc_id").alias("found_id"), "text_hash", "spans").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("text") == F.col("text_hash"))
    docs = docs.join(found, same, "left")
    field = lambda x, k: F.element_at(F.split(x, ":"), k).cast("int")
    ends = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    # Spans are ordered by start and may overlap: each adds the text before it that no other covers.
    def masked(done, span):
        begin, end = field(span, -2), field(span, -1)
        between = F.substring(F.col("text"), done["end"] + 1, F.greatest(begin - done["end"], F.lit(0)))
        added = F.when(begin >= done["end"], F.concat(done["text"], between, F.lit(MASK))).otherwise(done["text"])
        return F.struct(added.alias("text"), F.greatest(end, done["end"]).alias("end"))

    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), done["end"] + 1, F.length("text")))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.aggregate(F.split("spans", ","), ends, masked, rest))
    return _counted(docs.withColumn("text", text)).select(*columns)


@keeps_columns
def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a mix of all sources by weight takes, as often as it takes them."""
    return _counted(mixed_documents(docs))


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document's best segmentation, with the next best ones."""
    return segment_texts(docs, piece_model())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("mixture", mixed_sources),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.option("compression", "zstd").parquet(path)
        docs = spark.read.parquet(path)
    return docs
