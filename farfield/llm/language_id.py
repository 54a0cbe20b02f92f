"""Language identification by compression.

A text compresses best with a dictionary in its own language.  Each language
gets a zstandard raw-content dictionary of sample text; every text is compressed
with each dictionary in turn, and the smallest result names the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farfield.sources.tables import read_table

# The sample behind a dictionary: so many texts a language, an excerpt of each longer one, and so many bytes of them.
SAMPLE_TEXTS = 200
SAMPLE_TEXT_LENGTH = 4000
DICTIONARY_BYTES = 64 << 10
# Long texts are compressed in pieces, so that the dictionary counts throughout.
PIECE_BYTES = 2048
# Texts whose best language saves less than this share over the next one are rejected.
NARROW_MARGIN = 0.001
UNDETERMINED = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _plain(text: str) -> str:
    return _NOT_LETTERS.sub(" ", text.lower())


def _middle(length: Column) -> Column:
    """At most ``length`` characters of ``text``, from its middle."""
    before = F.greatest(F.floor((F.length("text") - length) / 2), F.lit(0))
    return F.substring("text", (before + 1).cast("int"), length.cast("int")).alias("text")


def learn_languages(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each ``lang`` of ``labelled (doc_id, text, lang)``.

    It is cut from a bounded sample, ``SAMPLE_TEXTS`` texts a language, spread
    over the rows by a hash of the id.  A long text gives an excerpt, which is
    longer where a language has few texts, so that they fill its dictionary.
    Rows without text or language are ignored.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    sample = (
        labelled.where("lang is not null")
        .where(F.length("text") > 0)
        .select("doc_id", "lang", _middle(F.lit(DICTIONARY_BYTES)))
        .select("lang", "text", F.row_number().over(order).alias("place"))
        .where(F.col("place") <= SAMPLE_TEXTS)
        .withColumn("texts", F.count("*").over(Window.partitionBy("lang")))
    )
    length = F.greatest(F.lit(SAMPLE_TEXT_LENGTH), F.ceil(DICTIONARY_BYTES / F.col("texts")))
    sample = sample.select("lang", "place", _middle(length))
    texts: dict[str, list[str]] = {}
    for row in sorted(sample.collect(), key=lambda row: (row.lang, row.place)):
        texts.setdefault(row.lang, []).append(_plain(row.text))
    return {lang: " ".join(parts).encode()[:DICTIONARY_BYTES] for lang, parts in texts.items()}


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        5, min_match=4, write_content_size=0, write_checksum=0, write_dict_id=0
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to ``docs``; only ``text`` is looked at.

    ``keep`` names the columns of ``docs`` to return, all by default.

    ``score`` is the share of bytes that the best language saves over the next
    one, from 0 to 1.  ``rejected`` marks a share below ``NARROW_MARGIN``.  A null
    text or one without a letter is ``und`` with score 0, and rejected.  With one
    language there is no next one, and its score is 1.  Columns of ``docs`` with
    the added names are replaced.
    """
    added = ("lang_pred", "score", "rejected")
    docs = docs.drop(*added)
    keep = [c for c in docs.columns if keep is None or c in keep]
    schema = T.StructType([docs.schema[c] for c in keep])
    schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    names = sorted(dictionaries)

    def predicted(text: str, tools: list) -> tuple[str, float, bool]:
        text = _plain(text)
        if not tools or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        data = text.encode()
        pieces = [data[k : k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]
        sizes = sorted((sum(len(tool.compress(x)) for x in pieces), name) for name, tool in zip(names, tools))
        score = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][1], score, score < NARROW_MARGIN

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = [_compressor(dictionaries[name] or b" ") for name in names]
        for batch in batches:
            found = [predicted(x.as_py() or "", tools) for x in batch.column("text")]
            lang, score, rejected = zip(*found) if found else ((), (), ())
            columns = [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), *columns], [*keep, *added])

    return docs.mapInArrow(identified, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents, kept from learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language of every text in ``documents``, learned from the labels of four fifths of them."""
    docs = read_table(spark, root, "documents")
    dictionaries = learn_languages(docs.where(~held_out()).where("doc_id is not null"))
    docs = docs.select("doc_id", held_out().alias("held_out"), "text")
    return identify_language(docs, dictionaries, keep=["doc_id", "held_out"])
