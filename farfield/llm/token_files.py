"""Tokenized corpora in compressed, checksummed blocks."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farfield.llm.token_coder import BLOCK_IDS, decode_ids, encode_ids
from farfield.llm.words import text_bytes, text_chunks, word_spans, word_strings
from farfield.session import scratch_path
from farfield.sources.tables import read_table

KNOWN_WORDS = 1 << 19

_LOWER = np.array([ord(chr(b).lower()) if b < 128 else b for b in range(256)], np.uint8)
# 1 for letters and digits, 2 for punctuation but the apostrophe, which may belong to a letter.
_KIND = np.array([1 if chr(b).isalnum() else 2 * (33 <= b < 127 and b != 39) for b in range(128)] + [0] * 128, np.uint8)


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of runs that begin at ``starts``, one run after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class WordTokenizer:
    """Token ids of texts, with each distinct word tokenized once.

    For byte-level tokenizers that take lower case, drop white space, separate
    letters from punctuation and mark the ends of words.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        suffix = json.loads(definition)["model"]["end_of_word_suffix"]
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has."""
        data, offsets = text_bytes(texts)
        cuts = None
        if b"<|" not in data.tobytes():  # special tokens stay whole and keep their case
            data = _LOWER[data]
            kind = _KIND[data]
            cuts = np.zeros(len(data), bool)
            cuts[1:] = kind[1:] + kind[:-1] == 3
        starts, ends, counts = word_spans(data, offsets, cuts=cuts)
        words = word_strings(data, starts, ends).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        word = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        if len(new := np.flatnonzero(word < 0)):
            fresh = distinct[new].tolist()
            self._learn([w for w in fresh if w.isalpha()], [w for w in fresh if not w.isalpha()])
            word[new] = np.fromiter(map(self.known.__getitem__, fresh), np.int64, len(fresh))
        word = word.take(words.indices.to_numpy())
        sizes = self.starts[word + 1] - self.starts[word]
        total = np.concatenate([[0], np.cumsum(sizes)])
        bounds = total[np.concatenate([[0], np.cumsum(counts)])]
        return self.ids[spread(self.starts[word], sizes)], np.diff(bounds)

    def _learn(self, plain: list[str], others: list[str]) -> None:
        """Tokenize new words; those of letters only go together, as their last tokens tell them apart."""
        lines = [" ".join(plain[k : k + 256]) for k in range(0, len(plain), 256)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.int32, sum(map(len, found)))
        sizes = np.diff(np.flatnonzero(self.closes[ids]), prepend=-1)
        if len(sizes) != len(plain) or sizes.sum() != len(ids):
            ids, sizes, others = ids[:0], sizes[:0], plain + others
            plain = []
        found = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        more = np.fromiter(map(len, found), np.int64, len(found))
        self.known.update(zip(chain(plain, others), range(len(self.known), len(self.known) + len(plain) + len(others))))
        self.ids = np.concatenate([self.ids, ids, np.fromiter(chain.from_iterable(found), np.int32, more.sum())])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate([sizes, more]))])


@lru_cache(1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this process, which knows the words of earlier tasks."""
    return WordTokenizer(definition)


def write_token_files(docs: DataFrame, definition: str, end_id: int, path: str) -> None:
    """Tokenize ``docs (doc_id, text)`` and write the ids in ascending ``doc_id`` order.

    ``definition`` is the JSON text of a word-level tokenizer.  ``end_id`` closes
    each document; a null or empty text is that id alone.  The table at ``path`` has
    one row for each block: its place (``file``, ``block``), the documents in it
    with their numbers of ids, and the coded ids.  Rows with equal ids are ordered by text.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, file, block = worker_tokenizer(definition), TaskContext.get().partitionId(), 0
        docs, sizes, ids, held = [], [], [], 0

        def finished() -> pa.RecordBatch:
            row = {"file": file, "block": block, "docs": docs, "sizes": sizes, "ids": encode_ids(np.concatenate(ids))}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in text_chunks(batches, limit=2 << 20):
            found, counts = tokenizer.encode(batch.column(1))
            ids.append(np.insert(found, np.cumsum(counts), end_id))
            docs += batch.column(0).to_pylist()
            sizes += (counts + 1).tolist()
            held += len(ids[-1])
            if held >= BLOCK_IDS:
                yield finished()
                docs, sizes, ids, held, block = [], [], [], 0, block + 1
        if docs:
            yield finished()

    number, numbers = pa.int64(), pa.list_(pa.int64())
    schema = pa.schema([("file", number), ("block", number), ("docs", numbers), ("sizes", numbers), ("ids", pa.binary())])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(coded, "file long, block long, docs array<long>, sizes array<long>, ids binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` from the files."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                file, block, docs, sizes, data = (c[k] for c in batch.columns)
                ids = decode_ids(data.as_py()).astype("<u4")
                ends = np.cumsum(sizes.values.to_numpy())
                starts = ends - sizes.values.to_numpy()
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                place = [pa.array(np.full(len(sums), x.as_py())) for x in (file, block)]
                columns = [*place, docs.values, pa.array(starts), sizes.values, pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["file", "block", "doc_id", "within", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(path)
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, x: total + x)
    blocks = files.select("file", "block", size.alias("size"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    by_file = blocks.groupBy("file").agg(F.sum("size").alias("size"))
    by_file = by_file.select("file", F.sum("size").over(before.orderBy("file")).alias("first"))
    blocks = blocks.withColumn("offset", F.sum("size").over(before.partitionBy("file").orderBy("block"))).join(by_file, "file")
    starts = blocks.select("file", "block", (F.coalesce("first", F.lit(0)) + F.coalesce("offset", F.lit(0))).alias("first"))
    docs = files.select("file", "block", "docs", "sizes", "ids").mapInArrow(
        decoded, "file long, block long, doc_id long, within long, n_tokens long, ids_crc32 long"
    )
    return docs.join(starts, ["file", "block"]).select(
        "doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenize_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` with end id 1 and digest them from the files.

    ``tokenizer`` is a tokenizer's JSON file, by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), definition, 1, path)
    return read_token_files(spark, path)
