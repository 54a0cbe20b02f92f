"""A ledger of quality rules over documents.

Every rule is evaluated once for each document.  The ledger keeps what was measured
and one failure bit for each rule, so that any policy, and the effect of leaving a
rule out of it, follows from bit operations without reading a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farfield.llm.columns import bound
from farfield.sources.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A rule fails a document for which ``fails``, an SQL condition on the measurements, holds."""

    name: str
    fails: str


# A rule keeps its place, which is its bit, for ever: new rules go to the end.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule("symbols", "100 * n_symbols > 10 * n_words"),
    Rule("short_words", "word_chars < 3 * n_words"),
    Rule("long_words", "word_chars > 12 * n_words"),
    Rule("few_letters", "100 * n_letters < 60 * word_chars"),
)

# Rules that each version of the policy applies.  Versions are never changed, only added.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: ("few_words", "repeated_words", "repeated_lines", "symbols", "short_words", "long_words", "few_letters"),
}
BASE, LATEST = 1, 2


def policy_mask(version: int) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule.name in POLICIES[version])


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of ``WINDOW`` words that occur twice or more.

    Where hashes of windows repeat, windows are sorted by hash, so that equal ones are
    neighbours, and those found are put back into the order of the text to count
    shared words once.
    """
    hashed = lambda at: F.xxhash64(*[F.get(words, at + i) for i in range(WINDOW)])

    def repeated(windows: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(windows, i)["hash"] == x["hash"], F.lit(False))
        found = F.filter(windows, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    def add(done: Column, at: Column) -> Column:
        end = at + WINDOW
        return F.struct((done["words"] + end - F.greatest(at, done["end"])).alias("words"), end.alias("end"))

    def counted(hashes: Column) -> Column:
        windows = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        words = F.aggregate(bound(windows, repeated), none, add, lambda done: done["words"])
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), words).otherwise(0)

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), hashed)
    return F.when(F.size(words) >= WINDOW, bound(hashes, counted)).otherwise(0)


def _measured(text: Column) -> Column:
    """All measurements of a text as a struct of longs."""
    count = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "")
    words = F.filter(F.split(text, GAP), lambda word: word != "")
    by_words = lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words"))
    by_lines = lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    found = {
        "of_words": bound(words, by_words),
        "of_lines": bound(lines, by_lines),
        "word_chars": F.length(F.translate(text, BLANKS, "")),
        "n_symbols": count(SYMBOLS),
        "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
    }
    return F.struct(*[value.alias(name) for name, value in found.items()])


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters")


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed``, a bit for each rule of ``RULES``, for each row.

    Words are runs of characters other than blanks.  ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in windows of three that
    the text holds twice or more.  A null text is measured as an empty one.  Repeated rows
    each get a row; columns other than ``doc_id`` and ``text`` are ignored.
    """
    # The one-row generator keeps the optimizer from copying the measurements into each rule.
    once = F.inline(F.array(F.struct(_measured(F.coalesce("text", F.lit(""))).alias("m"))))
    measured = docs.select("doc_id", once).select("doc_id", "m.*").select("*", "of_words.*", "of_lines.*")
    bits = [F.when(F.expr(rule.fails), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.select("doc_id", *[F.col(m).cast("long").alias(m) for m in MEASURES], failed.cast("long").alias("failed"))


def apply_policy(ledger: DataFrame, version: int = LATEST) -> DataFrame:
    """Add ``kept``: whether a document fails none of the policy's rules."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(policy_mask(version))) == 0)


def ablations(ledger: DataFrame, version: int = LATEST) -> DataFrame:
    """What each rule of a policy does: ``rule``, ``failing``, ``failing_alone`` and ``kept_without``.

    ``failing_alone`` documents fail no other rule of the policy, so leaving the rule out
    would keep them; ``kept_without`` is what the policy would then keep in all.  The ledger is first
    added up by failure bits, of which there are few combinations however many documents.
    """
    mask = policy_mask(version)
    counts = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("docs"))
    applied = [F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).alias("bit")) for i, r in enumerate(RULES) if mask >> i & 1]
    without = F.col("bits").bitwiseAND(F.bitwise_not("bit")) == 0
    docs = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("docs"))), F.lit(0))
    fails = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (
        counts.select("bits", "docs", F.inline(F.array(*applied)))
        .groupBy("rule")
        .agg(docs(fails).alias("failing"), docs(fails & without).alias("failing_alone"), docs(without).alias("kept_without"))
    )


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and verdicts for all ``documents``.

    ``base_failed`` is the verdict of the first policy, ``kept`` that of the latest one.
    """
    ledger = apply_policy(rule_ledger(read_table(spark, root, "documents")))
    return ledger.withColumn("base_failed", F.col("failed").bitwiseAND(F.lit(policy_mask(BASE))) != 0)
