"""The rule ledger against plain Python, and its policies against counting."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from farfield.llm import quality_rules as rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text: str | None) -> tuple[int, ...]:
    """Words, characters in them, symbols, repeated lines and repeated words, counted one by one."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


# Texts made up for the test.
TEXTS = [
    None, "", " \n\t ", "one", "a b c", "a b c a b c", "a a a a", "a a a a a\n", "x y z x y z x y", "no break space here",
    "line one\nline one\n\nline one \n  \nline two", "\r\nline\r\nline\r\n", "# * $ % & | < >", "né 𝒳𝒴 ǘ 語 語 語 語",
    "word " * 5000, " ".join(f"w{i % 997}" for i in range(20_000)), " ".join(f"w{i}" for i in range(300)),
]


def test_measurements_equal_plain_counting(spark):
    rows = [(i % 15, text, "other column") for i, text in enumerate(TEXTS)]  # two ids appear twice
    found = rules.rule_ledger(spark.createDataFrame(rows, "doc_id long, text string, failed string")).collect()
    got = sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == sorted((i, *measured(text)) for i, text, _ in rows)


def test_policies_and_ablations_follow_from_the_bits(spark):
    names = [r.name for r in rules.RULES]
    bits = [0, 0, 1, 3, 4, 5, 8, 24, 127]
    ledger = spark.createDataFrame(list(enumerate(bits)), "doc_id long, failed long")
    for version, applied in rules.POLICIES.items():
        masks = {name: 1 << names.index(name) for name in applied}
        kept = [r.kept for r in rules.apply_policy(ledger, version).orderBy("doc_id").collect()]
        assert kept == [not any(b & m for m in masks.values()) for b in bits]
        for row in rules.ablations(ledger, version).collect():
            others = [m for name, m in masks.items() if name != row.rule]
            without = [b for b in bits if not any(b & m for m in others)]
            failing = [b for b in bits if b & masks[row.rule]]
            assert (row.failing, row.kept_without) == (len(failing), len(without))
            assert row.failing_alone == len(without) - sum(kept)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_verdicts_on_documents(spark, request, scale):
    root = request.getfixturevalue("sf001" if scale == "sf0.01" else "odd")
    for row in rules.judge_documents(spark, root).collect():
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_no_documents(spark):
    assert rules.rule_ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert "Python" not in rules.rule_ledger(spark.createDataFrame([], "doc_id long, text string"))._jdf.queryExecution().toString()
