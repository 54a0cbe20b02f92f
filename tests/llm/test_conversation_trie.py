"""The trie built from sorted neighbours against one built from all prefixes."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest

from farfield.llm import conversation_trie as trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, turn long, role string, text string"


def expected(rows: list[tuple]) -> list[tuple]:
    """Every distinct opening, by listing all openings of all conversations."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [t[2:] for t in sorted(found)] for conv, found in turns.items()}
    members = defaultdict(list)
    ends = defaultdict(list)
    for conv, own in turns.items():
        taken = zlib.crc32(str(conv).encode()) % 4
        whole = tuple(turns.get(conv - conv % 20, [])[:taken] + own[taken:])
        ends[whole].append(conv)
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(WORD.findall(node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        parent = min(members[node[:-1]]) if node else None
        found.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return sorted(found, key=repr)


def built(frame) -> list[tuple]:
    return sorted(map(tuple, trie.prefix_trie(trie.with_shared_openings(trie.packed_conversations(frame))).collect()), key=repr)


@pytest.mark.parametrize("range_bytes", [16_000_000, 500])
def test_trie_equals_all_prefixes(spark, monkeypatch, range_bytes):
    # Made-up turns of few kinds, so that openings repeat and run across many ranges.
    monkeypatch.setattr(trie, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(trie, "IDS_EACH", 3)
    draw = random.Random(3)
    rows = [
        (conv, turn, draw.choice(["user", "model"]), draw.choice(["", "yes", "one two", "one two three"]))
        for conv in range(100) for turn in range(draw.choice([1, 2, 3, 8]))
    ]
    rows += [(conv, turn, "user", "the same") for conv in range(100, 160) for turn in range(5)]  # copies
    rows += [(200, None, None, None), (200, 1, None, "x"), (201, 1, "user", None), (201, 1, "user", None), (203, 0, "a", "b")]
    assert built(spark.createDataFrame(rows, SCHEMA)) == expected(rows)


def test_conversation_without_turns_left_ends_in_the_root(spark):
    rows = [(c, 0, "user", "hello there") for c in (41, 42, 43, 44, 45)]  # without their group's first conversation
    found = built(spark.createDataFrame(rows, SCHEMA))
    assert found == expected(rows)
    assert any(depth == 0 and digest != hashlib.sha256(b"").hexdigest() for _, depth, *_, digest in found)


def test_no_conversations(spark):
    assert built(spark.createDataFrame([], SCHEMA)) == []
