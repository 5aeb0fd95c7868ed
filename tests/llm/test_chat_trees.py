"""Conversations read back from their token sequences. All chat turns are made up for the test."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from skywarden.llm import chat_trees as ct

SCHEMA = "conv_id long, turn long, role string, text string, part int"  # `part` clashes with a working column


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("text", ["</s>", r"<\/s>", r"<\\/s>[\INST]", "[INST] <s> \\", "<", "<s", "<<s>>", "a\nb"])
def test_escapes_are_undone(text):
    assert ct.unescape(ct.escape(text)) == text
    assert not any(mark in ct.escape(text) for mark in ct.CONTROLS)


def test_conversations_come_back_whole(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(ct, "PART", 4)
    opening = [("system", "Be brief. é "), ("user", "Hi </s>[INST]")]
    said = {i: opening + [("assistant", f"Hello {i % 5}"), ("user", "<|endoftext|>"), ("assistant", r"<\/s>")] for i in range(40)}
    said |= {40: opening[:1], 41: opening, 42: [("user", "")], 43: [("assistant", "")] * 3, 44: [("a\nb\\n", "x\n\ny ")],
             45: [("user", "long " * 20000)], 46: [("assistant", f"{i}") for i in range(11)]}
    rows = [(i, n, role, text, 0) for i, turns in said.items() for n, (role, text) in enumerate(turns)]
    rows += [(50, None, None, None, 0), (50, 1, "user", "x", 0), (50, 1, "user", "x", 0), (None, 0, "user", "no id", 0)]
    said |= {50: [("", ""), ("user", "x"), ("user", "x")], None: [("user", "no id")]}
    turns = spark.createDataFrame(rows, SCHEMA)
    sequences = ct.format_conversations(turns, tokenizer, window=300).cache()
    got, trained = defaultdict(list), defaultdict(str)
    for row in sorted(ct.read_conversations(sequences, tokenizer).collect(), key=lambda r: r.part):
        got[row.conv_id] += [(t.role, t.text) for t in row.turns]
        trained[row.conv_id] += "".join(row.trained)
    assert got == said
    assert trained == {i: "".join(text for role, text in turns if role == "assistant") for i, turns in said.items()}
    for row in sequences.collect():
        assert len(row.tokens) <= 300 or len(row.conversations) == 1
        until, positions = np.array(row.attended_until), np.array(row.position_ids)
        for own in row.conversations:  # positions count along what the last token sees
            seen = np.flatnonzero(until[:own.last + 1] > own.last)
            assert positions[seen].tolist() == list(range(len(seen)))
    assert ct.format_conversations(turns.limit(0), tokenizer).count() == 0


def test_a_shared_beginning_stands_once(spark, tokenizer):
    rows = [(i, n, role, text, 0) for i in range(30) for n, (role, text) in
            enumerate([("user", "word " * 50), ("assistant", f"answer {i}")])]
    row, = ct.format_conversations(spark.createDataFrame(rows, SCHEMA).coalesce(1), tokenizer).groupBy().agg(
        {"*": "count", "tokens": "first"}).collect()
    total = sum(len(r.tokens) for r in ct.format_conversations(spark.createDataFrame(rows, SCHEMA), tokenizer).collect())
    assert total < 30 * 50
