"""The prefix trie against a trie built in plain Python, on made-up conversations."""

from __future__ import annotations

import random

import pytest

from learnpulse.llm import prefix_trie
from tests.llm import plain

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node long"


def rows_of(conversations):
    return [(conv_id, turn or None, role, text, "x", 1) for conv_id, turns in conversations.items() for turn, (role, text) in enumerate(turns)]


@pytest.fixture
def small_batches(spark, monkeypatch):
    """Tours that cross many batches, and blocks of a few turns or children."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(prefix_trie, "BLOCK", 5)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_trie_matches_a_plain_one(spark, small_batches):
    rng = random.Random(4)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice([None, "", "one two", "three\n four five", "ü"]))
    conversations = {i * 3 - 50: [turn() for _ in range(rng.randrange(5))] for i in range(200)}
    conversations |= {1000 + i: [("user", "same start"), ("assistant", f"answer {i}")] for i in range(60)}
    conversations |= {2000 + i: [("user", "all the same"), ("assistant", "indeed")] for i in range(60)}
    conversations[3000] = [("user", f"turn {i % 7}") for i in range(90)]
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows_of(conversations), SCHEMA).repartition(5), ids.union(ids))
    assert sorted(map(tuple, found.collect()), key=lambda row: row[:2]) == plain.trie(conversations)


def test_trie_of_few_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(empty).count() == 0
    assert [tuple(row) for row in prefix_trie.prefix_trie(empty, spark.createDataFrame([(4,)], "conv_id long")).collect()] == plain.trie({4: []})
    one = {9: [("user", "a b")]}
    assert sorted(map(tuple, prefix_trie.prefix_trie(spark.createDataFrame(rows_of(one), SCHEMA)).collect()), key=lambda row: row[:2]) == plain.trie(one)
