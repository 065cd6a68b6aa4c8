"""Tries of made-up conversations against a plain recursive count."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sitelens.llm.conversation_trie import TURNS, conversation_trie, turn_sequences

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
ROWS = "conv_id long, turn long, role string, text string, place int, digest string"


def expected_nodes(conversations):
    members = {}
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)

    def describe(node):
        children = [other for other in members if other and other[:-1] == node]
        below = [describe(child) for child in children]
        ends = sorted(conv_id for conv_id, turns in conversations if tuple(turns) == node)
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return {
            "conv_id": min(members[node]),
            "depth": len(node),
            "parent_conv_id": min(members[node[:-1]]) if node else None,
            "n_convs": len(members[node]),
            "n_children": len(children),
            "n_leaves": sum(one["n_leaves"] for one in below) or 1,
            "saved_tokens": own + sum(one["saved_tokens"] for one in below),
            "ends_sha256": hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        }

    return sorted((tuple(describe(node).values()) for node in members), key=repr)


def nodes(spark, conversations, block_conversations=1000):
    rows = [(conv_id, i, role, text, 0, "") for conv_id, turns in conversations for i, (role, text) in enumerate(turns)]
    without_turns = spark.createDataFrame([(conv_id, []) for conv_id, turns in conversations if not turns], f"conv_id long, turns {TURNS}")
    sequences = turn_sequences(spark.createDataFrame(rows, ROWS)).unionByName(without_turns)
    return sorted((tuple(row) for row in conversation_trie(sequences, block_conversations).select(COLUMNS).collect()), key=repr)


@pytest.mark.parametrize("block_conversations", [1, 7, 1000])
def test_trie_equals_a_recursive_count(spark, block_conversations):
    # Few different turns, so that conversations share beginnings, repeat and continue each other.
    conversations = [
        (i, [("user" if (i >> d) % 3 else "assistant", "ab"[: 1 + (i * 7 >> d) % 2]) for d in range(i * 5 % 6)]) for i in range(90)
    ]
    assert nodes(spark, conversations, block_conversations) == expected_nodes(conversations)


def test_one_long_and_many_equal_conversations(spark):
    conversations = [(i, [("user", "hello"), ("assistant", "é")]) for i in range(1500)]
    conversations.append((5000, [("user", "hello")] * 400))
    assert nodes(spark, conversations) == expected_nodes(conversations)


def test_odd_rows_have_a_defined_place(spark):
    rows = [
        (1, 2, "user", "last"), (1, None, "user", None), (1, 0, None, "b"), (1, 0, None, "a"), (1, 0, None, "a"),
        (None, 0, "user", "no conversation"),
    ]
    df = spark.createDataFrame([(*row, 0, "") for row in rows], ROWS)
    expected = [(1, [("user", ""), ("", "a"), ("", "a"), ("", "b"), ("user", "last")])]
    found = conversation_trie(turn_sequences(df)).select(COLUMNS).collect()
    assert sorted((tuple(row) for row in found), key=repr) == expected_nodes(expected)


def test_without_conversations_there_is_no_node(spark):
    assert conversation_trie(turn_sequences(spark.createDataFrame([], ROWS))).count() == 0


def test_null_turns_count_as_none(spark):
    df = spark.range(3).select(F.col("id").alias("conv_id"), F.lit(None).cast(TURNS).alias("turns"))
    assert [tuple(row) for row in conversation_trie(df).select(COLUMNS).collect()] == expected_nodes([(i, []) for i in range(3)])
