"""Test the conversation prefix trie against an in-memory reference implementation. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, size, split

from firmweave.llm import prefix_trie
from firmweave.llm.prefix_trie import build_prefix_trie, with_end_digests, with_turns
from firmweave.operators import skew
from tests.llm.corpus import sort_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Enumerate all prefixes and return each node's columns and a digest of the conversation IDs ending there."""
    conv_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            conv_ids[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    leaf_counts, saved_tokens, rows = {}, {}, []
    for node in sorted(conv_ids, key=len, reverse=True):
        leaf_counts[node] = sum(leaf_counts[child] for child in children[node]) or 1
        node_savings = (
            (len(conv_ids[node]) - 1) * len(node[-1][1].encode()) if node else 0
        )
        saved_tokens[node] = node_savings + sum(
            saved_tokens[child] for child in children[node]
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in sorted(conv_ids[node])
            if len(conversations[conv_id]) == len(node)
        )
        node_keys = (
            min(conv_ids[node]),
            len(node),
            min(conv_ids[node[:-1]]) if node else None,
        )
        counts = (
            len(conv_ids[node]),
            len(children[node]),
            leaf_counts[node],
            saved_tokens[node],
        )
        rows.append(
            (*node_keys, *counts, hashlib.sha256(terminal_ids.encode()).hexdigest())
        )
    return sort_rows(rows)


def collect_node_rows(trie) -> list[tuple]:
    return sort_rows(
        with_end_digests(trie).select(*NODE_COLUMNS, "ends_sha256").collect()
    )


@pytest.mark.parametrize("band_height", [3, 32, 100])
def test_deep_branching_trie_matches_reference_across_band_heights(
    spark, monkeypatch, band_height
):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_SLICE", 7)
    monkeypatch.setattr(prefix_trie, "IDS_PER_BLOCK", 4)
    rng, conversations = random.Random(1), {0: []}
    for conv_id in rng.sample(range(1, 1000), 60):
        prefix = rng.choice(list(conversations.values()))[: rng.randint(0, 70)]
        n_extra_turns = rng.choice([0, 1, 2, 40])
        conversations[conv_id] = prefix + [
            (rng.choice("ua"), rng.choice(["", "é", "two"]))
            for _ in range(n_extra_turns)
        ]
    conversations |= {
        conv_id: [("u", "hello")] for conv_id in [*range(-20, 0), *range(1000, 1020)]
    }
    assert max(map(len, conversations.values())) > 64

    rows = [
        (conv_id, 3 * i - 9, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    trie = build_prefix_trie(
        spark.createDataFrame(rng.sample(rows, len(rows)), TURNS_SCHEMA),
        ids_df,
        band_height=band_height,
    )
    assert collect_node_rows(trie) == reference_trie(conversations)


def test_small_trie_with_turn_text_and_custom_token_counter(spark):
    rows = [
        (1, 0, "user", "good day"),
        (1, 1, "bot", "a"),
        (2, 0, "user", "good day"),
        (2, 1, "bot", "b"),
    ]
    turns_df = spark.createDataFrame([*rows, (3, 5, "user", "good day")], TURNS_SCHEMA)
    trie = build_prefix_trie(turns_df, count_tokens=lambda text: size(split(text, " ")))
    assert sort_rows(
        with_turns(trie.nodes, turns_df).select(*NODE_COLUMNS, "text").collect()
    ) == [
        (1, 0, None, 3, 1, 2, 4, None),
        (1, 1, 1, 3, 2, 2, 4, "good day"),
        (1, 2, 1, 1, 0, 1, 0, "a"),
        (2, 2, 1, 1, 0, 1, 0, "b"),
    ]
    assert sort_rows(trie.ends.select("conv_id", "depth").collect()) == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "ü" * 500_000
    rows = [
        *[
            (1, 0, "user", long_text),
            (1, None, None, None),
            (2, 7, "", ""),
            (2, 8, "user", long_text),
        ],
        *[
            (3, 0, "ab", "c"),
            (4, 0, "a", "bc"),
            (4, 0, "a", "bc"),
            (None, 0, "user", "nobody's"),
        ],
        *[(5, 0, "a", "x"), (5, 1, "a", "y"), (6, 0, "a", "y"), (6, 1, "a", "x")],
    ]
    clashing_columns = {
        name: lit("own")
        for name in ("depth", "node_id", "turn_hash", "n_tokens", "_slice")
    }
    prefix = [("", ""), ("user", long_text)]
    expected = {1: prefix, 2: prefix, 3: [("ab", "c")], 4: [("a", "bc")] * 2}
    expected |= {5: [("a", "x"), ("a", "y")], 6: [("a", "y"), ("a", "x")]}
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(clashing_columns)
    assert collect_node_rows(build_prefix_trie(turns_df)) == reference_trie(expected)


def test_turn_number_ties_are_broken_consistently_across_conversations(spark):
    rows = [(1, 0, "a", "x"), (1, 0, "a", "y"), (2, 4, "a", "y"), (2, 4, "a", "x")]
    nodes_df = build_prefix_trie(spark.createDataFrame(rows, TURNS_SCHEMA)).nodes
    assert sort_rows(nodes_df.select("depth", "n_convs").collect()) == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]


def test_skewed_conversations_with_null_turn_numbers_match_reference(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_SLICE_ROWS", 40)
    conversations = {
        1: [("u", "again")] * 200 + [("a", "stop")],
        2: [("u", "again")] * 150,
        3: [("a", "stop")],
    }
    rows = [
        (conv_id, 1 if role == "a" else None, role, text)
        for conv_id in conversations
        for role, text in conversations[conv_id]
    ]
    assert collect_node_rows(
        build_prefix_trie(spark.createDataFrame(rows, TURNS_SCHEMA))
    ) == reference_trie(conversations)


def test_empty_input_produces_no_nodes_and_band_height_one_is_rejected(spark):
    assert (
        collect_node_rows(build_prefix_trie(spark.createDataFrame([], TURNS_SCHEMA)))
        == []
    )
    with pytest.raises(ValueError, match="band_height"):
        build_prefix_trie(spark.createDataFrame([], TURNS_SCHEMA), band_height=1)
