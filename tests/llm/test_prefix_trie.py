"""Tests for the conversation trie against a nested-dict reference implementation. All turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import array, coalesce, collect_list, sort_array

from pumpjack.llm import prefix_trie
from pumpjack.llm.prefix_trie import build_trie
from tests.llm.support import (
    group_conversations,
    brute_force_trie,
    with_conflicting_columns,
)
from tests.support import configured, frame, to_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_bytes",
]
SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def collect_nodes_with_endings(trie):
    endings_df = trie.endings.groupBy("node").agg(
        sort_array(collect_list("conv_id")).alias("ends")
    )
    return to_sorted_tuples(
        trie.nodes.join(endings_df, "node", "left").select(
            *NODE_COLUMNS, coalesce("ends", array())
        )
    )


def test_trie_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "user", "hé"),
        (1, 1, "assistant", "yes"),
        (2, 5, "user", "hé"),
        (2, 9, "assistant", "no"),
    ]
    rows += [
        (3, None, "user", "hé"),
        (4, 0, "assistant", "hé"),
        (None, 0, "user", "stray"),
    ]
    trie = build_trie(
        frame(spark, TURNS_SCHEMA, *rows),
        frame(spark, "conv_id long", (0,), (1,), (None,)),
    )
    assert collect_nodes_with_endings(trie) == [
        (0, 0, None, 5, 2, 3, 6, [0]),
        (1, 1, 0, 3, 2, 2, 6, [3]),
        (1, 2, 1, 1, 0, 1, 0, [1]),
        (2, 2, 1, 1, 0, 1, 0, [2]),
        (4, 1, 0, 1, 0, 1, 0, [4]),
    ]
    assert to_sorted_tuples(
        trie.nodes.where("n_convs = 3").join(trie.turns, "turn_id"), "role", "text"
    ) == [("user", "hé")]


@pytest.mark.parametrize("container_turns", [0, 12, 10_000])
def test_trie_is_independent_of_burst_threshold(spark, container_turns):
    rng = random.Random(4)
    texts = [None, "", "a", ":a", "é🙂" * 40 + "1", "é🙂" * 40 + "2"]
    rows = [
        (
            conv_id,
            *map(
                rng.choice, ([None, turn, turn, turn, 2], [None, "", "u", "u:"], texts)
            ),
        )
        for conv_id in range(-20, 250)
        for turn in range(rng.randint(0, 5))
    ]
    rows += [
        *rows[:30],
        *(
            (conv_id, n, "u", "long " * 20_000 * (n == 3))
            for conv_id in (900, 901)
            for n in range(20)
        ),
    ]
    with configured(spark, SMALL_BATCH_CONF):
        trie = build_trie(
            with_conflicting_columns(frame(spark, TURNS_SCHEMA, *rows)),
            container_turns=container_turns,
        )
        assert collect_nodes_with_endings(trie) == brute_force_trie(
            group_conversations(rows)
        )


def test_container_size_is_bounded_with_shared_prefix_and_long_conversations(
    spark, monkeypatch
):
    rows = [
        (conv_id, n, "user", str(conv_id % 3**n))
        for conv_id in range(600)
        for n in range(6)
    ]
    rows += [
        (conv_id, n, "user", str(max(conv_id * n, 4_100_000)))
        for conv_id in (1000, 1001)
        for n in range(4300)
    ]
    original_sweep = prefix_trie._swept
    container_sizes = []

    def sweep_spy(steps_df, entries_df):
        container_steps_df = steps_df.join(entries_df, "conv_id").where("depth >= top")
        container_sizes.extend(
            size
            for _, size in container_steps_df.groupBy("container").count().collect()
        )
        return original_sweep(steps_df, entries_df)

    monkeypatch.setattr(prefix_trie, "_swept", sweep_spy)
    with configured(spark, SMALL_BATCH_CONF):
        trie = build_trie(frame(spark, TURNS_SCHEMA, *rows), container_turns=50)
        assert collect_nodes_with_endings(trie) == brute_force_trie(
            group_conversations(rows)
        )
    assert max(container_sizes) == 50


def test_empty_input_returns_empty_trie(spark):
    trie = build_trie(frame(spark, TURNS_SCHEMA))
    assert (trie.nodes.count(), trie.endings.count(), trie.turns.count()) == (0, 0, 0)
