"""The trie of conversation openings and the repair of turns, on chats made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from claimlake.llm import prefix_tree, turn_repair
from tests.llm import expected

SCHEMA = "conv_id long, turn long, role string, text string"
NODE = "conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256".split(", ")


def plain(rows):
    """conv_id -> [(role, text)] as the jobs read them; a row without both is no turn."""
    filled = [(c, t, r or "", x or "") for c, t, r, x in rows if r is not None or x is not None]
    return {c: [] for c, *_ in rows} | {c: [(r, x) for _, r, x in turns] for c, turns in expected.in_turn_order(filled).items()}


def branching(seed, n):
    """Conversations over few different turns, so that many begin alike or are equal, some without turns."""
    rng = random.Random(seed)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["yes", "nö", None])) for c in range(n) for t in range(rng.choice([0, 1, 2, 3, 5, 6]))]
    rows += [(c, None, None, None) for c in range(n)]
    rows += [(n + c, t, "user", "same") for c in range(n // 2) for t in range(4)]
    rows += [(2 * n, t, "user", "same" if t < 150 else str(t)) for t in range(400)] + [(2 * n + 1, t, "user", "same") for t in range(300)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block_turns", [1, 40, 100_000])
def test_every_opening_is_a_node(spark, block_turns):
    rows = branching(block_turns, 120)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4).withColumn("depth", F.lit("clash"))
    got = prefix_tree.prefix_tree(turns, block_turns).select(*NODE).collect()
    want = expected.opening_nodes(plain(rows))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_openings_of_odd_tables(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(7, None, None, "b"), (7, None, "a", None), (7, 1, "a", "b"), (7, 1, "a", "b"), (None, 1, "x", "y")]
    got = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA)).select("depth", "n_convs", "n_children").collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 0)]


def broken(seed, n):
    """Conversations with every fault, odd roles and null fields."""
    rng = random.Random(seed)
    texts = ["Fine.", "Good!", "Well?\n", "cut off", "", " \t", None, "Other."]
    roles = ["user", "assistant", "user", "assistant", "system", "User", "", None]
    rows = [(c, rng.choice([t, t, t, t + 3, None]), rng.choice(roles), rng.choice(texts)) for c in range(n) for t in range(rng.randint(0, 9))]
    rows += [(n, t, rng.choice(roles[:5]), rng.choice([f"Turn {t}.", "cut off", f"Turn {t}"])) for t in range(400)]
    return [r for r in rows if r[2] is not None or r[3] is not None]


def test_repairs_are_the_cheapest_and_first(spark):
    rows = broken(5, 400)
    turns = spark.createDataFrame([*rows, (1000, None, None, None)], SCHEMA).repartition(3).withColumn("old", F.lit(1))
    got = {r["conv_id"]: r for r in turn_repair.repair_conversations(turns).collect()}
    filled = expected.in_turn_order([(c, t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows])
    assert set(got) == {1000, *filled}
    for conv_id, conversation in filled.items():
        r = got[conv_id]
        mended = expected.sha("\n".join(f"{t['role']}:{t['text']}" for t in r["turns"]))
        found = (r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"], mended)
        assert found == expected.repaired_conversation([(role, text) for _, role, text in conversation])
        numbers = {t for t, _, _ in conversation if t is not None}
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
    assert (got[1000]["cost"], got[1000]["audit"], got[1000]["turns"]) == (0, "", [])


def test_an_empty_table_has_nothing_to_repair(spark):
    assert turn_repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
