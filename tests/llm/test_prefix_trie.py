"""The trie of conversations against one built in a dictionary. All turns are made up for the tests."""

import hashlib
import random

import pytest

from barwise.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, key string"


def plain_trie(rows, others=()):
    """{first turns: node} for rows of (conversation, turn, role, text); turn numbers must differ."""
    turns = {c: [] for c in others}
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0)):
        turns.setdefault(conv, []).append((role or "", text or ""))
    members, found = {}, set()
    for conv, said in turns.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(conv)
    children = {node: sum(1 for other in members if other and other[:-1] == node) for node in members}
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        ends = sorted(c for c in ids if len(turns[c]) == len(node))
        found.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node],
                   sum(not children[other] for other in below),
                   sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
                   hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return found


def made_up_rows():
    rng = random.Random(3)
    rows = []
    for conv in range(120):
        # a third of all conversations are the same one
        said = ["hallo", "ja", "é"] if conv % 3 == 0 else [rng.choice(["hallo", "nein", "", None]) for _ in range(rng.randint(1, 7))]
        rows += [(conv * 7, turn, rng.choice(["user", None]) if conv % 5 == 1 else "user", text) for turn, text in enumerate(said)]
    rows += [(5000, turn, "user", rng.choice("ab")) for turn in range(150)]
    rows += [(5001, turn, role, text) for _, turn, role, text in rows[-150:-20]]
    return [*rows, (5002, None, "system", "first"), (5002, -3, "user", "then"), (None, 1, "user", "nobody's")]


@pytest.mark.parametrize("shard", [3, 1000])
def test_nodes_equal_those_of_a_plain_trie(spark, shard):
    rows, others = made_up_rows(), [7, 9001, 9000]
    turns = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    found = prefix_trie(turns, others=spark.createDataFrame([(i,) for i in others], "conv_id long"), shard_conversations=shard)
    found = [tuple(row) for row in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(rows, others)


def test_repeated_turns_and_empty_tables(spark):
    twice = spark.createDataFrame([(1, 0, "user", "a", 1, "x")] * 2 + [(2, 0, "user", "a", 1, "x")], SCHEMA)
    assert {(r["conv_id"], r["depth"], r["n_convs"]) for r in prefix_trie(twice).collect()} == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}
    assert prefix_trie(twice.limit(0)).count() == 0
