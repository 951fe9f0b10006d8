"""The tree of conversation beginnings, against a plain walk over all of them."""

import random

import pytest

from encore.llm.lists import list_places, numbered, running_sums
from encore.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id BIGINT, turn INT, role STRING, text STRING, depth STRING, member INT"


def plain_tree(talks):
    """{beginning: (smallest id, depth, parent's id, members, children, leaves, saved)} of {id: [(role, text)]}."""
    starts = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            starts.setdefault(tuple(turns[:depth]), []).append(conv)
    below = lambda node: [n for n in starts if n[: len(node)] == node]
    tree = {}
    for node, members in starts.items():
        inner = below(node)
        parents = {n[:-1] for n in inner if n}
        saved = sum((len(starts[n]) - 1) * len(n[-1][1]) for n in inner if n)
        parent = min(starts[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in inner)
        tree[node] = (min(members), len(node), parent, len(members), children, sum(n not in parents for n in inner), saved)
    return tree


def table(spark, talks):
    """Rows in any order; turns are made up for the test."""
    rows = [(conv, place, *turn, "kept", None) for conv, turns in talks.items() for place, turn in enumerate(turns)]
    random.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("block", [200_000, 100])
def test_tree_equals_a_plain_walk(spark, block):
    random.seed(4)
    said = lambda: (random.choice(["user", "assistant"]), random.choice(["", "hi", "why?", "é\U0001f600"]))
    talks = {conv: [said() for _ in range(random.choice([0, 1, 2, 3, 9]))] for conv in random.sample(range(-50, 500), 90)}
    talks |= {600 + i: [("user", "hi")] * 3 for i in range(20)}
    ids = spark.createDataFrame([(conv,) for conv in [*talks, None, 600]], "id BIGINT")
    tree = prefix_tree(table(spark, talks), conversations=ids, block=block)
    expected = plain_tree(talks)
    assert tree.nodes.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    assert sorted(map(str, map(tuple, tree.nodes.collect()))) == sorted(map(str, expected.values()))
    ends = {conv: expected[tuple(turns)][:2] for conv, turns in talks.items()}
    found = tree.ends.collect()
    assert len(found) == len(talks) and {r.member: (r.conv_id, r.depth) for r in found} == ends


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, 3, "user", "b"), (2, 0, "", ""), (2, 0, "user", "b"), (None, 0, "user", "b"), (3, 1, "user", "b"), (3, 1, "user", "b")]
    tree = prefix_tree(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA))
    found = {(r.conv_id, r.depth): (r.n_convs, r.n_leaves, r.saved_tokens) for r in tree.nodes.collect()}
    ties = found.pop((2, 1), None)  # the two turns of 2 share a place, so their hashes decide
    assert found[(1, 0)][0] == 3 and (3, 2) in found and ties is None or ties[0] == 2
    assert tree.ends.count() == 3
    empty = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert empty.nodes.count() == 0 and empty.ends.count() == 0


def test_long_lists_are_ranked_and_summed_in_blocks(spark):
    order = random.sample(range(500), 500)
    links = spark.createDataFrame(list(zip(order, [*order[1:], None])), "item BIGINT, next BIGINT")
    places = list_places(links, block=40).collect()
    assert {r.item: r.place for r in places} == {item: place for place, item in enumerate(order)}
    rows = numbered(spark.createDataFrame([(i % 7, i) for i in order], "a INT, b INT"), ["a", "b"])
    sums = running_sums(rows, "number", ["b"], block=33).orderBy("number").collect()
    total, expected = 0, []
    for a, b in sorted((i % 7, i) for i in order):
        total += b
        expected.append((a, total))
    assert [(r.a, r.b) for r in sums] == expected
