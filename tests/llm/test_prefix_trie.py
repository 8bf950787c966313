"""The conversation trie against a plain dictionary of prefixes, on turns made up for the test."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from shoplake.llm.parentheses import BalancedParentheses
from shoplake.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string, shard int"


def expected_nodes(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
            if d:
                children[turns[: d - 1]].add(turns[:d])

    def leaves(node):
        return sum(map(leaves, children[node])) if children[node] else 1

    def saved(node):
        return (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(map(saved, children[node]))

    ends = defaultdict(list)
    for conv_id, turns in sorted(conversations):
        ends[turns].append(str(conv_id))
    return sorted((min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), len(children[node]), leaves(node), saved(node),
                   hashlib.sha256(",".join(ends[node]).encode()).hexdigest()) for node, own in members.items())


def made_up_conversations():
    pick = random.Random(5)
    texts = ["", "hi", "hello é", "漢字", "hello", "x" * 5000]
    rows = [(i, tuple((pick.choice(["user", "assistant"]), pick.choice(texts)) for _ in range(pick.randint(0, 4)))) for i in range(300)]
    copies = [(1000 + i, rows[7][1] or (("user", "hi"),)) for i in range(200)]  # a third of all rows say the same
    long = (("user", "again"),) * 400
    return rows + copies + [(2000, long), (2001, long[:-1]), (2002, long + (("user", "more"),)), (2003, ())]


@pytest.mark.parametrize("shard_turns", [1 << 19, 100, 1])
def test_nodes_equal_those_of_a_dictionary(spark, shard_turns):
    conversations = made_up_conversations()
    rows = [(i, [(r, t or None) for r, t in turns] if turns or i % 2 else None, "?", 3) for i, turns in conversations]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(7), shard_turns=shard_turns).fillna(-1, "parent_conv_id")
    assert sorted(map(tuple, found.collect())) == expected_nodes(conversations)


def test_empty_tables_and_repeated_rows(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = prefix_trie(spark.createDataFrame([(1, [("user", "a")], None, 0)] * 3, SCHEMA)).orderBy("depth").collect()
    assert [(r.n_convs, r.n_leaves, r.saved_tokens) for r in rows] == [(3, 1, 2), (3, 1, 2)]
    assert rows[1].ends_sha256 == hashlib.sha256(b"1,1,1").hexdigest()


@pytest.mark.parametrize("chance", [0.1, 0.5, 0.7, 0.99])
def test_parentheses_match(chance):
    pick = random.Random(6)
    for nodes in (1, 2, 63, 64, 700):
        text, depth, left = [], 0, nodes
        while left or depth:
            opens = bool(left) and (depth == 0 or pick.random() < chance)
            text.append(opens)
            depth, left = depth + (1 if opens else -1), left - opens
        stack, close = [], {}
        for i, opens in enumerate(text):
            if opens:
                stack.append(i)
            else:
                close[stack.pop()] = i
        at = np.flatnonzero(text)
        assert BalancedParentheses(np.array(text)).find_close(at).tolist() == [close[i] for i in at.tolist()]
