"""Conversation tries against brute force; all conversations are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tidyzone.llm import prefix_trie


def brute_force(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        path = tuple(conversations[conv])
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return {
        (m[0], len(n)): (
            members[n[:-1]][0] if n else None,
            len(m),
            children[n],
            leaves[n],
            saved[n],
            hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest() if ends[n] else None,
        )
        for n, m in members.items()
    }


@pytest.mark.parametrize("most", [3, 40, 5000])
def test_nodes_and_totals(spark, most):
    rnd = random.Random(most)
    said = ["hi", "", "hello there", "ok ok"]
    conversations = {c: [("user", rnd.choice(said)) for _ in range(rnd.randint(1, 7))] for c in range(60)}
    conversations[70] = [("user", "again")] * 150  # one very long chain
    conversations |= {100 + c: conversations[5] for c in range(30)}
    rows = [(c, turn, *message) for c, turns in conversations.items() for turn, message in enumerate(turns)]
    rows += [(71, None, None, None), (71, 0, "user", None), (None, 0, "user", "nobody's")]
    conversations[71] = [("", ""), ("user", "")]
    conversations[72] = []
    rnd.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    listed = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    trie = prefix_trie.build_trie(table, conversations=listed, most=most)
    sums = {(r.conv, r.depth): r.sha256 for r in prefix_trie.hashed_ends(trie.ends).collect()}
    found = {
        (r.conv, r.depth): (r.parent, r.n_convs, r.n_children, r.n_leaves, r.saved, sums.get((r.conv, r.depth)))
        for r in trie.nodes.collect()
    }
    assert found == brute_force(conversations)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    trie = prefix_trie.build_trie(empty)
    assert trie.nodes.count() == 0 and prefix_trie.hashed_ends(trie.ends).count() == 0
