"""The prefix trie against a plain dictionary of prefixes, on made-up conversations."""

import hashlib
import random

import numpy as np
import pytest

from tankbooks.llm import prefixtrie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def made_up_conversations():
    rng = random.Random(4)
    talks = {}
    for c in range(120):
        shared = talks[rng.randrange(c)] if c and rng.random() < 0.7 else []
        talks[c] = shared[: rng.randrange(len(shared) + 1)] + [("user" if i % 2 else None, rng.choice(["a b", "c", "", None, "d  e f"])) for i in range(rng.randrange(4))]
    talks[200] = [("user", f"step {i}") for i in range(400)]  # one long conversation
    talks |= {c: talks[200][:350] for c in range(201, 230)}  # and many copies of its beginning
    return talks


def expected(talks):
    members = {}
    for c, turns in talks.items():
        turns = [(role or "", text or "") for role, text in turns]
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append((c, len(turns) == d))
    out, leaves, saved = {}, dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    children = {node: 0 for node in members}
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = len(node[-1][1].split()) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += children[node] == 0
            saved[node[:d]] += (len(convs) - 1) * words
    for node, convs in members.items():
        ends = ",".join(str(c) for c, end in sorted(convs) if end)
        parent = min(members[node[:-1]])[0] if node else None
        out[min(convs)[0], len(node)] = (parent, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest() if ends else None)
    return out


@pytest.mark.parametrize("at_once", [200, 10_000])
def test_trie_equals_a_dictionary_of_prefixes(spark, monkeypatch, at_once):
    monkeypatch.setattr(prefixtrie, "AT_ONCE", at_once)
    monkeypatch.setattr(prefixtrie, "STRETCH", 7)
    monkeypatch.setattr(prefixtrie, "LINE", 5)
    talks = made_up_conversations()
    rows = [(c, None if i == 0 else i, role, text, "x", "y") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", "y")], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    trie, ends = prefixtrie.prefix_trie(turns, ids)
    digests = {row["node"]: row["ends_sha256"] for row in prefixtrie.id_list_digests(ends).collect()}
    found = trie.collect()
    fields = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    result = {(row["conv_id"], row["depth"]): (*(row[f] for f in fields), digests.get(row["node"])) for row in found}
    assert len(found) == len(result) and result == expected(talks)


def test_roll_up_of_random_forests():
    rng = np.random.default_rng(3)
    for size in (1, 2, 50, 400):
        for spread in (1, 3, 400):  # from a single path to a star
            parent = np.array([max(-1, i - 1 - int(rng.integers(spread))) for i in range(size)])
            depth, values = np.zeros(size, int), rng.integers(0, 9, (size, 2))
            for i in range(size):
                depth[i] = depth[parent[i]] + 1 if parent[i] >= 0 else 0
            weight, sums = np.ones(size, int), values.copy()
            for i in reversed(range(size)):
                if parent[i] >= 0:
                    weight[parent[i]] += weight[i]
                    sums[parent[i]] += sums[i]
            assert (prefixtrie.roll_up(parent, depth, weight, values) == sums).all()


def test_no_conversations(spark):
    trie, ends = prefixtrie.prefix_trie(spark.createDataFrame([], SCHEMA))
    assert trie.count() == prefixtrie.id_list_digests(ends).count() == 0
