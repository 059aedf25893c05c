import hashlib
import random
import re

import pytest

from vaultline.llm import conversation_tree as tree

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def plain_tree(conversations):
    """The nodes, gathered prefix by prefix."""
    members, ends, children = {}, {}, {}
    for c, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
            if d:
                children.setdefault(turns[:d - 1], set()).add(turns[:d])
        ends.setdefault(turns, []).append(c)
    total = {}
    for p in sorted(members, key=len, reverse=True):
        below = [total[x] for x in children.get(p, ())]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        total[p] = (sum(x[0] for x in below) or 1, sum(x[1] for x in below) + (len(members[p]) - 1) * words)
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children.get(p, ())), *total[p],
                   hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest())
                  for p, m in members.items())


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def invented(n, seed):
    """Made-up chat turns, few enough that conversations begin alike."""
    rng = random.Random(seed)
    turns = [("user", "a b"), ("assistant", "a b"), ("user", ""), (None, "é  x\ty"), ("user", None)]
    return [(i * 7 % 1009, [rng.choice(turns) for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 9]))]) for i in range(n)]


@pytest.mark.parametrize("block", [1, 2, 7, 100_000])
def test_blocks_of_any_size_give_the_tree(block):
    data = invented(300, block)
    convs = {}
    for c, turns in data:
        key = b"".join(hashlib.md5(repr((r or "", t or "")).encode()).digest() for r, t in turns)
        convs.setdefault(key, ([len((t or "").split()) for _, t in turns], []))[1].append(c)
    sorted_rows = [(k, w, len(c), min(c), hashlib.sha256(",".join(map(str, sorted(c))).encode()).hexdigest()) for k, (w, c) in sorted(convs.items())]
    names = [c.split()[0] for c in tree.Forest.COLUMNS.split(", ")]
    out = [dict(zip(names, r)) for i in range(0, len(sorted_rows), block) for r in tree.Forest(i, sorted_rows[i:i + block]).out]
    merged = list(tree.merge_open([r for r in out if r["no"] is not None]))
    conv_of = {m[:2]: m[3] for m in merged}
    got = [m[3:] for m in merged if m[2]]
    for r in out:
        if r["no"] is None:
            above = r["parent_conv_id"] if r["up"] is None else conv_of[r["block"], r["up"]]
            got.append((r["conv_id"], r["depth"], above, r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"]))
    assert sorted(got) == plain_tree(data)


def test_equals_the_plain_tree_with_a_hot_conversation(spark):
    data = invented(400, 5) + [(5000 + i, [("user", "hello"), ("assistant", "hi there")]) for i in range(1500)] + [(7000, None), (-3, [("user", "hello")])]
    data.append((9000, [("user", f"turn {i}") for i in range(600)]))
    assert rows(tree.prefix_tree(spark.createDataFrame(data, SCHEMA).repartition(5))) == plain_tree(data)


def test_no_conversations_no_nodes(spark):
    assert rows(tree.prefix_tree(spark.createDataFrame([], SCHEMA))) == []


def test_only_conversations_without_turns(spark):
    assert rows(tree.prefix_tree(spark.createDataFrame([(4, []), (2, None), (None, [("user", "lost")])], SCHEMA))) == plain_tree([(4, []), (2, [])])


def test_turns_are_ordered_and_nulls_are_empty(spark):
    turns = spark.createDataFrame([(1, 2, "user", "c", "x"), (1, None, None, "a", "x"), (1, 1, "user", None, "x"), (1, 1, "bot", "b", "x"), (None, 1, "user", "lost", "x")],
                                  "conv_id long, turn long, role string, text string, turns string")
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in tree.by_conversation(turns).collect()] == [
        (1, [("", "a"), ("bot", "b"), ("user", ""), ("user", "c")])]
