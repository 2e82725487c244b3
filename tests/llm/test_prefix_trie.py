"""The trie of conversation openings against dictionaries of whole prefixes."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from motionlake.llm import prefix_trie


def _expected(rows, members=()):
    talks = {c: [] for c in members if c is not None}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        if c is not None:
            talks.setdefault(c, []).append((role or "", text or ""))
    nodes = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    inner = {n[:-1] for n in nodes if n}
    out = []
    for node, convs in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        out.append((
            min(convs), len(node), min(nodes[node[:-1]]) if node else None, len(convs),
            sum(1 for n in nodes if n and n[:-1] == node), sum(n not in inner for n in below),
            sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


SCHEMA = "conv_id long, turn long, role string, text string"


def _trie(df, **options):
    return sorted((tuple(r) for r in prefix_trie.prefix_trie(df, **options).collect()), key=str)


def _made_up_talks():
    """Made-up conversations that share openings of up to some dozen turns."""
    random = np.random.default_rng(5)
    rows = []
    for c in range(60):
        length = int(random.choice([0, 1, 3, 20, 45]))
        same = int(random.integers(0, length + 1))
        rows += [(c, t, "user", "é" * (t % 3) if t < same else f"{c % 4} {t}") for t in range(length)]
    return rows


def test_trie_equals_prefixes_of_all_conversations(spark, odd, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 7)
    monkeypatch.setattr(prefix_trie, "STRETCH", 6)
    rows = _made_up_talks()
    df = spark.createDataFrame(rows, SCHEMA).withColumn("depth", F.lit("other")).repartition(5)
    members = spark.createDataFrame([(c,) for c in (*range(62), None)], "conv_id long")
    expected = _expected(rows, range(62))
    for height in (2, 7, 64):
        assert _trie(df, members=members, height=height) == expected


def test_odd_conversations(spark, odd):
    table = spark.read.parquet(f"{odd}/conversations.parquet")
    # Turns that share a number have no order of their own.
    known = table.join(table.groupBy("conv_id", "turn").count().where("count > 1").select("conv_id").distinct(), "conv_id", "left_anti")
    assert _trie(known) == _expected([(r.conv_id, r.turn, r.role, r.text) for r in known.collect()])
    assert len(_trie(table)) > 0
    nulls = [(1, None, None, None), (1, 0, "user", "a"), (2, 5, "", ""), (None, 1, "user", "b"), (-7, None, None, "")]
    assert _trie(spark.createDataFrame(nulls, SCHEMA)) == _expected(nulls)
    assert _trie(table.where("false")) == []
    alone = _trie(table.where("false"), members=spark.createDataFrame([(4,), (3,)], "conv_id long"))
    assert alone == _expected([], [3, 4])
