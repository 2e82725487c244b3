"""The mix against a plain calculation of targets, and its limits on small and odd tables."""

import re

from motionlake.llm import mixing

WORDS = re.compile("[^\x20\x09-\x0d]+")


def _targets(sizes):
    """Targets by giving out what is left over, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, stopped = sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in stopped]
        left = total - sum(3 * sizes[s] for s in stopped)
        target = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        new = {s for s in free if target[s] > 3 * sizes[s]}
        if not new:
            return target | {s: 3 * sizes[s] for s in stopped}
        stopped |= new


def _check(df):
    rows = df.collect()
    got = mixing.mix(df).collect()
    assert len(got) == len(rows)
    assert sorted(r["size"] for r in got) == sorted(len(WORDS.findall(r.text or "")) for r in rows)
    sizes = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        assert 0 <= r.taken <= 3 * r["size"]
    want = _targets(sizes)
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert all(abs(r.target - want[source]) < 1e-6 * max(1, want[source]) and r.source_size == sizes[source] for r in own)
        assert abs(sum(r.taken for r in own) - want[source]) <= 1
    return got


def test_odd_documents_and_reruns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    key = lambda r: tuple(map(str, r))
    assert sorted(_check(docs), key=key) == sorted(_check(docs.repartition(5)), key=key)


def test_hot_source_null_source_and_empty_texts(spark):
    rows = [(i, "w " * (i % 7 + 1), "hot") for i in range(400)] + [(i, "a b c\x0bd", "é") for i in range(30)]
    rows += [(1, "x", "a"), (1, "x", "a"), (None, None, None), (5, "z " * 50, None), (6, "", "empty")]
    _check(spark.createDataFrame(rows, "doc_id long, text string, source string"))


def test_nothing_to_mix(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(empty).count() == 0
    assert [r.taken for r in mixing.mix(spark.createDataFrame([(1, None, "a")], empty.schema)).collect()] == [0]


def test_schedule_is_even(spark):
    shares = spark.createDataFrame([(0, 500), (1, 200), (2, 100)], "sid long, slots long")
    slots = sorted(mixing.schedule(shares).collect())
    for end in range(80, 801, 80):
        counts = [sum(r.sid == s for r in slots[:end]) for s in range(3)]
        assert all(abs(n - end * w / 8) <= 5 for n, w in zip(counts, (5, 2, 1)))


def test_mixed_order_is_returned(spark):
    rows = [(i, " ".join([f"{s}{i}"] * 8), s) for s, n in (("a", 500), ("b", 200), ("c", 300)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs).collect()
    parts = sorted((p.slot, p["at"], p.n, r.source) for r in got for p in r.parts)
    assert all(sum(p.n for p in r.parts) == r.taken for r in got)
    # Words of a slot follow each other without gaps, and all of one source.
    for (slot, at, n, source), (next_slot, next_at, _, next_source) in zip(parts, parts[1:]):
        assert (next_at, next_source) == (at + n, source) if slot == next_slot else next_at == 0
    mixed = [r.source for r in mixing.repeat_as_taken(docs).collect()]
    assert all(abs(mixed[at : at + 250].count("a") / 250 - mixed.count("a") / len(mixed)) < 0.2 for at in range(0, len(mixed) - 250, 50))


def test_schedule_in_short_stretches(spark, monkeypatch):
    shares = spark.createDataFrame([(0, 50), (1, 21), (2, 1)], "sid long, slots long")
    whole = sorted(mixing.schedule(shares).collect())
    monkeypatch.setattr(mixing, "STRETCH", 8)
    assert sorted(mixing.schedule(shares).collect()) == whole and len(whole) >= 72
