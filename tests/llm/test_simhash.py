"""SimHash groups against a pairwise comparison of all fingerprints."""

import random

import xxhash

from motionlake.llm import simhash


def _groups(fingerprints):
    """Smallest id reachable by links of at most two bits, by comparing all pairs."""
    parent = list(range(len(fingerprints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (_, a) in enumerate(fingerprints):
        for j, (_, b) in enumerate(fingerprints[:i]):
            if (a ^ b).bit_count() <= 2:
                parent[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(fingerprints):
        least.setdefault(root(i), []).append(doc)
    return [min((d for d in least[root(i)] if d is not None), default=None) for i in range(len(fingerprints))]


def test_fingerprint_is_a_majority_vote():
    votes = [0] * 64
    shingles = ["the quick fox", "quick fox the", "fox the quick", "the quick fox"]
    for s in shingles:
        for b in range(64):
            votes[b] += xxhash.xxh64_intdigest(s, 42) >> b & 1
    want = sum(1 << b for b in range(64) if votes[b] * 2 > 4)
    assert simhash.text_fingerprint("The  quick\nfox THE quick fox", 3) % 2**64 == want
    assert simhash.text_fingerprint("One Two É", 3) % 2**64 == xxhash.xxh64_intdigest("one two É", 42)
    assert simhash.text_fingerprint(None, 3) == simhash.text_fingerprint(" \n", 3) == 0


def test_links_connect_exactly_the_pairs_within_two_bits(spark):
    random.seed(5)
    bits = {0, 1, 3, -1, 2**62}
    for _ in range(25):
        value = random.getrandbits(64)
        for _ in range(8):
            for position in random.sample(range(64), random.choice([1, 2, 2, 3])):
                value ^= 1 << position
            bits.add(value - 2**64 if value >> 63 else value)
    fingerprints = sorted((b % 2**64, b % 2**64) for b in bits)
    df = spark.createDataFrame([(b,) for b in bits], "bits long")
    edges = [(r.a % 2**64, r.b % 2**64) for r in simhash.links(df).collect()]
    assert all(a != b and (a ^ b).bit_count() <= 2 for a, b in edges)
    parent = {b: b for _, b in fingerprints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in edges:
        parent[root(a)] = root(b)
    want = _groups(fingerprints)
    for i, (a, _) in enumerate(fingerprints):
        for j, (b, _) in enumerate(fingerprints[:i]):
            assert (root(a) == root(b)) == (want[i] == want[j])


def test_documents_with_nulls_repeats_and_empty_texts(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    got = simhash.near_duplicate_groups(docs).collect()
    want = _groups([(r.doc_id, r.bits % 2**64) for r in got])
    assert [r.component_id for r in got] == want
    assert len(got) == docs.count()
    assert simhash.near_duplicate_groups(docs.where("false")).count() == 0
    nameless = spark.createDataFrame([(None, None, 1), (None, "", 2), (4, "a b", 3)], "doc_id long, text string, bits int")
    assert sorted((r.component_id or 0) for r in simhash.near_duplicate_groups(nameless).collect()) == [0, 0, 4]


def test_index_rows_are_never_broadcast(spark):
    """Each fingerprint becomes hundreds of rows, which the planner takes for one."""
    near = spark.range(300).selectExpr("shiftleft(id, 40) AS bits")
    plan = simhash.links(near)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
