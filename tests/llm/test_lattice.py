"""Lattice probabilities against a listing of all segmentations, and counts against plain ones."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from motionlake.llm import lattice


def _ways(word, scores):
    if not word:
        return [()]
    return [(p, *rest) for p in scores if word.startswith(p) for rest in _ways(word[len(p):], scores)]


def test_lattice_sums_all_segmentations():
    scores = {b" a": -1.0, b" ": -3.0, b"a": -2.0, b"b": -2.5, b"ab": -1.5, b"b\n": -1.2, b"ab\n": -2.2, b"a\n": -0.7, b" aba\n": -4.0}
    model = lattice.Lattice([*scores], np.array([*scores.values()]))
    words = [b" aba\n", b" ab\n", b" a\n", b" bab\n", b" c\n", b" " + b"ab" * 40 + b"\n"]
    got = model.log_probability(words)
    for word, value in [*zip(words, got)][:5]:
        want = sum(math.exp(sum(scores[p] for p in way)) for way in _ways(word, scores))
        assert value == pytest.approx(math.log(want) if want else -math.inf)
    uses = Counter()
    ways = _ways(b" aba\n", scores)
    weights = [math.exp(sum(scores[p] for p in way)) for way in ways]
    for way, weight in zip(ways, weights):
        uses.update({p: 0 for p in way})
        for p in way:
            uses[p] += 2 * weight / sum(weights)
    got = model.expected_counts([b" aba\n"], np.array([2.0]))
    assert dict(zip(scores, got)) == pytest.approx({p: uses.get(p, 0) for p in scores}, abs=1e-9)


def test_pieces_of_any_length_count():
    long = " предложение".encode()
    pieces = lattice.word_pieces([bytes([b]) for b in range(256)] + [long])
    assert long in pieces and long + lattice.WORD_END in pieces
    scores = {long + b"\n": -3.0, **{bytes([b]): -1.0 for b in {*long, 10}}}
    got = lattice.Lattice([*scores], np.array([*scores.values()])).log_probability([long + b"\n"])
    assert got[0] == pytest.approx(math.log(math.exp(-3) + math.exp(-len(long) - 1)))


def test_scores_of_small_and_odd_texts(spark, tmp_path):
    import base64

    entries = [bytes([b]) for b in range(256)] + [b" the", b"he", b"re"]
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(e) + b" %d\n" % i for i, e in enumerate(entries)))
    texts = [(i, "The there é\x0bthe") for i in range(20)] + [(1, "The there é\x0bthe"), (30, None), (None, ""), (31, "x" * 3000)]
    df = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS row", "'x' AS score")
    rows = lattice.score_texts(df, str(path)).collect()
    assert len(rows) == len(texts)
    held = lambda d: d is not None and zlib.crc32(str(d).encode()) % 7 == 2
    counts, words = Counter(), lambda t: (t or "").encode().lower().split() + [None]
    for doc, text in texts:
        if not held(doc):
            counts.update(words(text))
    total, distinct = sum(counts.values()), len(counts)
    want = sorted(
        (str(d), held(d), len(words(t)), sum(counts[w] > 0 for w in words(t)), total,
         round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words(t)), 6)) for d, t in texts
    )
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == want
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert lattice.score_texts(df.where("false"), str(path)).count() == 0
