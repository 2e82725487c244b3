"""Phrase signatures, and documents against their neighbours in order."""

import hashlib
import random

from motionlake.llm import phrases


def test_parse_and_likeness():
    assert phrases.parse(b"aababcaaa") == [b"a", b"ab", b"abc", b"aa"]
    own = phrases.signature(phrases.parse(b"some text " * 50))
    assert phrases.likeness(own, own) == 1 and phrases.likeness(own, phrases.signature([])) == 0
    assert phrases.likeness(phrases.signature([]), phrases.signature([])) == 1


def test_edits_follow_the_order_of_ids(spark):
    random.seed(1)
    letters = lambda n: "".join(random.choice("abcdefé 🙂") for _ in range(n))
    rows = [(i * 3, letters(random.randrange(300))) for i in range(200)] + [(1000, None), (-5, ""), (None, "last one"), (2000, letters(20_000))]
    got = {r.doc_id: r for r in phrases.likeness_to_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    assert len(got) == len(rows)
    for (doc, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        own = phrases.signature(phrases.parse(edited.encode())).astype(">u2").tobytes().hex()
        assert (got[doc].n_chars, got[doc].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert got[doc].edited_fingerprint == own


def test_repeated_rows_one_row_and_none(spark):
    df = spark.createDataFrame([(1, "same"), (1, "same"), (1, "other")], "doc_id long, text string")
    assert phrases.likeness_to_edits(df).count() == 3
    assert [r.near_next for r in phrases.likeness_to_edits(df.where("text = 'other'")).collect()] == [1.0]
    assert phrases.likeness_to_edits(df.where("false")).count() == 0


def _shortest_new(data):
    """Phrases by trying every length at every place."""
    found, at = [], 0
    while at < len(data):
        new = next((data[at : at + n] for n in range(1, len(data) - at + 1) if data[at : at + n] not in found), None)
        if new is None:
            break
        found.append(new)
        at += len(new)
    return found


def test_likeness_is_near_the_overlap_of_phrase_sets():
    # Made-up words, no real text.
    random.seed(6)
    words = ["".join(random.choices("abcdefghij", k=random.randrange(3, 9))) for _ in range(300)]
    text = random.choices(words, k=900)
    for kept in (0, 300, 600, 800, 900):
        one, other = (" ".join(t).encode() for t in (text, text[:kept] + random.choices(words, k=900 - kept)))
        sets = [_shortest_new(one), _shortest_new(other)]
        assert [phrases.parse(one), phrases.parse(other)] == sets
        overlap = len({*sets[0]} & {*sets[1]}) / len({*sets[0]} | {*sets[1]})
        assert abs(phrases.likeness(*map(phrases.signature, sets)) - overlap) < 0.15
