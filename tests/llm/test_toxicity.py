"""Toxicity scores on held-out made-up texts."""

import random

from motionlake.llm import toxicity


def test_folding():
    assert toxicity.fold("An 1D10T, tr@sh; ѕtuріd in 2024! a$$$") == " an idiot trash stupid in a "
    assert toxicity.fold(None) == toxicity.fold("") == "  "


def test_held_out_accuracy_and_odd_rows(spark):
    # Insults and sentences are made up for the test.
    random.seed(2)
    words = ["table", "river", "morning", "paper", "window", "garden"]
    rows = []
    for i in range(900):
        text = [random.choice(words) for _ in range(random.randrange(5, 60))]
        if i % 5 == 0:
            text.insert(random.randrange(len(text)), random.choice(["worthless", "idiot", "1diot", "w0rthless"]))
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows + [(None, None, None), (5000, "", None), (5000, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    scored = toxicity.score(docs.withColumn("held", toxicity.held_out(docs.doc_id)), model).collect()
    held = [r for r in scored if r.held and r.toxic is not None]
    assert len(scored) == 903 and sum((r.score >= 0.5) == (r.toxic == 1) for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score < 0.5 for r in scored if not r.text)
    nothing = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic").where("false"))
    assert {r.score for r in toxicity.score(docs, nothing).collect()} == {0.0}


def test_hits_against_a_plain_search():
    # Made-up syllables stand for words, entries and excusing phrases.
    random.seed(8)
    word = lambda: "".join(random.choices(["ba", "do", "ki"], k=random.randrange(1, 5)))
    for _ in range(200):
        weights = {random.choice([f" {w} ", f" {w}"]): random.random() for w in (word() for _ in range(12))}
        excuses = [f" {word()} {word()} " for _ in range(30)]
        text = toxicity.fold(" ".join(word() for _ in range(40)))
        excused = [(at, at + len(p) - 1) for p in excuses for at in range(len(text)) if text.startswith(p, at)]
        expected = {}
        for at in range(len(text)):
            fitting = [e for e in weights if text.startswith(e, at)]
            if fitting and not any(a <= at < b for a, b in excused):
                expected[at] = weights[max(fitting, key=len)]
        assert toxicity.Matcher(toxicity.Model(weights, excuses)).hits(text) == expected
