"""Toxicity scores from a weighted lexicon with exception phrases.

Texts are folded before anything is looked up: lower case, letters of other
scripts that look like Latin ones replaced, digits and signs inside words read
as the letters they stand for, everything but letters turned into single
spaces. An Aho-Corasick automaton then finds all lexicon entries in one pass.
An entry is a whole word or the start of one; the longest entry that fits a
word gives its weight, unless an exception phrase covers it. The sum of weights
is normalised by the number of words and turned into a probability.

Entries, weights, exceptions and the final curve are learned from labelled
texts, at most ``SAMPLE_ROWS`` of them, picked by a hash of ``doc_id``. A null
or empty text has no hits and gets the probability of a text without hits.
Without labels of both kinds the lexicon is empty and every score is 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_ROWS = 8_000
#: In how many toxic texts an entry must occur; with ``SAMPLE_ROWS`` this bounds the lexicon.
LEAST_TEXTS = 3
LEAST_WEIGHT = 1.5

#: Cyrillic and Greek letters, each above the Latin letter it looks like.
_LOOKALIKES = str.maketrans(
    "авеѕіјкмнорсԁɡтухѵԛԝһαεικνορτυχω",
    "abesijkmhopcdgtyxvqwhaeiknoptuxw",
)
_FULL_WIDTH = {0xFF41 + i: 0x61 + i for i in range(26)}
_INVISIBLE = dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF])
_FOLDED = _LOOKALIKES | _FULL_WIDTH | _INVISIBLE
_SIGNS = str.maketrans("013457@$", "oieastas")
_IN_WORD = re.compile(r"(?<![\d@$])[013457@$]{1,2}(?=[^\W\d_])")
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str | None) -> str:
    """Words of ``text`` in plain letters, each with one space before and after."""
    plain = _IN_WORD.sub(lambda m: m[0].translate(_SIGNS), (text or "").lower().translate(_FOLDED))
    return f" {' '.join(_WORD.findall(plain))} "


@dataclass
class Model:
    """Lexicon weights, phrases that excuse what they cover, and the curve from sums to probabilities."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    curve: tuple[float, ...] = (-math.inf, 0.0, 0.0)


class Matcher:
    """The automaton of one model."""

    def __init__(self, model: Model):
        import ahocorasick

        self.entries = ahocorasick.Automaton()
        for entry, weight in model.weights.items():
            self.entries.add_word(entry, (len(entry), weight))
        for phrase in model.exceptions:
            self.entries.add_word(phrase, (len(phrase), None))
        self.entries.make_automaton()

    def hits(self, folded: str) -> dict[int, float]:
        """Weight of each word hit, by the place where the word starts."""
        found, excused = {}, []
        if len(self.entries):
            for end, (length, weight) in self.entries.iter(folded):
                start = end - length + 1
                if weight is None:
                    excused.append((start, end))
                else:
                    found[start] = weight  # longer entries end later
        return {s: w for s, w in found.items() if not any(a <= s < b for a, b in excused)}

    def features(self, text: str | None) -> tuple[float, float]:
        """Sum of weights over the number of words, and over its square root."""
        folded = fold(text)
        total, words = sum(self.hits(folded).values()), folded.count(" ")
        return 10 * total / (words + 10), total / math.sqrt(words + 10)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _entries(folded: str) -> set[str]:
    """Whole words, and starts of four to ten letters of longer words."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in range(4, min(len(w), 11))}


def _phrases(matcher: Matcher, folded: str) -> set[str]:
    """Each hit word together with the word before it and with the one after."""
    phrases = set()
    for start in matcher.hits(folded):
        end = folded.index(" ", start + 1)
        before, after = folded.rfind(" ", 0, start), folded.find(" ", end + 1)
        phrases |= {folded[max(before, 0) : end + 1] if before >= 0 else "", folded[start : after + 1] if after > 0 else ""}
    return phrases - {""}


def _counts(sample: DataFrame, items) -> DataFrame:
    """In how many toxic and other texts of the sample each item occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            by_label = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                by_label[int(toxic)].update(items(fold(text)))
            for toxic, counts in enumerate(by_label):
                yield pd.DataFrame({"item": pd.Series([*counts], dtype=object), "toxic": toxic, "n": [*counts.values()]})

    counted = sample.mapInPandas(count, "item string, toxic int, n long").groupBy("item")
    return counted.agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good"))


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a light penalty, by Newton's method."""
    design = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([1e-6, 0.01, 0.01])
    beta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curvature = (design * (p * (1 - p) + 1e-9)[:, None]).T @ design + penalty
        step = np.linalg.solve(curvature, design.T @ (y - p) - penalty @ beta)
        beta += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return tuple(map(float, beta))


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Learn from labelled documents that are not held out: two thirds give the lexicon, the rest the curve."""
    pick = F.xxhash64("doc_id")
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
    picked = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(pick, "doc_id").limit(SAMPLE_ROWS)
    sample = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    sample = sample.withColumn("part", F.pmod(F.shiftright(pick, 8), F.lit(3))).repartition(16, "doc_id").persist()
    learn = sample.where("part > 0")
    totals = {r["toxic"]: r["count"] for r in learn.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Model()
    weight = F.log((F.col("bad") + 0.5) / (totals[1] + 1)) - F.log((F.col("good") + 0.5) / (totals[0] + 1))
    scored = _counts(learn, _entries).where(F.col("bad") >= LEAST_TEXTS).withColumn("weight", weight)
    model = Model({r["item"]: r["weight"] for r in scored.where(F.col("weight") >= LEAST_WEIGHT).orderBy("item").collect()})

    phrases = _counts(learn, lambda folded: _phrases(_matcher(model), folded)).withColumn("weight", weight)
    excused = phrases.where((F.col("good") >= LEAST_TEXTS) & (F.col("weight") < 0)).orderBy("item")
    model.exceptions = [r["item"] for r in excused.collect()]

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(_matcher(model).features)

    rows = sample.where("part = 0").select("toxic", features("text").alias("x")).collect()
    if rows:
        model.curve = _curve(np.array([r["x"] for r in rows]), np.array([float(r["toxic"]) for r in rows]))
    sample.unpersist()
    return model


_built: list = []


def _matcher(model: Model) -> Matcher:
    """The matcher of the model last used in this worker process."""
    if not _built or _built[0] != model:
        _built[:] = [model, Matcher(model)]
    return _built[1]


def score(df: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """``df`` with the probability that each whole text is toxic."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        base, *slopes = shared.value.curve
        x = np.array([*map(_matcher(shared.value).features, texts)]).reshape(-1, 2)
        with np.errstate(over="ignore"):
            return pd.Series(1 / (1 + np.exp(-(base + x @ np.array(slopes)))))

    return df.withColumn(into, probability(F.col(text)))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every text of the ``documents`` table, learned from ``labels``."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = score(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
