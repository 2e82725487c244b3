"""Language-model scores from a lattice of subwords.

The probability of a word is the sum over every way to build it from pieces of
an existing vocabulary, each way weighing the product of its pieces'
probabilities; a forward recursion in log space adds them up. Every piece comes
in two forms, inside a word and ending one, and pieces that begin a word have
probabilities of their own, so the scores of all texts add up to one. A text is
its words and one end. The vocabulary file gives the pieces and, by their order,
first scores; expected counts over all training words then replace the scores
(``ROUNDS`` rounds of expectation maximisation). A word that training texts
hold is also a piece of its own, weighed by its count less ``DISCOUNT``; what the
discounts save is what all other segmentations share.

For comparison each text also gets a smoothed word-frequency score. Scores of
the most frequent words travel to the tasks in a table of fixed size; other
words of a text meet theirs in a join, so every word counts.

Words are split at ASCII white space with A-Z lower-cased. A null or empty text
is one end and no words. Rows of equal ``doc_id`` are scored one by one.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.llm.byte_bpe import read_ranks
from motionlake.scratch import stored

ROUNDS = 3
DISCOUNT = 0.75
#: Words whose scores are sent to every task, and the most bytes of such a word; others are joined.
FREQUENT_WORDS = 200_000
SHORT_WORD = 64
#: Stands after the last letter of a word; no word holds it.
WORD_END = b"\n"
_BASE = np.uint64(0x100000001B3)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Lattice:
    """Natural-log piece scores, looked up for all substrings of many words at once."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        by_length = defaultdict(list)
        for i, piece in enumerate(pieces):
            by_length[len(piece)].append((self._hash(piece), i))
        self.size = len(pieces)
        self.tables = {}
        for length, rows in by_length.items():
            hashes, ids = zip(*sorted(rows))
            self.tables[length] = np.array(hashes, np.uint64), np.array(ids), scores[np.array(ids)]
        # Most substrings are no piece; one look at the top bits of their hash tells.
        self.maybe = np.zeros(1 << 22, bool)
        for hashes, _, _ in self.tables.values():
            self.maybe[(hashes * _SPREAD) >> np.uint64(42)] = True

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * int(_BASE) + byte + 1) % 2**64
        return value

    def _groups(self, words: list[bytes]):
        """Words of one length together: their places, and for each piece length the scores that fit and where."""
        places = defaultdict(list)
        for i, word in enumerate(words):
            places[len(word)].append(i)
        for n, own in places.items():
            letters = np.frombuffer(b"".join(words[i] for i in own), np.uint8).reshape(-1, n).astype(np.uint64) + np.uint64(1)
            hashes, fits = np.zeros_like(letters), {}
            for length in range(1, min(n, max(self.tables, default=0)) + 1):
                hashes = hashes[:, : n - length + 1] * _BASE + letters[:, length - 1 :]
                if length in self.tables:
                    table, ids, scores = self.tables[length]
                    row, column = np.nonzero(self.maybe[(hashes * _SPREAD) >> np.uint64(42)])
                    looked = hashes[row, column]
                    at = np.minimum(np.searchsorted(table, looked), len(table) - 1)
                    hit = table[at] == looked
                    if not hit.any():
                        continue
                    own_scores = np.full(hashes.shape, -np.inf)
                    own_scores[row[hit], column[hit]] = scores[at[hit]]
                    fits[length] = own_scores, (row[hit], column[hit], ids[at[hit]])
            yield np.array(own), n, fits

    @staticmethod
    def _sum(terms: list[np.ndarray]) -> np.ndarray:
        stacked = np.stack(terms)
        top = np.maximum(stacked.max(0), -1e300)
        with np.errstate(divide="ignore"):
            return top + np.log(np.exp(stacked - top).sum(0))

    def _forward(self, n: int, fits: dict, count: int) -> np.ndarray:
        alpha = np.full((count, n + 1), -np.inf)
        alpha[:, 0] = 0
        for end in range(1, n + 1):
            ways = [alpha[:, end - k] + s[:, end - k] for k, (s, _) in fits.items() if k <= end]
            if ways:
                alpha[:, end] = self._sum(ways)
        return alpha

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability, over all segmentations."""
        out = np.zeros(len(words))
        for own, n, fits in self._groups(words):
            out[own] = self._forward(n, fits, len(own))[:, n]
        return out

    def expected_counts(self, words: list[bytes], times: np.ndarray) -> np.ndarray:
        """How often each piece is used, averaged over the segmentations of all words."""
        total = np.zeros(self.size)
        for own, n, fits in self._groups(words):
            alpha = self._forward(n, fits, len(own))
            beta = np.full_like(alpha, -np.inf)
            beta[:, n] = 0
            for start in range(n - 1, -1, -1):
                ways = [beta[:, start + k] + s[:, start] for k, (s, _) in fits.items() if start + k <= n]
                if ways:
                    beta[:, start] = self._sum(ways)
            for k, (scores, (row, start, ids)) in fits.items():
                share = np.exp(alpha[row, start] + scores[row, start] + beta[row, start + k] - alpha[row, n])
                np.add.at(total, ids, share * times[own][row])
        return total


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def word_counts(documents: DataFrame) -> DataFrame:
    """``(word, times)`` for every word of the table; only training documents add to ``times``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text, held in zip(batch["text"], batch["held_out"]):
                if held:
                    seen.update(dict.fromkeys(tokens(text), 0))
                else:
                    seen.update(tokens(text))
            yield pd.DataFrame({"word": pd.Series([*seen], dtype=object), "times": pd.Series([*seen.values()], dtype="int64")})

    return documents.mapInPandas(count, "word binary, times long").groupBy("word").agg(F.sum("times").alias("times"))


def word_pieces(vocabulary: list[bytes]) -> list[bytes]:
    """Entries that fit into a lower-case word with a space before it, each also in its word-ending form."""
    fits = re.compile(rb" ?[^\x20\x09-\x0DA-Z]+| ").fullmatch
    inner = [p for p in vocabulary if fits(p)]
    return inner + [p + WORD_END for p in inner if p != b" "]


def bracketed(words: pd.Series) -> list[bytes]:
    return [b" " + w + WORD_END for w in words]


def _log_shares(weight: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log probabilities: pieces that begin a word share one total, other pieces another."""
    return np.log(weight / np.where(first, weight[first].sum(), weight[~first].sum()))


def _piece_scores(words: DataFrame, pieces: list[bytes]) -> np.ndarray:
    """Natural-log probabilities of the pieces, learned from all counted words."""
    context = words.sparkSession.sparkContext
    first = np.array([p[:1] == b" " for p in pieces])
    weight = 1 / (np.arange(len(pieces)) % (len(pieces) // 2 + 1) + 2.0)
    for _ in range(ROUNDS):
        shared = context.broadcast((pieces, _log_shares(weight, first)))

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            lattice, total = Lattice(*shared.value), np.zeros(len(shared.value[0]))
            for batch in batches:
                total += lattice.expected_counts(bracketed(batch["word"]), batch["times"].to_numpy(float))
            used = np.flatnonzero(total)
            yield pd.DataFrame({"piece": used, "n": total[used]})

        sums = words.where("times > 0").mapInPandas(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n"))
        weight = np.full(len(pieces), 0.01)
        for row in sums.collect():  # one row for each piece of the vocabulary at most
            weight[row["piece"]] += row["n"]
    return _log_shares(weight, first)


def score_texts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Scores of every row of ``documents (doc_id, text)`` in log10, learned from those not held out.

    ``vocabulary`` is the path of a rank file whose entries are the pieces.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    pieces = word_pieces(read_ranks(vocabulary))
    counted = stored(word_counts(texts))
    ends = texts.where("NOT held_out").count()
    seen = counted.agg(F.sum("times").alias("n"), F.count_if(F.col("times") > 0).alias("v")).first()
    total, distinct = (seen["n"] or 0) + ends, seen["v"] + (ends > 0)
    shared = spark.sparkContext.broadcast((pieces, _piece_scores(counted, pieces)))

    def add_score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(*shared.value)
        for batch in batches:
            yield batch.assign(score=lattice.log_probability(bracketed(batch["word"])))

    words = counted.mapInPandas(add_score, "word binary, times long, score double")
    # log10 of (count - discount + discounts * lattice) / total; in logs, as the lattice can be below any double.
    lattice = F.col("score") + F.log(F.lit(DISCOUNT * max(distinct - 1, 1)))
    own = F.when(F.col("times") > 0, F.log(F.col("times") - DISCOUNT))
    high, low = F.greatest(lattice, own), F.least(lattice, own)
    both = F.when(own.isNull(), lattice).otherwise(high + F.log1p(F.exp(low - high)))
    words = words.withColumn("score", (both - F.log(F.lit(float(max(total, 1))))) / F.log(F.lit(10.0)))
    words = stored(words.withColumn("base", F.log10((F.col("times") + 1) / F.lit(float(total + distinct + 1)))))
    short = words.where(F.octet_length("word") <= SHORT_WORD)
    frequent = short.orderBy(F.col("times").desc(), "word").limit(FREQUENT_WORDS).select("word", "times", "base", "score").toPandas()
    sent = spark.sparkContext.broadcast((
        {w: i for i, w in enumerate(frequent["word"])},
        np.column_stack([frequent["times"] > 0, frequent["base"], frequent["score"]]).astype(float).reshape(-1, 3),
    ))
    end = np.array([ends > 0, np.log10((ends + 1) / (total + distinct + 1)), np.log10(max(ends, 0.5) / max(total, 1))], dtype=float)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, values = sent.value
        for batch in batches:
            rows = []
            for row, doc_id, text, held in zip(batch["row"], batch["doc_id"], batch["text"], batch["held_out"]):
                found = tokens(text)
                at = [places.get(w, -1) for w in found]
                rest = Counter(w for w, i in zip(found, at) if i < 0)
                known, base, score = end + values[[i for i in at if i >= 0]].sum(0)
                rows.append((row, doc_id, held, len(found) + 1, int(known), base, score, [*rest], [*rest.values()]))
            yield pd.DataFrame(rows, columns=["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", "words", "counts"]).astype({"doc_id": "Int64"})

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, words array<binary>, counts array<long>"
    looked_up = stored(texts.withColumn("row", F.monotonically_increasing_id()).mapInPandas(look_up, schema))
    rare = looked_up.select("row", F.explode(F.arrays_zip("words", "counts")).alias("w"))
    rare = rare.select("row", F.col("w.words").alias("word"), F.col("w.counts").alias("n")).join(words, "word")
    sums = rare.groupBy("row").agg(
        F.sum(F.when(F.col("times") > 0, F.col("n")).otherwise(0)).alias("more_known"),
        F.sum(F.col("n") * F.col("base")).alias("more_base"),
        F.sum(F.col("n") * F.col("score")).alias("more_score"),
    )
    whole = looked_up.drop("words", "counts").join(sums, "row", "left")
    return whole.select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of the ``documents`` table with pieces from the multilingual 50k vocabulary of $TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return score_texts(spark.read.parquet(f"{tables}/documents.parquet"), vocabulary)
