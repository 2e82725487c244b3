"""Recover the turns of chat transcripts and render them in one format.

A hidden Markov model reads a transcript line by line. Its states are the roles,
each either beginning a turn or going on with one; what it sees of a line is the
kind of speaker marker, if any, and simple features of the rest. Viterbi's
algorithm finds the likeliest roles, so a turn whose marker is missing still
gets one. Markers are taken off, and each turn becomes ``<|role|>``, a line
break, its text and a line break.

The probabilities are counted from transcripts with known states, at most
``SAMPLE_ROWS`` of them. A null or empty transcript has no turns and renders as
an empty string.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Each role beginning a turn, then each going on with one.
STATES = (*ROLES, *(f"{r}+" for r in ROLES))
SAMPLE_ROWS = 5_000

_NAMES = {
    "system": 0, "instructions": 0,
    "user": 1, "human": 1, "question": 1, "q": 1, "customer": 1,
    "assistant": 2, "ai": 2, "bot": 2, "answer": 2, "a": 2, "model": 2,
}
_MARKER = re.compile(rf"\s*(?:<\|({'|'.join(_NAMES)})\|>|(?:#+\s*|\*\*|\[)?({'|'.join(_NAMES)})(?:\*\*|\])?\s*(?::|$))[ \t]*", re.IGNORECASE)


def features(line: str, before: str | None) -> tuple[int, ...]:
    """Marker kind, place in the transcript, ending, length and opening of a line."""
    marker = _MARKER.match(line)
    text = line[marker.end() :] if marker else line
    return (
        _NAMES[(marker[1] or marker[2]).lower()] if marker else 3,
        0 if before is None else 1 if not before.strip() else 2,
        0 if not text.strip() else 1 if text.rstrip().endswith("?") else 2,
        min(len(text) // 80, 3),
        0 if text[:1].isupper() else 1,
    )


_SIZES = (4, 3, 3, 4, 2)


def _seen(lines: list[str]) -> list[tuple[int, ...]]:
    return [features(line, lines[i - 1] if i else None) for i, line in enumerate(lines)]


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, np.ndarray]:
    """Log probabilities from ``labelled (text, states)``, a state of ``STATES`` for each line."""

    def count(batches):
        for batch in batches:
            counts: Counter = Counter()
            for text, states in zip(batch["text"], batch["states"]):
                before = -1
                for state, seen in zip(map(STATES.index, states), _seen(text.split("\n"))):
                    counts[("next", before, state)] += 1
                    counts.update((str(k), state, value) for k, value in enumerate(seen))
                    before = state
            yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["kind", "x", "y", "n"])

    order = F.xxhash64("text")
    sample = labelled.where("text IS NOT NULL AND states IS NOT NULL").orderBy(order).limit(sample_rows)
    sums = sample.select("text", "states").mapInPandas(count, "kind string, x int, y int, n long").groupBy("kind", "x", "y").agg(F.sum("n").alias("n"))
    model = {"next": np.full((len(STATES) + 1, len(STATES)), 0.1)}
    model |= {str(k): np.full((len(STATES), size), 0.1) for k, size in enumerate(_SIZES)}
    for row in sums.collect():  # one row for each entry of the small tables at most
        model[row["kind"]][row["x"], row["y"]] += row["n"]
    # No transcript and no change of speaker begins in the middle of a turn.
    for role in range(3):
        others = [s for s in range(-1, 6) if s % 3 != role or s == -1]
        model["next"][others, role + 3] = 1e-12
    return {k: np.log(v / v.sum(1, keepdims=True)) for k, v in model.items()}


def likeliest(lines: list[str], model: dict[str, np.ndarray]) -> list[int]:
    """The likeliest state of each line, by Viterbi's algorithm."""
    seen = np.array(_seen(lines))
    emit = sum(model[str(k)][:, seen[:, k]] for k in range(len(_SIZES))).T
    best, back = model["next"][-1] + emit[0], []
    for row in emit[1:]:
        paths = best[:, None] + model["next"][:-1]
        back.append(paths.argmax(0))
        best = paths.max(0) + row
    path = [int(best.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def turns(text: str | None, model: dict[str, np.ndarray]) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn."""
    if not text or not text.strip():
        return []
    lines, found = text.split("\n"), []
    for line, state in zip(lines, likeliest(lines, model)):
        marker = _MARKER.match(line)
        if state < 3 or not found:
            found.append((ROLES[state % 3], [line[marker.end() :] if marker else line]))
        else:
            found[-1][1].append(line)
    return [(role, "\n".join(own).strip()) for role, own in found]


def parse(transcripts: DataFrame, model: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``transcripts`` with ``turns`` and their canonical form in ``rendered``."""

    @F.pandas_udf("array<struct<role:string,text:string>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"role": r, "text": t} for r, t in turns(x, model)] for x in texts], dtype=object)

    line = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n")))
    return transcripts.withColumn("turns", found(F.col(text))).withColumn("rendered", F.array_join(line, ""))
