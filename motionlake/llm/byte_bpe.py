"""Byte-level BPE encoding and decoding through a serialised sentencepiece model.

A rank file lists byte strings in merge order. Every byte is written as one
visible character, so each entry becomes a sentencepiece piece whose score is
its negative rank, and sentencepiece's BPE then merges in exactly the order of
the ranks. The model turns off every normalisation. Texts are first cut by the
split pattern, and each distinct pre-token is encoded once per task.

A null text counts as empty and gives no ids. Input columns are kept; a column
that has an output's name is replaced.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pre-tokens whose ids a task remembers before it starts afresh.
REMEMBERED = 100_000
#: A text of more characters than this may hold very long words, so a task forgets its pre-tokens after it.
LONG_TEXT = 1 << 20
#: Texts that a task encodes and hands on together.
ROWS_AT_ONCE = 128


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, in the order of their ids."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ids must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def byte_characters() -> dict[int, str]:
    """One character for each byte: printable Latin-1 stands for itself, the others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 0x7F:
        out.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*out, value])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, body: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(body)) + body


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A BPE model in sentencepiece's format; piece ids equal ranks, the unknown piece comes last."""
    characters = byte_characters()
    pieces = [
        _block(1, _block(1, "".join(map(characters.get, token)).encode()) + b"\x15" + struct.pack("<f", -rank))
        for rank, token in enumerate(tokens)
    ]
    unknown = _block(1, _block(1, "一".encode()) + b"\x15" + struct.pack("<f", 0.0) + _number(3, 2))
    trainer = _number(3, 2) + _number(4, len(tokens) + 1) + _number(40, len(tokens))
    normalizer = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return b"".join(pieces) + unknown + _block(2, trainer) + _block(3, normalizer)


class _Encoder:
    """Ids of each run of text between two spaces, including the space before it.

    No match of the split pattern goes from another character into a space, so
    a text whose spaces all stand alone can be cut before each of them.
    """

    def __init__(self, tokens: list[bytes]):
        import regex
        import sentencepiece

        self.split = regex.compile(SPLIT_PATTERN).findall
        self.has_wide_gap = regex.compile(r" \s|\s ").search
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.characters = byte_characters()
        self.merge = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens)).encode
        self.runs: dict[str, list[int]] = {}
        self.words: dict[str, list[int]] = {}

    def encoded(self, words: list[str]) -> list[list[int]]:
        """The ids of each pre-token: a whole entry of the vocabulary is its own id, all others are merged in one call."""
        raw = [word.encode() for word in words]
        ranks = [*map(self.ranks.get, raw)]
        others = [r.decode("latin-1").translate(self.characters) for r, rank in zip(raw, ranks) if rank is None]
        merged = iter(self.merge(others, num_threads=1) if others else ())
        return [next(merged) if rank is None else [rank] for rank in ranks]

    def learn(self, runs: set[str]) -> None:
        """Remember the ids of new runs."""
        # ASCII letters after a space are one pre-token as they are.
        plain = [run for run in runs if run.isascii() and run.isalpha()]
        self.runs.update(zip(plain, self.encoded([" " + run for run in plain])))
        others = [*runs.difference(plain)]
        parts = [self.split(" " + run) for run in others]
        self.learn_words({*chain.from_iterable(parts)})
        self.runs.update((run, [*chain.from_iterable(map(self.words.__getitem__, part))]) for run, part in zip(others, parts))

    def learn_words(self, words: set[str]) -> None:
        new = [*words.difference(self.words)]
        self.words.update(zip(new, self.encoded(new)))

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text. What is new in any of them is learnt first, together."""
        texts = [text or "" for text in texts]
        parts = [([text] if self.has_wide_gap(text) else text.split(" ")) for text in texts]
        heads = [self.split(part[0]) for part in parts]
        self.learn_words({*chain.from_iterable(heads)})
        self.learn({run for part in parts for run in part[1:]}.difference(self.runs))
        known, word = self.runs.__getitem__, self.words.__getitem__
        ids = [
            np.fromiter(chain.from_iterable(chain(map(word, head), map(known, part[1:]))), dtype=np.int32)
            for head, part in zip(heads, parts)
        ]
        for remembered in (self.runs, self.words):
            if len(remembered) > REMEMBERED or max(map(len, texts), default=0) > LONG_TEXT:
                remembered.clear()
        return ids


_encoders: dict[int, _Encoder] = {}


def _encoder(tokens: list[bytes]) -> _Encoder:
    """One encoder for each worker process and vocabulary, kept between batches."""
    if id(tokens) not in _encoders:
        _encoders.clear()
        _encoders[id(tokens)] = _Encoder(tokens)
    return _encoders[id(tokens)]


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """``df`` with the token ids of each whole text as an array of int.

    ``decoded`` names a further column for the bytes that these ids stand for,
    made in the same pass. Rows leave in small batches, so a task holds the
    ids of few texts at a time.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    kept = df.drop(ids, decoded or ids)
    schema = f"{ids} array<int>" + (f", {decoded} binary" if decoded else "")

    def to_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[start : start + ROWS_AT_ONCE].copy()
                part[ids] = pd.Series(encoder(part[text].tolist()), index=part.index, dtype=object)
                if decoded:
                    part[decoded] = pd.Series([to_bytes(vocabulary.value, x) for x in part[ids]], index=part.index, dtype=object)
                yield part[names]

    out = StructType([*kept.schema, *StructType.fromDDL(schema)])
    names = out.names
    return kept.mapInPandas(to_ids, out)


def to_bytes(tokens: list[bytes], ids: Iterable[int]) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(tokens.__getitem__, ids))


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``df`` with the bytes that each array of token ids stands for."""
    vocabulary = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("binary")
    def decoded(arrays: pd.Series) -> pd.Series:
        return pd.Series([b"" if a is None else to_bytes(vocabulary.value, a) for a in arrays], dtype=object)

    return df.withColumn(into, decoded(F.col(ids)))


def token_digests(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: token count, a digest of the ids and a digest of the bytes decoded from them."""
    tokens = encode(documents.select("doc_id", "text"), ranks_path, decoded="decoded")
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token digests of the ``documents`` table under the multilingual 50k vocabulary of $TOKENIZER_DIR."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return token_digests(spark.read.parquet(f"{tables}/documents.parquet"), ranks_path)
