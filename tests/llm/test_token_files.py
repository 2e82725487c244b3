"""Token files: exact round trips, ids of the tokenizers library, and optimal code lengths."""

import heapq
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from motionlake.llm import token_files

WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_words = pytest.mark.skipif(not os.path.exists(WORDS), reason="no vocabulary")

# Made-up texts with spaces, marks and stops in unusual places.
TEXTS = [
    None, "", "  \n\t ", "Hello, World!  It's 2024...", "a.b ,c;. d́.é .́x", "naïve ΣΑΣ İI 東京。🙂🙂",
    "<|endoftext|> stays", "x" * 5000, "don't. 'S' can't,", "tab\there there end\x1cof\x85line\r\nnext", "word " * 4000, "Hello, World!  It's 2024...",
]


def _unlimited(counts):
    """Total bits of a plain Huffman code."""
    heap, total = [int(c) for c in counts], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    return total


def test_code_lengths_are_optimal_and_limited():
    random = np.random.default_rng(3)
    for n in (2, 3, 7, 300):
        counts = random.integers(1, 1000, n)
        bits = token_files.code_lengths(counts)
        assert sum(2.0 ** -bits) == 1 and int((bits * counts).sum()) == _unlimited(counts)
    # These counts give a plain Huffman code one more bit for each further symbol.
    steep = np.array([1, 1] + [2**i for i in range(1, 39)])
    bits = token_files.code_lengths(steep)
    assert bits.max() == token_files.LONGEST_CODE and sum(2.0 ** -bits) == 1
    best = min(
        (sum(b * c for b, c in zip(lengths, [1, 1, 2, 4, 8])), lengths)
        for lengths in np.ndindex(4, 4, 4, 4, 4) if min(lengths) > 0 and sum(2.0 ** -np.array(lengths)) <= 1
    )[0]
    assert int((token_files.code_lengths(np.array([1, 1, 2, 4, 8]), longest=3) * [1, 1, 2, 4, 8]).sum()) == best
    with pytest.raises(ValueError):
        token_files.code_lengths(np.ones(9, int), longest=3)


def test_packed_ids_come_back():
    random = np.random.default_rng(4)
    for n, kinds in ((0, 1), (1, 1), (255, 1), (256, 3), (5000, 2000)):
        ids = np.minimum(random.geometric(0.01, n), kinds) * 7
        seen, counts = np.unique(np.append(ids, 7), return_counts=True)
        code = token_files.Code(seen, token_files.code_lengths(counts))
        stream, blocks = code.pack(ids)
        assert len(stream) == (int(code.bits[ids].sum()) + 7) // 8
        assert code.unpack(stream, blocks, n).tolist() == ids.tolist()


def _expected(rows):
    from tokenizers import Tokenizer

    encode, start, out = Tokenizer.from_file(WORDS).encode, 0, []
    for doc_id, text in rows:
        ids = encode(text or "", add_special_tokens=False).ids + [1]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def _read_back(df, folder):
    token_files.write(df, str(folder), WORDS)
    got = token_files.read(df.sparkSession, str(folder)).withColumn("crc", F.crc32("ids"))
    return [(r.doc_id, r.start, r.n_tokens, r.crc) for r in got.orderBy("start").collect()]


@needs_words
def test_files_hold_the_ids_of_the_tokenizers_library(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT", 3000)
    rows = [*enumerate(TEXTS, -3)]
    df = spark.createDataFrame(rows[::-1], "doc_id long, text string").withColumn("ids", F.lit("other")).repartition(3)
    assert _read_back(df, tmp_path / "made") == _expected(rows)
    table = spark.read.parquet(f"{odd}/documents.parquet").dropDuplicates(["doc_id"]).where("doc_id IS NOT NULL")
    documents = sorted((r.doc_id, r.text) for r in table.select("doc_id", "text").collect())
    assert _read_back(spark.createDataFrame(documents, "doc_id long, text string"), tmp_path / "odd") == _expected(documents)


@needs_words
def test_repeated_and_missing_ids_and_empty_tables(spark, tmp_path):
    df = spark.createDataFrame([(2, "b"), (None, "a b"), (2, "b"), (None, None), (2, None)], "doc_id long, text string")
    got = _read_back(df, tmp_path / "ties")
    assert [g[0] for g in got] == [None, None, 2, 2, 2]
    assert sorted(g[2:] for g in got) == sorted(e[2:] for e in _expected([tuple(r) for r in df.collect()]))
    assert [g[1] for g in got] == np.cumsum([0, *(g[2] for g in got)])[:-1].tolist()
    assert got == _read_back(df.repartition(4), tmp_path / "again")
    assert _read_back(df.where("false"), tmp_path / "empty") == []
