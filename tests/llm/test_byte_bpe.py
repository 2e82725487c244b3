"""Token ids against the tiktoken library, and exact round trips."""

import hashlib
import os

import pytest

from motionlake.llm import byte_bpe

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="no rank file")

TEXTS = [
    None, "", " ", "Hello, world!  It's 2024.", "naïve Straße  \n\n\tcafé 東京 🙂🙂", "a" * 5000, "x y " * 3000,
    "<|endoftext|> is plain text", "\u0000\u0001", "é combining", "'ll've 'S", "한국어 텍스트 ١٢٣", "一Ġ",
]


def _reference():
    import tiktoken

    tokens = byte_bpe.read_ranks(RANKS)
    return tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={}
    )


def test_ids_equal_the_reference_library_and_decode_back(spark, odd):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    rows += [(1000 + r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").limit(200).collect() if r.doc_id]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = byte_bpe.decode(byte_bpe.encode(df, RANKS), RANKS).collect()
    reference = _reference()
    assert len(got) == len(rows)
    for row in got:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_digests_and_odd_tables(spark):
    df = spark.createDataFrame([(1, "ab cd", "x"), (1, "ab cd", "x"), (None, None, None)], "doc_id long, text string, token_ids string")
    got = sorted(byte_bpe.token_digests(df, RANKS).collect(), key=str)
    ids = _reference().encode_ordinary("ab cd")
    digest = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert [r.ids_sha256 for r in got].count(digest) == 2
    empty = [r for r in got if r.doc_id is None][0]
    assert (empty.n_tokens, empty.decoded_sha256) == (0, hashlib.sha256(b"").hexdigest())
    assert byte_bpe.token_digests(df.where("false"), RANKS).count() == 0


def test_new_words_of_many_texts_are_merged_in_few_calls():
    encoder, calls = byte_bpe._Encoder(byte_bpe.read_ranks(RANKS)), []
    merge = encoder.merge
    encoder.merge = lambda words, **options: calls.append(len(words)) or merge(words, **options)
    texts = [f"zq{'abcdefghij'[i % 10] * 3}xv{'klmnopqrst'[i // 10]} it's\n{i}" for i in range(100)]
    assert [ids.tolist() for ids in encoder(texts)] == [_reference().encode_ordinary(text) for text in texts]
    assert len(calls) <= 3
