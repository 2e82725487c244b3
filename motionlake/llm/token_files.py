"""Token files: documents as Huffman-coded token ids, readable from any block.

:func:`write` turns texts into ids, puts an end id after each document and
stores the ids of the whole corpus, in order of ``doc_id``, as one stream. The
ids are coded with canonical Huffman codes of limited length, made from their
counts in the corpus. Because the codes are canonical, the length of each id's
code is all that a reader needs.

A folder of token files holds two Parquet tables:

* ``lengths``: ``id`` and the ``bits`` of its code;
* ``segments``, in stream order: ``start`` (ids before the segment), ``docs`` and
  ``sizes`` (its whole documents and how many ids each has), ``stream`` (the
  codes, first bit first) and ``blocks`` (little-endian 32-bit bit offsets of every 256th id).

A block needs nothing but its offset, so :func:`read` decodes all blocks of a
segment side by side, one table look-up per id.

A null or empty text has only the end id. Rows that share a ``doc_id``, or have
none (they come first), are ordered by text. An empty table gives empty files.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.llm.batches import hand_over_little
from motionlake.scratch import ensure_checkpoint_dir, stored

#: Longest code in bits; vocabularies of up to 2**20 ids fit.
LONGEST_CODE = 20
#: Ids between two bit offsets.
BLOCK = 256
#: A segment ends with the document that brings it to this many ids.
SEGMENT = 1 << 17
#: Ids in a file, roughly: a segment stands where it starts.
IDS_IN_FILE = 1 << 25
#: Text fragments whose ids a task remembers before it starts afresh.
REMEMBERED = 1 << 17
#: Bytes of text that are tokenized together.
BYTES = 1 << 20
#: Marks that the tokenizer separates from a letter before them. The apostrophe isn't one: it may begin a suffix.
MARKS = r"""!"#$%&()*+,-./:;<=>?@[\]^_`{|}~"""


class WordEncoder:
    """Ids of texts under a vocabulary whose tokens never span a space.

    Texts are cut at spaces and line ends. The tokenizer also separates a letter
    from the marks after it, so a word and the marks at its end are looked up
    apart. Each distinct fragment and each distinct word is tokenized once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.known: dict[str, bytes] = {"": b""}
        self.ids, self.bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, fragments: set[str]) -> None:
        words, marks = [], []
        for fragment in fragments:
            word = fragment.rstrip(MARKS)
            if not word or not word[-1].isalpha() or any(map(fragment.__contains__, self.special)):
                word = fragment
            marks.append(fragment[len(word) :])
            # ASCII letters have one lower case; the tokenizer sees to all others.
            words.append(word.lower() if word.isascii() else word)
        unknown = {*words, *marks}.difference(self.known)
        # A lower-case ASCII word is one pre-token as it is.
        plain = [word for word in unknown if word.isascii() and word.isalpha()]
        tokenize = self.tokenizer.model.tokenize
        self.known.update((word, array("I", [t.id for t in tokenize(word)]).tobytes()) for word in plain)
        others = [*unknown.difference(plain)]
        ids = (e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        self.known.update(zip(others, (array("I", found).tobytes() for found in ids)))
        found = [self.known[word] + self.known[mark] for word, mark in zip(words, marks)]
        self.numbers.update(zip(fragments, range(len(self.numbers), len(self.numbers) + len(fragments))))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if max(len(self.numbers), len(self.known)) > REMEMBERED:
            self.forget()
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        fragments = [*chain.from_iterable(parts)]
        unknown = set(fragments).difference(self.numbers)
        if unknown:
            self.learn(unknown)
        which = np.fromiter(map(self.numbers.__getitem__, fragments), np.int64, len(fragments))
        first, size = self.bounds[which], self.bounds[which + 1] - self.bounds[which]
        after = np.cumsum(size)
        ids = self.ids[np.arange(size.sum()) + np.repeat(first - after + size, size)]
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
        return ids, np.diff(np.concatenate([[0], after])[ends], prepend=0)


@cache
def _encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, kept from task to task."""
    return WordEncoder(path)


def _slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of texts of about a million bytes; a longer text may stand alone."""
    after = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    heads = np.flatnonzero(np.diff(after // BYTES, prepend=-1))
    return map(slice, heads.tolist(), [*heads[1:].tolist(), len(texts)])


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits of each symbol's code in an optimal prefix code without codes over ``longest`` bits.

    This is the package-merge method. Every count must be above zero.
    """
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} ids don't fit codes of {longest} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    single = counts[order].astype(np.int64)
    row, is_single = single, [np.ones(n, bool)]
    for _ in range(longest - 1):
        both = np.concatenate([single, row[: len(row) // 2 * 2].reshape(-1, 2).sum(1)])
        rank = np.argsort(both, kind="stable")
        row = both[rank]
        is_single.append(rank < n)
    bits, take = np.zeros(n, np.int64), 2 * n - 2
    for singles in reversed(is_single):
        chosen = int(singles[:take].sum())
        bits[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.empty(n, np.int64)
    out[order] = bits
    return out


class Code:
    """Canonical codes: shorter ones first, equal lengths in order of the ids."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        ids, bits = ids[order].astype(np.int64), bits[order].astype(np.int64)
        width = 1 << (LONGEST_CODE - bits)
        self.bits = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.codes = np.zeros(len(self.bits), np.uint64)
        self.bits[ids] = bits
        self.codes[ids] = (np.cumsum(width) - width) >> (LONGEST_CODE - bits)
        # All bit strings of the greatest length, each with the id that it starts with and the bits to move on.
        self.table = np.zeros(1 << LONGEST_CODE, np.uint32)
        self.table[: width.sum()] = np.repeat(ids << 5 | bits, width)

    def pack(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The codes of ``ids`` in a row, and the bit offset of each block."""
        if not len(ids):
            return b"", b""
        size = self.bits[ids]
        after = np.cumsum(size)
        start = after - size
        # Each code lies in two neighbouring 32-bit words. Codes share words but no bits, so they can be added.
        word = start >> 5
        value = self.codes[ids] << (64 - (start & 31) - size).astype(np.uint64)
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        total = np.add.reduceat(value, heads)
        out = np.zeros(int(after[-1] >> 5) + 2, np.uint64)
        out[word[heads]] += total >> np.uint64(32)
        out[word[heads] + 1] += total & np.uint64(0xFFFFFFFF)
        return out.astype(">u4").tobytes()[: int(after[-1] + 7) // 8], start[::BLOCK].astype("<u4").tobytes()

    def unpack(self, stream: bytes, blocks: bytes, n: int) -> np.ndarray:
        """The first ``n`` ids of a stream; all blocks advance together."""
        at = np.frombuffer(blocks, "<u4").astype(np.int64)
        data = np.frombuffer(stream + bytes(8), np.uint8).astype(np.uint32)
        ahead = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        last = 8 * len(stream)
        out = np.empty((BLOCK, len(at)), np.uint32)
        for i in range(BLOCK):
            seen = ahead[at >> 3] >> (32 - LONGEST_CODE - (at & 7)).astype(np.uint32)
            found = self.table[seen & ((1 << LONGEST_CODE) - 1)]
            out[i] = found >> 5
            at = np.minimum(at + (found & 31), last)  # the last block may end early
        return out.T.reshape(-1)[:n]


def _tokenized(docs: DataFrame, vocabulary: str, text: str, end_id: int) -> DataFrame:
    """Segments in document order: ``part``, ``before`` (ids before it in its part), ``docs``, ``sizes``, ``ids``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, size, before = _encoder(vocabulary), [], 0, 0

        def segment() -> pa.RecordBatch:
            names = pa.concat_arrays([h[1] for h in held])
            sizes = np.concatenate([h[2] for h in held])
            ids = np.concatenate([h[3] for h in held]).astype("<u4")
            one = [0, len(sizes)]
            lists = [pa.ListArray.from_arrays(one, names), pa.ListArray.from_arrays(one, pa.array(sizes, pa.int64()))]
            columns = [pa.array([held[0][0]], pa.int32()), pa.array([before], pa.int64()), *lists, pa.array([ids.tobytes()], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["part", "before", "docs", "sizes", "ids"])

        for batch in batches:
            for rows in _slices(batch.column("text")):
                ids, sizes = encoder([t or "" for t in batch.column("text")[rows].to_pylist()])
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                names = batch.column("doc_id")[rows]
                held.append((batch.column("part")[0].as_py(), names, sizes + 1, ids))
                size += len(ids)
                if size >= SEGMENT:
                    yield segment()
                    held, size, before = [], 0, before + size
        if held:
            yield segment()

    ordered = docs.select("doc_id", F.col(text).alias("text")).repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"), "text")
    schema = f"part int, before long, docs array<{kind}>, sizes array<long>, ids binary"
    return ordered.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(segments, schema)


def _counts(segments: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the corpus and how often each occurs; there are no more of them than the vocabulary has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
                found[: len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    rows = segments.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas().sort_values("id")
    return rows["id"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def write(docs: DataFrame, path: str, vocabulary: str, text: str = "text", end_id: int = 1) -> None:
    """Write the token files of ``docs`` (``doc_id`` and ``text``) to the new folder ``path``.

    ``vocabulary`` is a file of the tokenizers library whose tokens never span a space.
    """
    spark = docs.sparkSession
    hand_over_little(spark)
    segments = stored(_tokenized(docs, vocabulary, text, end_id))
    ids, counts = _counts(segments)
    bits = code_lengths(counts)
    spark.createDataFrame([*zip(ids.tolist(), bits.tolist())], "id long, bits long").coalesce(1).write.parquet(f"{path}/lengths")

    # One number for each part, however large the corpus is.
    parts = segments.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("n")).toPandas().set_index("part")["n"].sort_index()
    earlier = (parts.cumsum() - parts).to_dict()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, bits)
        for batch in batches:
            for i in range(len(batch)):
                start = earlier[batch.column("part")[i].as_py()] + batch.column("before")[i].as_py()
                stream, blocks = code.pack(np.frombuffer(batch.column("ids")[i].as_buffer(), "<u4"))
                docs, sizes = (batch.column(c).slice(i, 1) for c in ("docs", "sizes"))
                yield pa.RecordBatch.from_arrays([pa.array([start]), docs, sizes, pa.array([stream]), pa.array([blocks])], names)

    names = ["start", "docs", "sizes", "stream", "blocks"]
    kind = segments.schema["docs"].dataType.simpleString()
    packed = segments.mapInArrow(pack, f"start long, docs {kind}, sizes array<long>, stream binary, blocks binary")
    files = int(parts.sum()) // IDS_IN_FILE + 1
    in_order = packed.repartitionById(files, F.floor(F.col("start") / IDS_IN_FILE).cast("int")).sortWithinPartitions("start")
    in_order.write.parquet(f"{path}/segments")


def read(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a folder of token files.

    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids``, little-endian unsigned 32-bit integers in one binary value.
    """
    lengths = spark.read.parquet(f"{path}/lengths").toPandas()
    ids, bits = lengths["id"].to_numpy(np.int64), lengths["bits"].to_numpy(np.int64)
    segments = spark.read.parquet(f"{path}/segments")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, bits)
        for batch in batches:
            for i in range(len(batch)):
                sizes = batch.column("sizes")[i].values.to_numpy()
                after = np.cumsum(sizes)
                stream, blocks = (batch.column(c)[i].as_py() for c in ("stream", "blocks"))
                found = code.unpack(stream, blocks, int(after[-1])).astype("<u4")
                starts = pa.array(batch.column("start")[i].as_py() + after - sizes)
                values = pa.array([found[a - n : a].tobytes() for a, n in zip(after, sizes)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("docs")[i].values, starts, pa.array(sizes), values], ["doc_id", "start", "n_tokens", "ids"])

    kind = segments.schema["docs"].dataType.elementType.simpleString()
    return segments.mapInArrow(unpack, f"doc_id {kind}, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """The ``documents`` table written as token files and read back: place, size and CRC-32 of each document's ids."""
    path = f"{ensure_checkpoint_dir(spark)}/token-files-{os.urandom(8).hex()}"
    write(spark.read.parquet(f"{tables}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
