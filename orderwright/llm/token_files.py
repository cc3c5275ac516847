"""Write the tokens of a corpus as compressed wavelet matrices and read them back.

Documents are dealt to partitions by doc_id and tokenized there. Each partition writes its tokens as
shards of about ``SHARD_TOKENS``: one row and one Parquet file each, with the ids of its documents, where
they end, and the tokens as one :class:`WaveletMatrix`. So a shard answers "which token stands here",
"how often" and "where" without being unpacked whole, and all tokens of a shard can be read in order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwright.llm.packing import WordTokenizer
from orderwright.llm.tables import read_table
from orderwright.session import new_job_folder

SHARD_TOKENS = 1 << 23
BLOCK_BYTES = 1 << 14  # of one bit-plane; the smallest part that is unpacked
TEXTS_AT_ONCE = 256
END_ID = 2


def _narrow(width: int) -> type:
    """The smaller type that holds numbers of so many bits; half the bytes move half as long."""
    return np.uint16 if width <= 16 else np.uint32


class WaveletMatrix:
    """Whole numbers as bit-planes, from the highest bit down, in one compressed byte string.

    After each plane the numbers are dealt anew: those with a 0 there come first, those with a 1 follow,
    both in their old order. Planes are compressed in blocks, with the ones before each block beside them.

    Layout, in little-endian 64-bit numbers: length, planes, blocks of each plane, bits of a block; per plane
    its zeros; per plane the ones before each block and in all; where each block's bytes end; then those bytes.
    """

    def __init__(self, data: bytes) -> None:
        self.length, self.width, self.blocks, self.step = np.frombuffer(data, "<i8", 4).tolist()
        sizes = [self.width, self.width * (self.blocks + 1), self.width * self.blocks]
        zeros, ones, ends = np.split(np.frombuffer(data, "<i8", sum(sizes), 32), np.cumsum(sizes)[:-1])
        self.zeros, self.ones = zeros, ones.reshape(self.width, self.blocks + 1)
        self.ends = np.append(0, ends) + 32 + 8 * sum(sizes)
        self.data = data
        self._unpacker = zstandard.ZstdDecompressor()

    @staticmethod
    def pack(values: np.ndarray) -> bytes:
        width = max(1, int(values.max(initial=0)).bit_length())
        values = values.astype(_narrow(width))
        blocks = -(-len(values) // (8 * BLOCK_BYTES))
        packer = zstandard.ZstdCompressor(level=1)
        zeros, ones, parts = [], [], []
        for bit in reversed(range(width)):
            high = values & values.dtype.type(1 << bit) != 0
            plane = np.packbits(high, bitorder="little")
            starts = np.arange(blocks) * BLOCK_BYTES
            counts = np.add.reduceat(np.bitwise_count(plane), starts, dtype=np.int64) if blocks else []
            ones.append(np.cumsum([0, *counts]))
            zeros.append(len(values) - ones[-1][-1])
            parts += [packer.compress(plane[s:s + BLOCK_BYTES].tobytes()) for s in starts]
            values = np.concatenate([values.take(np.flatnonzero(~high)), values.take(np.flatnonzero(high))])
        head = [[len(high), width, blocks, 8 * BLOCK_BYTES], zeros, *ones, np.cumsum([len(p) for p in parts])]
        return np.concatenate(head).astype("<i8").tobytes() + b"".join(parts)

    def _bits(self, plane: int, block: int) -> np.ndarray:
        at = plane * self.blocks + block
        packed = self._unpacker.decompress(self.data[self.ends[at]:self.ends[at + 1]])
        return np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")

    def _rank(self, plane: int, at: int) -> int:
        """Ones of a plane before a place."""
        block, rest = divmod(at, self.step)
        return int(self.ones[plane, block]) + (int(self._bits(plane, block)[:rest].sum()) if rest else 0)

    def _select(self, plane: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """Places of the nth bits (from 0, ascending) of one kind."""
        before = self.ones[plane]
        if not bit:
            before = np.minimum(np.arange(self.blocks + 1) * self.step, self.length) - before
        block = np.searchsorted(before, nth, "right") - 1
        places = np.empty(len(nth), np.int64)
        for b in np.unique(block):
            own = block == b
            places[own] = b * self.step + np.flatnonzero(self._bits(plane, b) == bit)[nth[own] - before[b]]
        return places

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for plane in range(self.width):
            block, rest = divmod(at, self.step)
            ones = self._rank(plane, at)
            bit = int(self._bits(plane, block)[rest])
            at = int(self.zeros[plane]) + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the value's occurrences in [start, end) lie below the last plane."""
        if not 0 <= value < 1 << self.width:
            return 0, 0
        for plane in range(self.width):
            if start == end:
                break
            low, high = self._rank(plane, start), self._rank(plane, end)
            if value >> (self.width - 1 - plane) & 1:
                start, end = int(self.zeros[plane]) + low, int(self.zeros[plane]) + high
            else:
                start, end = start - low, end - high
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often a value occurs in [start, end)."""
        low, high = self._range(value, start, self.length if end is None else end)
        return high - low

    def find(self, value: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """All places of a value in [start, end), ascending."""
        places = np.arange(*self._range(value, start, self.length if end is None else end))
        for plane in reversed(range(self.width)) if len(places) else ():
            bit = value >> (self.width - 1 - plane) & 1
            places = self._select(plane, bit, places - int(self.zeros[plane]) * bit)
        return places

    def values(self) -> np.ndarray:
        """All values in order, by undoing the planes from the last to the first."""
        values = np.zeros(self.length, _narrow(self.width))
        for plane in reversed(range(self.width)):
            parts = [self._bits(plane, b) for b in range(self.blocks)]
            high = np.concatenate([np.zeros(0, np.uint8), *parts])[:self.length].view(bool)
            values[self.zeros[plane]:] |= values.dtype.type(1 << (self.width - 1 - plane))
            below, values = values, np.empty_like(values)
            values[~high] = below[:self.zeros[plane]]
            values[high] = below[self.zeros[plane]:]
        return values.astype(np.uint32)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write every document's tokens and ``end_id`` below ``path``, in ascending doc_id order.

    Returns the files' rows: partition (numbered in doc_id order), before (tokens of the partition's earlier
    shards), doc_ids, ends (tokens of the shard up to the end of each document), n_tokens and tokens, a
    packed :class:`WaveletMatrix`. A null text counts as empty. Each row of docs is written, also if ids repeat; rows without an id come first.
    A document is never split, so a shard holds up to one document more than ``shard_tokens``.
    """
    schema = pa.schema([("partition", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("ends", pa.list_(pa.int64())), ("n_tokens", pa.int64()), ("tokens", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize, partition = _tokenizer(tokenizer), TaskContext.get().partitionId()
        before, size, doc_ids, parts = 0, 0, [], []

        def pack() -> pa.RecordBatch:
            row = [partition, before, doc_ids, np.cumsum([len(p) for p in parts]), size,
                   WaveletMatrix.pack(np.concatenate(parts))]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, schema.types)], schema=schema)

        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), tokenize(texts)):
                    doc_ids.append(doc_id)
                    parts.append(np.append(ids, np.uint32(end_id)).astype(np.uint32))
                    size += len(parts[-1])
                    if size >= shard_tokens:
                        yield pack()
                        before, size, doc_ids, parts = before + size, 0, [], []
        if parts:
            yield pack()

    # Equal ids stay together; their texts' checksums put them in a fixed order.
    order = ["doc_id", F.crc32(F.col("text").cast("binary"))]
    shards = (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(encode, "partition int, before long, doc_ids array<long>, ends array<long>, "
                                  "n_tokens long, tokens binary"))
    shards.write.option("maxRecordsPerFile", 1).option("compression", "none").parquet(path)
    return docs.sparkSession.read.schema(shards.schema).parquet(path)


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Per shard (columns start, doc_ids, ends, tokens): doc_ids, their global starts, bounds in the ids, ids."""
    for start, doc_ids, ends, tokens in zip(*batch.columns):
        ends = np.append(0, ends.values.to_numpy())
        yield doc_ids.values, start.as_py() + ends[:-1], ends, WaveletMatrix(tokens.as_py()).values()


def _with_starts(files: DataFrame) -> DataFrame:
    """Start, doc_ids, ends and tokens of each shard; start counts the tokens of all shards before it."""
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the write, however many tokens it holds.
    offsets = files.groupBy("partition").agg(F.sum("n_tokens").alias("n")).select(
        "partition", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return (files.join(F.broadcast(offsets), "partition")
            .select((F.col("offset") + F.col("before")).alias("start"), "doc_ids", "ends", "tokens"))


def read_tokens(files: DataFrame) -> DataFrame:
    """Every document of token files: doc_id, start (tokens of all documents before it) and ids."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, starts, ends, ids in (d for batch in batches for d in _documents(batch)):
            for low in range(0, len(doc_ids), TEXTS_AT_ONCE):
                own = ends[low:low + TEXTS_AT_ONCE + 1]
                lists = pa.ListArray.from_arrays(pa.array((own - own[0]).astype(np.int32)),
                                                 pa.array(ids[own[0]:own[-1]].view(np.int32)))
                part = slice(low, low + TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids[part], pa.array(starts[part]), lists], ["doc_id", "start", "ids"])

    return _with_starts(files).mapInArrow(unpack, "doc_id long, start long, ids array<int>")


def token_digests(files: DataFrame) -> DataFrame:
    """Every document of token files: doc_id, start, n_tokens and the CRC-32 of its ids as 32-bit numbers."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, starts, ends, ids in (d for batch in batches for d in _documents(batch)):
            data = memoryview(ids.astype("<u4")).cast("B")
            bounds = (4 * ends).tolist()
            crc = [zlib.crc32(data[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(starts), pa.array(np.diff(ends)), pa.array(crc, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _with_starts(files).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def find_token(files: DataFrame, token: int) -> DataFrame:
    """Every occurrence of a token: doc_id and place in the document, found by rank and select alone."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ends, tokens in (row for batch in batches for row in zip(*batch.columns)):
            ends = np.append(0, ends.values.to_numpy())
            places = WaveletMatrix(tokens.as_py()).find(token)
            doc = np.searchsorted(ends, places, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [doc_ids.values.take(pa.array(doc)), pa.array(places - ends[doc])], ["doc_id", "place"])

    return files.select("doc_ids", "ends", "tokens").mapInArrow(find, "doc_id long, place long")


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report each one from what the files hold."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_job_folder(spark, "token-files")
    return token_digests(write_token_files(read_table(spark, data_dir, "documents"), tokenizer, path))
