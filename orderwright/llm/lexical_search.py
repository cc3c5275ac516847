"""Rank all documents for each query text by its terms, without reading most documents.

An index keeps Bloom signatures of the documents, turned on their side: one bitmap over documents for every
signature bit. ANDing a term's bitmaps shows, with some false hits, which documents hold it. A term is
entered once more each time its count in the document doubles, so the bitmaps also bound how often it occurs.
Weighted sums over a query's terms then bound each document's score from above.

A search scores the documents with the highest bounds exactly. Every document whose bound reaches the k-th
best of those scores is scored from its text as well; no other document can be among the k best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwright.llm.tables import read_table
from orderwright.llm.terms import NOT_TERMS
from orderwright.llm.words import chunks, mix, split_words
from orderwright.session import save_step

K = 10
LENGTH_PERCENT = 90  # how much of a document's length counts against it
FIRST_SCORED = 3  # documents scored for the first threshold, as a multiple of k
QUERIES_AT_ONCE = 10_000  # one pass over the index for each so many; bounds what is broadcast
QUERIES_IN_MEMORY = 256
MOST_BROADCAST = 200_000  # candidate documents; beyond, they are joined by a shuffle
BITS_PER_ENTRY = 16  # at least, and at most twice as many; fewer false hits leave few documents to score
PROBES = 5
_BLOCK_BYTES = 4 << 20  # of text, whose signatures are built together


# --- index --------------------------------------------------------------------------------

def _probes(hashes: np.ndarray, level: np.ndarray | int, bits: int) -> list[np.ndarray]:
    """Signature bits of terms that occur at least 2**level times."""
    key = mix(hashes + np.asarray(level).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    low, high = key & np.uint64(0xFFFFFFFF), key >> np.uint64(32) | np.uint64(1)
    return [((low + np.uint64(i) * high) % np.uint64(bits)).astype(np.int64) for i in range(PROBES)]


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; and each text's different terms: text, hash and count."""
    words = split_words(texts, NOT_TERMS, lower=True)
    lengths = np.diff(words.first)
    hashes = words.hashes()
    order = np.argsort(hashes, kind="stable")  # keeps the texts of one term in order
    hashes, text = hashes[order], np.repeat(np.arange(len(texts)), lengths)[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return lengths, text[at], hashes[at], np.diff(np.append(at, len(hashes)))


def build_index(docs: DataFrame) -> DataFrame:
    """Bit-sliced signatures of all documents with a doc_id and at least one term.

    One row for documents of similar size that lie near each other: doc_ids, lengths (terms of each), bits
    (length of the signatures) and slices (a bitmap over the documents for each bit).
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(1), _BLOCK_BYTES):
                lengths, text, hashes, counts = _term_counts(batch.column(1)[start:stop])
                levels = np.frexp(counts)[1]  # 1 + floor(log2(count))
                entries = np.bincount(text, levels, len(lengths)).astype(np.int64)
                size = np.frexp(np.maximum(entries - 1, 0))[1]  # entries <= 2**size
                for s in np.unique(size[lengths > 0]):
                    own = np.flatnonzero((size == s) & (lengths > 0))
                    bits = BITS_PER_ENTRY << int(s)
                    column = np.full(len(lengths), -1)
                    column[own] = np.arange(len(own))
                    grid = np.zeros((bits, len(own)), bool)
                    mine = column[text] >= 0
                    for level in range(int(levels[mine].max())):
                        put = mine & (levels > level)
                        for bit in _probes(hashes[put], level, bits):
                            grid[bit, column[text[put]]] = True
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([batch.column(0)[start:stop].take(pa.array(own)).to_pylist()], pa.list_(pa.int64())),
                         pa.array([lengths[own]], pa.list_(pa.int64())), pa.array([bits], pa.int64()),
                         pa.array([np.packbits(grid, axis=1).tobytes()], pa.binary())],
                        ["doc_ids", "lengths", "bits", "slices"])

    return docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(
        build, "doc_ids array<long>, lengths array<long>, bits long, slices binary")


# --- scores -------------------------------------------------------------------------------

@dataclass
class Queries:
    """Query texts as places in one list of terms; ``first`` has one more entry at the end."""

    hashes: np.ndarray
    weights: np.ndarray
    terms: np.ndarray
    first: np.ndarray
    documents: int
    length: int

    def points(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term's count is worth in a document of some length, before its weight."""
        size = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * self.documents // self.length
        return 1_000_000_000 * counts // (1000 * counts + 8 * size)

    def bounds(self, lengths: np.ndarray, bits: int, slices: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """No document of an index row scores higher: first query, then queries x documents, in parts."""
        rows = np.frombuffer(slices, np.uint8).reshape(bits, -1)
        for low in range(0, len(self.first) - 1, QUERIES_IN_MEMORY):
            first = self.first[low:low + QUERIES_IN_MEMORY + 1]
            used, terms = np.unique(self.terms[first[0]:first[-1]], return_inverse=True)
            level, held = np.zeros((len(used), len(lengths)), np.uint8), np.arange(len(used))
            present = np.full((len(used), rows.shape[1]), 255, np.uint8)
            depth = 0
            while len(held):  # terms that some document may hold at least 2**depth times
                for bit in _probes(self.hashes[used[held]], depth, bits):
                    present &= rows[bit]
                some = present.any(axis=1)
                held, present = held[some], present[some]
                level[held] += np.unpackbits(present, axis=1, count=len(lengths))
                depth += 1
            most = np.minimum((1 << np.arange(depth + 1))[:, None] - 1, lengths)  # a count with so many levels
            worth = self.points(most, lengths)[level, np.arange(len(lengths))] * self.weights[used, None]
            yield low, np.add.reduceat(worth[terms], first[:-1] - first[0], axis=0)

    def scores(self, hashes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Exact scores of one document, given the hashes of its terms, for some queries."""
        at = np.searchsorted(self.hashes, hashes)
        at = at[self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes]
        counts = np.bincount(at, minlength=len(self.hashes))
        worth = self.points(counts, np.int64(max(len(hashes), 1))) * self.weights
        return np.array([worth[self.terms[self.first[q]:self.first[q + 1]]].sum() for q in queries], np.int64)


class Best:
    """The k highest values of each query seen so far."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.least = k, np.zeros(queries, np.int64)
        self.rows = np.zeros((3, 0), np.int64)  # query, doc_id, value

    def add(self, query: np.ndarray, doc_id: np.ndarray, value: np.ndarray) -> None:
        """``least`` is the k-th highest value of a query, or 0; lower ones need not be added."""
        rows = np.concatenate([self.rows, np.array([query, doc_id, value], np.int64)], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        nth = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, nth < self.k]
        full = rows[:, nth == self.k - 1]
        self.least[full[0]] = full[2]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in self.rows], ["query", "doc_id", "value"])


_FOUND = "query long, doc_id long, value long"


def _document_frequencies(docs: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """How many documents hold each term of a sorted list."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(hashes), np.int64)
        for batch in batches:
            for start, stop in chunks(batch.column(0)):
                words = split_words(batch.column(0)[start:stop], NOT_TERMS, lower=True)
                own = words.hashes()
                at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
                hit = np.flatnonzero(hashes[at] == own)
                text = np.searchsorted(words.first, hit, "right")
                total += np.bincount(np.unique(text * len(hashes) + at[hit]) % len(hashes), minlength=len(hashes))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(hashes))), pa.array(total)], ["term", "n"])

    counted = docs.filter("doc_id is not null").select("text").mapInArrow(count, "term long, n long")
    found = np.zeros(len(hashes), np.int64)
    for row in counted.filter("n > 0").groupBy("term").agg(F.sum("n").alias("n")).collect():  # one per query term
        found[row.term] = row.n
    return found


def _queries(docs: DataFrame, texts: list[str], documents: int, length: int) -> Queries:
    words = split_words(pa.array(texts, pa.string()), NOT_TERMS, lower=True)
    hashes, terms = np.unique(words.hashes(), return_inverse=True)
    own = [np.unique(terms[a:b]) for a, b in zip(words.first, words.first[1:])]
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
               for n in _document_frequencies(docs, hashes).tolist()]
    return Queries(hashes, np.array(weights, np.int64), np.concatenate(own),
                   np.cumsum([0, *map(len, own)]), documents, length)


def _highest_bounds(index: DataFrame, queries, n: int, k: int) -> DataFrame:
    """The k documents with the highest bounds for each of n queries."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(n, k)
        for doc_ids, lengths, bits, slices in (row for batch in batches for row in zip(*batch.columns)):
            ids, lengths = doc_ids.values.to_numpy(), lengths.values.to_numpy()
            for low, bounds in queries.value.bounds(lengths, bits.as_py(), slices.as_py()):
                query, at = np.nonzero(bounds > best.least[low:low + len(bounds), None])
                best.add(query + low, ids[at], bounds[query, at])
        yield best.batch()

    return _k_highest(index.mapInArrow(find, _FOUND), k)


def _k_highest(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("value"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _reaching(index: DataFrame, queries, least: np.ndarray) -> DataFrame:
    """Every document whose bound reaches a query's least score: doc_id and those queries."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, lengths, bits, slices in (row for batch in batches for row in zip(*batch.columns)):
            ids, lengths = doc_ids.values, lengths.values.to_numpy()
            for low, bounds in queries.value.bounds(lengths, bits.as_py(), slices.as_py()):
                at, query = np.nonzero((bounds >= np.maximum(least[low:low + len(bounds), None], 1)).T)
                each, first = np.unique(at, return_index=True)
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(at)), pa.int32()), pa.array(query + low))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(each)), lists], ["doc_id", "queries"])

    # Rows that share a doc_id are joined once.
    return (index.mapInArrow(find, "doc_id long, queries array<long>").groupBy("doc_id")
            .agg(F.flatten(F.collect_list("queries")).alias("queries")))


def _exact(docs: DataFrame, wanted: DataFrame, queries, n: int, k: int) -> DataFrame:
    """The k highest exact scores above 0 of each query among the wanted (doc_id, queries)."""
    wanted = save_step(wanted, "search-candidates")
    if wanted.count() <= MOST_BROADCAST:
        wanted = F.broadcast(wanted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(n, k)
        for batch in batches:
            for start, stop in chunks(batch.column(1)):
                words = split_words(batch.column(1)[start:stop], NOT_TERMS, lower=True)
                hashes, found = words.hashes(), [np.zeros((3, 0), np.int64)]
                for i, (doc_id, own) in enumerate(zip(batch.column(0)[start:stop], batch.column(2)[start:stop])):
                    own = np.unique(own.values.to_numpy())
                    scores = queries.value.scores(hashes[words.first[i]:words.first[i + 1]], own)
                    found.append(np.array([own, np.full(len(own), doc_id.as_py()), scores]))
                query, doc_id, scores = np.concatenate(found, axis=1)
                high = scores > 0
                best.add(query[high], doc_id[high], scores[high])
        yield best.batch()

    return _k_highest(docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(score, _FOUND), k)


def search(docs: DataFrame, items: DataFrame, k: int = K) -> DataFrame:
    """The k highest-scoring documents of every item (item_id, text): item_id, rank, doc_id and score.

    Only scores above 0 count, and equal scores go to the smaller doc_id. Items and documents without terms
    (null, empty or only marks) find nothing and are not found. Documents without a doc_id take no part;
    rows that share a doc_id are ranked one by one. Equal item rows count once.
    """
    spark = docs.sparkSession
    index = save_step(build_index(docs), "search-index")
    terms = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    documents, length = index.select(F.sum(F.size("lengths")), F.sum(terms)).first()
    items = save_step(items.select("item_id", "text").distinct(), "search-items")
    parts = -(-items.count() // QUERIES_AT_ONCE) if documents else 0
    out = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, "
                                    "rank int, doc_id long, score long")
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        rows = [r for r in rows if len(split_words(pa.array([r.text], pa.string()), NOT_TERMS).starts)]
        if rows:
            queries = _queries(docs, [r.text for r in rows], documents, length)
            shared = spark.sparkContext.broadcast(queries)
            first = _highest_bounds(index, shared, len(rows), FIRST_SCORED * k)
            first = first.groupBy("doc_id").agg(F.collect_list("query").alias("queries"))
            least = np.zeros(len(rows), np.int64)
            for row in _exact(docs, first, shared, len(rows), k).filter(F.col("rank") == k).collect():
                least[row.query] = row.value
            best = _exact(docs, _reaching(index, shared, least), shared, len(rows), k)
            names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)],
                                          f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
            out = out.unionByName(best.join(F.broadcast(names), "query")
                                  .select("item_id", "rank", "doc_id", F.col("value").alias("score")))
    return out


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark item, the ten documents whose terms match it best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
