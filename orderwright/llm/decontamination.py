"""Find test items of benchmarks inside documents, however long the documents are.

A short item fills only a sliver of a long document, so their Jaccard similarity says nothing.
Items are therefore split by size, and documents are cut for each item size into windows of about
twice that size. An item that sits inside a document is then similar to one of its windows, and
shares a minimum hash with it. Hits are verified by the exact share of the item's shingles that the
whole document holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwright.llm.tables import read_table
from orderwright.llm.words import Words, chunks, separator_table, split_words

SHINGLE_WORDS = 5
CONTAINMENT = 0.75
# Windows hold up to four times an item's shingles, and at least 16. Of items held whole, those of five words are
# missed in about 6% of cases, those of six words in 0.1%, longer ones hardly ever.
HASHES = 32
ITEM_BYTES_AT_ONCE = 16 << 20

_MARKS = bytes(i for i in range(128) if not chr(i).isalnum())
_FACTORS = np.random.default_rng(11).integers(1, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bounds per text and shingle hashes in text order; case and ASCII marks do not count."""
    words: Words = split_words(pc.utf8_lower(texts), separator_table(_MARKS))
    at, values = words.runs(words.hashes(), SHINGLE_WORDS)
    return np.searchsorted(at, words.first), values


@dataclass
class ItemIndex:
    """Test items with their shingle sets, and for each size class the sorted minimum hashes."""

    ids: np.ndarray
    sets: list[np.ndarray]
    minima: dict[int, list[tuple[np.ndarray, np.ndarray]]]

    @classmethod
    def build(cls, ids: list[int], texts: list[str | None]) -> ItemIndex:
        bounds, values = _shingles(pa.array(texts, pa.string()))
        sets = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        span = np.diff(bounds)
        classes = {int(c) for c in np.ceil(np.log2(np.maximum(span, 8)))[span > 0]}
        minima = {}
        for c in classes:
            own = np.flatnonzero((span > 0) & (np.ceil(np.log2(np.maximum(span, 8))) == c))
            minima[1 << c] = []
            for factor in _FACTORS:
                least = np.array([(sets[i] * factor).min() for i in own])
                order = np.argsort(least)
                minima[1 << c].append((least[order], own[order]))
        return cls(np.array(ids, np.int64), sets, minima)

    def candidates(self, bounds: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Distinct (text, item) pairs that share a minimum hash in some window."""
        found = [np.zeros((0, 2), np.int64)]
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        place = np.arange(len(values)) - bounds[owner]
        for size, tables in self.minima.items():
            block = np.flatnonzero(place % size == 0)
            if not len(block):
                continue
            of = owner[block]
            paired = of[1:] == of[:-1]
            for factor, (least, item) in zip(_FACTORS, tables):
                low = np.minimum.reduceat(values * factor, block)
                low[:-1] = np.where(paired, np.minimum(low[:-1], low[1:]), low[:-1])
                first = np.searchsorted(least, low)
                hit = np.flatnonzero(least[np.minimum(first, len(least) - 1)] == low)
                last = np.searchsorted(least, low[hit], "right")
                for step in range(int((last - first[hit]).max(initial=0))):  # items with equal minima
                    own = first[hit] + step < last
                    found.append(np.stack([of[hit[own]], item[first[hit[own]] + step]], axis=1))
        return np.unique(np.concatenate(found), axis=0)


def benchmark_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and a test item it contains, with the share of the item's shingles.

    Returns doc_id, item_id, n_shingles and containment. Items or documents of fewer than five
    words, null or empty ones have no shingles and match nothing. Items with repeated ids or texts are
    each reported. Items are broadcast in blocks of bounded size; each block is held against
    all documents.
    """
    items = items.select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // ITEM_BYTES_AT_ONCE
    result = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex.build([r.item_id for r in part], [r.text for r in part]))
        found = docs.select("doc_id", "text").mapInArrow(
            _search(index, containment), "doc_id long, item_id long, n_shingles long, containment double")
        result = found if result is None else result.unionByName(found)
    return result


def _search(shared, containment: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: ItemIndex = shared.value
        for batch in batches:
            texts = batch.column(1)
            for start, stop in chunks(texts):
                bounds, values = _shingles(texts[start:stop])
                rows = []
                for text, item in index.candidates(bounds, values).tolist():
                    own = index.sets[item]
                    share = np.isin(own, values[bounds[text]:bounds[text + 1]]).mean()
                    if share >= containment:
                        rows.append((batch.column(0)[start + text].as_py(), index.ids[item], len(own), share))
                columns = list(zip(*rows)) or [[]] * 4
                types = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["doc_id", "item_id", "n_shingles", "containment"])

    return search


def drop_leaking_documents(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The rows of docs that contain no test item. Rows with a null doc_id stay."""
    leaks = benchmark_leaks(docs.where("doc_id is not null"), items, containment)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
