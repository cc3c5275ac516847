"""Cut passages out of documents when the same run of words starts earlier in the corpus.

Two passes over the texts. The first counts anchors (one chosen short run of words inside
every window) in a count-min sketch: partitions count their own cells, one aggregation adds
them up, and a bitmap of the cells counted twice or more is all that is kept. Counts can only
be too high, so a window whose anchor falls outside the bitmap starts nowhere else. The second
pass groups the remaining windows exactly by a 96-bit hash of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwright.llm.tables import read_table
from orderwright.llm.words import WHITE_SPACE, chunks, separator_table, split_words

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
# Cells of the sketch; its bitmap takes an eighth as many bytes in each task, at any corpus
# size. A fuller sketch lets more single windows through to the exact pass and loses none.
SKETCH_CELLS = 1 << 28
_BITMAP_BITS = 32768  # bits in one row of Spark's bitmap aggregate


def _anchors(hashes: np.ndarray, at: np.ndarray, last: int) -> np.ndarray:
    """Place of the smallest short-run hash in each window; ``at`` are window starts."""
    span = last + 1
    best = np.arange(len(hashes))
    width = 1
    while width < span:  # doubling: the smallest of 1, 2, 4, ... neighbours, then of the span
        step = min(width, span - width)
        ahead = best[step:]
        here = best[:len(ahead)]
        best = np.where(hashes[ahead] < hashes[here], ahead, here)
        width += step
    return best[at]


def _windows(texts: pa.Array, size: int, short: int) -> Iterator[tuple]:
    """Per chunk of texts: first text, its words, word hashes, window starts, anchor places and hashes."""
    table = separator_table(WHITE_SPACE)
    for start, stop in chunks(texts):
        words = split_words(texts[start:stop], table)
        hashes = words.hashes()
        at, window = words.runs(hashes, size)
        if len(at):
            places, values = words.runs(hashes, short)
            of_word = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
            of_word[places] = values
            anchor = _anchors(of_word, at, size - short)
            yield start, words, at, window, anchor, of_word[anchor]


def repeated_anchor_bitmap(docs: DataFrame, size: int, short: int, cells: int) -> np.ndarray:
    """Packed bits of the sketch cells that two or more anchors fall into."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for *_, anchor, values in _windows(batch.column(0), size, short):
                _, first = np.unique(anchor, return_index=True)
                found.append((values[first] % np.uint64(cells)).astype(np.int64))
            cell, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell), pa.array(np.minimum(n, 2).astype(np.int64))], ["cell", "n"])

    counted = docs.select("text").mapInArrow(count, "cell long, n long")
    repeated = counted.groupBy("cell").agg(F.sum("n").alias("n")).filter("n > 1")
    # Spark numbers bitmap buckets from 1 for values from 1 on; cells start at 0.
    rows = (repeated.select((F.col("cell") + 1).alias("cell"))
            .groupBy(F.expr("bitmap_bucket_number(cell)").alias("bucket"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(cell))").alias("bits")))
    bitmap = np.zeros(-(-cells // _BITMAP_BITS) * _BITMAP_BITS // 8, np.uint8)
    for row in rows.toLocalIterator():  # bounded by the sketch, not by the corpus
        start = (row.bucket - 1) * _BITMAP_BITS // 8
        bitmap[start:start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def repeated_words(docs: DataFrame, size: int = WINDOW_WORDS, short: int = ANCHOR_WORDS,
                   cells: int = SKETCH_CELLS) -> DataFrame:
    """Starts of the windows of ``size`` words whose words also start earlier.

    Returns doc_id and ``starts``, an array of word places; documents without such a window
    have no row. "Earlier" is a smaller doc_id, or an earlier place in the same document.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(
        repeated_anchor_bitmap(docs, size, short, cells))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each different window of a batch, at its first place there; the
        places after it are already known to be repeats and carry no hash."""
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            parts = [[np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64)]]
            for start, words, at, window, _, values in _windows(batch.column(1), size, short):
                cell = (values % np.uint64(cells)).astype(np.int64)
                keep = np.flatnonzero(bitmap.value[cell >> 3] >> (cell & 7).astype(np.uint8) & 1)
                other = words.runs(words.hashes(lane=1), size)[1][keep] >> np.uint64(33)
                doc = np.searchsorted(words.first, at[keep], "right") - 1
                parts.append([window[keep], other, ids[start + doc], at[keep] - words.first[doc]])
            first, second, doc, place = map(np.concatenate, zip(*parts))
            order = np.lexsort((place, doc, second, first))
            first, second, doc, place = (x[order] for x in (first, second, doc, place))
            again = np.zeros(len(first), bool)
            again[1:] = (first[1:] == first[:-1]) & (second[1:] == second[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(first.view(np.int64), mask=again),
                 pa.array(second.astype(np.int32), mask=again),
                 pa.array(doc), pa.array(place.astype(np.int32))], ["h1", "h2", "doc_id", "place"])

    found = (docs.select("doc_id", "text")
             .mapInArrow(occurrences, "h1 long, h2 int, doc_id long, place int"))
    # Known repeats spread by document; every other key has at most one row per batch.
    keys = [F.coalesce("h1", F.xxhash64("doc_id", "place")), F.coalesce("h2", F.lit(-1))]
    same = Window.partitionBy(*keys).orderBy("doc_id", "place")
    later = (found.withColumn("nth", F.row_number().over(same))
             .filter("h1 is null or nth > 1"))
    return later.groupBy("doc_id").agg(F.collect_list("place").alias("starts"))


def drop_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS, short: int = ANCHOR_WORDS,
                           cells: int = SKETCH_CELLS) -> DataFrame:
    """Documents without the words that a repeated window covers.

    Returns doc_id, n_words, n_removed and kept (the words left, joined by one space) for every
    row of docs. A null or blank text has no words. Texts shorter than a window stay whole; so
    do documents with a null doc_id, which have no place in the order. Rows that share a doc_id
    are treated as copies of one document. Other columns of docs are not used.
    """
    starts = repeated_words(docs.filter("doc_id is not null"), size, short, cells)
    both = docs.select("doc_id", "text").join(starts, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = separator_table(WHITE_SPACE)
        for batch in batches:
            total, removed, kept = [], [], []
            texts, places = batch.column(1), batch.column(2)
            for start, stop in chunks(texts):
                words = split_words(texts[start:stop], table)
                data = words.data.tobytes()
                for i in range(stop - start):
                    low, high = words.first[i], words.first[i + 1]
                    covered = np.zeros(high - low + 1, np.int64)
                    if places[start + i].is_valid:
                        at = places[start + i].values.to_numpy()
                        np.add.at(covered, at, 1)
                        np.add.at(covered, np.minimum(at + size, high - low), -1)
                    left = low + np.flatnonzero(np.cumsum(covered[:-1]) == 0)
                    total.append(high - low)
                    removed.append(high - low - len(left))
                    kept.append(b" ".join([data[a:b] for a, b in zip(
                        words.starts[left].tolist(), words.ends[left].tolist())]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return both.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeated passages took and a digest of the text left."""
    cut = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
