"""Draw the documents that look most like a target text collection, by importance resampling.

Every run of words falls into one of a fixed number of buckets. A bucket's gain says how much more often the
target uses it than the corpus does; a document's weight is the mean gain of its runs. Gumbel noise from a
hash of the doc_id turns "the highest scores" into a weighted draw without replacement.

The draw needs exact ranks over the whole corpus. They come from sorting by regular sampling: every
partition sorts its rows and hands in every so-manieth one, these samples give the borders of segments, each
segment is sorted on its own, and the counts of the segments before it complete its ranks. Segments
behind the last drawn row are never moved.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwright.llm.tables import read_table
from orderwright.llm.terms import terms
from orderwright.session import save_step

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
MOST_SAMPLES = 100_000  # besides one for each partition; they only set how even the segments are


def _runs(words: list[bytes], longest: int) -> np.ndarray:
    """CRC-32 of every run of 1 to ``longest`` words, joined by a space."""
    runs = (map(b" ".join, zip(*(words[i:] for i in range(n)))) for n in range(2, longest + 1))
    return np.fromiter(map(zlib.crc32, chain(words, *runs)), np.uint32)


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> list[int]:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for text in (t for batch in batches for t in _texts(batch)):
            total += np.bincount(_runs(terms(text), longest) % buckets, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counts = [0] * buckets
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():  # at most one row per bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed share in the target to that in the corpus."""
    all_corpus, all_target = sum(corpus) + len(corpus), sum(target) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus, target)], np.int64)


def _noise(doc_id: int, seed: int) -> int:
    """Gumbel noise in thousandths, the same for a doc_id in every run with this seed."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def score_documents(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS,
                    seed: int = SEED) -> DataFrame:
    """Per row of docs: doc_id, n_words, n_features (its runs of words), weight and score."""
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), _texts(batch)):
                words = terms(text)
                own = gains[_runs(words, longest) % buckets]
                weight = int(own.sum()) // max(len(own), 1)
                rows.append((doc_id, len(words), len(own), weight,
                             None if doc_id is None else weight + _noise(doc_id, seed)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long, score long")


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    """Order by descending score, then doc_id: complex numbers compare by real part first."""
    score, doc_id = (batch.column(c).to_numpy() for c in ("score", "doc_id"))
    return -score.astype(float) + 1j * doc_id


def segment_borders(rows: DataFrame, count: int, segments: int) -> np.ndarray:
    """Borders of about equal segments, from regular samples of every partition's sorted rows."""
    step = max(1, count // MOST_SAMPLES)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = step // 2
        for batch in batches:
            keys = _keys(batch)[skip::step]
            skip = (skip - len(batch)) % step if skip < len(batch) else skip - len(batch)
            yield pa.RecordBatch.from_arrays([pa.array(keys.real), pa.array(keys.imag)], ["a", "b"])

    run = rows.select("score", "doc_id").sortWithinPartitions(F.desc("score"), "doc_id")
    samples = np.sort([r.a + 1j * r.b for r in run.mapInArrow(sample, "a double, b double").collect()])
    return samples[np.arange(1, segments) * len(samples) // segments] if len(samples) else samples


def rank_highest(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add rank: 1, 2, 3... for the highest scores, ties to the smaller doc_id; null for rows not drawn.

    Drawn are ``percent`` of the rows with an id and at least ``least_words`` words, rounded down.
    """
    spark = scored.sparkSession
    scored = save_step(scored, "scored-documents")
    fit = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    count = scored.filter(fit).count()
    drawn = percent * count // 100
    borders = segment_borders(scored.filter(fit), count, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = np.searchsorted(borders, _keys(batch), "right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment)], [*batch.schema.names, "segment"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in scored.schema)
    dealt = scored.filter(fit).mapInArrow(deal, f"{fields}, segment int")
    before, first = 0, []  # rows before each segment that holds drawn rows
    for row in sorted(dealt.groupBy("segment").count().collect()):
        if before < drawn:
            first.append((row.segment, before))
        before += row["count"]
    last = first[-1][0] if first else -1
    nth = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), "doc_id"))
    rank = F.col("before") + nth
    ranked = (dealt.filter(F.col("segment") <= last)
              .join(F.broadcast(spark.createDataFrame(first, "segment int, before long")), "segment")
              .withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))))
    unranked = [dealt.filter(F.col("segment") > last), scored.filter(~fit)]
    columns = [*scored.columns, "rank"]
    out = ranked.select(columns)
    for rest in unranked:
        out = out.unionByName(rest.withColumn("rank", F.lit(None).cast("long")).select(columns))
    return out


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             longest: int = 1, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Every row of docs as doc_id, n_words, n_features, weight, score and rank (null where not drawn).

    A null or empty text has no words and weight 0. Rows without a doc_id have no score and are never
    drawn. Repeated rows are drawn one by one. Without any target text, all gains come from the corpus alone.
    """
    return rank_highest(score_documents(docs, target, longest, buckets, seed), percent, least_words)


def drawn_documents(docs: DataFrame, resampled: DataFrame) -> DataFrame:
    """The drawn documents themselves, with all their columns."""
    return docs.join(resampled.filter("rank is not null").select("doc_id"), "doc_id", "left_semi")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents by their likeness to the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
