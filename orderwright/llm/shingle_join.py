"""Link documents whose sets of word shingles have a Jaccard similarity of at least 3/4.

Two linked sets differ in at most a seventh of their summed sizes, H shingles. Hashing every
shingle into one of H + 1 segments therefore leaves at least one segment equal in both sets.
The number of segments depends on a size band, so both sides of a pair agree on it: every
set is indexed for its own band and for the next one. Equal segments give the candidates.
Most candidates merely share a passage. A sketch of each set, at least two parity bits for each
shingle, shows a least number of different shingles and rules these out before any text is read; the
others are compared exactly on their texts.

Which segments a set indexes follows from their cost in rows. Small sets index all segments
and, for each, its one-deletion neighbourhood, which also covers segments that came out empty.
Sets with over FULL_INDEX segments index the first MAX_SEGMENTS, without those that hold a single
shingle, which any shared phrase makes equal. A pair right at the threshold agrees on each with a
chance of over 0.3, so it is missed with a chance of at most six in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwright.llm.groups import linked_in_groups
from orderwright.llm.tables import read_table
from orderwright.llm.words import WHITE_SPACE, chunks, mix, separator_table, split_words
from orderwright.session import save_step

SHINGLE_WORDS = 5
FULL_INDEX = 32  # bands with at most so many segments index all of them
MAX_SEGMENTS = 48
DELETION_SEGMENTS = 16  # bands with at most so many segments also index one-deletion neighbours
SMALL_GROUP = 8  # groups of equal segments up to this size are compared pair by pair


def _bands(largest: int = 1 << 40) -> tuple[np.ndarray, np.ndarray]:
    """Smallest size and number of segments of each band; a set's partners of its own size or
    more lie in its band or the next."""
    low = [1]
    while low[-1] < largest:
        low.append(max(low[-1] + 1, -(-4 * low[-1] // 3)))
    low = np.array(low)
    return low[:-1], 2 * (low[1:] - 1) // 7 + 1


_LOW, _SEGMENTS = _bands()


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text: bounds (one more than texts) and sorted hashes.

    Words are split at white space and A-Z count as a-z. A text of fewer than ``size`` words
    has one shingle, its whole sequence of words; one without words has none.
    """
    words = split_words(texts, separator_table(WHITE_SPACE), lower=True)
    hashes = words.hashes()
    at, values = words.runs(hashes, size)
    doc = np.searchsorted(words.first, at, "right") - 1
    count = np.diff(words.first)
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        if len(short):
            starts, runs = words.runs(hashes, n)
            doc = np.concatenate([doc, short])
            values = np.concatenate([values, runs[np.searchsorted(starts, words.first[short])]])
    order = np.lexsort((values, doc))
    doc, values = doc[order], values[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (values[1:] != values[:-1])
    doc, values = doc[new], values[new]
    return np.searchsorted(doc, np.arange(len(texts) + 1)), values


def segment_signatures(bounds: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the indexed segments of every set: owning set and signature."""
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    band = np.maximum(np.searchsorted(_LOW, size, "right") - 1, 0)
    owners, signatures = [], []
    for ahead in (0, 1):
        scheme = band + ahead
        reaches = 4 * size >= 3 * _LOW[scheme]  # a partner can lie in that band
        of = scheme[owner]
        segment = mix(values + mix(of.astype(np.uint64))) % _SEGMENTS[of].astype(np.uint64)
        keep = np.flatnonzero((segment < MAX_SEGMENTS) & reaches[owner])
        key = owner[keep] * MAX_SEGMENTS + segment[keep].astype(np.int64)
        order = np.argsort(key, kind="stable")
        keep, key = keep[order], key[order]
        if not len(keep):
            continue
        token = mix(values[keep] ^ np.uint64(0x5851F42D4C957F2D))
        start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        total = np.add.reduceat(token, start)
        length = np.diff(np.r_[start, len(key)])
        says = (length > 1) | (_SEGMENTS[of[keep][start]] <= FULL_INDEX)
        salt = mix((of[keep] * MAX_SEGMENTS).astype(np.uint64) + segment[keep])
        owners.append(owner[keep][start][says])
        signatures.append(mix(total + salt[start])[says])
        less = np.repeat(total, length) - token
        fewer = (np.repeat(length, length) > 1) & (_SEGMENTS[of[keep]] <= DELETION_SEGMENTS)
        owners.append(owner[keep][fewer])
        signatures.append(mix(less + salt)[fewer])
    if not owners:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    owner, signature = np.concatenate(owners), np.concatenate(signatures)
    order = np.lexsort((signature, owner))
    owner, signature = owner[order], signature[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (signature[1:] != signature[:-1])]
    return owner[new], signature[new]


def parity_sketches(bounds: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """A bit array for each set, two to four times its size, that says whether each bit got an odd number of shingles.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    size = np.diff(bounds)
    longs = 1 << np.ceil(np.log2(np.maximum(size / 32, 1))).astype(np.int64)
    first = np.r_[0, np.cumsum(longs)]
    at = mix(values ^ np.uint64(0x2545F4914F6CDD1D)) & np.repeat(64 * longs - 1, size).astype(np.uint64)
    odd = np.bincount(at.astype(np.int64) + np.repeat(64 * first[:-1], size), minlength=64 * first[-1]) & 1
    bits = np.packbits(odd.astype(bool), bitorder="little").view(np.int64)
    return pa.ListArray.from_arrays(first.astype(np.int32), pa.array(bits))


def _may_be_linked(a: Column, b: Column) -> Column:
    """False where sizes or sketches rule out a link of two sets, each a struct of size and sketch."""
    longs = F.least(F.size(a.sketch), F.size(b.sketch))

    def halved(x: Column) -> Column:  # sizes in reach of each other differ by one power of two at most
        both = F.zip_with(F.slice(x, F.lit(1), longs), F.slice(x, longs + 1, longs), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(x) > longs, both).otherwise(x)

    bits = F.zip_with(halved(a.sketch), halved(b.sketch), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return (4 * a["size"] >= 3 * b["size"]) & (4 * b["size"] >= 3 * a["size"]) & (7 * differ <= a["size"] + b["size"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: size of its set, two order-free hashes of the set, its signatures and sketch."""
    for batch in batches:
        texts = batch.column(1)
        for start, stop in chunks(texts):
            bounds, values = shingle_sets(texts[start:stop])
            sums = [np.r_[np.uint64(0), np.cumsum(mix(values ^ np.uint64(lane)))] for lane in (1, 2)]
            keys = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
            owner, signature = segment_signatures(bounds, values)
            offsets = np.searchsorted(owner, np.arange(stop - start + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[start:stop], pa.array(np.diff(bounds)), *map(pa.array, keys),
                 pa.ListArray.from_arrays(offsets, pa.array(signature.view(np.int64))), parity_sketches(bounds, values)],
                ["doc_id", "n_shingles", "key1", "key2", "signatures", "sketch"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b, text_a, text_b) that are linked."""
    for batch in batches:
        sets = []
        for column in (batch.column(2), batch.column(3)):
            sets.append([values[bounds[i]:bounds[i + 1]] for start, stop in chunks(column)
                         for bounds, values in [shingle_sets(column[start:stop])]
                         for i in range(stop - start)])
        shared = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)], int)
        total = np.array([len(x) + len(y) for x, y in zip(*sets)], int) - shared
        yield pa.RecordBatch.from_arrays(
            [batch.column(i).filter(pa.array(100 * shared >= 75 * total)) for i in (0, 1)], ["a", "b"])


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_similar, "a long, b long")


def _leaders(index: DataFrame) -> DataFrame:
    """The member of each group that shares most segments overall."""
    return index.groupBy("signature").agg(F.max(F.struct(
        "popularity", F.negative("doc_id").alias("rank"), "doc_id", "about")).alias("top"))


def _leader_pairs(seekers: DataFrame, leaders: DataFrame) -> DataFrame:
    """Pair members with the leaders of their groups, where a link is possible."""
    return (seekers.join(leaders, "signature")
            .where((F.col("doc_id") != F.col("top.doc_id")) & _may_be_linked(F.col("about"), F.col("top.about")))
            .select(F.least("doc_id", "top.doc_id").alias("a"), F.greatest("doc_id", "top.doc_id").alias("b")))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Put every document in the component of documents it is linked with.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links, for
    each row of docs. Null, empty and blank texts have no shingles and stay alone; a null doc_id
    links with nothing and keeps a null component. Rows that share a doc_id are taken as one
    document when they share a text. Other columns of docs are ignored.

    Equal sets are merged first, so thousands of copies count as one document from then on. In
    a group of equal segments that is still large, each document first meets the most shared member
    of its largest group, which joins most of a family of copies. Then groups that still hold several
    components are searched until each has one, or all its members have met.
    """
    docs = docs.select("doc_id", "text")
    sets = save_step(docs.mapInArrow(
        _index, "doc_id long, n_shingles long, key1 long, key2 long, signatures array<long>, sketch array<long>"),
        "shingle-sets")
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    same = ["key1", "key2", "n_shingles"]
    first = filled.groupBy(*same).agg(F.min("doc_id").alias("first"))
    member = save_step(filled.select("doc_id", *same).join(first, same).select("doc_id", "first"),
                       "equal-sets")
    index = (filled.join(member.where("doc_id = first").select("doc_id").distinct(), "doc_id")
             .select("doc_id", F.explode("signatures").alias("signature")))
    groups = index.groupBy("signature").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    index = save_step(index.join(groups, "signature"), "shared-segments")
    popularity = index.groupBy("doc_id").agg(F.sum("members").alias("popularity"))
    about = filled.groupBy("doc_id").agg(F.first(F.struct(F.col("n_shingles").alias("size"), "sketch")).alias("about"))
    index = save_step(index.join(popularity.join(about, "doc_id"), "doc_id"), "described-segments")
    texts = save_step(docs.join(popularity.select("doc_id"), "doc_id", "left_semi"), "candidate-texts")
    large = index.where(F.col("members") > SMALL_GROUP)
    small = index.where(F.col("members") <= SMALL_GROUP).select("signature", "doc_id", "about")
    other = small.select("signature", F.col("doc_id").alias("b"), F.col("about").alias("about_b"))
    pairs = (small.join(other, "signature")
             .where((F.col("doc_id") < F.col("b")) & _may_be_linked(F.col("about"), F.col("about_b")))
             .select(F.col("doc_id").alias("a"), "b"))
    largest = large.groupBy("doc_id").agg(
        F.max_by("signature", F.struct("members", "signature")).alias("signature"), F.first("about").alias("about"))
    pairs = save_step(pairs.unionByName(_leader_pairs(largest, _leaders(large))).distinct(), "candidate-pairs")
    links = save_step(_links(pairs, texts), "links")
    members = large.select(F.col("signature").alias("group"), F.col("doc_id").alias("node"), "about")
    component = linked_in_groups(members, links, _may_be_linked, lambda pairs: _links(pairs, texts), growth=256)
    found = (member.join(component.withColumnRenamed("node", "first"), "first", "left")
             .select("doc_id", F.coalesce("component", "first").alias("component_id")).distinct())
    return (sets.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of docs that are the first of their component of linked documents."""
    first = similar_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shingle-set size and near-duplicate component of every document."""
    return similar_documents(read_table(spark, data_dir, "documents"))
