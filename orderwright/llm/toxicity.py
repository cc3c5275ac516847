"""Score documents for toxicity by how well they compress with two dictionaries.

One zstandard dictionary is made of words typical of toxic text, the other of words typical of
ordinary text. A window holds one word between fixed bytes that both dictionaries know, so the two
compressed lengths differ only by what the dictionaries say about the word. Each pair of lengths gets
the evidence it had in labelled documents, and a document is as toxic as its most telling window.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwright.llm.tables import read_table

SAMPLE_DOCS = 1500  # labelled documents of each class that the model is fitted on, at most
SAMPLE_BYTES = 50_000  # longer documents are scored, but not learned from
CACHED_WORDS = 1_000_000

_WORD = re.compile(r"[^\W\d_]+")
_HEAD = b"0123456789QWERTYUIOPASDFGHJKL"
_TAIL = b"~!@#$^&*"  # the compressor looks for no match in a window's last eight bytes
_STEM = 4  # letters of the shortest word beginning that can be typical of a class


def _words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def _different(texts: list[str]) -> list[set[str]]:
    """The words of each text, without texts that mostly repeat earlier ones: copies are no evidence."""
    seen, kept = set(), []
    for text in texts:
        words = _WORD.findall(text.lower())
        runs = set(zip(words, words[1:], words[2:]))
        if len(runs & seen) <= 0.3 * len(runs):
            kept.append(set(words))
        seen |= runs
    return kept


def typical_words(own: list[set[str]], other: list[set[str]]) -> bytes:
    """A dictionary of the words whose beginnings are at least 20 times as common in ``own``."""

    def stems(texts: list[set[str]]) -> Counter:
        return Counter(s for words in texts for s in {w[:n] for w in words for n in range(_STEM, len(w) + 1)})

    here, there = stems(own), stems(other)
    least = max(3, len(own) // 100)
    typical = {s for s, n in here.items()
               if n >= least and n * (len(other) + 1) >= 20 * (there[s] + 1) * len(own)}
    words = Counter(w for text in own for w in text)
    listed = sorted((n, w) for w, n in words.items()
                    if w not in there and any(w[:k] in typical for k in range(_STEM, len(w) + 1)))
    return b" " + b"".join(w.encode() + b" " for _, w in listed[-5000:])  # most frequent last, so nearest


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    evidence: dict[tuple[int, int], float]
    threshold: float

    @classmethod
    def fit(cls, toxic: list[str], ordinary: list[str]) -> ToxicityModel:
        toxic_words, ordinary_words = _different(toxic), _different(ordinary)
        dictionaries = (typical_words(ordinary_words, toxic_words), typical_words(toxic_words, ordinary_words))
        lengths = WindowLengths(*dictionaries)
        seen = [Counter(pair for words in texts for pair in {lengths(w) for w in words})
                for texts in (ordinary_words, toxic_words)]
        evidence = {pair: math.log((seen[1][pair] + 0.5) / (len(toxic_words) + 1))
                    - math.log((seen[0][pair] + 0.5) / (len(ordinary_words) + 1))
                    for pair in seen[0] | seen[1]}
        strongest = lambda words: max((evidence[lengths(w)] for w in words), default=0.0)
        scores = sorted([(strongest(w), 0) for w in ordinary_words] + [(strongest(w), 1) for w in toxic_words])
        # The cut with the fewest errors; among equal ones, in the middle of the widest gap.
        errors, best = len(ordinary_words), (math.inf, 0.0, 10.0)
        for (score, label), (above, _) in zip(scores, scores[1:]):
            errors += 1 if label else -1
            best = min(best, (errors, score - above, (score + above) / 2))
        return cls(*dictionaries, evidence, best[2])


class WindowLengths:
    """Compressed lengths of a word's window with the ordinary and with the toxic dictionary."""

    def __init__(self, *dictionaries: bytes) -> None:
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, chain_log=14, hash_log=15, search_log=4, min_match=3, target_length=32,
            strategy=zstandard.STRATEGY_BTOPT, write_content_size=False, write_dict_id=False)
        self.compress = [zstandard.ZstdCompressor(
            compression_params=settings, dict_data=zstandard.ZstdCompressionDict(
                d + _HEAD, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress for d in dictionaries]

    def __call__(self, word: str) -> tuple[int, int]:
        window = _HEAD + b" " + word.encode() + b" " + _TAIL
        return len(self.compress[0](window)), len(self.compress[1](window))


class _Evidence(dict):
    """Strongest evidence of each token (a word with its marks), worked out once."""

    def __init__(self, model: ToxicityModel) -> None:
        super().__init__()
        self.lengths, self.known = WindowLengths(model.ordinary, model.toxic), model.evidence

    def __missing__(self, token: str) -> float:
        found = max((self.known.get(self.lengths(w), 0.0) for w in _WORD.findall(token)), default=0.0)
        self[token] = found
        return found


@lru_cache(maxsize=1)
def _evidence(ordinary: bytes, toxic: bytes, pairs: frozenset) -> _Evidence:
    return _Evidence(ToxicityModel(ordinary, toxic, dict(pairs), 0.0))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on labelled documents (doc_id, toxic 0 or 1), at most SAMPLE_DOCS of each class.

    Rows with null texts or labels teach nothing. With few toxic examples no word stands out, and every
    document scores low.
    """
    def sample(label: int) -> list[str]:
        chosen = (labels.where(F.col("toxic") == label).select("doc_id").distinct()
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS))
        found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        rows = found.where(F.octet_length("text") <= SAMPLE_BYTES).collect()
        return [r.text for r in sorted(rows, key=lambda r: (r.doc_id, r.text))]

    texts = [sample(1), sample(0)]
    return ToxicityModel.fit(*texts)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1; 0.5 or more means toxic) for every row of docs, from its whole text.

    Null and empty texts hold no evidence and score like an ordinary text without any.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.ordinary, model.toxic, frozenset(model.evidence.items()), model.threshold))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *parts, threshold = shared.value
        evidence = _evidence(*parts)
        for batch in batches:
            scores = []
            for text in batch.column(1):
                if len(evidence) > CACHED_WORDS:
                    evidence.clear()
                tokens = set((text.as_py() or "").lower().split())
                strongest = max(map(evidence.__getitem__, tokens), default=0.0)
                scores.append(1 / (1 + math.exp(threshold - strongest)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the labelled documents is held out from fitting."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
