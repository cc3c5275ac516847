"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the lengths of the pieces matter for packing, and there are at most ``capacity`` different
ones. So the plan is made for a histogram of lengths, which stays small at any corpus size: each
step of the plan says how one kind of sequence is filled and how often. Spark tokenizes, counts
and numbers the pieces of each length, and looks every piece up in the plan.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwright.llm.tables import read_table
from orderwright.session import save_step

CAPACITY = 2048
SEARCH_STEPS = 1_000  # fillings tried before the best plan so far is taken
CACHED_WORDS = 1_500_000  # about 300 MB in each Python worker
NUMBERING_BUCKETS = 256
TEXTS_AT_ONCE = 256
_PLAIN = re.compile("([a-zß-öø-ÿ]+)([.,]?)")


# --- planning -----------------------------------------------------------------------------

Step = tuple[dict[int, int], int]  # how many pieces of each length one sequence holds; sequences


def least_sequences(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences needed (Martello and Toth's L2 over the histogram)."""
    sizes = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * sizes)
    best = -(-int(total[-1]) // capacity)
    for small in range(capacity // 2 + 1):
        large = int(number[-1] - number[capacity - small])  # nothing of size >= small fits beside
        half = capacity // 2
        middle = int(number[capacity - small] - number[half])
        room = middle * capacity - int(total[capacity - small] - total[half])
        rest = int(total[half] - (total[small - 1] if small else 0))
        best = max(best, large + middle + max(0, -(-(rest - room) // capacity)))
    return best


def _best_fit(counts: np.ndarray, capacity: int) -> list[Step]:
    """Best-fit decreasing: fill up around the largest piece with the largest that fits."""
    counts, plan = counts.copy(), []
    while True:
        left = np.flatnonzero(counts)
        if not len(left):
            return plan
        filling, room = {}, capacity
        while room and len(left := left[left <= room]):
            size = int(left[-1])
            n = min(int(counts[size]), room // size)
            filling[size] = n
            room -= n * size
            left = left[:-1]
        times = min(int(counts[s]) // n for s, n in filling.items())
        for s, n in filling.items():
            counts[s] -= n * times
        plan.append((filling, times))


def _completions(counts: np.ndarray, room: int, waste: int, limit: int) -> list[dict[int, int]]:
    """Undominated fillings of ``room`` that leave at most ``waste`` of it, fullest first.

    A filling is dominated when a piece that is left over could take the place of a smaller one
    and still fit, or could be added; the other filling is then never worse.
    """
    found: list[tuple[int, dict[int, int]]] = []
    sizes = [int(s) for s in np.flatnonzero(counts[:room + 1])[::-1]]

    def undominated(filling: dict[int, int], slack: int) -> bool:
        if any(counts[s] > filling.get(s, 0) for s in range(1, slack + 1)):
            return False
        return not any(counts[t] > filling.get(t, 0)
                       for s in filling for t in range(s + 1, min(s + slack, len(counts) - 1) + 1))

    stack = [(0, room, {})]
    tried = 0
    while stack and tried < limit * 50 and len(found) < limit:
        at, slack, filling = stack.pop()
        tried += 1
        while at < len(sizes) and sizes[at] > slack:
            at += 1
        if at == len(sizes) or not slack:
            if slack <= waste and undominated(filling, slack):
                found.append((slack, filling))
            continue
        size = sizes[at]
        most = min(int(counts[size]), slack // size)
        for n in range(most + 1):  # popped from most to none
            stack.append((at + 1, slack - n * size, {**filling, size: n} if n else filling))
    return [f for _, f in sorted(found, key=lambda x: x[0])]


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> list[Step]:
    """Fill sequences with ``counts[length]`` pieces of each length, using few sequences.

    Bin completion: take the largest piece left, branch over the undominated ways to fill up its
    sequence, and apply each as often as the counts allow. A branch ends once the space it wasted
    rules out beating the incumbent. Incumbents are best-fit packings of what a branch has left. The
    search ends when an incumbent meets the lower bound, or after ``steps`` fillings.
    """
    counts = np.asarray(counts, np.int64)
    total = int((counts * np.arange(len(counts))).sum())
    target = least_sequences(counts, capacity)
    best = _best_fit(counts, capacity)
    used = sum(n for _, n in best)
    stack = [(counts, [], 0, 0)]
    while stack and used > target and steps > 0:
        left, plan, sequences, wasted = stack.pop()
        steps -= 1
        rest = _best_fit(left, capacity) if len(plan) % 8 == 0 else None
        if rest is not None and sequences + sum(n for _, n in rest) < used:
            best, used = plan + rest, sequences + sum(n for _, n in rest)
        sizes = np.flatnonzero(left)
        if not len(sizes):
            if sequences < used:
                best, used = plan, sequences
            continue
        largest = int(sizes[-1])
        left = left.copy()
        left[largest] -= 1
        allowed = (used - 1) * capacity - total - wasted  # waste that still beats the incumbent
        options = _completions(left, capacity - largest, allowed, 4) if allowed >= 0 else []
        left[largest] += 1
        for filling in reversed(options):
            filling = {**filling, largest: filling.get(largest, 0) + 1}
            times = min(int(left[s]) // n for s, n in filling.items())
            slack = capacity - sum(s * n for s, n in filling.items())
            times = min(times, allowed // slack) if slack else times
            after = left.copy()
            for s, n in filling.items():
                after[s] -= n * times
            stack.append((after, [*plan, (filling, times)], sequences + times, wasted + slack * times))
    return best


def _places(plan: list[Step], capacity: int) -> dict[str, np.ndarray]:
    """The plan by piece: for every length, ranges of piece numbers and where they go."""
    done = np.zeros(capacity + 1, np.int64)
    rows, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for size, n in sorted(filling.items(), reverse=True):
            rows.append((size, done[size], sequence, n, offset))
            done[size] += n * times
            offset += n * size
        sequence += times
    columns = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return dict(zip(("size", "first", "sequence", "each", "offset"), columns))


# --- tokens -------------------------------------------------------------------------------

class WordTokenizer:
    """Token ids of texts, with the ids of each word kept for the next time it occurs.

    For tokenizers that fold case, drop white space and split letters, digits and marks from
    each other, so that the ids of a text are those of its words in a row.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {"": b""}

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self.known) > CACHED_WORDS:
            self.known = {"": b""}
        split = [_fold(t).replace("\n", " ").replace("\t", " ").split(" ") for t in texts]
        self._learn(set().union(*split).difference(self.known))
        for words in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")

    def _learn(self, new: set[str]) -> None:
        """Letters are encoded together with a digit between them; other words one by one."""
        plain = {w: m for w in new if (m := _PLAIN.fullmatch(w))}
        letters = list({m[1] for m in plain.values()}.difference(self.known))
        parts = [letters[i:i + 1000] for i in range(0, len(letters), 1000)]
        (digit,) = self._encode(["0"])[0]
        for part, ids in zip(parts, self._encode([" 0 ".join(p) for p in parts])):
            ends = np.flatnonzero(np.append(ids, digit) == digit)
            data = ids.tobytes()
            start = 0
            for word, end in zip(part, ends.tolist()):
                self.known[word] = data[4 * start:4 * end]
                start = end + 1
        rest = [*new.difference(plain), ".", ","]
        self.known.update((w, ids.tobytes()) for w, ids in zip(rest, self._encode(rest)))
        for word, m in plain.items():
            self.known[word] = self.known[m[1]] + self.known[m[2]]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4")
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _fold(text: str) -> str:
    """Lower case where that cannot change how marks combine; the tokenizer folds the rest."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text.lower()


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0,
                 with_ids: bool = False) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and cut those longer than a sequence.

    Returns doc_id, piece, start, length, ids_crc32 and, if asked for, the ids. A null text counts as
    empty and gives one piece of one token.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer)
        for batch in batches:
            rows = []
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc_id, ids in zip(part.column(0).to_pylist(), encode(texts)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        own = ids[start:start + capacity]
                        rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes()),
                                     *([own.astype(np.int32)] if with_ids else [])))
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
              ("length", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(fields + [("ids", pa.list_(pa.int32()))] * with_ids)
    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


# --- packing ------------------------------------------------------------------------------

def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to ``capacity`` tokens (column length).

    Pieces are saved first, so that numbering and packing see the same rows.
    """
    pieces = save_step(pieces.withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_BUCKETS)).cast("int")), "pieces")
    # Number the pieces of each length: within buckets, after the buckets before. A length
    # that most documents share is spread over all buckets.
    sizes = pieces.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = np.zeros((capacity + 1, NUMBERING_BUCKETS), np.int64)  # bounded, whatever the corpus
    for row in sizes:
        counts[row.length, row.bucket] = row.n
    before = np.cumsum(counts, axis=1) - counts
    places = _places(plan_sequences(counts.sum(axis=1), capacity, steps), capacity)
    shared = pieces.sparkSession.sparkContext.broadcast((before, places))
    nth = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece"))
    numbered = pieces.withColumn("nth", (nth - 1).cast("long"))
    schema = "sequence_id long, offset long"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, plan = shared.value
        by_size = np.searchsorted(plan["size"], np.arange(capacity + 2))
        for batch in batches:
            size, bucket, nth = (batch.column(batch.schema.get_field_index(c)).to_numpy()
                                 for c in ("length", "bucket", "nth"))
            number = nth + before[size, bucket]
            row = np.empty(len(size), np.int64)
            for s in np.unique(size):
                low, high = by_size[s], by_size[s + 1]
                own = size == s
                row[own] = low + np.searchsorted(plan["first"][low:high], number[own], "right") - 1
            sequence, at = np.divmod(number - plan["first"][row], plan["each"][row])
            columns = [batch.column(i) for i in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence + plan["sequence"][row]),
                 pa.array(plan["offset"][row] + at * size)], names + ["sequence_id", "offset"])

    names = [c for c in pieces.columns if c != "bucket"]
    kept = [numbered.columns.index(c) for c in names]
    fields = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in names)
    return numbered.mapInArrow(place, f"{fields}, {schema}")


def token_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids"),
                    F.col("parts.doc_id").alias("doc_ids")))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document goes: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. Each row of docs is packed once, whatever its doc_id or text."""
    return pack_pieces(token_pieces(docs, tokenizer, capacity), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, packed into sequences of at most 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
