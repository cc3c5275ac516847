import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from orderwright.llm.packing import (WordTokenizer, least_sequences, pack_documents, pack_pieces,
                                     plan_sequences, token_pieces, token_sequences)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def smallest(pieces, capacity):
    """Fewest sequences by trying every assignment."""
    best = [len(pieces)]

    def place(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(pieces):
            best[0] = len(rooms)
            return
        for k in range(len(rooms)):
            if rooms[k] >= pieces[i]:
                place(i + 1, rooms[:k] + [rooms[k] - pieces[i]] + rooms[k + 1:])
        place(i + 1, rooms + [capacity - pieces[i]])

    place(0, [])
    return best[0]


def test_plan_is_optimal_on_small_cases():
    pick = random.Random(5)
    for _ in range(150):
        pieces = sorted((pick.randint(1, 20) for _ in range(pick.randint(0, 9))), reverse=True)
        counts = np.bincount(pieces, minlength=21) if pieces else np.zeros(21, int)
        plan = plan_sequences(counts, 20)
        used = np.zeros(21, int)
        for filling, times in plan:
            assert sum(s * n for s, n in filling.items()) <= 20
            for s, n in filling.items():
                used[s] += n * times
        assert (used == counts).all()
        assert least_sequences(counts, 20) <= smallest(pieces, 20) == sum(n for _, n in plan)


def test_words_encode_like_whole_texts(tokenizer):
    encode = WordTokenizer(tokenizer)
    texts = ["", "Hello, WORLD's  end\n\tcafé. É ǰ J̌ İstanbul ΣΑΣ a b 12 x\x1cy 0 ½",
             "they'll a.b.c ... <|endoftext|> ﬁ   日本語 ß. É, ABC."]
    for text, ids in zip(texts, encode(texts)):
        assert ids.tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_is_placed_once(spark, tokenizer):
    pick = random.Random(1)
    rows = [(0, None), (1, ""), (1, ""), (None, "no id")]
    rows += [(i, " ".join(pick.choices(["tree", "Lake.", "é"], k=pick.choice([3, 3, 40, 300])))) for i in range(2, 80)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, length int")
    packed = pack_pieces(token_pieces(docs.repartition(4), tokenizer, 64, with_ids=True), 64)
    texts, sequences = defaultdict(list), defaultdict(list)
    pieces = packed.collect()
    for p in pieces:
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        texts[p.doc_id].append((p.start, p.ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    encode = WordTokenizer(tokenizer)
    for doc_id, text in rows:
        if doc_id != 1:
            ids = [i for _, part in sorted(texts[doc_id]) for i in part]
            assert ids == next(encode([text or ""])).tolist() + [0]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    whole = token_sequences(packed).collect()
    assert sum(len(s.ids) for s in whole) == sum(p.length for p in pieces)
    assert len(whole) == len(sequences)


def test_empty_table(spark, tokenizer):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0
