import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderwright.llm import token_files
from orderwright.llm.token_files import WaveletMatrix, find_token, read_tokens, token_digests, write_token_files


@pytest.mark.parametrize("length, most", [(0, 1), (1, 1), (3, 70_000), (1000, 2), (5000, 900)])
def test_wavelet_matrix_answers_like_the_plain_array(monkeypatch, length, most):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 16)
    values = np.random.default_rng(length).integers(0, most, length).astype(np.uint32)
    packed = WaveletMatrix(WaveletMatrix.pack(values))
    assert len(packed) == length and packed.values().tolist() == values.tolist()
    for at in {0, length // 3, length - 1} if length else ():
        assert packed[at] == values[at]
    for value in {*values[:5].tolist(), 0, most, 1 << 20}:
        for start, end in [(0, length), (length // 4, length // 2), (length, length)]:
            places = start + np.flatnonzero(values[start:end] == value)
            assert packed.count(value, start, end) == len(places)
            assert packed.find(value, start, end).tolist() == places.tolist()
    with pytest.raises(IndexError):
        packed[length]


def test_files_hold_every_document_in_order(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pick = random.Random(3)
    rows = [(None, "no id"), (3, None), (4, ""), (5, "twice"), (5, "twice"), (6, "Tree é " * 4000), (-7, "日本 x")]
    rows += [(i, " ".join(pick.choices(["tree", "Lake.", "é", "12"], k=pick.randrange(40)))) for i in range(10, 90)]
    docs = spark.createDataFrame([(*r, 1) for r in pick.sample(rows, len(rows))],
                                 "doc_id long, text string, start int").repartition(3)
    files = write_token_files(docs, path, f"{tmp_path}/files", shard_tokens=200)
    assert files.count() > 5

    encode = Tokenizer.from_file(path).encode
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, ids))
        start += len(ids)
    token = encode("tree", add_special_tokens=False).ids[0]
    places = [(d, i) for d, _, ids in expected for i, t in enumerate(ids) if t == token]

    def key(row):
        return row[1]

    assert sorted(((r.doc_id, r.start, r.ids) for r in read_tokens(files).collect()), key=key) == expected
    digests = sorted(map(tuple, token_digests(files).collect()), key=key)
    assert digests == [(d, s, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for d, s, ids in expected]
    found = sorted(((r.doc_id, r.place) for r in find_token(files, token).collect()), key=str)
    assert found == sorted(places, key=str)


def test_empty_table(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, f"{tmp_path}/none")
    assert token_digests(files).count() == 0 == find_token(files, 5).count()
