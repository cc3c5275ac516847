import random
import re

import pytest

from orderwright.llm.repeated_passages import drop_repeated_passages


def brute_force(rows, size):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i:i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("cells", [64, 1 << 20])
def test_equals_brute_force(spark, cells):
    pick = random.Random(7)
    vocabulary = ["a", "b", "é", "word", "Word", "x y", "longer-word"]
    passage = [pick.choice(vocabulary) for _ in range(15)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "short text"), (4, "a " * 40), (5, "a " * 40)]
    for doc_id in range(6, 90):
        words = [pick.choice(vocabulary) + str(pick.randrange(3)) for _ in range(pick.randrange(60))]
        if pick.random() < 0.5:
            at = pick.randrange(len(words) + 1)
            words[at:at] = passage[pick.randrange(4):]
        rows.append((doc_id, pick.choice([" ", "\n", "  "]).join(words)))
    rows.append((200, "long " * 3000 + "end"))
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, kept string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept)
             for r in drop_repeated_passages(docs.repartition(5), 6, 3, cells).collect()}
    assert found == brute_force(rows, 6)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_passages(docs).count() == 0
