"""Repeated passages against a direct comparison of all windows."""

import random

import pytest

from varejo.llm import substrings


def brute_force(rows, size):
    first, words = {}, {doc: (text or "").encode().split() for doc, text in rows}
    for doc in sorted(words):
        for i in range(len(words[doc]) - size + 1):
            first.setdefault(tuple(words[doc][i:i + size]), doc)
    out = set()
    for doc, own in words.items():
        gone = set()
        for i in range(len(own) - size + 1):
            if first[tuple(own[i:i + size])] < doc:
                gone.update(range(i, i + size))
        out.add((doc, len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode()))
    return out


@pytest.mark.parametrize("size", [5, 12, 50])
def test_equals_brute_force(spark, size):
    rng = random.Random(size)
    vocabulary = ["é", "And", "and", "x y", *(f"w{i}" for i in range(60))]
    passages = [rng.choices(vocabulary, k=rng.choice([size - 1, size, size + 1, 3 * size])) for _ in range(8)]
    texts = []
    for _ in range(120):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choice(passages) if rng.random() < 0.6 else rng.choices(vocabulary, k=rng.randrange(2 * size))
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    texts += ["", None, "a " * 400, "a " * 300, texts[0], texts[1]]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(d, t, "x", None, 1) for d, t in rows],
                                 "doc_id long, text string, row string, n_words string, start int").repartition(5)
    found = substrings.without_repeats(docs, size)
    assert found.columns == ["doc_id", "text", "row", "start", "n_words", "n_removed", "kept_text"]
    assert {(r[0], *r[4:]) for r in found.collect()} == brute_force(rows, size)


def test_odd_rows(spark):
    text = "a b c d e f"
    rows = [(1, text), (1, text), (1, "x " + text), (2, text), (None, text), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r["doc_id"]), r["n_removed"]) for r in substrings.without_repeats(docs, 4).collect())
    assert found == [("1", 0), ("1", 0), ("1", 0), ("2", 6), ("None", 0), ("None", 0)]
    assert substrings.without_repeats(docs.limit(0), 4).count() == 0
