"""The signature-tree join against a brute-force comparison of all pairs."""

import random

import pytest

from varejo.llm import near_duplicates as nd


def brute_force(rows, size, percent):
    sets = {}
    for doc, text in rows:
        words = (text or "").split()
        words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
        grams = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
        sets[doc] = grams or ({tuple(words)} if words else set())
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    x, y = sorted((group[a], group[b]))
                    group = {d: x if g == y else g for d, g in group.items()}
    return {(doc, len(sets[doc]), group[doc]) for doc in sets}


def edited(rng, words, rate):
    return [rng.choice("abcdefgh") * 3 if rng.random() < rate else w for w in words]


def corpus(copies):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([3, 6, 9, 30, 80, 300]))
        for _ in range(rng.choice([1, 2, 8])):
            rows.append(" ".join(edited(rng, base, rng.choice([0, 0.005, 0.02, 0.05]))))
    base = rng.choices(vocabulary, k=120)
    rows += [" ".join(edited(rng, base, rng.choice([0.004, 0.01, 0.03]))) for _ in range(copies)]
    rows += ["", None, " \n\t ", "one", "ONE", "one two", rows[0].upper(), "É", "é", rows[0] + " extra"]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize(("size", "percent", "copies"), [(4, 85, 40), (5, 80, 120)])
def test_equals_brute_force(spark, monkeypatch, size, percent, copies):
    monkeypatch.setattr(nd, "PART_DOCS", 25)
    rows = corpus(copies)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {tuple(r) for r in nd.near_duplicates(docs, size, percent).collect()}
    assert found == brute_force(rows, size, percent)


def test_odd_tables(spark):
    schema = "doc_id long, text string, component_id string, block int, part string"
    assert nd.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f", "x", 1, "y"), (1, "a b c d e f", None, None, None), (None, "a b c d e f", "", 0, "")]
    found = nd.near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 2, 1), (1, 2, 1), (None, 2, None)]
