"""Collocations against direct counts."""

import random
import re
from collections import Counter

import pytest

from varejo.llm import phrases as ph

SCHEMA = "doc_id long, text string, lang string, word string, hash int, n int"


def brute_force(rows, least, top):
    f, n = Counter(), Counter()
    for _, text, lang, *_ in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *words), a in f.items():
        if len(words) > 1 and a >= least:
            cuts = [(1000 * a * n[lang] // (l * r), k, l, r) for k in range(1, len(words))
                    for l, r in [(f[lang, *words[:k]], f[lang, *words[k:]])]]
            found[lang, *words] = (a, *min(cuts))
    inside = {}
    for (lang, *words), (a, *_) in found.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                key = (lang, *words[i:i + k])
                inside[key] = max(inside.get(key, 0), a)
    ranked, places = [], Counter()
    kept = [(lang, score, a, " ".join(words), l, r) for (lang, *words), (a, score, _, l, r) in found.items()
            if inside.get((lang, *words), 0) < a]
    for lang, score, a, phrase, l, r in sorted(kept, key=lambda x: (x[0], -x[1], -x[2], x[3].encode())):
        places[lang] += 1
        if places[lang] <= top:
            ranked.append((lang, places[lang], phrase, a, l, r, n[lang], score))
    return ranked


def corpus():
    rng = random.Random(8)
    vocabulary = ["the", "The", "of", "é", "É", "a-b", "🙂", "x", "y\x00"] + [f"w{i}" for i in range(30)]
    fixed = ["in spite of the", "x x", "New York", "as well as the one"]
    rows = [(1, None, "en"), (2, "", None), (3, "x " * 400, "en"), (3, "x " * 400, "en"), (None, "a b", "de"), (5, " . ", "")]
    for i in range(150):
        parts = [rng.choice(vocabulary) if rng.random() < 0.8 else rng.choice(fixed) for _ in range(rng.randrange(80))]
        text = "".join(p + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", "\x0b", ", "]) for p in parts)
        rows.append((i, text, rng.choice(["en", "en", "de", None])))
    return [(*r, "clash", 1, 2) for r in rows]


@pytest.mark.parametrize(("chunk", "least", "top"), [(500, 8, 50), (2_000_000, 3, 1000)])
def test_equals_direct_counts(spark, monkeypatch, chunk, least, top):
    monkeypatch.setattr(ph, "CHUNK_WORDS", chunk)
    rows = corpus()
    found = ph.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least, top)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(rows, least, top))


def test_scores_beyond_64_bits(spark):
    a, n, l, r = 3_000_000_000_000, 5_000_000_000_000, 7_000_000_000, 3_000_000_000_001
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long")
    assert row.selectExpr(ph.SCORE).first()[0] == 1000 * a * n // (l * r)


def test_no_documents(spark):
    assert ph.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
