"""Text measures and licence spans against direct computations."""

import random
import re

import pytest

from varejo.llm import licenses, quality_rules


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_measures_and_verdict(spark):
    rng = random.Random(4)
    parts = ["a", "b", "c", "é🙂", "#", "|x|", "\n", " ", "\t", "\x0b", "word", " "]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", ""]) for _ in range(rng.randrange(60))) for _ in range(400)]
    good = " ".join(f"plain{i % 97} words{i} here" for i in range(60))
    texts += [None, "", "x " * 5000, good, good.upper(), good.replace(" ", " | "), good + "!" * 200]
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, kept string, n_words int")
    rows = quality_rules.with_verdict(docs).collect()
    for r in rows:
        found = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert found == measures(r["text"]), repr(r["text"])[:300]
    assert [r["doc_id"] for r in rows if r["kept"]] == [texts.index(good)]
    assert quality_rules.with_verdict(docs.limit(0)).count() == 0


def test_long_text_with_nearly_equal_hashes(spark):
    """The hashes of "a2663726 b c" and "a11670875 b c" share their first 44 bits."""
    text = "concat_ws(' ', transform(sequence(1, 530000), i -> cast(i as string)), 'a2663726 b c x a11670875 b c') as text"
    measured = quality_rules.with_text_measures(spark.range(1).selectExpr(text))
    assert measured.select("n_words", "n_repeat_words").first()[:] == (530_007, 0)


def test_licenses(spark):
    apache, grant = licenses.NOTICES["Apache-2.0"], licenses.NOTICES["MIT grant"]
    changed = grant.replace("free of charge,", "free,").replace("merge, publish,", "merge and then publish,")
    filler = "é🙂 some other words " * 20
    texts = [apache, filler + apache + ". " + filler + apache.upper(), f"{filler}\n{changed}\n{filler}", filler,
             "Licensed under the stars", "", None, " \n " + licenses.NOTICES["GPL-3.0"]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    rows = sorted(map(tuple, licenses.license_spans(docs.coalesce(1)).collect()))
    assert [(r[0], r[1]) for r in rows] == [(0, "Apache-2.0"), (1, "Apache-2.0"), (1, "Apache-2.0"), (2, "MIT grant"),
                                            (7, "GPL-3.0")]
    found = [texts[r[0]][r[4]:r[5]] for r in rows]
    assert [found[0], found[2], found[3], found[4]] == [apache, apache.upper(), changed, licenses.NOTICES["GPL-3.0"]]
    assert rows[0][2] == 1.0 and 0.8 < rows[3][2] < 1.0


def test_every_standard_notice_is_found(spark):
    texts = ["Some words.\n" + text + "\nOther words." for text in licenses.NOTICES.values()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["license"]): r["coverage"] for r in licenses.license_spans(docs).collect()}
    assert {name for i, name in enumerate(licenses.NOTICES) if found.get((i, name)) != 1.0} == set()


def test_whole_licences_in_comments(spark):
    names = ["Apache-2.0 text", "BSD-2-Clause text", "BSD-3-Clause text", "GPL-3.0 text", "ISC text"]
    texts = ["int x;\n" + "\n".join(f" * rem {line}" for line in licenses.NOTICES[n].splitlines()) for n in names]
    texts += ["Copyright 2020. All Rights Reserved", "All rights were reserved.", "Released under the Moon License.",
              "Available under the BSD license", "# Licensed under CC BY-NC-SA 3.0"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted((r["doc_id"], r["license"]) for r in licenses.license_spans(docs).collect())
    assert rows == [*enumerate(names), (5, "All rights reserved"), (8, "BSD name"), (9, "CC-BY-NC-SA-3.0")]


def test_the_cascade_keeps_what_the_verdict_keeps(spark, documents_of_all_kinds):
    docs = documents_of_all_kinds
    judged = quality_rules.with_verdict(docs)
    want = {r["doc_id"] for r in judged.select("doc_id", "kept").collect() if r["kept"]}
    assert {r["doc_id"] for r in judged.where("kept").collect()} == want == {0}
    kept = quality_rules.kept_documents(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == want
    assert quality_rules.kept_documents(docs, rules=()).count() == docs.count()
    assert quality_rules.kept_documents(docs.limit(0)).count() == 0


@pytest.fixture
def documents_of_all_kinds(spark):
    """One good text and one for each rule that rejects it."""
    words = [f"word{n}" for n in range(60)]
    texts = [" ".join(words), "", None, "too short", " ".join(["same words again"] * 30), " ".join(words) + " #$%" * 10,
             "\n".join(words[:40] + ["one line"] * 30), " ".join("x" * 20 + w for w in words), " ".join(words).upper(),
             " ".join(w + "!" for w in words)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
