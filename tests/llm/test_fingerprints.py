"""Prefix hashes against direct comparison of texts."""

import os.path
import random

import pytest

from varejo.llm import fingerprints as fp


def test_spans_and_extensions():
    rng = random.Random(3)
    text = "".join(rng.choices("abé🙂", k=300)) * 2
    prefixes = fp.Prefixes(text)
    for _ in range(300):
        i, j = rng.randrange(600), rng.randrange(600)
        n = rng.randrange(min(600 - i, 600 - j) + 1)
        assert (prefixes.span(i, n) == prefixes.span(j, n)) == (text[i:i + n] == text[j:j + n])
        assert prefixes.common_extension(i, prefixes, j) == len(os.path.commonprefix([text[i:], text[j:]]))


@pytest.mark.parametrize("count", [0, 1, 2, 57])
def test_edited_texts(spark, count):
    rng = random.Random(count)
    rows = [(rng.choice([1, 10**12]) * i, "".join(rng.choices("abcd é🙂", k=rng.choice([0, 1, 5, 300]))), "x", True)
            for i in range(1, count + 1)]
    if count > 2:
        rows[3] = (None, "no id", None, None)
        rows[4] = (rows[4][0], None, None, None)
    docs = spark.createDataFrame(rows, "doc_id long, text string, place string, shown boolean")
    found = {r["doc_id"]: r for r in fp.edited_fingerprints(docs.repartition(5)).collect()}
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    marks = {r["doc_id"]: r["fingerprint"] for r in fp.fingerprints(docs).collect()}
    assert len(found) == count
    for (doc, text, *_), (_, following, *_) in zip(order, order[1:] + order[:1]):
        text, following, row = text or "", following or "", found[doc]
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        assert (row["n_chars"], row["edited_text"], row["fingerprint"]) == (len(text), edited, marks[doc])
        assert row["common_prefix"] == len(os.path.commonprefix([text, edited]))
        assert (row["fingerprint"] == row["edited_fingerprint"]) == (text == edited)
        if len(text) == 300 and third:
            assert row["near_edited"] > 0.25 and (following == text or row["near_next"] < 0.25)


@pytest.mark.parametrize("partitions", [2, 16, 61])
def test_large_ids_lose_no_text(spark, partitions):
    rng = random.Random(partitions)
    ids = list({rng.getrandbits(64) - 2**63 for _ in range(1500)})
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r["doc_id"]: r["edited_text"] for r in fp.edited_fingerprints(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    order = sorted(ids, reverse=True)
    want = {}
    for doc, following in zip(order, order[1:] + order[:1]):
        third = len(f"text {doc}") // 3
        want[doc] = f"text {doc}"[:-third] + f"text {following}"[:third]
    assert found == want


def test_repeated_ids_follow_by_text(spark):
    docs = spark.createDataFrame([(1, "aaa"), (1, "bbb"), (1, "aaa"), (2, "ccc")], "doc_id long, text string")
    found = sorted((r["doc_id"], r["edited_text"]) for r in fp.edited_fingerprints(docs).collect())
    assert found == [(1, "aaa"), (1, "aac"), (1, "bba"), (2, "ccb")]
