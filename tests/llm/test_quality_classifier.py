"""Held-out accuracy and odd inputs of the compression classifier."""

import random

from varejo.llm import quality_classifier as qc


def test_held_out_accuracy(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = qc.F.pmod(qc.F.col("doc_id"), qc.F.lit(3)) == 0
    model = qc.fit(docs, labels.where(~held_out))
    rows = qc.score(docs, model).join(labels.where(held_out), "doc_id").select("score", "quality").collect()
    assert sum((r["score"] >= 0.7) == (r["quality"] == 1) for r in rows) / len(rows) > 0.9
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_odd_inputs(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["tree", "river", "stone"] if i % 2 else ["$$$", "###", "%%"], k=60)), "old")
            for i in range(200)]
    rows += [(900, None, None), (901, "", ""), (None, "tree river", "x"), (902, "é" * 100_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(900, 1), (None, 0), (7, None)],
                                   "doc_id long, quality int")
    found = {r["doc_id"]: r["score"] for r in qc.score(docs, qc.fit(docs, labels)).collect()}
    assert len(found) == len(rows) and found[900] == found[901]
    assert sum((found[i] > 0.5) == (i % 2 == 1) for i in range(200)) > 190
    constant = qc.fit(docs, labels.where("quality = 1"))
    assert {round(r["score"], 3) for r in qc.score(docs, constant).collect()} == {1.0}
    assert {r["score"] for r in qc.score(docs, qc.fit(docs, labels.limit(0))).collect()} == {0.5}
    assert qc.score(docs.limit(0), constant).count() == 0


def test_few_labels_still_fit(spark):
    rng = random.Random(2)
    kinds = (["$$$", "###", "%%", "!!"], ["tree", "river", "stone", "cloud"])
    docs = spark.createDataFrame([(i, " ".join(rng.choices(kinds[i % 2], k=200))) for i in range(60)], "doc_id long, text string")
    for bad in (1, 3, 8):
        labels = spark.createDataFrame([(i, i % 2) for i in range(60) if i % 2 or i < 2 * bad], "doc_id long, quality int")
        found = {r["doc_id"]: r["score"] for r in qc.score(docs, qc.fit(docs, labels)).collect()}
        assert sum((found[i] > 0.7) == (i % 2 == 1) for i in range(60)) >= 57, bad
