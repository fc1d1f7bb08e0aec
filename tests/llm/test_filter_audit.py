"""The streamed filter audit against a direct count over all orders."""

import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq

from varejo.llm import filter_audit as fa

SCHEMA = "doc_id long, text string, source string, mask string, n int"
COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def brute_force(rows, labels):
    fails = {}
    for doc, text, *_ in rows:
        text = text or ""
        words = text.split()
        fails[doc] = {f for f, failed in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": any((t or "") == text and d < doc for d, t, *_ in rows)}.items() if failed}
    found = Counter()
    for order in permutations("ABCDE"):
        for doc, _, source, *_ in rows:
            gone = False
            for step, name in enumerate(order, 1):
                key, failed = (source or "", "".join(order), step), name in fails[doc]
                quality, toxic = labels.get(doc, (0, 0))
                removed = failed and not gone
                for column, value in {"removed": removed, "redundant": failed and gone,
                                      "unique_fails": fails[doc] == {name}, "good_lost": removed and quality == 1,
                                      "toxic_lost": removed and toxic == 1, "kept": not failed and not gone}.items():
                    found[key, column] += value
                found[(source or "", name), "shapley"] += removed
                gone |= failed
    return {(s or "", "".join(o), k + 1, *(found[((s or "", o[k]) if c == "shapley" else (s or "", "".join(o), k + 1)), c]
                                           for c in COLUMNS))
            for s in {r[2] for r in rows} for o in permutations("ABCDE") for k in range(5)}


def corpus():
    rng = random.Random(4)
    texts = [None, "", "UPPER CASE", "a # b", "é" * 30]
    for _ in range(12):
        vocabulary = [f"w{i}" for i in range(rng.choice([20, 500]))]
        texts.append(" ".join(rng.choices(vocabulary, k=rng.choice([10, 49, 50, 90]))) + rng.choice(["", " $", " ABCDEFGH" * 3]))
    ids = rng.sample(range(1000), 90)
    return [(i, rng.choice(texts), rng.choice(["web", "books", "", None]), "x", 1) for i in ids]


def test_smaller_ids_in_later_batches_take_counts_back(spark, tmp_path):
    rows = corpus()
    path = str(tmp_path / "documents")
    for k in range(0, 90, 30):
        spark.createDataFrame(rows[k:k + 30], SCHEMA).coalesce(1).write.mode("append").parquet(path)
    labels = {i: (i % 2, i % 3 == 0) for i, *_ in rows if i % 5}
    table = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    found = {tuple(r) for r in fa.audit(spark, path, table, batches=3).collect()}
    assert found == brute_force(rows, labels)


def test_a_table_in_one_file(spark, tmp_path):
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())])
    path = str(tmp_path / "documents.parquet")
    pq.write_table(pa.table([[1, 2], ["same", "same"], ["x", "y"]], schema), path)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = fa.audit(spark, path, labels).where("filter_order = 'EABCD' and step = 1").select("part", "removed")
    assert sorted(map(tuple, found.collect())) == [("x", 0), ("y", 1)]


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    path = str(tmp_path / "documents")
    rows = [(1, "a b", "x", None, None), (1, "a b", "x", None, None), (None, "a b", "x", None, None), (None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = {r["part"]: r for r in fa.audit(spark, path, labels).where("filter_order = 'EABCD' and step = 1").collect()}
    assert (found["x"]["kept"], found["x"]["removed"]) == (1, 2)
    assert (found[""]["kept"], found[""]["removed"]) == (1, 0)


def test_no_documents(spark, tmp_path):
    path = str(tmp_path / "documents")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert fa.audit(spark, path, labels).count() == 0
