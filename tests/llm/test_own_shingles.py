"""Counts of shingles that no other text has."""

from varejo.llm import near_duplicates as nd


def test_own_shingles_equal_a_count_by_hand(spark, monkeypatch):
    monkeypatch.setattr(nd, "CHUNK_SHINGLES", 3)
    texts = ["a b c d", "A b c d", "b c d e", "x y z", "x", "", None, "a b c d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    classes = {r["doc_id"]: r["class_id"] for r in nd.shingle_classes(docs, 2).collect()}
    own = {r["class_id"]: r["own"] for r in nd.own_shingles(docs, 2).collect()}
    # "a b" is only in the first text and its copies, "d e" only in the third.
    # Copies in different chunks may hide a shingle, never add one.
    assert own.get(classes[0], 0) <= 1
    assert own[classes[2]] == 1
    assert own[classes[3]] == 2
    assert own[classes[4]] == 1
    assert classes[5] is None and classes[6] is None


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.own_shingles(docs, 4).count() == 0


def test_bytes_sent_do_not_follow_the_partitions(spark):
    texts = [(" ".join(f"w{(i * j) % 9973}" for j in range(60)),) for i in range(1, 1001)]
    docs = spark.createDataFrame(texts, "text string").repartition(2).cache()

    def sent(targets):
        keys = nd.shingle_keys(docs, 4, targets).cache()
        both = [keys, nd.sole_keys(keys, targets)]
        return [sum(len(v) for r in df.collect() for v in r if isinstance(v, (bytes, bytearray))) for df in both]

    assert sent(64) == sent(4)
    assert nd.shingle_keys(docs, 4, 64).count() <= 2 * 65
