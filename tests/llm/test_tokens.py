"""Token counts, encoding and packing against direct computations."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from varejo.llm import byte_pairs, encoding, packing, token_counts

TEXTS = ["The cat sat on the mat.", "", None, "x", "Très  bien,\n\n ça   va ?  ", "a" * 3000, " lead", "trail ",
         "tab\t and 123 456's isn't", "日本語 text 🙂🙂", "  wide   spaces", "<|endoftext|> is text", " " * 1500 + "end",
         "word " * 700, "The cat sat on the mat."]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, sources[i % len(sources)], "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids string, queue int").repartition(3)


def test_encoder_equals_library(library):
    encoder = encoding.encoder(os.environ["TOKENIZER_DIR"])
    for text in filter(None, TEXTS):
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == library(text)


def test_context_limits(spark, library):
    lengths = [len(library(t)) for t in TEXTS]
    limits = token_counts.context_limits(token_counts.length_histogram(documents(spark, TEXTS)))
    rows = {r["n_tokens"]: r for r in limits.collect()}
    assert set(rows) == set(lengths)
    for n, row in rows.items():
        assert row["documents"] == lengths.count(n)
        assert row["longer_documents"] == sum(x > n for x in lengths)
        assert row["kept_tokens"] == sum(min(x, n) for x in lengths)
        assert row["kept_tokens"] + row["cut_tokens"] == sum(lengths)
        assert row["share_within"] == pytest.approx(sum(x <= n for x in lengths) / len(lengths))
    kept = {tuple(r) for r in token_counts.kept_at(limits, [0, 5, 100, 10**6]).collect()}
    assert kept == {(n, sum(x > n for x in lengths), sum(min(x, n) for x in lengths)) for n in (0, 5, 100, 10**6)}
    half = token_counts.length_quantiles(limits, [0.5]).first()
    assert half["n_tokens"] == sorted(lengths)[(len(lengths) - 1) // 2]
    assert token_counts.context_limits(token_counts.length_histogram(documents(spark, TEXTS).limit(0))).count() == 0


@pytest.mark.parametrize("shares", [None, {"a": 0.5, "b": 0.2}])
def test_packing_round_trip(spark, library, shares):
    texts = TEXTS * 3
    pieces = packing.pack(documents(spark, texts), 64, shares).collect()
    found = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] * 4 == len(found.get(p["doc_id"], b"")) and len(p["ids"]) == 4 * p["length"] > 0
        found[p["doc_id"]] = found.get(p["doc_id"], b"") + p["ids"]
    assert {d: np.frombuffer(i, np.uint32).tolist() for d, i in found.items()} == {
        d: [*library(t), 0] for d, t in enumerate(texts)}
    place = sorted((p["sequence_id"], p["offset"], p["length"]) for p in pieces)
    assert [s * 64 + o for s, o, _ in place] == np.cumsum([0, *(n for *_, n in place)])[:-1].tolist()
    assert all(o + n <= 64 for _, o, n in place)


def test_windows_follow_the_mixture(spark):
    texts = ["word " * 399 for _ in range(60)]
    docs = documents(spark, texts, ["a", "a", "b"])
    pieces = packing.pack(docs, 300).groupBy("sequence_id", (packing.F.col("doc_id") % 3 == 2).alias("b")).sum("length")
    shares = {(r[0], r[1]): r[2] for r in pieces.collect()}
    assert all(abs(n - (100 if b else 200)) <= 2 for (s, b), n in shares.items() if s < 79)


@pytest.mark.parametrize("named", [False, True])
def test_every_source_keeps_its_share(spark, named):
    names = [f"s{i:02}" for i in range(50)]
    docs = documents(spark, ["word " * 399 for _ in range(200)], names)
    shares = {n: 3.0 if n < "s10" else 1.0 for n in names} if named else None
    pieces = packing.pack(docs, 700, shares).withColumn("source", packing.F.col("doc_id") % 50)
    places = sorted((p["sequence_id"], p["offset"], p["length"]) for p in pieces.collect())
    assert [s * 700 + o for s, o, _ in places] == np.cumsum([0, *(n for *_, n in places)])[:-1].tolist()
    found = {(r[0], r[1]): r[2] for r in pieces.groupBy("sequence_id", "source").sum("length").collect()}
    for source in range(50):
        target = (30 if source < 10 else 10) if named else 14
        # A round may end a few tokens before its window does, so a window can lend its neighbour one turn.
        handed = np.cumsum([found.get((window, source), 0) for window in range(35)])
        assert (abs(handed - target * np.arange(1, 36)) <= target + 3).all(), source


def test_whole_sequences(spark):
    pieces = packing.pack(documents(spark, TEXTS), 64)
    whole = packing.sequences(pieces, 64).collect()
    assert all(len(r["ids"]) == 256 for r in whole) and sum(r["length"] < 64 for r in whole) <= 1
    assert zlib.crc32(b"") == 0 and packing.pack(documents(spark, []), 64).count() == 0


def test_byte_pairs_equal_library_and_decode(spark, library):
    texts = [*TEXTS, "b" * 900, "x\0y", "don't WON'T 12345 ½ ²"]
    rows = byte_pairs.encode(documents(spark, texts), decoded=True).collect()
    assert {r["doc_id"]: np.frombuffer(r["ids"], np.uint32).tolist() for r in rows} == dict(enumerate(map(library, texts)))
    assert all(r["decoded"] == (texts[r["doc_id"]] or "").encode() for r in rows)
    again = byte_pairs.decode(byte_pairs.encode(documents(spark, texts))).collect()
    assert {r["doc_id"]: bytes(r["decoded"]) for r in again} == {i: (t or "").encode() for i, t in enumerate(texts)}
    assert byte_pairs.encode(documents(spark, [])).count() == 0
