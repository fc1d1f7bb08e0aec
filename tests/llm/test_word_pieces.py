"""Word pieces against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from varejo.llm import word_pieces as wp

ALPHABETS = ["abcdefghij", "aeinrst", "a", "ΑΣσς ", "éèñ́", "日本語", "0123456789", " \t\n　\x85\x1c", "İIß",
             "!?.,'\"#-", "🙂👍🏽", "กขค", "\x00\x7f", "'s'll"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], wp.VOCABULARY_FILE)


def texts():
    rng = random.Random(6)
    found = ["".join("".join(rng.choices(rng.choice(ALPHABETS), k=rng.randrange(1, 9))) for _ in range(rng.randrange(8)))
             for _ in range(3000)]
    return found + ["<|endoftext|>a <|startoftext|><|ENDOFTEXT|>", "x" * 30_000, "".join(rng.choices("abcdefgh", k=20_000))]


def test_equals_the_library(spark, path):
    library = Tokenizer.from_file(path)
    rows = [*enumerate(texts()), (None, "no id"), (1, "again"), (7_000, None)]
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, ids string, n_tokens int")
    found = sorted(wp.encode(docs).collect(), key=str)
    want = []
    for doc, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc, len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_no_texts(spark):
    assert wp.encode(spark.createDataFrame([], "doc_id long, text string")).count() == 0
