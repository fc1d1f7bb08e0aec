"""Private-data spans against Python's regular expressions.  All addresses,
numbers and keys here are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from varejo.llm import private_data as pd


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(n := re.sub("[^0-9]", "", m)) <= 19 and luhn(n)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def expected(text):
    return [(k, m.start(), m.end()) for k, (pattern, valid) in BASE.items()
            for m in re.finditer(pattern, text or "") if valid(m[0])]


def test_base_kinds_equal_python(spark):
    rng = random.Random(8)
    parts = ["a.b+c@mail-1.example.com", "x@y", "@", "1.2.3.4", "256.1.1.1", "001.02.3.255", "1.2.3.4.5.6.7.8", "+1 (234) 555-0199",
             "+12345678901234567", "4111 1111 1111 1111", "4111-1111-1111-1112", "0000000000000", "é🙂", " ", "-", ".",
             "\n", "a_b%c@d.e-f.g_h@i.jk", "12", "+", "word"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(1500)]
    texts += [None, "", "1" * 50_000, "a" * 50_000, "1 " * 50_000, "+1" + "-" * 50_000, "a." * 20_000 + "@b.c",
              "call +1 (234) 555-0199 now " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pd.with_private_spans(docs).collect():
        found = [(s["kind"], s["start"], s["end"]) for s in row["private_spans"] if s["kind"] in BASE]
        assert found == expected(row["text"]), row["text"][:200]


def test_added_kinds_and_redaction(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 today": "pay to [iban] today",
        "pay to GB83 WEST 1234 5698 7654 32 today": "pay to GB83 WEST 1234 5698 7654 32 today",
        "phone: 234-555-0199": "phone: [local_phone]",
        "part 234-555-0199": "part 234-555-0199",
        f"token = {'0af3' * 10}": "token = [secret]",
        f"commit {'0af3' * 10}": f"commit {'0af3' * 10}",
        "🙂 a@b.org, a@b.org": "🙂 [email], [email]",
        "": "", None: None,
    }
    docs = spark.createDataFrame([(t, "x") for t in cases], "text string, kind string")
    rows = docs.select("text", pd.redacted(F.col("text"), pd.private_spans(F.col("text"))).alias("clean")).collect()
    assert {r["text"]: r["clean"] for r in rows} == cases


def test_long_texts_with_many_spans(spark):
    # More spans and characters than one block holds, close together and far apart.
    rng = random.Random(3)
    texts = ["".join(f"{'é🙂 word ' * rng.choice((0, 1, 90))}a{i}@b.org, " for i in range(n)) + "end" * (n % 2)
             for n in (1, 255, 256, 257, 1500)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = docs.select("text", pd.redacted(F.col("text"), pd.private_spans(F.col("text"))).alias("clean")).collect()
    assert [r["clean"] for r in rows] == [re.sub(BASE["email"][0], "[email]", t) for t in texts]


def test_empty_table_and_a_column_of_the_same_name(spark):
    docs = spark.createDataFrame([("a@b.org", "old")], "text string, private_spans string")
    assert pd.with_private_spans(docs.limit(0)).count() == 0
    found = pd.with_private_spans(docs)
    assert found.columns == docs.columns and found.first()["private_spans"][0]["end"] == 7
