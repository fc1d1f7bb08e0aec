"""Corpus reports over the ``documents`` and ``labels`` tables of a folder.

Each function takes (spark, base_dir), reads its tables whole and returns one
result with production settings; where a result holds long texts or ids, it
gives their digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.llm import (byte_pairs, filter_audit, fingerprints, licenses, near_duplicates, packing, phrases,
                        private_data, quality_classifier, quality_rules, substrings, token_counts, word_pieces)

GOOD_SCORE = 0.7


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def context_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and tokens kept and cut at every context limit."""
    return token_counts.context_limits(token_counts.length_histogram(documents(spark, base_dir)))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal-data spans of every document: counts of the four base kinds, a
    digest of their places, and all spans as kind:start:end."""
    base = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = private_data.with_private_spans(documents(spark, base_dir).select("doc_id", "text"), "found")
    return found.select(
        "doc_id", *map(count, base),
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024
    tokens that mirror the corpus's mixture of sources."""
    pieces = packing.pack(documents(spark, base_dir), 1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, base_dir), 4, 85)


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in every document, with coverage and place."""
    return licenses.license_spans(documents(spark, base_dir))


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that repeat a 50-word passage of an earlier one,
    and a digest of the words that stay."""
    kept = substrings.without_repeats(documents(spark, base_dir).select("doc_id", "text"), 50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes
    they decode to."""
    encoded = byte_pairs.encode(documents(spark, base_dir), decoded=True)
    return encoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    judged = quality_rules.with_verdict(documents(spark, base_dir).select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), "kept")


def edit_likeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they
    are compared with the next document."""
    found = fingerprints.edited_fingerprints(documents(spark, base_dir))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next", "common_prefix")


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def quality_model(docs: DataFrame, spark: SparkSession, base_dir: str) -> quality_classifier.QualityModel:
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return quality_classifier.fit(docs, labels.where(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of good quality of every document, learned from labels that
    are not held out."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    scored = quality_classifier.score(docs, quality_model(docs, spark, base_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return phrases.collocations(documents(spark, base_dir))


def filter_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five filters removes from every source in every order."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return filter_audit.audit(spark, f"{base_dir}/documents.parquet", labels)


def word_piece_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document by the vocabulary with word ends, with
    digests of its ids and of the text they decode to."""
    encoded = word_pieces.encode(documents(spark, base_dir))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
