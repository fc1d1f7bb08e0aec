"""Exact token counts of a corpus for every context limit.

Documents are counted by encoded length.  Suffix sums over that histogram
answer how many documents exceed a limit, how many tokens survive truncation
and which length any share of documents stays within, without reading the
texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varejo.llm.encoding import encoder, tokenizer_folder
from varejo.llm.hashing import text_slices


def length_histogram(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """(n_tokens, documents): how many texts have each encoded length.  Null
    texts count as empty, with no tokens."""
    folder = tokenizer_folder(folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            encode = encoder(folder).encode
            lengths, documents = np.unique([len(encode(t)) // 4 for t in texts.to_pylist()], return_counts=True)
            yield pa.record_batch([pa.array(lengths), pa.array(documents)], ["n_tokens", "documents"])

    counted = docs.select("text").mapInArrow(count, "n_tokens long, documents long")
    return counted.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row for each length that occurs, read as a context limit.

    documents have exactly that length, longer_documents exceed it, kept_tokens
    remain when every document is cut there, cut_tokens are lost, and
    share_within is the share of documents that fit.

    Suffix sums run inside length bands a hundredth of an octave wide; the
    bands (a few thousand at most, whatever the corpus) are summed on their own.
    """
    rows = histogram.withColumn("band", F.floor(F.log2(F.col("n_tokens") + 1) * 100))
    rows = rows.withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    longer = Window.partitionBy("band").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = rows.groupBy("band").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    bands = bands.select("band", *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in "dt"),
                         *(F.sum(c).over(whole).alias(f"{c}_all") for c in "dt"))
    rows = rows.join(bands, "band").select(
        "*", *((F.coalesce(F.sum(c).over(longer), F.lit(0)) + F.col(b)).alias(f"longer_{c}")
               for c, b in (("documents", "d_above"), ("tokens", "t_above"))))
    lost = F.col("longer_tokens") - F.col("n_tokens") * F.col("longer_documents")
    return rows.select("n_tokens", "documents", "longer_documents", (F.col("t_all") - lost).alias("kept_tokens"),
                       lost.alias("cut_tokens"),
                       (1 - F.col("longer_documents") / F.col("d_all")).alias("share_within"))


def kept_at(limits: DataFrame, lengths: list[int]) -> DataFrame:
    """(context_limit, longer_documents, kept_tokens) for any limits, from the
    rows of ``context_limits``."""
    row = F.struct("n_tokens", "longer_documents", "kept_tokens")
    below = limits.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("n"), F.array(*(
        F.struct(F.lit(n).cast("long").alias("limit"),
                 F.max_by(row, F.when(F.col("n_tokens") <= n, F.col("n_tokens"))).alias("last"))
        for n in lengths)).alias("at"))
    more = F.col("at.limit") - F.col("at.last.n_tokens")
    return below.select("n", F.explode("at").alias("at")).select(
        F.col("at.limit").alias("context_limit"),
        F.coalesce("at.last.longer_documents", "n").alias("longer_documents"),
        F.coalesce(F.col("at.last.kept_tokens") + more * F.col("at.last.longer_documents"),
                   F.col("at.limit") * F.col("n")).alias("kept_tokens"))


def length_quantiles(limits: DataFrame, shares: list[float]) -> DataFrame:
    """(share, n_tokens): the smallest length that at least ``share`` of all
    documents stay within."""
    found = limits.agg(F.array(*(
        F.struct(F.lit(float(s)).alias("share"),
                 F.min(F.when(F.col("share_within") >= s, F.col("n_tokens"))).alias("n_tokens"))
        for s in shares)).alias("at"))
    return found.select(F.explode("at").alias("at")).select("at.*")
