"""How corpus filters overlap, kept current while documents stream in.

Five filters judge every document; a text that a smaller doc_id has too fails the
last one.  All files pass as micro-batches.  Every document first counts as a
copy; the state keeps for each text the smallest doc_id seen so far, which counts
as an original.  When a smaller one arrives, the earlier holder's count is taken
back and it counts as a copy from then on.  What is left in the end is a small
table of documents by part, failed filters and labels, from which the effect of
every order of the filters follows without another look at the documents.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from varejo.llm.hashing import split_words, text_slices
from varejo.session import scratch_path

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
LEAST_WORDS = 50
DISTINCT_PERCENT = 65
CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"
LAST_ID = (1 << 63) - 1
CELL = ["part", "mask", "good", "toxic"]
#: Texts that share a state entry; one entry a text costs more than its work.
TEXTS_A_STATE = 200
ROW = "bucket int, key string, doc_id long, part string, mask int, good boolean, toxic boolean, n long"


def failed_filters(texts: pa.Array) -> np.ndarray:
    """Bits of the filters A to D that each text fails: under 50 words, under 65%
    distinct words, over 5% capitals A-Z, or a symbol that prose rarely has."""
    words = split_words(texts)
    count = np.diff(words.bounds)
    distinct = np.array([len(np.unique(words.hashes[i:j])) for i, j in zip(words.bounds[:-1], words.bounds[1:])])
    capitals = pc.count_substring_regex(texts, "[A-Z]").to_numpy()
    symbols = pc.match_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False)
    failed = [count < LEAST_WORDS, 100 * distinct < DISTINCT_PERCENT * count,
              100 * capitals > CAPITALS_PERCENT * pc.utf8_length(texts).to_numpy(), symbols]
    return sum(f.astype(np.int32) << i for i, f in enumerate(failed))


def judged(docs: DataFrame, buckets: int) -> DataFrame:
    """(bucket, key, doc_id, part, mask): each text's state entry and identity, and
    the filters it fails."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            keys = [hashlib.blake2b(t, digest_size=16).hexdigest() for t in texts.cast(pa.large_binary()).to_pylist()]
            yield pa.record_batch([pa.array([int(k[:15], 16) % buckets for k in keys], pa.int32()),
                                   pa.array(keys, pa.string()), batch.column("doc_id"), batch.column("part"),
                                   pa.array(failed_filters(texts), pa.int32())],
                                  ["bucket", "key", "doc_id", "part", "mask"])

    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"),
                        F.coalesce("source", F.lit("")).alias("part"), "text")
    return named.mapInArrow(run, "bucket int, key string, doc_id long, part string, mask int")


def combined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts all rows as copies, one row a cell, and keeps the first document of
    each text, so that thousands of copies reach the state as a few rows."""
    for rows in frames:
        first = rows.sort_values(["doc_id", *CELL]).drop_duplicates("key").assign(n=0)
        cells = (rows.assign(mask=rows["mask"] | COPY).groupby(CELL)
                 .agg(n=("key", "size"), bucket=("bucket", "first")).reset_index())
        yield pd.concat([first, cells.assign(doc_id=LAST_ID, key="")])[[c.split()[0] for c in ROW.split(", ")]]


def changed_counts(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counts by the texts of one state entry."""
    held = {text: tuple(first) for text, first in json.loads(state.get[0])} if state.exists else {}
    changes = Counter()

    def place(holder: tuple, sign: int) -> None:
        _, part, mask, good, toxic = holder
        changes[part, mask, good, toxic] += sign
        changes[part, mask | COPY, good, toxic] -= sign

    for rows in frames:
        for text, n, *first in rows[["key", "n", "doc_id", *CELL]].itertuples(index=False, name=None):
            if n:
                changes[tuple(first[1:])] += n
            elif text not in held or tuple(first) < held[text]:
                if text in held:
                    place(held[text], -1)
                held[text] = tuple(first)
                place(held[text], 1)
    state.update((json.dumps(list(held.items())),))
    yield pd.DataFrame([(*cell, n) for cell, n in changes.items()], columns=[*CELL, "n"])


def failure_counts(stream: DataFrame, labels: DataFrame, folder: str, buckets: int) -> DataFrame:
    """(part, mask, good, toxic, n): documents by source, failed filters and
    labels, after all files of the ``stream`` of documents.

    ``folder`` keeps the state and the changes of every micro-batch; a run that
    was cut off goes on from there, and a repeated batch replaces its changes.
    ``buckets`` is the number of state entries, the same for all runs of a folder.
    """
    spark = labels.sparkSession
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    rows = judged(stream, buckets).join(marks, "doc_id", "left").select(
        "bucket", "key", "doc_id", "part", "mask", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))
    schema = "part string, mask int, good boolean, toxic boolean, n long"
    changes = rows.mapInPandas(combined, ROW).groupBy("bucket").applyInPandasWithState(
        changed_counts, schema, "held string", "update", GroupStateTimeout.NoTimeout)

    def keep(batch: DataFrame, number: int) -> None:
        batch.groupBy(CELL).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    (changes.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", f"{folder}/state")
     .trigger(availableNow=True).start().awaitTermination())
    found = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder + "/changes")
    return found.groupBy(CELL).agg(F.sum("n").alias("n")).where("n <> 0")


def order_effects(counts: DataFrame) -> DataFrame:
    """What each filter does at each place of all 120 orders, per part.

    kept: documents left after the step; removed: by it; redundant: failing its
    filter but removed earlier; unique_fails: failing no other filter; good_lost
    and toxic_lost: removed here with that label; shapley: removed by the filter
    summed over all orders.
    """
    steps = [("".join(order), step + 1, 1 << FILTERS.index(order[step]),
              sum(1 << FILTERS.index(f) for f in order[:step]))
             for order in permutations(FILTERS) for step in range(len(FILTERS))]
    orders = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, before int")
    pairs = F.array(*(F.struct(F.lit(own).alias("own"), F.lit(before).alias("before"))
                      for own, before in sorted({s[2:] for s in steps})))
    cells = counts.withColumn("pair", F.explode(pairs)).select("*", "pair.*")
    fails = F.col("mask").bitwiseAND(F.col("own")) != 0
    gone = F.col("mask").bitwiseAND(F.col("before")) != 0

    def documents(which, n=F.col("n")):
        return F.sum(F.when(which, n).otherwise(F.lit(0)).cast("long"))

    # A document that fails k filters meets each of them first in 120 / k orders.
    effects = cells.groupBy("part", "own", "before").agg(
        documents(~fails & ~gone).alias("kept"), documents(fails & ~gone).alias("removed"),
        documents(fails & gone).alias("redundant"), documents(F.col("mask") == F.col("own")).alias("unique_fails"),
        documents(fails & ~gone & F.col("good")).alias("good_lost"),
        documents(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
        documents(fails, F.expr("n * (120 div greatest(bit_count(mask), 1))")).alias("shapley"))
    return effects.join(F.broadcast(orders), ["own", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        "shapley")


def read_as_batches(spark: SparkSession, path: str, batches: int) -> DataFrame:
    """The Parquet table at ``path``, a folder or one file, as a stream of about
    ``batches`` micro-batches."""
    table = spark.read.parquet(path)
    files = max(1, -(-len(table.inputFiles()) // batches))
    # A stream takes a single file only by a pattern, here one for exactly this path.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files).parquet(pattern)


def audit(spark: SparkSession, path: str, labels: DataFrame, batches: int = 4) -> DataFrame:
    """``order_effects`` of the documents table at ``path`` (doc_id, text, source).

    Null texts count as empty, null sources as the part "".  Of rows equal in
    doc_id and text one counts as the original; null doc_ids come last.  An empty
    table has no parts and gives no rows.
    """
    stream = read_as_batches(spark, path, batches)
    buckets = 1 + spark.read.parquet(path).count() // TEXTS_A_STATE
    return order_effects(failure_counts(stream, labels, scratch_path(spark, "filter-audit"), buckets))
