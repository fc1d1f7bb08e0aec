"""Connected components of very large link tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.session import scratch_path

#: Whether Spark removes a query's shuffle files when the query ends.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Links that one task joins up at once (about 200 MB of arrays).
TASK_LINKS = 1_000_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under the shared checkpoint folder and reads it
    back, so later steps neither repeat its work nor depend on executors that
    may be lost.  The written table replaces the shuffle files that led to it,
    so those leave the executors' disks at once."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def star_links(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Links from every node of ``batches`` to the smallest one it is joined to."""
    a, b = (np.concatenate([batch.column(i).to_numpy(zero_copy_only=False) for batch in batches]) for i in (0, 1))
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    keep = label != np.arange(len(nodes))
    return pa.record_batch([pa.array(nodes[keep]), pa.array(nodes[label[keep]])], ["u", "v"])


def local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the links of a task, up to ``TASK_LINKS`` at a time, by links to
    the smallest member."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= TASK_LINKS:
            yield star_links(held)
            held, rows = [], 0
    if rows:
        yield star_links(held)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two long columns); the
    component is its smallest node.

    Up to ``TASK_LINKS`` links are joined up in one task.  More take rounds of
    large-star and small-star contractions, each a group minimum and a join,
    until the links no longer change.  Every round is saved in shared storage;
    only a count and a checksum reach the driver, and no join broadcasts links,
    so the driver's memory does not follow their number.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    links = saved(links.where("u <> v").mapInArrow(local_stars, "u long, v long").distinct(), "links")
    few = links.count() <= TASK_LINKS
    if few:
        links = saved(links.coalesce(1).mapInArrow(local_stars, "u long, v long"), "links")
    seen = None
    while not few:
        check = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if check == seen or check[0] == 0:
            break
        seen = check
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low"))
        large = (both.join(low.hint("merge"), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(low.hint("merge"), "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(low.select("u", F.col("low").alias("v"))))
        links = saved(small.distinct(), "links")
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
