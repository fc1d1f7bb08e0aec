"""Writers: versioned table sets, idempotent batch appends, metric tables
and CSV exports.

Parquet has no multi-table transaction, so a set of tables is written into
a new version folder and published by writing a completion marker last;
readers only use versions whose marker exists.  Batch appends record each
committed batch in a ledger, so a retried batch adds nothing twice.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path

PUBLISHED_MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path objects for ``path`` (any scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file atomically enough for markers (create+close)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern such as ``table/month=*``."""
    fs, p = _fs(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or [])


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def holds_data(spark: SparkSession, dest: str) -> bool:
    """True when ``dest`` already has a published version."""
    return latest_version(spark, dest) is not None


def latest_version(spark: SparkSession, dest: str) -> str | None:
    """Name of the newest published version folder under ``dest``."""
    done = [v for v in list_dirs(spark, dest)
            if v.startswith("v=") and path_exists(spark, f"{dest}/{v}/{PUBLISHED_MARKER}")]
    return done[-1] if done else None


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], dest: str,
                   only_if_empty: bool = False, version: str | None = None,
                   single_file: bool = False) -> str | None:
    """Writes every table into a new version folder, then publishes it.

    The marker is written only after all tables are complete, so a crash
    midway leaves an unpublished folder that readers ignore.  With
    ``only_if_empty`` nothing is written when ``dest`` already holds a
    published version.  ``single_file`` writes each table as one file, for
    tables whose size is bounded (metric tables).  Returns the version path
    (None when skipped).
    """
    if only_if_empty and holds_data(spark, dest):
        return None
    version = version or f"v={_version_stamp()}"
    base = f"{dest.rstrip('/')}/{version}"
    for name, df in tables.items():
        (df.coalesce(1) if single_file else df).write.mode("overwrite").parquet(f"{base}/{name}")
    write_text(spark, f"{base}/{PUBLISHED_MARKER}", json.dumps(sorted(tables)))
    return base


def _version_stamp() -> str:
    """Sortable, unique version name: nanoseconds since the epoch, then a
    random suffix."""
    import time
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class VersionWriter:
    """Publishes one version after the other under ``dest``, as a running stream
    does, and removes its own older ones; the last ``keep`` stay for readers that
    have just opened them."""

    def __init__(self, spark: SparkSession, dest: str, keep: int = 3):
        self.spark, self.dest, self.keep = spark, dest, keep
        self.made: list[str] = []

    def publish(self, tables: dict[str, DataFrame]) -> None:
        self.made.append(publish_tables(self.spark, tables, self.dest, single_file=True))
        while len(self.made) > self.keep:
            fs, p = _fs(self.spark, self.made.pop(0))
            fs.delete(p, True)


class JobTables:
    """Parquet tables that one job keeps between its steps, in a folder of its own
    under the cluster's checkpoint folder.

    Later steps read a table in place of repeating its work, also after an
    executor is lost.  The folder is removed when the job ends, so nothing that a
    caller still reads may be built on it.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path = spark, scratch_path(spark, name)

    def __enter__(self) -> JobTables:
        return self

    def save(self, df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
        df.write.partitionBy(*by).parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def __exit__(self, *failure) -> None:
        fs, p = _fs(self.spark, self.path)
        fs.delete(p, True)


def read_published(spark: SparkSession, dest: str, name: str) -> DataFrame:
    """Reads one table of the newest published version."""
    v = latest_version(spark, dest)
    if v is None:
        raise FileNotFoundError(f"no published version under {dest}")
    return spark.read.parquet(f"{dest.rstrip('/')}/{v}/{name}")


def append_batch(df: DataFrame, dest: str, batch_id: str, key: str = "id") -> bool:
    """Appends one batch to the table at ``dest`` exactly once.

    The batch is deduplicated on its key and rows whose key another committed
    batch holds are left out, since stored rows equal in key are copies.  Its rows go into their own ``batch=<id>`` folder, written
    with overwrite, and the batch is then recorded in the ledger: a retry
    after a crash rewrites the same folder, and a retry after the commit is
    skipped.  Returns False when the batch had already been committed.
    """
    spark = df.sparkSession
    ledger = f"{dest}/_ledger/{batch_id}"
    if path_exists(spark, ledger):
        return False
    rows = df.dropDuplicates([key])
    committed = _batch_folders(spark, dest)
    if committed:
        stored = spark.read.parquet(*committed).select(F.col(key).alias("_stored"))
        rows = rows.join(stored, rows[key] == stored["_stored"], "left_anti")
    rows.write.mode("overwrite").parquet(f"{dest}/data/batch={batch_id}")
    write_text(spark, ledger, batch_id)
    return True


def read_appended(spark: SparkSession, dest: str) -> DataFrame:
    """The rows of every committed batch."""
    committed = _batch_folders(spark, dest)
    if not committed:
        return spark.read.parquet(f"{dest}/data").drop("batch").limit(0)
    return spark.read.parquet(*committed)


def _batch_folders(spark: SparkSession, dest: str) -> list[str]:
    """Folders of the committed batches; ids stay text, so 001 is not 1."""
    return [f"{dest}/data/batch={b}" for b in _ledger_entries(spark, dest)]


def _ledger_entries(spark: SparkSession, dest: str) -> list[str]:
    fs, p = _fs(spark, f"{dest}/_ledger")
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def export_csv(df: DataFrame, path: str) -> str:
    """Writes ``df`` as one CSV file with a header row and no index column,
    keeping its order; returns the path of the file."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    spark = df.sparkSession
    fs, p = _fs(spark, path)
    parts = [s.getPath().toString() for s in fs.listStatus(p)
             if s.getPath().getName().startswith("part-")]
    return parts[0] if parts else path


def upsert_version(df: DataFrame, dest: str, keys: list[str], name: str = "data",
                   single_file: bool = False) -> str:
    """Publishes a new version of a small keyed table: the rows of ``df``
    replace stored rows with the same keys, other stored rows are kept.

    The previous version is only read and the result goes to a new version
    folder, published by its marker, so readers never see a half-written
    table and a failed run leaves the previous version in place.
    """
    spark = df.sparkSession
    prev = latest_version(spark, dest)
    merged = df
    if prev is not None:
        old = spark.read.parquet(f"{dest.rstrip('/')}/{prev}/{name}")
        merged = df.unionByName(old.join(df.select(*keys), keys, "left_anti"))
    return publish_tables(spark, {name: merged}, dest, single_file=single_file)
