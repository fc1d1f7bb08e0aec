"""Spark session settings and shared-storage locations.

Every job that cuts lineage or writes intermediate tables does so under the
folder the cluster names in ``spark.checkpoint.dir``.  The library never picks
a machine-local folder on its own: callers (or tests) must configure one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the analytics in this package at any scale: adaptive
# execution re-plans joins from real sizes, splits skewed join partitions and
# coalesces small shuffle partitions; the session clock is UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "varejo", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    On a cluster the setting is required.  A local-mode session without one
    (a single machine, as in tests) gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder "
                               "every executor can reach")
        root = tempfile.mkdtemp(prefix="varejo-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Computes ``df`` once and cuts its lineage (an eager checkpoint in the
    shared checkpoint folder).

    Used for small intermediate results that feed several actions, such as
    per-customer aggregates behind a quantile and the rows they segment: the
    joins above them run once, and a lost executor does not force their
    recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
