"""Fraud alerts on the live line feed.

An isolation forest learned once from the stored sales scores every feed line as
it arrives.  The forest, the score above which a line is suspicious and the
limits that explain it are stored next to the alerts, so a restarted stream
judges by the same ones.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import line_revenue, valid_line
from ..operators import anomalies
from ..sources import sinks
from .feed import distinct_events, run_query

ALERT_SCHEMA = ("event_id string, order_id long, product_id long, quantity int, unit_price decimal(10,2), score double, "
                "anomaly_type string, reason string")
FOREST_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, size int, depth int, "
                 "lo array<double>, hi array<double>")
RULE_SCHEMA = "psi int, max_depth int, cut double, q double, p double, r double"


def floats(values) -> list[float]:
    return [float(v) for v in values]


def learn_rules(lines: DataFrame, dest: str, seed: int = 42) -> bool:
    """Stores the forest, its cut and the limits learned from ``lines`` (item_id
    and the features) under ``dest``; False if the lines are too few."""
    found = anomalies.scored_forest(lines, seed=seed)
    if found is None:
        return False
    nodes, _, cut = found
    limits = anomalies.normal_limits(lines)
    rules = (nodes.attrs["psi"], nodes.attrs["max_depth"], cut, *(float(limits[c]) for c in "qpr"))
    forest = nodes.assign(lo=nodes["lo"].map(floats), hi=nodes["hi"].map(floats)).astype(object).values.tolist()
    spark = lines.sparkSession
    sinks.publish_tables(spark, {"forest": spark.createDataFrame(forest, FOREST_SCHEMA),
                                 "rules": spark.createDataFrame([rules], RULE_SCHEMA)}, dest, single_file=True)
    return True


def stored_rules(spark: SparkSession, dest: str) -> tuple[pd.DataFrame, dict]:
    """The forest, a table of bounded size, and its rules."""
    rules = sinks.read_published(spark, dest, "rules").first().asDict()
    nodes = sinks.read_published(spark, dest, "forest").toPandas()
    nodes.attrs.update(psi=rules["psi"], max_depth=rules["max_depth"])
    return nodes, rules


def run_fraud_alerts(stream: DataFrame, sales: DataFrame, dest: str, checkpoint: str, seed: int = 42,
                     available_now: bool = True) -> StreamingQuery | None:
    """Appends one row for every suspicious feed line to the alerts under ``dest``.

    Lines of any status count, redelivered events once.  ``sales`` (the stored
    sales fact) is read only if ``dest`` has no rules yet.  A repeated micro-batch
    writes its own folder again, so it alerts nothing twice.  With too few sales to
    learn from, no stream starts and the feed waits for a later run.
    """
    spark = stream.sparkSession
    if not sinks.holds_data(spark, f"{dest}/rules"):
        with sinks.JobTables(spark, "fraud-rules") as job:
            if not learn_rules(job.save(anomalies.anomaly_features(sales), "lines"), f"{dest}/rules", seed):
                return None
    nodes, rules = stored_rules(spark, f"{dest}/rules")

    def process(batch: DataFrame, batch_id: int) -> None:
        kind, reason = anomalies.explanation(rules)
        lines = batch.where(valid_line()).withColumn("revenue", line_revenue())
        scored = lines.withColumn("score", anomalies.forest_score(spark, nodes))
        alerts = scored.where(F.col("score") > rules["cut"]).select(
            "event_id", "order_id", "product_id", "quantity", "unit_price", "score",
            kind.alias("anomaly_type"), reason.alias("reason"))
        alerts.write.mode("overwrite").parquet(f"{dest}/alerts/batch={batch_id}")

    return run_query(distinct_events(stream).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint),
                     available_now)


def read_alerts(spark: SparkSession, dest: str) -> DataFrame:
    """All alerts so far."""
    folders = [f for f in sinks.matching(spark, f"{dest}/alerts/batch=*") if sinks.path_exists(spark, f"{f}/_SUCCESS")]
    if not folders:
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(*folders)
