"""The chance that a customer buys nothing in the next 90 days.

A logistic regression learns from earlier days: what was known of each customer
then, and whether they bought in the 90 days after.  The four days lie 90 days
apart, so together they see a whole year's seasons, and the last of their
windows ends on the day of the prediction: later sales never reach the model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

WINDOW_DAYS = 90
LEARNED_WINDOWS = 4
FEATURES = ["_recency", "_orders", "_revenue", "_tenure", "_pace", "_recent"]


def customer_history(days: DataFrame, dates: list[dt.date]) -> DataFrame:
    """One row per date and customer with a sale up to it: their features as of
    that date and ``churned``, whether the following 90 days bring no sale.

    ``days`` has customer_id, order_date, orders and revenue.
    """
    at = F.explode(F.array(*map(F.lit, dates)))
    before = F.col("order_date") <= F.col("at")
    seen = days.withColumn("at", at).where(F.datediff("order_date", "at") <= WINDOW_DAYS)
    age = F.datediff("at", "order_date")
    per = seen.groupBy("at", "customer_id").agg(
        F.min(F.when(before, age)).alias("recency"), F.max(F.when(before, age)).alias("tenure"),
        F.sum(F.when(before, F.col("orders"))).cast("double").alias("orders"),
        F.sum(F.when(before, F.col("revenue"))).cast("double").alias("revenue"),
        F.sum(F.when(before & (age < 2 * WINDOW_DAYS), F.col("orders")).otherwise(0)).alias("recent"),
        F.max(~before).alias("_bought")).where("recency is not null")
    return per.select(
        "at", "customer_id", (~F.col("_bought")).alias("churned"),
        F.log1p("recency").alias("_recency"), F.log1p("orders").alias("_orders"),
        F.log1p(F.greatest("revenue", F.lit(0.0))).alias("_revenue"), F.log1p("tenure").alias("_tenure"),
        F.log1p(WINDOW_DAYS * F.col("orders") / (F.col("tenure") + WINDOW_DAYS)).alias("_pace"),
        F.log1p("recent").alias("_recent"))


def churn_risk(fact: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """(customer_id, churn_risk, churned) of every customer with a sale up to
    ``as_of``, by default 90 days before the last order day.

    churn_risk is null for all when the sales begin less than 180 days before.
    """
    # A few numbers per customer and day; the dates and both histories read it.
    days = materialize(fact.groupBy("customer_id", "order_date").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("revenue").alias("revenue")))
    first, last = days.agg(F.min("order_date"), F.max("order_date")).first()
    if first is None:
        return days.select("customer_id", F.lit(None).cast("double").alias("churn_risk"),
                           F.lit(None).cast("boolean").alias("churned"))
    as_of = as_of or last - dt.timedelta(days=WINDOW_DAYS)
    now = customer_history(days, [as_of])
    if (as_of - first).days < 2 * WINDOW_DAYS:
        return now.select("customer_id", F.lit(None).cast("double").alias("churn_risk"), "churned")
    dates = [as_of - dt.timedelta(days=WINDOW_DAYS * k) for k in range(1, LEARNED_WINDOWS + 1)]
    past = customer_history(days, [d for d in dates if d >= first])
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    learner = LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability",
                                 rawPredictionCol="_raw", predictionCol="_prediction", regParam=0.001, maxIter=50)
    model = learner.fit(vectors.transform(past.withColumn("_label", F.col("churned").cast("double"))))
    return model.transform(vectors.transform(now)).select(
        "customer_id", vector_to_array("_probability")[1].alias("churn_risk"), "churned")
