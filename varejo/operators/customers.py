"""Cohorts, retention and RFM segments of the customers in a selection.

First-purchase months are found with a per-customer aggregation (partial
aggregation map-side) joined back on ``customer_id`` rather than with a
window over each customer, so a customer who holds a large share of the
orders never lands whole in one task: adaptive execution splits that join
partition.  Cohort tables are aggregated to one row per (cohort, month)
before any window runs over them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import month_index, month_of, percent_label
from .facts import CUSTOMER_REGIONS_SQL, SALES_SELECTION_SQL
from ..session import materialize
from .quantiles import exact_quantile, grouped_quantiles

SEGMENT_VIP = "VIP"
SEGMENT_LOYAL = "Leal"
SEGMENT_NEW = "Novo"
SEGMENT_CHURN = "Risco/Churn"
SEGMENT_COMMON = "Comum"


def first_purchase(sel: DataFrame) -> DataFrame:
    """customer_id and the first day of the month of their first order."""
    return sel.groupBy("customer_id").agg(month_of(F.min("order_date")).alias("cohort"))


def assign_cohort(sel: DataFrame) -> DataFrame:
    """Each distinct (customer, order, date) tagged with its month and cohort."""
    orders = sel.select("customer_id", "order_id", "order_date").distinct()
    return (orders.join(first_purchase(sel), "customer_id")
            .select("customer_id", "order_id", "order_date",
                    month_of("order_date").alias("order_month"), "cohort"))


def cohort_counts(cohorts: DataFrame) -> DataFrame:
    """Distinct customers per cohort and whole calendar months since it."""
    return (cohorts.groupBy("cohort", "order_month")
            .agg(F.count_distinct("customer_id").alias("customers"))
            .select("cohort", month_index("cohort", "order_month").alias("period"),
                    "customers"))


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Share of each cohort's period-0 customers who bought in each period."""
    base = F.max(F.when(F.col("period") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort"))
    return (counts.withColumn("_base", base).where(F.col("_base").isNotNull())
            .select("cohort", "period", "customers",
                    (F.col("customers").cast("double") / F.col("_base")).alias("retention")))


def retention_matrix(retention: DataFrame) -> DataFrame:
    """One row per cohort with a cell per period 0..P (P the largest period):
    whole percent (halves to even) or an empty string where no one bought.

    The matrix is built from the aggregated retention table: one row per
    cohort after the grouping, so the largest period is a window over at
    most one row per calendar month.
    """
    cells = (retention.groupBy("cohort")
             .agg(F.map_from_entries(F.collect_list(F.struct(
                 "period", percent_label("retention")))).alias("_m"),
                  F.max("period").alias("_p")))
    p_max = F.max("_p").over(Window.partitionBy())
    return (cells.select("cohort", F.transform(
        F.sequence(F.lit(0), p_max),
        lambda k: F.coalesce(F.try_element_at(F.col("_m"), k), F.lit(""))).alias("cells"))
        .orderBy("cohort"))


def cohort_revenue(sel: DataFrame) -> DataFrame:
    """Distinct customers and revenue per cohort and period."""
    # The first months join one row per customer and month, not every line.
    months = sel.groupBy("customer_id", month_of("order_date").alias("order_date")).agg(F.sum("revenue").alias("revenue"))
    tagged = months.join(first_purchase(months), "customer_id")
    return (tagged.groupBy("cohort", F.col("order_date").alias("_month"))
            .agg(F.count("*").alias("customers"), F.sum("revenue").cast("decimal(31,2)").alias("revenue"))
            .select("cohort", month_index("cohort", "_month").alias("period"),
                    "customers", "revenue"))


def rfm(sel: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Recency (days from last order to ``as_of``), frequency (distinct
    orders) and monetary value (revenue) of every customer.

    ``as_of`` defaults to the selection's last order day, one scalar.
    """
    # One row per customer; materialised because the reference day, the
    # 95th percentile of monetary value and the segments all read it.
    per = materialize(sel.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("revenue").alias("monetary")))
    if as_of is None:
        as_of = per.agg(F.max("_last")).first()[0]
    ref = F.lit(as_of).cast("date")
    return per.select("customer_id", F.datediff(ref, "_last").cast("int").alias("recency"),
                      "frequency", "monetary")


def segment_rule(q: float | F.Column | None) -> F.Column:
    """The first matching RFM rule, all comparisons strict."""
    m = F.col("monetary").cast("double")
    vip = m > (q if isinstance(q, F.Column) else F.lit(q)) if q is not None else F.lit(False)
    return (F.when(vip, SEGMENT_VIP)
            .when((F.col("frequency") > 1) & (F.col("recency") <= 30), SEGMENT_LOYAL)
            .when(F.col("recency") <= 30, SEGMENT_NEW)
            .when(F.col("recency") > 90, SEGMENT_CHURN)
            .otherwise(SEGMENT_COMMON))


def rfm_segments(scores: DataFrame, p: float = 0.95) -> DataFrame:
    """VIP above the exact 95th percentile of monetary value, then Leal,
    Novo, Risco/Churn or Comum."""
    q = exact_quantile(scores, "monetary", p)
    return scores.withColumn("segment", segment_rule(q))


def segment_mix(segments: DataFrame) -> DataFrame:
    """Customers and share of all customers per segment that occurs."""
    counts = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return counts.withColumn("share", F.col("customers").cast("double") / total)


def segment_migration(sel: DataFrame, p: float = 0.95) -> DataFrame:
    """(month, from_segment, to_segment, customers): how many customers were in
    one RFM segment at the end of the previous month and in another, or the
    same, at the end of this one.

    Every customer is scored at each month's last day from the month of their
    first sale on, when from_segment is null.  Sales are first added up per
    customer and month; running totals then hold until the next month with
    sales, so the sales themselves are read once for all months.
    """
    monthly = sel.groupBy("customer_id", month_of("order_date").alias("month")).agg(
        F.max("order_date").alias("last"), F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").alias("revenue"))
    so_far = Window.partitionBy("customer_id").orderBy("month")
    running = materialize(monthly.select(
        "customer_id", "month", "last", F.lead("month").over(so_far).alias("until"),
        F.sum("orders").over(so_far).alias("frequency"), F.sum("revenue").over(so_far).alias("monetary")))
    end = running.agg(F.max("month")).first()[0]
    until = F.coalesce(F.add_months("until", -1), F.lit(end).cast("date"))
    states = running.withColumn("month", F.explode(F.sequence("month", until, F.expr("interval 1 month"))))
    limits = grouped_quantiles(states, "month", "monetary", p)
    scored = (states.withColumn("recency", F.datediff(F.last_day("month"), "last")).join(limits, "month")
              .select("customer_id", "month", segment_rule(F.col("quantile")).alias("to_segment")))
    return (scored.withColumn("from_segment", F.lag("to_segment").over(so_far))
            .groupBy("month", "from_segment", "to_segment").agg(F.count("*").alias("customers")))


def segment_by_region(segments: DataFrame, regions: DataFrame) -> DataFrame:
    """Customers and revenue per (segment, derived region)."""
    return (segments.join(regions.select("customer_id", "region"), "customer_id", "left")
            .groupBy("segment", "region")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("monetary").cast("decimal(31,2)").alias("revenue")))


def customer_profile(sel: DataFrame, regions: DataFrame, p: float = 0.95) -> DataFrame:
    """One row per buying customer with name, first and last order, orders,
    revenue, cohort, RFM segment and derived region.

    One per-customer aggregate feeds everything: its orders and revenue are
    the RFM frequency and monetary value, its last order gives the recency.
    """
    per = materialize(sel.groupBy("customer_id").agg(
        F.first("customer_name", ignorenulls=True).alias("name"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("revenue").alias("revenue")))
    as_of = per.agg(F.max("last_order")).first()[0]
    q = exact_quantile(per, "revenue", p)
    scored = per.withColumns({
        "recency": F.datediff(F.lit(as_of).cast("date"), "last_order"),
        "frequency": F.col("orders"), "monetary": F.col("revenue")})
    return (scored.withColumn("segment", segment_rule(q))
            .join(regions.select("customer_id", "region"), "customer_id", "left")
            .select("customer_id", "name", "first_order", "last_order", "orders", "revenue",
                    month_of("first_order").alias("cohort"), "segment", "region"))


_COHORTS_TEMPLATE = """
SELECT DISTINCT customer_id, order_id, order_date,
       date_trunc('month', order_date)::DATE AS order_month,
       date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort
FROM ({sel})
"""

_COHORT_COUNTS_TEMPLATE = """
SELECT cohort, CAST(date_diff('month', cohort, order_month) AS INTEGER) AS period,
       count(DISTINCT customer_id) AS customers
FROM ({cohorts}) GROUP BY cohort, order_month
"""

_COHORT_RETENTION_TEMPLATE = """
WITH c AS ({counts})
SELECT c.cohort, c.period, c.customers, c.customers / b.customers AS retention
FROM c JOIN c b ON b.cohort = c.cohort AND b.period = 0
"""

_RFM_TEMPLATE = """
SELECT customer_id,
       CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM ({sel}))) AS INTEGER)
         AS recency,
       count(DISTINCT order_id) AS frequency, sum(revenue) AS monetary
FROM ({sel}) GROUP BY customer_id
"""

_RFM_SEGMENTS_TEMPLATE = """
WITH r AS ({rfm}), q AS (SELECT quantile_cont(CAST(monetary AS DOUBLE), 0.95) AS q FROM r)
SELECT r.*, CASE
  WHEN CAST(monetary AS DOUBLE) > q.q THEN 'VIP'
  WHEN frequency > 1 AND recency <= 30 THEN 'Leal'
  WHEN recency <= 30 THEN 'Novo'
  WHEN recency > 90 THEN 'Risco/Churn'
  ELSE 'Comum' END AS segment
FROM r, q
"""

_COHORT_REVENUE_TEMPLATE = """
WITH s AS ({sel}),
f AS (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort FROM s GROUP BY 1)
SELECT f.cohort,
       CAST(date_diff('month', f.cohort, date_trunc('month', s.order_date)::DATE) AS INTEGER) AS period,
       count(DISTINCT s.customer_id) AS customers, sum(s.revenue) AS revenue
FROM s JOIN f USING (customer_id) GROUP BY 1, 2
"""

_SEGMENT_MIX_TEMPLATE = """
SELECT segment, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM ({segments}) GROUP BY 1
"""

_SEGMENT_BY_REGION_TEMPLATE = """
SELECT s.segment, r.region, count(*) AS customers, sum(s.monetary) AS revenue
FROM ({segments}) s LEFT JOIN ({regions}) r USING (customer_id) GROUP BY 1, 2
"""

_CUSTOMER_PROFILE_TEMPLATE = """
WITH s AS ({sel}),
p AS (SELECT customer_id, any_value(customer_name) AS name, min(order_date) AS first_order,
             max(order_date) AS last_order, count(DISTINCT order_id) AS orders,
             sum(revenue) AS revenue FROM s GROUP BY 1)
SELECT p.customer_id, p.name, p.first_order, p.last_order, p.orders, p.revenue,
       date_trunc('month', p.first_order)::DATE AS cohort, g.segment, r.region
FROM p LEFT JOIN ({segments}) g USING (customer_id) LEFT JOIN ({regions}) r USING (customer_id)
"""

_SEGMENT_MIGRATION_TEMPLATE = """
WITH s AS ({sel}),
m AS (SELECT unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)),
                                    INTERVAL 1 MONTH))::DATE AS month FROM s),
r AS (SELECT m.month, s.customer_id, date_diff('day', max(s.order_date), last_day(m.month)) AS recency,
             count(DISTINCT s.order_id) AS frequency, CAST(sum(s.revenue) AS DOUBLE) AS monetary
      FROM m JOIN s ON s.order_date <= last_day(m.month) GROUP BY 1, 2),
q AS (SELECT month, quantile_cont(monetary, 0.95) AS q FROM r GROUP BY 1),
g AS (SELECT month, customer_id, CASE
        WHEN monetary > q THEN 'VIP'
        WHEN frequency > 1 AND recency <= 30 THEN 'Leal'
        WHEN recency <= 30 THEN 'Novo'
        WHEN recency > 90 THEN 'Risco/Churn'
        ELSE 'Comum' END AS segment FROM r JOIN q USING (month))
SELECT month, from_segment, segment AS to_segment, count(*) AS customers
FROM (SELECT *, lag(segment) OVER (PARTITION BY customer_id ORDER BY month) AS from_segment FROM g) GROUP BY ALL
"""

# Reference SQL (DuckDB) for the customer reports, over the default selection.
SEGMENT_MIGRATION_SQL = _SEGMENT_MIGRATION_TEMPLATE.format(sel=SALES_SELECTION_SQL)
CUSTOMER_COHORTS_SQL = _COHORTS_TEMPLATE.format(sel=SALES_SELECTION_SQL)
COHORT_COUNTS_SQL = _COHORT_COUNTS_TEMPLATE.format(cohorts=CUSTOMER_COHORTS_SQL)
COHORT_RETENTION_SQL = _COHORT_RETENTION_TEMPLATE.format(counts=COHORT_COUNTS_SQL)
COHORT_REVENUE_SQL = _COHORT_REVENUE_TEMPLATE.format(sel=SALES_SELECTION_SQL)
RFM_SCORES_SQL = _RFM_TEMPLATE.format(sel=SALES_SELECTION_SQL)
RFM_SEGMENTS_SQL = _RFM_SEGMENTS_TEMPLATE.format(rfm=RFM_SCORES_SQL)
SEGMENT_MIX_SQL = _SEGMENT_MIX_TEMPLATE.format(segments=RFM_SEGMENTS_SQL)
SEGMENT_BY_REGION_SQL = _SEGMENT_BY_REGION_TEMPLATE.format(segments=RFM_SEGMENTS_SQL,
                                                           regions=CUSTOMER_REGIONS_SQL)
CUSTOMER_PROFILE_SQL = _CUSTOMER_PROFILE_TEMPLATE.format(
    sel=SALES_SELECTION_SQL, segments=RFM_SEGMENTS_SQL, regions=CUSTOMER_REGIONS_SQL)
