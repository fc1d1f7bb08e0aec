"""Revenue reports over the sales fact or its selection.

Every report here is one hash aggregation with Spark's partial (map-side)
and final phases, so only one row per group and partition crosses the
shuffle.  Money stays decimal until a ratio is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import is_status, month_of, safe_ratio, week_ending
from .facts import SALES_SELECTION_SQL, clean_lines, distinct_rows


def _zero(dtype: str):
    return F.lit(0).cast(dtype)


def financial_summary(sel: DataFrame) -> DataFrame:
    """Revenue, profit, margin %, distinct orders, average ticket and lines."""
    agg = sel.agg(
        F.coalesce(F.sum("revenue"), _zero("decimal(31,2)")).alias("revenue"),
        F.coalesce(F.sum("profit"), _zero("decimal(32,2)")).alias("profit"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"))
    return agg.select(
        "revenue", "profit",
        F.when(F.col("revenue") > 0,
               100.0 * F.col("profit").cast("double") / F.col("revenue").cast("double"))
        .otherwise(F.lit(0.0)).alias("margin_pct"),
        "orders",
        safe_ratio("revenue", "orders").alias("ticket"),
        "lines")


def monthly_trend(sel: DataFrame) -> DataFrame:
    """Revenue and profit per ``yyyy-MM`` month that has sales."""
    return (sel.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"))
            .agg(F.sum("revenue").alias("revenue"),
                 F.coalesce(F.sum("profit"), _zero("decimal(32,2)")).alias("profit"))
            .orderBy("month"))


def revenue_by_region(sel: DataFrame) -> DataFrame:
    """Revenue per non-null derived region, largest first."""
    return (sel.where(F.col("region").isNotNull())
            .groupBy("region").agg(F.sum("revenue").alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc("region")))


def state_summary(sel: DataFrame) -> DataFrame:
    """Per stored state: revenue, distinct orders and buyers, average ticket."""
    return (sel.where(F.col("state").isNotNull())
            .groupBy("state")
            .agg(F.sum("revenue").alias("revenue"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("customer_id").alias("customers"))
            .withColumn("ticket", safe_ratio("revenue", "orders"))
            .orderBy(F.desc("revenue"), F.asc("state")))


def top_states(states: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` highest-revenue states, listed in ascending revenue."""
    top = states.orderBy(F.desc("revenue"), F.asc("state")).limit(n)
    return top.select("state", "revenue").orderBy(F.asc("revenue"), F.desc("state"))


def weekly_revenue(sel: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Revenue per Monday-to-Sunday week labelled by its Sunday.

    Every week between a series' first and last sale week appears, with 0
    when it had no sales.  Gaps are filled from each week to the next
    one with sales, over one row per series and week.
    """
    by = list(by)
    weekly = (sel.groupBy(*by, week_ending("order_date").alias("_week"))
              .agg(F.sum("revenue").alias("_revenue")).where(F.col("_week").isNotNull()))
    following = F.lead("_week").over(Window.partitionBy(*by).orderBy("_week"))
    last = F.coalesce(F.date_sub(following, 7), F.col("_week"))
    return (weekly.withColumn("_last", last)
            .withColumn("week", F.explode(F.sequence("_week", "_last", F.expr("INTERVAL 7 DAYS"))))
            .select(*by, "week", F.when(F.col("week") == F.col("_week"), F.col("_revenue"))
                    .otherwise(_zero("decimal(31,2)")).alias("revenue"))
            .orderBy(*by, "week"))


def bi_sales_cube(orders: DataFrame, items: DataFrame, products: DataFrame,
                  customers: DataFrame, statuses=None) -> DataFrame:
    """Monthly revenue and gross profit by category, stored region, state and
    channel, as the BI dashboard reads it.

    Orders of every status count unless ``statuses`` narrows them; the four
    dimensions are the stored values exactly as written, null included.
    """
    if statuses:
        orders = orders.where(is_status("status", statuses))
    ords = distinct_rows(orders, ["id", "customer_id", "order_date", "channel"])
    lines = clean_lines(items, ["id", "order_id", "product_id", "quantity", "unit_price",
                                "unit_cost"])
    fact = (lines
            .join(ords.withColumnRenamed("id", "order_id"), "order_id")
            .join(products.select(F.col("id").alias("product_id"), "category"), "product_id")
            .join(customers.select(F.col("id").alias("customer_id"), "region", "state"),
                  "customer_id"))
    return (fact.groupBy(month_of("order_date").alias("month"), "category", "region", "state",
                         "channel")
            .agg(F.sum(F.col("unit_price") * F.col("quantity")).alias("revenue"),
                 F.sum((F.col("unit_price") - F.col("unit_cost")) * F.col("quantity"))
                 .alias("gross_profit"))
            .orderBy(F.desc("month"), F.desc("revenue")))


def channel_summary(sel: DataFrame) -> DataFrame:
    """Per stored order channel (null is its own group): revenue, distinct
    orders and buyers, and average ticket; largest revenue first."""
    return (sel.groupBy("channel")
            .agg(F.sum("revenue").alias("revenue"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("customer_id").alias("customers"))
            .withColumn("ticket", safe_ratio("revenue", "orders"))
            .orderBy(F.desc("revenue"), F.asc_nulls_last("channel")))


def delivery_lead_times(orders: DataFrame, statuses=("Completed",), p: float = 0.95) -> DataFrame:
    """Per order month: distinct orders in ``statuses`` delivered on or after
    their order day, and the mean and exact ``p`` quantile of days to delivery.

    Days to delivery take few distinct values, so the exact per-month
    percentile holds a small value-count map per group whatever the volume.
    """
    d = (distinct_rows(orders.where(is_status("status", statuses)),
                       ["id", "order_date", "delivery_date"])
         .where(F.col("delivery_date") >= F.col("order_date"))
         .withColumn("_days", F.datediff("delivery_date", "order_date")))
    return (d.groupBy(month_of("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg("_days").cast("double").alias("mean_days"),
                 F.percentile("_days", F.lit(p)).cast("double").alias("p95_days"))
            .orderBy("month"))


_FINANCIAL_SUMMARY_TEMPLATE = """
SELECT coalesce(sum(revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit,
       CASE WHEN coalesce(sum(revenue), 0) > 0
            THEN 100.0 * CAST(coalesce(sum(profit), 0) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE)
            ELSE 0.0 END AS margin_pct,
       count(DISTINCT order_id) AS orders,
       CASE WHEN count(DISTINCT order_id) > 0
            THEN CAST(sum(revenue) AS DOUBLE) / count(DISTINCT order_id) END AS ticket,
       count(*) AS lines
FROM ({sel})
"""

_MONTHLY_TREND_TEMPLATE = """
SELECT strftime(order_date, '%Y-%m') AS month, sum(revenue) AS revenue,
       coalesce(sum(profit), 0) AS profit
FROM ({sel}) GROUP BY 1 ORDER BY 1
"""

_REVENUE_BY_REGION_TEMPLATE = """
SELECT region, sum(revenue) AS revenue FROM ({sel}) WHERE region IS NOT NULL
GROUP BY 1 ORDER BY revenue DESC, region
"""

_STATE_SUMMARY_TEMPLATE = """
SELECT state, sum(revenue) AS revenue, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers,
       CAST(sum(revenue) AS DOUBLE) / count(DISTINCT order_id) AS ticket
FROM ({sel}) WHERE state IS NOT NULL GROUP BY 1 ORDER BY revenue DESC, state
"""

_TOP_STATES_TEMPLATE = """
SELECT state, revenue FROM (
  SELECT state, sum(revenue) AS revenue FROM ({sel}) WHERE state IS NOT NULL
  GROUP BY 1 ORDER BY revenue DESC, state LIMIT 15)
ORDER BY revenue, state DESC
"""

_WEEKLY_REVENUE_TEMPLATE = """
WITH w AS (
  SELECT CAST(order_date + (6 - (isodow(order_date) - 1)) * INTERVAL 1 DAY AS DATE) AS week,
         sum(revenue) AS revenue
  FROM ({sel}) GROUP BY 1),
spine AS (
  SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week
  FROM w HAVING count(*) > 0)
SELECT s.week, coalesce(w.revenue, 0) AS revenue FROM spine s LEFT JOIN w USING (week)
ORDER BY 1
"""

BI_SALES_CUBE_SQL = """
WITH lines AS (SELECT DISTINCT * FROM shop_order_item WHERE quantity > 0 AND unit_price >= 0),
ords AS (SELECT DISTINCT * FROM shop_order)
SELECT date_trunc('month', o.order_date)::DATE AS month, p.category, c.region, c.state, o.channel,
       sum(l.unit_price * l.quantity) AS revenue,
       sum((l.unit_price - l.unit_cost) * l.quantity) AS gross_profit
FROM lines l JOIN ords o ON l.order_id = o.id
JOIN shop_product p ON l.product_id = p.id
JOIN shop_customer c ON o.customer_id = c.id
GROUP BY ALL ORDER BY month DESC, revenue DESC
"""

# The cube with the last digit of the order ids behind each cell, by which the
# batches of an incremental load are numbered.
SALES_CUBE_UPDATES_SQL = BI_SALES_CUBE_SQL.replace(
    " AS gross_profit", " AS gross_profit, CAST(max(o.id % 10) AS INTEGER) AS last_batch")

_CHANNEL_SUMMARY_TEMPLATE = """
SELECT channel, sum(revenue) AS revenue, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers,
       CAST(sum(revenue) AS DOUBLE) / count(DISTINCT order_id) AS ticket
FROM ({sel}) GROUP BY 1 ORDER BY revenue DESC, channel NULLS LAST
"""

DELIVERY_LEAD_TIMES_SQL = """
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS orders,
       avg(date_diff('day', order_date, delivery_date)) AS mean_days,
       quantile_cont(CAST(date_diff('day', order_date, delivery_date) AS DOUBLE), 0.95) AS p95_days
FROM (SELECT DISTINCT * FROM shop_order WHERE lower(trim(status)) = 'completed')
WHERE delivery_date >= order_date GROUP BY 1 ORDER BY 1
"""

# Reference SQL (DuckDB) for the reports above, over the default selection.
CHANNEL_SUMMARY_SQL = _CHANNEL_SUMMARY_TEMPLATE.format(sel=SALES_SELECTION_SQL)
FINANCIAL_SUMMARY_SQL = _FINANCIAL_SUMMARY_TEMPLATE.format(sel=SALES_SELECTION_SQL)
MONTHLY_TREND_SQL = _MONTHLY_TREND_TEMPLATE.format(sel=SALES_SELECTION_SQL)
REVENUE_BY_REGION_SQL = _REVENUE_BY_REGION_TEMPLATE.format(sel=SALES_SELECTION_SQL)
STATE_SUMMARY_SQL = _STATE_SUMMARY_TEMPLATE.format(sel=SALES_SELECTION_SQL)
TOP_STATES_SQL = _TOP_STATES_TEMPLATE.format(sel=SALES_SELECTION_SQL)
WEEKLY_REVENUE_SQL = _WEEKLY_REVENUE_TEMPLATE.format(sel=SALES_SELECTION_SQL)
