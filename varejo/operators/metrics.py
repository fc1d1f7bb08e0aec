"""Daily store metrics: the roll-up behind the live panel and its lookups.

The roll-up reads clean lines of completed orders: distinct valid lines
joined to distinct completed orders.  It needs neither products nor
customers, except the leaderboard (product names) and the regional totals
(stored customer region).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import REGIONS, safe_ratio, short_label
from .facts import clean_lines, completed_orders
from .products import quantity_by_name, ranked_top

METRIC_TTL_SECONDS = 86_400
METRIC_NAMES = ("revenue", "orders", "active_customers")


def completed_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Clean lines of completed orders with the order's day and customer."""
    lines = clean_lines(items, ["id", "order_id", "product_id", "quantity", "unit_price"]) \
        .withColumnRenamed("id", "item_id")
    ords = completed_orders(orders, columns=["id", "customer_id", "order_date"]) \
        .withColumnRenamed("id", "order_id")
    return lines.join(ords, "order_id").withColumn(
        "revenue", F.col("unit_price") * F.col("quantity"))


def daily_metrics(lines: DataFrame) -> DataFrame:
    """Per order day with lines: revenue and distinct orders."""
    return lines.groupBy(F.col("order_date").alias("day")).agg(
        F.sum("revenue").alias("revenue"), F.count_distinct("order_id").alias("orders"))


def product_quantity_totals(lines: DataFrame, products: DataFrame) -> DataFrame:
    """All-time units per stored product name, largest first."""
    named = lines.join(products.select(F.col("id").alias("product_id"),
                                       F.col("name").alias("product_name")), "product_id")
    return quantity_by_name(named).orderBy(F.desc("quantity"))


def regional_totals(lines: DataFrame, customers: DataFrame, regions=REGIONS) -> DataFrame:
    """All-time revenue per stored customer region, exactly one row per
    listed region (0 when it has none); other or blank regions count nowhere."""
    spark = lines.sparkSession
    per = (lines.join(customers.select(F.col("id").alias("customer_id"), "region"),
                      "customer_id")
           .where(F.col("region").isin(list(regions)))
           .groupBy("region").agg(F.sum("revenue").alias("revenue")))
    fixed = spark.createDataFrame([(r, i) for i, r in enumerate(regions)], "region string, _i int")
    return (F.broadcast(fixed).join(per, "region", "left")
            .select("region", F.coalesce("revenue", F.lit(0).cast("decimal(31,2)"))
                    .alias("revenue"), "_i")
            .orderBy("_i").drop("_i"))


def active_customers(lines: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Distinct customers with a completed line per day; for one ``day``,
    exactly one row (0 when it had none)."""
    per = lines.groupBy(F.col("order_date").alias("day")).agg(
        F.count_distinct("customer_id").alias("active_customers"))
    if day is None:
        return per
    d = F.lit(day).cast("date")
    return (per.where(F.col("day") == d)
            .agg(F.coalesce(F.max("active_customers"), F.lit(0).cast("long"))
                 .alias("active_customers"))
            .select(d.alias("day"), "active_customers"))


def approx_active_customers(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per day from mergeable HyperLogLog++
    sketches, for inputs too large (or too unbounded) for exact counts."""
    return lines.groupBy(F.col("order_date").alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("active_customers"))


def day_snapshot(daily: DataFrame, active: DataFrame, leaderboard: DataFrame,
                 day: dt.date | str) -> DataFrame:
    """The live panel of one day: revenue, orders, active customers, ticket
    and the all-time top product with its short label."""
    d = F.lit(day).cast("date")
    rev, ords, act, name = "revenue", "orders", "active_customers", "top_product"
    null = {rev: F.lit(None).cast("decimal(31,2)"), ords: F.lit(None).cast("long"),
            act: F.lit(None).cast("long"), name: F.lit(None).cast("string")}

    def part(df, **cols):
        return df.select(*[cols.get(k, v).alias(k) for k, v in null.items()])

    # One aggregation over the three small inputs stacked, so the panel row
    # is built without joining its parts.
    parts = (part(daily.where(F.col("day") == d), revenue=F.col("revenue"),
                  orders=F.col("orders"))
             .unionByName(part(active.where(F.col("day") == d),
                               active_customers=F.col("active_customers")))
             .unionByName(part(leaderboard.where(F.col("rank") == 1),
                               top_product=F.col("name"))))
    out = parts.agg(
        F.coalesce(F.sum(rev), F.lit(0)).cast("decimal(31,2)").alias(rev),
        F.coalesce(F.sum(ords), F.lit(0).cast("long")).alias(ords),
        F.coalesce(F.sum(act), F.lit(0).cast("long")).alias(act),
        F.max(name).alias(name))
    return out.select(
        d.alias("day"), rev, ords, act,
        F.when((F.col(rev) != 0) & (F.col(ords) != 0), safe_ratio(rev, ords)).alias("ticket"),
        name,
        F.when(F.col(name).isNotNull(), short_label(name)).alias("top_label"))


def stamp(df: DataFrame, computed_at: dt.datetime, ttl_s: int = METRIC_TTL_SECONDS) -> DataFrame:
    """Adds ``computed_at`` and ``expires_at`` = computed_at + ttl seconds."""
    c = F.lit(computed_at).cast("timestamp")
    return df.withColumns({"computed_at": c,
                           "expires_at": c + F.make_interval(secs=F.lit(ttl_s))})


def metric_store_rows(daily: DataFrame, active: DataFrame) -> DataFrame:
    """The daily metrics in long form: (metric, day, value)."""
    wide = daily.join(active, "day", "full")
    return wide.select("day", F.expr(
        "stack(3, 'revenue', CAST(revenue AS DOUBLE), 'orders', CAST(orders AS DOUBLE), "
        "'active_customers', CAST(active_customers AS DOUBLE)) AS (metric, value)")) \
        .where(F.col("value").isNotNull()).select("metric", "day", "value")


def read_metric(store: DataFrame, metric: str, day: dt.date | str,
                now: dt.datetime) -> DataFrame:
    """One published metric for one day as a double, 0 when it is missing
    or has expired at ``now``."""
    if metric not in METRIC_NAMES:
        raise ValueError(f"unknown metric {metric!r}")
    d = F.lit(day).cast("date")
    live = store.where((F.col("metric") == metric) & (F.col("day") == d)
                       & (F.lit(now).cast("timestamp") < F.col("expires_at")))
    return live.agg(F.coalesce(F.max("value"), F.lit(0.0)).alias("value")).select(
        F.lit(metric).alias("metric"), d.alias("day"), "value")


def live_totals(board: DataFrame, regional: DataFrame, now: dt.datetime, n: int,
                regions=REGIONS) -> DataFrame:
    """(kind, rank, name, value): the stored leaderboard's first ``n`` names and the
    stored revenue of every listed region, without rows expired at ``now``."""
    live = F.lit(now).cast("timestamp") < F.col("expires_at")
    top = ranked_top(board.where(live), n, [F.desc("quantity"), F.desc("name")], ["name", "quantity"])
    fixed = board.sparkSession.createDataFrame([(i, r) for i, r in enumerate(regions, 1)], "rank int, name string")
    found = regional.where(live).select(F.col("region").alias("name"), "revenue")
    value = "decimal(31,2)"
    return (top.select(F.lit("product").alias("kind"), "rank", "name", F.col("quantity").cast(value).alias("value"))
            .unionByName(fixed.join(found, "name", "left").select(
                F.lit("region").alias("kind"), "rank", "name", F.coalesce("revenue", F.lit(0)).cast(value).alias("value"))))


_CLEAN_LINES = """
WITH lines AS (SELECT DISTINCT * FROM shop_order_item WHERE quantity > 0 AND unit_price >= 0),
ords AS (SELECT DISTINCT * FROM shop_order WHERE lower(trim(status)) = 'completed'),
cl AS (SELECT l.*, o.customer_id, o.order_date, l.unit_price * l.quantity AS revenue
       FROM lines l JOIN ords o ON l.order_id = o.id)
"""

DAILY_METRICS_ROLLUP_SQL = _CLEAN_LINES + """
SELECT order_date AS day, sum(revenue) AS revenue, count(DISTINCT order_id) AS orders
FROM cl GROUP BY 1
"""

DAILY_ACTIVE_CUSTOMERS_SQL = _CLEAN_LINES + """
SELECT order_date AS day, count(DISTINCT customer_id) AS active_customers FROM cl GROUP BY 1
"""

REGIONAL_REVENUE_TOTALS_SQL = _CLEAN_LINES + """
, r(region) AS (VALUES ('Sudeste'), ('Sul'), ('Nordeste'), ('Centro-Oeste'), ('Norte'))
SELECT r.region, coalesce(sum(cl.revenue), 0) AS revenue
FROM r LEFT JOIN shop_customer c ON c.region = r.region
LEFT JOIN cl ON cl.customer_id = c.id
GROUP BY r.region
"""

GROWTH_FACTOR_SQL = _CLEAN_LINES + """
, d AS (SELECT order_date AS day, sum(revenue) AS revenue FROM cl GROUP BY 1)
SELECT day, pow(1.12, date_diff('day', (SELECT min(day) FROM d), day) / 365.25) AS growth,
       revenue,
       CAST(revenue AS DOUBLE) / pow(1.12, date_diff('day', (SELECT min(day) FROM d), day) / 365.25)
         AS revenue_deflated
FROM d
"""

DAY_SNAPSHOT_SQL = _CLEAN_LINES + """
, d AS (SELECT max(order_date) AS day FROM cl),
m AS (SELECT coalesce(sum(revenue), 0) AS revenue, count(DISTINCT order_id) AS orders,
             count(DISTINCT customer_id) AS active_customers
      FROM cl WHERE order_date = (SELECT day FROM d)),
t AS (SELECT p.name FROM cl JOIN shop_product p ON p.id = cl.product_id
      GROUP BY p.name ORDER BY sum(cl.quantity) DESC, p.name DESC LIMIT 1)
SELECT (SELECT day FROM d) AS day, m.revenue, m.orders, m.active_customers,
       CASE WHEN m.revenue <> 0 AND m.orders <> 0
            THEN CAST(m.revenue AS DOUBLE) / m.orders END AS ticket,
       (SELECT name FROM t) AS top_product,
       substr((SELECT name FROM t), 1, 20) || '...' AS top_label
FROM m
"""

PUBLISHED_TOTALS_SQL = _CLEAN_LINES + """
, q AS (SELECT p.name, sum(cl.quantity) AS quantity FROM cl JOIN shop_product p ON p.id = cl.product_id GROUP BY 1),
r(rank, name) AS (VALUES (1, 'Sudeste'), (2, 'Sul'), (3, 'Nordeste'), (4, 'Centro-Oeste'), (5, 'Norte'))
SELECT 'product' AS kind, CAST(row_number() OVER (ORDER BY quantity DESC, name DESC) AS INTEGER) AS rank, name,
       CAST(quantity AS DECIMAL(31,2)) AS value FROM q QUALIFY rank <= 100
UNION ALL
SELECT 'region', r.rank, r.name, coalesce(sum(cl.revenue), 0)
FROM r LEFT JOIN shop_customer c ON c.region = r.name LEFT JOIN cl ON cl.customer_id = c.id GROUP BY r.rank, r.name
"""
