"""The sales fact and the selections every dashboard report starts from.

Plan shape: order lines are filtered to valid lines and deduplicated over
the columns the fact needs, joined to completed orders on ``order_id``, then to products and to
customers (with the derived region).  Only the columns a report reads reach
the Parquet scans, and status and value filters are pushed into them.  The
joins are plain equi-joins so that adaptive execution can pick broadcast or
sort-merge from real sizes and split a hot product's partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import REGIONS, is_status, line_profit, line_revenue, valid_line

FACT_COLUMNS = (
    "item_id", "order_id", "customer_id", "product_id", "order_date", "channel",
    "quantity", "unit_price", "unit_cost", "revenue", "profit", "product_name",
    "category", "brand", "lifecycle", "customer_name", "segment", "state",
    "stored_region", "region",
)


def distinct_rows(df: DataFrame, columns=None) -> DataFrame:
    """Drop exact repeats, keeping ``columns`` (default: all).

    Stored rows that share their key are copies of each other (a retried
    load), so the distinct rows of any column subset that includes the key
    are the distinct stored rows restricted to those columns.  Selecting
    first keeps the scan narrow, and because every kept column is a
    grouping column of the distinct, filters written above it are still
    pushed down into the Parquet scan.  Copies collapse in the map-side
    partial aggregation, however many there are of one row.
    """
    return (df.select(*columns) if columns else df).distinct()


def clean_lines(items: DataFrame, columns=None) -> DataFrame:
    """Distinct order lines that sell something at a non-negative price."""
    return distinct_rows(items.where(valid_line()), columns)


def completed_orders(orders: DataFrame, statuses=("Completed",), columns=None) -> DataFrame:
    """Distinct orders whose status, trimmed and case-folded, is listed."""
    return distinct_rows(orders.where(is_status("status", statuses)), columns)


def with_line_measures(items: DataFrame) -> DataFrame:
    """Adds exact line revenue and gross profit (null when the cost is null)."""
    return items.withColumns({"revenue": line_revenue(), "profit": line_profit()})


def line_measures(items: DataFrame) -> DataFrame:
    """Revenue and profit of every distinct stored order line, as they are."""
    cols = ["id", "quantity", "unit_price", "unit_cost"]
    return with_line_measures(distinct_rows(items, cols)).select(
        F.col("id").alias("item_id"), "revenue", "profit")


def customer_regions(customers: DataFrame, state_region: DataFrame) -> DataFrame:
    """Each customer's region, derived from the state code.

    The state is trimmed and upper-cased and looked up in the state table;
    an unknown or missing state falls back to the stored region, trimmed, with
    an empty string read as null.  The state table has one row per state of
    the country; the planner broadcasts it after checking its size against
    the broadcast threshold, like any other small table.
    """
    lookup = (state_region.select(
        F.col("state").alias("_state_key"), F.col("region").alias("_state_region"))
        .dropDuplicates(["_state_key"]))
    c = customers.withColumn("_state_key", F.upper(F.trim("state")))
    return (c.join(lookup, "_state_key", "left")
            .withColumn("region_derived", F.coalesce(
                F.col("_state_region"), F.nullif(F.trim(F.col("region")), F.lit(""))))
            .drop("_state_key", "_state_region"))


def customer_region_table(customers: DataFrame, state_region: DataFrame) -> DataFrame:
    return customer_regions(customers, state_region).select(
        F.col("id").alias("customer_id"), "state",
        F.col("region").alias("stored_region"), F.col("region_derived").alias("region"))


def sales_fact(orders: DataFrame, items: DataFrame, products: DataFrame,
               customers: DataFrame, state_region: DataFrame,
               statuses=("Completed",)) -> DataFrame:
    """One row per valid line of an order in ``statuses``, with its product,
    customer, line revenue and profit, and the derived region.

    Lines of unknown orders, products or customers drop out (inner joins).
    """
    lines = clean_lines(items, ["id", "order_id", "product_id", "quantity", "unit_price",
                                "unit_cost"]).withColumnRenamed("id", "item_id")
    ords = completed_orders(orders, statuses, ["id", "customer_id", "order_date", "channel"]) \
        .withColumnRenamed("id", "order_id")
    prods = products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"),
        "category", "brand", "lifecycle")
    custs = customer_regions(customers, state_region).select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name"),
        "segment", "state", F.col("region").alias("stored_region"),
        F.col("region_derived").alias("region"))
    fact = (lines.join(ords, "order_id")
            .join(prods, "product_id")
            .join(custs, "customer_id"))
    return with_line_measures(fact).select(*FACT_COLUMNS)


def filter_sales(fact: DataFrame, start: dt.date | str | None = None,
                 end: dt.date | str | None = None, regions=REGIONS) -> DataFrame:
    """The dashboard's global filter.

    Keeps rows with ``start <= order_date <= end`` (a lone start means that
    one day; a missing bound means the fact's own first or last day, which
    keeps everything on that side) whose derived region is listed or null.
    """
    out = fact
    if start is not None:
        end = start if end is None else end
        out = out.where(F.col("order_date").between(F.lit(start).cast("date"),
                                                    F.lit(end).cast("date")))
    elif end is not None:
        out = out.where(F.col("order_date") <= F.lit(end).cast("date"))
    regions = list(regions)
    keep = F.col("region").isNull()
    if regions:
        keep = keep | F.col("region").isin(regions)
    return out.where(keep)


def sales_domain(fact: DataFrame) -> DataFrame:
    """First and last sale day and the sorted distinct regions (one row)."""
    return fact.agg(
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.array_sort(F.collect_set("region")).alias("regions"))


def completed_order_items(orders: DataFrame, items: DataFrame,
                          statuses=("Completed",)) -> DataFrame:
    """Distinct order lines whose order has one of ``statuses``.

    A semi join: a line appears once even when its order row repeats.
    """
    keep = orders.where(is_status("status", statuses)).select(F.col("id").alias("order_id"))
    return distinct_rows(items).join(keep, "order_id", "left_semi").select(
        "id", "order_id", "product_id", "quantity", "unit_price", "unit_cost",
        "discount_applied")


# Reference SQL (DuckDB) for the fact, over views named like the tables.
SALES_FACT_SQL = """
WITH lines AS (SELECT DISTINCT * FROM shop_order_item WHERE quantity > 0 AND unit_price >= 0),
ords AS (SELECT DISTINCT * FROM shop_order WHERE lower(trim(status)) = 'completed'),
cust AS (
  SELECT c.*, coalesce(sr.region, nullif(trim(c.region), '')) AS derived
  FROM shop_customer c LEFT JOIN state_region sr ON sr.state = upper(trim(c.state)))
SELECT l.id AS item_id, l.order_id, o.customer_id, l.product_id, o.order_date, o.channel,
       l.quantity, l.unit_price, l.unit_cost,
       l.unit_price * l.quantity AS revenue,
       (l.unit_price - l.unit_cost) * l.quantity AS profit,
       p.name AS product_name, p.category, p.brand, p.lifecycle,
       c.name AS customer_name, c.segment, c.state, c.region AS stored_region,
       c.derived AS region
FROM lines l
JOIN ords o ON l.order_id = o.id
JOIN shop_product p ON l.product_id = p.id
JOIN cust c ON o.customer_id = c.id
"""

# Lines of the dashboard selection with default parameters.
SALES_SELECTION_SQL = f"""
SELECT * FROM ({SALES_FACT_SQL}) f
WHERE f.region IS NULL OR f.region IN ('Sudeste', 'Sul', 'Nordeste', 'Centro-Oeste', 'Norte')
"""

LINE_MEASURES_SQL = """
SELECT id AS item_id, unit_price * quantity AS revenue,
       (unit_price - unit_cost) * quantity AS profit
FROM (SELECT DISTINCT * FROM shop_order_item)
"""

CUSTOMER_REGIONS_SQL = """
SELECT c.id AS customer_id, c.state, c.region AS stored_region,
       coalesce(sr.region, nullif(trim(c.region), '')) AS region
FROM shop_customer c LEFT JOIN state_region sr ON sr.state = upper(trim(c.state))
"""

SALES_DOMAIN_SQL = f"""
SELECT min(order_date) AS first_date, max(order_date) AS last_date,
       coalesce(list_sort(list(DISTINCT region) FILTER (WHERE region IS NOT NULL)), []) AS regions
FROM ({SALES_FACT_SQL})
"""

COMPLETED_ORDER_ITEMS_SQL = """
SELECT DISTINCT i.* FROM shop_order_item i
WHERE i.order_id IN (SELECT id FROM shop_order WHERE lower(trim(status)) = 'completed')
"""
