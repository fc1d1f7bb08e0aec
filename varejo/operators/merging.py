"""Customers stored more than once under one e-mail address.

Addresses are the same when they are equal in lower case and without white
space at the ends.  Missing, blank and over-long addresses identify nobody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EMAIL = 254


def person_key(email: str = "email") -> Column:
    """The address that identifies a person, null when it identifies nobody."""
    key = F.regexp_replace(F.lower(email), r"^\s+|\s+$", "")
    return F.when((F.length(email) <= MAX_EMAIL) & (key != ""), key)


def kept_ids(customers: DataFrame) -> DataFrame:
    """(customer_id, kept_id): every stored customer and the one with the lowest
    id under the same address, which is itself for most."""
    keyed = customers.select(F.col("id").alias("customer_id"), person_key().alias("_key"))
    known = keyed.where("_key is not null")
    lowest = known.groupBy("_key").agg(F.min("customer_id").alias("kept_id"))
    alone = keyed.where("_key is null").select("customer_id", F.col("customer_id").alias("kept_id"))
    return known.join(lowest, "_key").select("customer_id", "kept_id").unionByName(alone)


def merged_customers(customers: DataFrame, kept: DataFrame) -> DataFrame:
    """The kept records, each with the earliest signup day of its person."""
    members = customers.select(F.col("id").alias("customer_id"), "created_at").join(kept, "customer_id")
    first = members.groupBy(F.col("kept_id").alias("id")).agg(F.min("created_at").alias("_first"))
    return customers.join(first, "id").withColumn("created_at", F.col("_first")).select(customers.columns)


def moved_orders(orders: DataFrame, kept: DataFrame) -> DataFrame:
    """All orders under the kept customers; orders of unknown customers stay as
    they are."""
    moved = kept.where("customer_id <> kept_id")
    return orders.join(moved, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("kept_id", "customer_id")).select(orders.columns)


def merge_summary(customers: DataFrame, orders: DataFrame, kept: DataFrame) -> DataFrame:
    """(customer_id, members, created_at, orders) of every merged customer, from
    the merged tables and the map of ids."""
    members = kept.groupBy(F.col("kept_id").alias("id")).agg(F.count("*").alias("members"))
    bought = orders.groupBy(F.col("customer_id").alias("id")).agg(F.count_distinct(orders["id"]).alias("orders"))
    return (customers.select("id", "created_at").join(members, "id").join(bought, "id", "left")
            .select(F.col("id").alias("customer_id"), "members", "created_at",
                    F.coalesce("orders", F.lit(0).cast("long")).alias("orders")))


# Reference SQL (DuckDB).
MERGE_CUSTOMERS_SQL = r"""
WITH k AS (SELECT id, created_at, CASE WHEN length(email) <= 254
             THEN nullif(regexp_replace(lower(email), '^\s+|\s+$', '', 'g'), '') END AS key FROM shop_customer),
m AS (SELECT id, created_at, CASE WHEN key IS NULL THEN id ELSE min(id) OVER (PARTITION BY key) END AS kept FROM k),
o AS (SELECT m.kept, count(DISTINCT o.id) AS orders FROM shop_order o JOIN m ON m.id = o.customer_id GROUP BY 1)
SELECT m.kept AS customer_id, count(*) AS members, min(m.created_at) AS created_at, coalesce(any_value(o.orders), 0) AS orders
FROM m LEFT JOIN o ON o.kept = m.kept GROUP BY 1
"""
