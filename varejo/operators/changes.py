"""Differences between two versions of a table with unique ids.

Rows are matched by id and compared column by column; two nulls are equal and
exact repeats count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .facts import distinct_rows

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per id that differs: ``change``, ``changed_columns`` (the names of a
    changed row's differing columns, in table order) and ``row``, the new values
    of an added or changed row."""
    columns = [c for c in new.columns if c != "id"]

    def side(df: DataFrame, name: str) -> DataFrame:
        return distinct_rows(df, new.columns).select(F.col("id").alias("id"), F.struct(*new.columns).alias(name))

    both = side(old, "_old").join(side(new, "row"), "id", "full")
    differing = F.concat_ws(",", *(F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"row.{c}")), F.lit(c)) for c in columns))
    change = (F.when(F.col("_old").isNull(), ADDED).when(F.col("row").isNull(), REMOVED)
              .when(differing != "", CHANGED))
    return (both.select("id", change.alias("change"), F.when(change == CHANGED, differing).alias("changed_columns"), "row")
            .where("change is not null"))


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The new version, from the distinct rows of the old one and the changes."""
    kept = distinct_rows(old).join(changes.select("id"), "id", "left_anti")
    return kept.select(old.columns).unionByName(changes.where("row is not null").select("row.*").select(old.columns))


def as_stored_on(tables: dict[str, DataFrame], day: dt.date) -> dict[str, DataFrame]:
    """The shop's tables as they were on ``day``: without customers signed up and
    orders placed later, the lines of those orders, and later delivery days."""
    end = F.lit(day)
    orders = tables["shop_order"]
    later = orders.where(F.col("order_date") > end).select(F.col("id").alias("order_id"))
    return tables | {
        "shop_customer": tables["shop_customer"].where(F.col("created_at").isNull() | (F.col("created_at") <= end)),
        "shop_order": orders.where(F.col("order_date") <= end).withColumn(
            "delivery_date", F.when(F.col("delivery_date") <= end, F.col("delivery_date"))),
        "shop_order_item": tables["shop_order_item"].join(later, "order_id", "left_anti")
        .select(tables["shop_order_item"].columns)}
