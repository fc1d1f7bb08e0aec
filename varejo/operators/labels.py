"""One spelling for every label of the stored tables.

Two stored values are the same label when they differ only in case, accents or
white space at the ends.  The spelling that most rows have wins.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The label columns of every table that has any.
LABEL_COLUMNS = {
    "shop_customer": ("segment", "city", "state", "region"),
    "shop_product": ("name", "category", "brand", "lifecycle"),
    "shop_order": ("status", "channel"),
}


def label_key(value: Column) -> Column:
    """The form in which all spellings of a label are equal.  Spark has no
    Unicode decomposition of its own; callers apply this to distinct values."""

    @F.pandas_udf("string")
    def key(values: pd.Series) -> pd.Series:
        def plain(text: str) -> str:
            letters = (c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
            return "".join(letters).lower().strip()
        return values.map(plain, na_action="ignore")

    return key(value)


def stored_values(table: DataFrame, name: str, columns: tuple[str, ...]) -> DataFrame:
    """(tbl, column_name, stored_value, rows): distinct rows with each value."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value")) for c in columns]))
    found = table.distinct().select(cells.alias("_c")).select("_c.*").where("stored_value is not null")
    return (found.groupBy("column_name", "stored_value").agg(F.count("*").alias("rows"))
            .select(F.lit(name).alias("tbl"), "column_name", "stored_value", "rows"))


def harmonised_values(values: DataFrame) -> DataFrame:
    """Adds to every stored value the most frequent spelling of its label; ties go
    to the first in code-point order."""
    keyed = values.withColumn("_key", label_key(F.col("stored_value")))
    best = keyed.groupBy("tbl", "column_name", "_key").agg(
        F.min(F.struct(-F.col("rows"), "stored_value"))["stored_value"].alias("harmonised"))
    return keyed.join(best, ["tbl", "column_name", "_key"]).select(
        "tbl", "column_name", "stored_value", "harmonised", "rows")


def with_harmonised(table: DataFrame, name: str, columns: tuple[str, ...], changed: DataFrame) -> DataFrame:
    """``table`` with the spellings of ``changed``, which lists only values that
    change, so the joins stay small for columns with few labels."""
    out = table
    for column in columns:
        own = changed.where((F.col("tbl") == name) & (F.col("column_name") == column)).select(
            F.col("stored_value").alias(column), F.col("harmonised").alias("_new"))
        out = out.join(own, column, "left").withColumn(column, F.coalesce("_new", column)).drop("_new")
    return out.select(table.columns)


# Reference SQL (DuckDB).
HARMONISE_VALUES_SQL = r"""
WITH v AS (
""" + " UNION ALL ".join(
    f"SELECT '{t}' AS tbl, '{c}' AS column_name, {c} AS stored_value, count(*) AS rows"
    f" FROM (SELECT DISTINCT * FROM {t}) WHERE {c} IS NOT NULL GROUP BY {c}"
    for t, columns in LABEL_COLUMNS.items() for c in columns) + r"""
), k AS (SELECT *, regexp_replace(lower(strip_accents(stored_value)), '^\s+|\s+$', '', 'g') AS key FROM v)
SELECT tbl, column_name, stored_value,
       first_value(stored_value) OVER (PARTITION BY tbl, column_name, key ORDER BY rows DESC, stored_value) AS harmonised, rows
FROM k
"""
