"""Product analytics: catalogue, lifecycles, leaderboards and basket pairs.

Products are grouped by their stored name, so namesakes with different ids
merge, as the dashboard shows them.  Top-n reports sort with a limit, which
Spark plans as a per-partition top-n followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import LIFECYCLE_WEIGHTS, SEGMENT_WEIGHTS, lookup_weight, thousands

LIFECYCLES = ("Viral", "Stable", "Obsolete")
UNKNOWN_LIFECYCLE = "Desconhecido"


def product_catalog(products: DataFrame) -> DataFrame:
    """id, name, lifecycle and category in name order (ties by id)."""
    return products.select("id", "name", "lifecycle", "category").orderBy("name", "id")


def filter_lifecycle(products: DataFrame, lifecycle: str | None = None) -> DataFrame:
    """Products of one lifecycle (a missing label counts as Stable), or all."""
    if lifecycle is None:
        return products
    return products.where(F.coalesce(F.col("lifecycle"), F.lit("Stable")) == lifecycle)


def lifecycle_mix(products: DataFrame) -> DataFrame:
    """Count and percent of the catalogue per lifecycle, zeros included."""
    counts = products.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col("lifecycle") == name).alias(name) for name in LIFECYCLES])
    stack = ", ".join(f"'{n}', `{n}`" for n in LIFECYCLES)
    long = counts.selectExpr("_n", f"stack({len(LIFECYCLES)}, {stack}) AS (lifecycle, products)")
    return long.select(
        "lifecycle", F.col("products").cast("long").alias("products"),
        F.when(F.col("_n") > 0, 100.0 * F.col("products") / F.col("_n"))
        .otherwise(F.lit(0.0)).alias("pct"))


def product_sales(fact: DataFrame) -> DataFrame:
    """Per product name: units, mean unit price, sum of unit prices (quantity
    ignored) and true revenue."""
    return fact.groupBy(F.col("product_name").alias("name")).agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.avg("unit_price").cast("double").alias("unit_price_mean"),
        F.sum("unit_price").alias("unit_price_sum"),
        F.sum("revenue").alias("revenue"))


def catalog_sales(products: DataFrame, fact: DataFrame, lifecycle: str | None = None) -> DataFrame:
    """Every catalogue product (optionally of one lifecycle) with the all-time
    totals of its name; unsold products get zeros and a null mean price."""
    sales = product_sales(fact)
    cat = filter_lifecycle(products, lifecycle)
    return (cat.join(sales, "name", "left")
            .select(F.col("id").alias("product_id"), "name", "category", "lifecycle",
                    F.coalesce("quantity", F.lit(0).cast("long")).alias("quantity"),
                    "unit_price_mean",
                    F.coalesce("unit_price_sum", F.lit(0).cast("decimal(20,2)"))
                    .alias("unit_price_sum"),
                    F.coalesce("revenue", F.lit(0).cast("decimal(31,2)")).alias("revenue")))


def lifecycle_reasons(catalog: DataFrame, value_col: str = "unit_price_sum") -> DataFrame:
    """Explains each product's lifecycle label from the sales of its name.

    Thresholds and texts are the dashboard's: units above 1,000 or value
    above 50,000 for Viral, 500 and 20,000 for Stable, fewer than 100 units
    for anything else.  A missing label means Stable.
    """
    q = F.col("quantity")
    v = F.col(value_col)
    qtxt = thousands(q)
    vtxt = thousands(F.bround(v, 0))
    life = F.coalesce(F.col("lifecycle"), F.lit("Stable"))
    reason = (
        F.when(life == "Viral",
               F.when(q > 1000, F.concat(F.lit("Alto volume: "), qtxt, F.lit(" unidades")))
               .when(v > 50000, F.concat(F.lit("Alto faturamento: R$ "), vtxt))
               .otherwise(F.lit("Tendência crescente")))
        .when(life == "Stable",
              F.when(q > 500, F.concat(F.lit("Volume consistente: "), qtxt, F.lit(" unidades")))
              .when(v > 20000, F.concat(F.lit("Faturamento estável: R$ "), vtxt))
              .otherwise(F.lit("Desempenho previsível")))
        .otherwise(
            F.when(q < 100, F.concat(F.lit("Baixo volume: "), qtxt, F.lit(" unidades")))
            .otherwise(F.concat(F.lit("Vendas em declínio: "), qtxt, F.lit(" unidades")))))
    return catalog.select("product_id", "name", "category", "lifecycle", reason.alias("reason"))


def quantity_by_name(lines: DataFrame, name_col: str = "product_name") -> DataFrame:
    """Total units per product name."""
    return lines.groupBy(F.col(name_col).alias("name")).agg(
        F.sum("quantity").cast("long").alias("quantity"))


def ranked_top(df: DataFrame, n: int, order: list, value_cols: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1..n as ``rank``.

    The limit runs first (a per-partition top-n and a merge of at most n rows
    per partition), so the numbering window only ever sees n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *value_cols)


def top_products(sel: DataFrame, n: int = 10) -> DataFrame:
    """Names with the most units, ties by name ascending."""
    return ranked_top(quantity_by_name(sel), n, [F.desc("quantity"), F.asc("name")],
                      ["name", "quantity"])


def product_leaderboard(quantities: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` (5 to 100) names by units; ties by name descending, as the
    cached leaderboard orders them."""
    if not 5 <= n <= 100:
        raise ValueError("n must lie between 5 and 100")
    return ranked_top(quantities, n, [F.desc("quantity"), F.desc("name")], ["name", "quantity"])


def newest_lifecycle(products: DataFrame) -> DataFrame:
    """Per name, the lifecycle of the product with the highest id."""
    return products.groupBy("name").agg(
        F.max_by(F.struct("lifecycle"), "id")["lifecycle"].alias("lifecycle"))


def tag_lifecycle(top: DataFrame, products: DataFrame) -> DataFrame:
    """Adds each name's newest lifecycle, ``Desconhecido`` when none."""
    return (top.join(newest_lifecycle(products), "name", "left")
            .select("rank", "name", "quantity",
                    F.coalesce("lifecycle", F.lit(UNKNOWN_LIFECYCLE)).alias("lifecycle"))
            .orderBy("rank"))


def basket_pairs(sel: DataFrame) -> DataFrame:
    """Orders holding each unordered pair of distinct product names.

    Each order's basket is gathered once as a set of names.  Every name is then
    paired with the later ones of its basket, row by row, so no task holds more
    than one basket's names for it; pair counts are summed with partial
    aggregation.
    """
    baskets = sel.groupBy("order_id").agg(F.collect_set("product_name").alias("names"))
    first = baskets.where(F.size("names") > 1).select("names", F.explode("names").alias("name_a"))
    pairs = first.select("name_a", F.explode(F.filter("names", lambda n: n > F.col("name_a"))).alias("name_b"))
    return pairs.groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("orders"))


def top_pairs(pairs: DataFrame, n: int = 8) -> DataFrame:
    """Most frequent pairs, labelled ``a + b``; ties by names ascending."""
    order = [F.desc("orders"), F.asc("name_a"), F.asc("name_b")]
    top = pairs.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      F.concat_ws(" + ", "name_a", "name_b").alias("label"), "orders")


def pick_weights(products: DataFrame, segments: DataFrame) -> DataFrame:
    """Selection weight per product (by lifecycle) and customer (by segment)."""
    p = products.select(F.lit("product").alias("kind"), "id",
                        lookup_weight("lifecycle", LIFECYCLE_WEIGHTS).alias("weight"))
    c = segments.select(F.lit("customer").alias("kind"), F.col("customer_id").alias("id"),
                        lookup_weight("segment", SEGMENT_WEIGHTS).alias("weight"))
    return p.unionByName(c)


_PRODUCT_SALES_TEMPLATE = """
SELECT product_name AS name, sum(quantity)::BIGINT AS quantity,
       avg(CAST(unit_price AS DOUBLE)) AS unit_price_mean, sum(unit_price) AS unit_price_sum,
       sum(revenue) AS revenue
FROM ({fact}) GROUP BY 1
"""

_TOP_PRODUCTS_TEMPLATE = """
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, name) AS INTEGER) AS rank, name, quantity
FROM (SELECT product_name AS name, sum(quantity)::BIGINT AS quantity FROM ({sel}) GROUP BY 1)
ORDER BY quantity DESC, name LIMIT 10
"""

_BASKET_PAIRS_TEMPLATE = """
WITH n AS (SELECT DISTINCT order_id, product_name AS name FROM ({sel}))
SELECT a.name AS name_a, b.name AS name_b, count(*) AS orders
FROM n a JOIN n b ON a.order_id = b.order_id AND a.name < b.name GROUP BY 1, 2
"""

_TOP_PAIRS_TEMPLATE = """
SELECT CAST(row_number() OVER (ORDER BY orders DESC, name_a, name_b) AS INTEGER) AS rank,
       name_a || ' + ' || name_b AS label, orders
FROM ({pairs}) ORDER BY orders DESC, name_a, name_b LIMIT 8
"""

_CATALOG_SALES_TEMPLATE = """
WITH s AS ({sales})
SELECT p.id AS product_id, p.name, p.category, p.lifecycle, coalesce(s.quantity, 0) AS quantity,
       s.unit_price_mean, coalesce(s.unit_price_sum, 0) AS unit_price_sum,
       coalesce(s.revenue, 0) AS revenue
FROM shop_product p LEFT JOIN s ON s.name = p.name
"""

PRODUCT_CATALOG_SQL = """
SELECT id, name, lifecycle, category FROM shop_product ORDER BY name, id
"""

LIFECYCLE_MIX_SQL = """
WITH l(lifecycle) AS (VALUES ('Viral'), ('Stable'), ('Obsolete'))
SELECT l.lifecycle, (SELECT count(*) FROM shop_product p WHERE p.lifecycle = l.lifecycle) AS products,
       100.0 * (SELECT count(*) FROM shop_product p WHERE p.lifecycle = l.lifecycle)
             / (SELECT count(*) FROM shop_product) AS pct
FROM l
"""

_PRODUCT_TOTALS = """
WITH lines AS (SELECT DISTINCT * FROM shop_order_item WHERE quantity > 0 AND unit_price >= 0),
ords AS (SELECT DISTINCT id FROM shop_order WHERE lower(trim(status)) = 'completed')
SELECT p.name, sum(l.quantity)::BIGINT AS quantity
FROM lines l JOIN ords o ON l.order_id = o.id JOIN shop_product p ON l.product_id = p.id
GROUP BY 1
"""

PRODUCT_QUANTITY_TOTALS_SQL = _PRODUCT_TOTALS

PRODUCT_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, name DESC) AS INTEGER) AS rank, name, quantity
FROM ({_PRODUCT_TOTALS}) ORDER BY quantity DESC, name DESC LIMIT 10
"""

LEADERBOARD_LIFECYCLE_SQL = f"""
WITH top AS ({PRODUCT_LEADERBOARD_SQL}),
newest AS (SELECT name, lifecycle FROM shop_product
           QUALIFY row_number() OVER (PARTITION BY name ORDER BY id DESC) = 1)
SELECT t.rank, t.name, t.quantity, coalesce(n.lifecycle, 'Desconhecido') AS lifecycle
FROM top t LEFT JOIN newest n ON n.name = t.name
"""

PICK_WEIGHTS_PRODUCTS_SQL = """
SELECT 'product' AS kind, id,
       CASE lifecycle WHEN 'Viral' THEN 5.0 WHEN 'Stable' THEN 1.0 WHEN 'Obsolete' THEN 0.1
            ELSE 1.0 END AS weight
FROM shop_product
"""

_LIFECYCLE_REASONS_TEMPLATE = """
WITH c AS ({catalog})
SELECT product_id, name, category, lifecycle,
  CASE coalesce(lifecycle, 'Stable')
    WHEN 'Viral' THEN CASE
      WHEN quantity > 1000 THEN 'Alto volume: ' || format('{{:,}}', quantity) || ' unidades'
      WHEN unit_price_sum > 50000 THEN 'Alto faturamento: R$ ' || format('{{:,}}', CAST(round_even(unit_price_sum, 0) AS BIGINT))
      ELSE 'Tendência crescente' END
    WHEN 'Stable' THEN CASE
      WHEN quantity > 500 THEN 'Volume consistente: ' || format('{{:,}}', quantity) || ' unidades'
      WHEN unit_price_sum > 20000 THEN 'Faturamento estável: R$ ' || format('{{:,}}', CAST(round_even(unit_price_sum, 0) AS BIGINT))
      ELSE 'Desempenho previsível' END
    ELSE CASE
      WHEN quantity < 100 THEN 'Baixo volume: ' || format('{{:,}}', quantity) || ' unidades'
      ELSE 'Vendas em declínio: ' || format('{{:,}}', quantity) || ' unidades' END
  END AS reason
FROM c
"""

_PICK_WEIGHTS_TEMPLATE = """
SELECT 'product' AS kind, id,
       CASE lifecycle WHEN 'Viral' THEN 5.0 WHEN 'Stable' THEN 1.0 WHEN 'Obsolete' THEN 0.1
            ELSE 1.0 END AS weight
FROM shop_product
UNION ALL
SELECT 'customer', customer_id,
       CASE segment WHEN 'VIP' THEN 15.0 WHEN 'Leal' THEN 5.0 ELSE 1.0 END
FROM ({segments})
"""


def _reference_sql():
    from .customers import RFM_SEGMENTS_SQL
    from .facts import SALES_FACT_SQL, SALES_SELECTION_SQL
    sales = _PRODUCT_SALES_TEMPLATE.format(fact=SALES_FACT_SQL)
    catalog = _CATALOG_SALES_TEMPLATE.format(sales=sales)
    pairs = _BASKET_PAIRS_TEMPLATE.format(sel=SALES_SELECTION_SQL)
    return {
        "PRODUCT_SALES_SQL": sales,
        "CATALOG_SALES_SQL": catalog,
        "LIFECYCLE_REASONS_SQL": _LIFECYCLE_REASONS_TEMPLATE.format(catalog=catalog),
        "TOP_PRODUCTS_SQL": _TOP_PRODUCTS_TEMPLATE.format(sel=SALES_SELECTION_SQL),
        "BASKET_PAIRS_SQL": pairs,
        "TOP_PAIRS_SQL": _TOP_PAIRS_TEMPLATE.format(pairs=pairs),
        "PICK_WEIGHTS_SQL": _PICK_WEIGHTS_TEMPLATE.format(segments=RFM_SEGMENTS_SQL),
    }


# Reference SQL (DuckDB) for the product reports.
_SQL = _reference_sql()
PRODUCT_SALES_SQL = _SQL["PRODUCT_SALES_SQL"]
CATALOG_SALES_SQL = _SQL["CATALOG_SALES_SQL"]
LIFECYCLE_REASONS_SQL = _SQL["LIFECYCLE_REASONS_SQL"]
TOP_PRODUCTS_SQL = _SQL["TOP_PRODUCTS_SQL"]
BASKET_PAIRS_SQL = _SQL["BASKET_PAIRS_SQL"]
TOP_PAIRS_SQL = _SQL["TOP_PAIRS_SQL"]
PICK_WEIGHTS_SQL = _SQL["PICK_WEIGHTS_SQL"]
