"""Product recommendations from what is bought together.

Names are compared only when they share a basket, so the work follows the
pairs within baskets and never all pairs of names.  Each name keeps its most
alike neighbours; a customer's scores add up the neighbours of everything they
bought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, scratch_path
from .facts import SALES_SELECTION_SQL
from .products import basket_pairs

#: Decimals to which likeness and scores are compared, so that the order in
#: which they are added up never decides a rank.
COMPARED_DIGITS = 9


def neighbours(baskets: DataFrame, k: int = 20) -> DataFrame:
    """(name, neighbour, likeness): for each name the ``k`` names most alike to
    it among those sharing a basket (order_id, product_name) with it.

    likeness = baskets with both / sqrt(baskets with one * baskets with the
    other); ties go by name.
    """
    held = baskets.groupBy("product_name").agg(F.count_distinct("order_id").alias("baskets"))
    sides = F.array(F.struct(F.col("name_a").alias("name"), F.col("name_b").alias("neighbour")),
                    F.struct(F.col("name_b").alias("name"), F.col("name_a").alias("neighbour")))
    both = basket_pairs(baskets).select(F.explode(sides).alias("_p"), "orders").select("_p.*", "orders")
    one = held.select(F.col("product_name").alias("name"), F.col("baskets").alias("_one"))
    other = held.select(F.col("product_name").alias("neighbour"), F.col("baskets").alias("_other"))
    alike = both.join(one, "name").join(other, "neighbour").withColumn(
        "likeness", F.col("orders") / F.sqrt(F.col("_one").cast("double") * F.col("_other")))
    best = Window.partitionBy("name").orderBy(F.desc(F.round("likeness", COMPARED_DIGITS)), "neighbour")
    return (alike.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k)
            .select("name", "neighbour", "likeness"))


def product_recommendations(sel: DataFrame, top: int = 10, k: int = 20) -> DataFrame:
    """(customer_id, rank, name, score): for each customer the ``top`` names they
    never bought with the highest sum of likeness to the names they bought.

    Customers without any scored name are absent.
    """
    # Read by the pair counts, the basket counts and each customer's names.
    baskets = materialize(sel.select("customer_id", "order_id", "product_name").distinct())
    # One row a name, saved so that the planner knows its size and broadcasts it unless
    # the catalogue is very large.  Each customer's names lie in one task, so their
    # scores then need no shuffle.  A name is its own neighbour without likeness, which
    # marks what a customer has bought.
    near = neighbours(baskets, k).groupBy("name").agg(F.collect_list(F.struct("neighbour", "likeness")).alias("near"))
    own = F.struct(F.col("name").alias("neighbour"), F.lit(None).cast("double").alias("likeness"))
    near = near.select(F.col("name").alias("product_name"), F.array_append("near", own).alias("near"))
    path = scratch_path(sel.sparkSession, "neighbours")
    near.write.parquet(path)
    near = sel.sparkSession.read.schema(near.schema).parquet(path)
    # Every row becomes k + 1, hence more tasks than usual.
    tasks = 4 * int(sel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bought = baskets.select("customer_id", "product_name").repartition(tasks, "customer_id").distinct()
    scored = (bought.join(near, "product_name").select("customer_id", F.inline("near"))
              .groupBy("customer_id", F.col("neighbour").alias("name"))
              .agg(F.sum("likeness").alias("score"), F.count_if(F.col("likeness").isNull()).alias("_own"))
              .where("_own = 0"))
    best = Window.partitionBy("customer_id").orderBy(F.desc(F.round("score", COMPARED_DIGITS)), "name")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("customer_id", "rank", "name", "score"))


# Reference SQL (DuckDB).
PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, order_id, product_name AS name FROM ({SALES_SELECTION_SQL})),
c AS (SELECT name, count(DISTINCT order_id) AS n FROM b GROUP BY 1),
p AS (SELECT x.name, y.name AS neighbour, count(*) AS n FROM b x JOIN b y USING (order_id)
      WHERE x.name <> y.name GROUP BY 1, 2),
l AS (SELECT p.name, p.neighbour, p.n / sqrt(CAST(c.n AS DOUBLE) * d.n) AS likeness
      FROM p JOIN c ON c.name = p.name JOIN c d ON d.name = p.neighbour
      QUALIFY row_number() OVER (PARTITION BY p.name ORDER BY round(likeness, 9) DESC, p.neighbour) <= 20),
o AS (SELECT DISTINCT customer_id, name FROM b),
s AS (SELECT o.customer_id, l.neighbour AS name, sum(l.likeness) AS score FROM o JOIN l ON l.name = o.name GROUP BY 1, 2)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, name) AS INTEGER) AS rank,
       name, score
FROM s ANTI JOIN o USING (customer_id, name)
QUALIFY rank <= 10
"""
