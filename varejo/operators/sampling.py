"""Weighted draws, purchase caps, planted faults and surrogate keys.

Randomness is always a hash of (seed, row key), never ``rand()``: the same
seed gives the same rows under any partitioning, after task retries and
after an executor is lost and its partitions are recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import LIFECYCLE_WEIGHTS, lookup_weight, uniform
from ..session import materialize
from .facts import distinct_rows

DEFAULT_PERSONAS = (("OneTime", 0.7), ("Leal", 0.2), ("VIP", 0.1))
PURCHASE_CAP = 30

LATE_DELIVERY_RATE = 0.005
BULK_LINE_RATE = 0.002
PRICE_ERROR_RATE = 0.002
LATE_DAYS = (30, 90)
BULK_UNITS = (20, 50)
ERROR_PRICE = "1.99"


def weighted_sample(df: DataFrame, weight, k: int, key: str = "id", by: tuple[str, ...] = (),
                    seed: int = 42) -> DataFrame:
    """``k`` distinct rows per group (all if fewer), drawn one after another
    without replacement with probability proportional to ``weight``.

    Each row gets the key -ln(u) / w (Efraimidis and Spirakis, 2006); the k
    smallest keys of a group are exactly a successive weighted draw.  The
    rank filter lets Spark keep only each partition's k best rows per group
    before the shuffle, so a huge group never reaches one task whole.
    """
    w = weight if not isinstance(weight, str) else F.col(weight)
    u = uniform(seed, "weighted_sample", key)
    keyed = df.withColumn("_w", w.cast("double")).where(F.col("_w") > 0) \
        .withColumn("_key", -F.log(u) / F.col("_w"))
    win = Window.partitionBy(*by).orderBy("_key", key) if by else Window.orderBy("_key", key)
    return keyed.withColumn("_rn", F.row_number().over(win)).where(F.col("_rn") <= k) \
        .drop("_w", "_key", "_rn")


def sample_products(products: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """k products per stored category, weighted by lifecycle."""
    weighted = products.withColumn("_weight", lookup_weight("lifecycle", LIFECYCLE_WEIGHTS))
    return weighted_sample(weighted, "_weight", k, "id", ("category",), seed).select(
        "category", F.col("id").alias("product_id"))


def weighted_assign(df: DataFrame, choices=DEFAULT_PERSONAS, key: str = "id",
                    seed: int = 42, out: str = "persona") -> DataFrame:
    """One independent weighted draw per row, with replacement.

    ``choices`` is a list of (name, weight) pairs or a DataFrame with
    ``choice`` and ``weight`` columns; both give the same draws.
    """
    if not isinstance(choices, DataFrame):
        choices = df.sparkSession.createDataFrame(
            [(str(n), float(w)) for n, w in choices], "choice string, weight double")
    return weighted_choice(df, choices, key, seed=seed, out=out)


def prefix_sums(df: DataFrame, order: list[str], value: str, out: str = "_before",
                partitions: int | None = None) -> DataFrame:
    """Adds ``out`` = sum of ``value`` over all rows ordered before each row.

    Distributed: rows are range-partitioned on ``order`` (which must be
    unique), each partition sums its own rows in order, and a prefix sum over
    the per-partition totals (one row per partition) gives each partition its
    offset.  The ranged table is materialised so both uses see the same
    partitions.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n_parts, *order)
                         .withColumn("_part", F.spark_partition_id()))
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_t"))
    offsets = totals.select("_part", F.coalesce(F.sum("_t").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    return (ranged.withColumn("_in", F.coalesce(F.sum(value).over(local), F.lit(0)))
            .join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_off") + F.col("_in"))
            .drop("_part", "_in", "_off"))


def weighted_choice(rows: DataFrame, choices: DataFrame, key: str = "id",
                    choice: str = "choice", weight: str = "weight", seed: int = 42,
                    out: str = "choice") -> DataFrame:
    """One independent weighted draw per row from a choice table of any size.

    The choices, in ``choice`` order, cut (0, 1) into intervals [lo, hi)
    proportional to their weights (prefix sums, computed distributed).  Each
    row's hash-uniform u picks the interval holding it through a bucketed
    range join: u and every interval are mapped to buckets of width 1/B, the
    join is an equi-join on the bucket followed by lo <= u < hi, and an
    interval is copied once per bucket it overlaps, so the bucket table has
    at most (choices + B) rows.
    """
    spark = rows.sparkSession
    # Decimal sums are exact, so each interval ends just where the next begins.
    c = choices.select(F.col(choice).alias("_c"), F.col(weight).cast("decimal(26,12)").alias("_w")) \
        .where(F.col("_w") > 0).groupBy("_c").agg(F.sum("_w").alias("_w"))
    c = prefix_sums(c, ["_c"], "_w")
    stats = c.agg(F.sum("_w").alias("total"), F.count(F.lit(1)).alias("n"),
                  F.max("_before").alias("last")).first()
    if not stats["n"]:
        raise ValueError("no choice has a positive weight")
    total, buckets = float(stats["total"]), int(min(max(stats["n"], 1), 1 << 20))
    lo = F.col("_before").cast("double") / total
    # The last interval is closed at the top so rounding never leaves u uncovered.
    hi = F.when(F.col("_before") == F.lit(stats["last"]), F.lit(2.0)) \
        .otherwise((F.col("_before") + F.col("_w")).cast("double") / total)
    intervals = c.select("_c", lo.alias("_lo"), hi.alias("_hi"))
    first_b = F.floor(F.col("_lo") * buckets).cast("long")
    last_b = F.least(F.ceil(F.col("_hi") * buckets).cast("long") - 1, F.lit(buckets - 1))
    spread = intervals.select("*", F.explode(F.sequence(first_b, F.greatest(first_b, last_b)))
                              .alias("_b"))
    u = uniform(seed, "weighted_choice", key)
    drawn = rows.withColumn("_u", u).withColumn(
        "_b", F.least(F.floor(F.col("_u") * buckets).cast("long"), F.lit(buckets - 1)))
    joined = drawn.join(spread, "_b").where((F.col("_lo") <= F.col("_u"))
                                            & (F.col("_u") < F.col("_hi")))
    return joined.drop("_b", "_u", "_lo", "_hi").withColumnRenamed("_c", out)


def assign_personas(customers: DataFrame, choices=DEFAULT_PERSONAS, seed: int = 42) -> DataFrame:
    return weighted_assign(customers, choices, "id", seed).select(
        F.col("id").alias("customer_id"), "persona")


def cap_per_customer(orders: DataFrame, cap: int = PURCHASE_CAP) -> DataFrame:
    """Each customer's first ``cap`` distinct orders by (order_date, id).

    The rank filter is planned as a per-partition group limit before the
    shuffle, so a customer with millions of orders sends at most ``cap``
    rows per partition.
    """
    d = distinct_rows(orders, ["id", "customer_id", "order_date"]) \
        .where(F.col("customer_id").isNotNull())
    win = Window.partitionBy("customer_id").orderBy("order_date", "id")
    return (d.withColumn("seq", F.row_number().over(win).cast("int"))
            .where(F.col("seq") <= cap).select("id", "customer_id", "order_date", "seq"))


def inject_anomalies(orders: DataFrame, items: DataFrame, seed: int = 42):
    """Plants labelled faults into copies of the orders and lines.

    Returns (orders, items, faults).  Independently per key: an order is
    delivered 30 to 90 days late with probability 0.005; an order with lines
    is cut to its lowest-id line with 20 to 50 units with probability 0.002;
    a line is priced 1.99 with probability 0.002.
    """
    from decimal import Decimal
    ords = distinct_rows(orders)
    lines = distinct_rows(items)
    late = uniform(seed, "late_delivery", "id") < LATE_DELIVERY_RATE
    late_days = (F.floor(uniform(seed, "late_days", "id") * (LATE_DAYS[1] - LATE_DAYS[0] + 1))
                 + LATE_DAYS[0]).cast("int")
    ords = ords.withColumn("_late", late).withColumn(
        "delivery_date", F.when(F.col("_late"), F.date_add("order_date", late_days))
        .otherwise(F.col("delivery_date")))
    # Orders picked for a bulk line must have lines; the first line of each
    # order is found with a grouped min (partial aggregation), not a window.
    first_line = lines.groupBy("order_id").agg(F.min("id").alias("_first"))
    bulk_orders = first_line.where(uniform(seed, "bulk_line", "order_id") < BULK_LINE_RATE)
    units = (F.floor(uniform(seed, "bulk_units", "order_id") * (BULK_UNITS[1] - BULK_UNITS[0] + 1))
             + BULK_UNITS[0]).cast("int")
    bulk_orders = bulk_orders.withColumn("_units", units)
    lines = (lines.join(bulk_orders, "order_id", "left")
             .where(F.col("_first").isNull() | (F.col("id") == F.col("_first")))
             .withColumn("_bulk", F.col("_first").isNotNull())
             .withColumn("quantity", F.when(F.col("_bulk"), F.col("_units"))
                         .otherwise(F.col("quantity")))
             .withColumn("_price_error", uniform(seed, "price_error", "id") < PRICE_ERROR_RATE)
             .withColumn("unit_price", F.when(F.col("_price_error"),
                                              F.lit(Decimal(ERROR_PRICE)).cast("decimal(10,2)"))
                         .otherwise(F.col("unit_price"))))
    faults = (ords.where("_late").select(F.lit("shop_order").alias("tbl"), "id",
                                         F.lit("late_delivery").alias("fault"))
              .unionByName(bulk_orders.select(F.lit("shop_order").alias("tbl"),
                                              F.col("order_id").alias("id"),
                                              F.lit("bulk_line").alias("fault")))
              .unionByName(lines.where("_price_error").select(
                  F.lit("shop_order_item").alias("tbl"), "id",
                  F.lit("price_error").alias("fault"))))
    out_orders = ords.drop("_late")
    out_items = lines.select(*items.columns)
    return out_orders, out_items, faults


def dense_keys(df: DataFrame, key: str, out: str, partitions: int | None = None) -> DataFrame:
    """Numbers the distinct values of ``key`` 1, 2, 3, ... in ascending order.

    Distributed and independent of the input's partitioning: the values are
    range-partitioned and sorted within partitions, each row takes its
    position inside its partition, and a prefix sum over the per-partition
    counts (one small row per partition) turns positions into global ranks.
    The ranged table is checkpointed so that both uses see the same
    partitions.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    mask = (1 << 33) - 1
    ranged = materialize(keys.repartitionByRange(n_parts, key).sortWithinPartitions(key)
              .withColumn("_mono", F.monotonically_increasing_id())
              .select(key, F.shiftright("_mono", 33).alias("_part"),
                      (F.col("_mono").bitwiseAND(F.lit(mask)) + 1).alias("_pos")))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .select(key, (F.col("_off") + F.col("_pos")).cast("long").alias(out)))


def assign_keys(feed: DataFrame) -> DataFrame:
    """New 64-bit surrogate keys for feed orders and lines.

    ``new_order_id`` is the dense rank of the natural order id and
    ``new_line_id`` the dense rank of the event id, so both are positive,
    unique, shared by all lines of one order, and the same for the same
    input under any partitioning.
    """
    events = feed.dropDuplicates(["event_id"]).select("event_id", "order_id")
    order_keys = dense_keys(events, "order_id", "new_order_id")
    line_keys = dense_keys(events, "event_id", "new_line_id")
    return (events.join(order_keys, "order_id", "left").join(line_keys, "event_id")
            .select("event_id", "order_id", "new_order_id", "new_line_id"))


CAP_PER_CUSTOMER_SQL = """
SELECT id, customer_id, order_date, seq FROM (
  SELECT id, customer_id, order_date,
         CAST(row_number() OVER (PARTITION BY customer_id ORDER BY order_date, id) AS INTEGER) AS seq
  FROM (SELECT DISTINCT * FROM shop_order) WHERE customer_id IS NOT NULL)
WHERE seq <= 30
"""
