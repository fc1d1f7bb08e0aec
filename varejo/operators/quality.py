"""Data contracts and audits of the stored tables.

Parquet enforces none of the store's rules, so every check returns
violation rows ``(tbl, id, rule)`` and the caller decides whether to fail or
quarantine.  Each check is a single scan (rules are evaluated together and
exploded), a grouped count, or an anti join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cost_from_price
from ..sources.schemas import SCHEMAS, STORE_TABLES
from .facts import distinct_rows

# Maximum lengths (characters) of the text columns, per table.
MAX_LENGTHS = {
    "shop_customer": {"name": 100, "email": 254, "segment": 10, "city": 50, "state": 30,
                      "region": 30},
    "shop_product": {"name": 100, "category": 50, "brand": 50, "lifecycle": 20},
    "shop_order": {"status": 10, "channel": 10},
    "shop_order_item": {},
}

# Allowed values of the enumerated columns, exact and case-sensitive.
CHOICES = {
    "shop_customer": {"segment": ("Gold", "Silver", "Bronze")},
    "shop_product": {"lifecycle": ("Stable", "Viral", "Obsolete")},
    "shop_order": {"status": ("Completed", "Pending", "Cancelled", "Returned"),
                   "channel": ("Online", "Store", "Phone", "App")},
    "shop_order_item": {},
}


def item_rules() -> list:
    """The four check rules of order lines as (rule, broken-when) pairs."""
    return [
        ("quantity_gt_0", F.col("quantity") <= 0),
        ("unit_price_gte_0", F.col("unit_price") < 0),
        ("unit_cost_gte_0", F.col("unit_cost") < 0),
        ("discount_gte_0", F.col("discount_applied") < 0),
    ]


def _explode_rules(df: DataFrame, tbl: str, rules) -> DataFrame:
    """One row per (row, broken rule) from (name, condition) pairs."""
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.select(F.lit(tbl).alias("tbl"), "id", F.explode(flags).alias("rule"))


def item_rule_violations(items: DataFrame) -> DataFrame:
    """Lines breaking the quantity, price, cost and discount checks."""
    return _explode_rules(distinct_rows(items), "shop_order_item", item_rules())


def column_rules(tbl: str) -> list:
    """(rule, condition) pairs for one table: not_null, max_length, choice."""
    rules = []
    for f in SCHEMAS[tbl].fields:
        rules.append((f"not_null:{f.name}", F.col(f.name).isNull()))
    for c, n in MAX_LENGTHS[tbl].items():
        rules.append((f"max_length:{c}", F.length(c) > n))
    for c, allowed in CHOICES[tbl].items():
        rules.append((f"choice:{c}", ~F.col(c).isin(list(allowed))))
    return rules


def column_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values, values too long and values outside their choices,
    over the distinct rows of each table."""
    out = None
    for tbl in STORE_TABLES:
        part = _explode_rules(distinct_rows(tables[tbl]), tbl, column_rules(tbl))
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_keys(tables: dict[str, DataFrame], distinct: bool = False) -> DataFrame:
    """Key values held by two or more stored rows: every table's id and the
    customers' email (compared as stored; nulls never count).

    With ``distinct`` the rows are first reduced to distinct rows, which
    reports only true key conflicts rather than exact repeats.
    """
    parts = []
    for tbl in STORE_TABLES:
        df = distinct_rows(tables[tbl]) if distinct else tables[tbl]
        keys = [("id", F.col("id"))]
        if tbl == "shop_customer":
            keys.append(("email", F.col("email")))
        for name, c in keys:
            parts.append(df.where(c.isNotNull()).groupBy(c.alias("_k"))
                         .agg(F.count(F.lit(1)).alias("rows"))
                         .where(F.col("rows") > 1)
                         .select(F.lit(tbl).alias("tbl"), F.lit(name).alias("key_column"),
                                 F.col("_k").cast("string").alias("key_value"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct orders and lines pointing to a missing customer, order or
    product (null references are not reported)."""
    cust = tables["shop_customer"].select(F.col("id").alias("_ref"))
    prod = tables["shop_product"].select(F.col("id").alias("_ref"))
    ords = tables["shop_order"]
    items = tables["shop_order_item"]
    order_ids = ords.select(F.col("id").alias("_ref"))

    def missing(df, col, parents, tbl, rule):
        d = distinct_rows(df, ["id", col]).where(F.col(col).isNotNull())
        return (d.join(parents.distinct(), d[col] == parents["_ref"], "left_anti")
                .select(F.lit(tbl).alias("tbl"), "id", F.lit(rule).alias("rule")))

    return (missing(ords, "customer_id", cust, "shop_order", "customer_fk")
            .unionByName(missing(items, "order_id", order_ids, "shop_order_item", "order_fk"))
            .unionByName(missing(items, "product_id", prod, "shop_order_item", "product_fk")))


def conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that differing rows share; exact repeats are no conflict.

    Rows are compared by two 64-bit hashes of all their cells.  Their extremes are
    combined before the shuffle, however many rows hold one key.
    """
    cells = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
    hashes = df.where(F.col(key).isNotNull()).select(
        key, *[F.xxhash64(F.lit(k), *cells).alias(f"_h{k}") for k in range(2)])
    ends = hashes.groupBy(key).agg(*[end(h).alias(f"{h}_{end.__name__}")
                                     for h in ("_h0", "_h1") for end in (F.min, F.max)])
    return ends.where("_h0_min <> _h0_max or _h1_min <> _h1_max").select(key)


def missing_parents(df: DataFrame, key: str, parents: DataFrame) -> DataFrame:
    """Values of ``key`` that are the id of no row of ``parents``."""
    return (df.select(key).where(F.col(key).isNotNull()).distinct()
            .join(parents.select(F.col("id").alias(key)).distinct(), key, "left_anti"))


def broken_rules(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table's distinct rows with ``rules``, the sorted names of all rules that
    the row itself breaks (empty when it is clean).

    Rules on a row's own cells are tested in one pass.  For keys and references only
    the offending key values are sought and joined back, so whole rows never move to
    meet their parents.
    """
    by_key = {t: [("id", "unique:id", conflicting_keys(tables[t], "id"))] for t in STORE_TABLES}
    by_key["shop_customer"].append(("email", "unique:email", conflicting_keys(tables["shop_customer"], "email")))
    for tbl, key, parent, rule in (("shop_order", "customer_id", "shop_customer", "customer_fk"),
                                   ("shop_order_item", "order_id", "shop_order", "order_fk"),
                                   ("shop_order_item", "product_id", "shop_product", "product_fk")):
        by_key[tbl].append((key, rule, missing_parents(tables[tbl], key, tables[parent])))
    out = {}
    for tbl in STORE_TABLES:
        rows = distinct_rows(tables[tbl])
        found = [F.when(broken, F.lit(rule)) for rule, broken in
                 column_rules(tbl) + (item_rules() if tbl == "shop_order_item" else [])]
        for i, (key, rule, values) in enumerate(by_key[tbl]):
            marks = values.select(F.col(key).alias(f"_key{i}"), F.lit(rule).alias(f"_rule{i}"))
            rows = rows.join(marks, F.col(key) == F.col(f"_key{i}"), "left")
            found.append(F.col(f"_rule{i}"))
        out[tbl] = rows.select(*tables[tbl].columns, F.sort_array(F.array_compact(F.array(*found))).alias("rules"))
    return out


def fill_defaults(products: DataFrame, items: DataFrame) -> DataFrame:
    """Defaults of later schema versions: lifecycle Stable, discount 0."""
    p = products.select(F.lit("shop_product").alias("tbl"), "id",
                        F.coalesce("lifecycle", F.lit("Stable")).alias("lifecycle"),
                        F.lit(None).cast("decimal(5,2)").alias("discount_applied"))
    i = distinct_rows(items, ["id", "discount_applied"]).select(
        F.lit("shop_order_item").alias("tbl"), "id", F.lit(None).cast("string").alias("lifecycle"),
        F.coalesce("discount_applied", F.lit(Decimal("0.00"))).cast("decimal(5,2)")
        .alias("discount_applied"))
    return p.unionByName(i)


def apply_defaults(df: DataFrame, tbl: str) -> DataFrame:
    """The same defaults applied in place, adding the column when absent."""
    if tbl == "shop_product":
        if "lifecycle" not in df.columns:
            return df.withColumn("lifecycle", F.lit("Stable"))
        return df.withColumn("lifecycle", F.coalesce("lifecycle", F.lit("Stable")))
    if tbl == "shop_order_item":
        zero = F.lit(Decimal("0.00")).cast("decimal(5,2)")
        if "discount_applied" not in df.columns:
            return df.withColumn("discount_applied", zero)
        return df.withColumn("discount_applied", F.coalesce("discount_applied", zero))
    return df


def late_deliveries(orders: DataFrame, days: int = 20) -> DataFrame:
    """Orders delivered more than ``days`` days after purchase."""
    d = distinct_rows(orders, ["id", "order_date", "delivery_date"])
    return (d.where(F.col("delivery_date") > F.date_add("order_date", days))
            .select("id", "order_date", "delivery_date",
                    F.datediff("delivery_date", "order_date").cast("int").alias("days_taken")))


def bulk_purchases(items: DataFrame, min_qty: int = 20) -> DataFrame:
    """Lines of ``min_qty`` units or more."""
    return (distinct_rows(items, ["id", "order_id", "product_id", "quantity"])
            .where(F.col("quantity") >= min_qty)
            .select("id", "order_id", "product_id", "quantity"))


def price_errors(items: DataFrame, max_price=Decimal("2.00")) -> DataFrame:
    """Lines charged ``max_price`` or less per unit (zero and negative too)."""
    limit = F.lit(Decimal(str(max_price)))
    return (distinct_rows(items, ["id", "order_id", "product_id", "unit_price"])
            .where(F.col("unit_price") <= limit)
            .select("id", "order_id", "product_id", "unit_price"))


def orders_before_signup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders placed before their (known) customer's signup day."""
    c = customers.select(F.col("id").alias("customer_id"), "created_at") \
        .where(F.col("created_at").isNotNull())
    return (distinct_rows(orders, ["id", "customer_id", "order_date"]).join(c, "customer_id")
            .where(F.col("created_at") > F.col("order_date"))
            .select("id", "customer_id", "order_date", "created_at",
                    F.datediff("created_at", "order_date").cast("int").alias("days_early")))


def suggested_cost(products: DataFrame, ratio=0.6) -> DataFrame:
    """Stored cost against the rule cost = ratio x suggested price (cents,
    halves away from zero)."""
    exp = cost_from_price("suggested_price", ratio)
    return products.select(F.col("id").alias("product_id"), "suggested_price", "cost",
                           exp.alias("expected_cost"),
                           (F.col("cost") == exp).alias("matches"))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows of each table, exact repeats included."""
    parts = [tables[t].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("tbl"), "rows")
             for t in STORE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def entity_labels(tables: dict[str, DataFrame]) -> DataFrame:
    """Display labels: ``name (segment)``, ``name - brand``, ``Order id -
    status`` and, for lines, ``Order order_id - product name``."""
    c = distinct_rows(tables["shop_customer"]).select(
        F.lit("customer").alias("kind"), "id",
        F.concat("name", F.lit(" ("), "segment", F.lit(")")).alias("label"))
    p = distinct_rows(tables["shop_product"]).select(
        F.lit("product").alias("kind"), "id", F.concat("name", F.lit(" - "), "brand").alias("label"))
    o = distinct_rows(tables["shop_order"], ["id", "status"]).select(
        F.lit("order").alias("kind"), "id",
        F.concat(F.lit("Order "), F.col("id").cast("string"), F.lit(" - "), "status")
        .alias("label"))
    names = tables["shop_product"].select(F.col("id").alias("product_id"),
                                          F.col("name").alias("_pname"))
    i = (distinct_rows(tables["shop_order_item"], ["id", "order_id", "product_id"])
         .join(names, "product_id", "left")
         .select(F.lit("item").alias("kind"), "id",
                 F.concat(F.lit("Order "), F.col("order_id").cast("string"), F.lit(" - "),
                          "_pname").alias("label")))
    return c.unionByName(p).unionByName(o).unionByName(i)


def cascade_delete(tables: dict[str, DataFrame], customer_ids: DataFrame,
                   product_ids: DataFrame, order_ids: DataFrame) -> dict[str, DataFrame]:
    """Removes the listed customers and products, the orders that are listed
    or belong to a removed customer, and the lines of removed orders or
    listed products.  Each id frame has one column ``id``; all deletes are
    anti joins, so id lists of any size work.
    """
    cust_ids = customer_ids.select(F.col("id").alias("_cid")).distinct()
    prod_ids = product_ids.select(F.col("id").alias("_pid")).distinct()
    listed_orders = order_ids.select(F.col("id").alias("_oid")).distinct()
    customers = tables["shop_customer"]
    products = tables["shop_product"]
    orders = tables["shop_order"]
    items = tables["shop_order_item"]
    kept_customers = customers.join(cust_ids, customers["id"] == cust_ids["_cid"], "left_anti")
    kept_products = products.join(prod_ids, products["id"] == prod_ids["_pid"], "left_anti")
    by_customer = orders.join(cust_ids, orders["customer_id"] == cust_ids["_cid"], "left_semi")
    by_listing = orders.join(listed_orders, orders["id"] == listed_orders["_oid"], "left_semi")
    removed_orders = by_customer.select(F.col("id").alias("_rid")) \
        .unionByName(by_listing.select(F.col("id").alias("_rid"))).distinct()
    kept_orders = orders.join(removed_orders, orders["id"] == removed_orders["_rid"], "left_anti")
    kept_items = (items.join(removed_orders, items["order_id"] == removed_orders["_rid"],
                             "left_anti")
                  .join(prod_ids, items["product_id"] == prod_ids["_pid"], "left_anti"))
    return {"shop_customer": kept_customers, "shop_product": kept_products,
            "shop_order": kept_orders, "shop_order_item": kept_items}


ITEM_RULE_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM shop_order_item)
SELECT 'shop_order_item' AS tbl, id, 'quantity_gt_0' AS rule FROM d WHERE quantity <= 0
UNION ALL SELECT 'shop_order_item', id, 'unit_price_gte_0' FROM d WHERE unit_price < 0
UNION ALL SELECT 'shop_order_item', id, 'unit_cost_gte_0' FROM d WHERE unit_cost < 0
UNION ALL SELECT 'shop_order_item', id, 'discount_gte_0' FROM d WHERE discount_applied < 0
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'shop_order' AS tbl, id, 'customer_fk' AS rule FROM (SELECT DISTINCT * FROM shop_order) o
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM shop_customer WHERE id IS NOT NULL)
UNION ALL
SELECT 'shop_order_item', id, 'order_fk' FROM (SELECT DISTINCT * FROM shop_order_item)
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_order WHERE id IS NOT NULL)
UNION ALL
SELECT 'shop_order_item', id, 'product_fk' FROM (SELECT DISTINCT * FROM shop_order_item)
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM shop_product WHERE id IS NOT NULL)
"""

DUPLICATE_KEYS_SQL = """
SELECT 'shop_customer' AS tbl, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*) AS rows
FROM shop_customer WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'shop_customer', 'email', email, count(*) FROM shop_customer
WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'shop_product', 'id', CAST(id AS VARCHAR), count(*) FROM shop_product
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'shop_order', 'id', CAST(id AS VARCHAR), count(*) FROM shop_order
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'shop_order_item', 'id', CAST(id AS VARCHAR), count(*) FROM shop_order_item
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

FILL_DEFAULTS_SQL = """
SELECT 'shop_product' AS tbl, id, coalesce(lifecycle, 'Stable') AS lifecycle,
       CAST(NULL AS DECIMAL(5,2)) AS discount_applied FROM shop_product
UNION ALL
SELECT 'shop_order_item', id, NULL, coalesce(discount_applied, 0.00)
FROM (SELECT DISTINCT * FROM shop_order_item)
"""

LATE_DELIVERIES_SQL = """
SELECT id, order_date, delivery_date, CAST(date_diff('day', order_date, delivery_date) AS INTEGER) AS days_taken
FROM (SELECT DISTINCT * FROM shop_order) WHERE delivery_date > order_date + INTERVAL 20 DAY
"""

BULK_PURCHASES_SQL = """
SELECT id, order_id, product_id, quantity FROM (SELECT DISTINCT * FROM shop_order_item)
WHERE quantity >= 20
"""

PRICE_ERRORS_SQL = """
SELECT id, order_id, product_id, unit_price FROM (SELECT DISTINCT * FROM shop_order_item)
WHERE unit_price <= 2.00
"""

ORDERS_BEFORE_SIGNUP_SQL = """
SELECT o.id, o.customer_id, o.order_date, c.created_at,
       CAST(date_diff('day', o.order_date, c.created_at) AS INTEGER) AS days_early
FROM (SELECT DISTINCT * FROM shop_order) o JOIN shop_customer c ON c.id = o.customer_id
WHERE c.created_at IS NOT NULL AND c.created_at > o.order_date
"""

SUGGESTED_COST_SQL = """
SELECT id AS product_id, suggested_price, cost,
       CAST(round(suggested_price * 0.6, 2) AS DECIMAL(10,2)) AS expected_cost,
       cost = CAST(round(suggested_price * 0.6, 2) AS DECIMAL(10,2)) AS matches
FROM shop_product
"""

TABLE_COUNTS_SQL = """
SELECT 'shop_customer' AS tbl, count(*) AS rows FROM shop_customer
UNION ALL SELECT 'shop_product', count(*) FROM shop_product
UNION ALL SELECT 'shop_order', count(*) FROM shop_order
UNION ALL SELECT 'shop_order_item', count(*) FROM shop_order_item
"""

ENTITY_LABELS_SQL = """
SELECT 'customer' AS kind, id, name || ' (' || segment || ')' AS label
FROM (SELECT DISTINCT * FROM shop_customer)
UNION ALL SELECT 'product', id, name || ' - ' || brand FROM (SELECT DISTINCT * FROM shop_product)
UNION ALL SELECT 'order', id, 'Order ' || CAST(id AS VARCHAR) || ' - ' || status
FROM (SELECT DISTINCT * FROM shop_order)
UNION ALL SELECT 'item', i.id, 'Order ' || CAST(i.order_id AS VARCHAR) || ' - ' || p.name
FROM (SELECT DISTINCT * FROM shop_order_item) i LEFT JOIN shop_product p ON p.id = i.product_id
"""


def _column_violations_sql() -> str:
    from ..sources.schemas import SCHEMAS
    parts = []
    for tbl in STORE_TABLES:
        src = f"(SELECT DISTINCT * FROM {tbl})"
        for f in SCHEMAS[tbl].fields:
            parts.append(f"SELECT '{tbl}' AS tbl, id, 'not_null:{f.name}' AS rule FROM {src} "
                         f"WHERE {f.name} IS NULL")
        for c, n in MAX_LENGTHS[tbl].items():
            parts.append(f"SELECT '{tbl}', id, 'max_length:{c}' FROM {src} WHERE length({c}) > {n}")
        for c, allowed in CHOICES[tbl].items():
            vals = ", ".join(f"'{v}'" for v in allowed)
            parts.append(f"SELECT '{tbl}', id, 'choice:{c}' FROM {src} WHERE {c} NOT IN ({vals})")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) for the column rules, generated from the same rule tables.
COLUMN_VIOLATIONS_SQL = _column_violations_sql()
