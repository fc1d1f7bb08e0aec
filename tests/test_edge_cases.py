"""Hand-made cases for thresholds, ties, nulls and empty inputs.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from varejo.operators import customers, facts, finance, forecast, metrics, products, quality
from varejo.sources.schemas import (SHOP_CUSTOMER, SHOP_ORDER, SHOP_ORDER_ITEM, SHOP_PRODUCT,
                                    STATE_REGION)

D = dt.date
M = Decimal


def customer(i, name="Ana", segment="Gold", state="SP", region="Sudeste", email=None):
    return (i, name, email or f"user{i}@mail.com", segment, "SP", state, region, D(2024, 1, 1))


def product(i, name=None, category="Eletrônicos", brand="BrandA", cost="100.00",
            price="200.00", lifecycle="Stable"):
    return (i, name or f"Produto {i}", category, brand, None if cost is None else M(cost),
            M(price), lifecycle)


def order(i, customer_id, day=D(2024, 1, 1), status="Completed", delivered=None):
    return (i, customer_id, day, delivered or day + dt.timedelta(days=1), status, "Online")


def item(i, order_id, product_id, qty=1, price="200.00", cost="100.00", discount="0.00"):
    return (i, order_id, product_id, qty, M(price), None if cost is None else M(cost),
            None if discount is None else M(discount))


@pytest.fixture(scope="module")
def regions_table(spark):
    return spark.createDataFrame([("SP", "Sudeste"), ("PR", "Sul"), ("AM", "Norte")], STATE_REGION)


def tables(spark, custs, prods, ords, items):
    return (spark.createDataFrame(custs, SHOP_CUSTOMER), spark.createDataFrame(prods, SHOP_PRODUCT),
            spark.createDataFrame(ords, SHOP_ORDER), spark.createDataFrame(items, SHOP_ORDER_ITEM))


def test_daily_revenue_sums_price_times_quantity(spark):
    c, p, o, i = tables(spark, [customer(1)], [product(1), product(2), product(3)],
                        [order(1, 1, D(2024, 1, 1)), order(2, 1, D(2024, 1, 2))],
                        [item(1, 1, 1, 2, "100.00"), item(2, 1, 2, 3, "50.00"),
                         item(3, 2, 3, 1, "200.00")])
    daily = {r["day"]: r["revenue"] for r in
             metrics.daily_metrics(metrics.completed_lines(o, i)).collect()}
    assert daily == {D(2024, 1, 1): M("350.00"), D(2024, 1, 2): M("200.00")}


def test_daily_revenue_of_three_lines(spark):
    c, p, o, i = tables(spark, [customer(1)], [product(1)], [order(1, 1)],
                        [item(1, 1, 1, 1, "100.00"), item(2, 1, 1, 2, "200.00"),
                         item(3, 1, 1, 3, "50.00")])
    row = metrics.daily_metrics(metrics.completed_lines(o, i)).first()
    assert row["revenue"] == M("650.00") and row["orders"] == 1


def test_item_rules_one_violation_each(spark):
    _, _, _, i = tables(spark, [], [], [], [
        item(1, 1, 1, qty=0), item(2, 1, 1, price="-1.00"), item(3, 1, 1, cost="-1.00"),
        item(4, 1, 1, discount="-5.00"), item(5, 1, 1, cost=None, discount=None)])
    got = sorted((r["id"], r["rule"]) for r in quality.item_rule_violations(i).collect())
    assert got == [(1, "quantity_gt_0"), (2, "unit_price_gte_0"), (3, "unit_cost_gte_0"),
                   (4, "discount_gte_0")]


def test_column_rules_null_breaks_only_not_null(spark):
    c, p, o, i = tables(spark, [customer(1, segment=None), customer(2, segment="gold"),
                                customer(3, name="x" * 101)],
                        [product(1)], [order(1, 1)], [item(1, 1, 1)])
    got = sorted((r["id"], r["rule"]) for r in quality.column_violations(
        {"shop_customer": c, "shop_product": p, "shop_order": o, "shop_order_item": i})
        .where(F.col("tbl") == "shop_customer").collect())
    assert got == [(1, "not_null:segment"), (2, "choice:segment"), (3, "max_length:name")]


def test_entity_labels(spark):
    c, p, o, i = tables(spark, [customer(1, "Ana", "Gold")],
                        [product(1, "Notebook", brand="BrandA"), product(2, "Mouse", brand=None)],
                        [order(7, 1)], [item(1, 7, 1), item(2, 7, 9)])
    got = {(r["kind"], r["id"]): r["label"] for r in quality.entity_labels(
        {"shop_customer": c, "shop_product": p, "shop_order": o, "shop_order_item": i}).collect()}
    assert got[("customer", 1)] == "Ana (Gold)"
    assert got[("product", 1)] == "Notebook - BrandA"
    assert got[("product", 2)] is None
    assert got[("order", 7)] == "Order 7 - Completed"
    assert got[("item", 1)] == "Order 7 - Notebook"
    assert got[("item", 2)] is None


def test_region_falls_back_to_stored_region(spark, regions_table):
    c = spark.createDataFrame([customer(1, state="SP", region="Norte"),
                               customer(2, state="XX", region="Sul"),
                               customer(3, state=" sp ", region=None),
                               customer(4, state=None, region="  "),
                               customer(5, state="ZZ", region=" Sul ")], SHOP_CUSTOMER)
    got = {r["customer_id"]: r["region"]
           for r in facts.customer_region_table(c, regions_table).collect()}
    assert got == {1: "Sudeste", 2: "Sul", 3: "Sudeste", 4: None, 5: "Sul"}


def test_selection_keeps_null_regions_and_a_lone_day(spark, regions_table):
    c, p, o, i = tables(spark, [customer(1), customer(2, state=None, region=None)], [product(1)],
                        [order(1, 1, D(2024, 1, 1)), order(2, 2, D(2024, 1, 2))],
                        [item(1, 1, 1), item(2, 2, 1)])
    fact = facts.sales_fact(o, i, p, c, regions_table)
    assert facts.filter_sales(fact, regions=[]).count() == 1
    assert facts.filter_sales(fact, start="2024-01-02").count() == 1
    assert facts.filter_sales(fact, regions=["Sul"]).count() == 1


def test_bi_cube_counts_all_statuses_and_summary_only_completed(spark, regions_table):
    c, p, o, i = tables(spark, [customer(1)], [product(1)],
                        [order(1, 1), order(2, 1, status="Cancelled")],
                        [item(1, 1, 1), item(2, 2, 1)])
    cube = finance.bi_sales_cube(o, i, p, c).first()
    assert cube["revenue"] == M("400.00")
    summary = finance.financial_summary(facts.sales_fact(o, i, p, c, regions_table)).first()
    assert summary["revenue"] == M("200.00") and summary["orders"] == 1


def test_empty_summary_has_zeros_and_null_ticket(spark, regions_table):
    c, p, o, i = tables(spark, [customer(1)], [product(1)], [order(1, 1, status="Pending")],
                        [item(1, 1, 1)])
    row = finance.financial_summary(facts.sales_fact(o, i, p, c, regions_table)).first()
    assert row["revenue"] == 0 and row["profit"] == 0 and row["margin_pct"] == 0.0
    assert row["orders"] == 0 and row["lines"] == 0 and row["ticket"] is None


def test_unit_price_sum_ignores_quantity(spark, regions_table):
    c, p, o, i = tables(spark, [customer(1)], [product(1, "Caneca")], [order(1, 1)],
                        [item(1, 1, 1, 3, "10.00")])
    row = products.product_sales(facts.sales_fact(o, i, p, c, regions_table)).first()
    assert row["unit_price_sum"] == M("10.00") and row["revenue"] == M("30.00")


def test_cohort_retention_period_one_is_half(spark, regions_table):
    c, p, o, i = tables(spark, [customer(1), customer(2)], [product(1)],
                        [order(1, 1, D(2024, 1, 31)), order(2, 1, D(2024, 2, 1)),
                         order(3, 2, D(2024, 1, 5))],
                        [item(1, 1, 1), item(2, 2, 1), item(3, 3, 1)])
    sel = facts.sales_fact(o, i, p, c, regions_table)
    ret = {r["period"]: r["retention"] for r in customers.cohort_retention(
        customers.cohort_counts(customers.assign_cohort(sel))).collect()}
    assert ret == {0: 1.0, 1: 0.5}
    matrix = customers.retention_matrix(customers.cohort_retention(
        customers.cohort_counts(customers.assign_cohort(sel)))).first()
    assert matrix["cells"] == ["100%", "50%"]


def test_retention_labels_round_half_to_even(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), 0, 8, 1.0), (D(2024, 1, 1), 1, 1, 0.125),
                                (D(2024, 1, 1), 3, 4, 0.5), (D(2024, 2, 1), 0, 2, 1.0)],
                               "cohort date, period int, customers bigint, retention double")
    rows = {r["cohort"]: r["cells"] for r in customers.retention_matrix(df).collect()}
    assert rows[D(2024, 1, 1)] == ["100%", "12%", "", "50%"]
    assert rows[D(2024, 2, 1)] == ["100%", "", "", ""]


def test_rfm_segment_boundaries(spark):
    scores = spark.createDataFrame(
        [(1, 30, 2, M("10.00")), (2, 30, 1, M("10.00")), (3, 31, 2, M("10.00")),
         (4, 90, 1, M("10.00")), (5, 91, 1, M("10.00"))],
        "customer_id bigint, recency int, frequency bigint, monetary decimal(31,2)")
    got = {r["customer_id"]: r["segment"] for r in customers.rfm_segments(scores).collect()}
    # Every monetary value is equal, so nobody is above the 95th percentile.
    assert got == {1: "Leal", 2: "Novo", 3: "Comum", 4: "Comum", 5: "Risco/Churn"}


def test_rfm_vip_above_percentile(spark):
    rows = [(i, 100, 1, M(str(i))) for i in range(1, 101)]
    scores = spark.createDataFrame(
        rows, "customer_id bigint, recency int, frequency bigint, monetary decimal(31,2)")
    vip = sorted(r["customer_id"] for r in customers.rfm_segments(scores)
                 .where(F.col("segment") == "VIP").collect())
    assert vip == [96, 97, 98, 99, 100]


def test_basket_pairs_count_orders_not_lines(spark):
    sel = spark.createDataFrame([(1, "A"), (1, "A"), (1, "B"), (2, "B"), (2, "A"), (2, "C"),
                                 (3, "A"), (3, "A")], "order_id bigint, product_name string")
    got = {(r["name_a"], r["name_b"]): r["orders"] for r in products.basket_pairs(sel).collect()}
    assert got == {("A", "B"): 2, ("A", "C"): 1, ("B", "C"): 1}
    top = [(r["rank"], r["label"]) for r in products.top_pairs(products.basket_pairs(sel)).collect()]
    assert top == [(1, "A + B"), (2, "A + C"), (3, "B + C")]


def test_lifecycle_reasons_thresholds(spark):
    cat = spark.createDataFrame(
        [(1, "V", "c", "Viral", 1000, M("100.00")), (2, "W", "c", "Viral", 1001, M("100.00")),
         (3, "O", "c", "Obsolete", 0, M("0.00")), (4, "S", "c", None, 10, M("20000.50")),
         (5, "T", "c", "Stable", 10, M("20001.50")), (6, "X", "c", "viral", 150, M("0"))],
        "product_id bigint, name string, category string, lifecycle string, quantity bigint, "
        "unit_price_sum decimal(20,2)")
    got = {r["product_id"]: r["reason"] for r in products.lifecycle_reasons(cat).collect()}
    assert got[1] == "Tendência crescente"
    assert got[2] == "Alto volume: 1,001 unidades"
    assert got[3] == "Baixo volume: 0 unidades"
    assert got[4] == "Faturamento estável: R$ 20,000"
    assert got[5] == "Faturamento estável: R$ 20,002"
    assert got[6] == "Vendas em declínio: 150 unidades"


def test_leaderboard_ties_by_name_descending(spark):
    q = spark.createDataFrame([("a", 5), ("b", 5), ("c", 7), ("d", 1), ("e", 1), ("f", 1)],
                              "name string, quantity bigint")
    got = [(r["rank"], r["name"]) for r in products.product_leaderboard(q, 5).collect()]
    assert got == [(1, "c"), (2, "b"), (3, "a"), (4, "f"), (5, "e")]


def test_weekly_revenue_fills_inner_weeks(spark):
    sel = spark.createDataFrame([(D(2024, 1, 7), M("10.00")), (D(2024, 1, 15), M("5.00"))],
                                "order_date date, revenue decimal(21,2)")
    got = [(r["week"], r["revenue"]) for r in finance.weekly_revenue(sel).collect()]
    assert got == [(D(2024, 1, 7), M("10.00")), (D(2024, 1, 14), M("0.00")),
                   (D(2024, 1, 21), M("5.00"))]


def test_forecast_of_a_falling_line_is_floored_at_zero(spark):
    weeks = [D(2024, 1, 7) + dt.timedelta(days=7 * k) for k in range(5)]
    weekly = spark.createDataFrame(list(zip(weeks, [M(v) for v in ("50", "40", "30", "20", "10")])),
                                   "week date, revenue decimal(31,2)")
    rows = forecast.forecast_revenue(weekly).collect()
    ahead = [r for r in rows if r["kind"] == "Previsto"]
    assert len(ahead) == 8 and all(round(r["revenue"], 6) == 0 for r in ahead)
    assert ahead[0]["week"] == D(2024, 2, 11) and ahead[0]["idx"] is None
    real = [r for r in rows if r["kind"] == "Real"]
    assert [round(r["trend"], 6) for r in real] == [50, 40, 30, 20, 10]
    assert forecast.forecast_revenue(weekly.limit(4)).count() == 0


def test_audit_thresholds(spark):
    _, _, o, i = tables(spark, [], [], [order(1, 1, D(2024, 1, 1), delivered=D(2024, 1, 21)),
                                        order(2, 1, D(2024, 1, 1), delivered=D(2024, 1, 22))],
                        [item(1, 1, 1, qty=19, price="2.01"), item(2, 1, 1, qty=20, price="2.00")])
    assert [r["id"] for r in quality.late_deliveries(o).collect()] == [2]
    assert [r["id"] for r in quality.bulk_purchases(i).collect()] == [2]
    assert [r["id"] for r in quality.price_errors(i).collect()] == [2]


def test_cascade_delete_counts(spark):
    c, p, o, i = tables(spark, [customer(1), customer(2)], [product(1), product(2)],
                        [order(1, 1), order(2, 2), order(2, 2), order(3, 2)],
                        [item(1, 1, 1), item(2, 2, 1), item(3, 3, 2), item(4, 99, 1),
                         item(5, 98, 2)])
    ids = lambda v: spark.createDataFrame([(x,) for x in v], "id bigint")
    kept = quality.cascade_delete(
        {"shop_customer": c, "shop_product": p, "shop_order": o, "shop_order_item": i},
        ids([1]), ids([2]), ids([3, 98]))
    assert sorted(r["id"] for r in kept["shop_customer"].collect()) == [2]
    assert sorted(r["id"] for r in kept["shop_product"].collect()) == [1]
    assert sorted(r["id"] for r in kept["shop_order"].collect()) == [2, 2]
    assert sorted(r["id"] for r in kept["shop_order_item"].collect()) == [2, 4]


def test_suggested_cost_rounds_half_away_from_zero(spark):
    p = spark.createDataFrame([product(1, cost="0.03", price="0.05"),
                               product(2, cost=None, price="10.00")], SHOP_PRODUCT)
    got = {r["product_id"]: (r["expected_cost"], r["matches"])
           for r in quality.suggested_cost(p).collect()}
    assert got == {1: (M("0.03"), True), 2: (M("6.00"), None)}


def test_day_snapshot_missing_day_gives_zeros(spark):
    daily = spark.createDataFrame([(D(2024, 1, 1), M("10.00"), 2)],
                                  "day date, revenue decimal(31,2), orders bigint")
    active = spark.createDataFrame([(D(2024, 1, 1), 1)], "day date, active_customers bigint")
    board = spark.createDataFrame([(1, "Um nome de produto bem comprido", 3)],
                                  "rank int, name string, quantity bigint")
    row = metrics.day_snapshot(daily, active, board, D(2024, 1, 2)).first()
    assert (row["revenue"], row["orders"], row["active_customers"], row["ticket"]) == (0, 0, 0, None)
    assert row["top_label"] == "Um nome de produto b..."
    row = metrics.day_snapshot(daily, active, board, D(2024, 1, 1)).first()
    assert row["ticket"] == 5.0 and row["active_customers"] == 1


def test_metric_lookup_expires(spark):
    at = dt.datetime(2024, 1, 2, 0, 0)
    store = metrics.stamp(spark.createDataFrame([("revenue", D(2024, 1, 1), 10.0)],
                                                "metric string, day date, value double"), at)
    live = metrics.read_metric(store, "revenue", D(2024, 1, 1), at + dt.timedelta(hours=23))
    assert live.first()["value"] == 10.0
    gone = metrics.read_metric(store, "revenue", D(2024, 1, 1), at + dt.timedelta(days=1))
    assert gone.first()["value"] == 0.0
    missing = metrics.read_metric(store, "orders", D(2024, 1, 1), at)
    assert missing.first()["value"] == 0.0


def test_label_functions(spark):
    from varejo.functions import (LIFECYCLE_WEIGHTS, day_key, day_label, lookup_weight,
                                  money_label, percent_label, short_label)
    df = spark.createDataFrame([(M("1234.50"), 0.125, D(2024, 3, 7), "Um nome bem comprido demais",
                                 "Viral"), (M("0.00"), 0.5, D(2024, 12, 31), "curto", None)],
                               "v decimal(31,2), r double, d date, s string, life string")
    got = df.select(money_label("v").alias("m"), percent_label("r").alias("p"),
                    day_key("d").alias("k"), day_label("d").alias("l"),
                    short_label("s").alias("s"),
                    lookup_weight("life", LIFECYCLE_WEIGHTS).alias("w")).collect()
    assert tuple(got[0]) == ("R$ 1,234.50", "12%", "2024-03-07", "07/03/2024",
                             "Um nome bem comprido...", 5.0)
    assert tuple(got[1]) == ("R$ 0.00", "50%", "2024-12-31", "31/12/2024", "curto...", 1.0)
