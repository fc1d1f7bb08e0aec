"""Plan properties: filters reach the scans, scans read only needed columns,
top-k per group is limited before the shuffle, and no report plans a
cartesian product or a nested-loop join."""

import os

import pytest

from varejo.operators import facts, finance, recommendations
from varejo.plans import reports


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df) -> list[str]:
    text = df._jdf.queryExecution().sparkPlan().toString()
    return [line for line in text.splitlines() if "FileScan" in line]


@pytest.fixture(autouse=True)
def long_metadata(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_date_selection_reaches_the_orders_scan(spark, sf01):
    sel = facts.filter_sales(reports.fact_of(spark, sf01), "2024-01-01", "2024-03-31")
    orders = [s for s in scans(finance.financial_summary(sel)) if "shop_order.parquet" in s]
    assert orders and "GreaterThanOrEqual(order_date,2024-01-01)" in orders[0]
    assert "LessThanOrEqual(order_date,2024-03-31)" in orders[0]


def test_line_filters_and_pruning_reach_the_items_scan(spark, sf01):
    items = [s for s in scans(reports.financial_summary(spark, sf01))
             if "shop_order_item.parquet" in s]
    assert items and "GreaterThan(quantity,0)" in items[0]
    assert "discount_applied" not in items[0].split("ReadSchema")[1]
    customers = [s for s in scans(reports.financial_summary(spark, sf01))
                 if "shop_customer.parquet" in s]
    assert "email" not in customers[0].split("ReadSchema")[1]


def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf01):
    for df in (reports.cap_per_customer(spark, sf01), reports.weighted_sample(spark, sf01)):
        text = plan(df)
        assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("name", [
    "sales_fact", "bi_sales_cube", "financial_summary", "state_summary", "weekly_revenue",
    "customer_cohorts", "cohort_retention", "cohort_revenue", "rfm_segments", "basket_pairs",
    "top_pairs", "catalog_sales", "product_leaderboard", "day_snapshot", "regional_revenue_totals",
    "weekly_revenue_forecast", "forecast_by_category", "column_violations", "duplicate_keys",
    "orphan_references", "entity_labels", "market_event_tags", "demand_baseline",
    "cap_per_customer", "weighted_sample", "assign_keys", "anomaly_categories",
])
def test_no_cartesian_or_nested_loop_joins(spark, sf01, name):
    text = plan(getattr(reports, name)(spark, sf01))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_hot_product_partition_is_split(spark):
    """With broadcasts off, the join to products meets one product holding
    about a tenth of all lines; adaptive execution splits its partition."""
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.shuffle.partitions": "64"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = reports.sales_fact(spark, base)
        rows = len(df.collect())
        text = plan(df)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert rows > 0 and "isFinalPlan=true" in text
    assert any("SortMergeJoin(skew=true)" in line and "product_id" in line
               for line in text.splitlines())


@pytest.mark.parametrize("report", [reports.basket_pairs, reports.top_pairs])
def test_pairs_build_the_sales_lines_once(spark, sf01, report):
    items = [s for s in scans(report(spark, sf01)) if "shop_order_item.parquet" in s]
    assert len(items) == 1


def test_recommendation_scores_are_added_up_without_a_shuffle(spark):
    sel = spark.createDataFrame([(1, 1, "a"), (1, 1, "b"), (2, 2, "b"), (2, 2, "c")],
                                "customer_id long, order_id long, product_name string")
    text = plan(recommendations.product_recommendations(sel))
    assert text.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in text
