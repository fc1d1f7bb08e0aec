"""Laws that tie reports together, on the regular and the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from varejo.plans import reports

from .helpers import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def total(df, col="revenue"):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


def test_revenue_totals_agree(spark, base):
    summary = reports.financial_summary(spark, base).first()
    assert total(reports.monthly_trend(spark, base)) == summary["revenue"]
    assert total(reports.weekly_revenue(spark, base)) == summary["revenue"]
    assert total(reports.cohort_revenue(spark, base)) == summary["revenue"]
    sel = reports.sales_selection(spark, base)
    with_region = total(sel.where(F.col("region").isNotNull()))
    assert total(reports.revenue_by_region(spark, base)) == with_region
    with_state = total(sel.where(F.col("state").isNotNull()))
    assert total(reports.state_summary(spark, base)) == with_state
    assert total(reports.rfm_scores(spark, base), "monetary") == summary["revenue"]


def test_cohort_laws(spark, base):
    counts = reports.cohort_counts(spark, base)
    retention = reports.cohort_retention(spark, base).toPandas()
    assert (retention.loc[retention["period"] == 0, "retention"] == 1.0).all()
    assert ((retention["retention"] > 0) & (retention["retention"] <= 1)).all()
    cohorts = reports.customer_cohorts(spark, base)
    assert cohorts.where(F.col("cohort") > F.col("order_month")).count() == 0
    first = counts.where("period = 0").agg(F.sum("customers")).first()[0]
    assert first == reports.rfm_scores(spark, base).count()
    revenue = reports.cohort_revenue(spark, base).select("cohort", "period", "customers")
    assert_same_rows(rows_of_spark(revenue), rows_of_spark(counts))


def test_segment_shares_add_up(spark, base):
    mix = reports.segment_mix(spark, base).toPandas()
    assert abs(mix["share"].sum() - 1.0) < 1e-12
    assert mix["customers"].sum() == reports.rfm_segments(spark, base).count()


def test_results_do_not_depend_on_partitioning(spark, base):
    names = ["financial_summary", "state_summary", "basket_pairs", "rfm_segments",
             "weekly_revenue_forecast", "column_violations", "cap_per_customer",
             "weighted_sample", "retail_calendar"]
    before = {n: rows_of_spark(getattr(reports, n)(spark, base)) for n in names}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for n in names:
            assert_same_rows(rows_of_spark(getattr(reports, n)(spark, base)), before[n])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_line_measures_cover_the_fact(spark, base):
    fact = reports.sales_fact(spark, base).select("item_id", "revenue", "profit")
    measures = reports.line_measures(spark, base)
    joined = fact.join(measures.withColumnsRenamed({"revenue": "r2", "profit": "p2"}), "item_id")
    assert joined.count() == fact.count()
    assert joined.where(~F.col("revenue").eqNullSafe(F.col("r2"))
                        | ~F.col("profit").eqNullSafe(F.col("p2"))).count() == 0
