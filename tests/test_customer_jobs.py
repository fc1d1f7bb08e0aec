"""Laws of the customer reports that learn, merge, correct and look back."""

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from varejo.functions import REGIONS
from varejo.operators import churn, customers, forecast, merging, quantiles, recommendations
from varejo.plans import jobs, reports
from varejo.session import scratch_path
from varejo.sources.tables import load_tables
from varejo.streaming import feed

from .helpers import assert_same_rows, rows_of_spark


def data(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def area_under_curve(risk, churned):
    """Share of (churned, kept) pairs in the right order; equal values count half."""
    order = np.sort(risk)
    rank = (np.searchsorted(order, risk, "left") + np.searchsorted(order, risk, "right") + 1) / 2
    n = churned.sum()
    return (rank[churned].sum() - n * (n + 1) / 2) / (n * (len(risk) - n))


def test_churn_risk_ranks_and_is_calibrated(spark):
    rows = reports.churn_risk(spark, data("sf0.1")).toPandas()
    assert len(rows) > 1000 and rows["customer_id"].is_unique and rows["churn_risk"].between(0, 1).all()
    churned = rows["churned"].to_numpy(bool)
    assert area_under_curve(rows["churn_risk"].to_numpy(), churned) >= 0.56
    assert abs(rows["churn_risk"].mean() - churned.mean()) < 0.15


def test_later_sales_change_no_churn_risk(spark):
    fact = reports.fact_of(spark, data("sf0.01"))
    as_of = dt.date(2024, 9, 30)
    both = [{r["customer_id"]: r["churn_risk"] for r in churn.churn_risk(f, as_of).collect()}
            for f in (fact, fact.where(F.col("order_date") <= F.lit(as_of)))]
    assert both[0].keys() == both[1].keys()
    assert all(both[1][c] == pytest.approx(risk, abs=1e-6) for c, risk in both[0].items())


def test_churn_risk_of_short_histories_is_unknown(spark):
    schema = "customer_id long, order_date date, order_id long, revenue decimal(31,2)"
    rows = [(1, dt.date(2024, 1, 1), 1, Decimal(5)), (2, dt.date(2024, 3, 1), 2, Decimal(5)), (1, dt.date(2024, 6, 1), 3, Decimal(5))]
    got = churn.churn_risk(spark.createDataFrame(rows, schema), dt.date(2024, 3, 3)).collect()
    assert sorted(map(tuple, got)) == [(1, None, False), (2, None, True)]
    assert churn.churn_risk(spark.createDataFrame([], schema)).count() == 0


def test_merging_again_changes_nothing(spark):
    store = load_tables(spark, data("odd"))
    dest = scratch_path(spark, "merge-test")
    first = jobs.merge_customers(store, dest).collect()
    merged = {t: jobs.sinks.read_published(spark, dest, t) for t in ("shop_customer", "shop_order", "customer_map")}
    assert sum(r["members"] for r in first) == store.customers.count() == merged["customer_map"].count()
    again = merging.kept_ids(merged["shop_customer"])
    assert again.where("customer_id <> kept_id").count() == 0
    assert_same_rows(rows_of_spark(merging.merged_customers(merged["shop_customer"], again)), rows_of_spark(merged["shop_customer"]))
    assert merged["shop_order"].count() == store.orders.count()
    assert merged["shop_customer"].columns == store.customers.columns


def test_which_addresses_are_the_same(spark):
    # Invented addresses.
    emails = ["a@x.br", " A@X.br\t", None, None, "  ", "", "b@x.br", "x" * 255, "x" * 255, "x" * 254, "X" * 254]
    table = spark.createDataFrame([(i, e) for i, e in enumerate(emails)], "id long, email string")
    kept = {r["customer_id"]: r["kept_id"] for r in merging.kept_ids(table).collect()}
    assert kept == {i: {1: 0, 10: 9}.get(i, i) for i in range(len(emails))}


def test_nobody_is_recommended_a_bought_name(spark):
    sel = reports.selection_of(spark, data("sf0.01"))
    got = recommendations.product_recommendations(sel)
    bought = sel.select("customer_id", F.col("product_name").alias("name"))
    assert got.count() > 0 and got.join(bought, ["customer_id", "name"], "left_semi").count() == 0


def test_segments_flow_from_month_to_month(spark):
    rows = customers.segment_migration(reports.selection_of(spark, data("sf0.01"))).toPandas()
    into = rows.groupby(["month", "to_segment"])["customers"].sum()
    out = rows.dropna(subset=["from_segment"]).groupby(["month", "from_segment"])["customers"].sum()
    months = sorted(rows["month"].unique())
    for before, after in zip(months, months[1:]):
        assert into[before].to_dict() == out[after].to_dict()


@pytest.mark.parametrize("p", [0.0, 0.5, 0.95, 1.0])
def test_grouped_quantiles_equal_numpy(spark, p):
    rng = np.random.default_rng(7)
    groups = {"wide": rng.lognormal(8, 3, 30_000), "ties": rng.integers(0, 4, 25_000).astype(float),
              "few": rng.normal(size=7), "one": np.array([3.5]), "two": np.array([1.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("few", None), ("none", None)]
    table = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r["g"]: r["quantile"] for r in quantiles.grouped_quantiles(table, "g", "v", p).collect()}
    assert got == {g: pytest.approx(np.quantile(v, p), rel=1e-12) for g, v in groups.items()}


def test_past_forecasts_equal_polynomial_fits(spark):
    rng = np.random.default_rng(2)
    series = {"a": rng.uniform(0, 1e6, 60).round(2), "b": rng.uniform(0, 50, 6).round(2), "c": np.ones(4), None: np.zeros(9)}
    start = dt.date(2024, 1, 7)
    rows = [(c, start + dt.timedelta(days=7 * i), Decimal(str(y))) for c, ys in series.items() for i, y in enumerate(ys)]
    table = spark.createDataFrame(rows, "category string, week date, revenue decimal(31,2)")
    got = forecast.past_forecasts(table, "category").collect()
    want = {(c, o, h) for c, ys in series.items() for o in range(4, len(ys) - 1) for h in range(1, 9) if o + h < len(ys)}
    assert {(r["category"], r["origin"], r["horizon"]) for r in got} == want
    for r in got:
        ys, o = series[r["category"]], r["origin"]
        fit = np.polyval(np.polyfit(np.arange(o + 1), ys[:o + 1], 3), o + r["horizon"])
        assert r["forecast"] == pytest.approx(max(fit, 0), rel=1e-6, abs=1e-6 * (1 + ys.max()))
        assert (r["revenue"], r["naive"]) == (ys[o + r["horizon"]], ys[o])


def test_backtest_reports_medians(spark):
    rows = [("a", 1, float(f), float(y), 0.0) for f, y in [(1, 3), (5, 4), (2, 2), (9, 3)]]
    table = spark.createDataFrame(rows, "category string, horizon int, forecast double, revenue double, naive double")
    assert rows_of_spark(forecast.forecast_errors(table, "category")) == [("a", 1, 4, 0.5, 1.5, 3.0)]


def test_totals_expire_and_never_mix(spark):
    store = load_tables(spark, data("sf0.001"))
    dest = scratch_path(spark, "totals-test")
    first, second = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1, 12)
    jobs.daily_metrics_rollup(store, dest, first)
    expired = rows_of_spark(jobs.published_totals(spark, dest, first + dt.timedelta(days=1)))
    assert sorted(expired, key=lambda r: r[1]) == [("region", i, r, 0) for i, r in enumerate(REGIONS, 1)]
    jobs.daily_metrics_rollup(store, dest, second)
    later = jobs.published_totals(spark, dest, first + dt.timedelta(days=1), n=7)
    assert later.where("kind = 'product'").count() == 7 and later.where("kind = 'region' and value > 0").count() > 0


def test_corrected_metrics_equal_the_whole_feed(spark):
    base, run = data("sf0.01"), scratch_path(spark, "late-test")
    feed.run_daily_metrics(feed.read_feed(spark, base), f"{run}/out", f"{run}/state")
    timely = rows_of_spark(feed.read_daily_metrics(spark, f"{run}/out"))
    report = rows_of_spark(feed.correct_late_lines(spark, f"{run}/out"))
    corrected = rows_of_spark(feed.read_daily_metrics(spark, f"{run}/out"))
    lines = feed.counted_lines(feed.distinct_events(load_tables(spark, base).feed))
    whole = feed.daily_from_lines(lines.select("order_id", "customer_id", feed.utc_day(F.col("ts")).alias("day"),
                                               (F.col("unit_price") * F.col("quantity")).alias("revenue")))
    assert_same_rows(corrected, rows_of_spark(whole))
    late_days = {r[0] for r in report}
    assert {r for r in timely if r[0] not in late_days} <= set(corrected)
    assert_same_rows(rows_of_spark(feed.correct_late_lines(spark, f"{run}/out")), report)
    assert_same_rows(rows_of_spark(feed.read_daily_metrics(spark, f"{run}/out")), corrected)
