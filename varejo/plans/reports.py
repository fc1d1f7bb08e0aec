"""Ready-made reports over a store folder.

Each function takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns the report as a lazy DataFrame, with the default
parameters of the dashboard: all dates and all five regions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import anomalies, calendar, changes, churn, demand, facts, finance, forecast, metrics, products
from ..operators import customers as cust
from ..operators import quality, quantiles, recommendations, sampling
from ..session import materialize, scratch_path
from ..sources.schemas import SHOP_LINE_FEED, STORE_TABLES
from ..sources.sinks import VersionWriter, read_published
from ..sources.tables import load_tables
from ..streaming import alerts, feed
from . import jobs


def fact_of(spark: SparkSession, base_dir: str) -> DataFrame:
    s = load_tables(spark, base_dir)
    return facts.sales_fact(s.orders, s.items, s.products, s.customers, s.state_regions)


def selection_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts.filter_sales(fact_of(spark, base_dir))


def sales_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return fact_of(spark, base_dir)


def line_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts.line_measures(load_tables(spark, base_dir).items)


def customer_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    s = load_tables(spark, base_dir)
    return facts.customer_region_table(s.customers, s.state_regions)


def sales_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    return selection_of(spark, base_dir)


def sales_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    return facts.sales_domain(fact_of(spark, base_dir))


def completed_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    s = load_tables(spark, base_dir)
    return facts.completed_order_items(s.orders, s.items)


def bi_sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    s = load_tables(spark, base_dir)
    return finance.bi_sales_cube(s.orders, s.items, s.products, s.customers)


def financial_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.financial_summary(selection_of(spark, base_dir))


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.monthly_trend(selection_of(spark, base_dir))


def revenue_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.revenue_by_region(selection_of(spark, base_dir))


def state_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.state_summary(selection_of(spark, base_dir))


def top_states(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.top_states(finance.state_summary(selection_of(spark, base_dir)))


def weekly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.weekly_revenue(selection_of(spark, base_dir))


def channel_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.channel_summary(selection_of(spark, base_dir))


def delivery_lead_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return finance.delivery_lead_times(load_tables(spark, base_dir).orders)


def customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.assign_cohort(selection_of(spark, base_dir))


def cohort_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.cohort_counts(cust.assign_cohort(selection_of(spark, base_dir)))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.cohort_retention(cohort_counts(spark, base_dir))


def retention_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.retention_matrix(cohort_retention(spark, base_dir))


def cohort_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.cohort_revenue(selection_of(spark, base_dir))


def rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.rfm(selection_of(spark, base_dir))


def rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.rfm_segments(rfm_scores(spark, base_dir))


def segment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.segment_mix(rfm_segments(spark, base_dir))


def segment_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.segment_by_region(rfm_segments(spark, base_dir),
                                  customer_regions(spark, base_dir))


def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.customer_profile(selection_of(spark, base_dir), customer_regions(spark, base_dir))


def segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    return cust.segment_migration(selection_of(spark, base_dir))


def churn_risk(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return churn.churn_risk(fact_of(spark, base_dir), as_of)


def merge_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.merge_customers(load_tables(spark, base_dir), scratch_path(spark, "merged"))


# Products -------------------------------------------------------------------

def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommendations.product_recommendations(selection_of(spark, base_dir))


def product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.product_catalog(load_tables(spark, base_dir).products)


def lifecycle_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.lifecycle_mix(load_tables(spark, base_dir).products)


def product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.product_sales(fact_of(spark, base_dir))


def catalog_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.catalog_sales(load_tables(spark, base_dir).products, fact_of(spark, base_dir))


def lifecycle_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.lifecycle_reasons(catalog_sales(spark, base_dir))


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.top_products(selection_of(spark, base_dir))


def basket_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.basket_pairs(selection_of(spark, base_dir))


def top_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.top_pairs(basket_pairs(spark, base_dir))


def pick_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.pick_weights(load_tables(spark, base_dir).products,
                                 rfm_segments(spark, base_dir))


# Daily metrics and the cached leaderboard ------------------------------------

def _completed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    s = load_tables(spark, base_dir)
    return metrics.completed_lines(s.orders, s.items)


def product_quantity_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.product_quantity_totals(_completed_lines(spark, base_dir),
                                           load_tables(spark, base_dir).products)


def product_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.product_leaderboard(product_quantity_totals(spark, base_dir))


def leaderboard_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    return products.tag_lifecycle(product_leaderboard(spark, base_dir),
                                  load_tables(spark, base_dir).products)


def regional_revenue_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.regional_totals(_completed_lines(spark, base_dir),
                                   load_tables(spark, base_dir).customers)


def daily_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.active_customers(_completed_lines(spark, base_dir))


def approx_daily_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.approx_active_customers(_completed_lines(spark, base_dir))


def _last_sales_day(lines: DataFrame):
    return lines.agg(F.max("order_date")).first()[0]


def day_snapshot(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """The live panel of ``day`` (default: the last day with completed sales)."""
    lines = _completed_lines(spark, base_dir)
    day = day or _last_sales_day(lines)
    board = products.product_leaderboard(
        metrics.product_quantity_totals(lines, load_tables(spark, base_dir).products))
    return metrics.day_snapshot(metrics.daily_metrics(lines), metrics.active_customers(lines),
                                board, day)


def daily_metrics_rollup(spark: SparkSession, base_dir: str, computed_at=None) -> DataFrame:
    """Runs the roll-up into a fresh metric store under the checkpoint root."""
    computed_at = computed_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    dest = scratch_path(spark, "metrics")
    return jobs.daily_metrics_rollup(load_tables(spark, base_dir), dest, computed_at)


def metric_lookup(spark: SparkSession, base_dir: str, metric: str = "revenue", day=None,
                  computed_at=None, now=None) -> DataFrame:
    """Publishes the roll-up at ``computed_at`` and reads one metric at ``now``
    (defaults: revenue of the last sales day, read one hour after publishing)."""
    lines = _completed_lines(spark, base_dir)
    day = day or _last_sales_day(lines)
    computed_at = computed_at or dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0, 0))
    now = now or computed_at + dt.timedelta(hours=1)
    dest = scratch_path(spark, "metrics")
    jobs.daily_metrics_rollup(load_tables(spark, base_dir), dest, computed_at)
    return metrics.read_metric(jobs.read_metric_store(spark, dest), metric, day, now)


def growth_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    daily = metrics.daily_metrics(_completed_lines(spark, base_dir))
    return calendar.with_growth(daily)


# Forecasts and quantiles ----------------------------------------------------

def weekly_trend_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.weekly_trend_fit(weekly_revenue(spark, base_dir))


def weekly_revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.weekly_revenue_forecast(fact_of(spark, base_dir))


def forecast_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecast_by_category(fact_of(spark, base_dir))


def revenue_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 95th percentiles of customer revenue and line measures.

    The three line measures share one pass over the (materialised) lines;
    customer revenue is ranked over the per-customer totals.
    """
    lines = materialize(fact_of(spark, base_dir).select("customer_id", "quantity",
                                                        "unit_price", "revenue"))
    per_customer = materialize(lines.groupBy("customer_id").agg(F.sum("revenue").alias("v")))
    q = quantiles.exact_quantiles(lines, {"line_quantity": "quantity",
                                          "line_unit_price": "unit_price",
                                          "line_revenue": "revenue"}, 0.95)
    q["customer_revenue"] = quantiles.exact_quantile(per_customer, "v", 0.95)
    rows = [(m, q[m]) for m in ("customer_revenue", "line_quantity", "line_unit_price",
                                "line_revenue")]
    return spark.createDataFrame(rows, "measure string, p95 double")


def approx_revenue_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 95th percentiles from mergeable sketches.

    The three line measures share one pass over the lines.
    """
    fact = fact_of(spark, base_dir)
    per_customer = fact.groupBy("customer_id").agg(F.sum("revenue").alias("v"))
    lines = {"line_quantity": "quantity", "line_unit_price": "unit_price", "line_revenue": "revenue"}
    return (quantiles.approx_quantiles(per_customer, {"customer_revenue": "v"}, 0.95)
            .unionByName(quantiles.approx_quantiles(fact, lines, 0.95)))


# Quality audits ---------------------------------------------------------------

def _tables(spark: SparkSession, base_dir: str) -> dict:
    s = load_tables(spark, base_dir)
    return {t: s.table(t) for t in STORE_TABLES}


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.table_counts(_tables(spark, base_dir))


def item_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.item_rule_violations(load_tables(spark, base_dir).items)


def column_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.column_violations(_tables(spark, base_dir))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_keys(_tables(spark, base_dir))


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.orphan_references(_tables(spark, base_dir))


def fill_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    s = load_tables(spark, base_dir)
    return quality.fill_defaults(s.products, s.items)


def late_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_deliveries(load_tables(spark, base_dir).orders)


def bulk_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.bulk_purchases(load_tables(spark, base_dir).items)


def price_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.price_errors(load_tables(spark, base_dir).items)


def orders_before_signup(spark: SparkSession, base_dir: str) -> DataFrame:
    s = load_tables(spark, base_dir)
    return quality.orders_before_signup(s.orders, s.customers)


def suggested_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.suggested_cost(load_tables(spark, base_dir).products)


def entity_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.entity_labels(_tables(spark, base_dir))


def load_validate_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    dest = scratch_path(spark, "store")
    return jobs.load_validate_publish(load_tables(spark, base_dir), dest)


def cascade_delete(spark: SparkSession, base_dir: str, customer_ids=(), product_ids=(),
                   order_ids=()) -> DataFrame:
    dest = scratch_path(spark, "store")
    return jobs.cascade_delete(load_tables(spark, base_dir), dest, customer_ids, product_ids,
                               order_ids)


def harmonise_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.harmonise_values(load_tables(spark, base_dir), scratch_path(spark, "labels"))


def version_changes(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """What changed in the shop's tables since ``day``, merged customers included."""
    s = load_tables(spark, base_dir)
    run = scratch_path(spark, "changes")
    jobs.merge_customers(s, f"{run}/merged")
    stored = {t: s.table(t) for t in STORE_TABLES}
    new = stored | {t: read_published(spark, f"{run}/merged", t) for t in ("shop_customer", "shop_order")}
    return jobs.version_changes(changes.as_stored_on(stored, day), new, run)


def sales_cube_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales cube after ten batches of orders and lines, dealt by the last
    digit of the order id, of which the last one comes twice."""
    s = load_tables(spark, base_dir)
    cubes = VersionWriter(spark, scratch_path(spark, "cube"))
    for digit in (*range(10), 9):
        jobs.update_sales_cube(cubes, s, s.orders.where(F.pmod("id", F.lit(10)) == digit),
                               s.items.where(F.pmod("order_id", F.lit(10)) == digit), digit)
    return read_published(spark, cubes.dest, "cube")


def append_order_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    s = load_tables(spark, base_dir)
    return jobs.append_order_batches(s.orders, s.items, scratch_path(spark, "append"))


# Calendar, events and draws ---------------------------------------------------

def retail_calendar(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    return calendar.retail_calendar(load_tables(spark, base_dir).orders, seed)


def market_event_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    s = load_tables(spark, base_dir)
    return calendar.market_event_tags(s.orders, s.market_events)


def demand_baseline(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    s = load_tables(spark, base_dir)
    daily = metrics.daily_metrics(metrics.completed_lines(s.orders, s.items))
    return calendar.demand_baseline(s.orders, daily, s.market_events, seed=seed)


def demand_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    s = load_tables(spark, base_dir)
    return demand.demand_drivers(s.orders, s.market_events)


def weighted_sample(spark: SparkSession, base_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    return sampling.sample_products(load_tables(spark, base_dir).products, k, seed)


def weighted_assign(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    return sampling.assign_personas(load_tables(spark, base_dir).customers, seed=seed)


def cap_per_customer(spark: SparkSession, base_dir: str, cap: int = 30) -> DataFrame:
    return sampling.cap_per_customer(load_tables(spark, base_dir).orders, cap)


def inject_anomalies(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    return jobs.inject_anomalies(load_tables(spark, base_dir), scratch_path(spark, "faults"), seed)


def assign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return sampling.assign_keys(load_tables(spark, base_dir).feed)


def published_totals(spark: SparkSession, base_dir: str, computed_at: dt.datetime = dt.datetime(2026, 1, 1),
                     now: dt.datetime = dt.datetime(2026, 1, 1, 1), n: int = 100) -> DataFrame:
    """Publishes the metric tables as of ``computed_at`` and reads them at ``now``."""
    dest = scratch_path(spark, "totals")
    jobs.daily_metrics_rollup(load_tables(spark, base_dir), dest, computed_at)
    return jobs.published_totals(spark, dest, now, n)


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.forecast_backtest(fact_of(spark, base_dir), scratch_path(spark, "backtest"))


# Anomalies --------------------------------------------------------------------

def _anomaly_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return materialize(anomalies.anomaly_features(selection_of(spark, base_dir)))


def isolation_forest_flags(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    return anomalies.isolation_forest(_anomaly_lines(spark, base_dir), seed=seed)


def anomaly_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomalies.categorize_anomalies(_anomaly_lines(spark, base_dir))


def anomaly_export(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    report, _, _ = jobs.anomaly_report(selection_of(spark, base_dir),
                                       scratch_path(spark, "anomalies"), seed)
    return report


def anomaly_report(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """The exported report with the number of flagged lines on every row."""
    report, count, _ = jobs.anomaly_report(selection_of(spark, base_dir),
                                           scratch_path(spark, "anomalies"), seed)
    return report.withColumn("flagged", F.lit(count).cast("long"))


def dashboard_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.dashboard_extract(load_tables(spark, base_dir), scratch_path(spark, "dashboard"))


# Streams ----------------------------------------------------------------------

def stream_line_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    run = scratch_path(spark, "stream-ingest")
    feed.ingest_lines(feed.read_feed(spark, base_dir), f"{run}/lines", f"{run}/checkpoint")
    return spark.read.schema(SHOP_LINE_FEED).parquet(f"{run}/lines")


def stream_daily_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    run = scratch_path(spark, "stream-daily")
    feed.run_daily_metrics(feed.read_feed(spark, base_dir), f"{run}/out", f"{run}/checkpoint")
    return feed.read_daily_metrics(spark, f"{run}/out")


def late_line_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the daily metrics over the feed, then counts its late lines too."""
    run = scratch_path(spark, "late-lines")
    feed.run_daily_metrics(feed.read_feed(spark, base_dir), f"{run}/out", f"{run}/checkpoint")
    return feed.correct_late_lines(spark, f"{run}/out")


def stream_fraud_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suspicious feed lines, judged by the stored sales."""
    run = scratch_path(spark, "fraud")
    alerts.run_fraud_alerts(feed.read_feed(spark, base_dir), selection_of(spark, base_dir), f"{run}/out", f"{run}/checkpoint")
    return alerts.read_alerts(spark, f"{run}/out")


def stream_product_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    run = scratch_path(spark, "stream-board")
    feed.run_product_leaderboard(feed.read_feed(spark, base_dir),
                                 load_tables(spark, base_dir).products, f"{run}/board",
                                 f"{run}/checkpoint")
    return read_published(spark, f"{run}/board", "data")


def stream_regional_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    run = scratch_path(spark, "stream-regions")
    feed.run_regional_totals(feed.read_feed(spark, base_dir),
                             load_tables(spark, base_dir).customers, f"{run}/regions",
                             f"{run}/checkpoint")
    return read_published(spark, f"{run}/regions", "data").select("region", "revenue")
