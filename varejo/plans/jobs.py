"""Jobs that read the store, write tables and report what they did.

Each job takes its destination folder as an argument.  The ``*_run``
helpers in ``varejo.plans.reports`` give them a fresh folder under the
cluster's checkpoint root.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import REGIONS
from ..operators import anomalies, changes, facts, finance, forecast, labels, merging, metrics, products, quality
from ..operators import customers as cust
from ..session import materialize
from ..sources import sinks
from ..sources.schemas import STORE_TABLES
from ..sources.tables import Store


def _store_tables(store: Store) -> dict[str, DataFrame]:
    return {t: store.table(t) for t in STORE_TABLES}


def load_validate_publish(store: Store, dest: str, only_if_empty: bool = False) -> DataFrame:
    """Reads the four tables with their fixed schemas, quarantines rows that
    break any stored rule (with the names of the rules) and publishes the clean
    tables as one new version under ``dest``.

    Exact repeats are removed, not quarantined; of rows that differ but share a key
    all are quarantined.  References are checked against the parent rows as read.
    Returns per table: rows read, distinct rows, quarantined and published.
    With ``only_if_empty`` and an already published ``dest`` nothing is
    written and the counts are still reported.
    """
    spark = store.spark
    tables = _store_tables(store)
    with sinks.JobTables(spark, "validated") as job:
        checked = {t: job.save(df, t) for t, df in quality.broken_rules(tables).items()}
        if not (only_if_empty and sinks.holds_data(spark, dest)):
            clean = {t: df.where(F.size("rules") == 0).drop("rules") for t, df in checked.items()}
            # Orders are written sorted by day within each file, so Parquet
            # row-group statistics let date-range selections skip most of them.
            clean["shop_order"] = clean["shop_order"].sortWithinPartitions("order_date", "id")
            quarantine = {f"quarantine_{t}": df.where(F.size("rules") > 0) for t, df in checked.items()}
            sinks.publish_tables(spark, {**clean, **quarantine}, dest)
        parts = [df.agg(F.lit(t).alias("tbl"), F.count("*").alias("rows"), F.count_if(bad).alias("bad"))
                 for t in STORE_TABLES for df, bad in ((tables[t], F.lit(False)), (checked[t], F.size("rules") > 0))]
        counts = reduce(DataFrame.unionByName, parts).collect()
    rows = [(t, read["rows"], kept["rows"], kept["bad"], kept["rows"] - kept["bad"])
            for t, read, kept in zip(STORE_TABLES, counts[::2], counts[1::2])]
    return spark.createDataFrame(
        rows, "tbl string, rows_read bigint, rows_distinct bigint, rows_quarantined bigint, "
              "rows_published bigint")


def daily_metrics_rollup(store: Store, dest: str, computed_at: dt.datetime) -> DataFrame:
    """Computes the daily metrics, product leaderboard, regional totals and
    active customers from clean completed lines and publishes them under
    ``dest`` as expiring metric tables.

    Daily rows replace the rows of the same day; the leaderboard and regional
    totals are published together as one version.  Returns the daily metrics.
    """
    lines = materialize(metrics.completed_lines(store.orders, store.items))
    daily = metrics.daily_metrics(lines)
    active = metrics.active_customers(lines)
    board = metrics.product_quantity_totals(lines, store.products).select("name", "quantity")
    regional = metrics.regional_totals(lines, store.customers)
    store_rows = metrics.metric_store_rows(daily, active)
    # The metric tables are small (one row per day and metric), so each is
    # kept unpartitioned and published as a new version; daily rows replace
    # stored rows of the same day.
    sinks.upsert_version(metrics.stamp(store_rows, computed_at), f"{dest}/daily_metrics",
                         ["metric", "day"], single_file=True)
    sinks.upsert_version(metrics.stamp(active, computed_at), f"{dest}/active_customers", ["day"],
                         single_file=True)
    sinks.publish_tables(store.spark, {"leaderboard": metrics.stamp(board, computed_at),
                                       "regional_totals": metrics.stamp(regional.coalesce(1), computed_at)},
                         f"{dest}/totals")
    return daily


def read_metric_store(spark: SparkSession, dest: str, table: str = "daily_metrics") -> DataFrame:
    """The newest published version of one metric table."""
    if table in ("leaderboard", "regional_totals"):
        return sinks.read_published(spark, f"{dest}/totals", table)
    return sinks.read_published(spark, f"{dest}/{table}", "data")


def published_totals(spark: SparkSession, dest: str, now: dt.datetime, n: int = 100) -> DataFrame:
    """The leaderboard and regional totals of one publication under ``dest`` as
    the live panel shows them at ``now``.

    Rows of kind ``product`` are the ``n`` names with the most units, those of kind
    ``region`` the five regions.  Expired figures are gone: no products, and 0 for
    every region.
    """
    version = f"{dest}/totals/{sinks.latest_version(spark, f'{dest}/totals')}"
    return metrics.live_totals(spark.read.parquet(f"{version}/leaderboard"),
                               spark.read.parquet(f"{version}/regional_totals"), now, n)


def merge_customers(store: Store, dest: str) -> DataFrame:
    """Keeps one record of every customer stored more than once under one e-mail
    address and moves all their orders to it.

    Publishes the merged ``shop_customer`` and ``shop_order`` and the
    ``customer_map`` from every stored id to the kept one as one version under
    ``dest``.  Returns a summary of every kept customer.
    """
    kept = materialize(merging.kept_ids(store.customers))
    base = sinks.publish_tables(store.spark, {
        "shop_customer": merging.merged_customers(store.customers, kept),
        "shop_order": merging.moved_orders(store.orders, kept), "customer_map": kept}, dest)
    return merging.merge_summary(*(store.spark.read.parquet(f"{base}/{t}")
                                   for t in ("shop_customer", "shop_order", "customer_map")))


def harmonise_values(store: Store, dest: str) -> DataFrame:
    """Gives every label one spelling in the stored customers, products and orders.

    Publishes the three tables, otherwise unchanged, and ``label_values``, the new
    spelling of every stored value, as one version under ``dest``.  Returns
    ``label_values``.
    """
    spark = store.spark
    tables = {t: store.table(t) for t in labels.LABEL_COLUMNS}
    with sinks.JobTables(spark, "labels") as job:
        values = job.save(reduce(DataFrame.unionByName, [
            labels.stored_values(tables[t], t, columns) for t, columns in labels.LABEL_COLUMNS.items()]), "stored")
        found = job.save(labels.harmonised_values(values), "harmonised")
        # By column, so that the join of each one sees how few values it changes.
        changed = job.save(found.where("harmonised <> stored_value"), "changed", by=("tbl", "column_name"))
        base = sinks.publish_tables(spark, {"label_values": found} | {
            t: labels.with_harmonised(tables[t], t, columns, changed) for t, columns in labels.LABEL_COLUMNS.items()}, dest)
    return spark.read.schema(found.schema).parquet(f"{base}/label_values")


def version_changes(old: dict[str, DataFrame], new: dict[str, DataFrame], dest: str) -> DataFrame:
    """(tbl, id, change, changed_columns) of every row that differs between two
    versions of the shop's tables.

    Publishes the changes of each table, with the new values of added and changed
    rows, under ``dest/changes``; applied to the old version they give the tables
    that are published under ``dest/tables``.
    """
    spark = next(iter(old.values())).sparkSession
    base = sinks.publish_tables(spark, {t: changes.table_changes(old[t], new[t]) for t in STORE_TABLES}, f"{dest}/changes")
    found = {t: spark.read.parquet(f"{base}/{t}") for t in STORE_TABLES}
    sinks.publish_tables(spark, {t: changes.apply_changes(old[t], found[t]) for t in STORE_TABLES}, f"{dest}/tables")
    parts = [found[t].select(F.lit(t).alias("tbl"), "id", "change", "changed_columns") for t in STORE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def update_sales_cube(cubes: sinks.VersionWriter, store: Store, orders: DataFrame, items: DataFrame, batch: int) -> bool:
    """Adds one numbered batch of orders and lines to the stored sales cube.

    Only the batch's new lines are joined and added up; copies of rows that other
    batches brought are left out.  Every published version names the batches it
    holds, so a repeated batch adds nothing (False), and one that failed half-way
    goes on from its stored rows.  A line must not come before its order.
    """
    spark, dest = cubes.spark, cubes.dest
    held, before = [], None
    if sinks.holds_data(spark, dest):
        held = [r["batch"] for r in sinks.read_published(spark, dest, "batches").collect()]
        before = sinks.read_published(spark, dest, "cube")
    if batch in held:
        return False
    sinks.append_batch(orders, f"{dest}/orders", str(batch))
    sinks.append_batch(items, f"{dest}/lines", str(batch))
    lines = spark.read.schema(items.schema).parquet(f"{dest}/lines/data/batch={batch}")
    cube = finance.bi_sales_cube(sinks.read_appended(spark, f"{dest}/orders"), lines, store.products,
                                 store.customers).withColumn("last_batch", F.lit(batch))
    if before is not None:
        cube = before.unionByName(cube).groupBy("month", "category", "region", "state", "channel").agg(
            F.sum("revenue").cast("decimal(31,2)").alias("revenue"),
            F.sum("gross_profit").cast("decimal(32,2)").alias("gross_profit"), F.max("last_batch").alias("last_batch"))
    cubes.publish({"cube": cube, "batches": spark.createDataFrame([(b,) for b in [*held, batch]], "batch int")})
    return True


def forecast_backtest(fact: DataFrame, dest: str) -> DataFrame:
    """Writes every past forecast next to the revenue of its week under ``dest``
    and returns their errors per category and weeks ahead."""
    weekly = finance.weekly_revenue(fact, by=("category",))
    forecast.past_forecasts(weekly, "category").write.mode("overwrite").parquet(dest)
    return forecast.forecast_errors(fact.sparkSession.read.parquet(dest), "category")


def anomaly_report(sel: DataFrame, dest: str, seed: int = 42) -> tuple[DataFrame, int, str]:
    """Flags lines with the isolation forest, explains each flag and writes
    the report as one CSV file.

    ``dest/risk_map`` holds every examined line with its score and label (-1 when
    flagged), ``dest/flagged`` the report as a table.  Returns (report, flagged
    count, csv path).
    """
    spark = sel.sparkSession
    with sinks.JobTables(spark, "anomalies") as job:
        lines = job.save(anomalies.anomaly_features(sel), "lines")
        lines.join(anomalies.isolation_forest(lines, seed=seed), "item_id").write.mode("overwrite").parquet(f"{dest}/risk_map")
        flagged = job.save(spark.read.parquet(f"{dest}/risk_map").where("label = -1"), "flagged")
        categories = anomalies.categorize_anomalies(lines, explained=flagged)
        anomalies.anomaly_export(flagged, categories).write.mode("overwrite").parquet(f"{dest}/flagged")
    report = spark.read.parquet(f"{dest}/flagged").orderBy(F.desc("revenue"), "item_id")
    path = sinks.export_csv(report, f"{dest}/anomaly_report")
    return report, report.count(), path


def dashboard_extract(store: Store, dest: str, start=None, end=None,
                      regions=None, day: dt.date | None = None) -> DataFrame:
    """Every figure of the dashboard for one date range and region choice.

    The live panel shows ``day`` (default: the last one with completed sales) and all
    regions.  Sales lines are built once and shared by all figures; each figure is
    written under ``dest/<figure>``, the anomaly report also as a CSV file.  Returns
    one row per figure with its row count.
    """
    spark = store.spark
    rows = []

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{dest}/{name}")
        written = spark.read.schema(df.schema).parquet(f"{dest}/{name}")
        rows.append((name, written.count()))
        return written

    with sinks.JobTables(spark, "dashboard") as job:
        fact = job.save(facts.sales_fact(store.orders, store.items, store.products,
                                         store.customers, store.state_regions), "fact")
        sel = facts.filter_sales(fact, start, end, REGIONS if regions is None else regions)
        lines = job.save(metrics.completed_lines(store.orders, store.items), "lines")
        day = day or lines.agg(F.max("order_date")).first()[0]
        board = products.product_leaderboard(metrics.product_quantity_totals(lines, store.products))
        write("live_panel", metrics.day_snapshot(metrics.daily_metrics(lines), metrics.active_customers(lines), board, day))
        write("leaderboard", products.tag_lifecycle(board, store.products))
        write("domain", facts.sales_domain(fact))
        write("financial_summary", finance.financial_summary(sel))
        write("monthly_trend", finance.monthly_trend(sel))
        retention = write("cohort_retention", cust.cohort_retention(cust.cohort_counts(cust.assign_cohort(sel))))
        write("retention_matrix", cust.retention_matrix(retention))
        write("lifecycle_mix", products.lifecycle_mix(store.products))
        write("catalog", products.product_catalog(store.products))
        write("lifecycle_reasons", products.lifecycle_reasons(products.catalog_sales(store.products, fact)))
        write("top_products", products.top_products(sel))
        write("top_pairs", products.top_pairs(products.basket_pairs(sel)))
        segments = write("rfm_segments", cust.rfm_segments(cust.rfm(sel)))
        write("segment_mix", cust.segment_mix(segments))
        write("revenue_by_region", finance.revenue_by_region(sel))
        write("top_states", finance.top_states(write("state_summary", finance.state_summary(sel))))
        write("weekly_forecast", forecast.weekly_revenue_forecast(sel))
        write("customer_regions", facts.customer_region_table(store.customers, store.state_regions))
        _, flagged, _ = anomaly_report(sel, f"{dest}/anomalies")
        rows.append(("anomalies", flagged))
    return spark.createDataFrame(rows, "figure string, rows bigint")


def append_order_batches(orders: DataFrame, items: DataFrame, dest: str, batches: int = 4,
                         retries=(1, 3)) -> DataFrame:
    """Splits orders and lines into ``batches`` arriving batches (by a hash of
    the key) and appends each one, orders before their lines; the batches
    in ``retries`` are appended a second time, as a restarted load would.
    Returns the stored row count of each table."""
    spark = orders.sparkSession
    order_dest, item_dest = f"{dest}/shop_order", f"{dest}/shop_order_item"
    for b in list(range(batches)) + list(retries):
        bid = f"b{b:05d}"
        sinks.append_batch(orders.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == b),
                           order_dest, bid)
        sinks.append_batch(items.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == b),
                           item_dest, bid)
    rows = [("shop_order", sinks.read_appended(spark, order_dest).count()),
            ("shop_order_item", sinks.read_appended(spark, item_dest).count())]
    return spark.createDataFrame(rows, "tbl string, rows bigint")


def cascade_delete(store: Store, dest: str, customer_ids=(), product_ids=(),
                   order_ids=()) -> DataFrame:
    """Removes the given customers, products and orders with everything
    that depends on them, writes the reduced tables as a new version, and
    reports rows kept and removed per table."""
    spark = store.spark
    tables = _store_tables(store)

    def ids(values):
        if isinstance(values, DataFrame):
            return values
        return spark.createDataFrame([(int(v),) for v in values], "id bigint")

    kept = quality.cascade_delete(tables, ids(customer_ids), ids(product_ids), ids(order_ids))
    base = sinks.publish_tables(spark, kept, dest)
    rows = []
    for tbl in STORE_TABLES:
        stored = tables[tbl].count()
        k = spark.read.parquet(f"{base}/{tbl}").count()
        rows.append((tbl, k, stored - k))
    return spark.createDataFrame(rows, "tbl string, rows_kept bigint, rows_removed bigint")


def inject_anomalies(store: Store, dest: str, seed: int = 42) -> DataFrame:
    """Writes copies of the orders and lines with planted faults under
    ``dest`` and returns the fault labels."""
    from ..operators import sampling
    ords, lines, faults = sampling.inject_anomalies(store.orders, store.items, seed)
    ords.write.mode("overwrite").parquet(f"{dest}/shop_order")
    lines.write.mode("overwrite").parquet(f"{dest}/shop_order_item")
    faults.write.mode("overwrite").parquet(f"{dest}/faults")
    return store.spark.read.parquet(f"{dest}/faults")
