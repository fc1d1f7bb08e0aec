"""Demand drivers, one spelling for labels, and fraud alerts on the feed."""

import datetime as dt
import os
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from varejo.operators import demand, labels
from varejo.plans import jobs, reports
from varejo.session import scratch_path
from varejo.sources.sinks import read_published
from varejo.sources.tables import load_tables
from varejo.streaming import alerts, feed

from .helpers import assert_same_rows, rows_of_spark


def data(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def orders_of(spark, counts, first=dt.date(2024, 1, 1)):
    """``counts`` orders on each day from ``first``, each stored twice."""
    days = [(first + dt.timedelta(n), c) for n, c in enumerate(counts)]
    rows = [(i, day) for i, day in enumerate(day for day, c in days for _ in range(c))]
    return spark.createDataFrame(rows + rows, "id long, order_date date")


def test_fitted_orders_of_every_driver_add_up(spark):
    store = load_tables(spark, data("sf0.01"))
    got = demand.demand_drivers(store.orders, store.market_events).collect()
    factor = {(r["kind"], r["name"]): r["factor"] for r in got}
    days = demand.daily_drivers(store.orders, store.market_events).toPandas()
    mean = factor["base", None] * factor["growth", None] ** days["years"]
    mean *= np.where(days["weekend"], factor["weekend", None], 1)
    for kind in ("season", "event"):
        mean *= [factor.get((kind, name), 1) for name in days[kind]]
    for r in got:
        on = {"base": True, "growth": True, "weekend": days["weekend"]}.get(r["kind"], days.get(r["kind"]) == r["name"])
        assert (mean * on).sum() == pytest.approx(r["orders"], rel=1e-6)
    # No other growth is likelier: the score of the years is zero.
    assert (days["years"] * (days["orders"] - mean)).sum() == pytest.approx(0, abs=1e-4 * days["orders"].sum())


def test_drivers_without_orders_have_factor_zero(spark):
    # A Monday to Sunday week in March and the next one: nothing sells at weekends, or during the event.
    orders = orders_of(spark, [4, 4, 4, 0, 4, 0, 0, 4, 4, 4, 4, 4], dt.date(2024, 3, 4))
    events = spark.createDataFrame([("site_down", dt.date(2024, 3, 7), dt.date(2024, 3, 8))],
                                   "event_type string, start_date date, end_date date")
    got = {(r["kind"], r["name"]): (r["days"], r["orders"], r["factor"]) for r in demand.demand_drivers(orders, events).collect()}
    assert got["weekend", None] == (2, 0, 0.0) and got["event", "site_down"] == (1, 0, 0.0)
    assert got["base", None] == (12, 36, pytest.approx(4)) and got["growth", None][2] == pytest.approx(1)
    assert demand.demand_drivers(orders.limit(0), events).count() == 0


def test_labels_are_equal_in_any_case_and_accents(spark):
    # Made-up spellings, one of them with a combining accent.
    spellings = ["Eletrônicos", "eletronicos ", "Eletrônicos", "Eletrônicos", None, "Casa", "casa", "XX", ""]
    table = spark.createDataFrame(list(enumerate(spellings)) + [(5, "Casa")], "id long, category string")
    values = labels.harmonised_values(labels.stored_values(table, "t", ("category",)))
    got = {r["stored_value"]: (r["harmonised"], r["rows"]) for r in values.collect()}
    assert got == {"Eletrônicos": ("Eletrônicos", 2), "eletronicos ": ("Eletrônicos", 1), "Eletrônicos": ("Eletrônicos", 1),
                   "Casa": ("Casa", 1), "casa": ("Casa", 1), "XX": ("XX", 1), "": ("", 1)}


def test_harmonised_tables_keep_everything_else(spark):
    store = load_tables(spark, data("odd"))
    dest = scratch_path(spark, "labels-test")
    spelling = {(r["tbl"], r["column_name"], r["stored_value"]): r["harmonised"] for r in jobs.harmonise_values(store, dest).collect()}
    for name, columns in labels.LABEL_COLUMNS.items():
        written = read_published(spark, dest, name)
        want = [tuple(spelling.get((name, c, r[c]), r[c]) if c in columns else r[c] for c in written.columns)
                for r in store.table(name).collect()]
        assert sorted(map(repr, map(tuple, written.collect()))) == sorted(map(repr, want))
        again = labels.harmonised_values(labels.stored_values(written, name, columns))
        assert again.where("harmonised <> stored_value").count() == 0


def test_alerts_survive_a_restart(spark, tmp_path):
    base = data("sf0.01")
    lines = spark.read.parquet(f"{base}/shop_line_feed.parquet")
    half = F.pmod(F.xxhash64("event_id"), F.lit(2))
    source, dest = str(tmp_path / "feed"), str(tmp_path / "out")
    sales = reports.selection_of(spark, base)
    lines.where(half == 0).write.parquet(source)

    def run(stored):
        alerts.run_fraud_alerts(feed.read_feed(spark, source, "*.parquet"), stored, dest, str(tmp_path / "checkpoint"))
        return rows_of_spark(alerts.read_alerts(spark, dest))

    first = run(sales)
    # The other half comes with copies of the first; sales that would teach other rules are not read again.
    lines.write.mode("append").parquet(source)
    both = run(sales.where("quantity > 1"))
    assert set(first) < set(both)
    assert_same_rows(both, rows_of_spark(reports.stream_fraud_alerts(spark, base)))
    assert run(sales) == both
    valid = lines.where("quantity > 0 and unit_price >= 0").dropDuplicates(["event_id"])
    bulk = {r["event_id"] for r in valid.where("quantity >= 20").collect()}
    assert len(bulk & {r[0] for r in both}) >= 0.95 * len(bulk)
    assert 0.003 <= len(both) / valid.count() <= 0.03


def test_few_sales_teach_no_alerts(spark, tmp_path):
    sales = spark.createDataFrame([(i, i, 1, 1, Decimal(5), Decimal(5)) for i in range(50)],
                                  "item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2), revenue decimal(21,2)")
    dest = str(tmp_path / "out")
    alerts.run_fraud_alerts(feed.read_feed(spark, data("sf0.001")), sales, dest, str(tmp_path / "checkpoint"))
    assert alerts.read_alerts(spark, dest).count() == 0
