"""Changes between versions, and the sales cube kept current from batches."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from varejo.operators import changes, finance
from varejo.plans import jobs, reports
from varejo.session import scratch_path
from varejo.sources import sinks
from varejo.sources.schemas import STORE_TABLES
from varejo.sources.tables import load_tables

from .helpers import assert_same_rows, rows_of_spark


def data(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def test_kinds_of_changes(spark):
    schema = "id long, name string, price int"
    old = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", None), (3, "c", 3), (4, None, 4)], schema)
    new = spark.createDataFrame([(1, "a", 1), (2, "B", 2), (4, None, 5), (5, "e", None), (5, "e", None)], schema)
    found = changes.table_changes(old, new)
    assert sorted(rows_of_spark(found.drop("row"))) == [
        (2, "changed", "name,price"), (3, "removed", None), (4, "changed", "price"), (5, "added", None)]
    assert_same_rows(rows_of_spark(changes.apply_changes(old, found)), rows_of_spark(new.distinct()))
    back = {r["id"]: r["change"] for r in changes.table_changes(new, old).collect()}
    assert back == {2: "changed", 3: "added", 4: "changed", 5: "removed"}
    assert changes.table_changes(old, old).count() == 0


def test_applied_changes_give_the_new_version(spark):
    stored = {t: load_tables(spark, data("odd")).table(t) for t in STORE_TABLES}
    old, dest = changes.as_stored_on(stored, dt.date(2025, 6, 30)), scratch_path(spark, "changes-test")
    found = jobs.version_changes(old, stored, dest)
    assert found.groupBy("tbl", "id").count().where("count > 1").count() == 0
    for table in STORE_TABLES:
        applied = sinks.read_published(spark, f"{dest}/tables", table)
        assert_same_rows(rows_of_spark(applied), rows_of_spark(stored[table].distinct()))


def test_the_report_covers_merged_customers(spark):
    found = reports.version_changes(spark, data("odd"))
    kinds = {(r["tbl"], r["change"]) for r in found.select("tbl", "change").distinct().collect()}
    assert {("shop_customer", "removed"), ("shop_order", "added"), ("shop_order_item", "added")} <= kinds
    assert ("shop_product", "changed") not in kinds


@pytest.mark.parametrize("fails", [False, True])
def test_cube_equals_a_rebuild_whatever_the_split(spark, monkeypatch, fails):
    store = load_tables(spark, data("odd"))
    cubes = sinks.VersionWriter(spark, scratch_path(spark, "cube-test"))
    # All orders come first; lines and their copies come in any batch.
    nothing = store.orders.limit(0)
    batches = [(store.orders if b == 0 else nothing, store.items.where(F.pmod(F.xxhash64("id", "quantity"), F.lit(3)) == b))
               for b in range(3)]
    batches[2] = (store.orders, store.items.where("id % 2 = 0").unionByName(batches[2][1]))
    for number, (orders, items) in enumerate(batches):
        if fails:
            with monkeypatch.context() as broken:
                broken.setattr(cubes, "publish", lambda tables: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    jobs.update_sales_cube(cubes, store, orders, items, number)
        assert jobs.update_sales_cube(cubes, store, orders, items, number)
        assert not jobs.update_sales_cube(cubes, store, orders, items, number)
    got = sinks.read_published(spark, cubes.dest, "cube").drop("last_batch")
    want = finance.bi_sales_cube(store.orders, store.items, store.products, store.customers)
    assert_same_rows(rows_of_spark(got.select(want.columns)), rows_of_spark(want))
