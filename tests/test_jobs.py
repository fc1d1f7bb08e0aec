"""Jobs that write: versioned publishing, idempotent appends, metric store,
CSV export and the streams (restart and batch equality)."""

import csv
import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from varejo.operators import facts
from varejo.operators.quality import CHOICES, MAX_LENGTHS
from varejo.plans import jobs, reports
from varejo.session import checkpoint_root
from varejo.sources import sinks
from varejo.sources.schemas import SCHEMAS, STORE_TABLES
from varejo.sources.tables import load_tables
from varejo.streaming import feed

from .helpers import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def scratch():
    return tempfile.mkdtemp(prefix="varejo-test-")


def test_load_validate_publish_laws(spark, sf01):
    store = load_tables(spark, sf01)
    dest = scratch()
    counts = {r["tbl"]: r for r in jobs.load_validate_publish(store, dest).collect()}
    version = sinks.latest_version(spark, dest)
    assert version is not None
    for tbl in STORE_TABLES:
        r = counts[tbl]
        assert r["rows_read"] >= r["rows_distinct"] >= r["rows_published"] >= 0
        assert r["rows_published"] == r["rows_distinct"] - r["rows_quarantined"]
        published = spark.read.parquet(f"{dest}/{version}/{tbl}")
        assert published.count() == r["rows_published"]
        bad = spark.read.parquet(f"{dest}/{version}/quarantine_{tbl}")
        assert set(published.columns) < set(bad.columns)
        assert bad.count() == r["rows_quarantined"]
        assert bad.where(F.size("rules") == 0).count() == 0
        assert published.join(bad, "id", "left_semi").count() == 0
    again = jobs.load_validate_publish(store, dest, only_if_empty=True).collect()
    assert sinks.latest_version(spark, dest) == version and len(again) == 4


class MadeStore:
    """Store tables made of one valid row each plus the given odd rows."""

    VALID = {
        "shop_customer": {"id": 1, "name": "Ana", "email": "ana@example.com", "segment": "Gold", "city": "Recife",
                          "state": "Pernambuco", "region": "Nordeste", "created_at": dt.date(2024, 1, 1)},
        "shop_product": {"id": 1, "name": "Caneca", "category": "Casa", "brand": "Lar", "cost": Decimal("6.00"),
                         "suggested_price": Decimal("10.00"), "lifecycle": "Stable"},
        "shop_order": {"id": 1, "customer_id": 1, "order_date": dt.date(2024, 2, 1), "delivery_date": dt.date(2024, 2, 3),
                       "status": "Completed", "channel": "Online"},
        "shop_order_item": {"id": 1, "order_id": 1, "product_id": 1, "quantity": 2, "unit_price": Decimal("10.00"),
                            "unit_cost": Decimal("6.00"), "discount_applied": Decimal("0.00")},
    }

    def __init__(self, spark, odd):
        self.spark = spark
        self.rows = {t: [valid] + [valid | {"id": 10 + i, **({"email": f"{i}@example.com"} if t == "shop_customer" else {})}
                                   | changes for i, (changes, _) in enumerate(odd.get(t, []))]
                     for t, valid in self.VALID.items()}

    def table(self, name):
        return self.spark.createDataFrame([tuple(r[f.name] for f in SCHEMAS[name]) for r in self.rows[name]], SCHEMAS[name])


def test_every_rule_quarantines_its_own_row(spark):
    odd = {}
    for tbl, valid in MadeStore.VALID.items():
        odd[tbl] = [({c: None}, {f"not_null:{c}"}) for c in valid]
        odd[tbl] += [({c: "x" * (n + 1)}, {f"max_length:{c}"} | ({f"choice:{c}"} if c in CHOICES[tbl] else set()))
                     for c, n in MAX_LENGTHS[tbl].items()]
        odd[tbl] += [({c: "gold"}, {f"choice:{c}"}) for c in CHOICES[tbl]]
        odd[tbl] += [({"id": 900, column: value}, {"unique:id"}) for column, value in
                     {"shop_customer": [("city", "Olinda"), ("city", "Natal")], "shop_product": [("brand", "A"), ("brand", "B")],
                      "shop_order": [("channel", "App"), ("channel", "Phone")],
                      "shop_order_item": [("quantity", 5), ("quantity", 6)]}[tbl]]
        odd[tbl] += [({"id": 901}, set())]
    odd["shop_customer"] += [({"email": "same@example.com"}, {"unique:email"})] * 2
    odd["shop_order"] += [({"customer_id": 77}, {"customer_fk"}), ({"customer_id": 900}, set())]
    odd["shop_order_item"] += [({"order_id": 77}, {"order_fk"}), ({"product_id": 77}, {"product_fk"}),
                               ({"quantity": 0, "unit_price": Decimal(-1), "unit_cost": Decimal(-1), "discount_applied": Decimal(-5)},
                                {"quantity_gt_0", "unit_price_gte_0", "unit_cost_gte_0", "discount_gte_0"})]
    store = MadeStore(spark, odd)
    made = {t: list(rows) for t, rows in store.rows.items()}
    for rows in store.rows.values():
        rows += rows[:5] * 3
    dest = scratch()
    jobs.load_validate_publish(store, dest)
    for tbl, rows in made.items():
        expected = [(tuple(r.values()), sorted(rules)) for r, (_, rules) in zip(rows, [({}, set()), *odd[tbl]])]
        bad = [(tuple(r)[:-1], r["rules"]) for r in sinks.read_published(spark, dest, f"quarantine_{tbl}").collect()]
        clean = [(tuple(r), []) for r in sinks.read_published(spark, dest, tbl).collect()]
        assert sorted(bad, key=str) == sorted((e for e in expected if e[1]), key=str)
        assert sorted(clean, key=str) == sorted((e for e in expected if not e[1]), key=str)
    assert not glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/validated-*")


def test_publish_needs_its_marker(spark):
    dest = scratch()
    df = spark.range(3)
    df.write.parquet(f"{dest}/v=00000000000000000001-unfinished/data")
    assert sinks.latest_version(spark, dest) is None
    sinks.publish_tables(spark, {"data": df}, dest)
    assert sinks.read_published(spark, dest, "data").count() == 3


def test_append_batches_survive_retries(spark, sf01):
    store = load_tables(spark, sf01)
    got = {r["tbl"]: r["rows"] for r in
           jobs.append_order_batches(store.orders, store.items, scratch(), batches=3,
                                     retries=(0, 2, 2)).collect()}
    assert got == {"shop_order": facts.distinct_rows(store.orders).count(),
                   "shop_order_item": facts.distinct_rows(store.items).count()}


def test_append_batch_skips_a_committed_batch(spark):
    dest = scratch()
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id bigint, v string")
    assert sinks.append_batch(df, dest, "b00001")
    assert not sinks.append_batch(df, dest, "b00001")
    assert sinks.append_batch(df, dest, "b00002")
    assert sinks.read_appended(spark, dest).count() == 2


def test_metric_store_replaces_same_day(spark, sf01):
    store = load_tables(spark, sf01)
    dest = scratch()
    first = dt.datetime(2026, 1, 1, 0, 0)
    second = dt.datetime(2026, 1, 2, 0, 0)
    jobs.daily_metrics_rollup(store, dest, first)
    daily = jobs.daily_metrics_rollup(store, dest, second)
    stored = jobs.read_metric_store(spark, dest)
    assert stored.groupBy("metric", "day").count().where("count > 1").count() == 0
    assert stored.where(F.col("computed_at") != F.lit(second)).count() == 0
    assert stored.where(F.col("metric") == "revenue").count() == daily.count()
    expires = stored.select((F.col("expires_at").cast("long")
                             - F.col("computed_at").cast("long")).alias("s")).distinct().collect()
    assert [r["s"] for r in expires] == [86400]


def test_anomaly_report_writes_one_csv(spark, sf01):
    dest = scratch()
    report, count, path = jobs.anomaly_report(reports.selection_of(spark, sf01), dest)
    files = glob.glob(f"{dest}/anomaly_report/part-*.csv")
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["item_id", "order_id", "product_id", "quantity", "unit_price", "revenue",
                       "anomaly_type", "reason"]
    assert len(rows) - 1 == count == report.count() > 0
    # Recomputed from the examined lines: exactly the flagged ones, each with the first limit it exceeds.
    lines = spark.read.parquet(f"{dest}/risk_map").toPandas()
    assert len(lines) == reports.selection_of(spark, sf01).count()
    flagged = lines[lines["label"] == -1].sort_values(["revenue", "item_id"], ascending=[False, True])
    assert [int(r[0]) for r in rows[1:]] == flagged["item_id"].tolist()
    limits = {c: np.quantile(lines[c].astype(float), 0.95) for c in ("quantity", "unit_price", "revenue")}
    for r in rows[1:]:
        quantity, price, revenue = int(r[3]), float(r[4]), float(r[5])
        if quantity > limits["quantity"]:
            expected = ("Compra em Excesso", f"Quantidade anormal: {quantity} unidades (limite: {int(limits['quantity'])})")
        elif price > limits["unit_price"]:
            expected = ("Preço Anormal", f"Preço acima do normal: R$ {price:.2f} (limite: R$ {limits['unit_price']:.2f})")
        elif revenue > limits["revenue"]:
            expected = ("Valor Total Alto", f"Faturamento anormal: R$ {revenue:.2f} (limite: R$ {limits['revenue']:.2f})")
        else:
            expected = ("Combinação Suspeita", "Padrão anômalo detectado")
        assert (r[6], r[7]) == expected


def test_cascade_delete_job_counts(spark, sf01):
    store = load_tables(spark, sf01)
    rows = {r["tbl"]: r for r in
            jobs.cascade_delete(store, scratch(), customer_ids=[1], product_ids=[1]).collect()}
    for tbl in STORE_TABLES:
        assert rows[tbl]["rows_kept"] + rows[tbl]["rows_removed"] == store.table(tbl).count()
    assert rows["shop_customer"]["rows_removed"] == 1
    assert rows["shop_order"]["rows_removed"] == store.orders.where("customer_id = 1").count()


def test_dashboard_extract_writes_every_figure(spark, sf01):
    got = {r["figure"]: r["rows"] for r in
           jobs.dashboard_extract(load_tables(spark, sf01), scratch(),
                                  start="2024-01-01", end="2024-12-31").collect()}
    assert got["financial_summary"] == 1 and got["lifecycle_mix"] == 3
    assert got["top_products"] == 10 and got["top_pairs"] == 8
    assert got["live_panel"] == 1 and got["anomalies"] > 0
    assert all(n > 0 for n in got.values())


def split_feed(base_dir, parts):
    """Copies the feed into ``parts`` files in arrival order."""
    table = pq.read_table(os.path.join(base_dir, "shop_line_feed.parquet"))
    out = scratch()
    step = -(-table.num_rows // parts)
    paths = []
    for k in range(parts):
        path = os.path.join(out, f"part-{k}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        paths.append(path)
    return paths


def stage(paths, folder):
    for p in paths:
        target = os.path.join(folder, "shop_line_feed-" + os.path.basename(p))
        with open(p, "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())


def test_streams_equal_batch_after_restart(spark, sf01):
    paths = split_feed(sf01, 4)
    source, run = scratch(), scratch()
    stage(paths[:2], source)
    stream = feed.read_feed(spark, source, max_files_per_trigger=1)
    feed.run_daily_metrics(stream, f"{run}/daily", f"{run}/ck-daily")
    feed.ingest_lines(stream, f"{run}/lines", f"{run}/ck-lines")
    # The job stops here and starts again once more files have arrived.
    stage(paths[2:], source)
    stream = feed.read_feed(spark, source, max_files_per_trigger=1)
    feed.run_daily_metrics(stream, f"{run}/daily", f"{run}/ck-daily")
    feed.ingest_lines(stream, f"{run}/lines", f"{run}/ck-lines")
    feed.ingest_lines(stream, f"{run}/lines", f"{run}/ck-lines")

    table = load_tables(spark, sf01).feed
    want = rows_of_spark(feed.batch_daily_metrics(table))
    got = rows_of_spark(feed.read_daily_metrics(spark, f"{run}/daily"))
    assert_same_rows(got, want)
    lines = spark.read.parquet(f"{run}/lines")
    assert lines.count() == table.select("event_id").distinct().count()
    assert lines.select("event_id").distinct().count() == lines.count()
    late = feed.counted_lines(feed.distinct_events(table)).where(feed.late_rule()).select("event_id")
    held = feed.read_lines(spark, f"{run}/daily", (feed.LATE,)).select("event_id")
    assert late.count() == held.count() == late.intersect(held).count()


@pytest.mark.parametrize("report", ["stream_daily_metrics", "stream_product_leaderboard", "stream_regional_totals"])
def test_streams_read_a_feed_stored_as_a_folder(spark, sf0001, tmp_path, report):
    for name in os.listdir(sf0001):
        if name.startswith("shop_"):
            spark.read.parquet(f"{sf0001}/{name}").repartition(2).write.parquet(str(tmp_path / name))
    want = rows_of_spark(getattr(reports, report)(spark, sf0001))
    assert want
    assert_same_rows(rows_of_spark(getattr(reports, report)(spark, str(tmp_path))), want)


def test_running_aggregates_after_restart(spark, sf01):
    paths = split_feed(sf01, 3)
    source, run = scratch(), scratch()
    store = load_tables(spark, sf01)
    stage(paths[:1], source)
    feed.run_product_leaderboard(feed.read_feed(spark, source), store.products, f"{run}/board",
                                 f"{run}/ck-board")
    feed.run_regional_totals(feed.read_feed(spark, source), store.customers, f"{run}/regions",
                             f"{run}/ck-regions")
    stage(paths[1:], source)
    feed.run_product_leaderboard(feed.read_feed(spark, source), store.products, f"{run}/board",
                                 f"{run}/ck-board")
    feed.run_regional_totals(feed.read_feed(spark, source), store.customers, f"{run}/regions",
                             f"{run}/ck-regions")
    whole = reports.stream_product_leaderboard(spark, sf01)
    assert_same_rows(rows_of_spark(sinks.read_published(spark, f"{run}/board", "data")), rows_of_spark(whole))
    regions = reports.stream_regional_totals(spark, sf01)
    stored = sinks.read_published(spark, f"{run}/regions", "data")
    assert_same_rows(rows_of_spark(stored.select("region", "revenue")), rows_of_spark(regions))
    assert stored.where("expires_at = computed_at + interval 1 day").count() == 5


def test_batch_ids_stay_text_and_failed_batches_hide_nothing(spark, tmp_path):
    dest = str(tmp_path / "orders")
    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id long")
    assert sinks.append_batch(rows(1, 2), dest, "001")
    # Batch a wrote its rows, but failed before it was entered in the ledger.
    rows(3, 4).write.parquet(f"{dest}/data/batch=a")
    assert sinks.append_batch(rows(2, 3), dest, "b1")
    assert sorted(r["id"] for r in sinks.read_appended(spark, dest).collect()) == [1, 2, 3]
    assert sinks.append_batch(rows(3, 4), dest, "a")
    assert sorted(r["id"] for r in sinks.read_appended(spark, dest).collect()) == [1, 2, 3, 4]


def test_whole_leaderboard_is_stored(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    jobs.daily_metrics_rollup(load_tables(spark, base), str(tmp_path), dt.datetime(2026, 1, 1))
    stored = jobs.read_metric_store(spark, str(tmp_path), "leaderboard").select("name", "quantity").collect()
    totals = reports.product_quantity_totals(spark, base).select("name", "quantity").collect()
    assert len(stored) > 100 and sorted(map(tuple, stored)) == sorted(map(tuple, totals))
