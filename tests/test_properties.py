"""Laws of the reports without a fixed output, checked on the stored tables
and against brute-force NumPy and pandas versions."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from varejo.operators import calendar, facts, quantiles, sampling
from varejo.plans import reports
from varejo.sources.tables import load_tables


@pytest.fixture(scope="module")
def sf01(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_cubic_trend_matches_polyfit(spark, sf01):
    fit = reports.weekly_trend_fit(spark, sf01).orderBy("idx").toPandas()
    coef = np.polyfit(fit["idx"].to_numpy(float), fit["revenue"].to_numpy(float), 3)
    want = np.polyval(coef, fit["idx"].to_numpy(float))
    assert np.allclose(fit["fitted"], want, rtol=1e-7, atol=1e-4)
    fc = reports.weekly_revenue_forecast(spark, sf01).toPandas()
    ahead = fc[fc["kind"] == "Previsto"].sort_values("week")
    n = len(fit)
    want_ahead = np.maximum(0.0, np.polyval(coef, np.arange(n, n + 8, dtype=float)))
    assert len(ahead) == 8 and np.allclose(ahead["trend"], want_ahead, rtol=1e-7, atol=1e-4)
    assert (ahead["revenue"] == ahead["trend"]).all() and ahead["idx"].isna().all()


def test_forecast_by_category_fits_each_series(spark, sf01):
    fc = reports.forecast_by_category(spark, sf01).toPandas()
    for cat, g in fc.groupby("category", dropna=False):
        real = g[g["kind"] == "Real"].sort_values("idx")
        coef = np.polyfit(real["idx"].to_numpy(float), real["revenue"].to_numpy(float), 3)
        assert np.allclose(real["trend"], np.polyval(coef, real["idx"].to_numpy(float)),
                           rtol=1e-6, atol=1e-3)
        assert (g["kind"] == "Previsto").sum() == 8


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.integers(0, 50, 4000), rng.normal(0, 1e4, 4000)])
    ties = np.where(np.arange(8000) < 7000, 3.0, np.arange(8000))
    df = spark.createDataFrame(pd.DataFrame({"v": vals.astype(float), "t": ties}))
    # With few values at the end, several sketches close in on the wanted one.
    for p, few in ((0.0, 10), (0.5, 10), (0.5, 100_000), (0.95, 10), (0.95, 100_000), (1.0, 10)):
        got = quantiles.exact_quantiles(df, {"v": "v", "t": "t", "none": F.lit(None)}, p, few)
        assert math.isclose(got["v"], np.quantile(vals, p), rel_tol=1e-12, abs_tol=1e-9)
        assert math.isclose(got["t"], np.quantile(ties, p), rel_tol=1e-12)
        assert got["none"] is None


def test_choice_list_and_table_give_the_same_draws(spark):
    choices = [(f"c{i}", 0.1 + i % 7 / 3) for i in range(5000)]
    table = spark.createDataFrame(choices, "choice string, weight double")
    rows = spark.range(3000)
    drawn = [{r["id"]: r["persona"] for r in sampling.weighted_assign(rows, c).collect()} for c in (choices, table)]
    assert drawn[0] == drawn[1] and len(drawn[0]) == 3000
    assert sampling.weighted_assign(rows, choices).count() == 3000


def test_approx_quantiles_within_rank_error(spark, sf01):
    fact = reports.fact_of(spark, sf01)
    got = {r["measure"]: r["p95"] for r in reports.approx_revenue_quantiles(spark, sf01).collect()}
    customers = fact.groupBy("customer_id").agg(F.sum("revenue").alias("revenue"))
    measures = {"line_quantity": (fact, "quantity"), "line_unit_price": (fact, "unit_price"),
                "line_revenue": (fact, "revenue"), "customer_revenue": (customers, "revenue")}
    assert got.keys() == measures.keys()
    for measure, (rows, col) in measures.items():
        v = np.sort(rows.select(F.col(col).cast("double")).toPandas().iloc[:, 0].to_numpy())
        n = len(v)
        lo, hi = np.searchsorted(v, got[measure], "left") + 1, np.searchsorted(v, got[measure], "right")
        assert lo - 0.01 * n <= 0.95 * n <= hi + 0.01 * n


def test_approx_active_customers_error(spark, sf01):
    exact = {r["day"]: r["active_customers"]
             for r in reports.daily_active_customers(spark, sf01).collect()}
    approx = {r["day"]: r["active_customers"]
              for r in reports.approx_daily_active_customers(spark, sf01).collect()}
    assert exact.keys() == approx.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= (2 if n < 100 else 0.25 * n)


def test_weighted_sample_laws(spark, sf01):
    products = load_tables(spark, sf01).products
    a = sampling.sample_products(products, 10, seed=3)
    b = sampling.sample_products(products.repartition(7), 10, seed=3)
    rows = a.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))
    ids = [r["product_id"] for r in rows]
    assert len(ids) == len(set(ids))
    sizes = {r["category"]: r["n"] for r in
             products.groupBy("category").agg(F.count(F.lit(1)).alias("n")).collect()}
    per = pd.Series([r["category"] for r in rows]).value_counts().to_dict()
    assert per == {c: min(10, n) for c, n in sizes.items()}


def test_weighted_sample_frequencies_follow_successive_draws(spark):
    # Made-up groups of three items weighing 5, 1 and 0.1; ids differ between
    # groups, so every group is an independent draw.
    groups = 4000
    rows = [(g, g * 10 + k, w) for g in range(groups) for k, w in ((1, 5.0), (2, 1.0), (3, 0.1))]
    df = spark.createDataFrame(rows, "g bigint, id bigint, w double")
    first = sampling.weighted_sample(df, "w", 1, "id", ("g",), seed=1).toPandas()
    item = first["id"] % 10
    assert len(first) == groups
    for k, w in ((1, 5.0), (2, 1.0), (3, 0.1)):
        p = w / 6.1
        assert abs((item == k).mean() - p) <= 4 * math.sqrt(p * (1 - p) / groups)
    # The second draw of a successive draw, given the first was item 1.
    two = sampling.weighted_sample(df, "w", 2, "id", ("g",), seed=1).toPandas()
    assert two.groupby("g").size().eq(2).all()
    sets = two.groupby("g")["id"].apply(lambda s: frozenset(s % 10))
    p12 = 5 / 6.1 * 1 / 1.1 + 1 / 6.1 * 5 / 5.1
    assert abs((sets == frozenset({1, 2})).mean() - p12) <= 4 * math.sqrt(p12 * (1 - p12) / groups)


def test_weighted_assign_rates_and_stability(spark, sf01):
    customers = load_tables(spark, sf01).customers
    got = sampling.assign_personas(customers, seed=11)
    again = sampling.assign_personas(customers.repartition(5), seed=11)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, again.collect()))
    n = customers.count()
    counts = {r["persona"]: r["count"] for r in got.groupBy("persona").count().collect()}
    for persona, p in (("OneTime", 0.7), ("Leal", 0.2), ("VIP", 0.1)):
        assert abs(counts.get(persona, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p))


def test_retail_calendar_laws(spark, sf01):
    cal = reports.retail_calendar(spark, sf01, seed=5).toPandas()
    again = calendar.retail_calendar(load_tables(spark, sf01).orders.repartition(3), 5).toPandas()
    merged = cal.merge(again, on="day")
    assert (merged["demand_factor_x"] == merged["demand_factor_y"]).all()
    days = pd.to_datetime(cal["day"])
    post = (cal["season"] == "post_christmas") & ~cal["is_weekend"]
    assert (cal.loc[post, "demand_factor"] == 0.5).all()
    assert (cal["demand_factor"] >= 0.5).all()
    bounds = {"black_friday": 4.2 * 1.3, "cyber_monday": 3.5 * 1.3, "christmas": 2.5 * 1.3,
              "january": 0.8 * 1.3, "anniversary": 1.8 * 1.3, "none": 1.3}
    for season, hi in bounds.items():
        assert (cal.loc[cal["season"] == season, "demand_factor"] <= hi + 1e-12).all()
    assert (cal.loc[(cal["season"] == "none") & ~cal["is_weekend"], "demand_factor"] == 1.0).all()
    cyber = days[cal["season"] == "cyber_monday"]
    assert ((cyber.dt.weekday == 0) & (cyber.dt.month == 12) & (cyber.dt.day <= 7)).all()
    assert (cal["is_weekend"] == (days.dt.weekday >= 5)).all()


def test_demand_baseline_relation(spark, sf01):
    df = reports.demand_baseline(spark, sf01).toPandas()
    assert np.allclose(df["expected_orders"],
                       30 * df["demand_factor"] * df["growth"] * df["event_factor"])
    assert np.allclose(df["ratio"], df["actual_orders"] / df["expected_orders"])
    days = pd.to_datetime(df["day"])
    assert (days.diff().dropna() == pd.Timedelta(days=1)).all()


def test_market_event_end_day_is_not_tagged(spark):
    events = spark.createDataFrame([("viral", "2024-01-01", "2024-01-03")],
                                   "event_type string, start_date string, end_date string") \
        .select("event_type", F.to_date("start_date").alias("start_date"),
                F.to_date("end_date").alias("end_date"))
    days = spark.createDataFrame([("2024-01-01",), ("2024-01-02",), ("2024-01-03",)], "d string") \
        .select(F.to_date("d").alias("order_date"))
    got = [(r["order_date"].day, r["event_factor"]) for r in
           calendar.with_market_events(days, events).orderBy("order_date").collect()]
    assert got == [(1, 2.0), (2, 2.0), (3, 1.0)]


def test_cap_per_customer_keeps_first_orders(spark, sf01):
    kept = sampling.cap_per_customer(load_tables(spark, sf01).orders, 3).toPandas()
    assert kept.groupby("customer_id")["seq"].max().le(3).all()
    assert kept.groupby("customer_id")["seq"].apply(lambda s: sorted(s) == list(range(1, len(s) + 1))).all()


def test_inject_anomalies_laws(spark, sf01):
    s = load_tables(spark, sf01)
    orders, items, faults = sampling.inject_anomalies(s.orders, s.items, seed=9)
    faults = faults.toPandas()
    n_orders = facts.distinct_rows(s.orders).count()
    n_items = facts.distinct_rows(s.items).count()
    late = faults[faults["fault"] == "late_delivery"]["id"]
    lo = orders.where(F.col("id").isin([int(x) for x in late]))
    days = lo.select(F.datediff("delivery_date", "order_date").alias("d")).toPandas()["d"]
    assert days.between(30, 90).all()
    rate = len(late) / n_orders
    assert abs(rate - 0.005) <= 4 * math.sqrt(0.005 * 0.995 / n_orders)
    bulk = [int(x) for x in faults[faults["fault"] == "bulk_line"]["id"]]
    lines = items.where(F.col("order_id").isin(bulk)).toPandas()
    assert lines.groupby("order_id").size().eq(1).all()
    assert lines["quantity"].between(20, 50).all()
    priced = [int(x) for x in faults[faults["fault"] == "price_error"]["id"]]
    assert items.where(F.col("id").isin(priced)).where(F.col("unit_price") != 1.99).count() == 0
    assert abs(len(priced) / n_items - 0.002) <= 4 * math.sqrt(0.002 * 0.998 / n_items)
    _, _, again = sampling.inject_anomalies(s.orders.repartition(3), s.items, seed=9)
    assert len(again.collect()) == len(faults)


def test_assign_keys_laws(spark, sf01):
    keys = reports.assign_keys(spark, sf01).toPandas()
    assert keys["event_id"].is_unique and (keys["new_line_id"] > 0).all()
    assert keys["new_line_id"].is_unique
    per_order = keys.groupby("order_id")["new_order_id"].nunique()
    assert per_order.eq(1).all()
    assert keys.groupby("new_order_id")["order_id"].nunique().eq(1).all()
    feed = load_tables(spark, sf01).feed.repartition(5)
    again = sampling.assign_keys(feed).toPandas()
    merged = keys.merge(again, on="event_id")
    assert (merged["new_order_id_x"] == merged["new_order_id_y"]).all()
    assert (merged["new_line_id_x"] == merged["new_line_id_y"]).all()


def test_isolation_forest_checks(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    flags = reports.isolation_forest_flags(spark, base).toPandas()
    sel = reports.selection_of(spark, base).select("item_id", "quantity").toPandas()
    m = sel.merge(flags, on="item_id")
    assert len(m) == len(sel)
    out = m["label"] == -1
    assert 0.008 <= out.mean() <= 0.012
    assert m.loc[out, "score"].min() >= m.loc[~out, "score"].max()
    assert (m.loc[m["quantity"] >= 200, "label"] == -1).mean() >= 0.9


def test_isolation_forest_needs_more_than_fifty_rows(spark):
    from varejo.operators import anomalies
    rows = [(i, 1.0, 10.0, 10.0) for i in range(50)]
    df = spark.createDataFrame(rows, "item_id long, quantity double, unit_price double, revenue double")
    assert anomalies.isolation_forest(df).count() == 0
    more = spark.createDataFrame(rows + [(50, 500.0, 10.0, 5000.0)], df.schema)
    got = anomalies.isolation_forest(more).toPandas()
    assert len(got) == 51 and got.loc[got["item_id"] == 50, "label"].item() == -1


def test_anomaly_categories_match_pandas(spark, sf01):
    lines = reports.selection_of(spark, sf01).select("item_id", "quantity", "unit_price", "revenue")
    pdf = lines.toPandas()
    q = {c: pdf[c].astype(float).quantile(0.95) for c in ("quantity", "unit_price", "revenue")}
    got = reports.anomaly_categories(spark, sf01).toPandas().merge(pdf, on="item_id")

    def want(r):
        if r["quantity"] > q["quantity"]:
            return "Compra em Excesso", (f"Quantidade anormal: {r['quantity']} unidades "
                                         f"(limite: {int(q['quantity'])})")
        if float(r["unit_price"]) > q["unit_price"]:
            return "Preço Anormal", (f"Preço acima do normal: R$ {float(r['unit_price']):.2f} "
                                     f"(limite: R$ {q['unit_price']:.2f})")
        if float(r["revenue"]) > q["revenue"]:
            return "Valor Total Alto", (f"Faturamento anormal: R$ {float(r['revenue']):.2f} "
                                        f"(limite: R$ {q['revenue']:.2f})")
        return "Combinação Suspeita", "Padrão anômalo detectado"

    expected = got.apply(want, axis=1, result_type="expand")
    assert (got["anomaly_type"] == expected[0]).all()
    assert (got["reason"] == expected[1]).all()


def test_growth_factor_below_one_before_start(spark):
    daily = spark.createDataFrame([("2024-01-01", 100.0), ("2025-01-01", 100.0)],
                                  "d string, revenue double").select(
        F.to_date("d").alias("day"), F.col("revenue").cast("decimal(31,2)").alias("revenue"))
    got = {r["day"].year: r["growth"] for r in calendar.with_growth(daily, "2024-07-01").collect()}
    assert got[2024] < 1 < got[2025]


def test_weighted_choice_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    # Made-up choice table: 1,500 names with skewed weights, a few of them zero.
    weights = np.round(rng.pareto(1.2, 1500) + 0.01, 4)
    weights[::97] = 0.0
    names = [f"c{i:05d}" for i in range(1500)]
    choices = spark.createDataFrame(pd.DataFrame({"choice": names, "weight": weights}))
    rows = spark.range(6000).withColumnRenamed("id", "id")
    got = sampling.weighted_choice(rows, choices, seed=5).toPandas().sort_values("id")
    assert len(got) == 6000 and got["id"].is_unique
    u = rows.select("id", sampling.uniform(5, "weighted_choice", "id").alias("u")) \
        .toPandas().sort_values("id")["u"].to_numpy()
    keep = weights > 0
    cum = np.cumsum(weights[keep]) / weights[keep].sum()
    want = np.array(names)[keep][np.minimum(np.searchsorted(cum, u, side="right"),
                                            keep.sum() - 1)]
    assert (got["choice"].to_numpy() == want).mean() > 0.999
    assert not set(got["choice"]) & {n for n, w in zip(names, weights) if w == 0}


def test_retention_matrix_matches_pandas(spark, sf01):
    ret = reports.cohort_retention(spark, sf01).toPandas()
    got = {r["cohort"]: r["cells"] for r in reports.retention_matrix(spark, sf01).collect()}
    p_max = int(ret["period"].max())
    table = ret.pivot(index="cohort", columns="period", values="retention")
    table = table.reindex(columns=range(p_max + 1))
    assert set(got) == set(table.index)
    for cohort, row in table.iterrows():
        want = ["" if pd.isna(v) else f"{v * 100:.0f}%" for v in row]
        assert got[cohort] == want
