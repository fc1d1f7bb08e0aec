"""Least-squares cubic trends and forecasts of weekly revenue.

The weekly series is gap-filled, so its index runs 0..n-1 without holes.
With the centred index t = idx - (n - 1) / 2 the discrete orthogonal
polynomials

    P0 = 1, P1 = t, P2 = t^2 - (n^2 - 1) / 12, P3 = t^3 - t (3 n^2 - 7) / 20

make the normal equations diagonal: each coefficient is sum(y P_k) /
sum(P_k^2).  The fit is therefore a handful of sums per series, computed with
windows partitioned by series over the (small) weekly table, and is far
better conditioned than solving on raw powers of the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .finance import weekly_revenue

MIN_WEEKS = 5
HORIZON = 8


def _polys(t: Column, n: Column) -> list[Column]:
    return [F.lit(1.0), t, t * t - (n * n - 1) / 12.0, t * t * t - t * (3 * n * n - 7) / 20.0]


def fit_cubic(weekly: DataFrame, by: tuple[str, ...] = (), min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Adds ``idx``, ``n``, the four coefficients ``c0..c3`` and ``fitted`` to
    every week of every series with at least ``min_weeks`` weeks."""
    by = list(by)
    series = Window.partitionBy(*by) if by else Window.partitionBy()
    ordered = series.orderBy("week")
    df = (weekly.withColumn("y", F.col("revenue").cast("double"))
          .withColumn("idx", (F.row_number().over(ordered) - 1).cast("int"))
          .withColumn("n", F.count(F.lit(1)).over(series).cast("double"))
          .where(F.col("n") >= min_weeks))
    t = F.col("idx") - (F.col("n") - 1) / 2.0
    ps = _polys(t, F.col("n"))
    for k, p in enumerate(ps):
        df = df.withColumn(f"p{k}", p)
    for k in range(4):
        df = df.withColumn(f"c{k}", F.sum(F.col("y") * F.col(f"p{k}")).over(series)
                           / F.sum(F.col(f"p{k}") * F.col(f"p{k}")).over(series))
    fitted = sum((F.col(f"c{k}") * F.col(f"p{k}") for k in range(4)), F.lit(0.0))
    return df.withColumn("fitted", fitted).drop("p0", "p1", "p2", "p3")


def _evaluate(idx: Column, n: Column) -> Column:
    t = idx - (n - 1) / 2.0
    ps = _polys(t, n)
    return sum((F.col(f"c{k}") * ps[k] for k in range(4)), F.lit(0.0))


def weekly_trend_fit(weekly: DataFrame) -> DataFrame:
    """Week, index, revenue and the fitted cubic; empty with 4 weeks or fewer."""
    return fit_cubic(weekly).select("week", "idx", F.col("y").alias("revenue"), "fitted")


def forecast_revenue(weekly: DataFrame, by: tuple[str, ...] = (), horizon: int = HORIZON) -> DataFrame:
    """``Real`` rows (revenue and fitted trend) followed by ``horizon``
    ``Previsto`` rows a week apart, valued at the trend floored at 0."""
    by = list(by)
    # One row per week and series; both the fitted rows and the forecast
    # rows read it, so it is computed once.
    fit = materialize(fit_cubic(weekly, tuple(by)))
    real = fit.select(*by, "week", F.lit("Real").alias("kind"), "idx",
                      F.col("y").alias("revenue"), F.col("fitted").alias("trend"))
    last = fit.where(F.col("idx") == F.col("n") - 1)
    ahead = (last.select(*by, "week", "n", "c0", "c1", "c2", "c3",
                         F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
             .withColumn("_v", F.greatest(F.lit(0.0),
                                          _evaluate(F.col("n") - 1 + F.col("k"), F.col("n")))))
    future = ahead.select(*by, F.date_add("week", F.col("k") * 7).alias("week"),
                          F.lit("Previsto").alias("kind"), F.lit(None).cast("int").alias("idx"),
                          F.col("_v").alias("revenue"), F.col("_v").alias("trend"))
    return real.unionByName(future).orderBy(*by, "week")


def past_forecasts(weekly: DataFrame, by: str, horizon: int = HORIZON) -> DataFrame:
    """(by, origin, horizon, forecast, revenue, naive): the cubic forecast as it
    would have been made from every past week, next to what was sold.

    Running sums of y, y i, y i^2 and y i^3 up to the origin give the coefficients
    of each fit at once, so no week is fitted again and later weeks never count.
    ``naive`` repeats the origin's revenue.
    """
    so_far = Window.partitionBy(by).orderBy("week")
    i = F.col("origin").cast("double")
    df = weekly.select(by, "week", F.col("revenue").cast("double").alias("y"),
                       (F.row_number().over(so_far) - 1).alias("origin"))
    df = df.withColumns({f"_s{k}": F.sum(F.col("y") * F.pow(i, F.lit(k))).over(so_far) for k in range(4)})
    ahead = F.array(*(F.struct(F.lit(h).alias("horizon"), F.lead("y", h).over(so_far).alias("revenue"))
                      for h in range(1, horizon + 1)))
    df = df.withColumn("_ahead", ahead).where(F.col("origin") >= MIN_WEEKS - 1)
    n, m = i + 1, i / 2
    s0, s1, s2, s3 = (F.col(f"_s{k}") for k in range(4))
    t1, t2 = s1 - m * s0, s2 - 2 * m * s1 + m * m * s0
    t3 = s3 - 3 * m * s2 + 3 * m * m * s1 - m * m * m * s0
    n2 = n * n
    df = df.withColumns({
        "c0": s0 / n, "c1": 12 * t1 / (n * (n2 - 1)),
        "c2": 180 * (t2 - s0 * (n2 - 1) / 12) / (n * (n2 - 1) * (n2 - 4)),
        "c3": 2800 * (t3 - t1 * (3 * n2 - 7) / 20) / (n * (n2 - 1) * (n2 - 4) * (n2 - 9))})
    rows = df.withColumn("_a", F.explode("_ahead")).select("*", "_a.*").where("revenue is not null")
    return rows.select(by, "origin", "horizon",
                       F.greatest(F.lit(0.0), _evaluate(i + F.col("horizon"), n)).alias("forecast"),
                       "revenue", F.col("y").alias("naive"))


def forecast_errors(forecasts: DataFrame, by: str) -> DataFrame:
    """Median errors of past forecasts per series and weeks ahead, and of simply
    repeating the last week.  A group holds at most one row per week."""
    error = F.col("forecast") - F.col("revenue")
    return forecasts.groupBy(by, "horizon").agg(
        F.count("*").alias("forecasts"), F.median(error).alias("median_error"),
        F.median(F.abs(error)).alias("median_abs_error"),
        F.median(F.abs(F.col("naive") - F.col("revenue"))).alias("naive_abs_error"))


def weekly_revenue_forecast(fact: DataFrame) -> DataFrame:
    return forecast_revenue(weekly_revenue(fact))


def forecast_by_category(fact: DataFrame) -> DataFrame:
    """One forecast per stored category (null is a series of its own)."""
    weekly = weekly_revenue(fact, by=("category",))
    return forecast_revenue(weekly, by=("category",)).select(
        "category", "week", "kind", "idx", "revenue", "trend")
