"""What drives daily orders: growth, weekends, retail seasons and market events.

A day's orders are Poisson with mean base * growth ^ years * weekend * season *
event.  Spark reduces the orders to one row per calendar day; the fit of these
few rows (1,461 for four years, however many orders) runs in NumPy.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .calendar import day_spine, season_of, with_market_events

DRIVERS_SCHEMA = "kind string, name string, days long, orders long, factor double"


def daily_drivers(orders: DataFrame, events: DataFrame) -> DataFrame:
    """(day, years, weekend, season, event, orders) for every day from the first
    to the last order: distinct orders of any status, and what applies that day."""
    daily = orders.groupBy(F.col("order_date").alias("day")).agg(F.count_distinct("id").alias("orders"))
    season = season_of(F.col("day"))
    return (with_market_events(day_spine(orders), events, "day").join(daily, "day", "left")
            .select("day", (F.datediff("day", "_first") / 365.25).alias("years"), (F.weekday("day") >= 5).alias("weekend"),
                    F.when(season != "none", season).alias("season"), F.col("event_type").alias("event"),
                    F.coalesce("orders", F.lit(0).cast("long")).alias("orders")))


def poisson_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Maximum-likelihood coefficients of a log-linear Poisson model, by Newton
    steps that are halved until the likelihood grows."""

    def likelihood(w: np.ndarray) -> float:
        line = x @ w
        return float(y @ line - np.exp(np.minimum(line, 700)).sum())

    w = np.zeros(x.shape[1])
    w[0] = np.log(y.mean())
    best = likelihood(w)
    for _ in range(100):
        mean = np.exp(x @ w)
        step = np.linalg.lstsq((x.T * mean) @ x, x.T @ (y - mean), rcond=1e-12)[0]
        while (new := likelihood(w + step)) < best - 1e-9 * abs(best) and np.abs(step).max() > 1e-12:
            step /= 2
        w, best = w + step, new
        if np.abs(step).max() < 1e-12:
            break
    return w


def demand_drivers(orders: DataFrame, events: DataFrame) -> DataFrame:
    """(kind, name, days, orders, factor): the factor of each driver that applies
    to any day, with its days and the orders on them.

    A driver without orders on any of its days has factor 0.  Without orders the
    result is empty.
    """
    days = daily_drivers(orders, events).toPandas().sort_values("day")
    drivers = [("base", None, np.ones(len(days), bool)), ("growth", None, np.ones(len(days), bool)),
               ("weekend", None, days["weekend"].to_numpy(bool))]
    for kind in ("season", "event"):
        drivers += [(kind, name, (days[kind] == name).to_numpy()) for name in sorted(days[kind].dropna().unique())]
    drivers = [d for d in drivers if d[2].any()]
    count = days["orders"].to_numpy(float)
    sold = [int(count[on].sum()) for _, _, on in drivers]
    # Days of a driver with factor 0 have mean 0 and no orders: they say nothing about the others.
    fitted = np.ones(len(days), bool)
    for (_, _, on), n in zip(drivers, sold):
        if not n:
            fitted &= ~on
    used = [i for i, n in enumerate(sold) if n]
    factors = np.zeros(len(drivers))
    if used:
        columns = [days["years"].to_numpy(float) if drivers[i][0] == "growth" else drivers[i][2].astype(float) for i in used]
        factors[used] = np.exp(poisson_fit(np.column_stack(columns)[fitted], count[fitted]))
    rows = [(kind, name, int(on.sum()), n, float(f)) for (kind, name, on), n, f in zip(drivers, sold, factors)]
    return orders.sparkSession.createDataFrame(rows, DRIVERS_SCHEMA)
