"""Retail calendar, growth and market-event features of sales days.

These are the demand rules of the store's sales model, applied to a user's
own tables: seasons with a random factor drawn within each season's range,
compound annual growth, and market events that scale demand while they run.
Every draw is a hash of (seed, day), so reruns and any partitioning agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import EVENT_FACTORS, lookup, uniform_between

# Season factor ranges (low, high) drawn uniformly per day.  Black Friday
# multiplies its base factor 3.5 by a draw in [0.7, 1.2].
SEASON_RANGES = {
    "black_friday": (3.5 * 0.7, 3.5 * 1.2),
    "cyber_monday": (2.0, 3.5),
    "christmas": (1.5, 2.5),
    "post_christmas": (0.1, 0.4),
    "january": (0.4, 0.8),
    "anniversary": (1.2, 1.8),
}
WEEKEND_RANGE = (1.0, 1.3)
FACTOR_FLOOR = 0.5
GROWTH_RATE = 0.12
BASE_DAILY_ORDERS = 30


def season_of(d: Column) -> Column:
    """First matching season of a date, or ``none``."""
    m, dom = F.month(d), F.dayofmonth(d)
    return (F.when((m == 11) & dom.between(20, 30), "black_friday")
            .when((m == 12) & dom.between(1, 7) & (F.weekday(d) == 0), "cyber_monday")
            .when((m == 12) & dom.between(10, 24), "christmas")
            .when((m == 12) & dom.between(25, 31), "post_christmas")
            .when(m == 1, "january")
            .when(m == 5, "anniversary")
            .otherwise("none"))


def with_retail_calendar(df: DataFrame, date_col: str = "day", seed: int = 42) -> DataFrame:
    """Adds season, weekend flag and the day's demand factor."""
    d = F.col(date_col)
    season = season_of(d)
    weekend = F.weekday(d) >= 5
    w = F.when(weekend, uniform_between(*WEEKEND_RANGE, seed, "weekend", d)).otherwise(1.0)
    s = F.lit(1.0)
    for name, (lo, hi) in SEASON_RANGES.items():
        s = F.when(season == name, uniform_between(lo, hi, seed, "season", d)).otherwise(s)
    return df.withColumns({"season": season, "is_weekend": weekend,
                           "demand_factor": F.greatest(F.lit(FACTOR_FLOOR), w * s)})


def retail_calendar(orders: DataFrame, seed: int = 42) -> DataFrame:
    """One row per distinct order day with its calendar features."""
    days = orders.where(F.col("order_date").isNotNull()).select(
        F.col("order_date").alias("day")).distinct()
    return with_retail_calendar(days, "day", seed).select(
        "day", "season", "is_weekend", "demand_factor")


def growth_factor(d: Column, start, rate: float = GROWTH_RATE) -> Column:
    """(1 + rate) ^ (days from start / 365.25); below 1 before start."""
    start_c = start if isinstance(start, Column) else F.lit(start).cast("date")
    return F.pow(F.lit(1.0 + rate), F.datediff(d, start_c) / 365.25)


def with_growth(daily: DataFrame, start=None, rate: float = GROWTH_RATE) -> DataFrame:
    """Adds ``growth`` and ``revenue_deflated`` = revenue / growth.

    ``start`` defaults to the first day of ``daily``, taken with a window
    over the per-day rows (one per calendar day, so the window stays small).
    """
    if start is None:
        start = F.min("day").over(Window.partitionBy())
    g = growth_factor(F.col("day"), start, rate)
    return daily.select("day", g.alias("growth"), "revenue",
                        (F.col("revenue").cast("double") / g).alias("revenue_deflated"))


def event_days(events: DataFrame) -> DataFrame:
    """One row per day an event runs, [start_date, end_date).

    The event calendar holds a handful of short, non-overlapping events, so
    this table normally has a few dozen rows.
    """
    return events.where(F.col("end_date") > F.col("start_date")).select(
        F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias("_event_day"),
        "event_type")


def with_market_events(df: DataFrame, events: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Adds the running event's type and demand factor (1.0 without one)."""
    days = event_days(events).dropDuplicates(["_event_day"])
    out = df.join(days, F.col(date_col) == F.col("_event_day"), "left").drop("_event_day")
    return out.withColumn("event_factor",
                          lookup("event_type", EVENT_FACTORS, 1.0).cast("double"))


def market_event_tags(orders: DataFrame, events: DataFrame) -> DataFrame:
    from .facts import distinct_rows
    return with_market_events(distinct_rows(orders, ["id", "order_date"]), events).select(
        "id", "order_date", "event_type", "event_factor")


def day_spine(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last order day (columns day, _first).

    One aggregate row holds the range and is exploded into the calendar
    days between, so the spine has one row per day however many orders.
    """
    bounds = orders.agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    return bounds.select(F.explode(F.sequence("_first", "_last")).alias("day"), "_first")


def demand_baseline(orders: DataFrame, daily: DataFrame, events: DataFrame,
                    base: float = BASE_DAILY_ORDERS, seed: int = 42,
                    rate: float = GROWTH_RATE) -> DataFrame:
    """Expected orders = base x demand factor x growth x event factor for
    every day of the order range, next to actual completed orders."""
    cal = with_retail_calendar(day_spine(orders), "day", seed)
    ev = with_market_events(cal, events, "day")
    actual = daily.select("day", F.col("orders").alias("_actual"))
    out = (ev.join(actual, "day", "left")
           .withColumn("actual_orders", F.coalesce("_actual", F.lit(0).cast("long")))
           .withColumn("growth", growth_factor(F.col("day"), F.col("_first"), rate)))
    expected = F.lit(float(base)) * F.col("demand_factor") * F.col("growth") * F.col("event_factor")
    return out.select("day", "actual_orders", "growth", "event_factor", "demand_factor",
                      expected.alias("expected_orders"),
                      (F.col("actual_orders") / expected).alias("ratio")).orderBy("day")


MARKET_EVENT_TAGS_SQL = """
SELECT o.id, o.order_date, e.event_type,
       CASE e.event_type WHEN 'viral' THEN 2.0 WHEN 'marketing' THEN 1.8
            WHEN 'site_down' THEN 0.3 WHEN 'logistics_crisis' THEN 0.5 ELSE 1.0 END AS event_factor
FROM (SELECT DISTINCT id, order_date FROM shop_order) o
LEFT JOIN market_event e ON o.order_date >= e.start_date AND o.order_date < e.end_date
"""
