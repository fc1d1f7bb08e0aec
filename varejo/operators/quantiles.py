"""Exact and approximate quantiles of numeric columns.

``exact_quantiles`` gives the linearly interpolated quantile at position
``p * (n - 1)`` of the ascending values, the definition pandas and NumPy use.
Sketches close in on the values around that position; only those are counted
one by one, so neither a shuffle nor a task ever holds all values.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Distinct values per column that the last step may bring to the driver.
FEW_VALUES = 100_000
#: Equal steps of a sketch, and the share of all values by which one may be off.
STEPS = 1000
SKETCH_ERROR = 0.0005


def exact_quantiles(df: DataFrame, columns: dict, p: float = 0.95, few: int = FEW_VALUES) -> dict[str, float | None]:
    """Exact interpolated ``p`` quantile of each named column expression.

    ``columns`` maps an output name to a column name or expression.  Returns
    a dict of plain floats (None for a column without values); nulls, NaN and
    infinities are left out.  ``df`` is read twice, and once more for every 300-fold beyond some
    30 million values, so save it first if it is costly.
    """
    cells = [(F.col(c) if isinstance(c, str) else c).cast("double") for c in columns.values()]
    values = df.select(*[F.when(F.abs(c) < np.inf, c).alias(f"_v{i}") for i, c in enumerate(cells)])
    ranges = [(-np.inf, np.inf)] * len(cells)
    ranks = None
    open_values = few + 1
    while open_values > few:
        found = values.agg(*[x for v, ends in zip(values.columns, ranges) for x in _sketch(v, *ends)]).first()
        found = [found[i:i + 3] for i in range(0, len(found), 3)]
        if ranks is None:
            ranks = [p * max(size - 1, 0) for _, size, _ in found]
        narrowed = [_narrow(ends, rank, *f) for ends, rank, f in zip(ranges, ranks, found)]
        ranges, open_values = [ends for ends, _ in narrowed], max(n for _, n in narrowed)
    # Values outside a range count as its ends, which keeps every rank in place.
    cells = F.array(*[F.struct(F.lit(i).alias("m"), F.when(F.col(v).isNotNull(), F.greatest(F.least(v, F.lit(high)), F.lit(low))).alias("v"))
                      for i, (v, (low, high)) in enumerate(zip(values.columns, ranges))])
    counts = (values.select(F.explode(cells).alias("_cell")).select("_cell.*").where("v is not null")
              .groupBy("m", "v").agg(F.count("*").alias("n")).collect())
    out = {}
    for i, (name, rank) in enumerate(zip(columns, ranks)):
        mine = sorted((r["v"], r["n"]) for r in counts if r["m"] == i)
        if mine:
            last = np.cumsum([n for _, n in mine])
            low, high = (mine[int(np.searchsorted(last, r, side="right"))][0] for r in (np.floor(rank), np.ceil(rank)))
            out[name] = low + (high - low) * (rank - np.floor(rank))
        else:
            out[name] = None
    return {name: None if q is None else float(q) for name, q in out.items()}


def _sketch(value: str, low: float, high: float) -> list:
    """How many values lie up to ``low``, how many between the ends, and a sketch of those."""
    within = F.when((F.col(value) > low) & (F.col(value) < high), F.col(value))
    return [F.count_if(F.col(value) <= low), F.count(within),
            F.percentile_approx(within, [k / STEPS for k in range(STEPS + 1)], 10_000)]


def _narrow(ends, rank: float, below: int, size: int, sketch) -> tuple[tuple[float, float], float]:
    """The part of a range that must hold the values at ``rank``, and how many values
    can lie inside it."""
    if not size:
        return ends, 0
    slack = SKETCH_ERROR * size + 1
    first = int(np.floor((np.floor(rank) - below - slack) / size * STEPS))
    last = int(np.ceil((np.ceil(rank) - below + slack) / size * STEPS))
    low = sketch[min(first, STEPS)] if first >= 0 else ends[0]
    high = sketch[max(last, 0)] if last <= STEPS else ends[1]
    steps = max(min(last, STEPS) - max(first, 0), 0)
    return (low, high), 0 if low == high else steps / STEPS * size + 2 * slack


def grouped_quantiles(df: DataFrame, by: str, value: str, p: float = 0.95) -> DataFrame:
    """(by, quantile): the exact interpolated ``p`` quantile of every group.

    A sketch brackets the wanted ranks; values below the bracket are only
    counted, and just the few distinct values inside it are put in order.  Null
    values are left out.  ``df`` is read twice.
    """
    rows = df.select(by, F.col(value).cast("double").alias("_v")).where("_v is not null")
    # The sketch is off by a ten-thousandth of all ranks at most, the bracket ten
    # times as wide; groups in which it spans few ranks are ordered whole.
    margin = 0.001
    ends = F.array(F.lit(max(p - margin, 0.0)), F.lit(min(p + margin, 1.0)))
    groups = rows.groupBy(by).agg(F.count("*").alias("_size"), F.percentile_approx("_v", ends, 10_000).alias("_b"))
    wide = F.col("_size") * margin >= 10
    groups = groups.select(by, (p * (F.col("_size") - 1)).alias("_rank"), F.when(wide, F.col("_b")[0]).alias("_low"),
                           F.when(wide, F.col("_b")[1]).alias("_high"))
    below = F.coalesce(F.col("_v") < F.col("_low"), F.lit(False))
    counts = (rows.join(groups, by).where("_high is null or _v <= _high")
              .groupBy(by, "_rank", F.when(~below, F.col("_v")).alias("_v")).agg(F.count("*").alias("_n")))
    last = F.sum("_n").over(Window.partitionBy(by).orderBy(F.asc_nulls_first("_v")))
    ranked = counts.withColumn("_end", last)

    def at(rank):
        return F.min(F.when(F.col("_end") > rank, F.col("_v")))

    low = F.floor("_rank")
    # At a whole rank the next value has no weight and may not exist.
    found = ranked.groupBy(by).agg(at(low).alias("_a"), at(F.ceil("_rank")).alias("_b"), F.first(F.col("_rank") - low).alias("_w"))
    return found.select(by, (F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_w")).alias("quantile"))


def exact_quantile(df: DataFrame, column, p: float = 0.95) -> float | None:
    return exact_quantiles(df, {"q": column}, p)["q"]


def approx_quantiles(df: DataFrame, columns: dict, p: float = 0.95,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate ``p`` quantiles as a (measure, p95) frame.

    The returned value's rank is within ``n / accuracy`` of the exact rank;
    one mergeable sketch per partition, so it scales to any input size.
    """
    row = df.agg(*[F.percentile_approx((F.col(v) if isinstance(v, str) else v).cast("double"),
                                       p, accuracy).alias(k) for k, v in columns.items()])
    stack = ", ".join(f"'{k}', `{k}`" for k in columns)
    return row.selectExpr(f"stack({len(columns)}, {stack}) AS (measure, p95)")


def _revenue_quantiles_sql() -> str:
    from .facts import SALES_FACT_SQL
    return f"""
WITH f AS ({SALES_FACT_SQL}),
c AS (SELECT customer_id, sum(revenue) AS v FROM f GROUP BY 1)
SELECT 'customer_revenue' AS measure, quantile_cont(CAST(v AS DOUBLE), 0.95) AS p95 FROM c
UNION ALL SELECT 'line_quantity', quantile_cont(CAST(quantity AS DOUBLE), 0.95) FROM f
UNION ALL SELECT 'line_unit_price', quantile_cont(CAST(unit_price AS DOUBLE), 0.95) FROM f
UNION ALL SELECT 'line_revenue', quantile_cont(CAST(revenue AS DOUBLE), 0.95) FROM f
"""


# Reference SQL (DuckDB) for the exact 95th percentiles of the sales fact.
REVENUE_QUANTILES_SQL = _revenue_quantiles_sql()
