"""Anomaly detection over sales lines: an isolation forest, the dashboard's
explanation of each flag, and the exported report.

Isolation forest (Liu, Ting and Zhou, 2008), distributed:

1. Sampling.  Each tree t needs a uniform sample of psi = min(256, n) rows
   without replacement.  Every row draws a hash-uniform u(seed, t, key) per
   tree; rows whose u falls under a small threshold (about 1.4 psi / n)
   become candidates of that tree, and each tree keeps its psi smallest
   draws.  The candidate table has about 1.4 psi rows per tree whatever n
   is, and a gate draw per row skips the per-tree draws for almost all rows.
2. Fitting.  ``applyInPandas`` grouped by tree builds each tree from its
   bounded sample with NumPy (random feature, random split between the
   node's minimum and maximum, depth limit ceil(log2 psi)).
3. Scoring.  The forest (at most 2 psi nodes per tree) is broadcast and every
   row is scored in Arrow batches with ``mapInPandas``, by one lookup per feature
   for all trees at once: score =
   2 ^ (-E[h(x)] / c(psi)); higher means more anomalous.  A row outside a
   tree's sample range in some feature counts as isolated by that tree's
   first split (path length 1); otherwise a huge value would follow the
   path of the sample's own extreme and look ordinary.
4. Labels.  Rows scoring above the exact 99th percentile of all scores get
   -1, the others 1.
"""

from __future__ import annotations

import math

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .quantiles import exact_quantiles

# The tree fitting and scoring functions run in Python workers.  Shipping
# this module's code with them (instead of a reference to it) means workers
# need only NumPy and pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ("quantity", "unit_price", "revenue")
N_TREES = 100
MAX_SAMPLES = 256
CONTAMINATION = 0.01
MIN_ROWS = 50
EULER_GAMMA = 0.5772156649015329

TYPE_QUANTITY = "Compra em Excesso"
TYPE_PRICE = "Preço Anormal"
TYPE_TOTAL = "Valor Total Alto"
TYPE_MIX = "Combinação Suspeita"


def average_path_length(n):
    """c(n): mean path length of an unsuccessful search in a binary tree."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    out[n == 2] = 1.0
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def _fit_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Arrays (feature, threshold, left, right, size, depth) of one tree."""
    feature, threshold, left, right, size, depth = [], [], [], [], [], []

    def new_node(d, n):
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        size.append(n)
        depth.append(d)
        return len(feature) - 1

    stack = [(np.arange(len(x)), 0, new_node(0, len(x)))]
    while stack:
        rows, d, node = stack.pop()
        if d >= max_depth or len(rows) <= 1:
            continue
        sub = x[rows]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.flatnonzero(hi > lo)
        if usable.size == 0:
            continue
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        lrows, rrows = rows[go_left], rows[~go_left]
        feature[node] = f
        threshold[node] = t
        left[node] = new_node(d + 1, len(lrows))
        right[node] = new_node(d + 1, len(rrows))
        stack.append((lrows, d + 1, left[node]))
        stack.append((rrows, d + 1, right[node]))
    return (np.array(feature), np.array(threshold), np.array(left), np.array(right),
            np.array(size), np.array(depth))


def fit_forest(df: DataFrame, features=FEATURES, key: str = "item_id", n: int | None = None,
               n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES, seed: int = 42) -> pd.DataFrame:
    """Fits the forest and returns its nodes (a bounded table: at most
    ``n_trees * 2 * max_samples`` rows)."""
    feats = list(features)
    if n is None:
        n = df.count()
    psi = min(max_samples, n)
    # Each row is a candidate of tree t with probability thr, independently
    # per row, so about psi + 6 sqrt(psi) + 20 candidates per tree: more than
    # psi except with negligible probability.  A first draw per row gates
    # the per-tree draws, so at scale almost every row costs one hash.
    thr = min(1.0, (psi + 6.0 * math.sqrt(psi) + 20.0) / max(n, 1))
    gate = min(1.0, n_trees * thr)
    thr_t = thr / gate
    max_depth = int(math.ceil(math.log2(max(psi, 2))))

    def draw(tag, t=None):
        parts = [F.lit(seed), F.lit(tag)] + ([t] if t is not None else []) + [F.col(key)]
        h = F.xxhash64(*parts)
        return (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)

    cand = (df.select(key, *[F.col(c).cast("double").alias(c) for c in feats])
            .where(draw("isolation_gate") < F.lit(gate))
            .withColumn("_trees", F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)),
                                           lambda t: draw("isolation_pick", t) < F.lit(thr_t)))
            .select("*", F.explode("_trees").alias("tree")).drop("_trees")
            .withColumn("_u", draw("isolation_order", F.col("tree"))))
    sample = (cand.withColumn("_rn", F.row_number().over(
        Window.partitionBy("tree").orderBy("_u", key)))
        .where(F.col("_rn") <= psi).drop("_rn", "_u"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        x = pdf[feats].to_numpy(dtype=float)
        f, t, lft, rgt, size, depth = _fit_tree(x, rng, max_depth)
        out = pd.DataFrame({"tree": tree, "node": np.arange(len(f)), "feature": f,
                            "threshold": t, "left": lft, "right": rgt, "size": size,
                            "depth": depth})
        # The sample's range in every feature, kept on the root row.
        out["lo"] = [list(x.min(axis=0))] + [[] for _ in range(len(f) - 1)]
        out["hi"] = [list(x.max(axis=0))] + [[] for _ in range(len(f) - 1)]
        return out

    schema = ("tree int, node int, feature int, threshold double, left int, right int, "
              "size int, depth int, lo array<double>, hi array<double>")
    nodes = sample.groupBy("tree").applyInPandas(fit, schema)
    out = nodes.toPandas()
    out.attrs["psi"] = psi
    out.attrs["max_depth"] = max_depth
    return out


def _pack(nodes: pd.DataFrame) -> dict:
    """The forest as one table of reachable leaves per feature.

    The thresholds of all trees (``cuts``) divide the values of a feature into
    ranges.  ``leaves`` has, for every range, the leaves of each tree that such a
    value can reach, as the bits of ``words`` 64-bit numbers.  ``path`` is a leaf's
    depth plus c(size), the path length a row ending there is charged.
    """
    roots = nodes[nodes["node"] == 0].sort_values("tree")
    lo, hi = (np.stack([np.asarray(v, dtype=float) for v in roots[c]]) for c in ("lo", "hi"))
    cuts = [np.unique(nodes["threshold"][nodes["feature"] == k]) for k in range(lo.shape[1])]
    words = -(-int((nodes["feature"] < 0).groupby(nodes["tree"]).sum().max()) // 64)
    leaves = [np.zeros((len(c) + 1, len(roots) * words), dtype=np.uint64) for c in cuts]
    path = np.zeros(len(roots) * words * 64)
    for t, (_, tree) in enumerate(nodes.sort_values(["tree", "node"]).groupby("tree")):
        feature, threshold, left, right = (tree[c].to_numpy() for c in ("feature", "threshold", "left", "right"))
        charged = tree["depth"].to_numpy() + average_path_length(tree["size"].to_numpy())
        leaf = t * words * 64
        stack = [(0, [(0, len(c) + 1) for c in cuts])]
        while stack:
            node, ranges = stack.pop()
            k = feature[node]
            if k >= 0:
                cut = int(np.searchsorted(cuts[k], threshold[node])) + 1
                first, end = ranges[k]
                stack.append((left[node], [*ranges[:k], (first, min(cut, end)), *ranges[k + 1:]]))
                stack.append((right[node], [*ranges[:k], (max(cut, first), end), *ranges[k + 1:]]))
                continue
            for table, (first, end) in zip(leaves, ranges):
                table[first:end, leaf // 64] |= np.uint64(1 << leaf % 64)
            path[leaf] = charged[node]
            leaf += 1
    return {"cuts": cuts, "leaves": leaves, "path": path, "lo": lo, "hi": hi}


def path_lengths(x: np.ndarray, f: dict) -> np.ndarray:
    """(rows x trees) path lengths of the rows of ``x`` in every tree."""
    # In each tree a row ends in the one leaf that all its features can reach.
    ends = None
    for k, (cuts, leaves) in enumerate(zip(f["cuts"], f["leaves"])):
        reached = leaves.take(np.searchsorted(cuts, x[:, k], side="right"), axis=0)
        ends = reached if ends is None else np.bitwise_and(ends, reached, out=ends)
    word = np.flatnonzero(ends)
    bit = np.frexp(ends.ravel()[word].astype(float))[1] - 1
    h = f["path"].take(word % ends.shape[1] * 64 + bit).reshape(len(x), len(f["lo"]))
    # A value beyond the tree's sample range in any feature would be cut
    # off by the first split drawn over the extended range, so the row is
    # isolated at depth 1 in that tree.
    for k in range(x.shape[1]):
        h[(x[:, k, None] < f["lo"][:, k]) | (x[:, k, None] > f["hi"][:, k])] = 1.0
    return h


def score_rows(df: DataFrame, nodes: pd.DataFrame, features=FEATURES,
               key: str = "item_id") -> DataFrame:
    """Adds ``score`` to every row by looking its leaves up in the broadcast
    forest, in Arrow batches."""
    feats = list(features)
    spark = df.sparkSession
    psi = nodes.attrs["psi"]
    forest = spark.sparkContext.broadcast(_pack(nodes))
    c_psi = float(average_path_length([psi])[0]) or 1.0

    def score(batches):
        f = forest.value
        for pdf in batches:
            h = path_lengths(pdf[feats].to_numpy(dtype=float), f)
            out = pdf[[key]].copy()
            out["score"] = np.power(2.0, -h.mean(axis=1) / c_psi)
            yield out

    base = df.select(key, *[F.col(c).cast("double").alias(c) for c in feats])
    return base.mapInPandas(score, f"{key} long, score double")


def forest_score(spark: SparkSession, nodes: pd.DataFrame, features=FEATURES) -> Column:
    """The score of each row as a column, for rows with any other columns."""
    forest = spark.sparkContext.broadcast(_pack(nodes))
    c_psi = float(average_path_length([nodes.attrs["psi"]])[0]) or 1.0

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        h = path_lengths(np.column_stack([c.to_numpy(float) for c in columns]), forest.value)
        return pd.Series(np.power(2.0, -h.mean(axis=1) / c_psi))

    return score(*[F.col(c).cast("double") for c in features])


def scored_forest(rows: DataFrame, features=FEATURES, key: str = "item_id", contamination: float = CONTAMINATION,
                  seed: int = 42, n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES,
                  min_rows: int = MIN_ROWS) -> tuple[pd.DataFrame, DataFrame, float] | None:
    """(forest, scores, cut): the fitted forest, every row's score and the
    (1 - contamination) quantile of all scores; None for ``min_rows`` rows or fewer."""
    n = rows.count()
    if n <= min_rows:
        return None
    nodes = fit_forest(rows, features, key, n, n_trees, max_samples, seed)
    # Scores feed both the cut and the labels, so they are materialised once
    # in the shared checkpoint folder instead of being recomputed.
    scored = materialize(score_rows(rows, nodes, features, key))
    return nodes, scored, exact_quantiles(scored, {"q": "score"}, 1.0 - contamination)["q"]


def isolation_forest(df: DataFrame, features=FEATURES, key: str = "item_id",
                     contamination: float = CONTAMINATION, seed: int = 42,
                     n_trees: int = N_TREES, max_samples: int = MAX_SAMPLES,
                     min_rows: int = MIN_ROWS) -> DataFrame:
    """(key, score, label): -1 for rows scoring above the (1 - contamination)
    quantile of all scores, 1 otherwise; empty for ``min_rows`` rows or fewer.

    Rows with a null feature are not scored.
    """
    found = scored_forest(df.dropna(subset=[key, *features]), features, key, contamination, seed, n_trees, max_samples,
                          min_rows)
    if found is None:
        return df.sparkSession.createDataFrame([], f"{key} long, score double, label int")
    _, scored, cut = found
    return scored.withColumn("label", F.when(F.col("score") > F.lit(cut), -1).otherwise(1)
                             .cast("int"))


def _money(x: float) -> str:
    return f"{x:.2f}"


def normal_limits(lines: DataFrame, p: float = 0.95) -> dict[str, float]:
    """Exact quantiles of quantity (q), unit price (p) and revenue (r)."""
    return exact_quantiles(lines, {"q": "quantity", "p": "unit_price", "r": "revenue"}, p)


def explanation(lim: dict[str, float]) -> tuple[Column, Column]:
    """Type and reason of a line against the limits; first match wins."""
    lq = str(int(math.trunc(lim["q"])))
    lp, lr = _money(lim["p"]), _money(lim["r"])
    q = F.col("quantity")
    price = F.col("unit_price").cast("decimal(38,2)").cast("string")
    rev = F.col("revenue").cast("decimal(38,2)").cast("string")
    kind = (F.when(q.cast("double") > lim["q"], TYPE_QUANTITY)
            .when(F.col("unit_price").cast("double") > lim["p"], TYPE_PRICE)
            .when(F.col("revenue").cast("double") > lim["r"], TYPE_TOTAL)
            .otherwise(TYPE_MIX))
    reason = (F.when(kind == TYPE_QUANTITY, F.concat(
        F.lit("Quantidade anormal: "), q.cast("string"), F.lit(f" unidades (limite: {lq})")))
        .when(kind == TYPE_PRICE, F.concat(
            F.lit("Preço acima do normal: R$ "), price, F.lit(f" (limite: R$ {lp})")))
        .when(kind == TYPE_TOTAL, F.concat(
            F.lit("Faturamento anormal: R$ "), rev, F.lit(f" (limite: R$ {lr})")))
        .otherwise(F.lit("Padrão anômalo detectado")))
    return kind, reason


def categorize_anomalies(lines: DataFrame, min_rows: int = MIN_ROWS, p: float = 0.95,
                         explained: DataFrame | None = None) -> DataFrame:
    """Type and reason of each line against 95th-percentile limits of
    quantity, unit price and revenue over all lines; first match wins.

    ``explained`` names the lines to explain, if not all of them."""
    spark = lines.sparkSession
    if lines.count() <= min_rows:
        return spark.createDataFrame([], "item_id long, anomaly_type string, reason string")
    kind, reason = explanation(normal_limits(lines, p))
    return (lines if explained is None else explained).select(
        "item_id", kind.alias("anomaly_type"), reason.alias("reason"))


def anomaly_export(flagged: DataFrame, categories: DataFrame) -> DataFrame:
    """Flagged lines with their order, product, values, type and reason,
    largest revenue first."""
    return (flagged.join(categories, "item_id", "left")
            .select("item_id", "order_id", "product_id", "quantity", "unit_price", "revenue",
                    "anomaly_type", "reason")
            .orderBy(F.desc("revenue"), F.asc("item_id")))


def anomaly_features(sel: DataFrame) -> DataFrame:
    """Keys and the three features, dropping rows with a null feature."""
    return sel.select("item_id", "order_id", "product_id", *FEATURES).dropna(subset=list(FEATURES))
