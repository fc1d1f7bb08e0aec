"""Scores of the isolation forest against a plain walk through its trees."""

import numpy as np
import pandas as pd

from varejo.operators import anomalies


def walked(tree: pd.DataFrame, row: np.ndarray) -> float:
    """Path length of one row, node by node."""
    if (row < tree["lo"][0]).any() or (row > tree["hi"][0]).any():
        return 1.0
    node = 0
    while tree["feature"][node] >= 0:
        below = row[tree["feature"][node]] < tree["threshold"][node]
        node = tree["left" if below else "right"][node]
    return tree["depth"][node] + float(anomalies.average_path_length([tree["size"][node]])[0])


def test_path_lengths_equal_a_walk_through_each_tree():
    rng = np.random.default_rng(5)
    trees = []
    for number, size in enumerate((256, 256, 3, 1)):
        x = rng.random((size, 3))
        columns = anomalies._fit_tree(x, rng, max_depth=8)
        tree = pd.DataFrame(dict(zip(("feature", "threshold", "left", "right", "size", "depth"), columns)))
        tree.insert(0, "tree", number)
        tree.insert(1, "node", range(len(tree)))
        for name, end in (("lo", x.min(axis=0)), ("hi", x.max(axis=0))):
            tree[name] = [end] + [[]] * (len(tree) - 1)
        trees.append(tree)
    assert (trees[0]["feature"] < 0).sum() > 64
    rows = rng.random((300, 3)) * 1.1
    # Some values lie on a threshold, which belongs to the right side, and some are missing.
    inner = trees[0][trees[0]["feature"] >= 0].head(50)
    rows[np.arange(len(inner)), inner["feature"]] = inner["threshold"]
    rows[-3:, 1] = np.nan
    packed = anomalies._pack(pd.concat(trees[::-1]))
    # One table per feature replaces the walk, so the trees' depth costs nothing.
    assert [table.shape[0] for table in packed["leaves"]] == [len(cuts) + 1 for cuts in packed["cuts"]]
    got = anomalies.path_lengths(rows, packed)
    assert got.tolist() == [[walked(tree, row) for tree in trees] for row in rows]
