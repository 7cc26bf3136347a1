"""Forests as tables of nodes, which others can read, check and score with."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.gradient import SUM_SCHEMA, _emit, _sum_cells
from kiln.operators.trees import Forest, _rows

NODES = ("tree int, node int, feature string, threshold double, left_node int, right_node int, "
         "rows bigint, value double")


def count_rows(rows: DataFrame, x_col: str, y_col: str, forest: Forest, dim: int) -> np.ndarray:
    """Set every node's value to the mean of the rows that reach it; returns their number by tree and node."""
    shared = rows.sparkSession.sparkContext.broadcast(forest)
    trees, nodes = forest.feature.shape

    def add(batches):
        forest, sums = shared.value, np.zeros((2, trees * nodes))
        for x, y, _ in _rows(batches, x_col, y_col, dim):
            before = np.full((len(x), trees), -1)
            for level in range(forest.depth + 1):
                node = forest.route(x, level)
                row, tree = np.nonzero(node != before)
                place = tree * nodes + node[row, tree]
                sums[0] += np.bincount(place, minlength=trees * nodes)
                sums[1] += np.bincount(place, y[row], minlength=trees * nodes)
                before = node
        yield _emit(sums.ravel(), {-1: 0.0})

    total, _ = _sum_cells(rows.select(x_col, y_col).mapInArrow(add, SUM_SCHEMA), 2 * trees * nodes)
    counts, sums = total.reshape(2, trees, nodes)
    forest.value = sums / np.maximum(counts, 1)
    return counts.astype(np.int64)


def to_nodes(spark, forest: Forest, counts: np.ndarray, names: list[str]) -> DataFrame:
    """One row per node; features by name, and no split in leaves."""
    found = []
    for tree, node in zip(*(part.tolist() for part in np.nonzero(counts))):
        feature = int(forest.feature[tree, node])
        split = (names[feature], float(forest.threshold[tree, node]), 2 * node + 1, 2 * node + 2) if feature >= 0 else (None,) * 4
        found.append((tree, node, *split, int(counts[tree, node]), float(forest.value[tree, node])))
    return spark.createDataFrame(found, NODES)


def from_nodes(nodes: DataFrame, names: list[str]) -> Forest:
    """The forest that a table of nodes describes; its size depends on trees and depth only."""
    rows = nodes.select("tree", "node", "feature", "threshold", "value").collect()
    deepest = max((r["node"] for r in rows), default=0)
    forest = Forest(1 + max((r["tree"] for r in rows), default=0), (deepest + 1).bit_length() - 1)
    for r in rows:
        at = r["tree"], r["node"]
        forest.value[at] = r["value"]
        if r["feature"] is not None:
            forest.feature[at], forest.threshold[at] = names.index(r["feature"]), r["threshold"]
    return forest


def describe(nodes: DataFrame) -> DataFrame:
    """Nodes, leaves and greatest depth of each tree of a saved forest."""
    depth = F.floor(F.log2(F.col("node") + 1)).cast("int")
    return nodes.groupBy("tree").agg(F.count("*").alias("nodes"), F.count_if(F.col("feature").isNull()).alias("leaves"),
                                     F.max(depth).alias("depth"))
