"""Decision trees and random forests by Gini impurity over images of one byte a pixel.

Nodes with many images are split by jobs over all images, a few nodes at a time: tasks count
classes by pixel and value, others add the counts up and pick the best split, and only that
reaches the driver. Then every image is sent once to the node it belongs to in each tree, where
one task grows the rest of the tree below it and sends the images to be classified down.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.extra_trees import Upper, best_split
from kiln.operators.linalg import parts, stored_matrix

#: Most images of a node that one task finishes, 784 bytes each, and the fewest for which a node is split by a job.
NODE_IMAGES, LEAST_IMAGES = 100_000, 5_000
#: Values that are counted together in nodes split by a job, and the nodes that one job splits.
STEP, MOST_NODES = 4, 8
#: Images that are counted at a time: few, and filling the table of counts would take longer than counting.
COUNTED = 8192
#: Pixels whose counts are added up and searched together.
GROUP = 49
#: Chance of being drawn at most 0, 1, 2, ... times when as many images are drawn as there are.
DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(15)])


def times_drawn(ids: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each image is drawn for ``tree``; depends on nothing but the arguments."""
    z = ids.astype(np.uint64) + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(DRAWN, (z >> np.uint64(11)) / 2.0 ** 53, side="right")


def value_counts(x: np.ndarray, y: np.ndarray, weight: np.ndarray, classes: int, values: int) -> np.ndarray:
    """Weight of the images by value, pixel and class."""
    width = x.shape[1]
    place = (x.astype(np.int64) * width + np.arange(width)) * classes + y[:, None]
    return np.bincount(place.ravel(), np.repeat(weight, width), values * width * classes).reshape(values, width, classes)


def split_below(x: np.ndarray, y: np.ndarray, weight: np.ndarray, classes: int) -> tuple[int, int] | None:
    """The pixel and value with the least Gini impurity of the images up to that value and above it."""
    found = None
    for first in range(0, x.shape[1], GROUP):
        part = x[:, first:first + GROUP]
        if len(x) < 256:
            order = np.argsort(part, axis=0, kind="stable")
            values = np.take_along_axis(part, order, axis=0)
            left = np.cumsum(np.eye(classes)[y[order]] * weight[order][..., None], axis=0)
            possible = np.vstack([values[:-1] < values[1:], np.zeros((1, part.shape[1]), dtype=bool)])
        else:
            left = np.cumsum(value_counts(part, y, weight, classes, 256), axis=0)
            values = np.broadcast_to(np.arange(256)[:, None], left.shape[:2])
            size = left.sum(axis=2)
            possible = (size > 0) & (size < size[-1])
        if possible.any():
            purity = np.where(possible, best_split(left, left[-1]), -1.0)
            at = np.unravel_index(purity.argmax(), purity.shape)
            if found is None or purity[at] > found[0]:
                found = purity[at], first + int(at[1]), int(values[at])
    return found and found[1:]


def finish(x: np.ndarray, y: np.ndarray, weight: np.ndarray, asked: np.ndarray, classes: int, tried: int, depth: int,
           rng: np.random.Generator) -> np.ndarray:
    """Class shares of the leaves that the ``asked`` images reach in a tree grown on those that have a weight.

    Each node tries ``tried`` random pixels, and more if none of these varies. Branches that no
    asked image enters don't change the answer and aren't grown.
    """
    shares = np.zeros((len(x), classes))
    stack = [(np.flatnonzero(weight), np.flatnonzero(asked), depth)]
    while stack:
        inside, down, left = stack.pop()
        if not len(down):
            continue
        total, best = np.bincount(y[inside], weight[inside], classes), None
        if left > 0 and (total > 0).sum() > 1:
            order = rng.permutation(x.shape[1]) if tried < x.shape[1] else np.arange(x.shape[1])
            for first in range(0, len(order), tried):
                pixels = order[first:first + tried]
                best = split_below(x[np.ix_(inside, pixels)], y[inside], weight[inside], classes)
                if best:
                    break
        if not best:
            shares[down] = total / max(1.0, total.sum())
            continue
        pixel, value = pixels[best[0]], best[1]
        goes, below = x[inside, pixel] <= value, x[down, pixel] <= value
        stack += [(inside[goes], down[below], left - 1), (inside[~goes], down[~below], left - 1)]
    return shares


def split_nodes(rows: DataFrame, upper: Upper, folds: np.ndarray, pixels: dict[tuple, np.ndarray], classes: int, width: int, draws) -> list:
    """The best split of each (tree, node) in ``pixels`` among its pixels, with the class counts of both sides."""
    shared, values = rows.sparkSession.sparkContext.broadcast(upper), 256 // STEP

    def count(batches):
        sums = {key: np.zeros((values, len(p), classes)) for key, p in pixels.items()}
        for batch in parts(batches, COUNTED):
            x, y = stored_matrix(batch, "pixels", width), batch.column("label").to_numpy()
            node, fold, ids = shared.value.route(x), batch.column("fold").to_numpy(), batch.column("image_id").to_numpy()
            for (tree, n), tried in pixels.items():
                inside = np.flatnonzero((node[:, tree] == n) & (fold != folds[tree]))
                sums[tree, n] += value_counts(x[np.ix_(inside, tried)] // STEP, y[inside], draws(ids[inside], tree), classes, values)
        for (tree, n), total in sums.items():
            for first in range(0, total.shape[1], GROUP):
                data = total[:, first:first + GROUP].astype(np.int32).tobytes()
                yield pa.RecordBatch.from_pylist([{"tree": tree, "node": n, "first": first, "counts": data}])

    def pick(batches):
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for r in batch.to_pylist():
                key = r["tree"], r["node"], r["first"]
                sums[key] = sums.get(key, 0) + np.frombuffer(r["counts"], np.int32).astype(np.float64)
        for (tree, node, first), total in sums.items():
            left = np.cumsum(total.reshape(values, -1, classes), axis=0)
            size = left.sum(axis=2)
            purity = np.where((size > 0) & (size < size[-1]), best_split(left, left[-1]), -1.0)
            v, p = np.unravel_index(purity.argmax(), purity.shape)
            yield pa.RecordBatch.from_pylist([{
                "tree": tree, "node": node, "pixel": int(pixels[tree, node][first + p]), "value": int(v) * STEP + STEP - 1,
                "purity": float(purity[v, p]), "left": left[v, p].tolist(), "right": (left[-1, p] - left[v, p]).tolist()}])

    counted = rows.mapInArrow(count, "tree long, node long, first long, counts binary")
    found: dict[tuple, dict] = {}
    for r in counted.repartition(rows.sparkSession.sparkContext.defaultParallelism, "tree", "node", "first").mapInArrow(
            pick, "tree long, node long, pixel long, value long, purity double, left array<double>, right array<double>").collect():
        key = r["tree"], r["node"]
        if key not in found or (r["purity"], -r["pixel"]) > (found[key]["purity"], -found[key]["pixel"]):
            found[key] = r.asDict()
    shared.unpersist()
    return list(found.values())


def class_shares(rows: DataFrame, folds: list[int], classes: int, width: int, tried: int, depth: int, seed: int = 0,
                 bootstrap: bool = False) -> DataFrame:
    """Mean class shares of every image in the trees that were grown without its fold.

    ``rows`` has ``image_id``, ``label``, ``fold`` and binary ``pixels``, ``width`` bytes each. There is one tree for each
    entry of ``folds``: it is grown on the images of all other folds, or with ``bootstrap`` on as many
    drawn with replacement, and classifies that fold. A node tries ``tried`` random pixels. Returns ``image_id``,
    ``label``, ``fold`` and ``shares``.
    """
    spark, fold_of = rows.sparkSession, np.array(folds)
    rows = rows.select("image_id", "label", "fold", "pixels").persist(StorageLevel.MEMORY_AND_DISK)

    def draws(ids, tree):
        return times_drawn(ids, tree, seed) if bootstrap else np.ones(len(ids), dtype=np.int64)

    upper, rng = Upper(len(folds)), np.random.default_rng(seed)
    level, closed = {(tree, 0): 0 for tree in range(len(folds))}, {}
    most = min(NODE_IMAGES, max(LEAST_IMAGES, rows.count() * len(folds) // 32))
    large, alike = list(level) if rows.count() > most else [], set()
    while large:
        now, large = large[:MOST_NODES], large[MOST_NODES:]
        pixels = {key: np.arange(width) if key in alike else np.sort(rng.permutation(width)[:tried]) for key in now}
        for r in split_nodes(rows, upper, fold_of, pixels, classes, width, draws):
            tree, node = r["tree"], r["node"]
            sides = np.array([r["left"], r["right"]])
            if r["purity"] < 0 or level[tree, node] == depth:
                if tried < width and level[tree, node] < depth and (tree, node) not in alike:
                    alike.add((tree, node))  # its images are alike in the pixels tried
                    large.append((tree, node))
                else:
                    closed[tree, node] = sides.sum(axis=0) / max(1.0, sides.sum())
                continue
            upper.split(tree, node, r["pixel"], r["value"])
            for side, child in zip(sides, (upper.left[tree, node], upper.left[tree, node] + 1)):
                level[tree, int(child)] = level[tree, node] + 1
                if (side > 0).sum() == 1:
                    closed[tree, int(child)] = side / side.sum()
                elif side.sum() > most:
                    large.append((tree, int(child)))
    leaves = [(t, n) for t in range(len(folds)) for n in range(upper.used[t]) if upper.pixel[t, n] < 0]
    unit = np.full(upper.pixel.shape, -1, dtype=np.int64)
    for number, key in enumerate(leaves):
        unit[key] = number
    shared = spark.sparkContext.broadcast((upper, unit, leaves, level, closed))

    def deal(batches):
        upper, unit, leaves, _, closed = shared.value
        done = np.array([key in closed for key in leaves])
        for batch in parts(batches):
            node, fold, ids = upper.route(stored_matrix(batch, "pixels", width)), batch.column("fold").to_numpy(), batch.column("image_id").to_numpy()
            for tree in range(len(fold_of)):
                to = unit[tree, node[:, tree]]
                asked = fold == fold_of[tree]
                weight = np.where(asked, 0, draws(ids, tree))
                at = np.flatnonzero(asked | ((weight > 0) & ~done[to]))
                sent = batch.take(pa.array(at))
                # Leaves that are settled need no pixels.
                seen = pc.if_else(pa.array(~done[to[at]]), sent.column("pixels"), None)
                yield pa.RecordBatch.from_arrays([pa.array(to[at]), *(sent.column(c) for c in ("image_id", "label", "fold")), pa.array(weight[at]), seen],
                                                 ["unit", "image_id", "label", "fold", "weight", "pixels"])

    def grow(table: pa.Table) -> pa.Table:
        _, _, leaves, level, closed = shared.value
        key = leaves[table["unit"][0].as_py()]
        if key in closed:
            shares = np.tile(closed[key], (table.num_rows, 1))
        else:
            table = table.sort_by("image_id")  # the same trees whatever order rows arrive in
            x = np.vstack([stored_matrix(b, "pixels", width) for b in table.select(["pixels"]).to_batches()])
            weight = table["weight"].to_numpy()
            shares = finish(x, table["label"].to_numpy(), weight, weight == 0, classes, tried, depth - level[key],
                            np.random.default_rng([seed, *key]))
        answer = pa.table([table["image_id"], table["label"], table["fold"], *shares.T], ["image_id", "label", "fold", *columns])
        return answer.filter(pc.equal(table["weight"], 0))

    columns = [f"share{c}" for c in range(classes)]
    dealt = rows.mapInArrow(deal, "unit long, image_id long, label int, fold int, weight long, pixels binary")
    scored = dealt.repartition(len(leaves), "unit").groupBy("unit").applyInArrow(
        grow, "image_id long, label int, fold int, " + ", ".join(f"{c} double" for c in columns))
    return scored.groupBy("image_id", "label", "fold").agg(F.array(*[F.avg(c) for c in columns]).alias("shares"))
