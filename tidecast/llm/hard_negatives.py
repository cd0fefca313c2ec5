"""Mines hard negatives: rows nearly as similar to an anchor as its positives, but of another label.

A tree of split points cuts the space into cells: at every node a vector follows the split
point nearest to it, so cells are bounded by hyperplanes. For each split point the node keeps
the range of its distances to the vectors below every branch. A wanted range of similarities to
an anchor is a ring around it, and by the triangle inequality a branch whose distance range to
any split point can't meet that ring holds nothing wanted. What is left is compared exactly.

The tree is fitted on a bounded sample, which also gives each anchor a first bound on its
results. All vectors are filed, in blocks of limited size, so one crowded cell spreads over many
tasks, and blocks of anchors meet blocks of vectors as matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tidecast.llm.groups import saved

NONE = np.iinfo(np.int64).min  # stands for "no such score"


class Node(NamedTuple):
    points: np.ndarray  # split points, one per row
    branches: list[int]  # the node below each split point; cells are counted down from -1


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def on_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Adds a coordinate that gives all vectors the same norm.

    An anchor gets 0 there, so its distance to a vector depends on their inner product alone.
    """
    rest = np.maximum(radius**2 - (vectors**2).sum(1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


class Tree:
    """Split points of all nodes, and the distance ranges once they are known."""

    def __init__(self, sample: np.ndarray, fanout: int, cell_size: int):
        self.nodes: list[Node] = []
        self.ranges: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        self.n_cells = 0
        self.root = self._grow(sample, fanout, cell_size)

    def _grow(self, sample: np.ndarray, fanout: int, cell_size: int) -> int:
        points = np.unique(sample, axis=0) if len(sample) > cell_size else sample[:0]
        if len(points) <= fanout:  # small, or copies of a few vectors
            self.n_cells += 1
            return -self.n_cells
        chosen = [0]  # each next split point is the one farthest from those before
        nearest = distances(points, points[:1])[:, 0]
        while len(chosen) < fanout:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, distances(points, points[chosen[-1:]])[:, 0])
        number = len(self.nodes)
        self.nodes.append(node := Node(points[chosen], []))
        owner = distances(sample, node.points).argmin(1)
        node.branches.extend(self._grow(sample[owner == i], fanout, cell_size) for i in range(fanout))
        return number

    def file(self, vectors: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Cell of every vector, and for each branch taken: node, branch, smallest and largest distances to the split points."""
        cells, seen = np.full(len(vectors), -1), []
        waiting = [(self.root, np.arange(len(vectors)))]
        while waiting:
            number, rows = waiting.pop()
            if number < 0:
                cells[rows] = number
                continue
            away = distances(vectors[rows], self.nodes[number].points)
            owner = away.argmin(1)
            for branch in np.unique(owner):
                own = owner == branch
                seen.append((number, int(branch), away[own].min(0), away[own].max(0)))
                waiting.append((self.nodes[number].branches[branch], rows[own]))
        return cells, seen

    def cells_near(self, anchors: np.ndarray, nearest: np.ndarray, farthest: np.ndarray) -> list[int]:
        """Cells that may hold a vector within the ring of any anchor."""
        found = []
        waiting = [(self.root, np.arange(len(anchors)))]
        while waiting:
            number, rows = waiting.pop()
            if number < 0:
                found.append(number)
                continue
            away = distances(anchors[rows], self.nodes[number].points)
            for branch, below in enumerate(self.nodes[number].branches):
                if (number, branch) in self.ranges:
                    low, high = self.ranges[number, branch]
                    closest = np.maximum(away - high, low - away).max(1)
                    alive = (closest <= farthest[rows]) & ((away + high).min(1) >= nearest[rows])
                    if alive.any():
                        waiting.append((below, rows[alive]))
        return found


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products: by floating-point matrices where these can't round."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def highest(scores: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and values of the ``k`` highest wanted scores per row, ties to the left; NONE where there are fewer."""
    left = np.where(wanted, scores, NONE)
    rows = np.arange(len(left))
    columns, values = np.zeros((2, len(left), k), np.int64)
    values[:] = NONE
    for i in range(k if left.shape[1] else 0):
        columns[:, i] = left.argmax(1)
        values[:, i] = left[rows, columns[:, i]]
        left[rows, columns[:, i]] = NONE
    return columns, values


class Rows(NamedTuple):
    """Vectors of a block, in the order of their ids."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def wanted(self, others: Rows, same_label: bool) -> np.ndarray:
        """Which of the other rows may be results, for every row of this block."""
        equal = self.labels[:, None] == others.labels
        return equal & (self.ids[:, None] != others.ids) if same_label else ~equal


def _rows(block: dict, prefix: str = "") -> Rows:
    ids = np.array(block[f"{prefix}ids"], np.int64)
    return Rows(ids, np.array(block[f"{prefix}labels"]), np.array(block[f"{prefix}x"], np.int64).reshape(len(ids), -1))


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows as dictionaries whose arrays are NumPy arrays."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column[i].values.to_numpy(zero_copy_only=False) if pa.types.is_list(column.type) else column[i].as_py()
                   for name, column in zip(batch.schema.names, batch.columns)}


class Index:
    """All vectors filed by the cells of a tree.

    ``rows`` has the columns ``id``, ``label`` and ``x``, an array of ``size`` whole numbers.
    """

    BLOCK, ANCHORS = 4096, 1024  # rows of a block on average

    def __init__(self, rows: DataFrame, size: int, sample_size: int, fanout: int, cell_size: int):
        context = rows.sparkSession.sparkContext
        square = F.aggregate("x", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
        self.radius = radius = float(rows.agg(F.max(square)).first()[0] or 0) ** 0.5
        drawn = rows.orderBy(F.xxhash64("id"), "id").limit(sample_size).orderBy("id").toPandas()
        vectors = np.array(drawn["x"].tolist(), np.int64).reshape(-1, size)
        self.sample = context.broadcast(Rows(drawn["id"].to_numpy(), drawn["label"].to_numpy(), vectors))
        tree = Tree(on_sphere(vectors.astype(float), radius), fanout, cell_size)
        planted = context.broadcast(tree)

        def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = np.array(batch.column("x").flatten()).reshape(batch.num_rows, -1)
                    cells, _ = planted.value.file(on_sphere(x.astype(float), radius))
                    yield batch.append_column("cell", pa.array(cells.astype(np.int32)))

        kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
        self.rows = saved(rows.mapInArrow(file, f"{kinds}, cell int"))
        sizes = self.rows.groupBy("cell").agg(F.ceil(F.count("*") / self.BLOCK).alias("parts"))
        self.parts = F.broadcast(saved(sizes))  # one row per cell, of which the sample's size limits the number
        part = F.pmod(F.xxhash64("id"), "parts").alias("part")
        self.blocks = saved(self._blocks(self.rows.join(self.parts, "cell").select("cell", part, "id", "label", "x"), "cell", "part"))

        def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = {}
            for block in _each(batches):
                for node, branch, low, high in planted.value.file(on_sphere(_rows(block).vectors.astype(float), radius))[1]:
                    before = found.get((node, branch), (low, high))
                    found[node, branch] = np.minimum(before[0], low), np.maximum(before[1], high)
            table = [(*at, point, a, b) for at, (low, high) in found.items() for point, (a, b) in enumerate(zip(low, high))]
            if table:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*table)], ["node", "branch", "point", "low", "high"])

        ranges = (self.blocks.mapInArrow(spans, "node long, branch long, point long, low double, high double")
                  .groupBy("node", "branch", "point").agg(F.min("low"), F.max("high")).orderBy("node", "branch", "point"))
        for node, branch, _, low, high in ranges.collect():  # as many as the tree has pairs of siblings
            lows, highs = tree.ranges.setdefault((node, branch), ([], []))
            lows.append(low)
            highs.append(high)
        tree.ranges = {at: (np.array(low), np.array(high)) for at, (low, high) in tree.ranges.items()}
        self.tree = context.broadcast(tree)

    @staticmethod
    def _blocks(rows: DataFrame, *keys: str) -> DataFrame:
        """One row per block, with its rows in the order of their ids."""
        others = [c for c in rows.columns if c not in keys]
        block = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*others))).alias("rows"))
        return block.select(*keys, F.col("rows.id").alias("ids"), F.col("rows.label").alias("labels"),
                            *(F.flatten(f"rows.{c}").alias(c) for c in others if c not in ("id", "label")))

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` rows with the highest scores within each window of each anchor.

        ``anchors`` are rows of the index with arrays ``lows`` and ``highs``, the ends of their windows.
        Results bear the label of the anchor or any other. Ties go to the smaller id. Returns
        ``anchor_id``, ``window`` (from 1), ``rank`` (from 1), ``id`` and ``score``.
        """
        sample, tree, radius = self.sample, self.tree, self.radius

        # Anchors of neighbouring cells share a block, so that its rings overlap.
        of_cell = saved(anchors.groupBy("cell").agg(F.count("*").alias("n")))
        before = F.coalesce(F.sum("n").over(Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        place = F.floor((F.col("before") + F.pmod(F.xxhash64("id"), "n")) / self.ANCHORS).alias("group")
        grouped = anchors.join(F.broadcast(of_cell.withColumn("before", before)), "cell")
        groups = self._blocks(grouped.select(place, "id", "label", "x", "lows", "highs"), "group")

        def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in _each(batches):
                rows = _rows(group)
                lows, highs = (group[c].reshape(len(rows.ids), -1) for c in ("lows", "highs"))
                scores = products(rows.vectors, sample.value.vectors)
                allowed = rows.wanted(sample.value, same_label)
                lows = np.column_stack([  # the k-th best of the sample is a bound for all rows
                    np.maximum(low, highest(scores, allowed & (scores >= low[:, None]) & (scores <= high[:, None]), k)[1][:, -1])
                    for low, high in zip(lows.T, highs.T)])
                own = rows.vectors.astype(float)
                square = (own**2).sum(1) + radius**2
                nearest, farthest = (np.sqrt(np.maximum(square - 2 * s.astype(float), 0)) for s in (highs.max(1), lows.min(1)))
                slack = 1e-6 * (radius + 1)
                cells = tree.value.cells_near(np.column_stack([own, np.zeros(len(own))]), nearest - slack, farthest + slack)
                yield pa.RecordBatch.from_pylist(
                    [{"cells": cells, "a_ids": rows.ids, "a_labels": rows.labels, "a_x": group["x"], "lows": lows.ravel(), "highs": highs.ravel()}],
                    aimed)

        aimed = pa.schema([("cells", pa.list_(pa.int32())), ("a_ids", pa.list_(pa.int64())), ("a_labels", pa.list_(pa.int32())),
                           *((c, pa.list_(pa.int64())) for c in ("a_x", "lows", "highs"))])
        targets = saved(groups.mapInArrow(aim, "cells array<int>, a_ids array<long>, a_labels array<int>, a_x array<long>, "
                                               "lows array<long>, highs array<long>"))
        targets = (targets.withColumn("cell", F.explode("cells")).drop("cells").join(self.parts, "cell")
                   .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts"))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for pair in _each(batches):
                rows, others = _rows(pair, "a_"), _rows(pair)
                scores, allowed = products(rows.vectors, others.vectors), rows.wanted(others, same_label)
                lows, highs = (pair[c].reshape(len(rows.ids), -1).T for c in ("lows", "highs"))
                for window, (low, high) in enumerate(zip(lows, highs), 1):
                    columns, best = highest(scores, allowed & (scores >= low[:, None]) & (scores <= high[:, None]), k)
                    row, rank = np.nonzero(best != NONE)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows.ids[row]), pa.array(np.full(len(row), window, np.int32)),
                         pa.array(others.ids[columns[row, rank]]), pa.array(best[row, rank])],
                        ["anchor_id", "window", "id", "score"])

        found = targets.join(self.blocks, ["cell", "part"]).mapInArrow(compare, "anchor_id long, window int, id long, score long")
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95, scale: int = 256, sample_size: int = 4096,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    Vectors become whole numbers, ``floor(scale * x)``, so scores, their inner products, are exact.
    An anchor's positives are the ``n_positives`` rows of its label with the highest scores; the
    negatives of a positive are the ``n_negatives`` highest of other labels from ``low_percent`` to
    ``high_percent`` of its score. Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without an id, label or vector, or with an entry that is null, not finite
    or beyond 2**27 / ``scale``, take no part. Shorter vectors count as filled up with zeros. Of rows with one id a
    single one counts, that with the smallest label and vector. Other columns are left out.
    """
    entries = F.col(vector_col)
    finite = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < 2**27 / scale))  # their products fit into a long
    usable = (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(entries) > 0) & finite)
              .select(F.col(id_col).cast("long").alias("id"), is_anchor.alias("anchor"), F.col(label_col).cast("int").alias("label"),
                      F.transform(entries, lambda c: F.floor(c.cast("double") * scale)).alias("x")))
    one = usable.groupBy("id").agg(F.min(F.struct("label", "x", "anchor")).alias("row")).select("id", "row.*")
    rows = saved(one)
    size = rows.agg(F.max(F.size("x"))).first()[0] or 1
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("x"))))
    index = Index(rows, size, sample_size, fanout=8, cell_size=64)

    def all_scores(value: int) -> Column:
        return F.array(F.lit(value).cast("long"))

    anchors = index.rows.where("anchor")
    everything = anchors.withColumns({"lows": all_scores(NONE + 1), "highs": all_scores(np.iinfo(np.int64).max)})
    positives = saved(index.search(everything, n_positives, same_label=True))
    ordered = F.sort_array(F.collect_list(F.struct("rank", "score")))["score"]  # at most n_positives
    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(ordered.alias("scores")).select(
        "id", *(F.transform(F.sequence(F.lit(1), F.lit(n_positives)), lambda i: F.coalesce(bound(F.try_element_at("scores", i)), F.lit(none).cast("long")))
                .alias(name)
                for name, bound, none in [("lows", lambda s: F.ceil(s * low_percent / 100), 1),  # from 1 to 0: no score
                                          ("highs", lambda s: F.floor(s * high_percent / 100), 0)]))
    negatives = index.search(anchors.join(windows, "id"), n_negatives, same_label=False)
    return (negatives.select("anchor_id", "window", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
            .join(positives.select("anchor_id", F.col("rank").alias("window"), F.col("id").alias("positive_id"),
                                   F.col("score").alias("positive_score")), ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
