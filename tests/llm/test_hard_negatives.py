import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecast.llm.hard_negatives import Index, mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, cell int"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, label, "extra", 0) for i, v, label in rows], SCHEMA)


def mine_by_hand(rows, every, n_positives=5, n_negatives=3):
    """The definition, over all pairs."""
    whole = {i: (np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows}
    results = set()
    for a, (x, label) in whole.items():
        if a % every:
            continue
        scores = sorted((-int(x @ y), i, other) for i, (y, other) in whole.items() if i != a)
        for score, p, _ in [s for s in scores if s[2] == label][:n_positives]:
            near = [(-s, i) for s, i, other in scores if other != label and 50 * -score <= 100 * -s <= 95 * -score]
            results |= {(a, p, rank, i, -score, s) for rank, (s, i) in enumerate(near[:n_negatives], 1)}
    return results


def clustered(dice, n, dims):
    centres = dice.normal(size=(6, dims))
    vectors = centres[dice.integers(0, 6, n)] + 0.15 * dice.normal(size=(n, dims))
    return [(i, v.astype(np.float32).tolist(), int(dice.integers(0, 3))) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("block", [4096, 20])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(Index, "BLOCK", block)
    monkeypatch.setattr(Index, "ANCHORS", block)
    rows = clustered(np.random.default_rng(3), 600, 8)
    rows += [(600 + i, rows[0][1], i % 2) for i in range(150)]  # many copies of one vector
    result = mine_negatives(frame(spark, rows), F.col("vec_id") % 10 == 0, sample_size=200)
    assert result.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in result.collect()]
    assert len(found) == len(set(found)) and set(found) == mine_by_hand(rows, 10)


def test_branches_out_of_reach_are_left_out():
    from tidecast.llm import hard_negatives as h
    dice = np.random.default_rng(1)
    vectors = np.array([v for _, v, _ in clustered(dice, 500, 8)])
    radius = float(np.sqrt((vectors**2).sum(1).max()))
    placed = h.on_sphere(vectors, radius)
    tree = h.Tree(placed, fanout=4, cell_size=20)
    cells, seen = tree.file(placed)
    for node, branch, low, high in seen:
        tree.ranges[node, branch] = low, high
    some = np.column_stack([vectors[:1], [0.0]])
    away = h.distances(some, placed)[0]
    near = tree.cells_near(some, np.array([0.0]), np.array([np.quantile(away, 0.05)]))
    assert len(near) < tree.n_cells / 2
    assert set(cells[away <= np.quantile(away, 0.05)]) <= set(near)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (10, [1.0, 0.0], 1), (3, [0.9, 0.0], 2), (4, [0.7, 0.0], 2), (5, [0.8, 0.1], 1)]
    odd = [(1, None, 1), (2, [1.0, None], 1), (6, [float("nan"), 0.0], 2), (7, [1.0, 0.0], None), (None, [1.0, 0.0], 2), (8, [float("inf"), 0.0], 1)]
    result = {tuple(r) for r in mine_negatives(frame(spark, rows + odd + rows), F.col("vec_id") % 10 == 0).collect()}
    assert result == mine_by_hand(rows, 10)
    assert mine_negatives(frame(spark, odd), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_negatives(frame(spark, []), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_negatives(frame(spark, [(0, [], 1), (1, [2.0], 1), (2, [1.0, 3.0], 2)]), F.col("vec_id") % 10 == 0).count() >= 0
