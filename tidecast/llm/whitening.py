"""Whitens vectors: rotated to the main directions of their covariance and scaled to variance one.

Copies of a vector are grouped first. Each distinct vector then enters the covariance once, with
its number of copies as weight, and is whitened once; the result is joined back to all its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidecast.llm.groups import saved

HEAVY_SHARE = 500  # a vector with more than one row in so many is joined by broadcast; there are fewer than this
LARGEST = np.iinfo(np.int64).max


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten()).reshape(len(column), -1)


def _integers(values: np.ndarray, bound: float) -> np.ndarray:
    """The values as they are, or as unbounded integers if results up to ``bound`` exceed a long."""
    return values if bound < LARGEST / 2 else values.astype(object)


def weighted_covariance(vectors: DataFrame, mean_sums: np.ndarray, n: int) -> np.ndarray:
    """Covariance with divisor ``n`` of the arrays ``x``, each counted ``weight`` times.

    ``mean_sums`` holds the weighted sum of every dimension. Each task adds up the products of its
    centred vectors; Spark adds the tasks' matrices entry by entry.
    """
    size = len(mean_sums)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch.column("x")) - mean_sums / n
                total += (centred * np.array(batch.column("weight"))[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size)), pa.array(total.ravel())], ["entry", "value"])

    entries = vectors.select("x", "weight").mapInArrow(add_up, "entry long, value double").groupBy("entry").agg(F.sum("value"))
    return np.array([value for _, value in sorted(entries.collect())]).reshape(size, size) / n  # size squared rows


def whiten(vectors: DataFrame, n_components: int = 8, scale: int = 1024, shift: int = 100_000,
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The first ``n_components`` whitened components of every vector.

    Entries become whole numbers x first, ``floor(scale * c) + shift``. Returns one row per input row
    and component: ``id_col``, ``component`` (from 1, by falling variance), ``n`` (rows fitted),
    ``deviation`` (sum over dimensions of the square of n x - S, S being the dimension's sum),
    ``whitened``, ``explained`` (share of the whole variance) and ``identity_error`` (largest
    entry by which the covariance of the result, measured anew, differs from the identity).

    Rows whose vector is null or empty, or has an entry that is null, not finite or beyond
    2**52 / ``scale``, are left out. Shorter
    vectors count as filled up with zeros. Rows with repeated or null ids all stay. A component
    without variance, as of a single vector, has a null value and doesn't count in
    ``identity_error``; ``deviation`` is null where it exceeds a long. No vectors give no rows.
    """
    entries = F.col(vector_col)
    finite = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < 2**52 / scale))  # so that x is exact
    rows = vectors.where((F.size(entries) > 0) & finite).select(F.col(id_col).alias("id"), F.transform(entries, lambda c: c.cast("double")).alias("x"))
    size = rows.agg(F.max(F.size("x"))).first()[0] or 0
    filled = F.concat("x", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("x")))
    rows = rows.select("id", F.transform(filled, lambda c: F.floor(c * scale) + shift).alias("x"))
    distinct = saved(rows.groupBy("x").agg(F.count("*").alias("weight")))

    sums = distinct.select("weight", F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)") * F.col("weight")))
    exact = [int(total) for _, total in sorted(sums.collect())]  # one row per dimension
    n = distinct.agg(F.sum("weight")).first()[0] or 0
    mean_sums = np.array(exact, float)
    covariance = weighted_covariance(distinct, mean_sums, n) if exact else np.zeros((1, 1))
    variances, directions = np.linalg.eigh(covariance)
    whole = float(variances.sum())
    variances, directions = variances[::-1][:n_components], directions[:, ::-1][:, :n_components]
    real = variances > 1e-12 * max(whole, 1e-300)
    to_white = directions[:, real] / np.sqrt(variances[real])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column("x"))
            away = _integers(x, n * float(np.abs(x).max(initial=0))) * n - np.array(exact, object if max(map(abs, exact)) > LARGEST else np.int64)
            away = _integers(away, float(np.abs(away).max(initial=0)) ** 2 * size)
            squares = [int(d) if d <= LARGEST else None for d in (away * away).sum(1)]
            white = (away.astype(float) / n) @ to_white
            yield pa.RecordBatch.from_arrays([batch.column("x"), batch.column("weight"), pa.array(squares, pa.int64()),
                                              pa.array(list(white), pa.list_(pa.float64()))], ["x", "weight", "deviation", "white"])

    whitened = saved(distinct.mapInArrow(project, "x array<long>, weight long, deviation long, white array<double>"))
    error = None
    if real.any():
        spread = weighted_covariance(whitened.select(F.col("white").alias("x"), "weight"), np.zeros(int(real.sum())), n)
        error = float(np.abs(spread - np.eye(len(spread))).max())

    # A vector with very many copies would gather all of them in one task, so these few are sent to the rows.
    heavy = F.col("weight") > n / HEAVY_SHARE
    results = whitened.select("x", "deviation", "white", heavy.alias("heavy"))
    often = F.broadcast(results.where("heavy").drop("heavy"))
    joined = rows.join(often, "x").unionByName(
        rows.join(often.select("x"), "x", "left_anti").join(results.where("not heavy").drop("heavy"), "x"))
    places = np.cumsum(real) - 1  # of a component among those with variance
    components = [F.struct(F.lit(i + 1).alias("component"), F.lit(float(v / whole) if whole > 0 else None).cast("double").alias("explained"),
                           F.get("white", F.lit(int(places[i]) if real[i] else -1)).alias("whitened"))
                  for i, v in enumerate(variances)]
    return joined.select(F.col("id").alias(id_col), "deviation", F.inline(F.array(*components))).select(
        id_col, "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).cast("double").alias("identity_error"))
