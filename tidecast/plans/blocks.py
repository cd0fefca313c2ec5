"""Iterated fits of one model per series, without a series ever sitting in one task.

Series are cut into blocks of rows that hold their values as arrays. A series that fits into one
block is fitted there at once. For the others a pass sends
every block the current weights of its series, reduces it to a fixed number of sums, adds the
sums per series and derives the next weights from them. Series that have settled take no part in
later passes. A series of any length goes through the same steps with the same stopping test.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, functions as F

from tidecast.session import stage

BLOCK = 8192  # rows of a block

Block = dict[str, np.ndarray]


def design_blocks(design: DataFrame, keys: list[str], *others: str) -> DataFrame:
    """Blocks of a table of features: ``series_id`` (the keys as text), ``x`` flattened, ``y``, ``width`` and ``others``."""
    rows = stage(design.select(F.to_json(F.struct(*keys)).alias("series_id"), "x", "y", *others))
    parts = rows.groupBy("series_id").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("x", "y"), "parts").alias("part")
    grouped = rows.join(parts, "series_id").select("series_id", part, F.struct("x", "y", *others).alias("row")).groupBy(
        "series_id", "part").agg(F.collect_list("row").alias("rows"))  # about a block's rows
    blocks = grouped.select("series_id", F.flatten("rows.x").alias("x"), *(F.col(f"rows.{c}").alias(c) for c in ("y", *others)),
                            F.size(F.col("rows.x")[0]).alias("width"), "part")
    return stage(blocks.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism, "series_id", "part").drop("part"))


def row_blocks(rows: DataFrame) -> DataFrame:
    """Blocks of about `BLOCK` rows, in no order: ``series_id`` and an array for each other column of ``rows``."""
    values = [c for c in rows.columns if c != "series_id"]
    parts = rows.groupBy("series_id").agg(F.ceil(F.count("*") / BLOCK).alias("parts")).where("parts > 1")  # few beside the rows
    part = F.coalesce(F.pmod(F.xxhash64(*values), "parts"), F.lit(0)).alias("part")
    return (rows.join(F.broadcast(parts), "series_id", "left").select("series_id", part, F.struct(*values).alias("row"))
            .groupBy("series_id", "part").agg(F.collect_list("row").alias("rows"))
            .select("series_id", *(F.col(f"rows.{c}").alias(c) for c in values)))


def with_keys(fits: DataFrame, design: DataFrame, keys: list[str]) -> DataFrame:
    """Fits of `design_blocks` with their keys as columns again."""
    kinds = ", ".join(f"`{k}` {design.schema[k].dataType.simpleString()}" for k in keys)
    return fits.withColumn("key", F.from_json("series_id", kinds)).drop("series_id").select("key.*", *(c for c in fits.columns if c != "series_id"))


def series_blocks(rows: DataFrame, before: int = 0, block: int = BLOCK, tasks: int | None = None) -> DataFrame:
    """One row per block: ``series_id``, ``n_before`` and an array per other column, in order of ``idx``.

    Rows are numbered by ``idx`` without gaps. Each block starts with the ``before`` rows that
    precede its own, or as many as there are.
    """
    if before > block:
        raise ValueError("more preceding rows than a block holds")
    number = F.floor(F.col("idx") / block)
    reach = F.floor((F.col("idx") + before) / block)  # rows at the end of a block are needed in the next one too
    placed = rows.withColumn("block", F.explode(F.sequence(number, reach)))
    others = [c for c in rows.columns if c not in ("series_id", "idx")]
    grouped = placed.groupBy("series_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("idx", *others))).alias("rows"))  # at most block + before rows
    own = F.filter("rows.idx", lambda i: i >= F.col("block") * block)
    blocks = grouped.where(F.size(own) > 0).select(
        "series_id", (F.size("rows") - F.size(own)).alias("n_before"), *(F.col(f"rows.{c}").alias(c) for c in ("idx", *others)))
    # Blocks are few and dear to work on, so they are dealt out by number rather than by size.
    return blocks.repartition(tasks or 2 * rows.sparkSession.sparkContext.defaultParallelism, "series_id", F.element_at("idx", 1))


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Blocks as dictionaries: NumPy arrays for arrays of numbers (null: NaN), Arrow lists for nested ones."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: _value(column, i) for name, column in zip(batch.schema.names, batch.columns)}


def _value(column: pa.Array, i: int):
    if not pa.types.is_list(column.type) or not column[i].is_valid:
        return column[i].as_py()
    values = column[i].values
    nested = pa.types.is_list(values.type) or pa.types.is_string(values.type) or pa.types.is_struct(values.type)
    return values if nested else values.to_numpy(zero_copy_only=False)


class Step(NamedTuple):
    """What a pass makes of the sums of a series."""
    weights: np.ndarray
    memory: np.ndarray  # whatever the next pass needs besides the weights
    done: bool
    loss: float


def fit_by_passes(blocks: DataFrame, add_up: Callable[[Block, np.ndarray | None], np.ndarray],
                  advance: Callable[[np.ndarray, np.ndarray | None, np.ndarray], Step], max_passes: int = 60) -> DataFrame:
    """Weights per series: ``series_id, weights, memory, loss, passes, settled``.

    ``add_up`` reduces a block to sums under given weights, None in the first pass; ``advance``
    turns the sums of a whole series into its next weights. ``blocks`` should be staged.
    """
    numbers = "weights array<double>, memory array<double>"
    kind = blocks.schema["series_id"].dataType.simpleString()

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, list] = {}
        for block in read_blocks(batches):
            series, weights = block["series_id"], block.get("weights")
            total = add_up(block, weights)
            if series in sums:
                sums[series][0] += total
            else:
                if len(sums) >= 64:  # the sums of that many series fit into memory, whatever their number
                    yield _table(sums)
                    sums = {}
                sums[series] = [total, weights, block.get("memory")]
        if sums:
            yield _table(sums)

    def _table(sums: dict[str, list]) -> pa.RecordBatch:
        total, weights, memory = zip(*sums.values())
        return pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), *(pa.array(list(c), pa.list_(pa.float64())) for c in (total, weights, memory))],
            ["series_id", "sums", "weights", "memory"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in read_blocks(batches):
            memory = row["memory"] if row["memory"] is not None else np.zeros(0)
            step = advance(row["sums"], row["weights"], memory)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["series_id"]], pa.string()), pa.array([step.weights], pa.list_(pa.float64())),
                 pa.array([step.memory], pa.list_(pa.float64())), pa.array([bool(step.done)]), pa.array([float(step.loss)])],
                ["series_id", "weights", "memory", "done", "loss"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            step, passes = Step(None, np.zeros(0), False, np.nan), 0
            while not step.done and passes < max_passes:
                step, passes = advance(add_up(block, step.weights), step.weights, step.memory), passes + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([block["series_id"]], pa.string()), pa.array([step.weights], pa.list_(pa.float64())),
                 pa.array([step.memory], pa.list_(pa.float64())), pa.array([bool(step.done)]), pa.array([float(step.loss)]),
                 pa.array([passes], pa.int32())], ["series_id", "weights", "memory", "done", "loss", "passes"])

    # Few series have several blocks, as each of those has more rows than a block holds.
    long = stage(blocks.groupBy("series_id").agg(F.count("*").alias("parts")).where("parts > 1").select("series_id"))
    short = blocks.join(F.broadcast(long), "series_id", "left_anti")
    settled, current = [stage(short.mapInArrow(settle, f"series_id {kind}, {numbers}, done boolean, loss double, passes int"))], None
    if long.isEmpty():
        return _fits(settled)
    blocks = stage(blocks.join(F.broadcast(long), "series_id", "left_semi"))
    for number in range(1, max_passes + 1):
        work = blocks if current is None else blocks.join(current.select("series_id", "weights", "memory"), "series_id")
        sums = work.mapInArrow(reduce, f"series_id {kind}, sums array<double>, {numbers}").groupBy("series_id").agg(
            vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"),
            F.first("weights").alias("weights"), F.first("memory").alias("memory"))
        passed = stage(sums.mapInArrow(solve, f"series_id {kind}, {numbers}, done boolean, loss double"))
        settled.append(passed.where("done").withColumn("passes", F.lit(number)))
        current = passed.where("not done")
        if current.isEmpty():
            break
    settled.append(current.withColumn("passes", F.lit(number)))
    return _fits(settled)


def _fits(settled: list[DataFrame]) -> DataFrame:
    fits = settled[0]
    for more in settled[1:]:
        fits = fits.unionByName(more)
    return fits.select("series_id", "weights", "memory", "loss", "passes", F.col("done").alias("settled"))
