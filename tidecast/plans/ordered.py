"""Ordered per-series work that stays parallel when one series is huge.

A window partitioned only by the series key sends the whole series to one task.
One series may hold a third of all rows, so the helpers here split each series
into bounded pieces and only move small summaries between them:

* :func:`row_index` numbers rows from 0 by time. Long series are cut into time
  buckets whose row counts give each bucket's offset, and rows are numbered
  inside their bucket. All other series are one bucket each.
* :func:`with_halo` cuts a numbered series into chunks of ``chunk`` rows and
  copies the few rows a bounded window needs from the neighbouring chunks, so
  ``lag``/``lead`` and bounded frames run per ``(series, chunk)``.
* :func:`nearest_observed` finds, for every row, the closest earlier and later
  rows holding a value, however far away: inside each chunk with a running
  frame, across chunks through a per-chunk summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast.functions.timecols import to_micros

DEFAULT_BUCKET = 1 << 15  # rows per counting bucket, if they are spread evenly over time
DEFAULT_CHUNK = 1 << 15   # rows per chunk for bounded windows

CHUNK = "_chunk"
CORE = "_core"


def row_index(df: DataFrame, keys: list[str], order_col: str = "ds", idx_col: str = "idx",
              bucket_us: int | None = None, tiebreak: tuple[str, ...] = ()) -> DataFrame:
    """Add the 0-based position of each row within its key by ``order_col``.

    ``order_col`` is a timestamp; together with ``tiebreak`` it must be unique
    within each key. ``bucket_us`` sets the time that a bucket covers; by default
    only keys of more than `DEFAULT_BUCKET` rows have several.
    """
    df = df.dropna(subset=[*keys, order_col])
    at = to_micros(order_col)
    spans = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(at).alias("_first"), F.max(at).alias("_last"))
    if bucket_us is None:
        spans = spans.where(F.col("_n") > DEFAULT_BUCKET)
        width = F.ceil((F.col("_last") - F.col("_first") + 1) / F.ceil(F.col("_n") / DEFAULT_BUCKET))
    else:
        width = F.lit(bucket_us)
    # One row per key that has several buckets, and one per bucket: both are few beside the rows.
    cuts = F.broadcast(spans.select(*keys, "_first", width.alias("_width")))
    bucket = F.floor((at - F.col("_first")) / F.col("_width")).cast("long")
    counts = df.join(cuts, keys).groupBy(*keys, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(counts.select(*keys, "_bucket", F.sum("_n").over(before).alias("_off")).where("_off is not null"))
    tagged = df.join(cuts, keys, "left").withColumn("_bucket", F.coalesce(bucket, F.lit(0))).drop("_first", "_width")
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order_col, *tiebreak)
    return (tagged.withColumn("_in", F.row_number().over(inside) - 1).join(offsets, [*keys, "_bucket"], "left")
            .withColumn(idx_col, (F.coalesce("_off", F.lit(0)) + F.col("_in")).cast("long"))
            .select(*df.columns, idx_col))


def with_index(df: DataFrame, keys: list[str]) -> DataFrame:
    """The rows with their position ``idx`` (see `row_index`), as it is where they have one already."""
    return df if "idx" in df.columns else row_index(df, keys)


def time_gaps(df: DataFrame, keys: list[str], order_col: str = "ds") -> DataFrame:
    """``keys, first, last, shortest`` in microseconds: the span of each key and the least time between different times of it.

    ``shortest`` is null if there is one time only.
    """
    at = df.select(*keys, to_micros(order_col).alias("_at")).dropna()
    spans = at.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    width = F.ceil((F.col("_last") - F.col("_first") + 1) / F.ceil(F.col("_n") / DEFAULT_BUCKET))
    cuts = F.broadcast(spans.where(F.col("_n") > DEFAULT_BUCKET).select(*keys, "_first", width.alias("_width")))  # few keys are that long
    bucket = F.floor((F.col("_at") - F.col("_first")) / F.col("_width")).cast("long")
    tagged = at.join(cuts, keys, "left").select(*keys, F.coalesce(bucket, F.lit(0)).alias("_bucket"), "_at")
    gap = F.col("_at") - F.lag("_at").over(Window.partitionBy(*keys, "_bucket").orderBy("_at"))
    inside = tagged.withColumn("_gap", gap).groupBy(*keys, "_bucket").agg(
        F.min("_at").alias("_a"), F.max("_at").alias("_b"), F.min(F.when(F.col("_gap") > 0, F.col("_gap"))).alias("_gap"))
    between = F.col("_a") - F.lag("_b").over(Window.partitionBy(*keys).orderBy("_bucket"))
    return inside.withColumn("_between", between).groupBy(*keys).agg(
        F.min("_a").alias("first"), F.max("_b").alias("last"), F.least(F.min("_gap"), F.min("_between")).alias("shortest"))


def with_halo(df: DataFrame, idx_col: str = "idx", before: int = 0, after: int = 0,
              chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Assign rows to chunks of ``chunk`` positions and copy halo rows.

    Each chunk also receives the last ``before`` rows of the previous chunk and
    the first ``after`` rows of the next one, marked ``_core = false``. Windows
    over ``(keys, _chunk)`` ordered by ``idx_col`` then see every row within
    ``before``/``after`` positions; keep only ``_core`` rows afterwards.
    """
    if before > chunk or after > chunk:
        raise ValueError("halo wider than a chunk")
    c = F.floor(F.col(idx_col) / chunk).cast("long")
    # A row belongs to its own chunk and, near an end of it, to the neighbour as well.
    first = F.greatest(F.floor((F.col(idx_col) - after) / chunk).cast("long"), F.lit(0))
    last = F.floor((F.col(idx_col) + before) / chunk).cast("long")
    return df.withColumn(CHUNK, F.explode(F.sequence(first, last))).withColumn(CORE, F.col(CHUNK) == c)


def chunk_window(keys: list[str], idx_col: str = "idx") -> Window:
    """Window over one chunk of one series, in position order."""
    return Window.partitionBy(*keys, CHUNK).orderBy(idx_col)


def nearest_observed(df: DataFrame, keys: list[str], value_col: str, idx_col: str = "idx",
                     chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``prev_idx, prev_val`` and ``next_idx, next_val``.

    They are the closest rows at or before / at or after each row whose
    ``value_col`` is non-null (null if there is none), found without ever
    placing a whole series in one task.
    """
    tagged = df.withColumn(CHUNK, F.floor(F.col(idx_col) / chunk).cast("long"))
    seen = F.when(F.col(value_col).isNotNull(), F.col(idx_col))
    up = Window.partitionBy(*keys, CHUNK).orderBy(idx_col).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*keys, CHUNK).orderBy(F.col(idx_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
    near = tagged.select("*", F.last(seen, ignorenulls=True).over(up).alias("_pi"), F.last(value_col, ignorenulls=True).over(up).alias("_pv"))
    near = near.select("*", F.last(seen, ignorenulls=True).over(down).alias("_ni"), F.last(value_col, ignorenulls=True).over(down).alias("_nv"))
    # Carry the nearest observation of earlier / later chunks; only long keys have more than one.
    ends = tagged.groupBy(*keys, CHUNK).agg(
        F.max(seen).alias("_li"), F.max_by(value_col, seen).alias("_lv"), F.min(seen).alias("_fi"), F.min_by(value_col, seen).alias("_fv"))
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(*keys, CHUNK, *(F.last(c, ignorenulls=True).over(w).alias(f"_c{c}") for w, c in (
        (earlier, "_li"), (earlier, "_lv"), (later, "_fi"), (later, "_fv")))).where("_c_li is not null or _c_fi is not null")
    out = near.join(F.broadcast(carry), [*keys, CHUNK], "left")
    return out.select(*df.columns, F.coalesce("_pi", "_c_li").alias("prev_idx"), F.coalesce("_pv", "_c_lv").alias("prev_val"),
                      F.coalesce("_ni", "_c_fi").alias("next_idx"), F.coalesce("_nv", "_c_fv").alias("next_val"))


def series_stats(df: DataFrame, keys: list[str], cols: dict[str, Column]) -> DataFrame:
    """Per-key aggregates joined back to every row (one partial-aggregated shuffle)."""
    stats = df.groupBy(*keys).agg(*[v.alias(k) for k, v in cols.items()])
    return df.join(stats, keys)


def order_statistics(df: DataFrame, keys: list[str], value_col: str,
                     positions: dict[str, Column], sketch_points: int = 64, few: int = DEFAULT_CHUNK) -> DataFrame:
    """Exact order statistics per key without sorting a long key in one task.

    ``positions`` maps an output name to a 0-based position expression that may
    use ``_n`` (the key's count of non-null values). Returns ``keys, _n``,
    ``_distinct`` (the number of different values) and one column per position
    holding the sorted value at that position.

    Up to ``few`` values of a key are sorted as one array. For longer keys an
    approximate-percentile sketch (partially aggregated) cuts each key into
    about ``sketch_points`` value ranges; exact counts per range give each
    range's offset, and only the range holding a wanted position is sorted.
    Equal values always share a range, so ranks are exact.
    """
    vals = df.select(*keys, F.col(value_col).alias("_v")).dropna(subset=[*keys, "_v"])
    long = F.broadcast(vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > few).select(*keys))  # few beside the rows
    short = vals.join(long, keys, "left_anti").groupBy(*keys).agg(F.sort_array(F.collect_list("_v")).alias("_s"))
    short = short.select(*keys, F.size("_s").cast("long").alias("_n"), F.size(F.array_distinct("_s")).cast("long").alias("_distinct"), "_s").select(
        *keys, "_n", "_distinct", *(F.get("_s", pos.cast("int")).alias(name) for name, pos in positions.items()))
    return short.unionByName(_long_order_statistics(vals.join(long, keys, "left_semi"), keys, positions, sketch_points))


def _long_order_statistics(vals: DataFrame, keys: list[str], positions: dict[str, Column], sketch_points: int) -> DataFrame:
    probs = [i / sketch_points for i in range(1, sketch_points)]
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("_v").alias("_distinct"),
        F.percentile_approx("_v", probs, 10_000).alias("_bounds"))
    bucket = F.size(F.filter(F.col("_bounds"), lambda b: b < F.col("_v")))
    tagged = vals.join(stats.select(*keys, "_bounds"), keys).withColumn("_b", bucket).drop("_bounds")
    counts = tagged.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
    out = stats.select(*keys, "_n", "_distinct")
    for name, pos in positions.items():
        want = (ranges.join(stats.select(*keys, "_n"), keys)
                .withColumn("_k", pos.cast("long"))
                .where((F.col("_off") <= F.col("_k")) & (F.col("_k") < F.col("_off") + F.col("_bn")))
                .select(*keys, "_b", (F.col("_k") - F.col("_off")).alias("_r")))
        inside = Window.partitionBy(*keys, "_b").orderBy("_v")
        picked = (tagged.join(want, [*keys, "_b"])
                  .withColumn("_rn", F.row_number().over(inside) - 1)
                  .where(F.col("_rn") == F.col("_r"))
                  .select(*keys, F.col("_v").alias(name)))
        out = out.join(picked, keys, "left")
    return out
