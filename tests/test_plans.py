import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from tidecast.operators import prepare as prep
from tidecast.operators import splits as sp
from tidecast.plans.ordered import CORE, chunk_window, nearest_observed, order_statistics, row_index, time_gaps, with_halo
from tidecast.session import stage
from tidecast.sources.readings import clean_readings
from tidecast.sources.tables import Tables

T0 = dt.datetime(2020, 1, 1)


def _series(spark, values, key="a", step_hours=24):
    rows = [(key, T0 + dt.timedelta(hours=step_hours * i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, ds timestamp_ntz, y double")


def test_row_index_spans_buckets(spark):
    rnd = random.Random(1)
    times = sorted({T0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20)) for _ in range(500)})
    rows = [("k", t, 0.0) for t in times] + [("j", t, 0.0) for t in times[:17]]
    df = spark.createDataFrame(rows, "series_id string, ds timestamp_ntz, y double")
    got = {(r.series_id, r.ds): r.idx for r in row_index(df, ["series_id"], bucket_us=3_600_000_000).collect()}
    for key, n in (("k", len(times)), ("j", 17)):
        assert [got[(key, t)] for t in times[:n]] == list(range(n))


def test_halo_lag_and_nearest_observed_across_chunks(spark):
    rnd = random.Random(3)
    vals = [None if rnd.random() < 0.6 else float(i) for i in range(90)]
    df = row_index(_series(spark, vals), ["series_id"])
    halo = with_halo(df, "idx", before=3, after=2, chunk=8)
    w = chunk_window(["series_id"])
    out = (halo.withColumn("l3", F.lag("idx", 3).over(w)).withColumn("f2", F.lead("idx", 2).over(w))
           .where(F.col(CORE)).orderBy("idx").collect())
    assert [r.l3 for r in out] == [None] * 3 + list(range(87))
    assert [r.f2 for r in out] == list(range(2, 90)) + [None] * 2
    near = nearest_observed(df, ["series_id"], "y", chunk=8).orderBy("idx").collect()
    for r in near:
        prev = [i for i in range(r.idx + 1) if vals[i] is not None]
        nxt = [i for i in range(r.idx, 90) if vals[i] is not None]
        assert r.prev_idx == (prev[-1] if prev else None)
        assert r.next_idx == (nxt[0] if nxt else None)


def test_gap_policy_closes_what_it_should(spark):
    # Inner gaps of 1, 10, 11, 30, 31; leading 10 and 11; trailing 11 and 12.
    def build(lead, gaps, trail):
        v = [None] * lead
        for g in gaps:
            v += [1.0 + len(v) % 7] * 40 + [None] * g
        v += [2.0] * 40 + [None] * trail
        return v

    cases = {"a": build(10, [1, 10, 11, 30], 11), "b": build(11, [31], 12)}
    frames = []
    for key, vals in cases.items():
        frames.append(row_index(_series(spark, vals, key), ["series_id"]))
    grid = frames[0].unionByName(frames[1])
    out = prep.impute_frame(grid).groupBy("series_id").agg(F.count_if(F.col("y_filled").isNull()).alias("n"))
    got = {r.series_id: r.n for r in out.collect()}
    assert got["a"] == 0
    # Ten rows in the middle of the 31-gap stay open (their 30-row windows hold
    # only 9 values), plus the first leading and the last trailing row.
    assert got["b"] == 10 + 1 + 1


def test_order_statistics_exact(spark):
    rnd = np.random.default_rng(5)
    rows = []
    data = {}
    for key, n in (("a", 2000), ("b", 7), ("c", 1)):
        v = np.round(rnd.normal(size=n), 1)
        data[key] = np.sort(v)
        rows += [(key, float(x)) for x in v]
    df = spark.createDataFrame(rows, "series_id string, y double")
    pos = F.ceil(F.lit(0.95) * (F.col("_n") - 1).cast("double"))
    got = {r.series_id: r.q for r in order_statistics(df, ["series_id"], "y", {"q": pos}, sketch_points=16).collect()}
    for key, v in data.items():
        assert got[key] == v[math.ceil(0.95 * (len(v) - 1))]


def test_quantiles_of_long_and_short_keys_agree(spark):
    rows = [(key, float(i * 7919 % n)) for key, n in (("a", 900), ("b", 40)) for i in range(n)]
    df = spark.createDataFrame(rows, "series_id string, y double")
    middle = {"q": F.floor(F.col("_n") / 2)}
    for few in (10, 100, 1000):  # both keys are long, one is, none is
        got = {r.series_id: (r.q, r._n, r._distinct) for r in order_statistics(df, ["series_id"], "y", middle, few=few).collect()}
        assert got == {"a": (450.0, 900, 900), "b": (20.0, 40, 40)}


def test_staged_rows_are_computed_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            calls.add(batch.num_rows)
            yield batch

    staged = stage(spark.range(100).mapInArrow(count, "id long"))
    assert staged.agg(F.sum("id")).first()[0] == 4950 and staged.count() == 100
    assert calls.value == 100


def test_fold_and_holdout_sizes(spark):
    def sizes(n, fn):
        df = _series(spark, [float(i) for i in range(n)])
        return fn(df)

    cases = [(100, 0, 1, 5, 0.1, 0.5, [70, 75, 80, 85, 90], 10), (100, 0, 1, 3, 0.1, 0.0, [70, 80, 90], 10),
             (1000, 50, 10, 10, 0.1, 0.5, list(range(475, 899, 47)), 152),
             (100, 10, 5, 5, 0.1, 0.0, [56, 64, 72, 80, 88], 22), (100, 10, 15, 5, 0.1, 0.5, [68, 71, 74, 77, 80], 30)]
    for n, lags, h, k, pct, ov, train, valid in cases:
        f = sizes(n, lambda d: sp.cv_folds(d, lags, h, k, pct, ov))
        c = {(r.fold, r.role): r["count"] for r in f.groupBy("fold", "role").count().collect()}
        assert [c[(j, "train")] for j in range(k)] == train
        # Validation rows include the lag inputs of the first validation sample.
        assert {c[(j, "valid")] for j in range(k)} == {valid}
    h = sizes(100, lambda d: sp.holdout_split(d, 0, 1, 0.2))
    c = {r.role: r["count"] for r in h.groupBy("role").count().collect()}
    assert c == {"train": 80, "valid": 20}


def test_readings_move_once_until_they_are_summed_up(spark, small_dir):
    t = Tables(spark, small_dir)
    periods = prep.period_values(clean_readings(t.readings, t.series_registry, by_period=True))
    plan = periods._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    by_time = prep.resample_series(clean_readings(t.readings, t.series_registry), t.series_registry)
    rounded = lambda df: sorted(df.withColumn("y", F.round("y", 9)).collect())
    assert rounded(prep.on_grid(periods)) == rounded(by_time)


def test_grid_of_sparse_series_across_chunks(spark):
    days, values = [0, 1, 5, 19, 20, 41], [1.0, None, 2.0, 3.0, None, 4.0]
    start = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([("s", start + dt.timedelta(days=d), v) for d, v in zip(days, values)], "series_id string, ds timestamp_ntz, y double")
    registry = spark.createDataFrame([("s", "D")], "series_id string, freq string")
    places = prep.grid_places(rows, registry, chunk=8)
    assert sorted((r.idx, r.before, r.seen) for r in places.where("idx > 0").collect()) == [(1, 0, 0), (5, 1, 0), (19, 5, 5), (20, 19, 19), (41, 20, 19)]
    grid = prep.fill_grid(places).orderBy("idx").collect()
    assert [(r.idx, r.ds, r.y, r.is_added) for r in grid] == [
        (i, start + dt.timedelta(days=i), dict(zip(days, values)).get(i), i not in days) for i in range(42)]


def test_time_gaps_within_and_between_buckets(spark, monkeypatch):
    monkeypatch.setattr("tidecast.plans.ordered.DEFAULT_BUCKET", 4)
    start = dt.datetime(2024, 1, 1)
    times = {"long": [0, 50, 100, 190, 195, 260, 300, 300, 399], "one": [7, 7]}
    rows = [(k, start + dt.timedelta(seconds=t)) for k, ts in times.items() for t in ts]
    found = {r.series_id: (r["last"] - r["first"], r.shortest) for r in time_gaps(spark.createDataFrame(rows, "series_id string, ds timestamp_ntz"), ["series_id"]).collect()}
    assert found == {"long": (399_000_000, 5_000_000), "one": (0, None)}
