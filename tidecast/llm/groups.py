"""Groups of similar items, found through shared keys without comparing everything.

Similar items share at least one of their keys with high probability, so only items under a
common key can belong together. The few items under a rare key are paired directly. Under a
popular key that would be a quadratic number of pairs, most of them needless: if two items both
resemble a third, they are in one group whether or not they resemble each other. So all items
under such a key are first compared with the most central one; only pairs that are still in
different groups after that are compared one by one. No link is lost, and no task sees a whole
group at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidecast.session import brief_shuffles, scratch_path

#: Folders of the `scratch` blocks that are open, the innermost last.
_folders: ContextVar[tuple[str, ...]] = ContextVar("folders", default=())


def saved(df: DataFrame, stays: bool = False) -> DataFrame:
    """The rows written to a table in the shared scratch folder, without the steps that made them.

    A table written within a `scratch` block is deleted at the end of that block, or, if it
    ``stays``, at the end of the block around that, if there is one.
    """
    folders = _folders.get()[: -1 if stays else None]
    path = f"{folders[-1]}/{uuid.uuid4().hex}" if folders else scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Tables that `saved` writes within the block are deleted at its end, shuffle files as soon as a query ends."""
    path = scratch_path(spark, "brief")
    before = _folders.set((*_folders.get(), path))
    try:
        with brief_shuffles(spark):
            yield
    finally:
        _folders.reset(before)
        _delete(spark, path)


@contextmanager
def briefly_saved(df: DataFrame) -> Iterator[DataFrame]:
    """Like `saved`, but the table is deleted at the end of the block; all that reads it must be written by then."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "brief")
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        _delete(spark, path)


def spread(pairs: DataFrame) -> DataFrame:
    """Deals rows out evenly: comparing two texts takes long for the few bytes that they are."""
    context = pairs.sparkSession.sparkContext
    return pairs.repartition(max(4 * context.defaultParallelism, int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest ``id`` of the component of every item in ``links`` (columns ``a`` and ``b``).

    Returns ``id`` and ``component``. In each pass every item moves to the neighbour that comes first
    in a random order, unless it comes first itself. Only links between different places are left
    for the next pass, about half as many, so that even long chains cost little more than one pass.
    """
    def order(item: str) -> Column:
        return F.struct(F.xxhash64(item).alias("rank"), F.col(item).alias("item"))

    with scratch(links.sparkSession):
        left, places = saved(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()), None
        while places is None or not left.isEmpty():
            first = left.groupBy("a").agg(F.min(order("b")).alias("near")).select(
                F.col("a").alias("id"), F.least("near", order("a"))["item"].alias("place"))
            moves = saved(first)
            places = moves if places is None else saved(_moved(places, "place", moves))
            left = saved(_moved(_moved(left, "a", moves), "b", moves).where("a <> b").distinct())
        smallest = places.groupBy("place").agg(F.min("id").alias("component"))
        return saved(places.join(smallest, "place").select("id", "component"), stays=True)


def _moved(rows: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """The rows with the ``place`` that ``moves`` has for the item of a column instead of it, if there is one."""
    to = moves.select(F.col("id").alias("_from"), F.col("place").alias("_to"))
    return rows.join(to, rows[column] == to["_from"], "left").withColumn(column, F.coalesce("_to", column)).select(rows.columns)


def merged_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """What `connected_components` returns once there are more ``links``, from its result without them."""
    known = components.withColumnRenamed("component", "place")
    with scratch(links.sparkSession):
        links = saved(links.select("a", "b"))
        merged = connected_components(_moved(_moved(links, "a", known), "b", known)).withColumnRenamed("component", "place")
        new = links.select(F.col("a").alias("id")).union(links.select("b")).distinct().join(components, "id", "left_anti")
        return saved(_moved(components.union(new.select("id", F.col("id").alias("component"))), "component", merged), stays=True)


def shared_keys(keys: DataFrame, traits: DataFrame) -> DataFrame:
    """The rows of ``keys`` whose ``key`` occurs more than once, ``n`` times, with the ``traits`` of their item."""
    popular = saved(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"))
    return saved(keys.join(popular, "key").join(traits, "id"))


def pairs_under(keys: DataFrame, plausible: Callable[[Column, Column], Column]) -> DataFrame:
    """All plausible pairs ``a`` and ``b`` of items under one key, for keys with few items; a pair may come more than once."""
    others = keys.select("key", F.col("id").alias("b"), F.col("traits").alias("others"))
    return (keys.select("key", "id", "traits").join(others, "key").where("id < b").where(plausible(F.col("traits"), F.col("others")))
            .select(F.col("id").alias("a"), "b"))


def group_similar(keys: DataFrame, plausible: Callable[[Column, Column], Column], similar: Callable[[DataFrame], DataFrame],
                  refine: Callable[[DataFrame], DataFrame] | None = None, few: int = 4, direct: DataFrame | None = None) -> DataFrame:
    """Connected groups of items that share a key and are similar.

    ``keys`` is a result of `shared_keys`. ``plausible`` says from the traits of two items, within
    the join that pairs them, whether they can be similar. ``similar`` takes the pairs ``a`` and
    ``b`` that are left and returns those that are. Up to ``few`` items under a key are paired
    directly, which changes the cost but not the groups. Before pairs under popular keys are
    compared one by one, ``refine`` may replace the traits of the items that still matter (column
    ``id``) by more telling ones. If ``direct`` has the pairs under keys of up to ``few`` items
    already, ``keys`` need only hold the others. Returns ``id`` and ``component``, the smallest id of the group,
    for every item that has a link; others stand alone.
    """
    def links(pairs: DataFrame) -> DataFrame:
        return saved(similar(pairs.distinct()).select("a", "b"))

    likely = plausible(F.col("traits"), F.col("others"))
    if direct is None:
        direct = pairs_under(keys.where(F.col("n") <= few), plausible)
    # Of many copies of a text, each changed somewhere else, the original shares most keys with
    # the others, so it has the most company: items under all its keys.
    keys = keys.where(F.col("n") > few)
    company = saved(keys.groupBy("id").agg(F.sum("n").alias("company")))
    keys = saved(keys.drop("n").join(company, "id"))
    central = saved(keys.groupBy("key").agg(F.max_by(F.struct("id", "traits"), F.struct("company", "id")).alias("c"))
                    .select("key", F.col("c.id").alias("b"), F.col("c.traits").alias("others")))
    starred = keys.join(central, "key").where("id <> b")
    found = links(direct.union(starred.where(likely).select("id", "b")))
    labels = connected_components(found)

    known = saved(keys.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id")))
    mixed = saved(known.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low <> high").select("key"))
    known = saved(known.join(mixed, "key").select("key", "id", "component", "traits"))
    if refine:
        known = saved(known.drop("traits").join(saved(refine(known.select("id").distinct())), "id"))
    # Two items may meet under many keys; they are paired under the smallest one only.
    known = saved(known.join(saved(known.groupBy("id").agg(F.collect_set("key").alias("keys"))), "id"))
    right = known.select("key", F.col("id").alias("b"), F.col("component").alias("other"), F.col("traits").alias("others"), F.col("keys").alias("theirs"))
    pairs = known.join(right, "key").where("component < other").where(likely)
    more = links(pairs.where(F.col("key") == F.array_min(F.array_intersect("keys", "theirs"))).select(F.col("id").alias("a"), "b"))
    return labels if more.isEmpty() else merged_components(labels, more)
