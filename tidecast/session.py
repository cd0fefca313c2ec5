"""Session settings the library relies on.

All timestamps are zone-less (``timestamp_ntz``). Spark's interval arithmetic on
such values still consults the session time zone, so every job pins it to UTC.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so timestamp arithmetic is zone-free."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@lru_cache(maxsize=1)
def _own_folder() -> str:
    return tempfile.mkdtemp(prefix="tidecast-")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write below it. On a
    cluster the setting must be there, since executors share no local folders.
    A session that runs in one process and has none gets a temporary folder for
    staged tables; its settings stay as they are.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        return _own_folder()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before "
            "running iterative or staged jobs"
        )
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the checkpoint root for one staged table."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def build_session(app_name: str = "tidecast", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Session with the settings the library is tuned for.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions; Arrow carries the batches of the grouped numeric kernels.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        b = b.config("spark.driver.memory", driver_memory)
    return b.getOrCreate()


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark deletes the shuffle files of a query as soon as the query ends."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stage(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result that several later steps reuse.

    With a checkpoint folder configured the result is written there as a
    compressed table, which also cuts its lineage: it is computed once, later
    steps read only the columns they need, and a lost executor never forces a
    recompute from raw input. Without one it is persisted in executor memory
    and disk, recomputable from its lineage if an executor is lost.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        path = scratch_path(spark, "staged")
        with brief_shuffles(spark):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
