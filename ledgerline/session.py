"""Session settings the jobs rely on, and lineage cutting."""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

# Settings for a local session: UTC wall clock, AQE (runtime join choice,
# partition coalescing and skew splitting), Spark UI off.
LOCAL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "ledgerline", memory: str = "8g"
) -> SparkSession:
    """A local session configured as the jobs expect (for tests and single machines).

    In local mode the driver's heap holds every executor thread's memory, so
    it is sized explicitly rather than left at the 1 GB default.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config("spark.driver.memory", memory)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in LOCAL_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (`spark.checkpoint.dir`).

    A cluster must name a shared folder. Only a local session without one gets
    a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="ledgerline-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


# Folders of the tables stored since the innermost `passing_tables` began.
_stored: ContextVar[list[str] | None] = ContextVar("stored_tables", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what `materialize` stores inside this block when the block ends.

    For jobs whose results are stored elsewhere by then: DataFrames that still
    read such a table cannot be used afterwards.
    """
    folders: list[str] = []
    outer = _stored.set(folders)
    try:
        yield
    finally:
        _stored.reset(outer)
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, passing: bool = True) -> DataFrame:
    """Write df as a Parquet table in the checkpoint folder and read it back, cutting its lineage.

    Used where a result feeds several later stages, or where positions assigned
    inside tasks must not change if a lost executor forces a recomputation.
    One pass writes the table; the read-back scan is columnar, so later stages
    prune columns and push filters into it. Inside `passing_tables` the table is
    deleted at the end, unless `passing` is False.
    """
    spark = df.sparkSession
    folder = os.path.join(ensure_checkpoint_dir(spark), "tables", uuid.uuid4().hex)
    if passing and (folders := _stored.get()) is not None:
        folders.append(folder)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(folder)
    return spark.read.parquet(folder)


# Rows that one task sorts or groups, about. Its memory follows them.
ROWS_PER_TASK = 500_000


def deal_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal the `rows` rows of df out by `keys` to so many tasks that each gets about ROWS_PER_TASK at most.

    Where the session's number of shuffle partitions is enough for that, df stays as it is.
    """
    tasks = math.ceil(rows / ROWS_PER_TASK)
    return df.repartition(tasks, *keys) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def run_together(steps: Sequence[Callable[[], None]]) -> None:
    """Run independent steps side by side, so that the small jobs of one fill cores that another leaves idle.

    What several steps use has to be stored before. If a step fails, so does this call, once all have ended.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        for running in [pool.submit(copy_context().run, step) for step in steps]:
            running.result()
