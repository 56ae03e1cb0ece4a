"""Where jobs write the tables they produce besides their result."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir

# Session setting naming the folder under which jobs write their tables.
OUTPUT_SETTING = "ledgerline.output.dir"


def output_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job`, under `ledgerline.output.dir`.

    Without that setting the session's checkpoint folder is used, which a
    cluster shares among its executors.
    """
    root = spark.conf.get(OUTPUT_SETTING, None) or os.path.join(ensure_checkpoint_dir(spark), "outputs")
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, on whatever file system its URI names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def file_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders whose path matches a glob pattern, on whatever file system its URI names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def write_by(df: DataFrame, path: str, column: str, derive: Callable[[DataFrame], DataFrame] = lambda dealt: dealt) -> None:
    """Store df at `path` with a folder for each value of `column`, in files whose number follows their size.

    Rows are dealt by value first; small parts then share a task and large ones
    are split, so a value has one file unless it is large. Columns that `derive`
    adds from a row's others are made only then, and so do not move.
    """
    derive(df.hint("rebalance", F.col(column))).write.mode("overwrite").option("compression", "zstd").partitionBy(column).parquet(path)
