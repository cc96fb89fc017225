"""Whole builds that become visible at once.

Every build writes into a release folder of its own below ``<root>/releases``. Publishing it creates
one empty file in ``<root>/published`` whose name holds a running number and the release; readers take
the highest. So a reader sees all tables of one build or all of the next, a build that stops halfway
changes nothing, and older releases stay readable until whoever runs the builds removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    """The file system of a path, and the path as that file system takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _published(spark: SparkSession, root: str) -> list[str]:
    """Names of all published markers, oldest first."""
    files, folder = _located(spark, f"{root.rstrip('/')}/published")
    if not files.exists(folder):
        return []
    return sorted(status.getPath().getName() for status in files.listStatus(folder))


def new_release(root: str) -> str:
    """A folder for one build; nobody reads it before it is published."""
    return f"{root.rstrip('/')}/releases/{uuid.uuid4().hex}"


def publish(spark: SparkSession, release: str) -> None:
    """Make a finished release the current one of its root."""
    root, _, name = release.rpartition("/releases/")
    before = _published(spark, root)
    number = int(before[-1].split("-")[0]) + 1 if before else 1
    files, marker = _located(spark, f"{root}/published/{number:012d}-{name}")
    files.create(marker, False).close()


def current_release(spark: SparkSession, root: str) -> str:
    """The folder of the latest published release; fails if there is none."""
    published = _published(spark, root)
    if not published:
        raise FileNotFoundError(f"nothing has been published below {root}")
    return f"{root.rstrip('/')}/releases/{published[-1].split('-')[1]}"


def scratch_root(spark: SparkSession) -> str:
    """The folder for intermediate results that the whole cluster shares."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder.rstrip("/")


@contextmanager
def stored(df: DataFrame) -> Iterator[DataFrame]:
    """The frame, computed once into the cluster's shared folder; the copy is removed at the end of the block.

    What is derived from it must have been written by then. A lost executor sends no reader back to the
    sources, and readers scan only the columns that they need.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/stored-{uuid.uuid4().hex}"
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        files, place = _located(spark, path)
        files.delete(place, True)
