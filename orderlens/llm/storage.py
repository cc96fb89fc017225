"""Table reads and checkpoints shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder, stored as ``<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's own folder below ``spark.checkpoint.dir``, which the whole cluster shares.

    Only a local session without that setting gets a temporary folder; on a cluster it is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.split("[")[0] == "local":
                raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
            folder = tempfile.mkdtemp(prefix="orderlens-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def saved(frame: DataFrame) -> DataFrame:
    """The frame, computed once and kept in the shared folder, so that lost executors cost no recomputation.

    Its shuffle files go as soon as it is stored. Otherwise jobs of many steps would pile them up on the executors'
    disks until the driver happens to collect garbage.
    """
    spark = frame.sparkSession
    shared_folder(spark)
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        planned = frame.select("*")  # a frame takes the setting over when it is made
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_UP)
        else:
            spark.conf.set(_CLEAN_UP, before)
    return planned.checkpoint()


def new_copy(spark: SparkSession) -> str:
    """Path for a table of the current job in the shared folder; nothing is there yet."""
    return f"{shared_folder(spark)}/{uuid.uuid4()}.parquet"


def written(frame: DataFrame, path: str) -> DataFrame:
    """The frame stored as a Parquet table at ``path`` and read back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def discard_copy(spark: SparkSession, path: str) -> None:
    """Delete a table that the current job stored at a path from ``new_copy``."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


@F.arrow_udf(BinaryType())
def packed(texts: pa.Array) -> pa.Array:
    """Texts compressed for a shuffle, to less than half their size; null stays null."""
    codec = zstandard.ZstdCompressor(level=1)
    return pa.array([None if t is None else codec.compress(t.encode()) for t in texts.to_pylist()], pa.binary())


def unpacked(texts: pa.Array) -> pa.Array:
    """The texts that ``packed`` compressed."""
    codec = zstandard.ZstdDecompressor()
    return pa.array([None if t is None else codec.decompress(t).decode() for t in texts.to_pylist()], pa.string())
