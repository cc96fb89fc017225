"""Curated tables: where they live, how they are written and read back.

Curated output goes to a shared folder that every executor can reach. Its
root is the session setting ``orderlens.output.dir`` when present, else a
``orderlens`` folder under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "orderlens.output.dir"


def source_digest(data_dir: str) -> str:
    """A short stable name for a source folder, so outputs of different sources never overlap."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def output_root(spark: SparkSession) -> str:
    """Shared output folder for curated tables and exports, read from the session."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not checkpoint:
        raise RuntimeError(
            f"no shared output folder: set {OUTPUT_DIR_CONF} or spark.checkpoint.dir on the session"
        )
    return f"{checkpoint.rstrip('/')}/orderlens"


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write one curated table as Parquet, replacing any earlier copy; returns its location.

    The commit protocol publishes the files only when the job succeeds, and a
    rerun overwrites whatever an interrupted run left behind.
    """
    path = table_location(root, name)
    if partition_by:
        # Rows of a partition meet first; otherwise every task writes a file for every partition. Adaptive
        # execution splits large partitions over more tasks, so a month's tasks grow with its rows.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_curated(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan a curated table, optionally in a given column order; fails if it has not been built.

    Partition columns of a partitioned table come back in their written type
    (the partition value types are not inferred from directory names).
    """
    reader = spark.read.option("basePath", table_location(root, name))
    if columns is None:
        return reader.parquet(table_location(root, name))
    from orderlens import schemas

    known = {
        "orders": schemas.ORDERS,
        "order_items": schemas.ORDER_ITEMS,
        "customers": schemas.CUSTOMERS,
        "experiment": schemas.EXPERIMENT,
        "monthly_metrics": schemas.MONTHLY_METRICS,
    }
    if name in known:
        reader = reader.schema(known[name])
    return reader.parquet(table_location(root, name)).select(*columns)
