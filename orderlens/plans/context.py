"""Lazily built curated tables for one folder of raw extracts.

``OrderData`` wires the curation operators together once so that every job
states only its own logic. Nothing is computed until a job's result is
consumed.

By default every query reads the files anew and plans its own joins, so it
scans only the columns and rows it needs and sees files that have changed.
With ``orderlens.cache.curated=true`` on the session, ``OrderData.shared``
returns one instance per (session, folder, window) whose curated tables are
persisted (memory, spilling to disk): worthwhile for many queries over a small
folder that does not change. Call ``OrderData.release`` after the files change.
"""

from __future__ import annotations

from functools import cached_property
from threading import Lock

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import curate, experiment, metrics, product
from orderlens.sources.raw import RawTables, read_experiment, read_raw_tables

# Session setting: "true" keeps the curated tables of a folder for all queries of the session.
CACHE_CONF = "orderlens.cache.curated"


class OrderData:
    """Raw extracts of one data folder and the curated tables derived from them."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        start: str = curate.WINDOW_START,
        end: str = curate.WINDOW_END,
        fmt: str = "parquet",
        persist: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.start = start
        self.end = end
        self.fmt = fmt
        self.persist = persist
        self._persisted: list[DataFrame] = []

    _shared: dict[tuple, "OrderData"] = {}
    _lock = Lock()

    @classmethod
    def shared(
        cls,
        spark: SparkSession,
        data_dir: str,
        start: str = curate.WINDOW_START,
        end: str = curate.WINDOW_END,
        fmt: str = "parquet",
    ) -> "OrderData":
        """A new instance for this folder and window, or the session's persisted one where caching is on."""
        if spark.conf.get(CACHE_CONF, "false").lower() != "true":
            return cls(spark, data_dir, start, end, fmt)
        key = (id(spark), spark.sparkContext.applicationId, data_dir.rstrip("/"), start, end, fmt)
        with cls._lock:
            if key not in cls._shared:
                cls._shared[key] = cls(spark, data_dir, start, end, fmt, persist=True)
            return cls._shared[key]

    @classmethod
    def release(cls, spark: SparkSession | None = None) -> None:
        """Unpersist and forget shared instances (of one session, or all)."""
        with cls._lock:
            for key in list(cls._shared):
                inst = cls._shared[key]
                if spark is None or inst.spark is spark:
                    for df in inst._persisted:
                        df.unpersist()
                    del cls._shared[key]

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.persist:
            return df
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(kept)
        return kept

    @cached_property
    def raw(self) -> RawTables:
        return read_raw_tables(self.spark, self.data_dir, self.fmt)

    @cached_property
    def order_items(self) -> DataFrame:
        r = self.raw
        return self._keep(curate.build_order_items(r.order_lines, r.products, r.category_names))

    @cached_property
    def orders(self) -> DataFrame:
        return self._keep(curate.build_orders(self.raw, self.order_items))

    @cached_property
    def customers(self) -> DataFrame:
        return self._keep(curate.build_customers(self.orders))

    @cached_property
    def window_orders(self) -> DataFrame:
        return curate.clip_to_window(self.orders, self.start, self.end)

    @cached_property
    def delivered_orders(self) -> DataFrame:
        """All delivered orders, not windowed."""
        return self.orders.filter(F.col("is_delivered"))

    @cached_property
    def known_lateness(self) -> DataFrame:
        """Window orders that were delivered and whose lateness is known."""
        return self.window_orders.filter(F.col("is_delivered") & F.col("is_late").isNotNull())

    @cached_property
    def rated(self) -> DataFrame:
        """Delivered window orders with known lateness, a delivery time and a review score."""
        return self.known_lateness.filter(F.col("review_score").isNotNull() & F.col("delivery_days").isNotNull())

    @cached_property
    def monthly(self) -> DataFrame:
        """Monthly metrics of the window (feeds the month-level diagnostics)."""
        return self._keep(metrics.monthly_metrics(self.window_orders))

    @cached_property
    def sellers(self) -> DataFrame:
        """Seller scorecard over all lines (feeds the seller-quality baselines)."""
        return self._keep(product.seller_scorecard(self.order_items, self.orders))

    @cached_property
    def arm_counts(self) -> DataFrame:
        """Per-outcome arm sizes and successes of the cleaned experiment."""
        return self._keep(experiment.arm_counts(self.experiment))

    @cached_property
    def units(self) -> DataFrame:
        return read_experiment(self.spark, self.data_dir, self.fmt)

    @cached_property
    def experiment(self) -> DataFrame:
        return self._keep(curate.clean_experiment(self.units))
