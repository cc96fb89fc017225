"""Monthly metrics kept current while the raw tables arrive as streams.

Rows of any raw table may arrive late and out of order, and no row is ever
dropped for lateness, so there is no watermark to bound join state. The five
raw streams are read with their declared schemas and unioned into one stream
(each row carries its table's columns in a struct of its own), so one
checkpoint tracks every source and each micro-batch covers whatever arrived
on any of them. A micro-batch lands its rows in bronze copies of the raw
tables and then recomputes the monthly metrics of just the months it touches
from the bronze data, overwriting those month partitions of the result table:

* Exactly once: the stream checkpoints record which files were consumed; a
  batch replayed after a stop overwrites its own bronze folders
  (``batch=<id>``), so rows are neither lost nor counted twice.
* Correct under lateness: a month is always recomputed from everything that
  has arrived for it, so a late line, payment, review or buyer row corrects
  its month the next time that month is touched.
* Bounded work per batch: every bronze table is partitioned by the purchase
  month of the row's order. Lines, payments, reviews and buyers learn that month
  from the stream's state, which holds one date for each key in groups of keys.
  A micro-batch opens only the groups that its keys belong to and never reads
  landed orders to find a month.
  A row that comes before its order waits in the state and is filed under its
  month when the order arrives. A recompute reads only the touched months.

The state is partitioned by key and never expires. For histories that outgrow the
executors' memory, set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider before the first run.

Product and category lookups are read as batch tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orderlens import schemas
from orderlens.functions.numeric import month_start
from orderlens.operators import curate, metrics
from orderlens.sources.curated import source_digest
from orderlens.sources.raw import RawTables, read_table

STREAMED = ["purchase_orders", "buyers", "order_lines", "order_payments", "order_reviews"]

# Rows travel through the state as JSON, with all digits of their timestamps.
_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_FILED = "table_name string, order_month date, payload string"
_STATE = "keys array<string>, months array<date>, waiting_tables array<string>, waiting_keys array<string>, waiting_payloads array<string>"
# Keys share the state in so many groups: a call handles a group's rows together, and a small batch rewrites few groups.
KEY_GROUPS = 256


def _file_rows(group: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Give the rows of a group of keys the purchase months of their orders, or let them wait for them."""
    keys, months, *waiting = state.get if state.exists else ([], [], [], [], [])
    known = dict(zip(keys, months))
    held = pd.DataFrame(dict(zip(("table_name", "key", "payload"), waiting)), dtype=object)
    rows = pd.concat([held, *parts], ignore_index=True)
    dated = rows[rows["order_month"].notna()]
    known.update(zip(dated["key"], dated["order_month"]))
    rows = rows[rows["payload"].notna()]
    rows = rows.assign(order_month=[known.get(key) for key in rows["key"]])
    found = rows["order_month"].notna()
    if found.any():
        yield rows.loc[found, ["table_name", "order_month", "payload"]]
    rest = rows[~found]
    state.update((list(known), list(known.values()), *(rest[c].tolist() for c in ("table_name", "key", "payload"))))


def stream_pattern(data_dir: str, name: str) -> str:
    """Source path of one raw stream: the table's file or folder, written as a glob so both work."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def landed_or_none(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` finds, or None where its folder does not exist yet; any other failure is raised."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class MonthlyMetricsStream:
    """Bronze copies, checkpoints and the month-partitioned result under ``state_root``."""

    def __init__(self, spark: SparkSession, data_dir: str, state_root: str,
                 start: str = curate.WINDOW_START, end: str = curate.WINDOW_END):
        self.spark = spark
        self.data_dir = data_dir
        self.root = state_root.rstrip("/")
        self.start = start
        self.end = end

    def bronze_path(self, name: str) -> str:
        return f"{self.root}/bronze/table_name={name}"

    @property
    def result_path(self) -> str:
        return f"{self.root}/monthly_metrics"

    def _bronze(self, name: str) -> DataFrame | None:
        """The landed rows of one table, with its partition columns batch and order_month."""
        path = self.bronze_path(name)
        fields = [T.StructField(name, schemas.RAW_SCHEMAS[name]), T.StructField("batch", T.LongType()), T.StructField("order_month", T.DateType())]
        return landed_or_none(lambda: self.spark.read.schema(T.StructType(fields)).option("basePath", path).parquet(path))

    def _empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], schemas.RAW_SCHEMAS[name])

    def _table(self, name: str, months: list | None = None) -> DataFrame:
        """Rows of one table whose orders were purchased in ``months`` (by default in any), in its raw schema."""
        df = self._bronze(name)
        if df is None:
            return self._empty(name)
        return (df if months is None else df.where(F.col("order_month").isin(months))).select(f"{name}.*")

    def _recompute(self, months: list) -> None:
        # Partition pruning: only the touched months of each landed table are read.
        raw = RawTables(
            **{name: self._table(name, months) for name in STREAMED},
            products=read_table(self.spark, self.data_dir, "products"),
            sellers=self._empty("sellers"),
            category_names=read_table(self.spark, self.data_dir, "category_names"),
            state_names=self._empty("state_names"),
        )
        window = curate.clip_to_window(curate.build_orders(raw), self.start, self.end)
        monthly = metrics.monthly_metrics(window)
        (
            monthly.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("order_month")
            .parquet(self.result_path)
        )

    def _filed_stream(self) -> DataFrame:
        """All rows that have found their order, with its purchase month."""
        parts = []
        for name in STREAMED:
            source = self.spark.readStream.schema(schemas.RAW_SCHEMAS[name]).parquet(stream_pattern(self.data_dir, name))
            month = month_start("order_purchase_timestamp") if name == "purchase_orders" else F.lit(None).cast("date")
            row = F.to_json(F.struct(*source.columns), _JSON)
            keys = [F.struct(F.col("customer_id" if name == "buyers" else "order_id").alias("key"), row.alias("payload"))]
            if name == "purchase_orders":  # buyers know their order by the customer id alone
                keys.append(F.struct(F.col("customer_id").alias("key"), F.lit(None).cast("string").alias("payload")))
            parts.append(source.select(F.lit(name).alias("table_name"), month.alias("order_month"), F.explode(F.array(*keys)).alias("k")))
        rows = reduce(DataFrame.unionByName, parts).select("k.key", "table_name", "order_month", "k.payload")
        rows = rows.withColumn("key_group", F.pmod(F.xxhash64("key"), F.lit(KEY_GROUPS)))
        return rows.groupBy("key_group").applyInPandasWithState(_file_rows, _FILED, _STATE, "append", GroupStateTimeout.NoTimeout)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # Ranges give few files a month, and several tasks to a large month.
        rows = batch.repartitionByRange("table_name", "order_month", F.xxhash64("payload"))
        own = [F.when(F.col("table_name") == name, F.from_json("payload", schemas.RAW_SCHEMAS[name], _JSON)).alias(name) for name in STREAMED]
        (
            rows.select(*own, "table_name", F.lit(batch_id).alias("batch"), "order_month")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("table_name", "batch", "order_month").parquet(f"{self.root}/bronze")
        )
        months = [r["order_month"] for r in batch.select("order_month").distinct().collect()]  # at most one per calendar month
        batch.unpersist()
        if months:
            self._recompute(months)

    def run_available(self) -> None:
        """Consume everything that has arrived on every stream, then stop (restartable)."""
        query = (
            self._filed_stream()
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", f"{self.root}/checkpoints/raw")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def result(self) -> DataFrame:
        """The current monthly result table, in the batch table's column order."""
        schema = T.StructType([*schemas.MONTHLY_METRICS.fields[1:], schemas.MONTHLY_METRICS.fields[0]])
        df = landed_or_none(lambda: self.spark.read.schema(schema).parquet(self.result_path))
        if df is None:
            return self.spark.createDataFrame([], schemas.MONTHLY_METRICS)
        return df.select(
            F.col("order_month").cast("date").alias("order_month"),
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.MONTHLY_METRICS.fields[1:]],
        )


# Version of the state layout (checkpoints, bronze folders, result); a new layout starts afresh.
STATE_LAYOUT = "v6"


def state_root_for(output_root: str, data_dir: str) -> str:
    """A state folder of its own for each source folder and state layout, so they never share checkpoints."""
    return f"{output_root.rstrip('/')}/stream/{STATE_LAYOUT}/{source_digest(data_dir)}"


def monthly_metrics_stream(spark: SparkSession, data_dir: str, state_root: str) -> DataFrame:
    """Run the streams over everything available and return the up-to-date monthly metrics."""
    job = MonthlyMetricsStream(spark, data_dir, state_root)
    job.run_available()
    return job.result()
