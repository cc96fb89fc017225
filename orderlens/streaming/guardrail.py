"""Weekly on-time guardrail kept current while orders arrive as a stream.

The weekly counts are a streaming aggregation: its state holds one row per
week, so it needs no watermark and no row is too late to count. Every
micro-batch replaces the weekly table under ``state_root``. The checkpoint
there remembers the files read and the state, so a stopped stream goes on
where it was, and a repeated micro-batch writes the same table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.numeric import days_between, safe_div
from orderlens.sources.curated import source_digest
from orderlens.streaming.monthly import landed_or_none, stream_pattern

WEEKLY_ON_TIME = (
    "week date, deliveries bigint, late bigint, on_time_rate double, avg_buffer_days double, alert boolean"
)


def weekly_on_time(orders: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Per week (its Monday) of delivery: deliveries, late ones, on-time rate, mean days to spare, alert.

    Only orders with status 'delivered' and a delivery time count. Delivery exactly at the promised time,
    or without one, is not late. ``alert`` marks weeks with an on-time rate below ``threshold``. Works on
    a table and on a stream.
    """
    delivered, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    day = delivered.cast("date")
    weeks = (
        orders.filter((F.col("order_status") == "delivered") & delivered.isNotNull())
        .groupBy(F.date_sub(day, F.weekday(day)).alias("week"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(delivered > promised).alias("late"),
            F.avg(days_between(promised, delivered)).alias("avg_buffer_days"),
        )
    )
    rate = safe_div(F.col("deliveries") - F.col("late"), F.col("deliveries"))
    return weeks.select(
        "week", "deliveries", "late", rate.alias("on_time_rate"), "avg_buffer_days", (rate < threshold).alias("alert")
    )


def on_time_guardrail_stream(
    spark: SparkSession, data_dir: str, state_root: str, threshold: float = 0.9
) -> DataFrame:
    """Consume all orders that have arrived, then return the up-to-date weekly table."""
    weekly = f"{state_root.rstrip('/')}/weekly"

    def replace(weeks: DataFrame, batch_id: int) -> None:
        weeks.coalesce(1).write.mode("overwrite").parquet(weekly)  # one row per week

    orders = spark.readStream.schema(schemas.RAW_SCHEMAS["purchase_orders"]).parquet(
        stream_pattern(data_dir, "purchase_orders")
    )
    (
        weekly_on_time(orders, threshold)
        .writeStream.outputMode("complete").foreachBatch(replace)
        .option("checkpointLocation", f"{state_root.rstrip('/')}/checkpoint")
        .trigger(availableNow=True).start().awaitTermination()
    )
    found = landed_or_none(lambda: spark.read.schema(WEEKLY_ON_TIME).parquet(weekly))
    return spark.createDataFrame([], WEEKLY_ON_TIME) if found is None else found


def guardrail_root_for(output_root: str, data_dir: str) -> str:
    """A state folder of its own for each source folder."""
    return f"{output_root.rstrip('/')}/guardrail/{source_digest(data_dir)}"
