"""What differs between two builds of the curated orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.curated import read_curated, write_table

# Doubles this close, relative to the larger one, are equal: sums may be taken in another order.
TOLERANCE = 1e-9


def _same(before: Column, after: Column, dtype: str) -> Column:
    same = before.eqNullSafe(after)
    if dtype != "double":
        return same
    close = F.abs(before - after) <= F.lit(TOLERANCE) * F.greatest(F.abs(before), F.abs(after))
    return same | F.coalesce(close, F.lit(False))


def compare_orders(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per order of either build: whether it was added, removed, changed or left unchanged.

    Both builds have the same columns and one row per order_id. ``before`` and ``after`` hold the whole rows of
    orders that are not unchanged. An order counts for its month in the later build, or the earlier one if removed.
    """
    columns = [(name, dtype) for name, dtype in before.dtypes if name != "order_id"]
    whole = lambda build, name: build.select("order_id", F.struct(*build.columns).alias(name))
    joined = whole(before, "before").join(whole(after, "after"), "order_id", "full")
    same = F.lit(True)
    for name, dtype in columns:
        same = same & _same(F.col(f"before.{name}"), F.col(f"after.{name}"), dtype)
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(same, "unchanged").otherwise("changed")
    differs = F.col("change") != "unchanged"
    return joined.withColumn("change", change).select(
        "order_id", F.coalesce("after.order_month", "before.order_month").alias("order_month"), "change",
        F.col("before.payment_value").alias("value_before"), F.col("after.payment_value").alias("value_after"),
        F.when(differs, F.col("before")).alias("before"), F.when(differs, F.col("after")).alias("after"),
    )


def build_differences(before: DataFrame, after: DataFrame, out_root: str) -> DataFrame:
    """Store what ``compare_orders`` finds as the table ``order_changes`` and sum it up by purchase month.

    The table is partitioned by kind of change, so the added, removed and changed orders can be read alone.
    """
    write_table(compare_orders(before, after), out_root, "order_changes", ["change"])
    stored = read_curated(before.sparkSession, out_root, "order_changes")
    kinds = [F.count_if(F.col("change") == kind).alias(kind) for kind in ("added", "removed", "changed", "unchanged")]
    values = [F.coalesce(F.sum(f"value_{build}"), F.lit(0.0)).alias(f"gmv_{build}") for build in ("before", "after")]
    return stored.groupBy("order_month").agg(*kinds, *values)
