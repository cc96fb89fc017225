"""Global ranks and cumulative counts without a single-task window.

A window ordered over all rows runs in one task. Instead, rows are first
reduced to distinct values with counts (partial aggregation handles hot
values: a value held by a third of all rows becomes one row). The distinct
values are then split into ordered buckets whose boundaries are approximate
quantiles collected to the driver (at most ``buckets`` numbers), running sums
are taken inside each bucket in parallel, and each bucket's offset comes from
a small running sum over the bucket totals. The result is exact; the
approximate boundaries only decide how the work is split.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_boundaries(values: DataFrame, value_col: str, buckets: int) -> list[float]:
    """Approximate quantile cut points of the distinct values (a bounded list)."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = values.agg(F.percentile_approx(F.col(value_col).cast("double"), probs, 10 * buckets).alias("b")).first()
    cuts = row["b"] if row is not None and row["b"] is not None else []
    return sorted({float(c) for c in cuts if c is not None})


def cumulative_counts(
    df: DataFrame,
    value_col: str,
    by: list[str] | None = None,
    extra: dict[str, Column] | None = None,
    buckets: int = 512,
) -> DataFrame:
    """Distinct values per group with their counts and cumulative counts.

    Returns ``by…, value, cnt, cum_before, cum, n`` plus any ``extra`` per-value
    aggregates, where ``cum`` counts rows of the group with a value ≤ v,
    ``cum_before`` those < v, and ``n`` is the group's row count. NULL values
    are left out.
    """
    by = list(by or [])
    extra = extra or {}
    rows = df.filter(F.col(value_col).isNotNull())
    counts = rows.groupBy(*by, F.col(value_col).alias("value")).agg(
        F.count(F.lit(1)).alias("cnt"), *[agg.alias(name) for name, agg in extra.items()]
    )
    cuts = _bucket_boundaries(counts, "value", buckets)
    if cuts:
        splits = [float("-inf")] + cuts + [float("inf")]
        bucketed = (
            Bucketizer(splits=splits, inputCol="_v", outputCol="_b", handleInvalid="keep")
            .transform(counts.withColumn("_v", F.col("value").cast("double")))
            .withColumn("bucket", F.col("_b").cast("int"))
            .drop("_v", "_b")
        )
    else:
        bucketed = counts.withColumn("bucket", F.lit(0))
    inside = Window.partitionBy(*by, "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = bucketed.withColumn("cum_in_bucket", F.sum("cnt").over(inside))
    totals = bucketed.groupBy(*by, "bucket").agg(F.sum("cnt").alias("bucket_total"))
    ordered = Window.partitionBy(*by).orderBy("bucket")
    offsets = totals.select(
        *by,
        "bucket",
        F.coalesce(
            F.sum("bucket_total").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
        F.sum("bucket_total").over(Window.partitionBy(*by)).alias("n"),
    )
    out = within.join(offsets, by + ["bucket"], "inner")
    return out.select(
        *by,
        "value",
        "cnt",
        *extra.keys(),
        (F.col("offset") + F.col("cum_in_bucket") - F.col("cnt")).alias("cum_before"),
        (F.col("offset") + F.col("cum_in_bucket")).alias("cum"),
        "n",
    )
