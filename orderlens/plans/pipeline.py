"""The build: raw extracts to validated curated tables, metrics, dashboard artifacts and the KPI report.

Order of work:

1. Read every raw table with its declared schema; a missing purchase_orders
   file stops the build before anything runs.
2. Build order items, orders, customers and the cleaned experiment. The orders
   are stored once in the cluster's shared folder: every later step (customers,
   validation, writes, exports) reads that copy instead of recomputing the
   joins, and a lost executor does not send the build back to the raw files.
   The copy is removed at the end, also when the build fails.
3. Validate all curated tables. On any failure raise ``ValidationError``
   naming every failing table, column and rule; nothing is written.
4. Write the curated tables, monthly metrics, dashboard artifacts and the slim
   orders table into a new release folder, then publish the release. Until
   then, and if the build stops halfway, readers see the release before it.
5. Return the KPI summary computed from the written curated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import curate, funnel, metrics, quality
from orderlens.plans.context import OrderData
from orderlens.sources import export
from orderlens.sources.curated import read_curated, write_table
from orderlens.sources.releases import new_release, publish, stored


def build_curated_tables(
    spark: SparkSession,
    data_dir: str,
    out_root: str,
    start: str = curate.WINDOW_START,
    end: str = curate.WINDOW_END,
    fmt: str = "parquet",
) -> DataFrame:
    """Run the whole build and return the KPI summary (one row).

    ``releases.current_release(spark, out_root)`` is then the folder with the tables in ``curated``
    and the dashboard's files in ``web``.
    """
    d = OrderData(spark, data_dir, start, end, fmt)
    raw = d.raw  # purchase_orders is resolved first: a missing file fails here
    _ = raw.sellers  # read with its schema, used by nothing downstream
    # Orders are the expensive table (four joins over the facts); the others are one join,
    # one aggregate of the stored orders, and a filter, and are cheap to recompute.
    with stored(curate.build_orders(raw, d.order_items)) as orders:
        return _build(spark, d, orders, out_root)


def _build(spark: SparkSession, d: OrderData, orders: DataFrame, out_root: str) -> DataFrame:
    items, experiment = d.order_items, d.experiment
    customers = curate.build_customers(orders)
    report = quality.validation_report(orders, customers, experiment)
    failures = quality.failing_rules(report)
    if failures:
        lines = ", ".join(f"{t}.{c} {chk}: {n} rows" for t, c, chk, n in failures)
        raise quality.ValidationError(f"curated tables failed validation, nothing written: {lines}")

    window = curate.clip_to_window(orders, d.start, d.end)
    monthly = metrics.monthly_metrics(window)
    release = new_release(out_root)
    curated_dir = f"{release}/curated"
    for name, df, parts in [
        ("order_items", items, None),
        ("orders", orders, ["order_month"]),
        ("customers", customers, None),
        ("experiment", experiment, None),
        ("monthly_metrics", monthly, None),
    ]:
        write_table(df, curated_dir, name, partition_by=parts)

    # Orders are stored by purchase month, so window reads prune partitions.
    stored_orders = read_curated(spark, curated_dir, "orders", curate.ORDER_COLUMNS)
    stored_customers = read_curated(spark, curated_dir, "customers")
    stored_window = curate.clip_to_window(stored_orders, d.start, d.end)
    kpis = metrics.kpi_summary(stored_window, stored_customers)
    artifacts = export.dashboard_artifacts(
        kpis=kpis,
        outcomes=funnel.delivery_outcomes(stored_window),
        monthly=read_curated(spark, curated_dir, "monthly_metrics"),
        funnel=funnel.status_funnel(stored_orders),
        categories=metrics.category_breakdown(stored_window),
        states=metrics.state_breakdown(stored_window),
    )
    export.export_metrics_json(spark, artifacts, f"{release}/web")
    export.export_slim_orders(stored_window, f"{release}/web")
    publish(spark, release)
    return kpis
