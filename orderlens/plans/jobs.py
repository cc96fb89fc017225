"""One job per query: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder of raw extracts (``purchase_orders.parquet`` and the
rest). Jobs read the whole tables, build the curated tables lazily (shared and
persisted within a session, see ``OrderData.shared``) and apply one operator
with its default parameters. Jobs whose purpose is to publish a
table write it to the shared output folder (``sources.curated.output_root``)
and return the table as read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators import (
    alerts,
    complaints,
    curate,
    diagnose,
    experiment,
    explore,
    funnel,
    inference,
    metrics,
    product,
    promises,
    quality,
    quantiles,
    reorder,
    retention,
    review_model,
    rollups,
    timelines,
)
from orderlens.plans import pipeline, readouts
from orderlens.sources import export
from orderlens.streaming import guardrail
from orderlens.streaming import monthly as monthly_stream
from orderlens.plans.context import OrderData
from orderlens.sources.curated import output_root, read_curated, source_digest, write_table


def _out(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Output folder of one kind (curated, web, build) for one source folder."""
    return f"{output_root(spark)}/{kind}/{source_digest(data_dir)}"


def _publish(
    spark: SparkSession, data_dir: str, df: DataFrame, name: str, partition_by: list[str] | None = None
) -> DataFrame:
    folder = _out(spark, data_dir, "curated")
    write_table(df, folder, name, partition_by)
    return read_curated(spark, folder, name, df.columns)


# Curation ------------------------------------------------------------------


def product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    r = OrderData.shared(spark, data_dir).raw
    return curate.product_category(r.products, r.category_names)


def build_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, data_dir, OrderData.shared(spark, data_dir).order_items, "order_items")


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.order_item_totals(OrderData.shared(spark, data_dir).raw.order_lines)


def dominant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.dominant_category(OrderData.shared(spark, data_dir).order_items)


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.order_payment_summary(OrderData.shared(spark, data_dir).raw.order_payments)


def order_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.order_review_scores(OrderData.shared(spark, data_dir).raw.order_reviews)


def delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.delivery_features(OrderData.shared(spark, data_dir).raw.purchase_orders)


def build_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, data_dir, OrderData.shared(spark, data_dir).orders, "orders", ["order_month"])


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, data_dir, OrderData.shared(spark, data_dir).customers, "customers")


def clean_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, data_dir, OrderData.shared(spark, data_dir).experiment, "experiment")


def orders_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return OrderData.shared(spark, data_dir).window_orders.select(
        "order_id", "order_purchase_timestamp", "order_status", "payment_value", "customer_unique_id"
    )


def label_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    d = OrderData.shared(spark, data_dir)
    return curate.label_dimensions(d.orders, d.raw.state_names)


# Business metrics ----------------------------------------------------------


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = OrderData.shared(spark, data_dir)
    return metrics.kpi_summary(d.window_orders, d.customers)


def monthly_metrics_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly metrics of the window, not written anywhere."""
    return OrderData.shared(spark, data_dir).monthly


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(spark, data_dir, monthly_metrics_frame(spark, data_dir), "monthly_metrics")


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.category_breakdown(OrderData.shared(spark, data_dir).window_orders)


def state_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.state_breakdown(OrderData.shared(spark, data_dir).window_orders)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.payment_mix(OrderData.shared(spark, data_dir).window_orders)


def installment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.installment_distribution(OrderData.shared(spark, data_dir).window_orders)


def review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.review_distribution(OrderData.shared(spark, data_dir).window_orders)


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.value_histogram(OrderData.shared(spark, data_dir).orders)


# Funnels and fulfilment ----------------------------------------------------


def status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.status_funnel(OrderData.shared(spark, data_dir).orders)


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.delivery_outcomes(OrderData.shared(spark, data_dir).window_orders)


def non_delivered_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.non_delivered_breakdown(OrderData.shared(spark, data_dir).orders)


def delivery_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.delivery_funnel(OrderData.shared(spark, data_dir).orders)


def delivery_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.delivery_time_stats(OrderData.shared(spark, data_dir).orders)


def late_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.late_rate_by_state(OrderData.shared(spark, data_dir).orders)


def late_rate_by_freight_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.late_rate_by_freight_quantile(OrderData.shared(spark, data_dir).orders)


def worst_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.worst_months(monthly_metrics_frame(spark, data_dir))


# Product baselines and sellers ----------------------------------------------


def baseline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return product.baseline_scorecard(kpi_summary(spark, data_dir))


def delivery_promise_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return product.delivery_promise_baseline(OrderData.shared(spark, data_dir).known_lateness)


def _sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return OrderData.shared(spark, data_dir).sellers


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sellers(spark, data_dir)


def high_rated_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return product.high_rated_share(_sellers(spark, data_dir))


def gmv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return product.gmv_concentration(_sellers(spark, data_dir))


def gmv_by_rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return product.gmv_by_rating_band(_sellers(spark, data_dir))


# Metric-drop investigation -------------------------------------------------


def metric_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.metric_drop(monthly_metrics_frame(spark, data_dir))


def incident_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.incident_volume_check(monthly_metrics_frame(spark, data_dir))


def driver_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.driver_gap(OrderData.shared(spark, data_dir).rated)


def segment_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.segment_delta(OrderData.shared(spark, data_dir).rated)


def driver_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnose.driver_correlation(monthly_metrics_frame(spark, data_dir))


def excess_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    d = OrderData.shared(spark, data_dir)
    return diagnose.excess_impact(d.known_lateness, d.rated)


def segment_delta_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = OrderData.shared(spark, data_dir).rated
    return diagnose.segment_delta(rated, dim="payment_type", min_n=200, delta_digits=2)


def segment_delta_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = OrderData.shared(spark, data_dir).rated
    return diagnose.segment_delta(rated, dim="category", min_n=200, delta_digits=2)


def metric_drop_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    return readouts.metric_drop_readout(OrderData.shared(spark, data_dir))


# Experiment ------------------------------------------------------------------


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return OrderData.shared(spark, data_dir).arm_counts


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.sample_ratio_check(OrderData.shared(spark, data_dir).experiment)


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.arm_summary(OrderData.shared(spark, data_dir).experiment)


def two_proportion_ztest(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.two_proportion_ztest(_counts(spark, data_dir))


def wilson_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.wilson_interval(_counts(spark, data_dir))


def proportion_diff_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.proportion_diff_interval(_counts(spark, data_dir))


def bootstrap_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.bootstrap_diff(_counts(spark, data_dir))


def bootstrap_diff_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.bootstrap_diff_histogram(_counts(spark, data_dir))


def achieved_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.achieved_power(_counts(spark, data_dir))


def minimum_detectable_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.minimum_detectable_effect(_counts(spark, data_dir))


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.rounds_rank_test(OrderData.shared(spark, data_dir).experiment)


def rounds_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.rounds_histogram(OrderData.shared(spark, data_dir).experiment)


def review_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = OrderData.shared(spark, data_dir).rated
    return experiment.mann_whitney(rated, "is_late", "review_score", True, False)


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.experiment_readout(OrderData.shared(spark, data_dir).experiment)


# Inference -------------------------------------------------------------------


def mean_t_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.mean_t_interval(OrderData.shared(spark, data_dir).rated)


def bootstrap_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.bootstrap_mean(OrderData.shared(spark, data_dir).rated)


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.welch_ttest(OrderData.shared(spark, data_dir).rated)


def cohens_d(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.cohens_d(OrderData.shared(spark, data_dir).rated)


def group_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.group_distribution(OrderData.shared(spark, data_dir).rated)


def bayes_update(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.bayes_update(OrderData.shared(spark, data_dir).rated)


def fit_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.fit_distributions(OrderData.shared(spark, data_dir).rated)


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.ks_statistic(OrderData.shared(spark, data_dir).rated)


def tail_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.tail_quantiles(OrderData.shared(spark, data_dir).rated)


def daily_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.daily_dispersion(OrderData.shared(spark, data_dir).window_orders)


def daily_orders_vs_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.daily_orders_vs_poisson(OrderData.shared(spark, data_dir).window_orders)


def observed_vs_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.observed_vs_fitted(OrderData.shared(spark, data_dir).rated)


def empirical_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.empirical_power(OrderData.shared(spark, data_dir).rated)


def simpson_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.simpson_comparison(OrderData.shared(spark, data_dir).rated)


def regression_to_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.regression_to_mean(OrderData.shared(spark, data_dir).window_orders)


# Retention -------------------------------------------------------------------


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    d = OrderData.shared(spark, data_dir)
    return retention.cohort_retention(d.orders, d.customers)


def retention_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.retention_triangle(cohort_retention(spark, data_dir))


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.retention_summary(retention_triangle(spark, data_dir))


def order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.order_frequency(OrderData.shared(spark, data_dir).customers)


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.new_vs_returning(OrderData.shared(spark, data_dir).window_orders)


def time_to_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.time_to_second_order(OrderData.shared(spark, data_dir).orders)


def repeat_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.repeat_rate_by_state(OrderData.shared(spark, data_dir).customers)


def repeat_rate_by_first_category(spark: SparkSession, data_dir: str) -> DataFrame:
    d = OrderData.shared(spark, data_dir)
    return retention.repeat_rate_by_first_category(d.orders, d.customers)


def realized_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.realized_ltv(OrderData.shared(spark, data_dir).customers)


def second_order_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.second_order_gap_histogram(OrderData.shared(spark, data_dir).orders)


def repeat_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.repeat_gap_histogram(OrderData.shared(spark, data_dir).orders)


def repeat_within_days(spark: SparkSession, data_dir: str) -> DataFrame:
    d = OrderData.shared(spark, data_dir)
    return retention.repeat_within_days(d.orders, d.customers)


def repeat_rate_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.repeat_rate_by_cohort(OrderData.shared(spark, data_dir).customers)


def trailing_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.trailing_active_buyers(OrderData.shared(spark, data_dir).window_orders)


# Data quality ------------------------------------------------------------------


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_orders(OrderData.shared(spark, data_dir).orders)


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_customers(OrderData.shared(spark, data_dir).customers)


def validate_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_experiment(OrderData.shared(spark, data_dir).experiment)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    d = OrderData.shared(spark, data_dir)
    return quality.validation_report(d.orders, d.customers, d.experiment)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_profile(OrderData.shared(spark, data_dir).orders)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(OrderData.shared(spark, data_dir).orders)


def sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    d = OrderData.shared(spark, data_dir)
    return quality.sanity_checks(d.orders, d.customers)


# Interactive slicing ---------------------------------------------------------


def _slim(spark: SparkSession, data_dir: str) -> DataFrame:
    return OrderData.shared(spark, data_dir).window_orders.select(*schemas.SLIM_COLUMNS)


def state_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.state_options(_slim(spark, data_dir))


def category_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.category_options(_slim(spark, data_dir))


def slice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.slice_summary(_slim(spark, data_dir))


def slice_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.slice_breakdown(_slim(spark, data_dir))


def slice_summary_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slice figures of the busiest state and category together."""
    slim = _slim(spark, data_dir)
    state, category = explore.busiest_slice(slim)
    chosen = [F.lit(state).cast("string").alias("customer_state"), F.lit(category).cast("string").alias("category")]
    return explore.slice_summary(slim, state, category).select(*chosen, "*")


def slice_breakdown_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The states that order the busiest category most."""
    slim = _slim(spark, data_dir)
    return explore.slice_breakdown(slim, category=explore.busiest_slice(slim)[1])


MONTHLY_SLICE_SQL = """
SELECT order_month, count(*) AS orders, sum(payment_value) AS gmv, avg(review_score) AS avg_review,
       avg(delivery_days) AS avg_delivery_days, avg(CAST(is_late AS double)) AS late_rate
FROM orders WHERE customer_state = :state AND category = :category GROUP BY order_month
"""


def query_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the busiest state and category moved by month, asked in SQL with bound values."""
    slim = _slim(spark, data_dir)
    state, category = explore.busiest_slice(slim)
    return explore.query_orders(spark, slim, MONTHLY_SLICE_SQL, {"state": state, "category": category})


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    delivered = OrderData.shared(spark, data_dir).delivered_orders
    return quantiles.approx_quantiles(delivered, "delivery_days", [0.5, 0.9, 0.99], rank_error=0.001)


# Overviews -------------------------------------------------------------------


def eda_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return readouts.eda_overview(OrderData.shared(spark, data_dir))


def retention_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return readouts.retention_overview(OrderData.shared(spark, data_dir))


def funnel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return readouts.funnel_overview(OrderData.shared(spark, data_dir))


def metric_baselines_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return readouts.metric_baselines_overview(OrderData.shared(spark, data_dir))


def inference_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the few columns that all sections read once, instead of joining the orders anew for each."""
    window = OrderData.shared(spark, data_dir).window_orders.select(*readouts.INFERENCE_COLUMNS)
    return readouts.inference_overview(_publish(spark, data_dir, window, "inference_orders"))


# Build, exports and streaming --------------------------------------------------


def build_curated_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.build_curated_tables(spark, data_dir, _out(spark, data_dir, "build"))


def _artifacts(d: OrderData) -> dict[str, DataFrame]:
    win = d.window_orders
    return export.dashboard_artifacts(
        kpis=metrics.kpi_summary(win, d.customers),
        outcomes=funnel.delivery_outcomes(win),
        monthly=metrics.monthly_metrics(win),
        funnel=funnel.status_funnel(d.orders),
        categories=metrics.category_breakdown(win),
        states=metrics.state_breakdown(win),
    )


def export_metrics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    d = OrderData.shared(spark, data_dir)
    return export.export_metrics_json(spark, _artifacts(d), _out(spark, data_dir, "web"))


def export_slim_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.export_slim_orders(OrderData.shared(spark, data_dir).window_orders, _out(spark, data_dir, "web"))


def monthly_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = monthly_stream.state_root_for(output_root(spark), data_dir)
    return monthly_stream.monthly_metrics_stream(spark, data_dir, root)


def on_time_guardrail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return guardrail.on_time_guardrail_stream(spark, data_dir, guardrail.guardrail_root_for(output_root(spark), data_dir))


# Sellers, first impressions and predictions ------------------------------------


def seller_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = OrderData.shared(spark, data_dir).raw
    return retention.seller_cohorts(raw.order_lines, raw.purchase_orders)


def late_first_order_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.late_first_order_leak(OrderData.shared(spark, data_dir).orders)


def experiment_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiment.experiment_by_engagement(OrderData.shared(spark, data_dir).experiment)


def inference_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    d = OrderData.shared(spark, data_dir)
    return inference.inference_by_group(d.rated, d.window_orders)


def review_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_model.predict_review_scores(OrderData.shared(spark, data_dir).window_orders)


# Moments and roll-ups ------------------------------------------------------------


def seller_rating_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = OrderData.shared(spark, data_dir).raw
    return timelines.seller_rating_at_purchase(raw.order_lines, raw.purchase_orders, raw.order_reviews)


def delivery_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return timelines.delivery_backlog(OrderData.shared(spark, data_dir).raw.purchase_orders)


def shopping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return timelines.shopping_trips(OrderData.shared(spark, data_dir).orders)


def orders_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.orders_cube(OrderData.shared(spark, data_dir).window_orders)


def buyers_over_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one summary for each month, then answer every span from the stored summaries."""
    summaries = rollups.monthly_buyers(OrderData.shared(spark, data_dir).window_orders)
    return rollups.buyers_over_spans(_publish(spark, data_dir, summaries, "monthly_buyers"))


# Promises, reorders and complaints ------------------------------------------------


def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = OrderData.shared(spark, data_dir).raw
    return promises.late_delivery_causes(raw.purchase_orders, raw.order_lines, raw.order_reviews)


def delivery_targets_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = OrderData.shared(spark, data_dir).raw
    return promises.delivery_targets_by_route(raw.purchase_orders, raw.order_lines, raw.buyers, raw.sellers)


def late_order_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts as they would have been on 1 March 2018."""
    raw = OrderData.shared(spark, data_dir).raw
    return alerts.late_order_alerts(raw.purchase_orders, raw.buyers, now="2018-03-01")


def reorder_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    d = OrderData.shared(spark, data_dir)
    return reorder.reorder_baseline(d.orders, d.raw.order_lines)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for people who first ordered on 1 March 2018 or later."""
    return reorder.repeat_purchase_model(OrderData.shared(spark, data_dir).window_orders, cut="2018-03-01")


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaints.complaint_words(OrderData.shared(spark, data_dir).raw.order_reviews)
