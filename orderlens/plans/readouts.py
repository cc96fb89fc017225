"""Combined readouts: one DataFrame that answers a whole analysis at once.

The overviews return a long table (section, item, value) so that figures of
different operators can sit in one result; each section is one operator with
its default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators import diagnose, funnel, inference, metrics, product, quality, retention
from orderlens.plans.context import OrderData

OVERVIEW_SCHEMA = "section string, item string, value double"


def _long(section: str, df: DataFrame, item: str | F.Column, value: str) -> DataFrame:
    item_col = F.col(item) if isinstance(item, str) else item
    return df.select(
        F.lit(section).alias("section"), item_col.cast("string").alias("item"), F.col(value).cast("double").alias("value")
    )


def _wide(section: str, df: DataFrame, cols: list[str]) -> DataFrame:
    stack = ", ".join(f"'{c}', cast({c} as double)" for c in cols)
    return df.selectExpr(f"stack({len(cols)}, {stack}) as (item, value)").select(
        F.lit(section).alias("section"), "item", "value"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def metric_drop_readout(d: OrderData) -> DataFrame:
    """The review-drop investigation in one row."""
    monthly = d.monthly
    drop = diagnose.metric_drop(monthly)
    gap = diagnose.driver_gap(d.rated).select("review_gap", "one_star_gap").limit(1)
    corr = diagnose.driver_correlation(monthly).filter(F.col("driver") == "on_time_rate").select(
        F.col("corr").alias("corr_on_time")
    )
    excess = diagnose.excess_impact(d.known_lateness, d.rated).select("excess_late", "extra_one_star", "stars_lost")
    worst = diagnose.segment_delta(d.rated).agg(
        F.min_by("segment", F.struct("delta", "segment")).alias("worst_state")
    )
    return (
        drop.crossJoin(gap)
        .crossJoin(corr)
        .crossJoin(excess)
        .crossJoin(worst)
        .select(
            "baseline", "trough", "trough_month", "drop_pct", "review_gap", "one_star_gap", "corr_on_time",
            "excess_late", "extra_one_star", "stars_lost", "worst_state",
        )
    )


def eda_overview(d: OrderData) -> DataFrame:
    """Profile, null shares, top states, payment mix, installments and review distribution."""
    win = d.window_orders
    return _union(
        [
            _wide("profile", quality.table_profile(d.orders), ["n_rows", "n_orders", "n_people"]),
            _long("null_pct", quality.null_profile(d.orders), "column_name", "null_pct"),
            _long("state_share", metrics.state_breakdown(win, top=12), "customer_state", "share"),
            _long("payment_share", metrics.payment_mix(win), "payment_type", "share"),
            _long("installments", metrics.installment_distribution(win), "installments", "orders"),
            _long("review_orders", metrics.review_distribution(win), "review_score", "orders"),
        ]
    )


def retention_overview(d: OrderData) -> DataFrame:
    """Cohort, frequency, new-vs-returning, second-order timing, repeat rates and realised LTV."""
    ret = retention.cohort_retention(d.orders, d.customers)
    tri = retention.retention_triangle(ret)
    return _union(
        [
            _wide("retention_summary", retention.retention_summary(tri), ["peak_retention", "month1_mean"]),
            _long("order_frequency", retention.order_frequency(d.customers), "bucket", "share"),
            _wide(
                "new_vs_returning",
                retention.new_vs_returning(d.window_orders).select("returning_share").limit(1),
                ["returning_share"],
            ),
            _wide(
                "time_to_second_order",
                retention.time_to_second_order(d.orders),
                ["people", "median_days", "mean_days", "share_30", "share_90"],
            ),
            _long("repeat_rate_by_state", retention.repeat_rate_by_state(d.customers), "state", "repeat_rate"),
            _long(
                "repeat_rate_by_first_category",
                retention.repeat_rate_by_first_category(d.orders, d.customers),
                "first_category",
                "repeat_rate",
            ),
            _long("realized_ltv", retention.realized_ltv(d.customers), "segment", "avg_spend"),
        ]
    )


def funnel_overview(d: OrderData) -> DataFrame:
    """Status funnel, non-delivered shares, delivery funnel and times, late rates by state, freight and month."""
    monthly = d.monthly
    stats = funnel.delivery_time_stats(d.orders)
    return _union(
        [
            _long("status_funnel", funnel.status_funnel(d.orders), "stage", "orders"),
            _long("non_delivered_pct", funnel.non_delivered_breakdown(d.orders), "order_status", "pct_of_all"),
            _long("delivery_funnel", funnel.delivery_funnel(d.orders), "stage", "orders"),
            _wide("delivery_time", stats, ["median_days", "mean_days", "p90_days", "max_days", "median_promised_days"]),
            _long(
                "late_rate_by_state",
                funnel.late_rate_by_state(d.orders),
                F.concat_ws(":", "list", "customer_state"),
                "late_rate",
            ),
            _long("late_pct_by_freight_bin", funnel.late_rate_by_freight_quantile(d.orders), "bin", "late_pct"),
            _long("worst_months", funnel.worst_months(monthly), "order_month", "on_time_pct"),
        ]
    )


def metric_baselines_overview(d: OrderData) -> DataFrame:
    """Scorecard, 90-day repeat, cohort repeat, promise baseline, seller quality and trailing active buyers."""
    kpis = metrics.kpi_summary(d.window_orders, d.customers)
    sellers = d.sellers
    return _union(
        [
            _long("scorecard", product.baseline_scorecard(kpis), "metric", "score"),
            _wide("repeat_within_90_days", retention.repeat_within_days(d.orders, d.customers), ["people", "rate", "median_gap", "avg_orders"]),
            _long("repeat_pct_by_cohort", retention.repeat_rate_by_cohort(d.customers), "cohort_month", "repeat_pct"),
            _wide(
                "promise_baseline",
                product.delivery_promise_baseline(d.known_lateness),
                ["on_time_rate", "review_on_time", "review_late", "avg_promised_days", "avg_actual_days", "avg_buffer_days"],
            ),
            _wide("high_rated_share", product.high_rated_share(sellers), ["gmv_share_high", "seller_share_high"]),
            _wide("gmv_concentration", product.gmv_concentration(sellers), ["cut", "n_sellers", "gmv_share"]),
            _long("gmv_pct_by_rating_band", product.gmv_by_rating_band(sellers), "band", "gmv_pct"),
            _long("trailing_active_buyers", retention.trailing_active_buyers(d.window_orders), "month", "active_buyers"),
        ]
    )


# What the statistics on rated deliveries read of the window's orders.
INFERENCE_COLUMNS = [
    "order_purchase_timestamp", "customer_state", "customer_city", "payment_value", "review_score", "delivery_days", "is_delivered", "is_late",
]


def inference_overview(window: DataFrame) -> DataFrame:
    """Intervals, tests, effect size, Bayes, fits, dispersion, power, Simpson reversals and regression to the mean.

    ``window`` has INFERENCE_COLUMNS. It is read once for every section, so it should be a stored table.
    """
    r = window.filter("is_delivered").dropna(subset=["is_late", "review_score", "delivery_days"])
    t_int = inference.mean_t_interval(r)
    simpson = inference.simpson_comparison(r).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if("reversal").alias("reversals")
    )
    return _union(
        [
            _long("mean_t_lower", t_int, "metric", "lower"),
            _long("mean_t_upper", t_int, "metric", "upper"),
            _wide("welch", inference.welch_ttest(r), ["t", "df", "p_value"]),
            _wide("cohens_d", inference.cohens_d(r), ["pooled_sd", "d"]),
            _wide("bayes", inference.bayes_update(r), ["prior", "posterior", "lift"]),
            _wide("fit", inference.fit_distributions(r), ["n", "mean", "sd", "ln_shape", "ln_scale", "median", "skewness"]),
            _long("ks", inference.ks_statistic(r), "family", "d"),
            _wide("tail_p95", inference.tail_quantiles(r), ["empirical", "lognormal", "normal"]),
            _wide("daily_dispersion", inference.daily_dispersion(window), ["days", "mean", "variance", "ratio"]),
            _long("power", inference.empirical_power(r), F.concat_ws(":", "n", "alpha"), "power"),
            _wide("simpson", simpson, ["pairs", "reversals"]),
            _long("regression_to_mean_p2", inference.regression_to_mean(window), "quintile", "p2"),
        ]
    )
