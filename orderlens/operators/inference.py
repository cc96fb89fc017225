"""Statistical inference on rated deliveries.

RATED = delivered window orders with known lateness, a delivery time and a
review score. Group 1 is late, group 2 on time. Tests reduce each group to
its count, mean and variance in one aggregate and evaluate the distribution
tails on the resulting row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.distributions import (
    log_gamma,
    lognorm_cdf,
    norm_cdf,
    norm_ppf_value,
    normal_cdf,
    t_sf_two_sided,
    with_t_quantile,
)
from orderlens.functions.numeric import epoch_micros, round_half_even, safe_div
from orderlens.operators import resample
from orderlens.operators.diagnose import pearson
from orderlens.operators.funnel import quantile_bin
from orderlens.operators.metrics import histogram
from orderlens.operators.quantiles import exact_quantiles
from orderlens.operators.ranks import cumulative_counts

# Settings of the simulated-power study: (sample size per group, alpha).
POWER_SETTINGS = [(n, 0.05) for n in range(2, 21)] + [
    (3, a) for a in (0.001, 0.005, 0.01, 0.10, 0.20)
]

# Blocks of each group's bootstrap where many groups are resampled at once.
GROUP_BLOCKS = 2_048


def mean_t_interval(
    rated: DataFrame, cols: list[str] | None = None, level: float = 0.95, by: list[str] | None = None
) -> DataFrame:
    """Student-t interval of each column's mean: mean ∓ t(1 − α/2, n − 1) × sd / √n."""
    cols = cols or ["payment_value", "review_score"]
    by = list(by or [])
    stack = ", ".join(f"'{c}', cast({c} as double)" for c in cols)
    long = rated.selectExpr(*by, f"stack({len(cols)}, {stack}) as (metric, x)").filter(F.col("x").isNotNull())
    agg = long.groupBy(*by, "metric").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd")
    )
    order = rated.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "i int, metric string")
    agg = (agg.join(order, "metric", "inner") if by else order.join(agg, "metric", "left")).withColumns(
        {"p": F.lit(1.0 - (1.0 - level) / 2.0), "dof": (F.col("n") - 1).cast("double")}
    )
    agg = with_t_quantile(agg, "p", "dof", "tq")
    half = safe_div(F.col("tq") * F.col("sd"), F.sqrt(F.col("n").cast("double")))
    return agg.orderBy(*by, "i").select(
        *by, "metric", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "sd",
        (F.col("mean") - half).alias("lower"), (F.col("mean") + half).alias("upper"),
    )


def bootstrap_mean(
    rated: DataFrame, cols: list[str] | None = None, reps: int = 2000, seed: int = 42,
    by: list[str] | None = None, blocks: int = resample.BLOCKS,
) -> DataFrame:
    """Percentile bootstrap 95% interval of each column's mean (Efron 1979), Poisson-weighted."""
    cols = cols or ["payment_value", "review_score"]
    return resample.poisson_bootstrap_means(rated, "order_id", cols, reps, seed, by=by, blocks=blocks)


def _groups(rated: DataFrame, value: str = "review_score", by: list[str] | None = None) -> DataFrame:
    late = F.col("is_late")
    return rated.groupBy(*(by or [])).agg(
        F.count_if(late & F.col(value).isNotNull()).alias("n1"),
        F.count_if(~late & F.col(value).isNotNull()).alias("n2"),
        F.avg(F.when(late, F.col(value))).alias("mean1"),
        F.avg(F.when(~late, F.col(value))).alias("mean2"),
        F.var_samp(F.when(late, F.col(value))).alias("var1"),
        F.var_samp(F.when(~late, F.col(value))).alias("var2"),
    )


def welch_from_moments(df: DataFrame) -> DataFrame:
    """Add t, df and two-sided p of Welch's test from columns n1, n2, mean1, mean2, var1, var2 (Welch 1947)."""
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    a, b = safe_div(F.col("var1"), n1), safe_div(F.col("var2"), n2)
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2)
    t = F.when(ok, safe_div(F.col("mean1") - F.col("mean2"), F.sqrt(a + b)))
    dof = F.when(ok, safe_div((a + b) ** 2, safe_div(a * a, n1 - 1) + safe_div(b * b, n2 - 1)))
    out = df.withColumns({"t": t, "df": dof})
    return out.withColumn("p_value", t_sf_two_sided(F.abs(F.col("t")), F.col("df")))


def welch_ttest(rated: DataFrame, value: str = "review_score", by: list[str] | None = None) -> DataFrame:
    """Welch's t-test of ``value``, late against on time (per group of ``by``)."""
    by = list(by or [])
    return welch_from_moments(_groups(rated, value, by)).select(
        *by, "n1", "n2", "mean1", "mean2", "var1", "var2", "t", "df", "p_value"
    )


def cohens_d(rated: DataFrame, value: str = "review_score", by: list[str] | None = None) -> DataFrame:
    """Standardised effect of lateness on ``value`` with a pooled standard deviation."""
    by = list(by or [])
    g = _groups(rated, value, by)
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    pooled = F.sqrt(safe_div((n1 - 1) * F.col("var1") + (n2 - 1) * F.col("var2"), n1 + n2 - 2))
    return g.select(*by, pooled.alias("pooled_sd"), "mean1", "mean2").select(
        *by, "pooled_sd", safe_div(F.col("mean1") - F.col("mean2"), F.col("pooled_sd")).alias("d")
    )


def group_distribution(rated: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Share of each exact review score within the late and the on-time groups."""
    by = list(by or [])
    grouped = rated.select(
        *by, F.when(F.col("is_late"), "late").otherwise("on_time").alias("group"), "review_score"
    )
    counts = grouped.groupBy(*by, "group", "review_score").agg(F.count(F.lit(1)).alias("orders"))
    totals = grouped.groupBy(*by, "group").agg(F.count(F.lit(1)).alias("total"))
    return counts.join(totals, [*by, "group"]).select(
        *by, "group", "review_score", "orders", safe_div(F.col("orders"), F.col("total")).alias("share")
    )


def bayes_update(rated: DataFrame, by: list[str] | None = None) -> DataFrame:
    """P(late | 1-star) from the prior share late and the 1-star shares of each group."""
    by = list(by or [])
    late = F.col("is_late")
    one = (F.col("review_score") == 1.0).cast("int")
    agg = rated.groupBy(*by).agg(
        F.avg(late.cast("int")).alias("prior"),
        F.avg(F.when(late, one)).alias("p1_late"),
        F.avg(F.when(~late, one)).alias("p1_on_time"),
        F.avg(one).alias("p1"),
    )
    post = safe_div(F.col("p1_late") * F.col("prior"), F.col("p1"))
    return agg.select(*by, "prior", "p1_late", "p1_on_time", "p1", post.alias("posterior")).withColumn(
        "lift", safe_div(F.col("posterior"), F.col("prior"))
    )


def positive_values(rated: DataFrame, col: str = "delivery_days", by: list[str] | None = None) -> DataFrame:
    """The positive values as ``x`` beside their group; rows without a group are left out."""
    rows = rated.filter(F.col(col) > 0).select(*(by or []), F.col(col).cast("double").alias("x"))
    return rows.dropna(subset=by) if by else rows


def _beside(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    """Join two tables of one row per group, or of one row each."""
    return left.join(right, by) if by else left.crossJoin(right)


def fit_parameters(x: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Maximum-likelihood normal and zero-location lognormal parameters of column ``x``. One row per group.

    n, mean, sd (population), ln_shape (population sd of ln x), ln_scale (exp of
    the mean of ln x) and the biased skewness, all from one aggregate.
    """
    return x.groupBy(*(by or [])).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("sd"),
        F.stddev_pop(F.log("x")).alias("ln_shape"),
        F.exp(F.avg(F.log("x"))).alias("ln_scale"),
        F.skewness("x").alias("skewness"),
    )


def fit_distributions(rated: DataFrame, col: str = "delivery_days", by: list[str] | None = None) -> DataFrame:
    """Normal and zero-location lognormal maximum-likelihood fits, median and biased skewness. One row per group."""
    by = list(by or [])
    x = positive_values(rated, col, by)
    med = exact_quantiles(x, "x", [0.5], by).withColumnRenamed("q0", "median")
    return _beside(fit_parameters(x, by), med, by).select(*by, "n", "mean", "sd", "ln_shape", "ln_scale", "median", "skewness")


def ks_statistic(rated: DataFrame, col: str = "delivery_days", by: list[str] | None = None) -> DataFrame:
    """Kolmogorov–Smirnov distance of the positive values to each fitted distribution (statistic only)."""
    by = list(by or [])
    x = positive_values(rated, col, by)
    fit = fit_parameters(x, by).select(*by, "mean", "sd", "ln_shape", "ln_scale")
    cum = _beside(cumulative_counts(x, "x", by), fit, by)
    n = F.col("n").cast("double")
    v = F.col("value").cast("double")
    with_cdf = cum.select(
        *by, "cum_before", "cum", "n",
        lognorm_cdf(v, F.col("ln_shape"), F.col("ln_scale")).alias("f_ln"),
        normal_cdf(v, F.col("mean"), F.col("sd")).alias("f_norm"),
    )

    def gap(f):
        return F.greatest(F.col("cum") / n - F.col(f), F.col(f) - F.col("cum_before") / n)

    d = with_cdf.groupBy(*by).agg(F.max(gap("f_ln")).alias("d_ln"), F.max(gap("f_norm")).alias("d_norm"))
    return d.selectExpr(*by, "stack(2, 'lognormal', d_ln, 'normal', d_norm) as (family, d)")


def tail_quantiles(
    rated: DataFrame, col: str = "delivery_days", q: float = 0.95, by: list[str] | None = None
) -> DataFrame:
    """The q-quantile of the positive values: empirical, lognormal fit and normal fit."""
    by = list(by or [])
    z = norm_ppf_value(q)
    x = positive_values(rated, col, by)
    emp = exact_quantiles(x, "x", [q], by).withColumnRenamed("q0", "empirical")
    return _beside(emp, fit_parameters(x, by), by).select(
        *by, "empirical",
        (F.col("ln_scale") * F.exp(F.col("ln_shape") * F.lit(z))).alias("lognormal"),
        (F.col("mean") + F.col("sd") * F.lit(z)).alias("normal"),
    )


def daily_dispersion(window_orders: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Orders per calendar day (empty days dropped): days, mean, sample variance and their ratio."""
    by = list(by or [])
    per_day = window_orders.groupBy(*by, F.to_date("order_purchase_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    agg = per_day.groupBy(*by).agg(
        F.count(F.lit(1)).alias("days"), F.avg("orders").alias("mean"), F.var_samp("orders").alias("variance")
    )
    return agg.withColumn("ratio", safe_div(F.col("variance"), F.col("mean")))


def daily_orders_vs_poisson(window_orders: DataFrame) -> DataFrame:
    """Share of days with each daily order count beside a Poisson with the same mean.

    Days without orders are dropped, as in ``daily_dispersion``. One row per
    count k from the smallest to the largest observed daily count:
    orders_per_day, days, observed_share, poisson_pmf = exp(k ln λ − λ − ln k!).
    """
    per_day = window_orders.groupBy(F.to_date("order_purchase_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("k")
    )
    counts = per_day.groupBy("k").agg(F.count(F.lit(1)).alias("days"))
    stats = per_day.agg(
        F.min("k").alias("lo"), F.max("k").alias("hi"), F.avg("k").alias("lam"), F.count(F.lit(1)).alias("n_days")
    )
    spine = stats.select(F.explode(F.sequence("lo", "hi")).alias("k"), "lam", "n_days")
    out = spine.join(counts, "k", "left").select(
        F.col("k").cast("long").alias("orders_per_day"),
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
        (F.coalesce("days", F.lit(0)) / F.col("n_days")).alias("observed_share"),
        "lam",
    )
    kd = F.col("orders_per_day").cast("double")
    log_pmf = kd * F.log(F.col("lam")) - F.col("lam") - log_gamma(kd + F.lit(1.0))
    return out.select("orders_per_day", "days", "observed_share", F.exp(log_pmf).alias("poisson_pmf")).orderBy(
        "orders_per_day"
    )


def inference_by_group(rated: DataFrame, window_orders: DataFrame, group: str = "customer_state") -> DataFrame:
    """One row per group with rated orders: review interval, delivery-time fits, distances, tails, dispersion.

    Every value is what the operator of that name gives for the group's orders alone. A group without
    positive delivery times has n_fit 0 and NULL fits, distances and tails.
    """
    by = [group]
    reviews = bootstrap_mean(rated, ["review_score"], by=by, blocks=GROUP_BLOCKS).select(
        group, F.col("mean").alias("review_mean"), F.col("lower").alias("review_lower"), F.col("upper").alias("review_upper")
    )
    x = positive_values(rated, by=by)
    fits = fit_parameters(x, by).select(group, F.col("n").alias("n_fit"), "ln_shape", "ln_scale")
    distances = ks_statistic(rated, by=by).groupBy(group).agg(
        *[F.max(F.when(F.col("family") == f, F.col("d"))).alias(f"ks_{f}") for f in ("lognormal", "normal")]
    )
    tails = tail_quantiles(rated, by=by).select(
        group, F.col("empirical").alias("p95"), F.col("lognormal").alias("p95_lognormal"), F.col("normal").alias("p95_normal")
    )
    days = daily_dispersion(window_orders, by).select(group, F.col("ratio").alias("daily_ratio"))
    out = rated.filter(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n_rated"))
    for part in (reviews, fits, distances, tails, days):
        out = out.join(part, group, "left")
    return out.select(
        group, "n_rated", "review_mean", "review_lower", "review_upper", F.coalesce("n_fit", F.lit(0)).alias("n_fit"),
        "ln_shape", "ln_scale", "ks_lognormal", "ks_normal", "p95", "p95_lognormal", "p95_normal", "daily_ratio",
    )


def observed_vs_fitted(rated: DataFrame, col: str = "delivery_days", bins: int = 60, by: list[str] | None = None) -> DataFrame:
    """Histogram density of the positive values beside each fit's average density over the bin. Bins are each group's own."""
    by = list(by or [])
    x = positive_values(rated, col, by)
    hist = histogram(x, "x", bins, by=by)
    fit = fit_parameters(x, by).select(*by, "mean", "sd", "ln_shape", "ln_scale")
    h = _beside(hist, fit, by)
    width = F.col("upper") - F.col("lower")

    def z_ln(v):
        return F.when(v > 0, safe_div(F.log(v) - F.log(F.col("ln_scale")), F.col("ln_shape"))).otherwise(F.lit(-1e300))

    def z_norm(v):
        return safe_div(v - F.col("mean"), F.col("sd"))

    def ends(z):
        """Two values whose normal CDFs differ by the bin's mass, taken from the tail that keeps precision."""
        lo, hi = z(F.col("lower")), z(F.col("upper"))
        return [F.when(lo >= 0, -lo).otherwise(hi), F.when(lo >= 0, -hi).otherwise(lo)]

    # The CDF is long, so it is stated once for all four values; written out for each, it is too much code to compile.
    cdf = F.transform(F.array(*ends(z_ln), *ends(z_norm)), norm_cdf)
    return h.withColumn("cdf", cdf).select(
        *by, "bin", "lower", "upper", "n_in_bin", F.col("density").alias("observed"),
        safe_div(F.col("cdf")[0] - F.col("cdf")[1], width).alias("lognormal"),
        safe_div(F.col("cdf")[2] - F.col("cdf")[3], width).alias("normal"),
    ).orderBy(*by, "bin")


def empirical_power(
    rated: DataFrame,
    settings: list[tuple[int, float]] | None = None,
    reps: int = 1500,
    seed: int = 42,
    target: float = 0.8,
    target_alpha: float = 0.05,
    by: list[str] | None = None,
) -> DataFrame:
    """Simulated power of Welch's test on late vs on-time reviews for small samples.

    For each sample size, ``reps`` replicates draw n reviews with replacement
    from each pool; every alpha at that size is judged on the same replicates.
    With zero variance in both samples, equal means do not reject and unequal
    means do. n80 is the smallest n at ``target_alpha`` with power ≥ ``target``.
    With ``by`` every group is sampled on its own; one without late or without
    on-time reviews has power 0. The work grows with the number of groups.
    """
    settings, by = settings or POWER_SETTINGS, list(by or [])
    spark = rated.sparkSession
    pool = F.when(F.col("is_late"), "late").otherwise("on_time")
    rows = rated.dropna(subset=by) if by else rated
    pools = rows.select((F.struct(*by, pool.alias("pool")) if by else pool).alias("group"), F.col("review_score").alias("v"))
    draws = resample.draw_with_replacement(pools, "group", "v", [n for n, _ in settings], reps, seed)
    g = F.col("group.pool" if by else "group") == "late"
    moments = draws.groupBy(*[F.col(f"group.{b}").alias(b) for b in by], "n", "rep").agg(
        F.count_if(g).alias("n1"),
        F.count_if(~g).alias("n2"),
        F.avg(F.when(g, F.col("value"))).alias("mean1"),
        F.avg(F.when(~g, F.col("value"))).alias("mean2"),
        F.var_samp(F.when(g, F.col("value"))).alias("var1"),
        F.var_samp(F.when(~g, F.col("value"))).alias("var2"),
    )
    tested = welch_from_moments(moments)
    flat = (F.col("var1") == 0) & (F.col("var2") == 0)
    settings_df = spark.createDataFrame([(int(n), float(a)) for n, a in settings], "n int, alpha double")
    judged = tested.join(F.broadcast(settings_df), "n").withColumn(
        "reject",
        F.when(flat, F.col("mean1") != F.col("mean2")).otherwise(F.coalesce(F.col("p_value") < F.col("alpha"), F.lit(False))),
    )
    power = judged.groupBy(*by, "n", "alpha").agg(F.avg(F.col("reject").cast("double")).alias("power"))
    enough = (F.col("alpha") == target_alpha) & (F.col("power") >= target)
    n80 = power.groupBy(*by).agg(F.min(F.when(enough, F.col("n"))).alias("n80"))
    return _beside(power, n80, by).select(
        *by, F.col("n").cast("int"), "alpha", "power", F.col("n80").cast("int")
    ).orderBy(*by, "alpha", "n")


def simpson_comparison(rated: DataFrame, segment: str = "customer_state", by: list[str] | None = None) -> DataFrame:
    """Every pair of segments: overall and lateness-stratified mean reviews, late rates, reversal flag.

    The pairing runs on the per-segment aggregate (one row per state), never on order rows. With ``by`` only
    segments of the same group are paired.
    """
    by = list(by or [])
    late = F.col("is_late")
    per = (
        rated.dropna(subset=[*by, segment])
        .groupBy(*by, F.col(segment).alias("s"))
        .agg(
            F.avg("review_score").alias("mean"),
            F.avg(F.when(~late, F.col("review_score"))).alias("on_time"),
            F.avg(F.when(late, F.col("review_score"))).alias("late"),
            F.avg(late.cast("int")).alias("late_rate"),
        )
    )
    a, b = (per.select(*by, *[F.col(c).alias(f"{c}_{side}") for c in per.columns if c not in by]) for side in "ab")
    pairs = _beside(a, b, by).filter(F.col("s_a") < F.col("s_b"))
    d_all = F.col("mean_a") - F.col("mean_b")
    d_on = F.col("on_time_a") - F.col("on_time_b")
    d_late = F.col("late_a") - F.col("late_b")
    same_sign = ((d_on > 0) & (d_late > 0)) | ((d_on < 0) & (d_late < 0))
    opposite = ((d_all > 0) & (d_on < 0)) | ((d_all < 0) & (d_on > 0))
    return pairs.select(
        *by, F.col("s_a").alias("state_a"), F.col("s_b").alias("state_b"), "mean_a", "mean_b",
        "on_time_a", "on_time_b", "late_a", "late_b", "late_rate_a", "late_rate_b",
        F.coalesce(same_sign & opposite & (d_all != 0), F.lit(False)).alias("reversal"),
    )


def regression_to_mean(
    window_orders: DataFrame, entity: str = "customer_city", min_n: int = 30, q: int = 5, by: list[str] | None = None
) -> DataFrame:
    """Cities ranked by first-half mean review, followed into the second half.

    The split is the median purchase time (period 1 is ≤ it). Cities with at
    least ``min_n`` period-1 reviews and a period-2 mean are binned by their
    period-1 mean into right-closed quantile bins (ties together). Per bin:
    unweighted means of both periods, cities, and whether the bin moved toward
    the order-level mean; corr is the between-period correlation of cities.
    With ``by`` every group has its own split, bins and means.
    """
    by = list(by or [])
    rows = window_orders.filter(F.col("is_delivered") & F.col("review_score").isNotNull())
    rows = rows.dropna(subset=by) if by else rows
    rows = rows.withColumn("_us", epoch_micros("order_purchase_timestamp"))
    cut = exact_quantiles(rows, "_us", [0.5], by).select(*by, F.col("q0").alias("cut"))
    gmean = rows.groupBy(*by).agg(F.avg("review_score").alias("gmean"))
    p1 = F.col("_us") <= F.col("cut")
    cities = (
        _beside(rows.filter(F.col(entity).isNotNull()), cut, by)
        .groupBy(*by, entity)
        .agg(
            F.avg(F.when(p1, F.col("review_score"))).alias("p1"),
            F.count_if(p1).alias("n1"),
            F.avg(F.when(~p1, F.col("review_score"))).alias("p2"),
        )
        .filter((F.col("n1") >= min_n) & F.col("p2").isNotNull())
    )
    # Means summed in another order can differ in the last digit; rounded, a city's mean equals itself in both uses.
    cities = cities.withColumn("p1", round_half_even(F.col("p1"), 9))
    edges = exact_quantiles(cities, "p1", [k / q for k in range(q + 1)], by, method="aggregate")
    inner = [F.col(f"q{k}") for k in range(1, q)]
    binned = _beside(cities, edges, by).withColumn("quintile", quantile_bin(F.col("p1"), inner))
    per_bin = binned.groupBy(*by, "quintile").agg(
        F.avg("p1").alias("p1"), F.avg("p2").alias("p2"), F.count(F.lit(1)).alias("cities")
    )
    corr = cities.groupBy(*by).agg(pearson(F.col("p1"), F.col("p2")).alias("corr"))
    spine = window_orders.sparkSession.range(1, q + 1).select(F.col("id").cast("int").alias("quintile"))
    out = gmean.crossJoin(spine).join(per_bin, [*by, "quintile"], "left")
    out = out.join(corr, by, "left") if by else out.crossJoin(corr)
    return out.select(
        *by, "quintile", "p1", "p2", F.coalesce("cities", F.lit(0)).cast("long").alias("cities"),
        (F.abs(F.col("p2") - F.col("gmean")) < F.abs(F.col("p1") - F.col("gmean"))).alias("moved_toward_mean"),
        "corr",
    ).orderBy(*by, "quintile")
