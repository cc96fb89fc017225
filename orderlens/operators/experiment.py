"""Two-arm experiment analysis on the cleaned unit table.

Every statistic is computed from per-arm sufficient statistics (units,
successes, sums) taken in one aggregate over the units, and distribution tails
are evaluated on those few rows. Each operator takes an optional ``by`` list
of key columns (experiment id, platform, segment …): one Spark job then
analyses every group, and the keys lead every output row. Subscript c is
control, t is treatment; z* is the normal quantile at 1 − α/2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.distributions import chi2_sf, norm_cdf, norm_ppf_value, norm_sf
from orderlens.functions.numeric import safe_div
from orderlens.operators import resample
from orderlens.operators.funnel import quantile_bin
from orderlens.operators.quantiles import exact_quantiles
from orderlens.operators.ranks import cumulative_counts

CONTROL = "gate_30"
TREATMENT = "gate_40"
OUTCOMES = ["retention_1", "retention_7"]
_COUNT_COLUMNS = {"outcome", "outcome_index", "n_c", "n_t", "x_c", "x_t"}


def _arms(units: DataFrame, control: str, treatment: str) -> DataFrame:
    return units.filter(F.col("version").isin(control, treatment))


def _keys(counts: DataFrame) -> list[str]:
    """Group key columns carried by an ``arm_counts`` table."""
    return [c for c in counts.columns if c not in _COUNT_COLUMNS]


def arm_counts(
    units: DataFrame,
    control: str = CONTROL,
    treatment: str = TREATMENT,
    outcomes: list[str] | None = None,
    by: list[str] | None = None,
) -> DataFrame:
    """One row per (group, outcome): by…, outcome, outcome_index, n_c, n_t, x_c, x_t."""
    outcomes = outcomes or OUTCOMES
    by = list(by or [])
    v = F.col("version")
    aggs = [F.count_if(v == control).alias("n_c"), F.count_if(v == treatment).alias("n_t")]
    for i, o in enumerate(outcomes):
        aggs.append(F.coalesce(F.sum(F.when(v == control, F.col(o))), F.lit(0)).cast("long").alias(f"xc{i}"))
        aggs.append(F.coalesce(F.sum(F.when(v == treatment, F.col(o))), F.lit(0)).cast("long").alias(f"xt{i}"))
    agg = _arms(units, control, treatment).groupBy(*by).agg(*aggs)
    stack = ", ".join(f"'{o}', {i}, xc{i}, xt{i}" for i, o in enumerate(outcomes))
    return agg.selectExpr(
        *by, f"stack({len(outcomes)}, {stack}) as (outcome, outcome_index, x_c, x_t)", "n_c", "n_t"
    ).select(*by, "outcome", "outcome_index", "n_c", "n_t", "x_c", "x_t")


def _with_rates(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {"p_c": safe_div(F.col("x_c"), F.col("n_c")), "p_t": safe_div(F.col("x_t"), F.col("n_t"))}
    )


def sample_ratio_check(
    units: DataFrame,
    control: str = CONTROL,
    treatment: str = TREATMENT,
    alarm: float = 0.001,
    by: list[str] | None = None,
) -> DataFrame:
    """Arm counts and shares with a chi-square test against an even split; one row per group."""
    by = list(by or [])
    v = F.col("version")
    agg = _arms(units, control, treatment).groupBy(*by).agg(
        F.count_if(v == control).alias("n_c"), F.count_if(v == treatment).alias("n_t")
    )
    n = F.col("n_c") + F.col("n_t")
    half = n.cast("double") / 2.0
    chi2 = safe_div((F.col("n_c") - half) ** 2 + (F.col("n_t") - half) ** 2, half)
    out = agg.select(
        *by,
        "n_c",
        "n_t",
        n.alias("n"),
        safe_div(F.col("n_c"), n).alias("share_c"),
        safe_div(F.col("n_t"), n).alias("share_t"),
        chi2.alias("chi2"),
        safe_div(F.abs(F.col("n_c") - half), F.sqrt(n.cast("double") / 4.0)).alias("distance_sd"),
    )
    return out.withColumn("p_value", chi2_sf(F.col("chi2"), 1.0)).select(
        *by, "n_c", "n_t", "n", "share_c", "share_t", "chi2", "p_value", "distance_sd",
        (F.col("p_value") >= alarm).alias("passed"),
    )


def arm_summary(
    units: DataFrame, control: str = CONTROL, treatment: str = TREATMENT, by: list[str] | None = None
) -> DataFrame:
    """Per arm: units, day-1 and day-7 retention, mean and (interpolated) median rounds."""
    by = list(by or [])
    arms = _arms(units, control, treatment)
    agg = arms.groupBy(*by, "version").agg(
        F.count(F.lit(1)).alias("units"),
        F.avg("retention_1").alias("retention_1_rate"),
        F.avg("retention_7").alias("retention_7_rate"),
        F.avg("sum_gamerounds").alias("mean_rounds"),
    )
    # Rounds are whole numbers below the cleaning cap: their distinct values are bounded.
    med = exact_quantiles(arms, "sum_gamerounds", [0.5], by=[*by, "version"], method="aggregate").select(
        *by, "version", F.col("q0").alias("median_rounds")
    )
    return agg.join(med, [*by, "version"], "left").select(
        *by, "version", "units", "retention_1_rate", "retention_7_rate", "mean_rounds", "median_rounds"
    )


def two_proportion_ztest(counts: DataFrame) -> DataFrame:
    """Pooled two-proportion z-test per outcome; diff = p_c − p_t, lift = (p_t − p_c) / p_c."""
    keys = _keys(counts)
    r = _with_rates(counts)
    pooled = safe_div(F.col("x_c") + F.col("x_t"), F.col("n_c") + F.col("n_t"))
    se = F.sqrt(pooled * (1 - pooled) * (safe_div(F.lit(1), F.col("n_c")) + safe_div(F.lit(1), F.col("n_t"))))
    z = safe_div(F.col("p_c") - F.col("p_t"), se)
    out = r.select(
        *keys, "outcome_index", "outcome", "n_c", "n_t", "x_c", "x_t", "p_c", "p_t",
        (F.col("p_c") - F.col("p_t")).alias("diff"),
        safe_div(F.col("p_t") - F.col("p_c"), F.col("p_c")).alias("lift"),
        z.alias("z"),
    )
    out = out.withColumn("p_value", F.lit(2.0) * norm_sf(F.abs(F.col("z"))))
    return out.orderBy(*keys, "outcome_index").drop("outcome_index")


def wilson_interval(
    counts: DataFrame, control: str = CONTROL, treatment: str = TREATMENT, alpha: float = 0.05
) -> DataFrame:
    """Wilson score interval of each arm's rate per outcome (Wilson 1927)."""
    keys = _keys(counts)
    z = norm_ppf_value(1 - alpha / 2)
    long = counts.selectExpr(
        *keys,
        "outcome",
        f"stack(2, '{control}', n_c, x_c, '{treatment}', n_t, x_t) as (version, n, successes)",
    )
    p = safe_div(F.col("successes"), F.col("n"))
    n = F.col("n").cast("double")
    center = p + safe_div(F.lit(z * z), 2 * n)
    half = F.lit(z) * F.sqrt(safe_div(p * (1 - p), n) + safe_div(F.lit(z * z), 4 * n * n))
    denom = 1 + safe_div(F.lit(z * z), n)
    return long.select(
        *keys, "outcome", "version", "n", "successes", p.alias("rate"),
        safe_div(center - half, denom).alias("lower"), safe_div(center + half, denom).alias("upper"),
    )


def proportion_diff_interval(counts: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Unpooled Wald interval of p_c − p_t per outcome, and whether it excludes 0."""
    keys = _keys(counts)
    z = norm_ppf_value(1 - alpha / 2)
    r = _with_rates(counts)
    se = F.sqrt(
        safe_div(F.col("p_c") * (1 - F.col("p_c")), F.col("n_c"))
        + safe_div(F.col("p_t") * (1 - F.col("p_t")), F.col("n_t"))
    )
    diff = F.col("p_c") - F.col("p_t")
    out = r.select(*keys, "outcome_index", "outcome", diff.alias("diff"), se.alias("se"))
    out = out.withColumns(
        {"lower": F.col("diff") - F.lit(z) * F.col("se"), "upper": F.col("diff") + F.lit(z) * F.col("se")}
    )
    return out.orderBy(*keys, "outcome_index").select(
        *keys, "outcome", "diff", "se", "lower", "upper",
        ((F.col("lower") > 0) | (F.col("upper") < 0)).alias("excludes_zero"),
    )


def _harmonic_scale():
    n_c, n_t = F.col("n_c").cast("double"), F.col("n_t").cast("double")
    return F.sqrt(safe_div(n_c * n_t, n_c + n_t))


def achieved_power(counts: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Power to detect the observed difference: Cohen's h with a two-sided normal test."""
    keys = _keys(counts)
    z = norm_ppf_value(1 - alpha / 2)
    r = _with_rates(counts)
    h = F.lit(2.0) * F.asin(F.sqrt(F.col("p_c"))) - F.lit(2.0) * F.asin(F.sqrt(F.col("p_t")))
    out = r.select(*keys, "outcome_index", "outcome", h.alias("h"), _harmonic_scale().alias("s"))
    hs = F.abs(F.col("h")) * F.col("s")
    out = out.withColumn("power", norm_cdf(hs - F.lit(z)) + norm_cdf(-hs - F.lit(z)))
    return out.orderBy(*keys, "outcome_index").select(*keys, "outcome", "h", "power")


def minimum_detectable_effect(counts: DataFrame, alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Smallest drop from the control rate detectable at ``power`` (far tail ignored)."""
    keys = _keys(counts)
    k = norm_ppf_value(1 - alpha / 2) + norm_ppf_value(power)
    r = _with_rates(counts)
    h = safe_div(F.lit(k), _harmonic_scale())
    out = r.select(*keys, "outcome_index", "outcome", "p_c", h.alias("h"))
    mde = F.col("p_c") - F.pow(F.sin(F.asin(F.sqrt(F.col("p_c"))) - F.col("h") / 2), 2)
    return out.orderBy(*keys, "outcome_index").select(*keys, "outcome", "h", mde.alias("mde"))


def bootstrap_diff(counts: DataFrame, reps: int = 10_000, seed: int = 42) -> DataFrame:
    """Bootstrap distribution of p_c − p_t per outcome (each arm resampled at its own size)."""
    keys = _keys(counts)
    out = resample.bootstrap_proportion_diff(counts, keys, reps, seed)
    order = counts.select(*keys, "outcome", "outcome_index")
    return out.join(order, [*keys, "outcome"]).orderBy(*keys, "outcome_index").drop("outcome_index")


def bootstrap_diff_histogram(
    counts: DataFrame, outcome: str = "retention_7", bins: int = 60, reps: int = 10_000, seed: int = 42
) -> DataFrame:
    """Histogram of the bootstrapped p_c − p_t of one outcome, in percentage points; no rows if an arm is empty."""
    from orderlens.operators.metrics import histogram

    replicates = resample.proportion_diff_replicates(counts.filter(F.col("outcome") == outcome), _keys(counts), reps, seed)
    points = replicates.select(*_keys(counts), (F.col("diff") * 100.0).alias("points"))
    return histogram(points, "points", bins, by=_keys(counts)).select(
        *_keys(counts), "bin", "lower", "upper", F.col("n_in_bin").alias("resamples")
    )


def mann_whitney(df: DataFrame, group_col: str, value_col: str, first, second, by: list[str] | None = None) -> DataFrame:
    """Large-sample Mann–Whitney test of ``first`` against ``second`` (Mann and Whitney 1947).

    Ranks come from cumulative counts of distinct values (mid-ranks for ties),
    so no single task sorts all rows. Returns by…, n1, n2, u, z, p_value.
    """
    by = list(by or [])
    rows = df.filter(F.col(group_col).isin(first, second) & F.col(value_col).isNotNull())
    cum = cumulative_counts(
        rows, value_col, by=by, extra={"c1": F.count_if(F.col(group_col) == F.lit(first))}
    )
    cnt = F.col("cnt").cast("double")
    mid_rank = F.col("cum_before").cast("double") + (cnt + 1.0) / 2.0
    agg = cum.groupBy(*by).agg(
        F.coalesce(F.sum("c1"), F.lit(0)).cast("long").alias("n1"),
        (F.coalesce(F.sum("cnt"), F.lit(0)) - F.coalesce(F.sum("c1"), F.lit(0))).cast("long").alias("n2"),
        F.coalesce(F.sum(F.col("c1").cast("double") * mid_rank), F.lit(0.0)).alias("r1"),
        F.coalesce(F.sum(cnt * cnt * cnt - cnt), F.lit(0.0)).alias("ties"),
    )
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    big_n = n1 + n2
    u = F.col("r1") - n1 * (n1 + 1.0) / 2.0
    sigma = F.sqrt(n1 * n2 / 12.0 * ((big_n + 1.0) - safe_div(F.col("ties"), big_n * (big_n - 1.0))))
    out = agg.select(*by, "n1", "n2", u.alias("u"), safe_div(F.abs(u - n1 * n2 / 2.0) - 0.5, sigma).alias("z"))
    # ``least`` skips NULLs: without a z there is no p-value either.
    return out.withColumn("p_value", F.when(F.col("z").isNotNull(), F.least(F.lit(1.0), F.lit(2.0) * norm_sf(F.col("z")))))


def rounds_rank_test(
    units: DataFrame, control: str = CONTROL, treatment: str = TREATMENT, by: list[str] | None = None
) -> DataFrame:
    """Mann–Whitney test of rounds played, control against treatment."""
    return mann_whitney(units, "version", "sum_gamerounds", control, treatment, by)


def rounds_histogram(
    units: DataFrame, control: str = CONTROL, treatment: str = TREATMENT, bins: int = 50, cap: float = 200.0
) -> DataFrame:
    """Equal-width histogram of rounds played per arm, clipped at ``cap``; edges are per arm."""
    from orderlens.operators.metrics import histogram

    return histogram(_arms(units, control, treatment), "sum_gamerounds", bins, cap, by=["version"]).select(
        "version", "bin", "lower", "upper", "n_in_bin", "density"
    )


def experiment_readout(
    units: DataFrame,
    control: str = CONTROL,
    treatment: str = TREATMENT,
    alpha: float = 0.05,
    by: list[str] | None = None,
) -> DataFrame:
    """The full readout per (group, outcome): sample-ratio p, rates, z-test, intervals, power and MDE."""
    by = list(by or [])
    counts = arm_counts(units, control, treatment, by=by)
    keys = [*by, "outcome"]
    srm = sample_ratio_check(units, control, treatment, by=by).select(*by, F.col("p_value").alias("srm_p_value"))
    zt = two_proportion_ztest(counts).select(*keys, "p_c", "p_t", "diff", "lift", "z", "p_value")
    w = wilson_interval(counts, control, treatment, alpha)
    wc = w.filter(F.col("version") == control).select(*keys, F.col("lower").alias("c_lower"), F.col("upper").alias("c_upper"))
    wt = w.filter(F.col("version") == treatment).select(*keys, F.col("lower").alias("t_lower"), F.col("upper").alias("t_upper"))
    d = proportion_diff_interval(counts, alpha).select(
        *keys, F.col("lower").alias("diff_lower"), F.col("upper").alias("diff_upper")
    )
    pw = achieved_power(counts, alpha).select(*keys, "power")
    mde = minimum_detectable_effect(counts, alpha).select(*keys, "mde")
    out = counts.select(*keys, "outcome_index")
    out = out.join(srm, by, "left") if by else out.crossJoin(srm)
    for part in (zt, wc, wt, d, pw, mde):
        out = out.join(part, keys, "left")
    return out.orderBy(*by, "outcome_index").select(
        *keys, "srm_p_value", "p_c", "p_t", "diff", "lift", "z", "p_value", "c_lower", "c_upper",
        "t_lower", "t_upper", "diff_lower", "diff_upper", "power", "mde",
        (F.col("p_value") < alpha).alias("significant"),
    )


def experiment_by_engagement(
    units: DataFrame, control: str = CONTROL, treatment: str = TREATMENT, bands: int = 4, level: float = 0.95
) -> DataFrame:
    """Retention difference between the arms per band of rounds played, and a test for equal differences.

    Bands cut the rounds of both arms together at their quantiles; equal values share a band. The test is
    Cochran's Q over the bands whose difference has a standard error above 0.
    """
    arms = _arms(units, control, treatment)
    edges = exact_quantiles(arms, "sum_gamerounds", [i / bands for i in range(1, bands)])
    band = quantile_bin(F.col("sum_gamerounds"), [F.col(f"q{i}") for i in range(bands - 1)])
    counts = arm_counts(arms.crossJoin(edges).withColumn("band", band), control, treatment, by=["band"])
    p_c, p_t = safe_div(F.col("x_c"), F.col("n_c")), safe_div(F.col("x_t"), F.col("n_t"))
    rates = counts.select("outcome", "band", "n_c", "n_t", p_c.alias("p_c"), p_t.alias("p_t")).withColumns({
        "diff": F.col("p_c") - F.col("p_t"),
        "se": F.sqrt(safe_div(F.col("p_c") * (1 - F.col("p_c")), F.col("n_c")) + safe_div(F.col("p_t") * (1 - F.col("p_t")), F.col("n_t"))),
    })
    per_outcome = Window.partitionBy("outcome")  # one row per band
    w = F.when(F.col("se") > 0, 1 / (F.col("se") * F.col("se")))
    pooled = rates.withColumn("w", w).withColumn(
        "pooled", F.try_divide(F.sum(F.col("w") * F.col("diff")).over(per_outcome), F.sum("w").over(per_outcome))
    )
    spread = F.col("w") * F.pow(F.col("diff") - F.col("pooled"), F.lit(2.0))
    tested = pooled.withColumns({"q": F.sum(spread).over(per_outcome), "k": F.count("w").over(per_outcome)})
    half = F.lit(norm_ppf_value(1 - (1 - level) / 2)) * F.col("se")
    return tested.select(
        "outcome", "band", "n_c", "n_t", "p_c", "p_t", "diff",
        (F.col("diff") - half).alias("lower"), (F.col("diff") + half).alias("upper"),
        F.when(F.col("k") >= 2, chi2_sf(F.col("q"), (F.col("k") - 1).cast("double"))).alias("heterogeneity_p"),
    )
