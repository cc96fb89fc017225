"""Distribution functions as JVM-side column expressions.

The normal distribution is column arithmetic, fit for any number of rows. The
chi-square and Student-t distributions are evaluated with Apache Commons Math
(shipped with Spark) through ``reflect``, which is non-deterministic in
Catalyst's eyes and cannot appear inside an aggregate; those helpers are
applied to already aggregated rows (a handful per query).
"""

from __future__ import annotations

import math
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _call(cls: str, method: str, *args: Column) -> Column:
    guard = None
    for a in args:
        guard = a.isNotNull() if guard is None else (guard & a.isNotNull())
    call = F.call_function("reflect", F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")
    return F.when(guard, call)


# Numerators and denominators of W. J. Cody's rational approximations of the error function (1969),
# highest power first: for |x| up to 0.5, up to 4, and beyond.
_SMALL = (
    [1.85777706184603153e-1, 3.16112374387056560e0, 1.13864154151050156e2, 3.77485237685302021e2, 3.20937758913846947e3],
    [1.0, 2.36012909523441209e1, 2.44024637934444173e2, 1.28261652607737228e3, 2.84423683343917062e3],
)
_MIDDLE = (
    [2.15311535474403846e-8, 5.64188496988670089e-1, 8.88314979438837594e0, 6.61191906371416295e1, 2.98635138197400131e2,
     8.81952221241769090e2, 1.71204761263407058e3, 2.05107837782607147e3, 1.23033935479799725e3],
    [1.0, 1.57449261107098347e1, 1.17693950891312499e2, 5.37181101862009858e2, 1.62138957456669019e3,
     3.29079923573345963e3, 4.36261909014324716e3, 3.43936767414372164e3, 1.23033935480374942e3],
)
_LARGE = (
    [1.63153871373020978e-2, 3.05326634961232344e-1, 3.60344899949804439e-1, 1.25781726111229246e-1,
     1.60837851487422766e-2, 6.58749161529837803e-4],
    [1.0, 2.56852019228982242e0, 1.87295284992346725e0, 5.27905102951428412e-1, 6.05183413124413191e-2,
     2.33520497626869185e-3],
)


def _ratio(x: Column, polynomials: tuple[list[float], list[float]]) -> Column:
    top, bottom = (reduce(lambda value, c: value * x + F.lit(c), rest, F.lit(first)) for first, *rest in polynomials)
    return top / bottom


def erfc(x: Column) -> Column:
    """Complementary error function to about 15 digits, also far into the tail; NULL for NULL."""
    size = F.abs(x)
    far = F.lit(1.0) / F.pow(F.greatest(size, F.lit(4.0)), F.lit(2.0))
    tail = F.exp(-size * size) * F.when(size <= 4.0, _ratio(size, _MIDDLE)).otherwise(
        (F.lit(1.0 / math.sqrt(math.pi)) - far * _ratio(far, _LARGE)) / F.greatest(size, F.lit(4.0))
    )
    return (
        F.when(size <= 0.5, F.lit(1.0) - x * _ratio(x * x, _SMALL))
        .when(x > 0, tail).when(x < 0, F.lit(2.0) - tail).otherwise(x)
    )


def norm_cdf(x: Column) -> Column:
    """Standard normal CDF, Φ(x) = erfc(−x/√2) / 2."""
    return erfc(-x / F.lit(math.sqrt(2.0))) / F.lit(2.0)


def norm_sf(x: Column) -> Column:
    """Standard normal upper tail 1 − Φ(x), accurate far into the tail."""
    return erfc(x / F.lit(math.sqrt(2.0))) / F.lit(2.0)


def norm_ppf(p: Column) -> Column:
    """Standard normal quantile Φ⁻¹(p) = √2 · erfInv(2p − 1)."""
    return _call(_ERF, "erfInv", F.lit(2.0) * p - F.lit(1.0)) * F.lit(math.sqrt(2.0))


def norm_ppf_value(p: float) -> float:
    """Standard normal quantile as a Python float, for literal parameters such as z*."""
    return NormalDist().inv_cdf(p)


def lognorm_cdf(x: Column, shape: Column, scale: Column) -> Column:
    """CDF of a lognormal with location 0: Φ((ln x − ln scale) / shape); 0 for x ≤ 0, NULL for shape 0."""
    return F.when(x <= 0, F.lit(0.0)).otherwise(norm_cdf(F.try_divide(F.log(x) - F.log(scale), shape)))


def normal_cdf(x: Column, mean: Column, sd: Column) -> Column:
    """Normal CDF with the given mean and standard deviation; NULL when sd is 0."""
    return norm_cdf(F.try_divide(x - mean, sd))


def chi2_sf(x: Column, df: Column | float) -> Column:
    """Upper tail of the chi-square distribution: Q(df/2, x/2)."""
    d = df if isinstance(df, Column) else F.lit(float(df))
    return _call(_GAMMA, "regularizedGammaQ", d / F.lit(2.0), x / F.lit(2.0))


def t_sf_two_sided(t: Column, df: Column) -> Column:
    """Two-sided Student-t tail P(|T| ≥ |t|) = I_{df/(df+t²)}(df/2, 1/2)."""
    x = F.try_divide(df, df + t * t)
    return _call(_BETA, "regularizedBeta", x, df / F.lit(2.0), F.lit(0.5))


def log_gamma(x: Column) -> Column:
    return _call(_GAMMA, "logGamma", x)


def t_cdf(t: Column, df: Column) -> Column:
    """Student-t CDF."""
    half_tail = t_sf_two_sided(t, df) / F.lit(2.0)
    return F.when(t >= 0, F.lit(1.0) - half_tail).otherwise(half_tail)


def t_pdf(t: Column, df: Column) -> Column:
    log_norm = log_gamma((df + F.lit(1.0)) / F.lit(2.0)) - log_gamma(df / F.lit(2.0)) - F.lit(0.5) * F.log(df * F.lit(math.pi))
    return F.exp(log_norm - (df + F.lit(1.0)) / F.lit(2.0) * F.log1p(F.try_divide(t * t, df)))


def with_t_quantile(df: DataFrame, p: str, dof: str, out: str, newton_steps: int = 5) -> DataFrame:
    """Add column ``out`` = Student-t quantile at probability column ``p`` with ``dof`` degrees of freedom.

    Starts from the Cornish-Fisher expansion around the normal quantile and
    refines with Newton steps on the exact CDF. Each step is its own projection
    so the expression does not grow with the number of steps; meant for
    aggregated rows.
    """
    z = norm_ppf(F.col(p))
    # Fewer than one degree of freedom has no quantile: NULL, never a division by zero.
    d = F.when(F.col(dof).cast("double") >= 1.0, F.col(dof).cast("double"))
    g1 = (z**3 + z) / F.lit(4.0)
    g2 = (F.lit(5.0) * z**5 + F.lit(16.0) * z**3 + F.lit(3.0) * z) / F.lit(96.0)
    g3 = (F.lit(3.0) * z**7 + F.lit(19.0) * z**5 + F.lit(17.0) * z**3 - F.lit(15.0) * z) / F.lit(384.0)
    df = df.withColumn(out, z + g1 / d + g2 / (d * d) + g3 / (d * d * d))
    for _ in range(newton_steps):
        t = F.col(out)
        step = F.try_divide(t_cdf(t, d) - F.col(p), t_pdf(t, d))
        df = df.withColumn(out, F.when(step.isNull() | F.isnan(step), t).otherwise(t - step))
    return df
