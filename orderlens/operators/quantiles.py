"""Exact and approximate quantiles.

``exact_quantiles`` interpolates linearly between order statistics (the
definition of NumPy's default ``percentile``), by one of two exact methods:

* ``bracket`` (default): a mergeable sketch brackets the wanted order
  statistics, and one more pass counts every distinct value inside the
  brackets and only the rows between them. A task meets a fixed small share of
  the distinct values, whatever the size of the data and however many ties.
* ``aggregate``: Spark's ``percentile`` aggregate, one pass. Memory per group
  grows with its distinct values, so it is for columns where their number is
  bounded by construction (replicates, months, segments, capped counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sketch finds a rank to one part in so many; brackets are twice as wide on either side.
BRACKET_ACCURACY = 50_000


def _order_statistic(rank: str) -> str:
    """SQL for the value with this rank (from 0) in ``runs``, which are sorted (lo, hi, n).

    Runs of more than one value lie between the brackets; at most their first
    or last value is ever asked for.
    """
    return f"""aggregate(runs, named_struct('seen', 0L, 'v', CAST(NULL AS double)), (s, r) -> named_struct(
        'seen', s.seen + r.n,
        'v', CASE WHEN {rank} >= s.seen AND {rank} < s.seen + r.n THEN IF({rank} = s.seen, r.lo, r.hi) ELSE s.v END), s -> s.v)"""


def exact_quantiles(
    df: DataFrame, col: str, probs: list[float], by: list[str] | None = None, method: str = "bracket"
) -> DataFrame:
    """One row per group with columns ``q0 … q{k-1}``: the interpolated quantiles of ``col``.

    With ``by`` empty the result always has exactly one row (NULL quantiles on
    empty input).
    """
    by = list(by or [])
    if method == "aggregate":
        agg = df.groupBy(*by).agg(
            F.percentile(F.col(col).cast("double"), [float(p) for p in probs]).alias("_qs")
        )
        return agg.select(*by, *[F.get(F.col("_qs"), i).cast("double").alias(f"q{i}") for i in range(len(probs))])
    if method != "bracket":
        raise ValueError(f"unknown method {method!r}")
    rows = df.select(*by, F.col(col).cast("double").alias("_v"))
    margin = 2.0 / BRACKET_ACCURACY
    edges = [min(max(p + side * margin, 0.0), 1.0) for p in probs for side in (-1, 1)]
    sketch = rows.groupBy(*by).agg(F.percentile_approx("_v", edges, BRACKET_ACCURACY).alias("_edges"))
    if by:
        keys = sketch.select(*[F.col(b).alias(f"_key{i}") for i, b in enumerate(by)], "_edges")
        same = F.lit(True)
        for i, b in enumerate(by):
            same = same & rows[b].eqNullSafe(keys[f"_key{i}"])
        placed = rows.join(keys, same)
    else:
        placed = rows.crossJoin(sketch)
    inside = " OR ".join(f"_v BETWEEN _edges[{2 * i}] AND _edges[{2 * i + 1}]" for i in range(len(probs)))
    runs = (
        placed.filter("_v IS NOT NULL")
        .groupBy(*by, F.expr("size(filter(_edges, e -> e < _v))").alias("_gap"), F.expr(f"IF({inside}, _v, NULL)").alias("_inside"))
        .agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"), F.count(F.lit(1)).alias("n"))
    )
    found = runs.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("lo", "hi", "n"))).alias("runs"), F.sum("n").alias("_n"))
    out = []
    for i, p in enumerate(probs):
        at = f"({float(p)!r}D * (_n - 1))"
        low, high = (_order_statistic(f"CAST({f}{at} AS bigint)") for f in ("floor", "ceil"))
        out.append(F.expr(f"{low} + ({at} - floor{at}) * ({high} - {low})").alias(f"q{i}"))
    return found.select(*by, *out)


def approx_quantiles(df: DataFrame, col: str, probs: list[float], rank_error: float = 0.001) -> DataFrame:
    """Quantiles within ``rank_error`` of the requested rank fraction, from a mergeable sketch.

    One row per probability: ``q``, ``value``. The sketch is partially
    aggregated per partition, so the cost is one pass with no large shuffle.
    """
    accuracy = int(max(1.0, 2.0 / rank_error))
    sketch = df.filter(F.col(col).isNotNull()).agg(
        F.percentile_approx(F.col(col).cast("double"), [float(p) for p in probs], accuracy).alias("vals")
    )
    spark = df.sparkSession
    probs_df = spark.createDataFrame([(i, float(p)) for i, p in enumerate(probs)], "qi int, q double")
    return probs_df.crossJoin(sketch).select("q", F.get(F.col("vals"), F.col("qi")).alias("value"))
