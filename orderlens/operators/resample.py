"""Resampling at scale: bootstrap intervals and simulated power.

* Proportions (0/1 outcomes): resampling an arm of n units with x successes
  with replacement gives Binomial(n, x/n) successes, so each replicate is two
  binomial draws from the arm's sufficient statistics. Spark reduces the units
  to those counts; one generator per group, seeded by (seed, group), draws all
  of its replicates.
* Means: rows are dealt by a hash of their key into a fixed number of blocks,
  each reduced to its sum and count. Every replicate gives each block a
  Poisson(1) weight. After the one pass over the rows the cost does not depend
  on how many there are.
* Power: draws with replacement from each pool are rank positions drawn from
  hashes, looked up in the pool's cumulative value counts.

Every draw depends only on the seed and stable keys, never on partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.hashing import hashed_uniform
from orderlens.operators.ranks import cumulative_counts


def _binomial_replicates(seed: int, reps: int):
    def draw(batches):
        for pdf in batches:
            for gid, n_c, x_c, n_t, x_t in pdf[["_gid", "n_c", "x_c", "n_t", "x_t"]].itertuples(index=False):
                rng = np.random.default_rng([int(seed), int(gid) & 0xFFFFFFFFFFFFFFFF])
                shares = [rng.binomial(int(n), x / n, reps) / n if n > 0 else np.full(reps, np.nan) for n, x in ((n_c, x_c), (n_t, x_t))]
                yield pd.DataFrame({"_gid": gid, "rep": np.arange(reps), "diff": shares[0] - shares[1]})

    return draw


def _with_group_id(counts: DataFrame, keys: list[str]) -> DataFrame:
    group_id = F.xxhash64(*[F.col(k).cast("string") for k in keys], F.col("outcome"))
    return counts.select(*keys, "outcome", group_id.alias("_gid"), *[F.col(c).cast("long").alias(c) for c in ("n_c", "x_c", "n_t", "x_t")])


def proportion_diff_replicates(
    counts: DataFrame, keys: list[str] | None = None, reps: int = 10_000, seed: int = 42
) -> DataFrame:
    """Bootstrap replicates of p_c − p_t per (keys…, outcome): keys…, outcome, rep, diff.

    ``counts`` has one row per group and outcome with n_c, x_c, n_t, x_t. Each
    group's draws are seeded by a hash of its own key values, so adding or
    removing other groups leaves them unchanged. An arm without units gives NaN.
    """
    keys = list(keys or [])
    groups = _with_group_id(counts, keys)
    draws = groups.mapInPandas(_binomial_replicates(seed, reps), "_gid long, rep long, diff double")
    return groups.select(*keys, "outcome", "_gid").join(draws, "_gid").drop("_gid")


def bootstrap_proportion_diff(
    counts: DataFrame, keys: list[str] | None = None, reps: int = 10_000, seed: int = 42
) -> DataFrame:
    """Bootstrap of p_c − p_t per (keys…, outcome) from arm counts.

    Returns keys…, outcome, mean_diff, lower (2.5th percentile), upper
    (97.5th), share_positive.
    """
    groups = [*(keys or []), "outcome"]
    tails = F.percentile("diff", [0.025, 0.975])
    return proportion_diff_replicates(counts, keys, reps, seed).groupBy(*groups).agg(
        F.avg("diff").alias("mean_diff"), F.get(tails, F.lit(0)).alias("lower"), F.get(tails, F.lit(1)).alias("upper"),
        F.avg((F.col("diff") > 0).cast("double")).alias("share_positive"),
    )


# Rows are reduced to so many blocks before their mean is bootstrapped.
BLOCKS = 16_384


def _weighted_blocks(seed: int, reps: int, k: int, by: list[str]):
    """Sums over the blocks of each batch and group, with the weights of every replicate."""
    names = [f"{x}{i}" for i in range(k) for x in "sw"]

    def totals(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros((reps, 2 * k))
        for block, row in zip(rows["block"], rows[names].to_numpy(dtype="float64")):
            weights = np.random.default_rng([int(seed), int(block)]).poisson(1.0, reps)
            total += weights[:, None] * row
        return pd.DataFrame(total, columns=names).assign(rep=np.arange(reps))

    def draw(batches):
        for pdf in batches:
            for key, rows in pdf.groupby(by, dropna=False) if by else [((), pdf)]:
                yield totals(rows).assign(**dict(zip(by, key)))

    return draw


def poisson_bootstrap_means(
    df: DataFrame, key: str, cols: list[str], reps: int = 2000, seed: int = 42, level: float = 0.95,
    by: list[str] | None = None, blocks: int = BLOCKS,
) -> DataFrame:
    """Percentile bootstrap interval of the mean of each column (Poisson-weighted blocks).

    Returns one row per group and column: by…, metric, mean (the exact sample mean), lower, upper. A
    group's rows depend on no other group. Rows with a NULL in ``by`` are left out.
    """
    by = list(by or [])
    for b in by:
        df = df.filter(F.col(b).isNotNull())
    k = len(cols)
    values = [F.col(c).cast("double") for c in cols]
    sums = [x for i, v in enumerate(values) for x in (F.coalesce(F.sum(v), F.lit(0.0)).alias(f"s{i}"), F.count(v).cast("double").alias(f"w{i}"))]
    blocked = df.groupBy(*by, F.pmod(F.xxhash64(F.col(key)), F.lit(blocks)).alias("block")).agg(*sums)
    fields = ", ".join([*(f"{x}{i} double" for i in range(k) for x in "sw"), "rep long", *(f"{b} {df.schema[b].dataType.simpleString()}" for b in by)])
    replicates = (
        blocked.mapInPandas(_weighted_blocks(seed, reps, k, by), fields)
        .groupBy(*by, "rep").agg(*[F.try_divide(F.sum(f"s{i}"), F.sum(f"w{i}")).alias(f"m{i}") for i in range(k)])
    )
    alpha = (1.0 - level) / 2.0
    tails = replicates.groupBy(*by).agg(*[F.percentile(f"m{i}", [alpha, 1.0 - alpha]).alias(f"t{i}") for i in range(k)])
    means = df.groupBy(*by).agg(*[F.avg(v).alias(f"mean{i}") for i, v in enumerate(values)])
    stack = ", ".join(f"'{c}', mean{i}, get(t{i}, 0), get(t{i}, 1)" for i, c in enumerate(cols))
    both = means.join(tails, by) if by else means.crossJoin(tails)
    return both.selectExpr(*by, f"stack({k}, {stack}) as (metric, mean, lower, upper)")


# A pool's rank positions are looked up by so many equal cells.
LOOKUP_CELLS = 1_024


def draw_with_replacement(
    pools: DataFrame, group_col: str, value_col: str, sizes: list[int], reps: int, seed: int
) -> DataFrame:
    """For every (n in sizes, replicate, group): n draws with replacement from the group's pool.

    Returns n, rep, group, j, value. A draw picks a uniform rank position k in
    [0, N_group) from a hash and takes the value whose cumulative-count
    interval holds k. The pool's positions are cut into ``LOOKUP_CELLS`` equal
    cells, so the lookup is an equi-join on (group, cell) plus a range filter,
    and its table has one row per distinct value and at most one more per cell.
    """
    spark = pools.sparkSession
    dist = cumulative_counts(pools, value_col, by=[group_col])
    sizes_df = spark.createDataFrame([(int(n),) for n in sorted(set(sizes))], "n int")
    group_sizes = dist.select(group_col, "n").distinct().withColumnRenamed("n", "pool_size")
    grid = (
        spark.range(reps)
        .withColumnRenamed("id", "rep")
        .crossJoin(sizes_df)
        .crossJoin(group_sizes)
        .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    )
    u = hashed_uniform(seed, F.col("n"), F.col("rep"), F.col(group_col).cast("string"), F.col("j"))
    grid = grid.withColumn("k", F.floor(u * F.col("pool_size")).cast("long")).withColumn(
        "cell", F.expr(f"k * {LOOKUP_CELLS} div pool_size")
    )
    cells = dist.select(
        F.col(group_col).alias("_g"),
        "value",
        "cum_before",
        "cum",
        F.explode(
            F.expr(f"sequence(cum_before * {LOOKUP_CELLS} div n, (cum - 1) * {LOOKUP_CELLS} div n)")
        ).alias("_cell"),
    )
    joined = grid.join(
        cells,
        (grid[group_col] == cells["_g"]) & (grid["cell"] == cells["_cell"])
        & (grid["k"] >= cells["cum_before"]) & (grid["k"] < cells["cum"]),
        "inner",
    )
    return joined.select("n", "rep", F.col(group_col), "j", F.col("value").cast("double").alias("value"))
