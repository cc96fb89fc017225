"""Whitening of embeddings: the leading principal components, found without ever holding the data.

Only products of the covariance with a narrow block of directions are needed, and each is one pass:
every partition sums Xc'(Xc Q) over its centred vectors, and Spark adds these sums. A few Lanczos
steps bound the spectrum. Then, until every wanted component is certified by its residual, a
Chebyshev recurrence of such passes damps the part of the spectrum below the block, QR makes the
block orthonormal, and Rayleigh-Ritz turns it into eigenvectors. What reaches the driver has the
size of the block, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import saved, table

#: Extra directions in the block; the filter damps what lies below them.
GUARD = 16
#: Passes of a filter, steps that bound the spectrum, and filters at most.
DEGREE, LANCZOS_STEPS, MAX_FILTERS = 12, 8, 40
#: A component is certified when its residual is below this share of the largest eigenvalue.
TOLERANCE = 1e-13
#: Vectors stored side by side as one block of numbers.
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Components:
    """Leading eigenpairs of a covariance matrix: ``values`` fall, ``vectors`` are the columns."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total_variance: float


def _summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], rows: int, columns: int) -> np.ndarray:
    """The sum of ``part(block)`` over all blocks of vectors: added up in each task, then by Spark."""
    names = [f"c{j}" for j in range(columns)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, columns))
        for batch in batches:
            for width, data in zip(batch["width"].to_pylist(), batch["data"]):
                total += part(np.frombuffer(data.as_buffer(), np.float64).reshape(-1, width))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(rows)), *map(pa.array, total.T)], ["row", *names])

    parts = blocks.mapInArrow(sums, ", ".join(["row bigint", *(f"{c} double" for c in names)]))
    out = np.zeros((rows, columns))
    for r in parts.groupBy("row").agg(*[F.sum(c) for c in names]).collect():
        out[r[0]] = r[1:]
    return out


def _filtered(product: Callable[[np.ndarray], np.ndarray], block: np.ndarray, low: float, high: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``: small on [low, high], large above."""
    center, half = (low + high) / 2, (high - low) / 2
    before, now = block, (product(block) - center * block) / half
    for _ in range(DEGREE - 1):
        before, now = now, 2 * (product(now) - center * now) / half - before
        scale = np.abs(now).max()
        before, now = before / scale, now / scale
    return now


def _lower_bound(product: Callable[[np.ndarray], np.ndarray], size: int, draw: np.random.Generator) -> float:
    """A bound below the spectrum from a few Lanczos steps; a covariance has nothing below 0."""
    basis = [v / np.linalg.norm(v) for v in [draw.normal(size=size)]]
    alpha, beta = [], []
    for _ in range(min(LANCZOS_STEPS, size)):
        step = product(basis[-1][:, None])[:, 0]
        alpha.append(float(step @ basis[-1]))
        for _ in range(2):
            step = step - np.array(basis).T @ (np.array(basis) @ step)
        beta.append(float(np.linalg.norm(step)))
        if beta[-1] <= 1e-12 * max(abs(alpha[0]), 1e-300):
            break
        basis.append(step / beta[-1])
    ritz = np.linalg.eigvalsh(np.diag(alpha) + np.diag(beta[: len(alpha) - 1], 1) + np.diag(beta[: len(alpha) - 1], -1))
    return max(0.0, float(ritz[0]) - beta[-1])


def leading_components(blocks: DataFrame, n: int, mean: np.ndarray, total_variance: float, count: int) -> Components:
    """The ``count`` leading eigenpairs of the covariance (divisor ``n``) of centred blocks of vectors.

    Directions without variance are left out. Fails if the residuals do not get small enough.
    """
    size = len(mean)
    width = min(size, count + GUARD)
    count = min(count, size)
    product = lambda q: _summed(blocks, lambda x: x.T @ (x @ q), size, q.shape[1]) / n
    draw = np.random.default_rng(7)
    block = np.linalg.qr(draw.normal(size=(size, width)))[0]
    low = _lower_bound(product, size, draw) if width < size else 0.0
    for _ in range(MAX_FILTERS):
        image = product(block)
        ritz, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residuals = np.linalg.norm(image - block * ritz, axis=0)[:count]
        if (residuals <= TOLERANCE * max(ritz[0], 1e-300) * np.sqrt(size)).all():
            kept = np.flatnonzero(ritz[:count] > 1e-12 * max(ritz[0], 1e-300))
            return Components(n, mean, ritz[kept], block[:, kept], total_variance)
        # The lowest direction of the block bounds the unwanted part; the bound rises as the block improves.
        high = max(ritz[-1], low + 1e-9 * ritz[0])
        block = np.linalg.qr(_filtered(product, block, low, high))[0]
    raise ArithmeticError(f"components not certified after {MAX_FILTERS} filters; largest residual {residuals.max():.3g}")


def _centred_blocks(vectors: DataFrame, mean: np.ndarray) -> DataFrame:
    """The vectors minus their mean, stored in blocks of doubles."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                rows = batch["x"].slice(start, BLOCK_ROWS)
                data = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1) - mean
                yield pa.RecordBatch.from_arrays([pa.array([len(mean)]), pa.array([data.tobytes()])], ["width", "data"])

    return saved(vectors.select("x").mapInArrow(blocks, "width bigint, data binary"))


def whiten(
    embeddings: DataFrame, transform: Callable[[Column], Column], components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Coordinates of every vector along the leading components, each with mean 0 and variance 1.

    ``transform`` turns an entry (a double) into the whole number that is analysed. Rows whose vector is
    null, empty, or holds null or non-finite entries are left out, and so are vectors of another length than
    most (of equally frequent lengths the longest counts). Repeated rows count each time and keep their own
    rows. Directions without variance have no component, so equal vectors alone give no rows.

    Returns for each vector and component: the id as ``vec_id``, ``component`` (from 1, variance
    falling), ``n`` vectors, ``deviation`` (the exact sum over dimensions of (n * x - sum of x)^2),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``, the
    largest absolute entry of the whitened coordinates' covariance minus the identity.
    """
    spark = embeddings.sparkSession
    entries = F.col(vector_col).cast("array<double>")
    good = F.forall(entries, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))) & (F.size(entries) > 0)
    vectors = embeddings.where(F.col(vector_col).isNotNull() & good).select(
        F.col(id_col).alias("vec_id"), F.transform(entries, lambda c: transform(c).cast("bigint")).alias("x")
    )
    lengths = vectors.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    schema = "vec_id {}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double".format(
        embeddings.schema[id_col].dataType.simpleString()
    )
    if lengths is None:
        return spark.createDataFrame([], schema)
    size, n = lengths
    vectors = vectors.where(F.size("x") == size)
    # Whole numbers are added exactly, in any order.
    sums = np.array(vectors.select(*[F.get("x", F.lit(i)).alias(f"x{i}") for i in range(size)]).agg(*[F.sum(f"x{i}") for i in range(size)]).first(), np.int64)
    blocks = _centred_blocks(vectors, sums / n)
    variance = float(_summed(blocks, lambda x: np.array([[np.square(x).sum()]]), 1, 1)[0, 0]) / n
    found = leading_components(blocks, n, sums / n, variance, components)
    to_unit = found.vectors / np.sqrt(found.values)
    many = len(found.values)
    if not many:
        return spark.createDataFrame([], schema)
    covariance = _summed(blocks, lambda x: (x @ to_unit).T @ (x @ to_unit), many, many) / n
    means = _summed(blocks, lambda x: (x @ to_unit).sum(axis=0)[None], 1, many)[0] / n
    error = float(np.abs(covariance - np.outer(means, means) - np.eye(many)).max())

    @F.arrow_udf("struct<deviation:bigint, whitened:array<double>>")
    def coordinates(xs: pa.Array) -> pa.Array:
        x = xs.flatten().to_numpy(zero_copy_only=False).reshape(len(xs), size)
        deviation = np.square(x * n - sums).sum(axis=1)
        unit = (x - sums / n) @ to_unit
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * many), pa.array(unit.ravel()))
        return pa.StructArray.from_arrays([pa.array(deviation), lists], ["deviation", "whitened"])

    explained = F.array(*[F.lit(float(e)) for e in found.values / variance])
    return (
        vectors.select("vec_id", coordinates("x").alias("w")).select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened"))
        .select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
            F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, in steps of 1/64, along their 32 leading components."""
    return whiten(table(spark, data_dir, "embeddings"), lambda c: F.floor(c * 64) + 1_000_000)
