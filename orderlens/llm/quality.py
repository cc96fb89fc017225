"""A text quality classifier: kernel ridge regression over document statistics, calibrated.

Every whole text is reduced to a few statistics (shares of kinds of characters, repetition, word
and line lengths). Random Fourier features of them approximate a Gaussian kernel, so a linear fit
separates what a kernel machine would. Each partition of the labelled documents sums its part of
the normal equations, Spark adds the parts, and the driver solves one small system. Isotonic
regression on labelled documents that the fit has not seen turns the result into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from orderlens.llm.storage import saved, table
from orderlens.llm.words import SPACED, split_words

#: Fourier features, width of the kernel in standardised statistics, and ridge penalty for each labelled row.
FEATURES, KERNEL_WIDTH, PENALTY = 160, 4.0, 1e-4
#: Raw scores are calibrated in steps of 1 / STEPS.
STEPS = 500

_CHARACTERS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:'\"()?-",
    "exclamation": b"!",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
    "space": b" \t\r\x0b\x0c",
    "line": b"\n",
}
_KINDS = {name: np.isin(np.arange(256), np.frombuffer(chars, np.uint8)) for name, chars in _CHARACTERS.items()}
_KINDS["beyond_ascii"] = np.arange(256) >= 0x80
STATISTICS = (*_KINDS, "log_bytes", "log_words", "word_bytes", "distinct_words", "repeated_words", "top_word", "log_line")


def _statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; an empty text has zeros."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for words in split_words(texts, SPACED, fold=None):
        sizes = np.diff(words.text_offsets)
        rows = np.flatnonzero(sizes)
        if not len(rows):
            continue
        at, sizes = words.text_offsets[rows], sizes[rows]
        share = [np.add.reduceat(kind[words.data], at, dtype=np.int64) / sizes for kind in _KINDS.values()]
        counts = np.diff(words.offsets)[rows]
        lines = share[list(_KINDS).index("line")] * sizes + 1
        repeated = np.concatenate(([0], np.cumsum(words.hashes[1:] == words.hashes[:-1]), [0]))
        distinct, top, again = np.zeros(len(rows)), np.zeros(len(rows)), np.zeros(len(rows))
        for k, row in enumerate(rows):
            a, b = words.offsets[row], words.offsets[row + 1]
            if b > a:
                ordered = np.sort(words.hashes[a:b])
                edges = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
                # Long texts repeat more words than short ones of the same kind, about with the square root.
                distinct[k] = (len(edges) - 1) / (b - a) * np.log1p(b - a)
                top[k] = np.diff(edges).max() / (b - a)
                again[k] = (repeated[b - 1] - repeated[a]) / (b - a)
        out[words.first_row + rows] = np.stack(
            [*share, np.log1p(sizes), np.log1p(counts), sizes / np.maximum(counts, 1), distinct, again, top, np.log(sizes / lines)], axis=1
        )
    return out


def _slices(rows: np.ndarray, size: int = 1_000) -> Iterator[np.ndarray]:
    """Runs of rows short enough that their kernel features take little memory."""
    return (rows[i : i + size] for i in range(0, len(rows), size))


def _matrix(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(len(statistics), len(STATISTICS))


@dataclass(frozen=True)
class QualityModel:
    """Standardisation, Fourier features, ridge weights and the calibration's steps."""

    means: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    raw: Sequence[float] = (0.0, 1.0)
    calibrated: Sequence[float] = (0.0, 1.0)

    def features(self, statistics: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(20)
        directions = draw.normal(0, 1 / KERNEL_WIDTH, (statistics.shape[1], FEATURES))
        phases = draw.uniform(0, 2 * np.pi, FEATURES)
        standard = np.clip((statistics - self.means) / self.scales, -8, 8)
        return np.hstack([np.cos(standard @ directions + phases), np.ones((len(standard), 1))])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        parts = [self.features(rows) @ self.weights for rows in _slices(statistics)]
        return np.clip(np.concatenate([np.zeros(0), *parts]), -1, 2)

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        raw = self.raw_scores(statistics)
        # A thousandth of the raw score keeps the order of texts that share a calibration step.
        return 0.999 * np.interp(raw, self.raw, self.calibrated) + 0.001 * np.clip(raw, 0, 1)

    def score(self, text: Column | str) -> Column:
        """The calibrated score of whole texts; null counts as empty."""
        return F.arrow_udf(lambda texts: pa.array(self.scores(_statistics(texts))), DoubleType())(text)


def _isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            last = blocks[-1]
            blocks[-1] = [(last[0] * last[1] + v * w) / (last[1] + w), last[1] + w, last[2] + n]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def fit_quality(
    documents: DataFrame, labels: DataFrame, usable: Column, calibrates: Column,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> QualityModel:
    """Fit a classifier on all labelled documents whose ``id`` is ``usable``.

    ``usable`` and ``calibrates`` are conditions on a column ``id``; rows that meet the second
    serve calibration only. Rows without id, label or match are left out. Without any labels every
    text scores 1, so nothing is rejected unseen.
    """
    columns = F.arrow_udf(lambda texts: pa.array(list(_statistics(texts)), pa.list_(pa.float64())), ArrayType(DoubleType()))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where(usable & F.col("label").isNotNull())
    rows = saved(
        documents.select(F.col(id_col).alias("id"), columns(F.col(text_col)).alias("s")).where(usable)
        .join(known, "id").select("s", "label", calibrates.alias("calibrates"))
    )
    moments = rows.agg(
        F.count("*"), *[f(F.get("s", F.lit(i))) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS))]
    ).first()
    if not moments[0]:
        return QualityModel(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), np.append(np.zeros(FEATURES), 1.0))
    means, scales = np.array(moments[1:], float).reshape(2, -1)
    start = QualityModel(means, np.where(scales > 1e-9, scales, 1.0), np.zeros(FEATURES + 1))

    size = FEATURES + 1
    names = [f"c{j}" for j in range(size + 1)]

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            for rows in _slices(np.column_stack((_matrix(batch["s"]), batch["label"].to_numpy()))):
                x = start.features(rows[:, :-1])
                total += x.T @ np.column_stack((x, rows[:, -1]))
        yield pa.RecordBatch.from_arrays([*map(pa.array, total.T), pa.array(np.arange(size, dtype=np.int32))], [*names, "row"])

    fitted = rows.where(~F.col("calibrates")).select("s", "label")
    sums = fitted.mapInArrow(partial_sums, ", ".join(f"{c} double" for c in names) + ", row int")
    equations = np.zeros((size, size + 1))
    for r in sums.groupBy("row").agg(*[F.sum(c) for c in names]).collect():
        equations[r[0]] = r[1:]
    n = max(equations[-1, -2], 1.0)
    weights = np.linalg.solve(equations[:, :-1] + PENALTY * n * np.eye(size), equations[:, -1])
    fit = QualityModel(start.means, start.scales, weights)

    raw = F.arrow_udf(lambda s: pa.array(fit.raw_scores(_matrix(s))), DoubleType())
    steps = (
        rows.where("calibrates").select(raw("s").alias("raw"), "label")
        .groupBy(F.floor(F.col("raw") * STEPS).alias("step")).agg(F.avg("raw"), F.avg("label"), F.count("*"))
        .orderBy("step").collect()
    )
    if not steps:
        return fit
    _, at, share, count = np.array(steps, float).T
    return QualityModel(fit.means, fit.scales, weights, at, _isotonic(share, count))


def _remainder(id_col: str, parts: int = 5) -> Column:
    """Spread ids over ``parts`` shares in a way that any system can repeat."""
    return F.crc32(F.col(id_col).cast("string")) % parts


def fit_document_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> QualityModel:
    """The classifier of the ``labels`` table; a fifth of all ids is held out, another one calibrates."""
    return fit_quality(documents, table(spark, data_dir, "labels"), _remainder("id") != 0, _remainder("id") == 4)


def document_quality(spark: SparkSession, data_dir: str, accept: float = 0.3) -> DataFrame:
    """The quality score of every document, and whether it reaches ``accept``."""
    documents = table(spark, data_dir, "documents")
    score = fit_document_quality(spark, documents, data_dir).score("text")
    return documents.select("doc_id", F.coalesce(_remainder("doc_id") == 0, F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= accept).cast("int")
    )
