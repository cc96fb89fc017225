"""Approximate nearest neighbours with a hash-prefix forest.

Every tree hashes vectors to long bit strings (signs of random projections) and keeps them in a
sorted array, in which all vectors that share a prefix stand together. A query descends in each
tree to its longest matching prefix and then ascends in all trees at once, a bit at a time, until
the vectors below hold enough candidates. Only those are measured, exactly.

The index is dealt into blocks of bounded size, each with a forest of its own. Blocks of queries
meet all blocks of the index, and the nearest over all blocks are kept.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import table

TREES, BITS = 12, 32
INDEX_BLOCK, QUERY_BLOCK = 2048, 4096
#: The ascent ends when a query's prefixes hold this share of a block, counted once for each tree.
CANDIDATES = 1.6


class PrefixForest:
    """Sorted arrays of hash strings over the rows of ``vectors``, one for each tree."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.middle = vectors.mean(axis=0)
        self.planes = np.random.default_rng(4).normal(size=(vectors.shape[1], TREES * BITS))
        codes = self._codes(vectors)
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=0)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        """The hash string of each vector in each tree, as numbers whose high bits come first."""
        bits = ((vectors - self.middle) @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, enough: float):
        """For each query the rows below its prefixes, at the deepest common level that holds ``enough``."""
        codes = self._codes(queries)
        first, last = np.zeros((2, len(queries), TREES), np.int64)
        undecided = np.arange(len(queries))
        for level in range(BITS, -1, -1):
            low = codes[undecided] >> (BITS - level) << (BITS - level)
            for t in range(TREES):
                first[undecided, t] = np.searchsorted(self.sorted[:, t], low[:, t])
                last[undecided, t] = np.searchsorted(self.sorted[:, t], low[:, t] + (1 << (BITS - level)))
            undecided = undecided[(last - first)[undecided].sum(axis=1) < enough]
            if not len(undecided):
                break
        for q in range(len(queries)):
            found = np.zeros(len(self.vectors), bool)
            for t in range(TREES):
                found[self.order[first[q, t] : last[q, t], t]] = True
            yield np.flatnonzero(found)


def _search(neighbours: int, share: float):
    def search(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(queries) and len(index):
            ids, vectors = index["id"].to_numpy(), np.stack(index["vector"].to_numpy()).astype(np.float64)
            wanted = np.stack(queries["vector"].to_numpy()).astype(np.float64)
            found = PrefixForest(vectors).candidates(wanted, max(share * len(vectors), 2 * neighbours))
            for own, query, rows in zip(queries["id"], wanted, found):
                rows = rows[ids[rows] != own]
                distance = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[rows], distance))[:neighbours]
                parts.append(pd.DataFrame({"query_id": own, "vec_id": ids[rows[best]], "score": distance[best]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def nearest_neighbours(
    vectors: DataFrame, is_query: str, neighbours: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", candidates: float = CANDIDATES
) -> DataFrame:
    """The approximately nearest vectors of every query, by Euclidean distance.

    ``is_query`` is a condition on the column ``id`` that marks the queries among ``vectors``; each
    is compared with all other rows. Returns query_id, rank (from 1, ties to the smaller id),
    vec_id and score (the exact distance in double precision). A query gets fewer rows only where
    there are fewer candidates. Rows without an id and vectors that are null, empty, zero, hold a
    null or non-finite component, or differ in length from the most common length take no part.
    Vectors far from random need a smaller ``candidates`` for the same recall.
    """
    sound = F.expr("size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where("id IS NOT NULL").where(sound)
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.count(F.when(F.expr(is_query), 1)).alias("queries")).collect()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usual = max(lengths, key=lambda r: (r["n"], r["length"]))
    rows = rows.where(F.size("vector") == usual["length"])

    def dealt(frame: DataFrame, name: str, blocks: int, other: str, others: int) -> DataFrame:
        return frame.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    index_blocks, query_blocks = math.ceil(usual["n"] / INDEX_BLOCK), max(math.ceil(usual["queries"] / QUERY_BLOCK), 1)
    index = dealt(rows, "index_block", index_blocks, "query_block", query_blocks)
    queries = dealt(rows.where(is_query), "query_block", query_blocks, "index_block", index_blocks)
    found = (
        queries.groupBy("index_block", "query_block")
        .cogroup(index.groupBy("index_block", "query_block"))
        .applyInPandas(_search(neighbours, candidates), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every vector whose id is divisible by 100."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), "id % 100 = 0")
