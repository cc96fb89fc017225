"""Near-duplicate documents: many hash minima, banding, exact confirmation and connected components.

Documents are compared as sets of word shingles. Two documents are linked when the Jaccard
similarity of their sets reaches a threshold, and a group is everything reachable over links.

1. One pass over the texts gives each document the size of its set, a hash of the whole set and
   the minima of many universal hash functions. Documents with equal sets become one node, so
   copies, however many, cost nothing afterwards.
2. Nodes that agree in all minima of a band share a bucket. At the threshold a pair misses every
   bucket with a chance of about 4 in 10 million.
3. In each bucket all nodes are compared, on their full sets, with the node that lies in the most
   crowded buckets. What a node shares with that center, and in which classes the differences fall,
   bounds its similarity to every other node.
4. That bound is evaluated for nodes that are not yet connected, in blocks inside a task. In each round
   such a node is compared in full with the most promising others only, which usually connects it, and
   what is connected needs no comparison any more. Rounds go on until no pair that may be
   linked is left, so no link between groups is lost, and a bucket of thousands of near copies costs
   a few comparisons a node. Pairs whose signatures differ too much are dropped unread.
5. Alternating large-star and small-star steps turn links into components.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from orderlens.llm.components import connected_components
from orderlens.llm.storage import saved, table
from orderlens.llm.words import SPACED, mix, shingles, split_words

BANDS = 20
BAND_ROWS = 4
#: A pair is dropped unread when its signatures agree in so much less than the threshold: 6 standard deviations.
SIGNATURE_SLACK = 0.25
#: Differences from a center are told apart in so many times 64 classes.
CLASS_WORDS = 4
#: Nodes of a bucket that are looked at together, and how many more candidates a node gets in each further round.
BLOCK_NODES, MORE_CANDIDATES = 1_000, 16

_draws = mix(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64))
_FACTORS, _SHIFTS = _draws[::2] | np.uint64(1), _draws[1::2]

_SIGNATURE = "struct<n_shingles:bigint, node:bigint, buckets:array<bigint>, signature:binary>"


def _distinct_shingles(texts: pa.Array, size: int):
    """For each run of texts: the sorted distinct shingles of each."""
    for words in split_words(texts, SPACED):
        hashes, offsets = shingles(words, size)
        yield [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


def _set_hash(shingle_set: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingle_set.tobytes(), digest_size=8).digest(), "little", signed=True)


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of hash minima for each set; none of the sets is empty."""
    values = np.concatenate(sets)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    return np.stack([np.minimum.reduceat(values * a + b, starts) for a, b in zip(_FACTORS, _SHIFTS)], axis=1)


def _signatures(size: int):
    @F.arrow_udf(_SIGNATURE)
    def signatures(texts: pa.Array) -> pa.Array:
        counts, nodes, buckets, digests = [], [], [], []
        for sets in _distinct_shingles(texts, size):
            full = [s for s in sets if len(s)]
            if full:
                minima = _minima(full)
                bands = minima.reshape(len(full), BANDS, BAND_ROWS)
                keys = np.zeros((len(full), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    keys = mix(keys ^ bands[:, :, k])
                rows = iter(zip(keys.view(np.int64), (mix(minima) >> np.uint64(56)).astype(np.uint8)))
            for s in sets:
                counts.append(len(s))
                key, digest = next(rows) if len(s) else (None, None)
                nodes.append(_set_hash(s) if len(s) else None)
                buckets.append(key)
                digests.append(None if digest is None else digest.tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(buckets, pa.list_(pa.int64())), pa.array(digests, pa.binary())],
            ["n_shingles", "node", "buckets", "signature"],
        )

    return signatures


def _shingle_sets(size: int):
    @F.arrow_udf("struct<node:bigint, shingles:array<bigint>>")
    def shingle_sets(texts: pa.Array) -> pa.Array:
        sets = [s for run in _distinct_shingles(texts, size) for s in run]
        nodes = [_set_hash(s) if len(s) else None for s in sets]
        offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
        return pa.StructArray.from_arrays([pa.array(nodes, pa.int64()), lists], ["node", "shingles"])

    return shingle_sets


@F.arrow_udf(DoubleType())
def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """The share of equal minima of two signatures."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1) for x in (left, right))
    return pa.array((a == b).mean(axis=1) if len(a) else [], pa.float64())


def _with_both(pairs: DataFrame, of: DataFrame, value: str) -> DataFrame:
    """The pairs (a, b) of nodes with a value of each end."""
    for end in ("a", "b"):
        pairs = pairs.join(of.select(F.col("node").alias(end), F.col(value).alias(f"{value}_{end}")), end)
    return pairs


def _similar(common: Column, n_a: str, n_b: str, percent: int) -> Column:
    """Whether sets of these sizes reach the similarity, in whole numbers."""
    return common * (100 + percent) >= percent * (F.col(n_a) + F.col(n_b))


def _classes(shingles: str) -> list[Column]:
    """Which of CLASS_WORDS * 64 classes hold any of these shingles, as bits."""
    bit = "shiftleft(1L, CAST(x & 63 AS INT))"
    return [
        F.expr(f"aggregate({shingles}, 0L, (seen, x) -> seen | IF(pmod(x >> 6, {CLASS_WORDS}) = {word}, {bit}, 0L))").alias(f"{shingles}{word}")
        for word in range(CLASS_WORDS)
    ]


_CLASS_COLUMNS = [f"{kind}{word}" for kind in ("lacking", "extra") for word in range(CLASS_WORDS)]


def _promising(percent: int, candidates: int):
    """For the unconnected nodes of a block: the most similar others that a bucket's other block may hold."""

    def columns(members: pa.ListScalar) -> dict[str, np.ndarray]:
        rows = members.values
        return {f.name: rows.field(f.name).to_numpy(zero_copy_only=False) for f in rows.type if f.name != "tested"} | {
            kind: np.stack([rows.field(f"{kind}{w}").to_numpy() for w in range(CLASS_WORDS)]) for kind in ("lacking", "extra")
        } | {"tested": rows.field("tested").to_pylist()}

    def only(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The classes that ``a`` has and ``b`` lacks: so many shingles, at least, are in a and not in b."""
        return sum(np.bitwise_count(x & ~y).astype(np.int64) for x, y in zip(a, b))

    def pairs(main: int, left: dict, right: dict) -> list[dict]:
        found = []
        for i in np.flatnonzero(left["root"] != main):
            lacking, extra = left["lacking"][:, i, None], left["extra"][:, i, None]
            n, common = left["n"][i], left["common"][i]
            # Two nodes share at most what both have of the center and what both have besides.
            shared = np.minimum(right["common"] - only(lacking, right["lacking"]), common - only(right["lacking"], lacking))
            shared += np.minimum(right["n"] - right["common"] - only(right["extra"], extra), n - common - only(extra, right["extra"]))
            sizes = right["n"] + n
            possible = (shared * (100 + percent) >= percent * sizes) & (right["root"] != left["root"][i])
            if left["tested"][i]:
                possible &= ~np.isin(right["node"], left["tested"][i])
            at = np.flatnonzero(possible)
            scores = shared[at] / sizes[at]
            for k in np.argsort(-scores, kind="stable")[:candidates]:
                found.append({"a": int(left["node"][i]), "b": int(right["node"][at[k]]), "score": float(scores[k])})
        return found

    @F.arrow_udf("array<struct<a:bigint, b:bigint, score:double>>")
    def promising(main: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
        rows = [pairs(m.as_py(), columns(x), columns(y)) for m, x, y in zip(main, left, right)]
        return pa.array(rows, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64()), ("score", pa.float64())])))

    return promising


def _blocks(around: DataFrame, roots: DataFrame, tested: DataFrame) -> DataFrame:
    """Members of the buckets that are not connected as a whole, in blocks: (bucket, main, block, members)."""
    rows = (
        around.join(roots.withColumnRenamed("vertex", "node"), "node", "left").withColumn("root", F.coalesce("root", "node"))
        .join(tested, "node", "left").withColumn("tested", F.coalesce("tested", F.array().cast("array<bigint>")))
    )
    split = rows.groupBy("bucket").agg(
        F.max(F.struct("is_center", "root"))["root"].alias("main"), F.count("*").alias("members"), (F.min("root") != F.max("root")).alias("apart")
    ).where("apart")
    rows = rows.join(split, "bucket").withColumn("block", F.expr(f"pmod(xxhash64(node), ceil(members / {BLOCK_NODES}))"))
    member = F.struct("node", "n", "common", "root", "tested", *_CLASS_COLUMNS)
    return rows.groupBy("bucket", "main", "block").agg(F.collect_list(member).alias("members"))


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Each pair (center a, node b) with the number of common shingles and the classes of the others."""
    both = _with_both(pairs, sets, "shingles").withColumn("shared", F.array_intersect("shingles_a", "shingles_b"))
    differences = both.select(
        "a", "b", F.size("shared").alias("common"),
        F.array_except("shingles_a", "shared").alias("lacking"), F.array_except("shingles_b", "shared").alias("extra"),
    )
    return differences.select("a", "b", "common", *_classes("lacking"), *_classes("extra"))


def _links(members: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all nodes that any chain of links within the buckets connects.

    ``members``: (bucket, node, n, weight), with the size of its set and how central the node is.
    """
    center = members.groupBy("bucket").agg(F.max(F.struct("weight", "node", "n")).alias("center"))
    spokes = members.join(center, "bucket").where("node <> center.node").select(
        "bucket", F.col("center.node").alias("a"), F.col("center.n").alias("n_a"), F.col("node").alias("b"), F.col("n").alias("n_b")
    )
    measured = saved(_measured(spokes.select("a", "b").distinct(), sets))
    spokes = saved(spokes.join(measured, ["a", "b"]).withColumn("linked", _similar(F.col("common"), "n_a", "n_b", percent)))
    links = saved(spokes.where("linked").select("a", "b").distinct())
    itself = center.select(
        "bucket", "center.node", "center.n", F.col("center.n").alias("common"), F.lit(True).alias("is_center"), *[F.lit(0).cast("bigint").alias(c) for c in _CLASS_COLUMNS]
    )
    around = saved(
        spokes.select("bucket", F.col("b").alias("node"), F.col("n_b").alias("n"), "common", F.lit(False).alias("is_center"), *_CLASS_COLUMNS)
        .unionByName(itself).join(spokes.where("NOT linked").select("bucket").distinct(), "bucket", "left_semi")
    )
    compared, candidates = links.limit(0), 1
    while True:
        both_ways = compared.select(F.col("a").alias("node"), "b").union(compared.select("b", "a"))
        blocks = saved(_blocks(around, connected_components(links), both_ways.groupBy("node").agg(F.collect_list("b").alias("tested"))))
        pairs = blocks.where(F.exists("members", lambda m: m["root"] != F.col("main"))).join(blocks.select("bucket", F.col("members").alias("others")), "bucket")
        found = pairs.select(F.explode(_promising(percent, candidates + 1)("main", "members", "others")).alias("p")).select("p.*")
        best = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("score"), "b"))
        ranked = saved(found.distinct().withColumn("place", best).where(F.col("place") <= candidates + 1))
        if ranked.isEmpty():
            return links
        found = saved(ranked.where(F.col("place") <= candidates).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        close = _with_both(found, signatures, "signature").where(_agreement("signature_a", "signature_b") >= percent / 100 - SIGNATURE_SLACK)
        common = F.size(F.array_intersect("shingles_a", "shingles_b"))
        confirmed = _with_both(_with_both(close.select("a", "b"), sets, "shingles"), signatures, "n").where(_similar(common, "n_a", "n_b", percent))
        links = saved(links.union(confirmed.select("a", "b")))
        if ranked.where(F.col("place") > candidates).isEmpty():  # no node has a candidate left
            return links
        compared, candidates = saved(compared.union(found)), candidates * MORE_CANDIDATES


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row for each row of ``documents``: the id (as ``doc_id``), ``n_shingles`` (set
    size), ``component_id`` (the smallest id that links reach, its own included) and ``kept`` (the
    id is the component's). Words end at white space and A-Z count as a-z. A text with fewer words
    than a shingle is one shingle; null, empty and blank texts have an empty set and stand alone.
    Repeated ids stay separate rows; rows without an id join groups but never name them, and are
    kept only in a group where no row has an id. Other columns are ignored.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = saved(docs.select("id", _signatures(shingle_words)("text").alias("s")).select("id", "s.*"))
    nodes = signed.where("node IS NOT NULL").dropDuplicates(["node"])
    rows = nodes.select("id", "node", F.explode("buckets").alias("bucket"))
    crowded = rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    rows = saved(rows.join(crowded, "bucket"))

    wanted = rows.select(F.col("id").alias("wanted")).distinct()
    texts = docs.join(wanted, docs["id"].eqNullSafe(wanted["wanted"]), "left_semi")
    sets = saved(texts.select(_shingle_sets(shingle_words)("text").alias("s")).select("s.*").where("node IS NOT NULL"))
    signatures = saved(
        nodes.join(rows.groupBy("node").agg(F.sum("members").alias("weight")), "node")
        .select("node", "signature", "weight", F.col("n_shingles").alias("n"))
    )
    links = _links(rows.select("bucket", "node").join(signatures.drop("signature"), "node"), signatures, sets, percent)

    components = connected_components(links)
    names = (
        signed.where("node IS NOT NULL").groupBy("node").agg(F.min("id").alias("id"))
        .join(components.withColumnRenamed("vertex", "node"), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    lowest = names.groupBy("root").agg(F.min("id").alias("component_id"))
    named = names.join(lowest, "root").select("node", "component_id", F.lit(True).alias("named"))
    component = F.when(F.col("named"), F.col("component_id")).otherwise(F.col("id"))
    return signed.join(named, "node", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of three words, similarity of 0.85 or more."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, percent=85)
