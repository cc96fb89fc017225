"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, weighted by how often each occurs. For each of its components a
fingerprint samples one word and a quantised weight, with gamma-distributed draws that depend on
the word alone. Two texts agree in a component with a chance equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import table
from orderlens.llm.words import SPACED, mix, split_words

COMPONENTS = 96
#: Draws come from three tables of so many rows; each word picks one row of each by its hash.
_ROWS = 1 << 13


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For words x components: r and log c with r, c ~ Gamma(2, 1), and b - 1 with b uniform."""
    number = np.arange(1, 5 * _ROWS * COMPONENTS + 1, dtype=np.uint64)
    uniform = ((mix(number) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)
    u = uniform.reshape(5, _ROWS, COMPONENTS)
    r, c = -np.log(u[0] * u[1]), -np.log(u[2] * u[3])
    return r.astype(np.float32), np.log(c).astype(np.float32), (u[4] - 1).astype(np.float32)


def _sample(words: np.ndarray) -> np.ndarray:
    """The fingerprint of a bag of word hashes: 16 bits for each component."""
    r_table, log_c_table, b_table = _draws()
    distinct, weights = np.unique(words, return_counts=True)
    rows = distinct.astype(np.int64) & (_ROWS - 1), (distinct >> np.uint64(13)).astype(np.int64) & (_ROWS - 1), (distinct >> np.uint64(26)).astype(np.int64) & (_ROWS - 1)
    r, b = r_table[rows[0]], b_table[rows[2]]
    # log a = log c - r (t - b + 1) with t = floor(log(weight) / r + b); t is 0 for words that occur once.
    log_a = log_c_table[rows[1]] + r * b
    steps = np.zeros(0, np.float32)
    often = np.flatnonzero(weights > 1)
    place = np.full(len(distinct), -1)
    if len(often):
        steps = np.floor(np.log(weights[often]).astype(np.float32)[:, None] / r[often] + b[often] + 1)
        log_a[often] -= r[often] * steps
        place[often] = np.arange(len(often))
    chosen = log_a.argmin(axis=0)
    step = np.zeros(COMPONENTS, np.int64)
    again = np.flatnonzero(place[chosen] >= 0)
    if len(again):
        step[again] = steps[place[chosen[again]], again]
    return (mix(distinct[chosen] + (step + np.arange(COMPONENTS) * 4096).view(np.uint64)) >> np.uint64(48)).astype(np.uint16)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One fingerprint for each text; texts without words share one of zeros."""
    out = np.zeros((len(texts), COMPONENTS), np.uint16)
    for words in split_words(texts, SPACED):
        for k in np.flatnonzero(np.diff(words.offsets)):
            out[words.first_row + k] = _sample(words.hashes[words.offsets[k] : words.offsets[k + 1]])
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal components, row by row: an estimate of the generalised Jaccard similarity."""
    return (a == b).mean(axis=-1)


def fingerprint_documents(documents: DataFrame, text_col: str = "text", output: str = "fingerprint") -> DataFrame:
    """``documents`` with the fingerprint of each whole text as a hex string.

    Words end at white space and A-Z count as a-z. Equal texts have equal fingerprints; null,
    empty and blank texts all have the fingerprint of zeros.
    """
    hexed = F.arrow_udf(lambda texts: pa.array([f.astype(">u2").tobytes().hex() for f in fingerprints(texts)], pa.string()), "string")
    return documents.withColumn(output, hexed(F.col(text_col)))


def with_next_document(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents in runs of descending ids, each run followed by the document that comes next.

    Returns (run, follows, id, text), sorted within partitions; a run lies in one partition. Rows
    with ``follows`` repeat the first document of the next run (of the first run, after the last)
    and only serve as the next document of the row before them. Documents without an id come last.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("id", [k / parts for k in range(1, parts)], 0.1 / parts)), reverse=True)
    edges = -np.array(bounds, np.float64)
    run = F.arrow_udf(
        lambda ids: pa.array(np.searchsorted(edges, -ids.cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy(zero_copy_only=False)), pa.int32()), "int"
    )
    docs = docs.withColumn("run", run("id"))
    # Rows with equal ids are told apart by their text's hash, so every attempt sees the same order.
    first = F.max_by(F.struct("id", F.xxhash64("text").alias("text_hash")), F.struct(F.col("id").isNotNull(), "id", F.xxhash64("text")))
    firsts = sorted((r["run"], *r["first"]) for r in docs.groupBy("run").agg(first.alias("first")).collect())
    after = [(run, *firsts[(k + 1) % len(firsts)][1:]) for k, (run, _, _) in enumerate(firsts)]
    heads = F.broadcast(documents.sparkSession.createDataFrame(after, "next_of int, head long, text_hash long"))
    following = (
        docs.join(heads, docs["id"].eqNullSafe(heads["head"]) & (F.xxhash64("text") == heads["text_hash"]))
        .select(F.col("next_of").alias("run"), F.lit(True).alias("follows"), "id", "text")
        .dropDuplicates(["run"])
    )
    return (
        docs.select("run", F.lit(False).alias("follows"), "id", "text").union(following)
        .repartitionById(max(len(bounds) + 1, 1), F.col("run"))
        .sortWithinPartitions("run", "follows", F.desc_nulls_last("id"), F.desc(F.xxhash64("text")))
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each document, its edited text and the next document, and compare them."""
    import hashlib

    hexed = lambda rows: pa.array([f.astype(">u2").tobytes().hex() for f in rows], pa.string())
    before: pa.RecordBatch | None = None
    own_before = np.zeros((0, COMPONENTS), np.uint16)
    for batch in batches:
        if not batch.num_rows:
            continue
        own = np.concatenate((own_before, fingerprints(batch.column("text"))))
        if before is not None:
            batch = pa.Table.from_batches([before, batch]).combine_chunks().to_batches()[0]
        follows = batch.column("follows").to_pylist()
        texts = batch.column("text").to_pylist()
        rows = np.array([k for k in range(len(texts) - 1) if not follows[k]], np.int64)
        edited = [texts[k][: len(texts[k]) - len(texts[k]) // 2] + texts[k + 1][: len(texts[k]) // 2] for k in rows]
        changed = fingerprints(pa.array(edited, pa.string()))
        yield pa.record_batch(
            {
                "doc_id": batch.column("id").take(pa.array(rows)),
                "n_chars": pa.array([len(texts[k]) for k in rows], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
                "fingerprint": hexed(own[rows]),
                "edited_fingerprint": hexed(changed),
                "near_edited": pa.array(likeness(own[rows], changed), pa.float64()),
                "near_next": pa.array(likeness(own[rows], own[rows + 1]), pa.float64()),
            }
        )
        before, own_before = batch.slice(batch.num_rows - 1), own[-1:]


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they tell a half-replaced text and the next document apart.

    The edited text keeps its first half; the second is replaced by the start of the next document
    in descending order of ids (after the last one: the first).
    """
    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next_document(table(spark, data_dir, "documents")).mapInArrow(_compare, schema)
