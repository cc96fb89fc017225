"""Phrases whose words belong together, counted by Toivonen's sampling method.

A phrase is frequent only if the two phrases one word shorter inside it are frequent too.

1. A sample of the documents proposes phrases: all that reach a lowered count there.
2. One pass over all documents counts, exactly, the proposals and their negative border: every phrase
   that was not proposed although both phrases inside it were. Other phrases are not even emitted.
3. A border phrase that turns out to be frequent is a failure of the sample: phrases built on it have
   not been counted. They are in a further pass, until no failure is left. Then no frequent phrase
   is missing, whatever the sample was.

What was proposed is kept as one bit a phrase in a filter of bounded size, which goes to every task.
If two phrases share a bit, more is counted than needed; the counts themselves are always exact.
Phrases are counted by 61-bit hashes, which say how many words they have; a last pass spells out the
frequent ones. Two phrases are taken for one with a chance of 2**-61 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from orderlens.llm.storage import saved, table
from orderlens.llm.words import LOWER, byte_table, chunks, hash_spans, mix

#: One in so many documents proposes phrases; a proposal needs this share of the count expected there.
SAMPLE, SAMPLE_SHARE = 8, 0.5
#: The filter has this many bits for each proposal, and 2**28 (32 MB) at most.
BITS_EACH, MAX_BITS = 16, 1 << 28
#: Bytes of text whose phrases are found together, phrases spelled out together, and phrases that a task remembers
#: to have spelled out; all bound a task's memory.
RUN_BYTES, SPELLED, REMEMBERED = 500_000, 20_000, 2_000_000
#: The lowest bits of a hash are the phrase's number of words, or 0 for the number of all words of a language.
LONGEST, _TAG = 7, np.uint64(7)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD = byte_table((0x09, 0x0D), (0x20, 0x20), *[(ord(c), ord(c)) for c in ".,;:!?"])
_END = ~byte_table((0x0A, 0x0D), *[(ord(c), ord(c)) for c in ".,;:!?"])


class _Phrases:
    """All phrases of up to ``longest`` words in a run of texts.

    ``hashes[k - 1][i]`` stands for the k words from word i on (of their language), and ``whole[k - 1][i]``
    says whether they lie in one piece of one text.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray, longest: int):
        padded = np.zeros(len(data) + 2, bool)
        padded[1:-1] = _WORD[data]
        word = padded[1:-1]
        first, last = word & ~padded[:-2], word & ~padded[2:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        first[edges], last[edges - 1] = word[edges], word[edges - 1]
        self.data, self.starts, self.ends = data, np.flatnonzero(first), np.flatnonzero(last) + 1
        self.text = np.searchsorted(offsets, self.starts, "right") - 1
        piece = np.cumsum(_END[data], dtype=np.int64)[self.starts] + self.text
        one = mix(hash_spans(data, self.starts, self.ends, LOWER) ^ seeds[self.text]) & ~_TAG | np.uint64(1)
        self.hashes, self.whole = [one], [np.ones(len(one), bool)]
        for k in range(1, min(longest, len(one))):
            self.hashes.append(mix(self.hashes[-1][:-1] * _BASE + one[k:]) & ~_TAG | np.uint64(k + 1))
            self.whole.append(piece[:-k] == piece[k:])

    def spelled(self, first: np.ndarray, words: int) -> pa.StringArray:
        """The phrases from the given words on, their words joined by single spaces."""
        at = first[:, None] + np.arange(words)
        sizes = self.ends[at] - self.starts[at] + 1  # each word with a byte for the space behind it
        flat = sizes.ravel()
        ends = np.cumsum(flat)
        source = np.repeat(self.starts[at].ravel() - (ends - flat), flat) + np.arange(flat.sum())
        out = np.append(LOWER[self.data], np.uint8(0x20))[np.minimum(source, len(self.data))]
        out[ends - 1] = 0x20
        out = np.delete(out, ends.reshape(at.shape)[:, -1] - 1)
        offsets = np.concatenate(([0], np.cumsum(sizes.sum(axis=1) - 1))).astype(np.int32)
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(out))


def _runs(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[np.ndarray, _Phrases]]:
    """The phrases of runs of texts, with the seed of each text's language."""
    for batch in batches:
        every = batch["seed"].to_numpy().view(np.uint64)
        for row, data, offsets in chunks(batch["text"], RUN_BYTES):
            seeds = every[row : row + len(offsets) - 1]
            yield seeds, _Phrases(data, offsets, seeds, longest)


def _filter_size(hashes: DataFrame) -> int:
    return 1 << int(np.clip(np.ceil(np.log2(BITS_EACH * max(hashes.count(), 1))), 16, np.log2(MAX_BITS)))


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (hashes >> np.uint64(3)) & np.uint64(8 * len(bits) - 1)
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _bits(hashes: DataFrame, size: int) -> np.ndarray:
    """A filter of ``size`` bits with a bit for each ``hash``."""
    at = F.shiftright("hash", 3).bitwiseAND(F.lit(size - 1))
    words = hashes.groupBy(F.shiftright(at, 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(shiftright(hash, 3) & 63 AS INT)))").alias("bits")).toArrow()
    out = np.zeros(size // 64, np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint8)


_COUNTS = "hash bigint, n bigint"


def _counts(hashes: np.ndarray) -> pa.RecordBatch:
    distinct, counts = np.unique(hashes, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(counts)], ["hash", "n"])


def _proposals(sample: DataFrame, longest: int, at_least: int) -> DataFrame:
    """Hashes of all phrases of the sample that occur often enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, phrases in _runs(batches, longest):
            yield _counts(np.concatenate([h[w] for h, w in zip(phrases.hashes, phrases.whole)]))

    return sample.mapInArrow(count, _COUNTS).groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= at_least).select("hash")


def _counted(docs: DataFrame, longest: int, proposed: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """Exact counts of phrases whose inner phrases are all ``proposed``, without those that ``before`` had counted.

    Single words and the number of all words of each language are counted in the first pass.
    """
    context = docs.sparkSession.sparkContext
    sent, earlier = context.broadcast(proposed), before is not None and context.broadcast(before)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seeds, phrases in _runs(batches, longest):
            chosen = [] if earlier else [phrases.hashes[0], seeds[phrases.text] & ~_TAG]
            for hashes, shorter, whole in zip(phrases.hashes[1:], phrases.hashes, phrases.whole[1:]):
                inner = _has(sent.value, shorter)
                wanted = whole & inner[:-1] & inner[1:]
                if earlier:
                    seen = _has(earlier.value, shorter)
                    wanted &= ~(seen[:-1] & seen[1:])
                chosen.append(hashes[wanted])
            yield _counts(np.concatenate([np.zeros(0, np.uint64), *chosen]))

    return docs.mapInArrow(count, _COUNTS).groupBy("hash").agg(F.sum("n").alias("n"))


def _spelled_out(docs: DataFrame, longest: int, frequent: np.ndarray) -> DataFrame:
    """(hash, phrase, seed of its language) of all phrases in the filter ``frequent``, each about once for each task."""
    sent = docs.sparkSession.sparkContext.broadcast(frequent)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.zeros(0, np.uint64)
        for seeds, phrases in _runs(batches, longest):
            new = [done if len(done) < REMEMBERED else done[:0]]
            for k, (hashes, whole) in enumerate(zip(phrases.hashes, phrases.whole), 1):
                at = np.flatnonzero(whole & _has(sent.value, hashes))
                distinct, first = np.unique(hashes[at], return_index=True)
                unseen = np.searchsorted(new[0], distinct)
                unseen = unseen == np.searchsorted(new[0], distinct, "right")
                new.append(distinct[unseen])
                for start in range(0, len(new[-1]), SPELLED):
                    some = at[first[unseen][start : start + SPELLED]]
                    lang = seeds[phrases.text[some]].view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(hashes[some].view(np.int64)), phrases.spelled(some, k), pa.array(lang)], ["hash", "phrase", "seed"])
            done = np.sort(np.concatenate(new))

    return docs.mapInArrow(spell, "hash bigint, phrase string, seed bigint").distinct()


def frequent_phrases(
    documents: DataFrame, at_least: int = 30, longest: int = 4, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``at_least`` times in a language, with its exact count.

    Returns ``lang`` (null: ``und``), ``words``, ``phrase`` (words joined by single spaces) and ``n``; the row with
    0 words has the number of all words of the language. Texts count with A-Z as a-z, end their pieces
    at ``. , ; : ! ?`` and line ends, and their words at spaces and tabs; phrases stay within a piece and
    overlap. Null and empty texts have no words. Repeated rows count each time. Other columns are ignored.
    """
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("seed"))
    if not 2 <= longest < LONGEST:
        raise ValueError(f"phrases have 2 to {LONGEST - 1} words")
    searched = docs.select("text", "seed")
    sample = docs.where(F.pmod(F.xxhash64("id", "text"), F.lit(SAMPLE)) == 0)
    proposals = saved(_proposals(sample, longest - 1, max(2, int(SAMPLE_SHARE * at_least / SAMPLE))))
    size = _filter_size(proposals)
    proposed, before, found = _bits(proposals, size), None, None
    words = F.col("hash").bitwiseAND(LONGEST).cast("int")
    while True:
        counted = saved(_counted(searched, longest, proposed, before).where((F.col("n") >= at_least) | (words == 0)))
        found = counted if found is None else found.union(counted)
        sent = docs.sparkSession.sparkContext.broadcast(proposed)
        missed = F.arrow_udf(lambda hashes: pa.array(~_has(sent.value, hashes.to_numpy().view(np.uint64))), BooleanType())
        failures = saved(counted.where(words.between(1, longest - 1)).where(missed("hash")).select("hash"))
        if failures.isEmpty():
            break
        before, proposed = proposed, proposed | _bits(failures, size)

    frequent = found.where(words > 0).select("hash")
    phrases = _spelled_out(searched, longest, _bits(frequent, _filter_size(frequent)))
    langs = docs.select("seed", "lang").distinct()
    totals = langs.withColumn("hash", F.col("seed").bitwiseAND(~LONGEST)).withColumn("phrase", F.lit(""))
    return found.join(phrases.join(langs, "seed").unionByName(totals), "hash").select("lang", words.alias("words"), "phrase", "n")


def collocations(documents: DataFrame, top: int = 2000, at_least: int = 30, longest: int = 4, inside_percent: int = 80, **columns: str) -> DataFrame:
    """The ``top`` phrases of each language whose parts occur together more than apart.

    A phrase of 2 to ``longest`` words that occurs a times, cut into parts that occur l and r times, scores
    floor(2000000 * a / (l + r)); its lowest-scoring cut counts, of equal ones the first. Phrases inside a
    longer one that occurs at least ``inside_percent`` / 100 as often are left out. Ties go to the more
    frequent phrase, then in byte order. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the language) and ``score``. Input is read as by ``frequent_phrases``.
    """
    found = saved(frequent_phrases(documents, at_least, longest, **columns))
    parts = found.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    phrases = found.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    joined = lambda first, length: F.array_join(F.slice("w", first, length), " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side in ("left", "right"):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "part_n": f"{side}_n"}), ["lang", side])
    score = F.expr("CAST(2000000 AS DECIMAL(20, 0)) * CAST(a AS DECIMAL(18, 0)) DIV (CAST(left_n AS DECIMAL(18, 0)) + right_n)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "left_n", "right_n")).alias("cut"))

    inner = phrases.where("words > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
    around = inner.select("lang", joined(F.col("first"), F.col("length")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(f"around IS NULL OR CAST(100 AS DECIMAL(20, 0)) * around < CAST({inside_percent} AS DECIMAL(20, 0)) * a")

    totals = found.where("words = 0").select("lang", F.col("n").alias("total"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", F.col("cut.left_n").alias("l"), F.col("cut.right_n").alias("r"),
        F.col("total").alias("n"), F.col("cut.score").alias("score"),
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in all documents."""
    return collocations(table(spark, data_dir, "documents"))
