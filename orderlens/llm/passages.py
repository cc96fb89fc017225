"""Repeated passages: every word that an earlier document has already said in the same run of words.

A window is a fixed number of consecutive words. Words covered by a window that also starts earlier
are removed; the first place keeps them.

1. Each word is spelled as one symbol, and every window has a key phrase: the eight words in it with
   the smallest hash. Equal windows have equal key phrases, so a repeated window needs a key phrase
   that occurs twice. Counting key phrases, one for about seven words, confirms which ones recur.
2. Documents that hold recurring phrases go through automata in runs of a few megabytes. Each run has
   an Aho-Corasick automaton of its own documents' recurring phrases, so the automata together grow
   with the data but none outgrows a task. They find every place of every phrase, and the windows
   around these places are all that can be repeated.
3. Inside a run the earliest place of a window is known at once. One row for each different window of
   a run then finds the earliest document over all runs, so a passage that stands in a third of all
   documents costs one row for each run, not for each document.

Different windows are mistaken for equal with a chance of 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import packed, saved, table, unpacked
from orderlens.llm.words import SPACED, Words, mix, split_words

#: Words of a key phrase: eight symbols of a byte fill one 64-bit number.
PHRASE = 8
#: Bytes of compressed text that share an automaton.
RUN_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, built from runs of doubling length."""
    out, done, block, length = None, 0, hashes, 1
    while True:
        if size & length:
            out = block if out is None else mix(out[: len(block) - done] * _BASE + block[done:])
            done += length
        if done == size:
            return out
        if len(block) <= length:
            return np.zeros(0, np.uint64)
        block = mix(block[:-length] * _BASE + block[length:])
        length *= 2


def _symbols(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(56)).astype(np.uint8)


def _lowest(phrases: np.ndarray, window: int) -> np.ndarray:
    """The smallest of the phrases in each window."""
    span = window - PHRASE + 1
    n = max(len(phrases) - span + 1, 0)
    out = phrases[:n].copy()
    for k in range(1, span):
        np.minimum(out, phrases[k : k + n], out=out)
    return out


def _whole(words: Words, window: int) -> np.ndarray:
    """Whether the window from each word on ends in the same text."""
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    return text[: max(len(text) - window + 1, 0)] == text[window - 1 :]


def _key_phrases(window: int):
    @F.arrow_udf("array<bigint>")
    def key_phrases(texts: pa.Array) -> pa.Array:
        """The key phrases of all windows of each text, as the eight bytes that spell them."""
        counts, found = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
        for words in split_words(texts, SPACED, fold=None):
            phrases = _runs(words.hashes, PHRASE)
            lowest, whole = _lowest(phrases, window), _whole(words, window)
            chosen = np.zeros(len(phrases), bool)
            for k in range(window - PHRASE + 1):
                chosen[k : k + len(whole)] |= whole & (phrases[k : k + len(whole)] == lowest)
            picked = np.flatnonzero(chosen)
            spelled = _symbols(words.hashes)[picked[:, None] + np.arange(PHRASE)]
            found.append(np.ascontiguousarray(spelled).view(np.int64).ravel())
            counts.append(np.diff(np.searchsorted(picked, words.offsets)))
        offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))

    return key_phrases


def _automaton(phrases: np.ndarray) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in np.unique(phrases):
        automaton.add_word(phrase.tobytes().decode("latin-1"))
    automaton.make_automaton()
    return automaton


_LOCATED = "id bigint, content bigint, starts array<int>, windows array<bigint>, repeated array<int>"


def _locate(window: int, run_bytes: int):
    def run_rows(ids: list, contents: list, texts: pa.Array, phrases: np.ndarray) -> pa.RecordBatch:
        automaton = _automaton(phrases)
        rows, starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for words in split_words(texts, SPACED, fold=None):
            spelled = _symbols(words.hashes).tobytes().decode("latin-1")
            ends = np.fromiter((end for end, _ in automaton.iter(spelled)), np.int64)
            if not len(ends):
                continue
            # A window can recur only if the automaton found its key phrase.
            phrases = _runs(words.hashes, PHRASE)
            found = np.full(len(phrases), np.uint64(2**64 - 1))
            found[ends - PHRASE + 1] = phrases[ends - PHRASE + 1]
            places = np.flatnonzero(_whole(words, window) & (_lowest(found, window) == _lowest(phrases, window)))
            row = np.searchsorted(words.offsets, places, "right") - 1
            rows.append(words.first_row + row)
            starts.append(places - words.offsets[row])
            hashes.append(_runs(words.hashes, window)[places])
        row, start, value = map(np.concatenate, (rows, starts, hashes))
        # By window, then document (those without an id last), then place: the first of each window may be its first anywhere.
        keys = np.array([(i is None, i or 0) for i in ids], np.int64).reshape(-1, 2)
        rank = np.unique(keys, axis=0, return_inverse=True)[1].ravel()
        order = np.lexsort((start, row, rank[row], value))
        new_window = np.ones(len(order), bool)
        new_window[1:] = value[order][1:] != value[order][:-1]
        lead = order[np.flatnonzero(new_window)[np.cumsum(new_window) - 1]]
        # Rows that share an id do not take words from each other.
        later = np.zeros(len(order), bool)
        later[order] = (rank[row[order]] > rank[row[lead]]) | _again(row[order], value[order])
        pick = lambda chosen, values, kind: _lists(row[chosen], values[chosen], len(ids), kind)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(contents, pa.int64()), pick(~later, start, np.int32), pick(~later, value.view(np.int64), np.int64), pick(later, start, np.int32)],
            ["id", "content", "starts", "windows", "repeated"],
        )

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i in range(len(batch)):
                held.append(batch.slice(i, 1))
                size += len(held[-1]["packed"][0].as_buffer())
                if size >= run_bytes:
                    yield run_of(held)
                    held, size = [], 0
        if held:
            yield run_of(held)

    def run_of(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(held)
        phrases = rows["phrases"].flatten().to_numpy(zero_copy_only=False)
        return run_rows(rows["id"].to_pylist(), rows["content"].to_pylist(), unpacked(rows["packed"]), phrases)

    return locate


def _again(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the entry before has the same row and value (entries are sorted)."""
    out = np.zeros(len(rows), bool)
    out[1:] = (rows[1:] == rows[:-1]) & (values[1:] == values[:-1])
    return out


def _lists(rows: np.ndarray, values: np.ndarray, n: int, kind: type) -> pa.ListArray:
    """One list for each of ``n`` rows; ``rows`` is sorted."""
    offsets = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(kind)))


def _without(window: int):
    @F.arrow_udf("struct<n_words:bigint, n_removed:bigint, text:string>")
    def without(texts: pa.Array, starts: pa.Array, copies: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        firsts, copied = pc.fill_null(pc.list_value_length(starts), 0).to_numpy(), copies.to_numpy(zero_copy_only=False)
        begins = np.concatenate(([0], np.cumsum(firsts)))
        flat = starts.flatten().to_numpy()
        for words in split_words(unpacked(texts), SPACED, fold=None):
            n = np.diff(words.offsets)
            rows = slice(words.first_row, words.first_row + len(n))
            # Every removed window, as the number of the word in this run of texts at which it begins.
            gone = flat[begins[rows.start] : begins[rows.stop]] + np.repeat(words.offsets[:-1], firsts[rows])
            edge = np.bincount(gone, minlength=n.sum() + 1) - np.bincount(gone + window, minlength=n.sum() + 1)
            keep = np.cumsum(edge)[:-1] == 0
            keep &= ~np.repeat(copied[rows] & (n >= window), n)
            left = np.concatenate(([0], np.cumsum(keep)))[words.offsets]
            counts.append(n)
            removed.append(n - np.diff(left))
            # Each word that stays takes the byte after it along as its space, except the last one of a text.
            first, last = words.starts[keep], words.ends[keep] + 1
            last[left[1:][np.diff(left) > 0] - 1] -= 1
            mark = np.zeros(len(words.data) + 2, np.int8)
            mark[first] += 1
            mark[last] -= 1
            stays = np.cumsum(mark, dtype=np.int8)[: len(words.data)] > 0
            spaced = np.where(SPACED[words.data], words.data, np.uint8(0x20))[stays]
            offsets = np.concatenate(([0], np.cumsum(stays)))[words.text_offsets].astype(np.int32)
            kept.append(pa.StringArray.from_buffers(len(n), pa.py_buffer(offsets), pa.py_buffer(spaced)))
        columns = [np.concatenate([np.zeros(0, np.int64), *x]) for x in (counts, removed)]
        return pa.StructArray.from_arrays(
            [*map(pa.array, columns), pa.concat_arrays([pa.array([], pa.string()), *kept])], ["n_words", "n_removed", "text"]
        )

    return without


def remove_repeated_passages(
    documents: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", run_bytes: int = RUN_BYTES
) -> DataFrame:
    """Every text without the words that a window of ``window`` words repeats from an earlier place.

    Earlier is a smaller (whole-number) id, or an earlier start in the same text. Returns one row for each
    row of ``documents``: the id as ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that stay,
    joined by single spaces. Words end at white space and count as they are written. Null and empty texts
    have no words; texts shorter than a window stay whole. Rows without an id come after all others. Rows
    that share an id, and rows without one, take no words from each other. Other columns are ignored. About ``run_bytes`` of compressed text share an automaton.
    """
    if window < PHRASE:
        raise ValueError(f"a window needs at least {PHRASE} words")
    docs = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.col(text_col)).alias("content"))
    # Whole copies of an earlier text lose all their words; only the first one is looked at further.
    texts = docs.where("text <> ''").select("id", "content", F.hash("text").alias("check"))
    first = texts.groupBy("content", "check").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = saved(texts.join(first, ["content", "check"]).where("id > first OR (id IS NULL AND first IS NOT NULL)").select("id", "content").distinct())

    # One number is enough to lead phrases back to their document; if two share it, more is searched for.
    owner = F.coalesce("id", "content").alias("owner")
    phrases = docs.select(owner, F.explode(_key_phrases(window)("text")).alias("phrase"))
    recurring = phrases.groupBy("phrase").agg(F.count("*").alias("n")).where("n > 1").select("phrase")
    wanted = phrases.join(recurring, "phrase").groupBy("owner").agg(F.collect_set("phrase").alias("phrases"))
    wanted = wanted.join(copies.groupBy(owner).agg(F.collect_set("content").alias("copies")), "owner", "left")

    same = lambda a, b: a["id"].eqNullSafe(b["id"]) & (a["content"] == b["content"])
    sent = docs.select("id", "content", packed("text").alias("packed"))
    searched = sent.withColumn("owner", owner).join(wanted, "owner").where("copies IS NULL OR NOT array_contains(copies, content)").select("id", "content", "packed", "phrases")
    located = saved(searched.mapInArrow(_locate(window, run_bytes), _LOCATED))
    places = located.select("id", "content", F.explode(F.arrays_zip("starts", "windows")).alias("p")).select("id", "content", "p.starts", "p.windows")
    earliest = F.min("id").over(Window.partitionBy("windows"))
    later = (
        places.withColumn("earliest", earliest).where("id > earliest OR (id IS NULL AND earliest IS NOT NULL)")
        .select("id", "content", F.col("starts").alias("start"))
        .union(located.select("id", "content", F.explode("repeated")))
        .groupBy("id", "content").agg(F.collect_list("start").alias("starts"), F.lit(False).alias("copy"))
    )
    found = later.union(copies.select("id", "content", F.array().cast("array<int>"), F.lit(True)))
    rows = sent.join(found, same(sent, found), "left").select(sent["id"], _without(window)("packed", "starts", F.coalesce("copy", F.lit(False))).alias("kept"))
    return rows.select(F.col("id").alias("doc_id"), "kept.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that an earlier one holds."""
    kept = remove_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
