"""Packing tokenised documents into as few training sequences of fixed length as possible.

Only how many pieces have which length matters for packing, and lengths are bounded by the
sequence length. So Spark tokenises, counts the lengths and numbers the pieces of each length; the
plan is made from the counts alone, in time and memory that don't depend on the number of
documents, and says in which sequence and where the n-th piece of a length goes.

The plan first reduces the problem with the dominance rule of Martello and Toth: a piece with a
partner that fills its sequence exactly, or with the largest partner where no two others fit, loses
nothing by being put there for good. Best fit, longest pieces first, places the remainder.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import saved, table
from orderlens.llm.stretches import StretchIds

#: Pieces of one length are numbered in so many shares, so no task meets all pieces of a common length.
SHARES = 256

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Spaces before which the vocabulary's pattern always ends a token: those that a word follows."""
    here, after = data[:-1], data[1:]
    # Lead bytes of characters that may be white space beyond ASCII start no word.
    return np.flatnonzero((here == 0x20) & (after > 0x20) & ~np.isin(after, (0xC2, 0xE1, 0xE2, 0xE3)))


@lru_cache(maxsize=1)
def token_ids(vocabulary: str) -> StretchIds:
    """The tokenizer of a byte-level BPE rank file, once in each process.

    Tokens added to the vocabulary, such as an end of text, are in the JSON file of the same name.
    Where a text holds one literally, it is one id.
    """
    import tiktoken

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(vocabulary)[0] + ".json", encoding="utf-8") as description:
        added = {token["content"]: token["id"] for token in json.load(description)["added_tokens"]}
    encoding = tiktoken.Encoding("corpus", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=added)
    literal = re.compile(b"|".join(re.escape(token.encode()) for token in sorted(added, key=len, reverse=True)) or b"(?!)")

    def encode(stretch: str) -> tuple[list[int], tuple]:
        if any(token in stretch for token in added):
            return encoding.encode(stretch, allowed_special="all"), ()
        return encoding.encode_ordinary(stretch), ()

    def cuts(data: np.ndarray) -> np.ndarray:
        """Word starts, but none in an added token or at the space before it, which belongs to the spaces ahead."""
        starts = _word_starts(data)
        keep = np.ones(len(starts), bool)
        for m in literal.finditer(data.tobytes()):
            first, last = np.searchsorted(starts, (m.start() - 1, m.end()))
            keep[first:last] = False
        return starts[keep]

    return StretchIds(encode, cuts)


def _pieces(vocabulary: str, capacity: int, end_id: int):
    kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    @F.arrow_udf("array<struct<piece:int, start:bigint, length:bigint, ids_crc32:bigint>>")
    def pieces(texts: pa.Array) -> pa.Array:
        rows = []
        for text in token_ids(vocabulary)(texts):
            ids = np.append(text.ids, np.uint32(end_id)).astype("<u4")
            first = len(ids) % capacity or capacity
            cuts = [0, *range(first, len(ids) + 1, capacity)]
            rows.append(
                [{"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes())} for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
            )
        return pa.array(rows, pa.list_(kind))

    return pieces


class PackingPlan:
    """Where pieces go, from the number of pieces of each length.

    ``slots`` has one row for each run of equal placements: the pieces of a ``length`` numbered
    ``rank`` onwards go into ``sequences`` sequences from ``sequence`` on, ``each`` side by side
    from ``offset`` on.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.slots, self.sequences = capacity, [], 0
        self.used = dict.fromkeys(counts, 0)
        self.left = {length: n for length, n in counts.items() if n}
        self._fix_dominant()
        self._best_fit()

    def _place(self, length: int, sequence: int, sequences: int, each: int, offset: int) -> None:
        self.slots.append((length, self.used[length], sequence, sequences, each, offset))
        self.used[length] += sequences * each
        self.left[length] -= sequences * each
        if not self.left[length]:
            del self.left[length]

    def _partner(self, length: int) -> int | None:
        """The partner that can be fixed beside a piece of this length; 0: it stays alone; None: not decided."""
        others = sorted(x for x, n in self.left.items() if n > (x == length) and x <= self.capacity - length)
        if not others:
            return 0
        smallest = others[0]
        second = smallest if self.left[smallest] > 1 + (smallest == length) else others[1] if len(others) > 1 else self.capacity
        if others[-1] == self.capacity - length or length + smallest + second > self.capacity:
            return others[-1]
        return None

    def _fix_dominant(self) -> None:
        for length in sorted(self.left, reverse=True):
            while length in self.left and (partner := self._partner(length)) is not None:
                n = self.left[length]
                times = n if not partner else n // 2 if partner == length else min(n, self.left[partner])
                first, self.sequences = self.sequences, self.sequences + times
                if partner == length:
                    self._place(length, first, times, 2, 0)
                else:
                    self._place(length, first, times, 1, 0)
                    if partner:
                        self._place(partner, first, times, 1, length)

    def _best_fit(self) -> None:
        open_: dict[int, list[tuple[int, int]]] = {}  # by room left: (first sequence, number of sequences)
        for length in sorted(self.left, reverse=True):
            for room in sorted(r for r in open_ if r >= length):
                runs, each = open_.pop(room), room // length
                while runs and length in self.left:
                    first, many = runs.pop()
                    full = min(many, self.left[length] // each)
                    if full:
                        self._place(length, first, full, each, self.capacity - room)
                        open_.setdefault(room - each * length, []).append((first, full))
                    if full < many and (rest := self.left.get(length, 0)):
                        self._place(length, first + full, 1, rest, self.capacity - room)
                        open_.setdefault(room - rest * length, []).append((first + full, 1))
                        full += 1
                    if full < many:
                        runs.append((first + full, many - full))
                if runs:
                    open_.setdefault(room, []).extend(runs)
                if length not in self.left:
                    break
            while length in self.left:
                each = min(self.capacity // length, self.left[length])
                times = self.left[length] // each
                self._place(length, self.sequences, times, each, 0)
                open_.setdefault(self.capacity - each * length, []).append((self.sequences, times))
                self.sequences += times


def _placement(plan: PackingPlan):
    slots = np.array(sorted(plan.slots), np.int64).reshape(-1, 6)
    first = np.searchsorted(slots[:, 0], np.arange(plan.capacity + 2))

    @F.arrow_udf("struct<sequence_id:bigint, offset:bigint>")
    def placement(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        at = np.empty(len(lengths), np.int64)
        for length in np.unique(lengths):
            rows = lengths == length
            a, b = first[length], first[length + 1]
            at[rows] = a + np.searchsorted(slots[a:b, 1], ranks[rows], "right") - 1
        _, rank, sequence, _, each, offset = slots[at].T
        number = ranks - rank
        places = sequence + number // each, offset + number % each * lengths
        return pa.StructArray.from_arrays([pa.array(p) for p in places], ["sequence_id", "offset"])

    return placement


def pack_documents(
    documents: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack the token ids of all documents, each followed by ``end_id``, into sequences of ``capacity`` ids.

    ``vocabulary`` is the path of a rank file of a byte-level BPE tokenizer that every worker can
    read, with its JSON file beside it. Only documents longer than a sequence are cut: into full pieces, of which the first may
    be shorter. Returns one row per piece: the id as ``doc_id``, ``piece`` (from 0), ``start`` (ids
    of the document before it), ``length``, ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit numbers), ``sequence_id`` and ``offset``. Pieces fill a sequence from 0 without gaps.
    Null and empty texts are their end id alone; repeated and null ids are packed like any other;
    other columns are ignored.
    """
    pieces = saved(
        documents.select(F.col(id_col).alias("doc_id"), F.explode(_pieces(vocabulary, capacity, end_id)(F.col(text_col))).alias("p"))
        .select("doc_id", "p.*")
        .withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SHARES)))
    )
    shares = pieces.groupBy("length", "share").agg(F.count("*").alias("n"))
    counts = {row["length"]: row["n"] for row in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = shares.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(within) - 1).join(firsts, ["length", "share"])
    place = _placement(PackingPlan(counts, capacity))("length", F.col("first") + F.col("rank"))
    return ranked.withColumn("place", place).select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file of the 50k byte-level vocabulary in ``folder``, by default in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), vocabulary_path())
