"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary, and back.

All ways to spell a text with pieces form a lattice. A forward Viterbi pass gives the best score up
to every position. Those scores are exact heuristics for an A* search backward from the end, which
yields complete segmentations from best to worst without visiting any that isn't asked for.

Where no piece has the two neighbouring characters side by side, as at most spaces and punctuation,
the lattice narrows to one point. Each stretch between such points is solved once, and the best
segmentations of a whole text are put together from those of its stretches.
"""

from __future__ import annotations

import heapq
import math
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import table
from orderlens.llm.stretches import StretchIds, TextIds

_SPACE = "▁"
#: A byte that no piece covers costs so much more than the rarest piece.
BYTE_PENALTY = 4.0
#: Ids turned back into text at once.
DECODED_IDS = 500_000


class PieceLattice:
    """The pieces of a model file with their log-probabilities.

    A unigram model states them. A BPE model only ranks its pieces; the probability of a piece then
    follows its rank by Zipf's law.
    """

    def __init__(self, model: str):
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
        size = vocabulary.get_piece_size()
        plain = [i for i in range(size) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) or vocabulary.is_unused(i))]
        scores = {i: vocabulary.get_score(i) for i in plain}
        if all(s == int(s) for s in scores.values()):
            total = math.log(sum(1 / (k + 3) for k in range(size)))
            scores = {i: -math.log(3 - s) - total for i, s in scores.items()}
        self.pieces: dict[str, tuple] = {
            piece: (i, scores[i]) for i in plain if _SPACE not in (piece := vocabulary.id_to_piece(i)).lstrip(_SPACE)
        }
        # Starts of pieces that are no pieces themselves are there with nothing, so a search knows when to stop.
        for piece in list(self.pieces):
            for end in range(1, len(piece)):
                self.pieces.setdefault(piece[:end], ())
        self.bytes = {int(vocabulary.id_to_piece(i)[1:-1], 16): i for i in range(size) if vocabulary.is_byte(i)}
        self.byte_score = min(scores.values()) - BYTE_PENALTY
        spelled = [b""] * size
        for i in plain:
            spelled[i] = vocabulary.id_to_piece(i).replace(_SPACE, " ").encode()
        for byte, i in self.bytes.items():
            spelled[i] = bytes([byte])
        self.beside = np.zeros((256, 256), bool)
        for piece, found in self.pieces.items():
            if found:
                raw = np.frombuffer(piece.replace(_SPACE, " ").encode(), np.uint8)
                self.beside[raw[:-1], raw[1:]] = True
        self.beside[:, 0x80:0xC0] = True  # inside a character
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_counts = np.array([len(x) for x in spelled], np.int64)
        self.spelled_firsts = np.cumsum(self.spelled_counts) - self.spelled_counts

    def narrows(self, data: np.ndarray) -> np.ndarray:
        """The bytes before which no piece of a text can go on."""
        return np.flatnonzero(~self.beside[data[:-1], data[1:]]) + 1

    def best(self, stretch: str, n: int) -> list[tuple[float, list[int]]]:
        """Up to ``n`` segmentations of a stretch with their scores, best first."""
        # A text's own U+2581 is no space: it is spelled in bytes.
        text = stretch.replace(_SPACE, "\0").replace(" ", _SPACE)
        look_up, size = self.pieces.get, len(text)
        reach = [0.0] + [-math.inf] * size
        into: list[list[tuple[int, tuple[int, ...], float]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            base = reach[start]
            for end in range(start + 1, size + 1):
                found = look_up(text[start:end])
                if found is None:
                    break
                if found:
                    into[end].append((start, found[:1], found[1]))
                    if base + found[1] > reach[end]:
                        reach[end] = base + found[1]
            end = start + 1
            if not look_up(text[start]):
                spelled = tuple(self.bytes[b] for b in stretch[start].encode())
                score = self.byte_score * len(spelled)
                into[end].append((start, spelled, score))
                reach[end] = max(reach[end], base + score)
        done, order = [], 0
        heap: list[tuple] = [(-reach[size], 0, 0.0, size, ())]
        while heap and len(done) < n:
            _, _, behind, end, after = heapq.heappop(heap)
            if not end:
                ids: list[int] = []
                while after:
                    ids += after[0]
                    after = after[1]
                done.append((behind, ids))
                continue
            for start, own, score in into[end]:
                order += 1
                heapq.heappush(heap, (-(reach[start] + score + behind), order, behind + score, start, (own, after)))
        return done

    def best_and_gap(self, stretch: str) -> tuple[list[int], tuple[float, float]]:
        """The ids of the best segmentation, its score and how much worse the second one is."""
        found = self.best(stretch, 2)
        return found[0][1], (found[0][0], found[0][0] - found[1][0] if len(found) > 1 else math.inf)

    def text_alternatives(self, text: TextIds, n: int) -> list[dict]:
        """The ``n`` best segmentations of a text: scores, and where they differ from the best."""
        gaps = text.notes[:, 1]
        # Any other stretch would cost more than each of these alone.
        likely = np.argpartition(gaps, n - 1)[: n - 1] if len(gaps) > n - 1 else np.arange(len(gaps))
        ways: list[tuple[float, tuple]] = [(0.0, ())]
        for i in sorted(likely.tolist()) if n > 1 else []:
            options = self.best(text.raw(i), n)
            changes = [(0.0, ())] + [
                (options[0][0] - score, ({"first": int(text.firsts[i]), "pieces": len(options[0][1]), "ids": ids},)) for score, ids in options[1:]
            ]
            ways = heapq.nsmallest(n, ((a + b, x + y) for a, x in ways for b, y in changes), key=lambda way: way[0])
        total = float(text.notes[:, 0].sum(dtype=np.float64))
        return [{"score": total - loss, "changes": list(changes)} for loss, changes in ways]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text that each list of ids spells, without the space that encoding puts first."""
        offsets = ids.offsets.to_numpy()
        values = ids.values.fill_null(0).to_numpy()
        texts, row = [pa.array([], pa.large_string())], 0
        while row < len(ids):  # in runs of whole lists, so that memory stays small beside the texts
            stop = min(max(row + 1, int(np.searchsorted(offsets, offsets[row] + DECODED_IDS, "right")) - 1), len(ids))
            texts.append(self._spell(values[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]))
            row = stop
        return pa.concat_arrays(texts).cast(pa.string())

    def _spell(self, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        counts, firsts = self.spelled_counts[values], self.spelled_firsts[values]
        leading = offsets[:-1][np.diff(offsets) > 0]
        leading = leading[(counts[leading] > 0) & (self.spelled[np.minimum(firsts[leading], len(self.spelled) - 1)] == 0x20)]
        counts[leading] -= 1
        firsts[leading] += 1
        stops = np.concatenate(([0], np.cumsum(counts)))
        spelled = self.spelled[np.repeat(firsts - stops[:-1], counts) + np.arange(stops[-1])]
        texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(stops[offsets].astype(np.int64)), pa.py_buffer(spelled))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:  # ids that don't come from a text can spell broken characters
            texts = pa.array([x.decode("utf-8", "replace") for x in texts.cast(pa.large_binary()).to_pylist()], pa.large_string())
        return texts


@lru_cache(maxsize=1)
def piece_lattice(model: str) -> tuple[PieceLattice, StretchIds]:
    """The lattice of a model file and its table of solved stretches, once in each process."""
    lattice = PieceLattice(model)
    return lattice, StretchIds(lattice.best_and_gap, lattice.narrows, 2)


def encode_documents(documents: DataFrame, model: str, best: int = 3, text_col: str = "text", output: str = "segmentation") -> DataFrame:
    """``documents`` with a struct column of the piece ids of each whole text.

    ``ids`` is the best segmentation. ``best`` lists up to so many segmentations, best first, each
    with its score and its changes: from piece ``first`` of ``ids`` on, so many ``pieces`` are
    replaced by other ids. As usual for these vocabularies a space is put before a text; characters
    without a piece are spelled in bytes. Null and empty texts have no ids. ``model`` is a
    SentencePiece model file that every worker can read.
    """
    change = pa.struct([("first", pa.int32()), ("pieces", pa.int32()), ("ids", pa.list_(pa.int32()))])
    ways = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))

    @F.arrow_udf("struct<ids:array<int>, best:array<struct<score:double, changes:array<struct<first:int, pieces:int, ids:array<int>>>>>>")
    def encode(texts: pa.Array) -> pa.Array:
        lattice, stretches = piece_lattice(model)
        texts = pc.fill_null(texts, "")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        ids, alternatives = [np.zeros(0, np.uint32)], []
        for text in stretches(texts):
            ids.append(text.ids)
            alternatives.append(lattice.text_alternatives(text, best))
        offsets = np.cumsum([len(x) for x in ids]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids).view(np.int32)))
        return pa.StructArray.from_arrays([lists, pa.array(alternatives, ways)], ["ids", "best"])

    return documents.withColumn(output, encode(F.col(text_col)))


def decode_documents(documents: DataFrame, model: str, ids_col: str, output: str = "decoded") -> DataFrame:
    """``documents`` with the text that the piece ids in ``ids_col`` spell; null ids give an empty text."""
    decode = F.arrow_udf(lambda ids: piece_lattice(model)[0].decode(ids), "string")
    return documents.withColumn(output, decode(F.coalesce(F.col(ids_col), F.expr("CAST(array() AS array<int>)"))))


def piece_model_path(folder: str | None = None) -> str:
    """The 32k piece model in ``folder``, by default in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in pieces, the scores of its three best segmentations, and whether the pieces spell it again."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(documents, piece_model_path()).select("doc_id", "text", "segmentation.ids", F.col("segmentation.best.score").alias("scores"))
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decode_documents(encoded, piece_model_path(), "ids").select(
        "doc_id", F.size("ids").alias("n_pieces"), "ids", "scores", restored.alias("restored")
    )
