"""Token ids of whole texts, looking up stretches that were tokenised before.

Tokenizers never join the two sides of certain spaces. Texts are cut there; each different stretch
is tokenised once in a worker, and all texts are put together from a table by the stretches' hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderlens.llm.words import chunks, hash_spans

#: Stretches are forgotten beyond this number (about 20 MB in each Python worker).
KNOWN_STRETCHES = 400_000
#: Bytes of text looked up at once: new stretches are sorted into the known ones once for each run.
RUN_BYTES = 250_000


class TextIds(NamedTuple):
    """The ids of one text; stretch i begins at ``ids[firsts[i]]``, is ``raw(i)`` and has the ``notes[i]``."""

    ids: np.ndarray
    firsts: np.ndarray
    notes: np.ndarray
    raw: Callable[[int], str]


class StretchIds:
    """``encode`` gives the ids of a stretch and a tuple of ``n_notes`` numbers about it.

    ``cuts`` finds the bytes, in a run of texts, at which a new stretch begins.
    """

    def __init__(self, encode: Callable[[str], tuple[list[int], tuple]], cuts: Callable[[np.ndarray], np.ndarray], n_notes: int = 0):
        self.encode, self.cuts, self.n_notes = encode, cuts, n_notes
        self._forget()

    def _forget(self) -> None:
        self.known, self.counts, self.firsts = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.ids, self.notes = np.zeros(0, np.uint32), np.zeros((0, self.n_notes), np.float32)

    def _learn(self, hashes: np.ndarray, stretches: list[str]) -> None:
        made = [self.encode(x) for x in stretches]
        counts = np.array([len(ids) for ids, _ in made], np.int32)
        firsts = len(self.ids) + np.cumsum(counts, dtype=np.int64) - counts
        self.ids = np.concatenate((self.ids, np.fromiter((i for ids, _ in made for i in ids), np.uint32, int(counts.sum()))))
        notes = np.array([n for _, n in made], np.float32).reshape(len(made), self.n_notes)
        known = np.concatenate((self.known, hashes))
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.counts = np.concatenate((self.counts, counts))[order]
        self.firsts = np.concatenate((self.firsts, firsts))[order]
        self.notes = np.concatenate((self.notes, notes))[order]

    def __call__(self, texts: pa.Array) -> Iterator[TextIds]:
        """The ids of each text, in order; null and empty texts have none."""
        for _, data, offsets in chunks(texts, RUN_BYTES):
            starts = np.unique(np.concatenate((offsets[:-1][np.diff(offsets) > 0], self.cuts(data))))
            ends = np.append(starts[1:], len(data))[: len(starts)]
            distinct, first, inverse = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
            if len(self.known) > KNOWN_STRETCHES:
                self._forget()
            raw = data.tobytes()
            text_of = lambda i: raw[starts[i] : ends[i]].decode()
            new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
            self._learn(distinct[new], [text_of(i) for i in first[new]])
            at = np.searchsorted(self.known, distinct)[inverse]
            counts = self.counts[at]
            stops = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
            ids = self.ids[np.repeat(self.firsts[at] - stops[:-1], counts) + np.arange(stops[-1])]
            notes = self.notes[at]
            bounds = np.searchsorted(starts, offsets)
            for a, b in zip(bounds[:-1], bounds[1:]):
                yield TextIds(ids[stops[a] : stops[b]], stops[a:b] - stops[a], notes[a:b], lambda i, a=a: text_of(a + i))
