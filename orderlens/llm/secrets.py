"""Secrets in texts, also where they hide under layers of encoding.

A worklist starts with the text itself. Each layer is scanned for secrets and then unwrapped:
percent escapes and Unicode escapes over the whole layer, base64 runs one by one and joined where
they are wrapped over several lines, and compressed data inside them. What comes out is a new layer, scanned in turn, until nothing new appears. Every
span found is mapped back through its layers to the place in the original text.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import table

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_HEX_BYTES = bytes(120 if x in b"0123456789abcdef" else 32 for x in range(256))

_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_BASE64_BYTES = bytes(120 if x in b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-" else 32 for x in range(256))
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
#: Runs that go on from the end of a line at the start of the next one, indented or quoted or not.
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:[ \t]*+(?:\r\n?|\n)[ \t>]*+[A-Za-z0-9+/_-]++)++={0,2}")
_ESCAPES = re.compile(
    r"%[0-9A-Fa-f]{2}(?:%[0-9A-Fa-f]{2})*|\\u[0-9A-Fa-f]{4}(?:\\u[0-9A-Fa-f]{4})*|\\x[0-9A-Fa-f]{2}(?:\\x[0-9A-Fa-f]{2})*"
)
#: Read backwards from the end of a window: the encoded run, wrapped or not, that may go on after it.
_OPEN_RUN = re.compile(rb"[ \t]*+[A-Za-z0-9+/_=%\\-]*+(?:[ \t>]*+[\r\n]++[ \t]*+[A-Za-z0-9+/_=%\\-]++)*+")
#: Compressed data is read in windows of so many bytes, which overlap by the second number at least.
WINDOW_BYTES, OVERLAP_BYTES = 1 << 20, 1 << 12

#: What base64 of gzip, zlib, bzip2 and xz data begins with, where it goes on after a path or a name.
_COMPRESSED = re.compile(r"(?<=[/+_-])(?:H4sI|e[AFJN]|QlpoO|/Td6WFo)")


class Places:
    """Where the characters of a layer stand in the original text, as runs of characters.

    A run stands there as it is, or all of it came out of one encoded stretch.
    """

    def __init__(self) -> None:
        self.length, self.starts, self.sources = 0, [], []

    def add(self, length: int, start: int, end: int, verbatim: bool) -> None:
        if length:
            self.starts.append(self.length)
            self.sources.append((start, end, verbatim))
            self.length += length

    def __call__(self, start: int, end: int) -> tuple[int, int]:
        """The stretch of the original text behind ``start:end`` of the layer."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, max(end - 1, start)) - 1
        a, b = self.sources[first], self.sources[last]
        return a[0] + (start - self.starts[first] if a[2] else 0), b[0] + end - self.starts[last] if b[2] else b[1]

    def copy_to(self, other: Places, start: int, end: int) -> None:
        """Append ``start:end`` of this layer to another one."""
        k = bisect_right(self.starts, start) - 1
        while start < end:
            stop = min(end, self.starts[k + 1] if k + 1 < len(self.starts) else self.length)
            source, source_end, verbatim = self.sources[k]
            offset = start - self.starts[k]
            other.add(stop - start, *((source + offset, source + offset + stop - start) if verbatim else (source, source_end)), verbatim)
            start, k = stop, k + 1


def _places(length: int, start: int, end: int, verbatim: bool) -> Places:
    out = Places()
    out.add(length, start, end, verbatim)
    return out


def plain_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand in ``text`` as they are, by kind and place."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"x" * 24 in text.encode("utf-8", "replace").translate(_HEX_BYTES):
        found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def _unescaped(text: str, places: Places) -> tuple[str, Places] | None:
    """The text with its percent and Unicode escapes replaced, if it has any."""
    parts, decoded_places, done = [], Places(), 0
    for m in _ESCAPES.finditer(text):
        if m[0][:2] == "\\u":
            decoded = b"".join(int(x, 16).to_bytes(2, "big") for x in m[0].split("\\u")[1:]).decode("utf-16-be", "replace")
        else:
            decoded = bytes.fromhex(m[0].replace("%", "").replace("\\x", "")).decode("utf-8", "replace")
        places.copy_to(decoded_places, done, m.start())
        decoded_places.add(len(decoded), *places(*m.span()), False)
        parts += [text[done : m.start()], decoded]
        done = m.end()
    if not done:
        return None
    places.copy_to(decoded_places, done, len(text))
    return "".join([*parts, text[done:]]), decoded_places


def _decompressor(data: bytes) -> Callable | None:
    """What reads the compressed data, if it is any."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and int.from_bytes(data[:2], "big") % 31 == 0:
        return lambda: zlib.decompressobj(47)
    return {b"BZh": bz2.BZ2Decompressor, b"\xfd7z": lzma.LZMADecompressor}.get(data[:3])


def _inflated(data: bytes) -> Iterator[bytes]:
    """The content of compressed data, of all its parts, in overlapping windows.

    An encoded run that a window's end cuts is in the next window from its start. So memory is
    bounded by the longest such run. Windows grow with it, which keeps the time linear.
    """
    before = b""
    while start := _decompressor(data):
        stream = start()
        while not stream.eof:
            try:
                window = stream.decompress(data, max(WINDOW_BYTES, len(before)))
            except (zlib.error, OSError, lzma.LZMAError):
                return
            # The other formats keep their input themselves.
            data = getattr(stream, "unconsumed_tail", b"")
            if window:
                window = before + window
                yield window
                before = window[-max(OVERLAP_BYTES, _OPEN_RUN.match(window[::-1]).end()) :]
            elif not data and getattr(stream, "needs_input", True):
                break
        data = stream.unused_data


def _joined(text: str) -> Iterator[tuple[str, int, int]]:
    """(characters, start, end) of base64 runs wrapped over several lines.

    Wrapped lines are equally long, but the first may begin later and the last may end sooner.
    Words on lines around them look like base64 too, so each such stretch is tried by itself,
    besides all lines together for those wrapped unevenly.
    """
    for m in _WRAPPED.finditer(text):
        lines = [x.span() for x in _BASE64_LINE.finditer(text, *m.span())]
        widths = [end - start for start, end in lines]
        if max(widths) < 16:
            continue
        stretches = {(0, len(lines))}
        first = 0
        while first < len(lines):
            last = first + 1
            while last < len(lines) and widths[last] == widths[first]:
                last += 1
            stop = last + (last < len(lines) and widths[last] < widths[first])
            stretches.update((a, stop) for a in (first, first - 1) if a >= 0 and stop - a > 1)
            first = last
        for a, b in sorted(stretches):
            if max(widths[a:b]) >= 16:
                yield "".join(text[x:y] for x, y in lines[a:b]), lines[a][0], m.end() if b == len(lines) else lines[b - 1][1]


def _decoded(run: str) -> Iterator[bytes]:
    """What base64 characters may say: from the first on, or from a later one where other text runs into them."""
    run = run.rstrip("=").replace("-", "+").replace("_", "/")
    begins = range(4) if "/" in run or "+" in run else range(1)
    for begin in dict.fromkeys([*begins, *(m.start() for m in _COMPRESSED.finditer(run))]):
        # A single character beyond groups of four belongs to what follows.
        part = run[begin : len(run) - ((len(run) - begin) % 4 == 1)]
        yield base64.b64decode(part + "=" * (-len(part) % 4))


def _unpacked(text: str, places: Places) -> Iterator[tuple[str, Places]]:
    """The texts inside base64 runs, compressed or not."""
    for run, start, end in chain(((m[0], *m.span()) for m in _BASE64.finditer(text)), _joined(text)):
        span = places(start, end)
        for data in _decoded(run):
            for part in _inflated(data) if _decompressor(data) else [data]:
                if b"\0" in part:  # text in two bytes a character reads as plain text without them
                    part = part.replace(b"\0", b"")
                layer = part.decode("utf-8", "replace")
                yield layer, _places(len(layer), *span, False)


def layered_secrets(text: str) -> set[tuple[str, int, int]]:
    """(kind, start, end) in ``text`` of all secrets, those under layers of encoding included."""
    found: set[tuple[str, int, int]] = set()
    seen: set[tuple] = set()
    work: list[Iterator[tuple[str, Places]]] = [iter([(text, _places(len(text), 0, len(text), True))])]
    while work:
        layer, places = next(work[-1], (None, None))
        if layer is None:
            work.pop()
            continue
        if not layer:
            continue
        if len(work) > 1:
            mark = (hashlib.blake2b(layer.encode("utf-8", "replace"), digest_size=16).digest(), places(0, len(layer)))
            if mark in seen:
                continue
            seen.add(mark)
        found.update((kind, *places(start, end)) for kind, start, end in plain_secrets(layer))
        if ("%" in layer or "\\" in layer) and (unescaped := _unescaped(layer, places)):
            work.append(iter([unescaped]))
        if b"x" * 16 in layer.encode("utf-8", "replace").translate(_BASE64_BYTES):
            work.append(_unpacked(layer, places))
    return found


def _spans():
    @F.arrow_udf("array<struct<kind:string, start:bigint, end:bigint, plain:boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = text.as_py() or ""
            found = layered_secrets(text)
            plain = set(plain_secrets(text)) if found else found
            found = sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))
            rows.append([{"kind": k, "start": a, "end": b, "plain": (k, a, b) in plain} for k, a, b in found])
        return pa.array(
            rows,
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())])),
        )

    return spans


def find_secrets(documents: DataFrame, text_col: str = "text", output: str = "secrets") -> DataFrame:
    """``documents`` with an array column of the secrets in the whole text, by place and kind.

    Each has kind, start and end (in code points, end exclusive) and whether it stands there
    plainly or under an encoding; then the span covers the encoded stretch. Null, empty and clean
    texts get an empty array. A column already named ``output`` is replaced.
    """
    return documents.withColumn(output, _spans()(F.col(text_col)))


def redact_secrets(documents: DataFrame, text_col: str = "text", mask: str = "[removed]") -> DataFrame:
    """``documents`` with every secret in the text replaced by ``mask``; the other texts and columns stay."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            text = text.as_py()
            spans = sorted((a, b) for _, a, b in layered_secrets(text or ""))
            if spans:
                parts, done = [], 0
                for start, end in spans:
                    if start >= done:
                        parts += [text[done:start], mask]
                    done = max(done, end)
                text = "".join(parts) + text[done:]
            rows.append(text)
        return pa.array(rows, pa.string())

    return documents.withColumn(text_col, redacted(F.col(text_col)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and the places of the secrets in every document."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    plain = F.filter("secrets", lambda s: s["plain"])
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    of_kind = lambda kind: F.filter(plain, lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"), joined("secrets").alias("spans"))
