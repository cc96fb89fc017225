"""Main text of web pages, by the density of text among tags.

The standard library's parser streams over a page and cuts it into blocks: what a browser would
start on a new line. Every block has a ratio of text to tags. Smoothed with a Gaussian, high ratios
cluster where the article is; the element that holds that cluster is the article, and all of its
blocks stay, short ones too. Parts that say what they are (menus, forms, adverts, comments and the
like) don't count. Where only a class or id says so, an element with most of the page's dense text
counts nevertheless: it is the article, and the name tells of something beside it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import table

#: Width of the smoothing in blocks; blocks above this share of the standard deviation belong to a text region.
SMOOTHING, REGION_SHARE = 1.0, 0.5
#: An article or main element with this share of all text in text regions is the article.
ARTICLE_SHARE = 0.9

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = frozenset("html body main article section div td".split())
_BLOCKS = _CONTAINERS | frozenset(
    "address blockquote caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary table tbody tfoot th thead tr ul".split()
)
_SKIPPED = frozenset(
    "head title nav header footer aside form script style noscript template iframe object svg canvas button select textarea dialog menu audio video".split()
)
_SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form toolbar".split())
#: Words in a class or id that name a part around the article.
_SKIPPED_NAMES = frozenset(
    "nav navbar navigation menu header masthead footer sidebar aside ad ads advert adverts advertisement advertising sponsor sponsored promo promotion "
    "banner cookie cookies consent gdpr notice notification alert popup modal overlay newsletter subscribe subscription signup login share sharing social "
    "breadcrumb breadcrumbs pagination pager related recommended comment comments disqus respond replies widget toolbar search".split()
)
#: Those of parts that are often dense text themselves.
_WORDY_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent gdpr notice notification alert "
    "popup modal overlay newsletter subscribe subscription comment comments disqus respond replies".split()
)
#: All that can stand in a page's head; anything else ends it, as pages may leave out its end.
_IN_HEAD = frozenset("title base link meta style script noscript template".split())
_WHOLE_PAGE = frozenset(("html", "body", "main"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A named element with more than the first share of the dense text counts. A wordy one also needs the second
#: share of its own and all unnamed text, unless it holds the page's heading. It never counts beside an article
#: element, main element or h1 if the page has so much unnamed text: then a short article has long comments.
NAMED_SHARE, WORDY_SHARE, ARTICLE_CHARACTERS = 0.5, 0.9, 80


class _PageBlocks(HTMLParser):
    """Blocks of a page: (parts of text, number of tags, containers from outside in, kind), skipped parts without text.

    The kind is title, plain (other headings and text without links) or linked.

    Each part of text comes with the elements around it whose class or id names a part around the
    article, as indices of ``wordy``.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[list[tuple[str, tuple[int, ...]]], int, tuple[int, ...], str]] = []
        self.open: list[tuple[str, bool, bool, bool]] = []  # tag, skipped, container, named
        self.places: dict[str, list[int]] = {}  # where each tag is in ``open``
        self.landmarks: set[tuple[int, ...]] = set()
        self.containers: list[int] = []
        self.names: list[str] = []
        self.skipping = self.tags = self.headings = 0
        self.parts: list[tuple[str, tuple[int, ...]]] = []
        self.named: tuple[int, ...] = ()
        self.wordy: list[bool] = []
        self.linked = False

    def _end_block(self) -> None:
        if self.parts or self.tags:
            kind = "linked" if self.linked and not self.headings else "plain"
            if self.headings and self.places.get("h1"):
                kind = "title"
            self.blocks.append((self.parts, self.tags, tuple(self.containers), kind))
        self.parts, self.tags, self.linked = [], 0, False

    @staticmethod
    def _skips(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in _SKIPPED:
            return True
        if not attrs or tag in _WHOLE_PAGE:
            return False
        values = {name: value or "" for name, value in attrs}
        if "hidden" in values or values.get("aria-hidden") == "true" or values.get("role", "").lower() in _SKIPPED_ROLES:
            return True
        return bool(re.search(r"display\s*:\s*none", values.get("style", ""), re.IGNORECASE))

    def _names(self, tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
        """The words in class and id that name a part around the article; headings and paragraphs are none."""
        if not attrs or tag in _WHOLE_PAGE or tag in _HEADINGS or tag == "p" or self.headings:
            return frozenset()
        values = {name: value or "" for name, value in attrs}
        names = re.sub(r"([a-z])([A-Z])", r"\1 \2", f"{values.get('class', '')} {values.get('id', '')}").lower()
        return _SKIPPED_NAMES.intersection(re.split(r"[^a-z0-9]+", names))

    def _leave_head(self) -> None:
        if self.places.get("head"):
            self.handle_endtag("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD and self.open and self.open[-1][0] == "head":
            self._leave_head()
        if tag in _BLOCKS or tag in _SKIPPED:
            self._end_block()
        self.tags += 1
        self.linked |= tag == "a"
        if tag == "br":
            self.parts.append((" ", ()))
        if tag in _VOID:
            return
        skips, container = self._skips(tag, attrs), tag in _CONTAINERS
        names = self._names(tag, attrs)
        self.places.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, skips, container, bool(names)))
        self.skipping += skips
        self.headings += tag in _HEADINGS
        if tag in ("h1", "main"):
            for k in self.named:
                self.wordy[k] = False
        if names:
            self.named += (len(self.wordy),)
            self.wordy.append(not _WORDY_NAMES.isdisjoint(names))
        if tag in ("article", "main", "h1"):
            self.landmarks.add(self.named)
        if container:
            self.containers.append(len(self.names))
            self.names.append(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("path", "use", "circle", "rect"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS or tag in _SKIPPED:
            self._end_block()
        self.tags += 1
        if not self.places.get(tag):
            return
        at = self.places[tag][-1]
        # An inline element left open doesn't end the block elements around it.
        if tag not in _BLOCKS and tag not in _SKIPPED and any(t in _BLOCKS for t, *_ in self.open[at + 1 :]):
            return
        for opened, skips, container, named in reversed(self.open[at:]):
            self.places[opened].pop()
            self.skipping -= skips
            self.headings -= opened in _HEADINGS
            if named:
                self.named = self.named[:-1]
            if container:
                self.containers.pop()
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if self.skipping and self.open[-1][0] == "head" and data.strip():
            self._leave_head()
        if not self.skipping:
            self.parts.append((data, self.named))


def _dense(texts: list[str], tags: list[int]) -> np.ndarray:
    """Which blocks belong to a text region."""
    ratios = np.array([len(text) / max(n, 1) for text, n in zip(texts, tags)])
    reach = np.arange(-3, 4)
    kernel = np.exp(-((reach / SMOOTHING) ** 2) / 2)
    smooth = np.convolve(np.pad(ratios, 3), kernel / kernel.sum(), "valid")
    return smooth >= min(REGION_SHARE * ratios.std(), smooth.max())


def _around(page: _PageBlocks) -> set[int]:
    """The named elements that are indeed parts around the article."""
    around = set(range(len(page.wordy)))
    if not any(named for parts, *_ in page.blocks for _, named in parts):
        return around
    texts = [" ".join("".join(part for part, _ in parts).split()) for parts, *_ in page.blocks]
    inside, total, unnamed = dict.fromkeys(around, 0), 0, 0
    for (parts, *_), dense in zip(page.blocks, _dense(texts, [tags for _, tags, *_ in page.blocks])):
        for part, named in parts:
            size = len(part.strip())
            unnamed += 0 if named else size
            total += size if dense else 0
            for k in named if dense else ():
                inside[k] += size
    return {
        k for k in around
        if inside[k] <= NAMED_SHARE * total
        or page.wordy[k] and inside[k] < WORDY_SHARE * (inside[k] + unnamed)
        or page.wordy[k] and unnamed >= ARTICLE_CHARACTERS and any(k not in named for named in page.landmarks)
    }


def _inside(blocks: list[tuple[str, int, tuple[int, ...], str]], region: np.ndarray) -> tuple[dict[int, int], int]:
    """The length of the region's text in each container, and of all of it."""
    inside: dict[int, int] = {}
    total = 0
    for (text, _, containers, _), within in zip(blocks, region):
        total += len(text) if within else 0
        for c in containers if within else ():
            inside[c] = inside.get(c, 0) + len(text)
    return inside, total


def _with_neighbours(blocks: list[tuple[str, int, tuple[int, ...], str]], region: np.ndarray) -> np.ndarray:
    """The region with the page's title and the plain blocks next to it: short leads, dates, captions."""
    texts = [k for k, (text, *_) in enumerate(blocks) if text]
    grown = region | np.array([kind == "title" for *_, kind in blocks])
    for order in (texts, texts[::-1]):
        for before, k in zip(order, order[1:]):
            grown[k] |= grown[before] and blocks[k][3] == "plain"
    return grown


def main_text(html: str | None) -> str:
    """The article's blocks joined by line ends; empty for pages without text."""
    page = _PageBlocks()
    page.feed(html or "")
    page.close()
    page._end_block()
    around = _around(page)
    blocks = [
        (" ".join("".join(part for part, named in parts if around.isdisjoint(named)).split()), *rest)
        for parts, *rest in page.blocks
    ]
    blocks = [block for block in blocks if block[0] or block[1]]
    if not any(text for text, *_ in blocks):
        return ""
    region = _dense([text for text, *_ in blocks], [tags for _, tags, *_ in blocks])

    # Containers are numbered from outside in.
    inside, total = _inside(blocks, region)
    article = next((c for c in sorted(inside) if page.names[c] in ("article", "main") and inside[c] >= ARTICLE_SHARE * total), None)
    if article is None:
        # Without such an element it's the innermost container that leaves none of the article's text outside.
        inside, total = _inside(blocks, _with_neighbours(blocks, region))
        article = max((c for c in inside if inside[c] == total), default=None)
    return "\n".join(text for text, _, containers, _ in blocks if text and (article is None or article in containers))


def extract_main_text(pages: DataFrame, html_col: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with the main text of each in the column ``output`` (replaced if it exists).

    Character references are decoded, white space inside a block is one space, blocks stand on
    lines of their own in page order. Null and empty pages give an empty text; broken markup is
    read as far as it goes. No page is cut.
    """
    extract = F.arrow_udf(lambda html: pa.array([main_text(x.as_py()) for x in html], pa.string()), "string")
    return pages.withColumn(output, extract(F.col(html_col)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = extract_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text").withColumn("n_chars", F.length("text").cast("long"))
