"""Main text of web pages by tag-path ratios.

Blocks of text that a page's template treats alike share their path of tags from the root. Text length and
punctuation are summed per path; their ratios per block are smoothed along the page, fused into one score
and compared with the best of the page. Paths that come near it mark the content. The article is then read
from the element that holds all of that content, so that its headings and short paragraphs stay.
Names such as class="related" are only a hint: they keep a region from marking content, and let it go from the
article if its paths do not read like content. A name that the article itself bears says nothing.
(After Wu et al., "Web News Extraction via Path Ratios", 2013.)
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Tags that style text inside a block and are no part of a path.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements whose text is never part of an article.
SKIPPED = frozenset(
    "script style noscript template head title svg math iframe object canvas audio video map select option textarea "
    "button nav footer aside menu dialog".split()
)
#: Elements whose class, id or role may hint at what they hold. Paragraphs and headings are named after their topic.
REGIONS = frozenset("div section ul ol dl table form header figure".split())
#: Words in such names that hint at text beside the article.
HINTS = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice notification alert popup modal overlay dialog newsletter subscribe subscription signup login "
    "sidebar rail widget widgets related recommended recommendations trending share sharing social breadcrumb breadcrumbs menu navbar nav navigation topbar toolbar masthead "
    "footer pagination pager search contentinfo complementary form".split()
)
#: Words in names of reader comments, which read like an article.
COMMENTS = frozenset("comment comments commentlist disqus replies respond".split())
#: End tags that may be left out: an opening tag that closes an open one of these, up to the given parents.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
#: Share of the content's scores that an article or main element must hold to be taken for the article.
LEAST_NAMED = 0.8
#: Share of the best score that marks content.
LEAST_SCORE = 0.5
#: Shorter text without a sentence mark is a label.
LABEL_CHARS = 40

_NAMES = re.compile(r"[a-z]+")
_SENTENCE = re.compile(r"[.,;:!?。，、！？；：]")


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None = None
    skipped: bool = False
    path: str = ""
    hint: str = ""


@dataclass
class Block:
    """Text between two block tags, with the part of it that is link text."""

    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class BlockParser(HTMLParser):
    """Splits a page, well-formed or not, into blocks outside of skipped elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = Element("")
        self.blocks = [Block(self.open)]
        self.links = 0

    def _enter(self, element: Element) -> None:
        self.open = element
        self.blocks.append(Block(element))

    def _ancestors(self):
        element = self.open
        while element.parent is not None:
            yield element
            element = element.parent

    def _close(self, tags: set[str], within: set[str] | None = None) -> None:
        for element in self._ancestors():
            if element.tag in tags:
                return self._enter(element.parent)
            if within and element.tag in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links = 1
        if tag == "br":
            self.handle_data("\n")
        if tag in VOID:
            return
        values = {name: value or "" for name, value in attrs}
        skipped = tag in SKIPPED or "hidden" in values or values.get("aria-hidden") == "true"
        if tag in INLINE and not skipped:
            return
        if tag not in INLINE:
            self._close({"p"}, {"article", "section", "div", "td", "li", "blockquote"})
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        if tag == "header" and not any(e.tag in ("article", "main") for e in self._ancestors()):
            skipped = True
        parent = self.open
        self._enter(Element(tag, parent, skipped or parent.skipped, f"{parent.path}/{tag}", self._hint(tag, values)))

    def _hint(self, tag: str, values: dict[str, str]) -> str:
        """The names of a region, if one of their words hints at text beside the article."""
        names = " ".join([tag, *(values.get(name, "") for name in ("class", "id", "role"))]).lower()
        return names if tag in REGIONS and not (HINTS | COMMENTS).isdisjoint(_NAMES.findall(names)) else ""

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = 0
        self._close({tag})

    def handle_data(self, data: str) -> None:
        if not self.open.skipped:
            self.blocks[-1].parts.append(data)
            self.blocks[-1].linked += self.links * len(data.strip())


def path_scores(blocks: list[tuple[Block, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Fused ratios of each block's path (text per block, and punctuation in it), as they are and smoothed."""
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for block, text in blocks:
        path = block.element.path
        length[path] += max(0, len(text) - 2 * block.linked)
        marks[path] += len(_SENTENCE.findall(text))
        count[path] += 1
    ratio = {path: length[path] / n * (1 + marks[path] / n) for path, n in count.items()}
    raw = np.array([ratio[block.element.path] for block, _ in blocks])
    kernel = np.exp(-1.5 * np.arange(-1, 2) ** 2)
    return raw, np.convolve(np.pad(raw, 1, mode="edge"), kernel / kernel.sum(), mode="valid") * (raw > 0)


def _is_within(element: Element | None, outer: Element) -> bool:
    while element is not None and element is not outer:
        element = element.parent
    return element is not None


def _around(element: Element | None):
    """The element and all that it lies in."""
    while element is not None:
        yield element
        element = element.parent


def telling_hints(blocks: list[tuple[Block, str]]) -> set[str]:
    """Hints that tell regions beside the article from the rest of this page.

    One that is borne by the main heading, or else by a main or article element, says nothing; on a page without
    these, one that most of the text bears.
    """
    total: Counter[str] = Counter()
    bears: dict[str, Counter[str]] = defaultdict(Counter)
    for block, text in blocks:
        around = list(_around(block.element))
        for tag in {e.tag for e in around} & {"h1", "main", "article"} | {""}:
            total[tag] += len(text)
            bears[tag].update(dict.fromkeys({e.hint for e in around if e.hint}, len(text)))
    tag = next(tag for tag in ("h1", "main", "article", "") if total[tag])
    return {hint for hint in bears[""] if 2 * bears[tag][hint] <= total[tag]}


def _article(blocks: list[tuple[Block, str]], scores: np.ndarray, core: np.ndarray) -> Element:
    """The smallest element around all of the core, or an article or main element with most of it.

    A block of text is never the article by itself: its heading stands beside it.
    """
    held: dict[Element, float] = defaultdict(float)
    cores: dict[Element, int] = defaultdict(int)
    for at in np.flatnonzero(core):
        for element in _around(blocks[at][0].element):
            held[element] += scores[at]
            cores[element] += 1
    least = LEAST_NAMED * max(held.values())
    if named := [e for e in held if e.tag in ("article", "main") and held[e] >= least]:
        return max(named, key=lambda e: (held[e], e.tag == "article", len(e.path)))
    around = max((e for e in cores if cores[e] == core.sum()), key=lambda e: len(e.path))
    is_text = all(block.element is around for block, _ in blocks if _is_within(block.element, around))
    return around.parent or around if is_text else around


def main_text(html: str | None) -> str:
    """The article of a page, a line per block; empty if there is none."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    blocks = [(block, text) for block in parser.blocks if (text := block.text())]
    if not blocks:
        return ""
    raw, scores = path_scores(blocks)
    telling = telling_hints(blocks)
    regions = [[e for e in _around(block.element) if e.hint in telling] for block, _ in blocks]
    beside = np.array([bool(within) for within in regions])
    if not beside.all():
        raw[~beside], scores = path_scores([block for block, is_beside in zip(blocks, beside, strict=True) if not is_beside])
    core = raw >= LEAST_SCORE * scores.max()
    # Neither a hinted region nor a short label elsewhere, such as "Imprint", shows where the content is.
    plain = core & ~beside
    told = plain & np.array([len(text) >= LABEL_CHARS or bool(_SENTENCE.search(text)) for _, text in blocks])
    article = _article(blocks, raw, next((some for some in (told, plain, core) if some.any()), raw >= 0))
    # Within the article a hinted region stays if one of its paths reads like content, unless it holds comments.
    content = {e for within, is_core in zip(regions, core, strict=True) for e in within if is_core and COMMENTS.isdisjoint(_NAMES.findall(e.hint))}
    return "\n".join(
        text
        for (block, text), within in zip(blocks, regions, strict=True)
        if _is_within(block.element, article) and all(e in content or _is_within(article, e) for e in within)
    )


def with_main_text(pages: DataFrame, html_col: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with the main text of each; null and empty pages have ''."""

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn(to, extract(pages[html_col]))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every web page and its length in characters."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )
