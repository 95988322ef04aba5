"""Extract the main text of web pages: the best-scoring contiguous region.

A page is a sequence of words and tags. Words score by the elements around them,
positive in what labelled pages mark as content, and tags score negative. One
linear scan finds the contiguous region with the highest sum. Text in the region
whose own score is negative, such as an advert between paragraphs, is left out.

Labelled pages are pages that mark their content with an article or main
element. Weights are log-odds of words being content under an element, counted
on a bounded sample of these pages, on top of counts for elements whose
meaning in HTML or whose usual class name says that they are not content.
Elements that surround content and other text alike have no weight.
"""

from __future__ import annotations

import math
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import sample_by_hash

CONTENT = {"article", "main"}
HIDDEN = {"head", "script", "style", "template", "noscript", "iframe", "object", "svg", "title"}
#: Elements and class or id words of what is not content.
ASIDE = HIDDEN | {"nav", "aside", "footer", "header", "form", "button", "select", "textarea", "dialog", "menu"}
ASIDE_CLASSES = set(
    "ad ads advert adverts advertisement advertising banner sidebar comment comments cookie cookies notice notices menu navigation nav "
    "promo promotion sponsored share sharing social related recommended newsletter subscribe popup breadcrumb breadcrumbs header footer "
    "widget widgets".split()
)
#: Parts of class names such as entry-header, which is the heading of an article, and has-sidebar, which is around everything.
OF_ARTICLE = {"entry", "article", "post", "content", "story"}
NOT_ITSELF = {"no", "has", "with", "without"}
#: Elements whose end tag may be left out: what ends them, and what such a tag must be inside of to leave them open.
PARAGRAPH_ENDS = set(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"td", "th", "tr"}, {"table"}),
} | {tag: ({"p"}, {"table", "button", "object"}) for tag in PARAGRAPH_ENDS}
#: Elements that say nothing about their text. The names of the page and of content elements describe the layout, not the text.
NEUTRAL = set("html body div section span p center table tbody tr td".split())
UNNAMED = CONTENT | {"html", "body"}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Words that the counts start from.
PRIOR = 200
#: What the counts start from says of any element; also the score of words that no weight is known for.
PLAIN_SCORE = math.log(PRIOR / (1 + PRIOR / 10))
TAG_SCORE = -0.25
#: For a whole run under an aside: it is left out anyway, and must not hide what follows it.
ASIDE_SCORE = -1.0


def _names(value: str, in_article: bool) -> set[str]:
    """The keys of a class or id: each name, and the parts of it that say that it is not content."""
    keys = set()
    for name in value.lower().split():
        parts = set(name.replace("_", "-").split("-"))
        asides = set() if parts & NOT_ITSELF else parts & ASIDE_CLASSES
        if in_article or parts & OF_ARTICLE:
            asides.discard("header")
        keys |= {f".{part}" for part in asides} or ({f".{name}"} if name not in ASIDE_CLASSES else set())
    return keys


class _Runs(HTMLParser):
    """Split a page into runs of text: [text, keys of the elements around it, block number, tags before it]."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.runs, self.open, self.block, self.tags = [], [], 0, 0
        self.has_content = False
        self.enclosing = set()  # keys of elements around content elements
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        self.block += tag not in INLINE
        if tag == "br":
            self.runs.append((" ", self.runs[-1][1] if self.runs else frozenset(), self.block, 0))
            return
        self._end_open(*ENDED_BY.get(tag, ((), ())))
        if tag not in VOID:
            around = self.open[-1][1] if self.open else frozenset()
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            keys = set() if tag in UNNAMED else _names(named, bool(around & CONTENT))
            if tag in CONTENT:
                self.enclosing |= around - CONTENT
                if not self.has_content:  # what is around a page's first article is its layout, whatever the name
                    around = frozenset(key for key in around if key in HIDDEN or not _is_aside(key))
                self.has_content = True
            if tag not in NEUTRAL and not (tag == "header" and around & CONTENT):  # that is the heading of an article
                keys.add(tag)
            self.open.append((tag, around | keys))

    def _end_open(self, ended, outside):
        """End the elements that a tag ends without an end tag of their own."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in outside:
                break
            if self.open[i][0] in ended:
                del self.open[i:]

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        self.block += tag not in INLINE
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        self.runs.append((data, self.open[-1][1] if self.open else frozenset(), self.block, self.tags))
        self.tags = 0


def _is_aside(key: str) -> bool:
    return key in ASIDE or key[0] == "." and key[1:] in ASIDE_CLASSES


def learn_weights(pages: list[str]) -> dict[str, float]:
    """The log-odds of a word being content, for each element name and class name around it.

    A usual aside name counts as content where it surrounds at least half of a
    page's labelled words; a smaller part, such as an advert in an article, doesn't.
    """
    inside, outside, enclosing = Counter(), Counter(), set()
    for html in pages:
        page, labelled, under = _Runs(html), 0, Counter()
        runs = [(len(text.split()), keys, {key for key in keys if _is_aside(key)}) for text, keys, _, _ in page.runs if not keys & HIDDEN]
        for words, keys, asides in runs:
            if keys & CONTENT:
                labelled += words
                under.update(dict.fromkeys(asides, words))
        if not labelled:
            continue
        enclosing |= {key for key in page.enclosing if not _is_aside(key)}
        for words, keys, asides in runs:
            # Words under a known aside say nothing about the plain elements there.
            for key in asides or keys:
                content = keys & CONTENT and (not asides or 2 * under[key] >= labelled)
                (inside if content else outside)[key] += words
    known = {*inside, *outside, *ASIDE, *(f".{w}" for w in ASIDE_CLASSES)} - enclosing
    weights = {}
    for key in known:
        for_content, against = (1, PRIOR) if _is_aside(key) else (PRIOR, 1 + PRIOR / 10)
        weights[key] = math.log((inside[key] + for_content) / (outside[key] + against))
    return weights


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest positive sum; (0, 0) if there is none."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(html: str, weights: dict[str, float]) -> str:
    """The main text, one block a line; empty if the page has none.

    If all text of a page is under a form or a name that says that it isn't
    content, those that are around most of its words don't count.
    """
    runs = _Runs(html).runs
    text = _region_text(runs, weights)
    if not text:
        sizes = [(len(run[0].split()), {key for key in run[1] if key == "form" or key[0] == "."}) for run in runs if not run[1] & HIDDEN]
        under = Counter()
        for words, keys in sizes:
            under.update(dict.fromkeys(keys, words))
        around = {key for key, words in under.items() if 2 * words > sum(words for words, _ in sizes)}
        if around:
            text = _region_text([(run[0], run[1] - around, *run[2:]) for run in runs], weights)
    return text


def _region_text(runs: list[tuple], weights: dict[str, float]) -> str:
    scores, own = [], []
    for text, keys, _, tags in runs:
        own.append(min((weights[key] for key in keys if key in weights), default=PLAIN_SCORE))
        words = len(text.split())
        scores += [TAG_SCORE * tags, own[-1] * words if own[-1] > 0 else ASIDE_SCORE * bool(words)]
    start, end = best_region(scores)
    blocks: dict[int, list[str]] = {}
    for i in range(start // 2, (end + 1) // 2):
        if own[i] > 0:
            blocks.setdefault(runs[i][2], []).append(runs[i][0])
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame, sample_rows: int = 500) -> DataFrame:
    """Add ``main_text`` to ``pages`` (which needs html); a column of that name is replaced.

    The weights are learnt from at most ``sample_rows`` labelled pages, chosen by
    a hash, so the order of the table doesn't matter. Null and empty pages, and
    pages without content, give an empty text.
    """
    labelled = pages.select("html").filter(F.lower("html").rlike("<(article|main)[ >]"))
    weights = learn_weights([row["html"] for row in sample_by_hash(labelled, "html", sample_rows).collect()])

    @F.arrow_udf("string")
    def texts(html: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "", weights) for x in html], pa.string())

    return pages.withColumn("main_text", texts("html"))
