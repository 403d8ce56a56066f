"""The main text of web pages: a tree-structured graphical model over DOM nodes."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skucast.llm.labelled_pages import labelled_pages
from skucast.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that part words without ending a block.
SPACED = frozenset("br td th".split())
#: Elements whose content is never shown as text.
HIDDEN = frozenset("head title script style template noscript iframe object svg canvas select textarea".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""html body address article aside blockquote caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table
tbody tfoot thead tr ul""".split())
#: Elements that only their own kind, or the end of the list or table around them, closes.
SIBLINGS = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table", "option": "select"}
_WORDS = re.compile(r"[a-z]+")


@dataclass
class Page(HTMLParser):
    """A page's elements in document order, with the pieces of text between them.

    ``texts`` holds (element, block number, text).  Tags that are missing or
    misplaced are handled as browsers commonly do.
    """

    html: str
    tags: list[str] = field(default_factory=lambda: ["#page"])
    parents: list[int] = field(default_factory=lambda: [-1])
    attributes: list[dict] = field(default_factory=lambda: [{}])
    texts: list[tuple[int, int, str]] = field(default_factory=list)

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.hidden, self.block = [0], 0, 0
        self.open_at: dict[str, list[int]] = defaultdict(list)  # for each tag, where its open elements stand
        self.feed(self.html)
        self.close()

    def _end(self, depth: int) -> None:
        for node in self.open[depth:]:
            self.open_at[self.tags[node]].pop()
            self.hidden -= self.tags[node] in HIDDEN
            self.block += self.tags[node] in BLOCKS
        del self.open[depth:]

    def _depth(self, names: frozenset | set, stop: frozenset | set = frozenset()) -> int:
        """Where the innermost open element with one of ``names`` stands, 0 if none is inside ``stop``."""
        inner, border = (max((self.open_at[tag][-1] for tag in tags if self.open_at.get(tag)), default=0) for tags in (names, stop))
        return inner if inner > border else 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in SIBLINGS:
            same = {"dt", "dd"} if tag in ("dt", "dd") else {"td", "th"} if tag in ("td", "th") else {tag}
            depth = self._depth(same, set(SIBLINGS[tag].split()))
        elif tag in BLOCKS:
            depth = self._depth({"p"}, frozenset({"table", "td", "th", "button", "object"}))
        else:
            depth = self._depth({"head"}) if tag not in HIDDEN | VOID and len(self.open) == 3 else 0
        if depth:
            self._end(depth)
        self.block += tag in BLOCKS
        if tag in SPACED:
            self.handle_data(" ")
        if tag in VOID:
            return
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.attributes.append(dict(attrs))
        self.open_at[tag].append(len(self.open))
        self.open.append(len(self.tags) - 1)
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if depth := self._depth({tag}):
            self._end(depth)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.texts.append((self.open[-1], self.block, data))

    def features(self) -> list[list[str]]:
        """What the model sees of each element: tag, the tag around it, name words, length and share of links."""
        own, linked, size = [0] * len(self.tags), [0] * len(self.tags), [0] * len(self.tags)
        for node, _, text in self.texts:
            own[node] += len(text.strip())
        for node in range(len(self.tags) - 1, -1, -1):
            size[node] += own[node]
            linked[node] = size[node] if self.tags[node] == "a" else linked[node]
            if node:
                size[self.parents[node]] += size[node]
                linked[self.parents[node]] += linked[node]
        found = []
        for node, tag in enumerate(self.tags):
            names = " ".join(str(self.attributes[node].get(k) or "") for k in ("class", "id", "role", "itemprop", "aria-label"))
            share = linked[node] / size[node] if size[node] else 0
            inside = self.tags[self.parents[node]] if node else ""
            found.append([f"<{tag}>", f"<{inside}><{tag}>", f"length {min(size[node], 255).bit_length() // 2}", f"links {round(share * 3)}",
                          *{f".{w}" for w in _WORDS.findall(re.sub("([a-z])([A-Z])", r"\1 \2", names).lower())}])
        return found


@dataclass(frozen=True)
class ContentModel:
    """Log potentials: one for each feature of a content node, and two by two for a parent and its child.

    ``links[kind][parent][child]``; the kind is that of the child: a part of a page
    may well differ from what surrounds it, a list seldom, a paragraph hardly ever.
    """

    weights: dict[str, float]
    links: list[list[list[float]]]


#: Kinds of elements by how readily they differ from what surrounds them; all others are kind 0.
_KINDS = dict.fromkeys("body main article section div aside nav header footer form".split(), 1) | dict.fromkeys("ul ol table figure blockquote".split(), 2)


def marginals(page: Page, features: list[list[str]], model: ContentModel) -> tuple[list[float], list[list[float]]]:
    """Each node's probability of being content, and the joint ones of parent and child (00, 01, 10, 11).

    Sum-product on the tree: messages go from the leaves to the root, then back.
    They are kept as odds of "content".
    """
    n, parents = len(page.tags), page.parents
    unary = [math.exp(max(-30.0, min(30.0, sum(model.weights.get(f, 0.0) for f in fs)))) for fs in features]
    tables = [[[math.exp(x) for x in row] for row in kind] for kind in model.links]
    table = [tables[_KINDS.get(tag, 0)] for tag in page.tags]
    up, below = [1.0] * n, unary[:]  # below: a node's own odds times what its children say
    for node in range(n - 1, 0, -1):
        (a, b), (c, d) = table[node]
        up[node] = (c + d * below[node]) / (a + b * below[node])
        below[parents[node]] = min(1e60, max(1e-60, below[parents[node]] * up[node]))
    odds, joint = below[:], [[0.0] * 4 for _ in range(n)]
    for node in range(1, n):
        (a, b), (c, d) = table[node]
        rest = min(1e60, max(1e-60, odds[parents[node]] / up[node]))
        cells = [a, b * below[node], c * rest, d * rest * below[node]]
        total = sum(cells)
        joint[node] = [x / total for x in cells]
        odds[node] = min(1e60, max(1e-60, (cells[1] + cells[3]) / max(cells[0] + cells[2], 1e-300)))
    return [o / (1 + o) for o in odds], joint


def train(pages: list[str], passes: int = 60, rate: float = 0.3, decay: float = 1e-3) -> ContentModel:
    """Maximum likelihood on pages whose elements say ``data-main="1"`` or ``"0"``; others are as their parent is.

    The gradient is what the labels show less what the marginals expect.
    """
    examples = []
    for html in pages:
        page = Page(html)
        truth = [0] * len(page.tags)
        for node in range(1, len(truth)):
            truth[node] = int(page.attributes[node].get("data-main", truth[page.parents[node]]))
        examples.append((page, page.features(), truth))
    weights, links = defaultdict(float), [[[0.0, 0.0], [0.0, 0.0]] for _ in range(3)]
    for turn in range(passes):
        step = rate / (1 + turn / 20)
        for page, features, truth in examples:
            sure, joint = marginals(page, features, ContentModel(weights, links))
            for node in range(len(truth)):
                gap = truth[node] - sure[node]
                if abs(gap) > 1e-4:
                    for f in features[node]:
                        weights[f] += step * (gap - decay * weights[f])
                if node:
                    kind = links[_KINDS.get(page.tags[node], 0)]
                    for cell in range(4):
                        seen = cell == 2 * truth[page.parents[node]] + truth[node]
                        kind[cell // 2][cell % 2] += 0.1 * step * (seen - joint[node][cell])
    return ContentModel(dict(weights), links)


@cache
def default_model() -> ContentModel:
    """The model fitted to the labelled pages that come with this package."""
    return train(labelled_pages())


def main_text(html: str | None, model: ContentModel) -> str:
    if not html:
        return ""
    page = Page(html)
    sure, _ = marginals(page, page.features(), model)
    blocks: dict[int, list[str]] = defaultdict(list)
    for node, block, text in page.texts:
        if sure[node] >= 0.5:
            blocks[block].append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, html_col: str = "html", model: ContentModel | None = None) -> DataFrame:
    """``pages`` with ``main_text`` in place of any column of that name.

    The text of all elements that the model holds for content, in page order:
    references decoded, white space within a block as one space, blocks parted by
    an empty line.  Null, empty and text-free pages give an empty string.  Broken
    markup is read as far as possible; the whole page counts at any length.
    """
    ship_package(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())

    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py(), shared.value) for html in column], pa.string())

    return pages.drop("main_text").select("*", F.arrow_udf(extract, "string")(F.col(html_col)).alias("main_text"))
