"""The main text of web pages, found as the region of the page with the highest score.

A page is a row of words and tags. Every word and tag has a weight, and one linear scan
finds the contiguous region with the largest sum. Weights are log-odds of lying inside
the main content, learned from pages that mark it themselves with an ``article`` or
``main`` element: words are weighted by the block they stand in (a paragraph, a list
item, a ``div`` of some class), tags by their name and never above 0. What training
hasn't seen counts +1 for a word and -1 for a tag.

A long list or table costs more than it gains and would cut an article in two, so the
region then grows to the article's element, or else to the innermost one that holds most of
its words. Inside the region, elements that say by name, class or role that they are navigation,
notices, adverts, forms, comments and the like are left out. Layout classes such as
``with-sidebar`` name what stands beside the text, so an element that holds the page's
article, or most of the region's words, stays whatever it is called. A name of several
parts counts only if the others are words of layout: ``comment-list``, but not
``share-price``. The captions of buttons are no text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropledger.llm.batches import with_fields
from dropledger.llm.samples import any_rows

# Elements whose content is never text, and elements that hold it apart from the article.
HIDDEN = "script style noscript template title svg math textarea select button iframe object canvas audio video"
APART = frozenset("nav footer aside form dialog menu header".split())
# Parts of class, id and role values that name such elements.
APART_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies dialog disqus footer form menu modal nav navbar navigation newsletter notice popup promo promotion "
    "related replies responses search share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets".split()
)
# What else such names are made of.
LAYOUT_NAMES = frozenset(
    "area bar block body bottom box button buttons column container content group holder icon icons inner item items left link links "
    "list main outer overlay panel post posts right section site slot thread top unit wrap wrapper".split()
)
# Parts of names of what readers write; it may well be longer than the article.
REPLIES = frozenset("comment comments disqus replies responses".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output picture q ruby rt rp s "
    "samp small source span strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("article main body section div nav footer aside form dialog menu header ul ol dl table blockquote figure details fieldset".split())
MARKS = frozenset(("article", "main"))
REGIONS = MARKS | {"div", "form"}  # elements that a whole article may be in
WHOLE = MARKS | {"body"}  # never set apart by their names

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{'|'.join(HIDDEN.split())})\b.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)(?:>|\Z)"
    r"|<[/a-z!?][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
LIMIT = 3.0


@dataclass(slots=True)
class Element:
    """A block of a page: its tag, what its words count as, and the place of the element around it."""

    name: str
    label: str
    parent: int
    names: frozenset[str] = frozenset()
    marked: bool = False

    @property
    def set_apart(self) -> bool:
        """Whether its own name, class, id or role says that it isn't the article."""
        return bool(self.names) or (self.name in APART and not (self.name == "header" and self.marked))


def apart_names(rest: str) -> frozenset[str]:
    """Words in a tag's class, id or role that set its element apart."""
    found: set[str] = set()
    for value in NAMED.findall(rest):
        for name in value.lower().strip("\"'").split():
            parts = {part for part in re.split(r"[^a-z]+", name) if part}
            if parts <= APART_NAMES | LAYOUT_NAMES:
                found |= parts & APART_NAMES
    return frozenset(found)


def segments(page: str, elements: list[Element]) -> Iterator[tuple[str, str, str, int]]:
    """The page's tags and texts in order; the elements they stand in are added to ``elements``.

    Each is (tag name or "", text, the kind of block it stands in, the place of its
    element). An element's parent always comes before it.
    """
    elements.append(Element("", "body", 0))
    open_, block, link = [0], 0, False
    opened: Counter[str] = Counter()
    for token in TOKEN.finditer(page):
        text, name = token["text"], token["name"]
        around = open_[-1]
        if text is not None:
            yield "", text, ("link in " if link else "") + elements[block or around].label, block or around
        elif name:
            name = name.lower()
            if name == "a":
                link = not token["close"]
            if name not in INLINE:
                block = 0
                if not token["close"]:
                    names = frozenset() if name in WHOLE else apart_names(token["rest"])
                    elements.append(Element(name, " ".join([name, *sorted(names)]), around, names, elements[around].marked or name in MARKS))
                    if name in CONTAINERS:
                        open_.append(len(elements) - 1)
                        opened[name] += 1
                    else:
                        block = len(elements) - 1
                elif opened[name]:
                    while (closed := elements[open_.pop()].name) != name:
                        opened[closed] -= 1
                    opened[name] -= 1
            yield name, "", "", around


def whole_article(elements: list[Element], words: list[int]) -> list[bool]:
    """Which elements belong to the article that most of the region's words stand in; none if only the page holds them."""
    words, total = list(words), sum(words)
    for i in range(len(elements) - 1, 0, -1):
        words[elements[i].parent] += words[i]
    at = max((i for i, e in enumerate(elements) if e.name in REGIONS and 2 * words[i] > total), default=0)
    around = [at]
    while around[-1]:
        around.append(elements[around[-1]].parent)
    at = next((i for name in ("article", "main") for i in around if elements[i].name == name), at)
    inside = [False] * len(elements)
    for i in range(at, len(elements) if at else 0):
        inside[i] = i == at or inside[elements[i].parent]
    return inside


def left_out(elements: list[Element], words: list[int]) -> list[bool]:
    """Whether each element is set apart from the article, by the region's words directly in each."""
    words, parents = list(words), [e.parent for e in elements]
    marks = [[i for i, e in enumerate(elements) if e.name == name] for name in ("main", "article")]
    holds = [False] * len(elements)
    for i in marks[0] + (marks[1] if len(marks[1]) == 1 else []):
        holds[i] = True
    for i in range(len(elements) - 1, 0, -1):
        words[parents[i]] += words[i]
        holds[parents[i]] |= holds[i]
    most = [2 * n > words[0] for n in words]
    # The innermost element with most of the words is the article, if nothing marks it.
    article = max((i for i, x in enumerate(most) if x), default=0)
    inside, out = [False] * len(elements), [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        inside[i] = inside[e.parent] or (i == article and e.name != "body")
        # Pages put a form around everything; the other tags always mean what they say.
        around = most[i] and not e.names & REPLIES and e.name not in APART - {"form"}
        stays = holds[i] or around or (e.name == "header" and not e.names and inside[i])
        out[i] = out[e.parent] or (e.set_apart and not stays)
    return out


def fit_weights(pages: list[str]) -> dict[str, float]:
    """Log-odds of each kind of word and tag inside marked content, from pages that mark some."""
    inside, outside = Counter(), Counter()
    for page in pages:
        elements: list[Element] = []
        for tag, text, block, at in segments(page, elements):
            (inside if elements[at].marked else outside)[f"<{tag}>" if tag else block] += 1 if tag else len(text.split())
    weights = {}
    for kind in inside.keys() | outside.keys():
        odds = math.log((inside[kind] + 0.5) / (outside[kind] + 0.5))
        weights[kind] = max(-LIMIT, min(odds, LIMIT if kind[0] != "<" else 0.0))
    return weights


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text blocks of the best-scoring region, one per line."""
    elements: list[Element] = []
    parts = list(segments(page, elements))
    total = best = 0.0
    start, region = 0, (0, 0)
    for i, (tag, text, block, _) in enumerate(parts):
        total += weights.get(f"<{tag}>", -1.0) if tag else len(text.split()) * weights.get(block, 1.0)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, region = total, (start, i + 1)

    def words() -> list[int]:
        count = [0] * len(elements)
        for _, text, _, at in parts[slice(*region)]:
            count[at] += len(text.split())
        return count

    inside = whole_article(elements, words())
    own = [i for i, part in enumerate(parts) if inside[part[3]]]
    if own:
        region = min(region[0], own[0]), max(region[1], own[-1] + 1)
    apart = left_out(elements, words())
    blocks, current = [], []
    for tag, text, _, at in parts[slice(*region)]:
        if tag and tag not in INLINE:
            blocks.append("".join(current))
            current = []
        elif tag == "br":
            current.append(" ")
        elif not tag and not apart[at]:
            current.append(text)
    blocks.append("".join(current))
    lines = (" ".join(html.unescape(b).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def fit_page_weights(pages: DataFrame, page: str = "html", key: str = "page_id", most: int = 2000) -> dict[str, float]:
    """Learn weights from ``most`` pages at most that mark their main content."""
    marked = pages.where(F.col(page).rlike("(?i)<(article|main)[\\s>]"))
    chosen = F.broadcast(any_rows(marked.select(key), key, most))
    return fit_weights([r[0] for r in marked.join(chosen, key, "left_semi").select(page).collect()])


def extract_pages(pages: DataFrame, weights: dict[str, float], page: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) of every whole page.

    A null or empty page, or one without a region that scores above 0, has an empty
    text. Columns already named so are replaced.
    """
    kept = pages.drop("text", "n_chars")
    schema = with_fields(kept, "text string, n_chars long")
    at, names = kept.columns.index(page), schema.names

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "", weights) for x in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=names)

    return kept.mapInArrow(extract, schema)
