"""The main text of web pages, by a linear-chain conditional random field over their blocks.

A page becomes its leaf blocks: runs of text between block-level tags, in page
order. Each has features of its enclosing tags and names, and of its text. The
field weighs features and the labels of neighbouring blocks; Viterbi decoding
picks the likeliest labels of a page together.

Pages whose markup names their article are labelled pages: blocks in the article
and outside menus, notices and the like are main text. Every such page also trains
with these marks hidden, so the model learns to find the text without them.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.catalog import read_table
from weekpulse.llm.stages import written

MAX_TRAINING_PAGES = 800
EPOCHS = 8

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.S
)
#: Markup that may run to the end of a page without a closing mark.
_UNENDED = re.compile(r"<!\[CDATA\[()()()|<!--.*()()()|<[!?].*()()()", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Tags whose content is never page text; annotations repeat a formula in another notation.
HIDDEN = {
    "script", "style", "noscript", "template", "svg", "iframe", "textarea", "select", "title", "object", "canvas", "video", "audio",
    "annotation", "annotation-xml",
}
#: Those whose content is no markup, so that only their own closing tag ends them, and that tag with the groups of _MARKUP.
_CLOSING = {
    tag: re.compile(rf"<(/)({tag})(?=[\s/>])([^>]*)>", re.I) for tag in ("script", "style", "noscript", "iframe", "textarea", "title")
}
#: Tags that run on within a line of text.
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr"
    # Formulas stand within sentences.
    " math semantics mrow mi mn mo ms mtext mfrac msqrt mroot mstyle merror mpadded mphantom mfenced menclose msub msup msubsup munder mover"
    " munderover mmultiscripts mprescripts none maction mglyph mtable apply bind bvar ci cn csymbol".split()
)
#: Tags that part words within a line of text.
SPACES = {"br", "mspace", "mtr", "mlabeledtr", "mtd"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags closed by the next tag of their kind.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

#: Tags and words in names that mark the surroundings of an article.
AROUND_TAGS = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "fieldset", "header"}
AROUND_NAMES = set(
    "ad ads advert advertisement advertising banner sponsor sponsored promo promotion nav navigation navbar menu breadcrumb breadcrumbs"
    " sidebar aside widget related recommended trending comment comments reply replies respond discussion disqus cookie cookies consent gdpr"
    " notice alert popup modal overlay subscribe subscription newsletter signup login footer foot copyright header masthead share sharing"
    " social follow search form pagination pager toolbar contentinfo complementary".split()
)
#: Tags and words in names that mark an article.
ARTICLE_TAGS = {"article", "main"}
ARTICLE_NAMES = set("article post entry story content main body".split())

FEATURES = (
    "always", "in_around", "in_article", "heading", "paragraph", "list", "table", "quote", "first", "last",
    "words_1", "words_4", "words_12", "words_40", "words_more", "linked", "some_links", "sentence", "copyright", "after_heading",
)
_AT = {name: k for k, name in enumerate(FEATURES)}


@dataclass
class Block:
    """A leaf block: its text, the letters of it inside links, and what encloses it."""

    text: str
    linked: int
    tag: str
    around: bool
    article: bool


def _kind(tag: str, attributes: str) -> tuple[bool, bool]:
    """Whether an element is by its tag or names around an article, and an article."""
    around, article = tag in AROUND_TAGS, tag in ARTICLE_TAGS
    if attributes and tag != "body" and tag != "html":
        for groups in _NAMES.findall(attributes):
            parts = {part.lower() for part in _NAME_PARTS.findall("".join(groups))}
            around |= not parts.isdisjoint(AROUND_NAMES)
            article |= not parts.isdisjoint(ARTICLE_NAMES)
    return around, article and not around


def _markup(page: str) -> Iterator[re.Match]:
    """Tags and other markup in page order; a ``<`` in a script or the like is none.

    No tag is looked for after the last ``>``, so many unclosed tags cost no more than others.
    """
    last = page.rfind(">") + 1
    pattern, at = _MARKUP, 0
    while match := pattern.search(page, at, last):
        if match[0].startswith("<!--") and (len(match[0]) < 7 or not match[0].endswith("-->")):
            match = _MARKUP.match(page, match.start())
        yield match
        at = match.end()
        tag = (match[2] or "").lower()
        plain = tag in _CLOSING and not match[1] and not match[3].endswith("/")
        pattern = _CLOSING[tag] if plain else _MARKUP
    if pattern is _MARKUP:
        yield from _UNENDED.finditer(page, max(at, last))


def leaf_blocks(page: str | None) -> list[Block]:
    """The blocks of a page in order; broken markup is read as far as it goes, unclosed tags end with their parent."""
    page = page or ""
    blocks: list[Block] = []
    stack: list[tuple[str, bool, bool]] = [("", False, False)]
    held: list[str] = []
    linked, links, hidden, at = 0, 0, "", 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            tag, around, article = stack[-1]
            blocks.append(Block(text, linked, tag, around, article))
        held.clear()
        linked = 0

    for match in _markup(page):
        if not hidden and match.start() > at:
            piece = page[at : match.start()]
            held.append(piece)
            linked += len(piece) if links else 0
        at = match.end()
        tag = (match[2] or "").lower()
        if hidden:
            hidden = "" if match[1] and tag == hidden else hidden
            continue
        if not tag:
            continue
        if tag in HIDDEN:
            if not match[1] and not match[3].endswith("/"):
                hidden = tag
        elif tag in SPACES:
            held.append(" ")
        elif tag in INLINE:
            if tag == "a":
                links = 0 if match[1] else 1
        else:
            close()
            links = 0
            open_tags = [t for t, _, _ in stack]
            if match[1] or (tag in SELF_CLOSING and open_tags[-1] == tag):
                if tag in open_tags:
                    del stack[len(open_tags) - 1 - open_tags[::-1].index(tag) :]
            if not match[1] and tag not in VOID:
                around, article = _kind(tag, match[3])
                _, outer_around, outer_article = stack[-1]
                # An article's own header holds its title.
                around &= not (tag == "header" and outer_article)
                stack.append((tag, around or outer_around, article or outer_article))
    if not hidden:
        held.append(page[at:])
    close()
    return blocks


def block_features(blocks: list[Block], hide_article: bool = False, hide_around: bool = False) -> list[list[int]]:
    """The features of each block, as places in FEATURES."""
    out = []
    heading_before = False
    for k, block in enumerate(blocks):
        words = block.text.count(" ") + 1
        heading = len(block.tag) == 2 and block.tag[0] == "h" and block.tag[1].isdigit()
        flags = {
            "always": True,
            "in_around": block.around and not hide_around,
            "in_article": block.article and not hide_article,
            "heading": heading,
            "paragraph": block.tag == "p",
            "list": block.tag in ("li", "dd", "dt"),
            "table": block.tag in ("td", "th", "tr"),
            "quote": block.tag in ("blockquote", "pre", "figcaption"),
            "first": k == 0,
            "last": k == len(blocks) - 1,
            "linked": block.linked * 2 > len(block.text),
            "some_links": 0 < block.linked * 2 <= len(block.text),
            "sentence": block.text[-1] in ".!?…\"”»",
            "copyright": "©" in block.text or "(c)" in block.text.lower()[:80],
            "after_heading": heading_before,
        }
        size = "words_1" if words < 4 else "words_4" if words < 12 else "words_12" if words < 40 else "words_40" if words < 120 else "words_more"
        out.append([_AT[name] for name, on in flags.items() if on] + [_AT[size]])
        heading_before = heading
    return out


@dataclass
class Field:
    """Weights of features for main text, and of neighbouring labels [from][to]."""

    weights: list[float]
    moves: list[list[float]]

    def scores(self, features: list[list[int]]) -> list[float]:
        return [sum(self.weights[f] for f in block) for block in features]

    def decode(self, features: list[list[int]]) -> list[int]:
        """The likeliest labels of all blocks together, by the Viterbi algorithm."""
        if not features:
            return []
        scores = self.scores(features)
        best, origins = (0.0, scores[0]), []
        for score in scores[1:]:
            reach = [[best[a] + self.moves[a][b] for a in (0, 1)] for b in (0, 1)]
            origins.append([int(r[1] > r[0]) for r in reach])
            best = (max(reach[0]), max(reach[1]) + score)
        labels = [int(best[1] > best[0])]
        for origin in reversed(origins):
            labels.append(origin[labels[-1]])
        return labels[::-1]

    def marginals(self, features: list[list[int]]) -> tuple[list[float], list[list[float]]]:
        """The chance of main text for each block, and the expected number of each pair of neighbouring labels."""
        emits = [(1.0, math.exp(max(-30.0, min(30.0, s)))) for s in self.scores(features)]
        moves = [[math.exp(w) for w in row] for row in self.moves]
        ahead = []
        for k, emit in enumerate(emits):
            now = emit if not k else [sum(ahead[-1][a] * moves[a][b] for a in (0, 1)) * emit[b] for b in (0, 1)]
            total = now[0] + now[1]
            ahead.append((now[0] / total, now[1] / total))
        back, chances, pairs = (1.0, 1.0), [0.0] * len(emits), [[0.0, 0.0], [0.0, 0.0]]
        for k in range(len(emits) - 1, -1, -1):
            total = ahead[k][0] * back[0] + ahead[k][1] * back[1]
            chances[k] = ahead[k][1] * back[1] / total
            if k:
                joint = [[ahead[k - 1][a] * moves[a][b] * emits[k][b] * back[b] for b in (0, 1)] for a in (0, 1)]
                total = sum(map(sum, joint))
                for a in (0, 1):
                    for b in (0, 1):
                        pairs[a][b] += joint[a][b] / total
                back = [sum(moves[a][b] * emits[k][b] * back[b] for b in (0, 1)) for a in (0, 1)]
                size = back[0] + back[1]
                back = (back[0] / size, back[1] / size)
        return chances, pairs


def fit(pages: list[tuple[list[list[int]], list[int]]], epochs: int = EPOCHS, seed: int = 1) -> Field:
    """Maximise the likelihood of labelled pages by stochastic gradient steps."""
    field = Field([0.0] * len(FEATURES), [[0.0, 0.0], [0.0, 0.0]])
    order = random.Random(seed)
    for epoch in range(epochs):
        step = 0.3 / (1 + epoch)
        for features, labels in order.sample(pages, len(pages)):
            chances, pairs = field.marginals(features)
            rate = step / math.sqrt(len(labels))
            for block, chance, label in zip(features, chances, labels):
                for f in block:
                    field.weights[f] += rate * (label - chance)
            for before, after in zip(labels, labels[1:]):
                pairs[before][after] -= 1.0
            for a in (0, 1):
                for b in (0, 1):
                    field.moves[a][b] -= rate * pairs[a][b]
    return field


#: Weights to use where no page names its article.
STARTING_FIELD = Field(
    [{"in_around": -6.0, "in_article": 4.0, "paragraph": 1.5, "sentence": 1.0, "linked": -3.0, "copyright": -3.0, "words_1": -1.0,
      "words_12": 1.0, "words_40": 2.0, "words_more": 3.0}.get(name, 0.0) for name in FEATURES],
    [[0.5, -0.5], [-0.5, 0.5]],
)


def train(spark: SparkSession, pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> Field:
    """Fit on at most ``max_pages`` pages that name their article, those with the smallest hashes of their ids.

    Ids are chosen first, so only the chosen pages are moved. Of pages with one id, one is used.
    """
    named = pages.filter(F.lower("html").rlike(r"<(article|main)[\s>]")).select("page_id", "html")
    ids = named.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)
    ids = F.broadcast(written(spark, ids, "chosen"))
    chosen = named.join(ids, "page_id").groupBy("page_id").agg(F.min("html").alias("html"))

    hidden = ((False, False), (True, False), (True, True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for place, page in zip(batch.column("place").to_pylist(), batch.column("html")):
                blocks = leaf_blocks(page.as_py())
                labels = [int(b.article and not b.around) for b in blocks]
                rows += [{"place": place, "features": block_features(blocks, *hide), "labels": labels} for hide in hidden if any(labels)]
            kinds = [("place", pa.int64()), ("features", pa.list_(pa.list_(pa.int32()))), ("labels", pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(kinds))

    rows = chosen.select(F.xxhash64("page_id").alias("place"), "html")
    labelled = rows.mapInArrow(run, "place long, features array<array<int>>, labels array<int>").collect()
    labelled.sort(key=lambda r: r["place"])
    return fit([(r["features"], r["labels"]) for r in labelled]) if labelled else STARTING_FIELD


def extract_text(pages: DataFrame, field: Field) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    ``text`` joins the main blocks in page order by single spaces, with character
    references decoded; it is empty for NULL or empty pages and where no block is
    main text. Repeated pages are kept; other columns are not used.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column("html"):
                blocks = leaf_blocks(page.as_py())
                texts.append(" ".join(b.text for b, main in zip(blocks, field.decode(block_features(blocks))) if main))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    found = pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Train on a table folder's pages and extract the main text of all of them."""
    pages = read_table(spark, root, "pages")
    return extract_text(pages, train(spark, pages))
