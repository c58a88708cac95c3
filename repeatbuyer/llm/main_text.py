"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, CIKM 2013).

Text blocks with the same role on a page share a tag path from the root, and article paths contain
far more text and punctuation than menu or teaser paths. Both counts are summed per path, divided by
the number of parent elements and combined into one score. Scores are smoothed across neighbouring
elements, so headings and lists within an article inherit its score. Blocks are kept if their score
reaches a given fraction of the page's maximum.

Regions that the markup identifies as boilerplate, such as navigation, adverts or reader comments,
are filtered out first, since a long comment is otherwise indistinguishable from an article.
"""

import math
import re
from collections import Counter, defaultdict
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, struct

from repeatbuyer.llm.batches import map_chunks
from repeatbuyer.llm.columns import text_or_empty, with_struct_fields
from repeatbuyer.llm.html_blocks import HEADINGS, CONTAINER_TAGS, Block, Element, Page

THRESHOLD = 0.35

# Fraction of a container's score that propagates to the surrounding elements.
SMOOTHING_PENALTY = 0.2

# Score multiplier for text inside an <article> element.
ARTICLE_WEIGHT = 4

MAX_LINK_DENSITY = 0.6
PUNCTUATION = ".,;:!?。，、！？"

# Tags and class, id or role keywords that identify an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar
    header masthead banner footer contentinfo copyright
    sidebar aside complementary widget related recommended trending share sharing social
    notice alert cookie cookies consent gdpr disclaimer modal popup dialog
    ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo
    search login signup subscribe newsletter
    comment comments reply replies discussion disqus
    """.split())

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Classes such as has-sidebar or tag-social describe an element's content, not its role.
_MODIFIER_CLASS = re.compile(r"(?<![A-Za-z])(?:has|with|no|tag|category)[-_]\S*")


def extract_main_text(
    pages: DataFrame, html_column: str = "html", threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``text``, the main content blocks joined by blank lines, and its length ``n_chars``.

    Character references are decoded and whitespace within a block is collapsed. A block is kept if
    its smoothed score is at least ``threshold`` times the page's maximum, including ties.

    There is no limit on page length or nesting depth, and malformed HTML is parsed on a best-effort
    basis. A page that is null, empty or has no main content produces an empty string. Rows are
    processed independently, so duplicates are preserved and empty input returns an empty DataFrame.
    """
    text = map_chunks(
        partial(_main_texts, threshold), "string", text_or_empty(html_column)
    )
    extracted_df = with_struct_fields(pages, struct(text.alias("text")))
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html)
    in_article = _with_descendants(
        page, {element for element in page.elements if element.tag == "article"}
    )
    blocks = _without_link_lists(_without_boilerplate(page, in_article))
    path_scores = _path_scores(blocks)
    raw_scores = {
        block.element: path_scores[block.element.path]
        * (ARTICLE_WEIGHT if block.element in in_article else 1)
        for block in blocks
    }
    smoothed_scores = _smooth_scores(page, raw_scores)
    cutoff = threshold * max(raw_scores.values(), default=0)
    return "\n\n".join(
        block.text for block in blocks if smoothed_scores[block.element] >= cutoff
    )


def _main_texts(threshold: float, sources: pa.Array) -> pa.Array:
    return pa.array(
        [main_text(html, threshold) for html in sources.to_pylist()], pa.string()
    )


def _path_scores(blocks: list[Block]) -> dict[int, float]:
    """Score each tag path by the geometric mean of its non-link text and punctuation ratios."""
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.element.path].append(block)
    scores = {}
    for path, path_blocks in blocks_by_path.items():
        text = "".join(block.text for block in path_blocks)
        n_parents = len({block.element.parent for block in path_blocks})
        text_ratio = (
            len(text) - sum(block.link_chars for block in path_blocks)
        ) / n_parents
        punctuation_ratio = (1 + sum(map(text.count, PUNCTUATION))) / n_parents
        scores[path] = math.sqrt(text_ratio * punctuation_ratio)
    return scores


def _without_link_lists(blocks: list[Block]) -> list[Block]:
    """Drop sibling blocks whose combined link density exceeds the limit, except for headings."""

    def sibling_key(block: Block) -> tuple:
        return block.element.parent, block.element.path

    def is_heading(element: Element) -> bool:
        return element.tag in HEADINGS or (element.parent or element).tag in HEADINGS

    excess_link_chars = Counter()
    for block in blocks:
        excess_link_chars[
            sibling_key(block)
        ] += block.link_chars - MAX_LINK_DENSITY * len(block.text)
    return [
        block
        for block in blocks
        if excess_link_chars[sibling_key(block)] <= 0 or is_heading(block.element)
    ]


def _smooth_scores(
    page: Page, raw_scores: dict[Element, float]
) -> dict[Element, float]:
    """Smooth element scores by propagating the maximum up the DOM tree and then back down.

    Scores propagate unchanged from non-container elements, and within an article or another element
    that wraps an ``<h1>``. A score leaving any other container is scaled by ``SMOOTHING_PENALTY``.
    """
    content_roots = {element for element in page.elements if element.tag == "article"}
    for candidate in _with_ancestors(page, set(raw_scores)):
        if candidate.tag == "h1":
            container = (
                candidate.parent.parent
                if candidate.parent.tag == "header"
                else candidate.parent
            )
            content_roots |= {container} if container.tag != "body" else set()
    in_content = _with_descendants(page, content_roots)
    scores = defaultdict(float, raw_scores)
    for element in page.elements[:0:-1]:
        skip_penalty = element.tag not in CONTAINER_TAGS or element.parent in in_content
        propagated_score = scores[element] * (1 if skip_penalty else SMOOTHING_PENALTY)
        scores[element.parent] = max(scores[element.parent], propagated_score)
    for element in page.elements[1:]:
        scores[element] = max(scores[element], scores[element.parent])
    return scores


def _without_boilerplate(page: Page, in_article: set[Element]) -> list[Block]:
    """Return the candidate content blocks after filtering out boilerplate elements.

    An element with boilerplate markers is kept if it wraps ``<main>``, or an ``<h1>`` and most of
    the text. If any blocks remain inside an ``<article>`` with an ``<h1>``, or failing that inside
    ``<main>``, only those are returned.
    """
    char_counts = Counter()
    for block in page.blocks:
        char_counts[block.element] += len(block.text) - block.link_chars
    for element in page.elements[:0:-1]:
        char_counts[element.parent] += char_counts[element]
    main_elements = {element for element in page.elements if element.tag == "main"}
    h1_ancestors = _with_ancestors(
        page, {element for element in page.elements if element.tag == "h1"}
    )
    wrappers = _with_ancestors(page, main_elements) | {
        e for e in h1_ancestors if 2 * char_counts[e] > char_counts[page.elements[0]]
    }
    in_main = _with_descendants(page, main_elements)

    def is_boilerplate(element: Element) -> bool:
        markers = {element.tag} & BOILERPLATE_TAGS
        if element.names and element.tag != "body":
            words = _NAME_WORD.findall(_MODIFIER_CLASS.sub("", element.names))
            markers |= BOILERPLATE_WORDS.intersection(map(str.lower, words))
        if element in in_article or element in in_main:
            markers.discard("header")
        return bool(markers) and (
            element not in wrappers or element.tag in ("header", "nav")
        )

    boilerplate = _with_descendants(page, set(filter(is_boilerplate, page.elements)))
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    for scope in (
        _with_descendants(page, {e for e in h1_ancestors if e.tag == "article"}),
        in_main,
    ):
        if scoped_blocks := [block for block in blocks if block.element in scope]:
            return scoped_blocks
    return blocks


def _with_descendants(page: Page, elements: set[Element]) -> set[Element]:
    """Return the given elements and all their descendants."""
    result = set(elements)
    result.update(element for element in page.elements if element.parent in result)
    return result


def _with_ancestors(page: Page, elements: set[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    result = set(elements)
    result.update(
        element.parent for element in page.elements[:0:-1] if element in result
    )
    return result
