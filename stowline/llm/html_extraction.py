"""Extract the main text of web pages by scoring the element tree.

Each text block is scored by its length and comma count. Scores propagate to ancestors, decaying
with each level, and a container's score is discounted by its link density. The highest-scoring
container is kept, along with any siblings that appear to hold similar content.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from stowline.llm.arrays import configure_arrow_batch_size
from stowline.llm.html_tree import MENU_LINK_DENSITY, TextBlock, Element, parse_page
from stowline.llm.words import sanitize_text

_FULL_PARAGRAPH_CHARS = 25
_CONTENT_HINT_FACTOR = 3
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_SIMILAR_SIBLING_BODY_RATIO = 0.75


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main text ``blocks``, in page order, for each input row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are
    removed. Character references are decoded, and whitespace within a block is collapsed.

    Null or empty ``html``, or a page with only boilerplate, yields no blocks. Malformed markup is
    parsed on a best-effort basis, and long or deeply nested pages are not truncated. Ties between
    containers go to the first one. Null and duplicate ids pass through, other columns are not read,
    and empty input returns no rows.
    """

    @arrow_udf("array<string>")
    def extract_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [extract_main_blocks(html.as_py()) for html in batch],
                pa.list_(pa.string()),
            )

    configure_arrow_batch_size(pages.sparkSession)
    return pages.select(
        "page_id", "url", extract_blocks(sanitize_text("html")).alias("blocks")
    )


def extract_main_blocks(html: str) -> list[str]:
    """Return the main text blocks of a single page."""
    elements, blocks = parse_page(html)
    if not blocks:
        return []
    _propagate_scores(elements, blocks)
    content_elements = _select_content_containers(
        elements, max(elements, key=_content_score)
    )
    for element in elements:
        if element.parent in content_elements and not element.is_menu:
            content_elements.add(element)
    return [block.text for block in blocks if block.element in content_elements]


def _propagate_scores(elements: list[Element], blocks: list[TextBlock]) -> None:
    for element, text, link_chars in blocks:
        element.chars += len(text)
        element.body_chars += len(text)
        element.link_chars += link_chars
        num_commas = sum(map(text.count, ",，、"))
        score = (
            min(len(text) / _FULL_PARAGRAPH_CHARS, 1)
            + min(len(text) // 100, 3)
            + num_commas
        )
        container = element.parent if element.is_prose else element
        container.own_points += score
        container.has_title |= element.tag == "h1"
    scores_by_parent = defaultdict(list)
    for element in reversed(elements):
        child_scores = scores_by_parent.pop(element, [])
        element.points = element.own_points + sum(child_scores) * _propagation_factor(
            element, len(child_scores)
        )
        if element.parent:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
        if element.parent and not element.is_menu:
            element.parent.body_chars += element.body_chars
            scores_by_parent[element.parent] += (
                [element.points] if element.points else []
            )


def _propagation_factor(container: Element, num_scored_children: int) -> float:
    """Return the fraction of its children's scores that a container inherits.

    A plain wrapper inherits the full score. Other containers inherit half, or less if they have
    many scored children, as comment threads do.
    """
    if num_scored_children == 1 and (container.has_title or not container.own_points):
        return 1.0
    return 1 / math.sqrt(2 * max(num_scored_children, 2))


def _content_score(element: Element) -> float:
    num_hints = element.claims_content + element.has_title
    return element.points * _CONTENT_HINT_FACTOR**num_hints * (1 - element.link_density)


def _select_content_containers(
    elements: list[Element], top_candidate: Element
) -> set[Element]:
    """Select the best container and similar siblings, moving up while they cover their parent."""
    children = defaultdict(list)
    for element in elements:
        children[element.parent].append(element)
    best, min_score = _enclosing_article(top_candidate), max(
        _MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * top_candidate.points
    )
    while True:
        selected = {
            x
            for x in children[best.parent]
            if x is best or _is_content_sibling(best, x, min_score)
        }
        covers_parent = (
            best.parent
            and sum(x.body_chars for x in selected) >= best.parent.body_chars
        )
        if best.tag in ("article", "main") or not covers_parent or best.parent.is_menu:
            return selected
        best = best.parent


def _enclosing_article(container: Element) -> Element:
    """Return the nearest enclosing ``article``, or the container itself if there is none."""
    ancestor = container
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    return ancestor or container


def _is_content_sibling(best: Element, sibling: Element, min_score: float) -> bool:
    if not sibling.chars or sibling.link_density > MENU_LINK_DENSITY:
        return False
    same_tag_and_classes = (sibling.tag, sibling.classes) == (best.tag, best.classes)
    if same_tag_and_classes and (best.classes or best.is_section):
        # Grid columns also share a tag and classes, but sidebars can be told by their link lists.
        return sibling.body_chars > _SIMILAR_SIBLING_BODY_RATIO * sibling.chars
    if best.tag in ("article", "main"):
        return False
    if sibling.is_prose or sibling.is_listing or sibling.has_title:
        return not best.has_title
    return sibling.own_points >= (1 if sibling.claims_content else min_score)
