"""Main text extraction from web pages by DOM tree scoring.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with decaying weight.
Scores are discounted by the link density of both the paragraph and the ancestor. The top-scoring container is selected,
along with any siblings that continue its content. Pages are processed independently, so there is no shuffle.
"""

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from zonewatt.llm.batches import sanitize_text, with_computed_columns
from zonewatt.llm.html_tree import HEADING_TAGS, Element, Page, TextRun

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments "
    "consent cookie cookies discussion foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply respond responses share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_KEYWORDS = frozenset("article body content entry main post story text".split())
# Paragraph-level elements. They contribute to their container's score and are not candidates themselves.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

# The fraction of a paragraph's score added to its container and to each successive ancestor.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS, CHARS_PER_POINT = 25, 100
ARTICLE_TAG_FACTOR = 3.0
ARTICLE_WORD_FACTOR = 1.5
HEADLINE_FACTOR = 1.5
SIBLING_SHARE, SIBLING_PARAGRAPH_CHARS = 0.2, 80
MAX_LINK_DENSITY = 0.5

_COMMA = re.compile("[,،、，]")
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" and "tag-social" describe the content, not the element's role.
_MODIFIER_NAME = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Return `pages` with the main text extracted from each full HTML page in `text_col`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document order
    with a blank line. A page that is null, empty or has no article yields an empty string. Ties between containers go
    to the first one. Duplicate rows are preserved, other columns pass through unchanged (including nulls), and an
    existing `text_col` is overwritten. Empty input returns an empty DataFrame.
    """

    def extract_batch(html_batch: pa.Array) -> list[pa.Array]:
        return [
            pa.array([main_text(html) for html in html_batch.to_pylist()], pa.string())
        ]

    return with_computed_columns(
        pages, sanitize_text(html_col), extract_batch, f"`{text_col}` string"
    )


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html.removeprefix("\ufeff"))
    is_boilerplate = _flag_boilerplate(page)
    blocks = [
        block
        for runs in page.blocks
        if (block := _build_text_block(runs, is_boilerplate)).text
    ]
    tree = _ScoredTree(page.elements, blocks)
    is_content = tree.kept_elements()
    return "\n\n".join(
        block.text for block in blocks if is_content[block.element.number]
    )


class _TextBlock(NamedTuple):
    text: str
    link_chars: int
    element: Element | None

    def points(self) -> float:
        length = len(self.text)
        base_score = (
            min(length / FULL_PARAGRAPH_CHARS, 1)
            + length / CHARS_PER_POINT
            + len(_COMMA.findall(self.text))
        )
        return base_score * (1 - self.link_chars / length)


class _ScoredTree:
    """The text length, link density and score of each element, indexed by element number."""

    def __init__(self, elements: list[Element], blocks: list[_TextBlock]):
        self._elements = elements
        self._chars = _subtree_sums(
            elements, [(block.element, len(block.text)) for block in blocks]
        )
        link_chars = _subtree_sums(
            elements, [(block.element, block.link_chars) for block in blocks]
        )
        self._density = [
            min(links / chars, 1) if chars else 0
            for links, chars in zip(link_chars, self._chars)
        ]
        self._has_blocks = {
            element.parent.block.number
            for element in elements[1:]
            if element.block is element
        }
        self._scores = [0.0] * len(elements)
        containers = elements[:1]
        for element in elements[1:]:
            is_text_element = element.block is not element or self._is_paragraph(
                element
            )
            containers.append(
                containers[element.parent.number] if is_text_element else element
            )
        for block in blocks:
            container = containers[block.element.number]
            score = block.points()
            for weight in ANCESTOR_WEIGHTS:
                self._scores[container.number] += (
                    score * weight * (1 - self._density[container.number])
                )
                if not container.parent:
                    break
                container = container.parent.block
        for index in {
            containers[block.element.number].number
            for block in blocks
            if block.element.tag == "h1"
        }:
            self._scores[index] *= HEADLINE_FACTOR

    def kept_elements(self) -> list[bool]:
        """Return a mask of the elements in the best container or a selected sibling, excluding nested link lists."""
        is_content = [False] * len(self._elements)
        if not any(self._scores):
            return is_content
        best = self._best_container()
        roots = {
            best,
            *(
                sibling
                for sibling in self._siblings(best)
                if self._continues(sibling, best)
            ),
        }
        for element in self._elements:
            is_menu = self._density[element.number] > MAX_LINK_DENSITY and (
                element.number in self._has_blocks or element.tag == "div"
            )
            is_content[element.number] = element in roots or (
                bool(element.parent) and is_content[element.parent.number] > is_menu
            )
        return is_content

    def _is_paragraph(self, element: Element) -> bool:
        return element.tag in PARAGRAPH_TAGS or (
            element.number not in self._has_blocks and _markup_weight(element) == 1
        )

    def _best_container(self) -> Element:
        """Return the highest-scoring container, or its enclosing article if it has one."""
        candidates = (
            element for element in self._elements if self._scores[element.number]
        )
        best = ancestor = max(
            candidates,
            key=lambda element: self._scores[element.number] * _markup_weight(element),
        )
        while ancestor and not _is_article(ancestor):
            ancestor = ancestor.parent
        if ancestor:
            return ancestor
        while (
            best.parent
            and self._chars[best.parent.block.number] == self._chars[best.number]
        ):
            best = best.parent.block
        return best

    def _siblings(self, element: Element) -> list[Element]:
        parent = element.parent and element.parent.block
        return [
            other
            for other in self._elements[1:]
            if other.block is other and other.parent.block is parent
        ]

    def _continues(self, sibling: Element, best: Element) -> bool:
        if self._density[sibling.number] > MAX_LINK_DENSITY / 2:
            return False
        if sibling.tag in HEADING_TAGS:
            return sibling.number < best.number
        if sibling.tag in PARAGRAPH_TAGS:
            return self._chars[sibling.number] >= SIBLING_PARAGRAPH_CHARS
        same_markup = (sibling.tag, sibling.attributes.get("class")) == (
            best.tag,
            best.attributes.get("class"),
        )
        if same_markup and (best.tag == "section" or "class" in best.attributes):
            return True
        meets_threshold = (
            self._scores[sibling.number]
            >= SIBLING_SHARE * self._scores[best.number]
            > 0
        )
        return meets_threshold and (same_markup or not _is_article(best))


def _build_text_block(runs: list[TextRun], is_boilerplate: list[bool]) -> _TextBlock:
    runs = [run for run in runs if not is_boilerplate[run.element.number]]
    link_chars = sum(len(" ".join(run.text.split())) for run in runs if run.is_link)
    text = " ".join("".join(run.text for run in runs).split())
    return _TextBlock(text, link_chars, runs[0].element.block if runs else None)


def _flag_boilerplate(page: Page) -> list[bool]:
    """Return a mask of the boilerplate elements and their descendants.

    Two cases are exempt: a form or misleadingly named element that wraps the headline and most of the text, and the
    headings in an article's own header.
    """
    elements = page.elements
    char_counts = _subtree_sums(
        elements,
        [(run.element, len(run.text.strip())) for runs in page.blocks for run in runs],
    )
    landmark_counts = _subtree_sums(
        elements,
        [(element, 1) for element in elements if element.tag in ("h1", "main")],
    )
    paragraph_counts = _subtree_sums(
        elements, [(element, 1) for element in elements if element.tag == "p"]
    )
    is_boilerplate, in_article, in_header = ([False] * len(elements) for _ in range(3))
    for element in elements[1:]:
        index = element.number
        parent = element.parent.number
        keywords = _extract_name_tokens(element) & BOILERPLATE_KEYWORDS
        in_article[index] = in_article[parent] or _markup_weight(element) > 1
        is_header = in_article[index] and (
            element.tag == "header" or keywords == {"header"}
        )
        in_header[index] = in_header[parent] or is_header
        is_wrapper = (
            landmark_counts[index]
            and paragraph_counts[index] > 1
            and 2 * char_counts[index] > char_counts[0]
        )
        matches_name = bool(keywords) or element.tag == "form"
        matches_tag = element.tag != "form" and element.tag in BOILERPLATE_TAGS
        is_marked = not is_header and (matches_tag or (matches_name and not is_wrapper))
        is_boilerplate[index] = (
            is_boilerplate[parent] or is_marked or _has_boilerplate_attributes(element)
        )
    return [
        flagged or (header and element.block.tag not in HEADING_TAGS)
        for element, flagged, header in zip(elements, is_boilerplate, in_header)
    ]


def _subtree_sums(
    elements: list[Element], element_values: list[tuple[Element, int]]
) -> list[int]:
    sums = [0] * len(elements)
    for element, value in element_values:
        sums[element.number] += value
    for element in reversed(elements[1:]):
        sums[element.parent.number] += sums[element.number]
    return sums


def _extract_name_tokens(element: Element) -> set[str]:
    if "class" not in element.attributes and "id" not in element.attributes:
        return set()
    # Ignore heading ids because they are generated from the heading text.
    names = [
        element.attributes.get(name, "")
        for name in (("class",) if element.tag in HEADING_TAGS else ("class", "id"))
    ]
    return {
        token.lower()
        for token in _NAME_TOKEN.findall(_MODIFIER_NAME.sub("", " ".join(names)))
    }


def _has_boilerplate_attributes(element: Element) -> bool:
    attributes = element.attributes
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in BOILERPLATE_ROLES
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _is_article(element: Element) -> bool:
    attributes = element.attributes
    return (
        "article" in (element.tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    )


def _markup_weight(element: Element) -> float:
    """Return a container's score multiplier based on its tag and attributes."""
    if _is_article(element):
        return ARTICLE_TAG_FACTOR
    has_content_hint = (
        "main" in (element.tag, element.attributes.get("role"))
        or _extract_name_tokens(element) & ARTICLE_KEYWORDS
    )
    return ARTICLE_WORD_FACTOR if has_content_hint else 1
