"""A lenient HTML parser that builds a tree of block elements and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple


def _to_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


MENU_LINK_DENSITY = 0.5

# HTML tag categories.
_VOID_TAGS = _to_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INLINE_TAGS = _to_name_set(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rp rt ruby s samp select small span strike strong sub sup svg time tt u var"
)
_SUBHEADING_TAGS = _to_name_set("h2 h3 h4 h5 h6")
_PROSE_TAGS = _SUBHEADING_TAGS | _to_name_set(
    "p h1 li dd dt pre blockquote caption figcaption"
)
_LISTING_TAGS = _to_name_set("ul ol dl figure")
_BOILERPLATE_TAGS = _to_name_set(
    "aside audio button canvas dialog footer iframe menu nav noscript object select svg template "
    "video"
)
# The open elements that each start tag implicitly closes. Any block element also closes a <p>.
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Words in a class, id or role that indicate boilerplate, and those that indicate main content.
_BOILERPLATE_NAMES = _to_name_set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies dialog discussion footer "
    "gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond responses share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget"
)
_CONTENT_NAMES = _to_name_set("article content entry main post story")
# Headings of comment and related-article sections, in English, German, French and Spanish.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\d\W]*(?:(?:reader |user )?comments?|responses|replies|kommentare|commentaires|comentarios"
    r"|related(?: articles| posts| stories)?)[\d\W]*",
    re.IGNORECASE,
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | <[!?][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Skip classes such as has-sidebar or tag-social, which do not describe the element itself.
_NAME_WORD_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|([A-Z]?[a-z]+|[A-Z]+)"
)


@dataclass(eq=False)
class Element:
    """A block element. ``names`` holds the words in its ``classes``, id and role.

    ``body_chars`` is the character count ``chars`` excluding text in menus.
    """

    tag: str
    parent: Element | None
    names: frozenset[str] = frozenset()
    classes: frozenset[str] = frozenset()
    chars: int = 0
    link_chars: int = 0
    body_chars: int = 0
    has_title: bool = False
    own_points: float = 0.0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return min(self.link_chars / self.chars, 1.0) if self.chars else 0.0

    @property
    def is_prose(self) -> bool:
        return self.tag in _PROSE_TAGS

    @property
    def is_menu(self) -> bool:
        return not self.is_prose and self.link_density > MENU_LINK_DENSITY

    @property
    def is_listing(self) -> bool:
        return self.tag in _LISTING_TAGS

    @property
    def is_section(self) -> bool:
        return self.tag == "section"

    @property
    def claims_content(self) -> bool:
        return self.tag in _CONTENT_NAMES or not self.names.isdisjoint(_CONTENT_NAMES)


class TextBlock(NamedTuple):
    """The text between two block element boundaries, and its count of characters inside links."""

    element: Element
    text: str
    link_chars: int


class _OpenTag(NamedTuple):
    tag: str
    element: Element
    linked: bool
    muted: bool


def parse_page(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Parse a page into its elements, parents first, and its non-boilerplate text blocks."""
    builder, position = _PageBuilder(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            builder.close(markup["tag"].lower())
        elif markup["tag"]:
            builder.open(markup["tag"].lower(), markup["rest"])
    builder.add_text(html[position:])
    builder.end_block()
    boilerplate = _find_boilerplate_elements(builder.elements, builder.blocks)
    return builder.elements, [
        block for block in builder.blocks if block.element not in boilerplate
    ]


def _find_boilerplate_elements(
    elements: list[Element], blocks: list[TextBlock]
) -> set[Element]:
    """Find forms, page headers and elements with boilerplate names or headings.

    Their descendants are included too. Wrappers around the page's main content are exempt.
    """
    char_counts = Counter()
    with_h1_or_main = {e for e in elements if e.tag in ("h1", "main")}
    first_blocks = {}
    for block in blocks:
        char_counts[block.element] += (
            len(block.text) if block.element.tag != "h1" else 0
        )
        element = block.element
        while element and element not in first_blocks:
            first_blocks[element], element = block, element.parent
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
        if element in with_h1_or_main:
            with_h1_or_main.add(element.parent)
    boilerplate, in_content = set(), set()
    for element in elements:
        if (
            element.tag in ("article", "main")
            or element.is_prose
            or element.parent in in_content
        ):
            in_content.add(element)
        is_header = (
            "header" in (element.tag, *element.names) and element not in in_content
        )
        is_candidate = (
            is_header or element.tag == "form" or element.names & _BOILERPLATE_NAMES
        )
        is_candidate = is_candidate or _has_boilerplate_heading(
            element, first_blocks.get(element)
        )
        is_wrapper = (
            not is_header
            and element in with_h1_or_main
            and 2 * char_counts[element] > char_counts[elements[0]]
        )
        if element.parent in boilerplate or is_candidate and not is_wrapper:
            boilerplate.add(element)
    return boilerplate


def _has_boilerplate_heading(element: Element, first_block: TextBlock | None) -> bool:
    if not (element.parent and first_block and first_block.element.parent is element):
        return False
    return bool(
        first_block.element.tag in _SUBHEADING_TAGS
        and _BOILERPLATE_HEADING_PATTERN.fullmatch(first_block.text)
    )


class _PageBuilder:
    def __init__(self):
        self.elements = [Element("", None)]
        self.blocks = []
        self._stack = [_OpenTag("", self.elements[0], False, False)]
        self._depths = Counter()
        self._parts, self._link_chars = [], 0

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].muted:
            self._parts.append(_decode_entities(text))
            self._link_chars += (
                len(self._parts[-1].strip()) if self._stack[-1].linked else 0
            )

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                TextBlock(self._stack[-1].element, text, self._link_chars)
            )
        self._parts, self._link_chars = [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or tag == "svg"
            and raw_attrs.endswith("/")
        ):
            self.add_text(" " if tag in ("br", "hr") else "")
            return
        is_inline = tag in _INLINE_TAGS
        if not is_inline:
            self.end_block()
        for end_tag in (
            *(() if is_inline else ("p",)),
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            if end_tag in (self._stack[-1].tag, self._stack[-1].element.tag):
                self.close(end_tag)
        names, classes, is_hidden = _parse_attributes(raw_attrs)
        _, element, in_link, skip_text = self._stack[-1]
        if not is_inline:
            self.elements.append(element := Element(tag, element, names, classes))
        skip_text = (
            skip_text
            or is_hidden
            or tag in _BOILERPLATE_TAGS
            or bool(is_inline and names & _BOILERPLATE_NAMES)
        )
        self._stack.append(
            _OpenTag(
                tag, element, in_link or tag == "a" and "href" in raw_attrs, skip_text
            )
        )
        self._depths[tag] += 1

    def close(self, tag: str) -> None:
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            if self._stack[-1].tag not in _INLINE_TAGS:
                self.end_block()
            self._depths[self._stack.pop().tag] -= 1


def _parse_attributes(raw_attrs: str) -> tuple[frozenset[str], frozenset[str], bool]:
    """Return the words in an element's class, id and role, its classes, and whether it's hidden."""
    if not raw_attrs:
        return frozenset(), frozenset(), False
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    name_text = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    names = frozenset(
        word.lower() for word in _NAME_WORD_PATTERN.findall(name_text) if word
    )
    classes = frozenset(attrs.get("class", "").split())
    return (
        names,
        classes,
        is_hidden or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))),
    )


def _decode_entities(text: str) -> str:
    # Truncate numeric references to eight digits, which is already outside the Unicode range,
    # because Python refuses to parse integers with thousands of digits.
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )
