"""Parse HTML into a tree of block elements whose leaves are blocks of visible text."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements used for body text, and those used for page layout.
PROSE = HEADINGS | {
    TEXT,
    *"p pre blockquote address ul ol li dl dt dd figure figcaption".split(),
}
_LAYOUT = frozenset(
    "article aside caption center details dialog div fieldset footer form header hgroup legend "
    "main menu nav section summary table tbody td tfoot th thead tr".split()
)
_BLOCKS = PROSE | _LAYOUT
# Elements whose content is not page text, and void elements, which have no content.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea "
    "title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes. Any other block closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

# Boilerplate is detected by tag, or by a keyword in the class, id or role attribute.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe".split()
)
# Class names that describe the page or its topic, such as "has-sidebar" and "tag-social".
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_PATTERN = re.compile(r"[a-z]*\d+[a-z][a-z\d]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")

# Text in more deeply nested elements is attached to the ancestor at this depth, as in a browser.
_MAX_DEPTH = 100


@dataclass(slots=True, eq=False)
class Element:
    """A block element or text block.

    ``name`` holds the tokens of its class, id and role. For a text block, ``linked`` is the number
    of characters inside links.
    """

    tag: str
    name: tuple[str, ...] = ()
    children: list["Element"] = field(default_factory=list)
    text: str = ""
    linked: int = 0

    def holds(self, *tags: str) -> bool:
        """Return whether this element or any descendant has one of the given tags."""
        return self.tag in tags or any(child.holds(*tags) for child in self.children)


def parse_page(html: str) -> Element:
    """Parse a page, dropping hidden, empty and boilerplate elements. Accepts any string."""
    builder = _TreeBuilder()
    # HTMLParser raises on malformed marked sections and oversized numeric character references.
    builder.feed(
        _OVERSIZED_CHARREF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", html.replace("<![", "<! [")
        )
    )
    builder.close()
    builder.end_block()
    return _prune(builder.root, in_article=False)


def _prune(element: Element, in_article: bool) -> Element:
    in_article = in_article or element.tag in ("article", "main")
    children = (_prune(child, in_article) for child in element.children)
    element.children = [
        child
        for child in children
        if child.text or (child.children and not _is_boilerplate(child, in_article))
    ]
    return element


def _is_boilerplate(element: Element, in_article: bool) -> bool:
    """Detect boilerplate by tag or keyword, ignoring keywords if it contains ``h1`` or ``main``."""
    if element.tag in _BOILERPLATE_TAGS or (element.tag == "header" and not in_article):
        return not element.holds("main")
    if element.tag == "form":
        return not element.holds("main", "article", "h1")
    return not _BOILERPLATE_WORDS.isdisjoint(element.name) and not element.holds(
        "main", "h1"
    )


def _name_tokens(attributes: dict[str, str | None]) -> tuple[str, ...]:
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    words = (
        _NAME_WORD_PATTERN.findall(
            _GENERATED_NAME_PATTERN.sub("", _MODIFIER_CLASS_PATTERN.sub("", names))
        )
        if names
        else ()
    )
    return tuple(word.lower() for word in words)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    )


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements, with the parser state that applies to its text."""

    tag: str
    block_tag: str
    block: Element
    depth: int
    unread: bool
    linked: bool


class _TreeBuilder(HTMLParser):
    """Builds the block tree, flattening inline markup. End tags also close any open descendants."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("body")
        self._open = [_OpenElement("", "", self.root, 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            self._parts.append(" " if tag in ("br", "hr") else "")
            return
        is_block, attributes = tag in _BLOCKS, dict(attrs)
        while is_block and self._open[-1].block_tag in _IMPLIED_END_TAGS.get(
            tag, ("p",)
        ):
            self.handle_endtag(self._open[-1].block_tag)
        _, block_tag, block, depth, skip_text, in_link = self._open[-1]
        name_tokens = _name_tokens(attributes)
        skip_text = skip_text or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        if not is_block:
            # In syntax-highlighted code, a class such as "comment" marks content, not boilerplate.
            in_code = self._open_tags["pre"] or self._open_tags["code"]
            skip_text = skip_text or not (
                in_code or _BOILERPLATE_WORDS.isdisjoint(name_tokens)
            )
        elif not skip_text:
            self.end_block()
            if depth < _MAX_DEPTH:
                block.children.append(Element(tag, name_tokens))
                block, depth = block.children[-1], depth + 1
        in_link = in_link or "href" in attributes
        self._open.append(
            _OpenElement(
                tag, tag if is_block else block_tag, block, depth, skip_text, in_link
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            if self._open[-1].tag in _BLOCKS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._parts.append(data)
            self._linked += len(data.strip()) if self._open[-1].linked else 0

    def end_block(self) -> None:
        """Flush any buffered text into a new text block."""
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._linked, len(text))
            self._open[-1].block.children.append(
                Element(TEXT, text=text, linked=link_chars)
            )
        self._parts, self._linked = [], 0
