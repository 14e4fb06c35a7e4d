"""Wrapper induction: separate the main content of a site's pages from template boilerplate.

After alignment, text that recurs in a slot is boilerplate and text that varies is content. Ads,
teasers and comments also vary, so the pages vote to select the body: the layout slot containing
most of their variable text. The article is the content in and around that slot.
"""

from collections import Counter, defaultdict

from flightlake.llm.page_tree import HEADINGS, PROSE, Element, parse_page
from flightlake.llm.tree_matching import Slot, Template

# A slot is boilerplate if at least this fraction of its text recurs on another page.
_CONSTANT_SLOT_THRESHOLD = 0.8
# Even in a variable slot, a text is boilerplate if it appears on at least this fraction, and this
# number, of the pages containing the slot.
_CONSTANT_TEXT, _CONSTANT_TEXT_PAGES = 0.6, 3
# A slot is a link list if at least this fraction of its text is link text.
_LINK_DENSITY_THRESHOLD = 0.6
# A matching sibling continues the body if it has at least this fraction of the body's text weight.
_CONTINUATION_THRESHOLD = 0.2
# Weight of boilerplate text in the body vote. Only decisive when the pages are duplicates.
_TEMPLATE_WEIGHT = 0.01
# Weight of text in the container of the page's own title, or in a direct child of that container.
_TITLED_WEIGHT = 2

Page = list[tuple[Slot, Element]]


def extract_main_texts(sources: list[str]) -> list[str]:
    """Extract the article text of each HTML page. All pages must come from the same site."""
    template = Template()
    pages = {html: template.align(parse_page(html)) for html in dict.fromkeys(sources)}
    # Deduplicate pages by text so that a duplicated article is not mistaken for boilerplate.
    distinct = {
        tuple(block.text for _, block in _text_blocks(page)): page
        for page in pages.values()
    }
    wrapper = Wrapper(list(distinct.values()))
    texts = {html: wrapper.extract(page) for html, page in pages.items()}
    return [texts[html] for html in sources]


class Wrapper:
    """Content extractor based on the slot statistics of aligned pages.

    With a single page, no boilerplate is detected but a body is still selected.
    """

    def __init__(self, pages: list[Page]):
        self._pages: Counter[Slot] = Counter()
        self._linked: Counter[Slot] = Counter()
        self._characters: Counter[Slot] = Counter()
        self._texts: dict[Slot, Counter[str]] = defaultdict(Counter)
        for page in pages:
            self._pages.update({slot for slot, _ in page})
            for (slot, text), linked in {
                (s, b.text): b.linked for s, b in _text_blocks(page)
            }.items():
                self._texts[slot][text] += 1
                self._linked[slot] += linked
                self._characters[slot] += len(text)
        self._recurring = {
            slot: sum(len(text) * n for text, n in texts.items() if n > 1)
            / self._characters[slot]
            for slot, texts in self._texts.items()
        }
        self._votes: Counter[Slot] = Counter()
        self._weights: Counter[Slot] = Counter()
        for weights in map(self._weigh, pages):
            self._votes.update(slot for slot, _ in weights.most_common(1))
            self._weights.update(
                {slot: weights[slot] / self._pages[slot] for slot in weights}
            )

    def extract(self, page: Page) -> str:
        """Return the article's text blocks in document order, joined by single spaces."""
        if not (weights := self._weigh(page)):
            return ""
        body = max(
            weights, key=lambda s: (self._votes[s] / (self._pages[s] + 1), weights[s])
        )
        body_slots = {body, *(slot for slot in weights if self._continues(slot, body))}
        blocks = _text_blocks(page)
        slots = dict.fromkeys(slot for slot, _ in blocks)
        main = max(
            (slot for slot in slots if _container_slot(slot) is body),
            key=self._characters.get,
        )
        content_slots = {main} | {
            slot for slot in slots if self._belongs(slot, body_slots)
        }
        content_slots |= _find_title_slots(list(slots), content_slots)
        article = [
            (slot, block.text) for slot, block in blocks if slot in content_slots
        ]
        # If even the main text mostly recurs, the pages are near-duplicates and boilerplate cannot
        # be identified.
        if self._recurring[main] < _CONSTANT_TEXT:
            n_versions = self._versions(
                main, [text for slot, text in article if slot is main]
            )
            article = [
                (slot, text)
                for slot, text in article
                if self._texts[slot][text] <= n_versions
                or not self._is_template(slot, text)
            ]
        return " ".join(text for _, text in article)

    def _versions(self, main: Slot, texts: list[str]) -> int:
        """Count the pages sharing this main text, or return 0 if it is mostly unique to one page.

        Text that appears on no more than this many pages is part of the article, not boilerplate.
        """
        page_counts = {
            t: self._texts[main][t] for t in texts if not self._is_template(main, t)
        }
        shared_chars = sum(len(text) for text, n in page_counts.items() if n > 1)
        return (
            max(page_counts.values())
            if 2 * shared_chars > sum(map(len, page_counts))
            else 0
        )

    def _is_template(self, slot: Slot, text: str) -> bool:
        min_pages = max(_CONSTANT_TEXT_PAGES, _CONSTANT_TEXT * self._pages[slot])
        return (
            self._recurring[slot] >= _CONSTANT_SLOT_THRESHOLD
            or self._texts[slot][text] >= min_pages
        )

    def _weigh(self, page: Page) -> Counter[Slot]:
        """Score each layout slot by its non-link content length, averaged over its occurrences.

        Averaging prevents many comments from outweighing a single article.
        """
        element_counts = Counter(slot for slot, _ in page)
        weights = Counter()
        titles = [
            s
            for s, b in _text_blocks(page)
            if _is_title(s) and not self._is_template(s, b.text)
        ]
        title_containers = {s for s in map(_container_slot, titles) if s.parent}
        for slot, block in _text_blocks(page):
            container = _container_slot(slot)
            is_content = container.tag == "article" or not self._is_template(
                slot, block.text
            )
            weight = (len(block.text) - block.linked) * (
                1 if is_content else _TEMPLATE_WEIGHT
            )
            weight *= (
                _TITLED_WEIGHT
                if {container, container.parent} & title_containers
                else 1
            )
            weights[container] += weight / element_counts[container]
        return +weights

    def _continues(self, slot: Slot, body: Slot) -> bool:
        matches_body = (slot.parent, slot.tag, slot.name) == (
            body.parent,
            body.tag,
            body.name,
        )
        has_enough_text = (
            self._weights[slot] >= _CONTINUATION_THRESHOLD * self._weights[body]
        )
        return (
            matches_body
            and (slot.tag == "section" or bool(slot.name))
            and has_enough_text
        )

    def _belongs(self, slot: Slot, body_slots: set[Slot]) -> bool:
        """Check if the slot is in the body or its ``article``, excluding link and record lists."""
        if self._linked[slot] >= _LINK_DENSITY_THRESHOLD * self._characters[
            slot
        ] and not _is_title(slot):
            return False
        body_lineage = {ancestor for body in body_slots for ancestor in body.lineage()}
        for ancestor in slot.lineage():
            if ancestor in body_slots or (
                ancestor in body_lineage and ancestor.tag == "article"
            ):
                return True
            if ancestor not in body_lineage and _is_record(ancestor):
                return False
        return False


def _text_blocks(page: Page) -> Page:
    return [(slot, element) for slot, element in page if element.text]


def _container_slot(slot: Slot) -> Slot:
    """Return the layout slot containing a text. Repeated text-only divs count as paragraphs."""
    container = slot.parent
    if container.repeated and container.tag == "div" and len(container.children) == 1:
        container = container.parent
    while container.tag in PROSE:
        container = container.parent
    return container


def _is_record(slot: Slot) -> bool:
    """Check if the slot repeats with multiple fields and no heading, e.g. a comment and author."""
    tags = [child.tag for child in slot.children]
    is_container = slot.tag in ("div", "article")
    return (
        slot.repeated and is_container and len(tags) > 1 and HEADINGS.isdisjoint(tags)
    )


def _is_title(slot: Slot) -> bool:
    return slot.parent.tag == "h1"


def _find_title_slots(slots: list[Slot], content_slots: set[Slot]) -> set[Slot]:
    """Find the last ``h1`` text slot before the article, unless the article already has one."""
    if any(map(_is_title, content_slots)):
        return set()
    preceding = slots[
        : min(index for index, slot in enumerate(slots) if slot in content_slots)
    ]
    return set([slot for slot in preceding if _is_title(slot)][-1:])
