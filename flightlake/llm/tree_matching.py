"""Align page DOM trees into a shared template using simple tree matching (Yang, 1991).

As in partial tree alignment (Zhai and Liu, 2005), each page is matched against the current
template, and unmatched nodes are inserted at their corresponding positions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import numpy as np

from flightlake.llm.page_tree import PROSE, Element

# Matching tags score 1. This bonus for matching names breaks ties between candidates.
_NAME_MATCH_SCORE = 2


@dataclass(slots=True, eq=False)
class Slot:
    """A template node. ``repeated`` is true if any page maps multiple elements to it."""

    tag: str
    name: tuple[str, ...] = ()
    parent: "Slot | None" = field(default=None, repr=False)
    children: list["Slot"] = field(default_factory=list)
    repeated: bool = False

    def lineage(self) -> Iterator["Slot"]:
        """Yield this slot, then its ancestors up to the root."""
        slot = self
        while slot:
            yield slot
            slot = slot.parent


class Outline(NamedTuple):
    """The structure of an element, with repeated children collapsed into one."""

    tag: str
    name: tuple[str, ...] = ()
    children: tuple["Outline", ...] = ()


class _Fit(NamedTuple):
    slot: Slot
    children: list["_Fit"]


class Template:
    """The merged slot tree of all pages aligned so far."""

    def __init__(self):
        self.root = Slot("body")
        self._fits: dict[Outline, _Fit] = {}

    def align(self, page: Element) -> list[tuple[Slot, Element]]:
        """Return (slot, element) pairs in document order. Alignments are cached by outline."""
        positions: dict[Element, int] = {}
        outline = _build_outline(page, positions)
        if outline not in self._fits:
            self._fits[outline] = _align_outline(self.root, outline, {})
        aligned = []

        def visit(element: Element, fit: _Fit) -> None:
            aligned.append((fit.slot, element))
            seen = set()
            for child in element.children:
                index = positions[child]
                fit.children[index].slot.repeated |= index in seen
                seen.add(index)
                visit(child, fit.children[index])

        visit(page, self._fits[outline])
        return aligned


def matching_score(left: Slot | Outline, right: Outline, cache: dict) -> int:
    """Score the best matching of two trees that preserves depth and sibling order."""
    if left.tag != right.tag:
        return 0
    key = _shape_id(left, cache), _shape_id(right, cache)
    if key not in cache:
        matches = _match_children(left.children, right.children, cache)
        cache[key] = 1 + _NAME_MATCH_SCORE * (
            bool(left.name) and left.name == right.name
        )
        for right_idx, left_idx in matches.items():
            cache[key] += matching_score(
                left.children[left_idx], right.children[right_idx], cache
            )
    return cache[key]


def _shape_id(node: Slot | Outline, cache: dict) -> int:
    """Return an integer ID shared by structurally identical trees."""
    if id(node) not in cache:
        child_ids = tuple(_shape_id(child, cache) for child in node.children)
        cache[id(node)] = cache.setdefault((node.tag, node.name, child_ids), len(cache))
    return cache[id(node)]


def _match_children(
    left: Sequence, right: Sequence[Outline], cache: dict
) -> dict[int, int]:
    """Return the best matching as a mapping from ``right`` indices to ``left`` indices.

    An identical tree is always an optimal match, so the common prefix and suffix skip the search.
    """
    head, tail, limit = 0, 0, min(len(left), len(right))
    while head < limit and _shape_id(left[head], cache) == _shape_id(
        right[head], cache
    ):
        head += 1
    while head + tail < limit and _shape_id(left[~tail], cache) == _shape_id(
        right[~tail], cache
    ):
        tail += 1
    matches = {index: index for index in range(head)}
    matches |= {
        len(right) - offset: len(left) - offset for offset in range(1, tail + 1)
    }
    if head + tail < limit:
        remaining = left[head : len(left) - tail], right[head : len(right) - tail]
        matches |= {head + j: head + i for i, j in _align_sequences(*remaining, cache)}
    return matches


def _align_sequences(
    left: Sequence, right: Sequence, cache: dict
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of the best alignment of two sequences, in reverse order."""
    shape_ids = [_shape_id(other, cache) for other in right]
    _, first_indices, inverse = np.unique(
        shape_ids, return_index=True, return_inverse=True
    )
    distinct_right = [right[index] for index in first_indices]
    row = np.zeros(len(right) + 1, np.int64)
    traceback_bits = []
    for node in left:
        scores = np.array(
            [matching_score(node, other, cache) for other in distinct_right]
        )[inverse]
        prev = row.copy()
        row[1:] = np.maximum.accumulate(np.maximum(prev[1:], prev[:-1] + scores))
        # Store two traceback bits per cell: whether it exceeds the cell above, and the one to its left.
        traceback_bits.append(
            np.packbits([row[1:] > prev[1:], row[1:] > row[:-1]], 1, bitorder="little")
        )
    i, j = len(left) - 1, len(right) - 1
    while i >= 0 and j >= 0:
        needs_left, needs_right = traceback_bits[i][:, j // 8] >> j % 8 & 1
        if not needs_left:
            i -= 1
        elif not needs_right:
            j -= 1
        else:
            yield i, j
            i, j = i - 1, j - 1


def _align_outline(slot: Slot, outline: Outline, cache: dict) -> _Fit:
    """Align the outline with the slot's subtree, inserting a slot for each unmatched node."""
    matches = _match_children(slot.children, outline.children, cache)
    old_children, slot.children, cursor, fits = slot.children, [], 0, []
    for index, child in enumerate(outline.children):
        if index in matches:
            slot.children += old_children[cursor : matches[index] + 1]
            cursor = matches[index] + 1
        else:
            slot.children.append(Slot(child.tag, child.name, slot))
        fits.append(_align_outline(slot.children[-1], child, cache))
    slot.children += old_children[cursor:]
    return _Fit(slot, fits)


def _build_outline(element: Element, positions: dict[Element, int]) -> Outline:
    """Collapse repeated children and record each child's outline index in ``positions``.

    Prose siblings with the same structure are collapsed at any position, layout siblings only when
    consecutive. A pair of adjacent unnamed ``div``, ``td`` or ``tr`` elements stays separate, as it
    is more often two distinct fields than a list.
    """
    shapes = [_build_outline(child, positions) for child in element.children]
    children: list[Outline] = []
    prose_positions: dict[Outline, int] = {}
    for shape, run in groupby(zip(shapes, element.children), lambda pair: pair[0]):
        members = [child for _, child in run]
        keep_separate = (
            len(members) == 2 and shape.tag in ("div", "td", "tr") and not shape.name
        )
        for index, child in enumerate(members):
            if shape not in prose_positions and (keep_separate or not index):
                children.append(shape)
            positions[child] = prose_positions.get(shape, len(children) - 1)
            if shape.tag in PROSE:
                prose_positions[shape] = positions[child]
    return Outline(element.tag, element.name, tuple(children))
