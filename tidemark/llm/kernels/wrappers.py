"""Wrapper induction: infer a union-free regular expression from a site's pages.

Based on Crescenzi, Mecca and Merialdo (2001). The first page is the initial wrapper, which is generalised by
aligning it with each subsequent page. Mismatched tokens become optional, the span over which a token recurs among
its siblings becomes a repeated group, and mismatched text turns a constant into a slot. Wrappers align the same
way as pages, so partial wrappers can be built independently and merged.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import xxhash

from tidemark.llm.kernels.markup import TEXT_LABEL, Node

SKETCH_SIZE = 64


class TokenGroup(NamedTuple):
    """One token, or several that repeat together as ``(a? b?)+``. Among siblings, a token belongs to one group."""

    labels: tuple[str, ...]
    optional: bool
    repeated: bool


Layout = tuple[TokenGroup, ...]


def text_hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode())


@dataclass
class WrapperNode:
    """A wrapper node for one element or text slot, with statistics on the content observed there.

    ``constants`` holds the hashes of texts present on every page that has the slot. ``sketch`` is a k-minimum values
    (KMV) sketch of all its text hashes, used to estimate the distinct count.
    """

    pages: int = 1
    instances: int = 1
    layout: Layout = ()
    children: dict[str, WrapperNode] = field(default_factory=dict)
    chars: int = 0
    linked: int = 0
    constants: frozenset[int] = frozenset()
    sketch: tuple[int, ...] = ()

    @classmethod
    def of(cls, nodes: list[Node]) -> WrapperNode:
        """Build a wrapper from nodes that share the same label path in one page."""
        if nodes[0].label == TEXT_LABEL:
            hashes = frozenset(text_hash(node.text) for node in nodes)
            chars = sum(len(node.text) for node in nodes)
            linked = sum(node.linked for node in nodes)
            return cls(
                1,
                len(nodes),
                (),
                {},
                chars,
                linked,
                hashes,
                tuple(sorted(hashes)[:SKETCH_SIZE]),
            )
        by_label: dict[str, list[Node]] = {}
        for node in nodes:
            for child in node.children:
                by_label.setdefault(child.label, []).append(child)
        label_sequences = dict.fromkeys(
            tuple(child.label for child in node.children) for node in nodes
        )
        layout = reduce(align, map(layout_of, label_sequences))
        return cls(
            1,
            len(nodes),
            layout,
            {label: cls.of(children) for label, children in by_label.items()},
        )

    def absorb(self, other: WrapperNode) -> int:
        """Merge ``other`` into this wrapper in place and return the number of nodes added."""
        self.pages += other.pages
        self.instances += other.instances
        self.layout = align(self.layout, other.layout)
        if other.sketch:
            self.chars += other.chars
            self.linked += other.linked
            self.constants &= other.constants
            if len(self.sketch) < SKETCH_SIZE or other.sketch[0] < self.sketch[-1]:
                self.sketch = tuple(sorted({*self.sketch, *other.sketch})[:SKETCH_SIZE])
        num_added = 0
        for label, child in other.children.items():
            target = self.children.setdefault(label, child)
            num_added += child.size() if target is child else target.absorb(child)
        return num_added

    def size(self) -> int:
        return 1 + sum(child.size() for child in self.children.values())

    def distinct_texts(self) -> float:
        if len(self.sketch) < SKETCH_SIZE:
            return len(self.sketch)
        return min((SKETCH_SIZE - 1) * 2.0**64 / self.sketch[-1], self.instances)

    def pattern(self, label: str = "body") -> str:
        """Render the wrapper as a union-free regular expression over the output of ``token_stream``."""
        if label == TEXT_LABEL:
            return TEXT_LABEL
        content = ""
        for labels, optional, repeated in self.layout:
            parts = [
                self.children[child_label].pattern(child_label)
                for child_label in labels
            ]
            inner = (
                parts[0] if len(parts) == 1 else "".join(f"({part})?" for part in parts)
            )
            quantifier = ("*" if optional else "+") if repeated else "?" * optional
            content += f"({inner}){quantifier}" if quantifier else inner
        return f"<{re.escape(label)}>{content}</>"

    def to_json(self) -> str:
        def as_list(obj: WrapperNode | frozenset) -> list:
            return (
                sorted(obj) if isinstance(obj, frozenset) else list(vars(obj).values())
            )

        return json.dumps(self, default=as_list)

    @classmethod
    def from_json(cls, text: str) -> WrapperNode:
        def build_node(
            pages, instances, layout, children, chars, linked, constants, sketch
        ) -> WrapperNode:
            groups = tuple(
                TokenGroup(tuple(labels), *flags) for labels, *flags in layout
            )
            child_nodes = {
                label: build_node(*child) for label, child in children.items()
            }
            return cls(
                pages,
                instances,
                groups,
                child_nodes,
                chars,
                linked,
                frozenset(constants),
                tuple(sketch),
            )

        return build_node(*json.loads(text))


def token_stream(node: Node) -> str:
    return (
        TEXT_LABEL
        if node.label == TEXT_LABEL
        else f"<{node.label}>{''.join(map(token_stream, node.children))}</>"
    )


def layout_of(labels: tuple[str, ...]) -> Layout:
    """Return the most specific layout that matches a sequence of sibling labels."""
    return _collapse_repeats(
        [
            TokenGroup((label,), False, len(list(run)) > 1)
            for label, run in groupby(labels)
        ]
    )


def align(wrapper: Layout, sample: Layout) -> Layout:
    """Return a layout that matches everything either input matches. A group is optional unless both require it."""
    if wrapper == sample:
        return wrapper
    wrapper_labels = [group.labels for group in wrapper]
    sample_labels = [group.labels for group in sample]
    if wrapper_labels == sample_labels:
        return tuple(map(_merge_quantifiers, wrapper, sample))
    aligned: list[TokenGroup] = []
    for opcode, start, end, sample_start, sample_end in SequenceMatcher(
        None, wrapper_labels, sample_labels, False
    ).get_opcodes():
        left = wrapper[start:end]
        right = sample[sample_start:sample_end]
        aligned += (
            map(_merge_quantifiers, left, right) if opcode == "equal" else left + right
        )
    required = [
        {label for group in side if not group.optional for label in group.labels}
        for side in (wrapper, sample)
    ]
    return tuple(
        group._replace(
            optional=any(labels.isdisjoint(group.labels) for labels in required)
        )
        for group in _collapse_repeats(aligned)
    )


def _merge_quantifiers(one: TokenGroup, other: TokenGroup) -> TokenGroup:
    return TokenGroup(
        one.labels, one.optional or other.optional, one.repeated or other.repeated
    )


def _collapse_repeats(groups: list[TokenGroup]) -> Layout:
    """Collapse each span in which a token recurs into a single repeated group."""
    last_index = {
        label: index for index, group in enumerate(groups) for label in group.labels
    }
    collapsed, start, end = [], 0, 0
    for index, group in enumerate(groups):
        end = max(end, *(last_index[label] for label in group.labels))
        if index == end == start:
            collapsed.append(group)
        elif index == end:
            span = groups[start : end + 1]
            labels = tuple(
                dict.fromkeys(label for member in span for label in member.labels)
            )
            collapsed.append(
                TokenGroup(labels, all(member.optional for member in span), True)
            )
        start = index + 1 if index == end else start
    return tuple(collapsed)
