"""Derive article extraction rules from a site's wrapper (its induced page template) and apply them to pages."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import TypedDict

from tidemark.llm.kernels.markup import (
    CONTAINER_NAME,
    BOILERPLATE_PREFIX,
    HEADING_TAGS,
    PROSE_TAGS,
    TEXT_LABEL,
    Node,
    tag_of,
)
from tidemark.llm.kernels.wrappers import WrapperNode, text_hash

# Score multipliers for containers marked as the article and for containers inside boilerplate, respectively.
ARTICLE_BONUS, FURNITURE_DISCOUNT = 3, 0.1
# An embedded block is boilerplate if its distinct-text ratio is below this fraction of the surrounding article's.
BOILERPLATE_DISTINCT_RATIO = 0.6
# Minimum pages needed to detect template text. Fewer pages could share a line by chance.
MIN_TEMPLATE_PAGES = 5
# Metadata fields such as names and dates are assumed to be shorter than this.
MAX_FIELD_CHARS = 40
# Minimum fraction of the body's score that a sibling with the same base label needs to be included in the body.
SIBLING_SHARE = 0.25

_TABLE_TAGS = frozenset("table thead tbody tfoot tr th td".split())
_CONTENT_TAGS = frozenset("article main".split())
_NON_ARTICLE_TAGS = frozenset("nav menu aside footer dialog".split())


class ExtractionRule(TypedDict, total=False):
    """Extraction settings for one wrapper node.

    ``score`` ranks the node as a candidate article body, unless it or an ancestor is ``closed``. Within the article,
    ``skip`` excludes the node and ``constants`` lists the hashes of template texts to drop. ``variety`` is the maximum
    distinct-text ratio of any descendant text slot, and ``main_variety`` is the ratio of the largest slot. If rare
    classes and IDs were collapsed, the root rule lists the retained labels in ``names``.
    """

    score: float
    closed: bool
    skip: bool
    constants: list[int]
    variety: float
    main_variety: float
    children: dict[str, ExtractionRule]
    names: list[str]


def derive_rules(wrapper: WrapperNode) -> ExtractionRule:
    """Derive a rule for each node of a site's wrapper from its statistics across all pages."""
    return _derive_term_rule(
        "body", wrapper, repeated=False, in_article=False, trust=1.0
    )[0]


def _derive_term_rule(
    label: str, node: WrapperNode, repeated: bool, in_article: bool, trust: float
) -> tuple[ExtractionRule, float]:
    """Return the node's rule and the length of paragraph text it contributes to its parent."""
    if label == TEXT_LABEL:
        return ExtractionRule(
            closed=True, skip=False, constants=_template_texts(node), children={}
        ), _content_length(node)
    tag = tag_of(label)
    is_boilerplate = label.startswith(BOILERPLATE_PREFIX)
    child_rules = {}
    prose_length = 0.0
    in_article = in_article or tag in _CONTENT_TAGS
    trust = trust * (FURNITURE_DISCOUNT if is_boilerplate else 1)
    for group in node.layout:
        for child_label in group.labels:
            child = node.children[child_label]
            child_repeated = group.repeated and child.instances > child.pages
            child_rules[child_label], child_length = _derive_term_rule(
                child_label, child, child_repeated, in_article, trust
            )
            prose_length += child_length
    skip = is_boilerplate or (repeated and _is_record(tag, node))
    score = (
        trust
        * prose_length
        / (node.pages * node.instances) ** 0.5
        * (tag not in PROSE_TAGS)
    )
    main_slot = max(
        _iter_text_slots(node, furniture=False),
        key=lambda slot: slot.chars - slot.linked,
        default=None,
    )
    rule = ExtractionRule(
        score=round(
            score
            * (
                ARTICLE_BONUS if in_article or "h1" in map(tag_of, node.children) else 1
            ),
            3,
        ),
        closed=skip and not (is_boilerplate and _may_contain_article(label, node)),
        skip=skip,
        variety=round(max(map(_distinct_ratio, _iter_text_slots(node)), default=1), 3),
        main_variety=round(_distinct_ratio(main_slot), 3) if main_slot else 1,
        children=child_rules,
    )
    is_paragraph = tag in PROSE_TAGS or (
        repeated and set(node.children) == {TEXT_LABEL}
    )
    return rule, prose_length if is_paragraph and not skip else 0.0


def matches_wrapper(node: Node, rule: ExtractionRule) -> bool:
    """Return whether every node in the page has a corresponding wrapper rule."""
    child_rules = rule["children"]
    return all(
        child.label in child_rules and matches_wrapper(child, child_rules[child.label])
        for child in node.children
    )


def read_article(page: Node, rules: ExtractionRule) -> list[str]:
    """Extract the article's text blocks in document order. The page must match the wrapper.

    The highest-scoring container is selected as the body, then expanded to an enclosing ``article`` element or, failing
    that, to the span of similar siblings. If it has no headline, the nearest preceding one is prepended.
    """
    path = max(
        _iter_candidate_paths([(page, rules)]),
        key=lambda candidate: candidate[-1][1]["score"],
    )
    article_depths = [
        depth for depth, (node, _) in enumerate(path) if node.tag == "article"
    ]
    path = path[: article_depths[-1] + 1] if article_depths else path
    body, body_rule = path[-1]
    is_standalone = article_depths or len(path) == 1 or body_rule["skip"]
    region = (
        [(body, body_rule | {"skip": False})]
        if is_standalone
        else _expand_to_similar_siblings(*path[-2:])
    )
    blocks = [
        block
        for node, rule in region
        for block in _blocks(node, rule, body_rule["main_variety"])
    ]
    if blocks and not any(_find_headlines(node, rule, True) for node, rule in region):
        return (
            _find_preceding_headline([*path[:-1], region[0]], body_rule["main_variety"])
            + blocks
        )
    return blocks


def _find_preceding_headline(
    path: list[tuple[Node, ExtractionRule]], body_distinct_ratio: float
) -> list[str]:
    """Find the nearest ``h1`` before the path's last node that varies across articles, which excludes the site title."""
    for (parent, rule), (path_child, _) in zip(path[-2::-1], path[:0:-1]):
        for sibling in reversed(parent.children[: parent.children.index(path_child)]):
            sibling_rule = rule["children"][sibling.label]
            headlines = _find_headlines(
                sibling, sibling_rule, own_header=parent.tag in _CONTENT_TAGS
            )
            if (
                headlines
                and sibling_rule["variety"]
                >= BOILERPLATE_DISTINCT_RATIO * body_distinct_ratio
            ):
                return headlines[-1:]
    return []


def _iter_text_slots(
    node: WrapperNode, furniture: bool = True
) -> Iterator[WrapperNode]:
    for label, child in node.children.items():
        if label == TEXT_LABEL:
            yield child
        elif furniture or not label.startswith(BOILERPLATE_PREFIX):
            yield from _iter_text_slots(child, furniture)


def _iter_tags(node: WrapperNode) -> Iterator[str]:
    for label, child in node.children.items():
        yield tag_of(label)
        yield from _iter_tags(child)


def _distinct_ratio(slot: WrapperNode) -> float:
    return slot.distinct_texts() / slot.instances


def _content_length(slot: WrapperNode) -> float:
    """Estimate the number of non-link characters, counting duplicate texts once."""
    return (slot.chars - slot.linked) * _distinct_ratio(slot)


def _template_texts(slot: WrapperNode) -> list[int]:
    """Return hashes of the slot's texts found on every page, unless so many are shared that the pages are near-duplicates."""
    n_variable_texts = slot.distinct_texts() - len(slot.constants)
    is_template = slot.pages >= MIN_TEMPLATE_PAGES and (
        n_variable_texts == 0 or n_variable_texts >= len(slot.constants) * slot.pages
    )
    return sorted(slot.constants) if is_template else []


def _may_contain_article(label: str, node: WrapperNode) -> bool:
    """Return whether an element labelled as boilerplate, such as a form wrapping the page, could contain the article."""
    has_content_hint = CONTAINER_NAME.search(label) or not {"h1", "main"}.isdisjoint(
        _iter_tags(node)
    )
    return bool(has_content_hint) and tag_of(label) not in _NON_ARTICLE_TAGS


def _is_record(tag: str, node: WrapperNode) -> bool:
    """Return whether a repeated element is a comment or teaser, i.e. text always accompanied by a name, date or link."""
    if (
        tag in _TABLE_TAGS
        or (tag in PROSE_TAGS and tag != "li")
        or "h1" in _iter_tags(node)
    ):
        return False
    fields = [
        (tag_of(label) in HEADING_TAGS, slot)
        for label, child in node.children.items()
        if tag_of(label) not in ("ul", "ol", "dl", "table", "figure")
        for slot in ([child] if label == TEXT_LABEL else _iter_text_slots(child))
    ]
    return len(fields) > 1 and any(
        2 * slot.linked > slot.chars
        or (not is_heading and slot.chars < MAX_FIELD_CHARS * slot.instances)
        for is_heading, slot in fields
        if slot.instances % node.instances == 0
    )


def _iter_candidate_paths(
    path: list[tuple[Node, ExtractionRule]],
) -> Iterator[list[tuple[Node, ExtractionRule]]]:
    """Yield the path to each candidate body element, pruning ``closed`` subtrees."""
    yield path
    node, rule = path[-1]
    for child in node.children:
        if not rule["children"][child.label]["closed"]:
            yield from _iter_candidate_paths(
                [*path, (child, rule["children"][child.label])]
            )


def _expand_to_similar_siblings(
    parent: tuple[Node, ExtractionRule], body: tuple[Node, ExtractionRule]
) -> list[tuple[Node, ExtractionRule]]:
    siblings = [
        (node, parent[1]["children"][node.label]) for node in parent[0].children
    ]
    base_label = body[0].label.partition("~")[0]
    min_score = SIBLING_SHARE * body[1]["score"]
    similar_indices = [
        index
        for index, (node, rule) in enumerate(siblings)
        if node.label.partition("~")[0] == base_label
        and rule["score"] >= min_score
        and not rule["skip"]
    ]
    return siblings[similar_indices[0] : similar_indices[-1] + 1]


def _iter_text_nodes(node: Node) -> Iterator[Node]:
    for child in node.children:
        yield from [child] if child.label == TEXT_LABEL else _iter_text_nodes(child)


def _blocks(node: Node, rule: ExtractionRule, body_distinct_ratio: float) -> list[str]:
    """Extract the text blocks under an article node, excluding boilerplate.

    Repeated text is not evidence of boilerplate when the articles themselves are duplicated.
    """
    if node.label == TEXT_LABEL:
        is_template = (
            rule["constants"]
            and body_distinct_ratio > BOILERPLATE_DISTINCT_RATIO
            and text_hash(node.text) in rule["constants"]
        )
        return [] if is_template else [node.text]
    if rule["skip"]:
        return _find_headlines(node, rule, True)
    is_embedded_block = (
        node.label not in PROSE_TAGS and node.tag not in _TABLE_TAGS | HEADING_TAGS
    )
    if (
        is_embedded_block
        and rule["variety"] < BOILERPLATE_DISTINCT_RATIO * body_distinct_ratio
    ):
        return []
    if (
        node.tag in ("div", "section", "ul", "ol")
        and sum(5 * t.linked - 4 * len(t.text) for t in _iter_text_nodes(node)) > 0
    ):
        return []
    return [
        line
        for child in node.children
        for line in _blocks(child, rule["children"][child.label], body_distinct_ratio)
    ]


def _find_headlines(node: Node, rule: ExtractionRule, own_header: bool) -> list[str]:
    """Return the text of ``h1`` elements.

    With ``own_header``, also search skipped headers, since a header inside an article belongs to that article.
    """
    if rule["skip"] and not (own_header and "header" in node.label.lower()):
        return []
    if node.tag == "h1" and not rule["skip"]:
        return [text_node.text for text_node in _iter_text_nodes(node)]
    return [
        line
        for child in node.children
        for line in _find_headlines(child, rule["children"][child.label], own_header)
    ]
