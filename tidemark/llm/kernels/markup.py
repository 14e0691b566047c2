"""Parse HTML, including malformed markup, into a tree of block elements and text nodes."""

from __future__ import annotations

import html
import re
from collections.abc import Container
from itertools import groupby

TEXT_LABEL = "#text"
BOILERPLATE_PREFIX = "!"
MAX_DEPTH = 100
MIN_LIST_ITEMS = 4

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th figure figcaption hgroup summary".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog address".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | set("div section article main center td details fieldset".split())
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object select svg template video".split()
)
OUTER_TAGS = frozenset("html head body".split())

# Keywords in a class, ID or role that mark an element as boilerplate.
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header masthead banner
    footer foot contentinfo copyright legal sidebar side aside complementary widget related recommended popular
    trending notice alert cookie cookies consent gdpr popup modal dialog ad ads advert adverts advertisement sponsor
    sponsored promo newsletter subscribe signup login search share sharing social tags byline comment comments
    reply replies discussion""".split()
)
# Boilerplate elements with a matching name may still contain the article.
CONTAINER_NAME = re.compile(
    "article|body|container|content|layout|main|page|post|story|wrap", re.IGNORECASE
)

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys((*HEADING_TAGS, "p"), {"p", *HEADING_TAGS}),
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NON_FRAGMENT_HREF = re.compile(r"""href(?!\s*=\s*["']?#\w)""", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SEMANTIC_NAME = re.compile(f"header|{CONTAINER_NAME.pattern}")
_NAME_NOISE = re.compile(r"(?<=[-_])\d+|\d{4,}|[^\w-]")


class Node:
    """A block element with ``children``, or a text node where ``linked`` counts the characters inside links.

    ``label`` identifies an element by its tag plus its first class or its ID, prefixed with ``!`` for boilerplate.
    A container with no class or ID is labelled by its first child and its position.
    """

    __slots__ = ("tag", "label", "children", "text", "linked")

    def __init__(
        self, tag: str, label: str, text: str = "", link_chars: int = 0
    ) -> None:
        self.tag = tag
        self.label = label
        self.children = []
        self.text = text
        self.linked = link_chars


def parse_html(page: str, names: Container[str] | None = None) -> Node:
    """Parse a page into a tree, flattening inline markup and dropping hidden or non-text content.

    If ``names`` is given, elements whose label is not in it are labelled as if they had no class or ID.
    """
    builder = _TreeBuilder(names)
    parts = _MARKUP.split(page)
    builder.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


def tag_of(label: str) -> str:
    return re.match(r"!?(#?[^.#>~]*)", label)[1]


def names_in(node: Node) -> set[str]:
    """Return the descendant labels that contain a class or ID."""
    elements = [child for child in node.children if child.label != TEXT_LABEL]
    child_labels = {
        child.label for child in elements if "." in child.label or "#" in child.label
    }
    return child_labels.union(*map(names_in, elements))


class _TreeBuilder:
    def __init__(self, names: Container[str] | None) -> None:
        self._names = names
        self._open = [Node("body", "body")]
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        # Stack depth of the outermost open element being skipped, or 0 if there is none.
        self._unread_at = 0

    def add_text(self, text: str) -> None:
        if not self._unread_at:
            self._pieces.append(html.unescape(text))
            self._linked += len(self._pieces[-1]) * self._in_link

    def open(self, tag: str, attributes: str) -> None:
        if (
            tag in VOID_TAGS
            or tag in OUTER_TAGS
            or (tag in SKIPPED_TAGS and attributes.endswith("/"))
        ):
            if tag in ("br", "hr"):
                self._end_text()
            return
        name, is_boilerplate, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", False, False)
        )
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_text()
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop()
        is_skipped = (
            is_hidden or tag in SKIPPED_TAGS or (is_boilerplate and not is_block)
        )
        self._in_link |= tag == "a" and bool(_NON_FRAGMENT_HREF.search(attributes))
        if (is_block or is_skipped) and len(self._open) < MAX_DEPTH:
            node = Node(
                tag, self._label(tag, name, is_boilerplate or tag in BOILERPLATE_TAGS)
            )
            if is_skipped:
                self._unread_at = self._unread_at or len(self._open)
            else:
                self._open[-1].children.append(node)
            self._open.append(node)

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a" and tag not in BLOCK_TAGS
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                while len(self._open) > depth:
                    self._pop()
                return
        if tag in BLOCK_TAGS:
            self._end_text()

    def finish(self) -> Node:
        root = self._open[0]
        while self._open:
            self._pop()
        return root

    def _label(self, tag: str, name: str, is_boilerplate: bool) -> str:
        """Build an element's label. Boilerplate keeps its prefix and header or container keywords if its name is dropped."""
        base_label = BOILERPLATE_PREFIX * is_boilerplate + tag
        if self._names is None or base_label + name in self._names:
            return base_label + name
        return (
            ".".join([base_label, *sorted(set(_SEMANTIC_NAME.findall(name.lower())))])
            if is_boilerplate
            else base_label
        )

    def _end_text(self) -> None:
        if self._pieces and not self._unread_at:
            if text := " ".join("".join(self._pieces).split()):
                self._open[-1].children.append(
                    Node(TEXT_LABEL, TEXT_LABEL, text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0

    def _pop(self) -> None:
        self._end_text()
        _label_unnamed_containers(self._open.pop().children)
        if len(self._open) == self._unread_at:
            self._unread_at = 0


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return the element's label suffix (class or ID), whether it is boilerplate, and whether it is hidden."""
    attrs = {
        key.lower(): "".join(value_groups)
        for key, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    classes = attrs.get("class", "").split()
    name = attrs.get("id", "")
    # Ignore modifier classes such as "tag-social" or "has-sidebar", which describe the article rather than a page region.
    structural_classes = [
        token
        for token in classes
        if not token.startswith(("tag-", "category-", "has-", "with-", "no-"))
    ]
    words = _WORD.findall(" ".join([*structural_classes, name, attrs.get("role", "")]))
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(attrs.get("style", ""))
    )
    name = (
        "." + _NAME_NOISE.sub("", classes[0])
        if classes
        else name and "#" + re.sub(r"[\W\d]", "", name)
    )
    return (
        name,
        not BOILERPLATE_WORDS.isdisjoint(map(str.lower, words)),
        bool(is_hidden),
    )


def _label_unnamed_containers(siblings: list[Node]) -> None:
    """Disambiguate unnamed ``div`` and ``td`` elements by their first child, numbering them unless they form a list."""
    unnamed_nodes = [
        node for node in siblings if node.label in ("div", "td") and node.children
    ]
    for node in unnamed_nodes:
        first_child = node.children[0]
        node.label += ">" + (
            "a"
            if 2 * first_child.linked > len(first_child.text)
            else first_child.tag.lstrip("#")
        )
    for _, group in groupby(
        sorted(unnamed_nodes, key=lambda node: node.label), lambda node: node.label
    ):
        if len(group_nodes := list(group)) < MIN_LIST_ITEMS:
            for position, node in enumerate(group_nodes, 1):
                node.label += f"~{position}"
