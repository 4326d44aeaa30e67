"""Parse an HTML page into a tree of layout nodes and their text blocks.

The parser tolerates malformed markup as browsers do, and runs in time linear in the page length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

# Structural elements. Each gets its own layout node.
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav ol search "
    "section td ul".split()
)
# Elements that start a new text block. They get a node only if named by a class, id or role.
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li p "
    "pre summary table tbody tfoot th thead tr".split()
)
# Elements without content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the page text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
CLOSED_BY = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and words in class, id and role attributes, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar sponsor "
    "sponsored subscribe".split()
)
# A node with more than this fraction of link text is treated as a menu, unless it is in an article.
MAX_LINK_DENSITY = 0.7

MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>iframe|noscript|script|style|textarea|title)(?![^\s/>]).*?(?:</(?P=raw)[^>]*+>?|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
      (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
CHARACTER_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass
class LayoutNode:
    """A node in a page's layout tree.

    Attributes:
        parent: Index of the parent node; -1 for the root, which is node 0.
        label: The tag, its class, id and role words (without digits), and its index among
            siblings with the same tag and words.
        furniture: Whether the markup identifies the node as boilerplate.
        style: The tags and class, id and role words of its direct child blocks and nodes, in order.
        chars, link_chars: Length of the node's own text, and of the part that is inside links.
    """

    parent: int
    tag: str
    label: str
    furniture: bool = False
    style: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0


class Outline:
    """The parsed layout and text of an HTML page.

    Attributes:
        boxes: Layout nodes, with parents before their children.
        blocks: Text blocks in document order, as (node index, text).
    """

    def __init__(self, html: str) -> None:
        self.boxes = [LayoutNode(-1, "body", "body")]
        self.blocks: list[tuple[int, str]] = []
        self._open = [("body", 0)]
        self._open_tags: Counter[str] = Counter()
        self._siblings: Counter[tuple[int, str]] = Counter()
        self._pieces: list[str] = []
        self._hidden_from: int | None = None
        self._in_link = False
        self._landmarks: dict[str, int] = {}

        position = 0
        for markup in MARKUP.finditer(html):
            self._text(html[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._text(html[position:])
        self._end_block()
        self._settle_furniture()

    def _text(self, text: str) -> None:
        if text and self._hidden_from is None:
            # Truncate numeric character references to stay within Python's int parsing limit.
            # Eight digits is still an invalid code point, so the result is the same.
            self._pieces.append(unescape(CHARACTER_REFERENCE.sub(r"&#\1", text)))
            if self._in_link:
                self.boxes[self._open[-1][1]].link_chars += len(
                    self._pieces[-1].strip()
                )

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                node_index = self._open[-1][1]
                self.blocks.append((node_index, text))
                self.boxes[node_index].chars += len(text)
            self._pieces.clear()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_block()
            return
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        attr_words, hidden = (
            _parse_attributes(attributes) if attributes else ([], False)
        )
        if tag in LAYOUT_TAGS or tag in TEXT_BLOCK_TAGS:
            self._end_block()
            while self._open[-1][0] in ("p", *CLOSED_BY.get(tag, ())):
                self._close_innermost()
            self._push(tag, self._box_for(tag, attr_words), hidden)
        elif (
            hidden or tag in NON_TEXT_TAGS or self._open_tags[tag]
        ) and not attributes.endswith("/"):
            self._push(tag, self._open[-1][1], hidden=True)

    def _end(self, tag: str) -> None:
        if tag in LAYOUT_TAGS or tag in TEXT_BLOCK_TAGS:
            self._end_block()
        if tag in ("a", "p") or tag in LAYOUT_TAGS:
            self._in_link = False
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def _box_for(self, tag: str, attr_words: list[str]) -> int:
        """Return the node index for a block element's text: a new node or the enclosing one."""
        node_index = self._open[-1][1]
        signature = ".".join([tag, *attr_words])
        self.boxes[node_index].style.append(signature)
        if tag in LAYOUT_TAGS or attr_words:
            label = f"{signature}[{self._siblings[node_index, signature]}]"
            self.boxes.append(
                LayoutNode(node_index, tag, label, self._is_furniture(tag, attr_words))
            )
            self._siblings[node_index, signature] += 1
            node_index = len(self.boxes) - 1
        if tag in ("h1", "main"):
            self._landmarks[tag] = node_index
        return node_index

    def _is_furniture(self, tag: str, attr_words: list[str]) -> bool:
        if (
            tag in BOILERPLATE_TAGS
            or tag == "form"
            or not BOILERPLATE_WORDS.isdisjoint(attr_words)
        ):
            return True
        # A header inside an article is article content, not site boilerplate.
        in_article = self._open_tags["article"] or self._open_tags["main"]
        return tag in LAYOUT_TAGS and "header" in (tag, *attr_words) and not in_article

    def _push(self, tag: str, node_index: int, hidden: bool) -> None:
        if hidden and self._hidden_from is None:
            self._hidden_from = len(self._open)
        self._open.append((tag, node_index))
        self._open_tags[tag] += 1

    def _close_innermost(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        if self._hidden_from == len(self._open):
            self._hidden_from = None
        return tag

    def _settle_furniture(self) -> None:
        """Extend the boilerplate flag to descendants, link lists and nodes outside a declared article.

        A form, or an element with a class like "has-sidebar", is not boilerplate if it wraps the
        main element or the title.
        """
        wrappers = [
            node
            for node_index in self._landmarks.values()
            for node in self._around(node_index)
        ]
        for node in wrappers:
            node.furniture &= node.tag in BOILERPLATE_TAGS or node.tag == "header"
        for node in self.boxes[1:]:
            node.furniture |= self.boxes[node.parent].furniture

        content_tags = {node.tag for node in wrappers if not node.furniture}
        container_tag = next(
            (tag for tag in ("article", "main") if tag in content_tags), "body"
        )
        in_container: list[bool] = []
        for node in self.boxes:
            in_container.append(
                node.tag == container_tag
                or node.parent >= 0
                and in_container[node.parent]
            )
            is_menu = (
                container_tag != "article"
                and node.link_chars > MAX_LINK_DENSITY * node.chars
            )
            node.furniture |= is_menu and "h1" not in node.style or not in_container[-1]

    def _around(self, node_index: int) -> Iterator[LayoutNode]:
        while node_index > 0:
            yield self.boxes[node_index]
            node_index = self.boxes[node_index].parent


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the words in an element's class, id and role, and whether the element is hidden."""
    attr_words, hidden = [], False
    for name, value in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            attr_words += map(str.lower, NAME_WORD.findall(value))
        elif name == "hidden" or name == "style" and INVISIBLE_STYLE.search(value):
            hidden = True
    return attr_words, hidden
