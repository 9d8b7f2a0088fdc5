"""A lenient, linear-time HTML parser that stores a page's nodes as a flat list."""

import re
from collections import defaultdict
from html import unescape

TEXT_NODE = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new line.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Matches comments, raw text elements (content not parsed as markup), other tags, and declarations.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<unseen>script|style|title|textarea|iframe|noscript|noembed|noframes)(?=[\s/>])
        (?:\s*/>|.*?(?:</(?P=unseen)(?=[\s/>])[^>]*+>?|\Z))
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# Start tag -> (tags it implicitly closes, scope boundary tags). An element is not closed while a
# scope boundary is open inside it.
_IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}


class HtmlTree:
    """The nodes of a page in document order. Node 0 is the body, even if the page omits that tag.

    Node ``n`` has tag ``tags[n]`` and parent ``parents[n]``; its subtree ends at ``ends[n]``
    (exclusive). ``values[n]`` is the decoded text of a ``TEXT_NODE``, or an element's raw
    attributes. Scripts, styles, the title and comments are dropped. Unmatched end tags are ignored,
    and unclosed elements end with their parent.
    """

    def __init__(self, html: str) -> None:
        self.tags = ["body"]
        self.values = [""]
        self.parents = [0]
        self.ends = [1]
        self._path = [0]
        self._open: dict[str, list[int]] = defaultdict(list)
        pos = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > pos:
                self._add(TEXT_NODE, _decode_entities(html[pos : match.start()]))
            pos = match.end()
            tag = (match["tag"] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if match["closing"] and tag != "br":
                self._close(
                    self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
                )
            else:
                self._start(tag, match["attributes"])
        self._add(TEXT_NODE, _decode_entities(html[pos:]))
        for node in self._path:
            self.ends[node] = len(self.tags)

    def attributes(self, node: int) -> dict[str, str]:
        matches = _ATTRIBUTE_PATTERN.findall(self.values[node])
        return {name.lower(): "".join(value) for name, *value in matches}

    def children(self, node: int) -> list[int]:
        child_nodes, child = [], node + 1
        while child < self.ends[node]:
            child_nodes.append(child)
            child = self.ends[child]
        return child_nodes

    def path(self, node: int) -> list[int]:
        """Return the node and its ancestors, up to the body."""
        nodes = [node]
        while nodes[-1]:
            nodes.append(self.parents[nodes[-1]])
        return nodes

    def _add(self, tag: str, value: str) -> int:
        self.tags.append(tag)
        self.values.append(value)
        self.parents.append(self._path[-1])
        self.ends.append(len(self.tags))
        return len(self.tags) - 1

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            self._close(self._innermost(("p",)))
        if tag in _IMPLIED_END_TAGS:
            node_to_close, scope_boundary = map(self._innermost, _IMPLIED_END_TAGS[tag])
            self._close(node_to_close if node_to_close > scope_boundary else 0)
        node = self._add(tag, attributes)
        if tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
            self._path.append(node)
            self._open[tag].append(node)

    def _innermost(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        """Return the innermost open element with one of ``tags``, or the body if there is none."""
        return max([self._open[tag][-1] for tag in tags if self._open[tag]], default=0)

    def _close(self, node: int) -> None:
        while node and self._path[-1] >= node:
            closed = self._path.pop()
            self._open[self.tags[closed]].pop()
            self.ends[closed] = len(self.tags)


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric reference with thousands of digits exceeds Python's int conversion limit.
        # No such number is a valid code point, so substitute the replacement character.
        return unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))
