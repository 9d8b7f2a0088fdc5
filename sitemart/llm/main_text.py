"""Extract the main text of web pages by composite text density.

The metric follows Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011):
characters per tag, penalized by link density. The article is the subtree with the highest sum of
child densities. The minimum density on its path to the body is the threshold for including
neighbouring sections and removing link lists.

Density alone cannot distinguish a long notice or a user comment from an article, so anything the
markup identifies as boilerplate is excluded first. Pages are processed independently, with no
shuffle.
"""

import re

import numpy as np
from pyspark.sql import DataFrame

from sitemart.llm.frames import add_columns
from sitemart.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, TEXT_NODE, HtmlTree
from sitemart.llm.words import coverage_mask, offsets_from_sizes

# Tags, ARIA roles, and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb "
    "breadcrumbs comment comments consent cookie cookies copyright disclaimer disqus foot footer "
    "gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Class or id keywords that distinguish an article header from a site header.
_ARTICLE_WORDS = frozenset("article content entry post story".split())
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|hidden|id|role|style", re.IGNORECASE)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Headings that start a comment section.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"\d+ (?:comments?|repl(?:y|ies)|responses?)|comments \(\d+\)|reader comments"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)

_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset("blockquote dl ol p pre table ul".split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each row's ``html`` into ``text``, replacing any existing column.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null, empty or textless pages yield an empty string. Malformed
    markup of any size and depth is parsed in full. Ties between subtrees resolve to the first, and
    duplicate rows are processed independently.
    """

    def extract_batch(html_batch: list[bytes]) -> dict[str, list[str]]:
        return {
            "text": [
                extract_page_text(html.decode("utf-8-sig", "replace"))
                for html in html_batch
            ]
        }

    return add_columns(pages, extract_batch, "text string", "html")


def extract_page_text(html: str) -> str:
    """Extract the article text from a single page."""
    page = _PageStats(HtmlTree(html))
    content_root = page.densest()
    threshold = page.density[page.tree.path(content_root)].min()
    content_mask = page.within(page.sections(content_root, threshold)) & ~page.furniture
    link_lists = (
        page.has_tag(BLOCK_TAGS - {"p"}) & (page.links > 1) & (page.density < threshold)
    )
    link_lists &= 2 * page.link_characters > page.characters
    return page.render(content_mask & ~page.within(link_lists))


class _PageStats:
    """Per-node statistics for an HTML tree, stored as arrays."""

    def __init__(self, tree: HtmlTree) -> None:
        self.tree, self.ends = tree, np.array(tree.ends)
        self.is_text, anchors = self.has_tag({TEXT_NODE}), self.has_tag({"a"})
        self.headlines = self.has_tag({"h1"})
        text_chars = (
            np.array([len(value.strip()) for value in tree.values]) * self.is_text
        )
        link_chars = text_chars * self.within(anchors)
        self.landmarks, self.furniture = self._marked(text_chars - link_chars)
        is_content = ~self.furniture
        self.characters = self.total(text_chars * is_content)
        self.link_characters = self.total(link_chars * is_content)
        self.links = self.total(anchors & is_content)
        elements = ~self.is_text & is_content
        link_ratio = max(link_chars.sum(), 1) / max(text_chars.sum(), 1)
        self.density = self._composite_density(
            self.total(elements) - elements, link_ratio
        )

    def has_tag(self, tags: set[str] | frozenset[str]) -> np.ndarray:
        return np.array([tag in tags for tag in self.tree.tags])

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = offsets_from_sizes(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def within(self, roots: np.ndarray | list[int]) -> np.ndarray:
        """Return a mask covering the subtrees of ``roots``, given as a mask or as indices."""
        return coverage_mask(
            np.arange(len(self.ends))[roots], self.ends[roots], len(self.ends)
        )

    def densest(self) -> int:
        """Return the container of the node with the highest sum of child densities.

        The search is restricted to the innermost article landmark around the first headline, or
        else to all landmarks, unless their low density suggests they are only teasers. The parent
        of a headline with several sibling paragraphs restricts the search in the same way.
        """
        density_sums = np.bincount(
            self.tree.parents[1:], self.density[1:], len(self.ends)
        )
        in_landmark = self.within(self.landmarks & ~self.furniture)
        has_non_link_text = self.characters > self.link_characters
        headlines = np.flatnonzero(in_landmark & self.headlines & has_non_link_text)
        if len(headlines):
            enclosing_landmarks = [
                node for node in self.tree.path(headlines[0]) if self.landmarks[node]
            ]
            density_sums = density_sums * self.within(enclosing_landmarks[:1])
        elif titled_containers := self._titled_containers(
            self.headlines & has_non_link_text
        ):
            density_sums = density_sums * self.within(titled_containers)
        elif 4 * (density_sums * in_landmark).max() >= density_sums.max():
            density_sums = density_sums * in_landmark
        path = self.tree.path(int(density_sums.argmax()))
        articles = [node for node in path if self.tree.tags[node] == "article"]
        return (
            articles
            or [node for node in path if self.tree.tags[node] in _CONTAINER_TAGS]
        )[0]

    def sections(self, content_root: int, threshold: float) -> list[int]:
        """Return ``content_root`` plus matching sections, paragraphs and a headline up the tree."""
        tree, selected = self.tree, [content_root]
        is_paragraph = self.has_tag(_PARAGRAPH_TAGS)
        paragraph_counts = self.total(is_paragraph)
        headline_counts = self.total(self.headlines & ~self.furniture)
        for node in tree.path(content_root)[:-1]:
            if self.landmarks[node]:
                break
            parent, tag, attributes = (
                tree.parents[node],
                tree.tags[node],
                tree.values[node],
            )
            siblings = [other for other in tree.children(parent) if other != node]
            dense_siblings = [
                other for other in siblings if self.density[other] >= threshold
            ]
            matching_siblings = [
                n
                for n in dense_siblings
                if (tree.tags[n], tree.values[n]) == (tag, attributes)
            ]
            if attributes or tag == "section":
                selected += matching_siblings
            elif parent:
                selected += [
                    other for other in matching_siblings if paragraph_counts[other]
                ]
            if parent and is_paragraph[dense_siblings].any():
                selected += [other for other in siblings if is_paragraph[other]]
            if headline_counts[parent] and not headline_counts[node]:
                preceding_headlines = parent + np.flatnonzero(
                    self.headlines[parent:node]
                )
                selected += [
                    other
                    for other in preceding_headlines[-1:]
                    if parent or not tree.parents[other]
                ]
        return selected

    def render(self, mask: np.ndarray) -> str:
        """Render the text nodes selected by ``mask``, one line per block."""
        blocks = np.flatnonzero(self.has_tag(BLOCK_TAGS))
        line_ids = np.bincount(np.concatenate([blocks, self.ends[blocks]])).cumsum()
        lines: dict[int, list[str]] = {}
        for node in np.flatnonzero(mask & self.is_text).tolist():
            lines.setdefault(line_ids[node], []).append(self.tree.values[node])
        normalized_lines = (
            " ".join("".join(parts).split()) for parts in lines.values()
        )
        return "\n".join(filter(None, normalized_lines))

    def _titled_containers(self, headlines: np.ndarray) -> list[int]:
        parents = np.array(self.tree.parents)
        text_paragraphs = self.has_tag({"p"}) & (self.characters > self.link_characters)
        paragraph_counts = np.bincount(parents[text_paragraphs], minlength=len(parents))
        return [
            parent
            for parent in parents[headlines].tolist()
            if paragraph_counts[parent] > 2
        ]

    def _composite_density(
        self, tag_counts: np.ndarray, link_ratio: float
    ) -> np.ndarray:
        chars = self.characters
        link_chars = self.link_characters
        tag_counts = np.maximum(tag_counts, 1)
        link_weight = chars / np.maximum(chars - link_chars, 1) * link_chars
        log_base = np.log(link_weight + link_ratio * chars + np.e)
        inverse_link_density = (
            chars / np.maximum(link_chars, 1) * tag_counts / np.maximum(self.links, 1)
        )
        return (
            chars
            / tag_counts
            * np.log(np.maximum(inverse_link_density, 1))
            / np.maximum(np.log(log_base), 1e-12)
        )

    def _marked(self, non_link_chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the article landmarks and of all nodes in boilerplate subtrees.

        An article nested in the main article is treated as a comment. An element containing the
        headline and most of the non-link text, such as a form wrapping the whole page, is not
        boilerplate regardless of its tag or class.
        """
        landmarks = self.has_tag({"article", "main"})
        headers = self.has_tag({"header"})
        boilerplate = self.has_tag(_BOILERPLATE_TAGS)
        for node in np.flatnonzero(~self.is_text).tolist():
            if _RELEVANT_ATTRIBUTE_PATTERN.search(self.tree.values[node]):
                attributes = self.tree.attributes(node)
                class_and_id = _MODIFIER_CLASS_PATTERN.sub(
                    "", f"{attributes.get('class')} {attributes.get('id')}"
                )
                words = {
                    word.lower() for word in _NAME_WORD_PATTERN.findall(class_and_id)
                }
                landmarks[node] |= attributes.get("role") in ("main", "article")
                headers[node] |= "header" in words and words.isdisjoint(_ARTICLE_WORDS)
                boilerplate[node] |= _is_boilerplate(attributes, words)
        has_headline = self.total(self.headlines) > 0
        boilerplate |= headers & ~(
            self.within(landmarks) & (self.total(self.has_tag(HEADING_TAGS)) > 0)
        )
        articles = self.has_tag({"article"})
        boilerplate |= (
            articles & self.within(articles & has_headline)[self.tree.parents]
        )
        wraps_article = has_headline & (self.total(landmarks) > 0)
        has_most_text = (
            self.total(non_link_chars * ~self.within(self.headlines))
            > non_link_chars.sum() / 2
        )
        boilerplate[self._comment_sections()] = True
        boilerplate &= ~wraps_article & ~(has_headline & has_most_text)
        in_boilerplate = self.within(boilerplate)
        if (
            in_boilerplate[landmarks].all()
            and in_boilerplate[self.has_tag({"p"})].all()
        ):
            boilerplate[self._wrappers(landmarks, non_link_chars)] = False
            in_boilerplate = self.within(boilerplate)
        return landmarks, in_boilerplate

    def _comment_sections(self) -> list[int]:
        """Return the sections that begin with a heading such as "3 comments"."""
        tree, sections = self.tree, []
        for heading in np.flatnonzero(self.has_tag(HEADING_TAGS - {"h1"})).tolist():
            parent, title = tree.parents[heading], heading + 1
            if tree.tags[parent] not in ("div", "section") or heading - parent > 2:
                continue
            leading_text = "".join(
                tree.values[n] for n in range(parent, title) if self.is_text[n]
            )
            if not leading_text.strip() and tree.ends[heading] == title + 1:
                sections += (
                    [parent]
                    if _COMMENTS_HEADING_PATTERN.fullmatch(tree.values[title].strip())
                    else []
                )
        return sections

    def _wrappers(self, landmarks: np.ndarray, non_link_chars: np.ndarray) -> list[int]:
        """Return likely boilerplate false positives, for pages where no paragraph would remain.

        These are the containers (e.g. ``class="sidebar-right"``) around the longest article or
        multi-paragraph form.
        """
        page_forms = self.has_tag({"form"}) & (self.total(self.has_tag({"p"})) > 2)
        longest = int((self.total(non_link_chars) * (landmarks | page_forms)).argmax())
        return [
            node
            for node in self.tree.path(longest)
            if self.tree.tags[node] in _CONTAINER_TAGS
        ]


def _is_boilerplate(attributes: dict[str, str], words: set[str]) -> bool:
    return (
        not words.isdisjoint(_BOILERPLATE_WORDS)
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
