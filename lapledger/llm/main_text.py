"""Extract article text from web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized by its link ratio. Its density sum is the
total density of its children. The subtree with the largest sum is selected as the article. The
minimum density on the path from that subtree to the body is the page's threshold: link lists below
it are removed, and other subtrees above it are added unless the first is already a complete article
with its headline. The search for the largest sum covers the whole body. An ``<article>`` or
``<main>`` is used only if it contains the selected subtree, and then limits how far it is expanded.

Density cannot distinguish a long reader comment or legal notice from an article, so elements marked
as boilerplate by their tag, role, class or id are treated as having no text.

Pages are processed map-side, without a shuffle. Edge cases: null, empty and textless pages return
empty text; malformed markup is parsed on a best-effort basis; rows are processed independently.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from lapledger.llm.markup import BLOCK_TAGS, HEADING_TAGS, Page
from lapledger.llm.tables import text_or_empty
from lapledger.llm.texts import make_text_udf

# Elements that can contain a whole article, unlike a paragraph, list or table inside one.
_CONTAINER_TAGS = frozenset("body article main section div td center form".split())
_PROSE_TAGS = HEADING_TAGS | {
    "p",
    "li",
    "dd",
    "dt",
    "td",
    "th",
    "tr",
    "pre",
    "blockquote",
}

# Tags, roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright disclaimer foot footer header masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Class names that describe a state or a topic, not the element's purpose.
_QUALIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# An additional subtree is included only if its density sum is at least this fraction of the maximum.
_MIN_CANDIDATE_RATIO = 0.3


def main_text(html: Column | str) -> Column:
    """Return the article's text blocks in document order, with whitespace collapsed and blank lines between blocks."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(page or "") for page in pages.to_pylist()],
            pa.string(),
        )

    return make_text_udf(lambda: extract_batch, "string")(html)


def extract_articles(pages_df: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the extracted article ``text``, overwriting any existing ``text`` column."""
    return pages_df.withColumn("text", main_text(text_or_empty("html"))).drop("html")


def composite_density(
    num_chars: int,
    num_tags: int,
    num_link_chars: int,
    num_links: int,
    page_link_ratio: float,
) -> float:
    """Return characters per tag, weighted by a log factor that penalizes links. Zero divisors are treated as 1."""
    if not num_chars:
        return 0.0
    num_tags = num_tags or 1
    log_base = math.log(
        num_chars / (num_chars - num_link_chars or 1) * num_link_chars
        + page_link_ratio * num_chars
        + math.e
    )
    return (
        num_chars
        / num_tags
        * math.log(num_chars / (num_link_chars or 1) * num_tags / (num_links or 1))
        / math.log(log_base)
    )


def extract_article_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = Page(html)
    densities = _TextDensities(page)
    is_content = densities.content()

    fragments: list[str | None] = [None] * len(page.pieces)
    for node, element in enumerate(page.elements):
        if is_content[node] and not (node and is_content[element.parent]):
            fragments[element.first : element.last] = page.pieces[
                element.first : element.last
            ]
        elif is_content[element.parent] and not is_content[node]:
            fragments[element.first : element.last] = [" "] * (
                element.last - element.first
            )

    blocks, block = [], []
    for fragment in [*fragments, None]:
        if fragment is not None:
            block.append(fragment)
        elif block:
            blocks.append(" ".join("".join(block).split()))
            block = []
    return "\n\n".join(filter(None, blocks))


class _TextDensities:
    """Composite text density and density sum for each node of a page, indexed by node id."""

    def __init__(self, page: Page):
        self._tags = [element.tag for element in page.elements]
        self._parents = [element.parent for element in page.elements]
        self._furniture = _furniture(page)
        num_nodes = len(self._tags)
        direct_char_counts = [
            0 if is_boilerplate else count
            for is_boilerplate, count in zip(self._furniture, page.own_chars)
        ]
        char_counts = direct_char_counts.copy()
        tag_counts = [0] * num_nodes
        link_char_counts = [0] * num_nodes
        link_counts = [0] * num_nodes
        for node in range(num_nodes - 1, 0, -1):
            parent = self._parents[node]
            is_link = (
                self._tags[node] == "a"
                and "href" in page.elements[node].attributes.lower()
            )
            if is_link:
                link_char_counts[node] = char_counts[node]
            char_counts[parent] += char_counts[node]
            tag_counts[parent] += tag_counts[node] + 1
            link_char_counts[parent] += link_char_counts[node]
            link_counts[parent] += link_counts[node] + is_link
        self._chars = char_counts
        self._link_chars = link_char_counts
        self._links = link_counts

        page_link_ratio = (link_char_counts[0] or 1) / (char_counts[0] or 1)
        self._density = [0.0] * num_nodes
        self._sums = [0.0] * num_nodes
        for node in range(num_nodes):
            if char_counts[node]:
                density = composite_density(
                    char_counts[node],
                    tag_counts[node],
                    link_char_counts[node],
                    link_counts[node],
                    page_link_ratio,
                )
                self._density[node] = density
                is_container = self._tags[node] in _CONTAINER_TAGS
                # The body contains everything, so its child containers are excluded from its density sum.
                if self._parents[node] or not is_container:
                    self._sums[self._parents[node]] += density
                if is_container:
                    # Treat a container's direct text as an additional child.
                    self._sums[node] += composite_density(
                        direct_char_counts[node], 1, 0, 0, page_link_ratio
                    )

    def content(self) -> list[bool]:
        """Return a mask of the nodes that belong to the article."""
        nodes = range(len(self._tags))
        densest = max(nodes, key=self._sums.__getitem__)
        headline = self._headline(densest)
        scope = self._declared_scope(densest, headline)
        scope_nodes = {scope}
        for node in nodes[scope + 1 :]:
            if self._chars[node] and self._parents[node] in scope_nodes:
                scope_nodes.add(node)

        threshold = min(self._density[node] for node in self._path(densest))
        article, *ancestors = self._path(self._whole_article(densest, scope, headline))
        selected = {article} | ({headline} & scope_nodes)
        if not self._is_whole_article(article, headline):
            candidates = (
                node
                for node in scope_nodes - set(ancestors)
                if self._density[node] >= threshold
            )
            selected.update(
                node
                for node in candidates
                if self._sums[node] >= _MIN_CANDIDATE_RATIO * self._sums[densest]
            )

        is_content = [False] * len(nodes)
        for node in nodes:
            in_selected_subtree = node in selected or is_content[self._parents[node]]
            is_content[node] = (
                in_selected_subtree
                and not self._furniture[node]
                and not self._is_link_list(node, threshold)
            )
        return is_content

    def _path(self, node: int) -> list[int]:
        """Return the path from ``node`` up to the body, inclusive."""
        path = [node]
        while path[-1]:
            path.append(self._parents[path[-1]])
        return path

    def _headline(self, densest: int) -> int | None:
        """Return the first non-empty ``h1``, skipping articles that are disjoint from the densest subtree."""
        ancestors = set(self._path(densest))
        subtree_nodes = {densest}
        other_article_nodes = set()
        for node in range(1, len(self._tags)):
            tag = self._tags[node]
            parent = self._parents[node]
            if parent in subtree_nodes:
                subtree_nodes.add(node)
            elif parent in other_article_nodes or (
                tag == "article" and node not in ancestors
            ):
                other_article_nodes.add(node)
            if tag == "h1" and self._chars[node] and node not in other_article_nodes:
                return node
        return None

    def _declared_scope(self, densest: int, headline: int | None) -> int:
        """Return the first to contain ``densest``: the headline's article, the only ``main``, the only article, the body."""
        ancestors = set(self._path(densest))
        for node in self._path(headline or 0):
            if self._tags[node] == "article" and node in ancestors:
                return node
        for tag in ("main", "article"):
            candidates = [
                node
                for node, node_tag in enumerate(self._tags)
                if node_tag == tag and self._chars[node]
            ]
            if len(candidates) == 1 and candidates[0] in ancestors:
                return candidates[0]
        return 0

    def _whole_article(self, densest: int, scope: int, headline: int | None) -> int:
        """Expand the densest subtree to its enclosing article, falling back to the nearest container."""
        containers = [
            node
            for node in self._path(densest)
            if node >= scope and self._tags[node] in _CONTAINER_TAGS
        ]
        return next(
            (node for node in containers if self._is_whole_article(node, headline)),
            containers[0],
        )

    def _is_whole_article(self, node: int, headline: int | None) -> bool:
        return node > 0 and (
            self._tags[node] == "article" or node == self._parents[headline or 0]
        )

    def _is_link_list(self, node: int, threshold: float) -> bool:
        return (
            self._links[node] > 1
            and self._density[node] < threshold
            and 2 * self._link_chars[node] > self._chars[node]
            and self._tags[node] in BLOCK_TAGS
            and self._tags[node] not in _PROSE_TAGS
        )


def _furniture(page: Page) -> list[bool]:
    """Return a mask of the nodes marked as boilerplate, including their descendants."""
    elements = page.elements
    char_counts = page.own_chars.copy()
    paragraph_counts = [0] * len(elements)
    has_headline = [False] * len(elements)
    has_main = [False] * len(elements)
    for node in range(len(elements) - 1, 0, -1):
        tag = elements[node].tag
        parent = elements[node].parent
        char_counts[parent] += char_counts[node]
        paragraph_counts[parent] += paragraph_counts[node] + (tag == "p")
        if tag == "h1" or has_headline[node]:
            has_headline[node] = has_headline[parent] = True
        if tag == "main" or has_main[node] or (tag == "article" and has_headline[node]):
            has_main[node] = has_main[parent] = True

    is_boilerplate = [False] * len(elements)
    in_article = [False] * len(elements)
    for node in range(1, len(elements)):
        tag = elements[node].tag
        attributes = elements[node].attributes
        parent = elements[node].parent
        in_article[node] = in_article[parent] or tag in ("article", "main")
        if is_boilerplate[parent]:
            is_boilerplate[node] = True
        elif (
            tag in _BOILERPLATE_TAGS
            or tag == "form"
            or (attributes and _has_boilerplate_marker(tag, attributes))
        ):
            # Avoid false positives: wrappers are often named after adjacent boilerplate, and titles are often in a header.
            is_wrapper = has_main[node] or (
                has_headline[node]
                and paragraph_counts[node]
                and tag not in _BOILERPLATE_TAGS
            )
            is_title = (
                has_headline[node]
                and in_article[node]
                and tag not in ("aside", "nav", "footer")
            )
            is_boilerplate[node] = not (
                is_title or (is_wrapper and 2 * char_counts[node] > char_counts[0])
            )
    return is_boilerplate


def _has_boilerplate_marker(tag: str, attributes: str) -> bool:
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    ):
        return True
    # Heading ids are usually derived from the heading text, and inline classes are used for syntax highlighting.
    if tag in HEADING_TAGS or tag not in BLOCK_TAGS:
        return False
    tokens = _NAME_WORD_PATTERN.findall(
        _QUALIFIER_PATTERN.sub("", f"{attrs.get('class', '')} {attrs.get('id', '')}")
    )
    return attrs.get(
        "role"
    ) in _BOILERPLATE_ROLES or not _BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, tokens)
    )
