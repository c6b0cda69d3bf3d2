"""Parse a web page into elements and text blocks, tolerating malformed HTML.

The parser uses no recursion or backtracking, so it runs in linear time at any nesting depth.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby

# Tag names grouped by their role in the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | set(
        "address aside blockquote br caption dd details dialog dl dt fieldset".split()
    )
    | set(
        "figcaption figure footer header hgroup hr li menu nav ol p pre summary".split()
    )
    | set("table tbody tfoot th thead tr ul".split())
)
# For elements with optional end tags: start tag -> (tags it implicitly closes, scope boundaries).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "a": ({"a"}, set()),
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb"
    " breadcrumbs comment commentlist comments consent cookie cookies copyright disqus foot footer"
    " gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo"
    " related replies reply respond share sharing sidebar signup social sponsor sponsored"
    " subscribe toolbar topbar widget".split()
)
# Class/id keywords that indicate the article, and modifiers that void a name (e.g. "has-sidebar").
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python rejects integers with thousands of digits, and no valid character reference is that long.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,}")


@dataclass(frozen=True, slots=True)
class TagFeatures:
    """Features of a start tag. ``step`` is the tag plus its first class or id, without digits."""

    step: str
    is_furniture: bool = False
    looks_like_furniture: bool = False
    is_header: bool = False
    is_article: bool = False
    looks_like_article: bool = False

    @classmethod
    def of(cls, tag: str, raw_attrs: str) -> TagFeatures:
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        names = [*attrs.get("class", "").split(), *attrs.get("id", "").split()]
        word_sets = (
            {word.lower() for word in _WORD_PATTERN.findall(name)} for name in names
        )
        words = set().union(
            *(word_set for word_set in word_sets if not word_set & _MODIFIER_WORDS)
        )
        role = attrs.get("role", "").lower()
        is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        return cls(
            step=re.sub(r"\d+", "", ".".join([tag, *names[:1]])) if names else tag,
            is_furniture=(
                tag in _BOILERPLATE_TAGS
                or role in _BOILERPLATE_ROLES
                or is_hidden
                or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
            ),
            looks_like_furniture=tag == "form" or bool(words & _BOILERPLATE_WORDS),
            is_header=tag == "header" or "header" in words,
            is_article=tag == "article" or attrs.get("itemprop") == "articleBody",
            looks_like_article="main" in (tag, role) or bool(words & _ARTICLE_WORDS),
        )


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element. ``path`` is a checksum of its path from the root; counts include descendants."""

    tag: str
    traits: TagFeatures
    parent: Element | None = field(repr=False)
    path: int
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0
    has_title: bool = False
    is_dropped: bool = False

    @property
    def is_container(self) -> bool:
        return self.tag in _CONTAINER_TAGS and not self.is_dropped

    def readable_path(self) -> str:
        steps, element = [], self
        while element:
            steps.append(element.traits.step)
            element = element.parent
        return ">".join(reversed(steps))


class Page:
    """A parsed HTML page.

    ``elements`` lists the elements in document order, starting with the body. ``pieces`` lists the
    text nodes as (block id, element, text) tuples. ``features_cache`` is shared by the pages of a
    batch, since pages from the same host repeat the same tags.
    """

    def __init__(
        self, html: str, features_cache: dict[tuple[str, str], TagFeatures]
    ) -> None:
        self.elements = [Element("body", TagFeatures("body"), None, 0)]
        self.pieces: list[tuple[int, Element, str]] = []
        self._open, self._depths = [self.elements[0]], {}
        tokens, block_id = _MARKUP_PATTERN.split(html), 0
        for index in range(0, len(tokens), 5):
            if text := tokens[index]:
                self.pieces.append((block_id, self._open[-1], text))
                self._open[-1].n_chars += len(text.strip())
            if index + 1 == len(tokens) or not tokens[index + 3]:
                continue
            tag = tokens[index + 3].lower()
            raw_attrs = tokens[index + 4]
            block_id += tag in _BLOCK_TAGS
            if tokens[index + 2]:
                self._close(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,))
            elif tag not in ("html", "head", "body", "br"):
                if (features := features_cache.get((tag, raw_attrs))) is None:
                    features = features_cache[tag, raw_attrs] = TagFeatures.of(
                        tag, raw_attrs
                    )
                self._start(
                    tag,
                    features,
                    tag in _VOID_TAGS or tag == "svg" and raw_attrs.endswith("/"),
                )
        self._drop_furniture()

    def text_within(self, containers: list[Element]) -> str:
        """Return the text blocks inside ``containers``, decoded and trimmed, one per line."""
        included = set(containers)
        for element in self.elements:
            if element.parent in included and not element.is_dropped:
                included.add(element)
        text_nodes = (node for node in self.pieces if node[1] in included)
        blocks = (
            " ".join("".join(_decode_entities(node[2]) for node in block_nodes).split())
            for _, block_nodes in groupby(text_nodes, lambda node: node[0])
        )
        return "\n".join(filter(None, blocks))

    def _start(self, tag: str, features: TagFeatures, is_self_closing: bool) -> None:
        if tag in _BLOCK_TAGS:
            self._close(("p",))
        if tag in _IMPLICIT_CLOSE_RULES:
            tags_to_close, scope_tags = _IMPLICIT_CLOSE_RULES[tag]
            if self._depth(tags_to_close) > self._depth(scope_tags):
                self._close(tags_to_close)
        if not is_self_closing:
            parent = self._open[-1]
            # Exclude inline elements from the path so that an unclosed one cannot change it.
            step = f">{features.step}" if tag in _BLOCK_TAGS else ""
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(
                Element(tag, features, parent, zlib.crc32(step.encode(), parent.path))
            )
            self.elements.append(self._open[-1])

    def _depth(self, tags) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        max_depth = 0
        for tag in tags:
            if depths := self._depths.get(tag):
                max_depth = max(max_depth, depths[-1])
        return max_depth

    def _close(self, tags) -> None:
        if depth := self._depth(tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _drop_furniture(self) -> None:
        """Mark boilerplate elements as dropped.

        An element containing the title and most of the page's text is never dropped just because
        of its class name or because it is a form.
        """
        for element in reversed(self.elements[1:]):
            if element.tag == "a":
                element.n_link_chars, element.n_links = element.n_chars, 1
            element.has_title |= element.tag in ("h1", "main")
            parent = element.parent
            parent.n_chars += 0 if element.traits.is_furniture else element.n_chars
            parent.n_link_chars += (
                0 if element.traits.is_furniture else element.n_link_chars
            )
            parent.n_links += element.n_links
            parent.has_title |= element.has_title

        in_article = set()
        in_header = set()
        half_page_chars = self.elements[0].n_chars / 2
        for element in self.elements[1:]:
            parent, features = element.parent, element.traits
            is_main_content = element.has_title and element.n_chars > half_page_chars
            is_header = features.is_header and not is_main_content
            # Keep only the title from an article's header.
            is_title = element.has_title and parent in in_article
            is_link_dense = element.n_link_chars > 0.8 * element.n_chars
            is_menu = is_link_dense and (element.n_links >= 3 or element.tag == "div")
            element.is_dropped = (
                parent.is_dropped
                or features.is_furniture
                or (features.looks_like_furniture and not is_main_content)
                or ((is_header or parent in in_header) and not is_title)
                or (is_menu and element.tag != "p" and not element.has_title)
            )
            if (
                features.is_article
                or features.looks_like_article
                or parent in in_article
            ):
                in_article.add(element)
            if (is_header or parent in in_header) and element.tag not in _HEADING_TAGS:
                in_header.add(element)


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERSIZED_CHARREF_PATTERN.sub("&#0", text)) if "&" in text else text
    )
