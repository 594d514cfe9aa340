"""Parse HTML into text blocks and score their containers to find the main content."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import filterfalse

# Tags grouped by their role in text extraction.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_MENU_TAGS = frozenset("div ol section table td ul".split())
_LANDMARK_TAGS = frozenset("article h1 main".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role that indicate boilerplate, user comments or article content.
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr
    header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo recommended related search share sharing side sidebar signup skip social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_COMMENT_NAMES = frozenset(
    "comment comments discussion disqus replies reply respond".split()
)
_ARTICLE_NAMES = frozenset("article body content entry main post story text".split())

_LANDMARK_BONUS = {"article": 3.0, "main": 2.0}
_NAME_BONUS = 1.4
_TITLE_BONUS = 3.0
# Text's contribution to a score is multiplied by this factor for each intervening container.
_SCORE_DECAY = 0.5
# Maximum number of containers in a path, counted from the innermost.
_MAX_PATH_DEPTH = 12

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(iframe|noscript|script|style|textarea|title)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
    | <(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)>?
    | <[!?/][^>]*>?
    | ([^<]+|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# State classes such as "has-sidebar" or "comments-open" do not describe the element's role.
_STATE_CLASS_PATTERN = re.compile(
    r"^(category|has|no|tag|with)-|-(closed|enabled|open)$"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class _Element:
    """An HTML element that spans the page's text fragments in the range `[first, end)`."""

    def __init__(
        self, tag: str, attributes: str, parent: _Element | None, first: int
    ) -> None:
        self.tag = tag
        self.parent = parent
        self.first = first
        self.end = None
        self.step = tag
        self.names = frozenset()
        self.is_hidden = False
        self.path = ""
        if attributes:
            attrs = {
                name.lower(): "".join(v)
                for name, *v in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            classes = list(
                filterfalse(_STATE_CLASS_PATTERN.search, attrs.get("class", "").split())
            )
            # Ignore heading ids, which are generated from the heading text.
            element_id = "" if tag in _HEADING_TAGS else attrs.get("id", "")
            identifiers = " ".join([*classes, element_id, attrs.get("role", "")])
            self.names = frozenset(
                map(str.lower, _NAME_WORD_PATTERN.findall(identifiers))
            )
            self.step = ".".join([tag, *sorted(classes or element_id.split())])
            self.is_hidden = "hidden" in attrs or bool(
                _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
            )
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.is_link = tag == "a" or (parent is not None and parent.is_link)
        self.landmarks = {tag} & _LANDMARK_TAGS
        self.in_article = self.is_furniture = self.has_title = False
        self.links = int(tag == "a")
        self.size = 0
        self.link_size = 0
        self.clean = 0
        self.near = 0

    def is_apart(self, page_size: int) -> bool:
        """Return whether the element is boilerplate, based on its tag, attributes and link density."""
        if "main" in self.landmarks:
            return False
        if (
            self.tag in _BOILERPLATE_TAGS
            or self.is_hidden
            or self.names & _COMMENT_NAMES
        ):
            return True
        if self.tag in _MENU_TAGS and self.links > 1 and not self.landmarks:
            # A menu's non-link text is limited to separators or a short label.
            if self.size - self.link_size <= min(
                4 * self.links, 0.5 * self.link_size, 60
            ):
                return True
        boilerplate_names = self.names & _BOILERPLATE_NAMES
        if "h1" in self.landmarks:
            is_article_header = self.in_article and boilerplate_names <= {"header"}
            wraps_article = "article" in self.landmarks or self.size > 0.75 * page_size
            if is_article_header or wraps_article:
                return False
        return self.tag in ("form", "header") or bool(boilerplate_names)

    def score(self) -> float:
        """Return the depth-weighted content length, scaled by purity and tag, name and title bonuses."""
        bonus = _LANDMARK_BONUS.get(
            self.tag, _NAME_BONUS if self.names & _ARTICLE_NAMES else 1.0
        )
        purity = (self.clean / self.size) ** 0.25
        return self.near * purity * bonus * (_TITLE_BONUS if self.has_title else 1.0)

    def goes_with(self, best: _Element) -> bool:
        """Return whether this is `best`, or a sibling with the same path step that continues it."""
        is_mergeable = self.tag == "section" or (
            self.tag != "article" and self.step != self.tag
        )
        return self is best or (
            is_mergeable and (self.parent, self.step) == (best.parent, best.step)
        )


class Page:
    """A parsed HTML page. `best_at` maps each path with content to its highest-scoring container.

    A path lists the tags and classes of the containers from the body down. Each container has an
    exact path and a wildcard path, in which every token with a digit is replaced by "#". Pages with
    the same template thus share paths even if their classes are numbered. Malformed HTML never raises.
    """

    def __init__(self, html: str) -> None:
        self._elements = [_Element("body", "", None, 0)]
        # Text fragments paired with their enclosing element; None marks a block boundary.
        self._pieces: list[tuple[str, _Element] | None] = []
        self._parse(html)
        self._mark_furniture()
        self._containers = self._measure_containers()
        # Break score ties in favor of the innermost container.
        self._ranked = sorted(
            self._containers, key=lambda c: (-c.score(), -len(c.path))
        )
        self.best_at = {
            path: c
            for c in reversed(self._ranked)
            for path in _get_path_variants(c.path)
        }

    def best_paths(self) -> list[str]:
        """Return the paths of the highest-scoring container, or an empty list if there is no text."""
        return _get_path_variants(self._ranked[0].path) if self._ranked else []

    def text_at(self, path: str) -> str:
        """Return the non-boilerplate text of the best container at `path`, one block per line."""
        blocks = [[]]
        for container in self._containers:
            if container.goes_with(self.best_at[path]):
                for fragment in [*self._pieces[container.first : container.end], None]:
                    if fragment is None:
                        blocks.append([])
                    elif not fragment[1].is_furniture:
                        blocks[-1].append(fragment[0])
        return "\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )

    def _parse(self, html: str) -> None:
        current, open_tags, fragments = self._elements[0], Counter(), self._pieces

        def close_element(tag: str) -> _Element:
            element = current
            while True:
                element.end = len(fragments)
                open_tags[element.tag] -= 1
                if element.tag == tag:
                    return element.parent
                element = element.parent

        for _, slash, tag, attributes, text in _MARKUP_PATTERN.findall(
            html.lstrip("\N{BYTE ORDER MARK}")
        ):
            if text:
                fragments.append((_decode_entities(text), current))
                continue
            tag = tag.lower()
            if tag in _BLOCK_TAGS:
                fragments.append(None)
            if not tag or tag in _VOID_TAGS or tag in ("html", "head", "body"):
                continue
            if slash:
                if open_tags[tag] and _can_close(current, tag):
                    current = close_element(tag)
                continue
            if tag in _BLOCK_TAGS and (
                current.block.tag == "p" or current.block.tag in _HEADING_TAGS
            ):
                current = close_element(current.block.tag)
            for end_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if end_tag in (current.tag, current.block.tag):
                    current = close_element(end_tag)
            if tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/"):
                current = _Element(tag, attributes, current, len(fragments))
                self._elements.append(current)
                open_tags[tag] += 1
        close_element("body")

    def _mark_furniture(self) -> None:
        """Flag boilerplate elements and all their descendants."""
        body, *descendants = self._elements
        for text, element in filter(None, self._pieces):
            element.size += len(text.strip())
            element.link_size = element.size * element.is_link
        for element in reversed(descendants):
            parent = element.parent
            parent.size += element.size
            parent.links += element.links
            parent.link_size += element.link_size
            parent.landmarks |= element.landmarks
        for element in descendants:
            parent = element.parent
            parent_is_article = parent.tag in _LANDMARK_BONUS or bool(
                parent.names & _ARTICLE_NAMES
            )
            element.in_article = parent.in_article or parent_is_article
            element.is_furniture = parent.is_furniture or element.is_apart(body.size)

    def _measure_containers(self) -> list[_Element]:
        """Compute content lengths and paths, and return the containers with content in page order."""
        body, *descendants = self._elements
        for text, element in filter(None, self._pieces):
            if not element.is_furniture:
                element.clean += len(text.strip()) * (0.1 if element.is_link else 1.0)
                element.near = element.clean
        for element in reversed(descendants):
            if element.clean:
                parent = element.parent
                parent.clean += element.clean
                parent.near += element.near * (
                    _SCORE_DECAY if element.tag in _CONTAINER_TAGS else 1
                )
                parent.has_title |= element.has_title or element.tag == "h1"
        body.path, containers = "body", [body] if body.clean else []
        for element in descendants:
            element.path = element.parent.path
            if element.clean and element.tag in _CONTAINER_TAGS:
                element.path = " ".join(
                    [*element.path.split(), element.step][-_MAX_PATH_DEPTH:]
                )
                containers.append(element)
        return containers


def _get_path_variants(path: str) -> list[str]:
    wildcard_path = re.sub(
        r"[^\W_]+", lambda match: match[0] if match[0].isalpha() else "#", path
    )
    return [path] if wildcard_path == path else [path, wildcard_path]


def _can_close(element: _Element, tag: str) -> bool:
    """Return whether an end tag is valid. Inline end tags must match within the current container."""
    if tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS:
        return True
    for _ in range(_MAX_PATH_DEPTH):
        if element.tag == tag:
            return True
        if element.tag in _CONTAINER_TAGS or element.parent is None:
            break
        element = element.parent
    return False


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Python cannot parse integers with thousands of digits, which are invalid code points anyway.
    return unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))
