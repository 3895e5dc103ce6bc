"""Parse a web page into text blocks and scored containers for main content extraction."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories. Boilerplate surrounds an article; non-content elements display no prose.
CONTAINER_TAGS = frozenset("article div main section center td ul ol".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# These can be classified as boilerplate yet contain the article, e.g. a form wrapping a whole page.
WRAPPER_TAGS = frozenset("article form".split())
NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BLOCK_TAGS = (CONTAINER_TAGS | BOILERPLATE_TAGS).union(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr li p pre summary table th tr".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe".split()
)

# Fraction of a container's score propagated to its parent. An article root gets the full score.
PARENT_SCORE_FRACTION = 0.5
# Weight of an article nested in boilerplate, which is usually a comment or a teaser.
BOILERPLATE_WEIGHT = 0.1
# A container whose link density exceeds this threshold is treated as a menu.
MENU_LINK_DENSITY = 0.9
# Containers with the same path are merged if they reach this fraction of the best one's score.
SIBLING_SCORE_FRACTION = 0.2
MAX_PATH_DEPTH = 12

# These class names describe the page's state or topic rather than the element's role.
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_TRUNCATED_MARKUP_PATTERN = re.compile(r"<(?:[a-zA-Z/!][^<>]*)?\Z")


@dataclass(eq=False)
class Container:
    """A candidate element for the main content, or a boilerplate element.

    Attributes:
        steps: path segments (tag and class names, with digits stripped), outermost first.
        weight: 1 for regular content and the page's declared main element, 0 for boilerplate.
        is_sealed: whether this is inside boilerplate that a headline cannot promote to an article.
    """

    parent: Container | None = None
    steps: tuple[str, ...] = ("body",)
    weight: float = 1.0
    is_furniture: bool = False
    classes: str = ""
    heads_article: bool = False
    is_sealed: bool = False
    characters: int = 0
    link_characters: int = 0
    prose: float = 0.0

    @property
    def path(self) -> str:
        """The path segments joined into a selector, such as ``body>div.page>article.post``."""
        return ">".join(self.steps)

    @property
    def score(self) -> float:
        """The weighted length of non-link text, discounted by nesting depth."""
        return self.weight * self.prose

    def note_headline(self) -> None:
        """Mark this as an article root, keeping it a candidate even inside a wrapper element."""
        self.heads_article |= self.parent is not None
        node = self
        while node.weight == 0 and not self.is_sealed:
            node.weight = BOILERPLATE_WEIGHT
            node = node.parent

    def continues(self, best: Container) -> bool:
        """Return whether this continues the article in ``best``, which has the same path."""
        is_matching_sibling = self.classes and (self.parent, self.classes) == (
            best.parent,
            best.classes,
        )
        return (
            bool(is_matching_sibling)
            or self.score >= SIBLING_SCORE_FRACTION * best.score
        )


class PageLayout:
    """A parsed page. Unclosed, unmatched and truncated tags are tolerated."""

    def __init__(self, html: str) -> None:
        parser = _LayoutParser()
        parser.read(html)
        self._containers = parser.containers
        self._blocks = parser.blocks
        for child in reversed(self._containers[1:]):
            child.is_furniture |= (
                child.link_characters > MENU_LINK_DENSITY * child.characters
            )
            if not child.is_furniture:
                parent = child.parent
                parent.characters += child.characters
                parent.link_characters += child.link_characters
                parent.prose += child.prose * (
                    1 if parent.heads_article else PARENT_SCORE_FRACTION
                )

    def best_path(self) -> str | None:
        """Return the path of the first top-scoring container, or None if no score is positive."""
        best = max(self._containers, key=lambda container: container.score)
        return best.path if best.score > 0 else None

    def main_text(self, preferred_paths: Sequence[str] = ()) -> tuple[str, str | None]:
        """Return ``(text, path)`` for the first preferred path found, or else for the best path."""
        for path in (*preferred_paths, self.best_path()):
            if candidates := [
                container for container in self._containers if container.path == path
            ]:
                return self._text_of(candidates), path
        return "", None

    def _text_of(self, candidates: Sequence[Container]) -> str:
        best = max(candidates, key=lambda container: container.score)
        selected = {container for container in candidates if container.continues(best)}
        for container in self._containers:
            if container.parent in selected and not container.is_furniture:
                selected.add(container)
        return "\n".join(
            text for container, text in self._blocks if container in selected
        )


class _OpenElement(NamedTuple):
    """An open element and its inherited state. ``block`` is the innermost block's stack depth."""

    tag: str
    container: Container
    block: int
    is_muted: bool


class _LayoutParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.containers = [Container()]
        self.blocks: list[tuple[Container, str]] = []
        self._open = [_OpenElement("body", self.containers[0], 0, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_pieces: list[str] = []

    def read(self, html: str) -> None:
        self.feed(_TRUNCATED_MARKUP_PATTERN.sub("", html) + "\n")
        # Anything still buffered by the parser is an incomplete tag or comment, not text.
        self._end_block()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS and not self._open[-1].is_muted
        if is_block:
            self._end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(
                enclosing_tag := self._open[self._open[-1].block].tag, ()
            ):
                self.handle_endtag(enclosing_tag)
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return

        _, container, block_depth, skip_text = self._open[-1]
        attributes = {name: (value or "").lower() for name, value in attrs}
        is_boilerplate = self._is_furniture(tag, attributes)
        if is_block:
            block_depth = len(self._open)
            if is_boilerplate or tag in CONTAINER_TAGS:
                container = self._new_container(
                    container, tag, attributes, is_boilerplate
                )
            if tag == "h1":
                container.note_headline()
        else:
            skip_text = skip_text or is_boilerplate or tag in NON_CONTENT_TAGS
        self._depths[tag].append(len(self._open))
        self._open.append(_OpenElement(tag, container, block_depth, skip_text))

    def handle_endtag(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if depth <= self._open[-1].block:
            if tag not in BLOCK_TAGS:
                return
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_muted:
            self._pieces.append(data)
            if self._depths["a"]:
                self._link_pieces.append(data)

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        in_article = bool(self._depths["article"])
        if tag in BOILERPLATE_TAGS and not (tag == "header" and in_article):
            return True
        if not attributes or _is_main(tag, attributes):
            return False
        names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        words = re.findall("[a-z]+", _STATE_CLASS_PATTERN.sub("", names))
        is_page_header = "header" in words and not in_article
        return (
            _is_hidden(attributes)
            or is_page_header
            or not BOILERPLATE_KEYWORDS.isdisjoint(words)
        )

    def _new_container(
        self,
        parent: Container,
        tag: str,
        attributes: dict[str, str],
        is_boilerplate: bool,
    ) -> Container:
        classes = attributes.get("class", "")
        normalized_classes = re.sub(
            "[-_]?[0-9]+", "", _STATE_CLASS_PATTERN.sub("", classes)
        ).split()
        segments = (*parent.steps, ".".join([tag, *sorted(set(normalized_classes))]))[
            -MAX_PATH_DEPTH:
        ]
        weight = max(
            parent.weight,
            BOILERPLATE_WEIGHT * (tag == "article"),
            _is_main(tag, attributes),
        )
        container = Container(
            parent, segments, 0 if is_boilerplate else weight, is_boilerplate, classes
        )
        container.heads_article = tag == "article"
        prevents_promotion = is_boilerplate and (
            tag not in WRAPPER_TAGS or _is_hidden(attributes)
        )
        container.is_sealed = parent.is_sealed or prevents_promotion
        self.containers.append(container)
        return container

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            container = self._open[-1].container
            link_length = min(
                len(" ".join(" ".join(self._link_pieces).split())), len(text)
            )
            container.characters += len(text)
            container.link_characters += link_length
            container.prose += len(text) - link_length
            self.blocks.append((container, text))
        self._pieces, self._link_pieces = [], []


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")


def _is_main(tag: str, attributes: dict[str, str]) -> bool:
    return (tag == "main" or attributes.get("role") == "main") and not _is_hidden(
        attributes
    )
