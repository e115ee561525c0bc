"""Parse HTML into text blocks, each assigned to its root-to-leaf path of block-level tags."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from matchflow.llm.html_labels import NAMED, PLAIN, label_weight, split_identifier

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags: TEXT_TAGS only structure text, while REGION_TAGS define a separate page region.
TEXT_TAGS = HEADING_TAGS | set(
    "p pre blockquote address hgroup ul ol li dl dt dd table caption thead tbody tfoot tr th td figure figcaption "
    "details summary".split()
)
REGION_TAGS = frozenset(
    "div section article main center nav aside header footer form fieldset menu dialog".split()
)
# The content of HIDDEN_TAGS is not visible page text. VOID_TAGS have no content.
HIDDEN_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object video audio button select textarea".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
_MAX_BYLINE_CHARS = 40
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class TagPath:
    """A group of elements with the same tag sequence from the root and the same class, id and role words.

    `weight` is their label weight. `signed` counts the elements that start with a byline, as user comments do.
    """

    tag: str
    names: frozenset[str]
    parent: TagPath | None = field(repr=False)
    weight: float = PLAIN
    elements: int = 0
    signed: int = 0


class TextBlock(NamedTuple):
    path: TagPath
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    """An entry on the stack of open elements.

    Its text is assigned to `path`. `first_block` is the index of its first block, or None if the path is inherited.
    """

    tag: str
    path: TagPath
    is_unseen: bool = False
    first_block: int | None = None


def parse_blocks(html: str) -> tuple[list[TagPath], list[TextBlock]]:
    """Return a page's tag paths (parents first) and text blocks (in document order). Accepts malformed HTML."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.close_from(1)
    parser.end_block()
    return list(parser.paths.values()), parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.paths: dict[tuple, TagPath] = {
            (): TagPath("body", frozenset(), None, elements=1)
        }
        self.blocks: list[TextBlock] = []
        self._open = [_OpenElement("", self.paths[()])]
        self._depths: dict[str, list[int]] = {}
        self._text: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            self._text.append(" " if tag in ("br", "hr") else "")
            return
        is_block = tag in TEXT_TAGS or tag in REGION_TAGS
        if is_block:
            self.end_block()
            self._close(self._innermost({"p"}))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            self._close(close_depth if close_depth > scope_depth else 0)

        attributes = {name: value or "" for name, value in attrs}
        weight, (_, path, is_hidden, _), first_block = (
            label_weight(tag, attributes),
            self._open[-1],
            None,
        )
        is_hidden |= (
            tag in HIDDEN_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        # Inline boilerplate also gets its own path so it is scored separately. The exception is inside <pre> and
        # <code>, where class names such as `comment` are syntax highlighting.
        if is_block or (
            weight <= NAMED and not is_hidden and not self._innermost({"pre", "code"})
        ):
            self.end_block()
            names = frozenset(
                split_identifier(
                    " ".join(
                        attributes.get(name, "") for name in ("class", "id", "role")
                    )
                )
            )
            # Give each <article> a unique path, otherwise teasers would share the main article's path.
            article_id = len(self.paths) if tag == "article" else 0
            path = self.paths.setdefault(
                (path, tag, names, article_id), TagPath(tag, names, path, weight)
            )
            path.elements += 1
            first_block = len(self.blocks)
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(_OpenElement(tag, path, is_hidden, first_block))

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br"):
            self.end_block()
        self._close(self._innermost({tag}))

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._text.append(data)
            self._link_chars += (
                len(" ".join(data.split())) if self._depths.get("a") else 0
            )

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip `<![...>` as a comment, as browsers do. The standard library parser would raise an error."""
        return self.parse_bogus_comment(start)

    def end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.blocks.append(TextBlock(self._open[-1].path, text, self._link_chars))
        self._text, self._link_chars = [], 0

    def _innermost(self, tags: set[str]) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close(self, depth: int) -> None:
        """Close the element at `depth` and its descendants. Closing an inline element leaves nested blocks open."""
        if not depth:
            return
        element = self._open[depth]
        if (
            element.first_block is None
            and element.path is not self._open[-1].path
            and not element.is_unseen
        ):
            self._open[depth] = element._replace(tag="")
            self._depths[element.tag].pop()
        else:
            self.close_from(depth)

    def close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, path, _, first_block = self._open[-1]
            if first_block is not None:
                self.end_block()
                path.signed += first_block + 1 < len(self.blocks) and _is_byline(
                    self.blocks[first_block]
                )
                if first_block + 1 == len(self.blocks) and self.blocks[-1].path is path:
                    self._set_loose_text_apart(path)
            if tag:
                self._depths[tag].pop()
            self._open.pop()

    def _set_loose_text_apart(self, path: TagPath) -> None:
        """Move an unlabelled, text-only <div> to a separate path, since only structure distinguishes such divs."""
        if path.tag == "div" and not path.names:
            text_path = self.paths.setdefault(
                (path,), TagPath(path.tag, path.names, path.parent)
            )
            path.elements, text_path.elements = (
                path.elements - 1,
                text_path.elements + 1,
            )
            self.blocks[-1] = self.blocks[-1]._replace(path=text_path)


def _is_byline(block: TextBlock) -> bool:
    is_plain_text = block.path.tag == "p" or block.path.tag not in TEXT_TAGS
    return (
        is_plain_text
        and len(block.text) <= _MAX_BYLINE_CHARS
        and block.text[-1] not in ".!?"
    )
