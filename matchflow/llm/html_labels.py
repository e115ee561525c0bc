"""Weight an element's text by how strongly its tag, role, class and id indicate boilerplate."""

from __future__ import annotations

import re
from collections.abc import Mapping

DECLARED = 0.001
NAMED = 0.02
DOUBTFUL = 0.3
PLAIN = 1.0

# Tags and ARIA roles that explicitly mark boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside header footer menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu dialog alertdialog".split()
)
_FORM_TAGS = frozenset({"form", "fieldset"})
# Class and id words that indicate boilerplate, followed by ambiguous ones that can also label article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo comment comments "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar masthead header footer copyright "
    "sidebar aside widget notice cookie cookies consent gdpr popup modal newsletter subscribe signup login".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "discussion reply replies respond related recommended share sharing social tags banner alert dialog search".split()
)
# Names with these prefixes or suffixes, such as `has-sidebar`, describe an element's state rather than its type.
_STATE_PREFIXES = frozenset("with has no layout tag category".split())
_STATE_SUFFIXES = frozenset("open closed enabled disabled".split())
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def split_identifier(name: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(name)]


def label_weight(tag: str, attributes: Mapping[str, str]) -> float:
    """Return the lowest weight among the element's labels, i.e. its strongest boilerplate signal."""
    if (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role", "").lower() in _BOILERPLATE_ROLES
    ):
        return DECLARED
    id_weight = _name_weight(attributes.get("id", ""))
    # Section and heading ids are often slugs of the title, such as `header-files`, so they are a weaker signal.
    if (
        tag in ("section", "h1", "h2", "h3", "h4")
        and len(split_identifier(attributes.get("id", ""))) > 1
    ):
        id_weight = max(id_weight, DOUBTFUL)
    names = [*attributes.get("class", "").split(), *[tag] * ("-" in tag)]
    return min(
        id_weight, NAMED if tag in _FORM_TAGS else PLAIN, *map(_name_weight, names)
    )


def _name_weight(name: str) -> float:
    words = split_identifier(name)
    if not words or words[0] in _STATE_PREFIXES or words[-1] in _STATE_SUFFIXES:
        return PLAIN
    if _BOILERPLATE_WORDS.intersection(words):
        return NAMED
    return DOUBTFUL if _AMBIGUOUS_WORDS.intersection(words) else PLAIN
