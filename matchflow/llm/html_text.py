"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

An article's blocks share a tag path and have a lot of text and punctuation per page region. Menus have
little of either, and user comments spread theirs over many regions. Both ratios are aggregated per path,
smoothed over the paths of a region, and fused into one score. That score is then smoothed over descendant and
sibling paths, so that headings, lists and split article bodies are retained, and compared with a fraction of
the page's best score.

Labels such as `<nav>` or `class="ad"` are often misleading, so they only weight a score and are not hard filters.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from matchflow.llm.html_blocks import (
    HEADING_TAGS,
    REGION_TAGS,
    TagPath,
    TextBlock,
    parse_blocks,
)
from matchflow.llm.html_labels import DECLARED, DOUBTFUL, NAMED, PLAIN
from matchflow.llm.words import sanitise_utf8

_PUNCTUATION_PATTERN = re.compile(r"[.,;:!?。，、；：！？،؟।]")
# Score multiplier for regions inside an element explicitly marked as the article or main content.
_MARKED_WEIGHT = 3
# Minimum score for the best region that is marked as an article or has a headline. Equals about four sentences.
_MIN_ARTICLE_SCORE = 100
# Lower bound on a page's best score, so that a boilerplate-only page yields no text.
_MIN_BEST_SCORE = 2
# Minimum number of similar blocks or elements needed to detect a menu or comment thread.
_MIN_REPEATS = 3
_MOST_LINK_SHARE, _LONGEST_MENU_ITEM = 0.7, 25


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add the main `text` extracted from each page's full `html`, and its length in code points as `n_chars`.

    A path counts as content if it scores at least `threshold` times the best score. Character references are
    decoded, whitespace is collapsed, and blocks are joined with a single space. Rows are processed independently
    with no shuffle, so duplicate rows get the same text. Null, empty and boilerplate-only pages yield an empty
    string. Very long or deeply nested pages are parsed in full, in linear time and memory.
    """

    @arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            (html_to_main_text(page.as_py(), threshold) for page in html), pa.string()
        )

    return pages.withColumn("text", extract(sanitise_utf8("html"))).withColumn(
        "n_chars", length("text").cast("long")
    )


def html_to_main_text(html: str, threshold: float = 0.5) -> str:
    scored_blocks = score_blocks(html)
    min_score = threshold * max(
        [_MIN_BEST_SCORE, *(score for _, score in scored_blocks)]
    )
    return " ".join(text for text, score in scored_blocks if score >= min_score)


def score_blocks(html: str) -> list[tuple[str, float]]:
    """Return each block's text with the smoothed score of its tag path, in document order."""
    paths, blocks = parse_blocks(html)
    scores = _TagPathTree(paths, blocks).scores()
    return [(block.text, scores[block.path]) for block in blocks]


@dataclass
class _BlockStats:
    """Counts of blocks, non-link characters, link characters and punctuation marks."""

    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0

    def add(self, other: _BlockStats) -> None:
        self.blocks += other.blocks
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.marks += other.marks

    @property
    def density(self) -> float:
        return math.sqrt(self.chars * self.marks) / max(self.blocks, 1)


class _TagPathTree:
    """A page's tag paths and their block statistics. Each step is one top-down or bottom-up pass over the tree."""

    def __init__(self, paths: list[TagPath], blocks: list[TextBlock]) -> None:
        (self.root, *self.paths), self.blocks = paths, blocks
        self.own = {path: _BlockStats() for path in paths}
        for path, text, link_chars in blocks:
            self.own[path].add(
                _BlockStats(
                    1,
                    max(len(text) - link_chars, 0),
                    link_chars,
                    len(_PUNCTUATION_PATTERN.findall(text)),
                )
            )

        # Map each path to its region and to its innermost enclosing article or main element.
        self.region, self.article = {self.root: self.root}, {self.root: None}
        parents = {path.parent for path in self.paths}
        for path in self.paths:
            is_paragraph_like = (
                path not in parents and path.elements > 2 * path.parent.elements
            )
            is_region = path.tag in REGION_TAGS and not is_paragraph_like
            self.region[path] = path if is_region else self.region[path.parent]
            is_article = path.tag in ("article", "main") or path.names == {"main"}
            self.article[path] = path if is_article else self.article[path.parent]

        # `weight` is each path's own weight. `trust` is the cumulative product of weights from the root to the path.
        self.weight, self.trust = self._weights(), {self.root: PLAIN}
        for path in self.paths:
            self.trust[path] = self.trust[path.parent] * self.weight[path]

    def scores(self) -> dict[TagPath, float]:
        region_scores = self._fused_ratios()
        best_region = max(region_scores, key=region_scores.get)
        similarity = self._likeness(best_region)
        subtree_max = Counter(region_scores)
        for path in reversed(self.paths):
            subtree_max[path.parent] = max(subtree_max[path.parent], subtree_max[path])

        smoothed = {self.root: region_scores[self.root]}
        for path in self.paths:
            parent_factor = self.weight[path]
            # Relax the penalty for an ambiguous label if the paragraphs under it resemble the article's.
            if parent_factor == path.weight == DOUBTFUL:
                parent_factor = max(parent_factor, similarity[path])
            # Text directly under the root is weak evidence that the top-level regions are content.
            if path.parent is self.root and self.region[path] is path:
                parent_factor *= similarity[path]
            is_sibling = (
                path.parent is best_region.parent
                and path.tag == best_region.tag != "article"
            )
            sibling_score = (
                region_scores[best_region] * self.weight[path] * similarity[path]
                if is_sibling
                else 0
            )
            own_score = (
                subtree_max[path]
                if path.tag == "article"
                else region_scores.get(path, 0)
            )
            smoothed[path] = max(
                own_score, parent_factor * smoothed[path.parent], sibling_score
            )
        self._attach_headline(smoothed, region_scores[best_region], subtree_max)
        return smoothed

    def _fused_ratios(self) -> dict[TagPath, float]:
        """Score each region by the geometric mean of its weighted character and punctuation counts per element."""
        chars = Counter({self.root: 0})
        punctuation = Counter()
        region_tags = set()
        for path, stats in self.own.items():
            if stats.blocks:
                chars[self.region[path]] += self.trust[path] * stats.chars
                punctuation[self.region[path]] += self.trust[path] * stats.marks
                region_tags.add((self.region[path], path.tag))
        region_scores, article_candidates = {}, []
        for region in chars:
            region_scores[region] = (
                math.sqrt(chars[region] * (punctuation[region] + self.trust[region]))
                / region.elements
            )
            region_scores[region] *= _MARKED_WEIGHT if self.article[region] else 1
            if self.trust[region] == PLAIN and (
                self.article[region] or {(region, "h1"), (region, "p")} <= region_tags
            ):
                article_candidates.append(region)
        if best_candidate := max(
            article_candidates, key=region_scores.get, default=None
        ):
            region_scores[best_candidate] = max(
                region_scores[best_candidate], _MIN_ARTICLE_SCORE
            )
        return region_scores

    def _likeness(self, best_region: TagPath) -> dict[TagPath, float]:
        """Return the paragraph density under each path relative to half that of the best region, capped at 1."""
        paragraph_stats = {path: _BlockStats() for path in self.own}
        for path in reversed(self.paths):
            if path.tag == "p":
                paragraph_stats[path].add(self.own[path])
            if self.weight[path] == PLAIN:
                paragraph_stats[path.parent].add(paragraph_stats[path])
        reference_density = paragraph_stats[best_region].density or math.inf
        return {
            path: min(2 * stats.density / reference_density, 1)
            for path, stats in paragraph_stats.items()
        }

    def _attach_headline(
        self, scores: dict[TagPath, float], best_score: float, subtree_max: Counter
    ) -> None:
        """Boost, in place, the scores of a headline near the best region and of blocks in between, such as a lead."""
        headline_trust = 0.0
        for path, _, _ in self.blocks:
            container = self.article[path] or self.region[path]
            if (
                path.tag == "h1"
                and container is not self.root
                and subtree_max[container] == best_score
            ):
                headline_trust = self.trust[container]
            elif scores[path] == best_score:
                return
            if headline_trust:
                scores[path] = max(
                    scores[path], best_score * min(self.trust[path] / headline_trust, 1)
                )

    def _weights(self) -> dict[TagPath, float]:
        """Return each path's label weight, adjusted for its structure.

        Labels are ignored on a wrapper around the headline and most of the text, and on the article's own header.
        Menus and threads of comments with bylines are down-weighted even if they have no label.
        """
        subtree_chars = {path: stats.chars for path, stats in self.own.items()}
        headline_paths = {path for path in self.paths if path.tag in ("h1", "main")}
        for path in reversed(self.paths):
            subtree_chars[path.parent] += subtree_chars[path]
            if path in headline_paths:
                headline_paths.add(path.parent)

        weights = {}
        for path in self.paths:
            is_wrapper_candidate = path.weight > DECLARED and (
                path in headline_paths or path.tag in ("form", "article")
            )
            is_wrapper = (
                is_wrapper_candidate
                and 2 * subtree_chars[path] > subtree_chars[self.root]
            )
            is_article_header = (
                self.article[path]
                and path in headline_paths
                and "header" in {path.tag, *path.names}
            )
            is_title = path.tag in HEADING_TAGS and path.weight == DOUBTFUL
            weights[path] = (
                PLAIN if is_wrapper or is_article_header or is_title else path.weight
            )
            if self._is_menu(path):
                weights[path] *= NAMED
            if path.tag in REGION_TAGS and path.signed >= max(
                _MIN_REPEATS, 0.8 * path.elements
            ):
                weights[path] /= path.signed
        return weights

    def _is_menu(self, path: TagPath) -> bool:
        """Return whether a path is a menu, based on link density.

        Non-region paths must also have several blocks, whose links must be short if they are in a marked article.
        """
        stats = self.own[path]
        if path.tag in HEADING_TAGS or stats.link_chars <= _MOST_LINK_SHARE * (
            stats.chars + stats.link_chars
        ):
            return False
        passes_length_check = (
            not self.article[path]
            or stats.link_chars <= _LONGEST_MENU_ITEM * stats.blocks
        )
        return path.tag in REGION_TAGS or (
            stats.blocks >= _MIN_REPEATS and passes_length_check
        )
