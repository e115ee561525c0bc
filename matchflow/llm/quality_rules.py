"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from matchflow.functions.columns import quoted
from matchflow.llm.words import WORD_PATTERN, tokenise_column

SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW_WORDS = 8

# The commonest function words of each supported language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from have not or",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como",
    "fr": "de la le et les des en un du une que est pour qui dans par au sur pas avec ne se",
}


@dataclass(frozen=True)
class QualityRule:
    """A text passes if `measure`, divided by `per` if given, lies within the bounds, which are inclusive.

    Texts of fewer than `from_words` words are too short to judge, and pass; so does a ratio to zero.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def is_broken(self, measures: Column) -> Column:
        value = (
            try_divide(measures[self.measure], measures[self.per])
            if self.per
            else measures[self.measure]
        )
        outside = (value < lit(self.least)) | (value > lit(self.most))
        return coalesce(outside & (measures["n_words"] >= self.from_words), lit(False))


BASE_RULES = (
    QualityRule("too_short", "n_words", least=20),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", most=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", least=2.5, most=12),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.25),
    QualityRule("capitals", "n_capitals", per="word_chars", most=0.5),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", least=0.02, from_words=50
    ),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("short_lines", "n_words", per="n_lines", least=3, from_words=50),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Iterable[str] | None = None,
) -> DataFrame:
    """Add the measures of each `text`, the names of its `broken_rules`, and whether it is `kept`.

    | Measure          | Counts                                                              |
    |------------------|---------------------------------------------------------------------|
    | `n_words`        | words                                                               |
    | `word_chars`     | code points in words                                                |
    | `n_symbols`      | characters among `SYMBOLS`                                          |
    | `n_capitals`     | upper-case letters                                                  |
    | `n_stop_words`   | words among `stop_words`, in any case and between any punctuation   |
    | `n_lines`        | lines with a word                                                   |
    | `n_dup_lines`    | such lines that equal an earlier one                                |
    | `n_repeat_words` | words in eight-word windows that the text holds twice or more       |

    Each row is judged alone, so there is no shuffle, and repeated rows get the same verdict. A null text
    counts as empty: its measures are zero, and the default rules find it too short. A very long text is measured
    whole, for which its task holds all its words at once.
    """
    stop_words = (
        " ".join(STOP_WORDS.values()).split() if stop_words is None else stop_words
    )
    text = coalesce(col("text"), lit(""))

    def judge(measures: Column) -> Column:
        names = array(*(when(rule.is_broken(measures), rule.name) for rule in rules))
        broken = array_compact(names.cast("array<string>"))
        return measures.withField("broken_rules", broken).withField(
            "kept", size(broken) == 0
        )

    verdict = transform(
        array(
            _let(
                tokenise_column(text),
                lambda words: _compute_text_metrics(text, words, stop_words),
            )
        ),
        judge,
    )
    added = docs.select(inline(verdict)).columns
    return docs.select(
        *(quoted(name) for name in docs.columns if name.lower() not in added),
        inline(verdict),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once. Catalyst would copy a named column into each lambda, to run once per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def _compute_text_metrics(
    text: Column, words: Column, stop_words: Iterable[str]
) -> Column:
    bare_words = split(lower(text), r"[\s.,;:!?]+")
    wanted = sorted({word.lower() for word in stop_words})
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def with_lines(lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(f"[{re.escape(SYMBOLS)}]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(F.filter(bare_words, lambda word: word.isin(wanted))),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _let(lines, with_lines)


def _count_repeated_words(words: Column) -> Column:
    """Windows are compared by 64-bit hashes. Only a text that has a hash twice needs them sorted."""

    def doubled(runs: Column, length: int) -> Column:
        return zip_with(
            runs,
            F.slice(runs, length + 1, size(runs)),
            lambda run, after: xxhash64(run, after),
        )

    def with_equal_neighbour(windows: Column) -> Column:
        def is_repeated(window: Column, place: Column) -> Column:
            before, after = (get(windows, place + step)["hash"] for step in (-1, 1))
            return (window["hash"] == before) | (window["hash"] == after)

        return sort_array(F.filter(windows, is_repeated)["start"])

    def covered_words(repeats: Column) -> Column:
        gains = transform(
            repeats,
            lambda start, n: F.least(
                start - get(repeats, n - 1), lit(_REPEAT_WINDOW_WORDS)
            ),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    def count(hashes: Column) -> Column:
        windows = transform(
            hashes,
            lambda hashed, start: struct(hashed.alias("hash"), start.alias("start")),
        )
        repeats = _let(sort_array(windows), with_equal_neighbour)
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            _let(repeats, covered_words)
        )

    eights = _let(
        _let(doubled(words, 1), lambda twos: doubled(twos, 2)),
        lambda fours: doubled(fours, 4),
    )
    return _let(
        F.slice(eights, 1, greatest(size(words) - _REPEAT_WINDOW_WORDS + 1, lit(0))),
        count,
    )
