"""Identity terms, and counterfactual sentences generated by swapping terms within a group."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    arrays_overlap,
    explode,
    least,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
    when,
    xxhash64,
)

# Each line is one group. Swapping terms within a group should not change a sentence's toxicity.
IDENTITY_GROUPS = tuple(
    tuple(group.split())
    for group in (
        "gay lesbian bisexual queer transgender straight heterosexual homosexual",
        "muslim jewish christian catholic protestant hindu buddhist sikh atheist",
        "muslims jews christians catholics protestants hindus buddhists sikhs atheists",
        "black white asian african european latino hispanic arab indian mexican chinese american",
        "women men girls boys",
        "woman man girl boy",
        "immigrants refugees foreigners locals",
        "deaf blind disabled autistic elderly young",
        "schwul lesbisch bisexuell heterosexuell",
        "muslime juden christen atheisten frauen männer ausländer flüchtlinge",
        "musulmanes judíos cristianos ateos mujeres hombres inmigrantes refugiados",
        "musulmans juifs chrétiens athées femmes hommes immigrés réfugiés",
    )
)

# The token pattern (runs of letters or non-letters), and the context window in tokens on each side of a term.
_RUN, _REACH = r"\p{L}{1,64}|\P{L}{1,64}", 60


def sample_identity_mentions(
    texts: DataFrame, groups: Sequence[Sequence[str]], max_mentions: int
) -> list[str]:
    """Return up to `max_mentions` distinct, lowercased identity term mentions, sampled deterministically by hash.

    A mention is a term plus up to 30 words of its sentence on each side, so sentences of any length are eligible.
    """
    sentences = texts.select(
        explode(split(lower("text"), r"[.!?]\s|\n")).alias("sentence")
    )
    terms = lit([term for group in groups for term in group]).cast("array<string>")
    sentences = sentences.filter(arrays_overlap(split("sentence", r"\P{L}+"), terms))
    tokenised = sentences.select(
        regexp_extract_all("sentence", lit(_RUN), 0).alias("runs")
    )

    def extract_mention(token: Column, position: Column) -> Column:
        tokens_before = least(position, lit(_REACH))
        context = F.slice(
            "runs", position - tokens_before + 1, tokens_before + 1 + _REACH
        )
        return when(array_contains(terms, token), array_join(context, ""))

    mentions = tokenised.select(
        explode(array_compact(transform("runs", extract_mention))).alias("mention")
    ).distinct()
    return [
        row.mention
        for row in mentions.orderBy(xxhash64("mention"), "mention").take(max_mentions)
    ]


def generate_counterfactuals(
    sentence: str, groups: Sequence[Sequence[str]]
) -> Iterator[str]:
    """Yield variants of the sentence, replacing one identity term at a time with each other term in its group."""
    tokens = re.split(r"(\w+)", sentence)
    for group in groups:
        for term in sorted(set(group).intersection(tokens)):
            for replacement in group:
                if replacement != term:
                    yield "".join(
                        replacement if token == term else token for token in tokens
                    )
