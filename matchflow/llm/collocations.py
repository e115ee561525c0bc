"""Rank collocations by the ratio of their observed frequency to that expected if their parts were independent."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchflow.functions.columns import named
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.joins import LookupJoin, find_hot_keys, disable_broadcast

SCORE_SCALE = 1000

_PHRASE_KEY = ["lang", "phrase"]
_RANK_ORDER = "ORDER BY score DESC, count DESC, phrase"


def rank_collocations(
    phrases: DataFrame, top: int = 2000, nested_percent: int = 100
) -> DataFrame:
    """Return the `top` collocations per language from the output of `frequent_phrases`.

    Each multi-word phrase is split into a head and a tail at every word boundary. A split scores
    `floor(1000 * count * word_count / (head_count * tail_count))` in exact arithmetic, and the phrase takes its
    lowest-scoring split, the earliest on ties. A phrase is dropped as nested if a single longer phrase accounts
    for at least `nested_percent` percent of its occurrences.

    Returns `lang`, `rank`, `phrase`, the four counts, `cut` (the number of words in the head) and `score`. Ties
    are broken by descending count, then by phrase in UTF-8 byte order.
    """
    candidates = phrases.select(
        *_PHRASE_KEY, "count", *named(words="size(split(phrase, ' '))")
    ).filter("words > 1")
    return _top_k_per_language(
        _score_candidates(
            checkpoint(_drop_nested_phrases(candidates, nested_percent)), phrases
        ),
        top,
    )


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    """Drop phrases for which one longer phrase accounts for at least `nested_percent` percent of occurrences.

    A phrase is never more frequent than its subphrases, so only phrases one word longer need to be checked.
    """
    subphrases = "explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))"
    nested = candidates.filter("words > 2").select(
        "lang", *named(phrase=subphrases), "count"
    )
    nested = nested.groupBy(*_PHRASE_KEY).agg(*named(nested_count="max(count)"))
    is_nested = f"100 * nested_count >= {nested_percent} * count"
    return candidates.join(disable_broadcast(nested), _PHRASE_KEY, "left").filter(
        f"({is_nested}) IS NOT TRUE"
    )


def _score_candidates(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    heads = (
        "transform(sequence(1, words - 1), cut -> substring_index(phrase, ' ', cut))"
    )
    tails = "transform(sequence(1, words - 1), cut -> substring_index(phrase, ' ', cut - words))"
    parts = candidates.selectExpr(
        *(*_PHRASE_KEY, "count", "words"),
        f"posexplode(concat(array(''), {heads}, {tails})) AS (place, part)",
    )
    # Salt the skewed join keys: every candidate looks up the empty phrase, and many look up the most frequent words.
    lookup_join = LookupJoin(
        is_small=False, hot=find_hot_keys(parts.select("lang", "part"))
    )
    part_counts = lookup_join(
        parts,
        phrases.selectExpr("lang", "phrase AS part", "count AS part_count"),
        ["lang", "part"],
    )

    numerator = (
        f"{SCORE_SCALE} * {_cast_to_decimal('count')} * {_cast_to_decimal('parts[0]')}"
    )
    score = f"({numerator}) DIV ({_cast_to_decimal('parts[cut]')} * {_cast_to_decimal('parts[cut + words - 1]')})"
    min_score_split = f"array_min(transform(sequence(1, words - 1), cut -> struct({score} AS score, cut AS cut)))"
    return (
        part_counts.groupBy(*_PHRASE_KEY, "count", "words")
        .agg(
            *named(
                parts="sort_array(collect_list(struct(place, part_count))).part_count"
            )
        )
        .selectExpr("*", f"inline(array({min_score_split}))")
        .select(
            *(*_PHRASE_KEY, "count"),
            *named(
                head_count="parts[cut]",
                tail_count="parts[cut + words - 1]",
                word_count="parts[0]",
            ),
            *("cut", "score"),
        )
    )


def _top_k_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Return the `top` phrases per language, ranking within hash buckets first as one language may dominate."""
    bucket_count = scored.sparkSession.conf.get("spark.sql.shuffle.partitions")
    bucket_rank = f"row_number() OVER (PARTITION BY lang, pmod(xxhash64(phrase), {bucket_count}) {_RANK_ORDER})"
    top_per_bucket = scored.select("*", *named(place=bucket_rank)).filter(
        f"place <= {top}"
    )
    rank = named(rank=f"bigint(row_number() OVER (PARTITION BY lang {_RANK_ORDER}))")
    return top_per_bucket.select("lang", *rank, *scored.columns[1:]).filter(
        f"rank <= {top}"
    )


def _cast_to_decimal(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(38, 0))"
