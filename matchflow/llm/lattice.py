"""Segment words into subword pieces with a relational lattice, using only built-in Spark functions.

Every substring of a word, up to the maximum piece length, is joined to the piece table. The matches are the
edges of the word's lattice and are grouped by word. The longest edge ending at a character determines all other
edges ending there, so only its piece number is kept, representing the lattice *column* at that position.
`aggregate` then runs the Viterbi recurrence as a fold over the columns.

For a unigram model, the best path is the one with the highest score. BPE scores are ranks and cannot be
summed, but the BPE result is the unique path on which no two adjacent pieces would have been merged across their
boundary (Berglund and van der Merwe, 2023). For BPE, the fold therefore disallows those transitions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, sort_array, struct

from matchflow.functions.columns import named
from matchflow.llm.piece_models import (
    NEVER_MERGED_RANK,
    NO_PIECE,
    RANK_BITS,
    PieceModel,
)
from matchflow.operators.checkpoints import checkpoint

# Number of lattice columns pivoted into the fields of one row. Spark aggregates fields much faster than lists.
_ROW_COLUMNS = 16
# A fold copies its accumulator at every step, so long words are processed in chunks of this many columns.
_CHUNK_COLUMNS = 256


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token `ids` for each `word`. Words must be distinct, non-empty and normalised.

    Out-of-vocabulary characters fall back to byte pieces, or to the unknown id if the model has none. Word length
    is unlimited, but each word is processed by a single task and needs a few hundred bytes per character.
    """
    pieces = checkpoint(model.piece_table(words.sparkSession))
    char_window = f"substring(word, greatest(place + 1 - {model.longest}, 0) + 1, least(place + 1, {model.longest}))"
    substrings = (
        words.select("*", *named(place="explode(sequence(0, length(word) - 1))"))
        .select(
            "*",
            *named(
                stretch=char_window,
                row=f"place DIV {_ROW_COLUMNS}",
                field=f"place % {_ROW_COLUMNS}",
            ),
        )
        .select(
            "*",
            *named(start=f"explode(sequence(1, least(place + 1, {model.longest})))"),
        )
        .select("*", *named(piece="substring(stretch, start)"))
    )
    longest_edges = ", ".join(
        f"max(if(field = {field}, number, {NO_PIECE}))" for field in range(_ROW_COLUMNS)
    )
    lattices = (
        substrings.join(broadcast(pieces.select("piece", "number")), "piece", "left")
        .filter("number IS NOT NULL OR field = 0")
        .fillna(NO_PIECE, ["number"])
        .groupBy(*words.columns, "row")
        .agg(*named(numbers=f"array({longest_edges})"))
        .groupBy(*words.columns)
        .agg(
            *named(
                numbers="flatten(sort_array(collect_list(struct(row, numbers))).numbers)"
            )
        )
    )

    # The lookup table is a scalar subquery referenced once, so Catalyst inlines it and each task holds one copy.
    piece_lookup = (
        pieces.drop("piece").agg(sort_array(collect_list(struct("*")))).scalar()
    )
    lattice_columns = (
        "transform(slice(numbers, 1, length(word)), number -> pieces[number])"
    )
    viterbi = _let("best", _forward_pass(model), _backtrack(model))
    ids = _let("pieces", "by_number", _let("columns", lattice_columns, viterbi))
    return lattices.withColumn("by_number", piece_lookup).select(
        *words.columns, *named(ids=ids)
    )


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds `value` to `name` in `body`, so it is evaluated once. Neither of them is copied."""
    return f"aggregate(array(), {value}, (kept, unused) -> kept, {name} -> {body})"


def _fields(symbol: str) -> tuple[str, str, str]:
    """Build SQL that unpacks the size, `since` and `until` bit fields of an entry in a piece's `heads` or `tails`."""
    size = f"shiftright({symbol}, {2 * RANK_BITS})"
    since = f"shiftright({symbol}, {RANK_BITS})"
    return (
        f"int({size})",
        f"({since} & {NEVER_MERGED_RANK})",
        f"({symbol} & {NEVER_MERGED_RANK})",
    )


def _has_merge_conflict(edge: str) -> str:
    """Build SQL that checks whether BPE would merge across the boundary between the current path and `edge`.

    This happens if a symbol at the end of the path merges with one at the start of the edge while both exist. The
    merged piece would also be an edge, so its rank is stored in the column where it ends. If all longer edges
    conflict, the single-character edge cannot.
    """
    (head_size, head_since, head_until), (tail_size, tail_since, tail_until) = _fields(
        "head"
    ), _fields("tail")
    start = f"size(best) - {edge}.size"
    column = f"columns[{start} + {head_size} - 1]"
    return f"""
        {edge}.size < size(best) AND {edge}.size > 1 AND exists({edge}.heads, head ->
            {column}.size > {head_size} AND exists(best[{start}].tails, tail -> if(
                get({column}.ranks, {tail_size} + {head_size}) < least({tail_until}, {head_until} + 1),
                {tail_since} <= greatest({head_since}, {head_until})
                    AND {head_since} < greatest({tail_since}, {tail_until}),
                false)))
    """


def _bpe_fold() -> tuple[str, str]:
    """Build SQL for the empty path and the BPE step, which picks the longest conflict-free edge ending at `here`."""
    select_edge = (
        f"if(found >= 0 OR ({_has_merge_conflict('pieces[number]')}), found, number)"
    )
    fallback_edge = f"aggregate(slice(here.edges, 2, here.size), -1, (found, number) -> {select_edge})"
    return (
        f"pieces[{NO_PIECE}]",
        f"if({_has_merge_conflict('here')}, pieces[{fallback_edge}], here)",
    )


def _unigram_fold() -> tuple[str, str]:
    """Build SQL for the empty path and the highest-scoring path ending at `here`. Ties go to the longer edge."""
    path_template = "named_struct('score', {}, 'size', {}, 'id', {})"
    score = "best[size(best) - pieces[number].size].score + pieces[number].gain"
    candidate_path = path_template.format(
        score, "pieces[number].size", "pieces[number].id"
    )
    return (
        path_template.format("0L", 0, "int(NULL)"),
        f"array_max(transform(here.edges, number -> {candidate_path}))",
    )


def _forward_pass(model: PieceModel) -> str:
    """Build SQL for `best`, where `best[n]` has the `size` and `id` of the best path's last edge over n characters.

    No edge spans more columns than the maximum piece length, so consecutive chunks only need to overlap by that many.
    """
    empty_path, best_path = _bpe_fold() if model.is_bpe else _unigram_fold()
    overlap = f"least(first, {model.longest})"
    initial_state = f"slice(element_at(chunks, -1), -{overlap} - 1, {overlap} + 1)"
    step = f"(best, here) -> array_append(best, {best_path})"
    chunk_size = max(_CHUNK_COLUMNS, model.longest + 1)
    fold = f"slice(aggregate(slice(columns, {overlap} + 1, {chunk_size}), {initial_state}, {step}), {overlap} + 2, {chunk_size})"
    chunk = _let(
        "columns",
        f"slice(columns, first - {overlap} + 1, {overlap} + {chunk_size})",
        fold,
    )
    chunk_starts = f"sequence(0, size(columns) - 1, {chunk_size})"
    return f"flatten(aggregate({chunk_starts}, array(array({empty_path})), (chunks, first) -> array_append(chunks, {chunk})))"


def _backtrack(model: PieceModel) -> str:
    """Build SQL that recovers the token ids by backtracking from the end of `best`, one chunk at a time."""
    if model.byte_ids:
        hex_bytes = "regexp_extract_all(hex(substring(word, end, 1)), '..', 0)"
        fallback = f"transform({hex_bytes}, byte -> {model.byte_ids[0]} + int(conv(byte, 16, 10)))"
    else:
        fallback = f"array({model.processor.unk_id()})"
    step = "(ends, end) -> if(end = ends[0], array_prepend(ends, end - best[end].size), ends)"
    chunk = f"aggregate(sequence(last, greatest(last - {_CHUNK_COLUMNS}, 0) + 1, -1), array(chunks[0][0]), {step})"
    chunk_ends = f"sequence(size(columns), 1, -{_CHUNK_COLUMNS})"
    chunks = f"aggregate({chunk_ends}, array(array(size(columns))), (chunks, last) -> array_prepend(chunks, {chunk}))"
    piece_ends = (
        f"flatten(transform({chunks}, ends -> slice(ends, 2, {_CHUNK_COLUMNS})))"
    )
    return f"flatten(transform({piece_ends}, end -> if(best[end].id IS NULL, {fallback}, array(best[end].id))))"
