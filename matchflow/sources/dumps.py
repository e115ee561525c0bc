"""Read dumps (JSON envelopes of any size) as one row per document, with `file_id`, `landed_at` and `body`.

An envelope is not newline-delimited, so Spark's text reader splits it into *fragments* at every closing brace. A task
does not know the nesting depth at the start of its input split, or whether it starts inside a string. It therefore
computes the depth change for both cases, and cumulative sums over the splits determine which one applies. Once depths
are known, fragments are merged into *pieces*: the text from the end of one object in the envelope to the end of the
next. Pieces of the record array are parsed independently, so a corrupt document or truncated file affects no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from matchflow.functions.columns import named
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.joins import lookup_join
from matchflow.session import small_tasks
from matchflow.sources.feeds import Feed
from matchflow.sources.json_patterns import array_opening, skip_until_pattern
from matchflow.sources.lines import decode_file_path

MAX_DOCUMENT_BYTES = 64 * 1024 * 1024

_SPLIT = ["file", "split_start"]
_PIECE = ["file", "piece"]
_SPLIT_WINDOW = (
    "OVER (PARTITION BY file, split_start ORDER BY mark ROWS UNBOUNDED PRECEDING)"
)
# This window runs over one row per split, so it is no larger than the split list Spark builds to plan the scan.
_FILE_WINDOW = "OVER (PARTITION BY file ORDER BY split_start ROWS UNBOUNDED PRECEDING)"
_PART_BYTES = 1024 * 1024
# Escapes, plain text and quote pairs enclosing only plain text affect neither the depth nor the in-string state.
_NON_STRUCTURAL_PATTERN = r'(?s)\\.?|(?:[^"{\\]++|"[^"{\\]*+")++'
_OUTSIDE_OBJECTS_PATTERN = '[^"{]'
_ARRAY_END_PATTERN = r'\]\s*+(?:\}|,\s*+"[^"]*+"\s*+:)'


def read_json_dumps(
    spark: SparkSession,
    path: str,
    feed: Feed,
    most_document_bytes: int = MAX_DOCUMENT_BYTES,
) -> DataFrame:
    """Read a dump or a folder of dumps, returning each document in its own envelope and as `raw_document`.

    `file_id` is the file path plus the object's position in its array, so files are ordered by name. The files are
    scanned twice, eagerly.

    The following get a body that decoding rejects: a corrupt document, a document over `most_document_bytes`, a
    truncated tail, text after the envelope, and a file without a record array. Unbalanced quotes or braces invalidate
    the rest of the file. For such oversized spans, `raw_document` holds only the beginning.
    """
    # Both passes must see the same input splits, even if another thread requests small splits concurrently.
    with small_tasks(spark):
        parts = checkpoint(
            _merge_fragments(_add_nesting_depths(_read_fragments(spark, path)))
        )
    return _extract_documents(_assemble_pieces(parts, most_document_bytes), feed)


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    """Read fragments with their `quotes` count and their depth change when starting outside or inside a string.

    The reader does not report whether a file ends in a brace, so the last fragment may get a spurious one.
    """
    return (
        spark.read.options(lineSep="}", recursiveFileLookup="true")
        .text(path)
        .select(
            *named(
                file="_metadata.file_path",
                split_start="_metadata.file_block_start",
                mark="monotonically_increasing_id()",
                landed_at="CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ)",
                text="concat(value, '}')",
                outline=f"regexp_replace(value, r'{_NON_STRUCTURAL_PATTERN}', '')",
            )
        )
        .select(
            "*",
            *named(
                quotes="length(replace(outline, '{'))",
                opened="""length(regexp_replace(replace(outline, '""'), '"[{]*+"?', ''))""",
            ),
        )
        .select(
            *(*_SPLIT, "mark", "landed_at", "text", "quotes"),
            *named(rise_outside="opened - 1 + quotes % 2"),
            *named(rise_inside="length(outline) - quotes - opened - quotes % 2"),
        )
    )


def _add_nesting_depths(fragments: DataFrame) -> DataFrame:
    opposite_delta = "rise_inside + rise_outside - rise"
    split_aggs = named(
        quotes="sum(quotes)",
        rise_outside="sum(rise)",
        rise_inside=f"sum({opposite_delta})",
    )
    splits = _add_parser_state(
        _add_parser_state(fragments, _SPLIT_WINDOW).groupBy(*_SPLIT).agg(*split_aggs),
        _FILE_WINDOW,
    )
    initial_states = splits.select(
        *_SPLIT, *named(quotes_before="int(in_string)", depth_before="depth - rise")
    )
    return _add_parser_state(
        lookup_join(fragments, initial_states, _SPLIT),
        _SPLIT_WINDOW,
        "quotes_before",
        "depth_before",
    )


def _add_parser_state(
    spans: DataFrame, window: str, quotes_before: str = "0", depth_before: str = "0"
) -> DataFrame:
    """Add whether each text span starts `in_string`, its resulting depth change (`rise`) and the `depth` after it."""
    return (
        spans.select(
            "*",
            *named(
                in_string=f"({quotes_before} + sum(quotes) {window} - quotes) % 2 = 1"
            ),
        )
        .select("*", *named(rise="if(in_string, rise_inside, rise_outside)"))
        .select("*", *named(depth=f"{depth_before} + sum(rise) {window}"))
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Concatenate fragments within each split into parts of up to about 1 MB. Most parts are complete pieces."""
    boundary_flags = named(
        starts="NOT in_string AND depth - rise <= 1",
        ends="int(in_string) = quotes % 2 AND depth <= 1",
    )
    part_keys = named(
        begun=f"count_if(starts) {_SPLIT_WINDOW}",
        run=f"sum(octet_length(text)) {_SPLIT_WINDOW} DIV {_PART_BYTES}",
    )
    return (
        fragments.select("*", *boundary_flags)
        .select("*", *part_keys)
        .groupBy(*_SPLIT, "landed_at", "begun", "run")
        .agg(
            *named(starts="bool_or(starts)", ends="bool_or(ends)"),
            *_concat_aggregates("mark"),
        )
    )


def _assemble_pieces(parts: DataFrame, max_bytes: int) -> DataFrame:
    """Assemble parts into pieces, numbered within each file. Only multipart pieces need another shuffle."""
    counts = named(
        begun_before=f"sum(begun) {_FILE_WINDOW} - begun",
        last_piece="sum(begun) OVER (PARTITION BY file)",
    )
    splits = (
        parts.groupBy(*_SPLIT).agg(*named(begun="max(begun)")).select(*_SPLIT, *counts)
    )
    numbered = lookup_join(parts, splits, _SPLIT).select(
        "*", *named(piece="begun_before + begun")
    )

    partial = numbered.filter("NOT (starts AND ends)")
    piece_cols = [*_PIECE, "landed_at", "last_piece"]
    sizes = partial.groupBy(*_PIECE).agg(
        *named(is_too_long=f"sum(octet_length(text)) > {max_bytes}")
    )
    grouped = (
        lookup_join(partial, sizes, _PIECE)
        .filter("starts OR NOT is_too_long")
        .groupBy(*piece_cols, "is_too_long")
    )
    complete = numbered.filter("starts AND ends").select(
        "*", *named(is_too_long=f"octet_length(text) > {max_bytes}")
    )
    return complete.select(*piece_cols, "is_too_long", "text", "depth").union(
        grouped.agg(*_concat_aggregates("split_start, run"))
    )


def _concat_aggregates(order: str) -> list[Column]:
    text = f"array_join(sort_array(collect_list(struct({order}, text))).text, '')"
    return named(text=text, depth=f"max_by(depth, struct({order}))")


def _extract_documents(pieces: DataFrame, feed: Feed) -> DataFrame:
    """Keep the pieces of each file's record array, plus one piece representing any other error in the file."""
    with_bounds = _add_array_bounds(pieces, feed)
    in_array = (
        "piece BETWEEN first_piece AND least(array_end, envelope_end, last_piece)"
    )
    is_trailing_text = r"piece = envelope_end + 1 AND NOT (piece = last_piece AND text RLIKE r'\A\s*+\}\z')"
    should_keep = rf"""CASE WHEN first_piece IS NULL THEN piece = 1
                          WHEN {in_array} THEN piece = first_piece OR coalesce(last_elements, elements) RLIKE r'\S'
                          ELSE {is_trailing_text} END"""
    body = rf"""CASE WHEN first_piece IS NULL THEN if(envelope_end > 0 AND text RLIKE r'\A\s*+\{{', '{{}}', NULL)
                     WHEN {in_array} AND NOT is_too_long AND (piece < last_piece OR piece = array_end)
                     THEN concat('{{"data":[', coalesce(last_elements, elements), ']}}') END"""
    raw_document = """CASE WHEN piece = array_end THEN last_elements
                           WHEN piece = last_piece AND body IS NULL THEN left(elements, length(elements) - 1)
                           ELSE elements END"""
    file_id = f"concat({decode_file_path('file')}, ' #', lpad(piece - coalesce(first_piece, 1) + 1, 12, '0'))"
    documents = with_bounds.filter(should_keep).select("*", *named(body=body))
    return documents.select(
        *named(file_id=file_id), "landed_at", "body", *named(raw_document=raw_document)
    )


def _add_array_bounds(pieces: DataFrame, feed: Feed) -> DataFrame:
    """Add the piece numbers bounding each file's record array and envelope: `first_piece`, `array_end`, `envelope_end`.

    `elements` is the piece's text without the prefix before its array elements. `last_elements` is the same text up
    to the end of an array.
    """
    key_patterns = map(array_opening, feed.array_keys)
    prefixes = (
        rf"\A(?:\s*+\{{)?+{skip_until_pattern(pattern, _OUTSIDE_OBJECTS_PATTERN)}{pattern}"
        for pattern in key_patterns
    )
    prefix_lengths = ", ".join(
        f"length(regexp_extract(text, r'{prefix}', 0))" for prefix in prefixes
    )
    first_piece = "if(opening.piece <= coalesce(envelope_end, opening.piece), opening.piece, NULL)"
    file_bounds = (
        pieces.selectExpr(
            *_PIECE, "depth", f"posexplode(array({prefix_lengths})) AS (key_rank, lead)"
        )
        .groupBy("file")
        .agg(
            *named(
                opening="min(struct(key_rank, piece, lead)) FILTER (WHERE lead > 0)",
                envelope_end="min(piece) FILTER (WHERE depth <= 0)",
            )
        )
        .select("file", "envelope_end", "opening.lead", *named(first_piece=first_piece))
    )
    elements = r"if(piece = first_piece, substring(text, lead + 1), regexp_replace(text, r'\A\s*+,\s*+', ''))"
    before_end = rf"\A{skip_until_pattern(_ARRAY_END_PATTERN, _OUTSIDE_OBJECTS_PATTERN)}(?={_ARRAY_END_PATTERN})"
    last_elements = f"if(elements RLIKE r'{before_end}', regexp_extract(elements, r'{before_end}', 0), NULL)"
    with_elements = lookup_join(pieces, file_bounds, ["file"]).select(
        "*", *named(elements=elements)
    )
    with_elements = with_elements.select("*", *named(last_elements=last_elements))
    end_candidates = with_elements.filter(
        "piece >= first_piece AND last_elements IS NOT NULL"
    )
    return lookup_join(
        with_elements,
        end_candidates.groupBy("file").agg(*named(array_end="min(piece)")),
        ["file"],
        "left",
    )
