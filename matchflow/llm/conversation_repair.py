"""Detect faults in conversations and repair them into an optional system turn followed by user/assistant pairs.

Rows are range-sorted once, which may split a conversation across partitions, and materialized. Edits are then
computed on outlines (two characters per row: role initial and fault code) in segments of a few hundred rows. However
long a conversation is, a single task holds only its audit string and a few numbers per segment, never its texts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from matchflow.functions.columns import named, sum_columns
from matchflow.llm import edit_paths
from matchflow.llm.arrays import distinct
from matchflow.llm.edit_paths import BLANK, DUPLICATE, SOUND, TRUNCATED, Edge, EditCosts
from matchflow.llm.staging import materialize_to_parquet
from matchflow.operators.checkpoints import checkpoint
from matchflow.operators.joins import disable_broadcast
from matchflow.operators.sequences import sort_with_markers

SEGMENT_ROWS = 512

_FAULT_CODES = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
_EDITS_SCHEMA = (
    "struct<cost: long, edits: array<struct<row: int, letter: string, state: string>>>"
)


@dataclass(frozen=True)
class RepairResult:
    """The result of `repair_conversations`: the sorted `rows` and their `segments`, each with its edits."""

    rows: DataFrame
    segments: DataFrame

    def report(self) -> DataFrame:
        """Return one row per `conv_id` with its fault counts and the edits applied.

        `gaps` counts missing turn numbers; `blank`, `duplicate` and `truncated` count the rows with that fault; and
        `illegal` counts invalid role transitions between adjacent rows. `audit` lists the edits in order as
        K (keep), R (rerole), D (delete) and I (insert), and `cost` is their total cost.
        """
        fault_counts = {
            name: f"regexp_count(outline, '{code}')"
            for name, code in _FAULT_CODES.items()
        }
        segment_struct = "(first_mark, regexp_replace(outline, '(.).', '$1') AS roles, array_join(edits.letter, '') AS audit)"
        # Only a segment's first and last turn numbers can also appear in another segment.
        distinct_turns = (
            "sum(inner_turns) + size(array_distinct(flatten(collect_set(outer_turns))))"
        )
        turn_span = "CAST(max(array_max(outer_turns)) AS DECIMAL(20, 0)) - min(array_min(outer_turns)) + 1"
        roles = "array_join(parts.roles, '')"
        return (
            self.segments.select("*", *named(**fault_counts))
            .groupBy("conv_id")
            .agg(
                *sum_columns(*fault_counts, "cost"),
                *named(
                    gaps=f"coalesce({turn_span} - ({distinct_turns}), 0)",
                    parts=f"sort_array(collect_list({segment_struct}))",
                ),
            )
            .select(
                *("conv_id", *named(gaps="try_cast(gaps AS BIGINT)"), *fault_counts),
                *named(
                    illegal=f"length({roles}) - 1L - regexp_count({roles}, '[sa](?=u)|u(?=a)')"
                ),
                *("cost", *named(audit="array_join(parts.audit, '')")),
            )
        )

    def turns(self) -> DataFrame:
        """Return the repaired turns: `conv_id`, the sort key `place`, `role`, `text`, `edit` and the original `turn`."""
        edits = self.segments.selectExpr(
            "first_mark", "posexplode(edits) AS (number, edit)"
        )
        edits = edits.where("edit.letter <> 'D'").select(
            "*", *named(sort_mark="first_mark + edit.row")
        )
        return self.rows.join(disable_broadcast(edits), "sort_mark").select(
            "conv_id",
            *named(
                # Each row has at most three adjacent inserts, so `place` ranges do not overlap across segments.
                place="4 * first_mark + number",
                role="CASE WHEN edit.letter = 'K' THEN role WHEN edit.state = 'u' THEN 'user' ELSE 'assistant' END",
                text="if(edit.letter = 'I', '', text)",
                edit="edit.letter",
                turn="if(edit.letter = 'I', NULL, turn)",
            ),
        )

    def report_with_digests(self) -> DataFrame:
        """Return the `report` plus `repaired_sha256`, the hash of the repaired turns as newline-joined `role:text`.

        Hashing is sequential, so a conversation's turns stream through a single task, one batch at a time.
        """
        report = self.report()
        digests = _compute_digests(self.turns()).withColumnRenamed(
            "conv_id", "digested"
        )
        joined = report.join(
            disable_broadcast(digests), expr("conv_id <=> digested"), "left"
        )
        return joined.select(
            *report.columns, *named(repaired_sha256="coalesce(sha256, sha2('', 256))")
        )


def repair_conversations(
    rows: DataFrame, costs: EditCosts = EditCosts(), segment_rows: int = SEGMENT_ROWS
) -> RepairResult:
    """Find the minimum-cost edits that make each conversation's role initials match `(s?(ua)+)?`.

    `rows` must have `conv_id`, `turn`, `role` and `text`. Each row is assigned the first fault that applies: blank,
    duplicate (same role and text as an earlier row) or truncated (does not end in `.`, `!` or `?`). Blank and
    duplicate rows are always deleted. Ties between equal-cost repairs are broken by the lexicographically smallest
    audit string.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as empty, and rows
    with a null `conv_id` form one conversation. Texts are preserved in full, whatever their length. The sorted rows
    are written eagerly to the shared directory.
    """
    if segment_rows < 1:
        raise ValueError("segment_rows must be at least 1")
    sorted_rows = _materialize_sorted_rows(rows)
    segments = checkpoint(_summarize_segments(sorted_rows, segment_rows))
    transitions = segments.withColumn(
        "crossings",
        _apply_memoized_udf(
            partial(_compute_transitions_json, costs), "string", "outline"
        ),
    )
    conversations = transitions.groupBy("conv_id").agg(
        *named(parts="sort_array(collect_list((first_mark, crossings)))")
    )
    route = _apply_memoized_udf(
        partial(_route, costs), "array<string>", "array_join(parts.crossings, '|')"
    )
    routes = conversations.withColumn("way", route).selectExpr(
        "inline(arrays_zip(parts.first_mark, way))"
    )

    routed = segments.join(
        disable_broadcast(routes.toDF("first_mark", "way")), "first_mark"
    )
    edited = routed.withColumn(
        "edited",
        _apply_memoized_udf(
            partial(_compute_segment_edits, costs),
            _EDITS_SCHEMA,
            "concat(way, '|', outline)",
        ),
    )
    return RepairResult(
        sorted_rows, checkpoint(edited.select(*segments.columns, "edited.*"))
    )


def _materialize_sorted_rows(rows: DataFrame) -> DataFrame:
    """Write the sorted rows to Parquet with a content hash and fault flags, so fault detection need not read texts."""
    normalized_columns = named(
        turn="bigint(turn)", role="coalesce(role, '')", text="coalesce(text, '')"
    )
    sorted_rows = sort_with_markers(
        rows.select("conv_id", *normalized_columns), ["conv_id", "turn", "role", "text"]
    )
    annotated = sorted_rows.select(
        "*",
        *named(
            content="unhex(sha2(concat(octet_length(role), ':', role, text), 256))",
            is_blank=r"text NOT RLIKE r'\S'",
            is_truncated=r"text NOT RLIKE r'[.!?]\s*+\z'",
        ),
    )
    return materialize_to_parquet(annotated, "conversations")


def _summarize_segments(sorted_rows: DataFrame, segment_rows: int) -> DataFrame:
    first_occurrences = sorted_rows.groupBy("conv_id", "content").agg(
        *named(sort_mark="min(sort_mark)", is_original="true")
    )
    role_initial = "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?')"
    fault = f"""CASE WHEN is_blank THEN '{BLANK}' WHEN is_original IS NULL THEN '{DUPLICATE}'
                     WHEN is_truncated THEN '{TRUNCATED}' ELSE '{SOUND}' END"""
    boundary_turns = "array_distinct(array_compact(array(min(turn), max(turn))))"
    return (
        sorted_rows.join(
            disable_broadcast(first_occurrences.select("sort_mark", "is_original")),
            "sort_mark",
            "left",
        )
        .groupBy("conv_id", *named(segment=f"sort_mark DIV {segment_rows}"))
        .agg(
            *named(
                first_mark="min(sort_mark)",
                outline=f"array_join(sort_array(collect_list((sort_mark, {role_initial} || {fault} AS pair))).pair, '')",
                outer_turns=boundary_turns,
                inner_turns=f"size(collect_set(turn)) - size({boundary_turns})",
            )
        )
        .drop("segment")
    )


def _apply_memoized_udf(
    func: Callable[[str], Any], result_type: str, input_expr: str
) -> Column:
    """Apply `func` to a string-valued SQL expression once per distinct value in a batch, as most outlines repeat."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(values: pa.Array) -> pa.Array:
        unique_values, indices = distinct(values)
        return pa.array(list(map(func, unique_values.to_pylist())), arrow_type).take(
            indices
        )

    return apply(expr(input_expr))


def _compute_transitions_json(costs: EditCosts, outline: str) -> str:
    return json.dumps(edit_paths.crossings(outline, costs), separators=",:")


def _route(costs: EditCosts, crossings: str) -> list[str]:
    """Return the entry and exit state of each segment, with a `.` appended for the last segment."""
    segments = [
        [Edge(*edge) for edge in json.loads(segment_json)]
        for segment_json in crossings.split("|")
    ]
    *state_pairs, last_pair = (
        edge.source + edge.target
        for edge in edit_paths.choose_transitions(segments, costs)
    )
    return [*state_pairs, f"{last_pair}."]


def _compute_segment_edits(
    costs: EditCosts, routed_outline: str
) -> tuple[int, list[edit_paths.Edit]]:
    transition, outline = routed_outline.split("|")
    return edit_paths.compute_transition_edits(
        outline, transition[0], transition[1], transition.endswith("."), costs
    )


def _compute_digests(turns: DataFrame) -> DataFrame:
    id_type = turns.schema["conv_id"].dataType
    schema = pa.schema({"conv_id": to_arrow_type(id_type), "sha256": pa.string()})

    def digest_lines(lines: Iterable[tuple[Any, bytes]]) -> str:
        hasher = hashlib.sha256()
        for index, (_, line) in enumerate(lines):
            hasher.update(b"\n" + line if index else line)
        return hasher.hexdigest()

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for rows in batched(
            (
                (conv_id, digest_lines(group))
                for conv_id, group in groupby(lines, itemgetter(0))
            ),
            10_000,
        ):
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    sorted_turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    lines = sorted_turns.select(
        "conv_id", *named(line="binary(concat(role, ':', text))")
    )
    return lines.mapInArrow(
        digest_partition, f"conv_id {id_type.simpleString()}, sha256 string"
    )
