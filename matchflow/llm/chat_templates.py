"""Render conversation turns as training text with a loss mask, and parse that text back into turns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that open and close a turn for each role.

    A role missing from `markers` is rendered as `named[0]`, the role, `named[1]`, the text, `named[2]`. Roles and
    texts are escaped by adding a backslash after every backslash and after the first character of every control
    string, so `</s>` becomes `<\\/s>`. Escaping is reversible and prevents a text from injecting a turn.
    """

    markers: Mapping[str, tuple[str, str]]
    named: tuple[str, str, str]
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        openers = [self.named[0], *(opener for opener, _ in self.markers.values())]
        if len(set(openers)) < len(openers):
            raise ValueError("Every role needs an opening string of its own")
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            is_prefix = any(
                other != control and other.startswith(control)
                for other in self.controls
            )
            if (
                len(control) < 2
                or "\\" in control
                or first_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"{control!r} is too short, holds a backslash, or can overlap another control string"
                )

    @cached_property
    def controls(self) -> list[str]:
        return sorted({*self.named, *chain.from_iterable(self.markers.values())})

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn in a formatted string."""
        role_by_opener = {opener: role for role, (opener, _) in self.markers.items()}
        fields = iter(
            re.split(f"({'|'.join(map(re.escape, self.controls))})", formatted)[1:]
        )
        for opener in fields:
            role = role_by_opener.get(opener)
            if role is None:
                role, _ = self.unescape(next(fields)), next(fields)
            text, _, _ = next(fields), next(fields), next(fields)
            yield role, self.unescape(text)


INSTRUCTION_TEMPLATE = ChatTemplate(
    markers={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    named=("[ROLE]", "[SAYS]", "[/ROLE]"),
)
TAGGED_TEMPLATE = ChatTemplate(
    markers={
        role: (f"<|{role}|>", "<|end|>") for role in ("system", "user", "assistant")
    },
    named=("<|role|>", "<|says|>", "<|end|>"),
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    section_turns: int = 1024,
    part_chars: int = 1_000_000,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as formatted `text` with `loss_spans`.

    Spans are half-open code point ranges, one for the text of each turn with a trained role. A typical conversation
    produces one row. To bound task memory, turn numbers are bucketed into a `section` per `section_turns`, and each
    section starts a new `part` at a turn boundary after about `part_chars` characters.

    Turns are ordered by number (nulls last), then by role and text; duplicate rows are preserved. A null role or
    text is treated as empty, and rows with a null `conv_id` form one conversation.
    """
    role, text = (coalesce(col(name), lit("")) for name in ("role", "text"))
    opener = concat(
        lit(template.named[0]), template.escape(col("role")), lit(template.named[1])
    )
    closer = lit(template.named[2])
    for name, (open_marker, close_marker) in template.markers.items():
        opener = when(col("role") == name, open_marker).otherwise(opener)
        closer = when(col("role") == name, close_marker).otherwise(closer)

    section = floor(col("turn") / section_turns).alias("section")
    normalized = turns.select(
        "conv_id", section, "turn", role.alias("role"), text.alias("text")
    )
    section_window = Window.partitionBy("conv_id", "section").orderBy(
        "turn", "role", "text"
    )
    offset = F.sum(length("text") + 1).over(
        section_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    df = normalized.withColumn("before", zeroifnull(offset)).withColumn(
        "part", floor(col("before") / part_chars)
    )
    df = df.withColumns({"opener": opener, "body": template.escape(col("text"))})
    df = df.withColumn("segment", concat("opener", "body", closer))

    part_window = Window.partitionBy("conv_id", "section", "part").orderBy("before")
    start = (
        F.sum(length("segment")).over(part_window)
        - length("segment")
        + length("opener")
    )
    span = struct(start.alias("start"), (start + length("body")).alias("end"))
    df = df.withColumn("span", when(col("role").isin(*template.trained_roles), span))
    return df.groupBy("conv_id", "section", "part").agg(
        array_join(
            sort_array(collect_list(struct("before", "segment")))["segment"], ""
        ).alias("text"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and compute digests for verifying their turns and loss masks.

    Returns one row per `conv_id` with `n_turns`, `turns_sha256` over every newline-terminated role and text,
    `loss_chars` and `loss_sha256` of the unescaped text in the loss spans, and `formatted_chars`. Hashing is
    sequential, so all parts of a conversation stream through a single task, one batch at a time.
    """
    id_type = dict(formatted.dtypes)["conv_id"]
    column_names = [
        "conv_id",
        *(field.split()[0] for field in _DIGEST_SCHEMA.split(",")),
    ]

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        parts = chain.from_iterable(
            batch.to_pylist() for batch in chain([first_batch], batches)
        )
        digests = (
            (conv_id, *_digest_conversation(group, template))
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        for rows in batched(digests, 10_000):
            ids, *columns = zip(*rows)
            yield pa.record_batch(
                [pa.array(ids, first_batch["conv_id"].type), *map(pa.array, columns)],
                names=column_names,
            )

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("section"), "part"
    )
    return sorted_parts.mapInArrow(
        digest_partition, f"conv_id {id_type}, {_DIGEST_SCHEMA}"
    )


def _digest_conversation(
    parts: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    turn_count = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turn_count += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        turn_count,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
