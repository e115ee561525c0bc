"""Detect the layout of a chat record and normalize it to canonical turns.

A record's fingerprint is a hash of its populated nested field paths. Each layout declares required and
optional paths, which define the fingerprints it matches; the record's fingerprint determines which layout's
mapping is applied. Paths that appear in no layout, such as ids and ratings, are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    exists,
    from_json,
    inline_outer,
    lit,
    md5,
    nullif,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from matchflow.functions.columns import quoted

# Maps alternative role names used in message lists to the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

_TURNS_SCHEMA = "array<struct<turn long, role string, text string>>"


@dataclass(frozen=True)
class ChatLayout:
    """Describes how the fields of one record format map to conversation turns.

    In paths, `.` accesses a struct field and `[]` an array's elements. Each entry in `turns` is a role followed by
    text paths, whose values are joined with a blank line. A role that is not a path is used as a literal. An entry
    with array paths produces one turn per element, and an entry whose paths are all optional and empty is
    skipped. `position` is the path of the turn number, for layouts with one turn per record. Roles are renamed
    only through the layout's own `aliases`.
    """

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    turns: tuple[tuple[str, ...], ...]
    position: str | None = None
    aliases: Mapping[str, str] | None = None

    @property
    def paths(self) -> tuple[str, ...]:
        return self.required + self.optional

    def fingerprints(self) -> Iterator[str]:
        for subset_size in range(len(self.optional) + 1):
            for optional_paths in combinations(self.optional, subset_size):
                if paths := self.required + optional_paths:
                    yield fingerprint(paths)


_SYSTEM_TURN = ("system", "system")
LAYOUTS = (
    ChatLayout(
        "messages",
        required=("messages[].role",),
        optional=("messages[].content", "system"),
        turns=(_SYSTEM_TURN, ("messages[].role", "messages[].content")),
        aliases=ROLE_ALIASES,
    ),
    ChatLayout(
        "speakers",
        required=("conversations[].from",),
        optional=("conversations[].value", "system"),
        turns=(_SYSTEM_TURN, ("conversations[].from", "conversations[].value")),
        aliases=ROLE_ALIASES,
    ),
    ChatLayout(
        "instruction",
        required=("instruction", "output"),
        optional=("input", "system"),
        turns=(_SYSTEM_TURN, ("user", "instruction", "input"), ("assistant", "output")),
    ),
    ChatLayout(
        "instruction_with_context",
        required=("instruction", "response"),
        optional=("context", "system"),
        turns=(
            _SYSTEM_TURN,
            ("user", "instruction", "context"),
            ("assistant", "response"),
        ),
    ),
    ChatLayout(
        "completion",
        required=("prompt", "completion"),
        optional=("system",),
        turns=(_SYSTEM_TURN, ("user", "prompt"), ("assistant", "completion")),
    ),
    ChatLayout(
        "question",
        required=("question", "answer"),
        optional=("context", "system"),
        turns=(_SYSTEM_TURN, ("user", "context", "question"), ("assistant", "answer")),
    ),
    ChatLayout(
        "turn_rows",
        required=(),
        optional=("turn", "role", "text"),
        turns=(("role", "text"),),
        position="turn",
    ),
)


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def iter_leaf_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    """Yield the path of every leaf field in a data type."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_leaf_paths(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )
    elif isinstance(data_type, ArrayType):
        yield from iter_leaf_paths(data_type.elementType, f"{path}[]")
    else:
        yield path


def normalize_turns(
    records: DataFrame,
    json_column: str | None = None,
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Return one row per turn with `conv_id`, the record's `fingerprint` and `layout`, and `turn`, `role` and `text`.

    Records are read from the row's columns, or from the JSON object in `json_column` if given; both support mixed
    layouts. A null role or text becomes an empty string, and duplicate records produce duplicate turns. If nulls
    prevent detecting a row's layout, it falls back to the layout of the table's schema. A record that matches no
    layout, including malformed JSON, produces one row with a null `layout` and no turn, so it can be counted by fingerprint.
    """
    layout_by_fingerprint = _map_paths_to_layouts(layouts)
    known_paths = sorted({path for layout in layouts for path in layout.paths})
    if json_column is None:
        record = struct(*map(quoted, records.columns))
    else:
        record = from_json(col(quoted(json_column)), _schema_of(known_paths))
    df = records.select("conv_id", record.alias("record"))
    compiler = _LayoutCompiler(
        col("record"),
        frozenset(iter_leaf_paths(df.schema["record"].dataType)).intersection(
            known_paths
        ),
    )

    populated_paths = concat_ws(
        "\n", *(when(compiler.is_filled(path), path) for path in sorted(compiler.paths))
    )
    layout_name = coalesce(
        _map_lookup(layout_by_fingerprint, col("fingerprint")),
        lit(layout_by_fingerprint.get(fingerprint(compiler.paths))),
    )
    df = df.withColumn("fingerprint", md5(populated_paths)).withColumn(
        "layout", layout_name
    )
    candidate_layouts = (
        layout for layout in layouts if compiler.paths.issuperset(layout.required)
    )
    turn_exprs = [
        when(col("layout") == layout.name, compiler.turns(layout))
        for layout in candidate_layouts
    ]
    return df.select(
        "conv_id",
        "fingerprint",
        "layout",
        inline_outer(coalesce(*turn_exprs, lit(None).cast(_TURNS_SCHEMA))),
    )


def _map_paths_to_layouts(layouts: Sequence[ChatLayout]) -> dict[str, str]:
    layout_by_fingerprint: dict[str, str] = {}
    for layout in layouts:
        for digest in layout.fingerprints():
            if layout_by_fingerprint.setdefault(digest, layout.name) != layout.name:
                raise ValueError(
                    f"The layouts {layout_by_fingerprint[digest]} and {layout.name} can have the same fields"
                )
    return layout_by_fingerprint


def _map_lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), key
    )


def _schema_of(paths: Sequence[str]) -> DataType:
    """Build a nested schema from field paths, with a string at every leaf."""
    if paths == [""]:
        return StringType()
    fields = []
    for segment in dict.fromkeys(path.partition(".")[0] for path in paths):
        child_type = _schema_of(
            [
                path.partition(".")[2]
                for path in paths
                if path.partition(".")[0] == segment
            ]
        )
        fields.append(
            StructField(
                segment.removesuffix("[]"),
                ArrayType(child_type) if segment.endswith("[]") else child_type,
            )
        )
    return StructType(fields)


@dataclass(frozen=True)
class _LayoutCompiler:
    """Compiles layouts into expressions over a `record` column that contains only a subset of their `paths`."""

    record: Column
    paths: frozenset[str]

    def is_filled(self, path: str) -> Column:
        values = self._value(path.replace("[]", ""), self.record)
        return (
            exists(values, lambda value: value.isNotNull())
            if "[]" in path
            else values.isNotNull()
        )

    def turns(self, layout: ChatLayout) -> Column:
        def normalize_turn(raw_turn: Column, index: Column) -> Column:
            alias_lookups = (
                [_map_lookup(layout.aliases, raw_turn["role"])]
                if layout.aliases
                else []
            )
            role = coalesce(*alias_lookups, raw_turn["role"], lit(""))
            turn_number = (
                index if layout.position is None else self._text(layout.position)
            )
            return struct(
                turn_number.try_cast("long"), role, coalesce(raw_turn["text"], lit(""))
            )

        return transform(
            concat(*(self._said(layout, *turn_spec) for turn_spec in layout.turns)),
            normalize_turn,
        ).cast(_TURNS_SCHEMA)

    def _said(self, layout: ChatLayout, role: str, *text_paths: str) -> Column:
        """Build the array of (role, text) structs for one entry in `layout.turns`."""
        role_is_path = role in layout.paths and role not in text_paths

        def build_turn(element: Column | None = None) -> Column:
            text = concat_ws(
                "\n\n",
                *(nullif(self._text(path, element), lit("")) for path in text_paths),
            )
            return struct(
                (self._text(role, element) if role_is_path else lit(role)).alias(
                    "role"
                ),
                text.alias("text"),
            )

        if "[]" in text_paths[0]:
            elements = self._value(text_paths[0].partition("[]")[0], self.record)
            return coalesce(
                transform(elements, lambda element: build_turn(element)), array()
            )
        is_optional = not role_is_path and set(text_paths) <= set(layout.optional)
        return F.filter(
            array(build_turn()),
            lambda turn: (turn["text"] != "") | lit(not is_optional),
        )

    def _text(self, path: str, element: Column | None = None) -> Column:
        if path not in self.paths:
            return lit(None).cast("string")
        element_path = path.partition("[]")[2]
        return (
            self._value(element_path, element)
            if "[]" in path
            else self._value(path, self.record)
        ).cast("string")

    @staticmethod
    def _value(path: str, column: Column) -> Column:
        for segment in filter(None, path.split(".")):
            column = column[segment]
        return column
