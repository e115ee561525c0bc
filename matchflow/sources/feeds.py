"""Decode landed JSON files into documents and quarantine invalid records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchflow import schemas
from matchflow.functions.columns import named
from matchflow.session import new_scratch_path
from matchflow.sources import mending
from matchflow.sources.files import spread
from matchflow.sources.lines import add_line_markers, number_lines, source_location_sql

_STRICT_JSON_OPTIONS = "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_flaw'"
_END_SENTINEL = '{"end_of_landed_body":true}'
_MAX_ERRORS_SHOWN = 20

IS_ACCEPTED = "reason IS NULL AND position IS NOT NULL"


class FeedError(RuntimeError):
    """Raised when a strict run finds invalid files or documents. The text files in `report` list them all."""

    def __init__(self, message: str, report: str) -> None:
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class Feed:
    """A type of landed file: the candidate keys of its document array, in priority order, and the document type."""

    name: str
    array_keys: tuple[str, ...]
    document_type: str


MATCH_FEED = Feed("match", ("matches", "data"), f"STRUCT<{schemas.MATCH_DOCUMENT}>")
SCORE_FEED = Feed("score", ("matches", "data"), f"STRUCT<{schemas.SCORE_DOCUMENT}>")
PLAYER_FEED = Feed("player", ("data",), "VARIANT")
ALL_FEEDS = (MATCH_FEED, SCORE_FEED, PLAYER_FEED)


def parse_files(files: DataFrame, feed: Feed, salvage: bool = False) -> DataFrame:
    """Parse each file or line into a row of `file_id`, `body`, `verdict` and either `documents` or `rejected_body`.

    `verdict` is `invalid_json`, `missing_key`, `empty` or `ok`. Spark's parser stops after the first JSON
    value, so each body is wrapped in an array that ends with a sentinel: the sentinel is the second element
    only if the body is exactly one value. A file that matches the schema is parsed once. Any other is parsed
    document by document, so a type mismatch nulls only the affected field.

    Invalid JSON is repaired (`is_mended`) if it can be separated into valid documents and the corrupt text. This
    always applies to multiple bare documents, and with `salvage` also to truncated envelopes.
    """
    wrapped_body = _wrap_with_sentinel("body")
    envelope_type = (
        f"STRUCT<{_array_fields(feed, feed.document_type)}, end_of_landed_body BOOLEAN>"
    )
    parsed = _from_json(
        f"""concat('{{"items":', {wrapped_body}, '}}')""",
        f"items ARRAY<{envelope_type}>, _flaw STRING",
    )
    matches_schema = "parsed._flaw IS NULL AND size(parsed.items) = 2 AND get(parsed.items, 1).end_of_landed_body"
    parse_status = """CASE WHEN NOT is_json THEN 'invalid_json' WHEN documents IS NULL THEN 'missing_key'
                      WHEN size(documents) = 0 THEN 'empty' ELSE 'ok' END"""
    documents = f"""CASE WHEN is_flawless THEN {_coalesce_arrays(feed, "get(parsed.items, 0)")}
                         WHEN is_json THEN {_parse_each_document(feed)} END"""
    text_cols = [
        name for name in ("body", "raw_body", "raw_document") if name in files.columns
    ]
    rejected_body = f"if(documents IS NULL, {text_cols[-1]}, NULL)"
    parsed_df = (
        spread(add_line_markers(files.select("file_id", *text_cols)), "file_id")
        .select("*", *named(parsed=parsed))
        .select("*", *named(is_flawless=f"({matches_schema}) IS TRUE"))
        .select("*", *named(is_json=f"is_flawless OR {_is_single_json_value('body')}"))
    )
    return (
        _repair_json(parsed_df, feed, salvage)
        .select(
            "file_id", *text_cols, "is_json", "is_mended", *named(documents=documents)
        )
        .select("*", *named(verdict=parse_status, rejected_body=rejected_body))
        .select("file_id", "body", "verdict", "documents", "rejected_body", "is_mended")
    )


def decode(files: DataFrame, feed: Feed, salvage: bool = False) -> DataFrame:
    """Decode files into rows of `file_id`, `position`, `document`, `reason` and `content`.

    There is one row per document, and one per file without documents. `position` is 1-based. For a rejected file
    or document, `reason` gives the cause and `content` holds the raw text.
    Materialize the result before filtering it, or every filter parses the files again.
    """
    if feed.document_type == "VARIANT":
        error_code = "not_an_object"
        is_invalid = (
            "NOT startswith(coalesce(schema_of_variant(document), ''), 'OBJECT')"
        )
    else:
        error_code = "missing_id"
        is_invalid = "document.id IS NULL"
    reason = f"""CASE WHEN verdict = 'empty' THEN NULL WHEN verdict <> 'ok' THEN verdict
                      WHEN is_mended AND {is_invalid} AND NOT {_is_single_json_value("coalesce(item.`1`, 'null')")}
                      THEN 'invalid_json'
                      WHEN {is_invalid} THEN '{error_code}' END"""
    # Typed parsing drops the invalid value, so files with a rejected document are parsed again as raw text.
    raw_texts = f"if(exists(documents, document -> {is_invalid}), {_extract_document_texts(feed)}, NULL)"
    items = f"arrays_zip(documents, coalesce({raw_texts}, array()))"
    return (
        parse_files(files, feed, salvage)
        .selectExpr(
            "file_id", "verdict", "is_mended", f"{items} AS items", "rejected_body"
        )
        .selectExpr(
            "file_id",
            "verdict",
            "is_mended",
            "rejected_body",
            "posexplode_outer(items) AS (place, item)",
        )
        .select("*", *named(position="place + 1", document="item.documents"))
        .select("*", *named(reason=reason))
        .select(
            *("file_id", "position", "document", "reason"),
            *named(
                content="if(reason IS NULL, NULL, coalesce(rejected_body, item.`1`))"
            ),
        )
    )


def get_valid_documents(decoded: DataFrame) -> DataFrame:
    """Return the valid documents of a struct-typed feed as `file_id`, `position` and one column per field."""
    return decoded.filter(IS_ACCEPTED).select("file_id", "position", "document.*")


def get_rejected_records(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Return quarantine rows for the rejected files, lines and documents in the full, materialized `decode` output."""
    rejects = number_lines(decoded.filter("reason IS NOT NULL"), decoded)
    source_cols = named(feed=repr(feed.name), source_id=source_location_sql(rejects))
    return rejects.select(*source_cols, "position", "reason", "content")


def describe_rejects(rejects: DataFrame) -> DataFrame:
    """Format each quarantine row as its `feed` and a one-line error message, for `raise_on_errors`."""
    position_suffix = "coalesce(concat(' document ', position), '')"
    return rejects.select(
        "feed",
        *named(
            fault=f"concat(feed, ' file ', source_id, {position_suffix}, ': ', reason)"
        ),
    )


def raise_on_errors(errors: DataFrame) -> None:
    """Raise a `FeedError` if `errors`, with columns `feed` and `fault`, has any rows.

    All errors are written as lines of text to a new folder under the shared directory. The exception message
    includes that path, the error count per feed and the first few errors.
    """
    if errors.isEmpty():
        return
    spark = errors.sparkSession
    report_path = new_scratch_path(spark, "faults")
    errors.write.partitionBy("feed").text(report_path)
    report_df = spark.read.text(report_path)
    counts = sorted(report_df.groupBy("feed").count().collect())
    first_errors = [
        row.value for row in report_df.orderBy("value").take(_MAX_ERRORS_SHOWN)
    ]
    raise FeedError(
        f"{sum(count for _, count in counts)} faults ({', '.join(f'{feed} feed: {count}' for feed, count in counts)}), "
        f"all listed in {report_path}, starting with {'; '.join(first_errors)}",
        report_path,
    )


def _repair_json(files: DataFrame, feed: Feed, salvage: bool) -> DataFrame:
    if "raw_body" in files.columns:
        repaired_body = mending.wrap_json_lines("raw_body", _is_single_json_value)
    elif salvage and "raw_document" not in files.columns:
        repaired_body = mending.repair_truncated_envelope("body", feed.array_keys)
    else:
        return files.select("*", *named(is_mended="false"))
    other_cols = [name for name in files.columns if name not in ("body", "is_json")]
    return (
        files.select("*", *named(mended=f"if(is_json, NULL, {repaired_body})"))
        .select("*", *named(is_mended=_is_single_json_value("mended")))
        .select(
            *other_cols,
            "is_mended",
            *named(body="if(is_mended, mended, body)", is_json="is_json OR is_mended"),
        )
    )


def _wrap_with_sentinel(text: str) -> str:
    return f"concat('[', {text}, ',{_END_SENTINEL}]')"


def _is_single_json_value(text: str) -> str:
    return f"(slice({_from_json(_wrap_with_sentinel(text), 'ARRAY<STRING>')}, 2, 2) <=> array('{_END_SENTINEL}'))"


def _from_json(text: str, schema: str) -> str:
    return f"from_json({text}, '{schema}', map({_STRICT_JSON_OPTIONS}))"


def _array_fields(feed: Feed, element_type: str) -> str:
    return ", ".join(f"{key} ARRAY<{element_type}>" for key in feed.array_keys)


def _coalesce_arrays(feed: Feed, envelope: str) -> str:
    return f"coalesce({', '.join(f'{envelope}.{key}' for key in feed.array_keys)})"


def _extract_document_texts(feed: Feed) -> str:
    return _coalesce_arrays(feed, _from_json("body", _array_fields(feed, "STRING")))


def _parse_each_document(feed: Feed) -> str:
    raw_texts = _extract_document_texts(feed)
    variants = _coalesce_arrays(
        feed, _from_json("body", _array_fields(feed, "VARIANT"))
    )
    if feed.document_type == "VARIANT":
        return variants
    # As raw text, a JSON string containing an object looks like that object, so check the variant's type.
    document = f"if(schema_of_variant(value) = 'STRING', NULL, {_from_json('text', feed.document_type)})"
    return f"zip_with({raw_texts}, coalesce({variants}, array()), (text, value) -> {document})"
