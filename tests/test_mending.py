"""Tests for salvaging valid documents from malformed file bodies. Bodies are synthetic and deliberately corrupted."""

import json
import re
from matchflow.sources import feeds
from matchflow.sources.landing import wrap_bare_documents
from tests.builders import make_match_files_df
from tests.compare import assert_rows_equal


def salvage_reference(body: str) -> tuple[list, str] | None:
    """Parse a truncated body with Python's JSON decoder, returning its complete documents and the remaining text."""
    if not (array_start := re.search(r'"(matches|data)"\s*:\s*\[', body)):
        return None
    documents = []
    remainder = body[array_start.end() :]
    while True:
        try:
            document, end = json.JSONDecoder().raw_decode(
                remainder, len(remainder) - len(remainder.lstrip())
            )
        except ValueError:
            return documents, remainder
        documents.append(document)
        remainder = remainder[end:].removeprefix(",")


def get_decode_results(files_df, salvage: bool):
    decoded_df = feeds.decode(files_df, feeds.MATCH_FEED, salvage)
    return decoded_df.select("file_id", "position", "document.id", "reason", "content")


def test_salvage_recovers_only_complete_documents_at_any_truncation_offset(spark):
    documents = [
        {"id": 10 + n, "name": '}],"\\é', "players": {"team_1": [{"id": 7}, {"id": 8}]}}
        for n in range(3)
    ]
    body = json.dumps(
        {"meta": {"page": [1]}, "data": documents, "links": {}}, ensure_ascii=False
    )
    prefixes = [body[:end] for end in range(len(body))]
    expected = []
    for file_id, prefix in enumerate(prefixes, 1):
        complete_docs, remainder = salvage_reference(prefix) or (None, prefix)
        expected += [
            (file_id, position, doc["id"], None, None)
            for position, doc in enumerate(complete_docs or [], 1)
        ]
        expected.append(
            (
                file_id,
                None if complete_docs is None else len(complete_docs) + 1,
                None,
                "invalid_json",
                remainder,
            )
        )
    assert_rows_equal(
        get_decode_results(make_match_files_df(spark, *prefixes), salvage=True),
        expected,
    )
    rejected = [
        (file_id, None, None, "invalid_json", prefix)
        for file_id, prefix in enumerate(prefixes, 1)
    ]
    assert_rows_equal(
        get_decode_results(make_match_files_df(spark, *prefixes), salvage=False),
        rejected,
    )


def test_salvage_does_not_affect_well_formed_or_unrecoverable_bodies(spark):
    files_df = make_match_files_df(
        spark,
        None,
        [{"id": 1}, "text", None],
        [],
        {"error": 1},
        '{"data": [{"id": tru}, {"id": 2}, {"i',
    )
    assert_rows_equal(
        get_decode_results(files_df, salvage=True),
        get_decode_results(files_df, salvage=False),
    )


def test_only_malformed_lines_are_rejected_in_bare_document_files(spark):
    indented_body = '{\n "id": 5,\n "players": {"team_1": [\n  {"id": 7}\n'
    files_df = make_match_files_df(
        spark,
        '{"id": 1}\n{"id": 2, "na\r\n{\n "id": 3\n}\n<html>\n{"a": 4}\n',
        indented_body,
    )
    expected = [
        (1, 1, 1, None, None),
        (1, 2, None, "invalid_json", '{"id": 2, "na'),
        (1, 3, 3, None, None),
        (1, 4, None, "invalid_json", "<html>"),
        (1, 5, None, "missing_id", '{"a":4}'),
        (2, None, None, "invalid_json", indented_body),
    ]
    assert_rows_equal(
        get_decode_results(wrap_bare_documents(files_df), salvage=False), expected
    )
