"""Tests for reading JSON envelopes of any size in input splits. Files are synthetic; some are deliberately malformed."""

import bz2
import json
import random

from matchflow.session import session_setting
from matchflow.sources import dumps, feeds
from tests.builders import make_single_game_sets
from tests.compare import assert_rows_equal

JSON_EDGE_CASE_FRAGMENTS = [
    "{",
    "}",
    '"',
    "\\",
    "]",
    ",",
    "é",
    '"data": [',
    "}}}",
    '\\"',
    "\n",
]


def generate_edge_case_documents(count: int) -> list[dict]:
    """Generate documents whose names contain JSON syntax characters. The longest names span several splits."""
    rng = random.Random(41)
    names = (
        "".join(rng.choices(JSON_EDGE_CASE_FRAGMENTS, k=(0, 3, 9, 900)[n % 4]))
        for n in range(count)
    )
    return [
        {
            "id": n,
            "name": name,
            "sets": make_single_game_sets("0:0"),
            "data": [{"id": -1}],
        }
        for n, name in enumerate(names)
    ]


def decoded(spark, input_dir, files: dict[str, str], split_bytes: int, **options):
    for name, text in files.items():
        (input_dir / name).write_bytes(
            bz2.compress(text.encode()) if name.endswith("bz2") else text.encode()
        )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", str(split_bytes)):
        decoded_df = feeds.decode(
            dumps.read_json_dumps(spark, str(input_dir), feeds.MATCH_FEED, **options),
            feeds.MATCH_FEED,
        )
    location_exprs = (
        "regexp_extract(file_id, '([^/]*) #', 1) AS file",
        "int(right(file_id, 12)) AS number",
    )
    return decoded_df.selectExpr(
        *location_exprs, "document.id", "document.name", "reason", "content"
    )


def test_documents_are_read_in_order_regardless_of_split_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dumps, "_PART_BYTES", 700)
    documents = generate_edge_case_documents(12)
    ignored_documents = [{"id": -2}, {"id": -3}]
    files = {
        "one line": json.dumps(
            {"matches": documents}, separators=",:", ensure_ascii=False
        ),
        "indented": json.dumps(
            {
                "note": '}"data": [',
                "meta": {"data": ignored_documents},
                "data": documents,
            },
            indent=1,
        )
        + "\n",
        "both.bz2": json.dumps(
            {
                "data": ignored_documents,
                "matches": documents,
                "included": ignored_documents,
                "meta": {},
            }
        ),
    }
    expected = [
        (name, doc["id"] + 1, doc["id"], doc["name"], None, None)
        for name in files
        for doc in documents
    ]
    assert len(files["one line"]) > 5 * 1000
    assert_rows_equal(decoded(spark, tmp_path, files, 1000), expected)


def test_malformed_document_does_not_affect_other_documents(
    spark, tmp_path, no_broadcast
):
    oversized_doc = '{"id": 2, "name": "' + "x" * 300 + '"}'
    first = (1, 1, None, None)
    third = (3, 3, None, None)
    cases = {
        '{"data": [{"id": 1}, {"id": 25': [
            first,
            (2, None, "invalid_json", '{"id": 25'),
        ],
        '{"data": [{"id": 1}, {"a": {}, "b": "}': [
            first,
            (2, None, "invalid_json", '{"a": {}, "b": "'),
        ],
        '{"data": [{"id": 1},': [first, (2, None, "invalid_json", "")],
        '{"data": [{"id": 1}, {"id": tru}, {"id": 3}]}': [
            first,
            (2, None, "invalid_json", '{"id": tru}'),
            third,
        ],
        '{"data": [{"id": 1}, '
        + oversized_doc
        + ', {"id": 3}]}': [first, (2, None, "invalid_json", oversized_doc), third],
        '{"data": [{"id": 1}, {"a": 2}, 7]}': [
            first,
            (2, None, "missing_id", '{"a":2}'),
            (3, None, "missing_id", "7"),
        ],
        '{"data": [{"id": 1}]}{"data": [{"id": 2}]}': [
            first,
            (3, None, "invalid_json", '{"data": [{"id": 2}'),
        ],
        '{"meta": {}, "data": []}': [(1, None, None, None)],
        '{"error": 1}': [(1, None, "missing_key", '{"error": 1}')],
        "<html>": [(1, None, "invalid_json", "<html>")],
    }
    files = {str(index): text for index, text in enumerate(cases)}
    actual_df = decoded(spark, tmp_path, files, 1 << 27, most_document_bytes=200).drop(
        "name"
    )
    assert_rows_equal(
        actual_df, [(name, *row) for name, text in files.items() for row in cases[text]]
    )


def test_file_names_are_url_decoded_per_document_not_per_fragment(spark, tmp_path):
    actual_df = decoded(
        spark,
        tmp_path,
        {"a+b c": json.dumps({"data": [{"id": 1, "name": "x"}]})},
        1 << 27,
    )
    assert_rows_equal(actual_df, [("a+b c", 1, 1, "x", None, None)])
    assert {
        row.file.rpartition("/")[2]
        for row in dumps._read_fragments(spark, str(tmp_path)).collect()
    } == {"a+b%20c"}
