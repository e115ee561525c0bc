"""Tests for table, report, database and landing file I/O. Strings, credentials and malformed payloads are synthetic."""

import json
import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id
from matchflow.session import session_setting, get_shared_dir
from matchflow.settings import SettingsError
from matchflow.sources import feeds, landing
from matchflow.sources.database import DatabaseTable
from matchflow.sources.files import Folder, staging_area
from matchflow.sources.reports import read_report, write_report
from tests.builders import make_df, make_match_files_df
from tests.compare import assert_rows_equal, collect_rows
from tests.scans import only_readable, collect_scan_metrics

ROWS = "id BIGINT, text STRING"
CSV_EDGE_CASE_TEXTS = [
    " padded ",
    "a,b",
    'say "so"',
    '"',
    "a\nb",
    "a\r\nb",
    "\r",
    "back\\slash\\",
    "#é😀",
    "null",
    "nan",
]


def make_failing_df(spark):
    return spark.range(0, 100, 1, 4).selectExpr(
        "id", "if(id = 99, raise_error('broken row'), 'new') AS text"
    )


def test_table_starts_empty_and_supports_replace_and_append(spark, warehouse):
    table = warehouse.table("layer/rows", ROWS)
    assert (
        table.read().columns == ["id", "text"]
        and table.read().isEmpty()
        and not table.exists()
    )
    table.replace(make_df(spark, ROWS, [(0, "gone")]))
    table.replace(make_df(spark, ROWS, [(1, "a")]))
    snapshot_df = table.read()
    table.append(make_df(spark, ROWS, [(1, "a"), (2, None)]))
    assert_rows_equal(table.read(), [(1, "a"), (1, "a"), (2, None)])
    assert_rows_equal(snapshot_df, [(1, "a")])


@pytest.mark.parametrize(
    "change", ["replace", "append", "replace_keys", "replace_where"]
)
def test_failed_write_leaves_table_unchanged(spark, warehouse, change):
    table = warehouse.table("layer/rows")
    table.replace(make_df(spark, ROWS, [(1, "old")]))
    filter_args = {
        "replace_keys": [spark.range(100)],
        "replace_where": ["id < 100"],
    }.get(change, [])
    with pytest.raises(Exception, match="broken row"):
        getattr(table, change)(*filter_args, make_failing_df(spark))
    assert_rows_equal(table.read(), [(1, "old")])


def test_replace_keys_reads_and_rewrites_only_affected_partitions(
    spark, narrow_warehouse
):
    table = narrow_warehouse.table("state/last_matches")
    table.replace(make_df(spark, ROWS, [(1, "a"), (2, "b"), (None, "no id")]))
    unaffected_dirs = set(table.folders())
    table.append(make_df(spark, ROWS, [(13, "c"), (13, "c"), (14, "d"), (15, "e")]))
    keys_df = make_df(spark, "id BIGINT", [(13,), (15,), (26,)])
    with only_readable(narrow_warehouse, "1"):
        table.replace_keys(keys_df, make_df(spark, ROWS, [(13, "new"), (26, "new")]))
    assert unaffected_dirs < set(table.folders())
    expected = [
        (1, "a"),
        (2, "b"),
        (None, "no id"),
        (13, "new"),
        (14, "d"),
        (26, "new"),
    ]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(spark.read.parquet(*table.folders()), expected)


def test_read_keys_prunes_partitions(spark, warehouse, narrow_warehouse):
    df = spark.range(0, 200, 1, 1).selectExpr("id", "string(id) AS text")
    narrow_warehouse.table("state/last_matches").replace(df)
    table = warehouse.table("state/last_matches")
    result_df = table.read_keys(
        make_df(spark, "id BIGINT", [(5,), (7,), (150,), (999,)])
    )
    assert_rows_equal(result_df, [(5, "5"), (7, "7"), (150, "150")])
    assert (
        collect_scan_metrics(result_df, "last_matches").files == 2
        and table.read_keys(spark.range(0)).isEmpty()
    )


@pytest.mark.parametrize("tasks", ["8", "64"])
def test_skewed_match_is_written_by_multiple_tasks(spark, warehouse, tasks):
    skewed_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "7L AS match_id", "sha(string(id)) AS text"
    )
    with (
        session_setting(spark, "spark.sql.shuffle.partitions", tasks),
        session_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"
        ),
    ):
        warehouse.bronze_points.replace(skewed_df)
    assert (
        len(warehouse.bronze_points.folders()) == 1
        and len(warehouse.bronze_points.read().inputFiles()) == 8
    )


def test_append_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table("layer/rows")
    table.replace(make_df(spark, ROWS, [(1, "a")]))
    with pytest.raises(ValueError, match="text:int"):
        table.append(make_df(spark, "id BIGINT, text INT", [(2, 2)]))


def test_rewrite_does_not_lose_concurrently_appended_rows(spark, warehouse):
    table = warehouse.table("layer/rows")
    table.replace(spark.range(2))
    with pytest.raises(FileExistsError):
        table.rearrange(lambda df: table.append(spark.range(1)) or df)
    assert table.read().count() == 3


def test_resolves_latest_version_after_many_commits(spark, warehouse):
    table = warehouse.table("layer/rows")
    draft = table.write_draft(spark.range(1))
    for _ in range(25):
        table.publish(draft)
    assert table.version().number == 25


def test_publish_does_not_overwrite_existing_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_staging_area_uses_shared_dir_and_cleans_up_only_its_own_files(spark):
    shared_dir = Path(get_shared_dir(spark))
    existing_paths = set(shared_dir.iterdir())
    with staging_area(spark) as stage:
        assert (
            stage(spark.range(5)).count() == 5
            and len(set(shared_dir.iterdir()) - existing_paths) == 1
        )
    assert set(shared_dir.iterdir()) == existing_paths


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_report_overwrites_previous_export_and_handles_special_characters_and_nulls(
    spark, tmp_path
):
    schema = "text STRING, number DOUBLE"
    report_dir = str(tmp_path / "report")
    edge_case_rows = [(text, 1 / 3) for text in CSV_EDGE_CASE_TEXTS]
    write_report(
        make_df(spark, schema, [("earlier", 1.0)] * 9).repartition(9), report_dir
    )
    write_report(
        make_df(
            spark,
            schema,
            [*edge_case_rows, (None, 1.0), ("x", None), ("y", float("nan"))],
        ).coalesce(1),
        report_dir,
    )
    assert_rows_equal(
        read_report(spark, report_dir, schema),
        [*edge_case_rows, ("", 1.0), ("x", None), ("y", None)],
    )
    (csv_text,) = (path.read_text() for path in Path(report_dir).glob("*.csv"))
    assert csv_text.startswith("text,number\n") and csv_text.endswith(
        "\n,1.0\nx,\ny,\n"
    )


def test_failed_export_preserves_previous_report_and_removes_temp_files(
    spark, tmp_path
):
    report_dir = str(tmp_path / "report")
    write_report(make_df(spark, ROWS, [(1, "old")]), report_dir)
    with pytest.raises(Exception, match="broken row"):
        write_report(make_failing_df(spark), report_dir)
    assert_rows_equal(read_report(spark, report_dir, ROWS), [(1, "old")])
    assert [path.name for path in tmp_path.iterdir()] == ["report"]


@pytest.mark.parametrize(
    ("failing", "is_put_back"), [(["draft"], True), (["draft", "earlier"], False)]
)
def test_previous_report_is_readable_when_export_fails_between_renames(
    spark, tmp_path, monkeypatch, failing, is_put_back
):
    report_dir = tmp_path / "report"
    original_move_to = Folder.move_to
    write_report(make_df(spark, ROWS, [(1, "oldest")]), str(report_dir))
    write_report(make_df(spark, ROWS, [(1, "old")]), f"{report_dir}/")

    def move_or_fail(source, target_path):
        if any(f"report.{suffix}" in source._path.toString() for suffix in failing):
            raise OSError("stopped for the test")
        original_move_to(source, target_path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move_to", move_or_fail)
        write_report(make_df(spark, ROWS, [(1, "new")]), str(report_dir))
    assert report_dir.exists() == is_put_back
    assert_rows_equal(read_report(spark, str(report_dir), ROWS), [(1, "old")])
    write_report(
        read_report(spark, str(report_dir), ROWS).selectExpr("id + 1 AS id", "text"),
        str(report_dir),
    )
    assert_rows_equal(read_report(spark, str(report_dir), ROWS), [(2, "old")])


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_report_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_report(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_database_write_supports_overwrite_and_append(spark):
    table = DatabaseTable.from_session(spark, "layer", "texts")
    schema = f"{ROWS}, moment TIMESTAMP_NTZ"
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (2**63 - 1 - index, text, timestamp)
        for index, text in enumerate([*CSV_EDGE_CASE_TEXTS, "", None, "é" * 70_000])
    ]
    table.write(make_df(spark, "other BOOLEAN", [(True,)]))
    table.write(make_df(spark, schema, rows))
    table.write(
        make_df(spark, schema, [rows[0], (None, "no id", None)]).select(
            "moment", "text", "id"
        ),
        append=True,
    )
    expected = [*rows, rows[0], (None, "no id", None)]
    assert_rows_equal(table.read(spark, split_by="id"), expected)
    assert_rows_equal(table.query(spark, "SELECT * FROM layer.texts"), expected)
    assert table.read(spark).filter("text = 'a,b'").count() == 1


@pytest.mark.parametrize("append", [False, True])
def test_failed_write_leaves_database_unchanged(spark, append):
    table = DatabaseTable.from_session(spark, "layer", "kept")
    table.write(make_df(spark, ROWS, [(1, "old")]))
    with pytest.raises(Exception, match="broken row"):
        table.write(make_failing_df(spark), append=append)
    assert_rows_equal(table.read(spark), [(1, "old")])
    assert table.query(
        spark, "SELECT tablename FROM sys.systables WHERE tablename LIKE 'LOAD%'"
    ).isEmpty()


def test_database_write_reloads_when_task_retry_duplicates_rows(spark, monkeypatch):
    original_send = DatabaseTable._send

    def send_twice_on_first_call(*args):
        monkeypatch.undo()
        original_send(*args)
        return original_send(*args)

    monkeypatch.setattr(DatabaseTable, "_send", send_twice_on_first_call)
    table = DatabaseTable.from_session(spark, "layer", "retried")
    table.write(make_df(spark, ROWS, [(1, "once")]))
    assert_rows_equal(table.read(spark), [(1, "once")])


def test_database_read_balances_partitions_for_skewed_ids(spark):
    table = DatabaseTable.from_session(spark, "layer", "clumps")
    skewed_df = spark.range(2400).selectExpr(
        "if(id = 0, NULL, id + array(-(1L << 62), 5, 1L << 62)[int(id % 3)]) AS id"
    )
    table.write(skewed_df)
    assert_rows_equal(table.read(spark), skewed_df)
    partition_counts = table.read(spark).groupBy(spark_partition_id()).count().collect()
    assert (
        len(partition_counts) == table.connections
        and max(row["count"] for row in partition_counts) < 330
    )


def test_exists_distinguishes_connection_failure_from_missing_table(spark):
    assert not DatabaseTable.from_session(spark, "nowhere", "nothing").exists(spark)
    with pytest.raises(Exception, match="not found"):
        DatabaseTable("jdbc:derby:memory:never_created", "layer", "rows").exists(spark)


def test_database_settings_are_validated_on_init_and_hidden_from_repr():
    with pytest.raises(SettingsError, match="url, name"):
        DatabaseTable("", "bronze", "")
    with pytest.raises(SettingsError, match="plain"):
        DatabaseTable("jdbc:made-up", "bronze", "x; DROP TABLE y")
    assert "made-up" not in repr(
        DatabaseTable("jdbc:made-up", "bronze", "x", {"password": "made-up"})
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    mistyped_document = {
        "round": "one",
        "players": 5,
        "id": 1,
        "score": {"sets": [6, 4]},
    }
    documents = [mistyped_document, {"id": "2"}, 7, {"id": 3, "round": 2}]
    decoded_df = feeds.decode(
        make_match_files_df(spark, documents, '{"data": [{"id": 4, "round": NaN}]}'),
        feeds.MATCH_FEED,
    )
    valid_df = feeds.get_valid_documents(decoded_df).select(
        "position", "id", "round", "score"
    )
    assert_rows_equal(valid_df, [(1, 1, None, '{"sets":[6,4]}'), (4, 3, 2, None)])
    rejected_df = feeds.get_rejected_records(decoded_df, feeds.MATCH_FEED).select(
        "source_id", "position", "reason"
    )
    assert_rows_equal(
        rejected_df,
        [("1", 2, "missing_id"), ("1", 3, "missing_id"), ("2", None, "invalid_json")],
    )


def test_reads_bare_documents_and_json_lines_from_folder(spark, tmp_path):
    (tmp_path / "match-001.json").write_text(
        '{\n "id": 1,\n "name": "é}\\n{"\n}', encoding="utf-8"
    )
    (tmp_path / "match-002.json").write_text('{"id": 2}\r\n\n{"id": 3}\n')
    for path, mtime in zip(sorted(tmp_path.iterdir()), (9, 8)):
        os.utime(path, (mtime, mtime))
    files_df = landing.wrap_bare_documents(
        landing.read_json_folder(spark, str(tmp_path))
    )
    documents_df = feeds.get_valid_documents(
        feeds.decode(files_df, feeds.MATCH_FEED)
    ).orderBy("file_id", "position")
    assert collect_rows(documents_df.select("position", "id", "name")) == [
        (1, 2, None),
        (2, 3, None),
        (1, 1, "é}\n{"),
    ]
