"""Helpers for checking which files Spark actually scans and how many rows it shuffles."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame

from matchflow.sources.warehouse import Warehouse


class ScanMetrics(NamedTuple):
    files: int
    rows: int


def collect_scan_metrics(df: DataFrame, path_substring: str) -> ScanMetrics:
    """Execute `df` and sum the files and rows read by Parquet scans whose path contains `path_substring`."""

    def find_scans(node) -> Iterator:
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from find_scans(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from find_scans(node.plan())
        elif node.nodeName().startswith("Scan parquet") and path_substring in str(
            node.relation().location().rootPaths()
        ):
            yield node
        for index in range(node.children().size()):
            yield from find_scans(node.children().apply(index))

    fresh_df = df.select("*")
    fresh_df.collect()
    metrics = [
        scan.metrics()
        for scan in find_scans(fresh_df._jdf.queryExecution().executedPlan())
    ]
    return ScanMetrics(
        *(
            sum(scan_metrics.apply(name).value() for scan_metrics in metrics)
            for name in ("numFiles", "numOutputRows")
        )
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(index))
            for index in range(node.children().size())
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return sum_shuffle_records(fresh_df._jdf.queryExecution().executedPlan())


@contextmanager
def only_readable(warehouse: Warehouse, *labels: str) -> Iterator[None]:
    """Temporarily corrupt the files of partitions not in `labels`, so any job that reads them fails.

    Silver match files keep their Parquet footers because lookups rely on the id statistics stored there.
    """
    originals = {}
    for path in Path(warehouse.root).rglob("*.parquet"):
        if set(re.findall(r"(?:id_range|year_month)=([^/]+)", str(path))) - set(labels):
            checksum_path = path.with_name(f".{path.name}.crc")
            content = path.read_bytes()
            originals |= {path: content, checksum_path: checksum_path.read_bytes()}
            footer_size = (
                8 + int.from_bytes(content[-8:-4], "little")
                if "silver/fact_match" in str(path)
                else 0
            )
            path.write_bytes(
                bytes(len(content) - footer_size)
                + content[len(content) - footer_size :]
            )
            checksum_path.write_bytes(b"")
    assert originals, "there is no other partition to keep away from"
    try:
        yield
    finally:
        for path, content in originals.items():
            path.write_bytes(content)
