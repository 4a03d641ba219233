"""Every report over empty tables: no failure, and empty (or all-NULL) results."""

from __future__ import annotations

import inspect
import os

import pytest

from erario.plans import file_reports, ledger_reports
from erario.schema import TABLE_SCHEMAS

LEDGER = [n for n, f in inspect.getmembers(ledger_reports, inspect.isfunction)
          if f.__module__ == ledger_reports.__name__ and not n.startswith("_")]
FILES = ["archive_scan", "archive_expand", "preamble_years", "report_rows", "malformed_report_lines",
         "refiling_changes", "duplicate_report_files", "filing_delays", "ingest_archives", "build_gold",
         "quarantine_split", "merge_refilings", "ingest_report_lines"]


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.mark.parametrize("name", LEDGER)
def test_ledger_reports_on_empty_tables(spark, empty_root, name):
    rows = getattr(ledger_reports, name)(spark, empty_root).collect()
    if name == "year_bounds":
        assert [tuple(r) for r in rows] == [(None, None)]
    elif name in ("profile_summary", "profile_describe"):
        assert len(rows) == 13
    else:
        assert rows == []


@pytest.mark.parametrize("name", FILES)
def test_file_reports_on_empty_tables(spark, empty_root, name):
    assert getattr(file_reports, name)(spark, empty_root).collect() == []


def test_metrics_on_empty_tables(spark, empty_root):
    assert [tuple(r) for r in file_reports.ingest_metrics(spark, empty_root).collect()] == [(0, 0, 0)]
