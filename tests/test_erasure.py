"""Erasing users from stored tables."""

import os
import tempfile
from collections import Counter
from pathlib import Path

import pytest

from reviewmart.plans import erasure
from reviewmart.plans.load import WAREHOUSE_TABLES, committed_lake_tables, load_warehouse_lake, read_lake_table


@pytest.fixture()
def warehouse(spark, data_root):
    target = tempfile.mkdtemp(prefix="erase-")
    load_warehouse_lake(spark, os.path.join(data_root, "odd"), target, "first")
    return target


def contents(spark, target):
    return {t: Counter(tuple(r) for r in read_lake_table(spark, target, t).collect()) for t in WAREHOUSE_TABLES}


def versions(spark, target):
    return {r.table_name: r.path for r in committed_lake_tables(spark, target).collect()}


def some_users(spark, target):
    ids = [r.user_id for r in read_lake_table(spark, target, "users").orderBy("user_id").limit(40).collect()]
    return set(ids), spark.createDataFrame([(i,) for i in [*ids, ids[0], None]], "user string")


def expected(before, ids):
    position = {"faits": [1], "users": [0], "elite": [0], "friend": [0, 1]}
    return {t: Counter({r: n for r, n in rows.items() if not ids & {r[i] for i in position.get(t, [])}}) for t, rows in before.items()}


def stored_ids(spark, target, table, column):
    """Every value of a column in any file of a table, current or not."""
    files = [str(f) for f in (Path(target) / table).rglob("*.parquet")]
    return {r[0] for r in spark.read.parquet(*files).select(column).distinct().collect()}


def test_no_file_holds_an_erased_row(spark, warehouse):
    before = contents(spark, warehouse)
    ids, listed = some_users(spark, warehouse)
    report = {r.table_name: (r.rows_removed, r.rows_left) for r in erasure.erase_users(spark, warehouse, listed, "one").collect()}
    after = contents(spark, warehouse)
    assert after == expected(before, ids)
    assert report == {t: (before[t].total() - after[t].total(), after[t].total()) for t in before}
    assert report["users"][0] >= 40 and report["business"][0] == 0
    for table, columns in erasure.USER_COLUMNS.items():
        for column in columns:
            assert not ids & stored_ids(spark, warehouse, table, column)
    kept = versions(spark, warehouse)
    again = erasure.erase_users(spark, warehouse, listed, "two").collect()
    assert not any(r.rows_removed for r in again) and versions(spark, warehouse) == kept


@pytest.mark.parametrize("step", ["write_lake_folder", "commit_lake_table", "remove_written"])
def test_stopped_erasure_goes_on(spark, warehouse, monkeypatch, step):
    before = contents(spark, warehouse)
    ids, listed = some_users(spark, warehouse)
    real, calls = getattr(erasure, step), []

    def stop(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return real(*args)

    with monkeypatch.context() as patched:
        patched.setattr(erasure, step, stop)
        with pytest.raises(KeyboardInterrupt):
            erasure.erase_users(spark, warehouse, listed, "one")
    report = erasure.erase_users(spark, warehouse, listed, "one").collect()
    after = contents(spark, warehouse)
    assert after == expected(before, ids)
    assert {r.table_name: r.rows_removed for r in report} == {t: before[t].total() - after[t].total() for t in before}
    assert not ids & stored_ids(spark, warehouse, "faits", "user_id") and not ids & stored_ids(spark, warehouse, "friend", "friend_id")


def test_versions_of_other_processes_are_only_listed(spark, warehouse, monkeypatch):
    old = versions(spark, warehouse)["users"]
    monkeypatch.setattr("reviewmart.workspace._written_here", set())
    erasure.erase_users(spark, warehouse, some_users(spark, warehouse)[1], "one").collect()
    assert erasure.superseded_folders(spark, warehouse, "users") == [old] and Path(old).exists()
