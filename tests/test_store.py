"""Tests for commits, partition replacement, row numbering, the fact layout and CSV exports."""

import csv
from datetime import date
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from fieldmetrics.cli import compact_command
from fieldmetrics.operators.merging import MergeOnReadTable
from fieldmetrics.operators.numbering import number_rows
from fieldmetrics.plans import analysis
from fieldmetrics.plans.outputs import publish
from fieldmetrics.sources.csv_files import export_csv
from fieldmetrics.sources.files import Folder
from fieldmetrics.sources.store import ConcurrentWriteError
from fieldmetrics.sources.tables import literal_table
from fieldmetrics.streaming.jobs import MERGE_ON_READ_TABLES
from tests.odd_tables import NAMES
from tests.support import (
    Stopped,
    local_path,
    make_monthly_series,
    make_panel,
    settings,
    run_and_crash_before_commit,
    values,
)


def read_csv_records(folder: Path) -> list[dict]:
    """Read the records of all CSV files under a folder, recursively and in path order."""
    records = []
    for path in sorted(folder.rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            records += list(csv.DictReader(csv_file))
    return records


def test_multi_table_transaction_is_atomic(spark, store):
    def write_tables(target_store, row_count):
        with target_store.transaction() as txn:
            txn.replace("a", spark.range(row_count))
            txn.append("b", spark.range(row_count))

    write_tables(store, 1)
    first_snapshot = store.snapshot()
    run_and_crash_before_commit(
        store, lambda target_store: write_tables(target_store, 10)
    )
    assert (store.read("a").count(), store.read("b").count()) == (1, 1)
    write_tables(store, 10)
    assert (store.read("a").count(), store.read("b").count()) == (10, 11)
    assert (first_snapshot.read("a").count(), first_snapshot.read("b").count()) == (
        1,
        1,
    )

    unused_folders = store.snapshot().unused_folders()
    assert len(unused_folders) == 3 and first_snapshot.folders("a")[0] in unused_folders
    assert all(local_path(folder).is_dir() for folder in unused_folders)


def test_replace_partitions_overwrites_only_written_partitions(spark, store):
    for partitions, letters in (([1, 2], ["a", "b"]), ([2, 3], ["c", "d"])):
        with store.transaction() as txn:
            txn.replace_partitions(
                "t", literal_table(spark, part=partitions, value=letters), ["part"]
            )
    assert sorted(values(store.read("t"))) == [(1, "a"), (2, "c"), (3, "d")]


@pytest.mark.parametrize("other_table", ["t", "u"])
def test_concurrent_write_fails_without_committing(spark, store, other_table):
    with pytest.raises(ConcurrentWriteError), store.transaction() as stale_txn:
        stale_txn.append("t", spark.range(5))
        publish(store, other_table, spark.range(2))
    assert {name: store.read(name).count() for name in store.snapshot().tables} == {
        other_table: 2
    }


def test_snapshot_returns_latest_commit(store):
    for version in range(1, 20):
        with store.transaction() as txn:
            txn.progress["runs"] = version
        assert (store.snapshot().version, store.snapshot().progress) == (
            version,
            {"runs": version},
        )


def test_merge_on_read_table_writes_deltas_and_compaction_merges_them(
    spark, store, monkeypatch
):
    table = MergeOnReadTable.of_sums("t", ["id"], lambda df: df)
    monkeypatch.setitem(MERGE_ON_READ_TABLES, "t", table)
    folders_by_batch = []
    for batch_id in range(16):
        with store.transaction() as txn:
            table.add(
                txn,
                spark.range(1 if batch_id else 1_000, numPartitions=1).selectExpr(
                    "id", "1.0 AS n"
                ),
            )
        folders_by_batch.append(txn.folders("t"))
        if batch_id == 11:
            assert [compact_command(spark, store.root) for _ in range(2)] == [
                "11 folders fewer",
                "0 folders fewer",
            ]
            assert store.read("t").count() == 1_000
    assert [len(folders) for folders in folders_by_batch] == [
        *range(1, 13),
        *range(2, 6),
    ]
    assert (
        txn.read("t", folders_by_batch[1][1:]).count()
        == txn.read("t", folders_by_batch[-1][-1:]).count()
        == 1
    )
    assert values(table.read(txn).orderBy("id")) == [
        (0, 16),
        *((key, 1) for key in range(1, 1_000)),
    ]


def test_schema_mismatch_and_unknown_table_raise_errors(spark, store):
    publish(store, "t", spark.range(2))
    with pytest.raises(ValueError, match="is stored as"), store.transaction() as txn:
        txn.append("t", spark.range(2).selectExpr("string(id) AS id"))
    with pytest.raises(LookupError, match="no table 'u'"):
        store.read("u")


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(5_000, numPartitions=6).selectExpr("id", "id * 7919 % 5000 AS key")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, row_count = number_rows(df, ["key"], "number", start=100)
    assert (row_count, numbered_df.rdd.getNumPartitions()) == (5_000, 8)
    assert numbered_df.filter("number = key + 100").count() == 5_000


def test_export_round_trips_as_standard_csv(spark, tmp_path):
    amounts = ([12345678.9, 0.00001, None, -0.5] * len(NAMES))[: len(NAMES)]
    df = literal_table(
        spark, farm=NAMES, day=[date(2025, 1, 2)] * len(NAMES), amount=amounts
    ).orderBy("farm")
    export_csv(spark.range(30, numPartitions=3), tmp_path / "an export")
    (tmp_path / "an export" / "notes.txt").write_text("someone else's file")
    assert values(export_csv(df, tmp_path / "an export").orderBy("farm")) == values(df)

    records = read_csv_records(tmp_path / "an export")
    assert [record["farm"] for record in records] == sorted(NAMES)
    assert {record["day"] for record in records} == {"2025-01-02"}
    assert {record["amount"] for record in records} == {
        "12345678.9",
        "0.00001",
        "",
        "-0.5",
    }
    assert (tmp_path / "an export" / "notes.txt").exists()


def test_export_folder_contains_only_last_successful_export(spark, tmp_path):
    def read_exported_ids():
        return [int(record["id"]) for record in read_csv_records(tmp_path / "export")]

    export_csv(spark.range(120, numPartitions=12), tmp_path / "export")
    failing_df = spark.range(500, 600, numPartitions=4).selectExpr(
        "if(id = 599, raise_error('stop'), id) AS id"
    )
    with pytest.raises(SparkRuntimeException):
        export_csv(failing_df, tmp_path / "export")
    assert read_exported_ids() == list(range(120))
    export_csv(spark.range(900, 910, numPartitions=2), tmp_path / "export")
    assert read_exported_ids() == list(range(900, 910))
    assert (
        export_csv(spark.range(0), tmp_path / "export").isEmpty()
        and not read_exported_ids()
    )


def test_export_retry_recovers_from_crash_between_file_renames(
    spark, tmp_path, monkeypatch
):
    def read_exported_ids():
        return [int(record["id"]) for record in read_csv_records(tmp_path / "export")]

    def failing_rename(
        folder, name, new_name, replace=False, original_rename=Folder.rename
    ):
        if new_name.endswith("2.csv"):
            raise Stopped
        original_rename(folder, name, new_name, replace)

    export_csv(spark.range(5, numPartitions=5), tmp_path / "export")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "rename", failing_rename)
        export_csv(spark.range(10, 14, numPartitions=4), tmp_path / "export")
    assert read_exported_ids() == [10, 11, 2, 3, 4]
    export_csv(spark.range(10, 14, numPartitions=4), tmp_path / "export")
    assert read_exported_ids() == [10, 11, 12, 13]


def test_refresh_exports_includes_valid_uploads(spark, store, tmp_path):
    # The second line is intentionally malformed.
    lines = ["2022-07-01,A,Maize,7,,,,,", "too,short"]
    uploads_df = literal_table(
        spark, line_id=[1, 2], file_name=["a.csv"] * 2, line_text=lines
    )
    panel = make_panel(spark, make_monthly_series("A", range(1, 7)))
    paths = (tmp_path / "kpis", tmp_path / "forecast")
    for batch_df, months in ((None, 6), (uploads_df, 7)):
        analysis.refresh_exports(store, panel, batch_df, *paths)
        assert [
            float(record["yield_mt"]) for record in read_csv_records(paths[0])
        ] == list(range(1, months + 1))
        assert [
            float(record["forecast_mt"]) for record in read_csv_records(paths[1])
        ] == list(range(months + 1, months + 7))
    assert values(store.read(analysis.MALFORMED), "line_text") == ["too,short"]
