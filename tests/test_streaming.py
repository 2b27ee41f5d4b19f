"""Tests that streaming jobs produce the same tables regardless of batching, row order and restarts."""

import random
import shutil
from collections import Counter
from datetime import UTC, date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fieldmetrics import Store, Warehouse
from fieldmetrics.sources.schemas import FACT_INPUTS, FACT_YIELD, YIELD_INBOX
from fieldmetrics.sources.tables import table_path
from fieldmetrics.streaming import jobs
from fieldmetrics.streaming.runner import read_stream
from tests.support import (
    CrashAfterCommitStore,
    CrashBeforeCommitStore,
    make_df,
    local_path,
    values,
    make_warehouse,
)


def make_snapshot_reader(merge_on_read_table, *other_tables):
    return lambda snapshot: [
        merge_on_read_table.read(snapshot),
        *map(snapshot.read, other_tables),
    ]


@pytest.mark.parametrize(
    ("job", "tables", "results"),
    [
        (
            jobs.take_in_yields,
            [YIELD_INBOX],
            lambda snapshot: [jobs.hourly_intake(snapshot)],
        ),
        (
            jobs.track_weekly_kpis,
            [FACT_YIELD],
            make_snapshot_reader(jobs.LIVE_WEEKLY_KPIS, jobs.LATE_WEEKLY_REPORTS),
        ),
        (jobs.track_farm_status, [FACT_YIELD], make_snapshot_reader(jobs.FARM_STATUS)),
        (jobs.track_input_spend, [FACT_INPUTS], make_snapshot_reader(jobs.INPUT_SPEND)),
        (
            jobs.match_inputs_to_yields,
            [FACT_YIELD, FACT_INPUTS],
            make_snapshot_reader(jobs.INPUT_YIELD_MATCH),
        ),
    ],
)
def test_out_of_order_batches_with_crashes_match_single_batch(
    spark, odd_folder, tmp_path, job, tables, results
):
    if len(tables) == 1:
        job = partial(job, dimensions=lambda: Warehouse.from_folder(spark, odd_folder))

    def write_input_batch(batch_id):
        for table in tables:
            arrow_table = pq.read_table(table_path(odd_folder, table))
            shuffled_indices = random.Random(0).sample(
                range(len(arrow_table)), len(arrow_table)
            )
            (tmp_path / table.name).mkdir(exist_ok=True)
            pq.write_table(
                arrow_table.take(shuffled_indices[batch_id::3]),
                tmp_path / table.name / f"{batch_id}.parquet",
            )

    def run_job(store, files_per_batch=1):
        streams = (
            read_stream(spark, tmp_path / table.name, table, files_per_batch)
            for table in tables
        )
        job(store, *streams).awaitTermination()
        return [Counter(result_df.collect()) for result_df in results(store.snapshot())]

    for batch_id, crashing_store_cls in enumerate(
        (CrashAfterCommitStore, CrashBeforeCommitStore)
    ):
        write_input_batch(batch_id)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_job(crashing_store_cls(spark, tmp_path / "interrupted"))
    write_input_batch(2)
    resumed_results = run_job(Store(spark, tmp_path / "interrupted"))
    assert all(resumed_results) and resumed_results == run_job(
        Store(spark, tmp_path / "clean"), files_per_batch=None
    )


def run_stream_batch(spark, store, folder, job, rows, first_id=1):
    make_df(spark, FACT_YIELD, rows, first_id).write.mode("append").parquet(str(folder))
    job(
        store, read_stream(spark, folder, FACT_YIELD), lambda: make_warehouse(spark)
    ).awaitTermination()


def test_report_lateness_depends_only_on_its_own_dates(spark, store, tmp_path):
    arrivals = [
        (1, datetime(2025, 1, 15, tzinfo=UTC)),
        (2, None),
        (4, datetime(2025, 1, 15, 0, 0, 1, tzinfo=UTC)),
    ]
    rows = [
        {"period_type": "WEEKLY", "yield_mt": y, "created_at": created_at}
        for y, created_at in arrivals
    ]
    run_stream_batch(spark, store, tmp_path / "in", jobs.track_weekly_kpis, rows)
    weekly_kpis_df = jobs.LIVE_WEEKLY_KPIS.read(store.snapshot())
    assert values(weekly_kpis_df, "week_start_date", "week_yield_mt") == [
        (date(2024, 12, 30), 3)
    ]
    assert values(store.read(jobs.LATE_WEEKLY_REPORTS), "yield_mt") == [4]


def test_late_report_updates_previous_status_but_not_current_status(
    spark, store, tmp_path
):
    def make_report(date_id, yield_mt):
        return {"date_id": date_id, "yield_mt": yield_mt, "target_yield_mt": 100}

    def read_status():
        columns = ("n_reports", "report_date", "performance_flag", "previous_flag")
        return values(jobs.FARM_STATUS.read(store.snapshot()), *columns)

    run_stream_batch(
        spark,
        store,
        tmp_path / "in",
        jobs.track_farm_status,
        [make_report(20250101, 10), make_report(20250301, 99)],
    )
    assert read_status() == [(2, date(2025, 3, 1), "On Track", "Below Target")]
    run_stream_batch(
        spark,
        store,
        tmp_path / "in",
        jobs.track_farm_status,
        [make_report(20250201, 85)],
        first_id=3,
    )
    assert read_status() == [(3, date(2025, 3, 1), "On Track", "At Risk")]


def test_single_report_batch_writes_one_status_row(spark, store, tmp_path):
    initial_rows = [
        {"farm_id": farm, "crop_id": crop, "yield_mt": 1}
        for farm in (1, 2, 3, 4)
        for crop in (1, 2, 3)
    ]
    run_stream_batch(
        spark, store, tmp_path / "in", jobs.track_farm_status, initial_rows
    )
    initial_folders = store.snapshot().folders(jobs.FARM_STATUS.name)
    run_stream_batch(
        spark,
        store,
        tmp_path / "in",
        jobs.track_farm_status,
        [{"yield_mt": 2}],
        first_id=20,
    )
    *existing_folders, delta_folder = store.snapshot().folders(jobs.FARM_STATUS.name)
    assert (
        existing_folders == initial_folders
        and spark.read.parquet(delta_folder).count() == 1
    )
    assert sorted(
        values(jobs.FARM_STATUS.read(store.snapshot()), "n_reports", "yield_mt")
    ) == [(1, 1)] * 11 + [(2, 2)]


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_rows(
    spark, store, tmp_path
):
    run_stream_batch(
        spark, store, tmp_path / "in", jobs.track_farm_status, [{"yield_mt": 1}]
    )
    restored_root = shutil.copytree(
        local_path(store.root),
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_streams"),
    )
    with pytest.raises(StreamingQueryException, match="LostCheckpointError"):
        run_stream_batch(
            spark,
            Store(spark, restored_root),
            tmp_path / "in",
            jobs.track_farm_status,
            [{"yield_mt": 2}],
            first_id=2,
        )
