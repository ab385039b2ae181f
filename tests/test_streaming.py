"""Tests for streaming jobs with late-arriving data and micro-batches that fail after partial writes."""

import json
from datetime import datetime

import pytest

from dinemart.catalog import STREAMING_JOBS
from dinemart.plans.ingest import read_with_quarantine
from dinemart.sources.dumps import DUMP_FORMATS, FORMAT_OPTIONS, Dumps
from dinemart.sources.parquet_warehouse import ParquetWarehouse
from dinemart.streaming import checkins, queries
from dinemart.streaming.checkins import RUNS_TABLE, current_bursts
from dinemart.streaming.history import build_date_range_filter
from dinemart.streaming.listing import LISTING_TABLE, compact_listing, current_listing
from dinemart.streaming.reviews import REVIEWS_TABLE
from dinemart.streaming.runner import StreamTarget
from dinemart.streaming.tips import MATCHES, WINDOWS
from tests.support import assert_rows, make_df, count_scanned_rows

# Maps each streaming job to its equivalent snapshot query and a function that reads the job's output.
STREAM_QUERIES_AND_READERS = {
    "listing": (queries.stream_listing_upsert, current_listing),
    "checkin-counter": (
        queries.stream_checkin_counter,
        lambda warehouse: warehouse.read("fact"),
    ),
    "checkin-bursts": (queries.stream_checkin_bursts, current_bursts),
    "reviews": (
        queries.stream_review_load,
        lambda warehouse: read_with_quarantine(warehouse, REVIEWS_TABLE),
    ),
    "tip-windows": (
        queries.stream_tip_rolling_counts,
        lambda warehouse: warehouse.read(WINDOWS),
    ),
    "visits": (
        queries.stream_tip_review_match,
        lambda warehouse: warehouse.read(MATCHES),
    ),
}


class CrashAfterCommitWarehouse(ParquetWarehouse):
    """Warehouse that simulates a crash immediately after each commit that has a load ID."""

    def _commit(self, table, df, mode, load_id):
        super()._commit(table, df, mode, load_id)
        if load_id:
            raise InterruptedError(f"died after {table}")


def append_to_dump(dumps: Dumps, name: str, rows: list) -> None:
    file_format = DUMP_FORMATS[name]
    writer = make_df(dumps.spark, name, rows).write.options(
        **FORMAT_OPTIONS[file_format]
    )
    writer.save(dumps.path(name), file_format, mode="append")


def test_late_checkin_merges_two_bursts(spark, warehouse, tmp_path):
    dumps = Dumps(spark, str(tmp_path / "dumps"))
    target = StreamTarget(warehouse, str(tmp_path / "checkpoint"))

    def ingest_and_get_bursts(*records: tuple[str, list[str]]):
        append_to_dump(
            dumps,
            "checkin",
            [
                (key, ", ".join(f"2020-01-01 {time}:00" for time in times))
                for key, times in records
            ],
        )
        STREAMING_JOBS["checkin-bursts"].start(dumps, target).awaitTermination()
        return current_bursts(warehouse)

    def make_burst(
        business_id: str, start_hour: int, end_hour: int, checkin_count: int
    ) -> tuple:
        return (
            business_id,
            datetime(2020, 1, 1, start_hour),
            datetime(2020, 1, 1, end_hour),
            checkin_count,
        )

    early_times = ["08:00", "08:30", "09:00"]
    late_times = ["10:00", "10:30", "11:00"]
    unmerged_bursts = [
        make_burst("a", 8, 9, 3),
        make_burst("a", 10, 11, 3),
        make_burst("b", 8, 9, 3),
    ]
    assert_rows(
        ingest_and_get_bursts(("a", early_times + late_times), ("b", early_times)),
        unmerged_bursts,
    )
    assert_rows(
        ingest_and_get_bursts(("a", ["09:30"])),
        [make_burst("a", 8, 11, 7), make_burst("b", 8, 9, 3)],
    )


def test_single_checkin_batch_reads_and_writes_only_adjacent_runs(spark, tmp_path):
    dumps = Dumps(spark, str(tmp_path / "dumps"))
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    target = StreamTarget(warehouse, str(tmp_path / "checkpoint"))
    for year in (2019, 2020, 2021):
        times = ", ".join(
            f"{year}-05-{day:02d} 12:{minute}0:00"
            for day in range(1, 31)
            for minute in range(3)
        )
        append_to_dump(dumps, "checkin", [("busy", times)])
        STREAMING_JOBS["checkin-bursts"].start(dumps, target).awaitTermination()

    late_ts = datetime(2020, 5, 7, 12, 45)
    slots_df = make_df(
        spark,
        "business_id string, started_at timestamp_ntz, ended_at timestamp_ntz",
        [("busy", late_ts, late_ts)],
    )
    adjacent_runs_df = checkins._read_adjacent_runs(warehouse, slots_df)
    assert (
        adjacent_runs_df.count() == 3
        and 3 <= count_scanned_rows(adjacent_runs_df) <= 30
    )

    append_to_dump(dumps, "checkin", [("busy", str(late_ts))])
    STREAMING_JOBS["checkin-bursts"].start(dumps, target).awaitTermination()
    assert warehouse.read(RUNS_TABLE).count() == 90 + 2
    assert_rows(
        current_bursts(warehouse).groupBy("checkins").count(), [(3, 89), (4, 1)]
    )


def test_listing_batch_does_not_read_listing_table(
    spark, warehouse, tmp_path, monkeypatch
):
    dumps = Dumps(spark, str(tmp_path / "dumps"))
    target = StreamTarget(warehouse, str(tmp_path / "checkpoint"))
    original_read, tables_read = warehouse.read, []
    monkeypatch.setattr(
        warehouse,
        "read",
        lambda table: tables_read.append(table) or original_read(table),
    )

    def make_line(line_id: int, month: int, business_id: str, categories: str) -> tuple:
        return (
            line_id,
            datetime(2024, month, 1),
            json.dumps({"business_id": business_id, "categories": categories}),
        )

    first_batch = [
        make_line(1, 2, "moves", "Restaurants"),
        make_line(2, 2, "closes", "Restaurants"),
        make_line(3, 2, "shop", "Florists"),
    ]
    second_batch = [
        make_line(4, 3, "moves", "Restaurants"),
        make_line(5, 3, "closes", "Bars"),
        make_line(6, 1, "shop", "Restaurants"),
    ]
    for lines in (first_batch, second_batch):
        append_to_dump(dumps, "business_lines", lines)
        STREAMING_JOBS["listing"].start(dumps, target).awaitTermination()
    assert LISTING_TABLE not in tables_read
    compact_listing(warehouse)
    assert warehouse.read(LISTING_TABLE).count() == 3
    assert_rows(
        current_listing(warehouse).select("business_id", "line_id"), [("moves", 4)]
    )


def test_date_range_filter_covers_sparse_dates_and_their_margins(spark):
    days_df = spark.range(10_000).selectExpr(
        "id", "if(id = 0, NULL, date_from_unix_date(int(id))) AS day"
    )
    batch_df = days_df.filter("id % 400 = 0")
    matched_ids = {
        row.id
        for row in days_df.filter(
            build_date_range_filter(batch_df, "day", margin=1)
        ).collect()
    }
    assert matched_ids >= {0} | {
        day + offset for day in range(400, 10_000, 400) for offset in (-1, 0, 1)
    }
    assert len(matched_ids) < 5_000
