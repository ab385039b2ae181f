"""End-to-end CLI tests, from source dumps to a fully loaded warehouse."""

from collections.abc import Callable
from pathlib import Path

import pytest

from dinemart.catalog import BATCH_JOBS, discover_queries
from dinemart.cli import main
from dinemart.sources.parquet_warehouse import ParquetWarehouse
from tests.odd_rows import BUSINESS, PIZZA
from tests.support import assert_rows


@pytest.fixture
def run(spark, workspace, capsys) -> Callable[..., str]:
    """Provide a function that runs a command on the edge-case workspace, asserts success and returns stdout."""
    setting_names = ("dumps", "stages", "warehouse", "warehouse_base")
    path_options = [
        f"--{name.replace('_', '-')}={getattr(workspace.settings, name)}"
        for name in setting_names
    ]

    def run_command(*command: object) -> str:
        assert main([*path_options, *map(str, command)], spark) == 0
        return capsys.readouterr().out

    return run_command


def test_refresh_steps_run_individually(run, workspace):
    run("listing", "--store", "restaurants_filtered")
    for stage in ("attributes_added", "ambience_added", "final"):
        run("stage", stage)
    assert "etat" in run("preview", "final")
    assert "dim_geographie has 11 rows (+1)" in run(
        "dimension", "dim_geographie", "--mode", "missing"
    )
    assert workspace.warehouse.read("dim_geographie").count() == 11
    assert (
        run("counters") == run("counters", "--only", "tip") == "10 fact rows updated\n"
    )
    assert run("counters", "--active-only") == "7 fact rows updated\n"
    assert PIZZA in run("preview")


def test_stopped_refresh_resumes_by_run_name(run, workspace):
    run("refresh", "monday", "--stop-after", "dim_geographie")
    assert "rows_after" in run("refresh", "monday")
    assert workspace.warehouse.read("dim_geographie").count() == 15
    run("refresh", "tuesday", "--only-missing", "--stop-after", "dim_geographie")
    assert workspace.warehouse.read("dim_geographie").count() == 15


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job_writes_to_warehouse(run, workspace, name):
    run("load", name)
    assert list(Path(workspace.settings.warehouse).glob("*/*/_SUCCESS"))


def test_newest_listings_load_into_freshly_bootstrapped_warehouse(
    spark, odd_dumps, tmp_path
):
    for job_name in ("bootstrap", "newest-listings"):
        assert (
            main(
                ["--dumps", odd_dumps, "--warehouse", str(tmp_path), "load", job_name],
                spark,
            )
            == 0
        )
    assert (
        ParquetWarehouse(spark, str(tmp_path)).read("business").count()
        == len(BUSINESS) + 1
    )


def test_malformed_dump_lines_are_counted_and_quarantined(spark, tmp_path, capsys):
    # The malformed lines are synthetic test data.
    (tmp_path / "users.json").write_text(
        '{"user_id": "u"}\n{"user_id": "cut\nnot JSON\n'
    )
    for command in (["community", "--only", "user"], ["dumps", "--only", "users"]):
        assert (
            main(
                ["--dumps", str(tmp_path), "--warehouse", str(tmp_path), *command],
                spark,
            )
            == 0
        )
    assert capsys.readouterr().out.splitlines() == [
        "2 broken lines in the users dump, kept in users_dump_quarantine",
        "users: 1 lines loaded, 2 broken",
    ]
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    assert warehouse.read("user").count() == warehouse.read("users_dump").count() == 1
    assert_rows(
        warehouse.read("users_dump_quarantine"),
        [("users", '{"user_id": "cut'), ("users", "not JSON")],
    )


def test_stream_quarantines_malformed_lines_exactly_once_across_runs(
    spark, tmp_path, caplog
):
    # The malformed lines are synthetic test data.
    valid_line = '{"business_id": "b", "date": "2020-01-01 10:00:00"}\n'
    command = [
        "--dumps",
        tmp_path,
        "--warehouse",
        tmp_path,
        "stream",
        "checkin-bursts",
        tmp_path / "checkpoint",
    ]
    (tmp_path / "checkin.json").mkdir()
    for i, content in enumerate(
        [valid_line + '{"business_id": "cut\n', "not JSON\nnot JSON\n"]
    ):
        (tmp_path / "checkin.json" / f"{i}.json").write_text(content)
        assert main(list(map(str, command)), spark) == 0
    quarantine_df = ParquetWarehouse(spark, str(tmp_path)).read(
        "checkin_bursts_stream_quarantine"
    )
    assert_rows(
        quarantine_df,
        [
            ("checkin", '{"business_id": "cut'),
            ("checkin", "not JSON"),
            ("checkin", "not JSON"),
        ],
    )
    assert "2 broken lines, kept in checkin_bursts_stream_quarantine" in caplog.messages


def test_extract_activity_and_raw_line_commands(spark, run, workspace, tmp_path):
    run("extract", tmp_path / "extract")
    assert (
        main(
            ["--dumps", str(tmp_path / "extract"), "extract", f"{tmp_path}/./extract/"],
            spark,
        )
        == 1
    )
    assert spark.read.text(str(tmp_path / "extract" / "business.json")).count() == 6
    run(
        "activity",
        tmp_path / "activity",
        1,
        "--since",
        "2020-03-15",
        "--until",
        "2020-04-01",
    )
    assert [
        partition.name for partition in (tmp_path / "activity").glob("month=*")
    ] == ["month=2020-03-01"]
    run("listing", "--from-lines")
    assert PIZZA in run("preview", "final")


def test_community_stream_and_export_commands(spark, run, tmp_path):
    assert "friend" in run("community")
    run("stream", "checkin-counter", tmp_path / "checkpoint")
    run("export", tmp_path / "flat")
    assert (
        spark.read.parquet(str(tmp_path / "flat"))
        .filter(f"business_id = '{PIZZA}'")
        .first()
        .nbchekin
        == 15
    )


def test_queries_run_on_snapshot_of_dumps_and_warehouse(spark, run, tmp_path):
    run("counters")
    assert "users" in run("snapshot", tmp_path / "snapshot")
    for name, expected_count in {
        "friend_list_audit": 5,
        "counter_drift_report": 0,
    }.items():
        run("query", name, tmp_path / "snapshot", "--output", tmp_path / name)
        assert spark.read.parquet(str(tmp_path / name)).count() == expected_count


def test_failures_print_error_and_return_nonzero_exit_code(spark, tmp_path, capsys):
    assert main(["preview"], spark) == 1
    assert "no warehouse setting" in capsys.readouterr().err
    assert main(["--warehouse", str(tmp_path), "preview"], spark) == 1
    assert "no table fact" in capsys.readouterr().err
    assert main(["query", "friend_list_audit", str(tmp_path)], spark) == 1
    assert "users.parquet" in capsys.readouterr().err


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"\n{name} " in help_text for name in discover_queries())
