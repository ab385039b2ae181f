"""Tests for dump formats, settings and scratch storage. All strings, malformed lines and passwords are synthetic."""

import math
import random
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from dinemart.errors import DumpError, SettingError
from dinemart.settings import Settings
from dinemart.sources import paths
from dinemart.sources.database import get_sandbox_database_url
from dinemart.sources.dumps import Dumps
from dinemart.sources.scratch import (
    materialize,
    materialize_with_count,
    release,
    get_shared_folder,
)
from tests.support import assert_rows, make_df, session_config

SPECIAL_CHARACTERS = "a é🍕,\"'\\\n\r\t#\0 ﻿"


def generate_special_character_strings(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.randint(1, 6)))
        for _ in range(count)
    ]


def test_json_round_trip_preserves_values(spark, tmp_path):
    stars = [None, 0.1, math.inf, math.nan]
    texts = [None, "", *generate_special_character_strings(300)]
    rows = [
        ("r", None, "", stars[i % 4], -1, 2**63 - 1, None, text, None)
        for i, text in enumerate(texts)
    ]
    dumps = Dumps(spark, str(tmp_path))
    dumps.export("review", make_df(spark, "review", rows))
    assert_rows(dumps.read("review"), rows)


def test_reads_string_exceeding_default_json_parser_limit(spark, tmp_path):
    dumps = Dumps(spark, str(tmp_path))
    dumps.export(
        "checkin",
        spark.sql("SELECT 'b' AS business_id, repeat('x,', 10500000) AS date"),
    )
    assert_rows(dumps.read("checkin").selectExpr("length(date)"), [(21_000_000,)])


def test_csv_round_trip_preserves_records_and_keys(spark, tmp_path):
    rows = [
        (text, 1, "d", text, "u") for text in generate_special_character_strings(500)
    ] + [(None,) * 5]
    dumps = Dumps(spark, str(tmp_path))
    dumps.export("tip", make_df(spark, "tip", rows).repartition(3))
    assert_rows(dumps.read("tip"), rows)
    assert (
        dict(dumps.read("tip", infer_schema=True).dtypes)["compliment_count"] == "int"
    )


def test_rejects_csv_dump_with_reordered_columns(spark, tmp_path):
    (tmp_path / "tip.csv").write_text(
        "user_id,business_id,text,date,compliment_count\nu,b,t,d,1\n"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        Dumps(spark, str(tmp_path)).read("tip").select("business_id").collect()


def test_member_since_source_field_is_configurable(spark, tmp_path):
    (tmp_path / "users.json").write_text('{"user_id": "u", "joined": "2015-03-01"}')
    users_df = Dumps(spark, str(tmp_path), member_since_field="joined").read("users")
    assert_rows(users_df.select("user_id", "member_since"), [("u", "2015-03-01")])


@pytest.mark.parametrize("infer_schema", [False, True])
def test_malformed_lines_are_dropped_by_read_and_retained_by_parse(
    spark, tmp_path, infer_schema
):
    valid_lines = [
        '{"user_id": "a", "fans": 1}',
        '\f{"user_id": "b}", "fans": "many"} ',
        "{}",
    ]
    malformed_lines = [
        '{"user_id": "cut',
        '{"user_id": "x"}{"user_id": "y"}',
        '{"user_id": "x"} !',
        '[{"user_id": "x"}]',
    ]
    malformed_lines += ["null", '{"user_id": "x", "fans": }', "{'user_id': 'x'}"]
    (tmp_path / "users.json").write_text(
        "\n".join([*valid_lines, "", " ", *malformed_lines])
    )
    dumps = Dumps(spark, str(tmp_path))
    assert_rows(
        dumps.read("users", infer_schema).select("user_id"), [("a",), ("b}",), (None,)]
    )
    malformed_df = (
        dumps.parse("users", infer_schema)
        .filter("broken_line IS NOT NULL")
        .select("user_id", "broken_line")
    )
    assert_rows(malformed_df, [(None, line) for line in malformed_lines])


def test_missing_dump_raises_error(spark, tmp_path):
    with pytest.raises(DumpError, match="no checkin dump"):
        Dumps(spark, str(tmp_path)).read("checkin")


@pytest.mark.parametrize(
    "name, value",
    [("stage_format", "csv"), ("db_connections", "0"), ("batch_bytes", "1g")],
)
def test_invalid_setting_raises_error(spark, name, value):
    with pytest.raises(SettingError, match=name):
        Settings.load(spark, **{name: value})


def test_settings_precedence_is_caller_then_session_then_environment(
    spark, monkeypatch
):
    for name, value in {
        "DUMPS": "env",
        "STAGES": "env",
        "DB_CONNECTIONS": "3",
        "DB_PASSWORD": "made-up",
    }.items():
        monkeypatch.setenv(f"DINEMART_{name}", value)
    with session_config(
        spark, {"spark.dinemart.dumps": "session", "spark.dinemart.stages": "session"}
    ):
        settings = Settings.load(spark, dumps="caller", stages=None)
    assert (settings.dumps, settings.stages, settings.db_connections) == (
        "caller",
        "session",
        3,
    )
    assert settings.db_password == "made-up" and "made-up" not in repr(settings)
    with pytest.raises(
        SettingError, match="spark.dinemart.warehouse or DINEMART_WAREHOUSE"
    ):
        settings.require("warehouse")


def test_scratch_tables_are_written_to_shared_folder(spark):
    materialized_df, count = materialize_with_count(spark.range(10))
    assert count == 10
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_only_scratch_tables_can_be_released(spark, tmp_path):
    materialized_df = materialize(spark.range(10))
    files = materialized_df.inputFiles()
    materialized_df.write.parquet(str(tmp_path / "kept"))
    release(materialized_df)
    assert not any(paths.exists(spark, file) for file in files)
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(tmp_path / "kept")))


@pytest.mark.parametrize("master", ["yarn", "spark://head:7077"])
def test_cluster_does_not_fall_back_to_local_disk_or_memory(master):
    mock_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    with pytest.raises(SettingError, match="sandbox_database"):
        get_sandbox_database_url(mock_spark, Settings())
