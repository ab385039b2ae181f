"""Ingest raw text into typed tables. Unparseable records are written to ``<table>_quarantine``, not dropped."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from dinemart.operators.activity import explode_checkins
from dinemart.operators.joins import union_all
from dinemart.operators.raw import (
    OK,
    filter_accepted,
    parse_listing_lines,
    parse_tip_files,
    filter_rejected,
)
from dinemart.session import cached, run_concurrently
from dinemart.sources.dumps import MALFORMED_LINE_COLUMN, JSON_DUMPS, Dumps
from dinemart.sources.scratch import materialize, release
from dinemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LISTING_LINES = "listing_line"
TIP_RECORDS = "tip_record"
CHECKIN_EVENTS = "checkin_event"


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds the records rejected while loading ``table``."""
    return f"{table}_quarantine"


def ingest_listing_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Write valid lines with all business columns, and quarantine the rest unchanged with the rejection reason."""
    with cached(_keep_raw_if_rejected(parse_listing_lines(lines), "line")) as parsed:
        rejected = filter_rejected(parsed).select(*lines.columns, "status")
        _write_with_quarantine(
            warehouse, LISTING_LINES, filter_accepted(parsed).drop("line"), rejected
        )


def ingest_tip_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Write valid records as typed tips, and quarantine the raw text of malformed records with their file id."""
    with cached(_keep_raw_if_rejected(parse_tip_files(files), "record")) as parsed:
        rejected = filter_rejected(parsed).select("file_id", "status", "record")
        _write_with_quarantine(
            warehouse, TIP_RECORDS, filter_accepted(parsed).drop("record"), rejected
        )


def ingest_checkins(warehouse: Warehouse, checkin: DataFrame) -> None:
    """Write one row per valid check-in timestamp, and quarantine the raw text of all other list entries."""
    rejected_text = when(isnull("checked_at"), col("piece")).alias("rejected_text")
    with cached(
        explode_checkins(checkin).select("business_id", "checked_at", rejected_text)
    ) as entries:
        valid = entries.filter(isnotnull("checked_at")).drop("rejected_text")
        _write_with_quarantine(
            warehouse,
            CHECKIN_EVENTS,
            valid,
            entries.filter(isnull("checked_at")).drop("checked_at"),
        )


def dump_table_name(dump: str) -> str:
    """Return the name of the table that holds a dump's unmodified rows."""
    return f"{dump}_dump"


def load_dumps(
    warehouse: Warehouse, dumps: Dumps, names: Sequence[str] = JSON_DUMPS
) -> dict[str, tuple[int, int]]:
    """Load valid JSON dump lines unchanged and quarantine the rest; return (loaded, malformed) counts per dump."""
    parsed = run_concurrently(
        warehouse.spark, lambda name: materialize(dumps.parse(name)), names
    )
    tables = {}
    for name, df in zip(names, parsed):
        tables[dump_table_name(name)] = df.filter(isnull(MALFORMED_LINE_COLUMN)).drop(
            MALFORMED_LINE_COLUMN
        )
        tables[quarantine_table_name(dump_table_name(name))] = broken_lines(name, df)
    warehouse.overwrite_each(tables)
    release(*parsed)

    stats = (
        read_dump_lines(warehouse, names)
        .groupBy("dump")
        .agg(count_if(isnull(MALFORMED_LINE_COLUMN)), count(MALFORMED_LINE_COLUMN))
    )
    counts = dict.fromkeys(names, (0, 0)) | {
        name: (loaded, malformed) for name, loaded, malformed in stats.collect()
    }
    for name, (loaded, malformed) in counts.items():
        log.info("dump %s: %d lines loaded, %d broken", name, loaded, malformed)
    return counts


def quarantine_malformed_lines(warehouse: Warehouse, dumps: Dumps, name: str) -> int:
    """Quarantine a JSON dump's malformed lines, which all loads skip, and return their count."""
    table = quarantine_table_name(dump_table_name(name))
    warehouse.overwrite(table, broken_lines(name, dumps.parse(name)))
    return warehouse.read(table).count()


def read_dump_lines(
    warehouse: Warehouse, names: Sequence[str] = JSON_DUMPS
) -> DataFrame:
    """Return each stored dump line's ``status``, with its first column if ``loaded`` or its raw text if ``broken``."""

    def read_lines(name: str) -> DataFrame:
        stored = read_with_quarantine(warehouse, dump_table_name(name))
        status = (
            when(isnull(MALFORMED_LINE_COLUMN), "loaded")
            .otherwise("broken")
            .alias("status")
        )
        return stored.select(
            lit(name).alias("dump"),
            status,
            stored[0].alias("record_id"),
            MALFORMED_LINE_COLUMN,
        )

    return union_all(map(read_lines, names))


def read_with_quarantine(warehouse: Warehouse, table: str) -> DataFrame:
    """Union a table with its quarantine table, filling columns missing from either side with nulls."""
    return union_all(
        [warehouse.read(table), warehouse.read(quarantine_table_name(table))]
    )


def broken_lines(name: str, parsed: DataFrame) -> DataFrame:
    """Return ``dump`` and ``broken_line`` for each malformed line of a parsed dump, batch or streaming."""
    return parsed.filter(isnotnull(MALFORMED_LINE_COLUMN)).select(
        lit(name).alias("dump"), MALFORMED_LINE_COLUMN
    )


def _keep_raw_if_rejected(parsed: DataFrame, raw_column: str) -> DataFrame:
    return parsed.withColumn(raw_column, when(col("status") != OK, col(raw_column)))


def _write_with_quarantine(
    warehouse: Warehouse, table: str, valid: DataFrame, rejected: DataFrame
) -> None:
    warehouse.overwrite_each({table: valid, quarantine_table_name(table): rejected})
