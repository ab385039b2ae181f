"""Run the jobs of the restaurant data mart."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from inspect import getdoc

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from dinemart.catalog import BATCH_JOBS, STREAMING_JOBS, discover_queries
from dinemart.errors import DinemartError, SettingError
from dinemart.plans import counters, ingest, star
from dinemart.plans.community import (
    COMMUNITY_TABLES,
    count_tables_per_dump,
    build_community_report,
    reload_community,
)
from dinemart.plans.dimensions import (
    load_dimension,
    load_missing_rows,
    repair_dimension,
)
from dinemart.plans.extract import extract_restaurants
from dinemart.plans.listing import (
    FINAL,
    STEPS,
    build_listing,
    build_listing_from_lines,
    rerun_step,
)
from dinemart.plans.monthly_activity import Period, load_monthly_activity
from dinemart.plans.refresh import (
    PREVIEW_ROWS,
    REFRESH_STEPS,
    preview,
    build_refresh_report,
    refresh_warehouse,
    count_table_rows,
)
from dinemart.schemas import DIMENSIONS
from dinemart.session import build_session
from dinemart.settings import Settings
from dinemart.sources import paths
from dinemart.sources.dumps import MALFORMED_LINE_COLUMN, JSON_DUMPS, SITE_DUMPS
from dinemart.sources.workspace import Workspace, take_snapshot
from dinemart.streaming.listing import compact_listing
from dinemart.streaming.runner import StreamTarget, await_all

_LOCATIONS = ("dumps", "stages", "stage_format", "warehouse", "warehouse_base")
_STEPS = {step.stage: step for step in STEPS}
_DIMENSIONS = {dimension.table: dimension for dimension in DIMENSIONS}
_DIMENSION_MODES = {
    "append": load_dimension,
    "missing": load_missing_rows,
    "repair": repair_dimension,
}
_SINGLE_COUNTERS = {
    "checkin": counters.refresh_checkin_counter,
    "tip": counters.refresh_tip_counter,
}


def _report_malformed_lines(workspace: Workspace, *dumps: str) -> None:
    """Count the lines that a command had to pass over, and keep them if there is a warehouse to keep them in."""
    for name in (name for name in dumps if name in JSON_DUMPS):
        if workspace.settings.warehouse:
            broken = ingest.quarantine_malformed_lines(
                workspace.warehouse, workspace.dumps, name
            )
            kept = f", kept in {ingest.quarantine_table_name(ingest.dump_table_name(name))}"
        else:
            broken = (
                workspace.dumps.parse(name).dropna(subset=MALFORMED_LINE_COLUMN).count()
            )
            kept = ""
        if broken:
            print(f"{broken} broken lines in the {name} dump{kept}")


def _listing(workspace: Workspace, args: argparse.Namespace) -> None:
    """build the restaurant listing from the business dump"""
    if args.from_lines:
        build_listing_from_lines(
            workspace.dumps.read("business_lines"), workspace.stages
        )
        return
    store = [_STEPS[stage] for stage in args.store]
    build_listing(
        workspace.dumps.read("business", args.infer_schema),
        workspace.stages,
        store,
        args.resume,
    )
    _report_malformed_lines(workspace, "business")


def _stage(workspace: Workspace, args: argparse.Namespace) -> None:
    """rewrite one listing stage from the stage before it"""
    rerun_step(workspace.stages, _STEPS[args.stage], args.infer_schema)


def _dimension(workspace: Workspace, args: argparse.Namespace) -> None:
    """load or repair a dimension from the final listing"""
    warehouse = workspace.warehouse
    before = count_table_rows(warehouse, [args.table])[args.table]
    _DIMENSION_MODES[args.mode](
        warehouse, _DIMENSIONS[args.table], FINAL.stored(workspace.stages)
    )
    after = count_table_rows(warehouse, [args.table])[args.table]
    print(f"{args.table} has {after} rows ({after - before:+d})")
    if after:
        preview(warehouse, args.table).show(truncate=False)


def _counters(workspace: Workspace, args: argparse.Namespace) -> None:
    """refresh the check-in and tip counters of the fact table"""
    if args.only:
        updated = _SINGLE_COUNTERS[args.only](
            workspace.warehouse, workspace.dumps.read(args.only)
        )
    else:
        refresh = (
            counters.refresh_active_counters
            if args.active_only
            else counters.refresh_counters
        )
        updated = refresh(
            workspace.warehouse,
            workspace.dumps.read("checkin"),
            workspace.dumps.read("tip"),
        )
    print(f"{updated} fact rows updated")
    _report_malformed_lines(workspace, args.only or "checkin")


def _community(workspace: Workspace, args: argparse.Namespace) -> None:
    """reload the user, friend, elite and review tables"""
    tables = args.only or COMMUNITY_TABLES
    reload_community(workspace, tables)
    if not args.only:
        build_community_report(workspace.warehouse).show()
    _report_malformed_lines(workspace, *count_tables_per_dump(tables))


def _refresh(workspace: Workspace, args: argparse.Namespace) -> None:
    """build the listing, load all dimensions and refresh both counters"""
    rows_before = count_table_rows(workspace.warehouse)
    refresh_warehouse(workspace, args.run_id, args.stop_after, args.only_missing)
    if not args.stop_after:
        build_refresh_report(workspace.warehouse, rows_before).show()
        _report_malformed_lines(workspace, "business", "checkin")


def _dumps(workspace: Workspace, args: argparse.Namespace) -> None:
    """store the JSON dumps as tables, and their broken lines in quarantines"""
    for name, (loaded, broken) in ingest.load_dumps(
        workspace.warehouse, workspace.dumps, args.only
    ).items():
        print(f"{name}: {loaded} lines loaded, {broken} broken")


def _activity(workspace: Workspace, args: argparse.Namespace) -> None:
    """load check-ins, tips and reviews per restaurant and month, replacing the months of a period"""
    names = ("business", "checkin", "tip", "review")
    load_monthly_activity(
        args.folder,
        *map(workspace.dumps.read, names),
        Period(args.since, args.until),
        args.number,
    )
    _report_malformed_lines(workspace, *names)


def _extract(workspace: Workspace, args: argparse.Namespace) -> None:
    """write dumps that hold only the restaurants, their activity and its authors"""
    dumps = workspace.dumps
    if paths.qualify_path(dumps.spark, args.folder) == paths.qualify_path(
        dumps.spark, dumps.folder
    ):
        raise SettingError(
            "the extract needs another folder than the dumps that it reads"
        )
    extract_restaurants(
        {name: dumps.read(name) for name in SITE_DUMPS},
        replace(dumps, folder=args.folder),
    )
    _report_malformed_lines(workspace, *SITE_DUMPS)


def _load(workspace: Workspace, args: argparse.Namespace) -> None:
    """run one of the further loads from the dumps into the warehouse"""
    BATCH_JOBS[args.name].run(workspace)
    _report_malformed_lines(workspace, *BATCH_JOBS[args.name].inputs(workspace))


def _compact(workspace: Workspace, args: argparse.Namespace) -> None:
    """clear the streamed listing of replaced rows"""
    compact_listing(workspace.warehouse)


def _stream(workspace: Workspace, args: argparse.Namespace) -> None:
    """keep warehouse tables current from the files that arrive in the dump folders"""
    target = StreamTarget(workspace.warehouse, args.checkpoint, args.interval)
    quarantine = ingest.quarantine_table_name(f"{args.name.replace('-', '_')}_stream")
    await_all(
        STREAMING_JOBS[args.name].start_with_quarantine(
            workspace.dumps, target, quarantine
        )
    )


def _export(workspace: Workspace, args: argparse.Namespace) -> None:
    """write the star schema as one flat Parquet table"""
    star.export_flat(workspace.warehouse, args.folder)


def _preview(workspace: Workspace, args: argparse.Namespace) -> None:
    """show the schema and some rows of a warehouse table or listing stage"""
    if args.table in _STEPS:
        rows = _STEPS[args.table].stored(workspace.stages)
    else:
        rows = preview(workspace.warehouse, args.table, args.rows)
    rows.printSchema()
    rows.show(args.rows, truncate=False)


def _snapshot(workspace: Workspace, args: argparse.Namespace) -> None:
    """copy the dumps and the star schema into a folder of Parquet tables for queries"""
    print("copied", ", ".join(take_snapshot(workspace, args.folder)))


def _query(workspace: Workspace, args: argparse.Namespace) -> None:
    """run a report, audit, model or trial load on a snapshot"""
    result = discover_queries()[args.name](workspace.spark, args.snapshot)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dinemart", description=__doc__)
    for name in _LOCATIONS:
        parser.add_argument(
            f"--{name.replace('_', '-')}", help=f"overrides spark.dinemart.{name}"
        )
    commands = parser.add_subparsers(required=True)

    def command(
        run: Callable[[Workspace, argparse.Namespace], None], **named: Callable
    ) -> argparse.ArgumentParser:
        """Add a command. Any ``named`` jobs become the choices of its first argument, and its help lists them."""
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=getdoc(run),
            epilog="\n".join(
                f"{name:30}{getdoc(job).splitlines()[0]}" for name, job in named.items()
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(run=run)
        if named:
            added.add_argument(
                "name", choices=named, metavar="name", help="one of those listed below"
            )
        return added

    listing = command(_listing)
    listing.add_argument(
        "--store",
        nargs="+",
        choices=_STEPS,
        default=list(_STEPS),
        help="stages to write",
    )
    listing.add_argument(
        "--resume",
        action="store_true",
        help="keep the complete stages of a stopped build",
    )
    listing.add_argument(
        "--infer-schema",
        action="store_true",
        help="take the dump's schema from its content",
    )
    listing.add_argument(
        "--from-lines",
        action="store_true",
        help="build all stages from the raw listing lines",
    )

    stage = command(_stage)
    stage.add_argument("stage", choices=list(_STEPS)[1:])
    stage.add_argument(
        "--infer-schema",
        action="store_true",
        help="carry on the fields that are not declared",
    )

    dimension = command(_dimension)
    dimension.add_argument("table", choices=_DIMENSIONS)
    dimension.add_argument("--mode", choices=_DIMENSION_MODES, default="append")

    counted = command(_counters).add_mutually_exclusive_group()
    counted.add_argument(
        "--only",
        choices=_SINGLE_COUNTERS,
        help="refresh the counter of this dump alone",
    )
    counted.add_argument(
        "--active-only", action="store_true", help="keep counters without activity"
    )

    command(_community).add_argument("--only", nargs="+", choices=COMMUNITY_TABLES)

    refresh = command(_refresh)
    refresh.add_argument(
        "run_id", help="name of this refresh; give it again to finish a stopped one"
    )
    refresh.add_argument("--stop-after", choices=REFRESH_STEPS)
    refresh.add_argument(
        "--only-missing",
        action="store_true",
        help="append only the rows that a dimension lacks",
    )

    command(_dumps).add_argument(
        "--only", nargs="+", choices=JSON_DUMPS, default=JSON_DUMPS
    )

    activity = command(_activity)
    activity.add_argument("folder", help="folder of the table")
    activity.add_argument(
        "number", type=int, help="number of this run, which its rows carry"
    )
    activity.add_argument(
        "--since", type=date.fromisoformat, help="a day of the first month to load"
    )
    activity.add_argument(
        "--until", type=date.fromisoformat, help="the first day not to load"
    )

    command(_extract).add_argument("folder", help="folder for the five dumps")

    command(_load, **{name: load.job for name, load in BATCH_JOBS.items()})

    stream = command(
        _stream, **{name: stream.job for name, stream in STREAMING_JOBS.items()}
    )
    stream.add_argument(
        "checkpoint", help="shared folder for its progress; give it again to resume"
    )
    stream.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, take in what has arrived and stop",
    )

    command(_compact)

    command(_export).add_argument("folder")

    shown = command(_preview)
    shown.add_argument("table", nargs="?", default="fact")
    shown.add_argument("--rows", type=int, default=PREVIEW_ROWS)

    command(_snapshot).add_argument("folder", help="new folder for the tables")

    query = command(_query, **discover_queries())
    query.add_argument("snapshot", help="folder of Parquet tables")
    query.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status, which is 1 if the job reports a failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("dinemart").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        args.run(
            Workspace(
                spark,
                Settings.load(
                    spark, **{name: getattr(args, name) for name in _LOCATIONS}
                ),
            ),
            args,
        )
    except (DinemartError, AnalysisException) as error:
        print(f"dinemart: {error}", error.__cause__ or "", sep="\n", file=sys.stderr)
        return 1
    return 0
