"""Registry of batch and streaming jobs with their input dumps, plus snapshot query discovery."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from importlib import import_module
from inspect import getmembers, isfunction
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dinemart.plans import business, community, feed, ingest, star
from dinemart.sources.dumps import JSON_DUMPS, Dumps
from dinemart.sources.workspace import Workspace
from dinemart.streaming import checkins, listing, reviews, tips
from dinemart.streaming.quarantine import start_line_quarantine
from dinemart.streaming.runner import StreamTarget

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "quality", "reports", "network", "models", "streaming")


@dataclass(frozen=True)
class BatchJob:
    """A batch job called with the warehouse and one DataFrame per dump. Missing ``optional`` dumps are skipped."""

    job: Callable[..., object]
    dumps: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    def inputs(self, workspace: Workspace) -> list[str]:
        return [
            *self.dumps,
            *(name for name in self.optional if workspace.dumps.exists(name)),
        ]

    def run(self, workspace: Workspace) -> None:
        self.job(
            workspace.warehouse,
            *(workspace.dumps.read(name) for name in self.inputs(workspace)),
        )


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job called with its streaming DataFrames, static DataFrames and target, in that order."""

    job: Callable[..., StreamingQuery]
    streamed: tuple[str, ...]
    static: tuple[str, ...] = ()

    def start(self, dumps: Dumps, target: StreamTarget) -> StreamingQuery:
        return self.job(
            *map(dumps.stream, self.streamed), *map(dumps.read, self.static), target
        )

    def start_with_quarantine(
        self, dumps: Dumps, target: StreamTarget, table: str
    ) -> Iterator[StreamingQuery]:
        """Start the job and, if it streams JSON, a second query that quarantines malformed lines in ``table``."""
        yield self.start(dumps, target)
        if json_dump_names := [name for name in self.streamed if name in JSON_DUMPS]:
            quarantine_target = replace(
                target, checkpoint=join(target.checkpoint, "broken-lines")
            )
            yield start_line_quarantine(
                dumps, json_dump_names, table, quarantine_target
            )


BATCH_JOBS = {
    "bootstrap": BatchJob(star.bootstrap_star, ("business", "checkin", "tip")),
    "restaurants": BatchJob(star.sync_restaurants, ("business",)),
    "deduplicate": BatchJob(star.deduplicate_facts),
    "rekey": BatchJob(star.rekey_facts, ("business",)),
    "review-measures": BatchJob(star.refresh_review_measures, ("review",)),
    "known-friends": BatchJob(community.load_known_friends, ("users",)),
    "elite-years": BatchJob(community.load_elite_years, ("users",)),
    "categories": BatchJob(business.load_categories, ("business",)),
    "hours": BatchJob(business.load_opening_hours, ("business",)),
    "history": BatchJob(business.load_history, ("business", "business_lines")),
    "newest-listings": BatchJob(
        business.merge_listing_lines, ("business_lines",), optional=("business",)
    ),
    "listing-feed": BatchJob(feed.apply_listing_feed, ("business_lines",)),
    "listing-lines": BatchJob(ingest.ingest_listing_lines, ("business_lines",)),
    "tip-files": BatchJob(ingest.ingest_tip_files, ("tip_files",)),
    "checkin-events": BatchJob(ingest.ingest_checkins, ("checkin",)),
}

STREAMING_JOBS = {
    "listing": StreamingJob(listing.start_listing_upsert, ("business_lines",)),
    "checkin-counter": StreamingJob(checkins.start_checkin_counter, ("checkin",)),
    "checkin-bursts": StreamingJob(checkins.start_burst_detection, ("checkin",)),
    "reviews": StreamingJob(reviews.start_review_load, ("review",), ("business",)),
    "tip-windows": StreamingJob(tips.start_rolling_counts, ("tip",), ("business",)),
    "visits": StreamingJob(tips.start_visit_matching, ("tip", "review")),
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"dinemart.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
