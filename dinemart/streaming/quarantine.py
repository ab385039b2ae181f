"""Quarantine the malformed JSON lines that streaming jobs skip."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dinemart.operators.joins import union_all
from dinemart.plans.ingest import broken_lines
from dinemart.session import cached
from dinemart.sources.dumps import Dumps
from dinemart.streaming.runner import StreamTarget

log = logging.getLogger(__name__)


def start_line_quarantine(
    dumps: Dumps, dump_names: Sequence[str], table: str, target: StreamTarget
) -> StreamingQuery:
    """Append malformed lines from incoming JSON dump files to a table exactly once, and log their count.

    This runs as a separate query because a stream that aggregates or joins cannot forward these lines to its sink.
    """

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df) as malformed_df:
            if malformed_count := malformed_df.count():
                target.warehouse.append(table, malformed_df, load_id)
                log.warning("%d broken lines, kept in %s", malformed_count, table)

    return target.start(
        union_all(broken_lines(name, dumps.parse_stream(name)) for name in dump_names),
        write_batch,
    )
