"""Multi-stage pipeline that builds the restaurant listing."""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, when
from pyspark.sql.types import BooleanType, StructType

from dinemart.operators.inference import (
    infer_listings,
    extract_undeclared_values,
    with_json_objects,
)
from dinemart.operators.joins import union_all
from dinemart.operators.listing import (
    final_columns,
    restaurants,
    with_ambience_flags,
    with_service_flags,
)
from dinemart.schemas import (
    BUSINESS,
    BUSINESS_WITH_FLAGS,
    BUSINESS_WITH_SERVICES,
    LISTING,
)
from dinemart.sources.scratch import materialize_with_metric, release
from dinemart.sources.stages import Stages

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """A pipeline step: its output stage, transformation and output schema."""

    stage: str
    apply: Callable[[DataFrame], DataFrame]
    schema: StructType

    def stored(self, stages: Stages) -> DataFrame:
        """Read the step's most recent output."""
        return stages.read(self.stage, self.schema)


FILTER = Step("restaurants_filtered", restaurants, BUSINESS)
ADD_ATTRIBUTES = Step("attributes_added", with_service_flags, BUSINESS_WITH_SERVICES)
ADD_AMBIENCE = Step("ambience_added", with_ambience_flags, BUSINESS_WITH_FLAGS)
FINAL = Step("final", final_columns, LISTING)
STEPS = (FILTER, ADD_ATTRIBUTES, ADD_AMBIENCE, FINAL)
MALFORMED_STAGE = "broken_lines"


def build_listing(
    business: DataFrame,
    stages: Stages,
    store: Collection[Step] = STEPS,
    resume: bool = False,
) -> list[Step]:
    """Run the steps in order, up to the last one in ``store``, and return those whose stage was reused.

    Only the steps in ``store`` write their stage; the others are fused into the next write, so
    ``store=[FINAL]`` builds the listing in a single pass. With ``resume``, completed stages are
    reused up to the first that is missing, partially written or older than its upstream stage.
    Undeclared fields pass through all stages, except that the final stage drops nested ones.

    Raises:
        StageError: A stage that a downstream step reads is empty. Downstream stages are left unchanged.
    """
    steps = STEPS[: max(map(STEPS.index, store)) + 1]
    reused = (
        _find_reusable_steps(stages, [step for step in steps if step in store])
        if resume
        else []
    )
    df = business
    for step in steps:
        df = step.apply(df)
        if step not in store:
            continue
        if step not in reused:
            stages.write(step.stage, df)
        log.info("stage %s %s", step.stage, "reused" if step in reused else "written")
        if step is not steps[-1]:
            df = stages.read_input(step.stage, df.schema)
    return reused


def build_listing_from_lines(lines: DataFrame, stages: Stages) -> dict[str, DataFrame]:
    """Build all stages from raw listing lines, preserving undeclared fields, and return the stored stages by name.

    Lines that are not JSON objects are written to a separate stage, and their count is logged.
    """
    parsed = with_json_objects(lines).withColumn(
        "line", when(isnull("object"), col("line"))
    )
    parsed, malformed_count = materialize_with_metric(parsed, count("line"))
    stages.write(MALFORMED_STAGE, parsed.filter(isnull("object")).select(lines.columns))
    log.info("%d broken lines are kept in stage %s", malformed_count, MALFORMED_STAGE)

    df, outputs = infer_listings(parsed), {}
    build_listing(df, stages)
    for step in STEPS:
        df = outputs[step.stage] = stages.read(step.stage, step.apply(df).schema)
    release(parsed)
    return outputs


def build_undeclared_fields_report(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Report the undeclared fields and their values for each stage and line."""
    return union_all(
        extract_undeclared_values(df).select(lit(stage).alias("stage"), "*")
        for stage, df in outputs.items()
    )


def rerun_step(stages: Stages, step: Step, infer_schema: bool = False) -> None:
    """Rebuild one stage from its stored upstream stage, or raise ``StageError`` without writing anything.

    With ``infer_schema``, undeclared fields are preserved as well.
    """
    if step is FILTER:
        raise ValueError(f"{FILTER.stage} is built from the dump, not from a stage")
    upstream = STEPS[STEPS.index(step) - 1]
    stages.write(
        step.stage,
        step.apply(
            stages.read_input(upstream.stage, None if infer_schema else upstream.schema)
        ),
    )


def build_stage_report(stages: Stages, reused: Collection[Step] = ()) -> DataFrame:
    """Report each stored stage's reuse status, row count and total number of true flag values."""

    def summarize_step(step: Step) -> DataFrame:
        flags = [
            field.name
            for field in step.schema
            if isinstance(field.dataType, BooleanType)
        ]
        return step.stored(stages).select(
            lit(step.stage).alias("stage"),
            lit(step in reused).alias("reused"),
            count("*").alias("row_count"),
            sum(map(count_if, flags), lit(0).cast("bigint")).alias("true_flags"),
        )

    return union_all(map(summarize_step, STEPS))


def _find_reusable_steps(stages: Stages, steps: list[Step]) -> list[Step]:
    reusable, upstream_completed_at = [], 0
    for step in steps:
        completed_at = stages.completed_at(step.stage)
        if completed_at is None or completed_at < upstream_completed_at:
            break
        reusable.append(step)
        upstream_completed_at = completed_at
    return reusable
