"""Apply vectorized functions to a DataFrame in size-bounded Arrow batches.

A *kernel* takes one Arrow array per input column and returns one array or list per output column.
Each call receives about ``BATCH_BYTES`` of the first input column, and rows are never split, so task
memory depends on the longest text rather than on the partition size.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dinemart.llm.frames import temp_column_name

Kernel = Callable[..., Sequence]

BATCH_BYTES = 1 << 20
BATCH_ROWS = 1 << 13

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_kernel_columns(
    df: DataFrame, kernel: Kernel, schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` using a kernel that returns one result per row. Does not shuffle."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in _apply_kernel(kernel, batch.flatten(), arrow_schema):
                yield result.to_struct_array()

    _limit_arrow_batch_size(df.sparkSession)
    # Catalyst would inline a deterministic UDF into every filter and projection that uses its result.
    kernel_udf = arrow_udf(compute_columns, spark_schema).asNondeterministic()
    input_struct = struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    temp_column = temp_column_name()
    output_columns = {field: col(temp_column)[field] for field in spark_schema.names}
    return (
        df.withColumn(temp_column, kernel_udf(input_struct))
        .withColumns(output_columns)
        .drop(temp_column)
    )


def flat_map_batches(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply a kernel that takes all columns of ``df`` and returns any number of rows. Does not shuffle."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _apply_kernel(kernel, batch.columns, arrow_schema)

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(transform_batches, spark_schema)


def _apply_kernel(
    kernel: Kernel, columns: Sequence[pa.Array], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    row_sizes = (
        length_fn(columns[0]).fill_null(0).to_numpy().astype(np.int64)
        + BATCH_BYTES // BATCH_ROWS
    )
    _, batch_starts = np.unique(
        (np.cumsum(row_sizes) - row_sizes) // BATCH_BYTES, return_index=True
    )
    for start, end in pairwise([*batch_starts, len(row_sizes)]):
        results = kernel(*(column[start:end] for column in columns))
        yield pa.record_batch(
            [pa.array(result, field.type) for result, field in zip(results, schema)],
            schema,
        )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of the Arrow batches that executors buffer off-heap, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(4 * BATCH_BYTES))
