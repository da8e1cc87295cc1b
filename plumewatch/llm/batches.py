"""Helpers for running NumPy code on executors over size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from plumewatch.llm.columns import named
from plumewatch.llm.ragged import run_offsets
from plumewatch.workers import ship_package

BATCH_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the session's Python workers and limit the Arrow batch size.

    The operators need many times a batch's size in working memory, so Spark's default of 10,000
    rows per batch is too large. A document that exceeds the limit gets its own batch.
    """
    spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
    ship_package(spark)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Prepare the workers, then apply ``transform`` with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(transform, schema)


def map_column(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    fields_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``compute`` to ``source`` and return the ``keep`` columns followed by the results.

    ``compute`` returns one sequence per field in ``fields_ddl``. A computed field replaces any
    ``keep`` column with the same name.
    """
    computed_schema = StructType.fromDDL(fields_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in computed_schema]
    passthrough_columns = [
        name for name in keep if name.lower() not in computed_schema.names
    ]
    # Alias passthrough columns by position, since mapInArrow cannot handle every column name.
    aliased_columns = [
        named(name).alias(f"_{i}") for i, name in enumerate(passthrough_columns)
    ]
    input_df = df.select(*aliased_columns, source.alias("source"))
    schema = StructType(input_df.schema.fields[:-1] + computed_schema.fields)

    def append_computed_columns(batches: Batches) -> Batches:
        for batch in batches:
            *columns, values = batch.columns
            columns += map(pa.array, compute(values), arrow_types)
            yield pa.record_batch(columns, names=schema.names)

    return map_batches(input_df, append_computed_columns, schema).toDF(
        *passthrough_columns, *computed_schema.names
    )


def rebatch_by_group(batches: Batches, *keys: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans multiple batches.

    The caller must ensure that group sizes are bounded.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if last_group_start := run_offsets(*(np.asarray(batch[key]) for key in keys))[
            -2
        ]:
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        elif buffer and any(buffer[0][key][0] != batch[key][0] for key in keys):
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)
