"""Compare each version in a stream of whole files with the previous readable version.

State is stored in the ``paths`` table, one row per path, bucketed so that a batch reads only the
buckets it needs. It stores the content's length and SHA-256 digest rather than the content, since
an append can be detected by checking the new content's prefix against the previous digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    length,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from plumewatch.operators.lines import PATH, path_bucket
from plumewatch.operators.series import Series, agg_preceding, agg_cumulative
from plumewatch.storage.output import Commit, count_rows_by_partition
from plumewatch.storage.scratch import materialize
from plumewatch.storage.totals import AggregateTable

PATHS = AggregateTable(
    "paths", PATH, "path_bucket", {"versions": F.sum, "latest": F.max}
)


def with_previous_version(
    files: DataFrame, commit: Commit, **extra_fields: Column
) -> DataFrame:
    """Add the ``version_no``, ``current``, ``previous`` and ``has_grown`` columns.

    ``current`` and ``previous`` are structs of ``drop_id``, ``text_bytes``, ``digest`` and any
    ``extra_fields``, and are null when there is no readable content. ``has_grown`` is true when the
    previous content is a prefix of the current content, including when it is unchanged.
    """
    content = col("file_text").cast("binary")
    metadata = struct(
        "drop_id",
        length(content).cast("bigint").alias("text_bytes"),
        _digest(content).alias("digest"),
        *(column.alias(name) for name, column in extra_fields.items()),
    )
    latest = when(isnotnull("file_text"), metadata).alias("latest")
    version_increment = lit(1).cast("bigint").alias("versions")
    versions = materialize(
        files.select("drop_id", *PATH, path_bucket(), version_increment, latest)
    )
    bucket_counts = count_rows_by_partition(versions, "path_bucket")
    PATHS.add(versions.drop("drop_id"), commit, bucket_counts)

    previous_state = commit.before.read_or_empty(
        PATHS.name, versions.schema, bucket_counts
    )
    history = versions.unionByName(previous_state, allowMissingColumns=True)
    versioned_history = Series(versions, PATH, ["drop_id"]).running(
        history,
        version_no=agg_cumulative(F.sum, col("versions")),
        previous=agg_preceding(F.max, col("latest")),
    )
    version_info = versioned_history.select(
        "drop_id", "version_no", col("latest").alias("current"), "previous"
    )
    prefix = substring(content, lit(1), col("previous.text_bytes").cast("int"))
    has_grown = _digest(prefix) == col("previous.digest")
    return files.join(version_info, "drop_id").withColumn(
        "has_grown", has_grown.eqNullSafe(True)
    )


def _digest(content: Column) -> Column:
    return unhex(sha2(content, 256))
