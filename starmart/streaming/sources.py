"""Streaming sources: committed reviews and check-in export records arriving as files.

Both streams read Parquet files with the declared source schema, so no file is
opened to infer one.  Files are taken in the order they appear in the folder
(oldest modification time first); ``max_files_per_trigger`` bounds each micro-batch
so that a large backlog is worked off in several batches rather than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def _file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def review_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reviews as they are committed; ``path`` may be a glob over arrival folders."""
    return _file_stream(spark, path, schemas.REVIEWS, max_files_per_trigger)


def checkin_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Check-in export records as they are delivered."""
    return _file_stream(spark, path, schemas.CHECKINS, max_files_per_trigger)
