"""Raw source tables stored as Parquet, read with declared schemas.

A source folder holds one Parquet dataset per source, named ``<source>.parquet``.
Declaring the schema skips inference, and selecting columns downstream lets the scan
read only what a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read source ``name`` (one of ``schemas.SOURCES``) from ``source_dir``."""
    schema = schemas.SOURCES[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
