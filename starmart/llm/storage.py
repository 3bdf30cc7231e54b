"""Tables between the steps of an operator, kept where all executors reach them."""

from __future__ import annotations

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


@cache
def _test_folder() -> str:
    return tempfile.mkdtemp(prefix="steps-")


def step_folder(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir; only a local session may do without."""
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return shared.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return _test_folder()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder and read it back, which ends its lineage there."""
    path = f"{step_folder(df.sparkSession)}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
