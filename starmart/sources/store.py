"""Stored tables.

A table that is written once, whole, is a plain Parquet dataset (``write_table``).

A table that is kept current is a ``PartTable``.  Its rows lie in parts, one for each
value of a column.  A change writes its rows to a new folder and then publishes a
version: one small record of all folders that make up the table.  A record is a single
file that Spark moves into place when it is complete, and readers use the newest one.
So a change takes effect all at once or, if it was stopped, not at all, and a reader
that started earlier keeps the version it began with.  One job at a time may change a
table.  Superseded folders stay until whoever owns the storage clears them.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

_VERSION = ("version long, schema string, parts array<struct<part: string, folder: string, n_rows: long>>, "
            "applied map<string, long>")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                options: dict[str, str] | None = None) -> None:
    """Replace the Parquet dataset at ``path`` with ``df``.

    Spark removes the earlier dataset before it writes, so a stopped run has to be repeated.
    """
    writer = df.write.mode("overwrite").format("parquet")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def store_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                   options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored copy, read back."""
    write_table(df, path, partition_by, options)
    return read_table(df.sparkSession, path)


class PartTable:
    """A table under ``path`` in parts by ``column``, whose values are plain words or numbers, never NULL."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.spark = spark
        self.path = path
        self.column = column

    def version(self) -> Row | None:
        """The newest version: its number, folders, and the last batch applied from each stream."""
        try:
            records = self.spark.read.schema(_VERSION).json(f"{self.path}/versions")
        except AnalysisException:
            return None
        return records.orderBy(F.desc("version")).first()

    def holds(self, stream: str, batch: int) -> bool:
        """Whether this batch of a stream is in the table already."""
        version = self.version()
        return version is not None and version.applied.get(stream, -1) >= batch

    def read(self, parts: Iterable[object] | None = None) -> DataFrame | None:
        """The table, or only these parts of it; None before the first change."""
        version = self.version()
        if version is None:
            return None
        wanted = None if parts is None else {str(p) for p in parts}
        folders = [f"{self.path}/parts/{p.folder}" for p in version.parts if wanted is None or p.part in wanted]
        schema = StructType.fromJson(json.loads(version.schema))
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/parts")
        return reader.parquet(*folders).select(*schema.names)

    def change(self, rows: DataFrame, replaced: Iterable[object] = (), applied: dict[str, int] | None = None) -> int:
        """Add ``rows`` in place of all earlier rows of the parts ``replaced``; returns the table's row count.

        ``applied`` notes the number of the last batch taken from a stream, by the stream's id.
        """
        before = self.version()
        write = f"write={uuid4().hex}"
        # Gather each part's rows into few files; adaptive execution splits a large part.
        (rows.hint("rebalance", self.column).write.partitionBy(self.column)
         .parquet(f"{self.path}/parts/{write}"))
        written = self.spark.read.schema(rows.schema).parquet(f"{self.path}/parts/{write}")
        gone = {str(p) for p in replaced}
        parts = [p.asDict() for p in before.parts if p.part not in gone] if before else []
        parts += [{"part": str(r[0]), "folder": f"{write}/{self.column}={r[0]}", "n_rows": r[1]}
                  for r in written.groupBy(self.column).count().collect()]
        record = {"version": before.version + 1 if before else 0, "schema": rows.schema.json(), "parts": parts,
                  "applied": {**(before.applied if before else {}), **(applied or {})}}
        (self.spark.range(0, 1, numPartitions=1).select(F.lit(json.dumps(record)).alias("value"))
         .write.mode("append").text(f"{self.path}/versions"))
        return sum(p["n_rows"] for p in parts)


def hash_bucket(columns: Sequence[str], buckets: int):
    """Bucket number of a key, stable across runs and sessions."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets)).cast("int")


def bucket_table(spark: SparkSession, path: str) -> PartTable:
    """A table in hash buckets of its key, as ``upsert_by_key`` and ``add_by_key`` keep it."""
    return PartTable(spark, path, "bucket")


def add_by_key(increments: DataFrame, path: str, key: Sequence[str], buckets: int, stream: str, batch: int) -> None:
    """Add ``increments`` to the totals stored at ``path`` under the same key; insert new keys.

    The table keeps the number of the last batch from each stream and changes together with
    it, so a batch that is repeated after a failure counts once.
    """
    table = bucket_table(increments.sparkSession, path)
    if table.holds(stream, batch):
        return
    new = increments.withColumn("bucket", hash_bucket(key, buckets))
    old = table.read()
    if old is not None:
        sums = [F.sum(c).alias(c) for c in increments.columns if c not in key]
        new = old.select(*new.columns).unionByName(new).groupBy(*key, "bucket").agg(*sums).select(*new.columns)
    table.change(new, range(buckets), {stream: batch})


def upsert_by_key(updates: DataFrame, path: str, key: Sequence[str], buckets: int = 64) -> None:
    """Replace the rows of the table at ``path`` whose key is in ``updates``; insert the rest.

    A key always lives in one hash bucket.  Buckets that only gain keys get new files
    beside the old ones; only buckets that hold a replaced key are written anew.
    Repeating an upsert replaces its rows with themselves.
    """
    table = bucket_table(updates.sparkSession, path)
    # The updates feed several branches below; keep them so their plan runs once.
    new = updates.withColumn("bucket", hash_bucket(key, buckets)).persist()
    touched = [r[0] for r in new.select("bucket").distinct().collect()]
    old = table.read(touched)
    if old is None:
        table.change(new)
    elif touched:
        replaced = [r[0] for r in old.join(new.select(*key), list(key), "left_semi")
                    .select("bucket").distinct().collect()]
        kept = old.where(F.col("bucket").isin(replaced)).join(new.select(*key), list(key), "left_anti")
        table.change(kept.select(*new.columns).unionByName(new) if replaced else new, replaced)
    new.unpersist()
