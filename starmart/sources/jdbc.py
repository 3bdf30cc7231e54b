"""Raw sources read from the operational database over JDBC.

Large tables are read in parallel: Spark splits the range ``[lower, upper)`` of a
numeric, date or timestamp column into ``partitions`` strides, one query and one
task each.  The bounds only place the strides: the first stride also takes every
row below ``lower`` and every NULL, and the last takes every row at or above its
start, so no row is lost or read twice whatever the column holds.  Small tables
are read whole over one connection.

``customSchema`` pins the Spark types of the columns, so that a database that
reports, say, a ``NUMBER`` column still yields the warehouse's ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas

# Rows fetched per round trip; large enough to amortize latency, small enough for executor memory.
FETCH_SIZE = 10_000


def custom_schema(name: str) -> str:
    """The declared source schema as a JDBC ``customSchema`` string."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schemas.SOURCES[name].fields)


def _reader(spark: SparkSession, url: str, table: str, name: str, properties: dict[str, str] | None):
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(FETCH_SIZE)).option("customSchema", custom_schema(name)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def read_by_ranges(spark: SparkSession, url: str, table: str, name: str, column: str,
                   lower: object, upper: object, partitions: int,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Read source ``name`` from ``table`` in ``partitions`` parallel strides of ``column``."""
    return (_reader(spark, url, table, name, properties)
            .option("partitionColumn", column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
            .load())


def read_whole(spark: SparkSession, url: str, table: str, name: str,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Read source ``name`` from ``table`` over a single connection."""
    return _reader(spark, url, table, name, properties).load()


def read_reviews(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Reviews in 100 strides of the source's split column, 0 to 99."""
    return read_by_ranges(spark, url, "reviews", "reviews", "spark_partition", 0, 100, 100, properties)


def read_reviewers(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Reviewers in 10 strides of sign-up day, 2010-01-01 to 2019-12-31."""
    return read_by_ranges(spark, url, "reviewers", "reviewers", "member_since", "2010-01-01", "2019-12-31",
                          10, properties)


def read_elite_years(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Elite years, whole, over one connection."""
    return read_whole(spark, url, "elite_years", "elite_years", properties)
