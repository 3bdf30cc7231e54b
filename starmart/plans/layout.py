"""Stored layouts: the materialized cube, partitioned and clustered rewrites, narrowed
string columns, and the whole warehouse load.

- ``materialize_cube`` stores the cube split into ``year_month`` folders and registers
  it by name, so reports and plain SQL read the cube instead of the facts.
- ``layout_partitioned`` splits a table into folders of a low-cardinality column and
  orders the rows of each folder across its files, so that a filter on these columns
  reads only the matching folder and skips files within it.
- ``layout_clustered`` stores a table in contiguous ranges of a key, sorted, so that
  Parquet min/max statistics (and a bloom filter) let a key lookup skip files and
  row groups.
- ``fit_varchar`` republishes a table with each string column declared at its measured
  longest length; later inserts of longer values are refused.
- ``build_warehouse`` stores the six warehouse tables and reports their row counts.

Layouts and the warehouse load keep their tables in a ``TableSet``: a run replaces what an
earlier one stored under the same name, and readers never see a half-written table.

Partitioned writes use a rebalance on the partition column: adaptive execution splits
a heavy folder across several tasks and merges small ones, so a hot month or year
never funnels into a single writer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions import keys
from ..operators import profile
from ..schemas import CUBE_COLUMNS
from ..session import run_dir, shared_dir
from ..sources.tableset import TableSet
from .cube import CUBE_REVIEW_SQL, STAR_JOIN_REVIEWS_SQL, build_cube, star_join_reviews
from .warehouse import WAREHOUSE_SQL, Warehouse, dim_business, dim_date, dim_time, dim_user, fact_checkin, fact_review

WAREHOUSE_TABLES = ["dim_business", "dim_user", "dim_date", "dim_time", "fact_review", "fact_checkin"]


def with_year_month(cube: DataFrame) -> DataFrame:
    return cube.withColumn("year_month", keys.key_year_month("date_id"))


def materialize_cube(cube: DataFrame, path: str, name: str = "cube_review") -> DataFrame:
    """Store the cube at ``path`` split by ``year_month`` and register it as table ``name``."""
    staged = with_year_month(cube.select(*CUBE_COLUMNS)).hint("rebalance", "year_month")
    (staged.write.mode("overwrite").format("parquet").partitionBy("year_month")
     .option("path", path).saveAsTable(name))
    return cube.sparkSession.table(name)


def layout_partitioned(df: DataFrame, tables: TableSet, name: str, column: str, order: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as table ``name`` in folders of ``column``, ordered by ``order`` across each folder's files.

    Each file holds one range of ``order``, so its statistics let a filter on these columns skip it.
    """
    ranged = df.repartitionByRange(column, *order).sortWithinPartitions(column, *order)
    return tables.publish(tables.replace(name, ranged, column, arranged=True)).read(name)


def layout_clustered(df: DataFrame, tables: TableSet, name: str, key: str, presorted_ranges: bool = False,
                     row_group_bytes: int | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` in contiguous, sorted ranges of ``key`` with a bloom filter on it.

    ``presorted_ranges`` says that each partition of ``df`` already holds one
    contiguous key range (as the output of dense numbering does), so only a local
    sort is needed and no range shuffle.
    """
    ranged = df if presorted_ranges else df.repartitionByRange(key)
    options = {f"parquet.bloom.filter.enabled#{key}": "true"}
    if row_group_bytes:
        options["parquet.block.size"] = str(row_group_bytes)
    stored = tables.replace(name, ranged.sortWithinPartitions(key), arranged=True, options=options)
    return tables.publish(stored).read(name)


def string_widths(df: DataFrame) -> dict[str, int]:
    """Longest non-NULL value of each string column, in characters, at least 1."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    row = profile.max_length(df, "t", strings).collect()
    return {r["column_name"]: max(1, r["max_length"] or 0) for r in row}


def fit_varchar(df: DataFrame, path: str, name: str) -> DataFrame:
    """Republish ``df`` as table ``name`` at ``path`` with strings declared VARCHAR(measured width)."""
    spark = df.sparkSession
    widths = string_widths(df)
    columns = []
    for f in df.schema.fields:
        sql_type = f"VARCHAR({widths[f.name]})" if f.name in widths else f.dataType.simpleString()
        columns.append(f"`{f.name}` {sql_type}")
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.sql(f"CREATE TABLE `{name}` ({', '.join(columns)}) USING parquet LOCATION '{path}'")
    df.write.insertInto(name, overwrite=True)
    return spark.table(name)


def build_warehouse(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Build and store the six warehouse tables under ``target``; one row per stored table.

    Facts are written first and the dimensions that depend on them are derived from the
    written copies, so each source is read once and the check-in lists are unpacked
    once.  All six tables then replace their earlier versions together, and the reported
    counts are read back from the stored tables.
    """
    wh, tables = Warehouse(spark, source_dir), TableSet(spark, target)
    reviews = tables.replace("fact_review", fact_review(wh.reviews))
    checkins = tables.replace("fact_checkin", fact_checkin(wh.checkins))
    stored = tables.publish(
        reviews, checkins,
        tables.replace("dim_business", dim_business(wh.businesses, checkin_rows=checkins.rows)),
        tables.replace("dim_user", dim_user(wh.reviewers, wh.elite_years)),
        tables.replace("dim_date", dim_date(reviews.rows, checkins.rows)),
        tables.replace("dim_time", dim_time(spark)),
    )
    counts = [
        stored.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in WAREHOUSE_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- source-folder entry points

def named_tables(spark: SparkSession) -> TableSet:
    """Where the layouts are stored under their names, below the shared folder."""
    return TableSet(spark, f"{shared_dir(spark)}/starmart/layouts")


def run_materialize_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'cube')}/cube_review"
    return materialize_cube(build_cube(Warehouse(spark, source_dir)), path)


def run_layout_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    wide = star_join_reviews(wh.fact_review, wh.dim_date, wh.dim_business, wh.dim_user)
    return layout_partitioned(wide, named_tables(spark), "star_join_reviews", "year", ["month", "day_of_week"])


def run_layout_clustered(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = Warehouse(spark, source_dir).fact_checkin
    return layout_clustered(rows, named_tables(spark), "checkins_by_id", "checkin_id", presorted_ranges=True)


def run_fit_varchar(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'fitted')}/dim_business"
    return fit_varchar(Warehouse(spark, source_dir).dim_business, path, "dim_business_fitted")


def run_build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_warehouse(spark, source_dir, f"{shared_dir(spark)}/starmart/warehouse")


# ---------------------------------------------------------------- reference SQL
MATERIALIZE_CUBE_SQL = ("SELECT *, substr(date_id, 1, 6) AS year_month FROM ("
                        + CUBE_REVIEW_SQL + ")")
LAYOUT_PARTITIONED_SQL = STAR_JOIN_REVIEWS_SQL
LAYOUT_CLUSTERED_SQL = WAREHOUSE_SQL + "SELECT * FROM fact_checkin"
FIT_VARCHAR_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_business"
BUILD_WAREHOUSE_SQL = WAREHOUSE_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}" for name in WAREHOUSE_TABLES
)
