"""Stored layouts: equal rows, and the physical properties each layout promises."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.plans import layout
from starmart.sources.tableset import TableSet

from .compare import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_materialize_cube(spark, sf_small):
    stored = layout.run_materialize_cube(spark, sf_small)
    assert_same_rows(stored.select(*stored.columns), layout.MATERIALIZE_CUBE_SQL, sf_small)
    table = spark.table("cube_review")
    assert "year_month" in table.columns
    location = spark.sql("DESCRIBE TABLE EXTENDED cube_review").where("col_name = 'Location'").collect()[0][1]
    folders = {os.path.basename(p) for p in glob.glob(location.replace("file:", "") + "/year_month=*")}
    assert "year_month=201801" in folders
    pruned = spark.sql("SELECT count(*) FROM cube_review WHERE year_month = '201801'")
    assert "PartitionFilters: [isnotnull(year_month" in _plan(pruned)


def test_layout_partitioned(spark, sf_small):
    stored = layout.run_layout_partitioned(spark, sf_small)
    assert_same_rows(stored, layout.LAYOUT_PARTITIONED_SQL, sf_small)
    one_year = stored.where(F.col("year") == 2018)
    plan = _plan(one_year)
    assert "PartitionFilters" in plan and "year" in plan
    assert layout.run_layout_partitioned(spark, sf_small).count() == stored.count()


@pytest.fixture
def many_files(spark):
    """Keeps adaptive execution from merging the few rows of a test into one file."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def test_months_of_a_year_lie_in_ranges(spark, tmp_path, many_files):
    rows = spark.range(24_000).select((2020 + F.col("id") % 2).cast("int").alias("year"), (F.col("id") % 12).cast("int").alias("month"), "id")
    tables = TableSet(spark, str(tmp_path))
    for size in (24_000, 12_000):
        stored = layout.layout_partitioned(rows.limit(size).repartition(5), tables, "rows", "year", ["month"])
        assert stored.count() == size and tables.current().read("rows").count() == size
    ranges = stored.groupBy("year", F.col("_metadata.file_path")).agg(F.min("month").alias("low"), F.max("month").alias("high"))
    ranges = sorted((r.year, r.low, r.high) for r in ranges.collect())
    assert len(ranges) > 2
    assert all(a[2] <= b[1] for a, b in zip(ranges, ranges[1:]) if a[0] == b[0])


def test_layout_clustered(spark, sf_small):
    stored = layout.run_layout_clustered(spark, sf_small)
    assert_same_rows(stored, layout.LAYOUT_CLUSTERED_SQL, sf_small)
    files = sorted(f.replace("file:", "") for f in stored.inputFiles())
    ranges = []
    for path in files:
        meta = pq.ParquetFile(path).metadata
        idx = meta.schema.names.index("checkin_id")
        for g in range(meta.num_row_groups):
            stats = meta.row_group(g).column(idx).statistics
            ranges.append((stats.min, stats.max))
    ranges.sort()
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi < lo
    lookup = stored.where(F.col("checkin_id") == 42)
    assert "PushedFilters: [IsNotNull(checkin_id), EqualTo(checkin_id,42)]" in _plan(lookup)


def test_fit_varchar(spark, sf_small):
    stored = layout.run_fit_varchar(spark, sf_small)
    assert_same_rows(stored, layout.FIT_VARCHAR_SQL, sf_small)
    longest = stored.agg(F.max(F.length("business_id"))).collect()[0][0]
    too_long = stored.limit(1).withColumn("business_id", F.lit("x" * (longest + 1)))
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        too_long.write.insertInto("dim_business_fitted")


def test_build_warehouse_counts_and_rerun(spark, sf_small, tmp_path):
    first = layout.run_build_warehouse(spark, sf_small)
    assert_same_rows(first, layout.BUILD_WAREHOUSE_SQL, sf_small)
    target = str(tmp_path / "wh")
    once = sorted(layout.build_warehouse(spark, sf_small, target).collect())
    twice = sorted(layout.build_warehouse(spark, sf_small, target).collect())
    assert once == twice
    stored = TableSet(spark, target).current()
    assert {name: stored.read(name).count() for name in layout.WAREHOUSE_TABLES} == dict(once)
