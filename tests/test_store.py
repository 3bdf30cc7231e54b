"""Stored tables that are kept current: changes take effect whole or not at all."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans import refresh
from starmart.plans.refresh import CubeStore, start_store
from starmart.plans.warehouse import Warehouse
from starmart.sources.store import PartTable, bucket_table, upsert_by_key

from .test_stored import review, wh

__all__ = ["wh"]


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_stopped_change_leaves_the_table_as_it_was(spark, tmp_path):
    table = PartTable(spark, str(tmp_path / "t"), "part")
    assert table.read() is None
    assert table.change(spark.createDataFrame([("a", 1), ("b", 2)], "part string, n int")) == 2
    broken = spark.range(4).select(F.lit("a").alias("part"), F.when(F.col("id") < 3, F.col("id")).otherwise(
        F.raise_error(F.lit("stopped"))).cast("int").alias("n"))
    with pytest.raises(Exception, match="stopped"):
        table.change(broken, ["a"])
    assert rows_of(table.read()) == [("a", 1), ("b", 2)]
    assert table.change(spark.createDataFrame([("a", 7)], "part string, n int"), ["a"]) == 2
    assert rows_of(table.read()) == [("a", 7), ("b", 2)]
    assert rows_of(table.read(["b"])) == [("b", 2)] and rows_of(table.read(["c"])) == []


def test_upsert_rewrites_only_buckets_with_replaced_keys(spark, tmp_path):
    path = str(tmp_path / "t")
    folders = lambda: {p.folder for p in bucket_table(spark, path).version().parts}
    upsert_by_key(spark.range(40).select("id", F.lit("old").alias("v")), path, ["id"], 4)
    first = folders()
    upsert_by_key(spark.range(40, 50).select("id", F.lit("new").alias("v")), path, ["id"], 4)
    second = folders()
    assert first < second
    upsert_by_key(spark.range(3, 4).select("id", F.lit("new").alias("v")), path, ["id"], 4)
    assert len({f.split("/")[1] for f in second - folders()}) == 1
    got = {r["id"]: r["v"] for r in bucket_table(spark, path).read().collect()}
    assert got == {i: "new" if i == 3 or i >= 40 else "old" for i in range(50)}
    upsert_by_key(spark.range(0).select("id", F.lit("new").alias("v")), path, ["id"], 4)
    assert bucket_table(spark, path).read().count() == 50


def test_cube_counts_each_batch_once_and_takes_new_streams(spark, odd_dir, tmp_path):
    wh = Warehouse(spark, odd_dir)
    cut = F.lit(dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc))
    early, late = wh.reviews.where(F.col("loaded_at") < cut), wh.reviews.where(F.col("loaded_at") >= cut)
    store = start_store(wh, str(tmp_path / "s"), early)
    total = lambda: CubeStore(spark, store.root).cube().agg(F.sum("n_reviews")).first()[0]
    before = total()
    added = store.fold(late, "first", 3)
    assert added > 0 and total() == before + added
    assert store.fold(late, "first", 3) == 0 and total() == before + added
    assert store.fold(late, "second", 0) == added and total() == before + 2 * added
    assert store.fold(late, "first", 3) == 0


def test_late_reviews_leave_stored_months_in_place(spark, wh, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh, "FOLDERS_PER_MONTH", 2)
    store = start_store(wh, str(tmp_path / "s"), wh.reviews)
    folders = lambda: {p.folder for p in store.table.version().parts if p.part == "201905"}
    cell = lambda: [(r.n_reviews, r.total_stars) for r in store.cube().where("date_id = '20190501'").collect()]
    late = lambda i: spark.createDataFrame([review(f"late{i}", "ann", "cafe", "2019-05-01", 1)], schemas.REVIEWS)
    first = folders()
    store.fold(late(1))
    assert first < folders() and cell() == [(3, 6)]
    # A month in many folders is gathered into one.
    store.fold(late(2))
    assert len(folders()) == 1 and cell() == [(4, 7)]
