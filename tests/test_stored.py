"""The stored warehouse on a few hand-made reviews: each job must give what a full rebuild gives."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans import cube as reports
from starmart.plans.stored import StoredWarehouse, count_changes
from starmart.plans.warehouse import Warehouse

NOON = dt.datetime(2020, 3, 1, 12)


def review(review_id, user, business, day, stars, useful=0, text="a b"):
    return (review_id, user, business, day, stars, useful, 0, 0, text, 0, NOON)


OLD = [
    review("r1", "ann", "cafe", "2019-05-01", 5, 2),
    review("r2", "ann", "cafe", "2019-05-01", None, 1),
    review("r3", "bob", "cafe", "2019-06-02", 3),
    review("r4", "bob", "gone", "2019-06-02", 1),
    review("r5", "bob", "cafe", "2019-6-2", 1),
]
NEW = [review("r6", "bob", "cafe", "2019-06-02", 4), review("r7", "ann", "cafe", "2020-01-01", 2), review("r8", "ann", "cafe", None, 2)]


@pytest.fixture
def wh(spark, tmp_path):
    rows = {
        "reviewers": [("ann", dt.date(2010, 1, 1), 2, 4.0), ("bob", dt.date(2011, 1, 1), 1, 3.0)],
        "elite_years": [("ann", 2015)],
        "businesses": [("cafe", "Cafe", "", "Rome", "IT", "", 1.0, 1.0, 4.0, 9, 1, "Restaurants")],
        "checkins": [("cafe", "2018-01-01 10:00:00")],
        "reviews": OLD,
    }
    for name, values in rows.items():
        spark.createDataFrame(values, schemas.SOURCES[name]).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def stored(spark, wh, tmp_path):
    out = StoredWarehouse(spark, f"{tmp_path}/stored")
    out.build(wh, wh.reviews)
    return out


def reviews(spark, rows):
    return spark.createDataFrame(rows, schemas.REVIEWS)


def cells(stored):
    """Day, user, elite flag, stars, useful votes and reviews of each stored cell."""
    return sorted((r.date_id, r.user_id, r.user_type, r.total_stars, r.total_useful, r.n_reviews) for r in stored.cube().collect())


def ids(stored, table, column="review_id"):
    return sorted(r[0] for r in stored.read(table).select(column).collect())


FIRST = [("20190501", "ann", 1, 5, 3, 2), ("20190602", "bob", 0, 3, 0, 1)]


def test_build_replaces_an_earlier_version(spark, wh, stored):
    assert cells(stored) == FIRST
    stored.build(wh, wh.reviews)
    assert cells(stored) == FIRST and ids(stored, "fact_review") == ["r1", "r2", "r3", "r4"]
    assert ids(stored, "dim_date", "date_id") == ["20180101", "20190501", "20190602"]


def test_load_takes_a_delivery_once_into_all_tables(spark, stored):
    before = stored.tables.current()
    after = stored.load(reviews(spark, NEW))
    assert stored.load(reviews(spark, NEW + OLD[:2])).record == after.record
    assert cells(stored) == [FIRST[0], ("20190602", "bob", 0, 7, 0, 2), ("20200101", "ann", 1, 2, 0, 1)]
    assert ids(stored, "quarantine_reviews") == ["r5", "r8"]
    assert ids(stored, "dim_date", "date_id")[-1] == "20200101"
    counted = {tuple(r) for r in count_changes(before, after, ["fact_review", "quarantine_reviews", "dim_date", "cube_review"]).collect()}
    assert counted == {("fact_review", 4, 2, 0, 6), ("quarantine_reviews", 1, 1, 0, 2), ("dim_date", 3, 1, 0, 4), ("cube_review", 2, 1, 1, 3)}
    # A reader that began earlier still sees every table as it was.
    assert before.read("fact_review").count() == 4 and before.read("cube_review").count() == 2


def test_a_stopped_load_changes_no_table(spark, stored, monkeypatch):
    stage = stored.tables.stage

    def stop_at_cube(table, *rest):
        if table == "cube_review":
            raise RuntimeError("stopped")
        return stage(table, *rest)

    monkeypatch.setattr(stored.tables, "stage", stop_at_cube)
    with pytest.raises(RuntimeError, match="stopped"):
        stored.load(reviews(spark, NEW))
    assert cells(stored) == FIRST and len(ids(stored, "fact_review")) == 4
    monkeypatch.undo()
    stored.load(reviews(spark, NEW))
    assert len(cells(stored)) == 3 and len(ids(stored, "fact_review")) == 6


def test_changes_equal_a_rebuild(spark, stored):
    edited = reviews(spark, [review("r5", "bob", "cafe", "2021-07-07", 2), review("r3", "bob", "cafe", "bad", 3)])
    deleted = reviews(spark, OLD[:1])
    before = stored.tables.current()
    after = stored.apply_changes(edited, deleted)
    # The stars left in the first cell are NULL, and the cell of the second day is gone.
    assert cells(stored) == [("20190501", "ann", 1, None, 1, 1), ("20210707", "bob", 0, 2, 0, 1)]
    assert ids(stored, "fact_review") == ["r2", "r4", "r5"] and ids(stored, "quarantine_reviews") == ["r3"]
    assert "20210707" in ids(stored, "dim_date", "date_id")
    assert before.changed_parts("dim_date", after) == ["2021"]
    assert stored.apply_changes(edited, deleted).record == after.record


def test_announced_elite_users_are_flagged_without_reading_reviews(spark, stored, tmp_path):
    years = spark.createDataFrame([("bob", 2020), ("bob", 2020), ("ann", 2020), ("eve", 2020)], schemas.ELITE_YEARS)
    before = stored.tables.current()
    changed = stored.add_elite_users(years)
    assert [tuple(r) for r in changed.collect()] == [("bob", 1, 1)]
    assert cells(stored) == [FIRST[0], ("20190602", "bob", 1, 3, 0, 1)]
    assert before.changed_parts("cube_review", stored.tables.current()) == ["201906"]
    assert stored.add_elite_users(years).count() == 0
    report = reports.dice_years(stored.cube(), 2019, 2019)
    assert [r.user_type for r in report.collect()] == ["elite"]
    assert {f.split("/stored/")[1].split("/")[0] for f in report.inputFiles()} == {"cube_review"}


def test_small_loads_leave_few_folders_after_compaction(spark, stored):
    for i in range(8):
        stored.load(reviews(spark, [review(f"x{i}", "ann", "cafe", "2019-05-01", 1)]))
    records = lambda: len(stored.tables._storage()[0].globStatus(stored.tables._storage()[1](f"{stored.tables.path}/versions/*")))
    assert records() <= 7
    whole = cells(stored)
    report = {r.table_name: r for r in stored.compact(["fact_review", "cube_review"]).collect()}
    assert report["fact_review"].n_files_before >= 10 and report["fact_review"].n_files_after == 2
    assert cells(stored) == whole and whole[0][5] == 10 and records() == 1
    version = stored.tables.current().record
    again = stored.compact(["fact_review"]).first()
    assert again.n_files_before == again.n_files_after == 2 and stored.tables.current().record == version


def test_a_load_rewrites_only_months_with_changed_cells(spark, stored):
    folders = lambda: {p["folder"] for p in stored.tables.current().parts("cube_review")}
    first = folders()
    stored.load(reviews(spark, [review("n1", "bob", "cafe", "2019-05-01", 1), review("n2", "ann", "cafe", "2019-06-02", 2)]))
    assert first < folders() and len(cells(stored)) == 4
    stored.load(reviews(spark, [review("n3", "bob", "cafe", "2019-05-01", 1)]))
    assert len(first & folders()) == 1 and ("20190501", "bob", 0, 2, 0, 2) in cells(stored)
