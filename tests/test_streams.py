"""Running totals and daily counts kept from streams of made-up rows."""

from pathlib import Path

import pytest

from starmart import schemas
from starmart.sources.store import add_by_key, bucket_table
from starmart.streaming import jobs
from starmart.streaming.sources import checkin_stream, review_stream

from .test_stored import review


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def deliver(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_checkin_totals_lie_only_in_their_table(spark, tmp_path):
    source, out, checkpoint = (f"{tmp_path}/{name}" for name in ("in", "out", "checkpoint"))
    for rows in ([("cafe", "2018-01-01 10:00:00, 2018-01-02 10:00:00")], [("cafe", "2018-01-03 10:00:00"), ("bar", "2018-01-03 10:00:00")]):
        deliver(spark, rows, schemas.CHECKINS, source)
        jobs.run_to_end(jobs.checkin_count_stream(checkin_stream(spark, source), out, checkpoint))
    got = {r.business_id: r.checkin_count for r in bucket_table(spark, out).read().collect()}
    assert got == {"cafe": 3, "bar": 1}
    assert not Path(checkpoint, "state").exists()


def test_a_repeated_batch_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "totals")
    rows = spark.createDataFrame([("a", 2, None), ("b", 1, 1)], "k string, n long, m long")
    for stream, batch in (("first", 0), ("first", 0), ("first", 1), ("second", 0), ("first", 1)):
        add_by_key(rows, path, ["k"], 4, stream, batch)
    assert sorted((r.k, r.n, r.m) for r in bucket_table(spark, path).read().collect()) == [("a", 6, None), ("b", 3, 3)]


def test_late_reviews_add_to_their_day_without_a_state_store(spark, tmp_path):
    source, out, checkpoint = (f"{tmp_path}/{name}" for name in ("in", "out", "checkpoint"))
    users = spark.createDataFrame([("ann", 1), ("bob", 0)], "user_id string, elite int")
    for rows in ([review("r1", "ann", "cafe", "2019-05-01", 5), review("r2", "bob", "cafe", "2021-05-01", 5)],
                 [review("r3", "eve", "cafe", "2019-05-01", 5), review("r4", "bob", "cafe", "2019-5-1", 5)]):
        deliver(spark, rows, schemas.REVIEWS, source)
        jobs.run_to_end(jobs.daily_review_count_stream(review_stream(spark, source), users, out, checkpoint))
    got = sorted((r.date_id, r.n_reviews, r.n_elite) for r in bucket_table(spark, out).read().collect())
    assert got == [("20190501", 2, 1), ("20210501", 1, 0)]
    assert not Path(checkpoint, "state").exists()


def test_open_days_take_no_more_state_partitions_than_cores(spark, tmp_path, many_partitions):
    source, out, checkpoint = (f"{tmp_path}/{name}" for name in ("in", "out", "checkpoint"))
    users = spark.createDataFrame([("ann", 1)], "user_id string, elite int")
    deliver(spark, [review("r1", "ann", "cafe", "2019-05-01", 5), review("r2", "ann", "cafe", "2020-05-01", 5)], schemas.REVIEWS, source)
    jobs.run_to_end(jobs.daily_review_watermark_stream(review_stream(spark, source), users, out, checkpoint))
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("20190501", 1, 1)]
    partitions = [p for p in Path(checkpoint, "state", "0").iterdir() if p.name.isdigit()]
    assert 0 < len(partitions) <= spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
