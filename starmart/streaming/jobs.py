"""Streaming jobs that keep warehouse tables current from arriving reviews and check-ins.

Every job keeps its progress in a checkpoint folder on shared storage and can be
stopped and restarted from it at any point:

- Row-by-row jobs (``fact_review_stream``, ``late_review_stream``,
  ``daily_review_watermark_stream``) write through Spark's file sink, whose commit
  log makes each output file visible exactly once, even when a batch is repeated
  after a failure.
- Running totals (``checkin_count_stream``, ``daily_review_count_stream``) add the
  counts of each batch to a stored table, and ``cube_stream`` folds each batch into
  the stored review cube.  These tables keep the number of the last batch from each
  stream and change together with it, so a batch repeated after a failure counts
  nothing twice.  The totals lie nowhere else: no state store holds a second copy.

No job drops rows for lateness except ``daily_review_watermark_stream``, whose
point is to finalize old days.  Jobs run with the trigger given by the caller;
``{"availableNow": True}`` works off everything present and then stops.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import keys
from ..plans.refresh import CubeStore
from ..plans.warehouse import fact_review, valid_checkins
from ..schemas import CUBE_COLUMNS
from ..session import ROCKSDB_STATE_STORE
from ..sources.store import add_by_key

CATCH_UP = {"availableNow": True}

# Reviews committed more than this many days after their review day count as late.
LATE_AFTER_DAYS = 30


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or CATCH_UP)).start()


def _stream_id(batch: DataFrame) -> str:
    """The identity of the stream that a batch comes from, which its checkpoint keeps."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a catch-up query to stop, raising its failure if it failed."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


# ---------------------------------------------------------------- row-by-row jobs

def fact_review_stream(reviews: DataFrame, path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append the review fact rows of arriving reviews to the stored fact at ``path``."""
    return _file_sink(fact_review(reviews), path, checkpoint, trigger)


def late_reviews(reviews: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Kept reviews committed more than ``after_days`` x 24 hours after 00:00 UTC of their day.

    A review is kept, as in the review fact, when its day is a real ``yyyy-MM-dd``
    day.  ``days_late`` is the number of whole days from that midnight to the commit.
    """
    rows = reviews.select("review_id", keys.date_key("date").alias("date_id"), "loaded_at") \
        .where(F.col("date_id").isNotNull())
    elapsed = F.unix_micros(F.col("loaded_at")) - keys.key_day_start_micros("date_id")
    day = F.lit(86_400_000_000)
    return (rows.where(elapsed > F.lit(after_days) * day)
            .select("review_id", "date_id", "loaded_at",
                    F.floor(elapsed / day).cast("int").alias("days_late")))


def late_review_stream(reviews: DataFrame, path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append each late review, once, to the stored flag table at ``path``."""
    return _file_sink(late_reviews(reviews), path, checkpoint, trigger)


# ---------------------------------------------------------------- running totals

def _totals_sink(rows: DataFrame, count: Callable[[DataFrame], DataFrame], path: str, key: list[str],
                 checkpoint: str, buckets: int, trigger: dict | None) -> StreamingQuery:
    def add(batch: DataFrame, batch_id: int) -> None:
        add_by_key(count(batch), path, key, buckets, _stream_id(batch), batch_id)

    return _start(rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint), trigger)


def checkin_counts(checkins: DataFrame) -> DataFrame:
    """Valid check-in items per business, counted as the check-in fact counts rows."""
    return valid_checkins(checkins).groupBy("business_id").agg(F.count(F.lit(1)).alias("checkin_count"))


def checkin_count_stream(checkins: DataFrame, path: str, checkpoint: str, buckets: int = 16,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the running check-in count per business in the table at ``path``."""
    return _totals_sink(checkins, checkin_counts, path, ["business_id"], checkpoint, buckets, trigger)


def _with_elite(facts: DataFrame, dim_user: DataFrame) -> DataFrame:
    users = dim_user.select("user_id", "elite")
    return facts.join(users, on="user_id", how="left").withColumn("elite", F.coalesce("elite", F.lit(0)))


def daily_review_counts(reviews: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Kept reviews per review day, and how many of them were written by elite users."""
    facts = _with_elite(fact_review(reviews).select("date_id", "user_id"), dim_user)
    return facts.groupBy("date_id").agg(F.count(F.lit(1)).alias("n_reviews"),
                                        F.sum("elite").cast("long").alias("n_elite"))


def daily_review_count_stream(reviews: DataFrame, dim_user: DataFrame, path: str, checkpoint: str,
                              buckets: int = 8, trigger: dict | None = None) -> StreamingQuery:
    """Keep daily review counts at ``path``; late reviews update their old days."""
    return _totals_sink(reviews, lambda batch: daily_review_counts(batch, dim_user), path, ["date_id"],
                        checkpoint, buckets, trigger)


@contextmanager
def _small_state(spark: SparkSession) -> Iterator[None]:
    """Streams first started in here keep their state in RocksDB, in one partition per core at most.

    Every state partition writes files in every batch, however few rows it holds.  A stream's
    checkpoint keeps both settings, so later starts follow them.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    wanted = {"spark.sql.shuffle.partitions": str(partitions),
              "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE}
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def daily_reviews_with_lateness(reviews: DataFrame, dim_user: DataFrame, lateness: str) -> DataFrame:
    """Daily counts keyed by review day, finalized once the review days seen pass a day by ``lateness``.

    The event time is the review day.  A review whose day is older than the
    latest day seen minus ``lateness`` is discarded, and a day is emitted once,
    final, when that limit passes its end.
    """
    facts = _with_elite(fact_review(reviews).select("date_id", "user_id"), dim_user)
    timed = facts.withColumn("review_day", F.to_timestamp("date_id", "yyyyMMdd")).withWatermark("review_day", lateness)
    daily = timed.groupBy(F.window("review_day", "1 day").alias("day")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("elite").cast("long").alias("n_elite"))
    return daily.select(F.date_format(F.col("day.start"), "yyyyMMdd").alias("date_id"), "n_reviews", "n_elite")


def daily_review_watermark_stream(reviews: DataFrame, dim_user: DataFrame, path: str, checkpoint: str,
                                  lateness: str = f"{LATE_AFTER_DAYS} days",
                                  trigger: dict | None = None) -> StreamingQuery:
    """Append each finalized day's counts to ``path``, once."""
    with _small_state(reviews.sparkSession):
        return _file_sink(daily_reviews_with_lateness(reviews, dim_user, lateness), path, checkpoint, trigger)


# ---------------------------------------------------------------- review cube

def fold_batch(store: CubeStore, reviews: DataFrame, batch_id: int) -> None:
    """Fold one batch of reviews into the stored cube, unless it already holds that batch.

    A batch is known by its number and its stream, whose identity its checkpoint keeps, so a stream
    that starts from a new checkpoint never takes its batches for those of an earlier one.
    """
    if not reviews.isEmpty():
        store.fold(reviews, _stream_id(reviews), batch_id)


def cube_stream(reviews: DataFrame, store: CubeStore, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Fold arriving reviews into the stored cube of ``store``; late reviews count in their own day."""
    def fold(batch: DataFrame, batch_id: int) -> None:
        fold_batch(store, batch, batch_id)

    writer = reviews.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def stored_cube(store: CubeStore) -> DataFrame:
    """The stored cube's cells, as reports read them."""
    cube = store.cube()
    if cube is None:
        raise ValueError(f"no cube is stored under {store.root}")
    return cube.select(*CUBE_COLUMNS)
