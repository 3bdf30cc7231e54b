"""Incremental maintenance: fold new reviews into the stored cube and merge them into
the stored review fact, without rebuilding from all reviews.

The stored cube lies in parts by ``year_month``.  A refresh sums the new reviews into
cube cells and adds them to the months they touch, all together.  Readers see the cube as
it was before or after a refresh, never in between, and the sum of each cell, so the
result equals a full rebuild.  Most refreshes bring a few late reviews for many old
months.  Their cells get files of their own, and a month is written anew only when it
lies in many folders; what is written then grows with the reviews, not with the cube.

Before the new reviews are joined, the stored date dimension is extended with their
days; otherwise reviews on days seen for the first time would find no date row.

The stored review fact lies in hash buckets of ``review_id``.  New reviews get files of
their own; a merge rewrites only the buckets that hold a review it replaces.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from ..functions import keys
from ..schemas import CUBE_COLUMNS, CUBE_KEYS, FACT_REVIEW_COLUMNS
from ..session import run_dir
from ..sources.store import PartTable, bucket_table, read_table, store_and_read, upsert_by_key, write_table
from .cube import CUBE_REVIEW_SQL, cube_cells, merge_cells, resolve_cells
from .layout import with_year_month
from .warehouse import WAREHOUSE_SQL, FACT_REVIEW_SQL, Warehouse, date_attributes, fact_review

UTC = dt.timezone.utc

#: A month of the stored cube that lies in this many folders is gathered into one by its next change.
FOLDERS_PER_MONTH = 16


def arrived_between(reviews: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Reviews committed in ``[start, end)``; the range is pushed down to the scan."""
    out = reviews
    if start is not None:
        out = out.where(F.col("loaded_at") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("loaded_at") < F.lit(end))
    return out


class CubeStore:
    """A stored cube with the dimensions it is resolved against, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.table = PartTable(spark, f"{root}/cube_review", "year_month")
        self.dates_path = f"{root}/dim_date"
        self.business_path = f"{root}/dim_business"
        self.user_path = f"{root}/dim_user"

    # dimensions ------------------------------------------------------------
    def store_dimensions(self, dim_business: DataFrame, dim_user: DataFrame, dim_date: DataFrame | None) -> None:
        write_table(dim_business, self.business_path)
        write_table(dim_user, self.user_path)
        if dim_date is not None:
            write_table(dim_date, self.dates_path)

    def dim_business(self) -> DataFrame:
        return read_table(self.spark, self.business_path)

    def dim_user(self) -> DataFrame:
        return read_table(self.spark, self.user_path)

    def dim_date(self) -> DataFrame | None:
        try:
            return read_table(self.spark, self.dates_path)
        except AnalysisException:
            return None

    def extend_dates(self, facts: DataFrame) -> DataFrame:
        """Append the days of ``facts`` missing from the stored date dimension; return it."""
        seen = self.dim_date()
        days = date_attributes(facts.select("date_id").distinct())
        if seen is None:
            write_table(days, self.dates_path)
        else:
            days.join(seen.select("date_id"), on="date_id", how="left_anti") \
                .write.mode("append").format("parquet").save(self.dates_path)
        return self.dim_date()

    # cube ------------------------------------------------------------------
    def cube(self) -> DataFrame | None:
        """The stored cube, each cell summed over the refreshes that added to it."""
        stored = self.table.read()
        return None if stored is None else merge_cells(stored, also=["year_month"])

    def fold(self, new_reviews: DataFrame, stream: str | None = None, batch: int = 0) -> int:
        """Fold new reviews into the stored cube; returns how many of them the cube counts.

        Reviews from a stream come with its id and the number of their batch.  The cube
        keeps the last number of each stream, so a batch that is repeated after a
        failure counts once.
        """
        if stream is not None:
            if self.table.holds(stream, batch):
                return 0
        cells = cube_cells(fact_review(new_reviews)).persist()
        delta = with_year_month(resolve_cells(cells, self.extend_dates(cells), self.dim_business(),
                                              self.dim_user())).persist()
        months = delta.groupBy("year_month").agg(F.sum("n_reviews").alias("n")).collect()
        if months:
            self.merge(delta, [r["year_month"] for r in months], None if stream is None else {stream: batch})
        delta.unpersist()
        cells.unpersist()
        return sum(r["n"] for r in months)

    def merge(self, cells: DataFrame, months: Iterable[str], applied: dict[str, int] | None = None) -> None:
        """Add cells of these months to the stored ones."""
        version = self.table.version()
        folders = Counter(p.part for p in version.parts) if version else Counter()
        scattered = [m for m in months if folders[m] >= FOLDERS_PER_MONTH]
        if scattered:
            cells = merge_cells(self.table.read(scattered), cells, also=["year_month"])
        self.table.change(cells.select(*CUBE_COLUMNS, "year_month"), scattered, applied)


def start_store(wh: Warehouse, root: str, first_reviews: DataFrame | None) -> CubeStore:
    """Store the dimensions and, when given, the cube of ``first_reviews``.

    The date dimension starts from those reviews plus all check-ins.
    """
    store = CubeStore(wh.spark, root)
    store.store_dimensions(wh.dim_business, wh.dim_user, None)
    checkin_days = date_attributes(wh.valid_checkins.select("date_id").distinct())
    write_table(checkin_days, store.dates_path)
    if first_reviews is not None:
        store.fold(first_reviews)
    return store


def refresh_cube(wh: Warehouse, root: str, cutoff: dt.datetime) -> DataFrame:
    """Build the stored cube from reviews committed before ``cutoff``, then fold in the rest."""
    store = start_store(wh, root, arrived_between(wh.reviews, None, cutoff))
    store.fold(arrived_between(wh.reviews, cutoff, None))
    return store.cube().select(*CUBE_COLUMNS)


REPLAY_SCHEMA = StructType([
    StructField("arrival_month", StringType()),
    StructField("n_arrived", LongType()),
    StructField("n_counted", LongType()),
    StructField("n_cells", LongType()),
])


def replay_cube_by_month(wh: Warehouse, root: str) -> DataFrame:
    """Starting from an empty cube, fold in each UTC arrival month in order.

    Returns one row per arrival month with the reviews that arrived, those the cube
    counts, and the stored cube's cell count after the step.  All reviews are summed
    into cells by arrival month in one pass and stored; each step then merges its own
    month's cells.  The number of steps is bounded by the calendar span of the data.
    """
    store = start_store(wh, root, None)
    arrival = keys.utc_month("loaded_at").alias("arrival_month")
    arrived = wh.reviews.groupBy(arrival).count().orderBy("arrival_month").collect()
    facts = fact_review(wh.reviews, arrival)
    dates = store.extend_dates(facts)
    cells = resolve_cells(cube_cells(facts, "arrival_month"), dates, store.dim_business(), store.dim_user(),
                          "arrival_month")
    staged = store_and_read(with_year_month(cells).hint("rebalance", "arrival_month"), f"{root}/arrivals",
                            ["arrival_month"])
    counted: dict[str, dict[str, int]] = defaultdict(dict)
    for r in staged.groupBy("arrival_month", "year_month").agg(F.sum("n_reviews").alias("n")).collect():
        counted[r["arrival_month"]][r["year_month"]] = r["n"]
    # A cell joins the stored cube in the first month that has a review for it.
    first = staged.groupBy(*CUBE_KEYS).agg(F.min("arrival_month").alias("arrival_month"))
    new_cells = {r["arrival_month"]: r["count"] for r in first.groupBy("arrival_month").count().collect()}
    steps, n_cells = [], 0
    for label, n_arrived in arrived:
        months = counted[label]
        if months:
            store.merge(staged.where(F.col("arrival_month") == label), months)
            n_cells += new_cells.get(label, 0)
        steps.append((label, n_arrived, sum(months.values()), n_cells))
    return wh.spark.createDataFrame(steps, REPLAY_SCHEMA)


# ---------------------------------------------------------------- review fact merge

class FactStore:
    """The stored review fact, in hash buckets of ``review_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def merge(self, reviews: DataFrame) -> None:
        """Insert reviews whose id is absent, replace those whose id is present."""
        upsert_by_key(fact_review(reviews), self.path, ["review_id"])

    def table(self) -> DataFrame:
        return bucket_table(self.spark, self.path).read().select(*FACT_REVIEW_COLUMNS)


def incremental_fact_review(wh: Warehouse, path: str, first_cut: dt.datetime,
                            second_cut: dt.datetime) -> DataFrame:
    """Create the stored fact from reviews before ``first_cut``, merge the next period,
    then merge everything later, twice."""
    store = FactStore(wh.spark, path)
    store.merge(arrived_between(wh.reviews, None, first_cut))
    store.merge(arrived_between(wh.reviews, first_cut, second_cut))
    later = arrived_between(wh.reviews, second_cut, None)
    store.merge(later)
    store.merge(later)
    return store.table()


# ---------------------------------------------------------------- source-folder entry points

REFRESH_CUTOFF = dt.datetime(2021, 1, 1, tzinfo=UTC)
SECOND_CUTOFF = dt.datetime(2021, 7, 1, tzinfo=UTC)


def run_refresh_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_cube(Warehouse(spark, source_dir), run_dir(spark, "refresh"), REFRESH_CUTOFF)


def run_replay_cube_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return replay_cube_by_month(Warehouse(spark, source_dir), run_dir(spark, "replay"))


def run_incremental_fact_review(spark: SparkSession, source_dir: str) -> DataFrame:
    path = f"{run_dir(spark, 'merge')}/fact_review"
    return incremental_fact_review(Warehouse(spark, source_dir), path, REFRESH_CUTOFF, SECOND_CUTOFF)


# ---------------------------------------------------------------- reference SQL

REFRESH_CUBE_SQL = CUBE_REVIEW_SQL
INCREMENTAL_FACT_REVIEW_SQL = FACT_REVIEW_SQL

REPLAY_CUBE_BY_MONTH_SQL = WAREHOUSE_SQL + """,
arrived AS (SELECT review_id, strftime(timezone('UTC', loaded_at), '%Y-%m') AS arrival_month FROM reviews),
counted AS (SELECT s.date_id, s.business_id, s.user_id, a.arrival_month
            FROM star_join s JOIN arrived a ON s.review_id = a.review_id),
first_seen AS (SELECT min(arrival_month) AS arrival_month FROM counted GROUP BY date_id, business_id, user_id),
new_cells AS (SELECT arrival_month, count(*) AS n FROM first_seen GROUP BY arrival_month),
per_month AS (SELECT arrival_month, count(*) AS n_arrived FROM arrived GROUP BY arrival_month),
counted_month AS (SELECT arrival_month, count(*) AS n_counted FROM counted GROUP BY arrival_month)
SELECT p.arrival_month, CAST(p.n_arrived AS BIGINT) AS n_arrived,
       CAST(coalesce(c.n_counted, 0) AS BIGINT) AS n_counted,
       CAST(sum(coalesce(nc.n, 0)) OVER (ORDER BY p.arrival_month) AS BIGINT) AS n_cells
FROM per_month p
LEFT JOIN counted_month c ON p.arrival_month = c.arrival_month
LEFT JOIN new_cells nc ON p.arrival_month = nc.arrival_month"""
