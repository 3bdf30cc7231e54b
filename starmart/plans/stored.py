"""The stored warehouse: facts, quarantine, dimensions and review cube that stay current together.

``StoredWarehouse`` keeps six tables in one ``TableSet``, so each job below changes all tables
it touches in one step:

- ``load`` takes newly committed reviews.  Reviews that are stored already change nothing, so a
  delivery may be repeated.
- ``apply_changes`` takes edited and deleted reviews.  Cells that they touch are summed again from
  the stored fact, because a sum does not tell whether what is left of it is NULL.
- ``add_elite_users`` corrects the elite flag of users and of their cube cells.  It reads no reviews.

Reviews and cells lie in parts by month of the review day, so each job reads and rewrites only
months that it touches.  Reports take the stored cube (``cube``) in place of one built from the facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import CUBE_COLUMNS, CUBE_KEYS
from ..sources.store import hash_bucket
from ..sources.tableset import Snapshot, Staged, TableSet
from .cube import cube_cells, merge_cells, resolve_cells
from .layout import with_year_month
from .quality import quarantine_reviews
from .warehouse import Warehouse, date_attributes, dim_user, fact_review

#: The column by whose values each table is split.
PARTS = {
    "fact_review": "year_month",
    "quarantine_reviews": "reason",
    "dim_date": "year",
    "dim_user": "bucket",
    "dim_business": "bucket",
    "cube_review": "year_month",
}

#: What tells the rows of each table apart.
KEYS = {
    "fact_review": ["review_id"],
    "quarantine_reviews": ["review_id"],
    "dim_date": ["date_id"],
    "dim_user": ["user_id"],
    "dim_business": ["business_id"],
    "cube_review": CUBE_KEYS,
}

#: Parts of each dimension that is looked up by key.
DIMENSION_BUCKETS = 16


def _values(df: DataFrame, column: str) -> list:
    return [r[0] for r in df.select(column).distinct().collect()]


def _difference(stored: DataFrame, ids: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored rows with these ids that go, and new rows that come; equal rows (NULLs included) do neither."""
    old = stored.join(ids, "review_id", "left_semi").select(*new.columns)
    return old.subtract(new).persist(), new.subtract(old).persist()


class StoredWarehouse:
    """Warehouse tables below ``path``, kept current by deliveries, changes and announcements."""

    def __init__(self, spark: SparkSession, path: str):
        self.tables = TableSet(spark, path)

    def read(self, table: str) -> DataFrame:
        """A stored table with the columns of the job that defines it."""
        return self.columns_of(table, self.tables.current().read(table))

    @staticmethod
    def columns_of(table: str, rows: DataFrame) -> DataFrame:
        """Rows without the column that only splits the stored table."""
        return rows.drop(PARTS[table]) if PARTS[table] in ("bucket", "year_month") else rows

    def cube(self) -> DataFrame:
        """The stored cube, for the cube reports; months are read only as far as a report filters on them."""
        return self.tables.current().read("cube_review")

    def _stage(self, table: str, rows: DataFrame, replaced: list = ()) -> Staged:
        return self.tables.stage(table, rows, PARTS[table], replaced)

    # first load ------------------------------------------------------------
    def build(self, wh: Warehouse, reviews: DataFrame, elite_years: DataFrame | None = None) -> Snapshot:
        """Store all tables from these reviews and the other sources, in place of earlier versions."""
        elite_years = wh.elite_years if elite_years is None else elite_years

        def stage(table: str, rows: DataFrame) -> Staged:
            return self.tables.replace(table, rows, PARTS[table])

        fact = stage("fact_review", with_year_month(fact_review(reviews)))
        users = stage("dim_user", dim_user(wh.reviewers, elite_years).withColumn("bucket", hash_bucket(["user_id"], DIMENSION_BUCKETS)))
        places = stage("dim_business", wh.dim_business.withColumn("bucket", hash_bucket(["business_id"], DIMENSION_BUCKETS)))
        days = fact.rows.select("date_id").union(wh.valid_checkins.select("date_id")).distinct()
        cells = resolve_cells(cube_cells(fact.rows), None, places.rows, users.rows)
        return self.tables.publish(
            fact, users, places,
            stage("quarantine_reviews", quarantine_reviews(reviews)),
            stage("dim_date", date_attributes(days)),
            stage("cube_review", with_year_month(cells)),
        )

    # deliveries ------------------------------------------------------------
    def load(self, reviews: DataFrame) -> Snapshot:
        """Take newly committed reviews into fact, quarantine, dates and cube together.

        Reviews whose id is stored already are left out, so loading a delivery again changes nothing.
        """
        now = self.tables.current()
        # Kept, so that Spark knows the size of the delivery; it broadcasts a small one instead of shuffling stored rows.
        arrived = with_year_month(fact_review(reviews)).persist()
        known = now.read("fact_review", _values(arrived, "year_month")).select("review_id").join(
            arrived.select("review_id"), "review_id", "left_semi")
        fact = self._stage("fact_review", arrived.join(known, "review_id", "left_anti").select(*arrived.columns))
        refused = quarantine_reviews(reviews)
        refused = refused.join(now.read("quarantine_reviews").select("review_id"), "review_id", "left_anti")
        changes = [fact, self._stage("quarantine_reviews", refused)]
        if fact.parts:
            cells = with_year_month(self._resolve(now, cube_cells(fact.rows))).persist()
            # Months that only gain cells get another folder; only those with a changed cell are written anew.
            months = _values(now.read("cube_review", _values(cells, "year_month")).join(
                cells.select(*CUBE_KEYS), CUBE_KEYS, "left_semi"), "year_month")
            merged = with_year_month(merge_cells(now.read("cube_review", months), cells))
            changes += [self._new_days(now, fact.rows), self._stage("cube_review", merged, months)]
            cells.unpersist()
        arrived.unpersist()
        return self.tables.publish(*changes)

    @staticmethod
    def _resolve(now: Snapshot, cells: DataFrame) -> DataFrame:
        """Cells of known businesses and users; every day of a cell is in the date dimension."""
        return resolve_cells(cells, None, now.read("dim_business"), now.read("dim_user"))

    def _new_days(self, now: Snapshot, facts: DataFrame) -> Staged:
        days = facts.select("date_id").distinct().join(now.read("dim_date").select("date_id"), "date_id", "left_anti")
        return self._stage("dim_date", date_attributes(days))

    # edited and deleted reviews ---------------------------------------------
    def apply_changes(self, edited: DataFrame, deleted: DataFrame) -> Snapshot:
        """Put edited reviews in place of their stored versions and take out deleted ones (``review_id``).

        Applying the same changes again changes nothing, and months without a change stay as they are.
        """
        now = self.tables.current()
        ids = edited.select("review_id").union(deleted.select("review_id")).distinct().persist()
        edited = edited.join(deleted, "review_id", "left_anti").select(*edited.columns)
        gone, come = _difference(now.read("fact_review"), ids, with_year_month(fact_review(edited)))
        refused_gone, refused_come = _difference(now.read("quarantine_reviews"), ids, quarantine_reviews(edited))
        changes = [self._exchange(now, "fact_review", gone, come),
                   self._exchange(now, "quarantine_reviews", refused_gone, refused_come),
                   self._new_days(now, come)]
        touched = gone.union(come).select(*CUBE_KEYS, "year_month").distinct().persist()
        months = _values(touched, "year_month")
        if months:
            left = now.after(changes[0]).read("fact_review", months).join(touched, CUBE_KEYS, "left_semi")
            cells = with_year_month(self._resolve(now, cube_cells(left)))
            others = now.read("cube_review", months).join(touched, CUBE_KEYS, "left_anti").select(*cells.columns)
            changes.append(self._stage("cube_review", others.unionByName(cells), months))
        snapshot = self.tables.publish(*changes)
        for kept in (ids, gone, come, refused_gone, refused_come, touched):
            kept.unpersist()
        return snapshot

    def _exchange(self, now: Snapshot, table: str, gone: DataFrame, come: DataFrame) -> Staged:
        """Write anew the parts that lose rows; parts that only gain rows get another folder."""
        parts = _values(gone, PARTS[table])
        kept = now.read(table, parts).join(gone.select("review_id"), "review_id", "left_anti").select(*come.columns)
        return self._stage(table, kept.unionByName(come), parts)

    # elite users -------------------------------------------------------------
    def add_elite_users(self, elite_years: DataFrame) -> DataFrame:
        """Flag the users of newly announced elite years in the user dimension and in their cube cells.

        Returns one row for each user whose cells changed: ``user_id``, ``n_cells`` and ``n_reviews``.
        """
        now = self.tables.current()
        users = now.read("dim_user")
        new = users.where("elite = 0").join(elite_years.select("user_id"), "user_id", "left_semi").select("user_id", "bucket").persist()
        cube = now.read("cube_review")
        changed = cube.where("user_type = 0").join(new, "user_id", "left_semi")
        months, buckets = _values(changed, "year_month"), _values(new, "bucket")
        raised = new.select("user_id", F.lit(1).alias("raised"))

        def flag(rows: DataFrame, column: str) -> DataFrame:
            joined = rows.join(raised, "user_id", "left")
            return joined.withColumn(column, F.coalesce("raised", column)).select(*rows.columns)

        after = self.tables.publish(
            self._stage("dim_user", flag(now.read("dim_user", buckets), "elite"), buckets),
            self._stage("cube_review", flag(now.read("cube_review", months), "user_type"), months))
        return (after.read("cube_review", months).join(new, "user_id", "left_semi").groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n_cells"), F.sum("n_reviews").alias("n_reviews")))


    # housekeeping --------------------------------------------------------------
    def compact(self, tables: list[str]) -> DataFrame:
        """Merge what small loads left of each part, and remove what only earlier versions need.

        Returns ``table_name``, ``n_rows`` and the data files that a reader of the whole table opens before and
        after.  Call it when no reader of an earlier version is left; a second run changes nothing.
        """
        before = self.tables.current()
        after = self.tables.compact()
        files = [[len(s.read(t).inputFiles()) for s in (before, after)] for t in tables]
        self.tables.clean()
        rows = [(t, after.n_rows(t), *n) for t, n in zip(tables, files)]
        return self.tables.spark.createDataFrame(rows, "table_name string, n_rows long, n_files_before long, n_files_after long")


def count_changes(before: Snapshot, after: Snapshot, tables: list[str]) -> DataFrame:
    """Per table, its rows in two versions and how many are new or have other values.

    Only parts that consist of other folders are read.
    """
    reports = []
    for table in tables:
        parts, key = before.changed_parts(table, after), KEYS[table]
        values = [c for c in after.read(table, []).columns if c not in key]
        old, new = (s.read(table, parts).select(*key, F.struct(*values).alias(name)) for s, name in ((before, "old"), (after, "new")))
        counts = new.join(old, key, "left").agg(
            F.count_if(F.col("old").isNull()).alias("n_added"),
            F.count_if(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("n_changed"))
        reports.append(counts.select(F.lit(table).alias("table_name"), F.lit(before.n_rows(table)).cast("long").alias("n_before"),
                                     "n_added", "n_changed", F.lit(after.n_rows(table)).cast("long").alias("n_after")))
    return reduce(DataFrame.unionByName, reports)
