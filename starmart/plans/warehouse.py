"""Fact and dimension tables of the review warehouse.

Two facts and four dimensions are derived from five raw sources:

- ``fact_review``: one row per review with a valid day, copied measures, a word count
  and a ``yyyyMMdd`` date key.  Narrow projection, no shuffle.
- ``fact_checkin``: one numbered row per valid check-in unpacked from the packed lists.
- ``dim_user``: reviewers with an ever-elite flag (existence join, no multiplication).
- ``dim_business``: distinct listings with category flags, a popularity band and the
  check-in count (aggregated before the join).
- ``dim_date``: calendar attributes of every date key found in either fact.
- ``dim_time``: one row per minute of the day.

``Warehouse`` builds them lazily from a source folder, so that a job touching only
some tables plans only those.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bands, keys, text
from ..operators import numbering, relational
from ..sources.tables import read_source


# ---------------------------------------------------------------- facts

def fact_review(reviews: DataFrame, *also: Column) -> DataFrame:
    """Review fact: reviews with a valid day, keys and measures copied, text dropped; ``also`` adds columns."""
    return reviews.select(
        "review_id",
        "user_id",
        "business_id",
        F.col("stars").alias("stars_measure"),
        F.col("useful").alias("useful_measure"),
        F.col("funny").alias("funny_measure"),
        F.col("cool").alias("cool_measure"),
        text.word_count("text").alias("word_count_measure"),
        keys.date_key("date").alias("date_id"),
        *also,
    ).where(F.col("date_id").isNotNull())


def checkin_items(checkins: DataFrame) -> DataFrame:
    """Every item of the packed check-in lists, trimmed: ``business_id``, ``item``.

    NULL and empty lists give no item; repeated rows and items repeat.
    """
    packed = checkins.where(F.col("date").isNotNull() & (F.col("date") != ""))
    return relational.explode_list(packed, "date", ",", keep=["business_id"], name="item")


def valid_checkins(checkins: DataFrame) -> DataFrame:
    """Valid check-ins with their keys, before numbering: business, date and time keys."""
    items = checkin_items(checkins)
    return items.where(keys.moment_is_valid("item")).select(
        "business_id",
        F.translate(F.substring("item", 1, 10), "-", "").alias("date_id"),
        F.concat(F.substring("item", 12, 2), F.substring("item", 15, 2)).alias("time_id"),
    )


def fact_checkin(checkins: DataFrame) -> DataFrame:
    """Check-in fact: valid check-ins numbered 1..n by (business_id, date_id, time_id)."""
    rows = valid_checkins(checkins)
    order = ["business_id", "date_id", "time_id"]
    return numbering.dense_row_numbers(rows, order, "checkin_id").select(*order, "checkin_id")


# ---------------------------------------------------------------- dimensions

def dim_user(reviewers: DataFrame, elite_years: DataFrame) -> DataFrame:
    """Reviewers with ``elite`` = 1 when the user appears in any elite year, else 0."""
    users = reviewers.select("user_id", "member_since", "review_count", "average_stars")
    return relational.flag_membership(users, elite_years, "user_id", "elite").select(
        "user_id", "member_since", "review_count", "average_stars", F.col("elite").cast("int")
    )


def dim_business(businesses: DataFrame, checkins: DataFrame | None = None,
                 checkin_rows: DataFrame | None = None) -> DataFrame:
    """Distinct listings with flags, popularity band and check-in count.

    ``checkin_rows`` may be the stored check-in fact; otherwise valid check-ins are
    derived from ``checkins``.  Only their ``business_id`` is read.
    """
    listings = businesses.dropDuplicates(["business_id"]).select(
        "business_id",
        "name",
        "address",
        "city",
        "state",
        "stars",
        "review_count",
        "latitude",
        "longitude",
        bands.contains_flag("categories", "Restaurants").alias("restaurant"),
        bands.contains_flag("categories", "Shopping").alias("shopping"),
        bands.band_popularity("review_count").alias("popularity"),
    )
    rows = checkin_rows if checkin_rows is not None else valid_checkins(checkins)
    return relational.attach_child_count(listings, rows.select("business_id"), "business_id", "checkin_count")


def calendar_columns(key: str = "date_id") -> list:
    """``year``, ``month``, ``day`` and ``day_of_week`` of a ``yyyyMMdd`` key column."""
    return [
        keys.key_year(key).alias("year"),
        keys.key_month(key).alias("month"),
        keys.key_day(key).alias("day"),
        keys.weekday_name(key).alias("day_of_week"),
    ]


def date_attributes(date_ids: DataFrame) -> DataFrame:
    """Calendar attributes of a column of ``yyyyMMdd`` keys."""
    return date_ids.select("date_id", *calendar_columns("date_id"))


def dim_date(fact_review_rows: DataFrame, checkin_rows: DataFrame) -> DataFrame:
    """One row per date key present in either fact; gaps are not filled."""
    ids = relational.union_keys([fact_review_rows, checkin_rows], "date_id")
    return date_attributes(ids)


def dim_time(spark: SparkSession) -> DataFrame:
    """1,440 rows, one per minute: ``time_id`` ``0000`` to ``2359``, ``hour``, ``minute``."""
    minutes = spark.range(24 * 60)
    return minutes.select(
        F.format_string("%02d%02d", (F.col("id") / 60).cast("int"), (F.col("id") % 60).cast("int")).alias("time_id"),
        (F.col("id") / 60).cast("int").alias("hour"),
        (F.col("id") % 60).cast("int").alias("minute"),
    )


# ---------------------------------------------------------------- lazy builder

class Warehouse:
    """All warehouse tables of one source folder, planned on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def source(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @cached_property
    def reviews(self) -> DataFrame:
        return self.source("reviews")

    @cached_property
    def reviewers(self) -> DataFrame:
        return self.source("reviewers")

    @cached_property
    def elite_years(self) -> DataFrame:
        return self.source("elite_years")

    @cached_property
    def businesses(self) -> DataFrame:
        return self.source("businesses")

    @cached_property
    def checkins(self) -> DataFrame:
        return self.source("checkins")

    @cached_property
    def fact_review(self) -> DataFrame:
        return fact_review(self.reviews)

    @cached_property
    def valid_checkins(self) -> DataFrame:
        return valid_checkins(self.checkins)

    @cached_property
    def fact_checkin(self) -> DataFrame:
        return fact_checkin(self.checkins)

    @cached_property
    def dim_user(self) -> DataFrame:
        return dim_user(self.reviewers, self.elite_years)

    @cached_property
    def dim_business(self) -> DataFrame:
        return dim_business(self.businesses, checkin_rows=self.valid_checkins)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.fact_review, self.valid_checkins)

    @cached_property
    def dim_time(self) -> DataFrame:
        return dim_time(self.spark)



# ---------------------------------------------------------------- source-folder entry points

def run_fact_review(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).fact_review


def run_fact_checkin(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).fact_checkin


def run_dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_user


def run_dim_business(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_business


def run_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_date

# ---------------------------------------------------------------- reference SQL
#
# The same tables written as plain SQL (DuckDB dialect) over the five sources
# registered as views under their own names.  Tests compare the Spark results with
# these statements; each constant is a complete statement.

WAREHOUSE_SQL = r"""
WITH
fact_review AS (
    SELECT review_id, user_id, business_id,
           stars AS stars_measure, useful AS useful_measure,
           funny AS funny_measure, cool AS cool_measure,
           CAST(len(string_split(text, ' ')) AS INTEGER) AS word_count_measure,
           replace(date, '-', '') AS date_id
    FROM reviews
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_cast(date AS DATE) IS NOT NULL
),
checkin_items AS (
    SELECT business_id, trim(piece, ' ') AS item
    FROM (SELECT business_id, unnest(string_split(date, ',')) AS piece
          FROM checkins WHERE date IS NOT NULL AND date <> '')
),
valid_checkins AS (
    SELECT business_id,
           replace(substr(item, 1, 10), '-', '') AS date_id,
           substr(item, 12, 2) || substr(item, 15, 2) AS time_id
    FROM checkin_items
    WHERE regexp_full_match(item, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_cast(substr(item, 1, 10) AS DATE) IS NOT NULL
      AND substr(item, 12, 2) <= '23' AND substr(item, 15, 2) <= '59' AND substr(item, 18, 2) <= '59'
),
fact_checkin AS (
    SELECT business_id, date_id, time_id,
           CAST(row_number() OVER (ORDER BY business_id, date_id, time_id) AS BIGINT) AS checkin_id
    FROM valid_checkins
),
dim_user AS (
    SELECT r.user_id, r.member_since, r.review_count, r.average_stars,
           CAST(CASE WHEN EXISTS (SELECT 1 FROM elite_years e WHERE e.user_id = r.user_id)
                THEN 1 ELSE 0 END AS INTEGER) AS elite
    FROM reviewers r
),
listing AS (
    SELECT DISTINCT ON (business_id) * FROM businesses
),
dim_business AS (
    SELECT l.business_id, name, address, city, state, stars, review_count, latitude, longitude,
           CAST(CASE WHEN contains(categories, 'Restaurants') THEN 1 ELSE 0 END AS INTEGER) AS restaurant,
           CAST(CASE WHEN contains(categories, 'Shopping') THEN 1 ELSE 0 END AS INTEGER) AS shopping,
           CASE WHEN review_count IS NULL THEN NULL
                WHEN review_count < 10 THEN 'impopulaire'
                WHEN review_count < 100 THEN 'peu populaire'
                WHEN review_count < 500 THEN 'populaire'
                WHEN review_count < 1000 THEN 'tres populaire'
                ELSE 'extremement populaire' END AS popularity,
           CAST(coalesce(c.n, 0) AS BIGINT) AS checkin_count
    FROM listing l
    LEFT JOIN (SELECT business_id, count(*) AS n FROM valid_checkins GROUP BY business_id) c
           ON l.business_id = c.business_id
),
dim_date AS (
    SELECT date_id,
           CAST(substr(date_id, 1, 4) AS INTEGER) AS year,
           CAST(substr(date_id, 5, 2) AS INTEGER) AS month,
           CAST(substr(date_id, 7, 2) AS INTEGER) AS day,
           strftime(strptime(date_id, '%Y%m%d'), '%a') AS day_of_week
    FROM (SELECT date_id FROM fact_review UNION SELECT date_id FROM valid_checkins)
),
dim_time AS (
    SELECT lpad(CAST(i // 60 AS VARCHAR), 2, '0') || lpad(CAST(i % 60 AS VARCHAR), 2, '0') AS time_id,
           CAST(i // 60 AS INTEGER) AS hour, CAST(i % 60 AS INTEGER) AS minute
    FROM range(1440) t(i)
),
star_join AS (
    SELECT f.review_id, f.date_id, f.business_id, f.user_id, f.stars_measure, f.useful_measure,
           f.funny_measure, f.cool_measure, f.word_count_measure,
           d.year, d.month, d.day_of_week, b.city, b.state, b.restaurant, b.shopping, b.popularity, u.elite
    FROM fact_review f
    JOIN dim_date d ON f.date_id = d.date_id
    JOIN dim_business b ON f.business_id = b.business_id
    JOIN dim_user u ON f.user_id = u.user_id
),
cube_review AS (
    SELECT date_id, business_id, user_id, elite AS user_type,
           CAST(sum(stars_measure) AS BIGINT) AS total_stars,
           CAST(sum(useful_measure) AS BIGINT) AS total_useful,
           CAST(sum(funny_measure) AS BIGINT) AS total_funny,
           CAST(sum(cool_measure) AS BIGINT) AS total_cool,
           CAST(sum(word_count_measure) AS BIGINT) AS total_word_count,
           CAST(count(*) AS BIGINT) AS n_reviews
    FROM star_join
    GROUP BY date_id, business_id, user_id, elite
),
cube_calendar AS (
    SELECT c.*, d.year, d.month, d.day, d.day_of_week
    FROM cube_review c JOIN dim_date d ON c.date_id = d.date_id
)
"""

FACT_REVIEW_SQL = WAREHOUSE_SQL + "SELECT * FROM fact_review"
FACT_CHECKIN_SQL = WAREHOUSE_SQL + "SELECT * FROM fact_checkin"
DIM_USER_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_user"
DIM_BUSINESS_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_business"
DIM_DATE_SQL = WAREHOUSE_SQL + "SELECT * FROM dim_date"
