"""How reviewers write and how listings live: words of good and bad reviews, elite phases, quiet listings.

Each job reduces the facts by key before it joins or compares them, so a business or reviewer with a large
share of all reviews is summed where its rows are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys
from .warehouse import WAREHOUSE_SQL, Warehouse

#: A letter of any script and the letters and combining marks that follow it.
WORD = r"(\p{L}[\p{L}\p{M}]*)"

#: Days without a review or check-in from which a listing counts as quiet.
QUIET_DAYS = 365


def words_by_rating(reviews: DataFrame) -> DataFrame:
    """Per word, how many low-rated (1, 2) and high-rated (4, 5) reviews use it, and their share of all such reviews.

    A review counts once per word.  Words are in lower case and keep their accents.  A share is NULL where no
    review has such a rating.
    """
    rated = reviews.where(F.col("text").isNotNull() & F.col("stars").isin(1, 2, 4, 5)).select("text", (F.col("stars") < 3).alias("low"))
    words = F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(1)), F.lower)
    used = rated.select("low", F.explode(F.array_distinct(words)).alias("word"))
    counts = used.groupBy("word").agg(F.count_if("low").alias("n_low"), F.count_if(~F.col("low")).alias("n_high"))
    n_low, n_high = (rated.agg(F.count_if(c)).scalar() for c in (F.col("low"), ~F.col("low")))
    return counts.select("word", "n_low", "n_high", F.try_divide("n_low", n_low).alias("low_share"), F.try_divide("n_high", n_high).alias("high_share"))


def elite_phase_comparison(fact_rows: DataFrame, elite_years: DataFrame) -> DataFrame:
    """Reviews of elite users before, during, between and after their elite years.

    A year without elite status counts as ``between`` when elite years lie on both sides of it.
    """
    measures = {"stars": "stars_measure", "useful": "useful_measure", "word_count": "word_count_measure"}
    totals = [f(c).alias(f"{n}_{name}") for name, c in measures.items() for n, f in (("sum", F.sum), ("n", F.count))]
    yearly = fact_rows.groupBy("user_id", keys.key_year("date_id").alias("year")).agg(F.count(F.lit(1)).alias("n_reviews"), *totals)
    held = elite_years.where(F.col("year").isNotNull()).groupBy("user_id").agg(F.collect_set("year").alias("years"))
    phase = (F.when(F.array_contains("years", F.col("year")), "elite")
             .when(F.col("year") < F.array_min("years"), "before")
             .when(F.col("year") > F.array_max("years"), "after").otherwise("between"))
    sums = [F.sum(c).alias(c) for c in ("n_reviews", *[f"{n}_{name}" for name in measures for n in ("sum", "n")])]
    users = yearly.join(held, "user_id").groupBy(phase.alias("phase"), "user_id").agg(*sums)
    return users.groupBy("phase").agg(F.count(F.lit(1)).alias("n_users"), *sums).select(
        "phase", "n_users", "n_reviews", *[F.try_divide(f"sum_{name}", f"n_{name}").alias(f"avg_{name}") for name in measures])


def quiet_listings(businesses: DataFrame, reviews: DataFrame, fact_rows: DataFrame, checkin_rows: DataFrame,
                   days: int = QUIET_DAYS) -> DataFrame:
    """Listings marked open that had no review or check-in for ``days`` days, or never had any.

    Days are counted up to the UTC day of the latest committed review; activity dated later is ignored.
    """
    today = reviews.agg(F.date_format(keys.utc_day(F.max("loaded_at")), "yyyyMMdd")).scalar()

    def latest(rows: DataFrame, name: str) -> DataFrame:
        return rows.where(F.col("date_id") <= today).groupBy("business_id").agg(F.max("date_id").alias(name))

    listings = businesses.where("is_open = 1").select("business_id", "name").dropDuplicates(["business_id"])
    seen = listings.join(latest(fact_rows, "last_review"), "business_id", "left").join(latest(checkin_rows, "last_checkin"), "business_id", "left")
    quiet = F.date_diff(keys.key_to_date(today), keys.key_to_date(F.greatest("last_review", "last_checkin")))
    return seen.withColumn("days_quiet", quiet).where(F.col("days_quiet").isNull() | (F.col("days_quiet") >= days))


# ---------------------------------------------------------------- source-folder entry points

def run_words_by_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return words_by_rating(Warehouse(spark, source_dir).reviews)


def run_elite_phase_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return elite_phase_comparison(wh.fact_review, wh.elite_years)


def run_quiet_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return quiet_listings(wh.businesses, wh.reviews, wh.fact_review, wh.valid_checkins)


# ---------------------------------------------------------------- reference SQL

WORDS_BY_RATING_SQL = r"""
WITH rated AS (SELECT review_id, text, stars < 3 AS low FROM reviews WHERE text IS NOT NULL AND stars IN (1, 2, 4, 5)),
used AS (SELECT DISTINCT review_id, low, lower(unnest(regexp_extract_all(text, '\p{L}[\p{L}\p{M}]*'))) AS word FROM rated)
SELECT word, count(*) FILTER (low) AS n_low, count(*) FILTER (NOT low) AS n_high,
       count(*) FILTER (low) / nullif((SELECT count(*) FROM rated WHERE low), 0) AS low_share,
       count(*) FILTER (NOT low) / nullif((SELECT count(*) FROM rated WHERE NOT low), 0) AS high_share
FROM used GROUP BY word"""

ELITE_PHASE_COMPARISON_SQL = WAREHOUSE_SQL + """,
held AS (SELECT DISTINCT user_id, year FROM elite_years WHERE year IS NOT NULL),
spans AS (SELECT user_id, min(year) AS first, max(year) AS last FROM held GROUP BY user_id),
placed AS (
    SELECT f.*, CASE WHEN h.year IS NOT NULL THEN 'elite' WHEN f.year < s.first THEN 'before'
                     WHEN f.year > s.last THEN 'after' ELSE 'between' END AS phase
    FROM (SELECT *, CAST(substr(date_id, 1, 4) AS INTEGER) AS year FROM fact_review) f
    JOIN spans s ON f.user_id = s.user_id
    LEFT JOIN held h ON f.user_id = h.user_id AND f.year = h.year)
SELECT phase, count(DISTINCT user_id) AS n_users, count(*) AS n_reviews, avg(stars_measure) AS avg_stars,
       avg(useful_measure) AS avg_useful, avg(word_count_measure) AS avg_word_count
FROM placed GROUP BY phase"""

QUIET_LISTINGS_SQL = WAREHOUSE_SQL + """,
today AS (SELECT CAST(timezone('UTC', max(loaded_at)) AS DATE) AS day FROM reviews),
last_days AS (
    SELECT l.business_id, l.name,
           (SELECT max(date_id) FROM fact_review f WHERE f.business_id = l.business_id
            AND date_id <= (SELECT strftime(day, '%Y%m%d') FROM today)) AS last_review,
           (SELECT max(date_id) FROM valid_checkins c WHERE c.business_id = l.business_id
            AND date_id <= (SELECT strftime(day, '%Y%m%d') FROM today)) AS last_checkin
    FROM listing l WHERE l.is_open = 1),
counted AS (SELECT *, CAST(date_diff('day', CAST(strptime(greatest(last_review, last_checkin), '%Y%m%d') AS DATE),
                                     (SELECT day FROM today)) AS INTEGER) AS days_quiet FROM last_days)
SELECT * FROM counted WHERE days_quiet IS NULL OR days_quiet >= 365"""
