"""Review, business and reviewer analytics over the warehouse.

Reports that count reviews per business or per user aggregate the review fact by
that key first (map-side combined, so the hottest business or reviewer is reduced
before the shuffle) and only then join the much smaller per-key results to the
dimension.  Approximate reports use mergeable sketches, computed in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import bands, keys
from ..operators import ranking, sketches
from .cube import build_cube, star_join_reviews, with_calendar
from .warehouse import WAREHOUSE_SQL, Warehouse

# Whitespace in the Unicode sense, for trimming free-text labels.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _clean_label(c) -> F.Column:
    return F.lower(F.regexp_replace(c, _OUTER_SPACE, ""))


# ---------------------------------------------------------------- review reports

def reviews_by_state_year(star_rows: DataFrame) -> DataFrame:
    return star_rows.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("stars_measure").alias("avg_stars"),
        F.avg("word_count_measure").alias("avg_word_count"),
    )


def elite_share_by_year(cube: DataFrame) -> DataFrame:
    """Share of each year's counted reviews written by ever-elite users, from cube cells."""
    per_year = with_calendar(cube).groupBy("year").agg(
        F.sum("n_reviews").alias("n_reviews"),
        F.sum(F.when(F.col("user_type") == 1, F.col("n_reviews")).otherwise(0)).alias("n_elite_reviews"),
    )
    return per_year.select("year", "n_reviews", F.col("n_elite_reviews").cast("bigint"),
                           (F.col("n_elite_reviews") / F.col("n_reviews")).alias("elite_share"))


def elite_active_by_year(elite_years: DataFrame, fact_rows: DataFrame) -> DataFrame:
    """Per elite year: elite users, and how many of them reviewed in that same year."""
    held = elite_years.where(F.col("year").isNotNull()).select("user_id", "year").distinct()
    reviewed = fact_rows.select("user_id", keys.key_year("date_id").alias("year")).distinct() \
        .withColumn("_active", F.lit(1))
    joined = held.join(reviewed, on=["user_id", "year"], how="left")
    return joined.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_elite"), F.count("_active").alias("n_active")
    ).withColumn("active_share", F.col("n_active") / F.col("n_elite"))


def reviewer_cohort_activity(dim_user: DataFrame, fact_rows: DataFrame) -> DataFrame:
    users = dim_user.select("user_id", F.year("member_since").alias("signup_year"), "elite")
    per_user = fact_rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("stars_measure").alias("_stars"),
        F.count("stars_measure").alias("_rated"))
    joined = users.join(per_user, on="user_id", how="left")
    out = joined.groupBy("signup_year").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum(F.when(F.col("elite") == 1, 1).otherwise(0)).cast("bigint").alias("n_elite"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_reviews"),
        F.sum("_stars").alias("_stars"), F.sum("_rated").alias("_rated"))
    return out.select("signup_year", "n_users", "n_elite", "n_reviews",
                      F.when(F.col("_rated") > 0, F.col("_stars") / F.col("_rated")).alias("avg_stars_given"))


def monthly_review_trend(fact_rows: DataFrame) -> DataFrame:
    return fact_rows.groupBy(keys.key_year_month("date_id").alias("year_month")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("stars_measure").alias("avg_stars"),
        F.avg("word_count_measure").alias("avg_word_count"),
    )


def stars_distribution_by_year(fact_rows: DataFrame) -> DataFrame:
    counts = fact_rows.groupBy(keys.key_year("date_id").alias("year"), F.col("stars_measure").alias("stars")) \
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    year_total = F.sum("n_reviews").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("n_reviews") / year_total)


def top_reviewers_by_useful(dim_user: DataFrame, fact_rows: DataFrame, k: int = 20) -> DataFrame:
    per_user = fact_rows.groupBy("user_id").agg(
        F.sum("useful_measure").alias("total_useful"), F.count(F.lit(1)).alias("n_reviews"))
    known = per_user.join(dim_user.select("user_id", "elite"), on="user_id", how="inner")
    top = ranking.top_k(known, [F.col("total_useful").desc(), F.col("user_id").asc()], k)
    return top.select(F.col("rank").cast("int"), "user_id", "total_useful", "n_reviews", "elite")


# ---------------------------------------------------------------- business reports

def category_flag_summary(dim_business: DataFrame, cube: DataFrame) -> DataFrame:
    groups = dim_business.groupBy("restaurant", "shopping").agg(
        F.count(F.lit(1)).alias("n_businesses"), F.avg("stars").alias("avg_listed_stars"),
        F.sum("checkin_count").alias("total_checkins"))
    per_business = cube.groupBy("business_id").agg(F.sum("n_reviews").alias("_n"))
    counted = per_business.join(dim_business.select("business_id", "restaurant", "shopping"), on="business_id") \
        .groupBy("restaurant", "shopping").agg(F.sum("_n").alias("n_reviews"))
    out = groups.join(counted, on=["restaurant", "shopping"], how="left")
    return out.select("restaurant", "shopping", "n_businesses", "avg_listed_stars", "total_checkins",
                      F.coalesce(F.col("n_reviews"), F.lit(0)).cast("bigint").alias("n_reviews"))


def popularity_band_summary(dim_business: DataFrame) -> DataFrame:
    return dim_business.groupBy("popularity").agg(
        F.count(F.lit(1)).alias("n_businesses"), F.avg("stars").alias("avg_listed_stars"),
        F.sum("checkin_count").alias("total_checkins"), F.max("review_count").alias("max_review_count"))


def rating_gap_by_business(dim_business: DataFrame, fact_rows: DataFrame) -> DataFrame:
    rated = fact_rows.where(F.col("stars_measure").isNotNull()).groupBy("business_id").agg(
        F.avg("stars_measure").alias("mean_review_stars"), F.count(F.lit(1)).alias("n_rated"))
    out = dim_business.select("business_id", F.col("stars").alias("listed_stars")).join(
        rated, on="business_id", how="inner")
    return out.select("business_id", "listed_stars", "mean_review_stars", "n_rated",
                      (F.col("mean_review_stars") - F.col("listed_stars")).alias("gap"))


def business_review_count_reconciliation(dim_business: DataFrame, reviews: DataFrame) -> DataFrame:
    counted = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("_n"))
    out = dim_business.select("business_id", F.col("review_count").alias("listed")).join(
        counted, on="business_id", how="left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    return out.select("business_id", "listed", n.alias("counted"), (F.col("listed") - n).alias("difference"))


def reviewer_review_count_reconciliation(reviewers: DataFrame, reviews: DataFrame) -> DataFrame:
    counted = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), F.avg("stars").alias("counted_avg"))
    out = reviewers.select("user_id", F.col("review_count").alias("listed_count"),
                           F.col("average_stars").alias("listed_avg")).join(counted, on="user_id", how="left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    return out.select("user_id", "listed_count", n.alias("counted"), (F.col("listed_count") - n).alias(
        "count_difference"), "listed_avg", "counted_avg")


def city_name_variants(businesses: DataFrame) -> DataFrame:
    listings = businesses.dropDuplicates(["business_id"]).select("business_id", "city")
    keyed = listings.withColumn("city_key", _clean_label(F.col("city"))).where(
        F.col("city_key").isNotNull() & (F.col("city_key") != ""))
    return keyed.groupBy("city_key").agg(
        F.count_distinct("business_id").alias("n_businesses"), F.count_distinct("city").alias("n_spellings"))


def category_label_counts(businesses: DataFrame) -> DataFrame:
    listings = businesses.dropDuplicates(["business_id"]).where(F.col("categories").isNotNull())
    labels = listings.select("business_id", F.explode(F.split("categories", ",")).alias("_raw")) \
        .select("business_id", _clean_label(F.col("_raw")).alias("label")).where(F.col("label") != "")
    return labels.distinct().groupBy("label").agg(F.count(F.lit(1)).alias("n_businesses"))


def geo_grid_density(dim_business: DataFrame, fact_rows: DataFrame) -> DataFrame:
    placed = dim_business.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "business_id", F.floor("latitude").cast("int").alias("lat_cell"),
        F.floor("longitude").cast("int").alias("lon_cell"))
    per_business = fact_rows.groupBy("business_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = placed.join(per_business, on="business_id", how="left")
    return joined.groupBy("lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_reviews"))


def band_reviewers(reviewers: DataFrame) -> DataFrame:
    return reviewers.select("user_id", "review_count", bands.band_by_thresholds("review_count").alias("band"))


# ---------------------------------------------------------------- approximate, one pass

HEAVY_HITTER_SHARE = 0.0075


def heavy_hitter_businesses(reviews: DataFrame, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Businesses holding a large share of all reviews, from a frequent-items sketch.

    The default reporting threshold sits between the shares that must be reported
    (1% and above) and those that must not (below 0.5%).
    """
    return sketches.heavy_hitters(reviews.select("business_id"), "business_id", min_share)


def approx_word_count_quantiles(fact_rows: DataFrame) -> DataFrame:
    rows = fact_rows.where(F.col("stars_measure").isNotNull() & F.col("word_count_measure").isNotNull()) \
        .select(F.col("stars_measure").alias("stars"), "word_count_measure")
    return sketches.approx_quantiles(rows, ["stars"], "word_count_measure", [0.5, 0.9],
                                     ["median_words", "p90_words"])


def approx_distinct_reviewers_by_month(fact_rows: DataFrame) -> DataFrame:
    return fact_rows.groupBy(keys.key_year_month("date_id").alias("year_month")).agg(
        F.count(F.lit(1)).alias("n_reviews"), sketches.approx_distinct("user_id").alias("n_users_approx"))


# ---------------------------------------------------------------- source-folder entry points

def _wh(spark, source_dir) -> Warehouse:
    return Warehouse(spark, source_dir)


def run_reviews_by_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reviews_by_state_year(star_join_reviews(wh.fact_review, wh.dim_date, wh.dim_business, wh.dim_user))


def run_elite_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return elite_share_by_year(build_cube(_wh(spark, source_dir)))


def run_elite_active_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return elite_active_by_year(wh.elite_years, wh.fact_review)


def run_reviewer_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reviewer_cohort_activity(wh.dim_user, wh.fact_review)


def run_monthly_review_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_review_trend(_wh(spark, source_dir).fact_review)


def run_stars_distribution_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return stars_distribution_by_year(_wh(spark, source_dir).fact_review)


def run_top_reviewers_by_useful(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return top_reviewers_by_useful(wh.dim_user, wh.fact_review)


def run_category_flag_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return category_flag_summary(wh.dim_business, build_cube(wh))


def run_popularity_band_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return popularity_band_summary(_wh(spark, source_dir).dim_business)


def run_rating_gap_by_business(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return rating_gap_by_business(wh.dim_business, wh.fact_review)


def run_business_review_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return business_review_count_reconciliation(wh.dim_business, wh.reviews)


def run_reviewer_review_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reviewer_review_count_reconciliation(wh.reviewers, wh.reviews)


def run_city_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_name_variants(_wh(spark, source_dir).businesses)


def run_category_label_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_label_counts(_wh(spark, source_dir).businesses)


def run_geo_grid_density(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return geo_grid_density(wh.dim_business, wh.fact_review)


def run_band_by_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    return band_reviewers(_wh(spark, source_dir).reviewers)


def run_heavy_hitter_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitter_businesses(_wh(spark, source_dir).reviews)


def run_approx_word_count_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_word_count_quantiles(_wh(spark, source_dir).fact_review)


def run_approx_distinct_reviewers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_reviewers_by_month(_wh(spark, source_dir).fact_review)


# ---------------------------------------------------------------- reference SQL

REVIEWS_BY_STATE_YEAR_SQL = WAREHOUSE_SQL + """
SELECT state, year, CAST(count(*) AS BIGINT) AS n_reviews, avg(stars_measure) AS avg_stars,
       avg(word_count_measure) AS avg_word_count
FROM star_join GROUP BY state, year"""

ELITE_SHARE_BY_YEAR_SQL = WAREHOUSE_SQL + """
SELECT year, CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(count(*) FILTER (WHERE elite = 1) AS BIGINT) AS n_elite_reviews,
       count(*) FILTER (WHERE elite = 1) / count(*) AS elite_share
FROM star_join GROUP BY year"""

ELITE_ACTIVE_BY_YEAR_SQL = WAREHOUSE_SQL + """,
held AS (SELECT DISTINCT user_id, year FROM elite_years WHERE year IS NOT NULL),
reviewed AS (SELECT DISTINCT user_id, CAST(substr(date_id, 1, 4) AS INTEGER) AS year FROM fact_review)
SELECT h.year, CAST(count(*) AS BIGINT) AS n_elite, CAST(count(r.user_id) AS BIGINT) AS n_active,
       count(r.user_id) / count(*) AS active_share
FROM held h LEFT JOIN reviewed r ON h.user_id = r.user_id AND h.year = r.year
GROUP BY h.year"""

REVIEWER_COHORT_ACTIVITY_SQL = WAREHOUSE_SQL + """,
cohort AS (SELECT user_id, CAST(year(member_since) AS INTEGER) AS signup_year, elite FROM dim_user),
users AS (SELECT signup_year, count(*) AS n_users, count(*) FILTER (WHERE elite = 1) AS n_elite
          FROM cohort GROUP BY signup_year),
written AS (SELECT c.signup_year, count(*) AS n_reviews, avg(f.stars_measure) AS avg_stars_given
            FROM fact_review f JOIN cohort c ON f.user_id = c.user_id GROUP BY c.signup_year)
SELECT u.signup_year, CAST(u.n_users AS BIGINT) AS n_users, CAST(u.n_elite AS BIGINT) AS n_elite,
       CAST(coalesce(w.n_reviews, 0) AS BIGINT) AS n_reviews, w.avg_stars_given
FROM users u LEFT JOIN written w ON u.signup_year IS NOT DISTINCT FROM w.signup_year"""

MONTHLY_REVIEW_TREND_SQL = WAREHOUSE_SQL + """
SELECT substr(date_id, 1, 6) AS year_month, CAST(count(*) AS BIGINT) AS n_reviews,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_users, avg(stars_measure) AS avg_stars,
       avg(word_count_measure) AS avg_word_count
FROM fact_review GROUP BY 1"""

STARS_DISTRIBUTION_BY_YEAR_SQL = WAREHOUSE_SQL + """
SELECT CAST(substr(date_id, 1, 4) AS INTEGER) AS year, stars_measure AS stars, CAST(count(*) AS BIGINT) AS n_reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY substr(date_id, 1, 4)) AS share
FROM fact_review GROUP BY 1, 2, substr(date_id, 1, 4)"""

TOP_REVIEWERS_BY_USEFUL_SQL = WAREHOUSE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total_useful DESC, user_id) AS INTEGER) AS rank, user_id, total_useful,
       n_reviews, elite
FROM (SELECT f.user_id, CAST(sum(f.useful_measure) AS BIGINT) AS total_useful, CAST(count(*) AS BIGINT) AS n_reviews,
             u.elite
      FROM fact_review f JOIN dim_user u ON f.user_id = u.user_id GROUP BY f.user_id, u.elite)
ORDER BY rank LIMIT 20"""

CATEGORY_FLAG_SUMMARY_SQL = WAREHOUSE_SQL + """
SELECT b.restaurant, b.shopping, CAST(count(*) AS BIGINT) AS n_businesses, avg(b.stars) AS avg_listed_stars,
       CAST(sum(b.checkin_count) AS BIGINT) AS total_checkins, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS n_reviews
FROM dim_business b
LEFT JOIN (SELECT business_id, count(*) AS n FROM star_join GROUP BY business_id) s ON b.business_id = s.business_id
GROUP BY b.restaurant, b.shopping"""

POPULARITY_BAND_SUMMARY_SQL = WAREHOUSE_SQL + """
SELECT popularity, CAST(count(*) AS BIGINT) AS n_businesses, avg(stars) AS avg_listed_stars,
       CAST(sum(checkin_count) AS BIGINT) AS total_checkins, max(review_count) AS max_review_count
FROM dim_business GROUP BY popularity"""

RATING_GAP_BY_BUSINESS_SQL = WAREHOUSE_SQL + """
SELECT b.business_id, b.stars AS listed_stars, avg(f.stars_measure) AS mean_review_stars,
       CAST(count(*) AS BIGINT) AS n_rated, avg(f.stars_measure) - b.stars AS gap
FROM dim_business b JOIN fact_review f ON b.business_id = f.business_id
WHERE f.stars_measure IS NOT NULL
GROUP BY b.business_id, b.stars"""

BUSINESS_REVIEW_COUNT_RECONCILIATION_SQL = WAREHOUSE_SQL + """
SELECT b.business_id, b.review_count AS listed, CAST(coalesce(r.n, 0) AS BIGINT) AS counted,
       b.review_count - coalesce(r.n, 0) AS difference
FROM dim_business b
LEFT JOIN (SELECT business_id, count(*) AS n FROM reviews GROUP BY business_id) r ON b.business_id = r.business_id"""

REVIEWER_REVIEW_COUNT_RECONCILIATION_SQL = """
SELECT u.user_id, u.review_count AS listed_count, CAST(coalesce(r.n, 0) AS BIGINT) AS counted,
       u.review_count - coalesce(r.n, 0) AS count_difference, u.average_stars AS listed_avg, r.a AS counted_avg
FROM reviewers u
LEFT JOIN (SELECT user_id, count(*) AS n, avg(stars) AS a FROM reviews GROUP BY user_id) r ON u.user_id = r.user_id"""

CITY_NAME_VARIANTS_SQL = """
WITH listing AS (SELECT DISTINCT ON (business_id) business_id, city FROM businesses),
keyed AS (SELECT business_id, city, lower(regexp_replace(city, '^[\\s\\x{0B}\\x{85}\\p{Z}]+|[\\s\\x{0B}\\x{85}\\p{Z}]+$', '', 'g')) AS city_key FROM listing)
SELECT city_key, CAST(count(DISTINCT business_id) AS BIGINT) AS n_businesses,
       CAST(count(DISTINCT city) AS BIGINT) AS n_spellings
FROM keyed WHERE city_key IS NOT NULL AND city_key <> '' GROUP BY city_key"""

CATEGORY_LABEL_COUNTS_SQL = """
WITH listing AS (SELECT DISTINCT ON (business_id) business_id, categories FROM businesses),
labels AS (
    SELECT DISTINCT business_id, lower(regexp_replace(piece, '^[\\s\\x{0B}\\x{85}\\p{Z}]+|[\\s\\x{0B}\\x{85}\\p{Z}]+$', '', 'g')) AS label
    FROM (SELECT business_id, unnest(string_split(categories, ',')) AS piece FROM listing
          WHERE categories IS NOT NULL)
)
SELECT label, CAST(count(*) AS BIGINT) AS n_businesses FROM labels WHERE label <> '' GROUP BY label"""

GEO_GRID_DENSITY_SQL = WAREHOUSE_SQL + """,
placed AS (SELECT business_id, CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell
           FROM dim_business WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
per_business AS (SELECT business_id, count(*) AS n FROM fact_review GROUP BY business_id)
SELECT lat_cell, lon_cell, CAST(count(*) AS BIGINT) AS n_businesses, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_reviews
FROM placed p LEFT JOIN per_business r ON p.business_id = r.business_id
GROUP BY lat_cell, lon_cell"""

BAND_BY_THRESHOLDS_SQL = """
SELECT user_id, review_count,
       CASE WHEN review_count IS NULL THEN NULL
            WHEN review_count >= 1000 THEN 'extrêmement populaire'
            WHEN review_count >= 500 THEN 'très populaire'
            WHEN review_count >= 100 THEN 'populaire'
            WHEN review_count >= 10 THEN 'peu populaire'
            ELSE 'impopulaire' END AS band
FROM reviewers"""
