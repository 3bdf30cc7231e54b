"""Check-in analytics: busy times, volume over time, spans, weekly profiles, rankings.

Every report starts from valid check-ins (the rows of the check-in fact, without
their surrogate numbers, which none of them needs) and aggregates per business
before joining business attributes, so a heavily visited business is reduced on
each map task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys
from ..operators import ranking
from .warehouse import WAREHOUSE_SQL, Warehouse

WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def checkins_by_weekday_hour(checkin_rows: DataFrame) -> DataFrame:
    dated = checkin_rows.select(keys.weekday_name("date_id").alias("day_of_week"),
                                keys.time_hour("time_id").alias("hour"))
    return dated.groupBy("day_of_week", "hour").agg(F.count(F.lit(1)).alias("n_checkins"))


def checkins_by_year_month(checkin_rows: DataFrame) -> DataFrame:
    dated = checkin_rows.select(keys.key_year("date_id").alias("year"), keys.key_month("date_id").alias("month"),
                                "business_id")
    return dated.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_checkins"), F.count_distinct("business_id").alias("n_businesses"))


def top_businesses_by_checkins(dim_business: DataFrame, k: int = 10) -> DataFrame:
    ranked = ranking.top_k_per_group(
        dim_business.select("state", "business_id", "name", "checkin_count"),
        ["state"], [F.col("checkin_count").desc(), F.col("business_id").asc()], k)
    return ranked.select("state", F.col("rank").cast("int"), "business_id", "name", "checkin_count")


def business_checkin_span(checkin_rows: DataFrame) -> DataFrame:
    moment = F.concat("date_id", "time_id")
    return checkin_rows.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_checkins"),
        F.count_distinct("date_id").alias("n_days"),
        F.min(moment).alias("first_checkin"),
        F.max(moment).alias("last_checkin"),
    )


def pivot_checkins_weekday(dim_business: DataFrame, checkin_rows: DataFrame) -> DataFrame:
    """One column per weekday; the weekday list is fixed, so the pivot needs no extra pass."""
    dated = checkin_rows.select("business_id", keys.weekday_name("date_id").alias("day_of_week"))
    pivoted = dated.groupBy("business_id").pivot("day_of_week", WEEKDAYS).agg(F.count(F.lit(1)))
    out = dim_business.select("business_id").join(pivoted, on="business_id", how="left")
    return out.select("business_id", *[F.coalesce(F.col(d), F.lit(0)).cast("bigint").alias(d.lower())
                                       for d in WEEKDAYS])


def checkins_by_category_hour(dim_business: DataFrame, checkin_rows: DataFrame) -> DataFrame:
    per_hour = checkin_rows.groupBy("business_id", keys.time_hour("time_id").alias("hour")).agg(
        F.count(F.lit(1)).alias("_n"))
    flagged = per_hour.join(dim_business.select("business_id", "restaurant", "shopping"), on="business_id",
                            how="inner")
    return flagged.groupBy("hour").agg(
        F.sum("_n").alias("n_all"),
        F.sum(F.col("_n") * F.col("restaurant")).alias("n_restaurant"),
        F.sum(F.col("_n") * F.col("shopping")).alias("n_shopping"),
    ).select("hour", *[F.col(c).cast("bigint") for c in ["n_all", "n_restaurant", "n_shopping"]])


def business_activity_ratio(dim_business: DataFrame, fact_rows: DataFrame) -> DataFrame:
    reviews = fact_rows.groupBy("business_id").agg(F.count(F.lit(1)).alias("_n"))
    out = dim_business.select("business_id", "checkin_count").join(reviews, on="business_id", how="left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    return out.select(
        "business_id", n.alias("n_reviews"), "checkin_count",
        F.when(n > 0, F.col("checkin_count") / n).alias("checkins_per_review"))


def run_checkins_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return checkins_by_weekday_hour(Warehouse(spark, source_dir).valid_checkins)


def run_checkins_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return checkins_by_year_month(Warehouse(spark, source_dir).valid_checkins)


def run_top_businesses_by_checkins(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_businesses_by_checkins(Warehouse(spark, source_dir).dim_business)


def run_business_checkin_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return business_checkin_span(Warehouse(spark, source_dir).valid_checkins)


def run_pivot_checkins_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return pivot_checkins_weekday(wh.dim_business, wh.valid_checkins)


def run_checkins_by_category_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return checkins_by_category_hour(wh.dim_business, wh.valid_checkins)


def run_business_activity_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return business_activity_ratio(wh.dim_business, wh.fact_review)


# ---------------------------------------------------------------- reference SQL

CHECKINS_BY_WEEKDAY_HOUR_SQL = WAREHOUSE_SQL + """
SELECT d.day_of_week, t.hour, CAST(count(*) AS BIGINT) AS n_checkins
FROM fact_checkin f JOIN dim_date d ON f.date_id = d.date_id JOIN dim_time t ON f.time_id = t.time_id
GROUP BY d.day_of_week, t.hour"""

CHECKINS_BY_YEAR_MONTH_SQL = WAREHOUSE_SQL + """
SELECT d.year, d.month, CAST(count(*) AS BIGINT) AS n_checkins,
       CAST(count(DISTINCT f.business_id) AS BIGINT) AS n_businesses
FROM fact_checkin f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.year, d.month"""

TOP_BUSINESSES_BY_CHECKINS_SQL = WAREHOUSE_SQL + """
SELECT state, CAST(rank AS INTEGER) AS rank, business_id, name, checkin_count
FROM (SELECT state, business_id, name, checkin_count,
             row_number() OVER (PARTITION BY state ORDER BY checkin_count DESC, business_id) AS rank
      FROM dim_business)
WHERE rank <= 10"""

BUSINESS_CHECKIN_SPAN_SQL = WAREHOUSE_SQL + """
SELECT business_id, CAST(count(*) AS BIGINT) AS n_checkins, CAST(count(DISTINCT date_id) AS BIGINT) AS n_days,
       min(date_id || time_id) AS first_checkin, max(date_id || time_id) AS last_checkin
FROM fact_checkin GROUP BY business_id"""

PIVOT_CHECKINS_WEEKDAY_SQL = WAREHOUSE_SQL + ",\nper_day AS (\n" + """
    SELECT f.business_id, d.day_of_week, count(*) AS n
    FROM fact_checkin f JOIN dim_date d ON f.date_id = d.date_id GROUP BY 1, 2
)
SELECT b.business_id, """ + ", ".join(
    f"CAST(coalesce(sum(n) FILTER (WHERE day_of_week = '{d}'), 0) AS BIGINT) AS {d.lower()}" for d in WEEKDAYS
) + """
FROM dim_business b LEFT JOIN per_day p ON b.business_id = p.business_id
GROUP BY b.business_id"""

CHECKINS_BY_CATEGORY_HOUR_SQL = WAREHOUSE_SQL + """
SELECT CAST(substr(f.time_id, 1, 2) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n_all,
       CAST(count(*) FILTER (WHERE b.restaurant = 1) AS BIGINT) AS n_restaurant,
       CAST(count(*) FILTER (WHERE b.shopping = 1) AS BIGINT) AS n_shopping
FROM fact_checkin f JOIN dim_business b ON f.business_id = b.business_id
GROUP BY 1"""

BUSINESS_ACTIVITY_RATIO_SQL = WAREHOUSE_SQL + """
SELECT b.business_id, CAST(coalesce(r.n, 0) AS BIGINT) AS n_reviews, b.checkin_count,
       CASE WHEN coalesce(r.n, 0) > 0 THEN b.checkin_count / r.n END AS checkins_per_review
FROM dim_business b
LEFT JOIN (SELECT business_id, count(*) AS n FROM fact_review GROUP BY business_id) r
       ON b.business_id = r.business_id"""
