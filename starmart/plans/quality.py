"""Data-quality jobs: rejected rows with reasons, key integrity and key skew.

Rejected reviews and check-in items are kept in quarantine tables rather than dropped
silently.  Integrity reports aggregate each fact by key before joining against the
dimension, so the join sees one row per distinct key, not one per fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys
from ..operators import ranking
from ..session import run_dir
from ..sources.store import store_and_read
from .warehouse import WAREHOUSE_SQL, Warehouse, checkin_items


# ---------------------------------------------------------------- quarantine

def quarantine_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews that the review fact rejects: ``review_id``, raw ``date`` and ``reason``."""
    d = F.col("date")
    reason = (
        F.when(d.isNull(), "missing_date")
        .when(~d.rlike(keys.DAY_SHAPE), "bad_format")
        .otherwise("impossible_date")
    )
    return reviews.where(~keys.is_valid_day(d) | d.isNull()).select("review_id", "date", reason.alias("reason"))


def quarantine_checkin_items(checkins: DataFrame) -> DataFrame:
    """Check-in items that the check-in fact rejects: ``business_id``, ``item``, ``reason``."""
    items = checkin_items(checkins)
    reason = F.when(keys.moment_has_shape("item"), "impossible_value").otherwise("bad_format")
    return items.where(~keys.moment_is_valid("item")).select("business_id", "item", reason.alias("reason"))


# ---------------------------------------------------------------- integrity

def key_orphans(fact: DataFrame, key: str, dim: DataFrame, fact_table: str) -> DataFrame:
    """Rows, NULL keys, orphan rows and distinct orphan keys of one fact key column."""
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    known = dim.select(key).distinct().withColumn("_known", F.lit(True))
    joined = per_key.join(known, on=key, how="left")
    orphan = F.col(key).isNotNull() & F.col("_known").isNull()
    return joined.agg(
        F.sum("_n").alias("n_rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("_n"))).alias("n_null"),
        F.sum(F.when(orphan, F.col("_n"))).alias("n_orphan"),
        F.count(F.when(orphan, F.lit(1))).alias("n_orphan_keys"),
    ).select(
        F.lit(fact_table).alias("fact_table"),
        F.lit(key).alias("key_column"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["n_rows", "n_null", "n_orphan", "n_orphan_keys"]],
    )


def orphan_references(wh: Warehouse) -> DataFrame:
    """Six rows: every fact key column checked against its dimension."""
    review_keys = wh.fact_review.select("user_id", "business_id", "date_id")
    checkin_keys = wh.valid_checkins
    parts = [
        key_orphans(review_keys, "user_id", wh.dim_user, "fact_review"),
        key_orphans(review_keys, "business_id", wh.dim_business, "fact_review"),
        key_orphans(review_keys, "date_id", wh.dim_date, "fact_review"),
        key_orphans(checkin_keys, "business_id", wh.dim_business, "fact_checkin"),
        key_orphans(checkin_keys, "date_id", wh.dim_date, "fact_checkin"),
        key_orphans(checkin_keys, "time_id", wh.dim_time, "fact_checkin"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_check(dim: DataFrame, key: str, name: str) -> DataFrame:
    return dim.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(key).alias("n_distinct_keys"),
        F.count(F.when(F.col(key).isNull(), F.lit(1))).alias("n_null_keys"),
    ).select(
        F.lit(name).alias("dimension"), "n_rows", "n_distinct_keys", "n_null_keys",
        ((F.col("n_null_keys") == 0) & (F.col("n_distinct_keys") == F.col("n_rows"))).alias("valid"),
    )


def dimension_key_check(wh: Warehouse) -> DataFrame:
    """Four rows: each dimension's row count, distinct keys, NULL keys and validity."""
    parts = [
        key_check(wh.dim_user, "user_id", "dim_user"),
        key_check(wh.dim_business, "business_id", "dim_business"),
        key_check(wh.dim_date, "date_id", "dim_date"),
        key_check(wh.dim_time, "time_id", "dim_time"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class InvalidDimensionError(RuntimeError):
    """A dimension has NULL or repeated keys."""


def require_valid_dimensions(report: DataFrame) -> DataFrame:
    """Fail when any row of a ``dimension_key_check`` report is invalid; return the report."""
    checked = report.cache()
    bad = [r["dimension"] for r in checked.where(~F.col("valid")).select("dimension").collect()]
    if bad:
        raise InvalidDimensionError(f"dimensions with NULL or repeated keys: {', '.join(bad)}")
    return checked


def checkin_duplicate_report(checkins: DataFrame) -> DataFrame:
    """Per business: check-in rows, items, valid items and exact repeats of a valid item."""
    items = checkin_items(checkins).select(
        "business_id",
        keys.moment_date_key("item").alias("date_id"),
        keys.moment_time_key("item").alias("time_id"),
    )
    per_moment = items.groupBy("business_id", "date_id", "time_id").agg(F.count(F.lit(1)).alias("_n"))
    valid = F.col("date_id").isNotNull()
    per_business = per_moment.groupBy("business_id").agg(
        F.sum("_n").alias("n_items"),
        F.sum(F.when(valid, F.col("_n"))).alias("n_valid"),
        F.count(F.when(valid, F.lit(1))).alias("_n_distinct"),
    )
    rows = checkins.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_rows"))
    out = rows.join(per_business, on="business_id", how="left")
    n_valid = F.coalesce(F.col("n_valid"), F.lit(0))
    return out.select(
        "business_id",
        "n_rows",
        F.coalesce(F.col("n_items"), F.lit(0)).cast("bigint").alias("n_items"),
        n_valid.cast("bigint").alias("n_valid"),
        (n_valid - F.coalesce(F.col("_n_distinct"), F.lit(0))).cast("bigint").alias("n_repeats"),
    )


def top_keys(df: DataFrame, table_name: str, column: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-NULL values of a column with their share of all rows."""
    total = df.count()
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    top = ranking.top_k(counts, [F.col("n_rows").desc(), F.col(column).asc()], k)
    return top.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("rank").cast("int").alias("rank"),
        F.col(column).alias("key_value"),
        "n_rows",
        (F.col("n_rows") / F.lit(total)).alias("share"),
    )


def key_skew_report(wh: Warehouse, k: int = 5) -> DataFrame:
    parts = [
        top_keys(wh.reviews, "reviews", "business_id", k),
        top_keys(wh.reviews, "reviews", "user_id", k),
        top_keys(wh.checkins, "checkins", "business_id", k),
        top_keys(wh.elite_years, "elite_years", "user_id", k),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- source-folder entry points

def run_quarantine_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    rejected = quarantine_reviews(Warehouse(spark, source_dir).reviews)
    return store_and_read(rejected, f"{run_dir(spark, 'quarantine')}/quarantine_reviews")


def run_quarantine_checkin_items(spark: SparkSession, source_dir: str) -> DataFrame:
    rejected = quarantine_checkin_items(Warehouse(spark, source_dir).checkins)
    return store_and_read(rejected, f"{run_dir(spark, 'quarantine')}/quarantine_checkin_items")


def run_orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_references(Warehouse(spark, source_dir))


def run_dimension_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return require_valid_dimensions(dimension_key_check(Warehouse(spark, source_dir)))


def run_checkin_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return checkin_duplicate_report(Warehouse(spark, source_dir).checkins)


def run_key_skew_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_skew_report(Warehouse(spark, source_dir))


# ---------------------------------------------------------------- reference SQL

QUARANTINE_REVIEWS_SQL = """
SELECT review_id, date,
       CASE WHEN date IS NULL THEN 'missing_date'
            WHEN NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'bad_format'
            ELSE 'impossible_date' END AS reason
FROM reviews
WHERE date IS NULL
   OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_cast(date AS DATE) IS NULL"""

QUARANTINE_CHECKIN_ITEMS_SQL = WAREHOUSE_SQL + """
SELECT business_id, item,
       CASE WHEN regexp_full_match(item, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN 'impossible_value' ELSE 'bad_format' END AS reason
FROM checkin_items
WHERE NOT (regexp_full_match(item, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_cast(substr(item, 1, 10) AS DATE) IS NOT NULL
           AND substr(item, 12, 2) <= '23' AND substr(item, 15, 2) <= '59'
           AND substr(item, 18, 2) <= '59')"""

ORPHAN_REFERENCES_SQL = WAREHOUSE_SQL + """,
pairs AS (
    SELECT 'fact_review' AS fact_table, 'user_id' AS key_column, f.user_id AS k,
           u.user_id IS NOT NULL AS known FROM fact_review f LEFT JOIN dim_user u ON f.user_id = u.user_id
    UNION ALL
    SELECT 'fact_review', 'business_id', f.business_id, b.business_id IS NOT NULL
    FROM fact_review f LEFT JOIN dim_business b ON f.business_id = b.business_id
    UNION ALL
    SELECT 'fact_review', 'date_id', f.date_id, d.date_id IS NOT NULL
    FROM fact_review f LEFT JOIN dim_date d ON f.date_id = d.date_id
    UNION ALL
    SELECT 'fact_checkin', 'business_id', f.business_id, b.business_id IS NOT NULL
    FROM fact_checkin f LEFT JOIN dim_business b ON f.business_id = b.business_id
    UNION ALL
    SELECT 'fact_checkin', 'date_id', f.date_id, d.date_id IS NOT NULL
    FROM fact_checkin f LEFT JOIN dim_date d ON f.date_id = d.date_id
    UNION ALL
    SELECT 'fact_checkin', 'time_id', f.time_id, t.time_id IS NOT NULL
    FROM fact_checkin f LEFT JOIN dim_time t ON f.time_id = t.time_id
)
SELECT fact_table, key_column, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE k IS NULL) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE k IS NOT NULL AND NOT known) AS BIGINT) AS n_orphan,
       CAST(count(DISTINCT k) FILTER (WHERE k IS NOT NULL AND NOT known) AS BIGINT) AS n_orphan_keys
FROM pairs GROUP BY fact_table, key_column"""

DIMENSION_KEY_CHECK_SQL = WAREHOUSE_SQL + """,
checks AS (
    SELECT 'dim_user' AS dimension, count(*) AS n_rows, count(DISTINCT user_id) AS n_distinct_keys,
           count(*) FILTER (WHERE user_id IS NULL) AS n_null_keys FROM dim_user
    UNION ALL
    SELECT 'dim_business', count(*), count(DISTINCT business_id),
           count(*) FILTER (WHERE business_id IS NULL) FROM dim_business
    UNION ALL
    SELECT 'dim_date', count(*), count(DISTINCT date_id), count(*) FILTER (WHERE date_id IS NULL) FROM dim_date
    UNION ALL
    SELECT 'dim_time', count(*), count(DISTINCT time_id), count(*) FILTER (WHERE time_id IS NULL) FROM dim_time
)
SELECT dimension, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_distinct_keys AS BIGINT) AS n_distinct_keys,
       CAST(n_null_keys AS BIGINT) AS n_null_keys, n_null_keys = 0 AND n_distinct_keys = n_rows AS valid
FROM checks"""

CHECKIN_DUPLICATE_REPORT_SQL = WAREHOUSE_SQL + """,
item_keys AS (
    SELECT business_id, item,
           regexp_full_match(item, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_cast(substr(item, 1, 10) AS DATE) IS NOT NULL
           AND substr(item, 12, 2) <= '23' AND substr(item, 15, 2) <= '59'
           AND substr(item, 18, 2) <= '59' AS valid
    FROM checkin_items
),
stats AS (
    SELECT business_id, count(*) AS n_items, count(*) FILTER (WHERE valid) AS n_valid,
           count(DISTINCT CASE WHEN valid THEN substr(item, 1, 16) END) AS n_distinct
    FROM item_keys GROUP BY business_id
),
rows_per AS (SELECT business_id, count(*) AS n_rows FROM checkins GROUP BY business_id)
SELECT r.business_id, CAST(r.n_rows AS BIGINT) AS n_rows,
       CAST(coalesce(s.n_items, 0) AS BIGINT) AS n_items,
       CAST(coalesce(s.n_valid, 0) AS BIGINT) AS n_valid,
       CAST(coalesce(s.n_valid, 0) - coalesce(s.n_distinct, 0) AS BIGINT) AS n_repeats
FROM rows_per r LEFT JOIN stats s ON r.business_id = s.business_id"""

KEY_SKEW_REPORT_SQL = """
WITH counted AS (
    SELECT 'reviews' AS table_name, 'business_id' AS column_name, business_id AS key_value,
           count(*) AS n_rows, (SELECT count(*) FROM reviews) AS total
    FROM reviews WHERE business_id IS NOT NULL GROUP BY business_id
    UNION ALL
    SELECT 'reviews', 'user_id', user_id, count(*), (SELECT count(*) FROM reviews)
    FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id
    UNION ALL
    SELECT 'checkins', 'business_id', business_id, count(*), (SELECT count(*) FROM checkins)
    FROM checkins WHERE business_id IS NOT NULL GROUP BY business_id
    UNION ALL
    SELECT 'elite_years', 'user_id', user_id, count(*), (SELECT count(*) FROM elite_years)
    FROM elite_years WHERE user_id IS NOT NULL GROUP BY user_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, column_name
                                 ORDER BY n_rows DESC, key_value) AS rank
    FROM counted
)
SELECT table_name, column_name, CAST(rank AS INTEGER) AS rank, key_value,
       CAST(n_rows AS BIGINT) AS n_rows, n_rows / total AS share
FROM ranked WHERE rank <= 5"""
