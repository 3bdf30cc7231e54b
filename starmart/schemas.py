"""Declared schemas of the raw sources and of the warehouse tables.

Sources are read with these schemas instead of inferring them, so a scan never needs
an extra pass over the data and a drifting file cannot silently change a type.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


REVIEWS = _schema(
    ("review_id", StringType()),
    ("user_id", StringType()),
    ("business_id", StringType()),
    ("date", StringType()),
    ("stars", LongType()),
    ("useful", LongType()),
    ("funny", LongType()),
    ("cool", LongType()),
    ("text", StringType()),
    ("spark_partition", LongType()),
    ("loaded_at", TimestampType()),
)

REVIEWERS = _schema(
    ("user_id", StringType()),
    ("member_since", DateType()),
    ("review_count", LongType()),
    ("average_stars", DoubleType()),
)

ELITE_YEARS = _schema(
    ("user_id", StringType()),
    ("year", IntegerType()),
)

BUSINESSES = _schema(
    ("business_id", StringType()),
    ("name", StringType()),
    ("address", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("postal_code", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("stars", DoubleType()),
    ("review_count", LongType()),
    ("is_open", LongType()),
    ("categories", StringType()),
)

CHECKINS = _schema(
    ("business_id", StringType()),
    ("date", StringType()),
)

SOURCES: dict[str, StructType] = {
    "reviews": REVIEWS,
    "reviewers": REVIEWERS,
    "elite_years": ELITE_YEARS,
    "businesses": BUSINESSES,
    "checkins": CHECKINS,
}

# Cube cell layout shared by the batch build, the refresh and the streaming jobs.
CUBE_KEYS = ["date_id", "business_id", "user_id"]
CUBE_MEASURES = ["total_stars", "total_useful", "total_funny", "total_cool", "total_word_count"]
CUBE_COLUMNS = CUBE_KEYS + ["user_type"] + CUBE_MEASURES + ["n_reviews"]

FACT_REVIEW_COLUMNS = [
    "review_id",
    "user_id",
    "business_id",
    "stars_measure",
    "useful_measure",
    "funny_measure",
    "cool_measure",
    "word_count_measure",
    "date_id",
]
