"""Profiles of the warehouse tables, used to choose layouts and column widths.

``profile_cardinality`` counts exact distinct and non-NULL values of every column of
the six warehouse tables; ``advise_layout`` applies the below-one-percent rule to
choose partitioning (few values) or clustering (many values); the approximate
profile replaces exact distinct counts with theta sketches for very large tables;
``max_key_length`` sizes key columns before indexing or export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampType

from ..operators import profile
from .warehouse import WAREHOUSE_SQL, Warehouse

TABLES = ["dim_date", "dim_time", "dim_user", "dim_business", "fact_review", "fact_checkin"]

KEY_COLUMNS = [
    ("dim_business", "business_id"),
    ("dim_user", "user_id"),
    ("fact_review", "review_id"),
    ("dim_date", "date_id"),
    ("dim_time", "time_id"),
    ("fact_checkin", "business_id"),
]


def warehouse_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: getattr(wh, name) for name in TABLES}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_cardinality(wh: Warehouse) -> DataFrame:
    return _union([profile.profile_cardinality(df, name) for name, df in warehouse_tables(wh).items()])


def advise_layout(wh: Warehouse, threshold_pct: float = 1.0) -> DataFrame:
    return profile.advise_layout(profile_cardinality(wh), threshold_pct)


def _sketchable(df: DataFrame) -> DataFrame:
    """Dates and timestamps as their integer encodings, which sketches accept."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, DateType):
            cols.append(F.unix_date(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def approx_profile_cardinality(wh: Warehouse) -> DataFrame:
    return _union([
        profile.approx_profile_cardinality(_sketchable(df), name) for name, df in warehouse_tables(wh).items()
    ])


def max_key_length(wh: Warehouse) -> DataFrame:
    return _union([profile.max_length(getattr(wh, t), t, [c]) for t, c in KEY_COLUMNS])


def run_profile_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_cardinality(Warehouse(spark, source_dir))


def run_advise_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    return advise_layout(Warehouse(spark, source_dir))


def run_approx_profile_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_profile_cardinality(Warehouse(spark, source_dir))


def run_max_key_length(spark: SparkSession, source_dir: str) -> DataFrame:
    return max_key_length(Warehouse(spark, source_dir))


# ---------------------------------------------------------------- reference SQL

_TABLE_COLUMNS = {
    "dim_date": ["date_id", "year", "month", "day", "day_of_week"],
    "dim_time": ["time_id", "hour", "minute"],
    "dim_user": ["user_id", "member_since", "review_count", "average_stars", "elite"],
    "dim_business": ["business_id", "name", "address", "city", "state", "stars", "review_count", "latitude",
                     "longitude", "restaurant", "shopping", "popularity", "checkin_count"],
    "fact_review": ["review_id", "user_id", "business_id", "stars_measure", "useful_measure", "funny_measure",
                    "cool_measure", "word_count_measure", "date_id"],
    "fact_checkin": ["business_id", "date_id", "time_id", "checkin_id"],
}

_COUNTS_SQL = WAREHOUSE_SQL + ",\ncounts AS (\n" + "\n    UNION ALL\n".join(
    f"    SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT \"{c}\") AS n_distinct, "
    f"count(\"{c}\") AS n_non_null FROM {t}"
    for t, cols in _TABLE_COLUMNS.items() for c in cols
) + "\n)\n"

PROFILE_CARDINALITY_SQL = _COUNTS_SQL + """
SELECT table_name, column_name, CAST(n_distinct AS BIGINT) AS n_distinct, CAST(n_non_null AS BIGINT) AS n_non_null,
       CASE WHEN n_non_null > 0 THEN ((n_distinct * 20000 + n_non_null) // (2 * n_non_null)) / 100.0 END AS ratio_pct
FROM counts"""

ADVISE_LAYOUT_SQL = _COUNTS_SQL + """
SELECT table_name, column_name,
       CASE WHEN n_non_null > 0 THEN ((n_distinct * 20000 + n_non_null) // (2 * n_non_null)) / 100.0 END AS ratio_pct,
       CASE WHEN n_non_null = 0 THEN NULL
            WHEN n_distinct * 100 < n_non_null THEN 'partition' ELSE 'cluster' END AS advice
FROM counts"""

MAX_KEY_LENGTH_SQL = WAREHOUSE_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(max(length({c})) AS INTEGER) AS max_length FROM {t}"
    for t, c in KEY_COLUMNS
)
