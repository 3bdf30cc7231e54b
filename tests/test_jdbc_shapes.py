"""Shapes of JDBC reads and exports that can be checked without a database."""

import decimal

from pyspark.sql import functions as F

from starmart.sinks.jdbc import column_types, with_fixed_decimals
from starmart.sources.jdbc import custom_schema


def test_custom_schema_pins_source_types():
    assert custom_schema("elite_years") == "user_id STRING, year INT"
    assert "loaded_at TIMESTAMP" in custom_schema("reviews")
    assert "member_since DATE" in custom_schema("reviewers")


def test_fixed_decimals_round_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [("a", 2.00005, -2.00005, 4.5, 7), ("b", None, 0.0, 1.0, None)],
        "business_id string, latitude double, longitude double, stars double, review_count bigint")
    out = with_fixed_decimals(df)
    assert dict(out.dtypes)["latitude"] == "decimal(19,4)" and dict(out.dtypes)["review_count"] == "bigint"
    rows = {r["business_id"]: r for r in out.collect()}
    assert rows["a"]["latitude"] == decimal.Decimal("2.0001")
    assert rows["a"]["longitude"] == decimal.Decimal("-2.0001")
    assert rows["b"]["latitude"] is None
    types = column_types(out.withColumn("name", F.lit("x")))
    assert "business_id VARCHAR(4000)" in types and "stars DECIMAL(19,4)" in types
    assert "review_count" not in types
