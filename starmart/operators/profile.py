"""Column profiles: exact and sketched cardinality, longest values, layout advice.

Each profile is one aggregation pass over a table with one aggregate per column,
turned into one row per column with ``stack``.  Ratios are computed with integer
arithmetic so that rounding is exactly half-up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Theta sketches keep every hash until they hold 2^lg entries, so counts up to that
# size are exact, and beyond it the relative standard error is about 1/sqrt(2^lg).
THETA_LG_ENTRIES = 14


def sketch_input(c):
    """A sketchable form of a value: strings get a fixed prefix, because theta
    sketches skip empty strings, and the prefix keeps distinct values distinct."""
    return F.when(c.isNotNull(), F.concat(F.lit("|"), c))


def _stack(table_name: str, agg_row: DataFrame, columns: Sequence[str], fields: Sequence[str],
           types: Sequence[str]) -> DataFrame:
    parts = []
    for c in columns:
        parts.append(f"'{c}'")
        parts.extend(f"`{c}__{f}`" for f in fields)
    expr = f"stack({len(columns)}, {', '.join(parts)}) as (column_name, {', '.join(fields)})"
    out = agg_row.selectExpr(expr)
    return out.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        *[F.col(f).cast(t).alias(f) for f, t in zip(fields, types)],
    )


def ratio_pct(n_distinct: str, n_non_null: str):
    """100 x distinct / non-NULL rounded half up to 2 decimals; NULL when non-NULL is 0."""
    hundredths = F.expr(f"(`{n_distinct}` * 20000 + `{n_non_null}`) div (2 * `{n_non_null}`)")
    return F.when(F.col(n_non_null) > 0, hundredths / F.lit(100.0))


def profile_cardinality(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct and non-NULL counts per column, with their ratio in percent."""
    columns = list(columns or df.columns)
    aggs = []
    for c in columns:
        aggs.append(F.count_distinct(F.col(c)).alias(f"{c}__n_distinct"))
        aggs.append(F.count(F.col(c)).alias(f"{c}__n_non_null"))
    row = df.agg(*aggs)
    out = _stack(table_name, row, columns, ["n_distinct", "n_non_null"], ["bigint", "bigint"])
    return out.withColumn("ratio_pct", ratio_pct("n_distinct", "n_non_null"))


def approx_profile_cardinality(df: DataFrame, table_name: str, columns: Sequence[str] | None = None,
                               lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Sketched distinct counts per column in one pass, with exact non-NULL counts."""
    columns = list(columns or df.columns)
    aggs = []
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    for c in columns:
        value = sketch_input(F.col(c)) if c in strings else F.col(c)
        aggs.append(F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_entries)).alias(f"{c}__n_distinct_approx"))
        aggs.append(F.count(F.col(c)).alias(f"{c}__n_non_null"))
    row = df.agg(*aggs)
    out = _stack(table_name, row, columns, ["n_non_null", "n_distinct_approx"], ["bigint", "bigint"])
    n = F.col("n_non_null")
    return out.withColumn(
        "n_distinct_approx", F.when(n > 0, F.col("n_distinct_approx")).otherwise(F.lit(0).cast("bigint"))
    ).withColumn("ratio_pct_approx", F.when(n > 0, F.col("n_distinct_approx") * 100.0 / n))


def max_length(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Longest non-NULL value of each string column, in characters; NULL when all are NULL."""
    row = df.agg(*[F.max(F.length(F.col(c))).alias(f"{c}__max_length") for c in columns])
    return _stack(table_name, row, columns, ["max_length"], ["int"])


def advise_layout(profile: DataFrame, threshold_pct: float = 1.0) -> DataFrame:
    """'partition' when the unrounded distinct ratio is strictly below the threshold, else 'cluster'."""
    d, n = F.col("n_distinct"), F.col("n_non_null")
    advice = F.when(n > 0, F.when(d * 100 < n * F.lit(threshold_pct), "partition").otherwise("cluster"))
    return profile.select("table_name", "column_name", "ratio_pct", advice.alias("advice"))
