"""Generic relational building blocks over DataFrames.

They take column names, never review-domain knowledge, and are written so that the
optimizer keeps map-side aggregation and avoids multiplying rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_measures(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                     suffix: str = "_measure") -> DataFrame:
    """Keep ``keys`` and rename each measure with ``suffix``; drop everything else."""
    return df.select(*keys, *[F.col(m).alias(f"{m}{suffix}") for m in measures])


def drop_missing_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows in which any listed key is NULL."""
    return df.dropna(how="any", subset=list(keys))


def explode_list(df: DataFrame, column: str, sep: str = ",", keep: Sequence[str] = (),
                 name: str = "item") -> DataFrame:
    """One row per item of a packed list, each trimmed of outer spaces.

    Repeated items stay; a NULL list gives no row.  ``sep`` is a regular expression.
    """
    pieces = df.select(*keep, F.explode(F.split(F.col(column), sep)).alias(name))
    return pieces.select(*keep, F.trim(F.col(name)).alias(name))


def distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).distinct()


def union_keys(frames: Iterable[DataFrame], key: str) -> DataFrame:
    """Distinct union of one key column across frames (one distinct, partial per side)."""
    frames = [f.select(key) for f in frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def count_by_key(df: DataFrame, key: str | Sequence[str], name: str = "count") -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def flag_membership(df: DataFrame, members: DataFrame, key: str, flag: str) -> DataFrame:
    """Existence flag: 1 when ``key`` occurs in ``members``, else 0.

    ``members`` is reduced to distinct keys first (a partial aggregate on each map
    task), so repeated member rows never multiply the rows of ``df``.
    """
    marker = members.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(1))
    return df.join(marker, on=key, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(0)))


def attach_child_count(parent: DataFrame, child: DataFrame, key: str, name: str) -> DataFrame:
    """Left-join a per-key row count of ``child``; parents without children get 0.

    The count is aggregated before the join, so the join sees one row per key.
    """
    counts = count_by_key(child, key, name)
    return parent.join(counts, on=key, how="left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def keep_matching(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` has a row in ``dim`` (a left semi join)."""
    return df.join(dim.select(key), on=key, how="left_semi")


def join_back(df: DataFrame, dim: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """Attach dimension attributes by an inner equi-join on ``key``."""
    return df.join(dim.select(key, *attributes), on=key, how="inner")


def sort_report(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    return df.orderBy(*columns)
