"""One-pass approximate summaries: heavy hitters, quantiles and distinct counts.

All of them are mergeable aggregates, so each map task summarizes its split and only
small sketches cross the shuffle, whatever the skew of the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .profile import THETA_LG_ENTRIES, sketch_input


#: Items that the largest frequent-items sketch tracks.
MAX_TRACKED = 1_000_000


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys whose share of all rows (NULL keys included in the total) reaches ``min_share``.

    The frequent-items sketch tracks many times as many items as can reach the share,
    so a key at the bound is estimated within about 2% (relative) of its true share.
    A share too small for the largest sketch is refused.  Output: ``key``, ``est_share``.
    """
    # At most 1 / min_share keys can reach the share, so twice that many candidates suffice.
    k = max(1, math.ceil(2 / min_share))
    max_tracked = max(65536, 25 * k)
    if max_tracked > MAX_TRACKED:
        raise ValueError(f"min_share must be at least {50 / MAX_TRACKED:.1e}; count the keys exactly below that")
    counted = df.agg(
        F.expr(f"approx_top_k(`{key}`, {k}, {max_tracked})").alias("_top"),
        F.count(F.lit(1)).alias("_total"),
    )
    items = counted.select(F.explode("_top").alias("_it"), "_total").select(
        F.col("_it.item").alias(key), (F.col("_it.count") / F.col("_total")).alias("est_share")
    )
    return items.where(F.col(key).isNotNull() & (F.col("est_share") >= min_share))


def approx_distinct(c: Column | str, lg_entries: int = THETA_LG_ENTRIES) -> Column:
    """Sketched distinct count of non-NULL strings; exact up to 2^lg_entries values."""
    col = F.col(c) if isinstance(c, str) else c
    return F.theta_sketch_estimate(F.theta_sketch_agg(sketch_input(col), lg_entries))


def approx_quantiles(df: DataFrame, group_by: Sequence[str], value: str, probabilities: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``value`` per group, with exact group counts.

    ``percentile_approx`` keeps a mergeable summary whose rank error is at most
    n / accuracy, so the default stays well inside 1% of the group size.
    """
    q = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    out = df.groupBy(*group_by).agg(F.count(F.lit(1)).alias("n_reviews"), q.alias("_q"))
    return out.select(*group_by, "n_reviews", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
