"""Top-k selections that stay distributed.

``top_k_per_group`` filters a ``row_number`` window on a small k; the optimizer then
inserts a partial window group limit before the shuffle, so every map task forwards at
most k rows per group and a hot group never gathers its whole population in one task.
``top_k`` over a whole table is a sort followed by a limit, which Spark runs as a
per-partition top-k merged at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_by`` order, ranked 1..k, no ties."""
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table in ``order_by`` order, ranked 1..k."""
    head = df.orderBy(*order_by).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_by)))
