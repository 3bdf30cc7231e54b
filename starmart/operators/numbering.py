"""Dense row numbers 1..n in a global sort order, without a single-partition window.

The rows are range-partitioned on the sort key and sorted inside each partition.
``monotonically_increasing_id`` then holds the partition index in its upper bits and
the position inside the sorted partition in its lower 33 bits.  A table with one row
per partition gives each partition the number of rows before it; only that table,
whose size is the partition count, goes through an unpartitioned window and is
broadcast back.  Both branches read the same range shuffle, which the planner reuses,
and a recomputed partition after an executor loss gets the same numbers because the
range bounds are fixed when the shuffle is planned and ties are identical rows.

Tied rows are exact copies, so which copy takes which number does not matter, but a
range partitioner cannot split a run of equal keys: a group of copies holding a large
share of the table would land in one task.  Each row therefore carries its position in
the input as a last, hidden sort key, which lets the range bounds fall inside such a
run.  The position is fixed by the input's own partitioning and order, so the input
should be a scan or a narrow derivation of one (as the check-in fact is).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33


def dense_row_numbers(df: DataFrame, order_by: Sequence[str], name: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..n without gaps, ascending by ``order_by`` (binary string order)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = [*order_by, "_copy"]
    ordered = (
        df.withColumn("_copy", F.monotonically_increasing_id())
        .repartitionByRange(n, *spread)
        .sortWithinPartitions(*spread)
        .withColumn("_rowid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_rowid"), _POS_BITS))
        .withColumn("_pos", F.col("_rowid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    ).select("_part", F.coalesce(F.col("_before"), F.lit(0)).alias("_before"))
    return (
        ordered.join(F.broadcast(offsets), on="_part", how="inner")
        .withColumn(name, F.col("_before") + F.col("_pos") + 1)
        .drop("_copy", "_rowid", "_part", "_pos", "_before")
    )
