from pyspark.sql import functions as F

from starmart.operators.numbering import dense_row_numbers


def _rows(spark, n_copies, n_distinct, parts):
    copies = spark.range(n_copies).select(
        F.lit("hot").alias("business_id"), F.lit("20200101").alias("date_id"), F.lit("1200").alias("time_id"))
    distinct = spark.range(n_distinct).select(
        F.format_string("b%05d", "id").alias("business_id"),
        F.format_string("2019%04d", F.col("id") % 1000).alias("date_id"),
        F.lit("0930").alias("time_id"))
    return copies.unionByName(distinct).repartition(parts)


def test_numbers_are_dense_and_follow_the_key_order(spark):
    df = _rows(spark, 500, 1500, 3)
    order = ["business_id", "date_id", "time_id"]
    out = dense_row_numbers(df, order, "n", num_partitions=5).collect()
    assert sorted(r["n"] for r in out) == list(range(1, 2001))
    by_number = [tuple(r[c] for c in order) for r in sorted(out, key=lambda r: r["n"])]
    assert by_number == sorted(by_number)


def test_a_large_group_of_copies_is_split_across_tasks(spark):
    # One group of identical rows holds 60% of the table.
    df = _rows(spark, 6000, 4000, 4)
    out = dense_row_numbers(df, ["business_id", "date_id", "time_id"], "n", num_partitions=8)
    per_task = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_task) < 6000
    hot = out.where(F.col("business_id") == "hot").agg(F.min("n"), F.max("n"), F.count("n")).first()
    assert hot[2] == 6000 and hot[1] - hot[0] + 1 == 6000
