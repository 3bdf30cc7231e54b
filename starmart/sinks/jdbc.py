"""Publishing warehouse tables to a reporting database over JDBC.

Each table is written by parallel tasks in batched inserts; a write replaces any
table of the same name (drop and create with the declared column types), so a
rerun replaces and never appends.  What landed is confirmed by counting rows in
the database, with the count pushed into the database as a query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, StringType

# Declared widths of exported columns: variable text and fixed four-decimal numbers.
TEXT_WIDTH = 4000
DECIMAL_TYPE = DecimalType(19, 4)

BATCH_SIZE = 10_000
WRITE_PARTITIONS = 16


def with_fixed_decimals(df: DataFrame) -> DataFrame:
    """Fractional columns rounded half away from zero to 4 decimals, as ``decimal(19,4)``."""
    return df.select(*[
        F.round(F.col(f.name), 4).cast(DECIMAL_TYPE).alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ])


def column_types(df: DataFrame) -> str:
    """``createTableColumnTypes`` for ``df``: strings as bounded text, decimals as declared."""
    declared = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            declared.append(f"{f.name} VARCHAR({TEXT_WIDTH})")
        elif isinstance(f.dataType, DecimalType):
            declared.append(f"{f.name} DECIMAL({f.dataType.precision},{f.dataType.scale})")
    return ", ".join(declared)


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                typed: bool = False) -> None:
    """Replace ``table`` with ``df``, in parallel batches."""
    out = with_fixed_decimals(df) if typed else df
    writer = (out.write.format("jdbc").mode("overwrite")
              .option("url", url).option("dbtable", table)
              .option("batchsize", str(BATCH_SIZE))
              .option("numPartitions", str(WRITE_PARTITIONS)))
    types = column_types(out)
    if types:
        writer = writer.option("createTableColumnTypes", types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def count_rows(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> int:
    reader = spark.read.format("jdbc").option("url", url).option("query", f"SELECT COUNT(*) AS n FROM {table}")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return int(reader.load().first()[0])


def publish(spark: SparkSession, tables: dict[str, DataFrame], url: str,
            properties: dict[str, str] | None = None) -> DataFrame:
    """Write every table, replacing old versions; return ``table_name``, ``row_count`` read back."""
    landed = []
    for name, df in tables.items():
        write_table(df, url, name, properties)
        landed.append((name, count_rows(spark, url, name, properties)))
    return spark.createDataFrame(landed, "table_name string, row_count bigint")
