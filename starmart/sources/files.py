"""Raw sources delivered as JSON-lines or CSV files, read with declared schemas.

Declaring the schema skips the inference pass, which would otherwise read every
file once before the job starts.  Values are never reshaped on the way in: strings
keep their outer blanks, line breaks and non-Latin characters, and an empty string
stays distinct from NULL.

JSON-lines files split at line boundaries, so a large file is read by many tasks.
CSV files whose quoted fields may span lines are read whole, one task per file;
deliveries of such files should therefore come as many moderate files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas

# An unquoted empty CSV field reads as NULL, a quoted empty one ("") as empty text.
# The parser reports an unquoted empty field as the null marker, which no real
# field equals, and a quoted one as the empty value.
_CSV_NULL_MARKER = "\u0000"
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def read_json_lines(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Source ``name`` from JSON-lines files; a field missing from a line reads as NULL."""
    return (spark.read.schema(schemas.SOURCES[name])
            .option("mode", "FAILFAST")
            .option("timestampFormat", ISO_TIMESTAMP)
            .option("maxStringLen", str(2**31 - 1))
            .json(path))


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Source ``name`` from CSV files with a header line and double-quoted strings.

    Inner quotes are doubled, quoted fields may span lines, and timestamps are
    ISO 8601 with an offset.  A malformed record fails the read rather than
    turning silently into NULLs.
    """
    return (spark.read.schema(schemas.SOURCES[name])
            .option("header", "true")
            .option("multiLine", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", _CSV_NULL_MARKER)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("timestampFormat", ISO_TIMESTAMP)
            .option("mode", "FAILFAST")
            .option("encoding", "UTF-8")
            .csv(path))

