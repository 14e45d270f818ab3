"""File sources and sinks: line-delimited JSON and CSV with multi-line fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_jsonl(spark: SparkSession, paths: str | Sequence[str],
               schema: StructType | str | None = None) -> DataFrame:
    """Read line-delimited JSON; a declared schema skips inference.

    Without a schema Spark infers one, which costs an extra pass over the
    files; production jobs should always declare it.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(list(paths) if not isinstance(paths, str) else paths)


def write_jsonl(df: DataFrame, path: str) -> None:
    """Write line-delimited JSON, keeping null fields out of each line."""
    df.write.mode("overwrite").json(path)


CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
}


def scan_csv_multiline(spark: SparkSession, path: str,
                       schema: StructType | str | None = None) -> DataFrame:
    """Read a CSV export with a header, newlines inside quoted fields and
    doubled quotes. Without a schema every column reads as a string.

    A multi-line CSV cannot be split inside a file, so each file is read by
    one task; large exports should be written as many files.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV that :func:`scan_csv_multiline` reads back exactly:
    every non-null field quoted, inner quotes doubled, no trimming."""
    (df.write.mode("overwrite")
       .options(**CSV_OPTIONS)
       .option("quoteAll", "true")
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .option("emptyValue", '""')
       .csv(path))
