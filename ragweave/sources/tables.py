"""Catalog tables: read by qualified name, replace contents, mark tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by (qualified) name."""
    return spark.table(name)


def write_table(df: DataFrame, name: str, path: str | None = None,
                fmt: str = "parquet", track_changes: bool = False) -> None:
    """Create the table's schema if missing, then replace its contents.

    With ``path`` the table is external and its files live there (a shared
    folder on a cluster). ``track_changes`` records a table property saying
    that versions of this table are kept for change listing; Parquet has no
    change feed, so changes are computed by
    :func:`ragweave.operators.changes.table_changes` between kept versions.
    """
    spark = df.sparkSession
    parts = name.split(".")
    if len(parts) >= 2:
        schema = ".".join(parts[:-1])
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    writer = df.write.mode("overwrite").format(fmt)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    if track_changes:
        spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES "
            "('ragweave.change_tracking' = 'versioned-snapshots')"
        )
