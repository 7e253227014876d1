"""Writers: idempotent table writes and JSON exports.

Every write either overwrites its target or replaces only the partitions it
produced, so a rerun after a stopped job leaves the same tables as one clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write Parquet. With ``partition_by`` and overwrite, only the partitions present
    in ``df`` are replaced (dynamic partition overwrite)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def create_if_absent(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """``CREATE TABLE IF NOT EXISTS ... AS``: keep a finished table, else write it.

    A write that was stopped early leaves only hidden files, and the table is written anew
    beside them. Data files without Spark's ``_SUCCESS`` mark may be half a table: an error.
    """
    names = file_names(df.sparkSession, path)
    if "_SUCCESS" in names:
        return
    if any(not name.startswith(("_", ".")) for name in names):
        raise FileExistsError(f"{path} holds data files of an unfinished write; remove it and run again")
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json(df: DataFrame, path: str) -> None:
    """Export rows as JSON lines, replacing an earlier export."""
    df.write.mode("overwrite").json(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """Read a written table; the result no longer carries the lineage that built it."""
    return spark.read.parquet(path)


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, none if it does not exist."""
    fs, hpath = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
