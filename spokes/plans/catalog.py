"""Named tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokes.session import is_folder, use_utc


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``data_dir/<name>.parquet``; the session zone is pinned to UTC first."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a stream, whether it is one file or a folder of files."""
    folder = data_dir.rstrip("/")
    reader = spark.readStream.schema(table(spark, data_dir, name).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_folder(spark, f"{folder}/{name}.parquet"):
        return reader.parquet(f"{folder}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
