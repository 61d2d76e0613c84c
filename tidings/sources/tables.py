"""Parquet input tables, read with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch scan of one input table under ``base_dir``; unknown names fail."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a file stream: new files become new micro-batches.

    A table stored as a folder of files is watched as that folder. A table
    stored as one file is watched through its parent folder, filtered to the
    file's name, since a file stream source needs a folder.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = spark.read.schema(TABLES[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows when a scan yields fewer partitions than the cluster has cores.

    A table stored as one large row group is read by a single task, which would
    leave the text-heavy work (JSON parsing, regex cleaning) on one core. A
    large table already arrives in many splits and is returned unchanged, so
    no shuffle is added where the scan itself is parallel.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
