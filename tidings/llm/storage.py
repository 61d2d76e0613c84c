"""Tables that the training-data jobs read and those that they keep between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.session import new_run_dir


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """All rows of ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


#: Whether Spark deletes a query's shuffle files when it ends, not when the driver happens to collect its garbage.
TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def kept(df: DataFrame, purpose: str, tidy: bool = False) -> DataFrame:
    """The same rows, written once to the shared folder and read from there.

    Later steps then read files that every executor sees instead of computing
    the rows again, also after an executor is lost. With ``tidy``, the shuffle
    files that this took are deleted at once.
    """
    path, conf = new_run_dir(df.sparkSession, purpose), df.sparkSession.conf
    before = conf.get(TIDY, "false")
    conf.set(TIDY, str(tidy or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        conf.set(TIDY, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
