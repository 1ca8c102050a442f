"""Tables written between steps of one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekpulse.workspace import new_work_dir


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame below the session's checkpoint folder and read it back.

    This cuts the lineage: an executor lost later costs only the tasks that read
    the files, and the optimizer plans what follows from measured sizes.
    """
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
