"""Per-user status flags as CSV files with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_status_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write the flags as CSV with a header; NULLs become empty fields.

    Spark's CSV writer trims values by default; both trims are switched off so
    that values keep their surrounding spaces.
    """
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_status_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read flags CSV back with the header and types inferred from the values.

    Single-quoted values stay text, quotes included, so ``event`` and ``time``
    come back as strings and ``app_loaded_status`` as an integer. Inference
    costs one extra pass over the files.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
