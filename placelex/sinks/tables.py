"""Writers for result tables. Reruns overwrite earlier output; nothing is appended.

Each writer writes to one named subfolder of the output folder and leaves the rest untouched.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelex.sources.csv_files import DIALECT


def write_table(
    df: DataFrame, output: str, name: str, sort_cols: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and return the stored table.

    Files are sorted by ``sort_cols`` so lookups can skip most data using min/max statistics.
    """
    path = f"{output}/{name}"
    (df.sortWithinPartitions(*sort_cols) if sort_cols else df).write.mode(
        "overwrite"
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, output: str, name: str, header: bool) -> str:
    """Write ``df`` as CSV, escaping quotes by doubling them, and return the path."""
    path = f"{output}/{name}"
    df.write.mode("overwrite").options(**DIALECT, header=header).csv(path)
    return path


def with_validation_status(df: DataFrame, is_invalid: Column) -> DataFrame:
    return df.withColumn(
        "verdict", F.when(is_invalid, "quarantined").otherwise("accepted")
    )


def write_with_quarantine(
    df: DataFrame, is_invalid: Column, output: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid and invalid rows in one pass and return both tables.

    Rows are partitioned into ``verdict=accepted`` and ``verdict=quarantined``.
    """
    path = f"{output}/{name}"
    flagged = with_validation_status(df, is_invalid)
    flagged.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", "verdict"
    )
    stored = df.sparkSession.read.schema(flagged.schema).parquet(path)
    return (
        stored.filter("verdict = 'accepted'").drop("verdict"),
        stored.filter("verdict = 'quarantined'").drop("verdict"),
    )
