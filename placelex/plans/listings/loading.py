"""Load exported event CSV files into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.sinks.landing import land_texts, landed_file_id
from placelex.sinks.tables import write_with_quarantine
from placelex.sources.csv_files import most_fields_of, read_event_records, read_exports
from placelex.sources.schemas import EVENT_COLUMNS
from placelex.sources.tables import Tables
from placelex.workspace import resolve_output_folder


def _write_records(records: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    # Exports are small, so rebalance after parsing to avoid writing many small files.
    records = records.withColumn("file_id", landed_file_id("file")).hint("rebalance")
    valid, quarantined = write_with_quarantine(
        records, F.col("reason").isNotNull(), output, "events"
    )
    return valid.select("file_id", *EVENT_COLUMNS), quarantined.select(
        "file_id", "file", "reason", "record"
    )


def load_event_csv(
    spark: SparkSession, folder: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Ingest all files in ``folder`` and return the valid and quarantined records."""
    return _write_records(read_exports(spark, folder), output)


def event_csv_load(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Load pending CSV exports, returning valid typed records and quarantining malformed ones."""
    output = resolve_output_folder(spark, output)
    # Use a fresh landing directory so that each run loads exactly the currently pending exports.
    exports = Tables(spark, tables_dir).read("event_csv_files")
    landing_dir = resolve_output_folder(spark)
    land_texts(exports, landing_dir)
    max_fields = most_fields_of(exports, "csv_text")
    records = read_event_records(
        spark.read, landing_dir, crlf=False, most_fields=max_fields
    )
    valid, _ = _write_records(records, output)
    return valid
