"""Helpers for reading corpus tables, sanitizing text and deduplicating documents by ID."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.operators.copies import deduplicate_by_key


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose output references documents by ID.

    Rows with a null ID are dropped. Rows sharing an ID are treated as versions of one document:
    the row whose text sorts last is kept, with ties broken by the other columns.
    """
    sort_key = F.struct("text", F.to_json(F.struct("*")))
    return deduplicate_by_key(
        documents.filter("doc_id IS NOT NULL"), "doc_id", sort_key
    )


def get_document_texts(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` rows deduplicated by ``doc_id``, with no nulls in either column."""
    deduplicated = deduplicate_by_doc_id(documents.select("doc_id", "text"))
    return deduplicated.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
