"""Crawl date expressions. Timestamps are timezone-naive, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def crawled_before(cutoff_date: str) -> Column:
    return F.col("crawled_at") < F.lit(cutoff_date).cast("timestamp_ntz")


def crawl_day() -> Column:
    return F.col("crawled_at").cast("date")


def crawl_week() -> Column:
    """Return the Monday on or before the crawl date."""
    return F.date_sub(crawl_day(), F.weekday(crawl_day()))
