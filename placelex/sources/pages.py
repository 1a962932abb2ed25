"""Extract events from decoded listing API pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_page_events(pages: DataFrame, *page_cols: str, **fields: str) -> DataFrame:
    """Return one ``(*page_cols, pos, *fields)`` row per event, e.g. with ``city="venue.city"``.

    Fields are projected before the explode so the scan can prune unused nested columns.
    """
    field_cols = (F.col(f"results.{path}").alias(name) for name, path in fields.items())
    events = pages.select(*page_cols, *field_cols).select(
        *page_cols, F.posexplode(F.arrays_zip(*fields))
    )
    return events.select(*page_cols, "pos", "col.*")


def classify_pages(pages: DataFrame) -> DataFrame:
    """Flag error-free pages as ``good`` if they report events or ``is_end`` if they report none."""
    return pages.selectExpr(
        "*",
        "coalesce(problem IS NULL AND meta.count > 0, false) AS good",
        "coalesce(problem IS NULL AND meta.count = 0, false) AS is_end",
    )
