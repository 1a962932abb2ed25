"""Helpers for building small input tables. Columns that a test omits default to null."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placelex.sources.schemas import EVENT_COLUMNS, TABLE_SCHEMAS

STOP_WORDS = ("a", "and", "for", "of", "the")
CSV_HEADER = ",".join(EVENT_COLUMNS)


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after Monday, 3 March 2025."""
    return datetime(2025, 3, 3) + timedelta(days=offset)


def make_listing(
    row_id: int, city: str | None = None, event_name: str | None = None, **overrides
) -> dict:
    return (
        dict(row_id=row_id, city=city, event_name=event_name, crawled_at=day(0))
        | overrides
    )


def event(event_id: str, name: str = "Chess", city: str = "Alba", **overrides) -> dict:
    return dict(id=event_id, name=name, venue={"city": city}) | overrides


def _make_fetch_metadata(page_offset: int) -> dict:
    return dict(
        crawl_id=1, city="Alba", state="NC", page_offset=page_offset, fetched_at=day(0)
    )


def page(page_id: int, page_offset: int, *events: dict, **overrides) -> dict:
    content = dict(page_id=page_id, meta={"count": len(events)}, results=list(events))
    return _make_fetch_metadata(page_offset) | content | overrides


def make_response(
    response_id: int, page_offset: int, *events: dict, **overrides
) -> dict:
    body = json.dumps({"meta": {"count": len(events)}, "results": events})
    return (
        _make_fetch_metadata(page_offset)
        | dict(response_id=response_id, body=body)
        | overrides
    )


def make_request(
    request_id: int, route: str, term: str | None, day_offset: float = 0
) -> dict:
    return dict(
        request_id=request_id, requested_at=day(day_offset), route=route, term=term
    )


def make_csv_record(**fields: object) -> str:
    """Build one CSV export line. Fields are written verbatim, so callers must add any quoting."""
    return ",".join(str(fields.get(name, "")) for name in EVENT_COLUMNS)


def make_csv_file(file_id: int, text: str) -> dict:
    return dict(
        file_id=file_id, file_name=f"{file_id}.csv", landed_at=day(0), csv_text=text
    )


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def listings(spark: SparkSession, *rows: dict) -> DataFrame:
    return frame(spark, "event_listings", list(rows))


def append_rows(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    path = Path(data_dir, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are empty, except for ``stop_words``."""
    tables.setdefault("stop_words", [{"word": word} for word in STOP_WORDS])
    for name in TABLE_SCHEMAS:
        append_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)
