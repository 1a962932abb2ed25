"""Synthetic test documents, including the edge cases that every operator must handle."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use themselves, added to the input to test for collisions.
CONFLICTING_COLUMNS = """address bucket copies count depth document fingerprint hash part prefix score shard
    size slot spans split start stratum words _row _rows a.b""".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, source)`` rows: nulls, blanks, a very long text, duplicate rows and ids."""
    return [
        (-5, None, "web"),
        (-4, "", None),
        (-3, " \t\r\n\x0b\x0c ", "web"),
        (-2, "", "books"),
        (-1, "Straße İ \u212a ΣΑΣ\u00a0x\u2003y \x00 😀 é", None),
        (None, generate_text(900, 30), "web"),
        (2**62, generate_text(901, 60_000), "books"),
        (9001, generate_text(902, 40), "web"),
        (9001, generate_text(902, 40), "web"),
        (9002, "a first version", "web"),
        (9002, "the second version", "books"),
        (9003, "ha " * 3000, "web"),
    ]


def deduplicate_by_id(rows: list[tuple]) -> dict[int, tuple]:
    """Return one row per non-null id, keeping the row whose text sorts last in byte order."""
    sorted_rows = sorted(rows, key=lambda row: (row[1] or "").encode())
    return {row[0]: row for row in sorted_rows if row[0] is not None}


def frame(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    df = frame(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})
