"""The toxic words here are synthetic test data."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from placelex.workspace import materialize_as_table
from tests.llm.texts import (
    documents,
    frame,
    make_edge_case_rows,
    generate_text,
    deduplicate_by_id,
)


@pytest.fixture
def tables(spark, tmp_path):
    def write_inputs(
        doc_rows: list[tuple], label_rows: list[tuple], benchmark_rows: list[tuple]
    ) -> str:
        input_dfs = {
            "documents": documents(spark, doc_rows),
            "labels": frame(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32()),
            "benchmark": frame(
                spark, benchmark_rows, item_id=pa.int64(), text=pa.string()
            ),
        }
        for name, df in input_dfs.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_inputs


def test_each_stage_removes_only_the_expected_documents(spark, tables):
    toxic_ids = set(range(0, 200, 5))
    rows = [
        (n, generate_text(n, 80) + " grumble snarl" * (n in toxic_ids), f"s{n % 4}")
        for n in range(200)
    ]
    rows += [
        (301, generate_text(1, 80), "s0"),
        (302, generate_text(2, 79), "s1"),
        *make_edge_case_rows(),
    ]
    input_dir = tables(
        rows,
        [(n, int(n in toxic_ids)) for n in range(100)],
        [(1, generate_text(3, 12))],
    )

    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    columns = docs_df.columns
    id_counts = [Counter(row[0] for row in rows)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize_as_table(stage(spark, docs_df, input_dir))
        id_counts.append(
            Counter(doc_id for (doc_id,) in docs_df.select("doc_id").collect())
        )

    raw, non_toxic, deduplicated, decontaminated, mixed, packed = id_counts
    assert raw - non_toxic == Counter(toxic_ids)
    assert deduplicated == Counter(
        set(deduplicate_by_id(rows)) - toxic_ids - {301, 302}
    )
    assert deduplicated - decontaminated == {3: 1}
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) == 2
    assert packed == mixed


def test_empty_tables_produce_empty_token_stream(spark, tables):
    assert corpus_pipeline.run(spark, tables([], [], [])).collect() == []
