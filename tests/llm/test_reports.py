import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from placelex.llm import reports
from placelex.llm.tokenizing import default_tokenizer_file
from tests.compare import (
    assert_matches_sql_definition,
    assert_rows_equal,
    run_query,
    supplied,
)
from tests.llm.texts import documents


@pytest.mark.parametrize(
    "report",
    [
        reports.benchmark_overlap,
        reports.repeated_passages,
        reports.near_duplicate_groups,
    ],
)
def test_report_matches_sql_definition(spark, report):
    assert_matches_sql_definition(
        report(spark, supplied("sf0.01")), report.__name__, supplied("sf0.01")
    )


def test_token_index_matches_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    offset = 0
    expected = []
    for doc_id, text in sorted(
        run_query("SELECT doc_id, text FROM documents", supplied("sf0.001"))
    ):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows_equal(reports.token_index(spark, supplied("sf0.001")), expected)


def test_source_mix_is_within_half_a_document_of_each_target(spark):
    actual = reports.source_mix(spark, supplied("sf0.001")).collect()
    sampled_sizes = Counter()
    for row in actual:
        sampled_sizes[row.source] += row.taken
    longest_per_source = {
        row.source: row for row in sorted(actual, key=lambda row: row.size)
    }.values()
    assert all(
        abs(sampled_sizes[row.source] - row.target) <= row.size / 2
        for row in longest_per_source
    )
    assert sum(row.target for row in longest_per_source) == pytest.approx(
        1.5 * sum(row.size for row in actual)
    )


def test_counts_only_core_pii_types(spark, tmp_path):
    synthetic_text = "10.0.0.1 kim@example.org @kim"
    documents(spark, [(1, synthetic_text, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    core_spans = "email:9:24,ip:0:8"
    expected = (
        1,
        1,
        1,
        0,
        0,
        sha256(core_spans.encode()).hexdigest(),
        f"{core_spans},handle:25:29",
    )
    assert_rows_equal(reports.personal_data_spans(spark, str(tmp_path)), [expected])
    assert_rows_equal(
        reports.shard_placement(spark, str(tmp_path)), [(1, 29, "b", 0, 0, 29, 1)]
    )
