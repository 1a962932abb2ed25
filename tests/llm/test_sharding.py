from collections import Counter
from pathlib import Path

from placelex.llm.sharding import HASH_BITS, build_directory, write_shards
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    deduplicate_by_id,
)


def split_oversized_shards(
    sizes: dict[str, int], limit: int, prefix: str = ""
) -> dict[str, int]:
    bucket = {bits: size for bits, size in sizes.items() if bits.startswith(prefix)}
    if len(bucket) <= 1 or sum(bucket.values()) <= limit:
        return {f"b{prefix}": sum(bucket.values())} if bucket else {}
    left_shards, right_shards = (
        split_oversized_shards(bucket, limit, prefix + bit) for bit in "01"
    )
    return left_shards | right_shards


def test_splits_only_oversized_buckets_and_writes_one_file_per_shard(spark, output):
    rows = [
        (n, generate_text(n, 5 + n % 90), "web") for n in range(300)
    ] + make_edge_case_rows()
    sharded_df, directory_df = write_shards(documents(spark, rows), output, limit=6000)
    actual = sharded_df.selectExpr(
        "*", "shiftrightunsigned(xxhash64(doc_id), 1) AS bits"
    ).collect()

    assert {row.doc_id: row[:3] for row in actual} == deduplicate_by_id(rows)
    assert len(actual) == len(deduplicate_by_id(rows)) and {
        row["a.b"] for row in actual
    } == {"own"}
    sizes = {
        f"{row.bits:0{HASH_BITS}b}": len((row.text or "").encode()) for row in actual
    }
    expected = split_oversized_shards(sizes, 6000)
    assert {row.shard: row.shard_bytes for row in directory_df.collect()} == expected
    assert all(f"b{row.bits:0{HASH_BITS}b}".startswith(row.shard) for row in actual)
    docs_per_shard = Counter(row.shard for row in actual)
    assert all(
        size <= 6000 or docs_per_shard[shard] == 1 for shard, size in expected.items()
    )
    assert len(list(Path(output, "shards").rglob("*.parquet"))) == len(expected)


def test_adding_documents_only_splits_existing_shards(spark):
    rows = [(n, generate_text(n, 40), "web") for n in range(260)]
    before, after = (
        {
            row.shard
            for row in build_directory(documents(spark, input_rows), 3500).collect()
        }
        for input_rows in (rows[:230], rows)
    )
    assert before & after and before != after
    assert all(shard.startswith(tuple(before)) for shard in after)


def test_empty_input_produces_no_shards(spark, output):
    sharded_df, directory_df = write_shards(documents(spark, []), output)
    assert sharded_df.collect() == directory_df.collect() == []
