"""Test table writes, commits and checkpoints, including reruns and failures."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from placelex.sinks.commits import CommitTable, merge_latest_by_key, merge_sum_by_key
from placelex.sinks.tables import write_table, write_with_quarantine
from placelex.workspace import materialize, resolve_output_folder
from tests.compare import assert_rows_equal
from tests.rows import frame

COUNTS_SCHEMA = "key string, n bigint"


def test_rerun_overwrites_only_target_table(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    write_table(spark.range(5), str(tmp_path), "numbers")
    assert write_table(spark.range(2), str(tmp_path), "numbers").count() == 2
    assert (tmp_path / "notes.txt").exists()


def test_rerun_with_valid_rows_clears_quarantine(spark, output, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for num_rows, expected in [(5, (3, 2)), (2, (2, 0))]:
        valid_df, quarantined_df = write_with_quarantine(
            spark.range(num_rows), F.col("id") > 2, output, "numbers"
        )
        assert (valid_df.count(), quarantined_df.count()) == expected


def test_commit_is_idempotent_per_label(spark, output):
    table = CommitTable(spark, output, COUNTS_SCHEMA, merge_sum_by_key(["key"], ["n"]))
    assert table.read().count() == 0
    changes_df = spark.createDataFrame([("a", 2)], COUNTS_SCHEMA)
    assert [table.commit(changes_df, label) for label in (1, 1, 2)] == [
        True,
        False,
        True,
    ]
    assert_rows_equal(table.read(), [("a", 4)])


def test_read_skips_commits_superseded_by_snapshot(spark, output):
    table = CommitTable(
        spark, output, COUNTS_SCHEMA, merge_sum_by_key(["key"], ["n"]), snapshot_every=2
    )
    for change in [("a", 1), ("b", 1), ("a", -1), ("b", 5)]:
        table.commit(spark.createDataFrame([change], COUNTS_SCHEMA))
    assert_rows_equal(table.read(), [("b", 6)])
    assert len(table.superseded()) == 2
    assert not any(
        old_path in path
        for old_path in table.superseded()
        for path in table.read().inputFiles()
    )


def test_small_commits_do_not_rewrite_large_table(spark, output):
    table = CommitTable(
        spark, output, COUNTS_SCHEMA, merge_latest_by_key("key"), snapshot_every=2
    )
    table.commit(spark.range(20_000).selectExpr("string(id) AS key", "id AS n"))
    for n in range(3):
        table.commit(spark.sql(f"SELECT 'a' AS key, {n}L AS n"))
    assert table.superseded() == [] and table.read().count() == 20_001


def test_failed_commit_leaves_table_unchanged(spark, output):
    table = CommitTable(spark, output, COUNTS_SCHEMA, merge_latest_by_key("key"))
    table.commit(spark.createDataFrame([("a", 1), ("b", 1)], COUNTS_SCHEMA), "first")
    failing_df = spark.range(8).selectExpr(
        "'a' AS key", "if(id = 7, raise_error('stop'), id) AS n"
    )
    with pytest.raises(PySparkException):
        table.commit(failing_df, "second")
    assert_rows_equal(table.read(), [("a", 1), ("b", 1)])
    assert table.commit(spark.createDataFrame([("a", 9)], COUNTS_SCHEMA), "second")
    assert_rows_equal(table.read(), [("a", 9), ("b", 1)])


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert resolve_output_folder(spark).startswith(checkpoint_dir)
