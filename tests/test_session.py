"""Test that the caller's Spark session controls configuration and the shared folder."""

from types import SimpleNamespace

import pytest

from placelex.session import SHUFFLE_PARTITIONS, default_settings
from placelex.workspace import get_shared_folder


def test_defaults_preserve_explicit_settings_and_are_unset_on_exit(spark):
    unset_key = "spark.sql.files.minPartitionNum"
    with default_settings(spark, {SHUFFLE_PARTITIONS: 99, unset_key: 3}):
        assert (spark.conf.get(SHUFFLE_PARTITIONS), spark.conf.get(unset_key)) == (
            "8",
            "3",
        )
    assert (spark.conf.get(SHUFFLE_PARTITIONS), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
