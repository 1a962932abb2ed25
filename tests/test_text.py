"""Test text helper functions."""

import pytest
from placelex.functions.text import (
    fingerprint,
    words,
)


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
    ]
    digests_df = spark.createDataFrame(pairs, "x string, y string").select(
        fingerprint("x", "y")
    )
    assert digests_df.distinct().count() == len(set(pairs))
