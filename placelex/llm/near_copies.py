"""Near-duplicate grouping, for statistics that should count a heavily duplicated text only once.

The groups are never used to drop texts, so matching relies on MinHash signatures alone and the
texts themselves are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelex.llm.arrays import combine_hashes, to_list_array, splitmix64, slice_batches
from placelex.llm.minhash import ShingleSimilarity
from placelex.operators.components import connected_components
from placelex.operators.joins import join_lookup, join_narrow
from placelex.workspace import materialize_as_table

NEAR_DUPLICATE_SIMILARITY = ShingleSimilarity(
    shingle_words=3, threshold=0.6, bands=16, rows=4
)
# Quantize weights to multiples of a power of two so floating-point sums are order-independent.
_WEIGHT_QUANTIZATION_STEPS = 1 << 24


def _compute_signatures(texts: DataFrame) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_counts, signatures = NEAR_DUPLICATE_SIMILARITY.sign(batch["text"])
            coordinates = splitmix64(
                signatures + (np.arange(signatures.shape[1], dtype=np.uint64) << 32)
            )
            buckets = combine_hashes(
                coordinates.reshape(-1, NEAR_DUPLICATE_SIMILARITY.rows).T
            ).view(np.int64)
            row_offsets = np.arange(len(signatures) + 1)
            columns = {
                "hash": batch["hash"],
                "sketch": to_list_array(
                    coordinates.astype(np.int8).ravel(),
                    row_offsets * signatures.shape[1],
                ),
                "buckets": to_list_array(
                    buckets, row_offsets * NEAR_DUPLICATE_SIMILARITY.bands
                ),
            }
            yield pa.record_batch(columns).filter(shingle_counts > 0)

    return texts.mapInArrow(
        compute_batch_signatures, "hash long, sketch array<byte>, buckets array<long>"
    )


def group_near_duplicates(texts: DataFrame) -> DataFrame:
    """Return ``(hash, family)`` for the ``(text, hash)`` rows that have a near duplicate.

    Each text is compared only with the lowest-hash text in each of its LSH buckets, which takes
    linear time.
    """
    signatures = materialize_as_table(_compute_signatures(texts))
    bucketed = signatures.selectExpr("hash AS a", "explode(buckets) AS bucket")
    representatives = bucketed.groupBy("bucket").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    pairs = join_lookup(bucketed, representatives.filter("b != last"), "bucket").filter(
        "a != b"
    )
    pairs = materialize_as_table(pairs.select("a", "b").distinct())
    sketches = signatures.select("hash", "sketch").dropDuplicates(["hash"])
    for side in ("a", "b"):
        pairs = join_lookup(pairs, sketches.toDF(side, f"of_{side}"), side)
    match_count = F.expr(
        "size(filter(zip_with(of_a, of_b, (x, y) -> x = y), same -> same))"
    )
    edges = pairs.filter(
        match_count >= NEAR_DUPLICATE_SIMILARITY.threshold * F.size("of_a")
    ).select("a", "b")
    edges = materialize_as_table(edges)
    nodes = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    groups = connected_components(nodes, edges)
    return materialize_as_table(
        groups.selectExpr("node AS hash", "component AS family")
    )


def compute_duplicate_weights(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``(hash, share)``, splitting a weight of 1 among each group's members in ``texts``."""
    members = groups.join(texts.select("hash").distinct(), "hash")
    weight = (
        F.ceil(_WEIGHT_QUANTIZATION_STEPS / F.count("*")) / _WEIGHT_QUANTIZATION_STEPS
    ).alias("share")
    weights = join_lookup(members, members.groupBy("family").agg(weight), "family")
    return materialize_as_table(weights.select("hash", "share"))


def with_duplicate_weights(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Join the ``share`` weight on ``hash``, defaulting to 1 for texts with no near duplicates."""
    return join_narrow(df, weights, "hash", "left").fillna(1.0, ["share"])
