"""Size-bounded sharding using extendible hashing (Fagin et al., 1979).

A shard contains the documents whose ID hashes share a bit prefix. Only buckets over the byte limit
are split on the next bit, so as the corpus grows, every shard that still fits keeps its name and
its documents. The shard directory is computed from IDs and sizes; texts are shuffled once, on write.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelex.llm.corpus import deduplicate_by_doc_id
from placelex.operators.joins import join_lookup, join_narrow
from placelex.workspace import materialize_as_table

SHARD_BYTES = 16 << 20
HASH_BITS = 63
BITS_PER_PASS = 4
_DOC_ID_HASH_SQL = "shiftrightunsigned(xxhash64(CAST(doc_id AS long)), 1)"


def text_bytes() -> Column:
    """Return the size counted against the shard limit: the UTF-8 bytes of ``text``, or 0 if null."""
    return F.zeroifnull(F.octet_length("text")).cast("long")


def _hash_prefix(depth: int | str) -> Column:
    return F.expr(f"shiftright(address, {HASH_BITS} - {depth})")


def _split_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, limit: int
) -> DataFrame:
    """Return the buckets created by splits in the depth range, flagging those that split again."""
    totals = [F.sum(name).alias(name) for name in ("shard_bytes", "shard_documents")]
    deepest_buckets = sizes.groupBy(_hash_prefix(max_depth).alias("finest")).agg(
        *totals
    )
    levels = deepest_buckets.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    buckets = levels.groupBy(
        "depth", F.expr(f"shiftright(finest, {max_depth} - depth) AS prefix")
    )
    sibling_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_needs_split = (F.sum("shard_bytes").over(sibling_window) > limit) & (
        F.sum("shard_documents").over(sibling_window) > 1
    )
    needs_split = F.expr(
        f"shard_bytes > {limit} AND shard_documents > 1 AND depth < {HASH_BITS}"
    )
    flags = {
        "arises": parent_needs_split | (F.col("depth") == 0),
        "splits": needs_split,
    }
    return buckets.agg(*totals).withColumns(flags).filter("arises").drop("arises")


def build_directory(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Return ``(shard, depth, prefix, shard_bytes, shard_documents)``. Document IDs must be unique.

    A shard's name is ``b`` followed by its ``depth``-bit ``prefix``. Empty buckets are omitted.
    Each pass resolves several levels, and later passes read only the rows in oversized buckets.
    """
    sizes = materialize_as_table(
        documents.select(
            F.expr(_DOC_ID_HASH_SQL).alias("address"), text_bytes().alias("shard_bytes")
        )
    ).withColumn("shard_documents", F.lit(1))
    total_bytes = sizes.agg(F.sum("shard_bytes")).first()[0] or 0
    min_depth = 0
    max_depth = (total_bytes // limit).bit_length() + 1
    leaf_buckets = []
    while True:
        buckets = materialize_as_table(
            _split_buckets(sizes, min_depth, max_depth, limit)
        )
        leaf_buckets.append(buckets.filter("NOT splits").drop("splits"))
        oversized = buckets.filter(f"splits AND depth = {max_depth}").select("prefix")
        if oversized.isEmpty():
            break
        pending_rows = join_lookup(
            sizes.withColumn("prefix", _hash_prefix(max_depth)),
            oversized,
            "prefix",
            "semi",
        )
        sizes = materialize_as_table(pending_rows.drop("prefix"))
        min_depth = max_depth + 1
        max_depth = min(max_depth + BITS_PER_PASS, HASH_BITS)
    shard_name_sql = "concat('b', lpad(bin(prefix), depth, '0')) AS shard"
    return reduce(DataFrame.unionByName, leaf_buckets).selectExpr(shard_name_sql, "*")


def assign_shards(documents: DataFrame, directory: DataFrame) -> DataFrame:
    """Add or replace the ``shard`` column on the documents that ``directory`` was built from.

    The join key is a hash prefix with enough bits to number the shards. A shallower shard spans
    several slots, and the few deeper shards that share a slot are distinguished by their full prefix.
    """
    slot_bits = directory.count().bit_length()
    slots_sql = (
        f"explode(CASE WHEN depth > {slot_bits} THEN array(shiftright(prefix, depth - {slot_bits})) "
        f"ELSE sequence(prefix << ({slot_bits} - depth), ((prefix + 1) << ({slot_bits} - depth)) - 1) END)"
    )
    index = directory.selectExpr(f"{slots_sql} AS slot", "shard", "depth", "prefix")
    rows = documents.drop("shard").selectExpr(
        "struct(*) AS document", f"{_DOC_ID_HASH_SQL} AS address"
    )
    candidates = join_narrow(
        rows.withColumn("slot", _hash_prefix(slot_bits)), index, "slot"
    )
    return candidates.filter(_hash_prefix("depth") == F.col("prefix")).select(
        "document.*", "shard"
    )


def write_shards(
    documents: DataFrame, output_dir: str, limit: int = SHARD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Write ``shards`` (one file per shard) and ``directory`` to ``output_dir`` and read both back.

    Each shard contains at most ``limit`` bytes of text, except that a document over the limit gets
    its own shard. Null and empty texts count as 0 bytes. Null and duplicate IDs are handled by
    ``deduplicate_by_doc_id``. All columns are preserved, except that an existing ``shard`` column is
    replaced. Empty input produces no shards.
    """
    spark = documents.sparkSession
    documents = deduplicate_by_doc_id(documents)
    build_directory(documents, limit).write.parquet(f"{output_dir}/directory")
    directory = spark.read.parquet(f"{output_dir}/directory")
    sharded = assign_shards(documents, directory)
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", "doc_id")
    ordered.write.partitionBy("shard").parquet(f"{output_dir}/shards")
    return spark.read.schema(sharded.schema).parquet(f"{output_dir}/shards"), directory
