"""Jobs that run a single operator over a directory of tables and return a per-document report.

Large values are reported as digests so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.llm.corpus import read_table
from placelex.llm.decontamination import find_contamination
from placelex.llm.minhash import ShingleSimilarity, find_near_duplicates
from placelex.llm.mixing import cycling_weights, plan_mix
from placelex.llm.personal_data import find_personal_data
from placelex.llm.sharding import text_bytes, write_shards
from placelex.llm.substrings import remove_repeated_substrings
from placelex.llm.token_files import read_token_files, write_token_files
from placelex.llm.toxicity import THRESHOLD, train_on_labels
from placelex.operators.joins import join_narrow
from placelex.sources.tables import repartition_small_scan
from placelex.workspace import resolve_output_folder

MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def shard_placement(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write shards and report each document's shard, with the shard's depth and size."""
    documents = read_table(spark, tables_dir, "documents")
    sharded, directory = write_shards(
        documents, resolve_output_folder(spark, output_dir)
    )
    assignments = sharded.select("doc_id", text_bytes().alias("n_bytes"), "shard")
    return join_narrow(assignments, directory, "shard").select(
        "doc_id", "n_bytes", *directory.columns
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching items."""
    tables = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report what remains of each document after removing passages seen in an earlier one."""
    normalized_text = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return remove_repeated_substrings(
        read_table(spark, tables_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        _digest(F.trim(normalized_text)).alias("kept_sha256"),
        F.size("repeats").cast("long").alias("n_repeats"),
    )


def token_stream(documents: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files and read back each document's offset, token count and checksum."""
    token_dir = resolve_output_folder(documents.sparkSession, output_dir)
    write_token_files(documents, token_dir)
    tokenized = read_token_files(documents.sparkSession, token_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_index(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each document's position in the packed token stream, as read back from the files."""
    return token_stream(read_table(spark, tables_dir, "documents"), output_dir)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts for the main kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    documents = repartition_small_scan(read_table(spark, tables_dir, "documents"))
    return find_personal_data(documents).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        _digest(format_spans(filter_spans(*COUNTED_PII_KINDS))).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third from training for evaluation."""
    documents, labels = (
        read_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    score = train_on_labels(documents, labels.filter(~is_held_out)).score()
    scored = repartition_small_scan(documents).select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted mix of 1.5x the corpus size."""
    documents = read_table(spark, tables_dir, "documents")
    return plan_mix(documents, cycling_weights(MIX_WEIGHTS), [MIX_BUDGET]).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's near-duplicate group (Jaccard similarity >= 0.8 on 4-word shingles)."""
    documents = read_table(spark, tables_dir, "documents")
    return find_near_duplicates(documents, ShingleSimilarity(shingle_words=4))
