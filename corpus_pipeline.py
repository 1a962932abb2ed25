"""Pipeline that turns raw documents into a packed token stream for training.

Every stage takes the Spark session, the output of the previous stage, and the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. To run all stages:

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from placelex.llm.corpus import read_table
from placelex.llm.decontamination import drop_contaminated
from placelex.llm.minhash import drop_near_duplicates
from placelex.llm.mixing import cycling_weights, mix
from placelex.llm.reports import MIX_BUDGET, MIX_WEIGHTS, token_stream
from placelex.llm.toxicity import drop_toxic, train_on_labels
from placelex.session import build_session
from placelex.sources.tables import repartition_small_scan
from placelex.workspace import materialize_as_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on confirmed examples in ``docs``.

    Null texts, empty texts and duplicate rows are kept. With no confirmed examples, all rows are kept.
    """
    return drop_toxic(
        repartition_small_scan(docs),
        train_on_labels(docs, read_table(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster linked by 80% Jaccard similarity on five-word shingles.

    Null and blank texts are all kept. Rows are deduplicated by id, and null ids are dropped.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item.

    Null and empty texts are kept. Rows are deduplicated by id, and null ids are dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that the sources reach their target weights.

    Null and empty texts have zero weight, and a null source is treated as its own source. Rows with
    the same id count as one document, and null ids are dropped.
    """
    return mix(docs, cycling_weights(MIX_WEIGHTS), MIX_BUDGET)


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to the token files and return their index.

    A null or empty text produces only the end token id, and rows with a null id come last.
    """
    return token_stream(docs, output)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_output", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory.

    Token files are written to ``output``, which defaults to the shared directory. All stages but
    the last preserve their input columns, and empty input produces empty output.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return materialize_as_table(final_stage(spark, docs, sf_dir, output))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    print(f"{run(build_session(), *sys.argv[1:]).count()} documents packed")
