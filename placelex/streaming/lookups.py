"""Answer a stream of dashboard lookup requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions.phrases import StopList
from placelex.operators.ranking import ranking_order, top_k
from placelex.plans.dashboard.lookups import (
    CITIES_OF_WORD,
    WORDS_OF_CITY,
    keyed_requests,
)
from placelex.plans.words import count_city_words, weigh_city_words
from placelex.sinks.tables import write_table
from placelex.sources.tables import Tables
from placelex.streaming.dedupe import deduplicate_stream
from placelex.streaming.replay import read_table_stream
from placelex.streaming.runner import append_to_table
from placelex.workspace import resolve_output_folder

MAX_BROADCAST_BYTES = 64 << 20
ANSWER_REPLICATION_FACTOR = 16
_JOIN_KEYS = ["route", "list_key"]


def store_answers(listings: DataFrame, stops: StopList, output: str) -> DataFrame:
    """Store the top k items of each ranking as one ``(route, list_key, answer, results)`` row."""
    words = weigh_city_words(listings, stops).select(
        F.lit(WORDS_OF_CITY), "city", "word", "weight"
    )
    cities = count_city_words(listings, stops).select(
        F.lit(CITIES_OF_WORD), "word", "city", "n"
    )
    entries = words.union(cities).toDF(*_JOIN_KEYS, "item", "score")
    answers = (
        top_k(entries, _JOIN_KEYS, ranking_order("score", "item"))
        .groupBy(*_JOIN_KEYS)
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(rank, item))).item, '|') AS answer"
            ),
            F.expr("int(count(*)) AS results"),
        )
    )
    return write_table(answers, output, "shown_lists", _JOIN_KEYS)


def _join_answers(
    requests: DataFrame, answers: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Left-join requests to answers, broadcasting the answers if they fit and salting otherwise.

    Stateful streams run without adaptive query execution, so key skew must be handled here.
    """
    row_bytes = "octet_length(list_key) + octet_length(answer) + 80"
    if (
        answers.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        <= max_broadcast_bytes
    ):
        return requests.join(F.broadcast(answers), _JOIN_KEYS, "left")
    replicated = answers.withColumn(
        "copy", F.expr(f"explode(sequence(0, {ANSWER_REPLICATION_FACTOR - 1}))")
    )
    salted = requests.withColumn(
        "copy", F.pmod(F.hash("request_id"), F.lit(ANSWER_REPLICATION_FACTOR))
    )
    return salted.join(replicated, [*_JOIN_KEYS, "copy"], "left")


def answer_lookups(
    requests: DataFrame,
    answers: DataFrame,
    output: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Append one row per new request to ``answer_log``, including requests with no match."""
    keyed = keyed_requests(requests, WORDS_OF_CITY, CITIES_OF_WORD).select(
        "request_id", *_JOIN_KEYS
    )
    joined = _join_answers(
        deduplicate_stream(keyed, "request_id"), answers, max_broadcast_bytes
    )
    log = joined.select("request_id", "route", "answer", "results")
    return append_to_table(
        log.fillna({"answer": "", "results": 0}), output, "answer_log"
    )


def stream_lookup_answers(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Answer each logged ranking lookup once per request, using the precomputed rankings."""
    tables = Tables(spark, tables_dir)
    output = resolve_output_folder(spark, output)
    answers = store_answers(*tables.corpus(), output)
    requests = read_table_stream(
        tables, "lookup_requests", output, "request_id", "route", "term"
    )
    return answer_lookups(requests, answers, output)
