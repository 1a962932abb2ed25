"""Load the stop word list."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions.phrases import StopList
from placelex.functions.text import words
from placelex.sources.schemas import TABLE_SCHEMAS


def build_stop_list(lines: DataFrame) -> StopList:
    """Build a stop list by tokenising ``word`` like any text, so "Don't" yields "don" and "t"."""
    tokens = lines.coalesce(1).select(F.explode(words("word")).alias("word"))
    return StopList(frozenset(tokens.agg(F.collect_set("word")).first()[0]))


def read_stop_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read stop word lines from a text file, or from Parquet if ``path`` ends in ``.parquet``."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(TABLE_SCHEMAS["stop_words"]).parquet(path)
    return spark.read.text(path).toDF("word")


def read_stop_list(spark: SparkSession, path: str | None) -> StopList:
    """Load the stop list from ``path``, or Spark's default English stop words if it is None."""
    if path is not None:
        return build_stop_list(read_stop_lines(spark, path))
    default_words = StopWordsRemover.loadDefaultStopWords("english")
    return build_stop_list(
        spark.createDataFrame(zip(default_words), TABLE_SCHEMAS["stop_words"])
    )
