"""Read input tables from a folder, each stored as ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placelex.functions.phrases import StopList
from placelex.sources.schemas import TABLE_SCHEMAS
from placelex.sources.stop_list import build_stop_list


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if its partitions would use at most half of them.

    Scoring phrases costs far more than reading them, so a small input is worth a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def listings(self) -> DataFrame:
        """Read flattened event listings, one row for each time an event was crawled."""
        return self.read("event_listings")

    def pages(self) -> DataFrame:
        """Read decoded listing API responses."""
        return self.read("api_pages")

    def responses(self) -> DataFrame:
        """Read raw listing API responses."""
        return self.read("api_responses")

    def requests(self) -> DataFrame:
        """Read the dashboard request log."""
        return self.read("lookup_requests")

    def cities(self) -> DataFrame:
        """Read the cities to crawl."""
        return self.read("crawl_cities")

    def stop_list(self) -> StopList:
        return build_stop_list(self.read("stop_words"))

    def corpus(self) -> tuple[DataFrame, StopList]:
        """Return the listings and stop list, the inputs to every job over listing text."""
        return self.listings(), self.stop_list()
