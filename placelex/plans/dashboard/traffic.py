"""Burst detection in dashboard request traffic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placelex.plans.dashboard.lookups import ROUTES, keyed_requests
from placelex.sources.tables import Tables

MIN_REQUESTS = 5
BURST_MULTIPLIER = 4
BASELINE_DAYS = 7


def find_bursts(
    requests: DataFrame,
    min_requests: int = MIN_REQUESTS,
    multiplier: float = BURST_MULTIPLIER,
) -> DataFrame:
    """Return ``(day, route, list_key, requests, usual)`` for each traffic burst.

    ``usual`` is the mean of the previous seven days. Days before the log starts are treated as
    missing rather than zero, so they are excluded from the mean and the first day has no bursts.
    Pre-aggregation limits the window to one row per key and day, even for hot keys.
    """
    first_day = requests.agg(F.min(F.col("requested_at").cast("date"))).scalar()
    daily = (
        keyed_requests(requests, *ROUTES)
        .filter("list_key IS NOT NULL")
        .groupBy(F.col("requested_at").cast("date").alias("day"), "route", "list_key")
        .agg(F.count_distinct("request_id").alias("requests"))
    )
    day_window = Window.partitionBy("route", "list_key").orderBy(F.unix_date("day"))
    prev_sum = F.zeroifnull(
        F.sum("requests").over(day_window.rangeBetween(-BASELINE_DAYS, -1))
    )
    threshold = F.greatest(F.lit(min_requests), multiplier * F.col("usual"))
    n_days = F.least(F.datediff("day", first_day), F.lit(BASELINE_DAYS))
    stats = daily.withColumn("before", prev_sum).withColumn(
        "usual", F.try_divide("before", n_days)
    )
    return stats.filter(
        F.col("usual").isNotNull() & (F.col("requests") >= threshold)
    ).drop("before")


def lookup_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find days when requests for a city or word reached four times the prior week's daily mean."""
    return find_bursts(Tables(spark, tables_dir).requests())
