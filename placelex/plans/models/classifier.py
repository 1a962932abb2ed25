"""Text classifier that predicts a listing's city.

With one class per city, a dense coefficient matrix would be too large. The model is a sparse table
instead: each feature (a word or full group name, stored in ``clue``) votes for the cities whose
probability given that feature is well above their prior. Inference is a join and a sum.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions.dates import crawled_before
from placelex.functions.text import city_key, words
from placelex.operators.joins import join_lookup
from placelex.operators.ranking import ranking_order, top_k
from placelex.plans.words import combined_text, deduplicate_with_counts
from placelex.sinks.tables import write_table
from placelex.sources.tables import Tables, repartition_small_scan
from placelex.workspace import materialize, resolve_output_folder

# Minimum normalized gain over the prior, (share - prior) / (1 - prior), for a feature to vote.
# A feature's shares sum to at most 1, so it votes for at most six cities.
MIN_LEAD = 0.15
GROUP_NAME_BOOST = 4
_GROUP_FEATURE_PREFIX = "group: "
# Sentinel feature that matches no listing. It stores the default city for listings with no votes.
_FALLBACK_FEATURE = ""


def _select_texts(listings: DataFrame, key_col: str) -> DataFrame:
    return listings.select(key_col, combined_text(), "group_name")


def _explode_features() -> Column:
    group_feature = F.array_compact(
        F.array(F.concat(F.lit(_GROUP_FEATURE_PREFIX), F.lower("group_name")))
    )
    return F.explode(F.array_union(words("text"), group_feature))


def _get_majority_city(model: DataFrame) -> str | None:
    return (
        model.filter(F.col("clue") == _FALLBACK_FEATURE).agg(F.min("city")).first()[0]
    )


def train_city_model(labelled: DataFrame) -> DataFrame:
    """Train a ``(clue, city, votes)`` model on listings labelled by ``city``."""
    city_counts = materialize(
        labelled.groupBy("city").agg(F.count("*").alias("listings"))
    )
    total_listings = city_counts.agg(F.sum("listings")).first()[0] or 1
    features = deduplicate_with_counts(_select_texts(labelled, "city")).withColumn(
        "clue", _explode_features()
    )
    counts = materialize(
        features.groupBy("clue", "city").agg(F.sum("copies").alias("n"))
    )
    feature_totals = counts.groupBy("clue").agg(F.sum("n").alias("overall"))

    # Smooth by adding 1 to the denominator, so a feature seen once does not get probability 1.
    shares = join_lookup(counts, feature_totals, "clue").withColumn(
        "share", F.expr("n / (overall + 1)")
    )
    prior = F.col("listings") / (total_listings + 1)
    boost = F.when(
        F.col("clue").startswith(_GROUP_FEATURE_PREFIX), GROUP_NAME_BOOST
    ).otherwise(1)
    votes = (
        join_lookup(shares.filter(F.col("share") >= MIN_LEAD), city_counts, "city")
        .withColumn("lead", (F.col("share") - prior) / (1 - prior))
        .filter(F.col("lead") >= MIN_LEAD)
        .select(
            "clue",
            "city",
            (boost * F.col("lead") ** 2 * 1e6).cast("bigint").alias("votes"),
        )
    )
    majority_city = city_counts.orderBy(*ranking_order("listings", "city")).limit(1)
    return votes.union(majority_city.select(F.lit(_FALLBACK_FEATURE), "city", F.lit(1)))


def predict_cities(listings: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``(row_id, predicted_city)``. Integer votes keep predictions deterministic."""
    votes = join_lookup(
        _select_texts(listings, "row_id").withColumn("clue", _explode_features()),
        model,
        "clue",
    )
    vote_totals = votes.groupBy("row_id", "city").agg(F.sum("votes").alias("votes"))
    top_cities = top_k(vote_totals, ["row_id"], ranking_order("votes", "city"), 1)
    predicted = F.coalesce("city", F.lit(_get_majority_city(model))).alias(
        "predicted_city"
    )
    return (
        listings.select("row_id")
        .join(top_cities, "row_id", "left")
        .select("row_id", predicted)
    )


def measure_accuracy(predictions: DataFrame, model: DataFrame) -> DataFrame:
    """Compute the accuracy of the predictions and of the majority-class baseline."""
    majority_city = _get_majority_city(model)
    actual = F.col("actual_city")
    return predictions.filter(actual.isNotNull()).agg(
        F.count("*").alias("held_out"),
        F.avg(actual.eqNullSafe(F.col("predicted_city")).cast("int")).alias("accuracy"),
        F.avg(actual.eqNullSafe(majority_city).cast("int")).alias("baseline"),
    )


def event_city_classifier(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    train_until: str = "2025-03-17",
) -> DataFrame:
    """Predict the city of each listing that is newer than the training data or has no city.

    Writes the ``model``, the ``predictions`` made with the saved model, and their ``accuracy`` on
    the held-out listings.
    """
    output = resolve_output_folder(spark, output)
    listings = Tables(spark, tables_dir).listings().withColumn("city", city_key("city"))
    is_training = F.col("city").isNotNull() & crawled_before(train_until)
    model = write_table(
        train_city_model(listings.filter(is_training)), output, "model", ["clue"]
    )

    unseen = listings.filter(~is_training)
    labels = unseen.selectExpr("row_id", "city AS actual_city")
    predictions = labels.join(
        predict_cities(repartition_small_scan(unseen), model), "row_id", "left"
    )
    predictions = write_table(predictions, output, "predictions")
    write_table(measure_accuracy(predictions, model), output, "accuracy")
    return predictions
