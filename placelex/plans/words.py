"""Word extraction and weighting shared by all rankings.

*Counted* words come from the top phrases of a listing's combined text and are grouped by the raw
city name. *Weighted* words come from each text field separately, take that field's weight and are
grouped by the normalised city. In both cases the listings are scanned once, each distinct text is
scored once per city, and no shuffle is keyed by city alone. Lighter jobs use plain *keywords*,
which need no scoring.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelex.functions.phrases import (
    KEYWORD_PATTERN,
    MIN_KEYWORD_LENGTH,
    StopList,
    distinct_phrases,
    phrase_words,
)
from placelex.functions.rake import score_phrases
from placelex.functions.text import city_key

TOP_PHRASES = 5


@dataclass(frozen=True)
class Field:
    """A text column with its per-word weight and an optional limit on the top phrases used."""

    name: str
    weight: float
    phrase_limit: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.weight <= 1000 or round(self.weight, 3) != self.weight:
            raise ValueError(
                f"{self.name}: a weight is a multiple of 0.001 between 0 and 1000"
            )
        if self.phrase_limit is not None and self.phrase_limit < 1:
            raise ValueError(f"{self.name}: a phrase limit is at least 1")

    @property
    def milliweight(self) -> int:
        """The weight in integer thousandths, so sums and ties are exact in any summation order."""
        return round(self.weight * 1000)


NAME_FIELDS = (Field("event_name", 2.0), Field("group_name", 1.5))
ALL_FIELDS = (*NAME_FIELDS, Field("description", 1.0, TOP_PHRASES))


def drop_missing_cities(listings: DataFrame) -> DataFrame:
    """Drop the listings whose city is null or empty."""
    return listings.filter(F.col("city") != "")


def with_city_key(listings: DataFrame) -> DataFrame:
    """Replace ``city`` with its normalised key and drop listings that have none."""
    return listings.filter(F.col("city").rlike(r"[^0-9\s]")).withColumn(
        "city", city_key("city")
    )


def explode_keywords(
    df: DataFrame, stops: StopList, *text_cols: str, repeats: bool = False
) -> DataFrame:
    """Explode ``text_cols`` to one row per distinct keyword, or per occurrence if ``repeats``."""
    tokens = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *text_cols)), F.lit(KEYWORD_PATTERN), 0
    )
    word = F.explode(tokens if repeats else F.array_distinct(tokens))
    return df.withColumn("word", word).filter(f"NOT {stops.holds('word')}")


def combined_text() -> Column:
    return F.concat_ws(" ", "event_name", "description", "group_name").alias("text")


def unpivot_text_fields(
    listings: DataFrame, fields: Sequence[Field], *id_cols: str
) -> DataFrame:
    """Return one ``(*id_cols, field, text)`` row per non-null text field."""
    texts = listings.unpivot(
        list(id_cols), [field.name for field in fields], "field", "text"
    )
    return texts.filter("text IS NOT NULL")


def deduplicate_with_counts(texts: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's occurrence count in ``copies``.

    Events recur and are crawled repeatedly, and scoring a text costs far more than shuffling it.
    Streaming input is not deduplicated, because a stream may aggregate only once.
    """
    if texts.isStreaming:
        return texts.withColumn("copies", F.lit(1))
    return texts.groupBy(*texts.columns).agg(F.count("*").alias("copies"))


def explode_top_phrase_words(listings: DataFrame, stops: StopList) -> DataFrame:
    """Return ``(city, copies, word)`` per word occurrence in each combined text's top phrases."""
    texts = deduplicate_with_counts(
        drop_missing_cities(listings).select("city", combined_text())
    )
    tokens = phrase_words(score_phrases("text", stops, TOP_PHRASES)["phrase"])
    return texts.select("city", "copies", F.explode(tokens).alias("word"))


def count_city_words(listings: DataFrame, stops: StopList) -> DataFrame:
    """Count top-phrase word occurrences per city, returning ``(city, word, n)``."""
    return (
        explode_top_phrase_words(listings, stops)
        .groupBy("city", "word")
        .agg(F.sum("copies").alias("n"))
    )


def _lookup_by_field(values: Mapping[str, int | None]) -> Column:
    """Look up each row's ``field`` in ``values``."""
    return F.coalesce(
        *(F.when(F.col("field") == name, value) for name, value in values.items())
    )


def field_phrases(stops: StopList, fields: Sequence[Field]) -> Column:
    """Extract phrases from ``text``, applying the phrase limit of the row's ``field``."""
    limits = {field.name: field.phrase_limit for field in fields}
    if not any(limits.values()):
        return distinct_phrases("text", stops)
    return score_phrases("text", stops, _lookup_by_field(limits))["phrase"]


def explode_field_words(
    texts: DataFrame, stops: StopList, fields: Sequence[Field]
) -> DataFrame:
    """Explode rows with ``field`` and ``text`` columns into one row per ``word`` occurrence."""
    passthrough_cols = (name for name in texts.columns if name != "text")
    word = F.explode(phrase_words(field_phrases(stops, fields))).alias("word")
    return texts.select(*passthrough_cols, word).filter(
        F.length("word") >= MIN_KEYWORD_LENGTH
    )


def total_weight(fields: Sequence[Field], copies: str | None = "copies") -> Column:
    """Sum each occurrence's ``field`` weight, multiplied by the ``copies`` column if given."""
    milliweight = _lookup_by_field({field.name: field.milliweight for field in fields})
    return F.sum(milliweight * F.col(copies) if copies else milliweight) / 1000


def compute_word_weights(
    listings: DataFrame, key: str, stops: StopList, fields: Sequence[Field] = ALL_FIELDS
) -> DataFrame:
    """Sum word weights per ``key``, returning ``(key, word, weight)``."""
    occurrences = explode_field_words(
        deduplicate_with_counts(unpivot_text_fields(listings, fields, key)),
        stops,
        fields,
    )
    return occurrences.groupBy(key, "word").agg(total_weight(fields).alias("weight"))


def weigh_city_words(
    listings: DataFrame, stops: StopList, fields: Sequence[Field] = ALL_FIELDS
) -> DataFrame:
    """Sum word weights per normalised city, returning ``(city, word, weight)``."""
    return compute_word_weights(with_city_key(listings), "city", stops, fields)


def compute_subset_and_total_weights(
    listings: DataFrame,
    in_subset: Column,
    stops: StopList,
    fields: Sequence[Field] = ALL_FIELDS,
) -> DataFrame:
    """Return the subset's ``weight`` (may be 0) and the total ``weight_all`` per city and word."""
    texts = (
        unpivot_text_fields(
            with_city_key(listings).withColumn("chosen", in_subset),
            fields,
            "city",
            "chosen",
        )
        .groupBy("city", "field", "text")
        .agg(F.count_if("chosen").alias("chosen"), F.count("*").alias("copies"))
    )
    return (
        explode_field_words(texts, stops, fields)
        .groupBy("city", "word")
        .agg(
            total_weight(fields, "chosen").alias("weight"),
            total_weight(fields).alias("weight_all"),
        )
    )
