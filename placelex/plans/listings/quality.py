"""Data quality checks for listings that would distort the rankings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placelex.functions.geo import is_valid_coordinate
from placelex.functions.text import fingerprint, is_blank, needs_cleaning, remove_digits
from placelex.operators.ordering import OrderedRows
from placelex.sinks.tables import write_table, write_with_quarantine
from placelex.sources.schemas import EVENT_COLUMNS
from placelex.sources.tables import Tables
from placelex.workspace import resolve_output_folder


def _build_validation_rules() -> dict[str, Column]:
    """Map each rule name to a condition that is true when a row violates it."""
    combined_text = F.concat_ws(" ", "event_name", "description", "group_name")
    has_position = F.coalesce("longitude", "lattitude").isNotNull()
    return {
        "no_id": is_blank("event_id"),
        "no_name": is_blank("event_name"),
        "no_city": is_blank(remove_digits("city")),
        "bad_position": has_position & ~is_valid_coordinate("longitude", "lattitude"),
        "not_cleaned": needs_cleaning(combined_text),
        "repeat": F.col("is_original").isNull(),
    }


def with_rule_violations(listings: DataFrame) -> DataFrame:
    """Add a ``rules`` column listing the validation rules that each row violates."""
    first_occurrences = (
        listings.groupBy(fingerprint(*EVENT_COLUMNS))
        .agg(F.min("row_id").alias("row_id"))
        .selectExpr("row_id", "true AS is_original")
    )
    violations = F.array(
        *(
            F.when(condition, name)
            for name, condition in _build_validation_rules().items()
        )
    )
    joined = listings.join(first_occurrences, "row_id", "left")
    return joined.select(*listings.columns, F.array_compact(violations).alias("rules"))


def validate_listings(listings: DataFrame, output: str) -> DataFrame:
    """Write valid rows, quarantined rows and per-rule counts; return ``(row_id, rule)``."""
    validated = with_rule_violations(listings)
    _, quarantined = write_with_quarantine(
        validated, F.size("rules") > 0, output, "listings"
    )
    violations = quarantined.selectExpr("row_id", "explode(rules) AS rule")
    write_table(
        violations.groupBy("rule").agg(F.count("*").alias("rows")),
        output,
        "rule_counts",
    )
    return violations


def find_carried_forward_values(listings: DataFrame) -> DataFrame:
    """Find rows that repeat the previous row's venue or description under a different group."""
    digest = F.when(~is_blank("description"), fingerprint("description"))
    projected = listings.select(
        "row_id",
        "group_id",
        F.col("venue_id").alias("venue"),
        digest.alias("description"),
    )
    fields = ("venue", "description")
    is_suspect = {
        field: f"coalesce(group_id != previous.group_id AND {field} = previous.{field}, false)"
        for field in fields
    }
    source_ids = {
        f"{c}_origin": F.expr(f"if({is_suspect[c]}, NULL, row_id)") for c in fields
    }
    ordered = OrderedRows.of(projected, [], ["row_id"])
    with_sources = (
        ordered.with_previous("group_id", *fields).with_max_before(**source_ids).rows
    )
    stack_args = ", ".join(
        f"'{field}', {is_suspect[field]}, {field}_origin" for field in fields
    )
    return (
        with_sources.selectExpr(
            "row_id", f"stack(2, {stack_args}) AS (field, suspect, source_row_id)"
        )
        .filter("suspect")
        .drop("suspect")
    )


def event_table_validation(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Check each listing for missing values, invalid coordinates, uncleaned text and duplicates."""
    return validate_listings(
        Tables(spark, tables_dir).listings(), resolve_output_folder(spark, output)
    )


def carried_forward_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find venues and descriptions an old export may have forward-filled, and their source rows."""
    return find_carried_forward_values(Tables(spark, tables_dir).listings())
