"""Profiling of landed bronze files: schema drift, duplicate deliveries and reject reasons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pestlake.functions.json_values import json_type
from pestlake.functions.measures import rate
from pestlake.functions.times import month_start
from pestlake.operators.validation import (
    is_accepted,
    filter_without_pushdown,
    validate_records,
)
from pestlake.schemas import KEY, RECORD, SYSTEM_KEYS, VERSION
from pestlake.sources.json_batches import is_element, read_elements


def clean_records(files: DataFrame) -> DataFrame:
    """Return the cleaned, valid records with their file metadata. Duplicates are kept."""
    accepted = filter_without_pushdown(
        validate_records(read_elements(files)), is_accepted()
    )
    return accepted.drop("error_type", "failed_fields", "error")


def profile_bronze_keys(files: DataFrame) -> DataFrame:
    """Return counts and first and last landing times per top-level key and JSON type.

    `known` indicates whether the key maps to a silver column.
    """
    return (
        read_elements(files)
        .select(
            "source_file", "landed_at", F.explode("fields").alias("json_key", "value")
        )
        .groupBy("json_key", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("source_file").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn("known", F.col("json_key").isin(*RECORD, *SYSTEM_KEYS.values()))
    )


def find_bronze_duplicates(files: DataFrame) -> DataFrame:
    """Return record versions that landed more than once, with their first file and position.

    `variants` > 1 means the duplicates differ after cleaning, so file order determines which one
    silver keeps.
    """
    payload = F.struct(*[name for name in RECORD if name not in (KEY, VERSION)])
    first_delivery = F.min(F.struct("landed_at", "source_file", "pos"))
    return (
        clean_records(files)
        .groupBy(KEY, VERSION)
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct(payload).alias("variants"),
            first_delivery["source_file"].alias("first_file"),
            first_delivery["pos"].alias("first_pos"),
        )
        .filter("deliveries > 1")
    )


def count_reject_reasons(files: DataFrame) -> DataFrame:
    """Count rejects by landing month and failed field. A reject counts once per failed field."""
    month = month_start(F.col("landed_at")).alias("landed_month")
    validated = validate_records(read_elements(files).filter(is_element()))
    counts = validated.groupBy(
        month, "source_file", "error_type", "failed_fields"
    ).count()
    # Also count every row under the sentinel field '' to get the monthly total in the same pass.
    field = F.explode(F.split(F.concat_ws(",", F.lit(""), "failed_fields"), ","))
    total_rows = F.sum(F.when(F.col("field") == "", F.col("rejects")))
    return (
        counts.withColumn("field", field)
        .groupBy("landed_month", "error_type", "field")
        .agg(
            F.sum("count").alias("rejects"),
            F.count_distinct("source_file").alias("files"),
        )
        .withColumn("all_rows", total_rows.over(Window.partitionBy("landed_month")))
        .withColumn("reject_rate", rate(F.col("rejects"), F.col("all_rows")))
        .filter("field != ''")
        .drop("all_rows")
    )
