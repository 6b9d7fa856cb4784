"""Validate bronze records against the 13-field schema and clean the valid ones."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestlake.functions.cleaning import (
    clean_coordinate,
    sentinel_to_null,
    parse_timestamp,
    strip,
)
from pestlake.functions.json_values import (
    is_present,
    json_integer,
    json_string,
    json_type,
)
from pestlake.functions.measures import rate
from pestlake.schemas import KEY, RECORD, SYSTEM_KEYS
from pestlake.sources.json_batches import UNREADABLE_POS, is_element

# Error types for a record that violates the schema, and for a valid record containing U+0000,
# which text columns in downstream SQL databases cannot store.
VALIDATION_ERROR = "ValidationError"
DB_ERROR = "DBError"

# Reported as the failed field when there is no JSON object to validate.
WHOLE_RECORD = "record"

TEXT_FIELDS = sorted(name for name, dtype in RECORD.items() if dtype == "string")
TIME_FIELDS = [name for name, dtype in RECORD.items() if dtype == "timestamp_ntz"]


def _raw_column_name(name: str) -> str:
    return f"_given_{name}"


@cache
def _projection() -> dict[str, Column]:
    """Extract each field's raw JSON value. A system key overrides the plain name even if null."""
    fields = F.col("fields")
    raw_values = {name: fields[name] for name in RECORD}
    raw_values |= {
        name: F.coalesce(fields[key], fields[name]) for name, key in SYSTEM_KEYS.items()
    }
    return {_raw_column_name(name): value for name, value in raw_values.items()}


@cache
def _clean_field(name: str) -> Column:
    raw_value = F.col(_raw_column_name(name))
    if name in TIME_FIELDS:
        return parse_timestamp(raw_value)
    if name not in TEXT_FIELDS:
        return clean_coordinate(raw_value)
    text = strip(json_string(raw_value))
    return sentinel_to_null(text) if name == "zip_code" else text


@cache
def _is_invalid(name: str) -> Column:
    raw_value = F.col(_raw_column_name(name))
    cleaned_is_null = F.col(name).isNull()
    if name == KEY:
        return cleaned_is_null
    is_malformed = cleaned_is_null & is_present(raw_value)
    if name == "zip_code":
        # Cleaning also nulls the sentinel ZIP code (string or numeric), which is not an error.
        return (
            is_malformed
            & json_string(raw_value).isNull()
            & ~json_integer(raw_value).eqNullSafe(0)
        )
    # The two system timestamps are nullable, but their keys are required.
    return is_malformed | raw_value.isNull() if name in SYSTEM_KEYS else is_malformed


def _invalid_reason(name: str) -> Column:
    """Return the reason the field fails schema validation, or null if it is valid."""
    raw_value = F.col(_raw_column_name(name))
    reason = F.lit("not_a_string")
    if name in TIME_FIELDS:
        has_supported_type = json_type(raw_value).isin("string", "number")
        reason = F.when(has_supported_type, "bad_timestamp").otherwise(
            "not_a_timestamp"
        )
    return F.when(
        _is_invalid(name), F.when(raw_value.isNull(), "missing").otherwise(reason)
    )


def _format_error_message(reasons: dict[str, Column]) -> Column:
    field_errors = [
        F.concat(F.lit(f"{name}: "), reasons[name]) for name in sorted(reasons)
    ]
    return F.concat_ws(", ", *field_errors)


@cache
def _build_error_messages() -> dict[str, Column]:
    """Build a message column per error type, empty for rows with no error of that type."""
    record_reason = F.when(F.col("pos") == UNREADABLE_POS, "unreadable_file").otherwise(
        "not_an_object"
    )
    field_errors = _format_error_message(
        {name: _invalid_reason(name) for name in (*TEXT_FIELDS, *TIME_FIELDS)}
    )
    schema_error = F.when(F.col("fields").isNotNull(), field_errors)
    nul_reasons = {
        name: F.when(F.col(name).contains("\0"), "nul_character")
        for name in TEXT_FIELDS
    }
    return {
        "_invalid": schema_error.when(
            is_element(), _format_error_message({WHOLE_RECORD: record_reason})
        ),
        "_unstorable": _format_error_message(nul_reasons),
    }


def parse_error_reasons(error: Column) -> Column:
    """Parse the `error` column of `validate_records` into a map of failed field to reason."""
    return F.str_to_map(error, F.lit(", "), F.lit(": "))


def project_fields(elements: DataFrame) -> DataFrame:
    """Add the 13 cleaned fields to each element, with null for missing or invalid values."""
    with_raw_fields = elements.withColumns(_projection())
    return with_raw_fields.withColumns({name: _clean_field(name) for name in RECORD})


def validate_records(elements: DataFrame) -> DataFrame:
    """Replace `fields` with the 13 cleaned fields, `error_type`, `failed_fields` and `error`.

    The last three are null for an accepted record. Otherwise `failed_fields` is a sorted,
    comma-separated list of invalid fields and `error` gives the reason for each, e.g. 'created_at:
    missing, nta: not_a_string'. Coordinates never fail validation and unknown keys are ignored.
    """
    schema_error = F.col("_invalid")
    db_error = F.col("_unstorable")
    error = F.when(schema_error != "", schema_error).when(db_error != "", db_error)
    validated = project_fields(elements).withColumns(_build_error_messages())
    return validated.select(
        *[name for name in elements.columns if name != "fields"],
        *RECORD,
        F.when(schema_error != "", VALIDATION_ERROR)
        .when(db_error != "", DB_ERROR)
        .alias("error_type"),
        F.regexp_replace(error, r": \w+| ", "").alias("failed_fields"),
        error.alias("error"),
    )


def parse_timestamps(elements: DataFrame) -> DataFrame:
    """Parse the four timestamp fields of each JSON object and list those that fail to parse."""
    parse_failed = {
        name: F.isnull(name) & is_present(F.col(_raw_column_name(name)))
        for name in TIME_FIELDS
    }
    invalid_fields = F.concat_ws(
        ",", *[F.when(parse_failed[name], name) for name in sorted(parse_failed)]
    )
    return project_fields(elements.filter(F.col("fields").isNotNull())).select(
        "source_file",
        "pos",
        *TIME_FIELDS,
        F.nullif(invalid_fields, F.lit("")).alias("invalid_fields"),
    )


def count_cleaning_effects(elements: DataFrame) -> DataFrame:
    """Count the raw values that cleaning `stripped` or `nulled`, per field of accepted records.

    These changes raise no error, so malformed coordinates from the source are only visible here.
    """

    def build_field_stats(name: str) -> Column:
        raw_value = _projection()[_raw_column_name(name)]
        cleaned = F.col(name)
        was_stripped = (
            json_string(raw_value) != cleaned if name in TEXT_FIELDS else F.lit(False)
        )
        return F.struct(
            F.lit(name).alias("field"),
            F.count("*").alias("records"),
            F.count_if(~is_present(raw_value)).alias("missing"),
            F.count_if(was_stripped).alias("stripped"),
            F.count_if(is_present(raw_value) & cleaned.isNull()).alias("nulled"),
        )

    validated = validate_records(elements.withColumn("landed", F.col("fields")))
    accepted = filter_without_pushdown(validated, is_accepted()).withColumnRenamed(
        "landed", "fields"
    )
    return accepted.agg(
        F.array(*map(build_field_stats, RECORD)).alias("effects")
    ).select(F.inline("effects"))


def is_accepted() -> Column:
    """Return a predicate for `validate_records` rows that can be loaded into silver."""
    return is_element() & F.col("error_type").isNull()


def is_rejected() -> Column:
    """Return a predicate for `validate_records` rows that should be quarantined."""
    return F.col("error_type").isNotNull()


def filter_without_pushdown(validated: DataFrame, condition: Column) -> DataFrame:
    """Filter unmaterialized `validate_records` output without predicate pushdown.

    Spark would push down a plain `where` by inlining the cleaning expressions into the filter,
    parsing every field several times. The optimizer does not push down a generator.
    """
    return validated.withColumn(
        "_kept", F.explode(F.when(condition, F.lit([True])))
    ).drop("_kept")


def validation_counts() -> list[Column]:
    """Return aggregates over `validate_records` output. `accepted` includes no-op upserts."""
    accepted_count = F.count_if(is_accepted())
    error_count = F.count("error_type")
    return [
        accepted_count.alias("accepted"),
        error_count.alias("errors"),
        F.count_if(F.col("error_type") == VALIDATION_ERROR).alias("validation_errors"),
        F.count_if(F.col("error_type") == DB_ERROR).alias("db_errors"),
        rate(error_count, accepted_count + error_count).alias("error_rate"),
    ]


def compute_load_metrics(validated: DataFrame) -> DataFrame:
    """Count accepted and rejected records per file. A file with an empty array reports zeros."""
    return validated.groupBy("source_file").agg(*validation_counts())
