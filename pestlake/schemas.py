"""Schemas of the records that flow from the source feed to the silver layer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]

KEY = "socrata_id"
VERSION = "updated_at"
ARRIVAL = "arrival_id"
INSPECTION_DATE = "inspection_date"
SITE = ("latitude", "longitude")

# The 13 fields of a validated inspection record.
RECORD: Columns = {
    "socrata_id": "string",
    "inspection_type": "string",
    "borough": "string",
    "zip_code": "string",
    "inspection_date": "timestamp_ntz",
    "result": "string",
    "approved_date": "timestamp_ntz",
    "latitude": "double",
    "longitude": "double",
    "nta": "string",
    "community_board": "string",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
}

# Maps the three system columns to their JSON keys in the source feed.
SYSTEM_KEYS = {
    "socrata_id": ":id",
    "created_at": ":created_at",
    "updated_at": ":updated_at",
}

# Borough names as spelled in the source data.
BOROUGHS = ("Bronx", "Brooklyn", "Manhattan", "Queens", "Staten Island")

INSPECTIONS: Columns = {"id": "bigint", **RECORD}

INSPECTION_UPDATES: Columns = {
    "arrival_id": "bigint",
    "received_at": "timestamp_ntz",
    **RECORD,
}

FEED_RECORDS: Columns = {
    "socrata_id": "string",
    "feed": "string",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
    **{name: "string" for name in RECORD if name not in SYSTEM_KEYS},
    "street": "string",
    "remarks": "string",
}

FEED_CURSORS: Columns = {
    "feed": "string",
    "last_created_at": "timestamp_ntz",
    "last_id": "string",
    "status": "string",
    "updated_at": "timestamp_ntz",
}

BRONZE_FILES: Columns = {
    "source_file": "string",
    "batch_day": "date",
    "landed_at": "timestamp_ntz",
    "body": "string",
}


def ddl(columns: Columns) -> str:
    """Build a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def conform_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Select only the declared columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *[f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in columns.items()]
    )


def empty(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame. The optimizer knows it is empty and prunes joins against it."""
    null_exprs = [f"CAST(NULL AS {dtype}) `{name}`" for name, dtype in columns.items()]
    return spark.range(1).selectExpr(*null_exprs).limit(0)
