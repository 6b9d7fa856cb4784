"""Readers for the input tables in a data directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from pestlake import schemas

TABLES = {
    "inspections": schemas.INSPECTIONS,
    "inspection_updates": schemas.INSPECTION_UPDATES,
    "feed_records": schemas.FEED_RECORDS,
    "feed_records_later": schemas.FEED_RECORDS,
    "feed_cursors": schemas.FEED_CURSORS,
    "bronze_files": schemas.BRONZE_FILES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(schemas.ddl(TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived bronze files, repartitioning if there are fewer partitions than cores.

    JSON compresses so well that Spark treats the table as small even when it is expensive to parse.
    """
    df = read_table(spark, data_dir, "bronze_files")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, "source_file")
    )
