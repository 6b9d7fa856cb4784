"""Read and write Parquet data bucketed by a join key, so joins on that key avoid shuffling it.

Spark supports bucketing only through its catalog. This module registers external tables and drops
them immediately, which leaves the data files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.schemas import Columns, ddl


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"pestlake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, path: str, key: Sequence[str], num_buckets: int
) -> None:
    """Write one file per bucket to a new directory."""
    writer = (
        df.repartition(num_buckets, *key)
        .write.format("parquet")
        .bucketBy(num_buckets, *key)
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.option("path", path).saveAsTable(table_name)


def read_bucketed(
    spark: SparkSession,
    path: str,
    columns: Columns,
    key: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read the output of `write_bucketed`, exposing its bucket spec to Spark."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({ddl(columns)}) USING parquet "
            f"CLUSTERED BY ({', '.join(key)}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name).select(*columns)


def get_bucket_ids(df: DataFrame, key: Sequence[str], num_buckets: int) -> list[int]:
    """Return the sorted, distinct IDs of the buckets that the rows hash to."""
    bucket_ids_df = df.select(F.pmod(F.hash(*key), F.lit(num_buckets))).distinct()
    return sorted(bucket_id for (bucket_id,) in bucket_ids_df.collect())


def only_buckets(scan: DataFrame, numbers: Sequence[int] | None) -> DataFrame:
    """Prune a `read_bucketed` scan to the files of the given bucket IDs. None keeps all buckets."""
    if numbers is None:
        return scan
    # Spark re-evaluates this predicate for every row of the files it opens, so it must be cheap.
    bucket_id_expr = (
        "int(substring_index(substring_index(_metadata.file_name, '_', -1), '.', 1))"
    )
    return scan.filter(
        f"{bucket_id_expr} IN ({', '.join(map(str, numbers))})" if numbers else "false"
    )
