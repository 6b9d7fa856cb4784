"""Skew-tolerant joins to lookup tables that have one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestlake.runtime import parallelism

MAX_BROADCAST_ROWS = 20_000
_SALTS_PER_TASK = 4


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str | Column,
    how: str = "left",
) -> DataFrame:
    """Join `lookup_df` to `df`, salting by a hash of `salt_by` to spread hot keys across tasks.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys cost no
    more than in a plain join. `df` is read twice. `how` is 'inner' or 'left'.
    """
    n_salts = _SALTS_PER_TASK * parallelism(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    salted_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str | Column,
    how: str = "left",
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Use a broadcast join if `lookup_df` is small, and a salted join otherwise.

    The choice is based on a row count, so `lookup_df` should be materialized and have narrow rows.
    """
    if lookup_df.count() <= (max_broadcast_rows or MAX_BROADCAST_ROWS):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, salt_by, how)
