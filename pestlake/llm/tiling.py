"""Split large regions into tiles to distribute pairwise comparisons across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestlake.operators.lookups import lookup_join
from pestlake.runtime import ScratchStorage


def replicate_for_self_join(
    members: DataFrame, region_col: str, is_settled: Column
) -> DataFrame:
    """Replicate each row once per tile pair it belongs to in its region, with join key `meeting`.

    Rows matching `is_settled` need not be compared with each other. They are hash-partitioned by
    `id` into `settled_tiles` tiles, and the remaining rows into `open_tiles` tiles. `side` is 0
    when a tile is paired with itself, and -1 or 1 for a pair of different tiles.
    """
    open_tiles = F.col("open_tiles")
    settled_tiles = F.col("settled_tiles")
    id_hash = F.xxhash64("id")
    tile_id = F.when(is_settled, open_tiles + F.pmod(id_hash, settled_tiles))
    tile_id = tile_id.otherwise(F.pmod(id_hash, open_tiles))
    n_replicas = F.when(is_settled, open_tiles).otherwise(open_tiles + settled_tiles)
    join_key = F.xxhash64(
        region_col, F.least(tile_id, "other"), F.greatest(tile_id, "other")
    )
    return (
        members.filter(open_tiles > 0)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .withColumns(
            {
                "meeting": join_key,
                "side": F.signum(tile_id - F.col("other")).cast("int"),
            }
        )
    )


def replicate_for_cross_join(
    left: DataFrame,
    right: DataFrame,
    region_col: str,
    tile_size: int,
    scratch: ScratchStorage,
) -> DataFrame:
    """Replicate rows so that each left/right tile pair in a region shares a `meeting` join key.

    Rows are hash-partitioned by `id` into tiles of about `tile_size` rows. `side` is -1 for `left`
    and 1 for `right`.
    """
    combined_df = left.withColumn("side", F.lit(-1)).unionByName(
        right.withColumn("side", F.lit(1)), allowMissingColumns=True
    )
    is_left = F.col("side") < 0
    tile_counts = combined_df.groupBy(region_col).agg(
        F.ceil(F.count_if(is_left) / tile_size).alias("left_tiles"),
        F.ceil(F.count_if(~is_left) / tile_size).alias("right_tiles"),
    )
    tile_counts = scratch.save(tile_counts.filter("left_tiles > 0 AND right_tiles > 0"))
    left_tiles = F.col("left_tiles")
    right_tiles = F.col("right_tiles")
    tile_id = F.pmod(
        F.xxhash64("id"), F.when(is_left, left_tiles).otherwise(right_tiles)
    )
    n_replicas = F.when(is_left, right_tiles).otherwise(left_tiles)
    join_key = F.when(is_left, F.xxhash64(region_col, tile_id, "other"))
    return (
        lookup_join(combined_df, tile_counts, [region_col], "id", "inner")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
        .withColumn(
            "meeting", join_key.otherwise(F.xxhash64(region_col, "other", tile_id))
        )
        .select("meeting", *combined_df.columns)
    )
