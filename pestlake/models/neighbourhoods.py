"""Impute missing neighbourhoods (NTAs) from the locations of labelled inspections."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestlake.functions.geo import is_located, grid_cell_columns
from pestlake.functions.times import instant
from pestlake.runtime import ScratchStorage
from pestlake.schemas import KEY, INSPECTION_DATE

# The finest cells are about 55 m high. Coarser levels right-shift both indices by these bit counts.
_CELLS_PER_DEGREE = 2048
_COARSENING_LEVELS = (0, 2, 3, 4, 6)


def _explode_regions() -> Column:
    """Explode `place` into its containing regions: grid cells, districts and intersections."""
    location = F.col("place")
    borough = location["borough"]
    zip_code = location["zip_code"]
    board = location["community_board"]
    cells = [
        [F.shiftright(location[index], bits) for index in ("cell_y", "cell_x")]
        for bits in _COARSENING_LEVELS
    ]
    districts = [[], [zip_code], [borough, board], [zip_code, board]]
    intersections = [[zip_code, board, *cell] for cell in cells]
    region_types = enumerate(cells + districts + intersections)
    region_ids = [
        F.xxhash64(F.lit(type_id), *key_cols) for type_id, key_cols in region_types
    ]
    return F.explode(F.array(*region_ids)).alias("region")


def predict_missing_nta(inspections: DataFrame, train_before: datetime) -> DataFrame:
    """Return a `predicted_nta` for each located row outside the training set.

    Trains on labelled visits before `train_before`. `role` is 'test' for labelled rows and 'fill'
    otherwise. Each region containing the row votes for its most frequent label, weighted by label
    purity and sample size. A global region ensures there is always a vote. Training and voting run
    on distinct locations, whose count is bounded by the map rather than by the number of visits.
    """
    scratch = ScratchStorage(inspections.sparkSession)
    has_label = F.col("nta") != ""
    is_training = has_label & (F.col(INSPECTION_DATE) < instant(train_before))
    cell_cols = [
        index.alias(name)
        for name, index in grid_cell_columns(_CELLS_PER_DEGREE).items()
    ]
    located_df = inspections.filter(is_located()).select(
        KEY,
        "nta",
        F.struct(*cell_cols, "borough", "zip_code", "community_board").alias("place"),
        F.when(is_training, F.col("nta")).alias("label"),
    )
    location_counts = scratch.save(located_df.groupBy("place", "label").count())

    mode_count = F.max("visits")
    other_count = F.sum("visits") - F.max("visits")
    votes = scratch.save(
        location_counts.filter("label IS NOT NULL")
        .select(_explode_regions(), "label", "count")
        .groupBy("region", "label")
        .agg(F.sum("count").alias("visits"))
        .groupBy("region")
        .agg(
            F.max(F.struct("visits", "label"))["label"].alias("label"),
            F.round(1000 * F.log1p(mode_count / (other_count + 0.5)))
            .cast("bigint")
            .alias("strength"),
        )
    )
    # Force sort-merge joins: votes and predictions grow with the map, but compress so well that
    # Spark would underestimate them and broadcast them through the driver. AQE handles skewed keys.
    predictions = scratch.save(
        location_counts.filter("label IS NULL")
        .select("place", _explode_regions())
        .join(votes.hint("merge"), "region")
        .groupBy("place", "label")
        .agg(F.sum("strength").alias("support"))
        .groupBy("place")
        .agg(F.max(F.struct("support", "label"))["label"].alias("predicted_nta"))
    )
    role = F.when(has_label, "test").otherwise("fill").alias("role")
    return (
        located_df.filter("label IS NULL")
        .join(predictions.hint("merge"), "place", "left")
        .select(KEY, role, "nta", "predicted_nta")
    )
