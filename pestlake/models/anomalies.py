"""Detect likely data entry errors among valid records and rank them by anomaly score."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestlake.functions.geo import is_located, grid_cell_columns
from pestlake.functions.times import hours_between
from pestlake.operators.lookups import lookup_join
from pestlake.operators.ordered import add_row_numbers
from pestlake.runtime import ScratchStorage
from pestlake.schemas import KEY


def _grid_cell_label(cells_per_degree: int) -> Column:
    """Format the south-west corner of the row's grid cell as a string."""
    corner = [
        index / cells_per_degree
        for index in grid_cell_columns(cells_per_degree).values()
    ]
    return F.when(is_located(), F.concat_ws(", ", *corner)).when(
        ~is_located(), "off the map"
    )


def _delay_bucket(start_col: str, end_col: str) -> Column:
    """Return a log-scale bucket label for the delay between two timestamp columns."""
    hours = hours_between(F.col(start_col), F.col(end_col))
    max_days = F.pow(4, F.ceil(F.log(4.0, F.greatest(hours / 24, F.lit(1.0))))).cast(
        "bigint"
    )
    return F.when(hours < 0, "negative").when(
        hours >= 0, F.concat(F.lit("within "), max_days, F.lit(" d"))
    )


def _build_features() -> Column:
    """Explode a record into one row per feature (`aspect`), with its `context` and `value`."""
    inspection_date = F.col("inspection_date")
    global_context = F.lit("")
    features = {
        "borough_for_zip": (F.col("zip_code"), F.col("borough")),
        "borough_for_neighbourhood": (F.col("nta"), F.col("borough")),
        "board_for_neighbourhood": (F.col("nta"), F.col("community_board")),
        "zip_for_area": (_grid_cell_label(50), F.col("zip_code")),
        "neighbourhood_for_area": (_grid_cell_label(50), F.col("nta")),
        "area_for_borough": (F.col("borough"), _grid_cell_label(5)),
        "result_for_type": (F.col("inspection_type"), F.col("result")),
        "type_for_result": (F.col("result"), F.col("inspection_type")),
        "year": (global_context, F.year(inspection_date)),
        "hour": (global_context, F.hour(inspection_date)),
        "approval_delay": (
            global_context,
            _delay_bucket("inspection_date", "approved_date"),
        ),
        "publication_delay": (
            global_context,
            _delay_bucket("inspection_date", "created_at"),
        ),
    }
    feature_structs = [
        F.struct(
            F.lit(name).alias("aspect"),
            context.alias("context"),
            value.cast("string").alias("value"),
        )
        for name, (context, value) in features.items()
    ]
    return F.inline(F.array(*feature_structs))


def find_anomalous_records(
    inspections: DataFrame, min_rarity: float = 100
) -> DataFrame:
    """Return records with a value at least `min_rarity` times rarer than the mode of its context.

    Each feature is scored by the log of that ratio, and `score` is the sum over a record's
    anomalous features. `anomaly_rank` 1 is the most anomalous record. The top feature (`aspect`) is
    reported with its `context`, `value` and mode (`usual_value`). Nulls are left to the not-null
    check.
    """
    scratch = ScratchStorage(inspections.sparkSession)
    context_keys = ["aspect", "context"]
    features_df = inspections.select(KEY, _build_features()).filter(
        "context IS NOT NULL AND value IS NOT NULL"
    )
    value_counts = scratch.save(features_df.groupBy(*context_keys, "value").count())
    modes = value_counts.groupBy(*context_keys).agg(
        F.max(F.struct("count", "value")).alias("usual")
    )
    rare_values = scratch.save(
        value_counts.join(modes, context_keys)
        .withColumn("surprise", F.log(F.col("usual.count") / F.col("count")))
        .filter(F.col("surprise") >= math.log(min_rarity))
        .select(
            "surprise",
            *context_keys,
            "value",
            F.col("usual.value").alias("usual_value")
        )
    )
    scored_df = scratch.save(
        lookup_join(features_df, rare_values, [*context_keys, "value"], KEY, "inner")
        .groupBy(KEY)
        .agg(
            F.sum(F.col("surprise").cast("decimal(9,4)")).cast("double").alias("score"),
            F.array_join(F.sort_array(F.collect_list("aspect")), ",").alias(
                "odd_aspects"
            ),
            F.max(F.struct(*rare_values.columns)).alias("oddest"),
        )
    )
    keyed_df = scored_df.withColumns(
        {"everyone": F.lit(True), "descending": -F.col("score")}
    )
    ranked_df = add_row_numbers(keyed_df, ["everyone"], ["descending", KEY], "ahead")
    rank = (F.col("ahead") + 1).alias("anomaly_rank")
    return ranked_df.select(KEY, rank, "score", "odd_aspects", "oddest.*").drop(
        "surprise"
    )
