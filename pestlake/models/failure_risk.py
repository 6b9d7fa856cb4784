"""Predict the probability that a visit fails from its type, location, season and site history."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestlake.analytics.sites import filter_site_visits
from pestlake.functions.geo import is_located
from pestlake.functions.outcomes import has_outcome
from pestlake.functions.times import instant
from pestlake.operators.ordered import SlicedWindow, nearest_non_null, total
from pestlake.runtime import ScratchStorage
from pestlake.schemas import KEY, SITE, INSPECTION_DATE

# Precision of the Gaussian prior (L2 penalty), which keeps rare categories' coefficients near zero.
_PRIOR_PRECISION = 8.0
_HASHED_FEATURES = 1 << 13
_MIN_PROBABILITY = 1e-6
_CATEGORICAL_COLUMNS = ("inspection_type", "borough", "zip_code")


def _with_history(inspections: DataFrame) -> DataFrame:
    """Return dated pass/fail visits with their site's history from strictly earlier visits.

    To avoid target leakage, visits to a site with the same timestamp all use the history of the
    first of them.
    """
    is_pass_or_fail = has_outcome("passed", "failed")
    inspection_date = F.col(INSPECTION_DATE)
    visits = inspections.select(
        KEY, *SITE, INSPECTION_DATE, "result", *_CATEGORICAL_COLUMNS
    )
    site_window = SlicedWindow.fit(
        filter_site_visits(visits), SITE, [INSPECTION_DATE, "result", KEY]
    )
    history_df = site_window.add(
        filter_site_visits(visits),
        failures=total(has_outcome("failed").cast("int"), "before"),
        passes=total(has_outcome("passed").cast("int"), "before"),
        latest=nearest_non_null(F.struct(INSPECTION_DATE, "result"), "before"),
    )
    is_first_at_timestamp = ~F.col("latest")[INSPECTION_DATE].eqNullSafe(
        inspection_date
    )
    history = F.when(is_first_at_timestamp, F.struct("failures", "passes", "latest"))
    located_df = (
        site_window.add(
            site_window.stored(history_df), shared=nearest_non_null(history, "before")
        )
        .withColumn("history", F.coalesce(history, "shared"))
        .select(*visits.columns, "history.*")
    )
    unlocated_df = visits.filter(
        inspection_date.isNotNull() & ~is_located().eqNullSafe(True)
    )
    return located_df.unionByName(unlocated_df, allowMissingColumns=True).filter(
        is_pass_or_fail
    )


def _build_features() -> dict[str, Column]:
    """Build the model's features. All are categorical so that identical rows can be aggregated."""
    failures = F.col("failures")
    num_inspections = F.col("failures") + F.col("passes")
    days_since_last_visit = F.datediff(
        F.col(INSPECTION_DATE).cast("date"),
        F.col("latest")[INSPECTION_DATE].cast("date"),
    )
    features = {
        **{name: F.col(name) for name in _CATEGORICAL_COLUMNS},
        "month": F.month(INSPECTION_DATE),
        "failure_share": F.round(8 * (failures + 1) / (num_inspections + 2)),
        "latest_result": F.col("latest.result"),
        "idle": F.floor(F.log(3.0, days_since_last_visit + 1)),
    }
    return {name: feature.cast("string") for name, feature in features.items()}


def predict_failure(inspections: DataFrame, train_before: datetime) -> DataFrame:
    """Return the `label` and failure `probability` of pass/fail visits on or after `train_before`.

    Trains a logistic regression on the earlier visits. Identical rows are aggregated into weights,
    so iterations do not slow down as the table grows. Unknown feature values contribute nothing.
    """
    features = _build_features()
    scratch = ScratchStorage(inspections.sparkSession)
    visits = scratch.save(
        _with_history(inspections).select(
            KEY,
            has_outcome("failed").cast("int").alias("label"),
            (F.col(INSPECTION_DATE) < instant(train_before)).alias("is_training"),
            *[feature.alias(name) for name, feature in features.items()],
        )
    )
    train_df = scratch.save(
        visits.filter("is_training").groupBy(*features, "label").count()
    )
    label_counts = dict(train_df.groupBy("label").sum("count").collect())
    test_df = visits.filter("NOT is_training")
    if len(label_counts) < 2:
        base_rate = (label_counts.get(1, 0) + 1) / (sum(label_counts.values()) + 2)
        return test_df.select(KEY, "label", F.lit(base_rate).alias("probability"))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    model = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_PRECISION / sum(label_counts.values()),
        standardization=False,
        maxIter=30,
        tol=1e-4,
    ).fit(hasher.transform(train_df))
    probability = vector_to_array(F.col("probability"))[1]
    clipped = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return model.transform(hasher.transform(test_df)).select(
        KEY, "label", clipped.alias("probability")
    )
