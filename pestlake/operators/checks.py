"""Declarative data-quality checks and key constraints."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestlake.functions.measures import rate


@dataclass(frozen=True)
class ColumnExpectations:
    """The checks declared on one column."""

    not_null: bool = False
    unique: bool = False
    accepted_values: Sequence[str] | None = None


def check_not_null(df: DataFrame) -> DataFrame:
    """Compute each column's null count (`failures`), null rate and empty strings in one scan."""

    def build_stats_expr(name: str, dtype: str) -> str:
        blanks = f"count_if(`{name}` = '')" if dtype == "string" else "0L"
        return f"struct('{name}' AS column_name, count(`{name}`) AS filled, {blanks} AS blanks)"

    stats = F.expr(
        f"array({', '.join(build_stats_expr(name, dtype) for name, dtype in df.dtypes)})"
    )
    counts_df = df.agg(F.count("*").alias("total_rows"), stats.alias("columns"))
    failures = F.col("total_rows") - F.col("filled")
    return counts_df.select("total_rows", F.inline("columns")).select(
        "column_name",
        "total_rows",
        failures.alias("failures"),
        rate(failures, F.col("total_rows")).alias("null_rate"),
        "blanks",
        (failures == 0).alias("passed"),
    )


def check_unique(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Return duplicate non-null values with `n_records` and any extra aggregates."""
    grouped = df.filter(F.col(column).isNotNull()).groupBy(column)
    return grouped.agg(F.count("*").alias("n_records"), *extra_aggs).filter(
        F.col("n_records") > 1
    )


def check_accepted_values(
    df: DataFrame, accepted: Mapping[str, Sequence[str]], *extra_aggs: Column
) -> DataFrame:
    """Return each invalid `value` with its `column_name` and `n_records`. Nulls pass."""
    invalid_conditions = {
        name: ~F.col(name).isin(*values) for name, values in accepted.items()
    }
    violations = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(condition, F.col(name)).alias("value"),
        )
        for name, condition in invalid_conditions.items()
    ]
    return (
        df.filter(reduce(or_, invalid_conditions.values()))
        .withColumn("_finding", F.explode(F.array(*violations)))
        .filter(F.col("_finding.value").isNotNull())
        .groupBy("_finding.column_name", "_finding.value")
        .agg(F.count("*").alias("n_records"), *extra_aggs)
    )


def run_checks(
    df: DataFrame, expectations: Mapping[str, ColumnExpectations]
) -> DataFrame:
    """Return one row per declared check: `column_name`, `check_name`, `failures` and `passed`.

    The not-null check counts failing rows; the other two count distinct failing values.
    """

    def count_violations(
        violations_df: DataFrame, column: str, check_name: str
    ) -> DataFrame:
        return violations_df.agg(F.lit(column), F.lit(check_name), F.count("*"))

    results = []
    if required_columns := [
        name for name, checks in expectations.items() if checks.not_null
    ]:
        null_counts_df = check_not_null(df.select(*required_columns))
        results.append(
            null_counts_df.select("column_name", F.lit("not_null"), "failures")
        )
    for name, checks in expectations.items():
        if checks.unique:
            results.append(count_violations(check_unique(df, name), name, "unique"))
        if checks.accepted_values is not None:
            invalid_df = check_accepted_values(df, {name: checks.accepted_values})
            results.append(count_violations(invalid_df, name, "accepted_values"))
    if not results:
        raise ValueError("No check is declared")
    report_df = reduce(DataFrame.union, results).toDF(
        "column_name", "check_name", "failures"
    )
    return report_df.withColumn("passed", F.col("failures") == 0)


def check_constraints(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with the total `candidate_rows` and the key constraint violation counts.

    A row counts under `not_null` if any key column is null, or else under `unique` if another
    row has the same key.
    """
    row_count = F.col("count")
    has_null_key = reduce(or_, [F.col(name).isNull() for name in keys])
    metrics = {
        "candidate_rows": row_count,
        "not_null": F.when(has_null_key, row_count),
        "unique": F.when(~has_null_key & (row_count > 1), row_count),
    }
    counts_df = df.groupBy(*keys).count()
    return counts_df.agg(
        *[F.zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items()]
    )
