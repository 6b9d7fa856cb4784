"""Silver to gold: build three summary tables and publish them atomically.

A *refresh* upserts by key, preserving row ids and retaining groups that are no longer in silver. A
*rebuild* overwrites the tables. The two modes use separate tables and can share a location.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestlake.analytics.summaries import (
    BY_BOROUGH,
    BY_MONTH,
    BY_ZIP,
    SUMMARIES,
    SummarySpec,
    build_all_summaries,
)
from pestlake.functions.times import instant
from pestlake.jobs.silver import SILVER
from pestlake.operators.checks import ColumnExpectations, check_constraints, run_checks
from pestlake.operators.merge import upsert_summary
from pestlake.runtime import ScratchStorage, run_concurrently
from pestlake.schemas import BOROUGHS
from pestlake.sources.store import Store, Table

REFRESHED_COLUMN_RENAMES = {"year": "inspection_year", "month": "inspection_month"}


def _define_refreshed_table(summary: SummarySpec) -> Table:
    columns = {
        REFRESHED_COLUMN_RENAMES.get(name, name): dtype
        for name, dtype in summary.columns.items()
    }
    key = [REFRESHED_COLUMN_RENAMES.get(name, name) for name in summary.key]
    return Table(
        summary.name, {"id": "bigint", **columns, "refreshed_at": "timestamp_ntz"}, key
    )


def _build_not_null_checks(
    summary: SummarySpec, **overrides: ColumnExpectations
) -> dict[str, ColumnExpectations]:
    return {
        name: ColumnExpectations(not_null=True) for name in summary.columns
    } | overrides


REFRESHED_TABLES = {
    summary.name: _define_refreshed_table(summary) for summary in SUMMARIES
}
REBUILT_TABLES = {
    summary.name: Table(f"{summary.name}_rebuilt", summary.columns)
    for summary in SUMMARIES
}

CHECKS = {
    "borough": _build_not_null_checks(
        BY_BOROUGH, borough=ColumnExpectations(not_null=True, unique=True)
    ),
    "monthly": _build_not_null_checks(BY_MONTH),
    "zip": _build_not_null_checks(
        BY_ZIP, borough=ColumnExpectations(not_null=True, accepted_values=BOROUGHS)
    ),
}
QUALITY_REPORT = Table(
    "quality_report",
    {
        "gold_table": "string",
        "column_name": "string",
        "check_name": "string",
        "failures": "bigint",
        "passed": "boolean",
    },
)


@dataclass(frozen=True)
class KeyAudit:
    """Candidate row count and key constraint violation counts for one table in a refresh."""

    gold_table: str
    candidate_rows: int
    not_null: int
    unique: int

    @property
    def violations(self) -> int:
        """Total number of NOT NULL and UNIQUE violations."""
        return self.not_null + self.unique


class ConstraintViolationError(ValueError):
    """A refresh violated key constraints and wrote nothing. `audits` covers all three tables."""

    def __init__(self, audits: list[KeyAudit]):
        self.audits = audits
        messages = [
            f"{audit.gold_table}: {row_count} rows break {constraint} "
            f"({', '.join(REFRESHED_TABLES[audit.gold_table].key)})"
            for audit in audits
            for constraint, row_count in (
                ("NOT NULL", audit.not_null),
                ("UNIQUE", audit.unique),
            )
            if row_count
        ]
        super().__init__("; ".join(messages))


@dataclass(frozen=True)
class QualityReport:
    """Data quality results, with one row per check."""

    checks: DataFrame

    def all_passed(self) -> bool:
        """Return whether every check passed."""
        return self.checks.filter(~F.col("passed")).isEmpty()


def union_gold_tables(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames by name, tagging rows with `gold_table`. Missing columns are null."""
    tagged_dfs = [
        df.select(F.lit(name).alias("gold_table"), "*") for name, df in dfs.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def read_gold(
    spark: SparkSession, gold: str, tables: Mapping[str, Table]
) -> dict[str, DataFrame]:
    """Read `REFRESHED_TABLES` or `REBUILT_TABLES`, all from the same commit."""
    store = Store(spark, gold)
    return {name: store.read(table) for name, table in tables.items()}


def _publish(
    store: Store, tables: Mapping[str, Table], build_df: Callable[[str], DataFrame]
) -> None:
    def write(name: str) -> None:
        store.replace(tables[name], build_df(name))

    run_concurrently(store.spark, *[partial(write, name) for name in tables])
    store.commit()


def refresh_gold(
    silver_df: DataFrame,
    gold: str,
    now: datetime | None = None,
    *,
    drop_undated: bool = True,
) -> list[KeyAudit]:
    """Upsert the three summaries of `silver_df`, setting `refreshed_at` to the run timestamp.

    Raises `ConstraintViolationError` before writing if any key is null or duplicated. Undated
    inspections are excluded from the monthly table unless `drop_undated` is false, in which case
    their null keys fail the refresh.
    """
    store = Store(silver_df.sparkSession, gold)
    refreshed_at = instant(now)
    with ScratchStorage(store.spark) as scratch:
        summaries = build_all_summaries(silver_df, scratch)
        monthly = (
            summaries["monthly"].filter("year IS NOT NULL")
            if drop_undated
            else summaries["monthly"]
        )
        summaries["monthly"] = monthly.withColumnsRenamed(REFRESHED_COLUMN_RENAMES)

        constraint_results = {
            name: check_constraints(summaries[name], table.key)
            for name, table in REFRESHED_TABLES.items()
        }
        audits = [
            KeyAudit(**row.asDict())
            for row in union_gold_tables(constraint_results).collect()
        ]
        if any(audit.violations for audit in audits):
            raise ConstraintViolationError(audits)

        def build_upserted_table(name: str) -> DataFrame:
            updates = summaries[name].withColumn("refreshed_at", refreshed_at)
            table = REFRESHED_TABLES[name]
            return upsert_summary(store.read(table), updates, table.key)

        _publish(store, REFRESHED_TABLES, build_upserted_table)
    return audits


def rebuild_gold(
    spark: SparkSession, silver: str, gold: str, source: str = SILVER.name
) -> None:
    """Overwrite the three gold tables with summaries of the `source` table at the silver location.

    A source that has not been written yet is treated as empty. Undated inspections form monthly
    groups with a null year and month.
    """
    store = Store(spark, gold)
    with ScratchStorage(spark) as scratch:
        summaries = build_all_summaries(
            Store(spark, silver).read(replace(SILVER, name=source)), scratch
        )
        _publish(store, REBUILT_TABLES, summaries.get)


def check_gold(
    spark: SparkSession,
    gold: str,
    tables: Mapping[str, Table] = REBUILT_TABLES,
    checks: Mapping[str, Mapping[str, ColumnExpectations]] = CHECKS,
) -> QualityReport:
    """Run data quality checks on the stored tables and save the report in the same store.

    Raises `LookupError` if a table was never built, since it would trivially pass every check.
    """
    store, results = Store(spark, gold), {}
    inverse_renames = {
        stored: name for name, stored in REFRESHED_COLUMN_RENAMES.items()
    }
    for name, expectations in checks.items():
        if not store.parts(tables[name]):
            raise LookupError(f"{tables[name].name} has not been built in {gold}")
        df = store.read(tables[name]).withColumnsRenamed(inverse_renames)
        results[name] = run_checks(df, expectations)
    report = store.replace(QUALITY_REPORT, union_gold_tables(results))
    store.commit()
    return QualityReport(report)
