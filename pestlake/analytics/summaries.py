"""The three gold summaries, plus ranking and drill-down reports over the same counts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pestlake.functions.measures import PERCENT
from pestlake.operators.ordered import top_k
from pestlake.operators.rollup import (
    COUNTS,
    LAST_DATE,
    SCORE,
    TOTAL,
    count_outcomes,
    roll_up,
    select_measures,
    with_month,
)
from pestlake.runtime import ScratchStorage
from pestlake.schemas import Columns


@dataclass(frozen=True)
class SummarySpec:
    """Definition of an inspection summary: its grain, non-null key columns and measures."""

    name: str
    key: Columns
    required: Sequence[str]
    measures: Columns

    @property
    def columns(self) -> Columns:
        """All columns with their types, in order."""
        return {**self.key, **self.measures}

    @property
    def is_known(self) -> str:
        """SQL predicate that selects groups whose required key columns are all non-null."""
        return " AND ".join(f"{name} IS NOT NULL" for name in self.required)

    def from_counts(self, counts: DataFrame) -> DataFrame:
        """Build the summary from outcome counts already aggregated to its grain."""
        return select_measures(counts.filter(self.is_known), *self.columns)

    def of(self, inspections: DataFrame) -> DataFrame:
        """Build the summary from inspection records."""
        return self.from_counts(count_outcomes(with_month(inspections), list(self.key)))


_FAILED_AND_TREATED_MEASURES = {
    "failed": "bigint",
    "fail_rate": PERCENT,
    "treated": "bigint",
    "treated_rate": PERCENT,
}
_ALL_OUTCOME_MEASURES = {
    TOTAL: "bigint",
    "passed": "bigint",
    "pass_rate": PERCENT,
    **_FAILED_AND_TREATED_MEASURES,
    "monitoring": "bigint",
    "monitoring_rate": PERCENT,
}

BY_BOROUGH = SummarySpec(
    "borough",
    key={"borough": "string"},
    required=["borough"],
    measures={**_ALL_OUTCOME_MEASURES, LAST_DATE: "timestamp_ntz"},
)
BY_MONTH = SummarySpec(
    "monthly",
    key={"year": "int", "month": "int", "borough": "string"},
    required=["borough"],
    measures=_ALL_OUTCOME_MEASURES,
)
BY_ZIP = SummarySpec(
    "zip",
    key={"zip_code": "string", "borough": "string"},
    required=["zip_code", "borough"],
    measures={TOTAL: "bigint", **_FAILED_AND_TREATED_MEASURES, SCORE: PERCENT},
)
SUMMARIES = (BY_BOROUGH, BY_MONTH, BY_ZIP)


def build_all_summaries(
    inspections: DataFrame, scratch: ScratchStorage
) -> dict[str, DataFrame]:
    """Build all three summaries, keyed by name, from one scan aggregated at their common grain."""
    grain = list(dict.fromkeys(name for summary in SUMMARIES for name in summary.key))
    columns = dict.fromkeys(name for summary in SUMMARIES for name in summary.columns)
    base_counts = count_outcomes(with_month(inspections), grain)
    grouped = base_counts.groupingSets(
        [list(summary.key) for summary in SUMMARIES], *grain
    )
    grouped_by = F.concat_ws(
        ",", *[F.when(F.grouping(name) == 0, name) for name in sorted(grain)]
    )
    counts = roll_up(grouped, grouped_by.alias("grouped_by"))
    summary_rows = scratch.save(select_measures(counts, "grouped_by", *columns))

    def select_summary(summary: SummarySpec) -> DataFrame:
        predicate = (
            f"grouped_by = '{','.join(sorted(summary.key))}' AND {summary.is_known}"
        )
        return summary_rows.filter(predicate).select(*summary.columns)

    return {summary.name: select_summary(summary) for summary in SUMMARIES}


def build_borough_summary(inspections: DataFrame) -> DataFrame:
    """Return counts, outcome rates and the latest inspection date per borough."""
    return BY_BOROUGH.of(inspections)


def monthly_trends(inspections: DataFrame) -> DataFrame:
    """Return counts and outcome rates per month and borough, by month descending, nulls first."""
    newest_first = [F.desc_nulls_first("year"), F.desc_nulls_first("month"), "borough"]
    return BY_MONTH.of(inspections).orderBy(*newest_first)


def zip_hotspots(inspections: DataFrame) -> DataFrame:
    """Return failure and treatment rates and the infestation score per ZIP code and borough."""
    return BY_ZIP.of(inspections)


def find_top_zip_hotspots(
    inspections: DataFrame, k: int = 10, min_inspections: int = 10
) -> DataFrame:
    """Return each borough's top `k` ZIP codes by infestation score.

    ZIP codes with fewer than `min_inspections` are excluded because their scores are unreliable.
    """
    scored = zip_hotspots(inspections).filter(F.col(TOTAL) >= min_inspections)
    top_zips = top_k(
        scored,
        ["borough"],
        [F.desc(SCORE), F.desc(TOTAL), "zip_code"],
        k,
        "hotspot_rank",
    )
    return top_zips.select(
        "borough", "hotspot_rank", "zip_code", TOTAL, "failed", "treated", SCORE
    )


def build_neighborhood_rollup(inspections: DataFrame) -> DataFrame:
    """Roll up counts and the infestation score over the geographic hierarchy.

    `level` is 0 (city), 1 (borough), 2 (community board) or 3 (neighbourhood). Subtotals come from
    pre-aggregated counts, so the rollup does not expand every inspection into four rows.
    """
    hierarchy = ["borough", "community_board", "nta"]
    level = (len(hierarchy) - F.bit_count(F.grouping_id())).alias("level")
    subtotals = roll_up(
        count_outcomes(inspections, hierarchy).rollup(*hierarchy), level
    )
    return select_measures(subtotals, "level", *hierarchy, *COUNTS, SCORE)
