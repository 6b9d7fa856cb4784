from pathlib import Path

import pytest

from pestlake import cli
from pestlake.analytics.summaries import monthly_trends
from pestlake.jobs import gold
from pestlake.jobs import lake as lake_jobs
from pestlake.jobs.silver import read_silver
from pestlake.schemas import FEED_RECORDS
from pestlake.sources.store import Store
from tests.support import (
    FAILED,
    PASSED,
    day,
    read_file_tree,
    inspections,
    write_batch_file,
    served,
    table,
    collect_sorted_tuples,
)


def make_visit(borough, result=PASSED, **fields):
    return {
        "borough": borough,
        "zip_code": "10001",
        "inspection_date": day(0),
        "result": result,
        **fields,
    }


def stored(spark, lake, tables=gold.REFRESHED_TABLES):
    return {
        name: collect_sorted_tuples(df)
        for name, df in gold.read_gold(spark, lake.gold, tables).items()
    }


def test_monthly_trends_are_sorted_by_month_descending_with_nulls_first(spark):
    visits = [("b", day(0)), ("a", day(-1)), ("a", None), ("B", day(0)), ("a", day(31))]
    trends_df = monthly_trends(
        inspections(
            spark,
            [make_visit(borough, inspection_date=date) for borough, date in visits],
        )
    )
    assert [row[:3] for row in trends_df.collect()] == [
        (None, None, "a"),
        (2024, 2, "a"),
        (2024, 1, "B"),
        (2024, 1, "b"),
        (2023, 12, "a"),
    ]


def test_refresh_preserves_ids_and_groups_missing_from_source(spark, lake):
    def refresh(run_day, *visits):
        gold.refresh_gold(inspections(spark, visits), lake.gold, day(run_day))
        rows = gold.read_gold(spark, lake.gold, gold.REFRESHED_TABLES)[
            "borough"
        ].collect()
        return {row.borough: row for row in rows}

    before = refresh(1, make_visit("Bronx"), make_visit("Queens"))
    after = refresh(2, make_visit("Queens", FAILED), make_visit("Brooklyn"))

    assert after["Bronx"] == before["Bronx"]
    queens = after["Queens"]
    assert (queens.id, queens.failed, queens.refreshed_at) == (
        before["Queens"].id,
        1,
        day(2),
    )
    assert after["Brooklyn"].id > max(row.id for row in before.values())


def test_constraint_violation_aborts_refresh_with_descriptive_error(spark, lake):
    undated_df = inspections(spark, [make_visit("Bronx", inspection_date=None)])
    with pytest.raises(
        gold.ConstraintViolationError,
        match=r"^monthly: 1 rows break NOT NULL \(inspection_year",
    ):
        gold.refresh_gold(undated_df, lake.gold, drop_undated=False)
    assert stored(spark, lake) == {"borough": [], "monthly": [], "zip": []}


def test_refresh_is_atomic_when_one_table_write_fails(spark, lake, monkeypatch):
    original_replace = Store.replace

    def replace_all_but_zip(store, target_table, df):
        if target_table.name == "zip":
            raise OSError("no space left")
        return original_replace(store, target_table, df)

    monkeypatch.setattr(Store, "replace", replace_all_but_zip)
    with pytest.raises(OSError):
        gold.refresh_gold(inspections(spark, [make_visit("Bronx")]), lake.gold)
    assert stored(spark, lake) == {"borough": [], "monthly": [], "zip": []}


@pytest.mark.parametrize("stage, files_left", [("load_silver", 1), ("refresh_gold", 0)])
def test_daily_job_recovers_from_failure_in_either_stage(
    spark, lake, monkeypatch, stage, files_left
):
    def raise_storage_error(*_):
        raise OSError("storage is unreachable")

    write_batch_file(
        lake.inbox, "a.json", [served("a", borough="Bronx"), "a reject is no failure"]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(lake_jobs, stage, raise_storage_error)
        lake_jobs.run_daily(spark, lake)
    assert Store(spark, lake.gold).version == 0

    assert lake_jobs.run_daily(spark, lake).count() == files_left
    boroughs_df = gold.read_gold(spark, lake.gold, gold.REFRESHED_TABLES)["borough"]
    assert collect_sorted_tuples(boroughs_df, "borough", "total_inspections") == [
        ("Bronx", 1)
    ]


def test_end_to_end_command_is_idempotent_and_reports_quality_checks(
    spark, lake, tmp_path, capsys
):
    def append_source_record(record_id, borough, date="2024-01-01"):
        record = {
            **make_visit(borough, inspection_date=date),
            "feed": "parks",
            "created_at": day(1),
        }
        df = table(spark, FEED_RECORDS, [{"socrata_id": record_id, **record}])
        df.write.mode("append").parquet(f"{tmp_path}/source")

    def snapshot_lake():
        files = read_file_tree(Path(lake.bronze)), read_file_tree(Path(lake.errors))
        return (
            files,
            collect_sorted_tuples(read_silver(spark, lake.silver)),
            stored(spark, lake, gold.REBUILT_TABLES),
        )

    command = ["end-to-end", "--source", f"{tmp_path}/source", "--lake", str(tmp_path)]
    append_source_record("a", " Bronx\t")
    append_source_record("b", "Bronx", date="someday")
    assert cli.main(command) == 0
    first_snapshot = snapshot_lake()
    assert cli.main(command) == 0
    assert snapshot_lake() == first_snapshot

    append_source_record("c", "BRONX")
    assert cli.main(command) == 1
    assert "accepted_values" in capsys.readouterr().out
    assert collect_sorted_tuples(
        read_silver(spark, lake.silver), "socrata_id", "borough"
    ) == [
        ("a", "Bronx"),
        ("c", "BRONX"),
    ]
    assert Store(spark, lake.gold).read(gold.QUALITY_REPORT).count() == 33
