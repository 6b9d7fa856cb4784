"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import functions as F

from pestlake.analytics.history import version_history
from pestlake.analytics.summaries import zip_hotspots
from pestlake.analytics.vicinity import nearby_failures
from pestlake.jobs.silver import SILVER, create_silver, merge_records, read_silver
from pestlake.models.neighbourhoods import predict_missing_nta
from pestlake.operators.merge import compute_pending_changes
from pestlake.plans import load_reference_sql
from pestlake.plans.catalog import discover_plans
from pestlake.runtime import ScratchStorage, default_settings
from pestlake.sources.datasets import read_table, table_path
from pestlake.sources.store import Store
from tests.support import FAILED, assert_same_rows, day, inspections, run_sql


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name):
        discover_plans()[name](spark, f"{data_root}/sf0.001").explain("formatted")
        return capsys.readouterr().out

    return explain


def test_summary_prunes_columns_and_shuffles_only_partial_aggregates(plan_of):
    plan = plan_of("zip_hotspots")
    assert "ReadSchema: struct<borough:string,zip_code:string,result:string>" in plan
    assert "PushedFilters: [IsNotNull(zip_code), IsNotNull(borough)]" in plan
    assert "partial_count" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_cursor_filter_is_pushed_down_and_page_limit_precedes_shuffle(plan_of):
    plan = plan_of("next_page")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(created_at", plan)
    assert "row_number(), 1000, Partial" in plan


@pytest.mark.parametrize("name", ["silver_change_feed", "unresolved_sites"])
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(
    plan_of, tiny_slices, name
):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan_of(name)
    )


def test_nearby_failures_avoids_cross_join_in_dense_areas(spark, capsys):
    failure = {"longitude": -73.9, "inspection_date": day(0), "result": FAILED}
    dense_df = inspections(
        spark, [failure | {"latitude": 40.7 + n / 1e6} for n in range(30)]
    )
    nearby_failures(dense_df, block_rows=5).explain()
    plan = capsys.readouterr().out
    assert "InPandas" in plan
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


def test_neighbourhood_model_is_not_broadcast(spark, monkeypatch, capsys):
    visit = {"latitude": 40.7, "longitude": -73.9, "inspection_date": day(-1)}
    original_save = ScratchStorage.save
    monkeypatch.setattr(
        ScratchStorage, "save", lambda self, df: df.explain() or original_save(self, df)
    )
    predictions_df = predict_missing_nta(
        inspections(spark, [visit | {"nta": "Docks"}, visit]), day(0)
    )
    assert predictions_df.collect() == [("r00001", "fill", None, "Docks")]
    predictions_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_files_are_parsed_once_with_no_python_udf_after_explode(plan_of):
    plan = plan_of("clean_records")
    assert plan.count("parseJson(concat") == 1
    after_explode, before_explode = plan.partition("\n\n")[0].rsplit("Generate", 1)
    assert ("Python" in after_explode, before_explode.count("Python")) == (False, 1)


def test_chained_sliced_windows_do_not_duplicate_scans(
    spark, data_root, tiny_slices, capsys
):
    tables = ("inspections", "inspection_updates")
    version_history(
        *(read_table(spark, f"{data_root}/sf0.01", name) for name in tables)
    ).explain()
    assert capsys.readouterr().out.count("FileScan") == 4


def test_silver_merge_and_read_avoid_full_table_shuffle(spark, lake, data_root):
    data_dir = f"{data_root}/sf0.001"
    updates_df = read_table(spark, data_dir, "inspection_updates")
    is_early = F.col("arrival_id") < updates_df.agg(F.median("arrival_id")).first()[0]
    create_silver(spark, lake.silver, table_path(data_dir, "inspections"))

    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for batch_df in (updates_df.where(is_early), updates_df.where(~is_early)):
            merge_records(batch_df, lake.silver, ["arrival_id"])
            store, silver_df = Store(spark, lake.silver), read_silver(
                spark, lake.silver
            )
            changes_df = compute_pending_changes(
                store.matching(SILVER, updates_df), updates_df, ["arrival_id"]
            )
            for df in (silver_df, zip_hotspots(silver_df), changes_df):
                plan = df._jdf.queryExecution().executedPlan()
                assert not is_shuffled_unreduced(plan, store.parts(SILVER)[0])
        assert (
            "SortMergeJoin"
            not in silver_df._jdf.queryExecution().executedPlan().toString()
        )
        assert_same_rows(
            silver_df.drop("id").collect(),
            run_sql(load_reference_sql("upsert_if_newer"), data_dir)[1],
        )


def is_shuffled_unreduced(node, part, feeds_shuffle=False):
    """Return whether a scan of `part` is shuffled before an aggregation or semi join reduces it."""
    name, children = node.nodeName(), node.children()
    if name == "AdaptiveSparkPlan":
        return is_shuffled_unreduced(node.executedPlan(), part)
    if name.startswith("Scan"):
        return (
            feeds_shuffle and part in node.relation().location().rootPaths().toString()
        )
    reduces_rows = "Aggregate" in name or "LeftSemi" in node.simpleString(100)
    feeds_shuffle = not reduces_rows and (feeds_shuffle or name == "Exchange")
    return any(
        is_shuffled_unreduced(children.apply(i), part, feeds_shuffle)
        for i in range(children.size())
    )
