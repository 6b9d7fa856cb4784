"""Tests for loading, repairing and compacting landed files. The malformed records are synthetic."""

import json
import os
from datetime import date
from pathlib import Path

import pytest

from pestlake.analytics.history import version_history
from pestlake.analytics.summaries import monthly_trends
from pestlake.jobs import compaction, silver
from pestlake.jobs.incremental import MONTHLY, merge_and_restate, record_history
from pestlake.jobs.lake import build_file_inventory
from pestlake.jobs.recovery import replay_quarantine
from pestlake.jobs.silver import (
    SilverBatchLoad,
    load_silver,
    merge_records,
    processed_files,
    read_silver,
)
from pestlake.operators.validation import validate_records
from pestlake.runtime import ScratchStorage
from pestlake.schemas import INSPECTION_UPDATES
from pestlake.sources.bronze import LandingFolder, restore_files
from pestlake.sources.files import move_files
from pestlake.sources.json_batches import read_elements
from pestlake.sources.store import Store
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    FAILED,
    PASSED,
    assert_same_rows,
    make_batch_files,
    day,
    read_file_tree,
    write_batch_file,
    served,
    table,
    collect_sorted_tuples,
)


def load(spark, lake, inbox=None, **options):
    return collect_sorted_tuples(
        load_silver(spark, inbox or lake.inbox, lake.silver, lake.errors, **options),
        "source_file",
        "accepted",
        "errors",
    )


def test_load_succeeds_with_empty_inbox(spark, lake):
    assert load(spark, lake) == []
    assert read_silver(spark, lake.silver).isEmpty()


def test_load_merges_in_landing_order_and_quarantines_per_file(spark, lake):
    write_batch_file(
        lake.inbox,
        "z.json",
        [served("a", result="first"), served(None, extra=1.0), served("b")],
        at=1,
    )
    write_batch_file(
        lake.inbox,
        "a.json",
        [served("a", result="tied"), served(" b", 2, result="newer")],
        at=2,
    )
    write_batch_file(f"{lake.inbox}/nested", "ignored.json", [served("c")])
    Path(lake.inbox, "binary.json").write_bytes(b'["\xff"]')

    assert load(spark, lake) == [
        ("a.json", 2, 0),
        ("binary.json", 0, 1),
        ("z.json", 2, 1),
    ]
    assert collect_sorted_tuples(
        read_silver(spark, lake.silver), "socrata_id", "result"
    ) == [
        ("a", "first"),
        ("b", "newer"),
    ]
    errors = read_file_tree(Path(lake.errors))
    assert list(errors) == ["binary.json", "z.json"]
    (rejected_record,) = json.loads(errors["z.json"])
    assert (rejected_record["pos"], rejected_record["_error_type"]) == (
        1,
        "ValidationError",
    )
    assert "socrata_id" in rejected_record["_error"]
    assert rejected_record["raw"] == json.dumps(served(None, extra=1.0))

    assert load(spark, lake) == []
    assert read_silver(spark, lake.silver).count() == 2


def test_corrected_file_is_reloaded_and_archived_with_errors_cleared(spark, lake):
    longest_name = "n" * 250 + ".json"
    write_batch_file(lake.inbox, longest_name, [served("a"), 1])
    write_batch_file(lake.inbox, "clean.json", [served("b")])
    write_batch_file(lake.inbox, "unfinished.json.tmp", [served("c")])
    assert load(spark, lake) == [("clean.json", 1, 0), (longest_name, 1, 1)]

    corrected = [served("a"), served("d")]
    assert load(spark, lake, archive=lake.archive) == []
    write_batch_file(lake.inbox, longest_name, corrected)
    assert load(spark, lake, archive=lake.archive) == [(longest_name, 2, 0)]

    assert json.loads(Path(lake.archive, longest_name).read_text()) == corrected
    assert read_file_tree(Path(lake.errors)) == {longest_name: "[]"}
    assert collect_sorted_tuples(
        build_file_inventory(spark, lake).drop("size_bytes")
    ) == [
        ("clean.json", "archive", 0, 1, 0, 1),
        (longest_name, "archive", 1, 2, 0, 2),
        ("unfinished.json.tmp", "inbox", 0, 0, 0, 0),
    ]


def test_file_modified_after_listing_is_not_archived(spark, lake):
    write_batch_file(lake.inbox, "a.json", [1])
    listing_df = ScratchStorage(spark).save(LandingFolder(lake.inbox).listing(spark))
    write_batch_file(lake.inbox, "a.json", [2], at=1)
    move_files(listing_df, lake.inbox, lake.archive)
    assert read_file_tree(Path(lake.inbox)) == {"a.json": "[2]"}


def test_load_preserves_completed_batches_after_failure(spark, lake, monkeypatch):
    def fail_on_last_file(rejected_df, _):
        if not rejected_df.filter("source_file = 'a.json'").isEmpty():
            raise OSError("stopped")

    for index, name in enumerate("ba"):
        write_batch_file(
            lake.inbox, f"{name}.json", [served("same id", result=name)], at=index
        )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(silver, "write_quarantine", fail_on_last_file)
        load(spark, lake, wave_bytes=1)
    assert load(spark, lake) == [("a.json", 1, 0)]
    assert collect_sorted_tuples(read_silver(spark, lake.silver), "result") == [("b",)]


def test_retry_is_idempotent_when_files_were_not_marked_processed(spark, lake):
    write_batch_file(lake.inbox, "a.json", [served("a"), served("b"), 1])
    SilverBatchLoad(spark, lake.silver, lake.errors).store(
        LandingFolder(lake.inbox).listing(spark), lake.inbox
    )
    stored_rows = collect_sorted_tuples(read_silver(spark, lake.silver))
    errors = read_file_tree(Path(lake.errors))
    assert processed_files(spark, lake.silver).isEmpty()

    assert load(spark, lake) == [("a.json", 2, 1)]
    assert collect_sorted_tuples(read_silver(spark, lake.silver)) == stored_rows
    assert read_file_tree(Path(lake.errors)) == errors


def test_failed_load_leaves_silver_and_processed_files_unchanged(
    spark, lake, monkeypatch
):
    def fail(*_):
        raise OSError("the error folder is unreachable")

    write_batch_file(lake.inbox, "a.json", [served("a"), 1])
    monkeypatch.setattr(silver, "write_quarantine", fail)
    with pytest.raises(OSError):
        load(spark, lake)
    assert read_silver(spark, lake.silver).isEmpty()
    assert processed_files(spark, lake.silver).isEmpty()


def test_reads_only_date_partitions_in_range(spark, tmp_path):
    for day_number in (1, 2, 3, 4):
        write_batch_file(
            f"{tmp_path}/raw/year=2025/month=03/day=0{day_number}",
            f"{day_number}.json",
            [],
            at=day_number,
        )
    files_df = LandingFolder(
        str(tmp_path), days=(date(2025, 3, 2), date(2025, 3, 3))
    ).files(spark)
    assert collect_sorted_tuples(files_df) == [
        (f"{n}.json", date(2025, 3, n), day(n), "[]") for n in (2, 3)
    ]


def run_compaction(spark, files_df, tmp_path, page_size=1000):
    source = LandingFolder(
        f"{tmp_path}/old", landing_log=files_df, days=(date.min, date.max)
    )
    restore_files(files_df, source.root, by_day=True)
    compaction.compact_bronze(spark, source, f"{tmp_path}/new", page_size)
    return read_file_tree(tmp_path / "new")


def test_compaction_preserves_raw_json_with_deeply_nested_element(spark, tmp_path):
    body = ",\n".join(
        ["[1e400", "10001.0", "[" * 1000 + "]" * 1000, "0." + "12" * 22 + "]"]
    )
    assert list(
        run_compaction(
            spark, make_batch_files(spark, {"a.json": body}), tmp_path
        ).values()
    ) == [body]


def test_compaction_preserves_elements_and_rerun_overwrites_partition(spark, tmp_path):
    elements = [served("a"), None, {"absent": None}, 1.0, served("a")]
    files_df = make_batch_files(
        spark, {"b.json": elements[:3], "cut.json": "[1,", "a.json": elements[3:]}
    )

    def compact_and_read_pages(page_size):
        output_files = run_compaction(spark, files_df, tmp_path, page_size)
        assert {os.path.dirname(path) for path in output_files} == {
            "raw/year=2024/month=01/day=01"
        }
        return [json.loads(body) for body in output_files.values()]

    assert compact_and_read_pages(2) == [elements[:2], elements[2:4], elements[4:]]
    assert compact_and_read_pages(3) == [elements[:3], elements[3:], []]


def test_compaction_raises_on_missing_elements(spark, tmp_path, monkeypatch):
    original_read_elements = compaction.read_elements
    monkeypatch.setattr(
        compaction,
        "read_elements",
        lambda *args, **kwargs: original_read_elements(*args, **kwargs).filter(
            "pos > 0"
        ),
    )
    with pytest.raises(compaction.CompactionMismatchError, match="lacks 1 elements"):
        run_compaction(spark, make_batch_files(spark, {"a.json": [1, 2, 3]}), tmp_path)


def test_incremental_monthly_summary_matches_full_recompute(spark, lake):
    def make_updates_df(*rows):
        columns = ("socrata_id", "updated_at", "inspection_date", "result")
        records = [
            {"arrival_id": n, "borough": "Bronx", **dict(zip(columns, row))}
            for n, row in enumerate(rows)
        ]
        return table(spark, INSPECTION_UPDATES, records)

    def restate_and_verify(updates_df):
        changes = collect_sorted_tuples(
            merge_and_restate(updates_df, lake.silver, ["arrival_id"]),
            "month",
            "change",
        )
        summary_df = Store(spark, lake.silver).read(MONTHLY)
        assert collect_sorted_tuples(summary_df) == collect_sorted_tuples(
            monthly_trends(read_silver(spark, lake.silver))
        )
        return changes

    assert restate_and_verify(make_updates_df(("a", day(1), None, PASSED))) == [
        (None, "added")
    ]
    merge_records(
        make_updates_df(("b", day(1), day(0), PASSED)), lake.silver, ["arrival_id"]
    )
    dated_update_df = make_updates_df(("a", day(2), day(0), FAILED))
    assert restate_and_verify(dated_update_df) == [(None, "removed"), (1, "changed")]
    assert restate_and_verify(dated_update_df) == []


def test_incremental_history_matches_full_recompute(spark, lake):
    updates_df = table(
        spark, INSPECTION_UPDATES, make_edge_case_tables()["inspection_updates"]
    )
    early_df = updates_df.filter("arrival_id < 0")
    late_df = updates_df.filter("arrival_id >= 0")
    for batch_df in (early_df, late_df, late_df):
        history_df = record_history(batch_df, lake.silver)
    assert_same_rows(
        history_df.collect(), version_history(updates_df.limit(0), updates_df).collect()
    )


def test_load_caps_codegen_method_size_at_jit_limit_during_validation(
    spark, lake, monkeypatch
):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    observed_limits = []
    original_save = ScratchStorage.save

    def spy_on_save(scratch, df):
        if "error_type" in df.columns:
            observed_limits.append(int(spark.conf.get(config_key)))
        return original_save(scratch, df)

    monkeypatch.setattr(ScratchStorage, "save", spy_on_save)
    write_batch_file(lake.inbox, "a.json", [served("a")])
    assert collect_sorted_tuples(
        load_silver(spark, lake.inbox, lake.silver, lake.errors), "accepted"
    ) == [(1,)]
    assert observed_limits == [8000]
    assert spark.conf.get(config_key, None) is None
