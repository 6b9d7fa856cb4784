import pytest
from pyspark.sql import functions as F

from pestlake.sources import store as store_module
from pestlake.sources.store import ConcurrentWriteError, Store, Table
from tests.support import collect_sorted_tuples

PAIRS = Table("pairs", {"id": "bigint", "value": "int"}, key=["id"])


def pairs(spark, start, end, value):
    return spark.range(start, end, numPartitions=1).withColumn("value", F.lit(value))


def test_changes_are_invisible_until_committed(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    writer.replace(PAIRS, pairs(spark, 0, 1, 5))
    reader = Store(spark, str(tmp_path))
    writer.commit()

    assert reader.read(PAIRS).dtypes == list(PAIRS.columns.items())
    assert reader.read(PAIRS).isEmpty()
    assert collect_sorted_tuples(Store(spark, str(tmp_path)).read(PAIRS)) == [(0, 5)]


def test_conflicting_commit_fails_and_leaves_store_unchanged(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.notes["by"], second_writer.notes["by"] = "first", "second"
    first_writer.commit()
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit()
    assert Store(spark, str(tmp_path)).notes == {"by": "first"}


def test_store_opens_latest_version(spark, tmp_path):
    for version in range(20):
        store = Store(spark, str(tmp_path))
        assert store.version == version
        store.commit()


@pytest.mark.parametrize("first_rows, first_part_is_kept", [(50_000, True), (5, False)])
def test_part_compaction_keeps_latest_row_per_key(
    spark, tmp_path, monkeypatch, first_rows, first_part_is_kept
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    store = Store(spark, str(tmp_path))
    store.append(PAIRS, pairs(spark, 0, first_rows, 0))
    (first_part,) = store.parts(PAIRS)
    for value in (1, 2, 3):
        store.append(PAIRS, pairs(spark, value, value + 2, value))

    assert len(store.parts(PAIRS)) <= 2
    assert (first_part in store.parts(PAIRS)) == first_part_is_kept
    assert store.read(PAIRS).count() == first_rows
    assert collect_sorted_tuples(store.read(PAIRS).filter("id < 5")) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]


def test_superseded_parts_excludes_current_and_uncommitted_parts(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for value in (1, 2):
        store.replace(PAIRS, pairs(spark, 0, 1, value))
        store.commit()
    store.append(PAIRS, pairs(spark, 0, 1, 3))

    (part_path,) = Store(spark, str(tmp_path)).superseded_parts()
    assert collect_sorted_tuples(spark.read.parquet(part_path)) == [(0, 1)]


def test_file_name_filter_is_applied_only_when_buckets_can_be_pruned(
    spark, tmp_path, capsys
):
    table = Table("bucketed", PAIRS.columns, key=["id"], bucket_by=["id"])
    store = Store(spark, str(tmp_path))
    store.append(table, pairs(spark, 0, 300, 1))
    for key_count, expect_pruning in ((1, True), (200, False)):
        matched_df = store.matching(table, pairs(spark, 0, key_count, 2))
        assert collect_sorted_tuples(matched_df) == collect_sorted_tuples(
            pairs(spark, 0, key_count, 1)
        )
        matched_df.explain("formatted")
        plan = capsys.readouterr().out
        assert ("file_name#" in plan, "regexp_extract" in plan) == (
            expect_pruning,
            False,
        )
