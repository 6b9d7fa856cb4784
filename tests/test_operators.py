"""Tests that compare the relational operators against row-by-row reference implementations."""

import itertools
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from pestlake.functions.measures import rate
from pestlake.jobs.silver import create_silver, merge_records, read_silver
from pestlake.operators.checks import ColumnExpectations, check_constraints, run_checks
from pestlake.operators.ordered import (
    SlicedWindow,
    largest,
    nearest_non_null,
    add_row_numbers,
    running_min,
    top_k,
    total,
)
from pestlake.schemas import INSPECTIONS, RECORD
from tests.support import assert_same_rows, day, table, collect_sorted_tuples

GROUPED_COLUMNS = {
    "name": "string",
    "place": "double",
    "turn": "int",
    "value": "bigint",
}


def test_rate_uses_exact_half_up_rounding(spark):
    pairs_df = spark.range(1, 201).select(
        "id", F.explode(F.sequence(F.lit(0), 2 * F.col("id"))).alias("n")
    )
    for denominator, numerator, percent in pairs_df.withColumn(
        "rate", rate(F.col("n"), F.col("id"))
    ).collect():
        assert percent == (Decimal(100 * numerator) / denominator).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_merge_matches_sequential_upserts_for_all_version_sequences(
    spark, lake, tmp_path
):
    existing_rows, updates, expected = [], [], {}
    sequences = [
        seq for n in range(1, 6) for seq in itertools.product([None, 1, 2, 3], repeat=n)
    ]
    for versions, has_existing_row in itertools.product(sequences, (False, True)):
        key = f"{versions} {has_existing_row}"
        rows = [
            {
                "socrata_id": key,
                "updated_at": version and day(version),
                "pos": arrival_index,
            }
            for arrival_index, version in enumerate(versions)
        ]
        if has_existing_row:
            existing_rows.append({"id": 10 * len(existing_rows), **rows.pop(0)})
        updates += rows
        current_index = 0
        for arrival_index, version in enumerate(versions):
            if (
                version
                and versions[current_index]
                and versions[current_index] < version
            ):
                current_index = arrival_index
        expected[key] = current_index
    random.Random(0).shuffle(updates)

    table(spark, {**INSPECTIONS, "pos": "int"}, existing_rows).write.parquet(
        f"{tmp_path}/existing"
    )
    create_silver(spark, lake.silver, f"{tmp_path}/existing")
    merge_records(
        table(spark, {**RECORD, "pos": "int"}, updates * 2), lake.silver, ["pos"]
    )
    merged = read_silver(spark, lake.silver, lineage=True).collect()

    assert sorted((row.socrata_id, row.pos) for row in merged) == sorted(
        expected.items()
    )
    ids = {row.socrata_id: row.id for row in merged}
    old_ids = {row["socrata_id"]: row["id"] for row in existing_rows}
    assert ids.items() >= old_ids.items()
    assert len(set(ids.values())) == len(ids)
    id_offsets = sorted(
        ids[key] - max(old_ids.values()) for key in ids.keys() - old_ids.keys()
    )
    assert id_offsets == list(range(1, len(id_offsets) + 1))


def make_skewed_rows():
    rng = random.Random(1)
    group_keys = [("hot", 0.0)] * 4 + [
        ("hot", -0.0),
        (None, None),
        (None, 1.0),
        ("é\0", float("inf")),
    ]
    rows = [
        dict(zip(GROUPED_COLUMNS, (*rng.choice(group_keys), i))) for i in range(-1, 600)
    ]
    rows += [
        {"name": f"small {i // 2}", "place": 1.0, "turn": i} for i in range(600, 640)
    ]
    rows[0]["turn"] = None
    return [
        row | {"value": rng.randrange(100) if rng.random() < 0.15 else None}
        for row in rows
    ]


def test_sliced_window_matches_row_by_row_reference(spark, tiny_slices):
    rows, value = make_skewed_rows(), F.col("value")
    df = table(spark, GROUPED_COLUMNS, rows).repartition(5)
    window = SlicedWindow.fit(df, ["name", "place"], ["turn"])
    result_df = window.add(
        df,
        sum_before=total(value, "before"),
        sum_all=total(value, "all"),
        min_after=running_min(value, "after"),
        max_all=largest(value, "all"),
        previous=nearest_non_null(value, "before"),
        following=nearest_non_null(value, "after"),
    )

    groups, expected = defaultdict(list), []
    for row in rows:
        groups[row["name"], row["place"]].append(row)
    for group_rows in groups.values():
        for index, row in enumerate(group_rows):
            before, after, all_values = (
                [
                    frame_row["value"]
                    for frame_row in frame
                    if frame_row["value"] is not None
                ]
                for frame in (group_rows[:index], group_rows[index + 1 :], group_rows)
            )
            nearest = (next(reversed(before), None), next(iter(after), None))
            extremes = (min(after, default=None), max(all_values, default=None))
            expected.append(
                (*row.values(), sum(before), sum(all_values), *extremes, *nearest)
            )
    assert len(window.cuts) > 50
    assert_same_rows(result_df.collect(), expected)


def test_slice_size_is_bounded_for_single_hot_key(spark):
    df = spark.range(1_000_000).select(
        F.lit("citywide").alias("feed"), F.lit(1).alias("instant"), "id"
    )
    window = SlicedWindow.fit(df, ["feed"], ["instant", "id"])
    sliced_df = window.sliced(df)
    assert (
        sliced_df.groupBy(sliced_df.columns[-1]).count().agg(F.max("count")).first()[0]
        < 200_000
    )
    assert (
        add_row_numbers(df, ["feed"], ["instant", "id"], "number")
        .filter("number != id")
        .isEmpty()
    )


def test_top_k_ranks_across_all_partitions(spark):
    df = spark.range(1000, numPartitions=13).select(
        "id", (F.col("id") % 3).alias("group")
    )
    top_df = top_k(df, ["group"], [F.desc("id")], 2, "rank")
    assert collect_sorted_tuples(top_df, "id", "rank") == [
        (994, 2),
        (995, 2),
        (996, 2),
        (997, 1),
        (998, 1),
        (999, 1),
    ]


def test_each_check_type_detects_violations(spark):
    df = table(
        spark,
        {"name": "string"},
        [{"name": name} for name in ("a", "a", "a", "X", "", None, None)],
    )
    report_df = run_checks(
        df,
        {
            "name": ColumnExpectations(
                not_null=True, unique=True, accepted_values=["a", "x"]
            )
        },
    )
    assert collect_sorted_tuples(report_df, "check_name", "failures", "passed") == [
        ("accepted_values", 2, False),
        ("not_null", 2, False),
        ("unique", 1, False),
    ]
    assert collect_sorted_tuples(check_constraints(df, ["name"])) == [(7, 2, 3)]
