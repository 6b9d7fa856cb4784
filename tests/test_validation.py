"""Tests for reading, validating and cleaning landed JSON. The malformed input is synthetic."""

import json
import math
import random
from datetime import datetime

from pyspark.sql import functions as F

from pestlake.operators.validation import compute_load_metrics, validate_records
from pestlake.schemas import BRONZE_FILES
from pestlake.sources.json_batches import (
    count_elements,
    read_elements,
    read_json_batches,
)
from pestlake.sources.json_scan import split_json_container, prefilter_array_text
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    make_batch_files,
    served,
    table,
    collect_sorted_tuples,
)

TEN_AM = datetime(2024, 3, 1, 10)
INVALID = "invalid"

TIMESTAMP_CASES = [
    ("2024-03-01T10:00:00.000Z", TEN_AM),
    ("2024-03-01T10:00:00.000", TEN_AM),
    ("2024-03-01", datetime(2024, 3, 1)),
    ("2024-03-01t10:00z", TEN_AM),
    ("2024-03-01_10:00", TEN_AM),
    ("2024-03-01 12:00:00+02:00", TEN_AM),
    ("2024-03-01T09:30-0030", TEN_AM),
    ("2024-03-02T09:59+23:59", TEN_AM),
    ("2024-03-01T10:00:00,5", TEN_AM.replace(microsecond=500_000)),
    ("2024-03-01T10:00:00.123456999Z", TEN_AM.replace(microsecond=123_456)),
    ("2024-03-10T02:30:00", datetime(2024, 3, 10, 2, 30)),
    ("0001-01-01T00:00:00.000", datetime.min),
    ("9999-12-31T23:59:59.999999", datetime.max),
    (1709287200, TEN_AM),
    (1709287200000, TEN_AM),
    ("1709287200.25", TEN_AM.replace(microsecond=250_000)),
    (-1.5, datetime(1969, 12, 31, 23, 59, 58, 500_000)),
    (20_000_000_000, datetime(2603, 10, 11, 11, 33, 20)),
    (20_000_000_001, datetime(1970, 8, 20, 11, 33, 20, 1000)),
    (None, None),
    *[
        (value, INVALID)
        for value in (
            "",
            "2024-3-1",
            "10:00:00",
            "2024-02-30",
            "2024-02-30T00:00:00.000",
            "2024-03-01T24:00:00.000",
            "2024-03-01T10:00:60.000",
            "2024-03-01T10",
            "2024-03-01Z",
            "2024-03-01T10:00+02",
            " 2024-03-01",
            "2024-03-01\n",
            "0000-12-31T00:00:00.000",
            "0001-01-01T00:00+01:00",
            "03/01/2024",
            "٢٠٢٤-٠٣-٠١",
            "1e9",
            10**15,
            1e300,
            True,
            [],
        )
    ],
]

COORDINATE_CASES = [
    ("40.5", 40.5),
    ("\t -73.9\xa0", -73.9),
    (40.723129747, 40.723129747),
    (999, 999.0),
    (True, 1.0),
    ("1e-10", 1e-10),
    ("+.5E1", 5.0),
    ("4.", 4.0),
    ("1_0.2_5", 10.25),
    ("-Infinity", -math.inf),
    ("+iNf", math.inf),
    ("1e999", math.inf),
    ("-nan", math.nan),
    *[
        (value, None)
        for value in (
            "0",
            "-0.0",
            0,
            "1e-11",
            "",
            "n/a",
            "1d",
            "0x1p3",
            "40,5",
            "1__0",
            "_1",
            False,
            {},
        )
    ],
]


def validate(spark, records):
    validated_df = validate_records(
        read_elements(make_batch_files(spark, {"a.json": records}))
    )
    return validated_df.orderBy("pos").collect()


def test_parses_valid_timestamps_and_rejects_invalid_ones(spark):
    rows = validate(
        spark, [served("a", inspection_date=value) for value, _ in TIMESTAMP_CASES]
    )
    parsed = [INVALID if row.error_type else row.inspection_date for row in rows]
    assert list(zip([value for value, _ in TIMESTAMP_CASES], parsed)) == TIMESTAMP_CASES


def test_coordinates_are_cleaned_and_never_rejected(spark):
    rows = validate(
        spark, [served("a", latitude=value) for value, _ in COORDINATE_CASES]
    )
    assert [repr(row.latitude) for row in rows] == [
        repr(expected) for _, expected in COORDINATE_CASES
    ]
    assert not any(row.error_type for row in rows)


def test_trims_strings_and_converts_placeholder_zip_to_null(spark):
    cases = {
        "0": None,
        "\u3000 0\n": None,
        0: None,
        "00000": "00000",
        " \x85": "",
        "\x1fa b ": "\x1fa b",
    }
    rows = validate(spark, [served(" a\t", zip_code=value) for value in cases])
    assert [row.zip_code for row in rows] == list(cases.values())
    assert {(row.socrata_id, row.error_type) for row in rows} == {("a", None)}


def test_validation_reports_all_failed_fields(spark):
    minimal_record = {"socrata_id": "a", "created_at": None, "updated_at": None}
    cases = [
        (served(""), None, None),
        (minimal_record, None, None),
        (served("a", Borough=7, remarks="\0"), None, None),
        (minimal_record | {":id": None}, "ValidationError", "socrata_id"),
        ({":id": "a", ":created_at": None}, "ValidationError", "updated_at"),
        ({}, "ValidationError", "created_at,socrata_id,updated_at"),
        (
            served(7, zip_code=10001, borough=[]),
            "ValidationError",
            "borough,socrata_id,zip_code",
        ),
        (served("a", zip_code=0.0), "ValidationError", "zip_code"),
        (served("a", zip_code=False), "ValidationError", "zip_code"),
        (served("a\0", nta="\0"), "DBError", "nta,socrata_id"),
        (served("a", nta="\0", result=1), "ValidationError", "result"),
        (None, "ValidationError", "record"),
        (json.dumps(served("a")), "ValidationError", "record"),
    ]
    rows = validate(spark, [record for record, *_ in cases])
    assert [(row.error_type, row.failed_fields) for row in rows] == [
        case[1:] for case in cases
    ]


def test_duplicate_json_key_uses_last_value(spark):
    body = '[{":id": 7, ":created_at": null, ":updated_at": null, "\\u003aid": "late"}]'
    assert [(row.socrata_id, row.error_type) for row in validate(spark, body)] == [
        ("late", None)
    ]
    assert collect_sorted_tuples(
        read_json_batches(make_batch_files(spark, {"a.json": body})), "n_keys"
    ) == [(3,)]


def test_file_is_unreadable_unless_single_strict_json_array(spark):
    bodies = [
        "",
        " ",
        "{}",
        "null",
        '"[1]"',
        "[1",
        "[1,]",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "[1]]",
        "[NaN]",
    ]
    bodies += ["['a']", "[01]", '["a\tb"]', "\ufeff[1]", "[1] // note"]
    files_df = make_batch_files(
        spark, {f"{index:02d}.json": body for index, body in enumerate(bodies)}
    )
    rows = read_json_batches(files_df).orderBy("source_file").collect()
    assert [(row.pos, row.kind, row.raw) for row in rows] == [
        (-1, "unreadable", body) for body in bodies
    ]
    assert set(collect_sorted_tuples(count_elements(files_df), "elements")) == {(None,)}


def test_preserves_raw_element_text(spark):
    elements = [
        '{"b": 1.0, "a": [{"c": "]},\\"\\\\"}], "n": null}',
        "1e400",
        '"\\ud800"',
        "null",
        "[ ]",
        "9" * 50,
    ]
    files_df = make_batch_files(
        spark, {"a.json": "\r\n[ " + " ,\n\t".join(elements) + " ]\n"}
    )
    rows = read_json_batches(files_df).orderBy("pos").collect()
    assert [row.raw for row in rows] == elements
    assert [(row.kind, row.n_keys) for row in rows] == [("object", 3)] + [
        ("other", None)
    ] * 5


SPARK_PARSER_LIMIT_CASES = {
    "13 deep": "[" * 12 + "]" * 12,
    "1000 deep": "[" * 1000 + "]" * 1000,
    "50000 deep": '{"a":' * 50_000 + "1" + "}" * 50_000,
    "long number": "1" * 1001,
    "long key": json.dumps({"k" * 50_001: 1}),
    "long string": json.dumps("s" * 20_000_001),
    "many escapes": json.dumps('\\"\n' * 200_000),
    "repeated key": '{"a": 1, "a": 2}',
}


def test_element_exceeding_parser_limits_does_not_affect_other_elements(spark):
    def make_record_json(field_name, raw_value):
        return json.dumps(served(field_name))[:-1] + f', "{field_name}": {raw_value}}}'

    other_elements = [
        "1e400",
        "0." + "12" * 22,
        '"\\ud83d"',
        make_record_json("zip_code", "10001.0"),
    ]
    elements_by_file = {
        f"{name}.json": [
            *other_elements,
            make_record_json("nta", '" é "'),
            make_record_json("extra", edge_case),
        ]
        for name, edge_case in SPARK_PARSER_LIMIT_CASES.items()
    }
    files_df = make_batch_files(
        spark,
        {
            name: f"[{', '.join(elements)}]"
            for name, elements in elements_by_file.items()
        },
    )
    validated_df = validate_records(read_elements(files_df, with_raw=True))

    expected_errors = [
        *["record: not_an_object"] * 3,
        "zip_code: not_a_string",
        None,
        None,
    ]
    assert collect_sorted_tuples(
        validated_df, "source_file", "pos", "raw", "error", "nta"
    ) == [
        (name, pos, raw, expected_errors[pos], "é" if pos == 4 else None)
        for name in sorted(elements_by_file)
        for pos, raw in enumerate(elements_by_file[name])
    ]
    assert set(collect_sorted_tuples(count_elements(files_df), "elements")) == {(6,)}


def test_fallback_scanner_matches_default_parser(spark):
    bronze_df = table(spark, BRONZE_FILES, make_edge_case_tables()["bronze_files"])
    duplicate_key_df = bronze_df.withColumn(
        "body", F.regexp_replace("body", r"\}\s*\]\z", '},{"a":0,"a":0}]')
    )
    default_df, fallback_df = (
        validate_records(read_elements(files_df, with_raw=True))
        for files_df in (bronze_df, duplicate_key_df)
    )
    assert_same_rows(
        fallback_df.filter("""NOT raw <=> '{"a":0,"a":0}'""").collect(),
        default_df.collect(),
    )


def test_scanner_matches_json_loads_on_fuzzed_arrays():
    rng = random.Random(0)
    tokens = [*"[[]]{}:,,", '"a"', '"a":', "1", "-", ".5", "0", "null", " "]
    for _ in range(50_000):
        text = f"[{''.join(rng.choices(tokens, k=rng.randrange(7)))}]"
        try:
            expected = json.loads(text)
        except ValueError:
            expected = None
        elements = split_json_container(text, "[")
        assert (elements and list(map(json.loads, elements))) == expected, text


def test_metrics_include_empty_arrays_and_exclude_other_file_extensions(spark):
    files = {
        "a.json": [served("a")] * 31 + [1],
        "b.json": [],
        "c.json": "",
        "d.JSON": [1],
        "e.json.tmp": [1],
    }
    metrics_df = compute_load_metrics(
        validate_records(read_elements(make_batch_files(spark, files)))
    )
    rows = collect_sorted_tuples(
        metrics_df, "source_file", "accepted", "errors", "error_rate"
    )
    assert [(*row[:3], str(row[3])) for row in rows] == [
        ("a.json", 31, 1, "3.13"),
        ("b.json", 0, 0, "None"),
        ("c.json", 0, 1, "100.00"),
    ]


def test_truncated_file_is_rejected_without_parsing(spark):
    # The malformed files are synthetic.
    bodies = {"cut.json": '[{"a": 1}', "inner.json": "[[1]", "whole.json": "[1] \r\n\t"}
    files_df = make_batch_files(spark, bodies)
    prefiltered_df = files_df.filter(prefilter_array_text(files_df.body).isNotNull())
    assert sorted(row.source_file for row in prefiltered_df.collect()) == [
        "inner.json",
        "whole.json",
    ]
    elements_df = read_elements(files_df, with_raw=True).select(
        "source_file", "pos", "raw"
    )
    assert sorted(elements_df.collect()) == [
        ("cut.json", -1, bodies["cut.json"]),
        ("inner.json", -1, bodies["inner.json"]),
        ("whole.json", 0, "1"),
    ]
