import pytest

from pestlake import cli
from pestlake.jobs.silver import read_silver
from pestlake.sources.datasets import table_path
from tests.awkward_data import write_data_folder
from tests.support import day, write_batch_file, served, collect_sorted_tuples


def test_imported_table_supports_load_refresh_and_checks(spark, lake, tmp_path, capsys):
    def run_cli(*command):
        return cli.main([*command, "--lake", str(tmp_path)])

    existing_row = {
        "id": 7,
        "socrata_id": "a",
        "borough": "Bronx",
        "inspection_date": day(0),
    }
    data_dir = write_data_folder(tmp_path, {"inspections": [existing_row]})
    write_batch_file(lake.inbox, "a.json", [served("undated", borough="Bronx")])

    assert run_cli("init", "--inspections", table_path(data_dir, "inspections")) == 0
    assert run_cli("daily") == 0
    assert (
        "1 files loaded: 1 records accepted, 0 quarantined" in capsys.readouterr().out
    )
    assert collect_sorted_tuples(
        read_silver(spark, lake.silver), "id", "socrata_id"
    ) == [(7, "a"), (8, "undated")]
    assert run_cli("check-gold", "--refreshed") == 0
    with pytest.raises(LookupError, match="has not been built"):
        run_cli("check-gold")
    assert run_cli("refresh-gold", "--strict") == 1
    assert "monthly: 1 rows break NOT NULL" in capsys.readouterr().err


def test_init_rejects_table_with_duplicate_keys(spark, lake, tmp_path):
    rows = [{"id": 1, "socrata_id": "a"}, {"id": 2, "socrata_id": "a"}]
    existing_path = table_path(
        write_data_folder(tmp_path, {"inspections": rows}), "inspections"
    )
    assert (
        cli.main(["init", "--lake", str(tmp_path), "--inspections", existing_path]) == 1
    )
    assert read_silver(spark, lake.silver).isEmpty()


def test_query_writes_result_to_output_path(spark, data_root, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "query",
                "check_not_null",
                "--data",
                f"{data_root}/sf0.001",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 14
