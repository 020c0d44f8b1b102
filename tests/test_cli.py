from __future__ import annotations

import json

import pytest

from quayledger.cli import main


def test_list_describes_every_query(capsys):
    main(["list"])
    assert "top_partners(top)\n    The ``top`` countries" in capsys.readouterr().out


def test_run_prints_page_as_json_records(spark, sample_dir, capsys):
    main(
        [
            "run",
            "port_trade_page",
            sample_dir,
            'requests=[{"data_type": "export", "limit": 200}]',
            "--format",
            "json",
        ]
    )
    assert [record["row_no"] for record in json.loads(capsys.readouterr().out)] == list(
        range(1, 201)
    )


def test_run_warns_when_output_is_truncated(spark, tiny_dir, capsys):
    main(["run", "top_partners", tiny_dir, "--format", "json", "--rows", "2"])
    captured = capsys.readouterr()
    assert (len(json.loads(captured.out)), captured.err) == (
        2,
        "Only the first 2 rows are shown.\n",
    )


def test_save_writes_all_rows_and_does_not_overwrite(spark, tiny_dir, tmp_path):
    command = ["run", "staged_export_state", tiny_dir, "--save", f"{tmp_path}/result"]
    main(command)
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    source_df = spark.read.parquet(f"{tiny_dir}/export_state.parquet")
    assert saved_df.count() == source_df.count()
    with pytest.raises(Exception, match="already exists"):
        main(command)


@pytest.mark.parametrize(
    "arguments",
    [["unheard_of", "."], ["top_partners", ".", "k=3"], ["top_partners", ".", "3"]],
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments])
