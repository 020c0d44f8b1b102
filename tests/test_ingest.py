"""Tests for the ingest jobs using small synthetic responses, including malformed ones."""

from __future__ import annotations

import json

import pytest

from quayledger.ingest import queries
from quayledger.ingest.annual import read_landed_annual
from quayledger.ingest.monthly import read_landed_monthly
from quayledger.sources import saved_bodies
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import (
    make_codelist_response,
    make_data_xml,
    append_to_tables,
    make_monthly_response,
    make_obs_xml,
    make_sdmx_response,
    make_series_xml,
    make_complete_pull,
)

INDICATOR_CODELIST = make_codelist_response(
    "CL_TS_INDICATOR",
    {"VALUE": "Trade value", "RATE": "Tariff (%)", "N": "Tariff lines"},
)
REPORTER_CODELIST = make_codelist_response(
    "CL_TS_COUNTRY", {"USA": "United States", "ATL": "Atlantis"}
)
COUNTRY_CODELIST = make_codelist_response(
    "CL_COUNTRY", {"840": "United States", "84": "Part", "004": "A", "008": "B"}
)


def make_single_row_body(value: str) -> list:
    return [["ALL_VAL_MO", "E_COMMODITY"], [value, "1*"]]


def get_reject_reasons(spark, landing_dir, table_name: str) -> list[str]:
    rejects_df = spark.read.parquet(f"{landing_dir}/rejects/{table_name}")
    return [
        reason
        for _, reason in collect_sorted_tuples(
            rejects_df, "response_id", "reject_reason"
        )
    ]


def test_maps_columns_by_name_and_preserves_unknown_columns(spark, tmp_path):
    body = [
        ["NEW", "ALL_VAL_MO", "PORT", "PORT", "E_COMMODITY"],
        ["x", None, "0101", "second", "1*"],
    ]
    data_dir = append_to_tables(
        tmp_path / "data", monthly_responses=make_complete_pull(1, body)
    )
    landed_df = queries.monthly_trade_ingest(spark, data_dir, output_dir=tmp_path)
    assert collect_sorted_tuples(
        landed_df, "row_no", "place", "commodity", "value_mo"
    ) == [(1, "0101", None, None)]
    assert read_landed_monthly(spark, tmp_path).first().other_columns == {"NEW": "x"}
    assert (
        tmp_path / "monthly_trade/flow=export/geo_level=port/req_year=2024"
    ).is_dir()


def test_ingests_all_rows_of_large_response(spark, tmp_path):
    body = [["ALL_VAL_MO", "CTY_NAME", "ECHO"]] + [
        [str(n), 'quoted "name"', "1*"] for n in range(200_000)
    ]
    landed_df = queries.monthly_trade_ingest(
        spark, append_to_tables(tmp_path, monthly_responses=make_complete_pull(1, body))
    )
    assert landed_df.filter("row_no = value_mo + 1").count() == 200_000


def test_ingests_only_complete_pulls(spark, tmp_path):
    retried_pull = [
        *make_complete_pull(1, make_single_row_body("first")),
        make_monthly_response(1, 1, make_single_row_body("retried"), minute=5),
    ]
    failed_pull = make_complete_pull(2, make_single_row_body("failed"))[:8] + [
        make_monthly_response(2, 9, None, http_status=None),
        make_monthly_response(2, 9, make_single_row_body("x"), http_status=500),
        make_monthly_response(2, 9, ""),
        make_monthly_response(2, 9, '[["A"],[1]]'),
        make_monthly_response(2, 9, [["A", "B"], ["1"]]),
    ]
    data_dir = append_to_tables(
        tmp_path / "data",
        monthly_responses=retried_pull
        + failed_pull
        + make_complete_pull(3, make_single_row_body("unfinished"))[:7],
    )

    assert collect_sorted_tuples(
        queries.monthly_trade_ingest(spark, data_dir, output_dir=tmp_path), "value_mo"
    ) == [("retried",)]
    expected = ["no_answer", "http_500", "empty_body", "malformed_json", "ragged_rows"]
    assert get_reject_reasons(spark, tmp_path, "monthly_responses") == expected
    rejected_pulls_df = spark.read.parquet(f"{tmp_path}/rejects/monthly_pulls").select(
        "pull_id", "missing_prefixes", "reason"
    )
    assert collect_sorted_tuples(rejected_pulls_df) == [
        (2, "9*", "failed_request"),
        (3, "8* 9*", "unfinished"),
    ]


def test_rerun_overwrites_only_loaded_year_partitions(spark, tmp_path):
    def write_responses(value: str) -> str:
        pulls = make_complete_pull(
            1, make_single_row_body(value), req_year=2023
        ) + make_complete_pull(2, make_single_row_body(value), req_year=2024)
        return append_to_tables(tmp_path / value, monthly_responses=pulls)

    queries.monthly_trade_ingest(spark, write_responses("old"), output_dir=tmp_path)
    queries.monthly_trade_ingest(
        spark, write_responses("new"), ["export"], ["port"], [2024], output_dir=tmp_path
    )
    assert collect_sorted_tuples(
        read_landed_monthly(spark, tmp_path), "req_year", "all_val_mo"
    ) == [(2023, "old"), (2024, "new")]
    with pytest.raises(ValueError, match="Unknown level"):
        queries.monthly_trade_ingest(spark, write_responses("new"), levels=["county"])


def test_codelist_ingest_keeps_latest_name_and_rejects_malformed_xml(spark, tmp_path):
    latest_codes_xml = (
        '<Code id="01"><Name> A &amp; B\n</Name><Name>Second</Name></Code>'
    )
    latest_codes_xml += '<Code id="01"/><Code><Name>No id</Name></Code>'
    response_to_truncate = make_codelist_response("CL", {"03": "Lost"}, minute=9)
    responses = [
        make_codelist_response("CL", latest_codes_xml, minute=5),
        make_codelist_response("CL", {"01": "Earlier", "02": "Only here"}),
        response_to_truncate | {"body": response_to_truncate["body"][:-3]},
    ]
    codes_df = queries.codelist_ingest(
        spark,
        append_to_tables(tmp_path / "data", sdmx_responses=responses),
        output_dir=tmp_path,
    )
    assert collect_sorted_tuples(codes_df) == [
        ("CL", "01", "A & B", None),
        ("CL", "02", "Only here", "en"),
    ]
    assert get_reject_reasons(spark, tmp_path, "codelists") == ["malformed_xml"]


def test_invalid_observation_rejects_entire_response(spark, tmp_path):
    valid_obs = make_obs_xml("2020", "1.5E+1", PARTNER="LAST", EXTRA="kept")
    bodies_by_reason = {
        None: make_data_xml(
            make_series_xml(
                valid_obs,
                make_obs_xml("2021", "NaN"),
                INDICATOR="VALUE",
                PARTNER="FIRST",
            )
        ),
        "malformed_xml": make_data_xml(make_series_xml(valid_obs, INDICATOR="VALUE"))
        + "<more/>",
        "no_series": make_data_xml(),
        "series_without_key": make_data_xml(make_series_xml(valid_obs)),
        "series_without_observations": make_data_xml(
            make_series_xml(valid_obs, INDICATOR="VALUE"), make_series_xml(FREQ="A")
        ),
        "observation_without_dimension": make_data_xml(
            make_series_xml(valid_obs, "<generic:Obs/>", INDICATOR="VALUE")
        ),
        "observation_without_attributes": make_data_xml(
            make_series_xml(valid_obs.replace("Attributes", "X"), INDICATOR="VALUE")
        ),
        "unreadable_value": make_data_xml(
            make_series_xml(valid_obs, make_obs_xml("2021", "n/a"), INDICATOR="VALUE")
        ),
    }
    data_dir = append_to_tables(
        tmp_path / "data",
        sdmx_responses=[
            INDICATOR_CODELIST,
            *(make_sdmx_response("trade", body) for body in bodies_by_reason.values()),
        ],
    )
    landed_df = queries.annual_indicator_ingest(spark, data_dir, output_dir=tmp_path)
    assert collect_sorted_tuples(landed_df, "time_period", "partner", "obs_value") == [
        ("2020", "LAST", 15.0),
        ("2021", "FIRST", None),
    ]
    assert read_landed_annual(spark, tmp_path).filter(
        "partner = 'LAST'"
    ).first().other_fields == {"EXTRA": "kept"}
    assert (
        get_reject_reasons(spark, tmp_path, "annual_indicators")
        == list(bodies_by_reason)[1:]
    )


def test_annual_rerun_with_narrower_scope_overwrites_both_datasets(spark, tmp_path):
    def make_response(dataset: str, reporter: str, indicator_code: str) -> dict:
        series_xml = make_series_xml(
            make_obs_xml("2019", "1"),
            make_obs_xml("2020", "2"),
            REPORTER=reporter,
            INDICATOR=indicator_code,
        )
        return make_sdmx_response(dataset, make_data_xml(series_xml))

    responses = [
        make_response("trade", "USA", "VALUE"),
        make_response("tariff", "ATL", "RATE"),
        make_response("tariff", "USA", "N"),
    ]
    data_dir = append_to_tables(
        tmp_path / "data",
        sdmx_responses=[INDICATOR_CODELIST, REPORTER_CODELIST, *responses],
    )
    assert (
        queries.annual_indicator_ingest(spark, data_dir, output_dir=tmp_path).count()
        == 4
    )
    filtered_df = queries.annual_indicator_ingest(
        spark, data_dir, 2020, 2020, "United States", output_dir=tmp_path
    )
    assert collect_sorted_tuples(filtered_df, "dataset", "reporter", "time_period") == [
        ("trade", "USA", "2020")
    ]
    with pytest.raises(ValueError, match="no reporter named"):
        queries.annual_indicator_ingest(
            spark, data_dir, reporter_name="Nowhere", output_dir=tmp_path
        )


def test_partner_rerun_preserves_other_partner_partitions(spark, tmp_path):
    def write_responses(value: str, *partners: str) -> str:
        series_key = {"FREQ": "A", "REPORTER": "840", "DATATYPE": "Reported"}
        body = make_data_xml(
            *(
                make_series_xml(
                    make_obs_xml("2020", value), PARTNER=partner, **series_key
                )
                for partner in partners
            )
        )
        return append_to_tables(
            tmp_path / value,
            sdmx_responses=[
                COUNTRY_CODELIST,
                make_sdmx_response("partner_tariff", body),
            ],
        )

    initial_dir = write_responses("1", "004", "008", "84", "840", "999")
    queries.partner_tariff_ingest(spark, initial_dir, output_dir=tmp_path)
    landed_df = queries.partner_tariff_ingest(
        spark, write_responses("2", "008"), output_dir=tmp_path
    )
    assert collect_sorted_tuples(landed_df, "partner", "obs_value") == [
        ("004", 1.0),
        ("008", 2.0),
    ]
    assert (tmp_path / "partner_tariffs/reporter=840/partner=004").is_dir()
    assert queries.partner_tariff_ingest(
        spark, initial_dir, reporter_name="Nowhere"
    ).isEmpty()
    assert queries.partner_tariff_ingest(
        spark, initial_dir, datatype="Estimated"
    ).isEmpty()


def test_reads_saved_response_files(spark, tmp_path):
    (tmp_path / "good.json").write_text(
        json.dumps(make_single_row_body("12"), indent=2)
    )
    (tmp_path / "cut.json").write_text('[["ALL_VAL_MO"')
    (tmp_path / "data.xml").write_text(
        make_data_xml(make_series_xml(make_obs_xml("2020", "1.5"), PARTNER="CÔTE")),
        "utf-8",
    )
    (tmp_path / "codes.xml").write_text(REPORTER_CODELIST["body"])
    assert collect_sorted_tuples(
        saved_bodies.read_monthly_files(spark, f"{tmp_path}/*.json"), "all_val_mo"
    ) == [("12",)]
    observations_df = saved_bodies.read_observation_files(
        spark, f"{tmp_path}/data.xml", ["partner", "time_period"]
    )
    assert collect_sorted_tuples(
        observations_df, "partner", "time_period", "obs_value"
    ) == [("CÔTE", "2020", 1.5)]
    assert collect_sorted_tuples(
        saved_bodies.read_codelist_files(spark, f"{tmp_path}/codes.xml"), "code"
    ) == [("ATL",), ("USA",)]


def test_rerun_clears_rejects_only_for_reloaded_years(spark, tmp_path):
    failed_responses = [
        make_monthly_response(year, 1, "", req_year=year) for year in (2023, 2024)
    ]
    for name, responses in (
        ("first", failed_responses),
        ("again", make_complete_pull(1, make_single_row_body("5"))),
    ):
        queries.monthly_trade_ingest(
            spark,
            append_to_tables(tmp_path / name, monthly_responses=responses),
            output_dir=tmp_path,
        )
    for name in ("monthly_responses", "monthly_pulls"):
        assert collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/rejects/{name}"), "req_year"
        ) == [(2023,)]


def test_rejects_unexpected_prefix_unless_requested(spark, tmp_path):
    responses = [
        *make_complete_pull(1, make_single_row_body("1")),
        make_monthly_response(1, 0, make_single_row_body("0")),
    ]
    data_dir = append_to_tables(tmp_path / "data", monthly_responses=responses)
    assert (
        queries.monthly_trade_ingest(spark, data_dir, output_dir=tmp_path).count() == 1
    )
    assert get_reject_reasons(spark, tmp_path, "monthly_responses") == [
        "unexpected_prefix"
    ]
    assert (
        queries.monthly_trade_ingest(
            spark, data_dir, prefixes=[f"{digit}*" for digit in range(10)]
        ).count()
        == 2
    )


def test_handles_xml_comments_processing_instructions_and_cdata(spark, tmp_path):
    names_by_code = {
        "A": "United<!-- </Structure> --> States",
        "B": "At<?pi x?>lan<![CDATA[<!--tis--></Structure>]]>!",
    }
    malformed_codes = [
        '<Code <!-- in a tag --> id="C"/>',
        '<Code id="D"/><!-- a -- b -->',
    ]
    data_dir = append_to_tables(
        tmp_path,
        sdmx_responses=[
            make_codelist_response("L", codes)
            for codes in (names_by_code, *malformed_codes)
        ],
    )
    actual = collect_sorted_tuples(
        queries.codelist_ingest(spark, data_dir), "code", "name"
    )
    assert actual == [("A", "United States"), ("B", "Atlan<!--tis--></Structure>!")]
