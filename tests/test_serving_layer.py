"""Tests for serving queries from a self-contained warehouse and loading tariff releases into it."""

from __future__ import annotations

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import year

from quayledger.plans import loads, releases, runs
from quayledger.tariffs import merge
from quayledger.tariffs.release import Release
from quayledger.tariffs.timeline import build_timeline, read_landed_timeline
from quayledger.warehouse.raw import CORRECTED_TIMELINE, LandedTables, Warehouse
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.support.expected import QUERIES
from tests.support.plans import get_final_plan
from tests.support.tables import make_fact_row, append_to_tables, make_tariff_line, link

CSV_HEADER = "hts8,brief_description,mfn_text_rate,mfn_ad_val_rate,mfn_specific_rate,mfn_other_rate,"
CSV_HEADER += "begin_effect_date,end_effective_date,additional_duty"


@pytest.fixture(scope="module")
def served(spark, rough_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("served")))
    loads.refresh(
        warehouse,
        LandedTables(spark, rough_dir),
        ["raw", "serving"],
        retry_delay=0,
        iso_dir=rough_dir,
    )
    return warehouse


def published(
    output_dir, name: str, rates: dict[str, float], **release_kwargs: object
) -> Release:
    """Write synthetic CSVs and return a Release whose tariff lines are effective from December 2025 through 2030."""
    lines = [
        f"{code},Café,,{rate},,,12/1/2025,12/31/2030," for code, rate in rates.items()
    ]
    (output_dir / f"{name}.csv").write_text(
        "\r\n".join([CSV_HEADER, *lines]), "latin-1"
    )
    (output_dir / f"{name}_links.csv").write_text(
        "\n".join(["line,surcharge", *(f"{code},9903.00.01" for code in rates)])
    )
    return Release(
        str(output_dir / f"{name}.csv"),
        str(output_dir / f"{name}_links.csv"),
        **release_kwargs,
    )


@pytest.mark.parametrize(
    "name", ["country_volume_map", "commodity_monthly_series", "estimated_duty"]
)
def test_dashboard_queries_read_aggregates_without_parsing(spark, served, name):
    plan = get_final_plan(QUERIES[name](spark, served.root))
    assert "_totals" in plan
    assert not any(token in plan for token in ("raw_import", "facts_import", "RLIKE"))


def test_filtered_aggregates_match_landed_table_results(spark, served, rough_dir):
    commodity = QUERIES["commodity_monthly_series"](spark, rough_dir).first().commodity
    filters_by_query = {
        "country_volume_map": ("export", "2025", 1),
        "trade_vs_tariff": (commodity,),
    }
    for name, filters in filters_by_query.items():
        assert_same_rows(
            QUERIES[name](spark, served.root, *filters),
            QUERIES[name](spark, rough_dir, *filters),
        )


def test_build_failing_in_last_stage_is_not_published(
    spark, served, tmp_path, monkeypatch
):
    previous_snapshot = served.current()
    data_dir = append_to_tables(tmp_path, import_hs=[make_fact_row()])
    monkeypatch.setattr(runs, "RETRIES", 0)
    with pytest.raises(Exception, match="nowhere"):
        loads.refresh(
            served,
            LandedTables(spark, data_dir),
            ["raw", "serving"],
            iso_dir=f"{data_dir}/nowhere",
        )
    assert served.table("import_hs").read().count() == 1
    assert served.current() == previous_snapshot
    assert served.raw("import_hs").count() > 1


def test_loading_csv_release_updates_duties_and_charts(spark, tmp_path, monkeypatch):
    data_dir = append_to_tables(
        tmp_path / "data",
        import_hs=[make_fact_row(80, "2025-12"), make_fact_row(80, "2026-01")],
    )
    warehouse_dir = str(tmp_path / "house")
    old_release = published(
        tmp_path,
        "old",
        {"94035010": 0.125, "11111111": 0.5, "22222222": 0.5},
        events=[],
    )
    paths = {
        "schedule_path": old_release.schedule_path,
        "crosswalk_path": old_release.crosswalk_path,
    }
    QUERIES["serving_layer_build"](
        spark, data_dir, retry_delay=0, output_dir=warehouse_dir, events=[], **paths
    )
    assert collect_sorted_tuples(
        QUERIES["estimated_duty"](spark, warehouse_dir), "total_duty"
    ) == [(10.0,), (None,)]

    warehouse = Warehouse(spark, warehouse_dir)
    rates = {"94035010": 0.25, "11111111": 0.5}
    previous_snapshot = warehouse.current()
    new_release = published(
        tmp_path,
        "new",
        rates,
        events=[(date(2026, 1, 9), 0.5)],
        cutoff=date(2026, 1, 31),
    )
    with pytest.raises(ValueError, match="lacks the column"):
        releases.load_release(
            warehouse, Release(new_release.crosswalk_path, new_release.crosswalk_path)
        )
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(releases, "rate_changes", lambda *_: 1 / 0)
        releases.load_release(warehouse, new_release)
    assert warehouse.current() == previous_snapshot

    changes_df = releases.load_release(warehouse, new_release)
    assert collect_sorted_tuples(
        changes_df, "hts6", year("month"), "old_rate", "new_rate", "action"
    ) == [
        ("111111", 2025, 0.5, 0.5, "same"),
        ("111111", 2026, None, 1.0, "added"),
        ("222222", 2025, 0.5, None, "removed"),
        ("940350", 2025, 0.125, 0.25, "changed"),
        ("940350", 2026, None, 0.75, "added"),
    ]
    assert collect_sorted_tuples(
        QUERIES["estimated_duty"](spark, warehouse_dir), "total_duty"
    ) == [(20.0,), (60.0,)]
    assert collect_sorted_tuples(
        QUERIES["trade_vs_tariff"](spark, warehouse_dir), "percent_ad_val_rate"
    ) == [(25.0,), (75.0,)]
    assert spark.newSession().table("staged_tariff_timeline").count() == 4
    assert (
        warehouse.current().versions["import_hs"]
        == previous_snapshot.versions["import_hs"]
    )
    assert (
        collect_sorted_tuples(releases.load_release(warehouse, new_release), "action")
        == [("same",)] * 4
    )


def test_stored_corrected_timeline_requires_no_extra_merge(
    spark, tmp_path, monkeypatch
):
    # Synthetic edge cases: duplicates, missing leading zero, open-ended, null rate or dates, and starting after the cutoff.
    tariff_lines = [
        make_tariff_line("94035010", 0.125, "1/1/2025", "12/31/2030")
    ] * 2 + [make_tariff_line("1011000", 0.25, "2/2/2025", "12/31/9999")]
    tariff_lines += [
        make_tariff_line("22222222", None, "1/1/2025", "3/1/2025"),
        make_tariff_line("33333333", 0.5, None, None),
    ]
    tariff_lines += [make_tariff_line("44444444", 0.5, "6/10/2025", "12/31/2030")]
    crosswalk_rows = [
        link(row["hts8"].zfill(8), "9903.88.01") for row in tariff_lines
    ] + [link(None, None), link("22222222", None)]
    surcharge = make_tariff_line("99038801", 0.25, "3/1/2025", "12/31/2030")
    data_dir = append_to_tables(
        tmp_path / "data",
        tariff_schedule=[*tariff_lines, surcharge],
        tariff_crosswalk=crosswalk_rows,
    )
    release = Release.landed(data_dir, cutoff="2025-06-15")
    warehouse = Warehouse(spark, str(tmp_path / "house"))
    expected = collect_rows(
        build_timeline(
            *release.tables(spark), release.events, release.cutoff, corrected=True
        )
    )
    assert {row["hts6"] for row in expected} >= {"940350", "010110"}

    monkeypatch.setattr(
        merge,
        "prepare_crosswalk",
        prepare_crosswalk_spy := Mock(wraps=merge.prepare_crosswalk),
    )
    releases.load_release(warehouse, release)
    assert_same_rows(warehouse.stored(CORRECTED_TIMELINE), expected)
    # One call for the published timeline, and one for each version of the tariff terms.
    assert prepare_crosswalk_spy.call_count == 3


def test_corrected_timeline_does_not_overwrite_published_timeline(
    spark, tiny_dir, tmp_path
):
    published_rows = collect_rows(
        QUERIES["tariff_timeline_build"](spark, tiny_dir, output_dir=tmp_path)
    )
    QUERIES["tariff_timeline_corrected"](spark, tiny_dir, output_dir=tmp_path)
    assert_same_rows(read_landed_timeline(spark, tmp_path), published_rows)


def test_series_lookup_by_commodity_name(spark, tmp_path):
    descriptions = {
        "000001": "Oak beds",
        "000002": "Oak beds, painted",
        "000003": "Pine beds",
    }
    data_dir = append_to_tables(
        tmp_path,
        import_hs=[
            make_fact_row(commodity=code, i_commodity_sdesc=text)
            for code, text in descriptions.items()
        ],
    )
    assert collect_sorted_tuples(
        QUERIES["commodity_monthly_series"](spark, data_dir, name="BEDS (oak)"),
        "commodity",
    ) == [(1,)]
    for name, error_pattern in (
        ("beds", "ambiguous.*000003 Pine beds"),
        ("x' OR '1", "No commodity"),
    ):
        with pytest.raises(LookupError, match=error_pattern):
            QUERIES["trade_vs_tariff"](spark, data_dir, name=name)
