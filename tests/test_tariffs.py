"""Tests for the tariff timeline, using a synthetic schedule small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import month

from quayledger.tariffs import queries
from quayledger.tariffs.release import Release
from quayledger.tariffs.schedule import load_schedule
from quayledger.tariffs.timeline import write_timeline
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import append_to_tables, make_tariff_line, link

SCHEDULE = [
    make_tariff_line("85183020", 0.0, "1/15/2025", "12/31/2050"),
    make_tariff_line("94035090", 0.02, "02/01/2025", "3/15/2025"),
    make_tariff_line(
        "94035091", 0.5, "1/1/2020", "12/31/2050", mfn_other_rate=9999.999999
    ),
    make_tariff_line("1012100", 0.04, "4/1/2025", "4/30/2025"),
    make_tariff_line("95051000", 0.03, "4/1/2025", "12/31/9999"),
    make_tariff_line("96000000", 0.01, "4/1/2025", "1/1/2025"),
    make_tariff_line(
        "99038815",
        9999.999999,
        "3/1/2025",
        "3/31/2025",
        mfn_text_rate="The duty + 7.5 %, at most 60%",
    ),
]
CROSSWALK = [link("8518.30.20", "9903.88.15"), link("9403.50.90", "9903.00.00")] + [
    link(code, None)
    for code in ("9403.50.91", "0101.21.00", "9505.10.00", "9600.00.00")
]
EVENTS = [("2025-03-20", 0.2), ("2025-02-04", 0.1), ("2025-03-04", 0.9)]
CSV_HEADER = (
    "unit,hts8,brief_description,mfn_text_rate,mfn_ad_val_rate,mfn_specific_rate,mfn_other_rate,"
    "end_effective_date,begin_effect_date,additional_duty"
)


def months(timeline_df) -> list[tuple]:
    return collect_sorted_tuples(
        timeline_df,
        "hts6",
        month("month"),
        "surcharge_rate",
        F.round("effective_ad_val_rate", 9),
    )


def test_published_timeline_shifts_codes_drops_lines_and_forward_fills_surcharges(
    spark, tmp_path
):
    data_dir = append_to_tables(
        tmp_path, tariff_schedule=SCHEDULE, tariff_crosswalk=CROSSWALK
    )
    assert months(
        queries.tariff_timeline_build(
            spark, data_dir, events=EVENTS, cutoff="2025-04-30"
        )
    ) == [
        ("101210", 4, 0.0, 0.24),
        ("851830", 2, 0.0, 0.1),
        ("851830", 3, 0.075, 0.275),
        ("851830", 4, 0.075, 0.2),
        ("940350", 2, 0.075, 0.12),
        ("940350", 3, 0.075, 0.22),
    ]


def test_corrected_timeline_pads_codes_keeps_open_ended_lines_and_expires_surcharges(
    spark, tmp_path
):
    data_dir = append_to_tables(
        tmp_path, tariff_schedule=SCHEDULE, tariff_crosswalk=CROSSWALK
    )
    assert months(
        queries.tariff_timeline_build(
            spark, data_dir, events=EVENTS, cutoff="2025-04-30", corrected=True
        )
    ) == [
        ("010121", 4, 0.0, 0.24),
        ("851830", 2, 0.0, 0.1),
        ("851830", 3, 0.075, 0.275),
        ("851830", 4, 0.0, 0.2),
        ("940350", 2, 0.0, 0.12),
        ("940350", 3, 0.0, 0.22),
        ("950510", 4, 0.0, 0.23),
    ]


def test_rollup_weights_duplicates_without_join_fanout(spark, tmp_path):
    """A naive join of these inputs would produce 2 * 10**12 rows."""
    tariff_lines = [
        make_tariff_line("94035090", 0.1, None, None),
        make_tariff_line("94035090", None, None, None),
        make_tariff_line("99030001", 0.2, None, None),
    ]
    data_dir = append_to_tables(
        tmp_path,
        tariff_schedule=tariff_lines * 10_000,
        tariff_crosswalk=[link("94035090", "99030001")] * 10_000,
    )
    (row,) = queries.tariff_hs6_rollup(spark, data_dir).collect()
    assert (
        row.mfn_ad_val_rate,
        row.surcharge_rate,
        row.effective_ad_val_rate,
    ) == pytest.approx((0.1, 0.2, 0.3))
    assert row.end_effective_date is None


@pytest.fixture
def published(tmp_path):
    rows = [
        'KG,01012100," Café, 6"" wide\nline\\",,0.04,NaN,9999.9,1/31/2024,1/1/2024,',
        "NO,2,,,,,,soon,2/30/2024,",
    ]
    (tmp_path / "schedule.csv").write_bytes(
        "\r\n".join([CSV_HEADER, *rows, ""]).encode("latin-1")
    )
    (tmp_path / "crosswalk.csv").write_bytes(
        "Línea,Recargo\n0101.21.00,9903.88.15\n".encode("latin-1")
    )
    return tmp_path


def test_load_schedule_decodes_latin_1_and_logs_unparseable_dates(
    spark, published, caplog
):
    first_row, second_row = collect_sorted_tuples(
        load_schedule(spark, f"{published}/schedule.csv")
    )
    assert first_row[:7] == (
        "01012100",
        "010121",
        ' Café, 6" wide\nline\\',
        None,
        0.04,
        None,
        9999.9,
    )
    assert first_row[7:] == (date(2024, 1, 1), date(2024, 1, 31), None)
    assert second_row == ("2", "2", *[None] * 8)
    assert "begin_effect_date: 1 unreadable" in caplog.text
    assert "end_effective_date: 1 unreadable" in caplog.text


def test_write_timeline_from_csv_overwrites_previous_output(spark, published):
    input_paths = f"{published}/schedule.csv", f"{published}/crosswalk.csv"
    write_timeline(
        spark, Release(*input_paths, events=[("2020-01-01", 5.0)]), published
    )
    assert months(
        write_timeline(spark, Release(*input_paths, events=[]), published)
    ) == [("010121", 1, 0.0, 0.04)]


def test_rejects_inputs_with_schema_mismatch(spark, published):
    (published / "short.csv").write_text(
        CSV_HEADER.replace("mfn_text_rate", "other") + "\n" + "," * 9 + "\n"
    )
    spark.range(1).toDF("hts8").write.parquet(f"{published}/short.parquet")
    for schedule_file, crosswalk_file, expected_error in [
        ("short.csv", "crosswalk.csv", "mfn_text_rate"),
        ("short.parquet", "crosswalk.csv", "mfn_text_rate"),
        ("schedule.csv", "short.csv", "instead of 2"),
        ("schedule.csv", "short.parquet", "two columns"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            write_timeline(
                spark,
                Release(
                    f"{published}/{schedule_file}", f"{published}/{crosswalk_file}"
                ),
                published,
            )
    with pytest.raises(Exception, match="mfn_text_rate"):
        load_schedule(spark, f"{published}/{{schedule,short}}.csv").collect()
