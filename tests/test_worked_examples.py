"""Report tests on synthetic rows with hand-computed results, covering ties, nulls, division by zero and boundary values."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.support.compare import collect_sorted_tuples
from tests.support.expected import QUERIES
from tests.support.tables import (
    make_fact_row,
    indicator,
    append_to_tables,
    make_tariff_line,
    link,
)

NOV = date(2023, 11, 1)
DEC = date(2023, 12, 1)
JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)
BEDS = 940350
SUBTOTAL = {"dist_name": "TOTAL FOR ALL DISTRICTS", "district": "-"}
OTHER_COUNTRY = {"cty_code": 1000, "cty_name": "ATLANTIS"}
# An open-ended 12.5% MFN rate, plus a 25% surcharge effective January 2024.
TARIFF_TABLES = {
    "tariff_schedule": [
        make_tariff_line("94035010", 0.125, "1/1/2023", "12/31/9999"),
        make_tariff_line("99030001", 0.25, "1/1/2024", "1/1/2030"),
    ],
    "tariff_crosswalk": [link("9403.50.10", "9903.00.01")],
}


def priced(
    value: float, quantity: float = 1, month: str = "2024-01", **cells: object
) -> dict:
    return make_fact_row(
        value, month, gen_qy1_mo=quantity, **{"unit_qy1": "KG", **cells}
    )


# Maps each query name to (input tables, parameters, expected rows in sorted order).
EXAMPLES = {
    "estimated_duty": (
        {
            "import_hs": [
                make_fact_row(80, month)
                for month in ("2022-12", "2023-12", "2026-01", "2026-02")
            ],
            **TARIFF_TABLES,
        },
        {"events": [("2026-01-20", 0.5)], "cutoff": "2026-01-31"},
        [
            (BEDS, date(2022, 12, 1), 80.0, None, None, None, None, None),
            (BEDS, DEC, 80.0, 0.125, 10.0, 0.0, 0.0, 10.0),
            (BEDS, date(2026, 1, 1), 80.0, 0.875, 10.0, 20.0, 40.0, 70.0),
            (BEDS, date(2026, 2, 1), 80.0, None, None, None, None, None),
        ],
    ),
    "stream_port_duty": (
        {
            "import_port": [
                make_fact_row(80, "2026-01"),
                make_fact_row(20, "2026-01", "010101"),
            ],
            **TARIFF_TABLES,
        },
        {"events": [], "cutoff": "2026-12-31"},
        [(2704, date(2026, 1, 1), 100.0, 20.0, 30.0)],
    ),
    "blanket_duty_scenarios": (
        {
            "import_hs": [make_fact_row(80), make_fact_row(7, commodity="940399")],
            **TARIFF_TABLES,
        },
        {"scenarios": {"calm": [], "twice": [("2024-01-30", 0.5), ("2024-01-02", 9)]}},
        [
            ("calm", "94", JAN, 80.0, 30.0, 0.375),
            ("twice", "94", JAN, 80.0, 70.0, 0.875),
        ],
    ),
    "state_tariff_exposure": (
        {
            "import_state": [
                make_fact_row(80),
                make_fact_row(20, commodity="010101"),
                make_fact_row(20, **OTHER_COUNTRY),
                make_fact_row(5, state="NV", **OTHER_COUNTRY),
            ],
            **TARIFF_TABLES,
        },
        {},
        [
            ("CA", JAN, 120.0, 100.0, 80.0, 30.0, 0.375, 0.25),
            ("NV", JAN, 5.0, 0.0, 0.0, 0.0, None, 0.0),
        ],
    ),
    "tariff_change_impact": (
        {
            "import_hs": [
                make_fact_row(9, "2023-09"),
                make_fact_row(80, "2023-10"),
                make_fact_row(20, "2024-03"),
                make_fact_row(4, **OTHER_COUNTRY),
            ],
            **TARIFF_TABLES,
        },
        {},
        [(BEDS, JAN, 0.125, 0.375, 80.0, 20.0, 0.0, 4.0, None)],
    ),
    "timeline_correction_effects": (
        {
            "import_hs": [make_fact_row(80), make_fact_row(80, "2024-02")],
            **TARIFF_TABLES,
        },
        {},
        [(BEDS, 2024, "rate_recovered", 2, 160.0, None, 60.0)],
    ),
    "specific_duty_equivalents": (
        {
            "import_hs": [
                priced(100, 10),
                priced(50, 5, unit_qy1="NO"),
                priced(50, 5, gen_qy1_mo_flag="M"),
            ],
            "tariff_schedule": [
                make_tariff_line(
                    "94035010",
                    None,
                    None,
                    None,
                    mfn_specific_rate=rate,
                    quantity_1_code="KG",
                )
                for rate in (1, 3, 9999)
            ],
        },
        {},
        [(BEDS, "KG", 2024, 2.0, 100.0, 10.0, 0.2)],
    ),
    "annual_tariff_burden": (
        {
            "annual_indicators": [
                *(
                    indicator("01-05_A", 100),
                    indicator("01-05_A", 300),
                    indicator("06-15_B", 50),
                ),
                indicator("01-05_A", 10, dataset="tariff", indicator="TRF-WGT-AVG"),
                indicator("06-15_B", 8, partner="ZZZ"),
            ]
        },
        {},
        [
            ("USA", "WLD", 2022, 250.0, 200.0, 20.0, 10.0),
            ("USA", "ZZZ", 2022, 8.0, 0.0, 0.0, None),
        ],
    ),
    "commodity_monthly_series": (
        {
            "import_hs": [
                make_fact_row(1),
                make_fact_row("N/A", **OTHER_COUNTRY),
                make_fact_row(2, "2024-02", **OTHER_COUNTRY),
                make_fact_row(9, **OTHER_COUNTRY, **SUBTOTAL),
            ]
        },
        {"country": "ATLANTIS", "commodity": "0"},
        [(BEDS, JAN, None), (BEDS, FEB, 2.0)],
    ),
    "top_commodities": (
        {
            "import_hs": [
                make_fact_row(4),
                make_fact_row(4, commodity="010101", i_commodity_sdesc="B"),
                make_fact_row(-9),
                make_fact_row(9, **SUBTOTAL),
            ]
        },
        {"top": 1},
        [("import", 2024, 1, 10101, "B", 4.0, 0.5)],
    ),
    "top_partners": (
        {
            "import_hs": [
                make_fact_row(3, "2023-12"),
                make_fact_row(1, "2023-12", **OTHER_COUNTRY),
                make_fact_row(5),
            ],
            "export_hs": [make_fact_row(5, **OTHER_COUNTRY)],
        },
        {"top": 1},
        [
            (2023, 1, 5700, 3.0, 0.0, 3.0, 0.75, None),
            (2024, 1, 1000, 0.0, 5.0, 5.0, 0.5, 2),
        ],
    ),
    "trade_balance": (
        {
            "import_hs": [make_fact_row(3, "2023-12"), make_fact_row(5)],
            "export_hs": [make_fact_row(7, "2024-02")],
        },
        {},
        [
            (5700, "94", DEC, 3.0, 0.0, -3.0, -3.0),
            (5700, "94", JAN, 5.0, 0.0, -5.0, -5.0),
            (5700, "94", FEB, 0.0, 7.0, 7.0, 2.0),
        ],
    ),
    "import_trends": (
        {"import_hs": [make_fact_row(4, "2023-01"), make_fact_row(6)]},
        {},
        [
            (BEDS, date(2023, 1, 1), 4.0, None, None),
            *((BEDS, date(2023, month, 1), 0.0, None, None) for month in range(2, 12)),
            (BEDS, DEC, 0.0, 4.0, None),
            (BEDS, JAN, 6.0, 6.0, 0.5),
        ],
    ),
    "supply_spells": (
        {
            "import_hs": [
                make_fact_row(1, "2023-09"),
                make_fact_row(0, "2023-10"),
                make_fact_row(2, "2023-12"),
                make_fact_row(3),
            ]
        },
        {},
        [
            (5700, BEDS, date(2023, 9, 1), date(2023, 9, 1), 1, 1.0, None, False),
            (5700, BEDS, DEC, JAN, 2, 5.0, 2, True),
        ],
    ),
    "supplier_concentration": (
        {"import_hs": [make_fact_row(5, cty_code=code) for code in (4, 3, 2, 1)]},
        {},
        [(BEDS, 2024, 20.0, 4, 0.25, 1, 0.25, 0.75)],
    ),
    "supplier_overlap": (
        {
            "import_hs": [
                make_fact_row(1),
                make_fact_row(3, commodity="010101"),
                make_fact_row(50, **OTHER_COUNTRY),
                make_fact_row(9, "2023-12", cty_code=7),
            ]
        },
        {},
        [(2024, 1000, 5700, 1, 0.25, 1.0)],
    ),
    "trade_diversion": (
        {
            "import_hs": [
                make_fact_row(99),
                make_fact_row(6, "2024-02", **OTHER_COUNTRY),
                make_fact_row(8, "2025-12"),
                make_fact_row(1, "2024-02", "010101"),
            ]
        },
        {"country": "ATLANTIS"},
        [(BEDS, 1000, 6.0, 0.0, 1.0, 0.0, 8.0), (BEDS, 5700, 0.0, 8.0, 0.0, 1.0, 0.0)],
    ),
    "commodity_hierarchy_totals": (
        {
            "export_hs": [
                make_fact_row(1, commodity="010101"),
                make_fact_row(3, commodity="010102", **OTHER_COUNTRY),
            ]
        },
        {},
        [
            ("export", 2024, "01", 2, 4.0, 2, 1.0),
            ("export", 2024, "0101", 4, 4.0, 2, 1.0),
            ("export", 2024, "010101", 6, 1.0, 1, 0.25),
            ("export", 2024, "010102", 6, 3.0, 1, 0.75),
            ("export", 2024, "ALL", 0, 4.0, 2, None),
        ],
    ),
    "port_activity": (
        {
            "import_port": [
                make_fact_row(5, air_val_mo=20, air_wgt_mo=500, ves_val_mo="N/A"),
                make_fact_row(5, commodity="010101"),
            ]
        },
        {},
        [("import", 2024, 2704, 1, 10.0, 2.0, 0.0, -10.0, 0.5, "01")],
    ),
    "state_export_specialisation": (
        {
            "export_state": [
                make_fact_row(1),
                make_fact_row(3, commodity="010101", state="NV"),
                make_fact_row(9, state="-"),
            ]
        },
        {},
        [
            (2024, "CA", BEDS, 1.0, 1.0, 0.25, 4.0),
            (2024, "NV", 10101, 3.0, 1.0, 0.75, 4 / 3),
        ],
    ),
    "import_price_index": (
        {
            "import_hs": [
                priced(2, month="2023-12"),
                priced(8, 2),
                priced(99, **OTHER_COUNTRY),
                priced(1, month="2024-03"),
            ]
        },
        {},
        [
            ("94", DEC, 0, 1.0, 100.0),
            ("94", JAN, 1, 2.0, 200.0),
            ("94", date(2024, 3, 1), 0, 1.0, 200.0),
        ],
    ),
    "unit_value_outliers": (
        {
            "import_hs": [
                *map(priced, (1, 9, 9, 11, 100, 101)),
                *(priced(value, unit_qy1="NO") for value in (1, 1, 1, 99)),
            ]
        },
        {},
        [(BEDS, 5700, 27, JAN, "KG", 101.0, 10.0)],
    ),
    "district_subtotal_check": (
        {
            "import_hs": [
                make_fact_row(1),
                make_fact_row(1.5, **SUBTOTAL),
                make_fact_row(1, "2024-02"),
                make_fact_row("N/A", "2024-02", **SUBTOTAL),
            ],
            "export_hs": [
                make_fact_row(1),
                make_fact_row(1),
                make_fact_row(1, **SUBTOTAL),
                make_fact_row(4, "2024-02", **SUBTOTAL),
            ],
        },
        {},
        [
            ("export", 5700, BEDS, JAN, 1.0, 2.0, "differs"),
            ("export", 5700, BEDS, FEB, 4.0, None, "no_detail"),
            ("import", 5700, BEDS, FEB, None, 1.0, "no_subtotal"),
        ],
    ),
    "year_to_date_check": (
        {
            "import_hs": [
                make_fact_row(9, "2023-12"),
                make_fact_row(2, gen_val_yr=2.5),
                make_fact_row(1),
                make_fact_row("N/A", "2024-02", gen_val_yr=5),
            ]
        },
        {},
        [("import", 5700, 27, BEDS, 2024, 2, 5.0, 2.0)],
    ),
    "cross_level_reconciliation": (
        {
            "import_hs": [make_fact_row(100)],
            "import_port": [make_fact_row(99)],
            "import_state": [make_fact_row(100)],
            "export_port": [make_fact_row(4)],
        },
        {},
        [
            ("export", 5700, BEDS, 2024, None, 4.0, None, 4.0, False),
            ("import", 5700, BEDS, 2024, 100.0, 99.0, 100.0, 1.0, True),
        ],
    ),
    "duplicate_key_report": (
        {
            "import_port": [make_fact_row(5), make_fact_row(5), make_fact_row(7)],
            "export_state": [
                make_fact_row(None),
                make_fact_row(None),
                make_fact_row(1, state="NV"),
            ],
        },
        {},
        [
            ("export_state", 5700, "CA", BEDS, JAN, 2, 1, None),
            ("import_port", 5700, "2704", BEDS, JAN, 3, 2, 10.0),
        ],
    ),
    "country_dimension": (
        {
            "import_hs": [
                make_fact_row(month="2023-11", cty_name="old "),
                make_fact_row(cty_name="Zed"),
                make_fact_row(cty_name="New"),
            ],
            "country_iso3": [{"name": "Old", "iso3": "OLD"}],
        },
        {},
        [(5700, "NEW", 3, NOV, JAN, "OLD")],
    ),
    "commodity_description_history": (
        {
            "import_hs": [
                make_fact_row(month=month, i_commodity_sdesc=description)
                for month, description in [
                    ("2023-11", "B"),
                    ("2024-01", "B"),
                    ("2024-01", "A"),
                    ("2024-02", "B"),
                ]
            ]
        },
        {},
        [
            (BEDS, NOV, date(2023, 12, 31), "B", False),
            (BEDS, JAN, date(2024, 1, 31), "A", False),
            (BEDS, FEB, None, "B", True),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_example(name: str, data_dir) -> list[tuple]:
        tables, parameters, _ = EXAMPLES[name]
        return collect_sorted_tuples(
            QUERIES[name](
                spark.newSession(), append_to_tables(data_dir, **tables), **parameters
            )
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp("example"))
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_values_and_types_in_column_order(results, name):
    actual = results[name].result()
    expected = EXAMPLES[name][2]
    expected_approx = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
    assert actual == expected_approx
    assert [list(map(type, row)) for row in actual] == [
        list(map(type, row)) for row in expected
    ]
