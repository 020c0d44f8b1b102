"""Generate a deliberately corrupted copy of the sample tables. All injected faults are synthetic."""

from __future__ import annotations

import json
import random
import re
from pathlib import Path

from quayledger.sources.schemas import MONTHLY_TABLES
from tests.support.tables import append_to_tables, read_rows

NAN = float("nan")
DIRTY_CODES = [
    None,
    "",
    "-",
    " 27 ",
    "+027",
    "-3",
    "2.0",
    "1e1",
    "99999999999",
    "٢٧",
    "27\n",
    "\t27",
]
DIRTY_AMOUNTS = [
    *DIRTY_CODES[:7],
    "0",
    "1.5E+3",
    "12.25",
    ".5",
    "5.",
    "1d",
    "NaN",
    "Infinity",
    "0x1F",
    "1_000",
    "7\n",
    " 8",
]
DIRTY_TEXTS = [
    None,
    "",
    " ",
    "-",
    "china ",
    "CHINA",
    "Ünï😀",
    "ｚ",
    'a "b", c\\',
    "two\nlines",
    "cr\r\nlf\r",
    "#1",
    "\\N",
]
DIRTY_RELEASE_DATES = [
    None,
    "2025-02-30",
    "2025-1-5",
    "2025-03-04 ",
    "2024-12-31",
    "2025-01-01",
    "2023-12-31",
    "2031-01-01",
]
DIRTY_DATES = [
    None,
    "",
    "2/30/2024",
    "1/1/24",
    " 1/1/2024",
    "4/11/2262",
    "4/12/2262",
    "12/31/9999",
    "3/1/2025",
    "1/2/2024",
]
DIRTY_RATES = [None, NAN, 0.0, 0.07, 9999.0, 9999.999999]
DIRTY_VALUES_BY_COLUMN_PATTERN = {
    r"cty_code|district|port": DIRTY_CODES,
    r".*_(mo|yr)": DIRTY_AMOUNTS,
    r".*_name|.*_sdesc|state|unit_qy.|datasource|brief_description|additional_duty": DIRTY_TEXTS,
    r".*_flag": [None, "M", "m"],
    r"last_update": DIRTY_RELEASE_DATES,
    r".*_date": DIRTY_DATES,
    r"mfn_(ad_val|specific|other)_rate": DIRTY_RATES,
    r"mfn_text_rate": [None, "Free", "1.2.5 % or 9%", "7\t%", "5.%"],
    r"obs_value": [None, NAN, 0.0, -12.5],
    r"productcode": [
        "Total",
        "01-05_Total_x",
        "01-05_",
        "1-05_Short",
        "UNCTAD-SoP12",
        "06-15_A_B",
    ],
    r"mapped_99_code": [None, "", "9903"],
}


def write_dirty_copy(data_dir: str, output_dir: Path) -> str:
    """Inject dirty values and modified duplicates, then write each table as three files in random row order."""
    rng = random.Random(7)
    tables = {
        "country_iso3": read_rows(data_dir, "country_iso3")
        + [{"name": "cHINA", "iso3": "AAA"}]
    }
    for name in [table.name for table in MONTHLY_TABLES] + [
        "annual_indicators",
        "tariff_schedule",
        "tariff_crosswalk",
    ]:
        tables[name] = _inject_dirty_values(read_rows(data_dir, name), rng)
    for name, corrupt_body in (
        ("monthly_responses", _corrupt_json),
        ("sdmx_responses", _corrupt_xml),
    ):
        rows = read_rows(data_dir, name)
        duplicates = [
            row | {"response_id": row["response_id"] + 10**12}
            for row in rng.sample(rows, len(rows) // 2)
        ]
        tables[name] = rows + [
            row | {"body": corrupt_body(row["body"] or "", rng)} for row in duplicates
        ]
    for rows in tables.values():
        rng.shuffle(rows)
    for file_index in range(3):
        append_to_tables(
            output_dir, **{name: rows[file_index::3] for name, rows in tables.items()}
        )
    return str(output_dir)


def _inject_dirty_values(rows: list[dict], chance: random.Random) -> list[dict]:
    rows = [dict(row) for row in rows + chance.choices(rows, k=len(rows) // 4)]
    for column in rows[0]:
        dirty_values = next(
            (
                values
                for pattern, values in DIRTY_VALUES_BY_COLUMN_PATTERN.items()
                if re.fullmatch(pattern, column)
            ),
            None,
        )
        for row in chance.sample(rows, len(rows) // 15) if dirty_values else []:
            row[column] = chance.choice(dirty_values)
    return rows


def _corrupt_json(body: str, chance: random.Random) -> str:
    dirty_value = json.dumps(chance.choice(DIRTY_TEXTS + DIRTY_AMOUNTS))
    return chance.choice(
        [
            body,
            f" {body}\n",
            body + "]",
            body + body,
            f"[{body}]",
            "[]",
            "[[]]",
            "[[],[]]",
            "[null]",
            body.replace('"DET"', "7", 1),
            body.replace('"DET"', '["DET"]', 1),
            body.replace('"DET"', "'DET'", 1),
            body.replace('"DET",', "", 1),
            body.replace('"CTY_NAME"', '"CTY_CODE"'),
            body.replace('"YEAR"', '"year"'),
            body.replace('"LAST_UPDATE"', "null"),
            re.sub(r'"[IE]_COMMODITY"', '"NEW_COLUMN"', body, count=1),
            *[
                re.sub(
                    r'"\d+"',
                    lambda match: dirty_value if chance.random() < 0.1 else match[0],
                    body,
                )
            ]
            * 4,
        ]
    )


def _corrupt_xml(body: str, chance: random.Random) -> str:
    value = chance.choice(["NaN", "nan", " 4.5 ", "", "1e3", "INF", ".5", "-2"])
    period = chance.choice(["", "2021-Q1", " 2021", "02021", "2016"])
    closing_tag = "</generic:Attributes>"
    return chance.choice(
        [
            body,
            f"{body}\n<!-- end -->",
            f"{body}x",
            body + body,
            f" {body}",
            body[:-1],
            body.replace("><", ">\n  <"),
            body.replace(
                closing_tag,
                f'<generic:Value id="PARTNER" value="a&amp;b"/>{closing_tag}',
                1,
            ),
            body.replace(
                closing_tag, f'<generic:Value id="NEW_FIELD" value=" x "/>{closing_tag}'
            ),
            re.sub(
                r"(?s)<generic:SeriesKey>.*?</generic:SeriesKey>",
                "<generic:SeriesKey/>",
                body,
                count=1,
            ),
            re.sub(r"<generic:ObsDimension[^>]*>", "", body, count=1),
            re.sub(r"<generic:ObsValue[^>]*>", "", body, count=1),
            re.sub(r'<generic:Value id="PRODUCTCODE"[^>]*>', "", body),
            re.sub(
                r'(id="TIME_PERIOD" value=")\d+',
                lambda match: match[1] + period,
                body,
                count=1,
            ),
            *[
                re.sub(
                    r'(ObsValue value=")[^"]*',
                    lambda match: match[1] + value,
                    body,
                    count=1,
                )
            ]
            * 3,
        ]
    )
