from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayledger.llm import license_templates, licenses, queries
from quayledger.llm.words import Words
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, prose, read_table_rows
from tests.support.compare import collect_rows

INDEX = licenses.TemplateIndex(license_templates.standard_templates(), 0.8)


def plain(template_text: str) -> str:
    return template_text.replace("{", "").replace("}", "").strip()


def search_licenses(text: str) -> list[tuple[str, float, str]]:
    return [
        (name, coverage, text[start:end])
        for name, coverage, _, start, end in INDEX.search([text.encode()])[0]
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 4), min_size=1, max_size=12), st.integers(0, 5), st.data()
)
def test_banded_alignment_matches_reference_dp_table(template, band, data):
    text = data.draw(
        st.lists(
            st.integers(1, 4),
            min_size=len(template) + band,
            max_size=len(template) + band,
        )
    )
    scores = {}
    for i, word in enumerate(template):
        for j in range(i, i + band + 1):
            diagonal_score = scores.get((i - 1, j - 1), 0) + (
                2 if word == text[j] else -1
            )
            scores[i, j] = max(
                0,
                diagonal_score,
                scores.get((i - 1, j), 0) - 1,
                scores.get((i, j - 1), 0) - 1,
            )
    alignment = licenses.align(np.array(template), np.array(text))
    assert alignment.score == max(scores.values())
    if alignment.matched:
        assert text[alignment.start] == template[min(alignment.matched)]
        assert text[alignment.end - 1] == template[max(alignment.matched)]


def test_detects_every_template_with_correct_name_and_span():
    for name, template_text in license_templates.standard_templates():
        text = f"Été \U0001f600 {prose(1, 20)}\n{plain(template_text)}\n{prose(2, 20)}"
        assert search_licenses(text) == [(name, 1.0, plain(template_text).rstrip("./"))]


def test_detects_edited_and_reflowed_text_with_partial_coverage():
    words = plain(license_templates.MIT).replace('"Software"', "“Software”").split()
    edited = [
        *words[:8],
        "whoever",
        *words[10:40],
        "our",
        "own",
        *words[40:60],
        *words[63:],
    ]
    ((name, coverage, _),) = search_licenses("\n * ".join(edited))
    assert (name, coverage) == ("MIT", pytest.approx(1 - 5 / (len(words) + 1)))


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Other License",
        "Licensed under the Apache License, Version 1.0",
        license_templates.MIT[:250],
    ],
)
def test_fragments_and_unknown_licenses_do_not_match(text):
    assert search_licenses(plain(text)) == []


@pytest.mark.parametrize(
    "name, text",
    [("MIT", "Released under MIT License"), ("ISC", "Licensed under ISC License")],
)
def test_detects_short_notices_without_a_shared_fingerprint(name, text):
    assert (
        search_licenses(text)
        == search_licenses(f"{prose(1, 20)} w1. {text}. {prose(2, 20)}")
        == [(name, 0.8, text)]
    )


@pytest.mark.parametrize("min_coverage", [0.6, 0.8, 1.0])
def test_index_search_matches_brute_force_banded_alignment(min_coverage):
    # The templates and their corrupted copies are synthetic.
    rng = random.Random(2)
    for _ in range(60):
        words = [f"w{rng.randrange(20)}" for _ in range(rng.randrange(3, 25))]
        template_text = " ".join(
            f"{{{word}}}" if rng.random() < 0.05 else word for word in words
        )
        index = licenses.TemplateIndex([("own", template_text)], min_coverage)
        (template,) = index.templates
        edits = [[word, "", "x", f"{word} x"] for word in words]
        texts = [
            " ".join(rng.choices(edit, [7, 1, 1, 2])[0] for edit in edits).encode()
            for _ in range(5)
        ]
        for text, findings in zip(texts, index.search(texts), strict=True):
            width = len(words) + 2 * template.band
            padded = np.pad(Words([text]).hashes(), width)
            alignments = (
                licenses.align(template.hashes, padded[i : i + width])
                for i in range(len(padded) - width)
            )
            candidates = (
                alignment.matched
                for alignment in alignments
                if len(alignment.matched) / len(words) >= min_coverage
            )
            assert bool(findings) == any(
                template.required <= matched for matched in candidates
            )


def test_detects_every_notice_in_long_text():
    text = (
        prose(3, 50_000)
        + " Released under the MIT License." * 300
        + " All rights reserved"
    )
    assert [name for name, *_ in search_licenses(text)] == ["MIT"] * 300 + [
        "LicenseRef-All-Rights-Reserved"
    ]


def test_scan_handles_custom_templates_edge_cases_and_empty_table(spark):
    rows = [(1, "for"), (2, "staff only"), (3, "For STAFF only!"), *EDGE_CASE_DOCUMENTS]
    actual = collect_rows(
        licenses.scan(documents(spark, rows).coalesce(1), [("own", "for staff only")])
    )
    match = {"license": "own", "coverage": 1.0, "n_words": 3, "start": 0, "end": 14}
    assert actual == [
        {"doc_id": doc_id, "matches": [match] if doc_id == 3 else []}
        for doc_id, _ in rows
    ]
    assert licenses.scan(documents(spark, [])).isEmpty()


def test_sample_corpus(spark, sample_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    findings_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.license_findings(spark, sample_dir))
    }
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        expected_licenses = [name for name, notice in notices.items() if notice in text]
        if expected_licenses or "licen" not in text.lower():
            assert findings_by_id[doc_id]["licenses"] == ",".join(expected_licenses)
            assert findings_by_id[doc_id]["license"] in (expected_licenses or [None])
