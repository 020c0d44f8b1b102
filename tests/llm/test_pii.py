"""Tests for PII sanitisation. All addresses, numbers and diagnoses are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql.functions import create_map, lit, try_element_at

from quayledger.llm import pii, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    sha256,
    read_table_rows,
)
from tests.support.compare import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.support.plans import work_done

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
BACKGROUND_DOCS = [
    (100 + i, f"{prose(i, 20, 30)} wrote about harbour") for i in range(60)
]


def reference_entities(text: str) -> list[tuple]:
    entities = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            passes_luhn = (
                sum(
                    sum(divmod(int(digit) * (1 + i % 2), 10))
                    for i, digit in enumerate(digits[::-1])
                )
                % 10
                == 0
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and passes_luhn)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                entities.append(
                    (
                        kind,
                        *match.span(),
                        digits if kind in ("card", "phone") else match[0].lower(),
                    )
                )
    return entities


def reference_spans(texts: list[str]) -> list[list[tuple]]:
    entities = [reference_entities(text) for text in texts]
    terms = [set(TERM_PATTERN.findall(text.lower())) for text in texts]
    doc_frequency = Counter(term for doc_terms in terms for term in doc_terms)
    docs_by_entity = defaultdict(set)
    risky_terms = defaultdict(set)
    for i, doc_entities in enumerate(entities):
        for kind, _, _, value in doc_entities:
            docs_by_entity[kind, value].add(i)
    for entity_docs in docs_by_entity.values():
        information_content = math.log(len(texts) / len(entity_docs))
        for term in set().union(*(terms[i] for i in entity_docs)):
            cooccurrence_docs = [i for i in entity_docs if term in terms[i]]
            pmi = math.log(
                len(cooccurrence_docs)
                * len(texts)
                / (len(entity_docs) * doc_frequency[term])
            )
            if pmi >= 0.9 * information_content > 0:
                for i in cooccurrence_docs:
                    risky_terms[i].add(term)
    return [
        [span[:3] for span in doc_entities]
        + [
            ("term", *match.span())
            for match in TERM_PATTERN.finditer(text)
            if match[0].lower() in risky_terms[i]
            and not any(
                start <= match.start() and match.end() <= end
                for _, start, end, _ in doc_entities
            )
        ]
        for i, (text, doc_entities) in enumerate(zip(texts, entities, strict=True))
    ]


def format_spans(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def test_spans_match_reference(spark):
    rng = random.Random(8)
    fragments = [*" .-+@(_é\U0001f600\n07", "a@b.c", "x.y", "1.2.3.4", "255", "0256"]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-0199"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(500)
    ] + ["a@b.c_d@e.f"] * 150
    actual_by_id = {
        row["doc_id"]: row
        for row in collect_rows(pii.sanitise(documents(spark, enumerate(texts))))
    }
    for doc_id, (text, expected) in enumerate(
        zip(texts, reference_spans(texts), strict=True)
    ):
        assert [
            tuple(span.values())[:3] for span in actual_by_id[doc_id]["spans"]
        ] == expected
        unmasked = "".join(
            char
            for i, char in enumerate(text)
            if not any(start <= i < end for _, start, end in expected)
        )
        assert re.sub(r"\[[A-Z]+\]|...\*", "", actual_by_id[doc_id]["text"]) == unmasked


def test_disclosing_terms_are_generalised_or_removed_in_every_copy(spark):
    rows = [
        (1, "Harlequin Quixby wrote about q@example.org"),
        (2, "about Q@example.org: quixby, harlequin, and once"),
        (3, "Zebulon wrote about harbour and Ysolde of 10.0.0.1"),
        (4, "Zebulon wrote about harbour and Ysolde of 10.0.0.1"),
    ]
    assert collect_sorted_tuples(
        pii.sanitise(documents(spark, rows + BACKGROUND_DOCS)), "doc_id", "text"
    ) == [
        (1, "har* [REMOVED] wrote about [EMAIL]"),
        (2, "about [EMAIL]: [REMOVED], har*, and [REMOVED]"),
        (3, "[REMOVED] wrote about harbour and [REMOVED] of [IP]"),
        (4, "[REMOVED] wrote about harbour and [REMOVED] of [IP]"),
        *BACKGROUND_DOCS,
    ]


def test_disclosing_terms_are_masked_at_any_distance_from_entity(spark):
    # The names and the phone number are synthetic.
    filler = "wrote about harbour " * 500
    rows = [(1, f"Zebulon Quixby {filler}+1 555 010 0199 {filler}Harlequin")]
    sanitised_rows = collect_sorted_tuples(
        pii.sanitise(documents(spark, rows + BACKGROUND_DOCS)), "doc_id", "text"
    )
    assert sanitised_rows == [
        (1, f"[REMOVED] [REMOVED] {filler}[PHONE] {filler}har*"),
        *BACKGROUND_DOCS,
    ]


def test_non_disclosing_terms_are_not_shuffled_per_document(spark):
    n_docs, n_words = 200, 1_000
    filler = " ".join(f"word{i}x" for i in range(n_words))
    docs_df = documents(
        spark, [(i, f"{filler} host{i}x at 10.0.0.{i}") for i in range(n_docs)]
    )
    with work_done(spark) as metrics:
        sanitised_rows = collect_sorted_tuples(pii.sanitise(docs_df), "text")
    assert sanitised_rows == [(f"{filler} hos* at [IP]",)] * n_docs
    assert 0 < metrics["rows_shuffled"] < n_docs * n_words / 4


@pytest.mark.parametrize("limits", [{}, {"COMMON_TERMS": 2, "SEARCHED_TERMS": 4}])
def test_prefilters_keep_disclosing_terms_for_rare_and_frequent_entities(
    spark, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(pii, name, limit)
    # The names and addresses are synthetic. 'Helpdesk' discloses only the frequent entity in its documents.
    rows = [(i, f"Helpdesk wrote about desk@example.org case{i}x") for i in range(12)]
    rows += [
        (
            20,
            "\U0001f600 Straße ÉCLAIR, helpdesk: desk@example.org about 10.0.0.1 éclair",
        )
    ] * 2
    rows += [
        (20, "Quixby about 10.0.0.2"),
        (None, "about 10.0.0.3 Ysolde"),
        (21, None),
        (22, ""),
        *BACKGROUND_DOCS,
    ]
    expected = reference_spans([text or "" for _, text in rows])
    actual = collect_rows(pii.sanitise(documents(spark, rows)))
    assert Counter(
        (row["doc_id"], *(tuple(span.values())[:3] for span in row["spans"]))
        for row in actual
    ) == Counter(
        (doc_id, *spans) for (doc_id, _), spans in zip(rows, expected, strict=True)
    )


def test_entity_in_every_document_does_not_affect_masking_of_others(spark):
    # The name and the addresses are synthetic.
    rows = [(0, "Quixby 10.0.0.1 a@b.c"), *((i, "wrote a@b.c") for i in range(1, 9))]
    assert collect_sorted_tuples(
        pii.sanitise(documents(spark, rows)), "doc_id", "text"
    )[0] == (0, "[REMOVED] [IP] [EMAIL]")


def test_custom_entities_and_taxonomy(spark):
    rows = [
        (1, "Blue Fever and zorbitol"),
        (2, "zorbitol about blue fever"),
        (3, "blue feverish"),
    ]
    taxonomy = create_map(lit("zorbitol"), lit("harbour"))
    sanitised_df = pii.sanitise(
        documents(spark, rows + BACKGROUND_DOCS),
        ["blue fever"],
        generalise=lambda term: try_element_at(taxonomy, term),
    )
    expected = [
        (1, "[PROTECTED] and harbour"),
        (2, "harbour about [PROTECTED]"),
        rows[2],
    ]
    assert collect_sorted_tuples(sanitised_df, "doc_id", "text")[:3] == expected


def test_edge_cases_and_long_repeated_sequences(spark):
    runs = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "+1" + " " * 200_000,
        "999." * 50_000,
    ]
    rows = [
        (i, f"{run} is a long way from the host at 10.0.0.{i}")
        for i, run in enumerate(runs)
    ]
    # Only the term '1' appears in more than one of these runs.
    masked = ["[REMOVED]", runs[1], "[REMOVED]@", runs[3], "[REMOVED]." * 50_000]
    expected = [
        (i, f"{run} is a long way from the host at [IP]")
        for i, run in enumerate(masked)
    ]
    rows += [
        (9, "a@b" + ".c" * 50_000),
        (10, "\U0001f600é 10.0.0.9 " * 30_000),
        (11, "é"),
    ]
    expected += [(9, "[EMAIL]"), (10, "\U0001f600é [IP] " * 30_000), (11, "é")]
    expected += [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS]
    sanitised_df = pii.sanitise(documents(spark, rows + EDGE_CASE_DOCUMENTS))
    assert_same_rows(
        sanitised_df.drop("spans"),
        [{"doc_id": doc_id, "text": text} for doc_id, text in expected],
    )


def test_empty_table(spark):
    assert pii.sanitise(documents(spark, [])).isEmpty()


def test_sample_corpus(spark, sample_dir):
    ids, texts = zip(
        *read_table_rows(sample_dir, "documents", "doc_id", "text"), strict=True
    )
    expected = []
    for doc_id, spans in zip(ids, reference_spans(list(texts)), strict=True):
        kind_counts, entity_spans = Counter(kind for kind, *_ in spans), [
            span for span in spans if span[0] != "term"
        ]
        entity_counts = [kind_counts[kind] for kind in REFERENCE_PATTERNS]
        expected.append(
            (
                doc_id,
                *entity_counts,
                sha256(format_spans(entity_spans)),
                format_spans(spans),
                kind_counts["term"],
            )
        )
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(queries.personal_data(spark, sample_dir)) == sorted(
        expected
    )
