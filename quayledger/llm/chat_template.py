"""A chat template that round-trips losslessly for any message content.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[TEXT]42[/ROLE]

A control string in a message is escaped with a backslash after its first character: ``</s>`` becomes ``<\\/s>``. If it
already has backslashes there, one more is added, which makes escaping reversible. All other text is unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from quayledger.llm.expressions import let, substrings

BEGIN = "<s>"
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
ROLE_END = "[/ROLE]"
CONTROL_STRINGS = (
    BEGIN,
    *(marker for pair in MARKERS.values() for marker in pair),
    ROLE,
    TEXT,
    ROLE_END,
)


def escape(text: Column) -> Column:
    return regexp_replace(text, _control_start_pattern(r"\\*+"), r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, "(" + _control_start_pattern(r"\\++") + r")\\", "$1")


def opening_marker(role: Column) -> Column:
    return coalesce(_marker(role, 0), concat(lit(ROLE), escape(role), lit(TEXT)))


def closing_marker(role: Column) -> Column:
    return coalesce(_marker(role, 1), lit(ROLE_END))


def parse(formatted: Column) -> Column:
    """Parse a full or partial formatted conversation into an array of ``(role, text)`` turns."""
    content_pattern = (
        rf"(?:[^<\[]++|(?!{'|'.join(map(re.escape, CONTROL_STRINGS))})[<\[])*+"
    )
    opening_patterns = [
        *(re.escape(marker) for marker, _ in MARKERS.values()),
        re.escape(ROLE) + content_pattern + re.escape(TEXT),
    ]

    def parse_turn(segment: Column) -> Column:
        def build_turn(role: Column) -> Column:
            return struct(
                role.alias("role"),
                unescape(substr(segment, length(opening_marker(role)) + 1)).alias(
                    "text"
                ),
            )

        standard_roles = (
            when(segment.startswith(marker), role)
            for role, (marker, _) in MARKERS.items()
        )
        custom_role = substr(substring_index(segment, TEXT, 1), lit(len(ROLE) + 1))
        return let(coalesce(*standard_roles, unescape(custom_role)), build_turn)

    return transform(
        regexp_extract_all(
            formatted, lit(f"(?:{'|'.join(opening_patterns)}){content_pattern}"), 0
        ),
        parse_turn,
    )


def extract_span_text(formatted: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by ``spans`` in a formatted conversation."""
    return array_join(transform(substrings(formatted, spans), unescape), "")


def _marker(role: Column, marker_index: int) -> Column:
    return coalesce(
        *(when(role == name, pair[marker_index]) for name, pair in MARKERS.items())
    )


def _control_start_pattern(escape_pattern: str) -> str:
    """Build a regex matching the first character of a control string with ``escape_pattern`` after that character."""
    suffix_pattern = "|".join(
        f"(?<={re.escape(text[0])}){escape_pattern}{re.escape(text[1:])}"
        for text in CONTROL_STRINGS
    )
    return rf"[<\[](?={suffix_pattern})"
