"""Column expressions for processing very long texts in linear time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    lit,
    regexp_extract_all,
    transform,
    when,
)

BLOCK_CHARS = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, given as ``[start, end)`` code point offsets.

    Spark locates a code point by scanning from the start of the string, so the text is split into blocks and each
    substring is extracted from only the blocks it overlaps.
    """

    def extract_span(blocks: Column, span: Column) -> Column:
        first_block, last_block = (
            (span[field] / BLOCK_CHARS).cast("int") for field in ("start", "end")
        )
        block_text = array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        return block_text.substr(span.start % BLOCK_CHARS + 1, span.end - span.start)

    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), 0)
    return when(
        spans.isNotNull(),
        let(
            blocks,
            lambda bound_blocks: transform(
                spans, lambda span: extract_span(bound_blocks, span)
            ),
        ),
    )
