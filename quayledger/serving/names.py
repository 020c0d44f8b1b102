"""Search commodities by name, matching tokens against their current and historical descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    desc,
    explode,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    row_number,
    size,
    struct,
    transform,
)

from quayledger.operators.frames import deduplicate_by_rank
from quayledger.operators.lineage import materialize
from quayledger.operators.lookup import join_lookup

MAX_SUGGESTIONS = 5


def search(history: DataFrame, names: DataFrame) -> DataFrame:
    """For each distinct ``name``, return the commodities with a description in ``history`` containing all its tokens.

    Each result has its latest matching description. Current descriptions rank first, then those with fewer tokens.
    An unmatched name returns one row of nulls. Candidates are limited to descriptions containing the name's rarest
    token, so a common word like 'of' does not join every name to every commodity.
    """
    inverted_index = (
        materialize(history)
        .withColumn("words", _tokenize("description"))
        .withColumn("word", explode("words"))
    )
    queries = materialize(names.select("name").distinct()).withColumn(
        "wanted", _tokenize("name")
    )
    rarest_tokens = (
        queries.withColumn("word", explode("wanted"))
        .join(inverted_index.groupBy("word").count(), "word", "left")
        .groupBy("name", "wanted")
        .agg(min_by("word", struct("count", "word")).alias("word"))
    )
    matches = join_lookup(inverted_index, rarest_tokens, ["word"]).filter(
        size(array_except("wanted", "words")) == 0
    )
    latest_df = deduplicate_by_rank(
        matches,
        ["name", "commodity"],
        ["valid_from", "description", "is_current", "words"],
    )
    rank = row_number().over(
        Window.partitionBy("name").orderBy(
            desc("is_current"), size("words"), "commodity"
        )
    )
    ranked_df = latest_df.select(
        "name", "commodity", rank.alias("rank_no"), "description", "is_current"
    )
    return queries.select("name").join(ranked_df, "name", "left")


def resolve_commodity_code(history: DataFrame, name: str) -> int:
    """Return the code of the only commodity matching ``name``, or of the only one whose tokens match exactly."""
    matches = search(
        history, history.sparkSession.range(1).select(lit(name).alias("name"))
    )
    is_exact = size(_tokenize("description")) == size(_tokenize("name"))
    top_matches = (
        matches.dropna()
        .withColumn("exact", is_exact)
        .orderBy(desc("exact"), "rank_no")
        .take(MAX_SUGGESTIONS)
    )
    if not top_matches:
        raise LookupError(f"No commodity is known as {name!r}")
    if len(top_matches) > 1 and top_matches[0].exact == top_matches[1].exact:
        suggestions = "; ".join(
            f"{row.commodity:06d} {row.description}" for row in top_matches
        )
        raise LookupError(f"{name!r} is ambiguous. The best matches are: {suggestions}")
    return top_matches[0].commodity


def _tokenize(column: str) -> Column:
    tokens = regexp_extract_all(column, lit(r"[\p{L}0-9]+"), 0)
    return array_distinct(transform(tokens, lambda token: lower(token)))
