"""Parse annual service responses (SDMX generic data messages and codelists) in the JVM.

Every repeatable element is declared as an array, so the schema is the same for one or many Series, Obs or Code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    btrim,
    coalesce,
    col,
    exists,
    flatten,
    from_xml,
    get,
    instr,
    lit,
    locate,
    posexplode,
    regexp_replace,
    substr,
    when,
)

from quayledger.functions.parsing import TYPE_PATTERNS, empty_to_null, parse_sql
from quayledger.operators.frames import ensure_min_partitions
from quayledger.operators.lineage import prevent_pushdown
from quayledger.sources.responses import transport_error, with_reject_reason

_PAIRS = "array<struct<_id: string, _value: string>>"
_OBS = f"""struct<
    `generic:ObsDimension`: {_PAIRS},
    `generic:Attributes`: struct<`generic:Value`: {_PAIRS}>,
    `generic:ObsValue`: struct<_value: string>>"""
_SERIES = f"struct<`generic:SeriesKey`: struct<`generic:Value`: {_PAIRS}>, `generic:Obs`: array<{_OBS}>>"
DATA_MESSAGE = f"`message:DataSet` array<struct<`generic:Series`: array<{_SERIES}>>>"
# The same structure with short field names; a cast renames struct fields by position.
SERIES_TYPE = f"""array<struct<
    key: struct<pairs: {_PAIRS}>,
    observations: array<struct<
        dimensions: {_PAIRS}, attributes: struct<pairs: {_PAIRS}>, measure: struct<text: string>>>>>"""

_CODE = "struct<_id: string, Name: array<struct<`_xml:lang`: string, _text: string>>>"
CODELIST_MESSAGE = f"Structures struct<Codelists: struct<Codelist: array<struct<Code: array<{_CODE}>>>>>"

# Matches non-content markup: comments and processing instructions (PIs), but not the XML declaration.
_COMMENT_OR_PI = r"<!--(?:[^-]++|-(?!-))*+-->|<\?(?!xml\s).*?\?>"
_CDATA = r"<!\[CDATA\[.*?\]\]>"


def parse_data(responses_df: DataFrame) -> DataFrame:
    """Add ``payload`` (the series) or ``reject_reason``. One invalid observation rejects the whole response."""
    parsed_df = _parse(responses_df, "message:GenericData", DATA_MESSAGE)
    flattened_series = _flatten_non_null(
        col("payload")["message:DataSet"]["generic:Series"]
    ).cast(SERIES_TYPE)
    series = col("series")

    def any_observation(predicate) -> Column:
        return exists(series, lambda s: exists(s.observations, predicate))

    def is_unparseable(text: Column) -> Column:
        return text.isNull() | ~(text.rlike(TYPE_PATTERNS["double"]) | (text == "NaN"))

    content_error = (
        when(col("payload").isNull(), "malformed_xml")
        .when(_is_null_or_empty(series), "no_series")
        .when(
            exists(series, lambda s: _has_missing_pairs(s.key.pairs)),
            "series_without_key",
        )
        .when(
            exists(series, lambda s: _is_null_or_empty(s.observations)),
            "series_without_observations",
        )
        .when(
            any_observation(lambda obs: _has_missing_pairs(obs.dimensions)),
            "observation_without_dimension",
        )
        .when(
            any_observation(lambda obs: _has_missing_pairs(obs.attributes.pairs)),
            "observation_without_attributes",
        )
        .when(
            any_observation(lambda obs: is_unparseable(obs.measure.text)),
            "unreadable_value",
        )
    )
    return with_reject_reason(
        parsed_df.withColumn("series", prevent_pushdown(flattened_series)),
        content_error,
        series,
    ).drop("series")


def observations(
    parsed_df: DataFrame, fields: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Explode valid responses into one row per observation: ``keep``, ``fields``, obs_value and other_fields.

    An observation's id/value pairs come from its series key, dimensions and attributes, in that order; for a
    duplicate id, the last value is used. Ids not listed in ``fields`` are kept in the ``other_fields`` map.
    """
    known_ids_sql = "array({})".format(
        ", ".join(f"'{field.upper()}'" for field in fields)
    )
    build_lookup_sql = "get(pairs, int(array_position(ids, {})) - 1)._value".format
    return (
        parsed_df.selectExpr(*keep, "inline(payload)")
        .selectExpr(*keep, "key", "inline(observations)")
        .selectExpr(
            *keep,
            "measure.text",
            "reverse(concat(key.pairs, dimensions, attributes.pairs)) AS pairs",
        )
        .selectExpr(
            "*",
            "pairs._id AS ids",
            f"array_except(pairs._id, {known_ids_sql}) AS other_ids",
        )
        .selectExpr(
            *keep,
            *(
                f"{build_lookup_sql(repr(field.upper()))} AS {field}"
                for field in fields
            ),
            f"{parse_sql('text', 'double')} AS obs_value",
            f"map_from_arrays(other_ids, transform(other_ids, id -> {build_lookup_sql('id')})) AS other_fields",
        )
    )


def parse_codelists(responses_df: DataFrame) -> DataFrame:
    """Add ``payload`` (the Code elements) or ``reject_reason``."""
    parsed_df = _parse(responses_df, "Structure", CODELIST_MESSAGE)
    content_error = when(col("payload").isNull(), "malformed_xml")
    return with_reject_reason(
        parsed_df,
        content_error,
        _flatten_non_null(col("payload.Structures.Codelists.Codelist.Code")),
    )


def explode_codes(parsed_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per Code with an id: ``keep``, position, code, and the text and language of its first Name."""
    label = get("entry.Name", 0)
    return (
        parsed_df.select(*keep, posexplode("payload").alias("position", "entry"))
        .select(
            *keep,
            "position",
            col("entry._id").alias("code"),
            empty_to_null(btrim(label["_text"], lit(" \t\r\n"))).alias("name"),
            empty_to_null(label["_xml:lang"]).alias("language"),
        )
        .filter(col("code").isNotNull())
    )


def _parse(responses_df: DataFrame, root_tag: str, schema: str) -> DataFrame:
    """Add ``payload``: the parsed message, or null unless the body is a single well-formed ``root_tag`` element.

    ``from_xml`` ignores the root element's name and any trailing content, so the closing tag is checked separately.
    It also keeps only the last fragment of text that is split by a comment. The rare body with comments or PIs is
    therefore parsed again with them stripped, once the first pass has confirmed that it is well formed.
    """
    options = {
        "columnNameOfCorruptRecord": "_broken",
        "ignoreSurroundingSpaces": "false",
        "valueTag": "_text",
    }
    body, payload = col("body"), col("payload")
    has_special_markup = body.contains("<!") | (locate("<?", body, 2) > 0)
    stripped_body = when(
        has_special_markup,
        regexp_replace(_strip_comments_and_pis(body), f"(?s){_CDATA}", "text"),
    ).otherwise(body)
    ends_at_closing_tag = substr("_tags", instr("_tags", f"</{root_tag}")).rlike(
        rf"(?s)\A(?>.*?</{root_tag}\s*>)[ \t\r\n]*+\z"
    )

    def parse_xml(text: Column) -> Column:
        return from_xml(text, f"{schema}, _broken string", options)

    message = when(transport_error().isNull() & ends_at_closing_tag, parse_xml(body))
    parsed_df = (
        ensure_min_partitions(responses_df)
        .withColumn("_tags", stripped_body)
        .withColumn("payload", prevent_pushdown(message))
    )
    full_payload = when(
        has_special_markup, parse_xml(_strip_comments_and_pis(body))
    ).otherwise(payload)
    is_well_formed = payload.isNotNull() & payload["_broken"].isNull()
    return parsed_df.drop("_tags").withColumn(
        "payload", prevent_pushdown(when(is_well_formed, full_payload))
    )


def _strip_comments_and_pis(body: Column) -> Column:
    return regexp_replace(body, f"(?s)({_CDATA})|{_COMMENT_OR_PI}", "$1")


def _flatten_non_null(arrays: Column) -> Column:
    return flatten(array_compact(arrays))


def _is_null_or_empty(elements: Column) -> Column:
    return coalesce(array_size(elements), lit(0)) == 0


def _has_missing_pairs(pairs: Column) -> Column:
    return _is_null_or_empty(pairs) | exists(
        pairs, lambda pair: pair["_id"].isNull() | pair["_value"].isNull()
    )
