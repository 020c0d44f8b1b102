"""Redact PII and the terms that could re-identify it, using only DataFrame expressions.

Regular expressions detect the protected *entities*: e-mail and IP addresses, card and phone numbers. Masking them
is not enough if a co-occurring term rarely appears elsewhere. Following Sánchez and Batet (2016), the disclosure
risk of a term ``t`` for an entity ``e`` is ``PMI(e; t) / IC(e)``: ``log(p(e, t) / (p(e) p(t)))`` over ``-log p(e)``,
with probabilities estimated from corpus-wide document frequencies. A term at or above the threshold is generalised
if its generalisation is below the threshold, and removed otherwise. Only documents containing the entity are changed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    flatten,
    forall,
    length,
    lit,
    log,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from quayledger.llm.expressions import substrings
from quayledger.llm.spread import salted_join
from quayledger.operators.lineage import materialize_as_parquet
from quayledger.operators.lookup import broadcast_join

# Possessive quantifiers and lookbehinds do not change the matches. They prevent quadratic backtracking and stack
# overflows on long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Exclude numbers too short to be a card here, before the matches are shuffled.
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Cheap prefilter: every valid match of the patterns above contains a match of this one.
CANDIDATE_PATTERN = r"[@0-9](?:(?<=@)|[\x20().0-9-]{6})"
KINDS = (*PATTERNS, "protected", "term")
WORD_CHARS = r"\p{L}\p{M}\p{N}"
WORD_PATTERN = f"[{WORD_CHARS}]+"
REDACTION_MARKER = "[REMOVED]"
# Digit sum of 2 * d for each digit d.
LUHN_DOUBLED_DIGITS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
# A term is common if it occurs in at least this fraction of documents. The limits on term count and bytes per term
# bound the broadcast size for any corpus.
COMMON_SHARE = 0.001
COMMON_TERMS = 50_000
COMMON_TERM_BYTES = 64
# Maximum length of a term list that is scanned once per word of a text.
SEARCHED_TERMS = 256


def stem(term: Column) -> Column:
    """Apply the default generalisation, e.g. 'hospital' becomes 'hos*'. Return null for short terms."""
    return when(length(term) > 4, concat(substring(term, 1, 3), lit("*")))


def sanitise(
    docs: DataFrame,
    protected: Sequence[str] = (),
    threshold: float = 0.9,
    generalise: Callable[[Column], Column] = stem,
) -> DataFrame:
    """Return each row's ``doc_id``, sanitised ``text``, and redacted ``spans`` ordered by ``KINDS`` and then start.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points of the original, and a ``replacement``.
    Spans of different kinds may overlap; all are then redacted, and only the first one's replacement is inserted.
    ``protected`` lists additional entities, such as names or diagnoses, matched case-insensitively as whole words.
    ``generalise`` maps a lower-case term to a broader one, or to null; pass a lookup to use a taxonomy.
    Disclosure depends only on corpus counts, not on a term's position, so a word that only ever co-occurs with an
    entity is always masked, even if that is a coincidence. Null and empty texts return an empty string and no spans.
    """
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    patterns = dict(PATTERNS)
    is_candidate = col("text").rlike(CANDIDATE_PATTERN)
    if protected:
        alternation = "|".join(
            re.escape(name) for name in sorted(protected, key=len, reverse=True)
        )
        patterns["protected"] = (
            f"(?iu)(?<![{WORD_CHARS}])(?:{alternation})(?![{WORD_CHARS}])"
        )
        is_candidate |= col("text").rlike(patterns["protected"])

    candidates = materialize_as_parquet(
        texts.filter(is_candidate)
        .groupBy("digest", "text")
        .agg(count("*").alias("copies"))
    )
    entities = materialize_as_parquet(
        _find_matches(candidates, patterns).filter(_is_valid())
    )
    entity_spans = entities.withColumn(
        "replacement", concat(lit("["), upper("kind"), lit("]"))
    )
    disclosing_terms = _find_disclosing_terms(
        texts, candidates, entities, threshold, generalise
    )
    all_spans = entity_spans.unionByName(
        _find_term_spans(candidates, disclosing_terms, generalise),
        allowMissingColumns=True,
    )
    with_edits = salted_join(
        texts,
        materialize_as_parquet(_build_edits(all_spans)),
        ["digest"],
        "doc_id",
        "left",
    )

    text = col("text")
    segments = zip_with(
        substrings(text, col("edits")),
        "edits",
        lambda prefix, edit: concat(prefix, edit.replacement),
    )
    redacted = concat(array_join(segments, ""), substr(text, col("resume") + 1))
    spans = coalesce("spans", array())
    return with_edits.select(
        "doc_id", coalesce(redacted, text).alias("text"), spans.alias("spans")
    )


def _find_matches(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Find each pattern's leftmost non-overlapping matches, with offsets from cumulative gap and match lengths."""

    def extract_segments(kind: str, pattern: str) -> Column:
        return zip_with(
            split("text", pattern),
            regexp_extract_all("text", lit(pattern), 0),
            lambda gap, value: struct(
                lit(kind).alias("kind"), length(gap).alias("gap"), value.alias("value")
            ),
        )

    exploded = posexplode(
        concat(*(extract_segments(kind, pattern) for kind, pattern in patterns.items()))
    )
    matches = texts.select("digest", "copies", exploded).select("*", "col.*")
    window = (
        Window.partitionBy("digest", "kind")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_end = matches.dropna(subset="value").withColumn(
        "end", F.sum(col("gap") + length("value")).over(window)
    )
    start = col("end") - length("value")
    return with_end.select(
        "digest",
        "copies",
        "kind",
        "value",
        start.cast("int").alias("start"),
        col("end").cast("int"),
    )


def _digits() -> Column:
    return regexp_replace("value", "[^0-9]", "")


def _is_valid() -> Column:
    # Luhn checksum: from the right, double every second digit and sum the digits of the result.
    digits = regexp_extract_all(reverse("value"), lit("[0-9]"), 0).cast("array<int>")
    weighted = transform(
        digits,
        lambda digit, i: when(i % 2 == 0, digit).otherwise(
            lit(LUHN_DOUBLED_DIGITS)[digit]
        ),
    )
    passes_luhn = aggregate(weighted, lit(0), lambda acc, digit: acc + digit) % 10 == 0
    kind = col("kind")
    return (
        when(
            kind == "ip",
            forall(split("value", r"\."), lambda octet: octet.cast("double") <= 255),
        )
        .when(kind == "card", length(_digits()).between(13, 19) & passes_luhn)
        .when(kind == "phone", length(_digits()).between(9, 15))
        .otherwise(True)
    )


def _find_disclosing_terms(
    texts: DataFrame,
    candidates: DataFrame,
    entities: DataFrame,
    threshold: float,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Return ``(digest, term)`` for each term or generalisation that discloses an entity in that text."""
    terms = array_distinct(regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0))
    expanded_terms = flatten(
        transform(terms, lambda term: array(term, coalesce(generalise(term), term)))
    )
    term_col = explode(array_distinct(expanded_terms)).alias("term")
    term_counts = materialize_as_parquet(
        texts.select(term_col)
        .groupBy("term")
        .agg(count("*").alias("members"))
        .filter("members > 1")
    )
    num_docs = texts.count()
    information_content = log(lit(float(num_docs)) / col("entity_docs"))

    def discloses(joint_count_col: str) -> Column:
        pmi = information_content + log(col(joint_count_col) / col("term_docs"))
        return (information_content > 0) & (pmi >= threshold * information_content)

    def drop_common_terms(df: DataFrame) -> DataFrame:
        """Drop terms too common to disclose the entity even if they occurred in all of its documents."""
        with_term_docs = df.withColumn("term_docs", coalesce("members", lit(1))).drop(
            "members"
        )
        return with_term_docs.filter(discloses("entity_docs"))

    mentions = _group_entity_mentions(entities)
    # A term too common for a text's most frequent entity is too common for all of them, so drop it before the shuffle.
    max_entity_docs = (
        mentions.filter(information_content > 0)
        .groupBy("digest")
        .agg(F.max("entity_docs").alias("entity_docs"))
    )
    text_terms = candidates.join(max_entity_docs, "digest").select(
        "digest", "entity_docs", term_col
    )
    prefiltered = drop_common_terms(
        broadcast_join(
            text_terms, _count_common_terms(term_counts, num_docs), ["term"], "left"
        )
    )
    rare_terms = drop_common_terms(
        salted_join(
            prefiltered.drop("term_docs"), term_counts, ["term"], "digest", "left"
        )
    )
    cooccurrences = materialize_as_parquet(
        rare_terms.drop("entity_docs")
        .join(mentions, "digest")
        .filter(discloses("entity_docs"))
    )
    joint_counts = cooccurrences.groupBy(
        "entity", "term", "entity_docs", "term_docs"
    ).agg(F.sum("copies").alias("together"), count("*").alias("members"))
    disclosing_pairs = materialize_as_parquet(
        joint_counts.filter(discloses("together")).select("entity", "term", "members")
    )
    disclosing_terms = salted_join(
        cooccurrences, disclosing_pairs, ["entity", "term"], "digest"
    )
    return materialize_as_parquet(disclosing_terms.select("digest", "term").distinct())


def _count_common_terms(term_counts: DataFrame, num_docs: int) -> DataFrame:
    """Return the document counts of the most common terms, which account for most words in any text."""
    is_common = (col("members") >= COMMON_SHARE * num_docs) & (
        octet_length("term") <= COMMON_TERM_BYTES
    )
    return (
        term_counts.filter(is_common)
        .orderBy(desc("members"), "term")
        .limit(COMMON_TERMS)
    )


def _group_entity_mentions(entities: DataFrame) -> DataFrame:
    """Return ``(digest, copies, entity, entity_docs)`` for the entities in each text.

    Entities that occur in exactly the same texts have identical statistics and are merged. This avoids join
    fan-out between a long list of addresses and the surrounding terms.
    """
    normalised = when(col("kind").isin("card", "phone"), _digits()).otherwise(
        lower("value")
    )
    mentions = entities.select(
        "digest", "copies", concat_ws(":", "kind", normalised).alias("name")
    ).distinct()
    entity_stats = mentions.groupBy("name").agg(
        bit_xor(xxhash64("digest")).alias("entity"),
        F.sum("copies").alias("entity_docs"),
        count("*").alias("members"),
    )
    joined = salted_join(
        mentions, materialize_as_parquet(entity_stats), ["name"], "digest"
    )
    return materialize_as_parquet(
        joined.select("digest", "copies", "entity", "entity_docs").distinct()
    )


def _find_term_spans(
    candidates: DataFrame,
    disclosing_terms: DataFrame,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Return every occurrence of a disclosing term, with its ``replacement``."""
    words = _find_matches(
        _mask_safe_words(candidates, disclosing_terms), {"term": WORD_PATTERN}
    )
    matches = words.withColumn("term", lower("value")).join(
        disclosing_terms, ["digest", "term"]
    )
    unsafe_terms = disclosing_terms.selectExpr(
        "digest", "term AS broader", "true AS unsafe"
    )
    flagged = matches.withColumn("broader", generalise(col("term"))).join(
        unsafe_terms, ["digest", "broader"], "left"
    )
    safe_generalisation = when(col("unsafe").isNull(), col("broader"))
    return flagged.withColumn(
        "replacement", coalesce(safe_generalisation, lit(REDACTION_MARKER))
    )


def _mask_safe_words(candidates: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
    """Return the texts containing ``disclosing_terms``, with all other words replaced by spaces to preserve offsets.

    Texts with more than ``SEARCHED_TERMS`` such terms are left unchanged, since the lookups would take quadratic time.
    """
    with_terms = candidates.join(
        disclosing_terms.groupBy("digest").agg(collect_list("term").alias("terms")),
        "digest",
    )

    def mask_if_safe(gap: Column, word: Column) -> Column:
        disclosing_word = when(array_contains("terms", lower(word)), word)
        return concat_ws(
            "", gap, disclosing_word.otherwise(repeat(lit(" "), length(word)))
        )

    segments = zip_with(
        split("text", WORD_PATTERN),
        regexp_extract_all("text", lit(WORD_PATTERN), 0),
        mask_if_safe,
    )
    masked_text = when(
        size("terms") <= SEARCHED_TERMS, array_join(segments, "")
    ).otherwise(col("text"))
    return with_terms.select("digest", "copies", masked_text.alias("text"))


def _build_edits(spans: DataFrame) -> DataFrame:
    """Aggregate each text's ``spans``, ``edits`` and ``resume`` offset.

    Each edit is a range to keep followed by a replacement. ``resume`` is the start of the unedited trailing text.
    """
    rank = array_position(lit(list(KINDS)), col("kind"))
    window = Window.partitionBy("digest").orderBy("start", desc("end"), rank)
    prev_max_end = coalesce(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    # Terms inside an entity also disclose it, but the entity's span already redacts them.
    filtered = spans.withColumn("from", prev_max_end).filter(
        (col("kind") != "term") | (col("end") > col("from"))
    )
    edit = struct(col("from").alias("start"), col("start").alias("end"), "replacement")
    span = struct(
        rank.alias("rank"), struct("kind", "start", "end", "replacement").alias("span")
    )
    return filtered.groupBy("digest").agg(
        sort_array(collect_list(span))["span"].alias("spans"),
        sort_array(collect_list(when(col("start") >= col("from"), edit))).alias(
            "edits"
        ),
        F.max("end").alias("resume"),
        F.max("copies").alias("members"),
    )
