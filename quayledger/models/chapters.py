"""Predict a tariff chapter from a goods description by weighted voting over its words.

A word's vote for a chapter is the squared share of its training lines that belong to that chapter. Chapter-specific
words dominate and words common to all chapters carry little weight, which in cross-validation outperforms naive
Bayes on these short texts. The model is a table of the observed (word, chapter) pairs. It is joined to the
descriptions, so neither the vocabulary nor the texts have to be truncated or hashed to fit in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    right,
    sha2,
    upper,
)

from quayledger.functions.aggregates import label_of_largest
from quayledger.functions.codes import chapter_of, pad_tariff_line
from quayledger.operators.lookup import join_lookup
from quayledger.tariffs.schedule import SURCHARGE_CHAPTER

TEXT_COLUMN = "brief_description"
WORD_PATTERN = r"[\p{L}\p{N}]+"
# Added to each word's line count to down-weight rare words.
SMOOTHING_PSEUDO_COUNT = 1
HOLDOUT_SUFFIXES = ("0", "5")


def build_labelled_examples(schedule: DataFrame) -> DataFrame:
    """Return the distinct non-surcharge lines that have a description, with their chapter and a ``held_out`` flag."""
    lines = schedule.select(
        pad_tariff_line("hts8").alias("hts8"), TEXT_COLUMN
    ).withColumn("chapter", chapter_of("hts8"))
    examples = lines.filter(
        col(TEXT_COLUMN).isNotNull() & (col("chapter") != SURCHARGE_CHAPTER)
    ).distinct()
    return examples.withColumn(
        "held_out", right("hts8", lit(1)).isin(*HOLDOUT_SUFFIXES)
    )


@dataclass(frozen=True)
class ChapterModel:
    """Word-vote classifier for tariff chapters.

    ``votes`` holds (word, chapter, vote). ``commonest`` is the most frequent chapter, used as the fallback for
    text with no known words.
    """

    votes: DataFrame
    commonest: str | None

    @classmethod
    def fit(cls, examples: DataFrame) -> ChapterModel:
        counts = (
            examples.select("chapter", explode(_distinct_words()).alias("word"))
            .groupBy("word", "chapter")
            .count()
        )
        share = col("count") / (
            F.sum("count").over(Window.partitionBy("word")) + SMOOTHING_PSEUDO_COUNT
        )
        fallback_chapter = (
            examples.groupBy("chapter")
            .count()
            .agg(label_of_largest("chapter", "count"))
            .first()[0]
        )
        return cls(
            counts.select("word", "chapter", (share**2).alias("vote")), fallback_chapter
        )

    def predict(self, goods: DataFrame) -> DataFrame:
        """Add ``predicted_chapter``. Each distinct description is scored once, keyed by its SHA-256 hash."""
        keyed = goods.withColumn("text_id", sha2(TEXT_COLUMN, 256))
        words = (
            keyed.select("text_id", TEXT_COLUMN)
            .distinct()
            .select("text_id", explode(_distinct_words()).alias("word"))
        )
        top_chapters = (
            join_lookup(words, self.votes, ["word"])
            .groupBy("text_id", "chapter")
            .agg(F.round(F.sum("vote"), 9).alias("votes"))
            .groupBy("text_id")
            .agg(label_of_largest("chapter", "votes").alias("winner"))
        )
        predicted = coalesce("winner", lit(self.commonest)).alias("predicted_chapter")
        return join_lookup(keyed, top_chapters, ["text_id"], "left").select(
            *goods.columns, predicted
        )


def _distinct_words() -> Column:
    return array_distinct(
        regexp_extract_all(lower(upper(TEXT_COLUMN)), lit(WORD_PATTERN), 0)
    )
