"""Keyword labels for current comments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawprint.functions import text
from pawprint.operators.feed import current_comments


def label_comments(
    comments: DataFrame,
    text_col: str = "comment",
    phrases: Sequence[str] = text.OWNER_PHRASES,
    whole_word: bool = False,
    ignore_case: bool = False,
) -> DataFrame:
    """Adds ``label`` (int 0/1) from the keyword rule to a table of comments with text."""
    return comments.withColumn(
        "label", text.keyword_label(text_col, phrases, whole_word=whole_word, ignore_case=ignore_case)
    )


def labeled_comments(
    log: DataFrame,
    columns: Sequence[str] = ("creator_name", "userid", "comment"),
    **rule,
) -> DataFrame:
    """Current comments with text from the raw feed: ``columns`` and their keyword label.

    A row's label depends on that row alone, so it is computed before the feed is reduced, null for
    a null text. The text itself is shuffled only where ``columns`` names it.
    """
    label = F.when(F.col("comment").isNotNull(), text.keyword_label("comment", **rule))
    return current_comments(log.withColumn("label", label), [*columns, "label"]).where(F.col("label").isNotNull())


def class_filter(df: DataFrame, flag_col: str, value, columns: Sequence[str]) -> DataFrame:
    """Rows of one class (``flag_col == value``), projected to ``columns``."""
    return df.where(F.col(flag_col) == F.lit(value)).select(*columns)
