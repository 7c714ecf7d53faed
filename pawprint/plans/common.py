"""Shared inputs of the table-level jobs, and the DuckDB SQL that states them for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawprint.operators.labeling import labeled_comments
from pawprint.sources.tables import read_comment_log

LABEL_COLUMNS = ("video_id", "creator_name", "userid", "posted_at")


def labeled(spark: SparkSession, root: str, columns=LABEL_COLUMNS, **rule) -> DataFrame:
    """Current comments with text of the feed at ``root``, with the keyword label."""
    return labeled_comments(read_comment_log(spark, root), columns, **rule)


# Current comments with text and their keyword label, as DuckDB SQL over view comment_log.
# Each statement below appends its own SELECT to this WITH clause.
LABELED_COMMENTS_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at DESC) AS rn
    FROM comment_log) WHERE rn = 1),
cur AS (SELECT * EXCLUDE (is_deleted) FROM latest WHERE NOT is_deleted),
txt AS (SELECT * FROM cur WHERE comment IS NOT NULL),
lab AS (
  SELECT *, CASE WHEN contains(comment, 'dog') OR contains(comment, 'I have a dog')
                   OR contains(comment, 'cat') OR contains(comment, 'I have a cat')
                   OR contains(comment, 'my puppy') OR contains(comment, 'my pup')
                   OR contains(comment, 'my kitty') THEN 1 ELSE 0 END::INTEGER AS label
  FROM txt)
"""
