"""Reports on what the feed had shown at the end of past days and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawprint.functions.text import OWNER_PHRASES
from pawprint.operators import history
from pawprint.sources.tables import read_comment_log


def owner_segment_changes(spark: SparkSession, root: str) -> DataFrame:
    """Who entered and who left the owner segment each day, to keep an advertising audience in step."""
    return history.owner_segment_changes(read_comment_log(spark, root))


def creator_audience_history(spark: SparkSession, root: str) -> DataFrame:
    """The creator owner audience as known at the end of every month, to judge past campaign choices."""
    return history.creator_audience_history(read_comment_log(spark, root))


_LABEL_SQL = "(" + " OR ".join(f"contains(v.comment, '{p}')" for p in OWNER_PHRASES) + ")"

# The comments with text as known at the end of each period, by reading the whole feed for every period.
_KNOWN_SQL = """
WITH periods AS (SELECT unnest(generate_series(min(date_trunc('{unit}', ingested_at AT TIME ZONE 'UTC')),
                                               max(date_trunc('{unit}', ingested_at AT TIME ZONE 'UTC')),
                                               INTERVAL 1 {unit})) AS p FROM comment_log),
versions AS (
  SELECT p, comment_id, arg_max({{'comment': comment, 'creator_name': creator_name, 'userid': userid,
                                 'is_deleted': is_deleted}}, ingested_at) AS v
  FROM comment_log JOIN periods ON (ingested_at AT TIME ZONE 'UTC') < p + INTERVAL 1 {unit} GROUP BY ALL),
known AS (SELECT p::DATE AS p, v.creator_name AS creator_name, coalesce('u' || v.userid, '') AS u, v.userid AS userid,
                 """ + _LABEL_SQL + """ AS owner
          FROM versions WHERE NOT v.is_deleted AND v.comment IS NOT NULL)"""

OWNER_SEGMENT_CHANGES_SQL = _KNOWN_SQL.format(unit="day") + """,
members AS (SELECT DISTINCT p, u, userid FROM known WHERE owner)
SELECT p AS day, userid, 'added' AS change FROM members m
WHERE NOT EXISTS (FROM members b WHERE b.u = m.u AND b.p = m.p - 1)
UNION ALL
SELECT p + 1, userid, 'removed' FROM members m
WHERE NOT EXISTS (FROM members a WHERE a.u = m.u AND a.p = m.p + 1) AND p < (SELECT max(p)::DATE FROM periods)"""

CREATOR_AUDIENCE_HISTORY_SQL = _KNOWN_SQL.format(unit="month") + """,
owners AS (SELECT DISTINCT p, u FROM known WHERE owner)
SELECT p AS month, creator_name, count(DISTINCT k.u) AS n_commenters, count(DISTINCT o.u) AS n_owners
FROM known k LEFT JOIN owners o USING (p, u) GROUP BY p, creator_name"""
