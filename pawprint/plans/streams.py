"""Streaming jobs: tables kept current from the comment feed stream.

Each job takes ``base``, the folder of its table, state and progress; a later call with the same folder
resumes where the last one stopped. Without it the job starts anew in a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.functions.text import keyword_label
from pawprint.functions.values import utc_day
from pawprint.operators.feed import FEED_COLUMNS, latest_versions
from pawprint.plans.common import LABELED_COMMENTS_SQL
from pawprint.streaming.feed_stream import FollowedTable, follow, follow_audience, read_feed_stream
from pawprint.workspace import fresh_folder


def _follow_comments(spark: SparkSession, rows: DataFrame, base: str | None, once: bool) -> DataFrame:
    """The latest row of each comment of the stream ``rows``, without deleted comments."""
    columns = [c for c in rows.columns if c not in ("comment_id", "is_deleted")]
    latest = lambda df: latest_versions(df, columns)
    table = FollowedTable(base or fresh_folder(spark, "comments"), latest)
    return follow(latest(rows), table, "update", once).where(~F.col("is_deleted")).drop("is_deleted")


def _follow_audience(spark: SparkSession, feed: DataFrame, key: Column, base: str | None, once: bool) -> DataFrame:
    """Current comments with text, owner comments, users and owners per ``key``, a string."""
    labeled = feed.select("comment_id", "ingested_at", "userid", key.alias("key"),
                          (~F.col("is_deleted") & F.col("comment").isNotNull()).alias("counted"),
                          keyword_label("comment").alias("owner"))
    return follow_audience(labeled, base or fresh_folder(spark, "audience"), once).where("n_comments > 0")


def comment_upsert_stream(spark: SparkSession, root: str, base: str | None = None, once: bool = False, **source) -> DataFrame:
    """Current comments after reading the feed stream."""
    feed = read_feed_stream(spark, root, **source)
    return _follow_comments(spark, feed, base, once).select("comment_id", *FEED_COLUMNS)


def stream_keyword_label(spark: SparkSession, root: str, base: str | None = None, once: bool = False, **source) -> DataFrame:
    """Labeled comments kept current from the feed stream; the state holds labels, not texts."""
    label = F.when(F.col("comment").isNotNull(), keyword_label("comment")).alias("label")
    feed = read_feed_stream(spark, root, **source).select(
        "comment_id", "creator_name", "userid", label, "ingested_at", "is_deleted")
    return _follow_comments(spark, feed, base, once).where("label IS NOT NULL").drop("ingested_at")


def stream_creator_owner_audience(spark: SparkSession, root: str, base: str | None = None, once: bool = False,
                                  **source) -> DataFrame:
    """Creator audience kept current from the feed stream, edits and deletions included."""
    feed = read_feed_stream(spark, root, **source)
    return _follow_audience(spark, feed, F.col("creator_name"), base, once).select(
        F.col("key").alias("creator_name"), F.col("n_users").alias("n_commenters"), "n_owners")


def stream_daily_owner_comments(spark: SparkSession, root: str, base: str | None = None, once: bool = False,
                                **source) -> DataFrame:
    """Comments, owner comments and distinct commenters per UTC day of posting, kept current from the feed stream."""
    feed = read_feed_stream(spark, root, **source)
    return _follow_audience(spark, feed, utc_day("posted_at").cast("string"), base, once).select(
        F.col("key").cast("date").alias("day"), "n_comments", "n_owner_comments", "n_users")


COMMENT_UPSERT_STREAM_SQL = """
SELECT comment_id, video_id, creator_name, userid, comment, posted_at, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at DESC) AS rn FROM comment_log)
WHERE rn = 1 AND NOT is_deleted"""

STREAM_DAILY_OWNER_COMMENTS_SQL = LABELED_COMMENTS_SQL + """
SELECT (posted_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_comments,
       count(*) FILTER (WHERE label = 1) AS n_owner_comments,
       count(DISTINCT userid) + max(CASE WHEN userid IS NULL THEN 1 ELSE 0 END) AS n_users
FROM lab GROUP BY 1"""
