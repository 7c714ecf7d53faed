"""Campaign jobs: which channels to book together to reach pet owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawprint.operators import campaigns as cp
from pawprint.plans.common import LABELED_COMMENTS_SQL, labeled


def campaign_channel_plan(spark: SparkSession, root: str, n_channels: int = 20) -> DataFrame:
    """The channels that together reach the most different pet owners, in the order in which to add them."""
    return cp.plan_channels(cp.owner_channels(labeled(spark, root, ("creator_name", "userid"))), n_channels)


def creator_owner_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many owners each two creators share, for every pair that shares any."""
    return cp.shared_owners(cp.owner_channels(labeled(spark, root, ("creator_name", "userid"))))


OWNER_CHANNELS_SQL = LABELED_COMMENTS_SQL + """
, known AS (
  SELECT TRY_CAST(regexp_extract(userid, '^[ \\t]*([0-9]{1,18})[ \\t]*$', 1) AS BIGINT) AS owner, creator_name AS channel, label
  FROM lab WHERE regexp_matches(userid, '^[ \\t]*[0-9]{1,18}[ \\t]*$'))
, pairs AS (
  SELECT DISTINCT owner, channel FROM known
  WHERE channel <> '' AND owner IN (SELECT owner FROM known WHERE label = 1))
"""

CREATOR_OWNER_OVERLAP_SQL = OWNER_CHANNELS_SQL + """
SELECT a.channel AS creator_a, b.channel AS creator_b, count(*) AS n_shared_owners
FROM pairs a JOIN pairs b ON a.owner = b.owner AND a.channel < b.channel GROUP BY 1, 2
"""
