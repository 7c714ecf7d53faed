"""Approximate audience jobs for ranking channels and topics cheaply at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.operators import approx as ap
from pawprint.operators import terms as tm
from pawprint.plans.common import labeled


def approx_distinct_commenters(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct commenters per raw creator_name (HyperLogLog++, 1% error)."""
    return ap.approx_distinct_users(labeled(spark, root, ("creator_name", "userid")), ["creator_name"])


def approx_creator_owner_audience(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct owners per raw creator_name; exactly 0 without owners."""
    return ap.approx_owner_audience(labeled(spark, root, ("creator_name", "userid")), ["creator_name"])


def approx_top_owner_terms(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent owner terms from bounded-memory summaries."""
    owner = tm.with_terms(labeled(spark, root, ("comment",)).where(F.col("label") == 1))
    return ap.frequent_terms(tm.term_occurrences(owner), k)
