"""Cheap estimates for very large inputs: distinct counts by HyperLogLog++ and frequent terms
by Spark's top-k sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _user_key(user_col: str):
    # A struct is never null, so a null id is counted as one user rather than skipped.
    return F.struct(F.col(user_col))


def approx_distinct_users(df: DataFrame, key_cols: Sequence[str], user_col: str = "userid",
                          rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per key (relative standard deviation ``rsd``), at least 1."""
    return df.groupBy(*key_cols).agg(
        F.greatest(F.approx_count_distinct(_user_key(user_col), rsd), F.lit(1)).cast("bigint").alias("n_commenters_est")
    )


def approx_owner_audience(labeled: DataFrame, key_cols: Sequence[str], user_col: str = "userid",
                          flag_col: str = "label", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct owners per key; exactly 0 for keys without an owner commenter.

    Owners (users with a flag-1 row anywhere) are found with one exact group-by on user; only
    the per-key distinct counting is approximate.
    """
    owners = (
        labeled.where(F.col(flag_col) == 1)
        .select(F.col(user_col).alias("_ou"))
        .distinct()
        .withColumn("_owner", F.lit(True))
    )
    tagged = labeled.select(*key_cols, user_col).distinct().join(owners, F.col(user_col).eqNullSafe(F.col("_ou")), "left")
    return tagged.groupBy(*key_cols).agg(
        F.approx_count_distinct(F.when(F.col("_owner"), _user_key(user_col)), rsd).cast("bigint").alias("n_owners_est")
    )


def frequent_terms(occurrences: DataFrame, k: int = 100, tracked: int = 10_000, term_col: str = "term") -> DataFrame:
    """Top ``k`` terms by estimated count from one pass over term occurrences.

    Each task keeps a sketch of at most ``tracked`` terms (more if ``k`` asks for them), whatever the
    vocabulary. With the default, an estimate is within 0.0003 of all occurrences. Null terms don't count.
    """
    terms = occurrences.select(F.col(term_col).alias("term")).where("term IS NOT NULL")
    top = terms.agg(F.expr(f"approx_top_k(term, {int(k)}, {max(int(tracked), int(k))})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias("term"), F.col("t.count").alias("n_est"))
