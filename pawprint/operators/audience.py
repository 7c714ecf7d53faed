"""Who the owners are and where they comment.

Inputs are labeled comments: one row per comment with ``userid``, a grouping key such as
``creator_name`` and a 0/1 ``label`` (keyword label or a model's prediction). Users and creators
are raw strings compared exactly; a null id is one user and a null creator one group.

Scale notes: a few users and one creator hold a large share of all comments. Every count first
reduces comments to distinct (user, key) pairs with a partial (map-side) aggregation, so a hot
user or creator becomes one row per partition before any shuffle. Owner status is global per
user: one flag per user, also combined map-side, joined to the pairs on the user. A very active
user can still have many pairs; the join is where adaptive execution splits such a skewed
partition (or broadcasts the flags when they are small), which a window over user could not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawprint.functions.values import count_if, rounded_ratio, utc_day, utc_month


def earliest_first(order_cols: Sequence[str]):
    """Ordering key for ``min_by``: ascending by each column in turn, missing values last."""
    return F.struct(*[part for c in order_cols for part in (F.col(c).isNull(), F.col(c))])


def user_owner_flags(labeled: DataFrame, user_col: str = "userid", flag_col: str = "label") -> DataFrame:
    """One row per user (null is one user) with ``is_owner`` 1 if any of its rows has flag 1."""
    return labeled.groupBy(user_col).agg(F.max(F.col(flag_col)).cast("int").alias("is_owner"))


def distinct_users(labeled: DataFrame, user_col: str = "userid") -> DataFrame:
    """Number of distinct users; a null id counts as one user."""
    return labeled.select(user_col).distinct().agg(F.count(F.lit(1)).cast("bigint").alias("n_users"))


def owner_users(labeled: DataFrame, user_col: str = "userid", flag_col: str = "label") -> DataFrame:
    """Number of users with at least one owner row."""
    return user_owner_flags(labeled, user_col, flag_col).agg(
        count_if(F.col("is_owner") == 1).alias("n_owners")
    )


def owner_share(labeled: DataFrame, user_col: str = "userid", flag_col: str = "label") -> DataFrame:
    """Users, owners and owners / users rounded to 3 places, in one pass."""
    return user_owner_flags(labeled, user_col, flag_col).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        count_if(F.col("is_owner") == 1).alias("n_owners"),
    ).select("n_users", "n_owners", rounded_ratio(F.col("n_owners"), F.col("n_users")).alias("fraction"))


def owner_users_first(
    labeled: DataFrame,
    order_cols: Sequence[str] = ("posted_at", "comment_id"),
    user_col: str = "userid",
    flag_col: str = "label",
) -> DataFrame:
    """Users whose first row (by ``order_cols``, missing values last) is an owner row."""
    firsts = labeled.groupBy(user_col).agg(
        F.min_by(F.col(flag_col), earliest_first(order_cols)).alias("first_flag")
    )
    return firsts.agg(count_if(F.col("first_flag") == 1).alias("n_owners_first"))


def owner_segment(labeled: DataFrame, user_col: str = "userid", time_col: str = "posted_at") -> DataFrame:
    """Every user with an owner comment, with owner-comment and comment counts and first owner time."""
    is_owner = F.col("label") == 1
    return (
        labeled.groupBy(user_col)
        .agg(
            count_if(is_owner).alias("n_owner_comments"),
            F.count(F.lit(1)).cast("bigint").alias("n_comments"),
            F.min(F.when(is_owner, F.col(time_col))).alias("first_owner_at"),
        )
        .where(F.col("n_owner_comments") > 0)
    )


def key_owner_audience(
    labeled: DataFrame,
    key_cols: Sequence[str] = ("creator_name",),
    user_col: str = "userid",
    flag_col: str = "label",
    with_owner_rows: bool = False,
) -> DataFrame:
    """Per key: distinct users (``n_commenters``) and how many of them are owners anywhere.

    ``with_owner_rows`` adds ``n_owner_comments``, the key's rows with flag 1.
    """
    keys = list(key_cols)
    pair_aggs = []
    if with_owner_rows:
        pair_aggs.append(count_if(F.col(flag_col) == 1).alias("_owner_rows"))
    pairs = owner_pairs(labeled, keys, user_col, flag_col, pair_aggs)
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("n_commenters"),
        count_if(F.col("is_owner") == 1).alias("n_owners"),
    ]
    if with_owner_rows:
        aggs.append(F.sum("_owner_rows").cast("bigint").alias("n_owner_comments"))
    return pairs.groupBy(*keys).agg(*aggs)


def owner_pairs(
    labeled: DataFrame,
    key_cols: Sequence[str],
    user_col: str = "userid",
    flag_col: str = "label",
    pair_aggs: Sequence = (),
) -> DataFrame:
    """Distinct (user, key) pairs with the user's global owner flag ``is_owner`` (0/1).

    ``pair_aggs`` are extra aggregates computed per pair.
    """
    keys = list(key_cols)
    if pair_aggs:
        pairs = labeled.groupBy(user_col, *keys).agg(*pair_aggs)
    else:
        pairs = labeled.select(user_col, *keys).distinct()
    flags = user_owner_flags(labeled, user_col, flag_col).withColumnRenamed(user_col, "_u")
    joined = pairs.join(flags, pairs[user_col].eqNullSafe(flags["_u"]))
    return joined.drop("_u")


def key_owner_growth(
    labeled: DataFrame,
    key_cols: Sequence[str] = ("video_id",),
    user_col: str = "userid",
    flag_col: str = "label",
    time_col: str = "posted_at",
) -> DataFrame:
    """Per key and day since the key's first row: commenters and owners joining, and to date.

    A user joins a key on the UTC date of their first row on it; ``day`` is the number of UTC
    calendar days from the key's first row by anyone (0 on that date). Owners are owners anywhere,
    as in ``key_owner_audience``, so on a key's last row ``n_owners_to_date`` equals that key's
    ``n_owners``. One row per key and day on which at least one user joins.

    Joins are counted per (key, date) with map-side combining, so a hot key is reduced to one row
    per date before it shuffles; the key's first date and the running totals then come from a
    window over that key's dates only.
    """
    keys = list(key_cols)
    pairs = owner_pairs(labeled, keys, user_col, flag_col, [F.min(time_col).alias("_joined_at")])
    per_date = pairs.groupBy(*keys, utc_day("_joined_at").alias("_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_new_commenters"),
        count_if(F.col("is_owner") == 1).alias("n_new_owners"),
    )
    whole = Window.partitionBy(*keys)
    to_date = whole.orderBy("_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_date.select(
        *keys,
        F.datediff("_date", F.min("_date").over(whole)).alias("day"),
        "n_new_commenters",
        "n_new_owners",
        F.sum("n_new_commenters").over(to_date).cast("bigint").alias("n_commenters_to_date"),
        F.sum("n_new_owners").over(to_date).cast("bigint").alias("n_owners_to_date"),
    )


def key_owner_retention(
    labeled: DataFrame,
    key_cols: Sequence[str] = ("creator_name",),
    user_col: str = "userid",
    flag_col: str = "label",
    time_col: str = "posted_at",
) -> DataFrame:
    """Per key: commenters and owners, and how many of each come back in a later UTC month.

    A user returns to a key when their rows on it fall in at least two UTC calendar months (the
    last month after the first). Owners are owners anywhere, as in ``key_owner_audience``.
    ``retention`` and ``owner_retention`` are the returning shares rounded to 3 places (null
    when a key has no owners). Rows without a time never make a user return.

    First and last month are taken per (user, key) pair with map-side combining, so a hot user or
    key is one row per partition and pair before it shuffles.
    """
    keys = list(key_cols)
    months = labeled.withColumn("_month", utc_month(time_col))
    pairs = owner_pairs(months, keys, user_col, flag_col,
                        [F.min("_month").alias("_first"), F.max("_month").alias("_last")])
    returns = F.col("_last") > F.col("_first")
    owner = F.col("is_owner") == 1
    counts = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_commenters"),
        count_if(returns).alias("n_returning"),
        count_if(owner).alias("n_owners"),
        count_if(owner & returns).alias("n_returning_owners"),
    )
    return counts.select(
        *keys, "n_commenters", "n_returning",
        rounded_ratio(F.col("n_returning"), F.col("n_commenters")).alias("retention"),
        "n_owners", "n_returning_owners",
        rounded_ratio(F.col("n_returning_owners"), F.col("n_owners")).alias("owner_retention"),
    )


def monthly_churn(
    labeled: DataFrame,
    user_col: str = "userid",
    flag_col: str = "label",
    time_col: str = "posted_at",
) -> DataFrame:
    """Per UTC month: active commenters and owners, and how many of each are never seen again.

    A user is active in a month with at least one row posted in it, and leaves in their last
    active month. Owners are owners anywhere, rows without a time included. ``churn`` and
    ``owner_churn`` are the leaving shares rounded to 3 places (null for a month without owners).
    Every user active in the latest month leaves there, until later rows arrive.

    Rows first become distinct (user, month) pairs with map-side combining; a user then holds at
    most one row per month, so the window over user that finds the last month and the owner flag
    stays small even for the most active users.
    """
    pairs = labeled.groupBy(user_col, utc_month(time_col).alias("month")).agg(F.max(flag_col).alias("_o"))
    per_user = Window.partitionBy(user_col)
    marked = pairs.select(
        "month",
        (F.col("month") == F.max("month").over(per_user)).alias("_leaves"),
        (F.max("_o").over(per_user) == 1).alias("_owner"),
    ).where(F.col("month").isNotNull())
    counts = marked.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_commenters"),
        count_if(F.col("_leaves")).alias("n_leaving"),
        count_if(F.col("_owner")).alias("n_owners"),
        count_if(F.col("_owner") & F.col("_leaves")).alias("n_leaving_owners"),
    )
    return counts.select(
        "month", "n_commenters", "n_leaving",
        rounded_ratio(F.col("n_leaving"), F.col("n_commenters")).alias("churn"),
        "n_owners", "n_leaving_owners",
        rounded_ratio(F.col("n_leaving_owners"), F.col("n_owners")).alias("owner_churn"),
    )


def monthly_reactivation(
    labeled: DataFrame,
    user_col: str = "userid",
    flag_col: str = "label",
    time_col: str = "posted_at",
) -> DataFrame:
    """Per UTC month: active commenters and owners, how many are new and how many come back.

    A user is new in their first active month and reactivated in a month whose previous active
    month is at least two months earlier, so at least one calendar month passed without a row.
    Owners are owners anywhere, rows without a time included.

    As in ``monthly_churn``, rows first become distinct (user, month) pairs combined map-side, so
    the windows over user hold at most one row per month; both windows share the user partitioning
    and need one shuffle.
    """
    pairs = labeled.groupBy(user_col, utc_month(time_col).alias("month")).agg(F.max(flag_col).alias("_o"))
    flagged = pairs.withColumn("_owner", F.max("_o").over(Window.partitionBy(user_col)) == 1)
    timed = flagged.where(F.col("month").isNotNull())
    prev = F.lag("month").over(Window.partitionBy(user_col).orderBy("month"))
    marked = timed.select("month", "_owner", prev.alias("_prev")).select(
        "month", "_owner",
        F.col("_prev").isNull().alias("_new"),
        F.coalesce(F.add_months("_prev", 2) <= F.col("month"), F.lit(False)).alias("_back"),
    )
    owner = F.col("_owner")
    return marked.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_commenters"),
        count_if(F.col("_new")).alias("n_new"),
        count_if(F.col("_back")).alias("n_reactivated"),
        count_if(owner).alias("n_owners"),
        count_if(owner & F.col("_new")).alias("n_new_owners"),
        count_if(owner & F.col("_back")).alias("n_reactivated_owners"),
    )


def key_first_touch(
    labeled: DataFrame,
    key_cols: Sequence[str] = ("creator_name",),
    user_col: str = "userid",
    flag_col: str = "label",
    order_cols: Sequence[str] = ("posted_at", "comment_id"),
) -> DataFrame:
    """Per key: users whose first row (by ``order_cols``, nulls last) is on it, and owners among them.

    Owners are owners anywhere. ``owner_share`` is n_first_owners / n_first_commenters rounded to
    3 places. Each user's first key and owner flag come from one aggregation per user, which
    combines map-side, so a very active user is one partial row per partition before it shuffles.
    """
    keys = list(key_cols)
    firsts = labeled.groupBy(user_col).agg(
        F.min_by(F.struct(*keys), earliest_first(order_cols)).alias("_first"), F.max(flag_col).alias("_o")
    )
    counts = firsts.groupBy(*[F.col(f"_first.{k}").alias(k) for k in keys]).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_first_commenters"),
        count_if(F.col("_o") == 1).alias("n_first_owners"),
    )
    return counts.select(
        *keys, "n_first_commenters", "n_first_owners",
        rounded_ratio(F.col("n_first_owners"), F.col("n_first_commenters")).alias("owner_share"),
    )


def rank_top(
    df: DataFrame,
    order: Sequence,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """First ``k`` rows of ``df`` in ``order`` with a 1-based rank (a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(k)
    # The top-k result holds at most k rows, so numbering it in one partition is cheap.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def key_counts(
    labeled: DataFrame,
    key_cols: Sequence[str] = ("creator_name",),
    scope: str = "owners",
    flag_col: str = "label",
    out_col: str = "n_comments",
) -> DataFrame:
    """Rows per key.

    ``scope='owners'`` counts flag-1 rows of keys that have one. ``scope='all_plus_owners'``
    counts every row once and flag-1 rows a second time, which equals counting the union of
    all rows with the owner rows, in a single scan.
    """
    if scope == "owners":
        return (
            labeled.where(F.col(flag_col) == 1)
            .groupBy(*key_cols)
            .agg(F.count(F.lit(1)).cast("bigint").alias(out_col))
        )
    if scope == "all_plus_owners":
        return labeled.groupBy(*key_cols).agg(
            F.sum(F.lit(1) + F.col(flag_col)).cast("bigint").alias(out_col)
        )
    raise ValueError(f"unknown scope {scope!r}")
