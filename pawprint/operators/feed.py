"""Reducing the raw comment feed to the current state of each comment.

The feed delivers a comment more than once: exact repeats, re-deliveries with edited text and
later copies that mark a deletion. The copy with the latest ``ingested_at`` is the current
state. One aggregation on ``comment_id`` finds it. The aggregate combines map-side before its
shuffle, so a comment delivered very many times (a hot group of copies) reaches its reducer as at
most one partial row per input partition, not as all of its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEED_COLUMNS = ("video_id", "creator_name", "userid", "comment", "posted_at", "ingested_at")


def latest_versions(
    log: DataFrame,
    columns: Sequence[str] = FEED_COLUMNS,
    with_version_count: bool = False,
) -> DataFrame:
    """One row per comment_id: its latest copy's ``columns`` and ``is_deleted``.

    Copies at the same ``ingested_at`` are identical by the feed's guarantee, so the pick is
    deterministic. Only ``columns`` are carried through the shuffle.
    """
    carried = [c for c in dict.fromkeys([*columns, "is_deleted"]) if c != "comment_id"]
    out = log.groupBy("comment_id").agg(F.max_by(F.struct(*carried), "ingested_at").alias("_cur"))
    if with_version_count:
        out = out.join(version_counts(log), "comment_id")
    cols = [F.col("comment_id")] + [F.col(f"_cur.{c}").alias(c) for c in carried]
    if with_version_count:
        cols.append(F.col("n_versions"))
    return out.select(*cols)


def version_counts(log: DataFrame) -> DataFrame:
    """``n_versions`` of each comment, counted on the two narrow columns so that no text is shuffled for it."""
    return log.select("comment_id", "ingested_at").distinct().groupBy("comment_id").agg(F.count("*").alias("n_versions"))


def current_comments(
    log: DataFrame,
    columns: Sequence[str] = FEED_COLUMNS,
    with_version_count: bool = False,
) -> DataFrame:
    """Comments whose latest copy is not a deletion, with that copy's values unchanged."""
    cur = latest_versions(log, columns, with_version_count)
    keep = [c for c in cur.columns if c != "is_deleted"]
    return cur.where(~F.col("is_deleted")).select(*keep)


def comments_with_text(
    log: DataFrame,
    columns: Sequence[str] = ("creator_name", "userid", "comment"),
) -> DataFrame:
    """Current comments whose text is not null (empty and blank text is kept)."""
    cols = list(dict.fromkeys([*columns, "comment"]))
    return current_comments(log, cols).where(F.col("comment").isNotNull())


def comment_history(log: DataFrame) -> DataFrame:
    """Every version of each comment with the time from ``valid_from`` to ``valid_to`` when it was current.

    A deletion has no row but ends the version before it. Times are put in order on the two narrow
    columns; the text is shuffled once.
    """
    columns = ["video_id", "creator_name", "userid", "comment", "posted_at", "is_deleted"]
    later = Window.partitionBy("comment_id").orderBy("ingested_at")
    times = log.select("comment_id", "ingested_at").distinct().withColumn("valid_to", F.lead("ingested_at").over(later))
    rows = log.groupBy("comment_id", "ingested_at").agg(F.max(F.struct(*columns)).alias("_v"))
    return (rows.where(~F.col("_v.is_deleted")).join(times, ["comment_id", "ingested_at"])
            .select("comment_id", F.col("ingested_at").alias("valid_from"), "valid_to", *[f"_v.{c}" for c in columns[:-1]]))


def feed_row_counts(log: DataFrame) -> DataFrame:
    """Raw rows, current comments, current comments with text and deleted comments, in one pass."""
    per_comment = log.groupBy("comment_id").agg(
        F.max_by(F.struct("is_deleted", "comment"), "ingested_at").alias("_cur"),
        F.count(F.lit(1)).alias("_rows"),
    )
    alive = ~F.col("_cur.is_deleted")
    return per_comment.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_raw_rows"),
        F.count(F.when(alive, 1)).cast("bigint").alias("n_current"),
        F.count(F.when(alive & F.col("_cur.comment").isNotNull(), 1)).cast("bigint").alias("n_with_text"),
        F.count(F.when(F.col("_cur.is_deleted"), 1)).cast("bigint").alias("n_deleted"),
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """First ``n`` rows in ``order_by`` order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)
