"""Input checks and feed-quality reports over the raw comment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawprint.functions.values import count_if, is_documented_user_id, parse_user_id, ratio, utc_day
from pawprint.operators.feed import version_counts

# Delay bands for first arrivals: name and upper bound in hours (open above, closed below).
DELAY_BANDS = (
    ("under_1h", 1),
    ("1h_to_1d", 24),
    ("1d_to_7d", 24 * 7),
    ("7d_to_30d", 24 * 30),
    ("30d_plus", None),
)

MICROS_PER_HOUR = 3_600_000_000


def quarantine_reasons(current: DataFrame) -> DataFrame:
    """Adds ``reasons``: the failed input checks of each current comment, in a fixed order."""
    checks = F.array(
        F.when(F.col("comment").isNull(), F.lit("null_comment")),
        F.when(~is_documented_user_id("userid"), F.lit("bad_userid")),
        F.when(F.col("creator_name").isNull() | (F.col("creator_name") == ""), F.lit("no_creator")),
    )
    return current.withColumn("reasons", F.filter(checks, lambda r: r.isNotNull()))


def split_quarantine(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows with reasons) of the current comments."""
    checked = quarantine_reasons(current)
    failed = checked.where(F.size("reasons") > 0)
    passed = checked.where(F.size("reasons") == 0).drop("reasons")
    return passed, failed


def commenter_id_map(current: DataFrame) -> DataFrame:
    """Per distinct raw userid: its integer id (or null), whether usable, and its comments."""
    counts = current.groupBy("userid").agg(F.count(F.lit(1)).cast("bigint").alias("n_comments"))
    uid = parse_user_id("userid")
    return counts.select(
        F.col("userid").alias("raw_userid"), uid.alias("user_id"), uid.isNotNull().alias("valid"), "n_comments"
    )


def creator_profile_match(current: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per distinct raw creator_name: the profile with exactly that name, if any."""
    counts = current.groupBy("creator_name").agg(F.count(F.lit(1)).cast("bigint").alias("n_comments"))
    prof = profiles.select("creator_name", "channel_id")
    return counts.join(prof, "creator_name", "left").select(
        "creator_name", "channel_id", F.col("channel_id").isNotNull().alias("matched"), "n_comments"
    )


def first_arrivals(log: DataFrame) -> DataFrame:
    """Per comment: its earliest version's ``ingested_at`` and ``posted_at``."""
    return log.groupBy("comment_id").agg(
        F.min_by(F.struct("ingested_at", "posted_at"), "ingested_at").alias("_first")
    ).select("comment_id", "_first.ingested_at", "_first.posted_at")


def late_arrival_report(log: DataFrame) -> DataFrame:
    """Distinct comments per first-arrival delay band, share of all, and the band's largest delay."""
    first = first_arrivals(log)
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("posted_at")
    band = None
    for i, (name, upper) in enumerate(DELAY_BANDS, start=1):
        cond = delay_us < F.lit(upper * MICROS_PER_HOUR) if upper is not None else F.lit(True)
        band = F.when(cond, F.lit(i)) if band is None else band.when(cond, F.lit(i))
    per_band = first.select(band.alias("band_order"), (delay_us / F.lit(float(MICROS_PER_HOUR))).alias("_h")).groupBy(
        "band_order"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n_comments"), F.max("_h").alias("max_delay_hours"))
    names = F.array(*[F.lit(n) for n, _ in DELAY_BANDS])
    bands = (
        log.sparkSession.range(1, len(DELAY_BANDS) + 1)
        .select(F.col("id").cast("int").alias("band_order"))
        .withColumn("band", F.element_at(names, F.col("band_order")))
    )
    n = F.coalesce("n_comments", F.lit(0)).cast("bigint")
    # Five rows: the share of all comments is the band count over the sum of the five.
    return bands.join(per_band, "band_order", "left").select(
        "band",
        "band_order",
        n.alias("n_comments"),
        ratio(n, F.sum(n).over(Window.partitionBy())).alias("share"),
        "max_delay_hours",
    )


def versions(log: DataFrame) -> DataFrame:
    """One row per (comment_id, ingested_at) version with its row count and deletion flag.

    Copies of a version combine map-side, so a hot group of copies shuffles as partial rows.
    """
    return log.groupBy("comment_id", "ingested_at").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.max("is_deleted").alias("is_deleted")
    )


def feed_delivery_report(log: DataFrame) -> DataFrame:
    """Per UTC arrival day: raw rows, exact repeats, new comments, re-deliveries and deletions.

    A comment is new on the day of its first version and re-delivered on the days of the others,
    so per day n_redelivered is the day's versions minus its first versions. Both sides are
    per-day aggregates (a few rows per day) over the one shared version aggregate; every step
    combines map-side, so no comment's versions need to meet in one task.
    """
    v = versions(log)
    per_version = v.groupBy(utc_day("ingested_at").alias("day")).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("_n_versions"),
        count_if(F.col("is_deleted")).alias("n_deletions"),
    )
    per_first = v.groupBy("comment_id").agg(F.min("ingested_at").alias("_first")).groupBy(
        utc_day("_first").alias("day")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n_new"))
    n_new = F.coalesce(F.col("n_new"), F.lit(0)).cast("bigint")
    return per_version.join(per_first, "day", "left").select(
        "day",
        "n_rows",
        (F.col("n_rows") - F.col("_n_versions")).cast("bigint").alias("n_repeats"),
        n_new.alias("n_new"),
        (F.col("_n_versions") - n_new).cast("bigint").alias("n_redelivered"),
        "n_deletions",
    )


def creator_comment_changes(log: DataFrame) -> DataFrame:
    """Per creator of a comment's first version: re-delivered, deleted and edited comments."""
    per_comment = log.groupBy("comment_id").agg(
        F.min_by(F.struct("creator_name", "comment"), "ingested_at").alias("_first"),
        F.max_by(F.struct("comment", "is_deleted"), "ingested_at").alias("_last"),
    ).join(version_counts(log).withColumnRenamed("n_versions", "_nv"), "comment_id")
    deleted = F.col("_last.is_deleted")
    edited = ~deleted & ~F.col("_last.comment").eqNullSafe(F.col("_first.comment"))
    return per_comment.groupBy(F.col("_first.creator_name").alias("creator_name")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_comments"),
        count_if(F.col("_nv") > 1).alias("n_redelivered"),
        count_if(deleted).alias("n_deleted"),
        count_if(edited).alias("n_edited"),
    )
