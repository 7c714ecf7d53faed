"""What the feed had shown at the end of each past day or month, without replaying it.

Each version of a comment counts from its arrival until the next one arrives. It is written as two
signed changes, +1 in the period in which it arrives and -1 in that in which it is replaced. Sums of the
changes up to a period give the state at its end, so the feed is read once for all periods.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawprint.functions.text import keyword_label
from pawprint.functions.values import utc_day, utc_month
from pawprint.workspace import checkpointed


def signed_versions(log: DataFrame, period: Callable[[str], Column]) -> DataFrame:
    """Changes (period, creator_name, userid, label, sign) of the comments with text, from all rows of the feed.

    A comment that is edited or deleted loses its old version in the period of the newer row. Exact repeats
    of rows change nothing.
    """
    label = F.when(F.col("comment").isNotNull() & ~F.col("is_deleted"), keyword_label("comment")).alias("label")
    versions = log.select("comment_id", "ingested_at", F.struct(label, "creator_name", "userid").alias("v")).groupBy(
        "comment_id", "ingested_at").agg(F.max("v").alias("v"))
    replaced = F.lead("ingested_at").over(Window.partitionBy("comment_id").orderBy("ingested_at"))
    spans = versions.select("v.*", period("ingested_at").alias("_from"), period(replaced).alias("_to"))
    ends = F.array(F.struct(F.col("_from").alias("period"), F.lit(1).alias("sign")),
                   F.struct(F.col("_to").alias("period"), F.lit(-1).alias("sign")))
    changed = spans.where(F.col("label").isNotNull() & ~F.col("_from").eqNullSafe(F.col("_to")))
    return changed.select("creator_name", "userid", "label", F.explode(ends).alias("e")).select(
        "e.period", "creator_name", "userid", "label", "e.sign").where("period IS NOT NULL")


def membership_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """When each key starts (sign 1) and stops (sign -1) having anything, by (keys, period).

    Changes are summed per key and period before the window, so a key's group has at most one row per period.
    """
    sums = changes.groupBy(*keys, "period").agg(F.sum("sign").alias("sign")).where("sign != 0")
    after = F.sum("sign").over(Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, 0))
    turn = (after > 0).cast("int") - (after - F.col("sign") > 0).cast("int")
    return sums.select(*keys, "period", turn.alias("sign")).where("sign != 0")


def owner_segment_changes(log: DataFrame) -> DataFrame:
    """Users who enter ('added') or leave ('removed') the owner segment on each UTC day of arrival.

    A user is in the segment of a day if any of its comments, as known at the end of that day, is an owner's. A null
    user is one user.
    """
    turns = membership_changes(signed_versions(log, utc_day).where("label = 1"), ["userid"])
    return turns.select(F.col("period").alias("day"), "userid",
                        F.when(F.col("sign") == 1, "added").otherwise("removed").alias("change"))


def _spans(turns: DataFrame, keys: Sequence[str], names: tuple[str, str]) -> DataFrame:
    """Periods from which and before which each key has something; the end is null while it still has."""
    end = F.lead("period").over(Window.partitionBy(*keys).orderBy("period"))
    return turns.withColumn("_end", end).where("sign = 1").select(
        *keys, F.col("period").alias(names[0]), F.col("_end").alias(names[1]))


def creator_audience_history(log: DataFrame) -> DataFrame:
    """Distinct commenters and owners per creator as known at the end of each UTC month of arrival.

    An owner is a user with an owner's comment on any channel at that time. Users' time on a channel is cut with
    their time as owners, so each month's counts follow from those before it. Months without arrivals repeat the
    counts of the month before; a creator without comments in a month has no row.
    """
    changes = checkpointed(signed_versions(log, utc_month).groupBy("period", "creator_name", "userid", "label").agg(
        F.sum("sign").alias("sign")).where("sign != 0"))
    on_channel = _spans(membership_changes(changes, ["creator_name", "userid"]), ["creator_name", "userid"], ("start", "stop"))
    owning = _spans(membership_changes(changes.where("label = 1"), ["userid"]), ["userid"], ("owner_start", "owner_stop"))
    overlap = ((F.col("stop").isNull() | (F.col("stop") > F.col("owner_start")))
               & (F.col("owner_stop").isNull() | (F.col("owner_stop") > F.col("start"))))
    owning = owning.withColumnRenamed("userid", "owner")
    owners = on_channel.join(owning, F.col("userid").eqNullSafe(F.col("owner")) & overlap).select(
        "creator_name", F.greatest("start", "owner_start").alias("start"), F.least("stop", "owner_stop").alias("stop"))

    def turns(spans: DataFrame, user: int, owner: int) -> DataFrame:
        ends = F.array(F.struct(F.col("start").alias("month"), F.lit(user).alias("u"), F.lit(owner).alias("o")),
                       F.struct(F.col("stop").alias("month"), F.lit(-user).alias("u"), F.lit(-owner).alias("o")))
        return spans.select("creator_name", F.explode(ends).alias("e")).select("creator_name", "e.*").where("month IS NOT NULL")

    sums = turns(on_channel, 1, 0).unionByName(turns(owners, 0, 1)).groupBy("creator_name", "month").agg(
        F.sum("u").alias("u"), F.sum("o").alias("o"))
    in_order = Window.partitionBy("creator_name").orderBy("month")
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    last = log.select(F.max(utc_month("ingested_at"))).scalar()
    until = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), last)
    known = sums.select("creator_name", "month", F.sum("u").over(upto).alias("n_commenters"),
                        F.sum("o").over(upto).alias("n_owners"), until.alias("until")).where("n_commenters > 0")
    return known.select(F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"),
                        "creator_name", "n_commenters", "n_owners")
