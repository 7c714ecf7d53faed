"""Choosing channels by the pet owners they reach together.

Inputs are distinct pairs of an owner and a channel on which the owner comments. Channels largely share
their owners, so both jobs look beyond the owners of single channels: which channels add owners that
the chosen ones don't reach, and how many owners two channels have in common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawprint.functions.values import parse_user_id
from pawprint.operators.audience import owner_pairs
from pawprint.workspace import fresh_folder

#: Channels whose names and counts the planning loop holds; the others are counted where they are stored.
LEADING_CHANNELS = 1000
#: Channels of an owner that are paired up at a time, on average.
CHANNELS_TOGETHER = 64

PLAN = "step int, creator_name string, n_owners bigint, n_new_owners bigint, n_reached bigint"


def owner_channels(labeled: DataFrame) -> DataFrame:
    """Distinct (owner, channel): owners by integer user id, with a comment on a named channel.

    An owner has an owner comment anywhere. Commenters without a usable id and comments without a
    creator name are left out.
    """
    known = labeled.select(parse_user_id("userid").alias("owner"), F.col("creator_name").alias("channel"), "label").where(
        F.col("owner").isNotNull())
    return owner_pairs(known, ["channel"], "owner").where(
        (F.col("is_owner") == 1) & F.col("channel").isNotNull() & (F.col("channel") != "")).select("owner", "channel")


def plan_channels(pairs: DataFrame, n_channels: int = 20) -> DataFrame:
    """Picks channels one by one, each time the one reaching most owners whom no earlier pick reaches.

    Ties go to the first name in code-point order; picking ends early when no channel adds an owner. A channel's new
    owners can only become fewer with each pick, so an earlier count is an upper bound, and only channels
    whose bound beats the best count so far are counted again. Owners stay in the pairs table, sorted by
    channel so that counting some channels reads little else; the loop holds the names and bounds of the
    LEADING_CHANNELS largest channels, and of the smaller ones at most the best.
    """
    spark = pairs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = fresh_folder(spark, "owner-channels")
    pairs.repartitionByRange(n, "channel", "owner").sortWithinPartitions("channel").write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    pairs.groupBy("channel").agg(F.count("*").alias("n")).write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    leading = totals.orderBy(F.col("n").desc(), "channel").limit(LEADING_CHANNELS).collect()
    bounds = {r["channel"]: r["n"] for r in leading}
    last = (-leading[-1]["n"], leading[-1]["channel"]) if len(leading) == LEADING_CHANNELS else None
    picks: list[tuple] = []

    def new_owners(some: DataFrame) -> DataFrame:
        """Owners of each channel in ``some`` pairs whom no pick reaches."""
        reached = pairs.where(F.col("channel").isin([p[1] for p in picks])).select("owner").distinct()
        return some.join(reached, "owner", "left_anti").groupBy("channel").agg(F.count("*").alias("n"))

    while len(picks) < n_channels:
        counted = {} if picks else dict(bounds)
        best = min(((-n, c) for c, n in counted.items()), default=(0, ""))
        batch = 16
        while rivals := sorted((-n, c) for c, n in bounds.items() if c not in counted and (-n, c) < best)[:batch]:
            names = [c for _, c in rivals]
            found = dict(map(tuple, new_owners(pairs.where(F.col("channel").isin(names))).collect()))
            for c in names:
                bounds[c] = counted[c] = found.get(c, 0)
            best = min(best, *((-counted[c], c) for c in names))
            batch *= 4
        if last and last < best:  # a smaller channel could still win
            beats = lambda key: (F.col("n") > -key[0]) | ((F.col("n") == -key[0]) & (F.col("channel") < key[1]))
            others = totals.where(beats(best) & ~beats(last) & (F.col("channel") != last[1])).select("channel")
            other = new_owners(pairs.join(others, "channel", "left_semi")).orderBy(F.col("n").desc(), "channel").first()
            if other:
                best = min(best, (-other["n"], other["channel"]))
        if best[0] == 0:
            break
        owners = next((r["n"] for r in leading if r["channel"] == best[1]), None) or totals.where(
            F.col("channel") == best[1]).first()["n"]
        bounds.pop(best[1], None)
        picks.append((len(picks) + 1, best[1], owners, -best[0], -best[0] + (picks[-1][4] if picks else 0)))
    return spark.createDataFrame(picks, PLAN)


def shared_owners(pairs: DataFrame) -> DataFrame:
    """For each pair of channels that share owners, in code-point order, how many: creator_a, creator_b, n_shared_owners.

    An owner's channels are dealt into blocks, and each two blocks are paired up by themselves, so that an owner
    active on thousands of channels is spread over many tasks. Owners with the same channels in a block
    are counted first and paired up once.
    """
    dealt = pairs.withColumn("blocks", F.ceil(F.count("*").over(Window.partitionBy("owner")) / CHANNELS_TOGETHER)).withColumn(
        "block", F.pmod(F.xxhash64("channel"), "blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    meeting = dealt.select("owner", "channel", "block", others).select(
        "owner", "channel", "block", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    of = lambda block: F.sort_array(F.collect_list(F.when(F.col("block") == block, F.col("channel"))))
    groups = (meeting.groupBy("owner", "a", "b").agg(of(F.col("a")).alias("xs"), of(F.col("b")).alias("ys"))
              .groupBy((F.col("a") == F.col("b")).alias("same"), "xs", "ys").agg(F.count("*").alias("n")))
    pair = lambda x, y: F.struct(F.least(x, y).alias("creator_a"), F.greatest(x, y).alias("creator_b"))
    inside = F.transform("xs", lambda x, i: F.transform(F.slice("xs", i + 2, F.size("xs")), lambda y: pair(x, y)))
    across = F.transform("xs", lambda x: F.transform("ys", lambda y: pair(x, y)))
    return (groups.where(~F.col("same") | (F.size("xs") > 1))
            .select("n", F.explode(F.flatten(F.when(F.col("same"), inside).otherwise(across))).alias("pair"))
            .groupBy("pair.creator_a", "pair.creator_b").agg(F.sum("n").alias("n_shared_owners")))
