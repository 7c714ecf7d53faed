"""Mixing sources to target weights with a low-discrepancy schedule.

The words of each source are put in a shuffled order and taken in that order, over again after the last,
until the source's target is reached. The schedule is a row of equal slots. The van der Corput sequence gives each
slot a point from 0 to 1, and the source in whose share of all targets the point lies fills the slot. The points fill
0 to 1 evenly at every length of the sequence, so every stretch of the schedule comes near the target mixture. A source's
words are cut into as many equal blocks as it has slots, at least one, so that each source reaches its target, however
small it is beside the others. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pawprint.llm.texts import documents, stored, unused_name

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in their order, repeating.
WEIGHTS = (3, 1, 2)
#: Words in the mixture for each word of the input, and the most that one source may give for each of its words.
SHARE, MOST = 1.5, 2
#: Each source's order is cut at these many places, so that a large source is summed by many tasks.
STRETCH_BITS = 10
#: The schedule has 2 ** SLOT_BITS slots.
SLOT_BITS = 14


def order_key() -> Column:
    """A place in the shuffled order of a source: 62 bits that depend on the row alone."""
    return F.shiftrightunsigned(F.xxhash64("text", "doc_id"), 2)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Sources (source, source_size) with source_no and target, the words that each gives to the mixture.

    Sources share SHARE times all words by weight. Targets stop at MOST times the source's size, and
    what is above is shared again by weight until no target is above.
    """
    weight = F.element_at(F.array(*[F.lit(w) for w in WEIGHTS]), ((F.col("source_no") - 1) % len(WEIGHTS) + 1).cast("int"))
    rows = sizes.withColumn("source_no", F.row_number().over(W.orderBy(F.asc_nulls_last("source"))))
    rows = rows.withColumn("weight", weight).withColumn("most", MOST * F.col("source_size"))
    # The sources with the least room for their weight reach their limit first.
    before = W.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(W.unboundedPreceding, -1)
    whole = W.partitionBy()
    left = SHARE * F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0))
    rate = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    rows = rows.withColumn("rate", rate).withColumn("free", F.col("rate") * F.col("weight") <= F.col("most"))
    first_free = F.min(F.when(F.col("free"), F.struct(F.col("most") / F.col("weight"), "source_no", "rate"))).over(whole)
    shared = first_free["rate"]
    return rows.withColumn("target", F.least(F.coalesce(shared * F.col("weight"), F.col("most")), F.col("most")).cast("double")
                           ).select("source", "source_no", "source_size", "target")


def schedule(targets: DataFrame) -> DataFrame:
    """The slots that each source fills: source_no, slot (from 0), block (which of the source's blocks) and blocks."""
    upto = F.sum("target").over(W.orderBy("source_no"))
    scale = 2**SLOT_BITS / F.sum("target").over(W.partitionBy())
    rows = targets.where("target > 0").select("source_no", ((upto - F.col("target")) * scale).alias("low"), (upto * scale).alias("high"))
    # A source between two points shares the slot of the next one.
    first = F.least(F.ceil("low"), F.lit(2**SLOT_BITS - 1))
    last = F.least(F.greatest(F.ceil("high") - 1, first), F.lit(2**SLOT_BITS - 1))
    points = rows.select("source_no", F.explode(F.sequence(first, last)).alias("point"))
    # The van der Corput sequence reaches a point at the slot whose number has the point's bits in reverse order.
    slots = points.select("source_no", F.conv(F.reverse(F.lpad(F.bin("point"), SLOT_BITS, "0")), 2, 10).cast("long").alias("slot"))
    return slots.withColumn("block", F.row_number().over(W.partitionBy("source_no").orderBy("slot")) - 1).withColumn(
        "blocks", F.count("*").over(W.partitionBy("source_no")))


def mixture(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the schedule takes of each row of ``docs``, and its sources with their targets."""
    rows = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
                              .alias("size"), order_key().alias("key")), "document-sizes")
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "source-targets")
    placed = rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    placed = placed.withColumn("stretch", F.shiftright("key", 62 - STRETCH_BITS))
    stretches = placed.groupBy("source_no", "stretch").agg(F.sum("size").alias("words"))
    stretches = stretches.select("source_no", "stretch", F.coalesce(F.sum("words").over(
        W.partitionBy("source_no").orderBy("stretch").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("start"))
    running = F.sum("size").over(W.partitionBy("source_no", "stretch").orderBy("key", "doc_id", "size")
                                 .rowsBetween(W.unboundedPreceding, 0))
    placed = placed.withColumn("running", running).join(stretches, ["source_no", "stretch"]).withColumn(
        "end", F.col("start") + F.col("running")).withColumn("start", F.col("end") - F.col("size"))
    placed = placed.withColumn("words", F.round("target").cast("long"))
    # Whole passes over the source, and the words that the last pass takes from the start of its order.
    placed = placed.withColumn("passes", F.expr("words div greatest(source_size, 1)")).withColumn(
        "rest", F.col("words") - F.col("passes") * F.col("source_size"))
    last = F.greatest(F.least("end", "rest") - F.col("start"), F.lit(0))
    placed = placed.withColumn("taken", F.col("size") * F.col("passes") + last)
    slots = stored(schedule(targets), "schedule")
    counts = slots.where("block = 0").select("source_no", "blocks")
    # How many of its source's blocks are full before the document's first word; the rest is the way into its block.
    placed = placed.join(F.broadcast(counts), "source_no", "left").withColumn(
        "filled", F.when(F.col("taken") > 0, F.col("start") * F.col("blocks") / F.col("words"))).withColumn("block", F.floor("filled"))
    placed = placed.join(F.broadcast(slots.drop("blocks")), ["source_no", "block"], "left").withColumn(
        "slot", (F.col("slot") + F.col("filled") - F.col("block")) / 2**SLOT_BITS)
    return placed.withColumn("copies", F.col("passes") + (F.col("start") < F.col("rest")).cast("long")), targets


def mix_documents(docs: DataFrame) -> DataFrame:
    """How many words the mixture takes of each document of ``docs`` (doc_id, text, source).

    Returns doc_id, size (words), source_size, target (of the source), taken (repeats counted, at most MOST
    times the size) and slot (where the schedule first takes the document, from 0 to 1, null where it never does). What is taken of a source adds up to its target, rounded to words.
    A null text has size 0 and is taken 0 times; a null source is a source of its own, the last. Repeated rows
    are taken each by itself. The result depends on the rows alone, not on their order; other columns are
    ignored; an empty table gives an empty result.
    """
    placed, _ = mixture(docs)
    return placed.select("doc_id", "size", "source_size", "target", "taken", "slot")


def repeat_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mixture has them: each row as many times as its first word is taken.

    A source's rows are taken in its shuffled order, so those taken once more than the others come
    first. One key for each source tells where they end, and no text is shuffled.
    """
    placed, _ = mixture(docs)
    counted = placed.where("size > 0").groupBy("source").agg(F.min("copies").alias("least"), F.max("copies").alias("most"),
                                                             F.max(F.struct("copies", "key")).alias("top"))
    plan = stored(counted.select(F.struct("source", "least", "most", F.col("top.key").alias("upto")).alias("plan")), "copies")
    name, copy = unused_name(docs, "plan"), unused_name(docs, "copy")
    at = lambda field: F.col(f"`{name}`.{field}")
    copies = F.when(order_key() <= at("upto"), at("most")).otherwise(at("least"))
    columns = [F.col("`" + c.replace("`", "``") + "`") for c in docs.columns]
    return (docs.join(plan.withColumnRenamed("plan", name), docs["source"].eqNullSafe(at("source")), "left")
            .withColumn(copy, F.explode(F.array_repeat(F.lit(1), F.coalesce(copies, F.lit(1)).cast("int")))).select(*columns))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What the mixture takes of every document of ``folder``."""
    return mix_documents(documents(spark, folder))
