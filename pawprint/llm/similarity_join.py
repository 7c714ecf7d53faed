"""Similarity join of documents on their word shingles: a grouped prefix join.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. Sets are
put in one order, rare shingles first. Two sets that link then share a shingle in their prefixes,
the first ``size - ceil(threshold * size) + 1`` shingles. The join

1. collapses documents with equal sets, then sets with equal prefixes and sizes into one group;
2. pairs groups that share a prefix shingle, and filters the pairs by size and by the place of the
   shingle, which bounds how many more shingles the two sets can share;
3. expands group pairs to their members and verifies each on the whole sets.

Components need no link between two documents that are connected already. So each prefix shingle's
groups are first verified against one leader, and only pairs that are not connected by then are
expanded. A large family of near copies thus costs links in proportion to its members.

All links lie within components. To count those of each document, the distinct sets of a component are
dealt into blocks, and each two blocks are compared at once by a product of matrices that tell which
set has which shingle. Documents with equal sets count by their number.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pawprint.llm.components import connected_components
from pawprint.llm.texts import distinct, documents, encoded, map_batches, shingles, stored, unused_name

#: Counters for how common shingles are, each for the shingles whose hashes start with its number.
#: They only decide the order of shingles, so any number gives the same links; more are faster on
#: very large corpora. One byte of each is broadcast.
COUNTER_BITS = 22
BLOCK = 1 << 14
#: Sets, and shingles of all its sets, that a block of a component has on average at most.
BLOCK_SETS, BLOCK_SHINGLES = 256, 1 << 20
#: Shingles whose columns are multiplied at a time.
COLUMNS = 1 << 13


def _rarity(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """For each counter, the base-2 logarithm of the number of shingles counted there."""

    def count(batches):
        from pyspark import TaskContext

        total = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            found = [shingles(t.lower().split(), shingle_words) for t in encoded(batch.column(0))]
            if found:
                total += np.bincount((np.concatenate(found) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64),
                                     minlength=len(total)).astype(np.uint32)
        part = TaskContext.get().partitionId() // 256
        blocks = [(i, zlib.compress(b.tobytes(), 1)) for i, b in enumerate(total.reshape(-1, BLOCK)) if b.any()]
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part] * len(blocks), pa.int32()), "block": pa.array([i for i, _ in blocks], pa.int32()),
            "counts": pa.array([b for _, b in blocks], pa.binary())})

    def add(pdf):
        total = sum(np.frombuffer(zlib.decompress(b), np.uint32).astype(np.uint64) for b in pdf["counts"])
        row = pdf.iloc[:1].copy()
        row["counts"] = [zlib.compress(np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes(), 1)]
        return row

    schema = "part int, block int, counts binary"
    sums = docs.select("text").mapInArrow(count, schema)
    for keys in (["part", "block"], ["block"]):  # in two steps, so that no group holds a block of every task
        sums = sums.groupBy(*keys).applyInPandas(add, schema)
    classes = np.zeros(1 << COUNTER_BITS, np.uint8)
    for row in sums.select("block", "counts").collect():
        counts = np.frombuffer(zlib.decompress(row["counts"]), np.uint32)
        classes[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] = np.log2(counts + 1.0)
    return classes


def _prefixes(docs: DataFrame, classes, shingle_words: int, percent: int) -> DataFrame:
    """Each document's set: its size, a 128-bit digest and the prefix, rare shingles first."""

    def kernel(batch: pa.RecordBatch) -> dict:
        sizes, digests, prefixes = [], [], []
        for text in encoded(batch.column("text")):
            s = shingles(text.lower().split(), shingle_words)
            sizes.append(len(s))
            digests.append(xxhash.xxh3_128_digest(s.tobytes()))
            length = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
            order = (classes.value[s >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64) << np.uint64(56)) \
                | (s >> np.uint64(8))
            if length < len(s):
                order = np.partition(order, length - 1)[:length]
            prefixes.append(np.sort(order).astype(np.int64))
        return {"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "n_shingles": sizes,
                "digest": digests, "prefix": prefixes}

    return map_batches(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")), kernel,
                       "doc_id long, text_key long, n_shingles long, digest binary, prefix array<long>")


def _may_link(percent: int, size: str, place: str, other_size: str, other_place: str) -> Column:
    """Whether two sets whose first common prefix shingle has these places can reach the threshold."""
    return F.expr(
        f"100 * least({size}, {other_size}) >= {percent} * greatest({size}, {other_size}) and "
        f"{100 + percent} * least({size} - {place}, {other_size} - {other_place}) "
        f">= {percent} * ({size} + {other_size})")


def _verified(pairs: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set numbers whose whole sets reach the threshold."""

    def kernel(batch: pa.RecordBatch) -> dict:
        keep, last, y = [], None, None
        for a, b in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True):
            if b != last:  # rows with the same leader follow each other
                last, y = b, shingles(zlib.decompress(b).split(), shingle_words)
            x = shingles(zlib.decompress(a).split(), shingle_words)
            both = len(x) + len(y) - len(distinct(np.concatenate((x, y))))
            keep.append(100 * both >= percent * (len(x) + len(y) - both))
        kept = batch.filter(pa.array(keep, pa.bool_()))
        return {"a": kept.column("a"), "b": kept.column("b")}

    rows = (pairs.join(sets.select(F.col("set_no").alias("a"), F.col("words").alias("x")), "a")
            .join(sets.select(F.col("set_no").alias("b"), F.col("words").alias("y")), "b"))
    return map_batches(rows.select("a", "b", "x", "y"), kernel, "a long, b long")


def _packed(texts: list[bytes], shingle_words: int) -> dict:
    """The distinct shingles of compressed texts, and for each text a row of bits that tell which it has."""
    sets = [shingles(zlib.decompress(t).split(), shingle_words) for t in texts]
    every = distinct(np.concatenate(sets))
    bits = np.zeros((len(sets), -(-len(every) // 8)), np.uint8)
    for row, s in zip(bits, sets, strict=True):
        has = np.zeros(len(every), bool)
        has[np.searchsorted(every, s)] = True
        row[:] = np.packbits(has)
    return {"shingles": zlib.compress(every.tobytes(), 1), "bits": zlib.compress(bits.tobytes(), 1)}


def _common(x: dict, y: dict) -> np.ndarray:
    """How many shingles each set of block ``x`` shares with each of block ``y``."""
    every, bits = [], []
    for block in (x, y):
        every.append(np.frombuffer(zlib.decompress(block["shingles"]), np.uint64))
        bits.append(np.frombuffer(zlib.decompress(block["bits"]), np.uint8).reshape(len(block["sets"]), -1))
    _, *at = np.intersect1d(*every, assume_unique=True, return_indices=True)
    both = np.zeros((len(bits[0]), len(bits[1])))
    for lo in range(0, len(at[0]), COLUMNS):
        a, b = (((m[:, i[lo:lo + COLUMNS] >> 3] >> (7 - (i[lo:lo + COLUMNS] & 7)).astype(np.uint8)) & 1).astype(np.float32)
                for m, i in zip(bits, at, strict=True))
        both += a @ b.T
    return both


def _link_counts(sets: DataFrame, whole: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """For each of ``sets`` (set_no, root, size, copies) that has links to others, the documents there: set_no, n."""
    blocks = sets.groupBy("root").agg(F.count("*").alias("members"), F.sum("size").alias("total")).where(
        "members > 1").select("root", F.ceil(F.greatest(F.col("members") / BLOCK_SETS, F.col("total") / BLOCK_SHINGLES))
                              .alias("blocks"))
    dealt = (sets.join(blocks, "root").join(whole, "set_no")
             .withColumn("block", F.pmod(F.xxhash64("set_no"), "blocks"))
             .groupBy("root", "blocks", "block").agg(F.collect_list(F.struct("set_no", "size", "copies", "words")).alias("sets")))

    def pack(batch: pa.RecordBatch) -> dict:
        rows = batch.column("sets").to_pylist()
        packed = [_packed([s.pop("words") for s in row], shingle_words) for row in rows]
        return {c: batch.column(c) for c in ("root", "blocks", "block")} | {
            "data": [{"sets": row} | p for row, p in zip(rows, packed, strict=True)]}

    data = "struct<sets: array<struct<set_no: long, size: long, copies: long>>, shingles: binary, bits: binary>"
    dealt = stored(map_batches(dealt, pack, f"root long, blocks long, block long, data {data}"), "set-blocks")
    # Each block meets itself and the half of the others that follow it in a circle; of two opposite ones, one meets.
    steps = dealt.select("root", F.col("data").alias("x"), "block", "blocks", F.explode(
        F.expr("sequence(0L, blocks div 2)")).alias("step")).where("2 * step < blocks or block < step")
    pairs = steps.withColumn("other", F.expr("(block + step) % blocks")).join(
        dealt.select("root", F.col("block").alias("other"), F.col("data").alias("y")), ["root", "other"])

    def count(batch: pa.RecordBatch) -> dict:
        found = []
        for i in range(len(batch)):
            x, y = batch.column("x")[i].as_py(), batch.column("y")[i].as_py()
            (x_size, x_copies), (y_size, y_copies) = (
                np.array([(s["size"], s["copies"]) for s in block["sets"]], np.int64).T for block in (x, y))
            both = _common(x, y)
            linked = 100 * both >= percent * (x_size[:, None] + y_size - both)
            same = batch.column("step")[i].as_py() == 0
            if same:
                np.fill_diagonal(linked, False)
            numbers = [(x, linked @ y_copies)] + ([] if same else [(y, x_copies @ linked)])
            found.append([{"set_no": s["set_no"], "n": int(n)} for block, ns in numbers
                          for s, n in zip(block["sets"], ns, strict=True) if n])
        return {"found": found}

    counts = map_batches(pairs.select("x", "y", "step"), count, "found array<struct<set_no: long, n: long>>")
    return counts.select(F.inline("found")).groupBy("set_no").agg(F.sum("n").alias("n"))


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each document with its set's digest and size, the component number of each digest, and the sets' words."""
    spark = docs.sparkSession
    classes = spark.sparkContext.broadcast(_rarity(docs, shingle_words))
    rows = stored(_prefixes(docs, classes, shingle_words, percent), "shingle-prefixes")
    sets = stored(rows.where("n_shingles > 0").groupBy("digest")
                  .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.count("*").alias("copies"),
                       F.first("prefix").alias("prefix"))
                  .withColumn("set_no", F.monotonically_increasing_id()), "shingle-sets")
    groups = sets.groupBy("size", "prefix").agg(F.min("set_no").alias("group_no"), F.count("*").alias("members"))
    places = groups.select("group_no", "size", F.posexplode("prefix").alias("place", "shingle"))
    leaders = (places.groupBy("shingle").agg(F.min(F.struct("place", "group_no", "size")).alias("first"),
                                             F.count("*").alias("n")).where("n > 1").drop("n"))
    shared = stored(places.join(leaders, "shingle"), "shared-shingles")
    members = sets.join(groups.where("members > 1").drop("members"), ["size", "prefix"]).select("group_no", "set_no")
    members = stored(members, "group-members")

    led = shared.where("group_no <> first.group_no").where(
        _may_link(percent, "size", "place", "first.size", "first.place"))
    pairs = (led.select(F.col("group_no").alias("a"), F.col("first.group_no").alias("b"))
             .unionByName(members.where("set_no <> group_no").select(F.col("set_no").alias("a"),
                                                                     F.col("group_no").alias("b"))).distinct())
    other = shared.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("group_no", "size", "place")])
    able = shared.join(other, (shared["shingle"] == other["shingle"]) & F.expr("group_no <> other_group_no")
                       & _may_link(percent, "size", "place", "other_size", "other_place"), "left_semi")
    able = stored(able.drop("first"), "able-shingles")
    involved = (able.join(members, "group_no", "left").select(F.coalesce("set_no", "group_no").alias("set_no"))
                .unionByName(members.select("set_no")).distinct())
    wanted = sets.join(involved, "set_no", "left_semi").select("set_no", "digest", "doc_id")
    whole = _whole_sets(docs, wanted, shingle_words)
    links = stored(_verified(pairs, whole, shingle_words, percent), "leader-links")

    joined = connected_components(links)
    place = lambda df, key: df.join(joined.withColumnRenamed("node", key), key, "left").withColumn(
        "root", F.coalesce("root", key))
    in_groups = place(involved.join(members, "set_no", "left")
                      .select("set_no", F.coalesce("group_no", "set_no").alias("group_no")), "set_no")
    roots = in_groups.groupBy("group_no").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    left = able.join(roots, "group_no")
    right = left.select("shingle", *[F.col(c).alias(f"other_{c}") for c in left.columns if c != "shingle"])
    open_pairs = (left.join(right, (left["shingle"] == right["shingle"]) & F.expr(
        "group_no < other_group_no and not (low = high and other_low = other_high and low = other_low)")
        & _may_link(percent, "size", "place", "other_size", "other_place"))
        .select("group_no", "other_group_no").distinct()
        .unionByName(roots.where("low <> high").select("group_no", F.col("group_no").alias("other_group_no"))))
    expanded = (open_pairs
                .join(in_groups.select("group_no", F.col("set_no").alias("a"), F.col("root").alias("of_a")), "group_no")
                .join(in_groups.select(F.col("group_no").alias("other_group_no"), F.col("set_no").alias("b"),
                                       F.col("root").alias("of_b")), "other_group_no")
                .where("of_a <> of_b and (group_no <> other_group_no or a < b)").select("a", "b"))
    every = links.unionByName(_verified(expanded, whole, shingle_words, percent))
    final = connected_components(every)

    of_set = (sets.select("digest", "doc_id", "set_no", "size", "copies").join(final.withColumnRenamed("node", "set_no"), "set_no", "left")
              .withColumn("root", F.coalesce("root", "set_no")))
    return rows.drop("prefix"), of_set, whole


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate component of each document of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles (size of the set of distinct ``shingle_words``-word shingles, A-Z in
    lower case), component_id (the smallest doc_id reachable by links, the document's own included)
    and n_links (the other rows that the document links with). Two documents link when the intersection of their sets is at least ``percent`` per
    cent of the union. A text with fewer words is one shingle; one without words, or null, has an
    empty set and links with nothing. Repeated rows stay and link with each other, as do rows that
    share a doc_id; a null doc_id never names a component unless all its members' ids are null.
    Other columns are ignored. An empty table gives an empty result.
    """
    rows, sets, whole = _grouped(docs, shingle_words, percent)
    sets = stored(sets, "set-components")
    links = _link_counts(sets.select("set_no", "root", "size", "copies"), whole, shingle_words, percent)
    least = sets.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = sets.join(least, "root").join(links, "set_no", "left").select(
        "digest", "component_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
    return (rows.join(named, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                    .alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def keep_one_of_each(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component of near duplicates: that with the smallest doc_id.

    Rows without words link with nothing; only exact repeats of them go. All columns stay.
    """
    rows, sets, _ = _grouped(docs, shingle_words, percent)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("kept")
    kept = (rows.where("n_shingles > 0").join(sets.select("digest", "root"), "digest").groupBy("root").agg(first)
            .select("kept.doc_id", "kept.text_key").unionByName(
                rows.where("n_shingles = 0").select("doc_id", "text_key").distinct()))
    key, copy = unused_name(docs, "key"), unused_name(docs, "copy")

    def keyed(df: DataFrame, text_key: Column, *columns: str) -> DataFrame:
        return df.select(*columns, F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("none"),
                                            text_key.alias("text")).alias(key))

    # Both keys are declared free of nulls: a cast between them would make Spark shuffle the texts once more.
    found = keyed(docs, F.xxhash64("text"), "*").join(keyed(kept, F.coalesce("text_key", F.lit(0))), key, "left_semi")
    order = W.partitionBy(key).orderBy(key)  # the join's own key, so that texts are shuffled once
    return found.withColumn(copy, F.row_number().over(order)).where(F.col(copy) == 1).drop(key, copy)


def _whole_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """The compressed words of a text with each of the wanted sets (set_no, digest, and a doc_id that has the set).

    Words take a small part of the room of their shingles' hashes.
    """

    def kernel(batch: pa.RecordBatch) -> dict:
        words = [t.lower().split() for t in encoded(batch.column("text"))]
        return {"digest": [xxhash.xxh3_128_digest(shingles(w, shingle_words).tobytes()) for w in words],
                "words": [zlib.compress(b" ".join(w)) for w in words]}

    texts = docs.select("doc_id", "text").join(
        wanted.select(F.col("doc_id").alias("id")).distinct(), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    found = map_batches(texts, kernel, "digest binary, words binary")
    return stored(found.join(wanted.select("digest", "set_no"), "digest").dropDuplicates(["set_no"])
                  .select("set_no", "words"), "whole-sets")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of ``folder`` linked by 3-word shingles with a Jaccard similarity of 0.9 or more."""
    return similar_documents(documents(spark, folder), shingle_words=3, percent=90)
