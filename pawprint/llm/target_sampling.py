"""Drawing the documents that look most like a target collection, by importance resampling.

Documents and targets are compared by how often their words and word runs fall into hash buckets. A
document's weight is the sum of its buckets' log ratios, and adding Gumbel noise to the weights before taking
the highest draws a sample without replacement in proportion to the likelihood ratios.

A batch of texts is handled as one: the texts are joined with a sentinel, one pass of a regular
expression finds all words, and searching the words' places among the documents' offsets tells
which document each belongs to, so that runs across two documents are masked before counting.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pawprint.llm.texts import documents, encoded, map_batches, portions, stored

#: Words of lower-cased UTF-8 texts: ASCII letters and digits, and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Between two texts; no word holds it.
SENTINEL = b"\n"
BUCKETS = 10_000


def features(texts: list[bytes], longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: the text that each run is in, and its bucket."""
    joined = SENTINEL.join(texts).lower()
    offsets = np.cumsum([0, *(len(t) + len(SENTINEL) for t in texts[:-1])])
    matches = list(WORD.finditer(joined))
    words = list(map(re.Match.group, matches))
    starts = np.fromiter(map(re.Match.start, matches), np.int64, len(matches))
    owner = np.searchsorted(offsets, starts, "right") - 1
    hashes = list(map(zlib.crc32, words))
    yield owner, np.array(hashes, np.int64) % buckets
    spaced = [b" " + w for w in words] if longest > 1 else []
    for n in range(1, longest):
        hashes = list(map(zlib.crc32, spaced[n:], hashes))  # a run's checksum goes on from that of its first words
        whole = owner[:-n] == owner[n:]
        yield owner[:-n][whole], np.array(hashes, np.int64)[whole] % buckets


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket: ``buckets`` numbers, whatever the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for some in portions(encoded(batch.column(0))):
                for _, found in features(some, longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, np.int64)
    for bucket, n in sums.collect():
        found[bucket] = n
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down."""
    n, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def numbered(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with their number from 1 in ``order`` as ``place``, found without gathering them in one task.

    Rows are dealt out by range and sorted; a task's rows then start after those of the tasks before it.
    """
    spark = rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ranges are sampled anew each time, so both uses below need the same stored rows.
    inside = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    dealt = stored(rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
                   .select("*", F.spark_partition_id().alias("_part"), inside.alias("_at")), "sorted")
    earlier = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)  # a row per task
    starts = dealt.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return dealt.join(starts, "_part").withColumn("place", F.col("_before") + F.col("_at") + 1).drop(
        "_part", "_at", "_before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draws ``percent`` percent of the documents of ``docs`` (doc_id, text) towards the texts of ``target`` (text).

    Features are runs of up to ``longest`` words. Returns every document's doc_id, n_features, weight (the sum of its
    features' gains), score (weight and noise) and rank: 1, 2, 3 ... for the drawn ones, which have the
    highest scores, ties to the smaller doc_id, and null for the others. Documents with fewer than ``least_words``
    words are never drawn. The noise depends on ``seed`` and doc_id alone, so reruns agree.

    A null text has no words. Repeated rows count and are drawn one by one, with the same noise; a null
    doc_id gets the noise of an empty one and comes first among ties. Other columns are ignored. No
    documents give no rows; without a target every document is weighed against even buckets.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batch: pa.RecordBatch) -> dict:
        columns = {"n_words": [], "n_features": [], "weight": []}
        for texts in portions(encoded(batch.column("text"))):
            n_words, n, weight = None, np.zeros(len(texts), np.int64), np.zeros(len(texts))
            for owner, found in features(texts, longest, buckets):
                n += np.bincount(owner, minlength=len(texts))
                n_words = n.copy() if n_words is None else n_words
                weight += np.bincount(owner, shared.value[found], len(texts))  # sums of whole numbers, exact below 2**53
            for c, values in zip(columns, (n_words, n, weight.astype(np.int64)), strict=True):
                columns[c].append(values)
        return {"doc_id": batch.column("doc_id")} | {
            c: np.concatenate(v) if v else np.zeros(0, np.int64) for c, v in columns.items()}

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighed = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), weigh,
                          "doc_id long, n_words long, n_features long, weight long")
    rows = stored(weighed.withColumn("score", F.col("weight") + noise), "weighed")
    drawn = (rows.where(F.col("n_words") >= least_words).count() * percent) // 100
    order = [(F.col("n_words") >= least_words).desc(), F.col("score").desc(), F.col("doc_id")]
    return numbered(rows, *order).select("doc_id", "n_features", "weight", "score",
                                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``, with a tenth of them drawn to resemble the benchmark texts."""
    return resample(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
