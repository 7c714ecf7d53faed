"""Fingerprints of documents from their telling terms (I-Match with randomised lexicons).

A lexicon keeps the terms whose document frequency lies in a band: neither so common that every text has
them nor so rare that a slip of the pen makes one. A text's distinct terms in the lexicon are sorted and
hashed together. A single changed term changes that hash, so several random subsets of the lexicon are
hashed each: texts with many common terms agree on many subsets. Long texts use sparser subsets than
short ones, so that about as many terms of each text are in a subset.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm.texts import (
    corpus_counts, distinct, distinct_counts, documents, encoded, mixed, stored, word_hashes)

#: Shares of all documents between which a term's document frequency must lie. As documents have a few
#: hundred distinct terms on average, that many times 1 / LEAST_SHARE bounds the lexicon.
LEAST_SHARE, MOST_SHARE = 2e-4, 0.05
#: A text with fewer terms in the lexicon uses all its terms.
LEAST_TERMS = 8
SUBSETS = 32
SALTS = mixed(np.arange(1, SUBSETS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def document_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The number of texts that have each term."""
    return distinct_counts(np.concatenate([distinct(word_hashes(t.lower().split())) for t in texts]))


def lexicon(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the terms in the band."""
    counts = stored(corpus_counts(docs, document_terms), "document-frequencies")
    total = docs.count()
    kept = counts.where((F.col("n") >= LEAST_SHARE * total) & (F.col("n") <= max(MOST_SHARE * total, 2)))
    return np.sort(kept.select("key").toArrow().column("key").to_numpy().view(np.uint64))


def subset_hashes(terms: np.ndarray, density: int) -> list[str]:
    """The hash of the terms in each random subset; a subset has each term with probability 2 ** -density."""
    picks = mixed(terms[None, :] ^ SALTS[:, None]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - density) == 0 \
        if density else np.ones((SUBSETS, len(terms)), bool)
    sums = (picks * mixed(terms * np.uint64(0xD6E8FEB86659FD93))).sum(1, dtype=np.uint64)
    return [f"{int(x) >> 40:06x}" if any_ else "-" for x, any_ in zip(sums, picks.any(1), strict=True)]


def fingerprint(text: bytes, known: np.ndarray) -> str:
    """Two densities with the hashes of their subsets; texts of similar length share at least one density."""
    terms = distinct(word_hashes(text.lower().split()))
    if not len(terms):
        return ""
    if len(known):
        inside = terms[known[np.minimum(np.searchsorted(known, terms), len(known) - 1)] == terms]
        terms = inside if len(inside) >= LEAST_TERMS else terms
    density = max(len(terms).bit_length() - 1, 0)
    return ";".join(f"{d}:" + ",".join(subset_hashes(terms, d)) for d in (density, density + 1))


def likeness(a: str, b: str) -> float:
    """The share of subsets on which two fingerprints agree, of those that have terms of either text."""
    if a == b:
        return 1.0
    one, two = (dict(part.split(":") for part in x.split(";")) if x else {} for x in (a, b))
    same = used = 0
    for density in one.keys() & two.keys():
        for x, y in zip(one[density].split(","), two[density].split(","), strict=True):
            used += x != "-" or y != "-"
            same += x == y != "-"
    return same / used if used else 0.0


def beside_next(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) in partitions of consecutive ids, each followed by the row that comes next.

    Adds place (the range of ids) and is_next: whether the row only shows what follows its range. The last range
    is followed by the first row. Texts are shuffled once.
    """
    spark = docs.sparkSession
    order = F.struct(F.col("doc_id").isNotNull(), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text_key"))
    ids = docs.select("doc_id")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    cuts = sorted(set(ids.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    place = F.lit(0)
    if cuts:
        bounds = F.array(*[F.lit(int(c)) for c in cuts])
        place = F.coalesce(F.size(F.filter(bounds, lambda c: c < F.col("doc_id"))), F.lit(0))
    keyed = docs.select("doc_id", "text", order.alias("order"), place.alias("place"))
    firsts = sorted((r["place"], r["first"]) for r in keyed.groupBy("place").agg(F.min("order").alias("first")).collect())
    if not firsts:
        return keyed.withColumn("is_next", F.lit(False))
    before = {firsts[i][1]: firsts[i - 1][0] for i in range(len(firsts))}
    follows = spark.createDataFrame([(int(f["id"]), f["text_key"], p) for f, p in before.items()], "id long, text_key long, before int")
    marked = keyed.join(F.broadcast(follows.distinct()), (F.coalesce("doc_id", F.lit(0)) == F.col("id"))
                        & (F.col("order.text_key") == follows["text_key"]), "left")
    places = F.array_compact(F.array(F.struct(F.col("place"), F.lit(False).alias("is_next")),
                                     F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("place"), F.lit(True).alias("is_next")))))
    return (marked.select("doc_id", "text", "order", F.explode(places).alias("at"))
            .select("doc_id", "text", "order", "at.place", "at.is_next")
            .repartition(parts, "place").sortWithinPartitions("place", "is_next", "order"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of the texts of ``docs`` (doc_id, text) and of edited copies of them.

    The edited text has its last quarter replaced by the first characters, as many or all, of the next text by
    doc_id; the first follows the last. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next: the likeness with the fingerprints of the edited and of the next text. A null
    text is empty; texts without words have an empty fingerprint. Equal doc_ids are ordered by a hash of the text;
    null ones come first. Other columns are ignored; an empty table gives an empty result.
    """
    known = docs.sparkSession.sparkContext.broadcast(lexicon(docs))
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                        ("near_next", pa.float64())])

    def edited(row: tuple, following: tuple) -> tuple:
        doc_id, text, own, _ = row
        n = len(text)
        other = (text[:n - n // 4] + following[1][:n // 4]).encode()
        its = fingerprint(other, known.value)
        return (doc_id, n, hashlib.sha256(other).hexdigest(), own, its, likeness(own, its), likeness(own, following[2]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # a row that waits for the next one
        for batch in batches:
            found = []
            for doc_id, data, place, is_next in zip(batch.column("doc_id").to_pylist(), encoded(batch.column("text")),
                                                    batch.column("place").to_pylist(), batch.column("is_next").to_pylist(),
                                                    strict=True):
                if is_next and last is None:
                    continue  # one of several equal rows that follow the range
                row = (doc_id, data.decode("utf-8", "replace"), fingerprint(data, known.value), place)
                if last is not None:
                    found.append(edited(last, row))
                last = None if is_next else row
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)

    return beside_next(docs.select("doc_id", "text")).drop("order").mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document of ``folder``."""
    return fingerprint_documents(documents(spark, folder))
