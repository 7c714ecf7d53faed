"""Mining hard negatives with exact integer scores from float32 matrix products.

Scores are inner products of whole numbers. A residue number system keeps them exact: the vectors
are reduced modulo several small primes, so that each product of residue matrices stays below 2**24
and float32 holds it without rounding; the signed score is put together from its residues by the
Chinese remainder theorem. All rows are scored against the anchors in blocks: first to find each
anchor's positives, then for the negatives whose scores lie in a window below a positive's score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pawprint.llm.texts import stored

#: float32 holds every whole number up to this one.
EXACT = 2**24
#: Larger squared lengths could give scores, or a hundred times a score, beyond 64 bits.
MOST_SQUARES = 2**54
#: Rows and anchors that one block holds at most, on average.
BLOCK_ROWS = 65_536
#: Scores that a task computes at a time.
TILE = 1 << 21
SCALE = 256


def moduli(dims: int, bound: int) -> list[int]:
    """Primes, largest first, that tell apart all whole numbers from -``bound`` to ``bound``.

    Inner products of ``dims`` residues, each within half a prime of zero, are exact in float32.
    """
    limit = 1 + 2 * isqrt(EXACT // max(dims, 1))
    sieve = np.ones(limit + 1, bool)
    sieve[:3] = False
    sieve[4::2] = False
    for p in range(3, isqrt(limit) + 1, 2):
        if sieve[p]:
            sieve[p * p::p] = False
    found, product = [], 1
    for p in np.flatnonzero(sieve)[::-1].tolist():
        if product > 2 * bound:
            break
        found.append(p)
        product *= p
    if product <= 2 * bound:
        raise ValueError(f"vectors of {dims} numbers are too long for exact scores up to {bound}")
    return found


def centered(values: np.ndarray, p: int) -> np.ndarray:
    """The residues of ``values`` modulo the odd number ``p`` that are nearest to zero."""
    found = values % p
    return found - p * (found > p // 2)


def residue_matrices(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """``vectors`` modulo each prime, ready for exact float32 products."""
    return [centered(vectors, p).astype(np.float32) for p in primes]


def exact_products(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """The inner products of all rows of ``a`` and ``b``, given as residue matrices, as 64-bit integers."""
    total, product = np.int64(0), 1
    for x, y, p in zip(a, b, primes, strict=True):
        digit = centered(((x @ y.T).astype(np.int64) - total) % p * pow(product, -1, p), p)
        total = total + digit * product
        product *= p
    return total


def _matrix(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors as rows of whole numbers: floor(SCALE * x). Shorter vectors end in zeros."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    found = np.zeros((len(lengths), dims), np.int64)
    found[np.arange(dims) < lengths[:, None]] = values
    return found


def _tiles(anchors: np.ndarray, rows: np.ndarray, primes: list[int]) -> Iterator[tuple[slice, np.ndarray]]:
    """The scores of all ``rows`` for some anchors at a time."""
    right = residue_matrices(rows, primes)
    step = max(1, TILE // max(len(rows), 1))
    for lo in range(0, len(anchors) if len(rows) else 0, step):
        some = slice(lo, min(lo + step, len(anchors)))
        yield some, exact_products(residue_matrices(anchors[some], primes), right, primes)


def best_of_same(k: int) -> Callable:
    """Finds each anchor's ``k`` best other rows of its label in a block."""

    def find(anchor: dict, row: dict, primes: list[int]) -> list[np.ndarray]:
        found = [np.zeros((4, 0), np.int64)]
        for label in np.unique(anchor["label"]):
            a, b = (np.flatnonzero(x["label"] == label) for x in (anchor, row))
            ids = row["vec_id"][b]
            for some, scores in _tiles(anchor["vectors"][a], row["vectors"][b], primes):
                own = anchor["vec_id"][a[some]]
                at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
                lines, none = np.arange(len(own)), np.iinfo(np.int64).min
                scores[lines, at] = np.where(ids[at] == own, none, scores[lines, at])
                for _ in range(min(k, len(ids))):
                    best = scores.argmax(1)  # the first of equal scores, so the smallest id
                    value = scores[lines, best]
                    real = value != none
                    found.append(np.stack((own, ids[best], value, value))[:, real])
                    scores[lines, best] = none
        return np.concatenate(found, 1)

    return find


def best_in_windows(k: int, least_percent: int) -> Callable:
    """Finds, for each score in an anchor's ``windows``, the ``k`` best rows of other labels just below it in a block."""

    def find(anchor: dict, row: dict, primes: list[int]) -> list[np.ndarray]:
        found = [np.zeros((4, 0), np.int64)]
        for label in np.unique(anchor["label"]):
            a, b = np.flatnonzero(anchor["label"] == label), np.flatnonzero(row["label"] != label)
            ids = row["vec_id"][b]
            for some, scores in _tiles(anchor["vectors"][a], row["vectors"][b], primes):
                tops = anchor["windows"][a[some]]  # sorted; unused places hold -1, which no score can match
                least = np.where(tops >= 0, tops, np.iinfo(np.int64).max // 100).min(1)
                line, at = np.nonzero((scores <= tops.max(1)[:, None]) & (100 * scores >= (least_percent * least)[:, None]))
                score = scores[line, at]
                order = np.lexsort((at, -score, line))
                line, at, score = line[order], at[order], score[order]
                for top in tops.T:
                    fits = np.flatnonzero((score <= top[line]) & (100 * score >= least_percent * top[line]))
                    of = line[fits]
                    fits = fits[np.arange(len(of)) - np.searchsorted(of, of) < k]
                    own = anchor["vec_id"][a[some]]
                    found.append(np.stack((own[line[fits]], ids[at[fits]], top[line[fits]], score[fits])))
        return np.concatenate(found, 1)

    return find


def score_blocks(rows: DataFrame, anchors: DataFrame, find: Callable, dims: int, primes: list[int],
                 row_blocks: int, anchor_blocks: int) -> DataFrame:
    """What ``find`` returns for each block of rows with each block of anchors: anchor_id, row_id, top, score."""
    names = ["anchor_id", "row_id", "top", "score"]

    def columns(table: pa.Table) -> dict:
        table = table.rename_columns([c.removeprefix("anchor_") for c in table.column_names])
        found = {c: table.column(c).to_numpy() for c in ("vec_id", "label")}
        found["vectors"] = _matrix(table.column("embedding"), dims)
        if "windows" in table.column_names:
            lists = table.column("windows").to_pylist()
            width = max(map(len, lists), default=0)
            found["windows"] = np.array([x + [-1] * (width - len(x)) for x in lists], np.int64)
        order = np.argsort(found["vec_id"])
        return {c: values[order] for c, values in found.items()}

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        values = np.zeros((4, 0), np.int64)
        if len(left) and len(right):
            values = find(columns(right), columns(left), primes)
        return pa.table(dict(zip(names, map(pa.array, values), strict=True)))

    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("r", block(row_blocks).cast("int")).withColumn("c", every(anchor_blocks))
    right = anchors.withColumn("c", block(anchor_blocks).cast("int")).withColumn("r", every(row_blocks))
    right = right.select("r", "c", *[F.col(c).alias(f"anchor_{c}") for c in anchors.columns])  # both come from one table
    return left.groupBy("r", "c").cogroup(right.groupBy("r", "c")).applyInArrow(
        run, ", ".join(f"{n} long" for n in names))


def _first(df: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Per ``keys`` the ``k`` rows with the highest score, ties by smaller row_id, with their rank."""
    order = W.partitionBy(*keys).orderBy(F.col("score").desc(), "row_id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (vec_id, embedding, label) where ``is_anchor`` holds.

    A component x counts as floor(256 * x), and a row's score is its inner product with the anchor. An
    anchor's positives are its ``positives`` best other rows of the same label. For each, the
    ``negatives`` best rows of other labels come back whose scores lie between ``least_percent`` percent of
    the positive's and the positive's own: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score. Ties go to the smaller vec_id.

    Rows with a null vec_id, label or vector, or with a null or non-finite component, take no part. Shorter
    vectors count as if they ended in zeros. Of rows with the same vec_id only the one with the
    smallest label, then vector, counts. Other columns are ignored; an empty table, or one without
    anchors, gives no rows. Vectors so large that scores don't fit in 64 bits raise an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    usable = vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label"),
                            F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    usable = usable.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    one_each = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"), F.max("anchor").alias("anchor"))
    rows = stored(one_each.select("vec_id", "row.*", "anchor"), "vectors")
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.pow(F.floor(x.cast("double") * SCALE).cast("double"), 2))
    n, n_anchors, dims, most = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("embedding")), F.max(squares)).first()
    if (most or 0) > MOST_SQUARES:
        raise ValueError(f"vectors are too large for exact scores: a squared length of {most:.3g}")
    dims = dims or 0
    primes = moduli(dims, int(most or 0) + 1)
    blocks = (max(-(-n // BLOCK_ROWS), 2 * rows.sparkSession.sparkContext.defaultParallelism),
              max(-(-n_anchors // BLOCK_ROWS), 1))
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    same = score_blocks(rows, anchors, best_of_same(positives), dims, primes, *blocks)
    best = stored(_first(same, ["anchor_id"], positives).select(
        "anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    tops = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_set("positive_score")).alias("windows"))
    near = score_blocks(rows, anchors.join(tops, "vec_id"), best_in_windows(negatives, least_percent), dims, primes, *blocks)
    chosen = _first(near, ["anchor_id", "top"], negatives).withColumnRenamed("top", "positive_score")
    return best.join(chosen, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("row_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
