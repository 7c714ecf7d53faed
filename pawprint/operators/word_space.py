"""Word vectors and related words from what stands around words, for vocabularies of any size.

Words used in the same surroundings have similar rows in the table of word pairs. The table is factorised
by randomised subspace iteration: a random vector for each word is multiplied by the table a few times and made
orthonormal in between. Multiplying is a join and a sum; the driver only sees matrices of one row and column
per dimension, never the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawprint.workspace import fresh_folder

DIMS = 48
#: Multiplications with the pair table; each sharpens the leading dimensions.
ROUNDS = 3
#: Words compared with as many others at a time, on average.
BLOCK_WORDS = 8192
#: Tokens whose pairs a task counts at a time.
CHUNK_TOKENS = 1_000_000


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _counted(texts: list[pa.Array], reach: int) -> pa.RecordBatch:
    """(word, context, n) of some comments' tokens: each pair in one direction, and words alone without context."""
    column = pa.concat_arrays(texts)
    coded = column.flatten().dictionary_encode()
    words, at = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    comment = np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))
    near = []
    for step in range(1, reach + 1):
        a, b = at[:-step][same := comment[:-step] == comment[step:]], at[step:][same]
        near.append(np.minimum(a, b) * len(words) + np.maximum(a, b))
    pairs, n_pairs = np.unique(np.concatenate(near), return_counts=True)
    alone = pa.nulls(len(words), pa.string())
    return pa.RecordBatch.from_arrays([
        pa.concat_arrays([words.take(pa.array(pairs // len(words))), words]),
        pa.concat_arrays([words.take(pa.array(pairs % len(words))), alone]),
        pa.array(np.concatenate([n_pairs, np.bincount(at, minlength=len(words))]))], ["word", "context", "n"])


def near_words(comments: DataFrame, reach: int) -> DataFrame:
    """(word, context, n): how often two words stand within ``reach`` tokens, in one direction only.

    Rows without context have the number of times that the word occurs. Each task counts many comments at once,
    so that far fewer rows than pairs of tokens are left to sum.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, size = [], 0
        for batch in batches:
            column = batch.column(0).filter(pc.greater(pc.list_value_length(batch.column(0)), 0))
            if len(column):
                texts.append(column)
                size += len(column.flatten())
            if size >= CHUNK_TOKENS:
                yield _counted(texts, reach)
                texts, size = [], 0
        if texts:
            yield _counted(texts, reach)

    parts = comments.select("tokens").mapInArrow(run, "word string, context string, n long")
    return parts.groupBy("word", "context").agg(F.sum("n").alias("n"))


def word_pairs(comments: DataFrame, reach: int = 5, min_count: int = 5) -> DataFrame:
    """(word, context, weight): how much more often than by chance two words stand within ``reach`` tokens.

    ``comments`` has tokens. The weight is the log of that ratio, and pairs below chance are left out. Only
    words that occur ``min_count`` times or more take part. Each pair appears in both directions.
    """
    found = _stored(near_words(comments, reach), "near-words")
    known = found.where(F.col("context").isNull() & (F.col("n") >= min_count)).select("word")
    both = F.array(F.struct("word", "context"), F.struct(F.col("context").alias("word"), F.col("word").alias("context")))
    counts = found.where(F.col("context").isNotNull()).select("n", F.inline(both))
    counts = _stored(counts.join(known, "word", "left_semi").join(
        known.withColumnRenamed("word", "context"), "context", "left_semi").groupBy("word", "context").agg(F.sum("n").alias("n")),
        "word-pairs")
    totals = counts.groupBy("word").agg(F.sum("n").alias("n_word"))
    whole = counts.select(F.sum("n").cast("double")).scalar()
    weight = F.log(F.col("n") * whole / (F.col("n_word").cast("double") * F.col("n_context")))
    weighed = counts.join(totals, "word").join(totals.select(
        F.col("word").alias("context"), F.col("n_word").alias("n_context")), "context")
    return weighed.select("word", "context", weight.alias("weight")).where("weight > 0")


def _times_table(pairs: DataFrame, vectors: DataFrame, dims: int) -> DataFrame:
    """The pair table times ``vectors``: word, vector and the word's ``old`` vector."""
    sums = pairs.join(vectors.withColumnRenamed("word", "context"), "context").groupBy("word").agg(
        *[F.sum(F.col("weight") * F.col("vector")[i]).alias(f"s{i}") for i in range(dims)])
    return sums.select("word", F.array(*[f"s{i}" for i in range(dims)]).alias("vector")).join(
        vectors.withColumnRenamed("vector", "old"), "word")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(rows: DataFrame, left: str, right: str, dims: int) -> np.ndarray:
    """The sum over all rows of the outer product of two vectors: ``dims`` x ``dims`` numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            total += _matrix(batch.column(0)).T @ _matrix(batch.column(1))
        yield pa.RecordBatch.from_pydict({"at": np.arange(dims * dims), "x": total.ravel()})

    sums = rows.select(F.col(left).alias("l"), F.col(right).alias("r")).mapInArrow(run, "at long, x double")
    found = np.zeros(dims * dims)
    for at, x in sums.groupBy("at").agg(F.sum("x")).collect():
        found[at] = x
    return found.reshape(dims, dims)


def _turned(rows: DataFrame, column: str, matrix: np.ndarray) -> DataFrame:
    """(word, vector): the vectors of ``column`` times a small matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = _matrix(batch.column(1)) @ matrix
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(turned), pa.list_(pa.float64()))], ["word", "vector"])

    return rows.select("word", column).mapInArrow(run, "word string, vector array<double>")


def word_vectors(comments: DataFrame, dims: int = DIMS, reach: int = 5, min_count: int = 5) -> DataFrame:
    """(word, vector of ``dims`` numbers) for each word of ``comments`` (tokens) with a neighbour above chance.

    Vectors of words used alike point the same way. They are the leading eigenvectors of the pair table, scaled by the
    root of their eigenvalues. The start is fixed by the words themselves, so reruns agree.
    """
    pairs = _stored(word_pairs(comments, reach, min_count), "word-pair-weights")
    signs = F.array(*[F.when(F.xxhash64("word", F.lit(i)) % 2 == 0, 1.0).otherwise(-1.0) for i in range(dims)])
    vectors = pairs.select("word").distinct().select("word", signs.alias("vector"))
    for last in [False] * ROUNDS + [True]:
        rows = _stored(_times_table(pairs, vectors, dims), "word-vectors")
        if last:  # the vectors are orthonormal: turn them to the eigenvectors
            sizes, turn = np.linalg.eigh(_products(rows, "old", "vector", dims))
            return _turned(rows, "old", turn[:, ::-1] * np.sqrt(np.abs(sizes[::-1])))
        sizes, turn = np.linalg.eigh(_products(rows, "vector", "vector", dims))
        usable = sizes > 1e-10 * max(sizes.max(), 1e-300)  # a small vocabulary fills fewer dimensions
        vectors = _stored(_turned(rows, "vector", turn * np.where(usable, 1 / np.sqrt(np.where(usable, sizes, 1)), 0)), "word-vectors")


def _nearest(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found: dict[str, list] = {"word": [], "related": [], "similarity": []}
        if len(left) and len(right):
            words, others = (np.array(t.column(t.column_names[0]).to_pylist(), object) for t in (left, right))
            a, b = (_matrix(t.column(t.column_names[1]).combine_chunks()) for t in (left, right))
            b = b[order := np.argsort(others)]
            others = others[order]
            for lo in range(0, len(a), 1024):
                scores = np.round(a[lo:lo + 1024] @ b.T, 9)
                scores[words[lo:lo + 1024, None] == others] = -2
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # ties to the first word
                for i, at in enumerate(best):
                    at = at[scores[i, at] > 0]
                    found["word"] += [words[lo + i]] * len(at)
                    found["related"] += others[at].tolist()
                    found["similarity"] += scores[i, at].tolist()
        return pa.table(found, pa.schema([("word", pa.string()), ("related", pa.string()), ("similarity", pa.float64())]))

    return run


def related_words(vectors: DataFrame, k: int = 10) -> DataFrame:
    """For each word of ``vectors`` (word, vector) the ``k`` others whose vectors point most nearly the same way.

    Returns word, rank (from 1), related and similarity (the cosine, above 0). All words are compared, in blocks.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    unit = _stored(vectors.where(length > 0).select("word", F.transform("vector", lambda x: x / length).alias("vector")), "unit-vectors")
    blocks = -(-unit.count() // BLOCK_WORDS) or 1
    # One side in more blocks than the other, so that small vocabularies are spread over the cluster too.
    parts = max(blocks, unit.sparkSession.sparkContext.defaultParallelism)
    block = lambda n: F.pmod(F.xxhash64("word"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = unit.select("word", "vector", block(parts).alias("r"), every(blocks).alias("c"))
    right = unit.select(F.col("word").alias("other"), F.col("vector").alias("other_vector"), block(blocks).alias("c"),
                        every(parts).alias("r"))
    near = left.groupBy("r", "c").cogroup(right.groupBy("r", "c")).applyInArrow(
        _nearest(k), "word string, related string, similarity double")
    order = Window.partitionBy("word").orderBy(F.col("similarity").desc(), "related")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "word", "rank", "related", "similarity")
