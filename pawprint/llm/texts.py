"""Reading document texts inside tasks, and storing intermediate tables.

A word is a run of bytes other than the ASCII white space characters (space and 0x09 to 0x0D).
Lower-casing changes only the letters A-Z. Both are what ``bytes.split()`` and ``bytes.lower()`` do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from pawprint.workspace import fresh_folder

#: Entries that a task keeps in a lookup of recurring words before it starts afresh.
WORDS_KEPT = 400_000
#: Counts that a task holds before it passes them on.
COUNTS_HELD = 3_000_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and kept as a table in the shared checkpoint folder.

    Later steps read the table, so a lost executor costs them no recomputation of ``df``.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_uri(folder: str) -> str:
    """A folder's name as pyarrow has it: with its scheme, and not Hadoop's names for object stores."""
    if folder.startswith(("s3a://", "s3n://")):
        return f"s3{folder[3:]}"
    return folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"


def opened(folder: str):
    """The pyarrow file system of a folder, and the folder's path there, for reading and writing files in tasks."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(store_uri(folder))


def encoded(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column in UTF-8; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def portions(texts: list[bytes], most: int = 1 << 20) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``most`` bytes; a longer text is alone."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield texts[first:i]
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield texts[first:]


def corpus_counts(docs: DataFrame, count: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Sums (key, n) over the texts of ``docs`` of what ``count`` returns for some texts: 64-bit keys and numbers.

    Tasks add up their own counts before the shuffle, and hold at most some COUNTS_HELD of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, numbers = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        merged = 0
        for batch in batches:
            for texts in portions(encoded(batch.column(0))):
                found = count(texts)
                keys.append(found[0])
                numbers.append(found[1])
                if sum(map(len, keys)) > 2 * merged + COUNTS_HELD // 4:
                    keys, numbers = ([x] for x in distinct_counts(np.concatenate(keys), np.concatenate(numbers)))
                    merged = len(keys[0])
                    if merged > COUNTS_HELD:
                        yield _counts(keys[0], numbers[0])
                        keys, numbers, merged = [], [], 0
        if keys:
            yield _counts(*distinct_counts(np.concatenate(keys), np.concatenate(numbers)))

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _counts(keys: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"key": pa.array(keys.view(np.int64)), "n": pa.array(numbers.astype(np.int64))})


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` (n) above the least power of two that leaves at most ``most`` of them."""
    sizes = {r["bits"]: r["rows"] for r in counts.groupBy(F.length(F.bin("n")).alias("bits"))
             .agg(F.count("*").alias("rows")).collect()}
    total, bits = 0, 64
    while bits > 1 and total + sizes.get(bits - 1, 0) <= most:
        bits -= 1
        total += sizes.get(bits, 0)
    return counts.where(F.col("n") >= 2 ** (bits - 1) if bits < 64 else F.lit(False))


class Remembered:
    """A function of 64-bit keys that keeps recent results in a table of fixed size."""

    def __init__(self, function: Callable[[np.ndarray], np.ndarray], bits: int = 20) -> None:
        self._function, self._shift = function, np.uint64(64 - bits)
        self._keys, self._values = np.full(1 << bits, 2**64 - 1, np.uint64), np.zeros(1 << bits)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        places = (mixed(keys) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift
        found = self._values[places]
        missing = np.flatnonzero(self._keys[places] != keys)
        if len(missing):
            new = distinct(keys[missing])
            values = self._function(new)
            found[missing] = values[np.searchsorted(new, keys[missing])]
            at = (mixed(new) * np.uint64(0x9E3779B97F4A7C15)) >> self._shift
            self._keys[at], self._values[at] = new, values
            clash = self._keys[at] != new  # two new keys in one place: the last key stays, with its own value
            self._values[at[~clash]] = values[~clash]
        return found


def map_batches(df: DataFrame, kernel: Callable[[pa.RecordBatch], dict], schema: str,
                keep: bool = False) -> DataFrame:
    """``df`` with each Arrow batch replaced by the columns that ``kernel`` returns for it.

    With ``keep``, the batch's own columns stay in front of the new ones.
    """
    new = to_arrow_schema(_parse_datatype_string(schema))
    out = T.StructType((df.schema.fields if keep else []) + _parse_datatype_string(schema).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = kernel(batch)
            arrays, fields = (batch.columns, list(batch.schema)) if keep else ([], [])
            for f in new:
                c = columns[f.name]
                arrays.append(c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type))
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema([*fields, *new]))

    return df.mapInArrow(run, out)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


class WordTable(dict):
    """A value for each word, computed on first use; emptied when it holds WORDS_KEPT words."""

    def __init__(self, value: Callable[[bytes], object]) -> None:
        super().__init__()
        self._value = value

    def __missing__(self, word: bytes) -> object:
        if len(self) >= WORDS_KEPT:
            self.clear()
        found = self[word] = self._value(word)
        return found


class LearnedWords(dict):
    """Values of words, computed for many new words at once; emptied when it would hold over ``most``."""

    def __init__(self, values: Callable[[list[bytes]], Iterable], most: int = WORDS_KEPT) -> None:
        super().__init__()
        self._values, self._most = values, most

    def learn(self, texts: list[list[bytes]]) -> None:
        """Adds the words of ``texts`` that are not there yet."""
        words = set(chain.from_iterable(texts))
        new = list(words.difference(self))
        if len(self) + len(new) > self._most:
            self.clear()
            new = list(words)
        if new:
            self.update(zip(new, self._values(new), strict=True))


_hashes = WordTable(xxhash.xxh3_64_intdigest)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for integers, sorting is many times faster than np.unique."""
    values = np.sort(values)
    return values[np.concatenate((values[:1] == values[:1], values[1:] != values[:-1]))]


def distinct_counts(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values, and how often each occurs or the sum of its weights."""
    if not len(values):
        return values, np.zeros(0, np.int64)
    if weights is None:
        values = np.sort(values)
    else:
        order = np.argsort(values)
        values, weights = values[order], weights[order]
    starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    counts = np.diff(np.append(starts, len(values))) if weights is None else np.add.reduceat(weights, starts)
    return values[starts], counts


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with their bits spread evenly, so that any range of bits can be used alone."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


def shingles(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    h = word_hashes(words)
    if not len(h):
        return h
    size = min(size, len(h))
    runs = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0xD6E8FEB86659FD93) + h[i:len(h) - size + 1 + i]
    return distinct(mixed(runs))
