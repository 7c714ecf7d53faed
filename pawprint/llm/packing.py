"""Packing documents into training sequences by bulk-synchronous best fit.

Lengths are whole numbers up to the sequence length, so documents and gaps are sorted by length class.
From the longest class down, a sweep matches every document of the class with the smallest gap that
holds it (its successor), all equal gaps at once; then the gaps are updated and the next sweep
follows. The sweeps need only the number of documents of each length. Which document gets which
gap is decided by rank on the cluster: the k-th document of a class takes the k-th gap.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from pawprint.llm.texts import documents, encoded, map_batches, stored
from pawprint.llm.token_files import BYTE_LETTERS

SEQUENCE_LENGTH = 2048
#: Words whose ids a task keeps.
TOKENIZED_WORDS = 700_000
#: Letters of Latin-1, and ASCII characters that follow them to the end of a word.
LETTERS_AND_REST = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]++)([\x00-\x7f]*+)\Z")
END_OF_TEXT = (0).to_bytes(4, "little")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, seq long"


class WordTokens(dict):
    """The token ids of words, as little-endian 32-bit numbers; for tokenizers that split at white space.

    The tokenizer sees each different word once. The table is emptied when it holds TOKENIZED_WORDS words.
    """

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self._encoder = Tokenizer.from_str(tokenizer)
        self._model = self._encoder.model

    def __missing__(self, word: bytes) -> bytes:
        parts = LETTERS_AND_REST.match(text := word.decode("utf-8", "replace"))
        if parts is None:
            found = array("I", self._encoder.encode(text, add_special_tokens=False).ids).tobytes()
        elif parts[2]:  # letters end a token, whatever follows
            found = self[parts[1].encode()] + self[parts[2].encode()]
        else:  # letters are split no further, so they can go straight to the model
            letters = text.lower()
            if not text.isascii():
                letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
            found = array("I", [t.id for t in self._model.tokenize(letters)]).tobytes()
        if len(self) >= TOKENIZED_WORDS:
            self.clear()
        self[word] = found
        return found


def pieces(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """The pieces of at most ``limit`` tokens of each document, with their number among those of equal length
    that the same task made."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        from pyspark import TaskContext

        table = WordTokens(shared.value)
        part, made = TaskContext.get().partitionId(), np.zeros(limit + 1, np.int64)
        for batch in batches:
            for lo in range(0, len(batch), 500):
                some = batch.slice(lo, 500)
                texts = [t.split() for t in encoded(some.column("text"))]
                rows = []
                for doc_id, words in zip(some.column("doc_id").to_pylist(), texts, strict=True):
                    ids = b"".join(map(table.__getitem__, words)) + END_OF_TEXT
                    for i, start in enumerate(range(0, len(ids), 4 * limit)):
                        piece = ids[start:start + 4 * limit]
                        length = len(piece) // 4
                        rows.append((doc_id, i, start // 4, length, zlib.crc32(piece), part, made[length]))
                        made[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = [f.split()[0] for f in PIECES.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def best_fit(counts: np.ndarray) -> np.ndarray:
    """Where the documents of each length go: rows (length, rank, sequence, offset), sorted.

    ``counts[n]`` documents have length n; the longest length is that of a sequence. The documents of
    a length from ``rank`` to the next row's go to consecutive sequences from ``sequence``, at ``offset``.
    """
    limit = len(counts) - 1
    gaps: list[int] = []  # sorted
    runs: dict[int, list[tuple[int, int]]] = {}  # of each gap: first sequence and number of sequences
    moves, opened = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in runs:
                insort(gaps, gap)
            runs.setdefault(gap, []).append((first, n))

    for length in range(limit, 0, -1):
        rank, left = 0, int(counts[length])
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                n = -(-left // (limit // length))
                leave(limit, opened, n)
                opened += n
                continue
            gap = gaps[at]
            first, n = runs[gap].pop()
            if not runs[gap]:
                del runs[gap], gaps[at]
            used = min(n, -(-left // (gap // length)))  # a gap that holds several is filled before the next
            moves.append((length, rank, first, limit - gap))
            leave(gap, first + used, n - used)
            leave(gap - length, first, used)
            rank, left = rank + used, left - used
    return np.array(sorted(moves), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_LENGTH) -> DataFrame:
    """Packs the documents of ``docs`` (doc_id, text) into sequences of at most ``limit`` tokens.

    ``tokenizer`` is the JSON of a tokenizer that splits at white space. A document is its text's ids and a
    closing 0; a null or empty text is the 0 alone. Only longer documents are cut, at every
    ``limit``-th token. Returns per piece doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Repeated rows are packed each by itself; other columns are ignored; an empty table gives no pieces.
    """
    rows = stored(pieces(docs, tokenizer, limit), "token-pieces")
    by_part = stored(rows.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-lengths")
    earlier = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(limit + 1, np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    moves = docs.sparkSession.sparkContext.broadcast(best_fit(counts))

    def kernel(batch: pa.RecordBatch) -> dict:
        lengths, ranks = (batch.column(c).to_numpy() for c in ("length", "rank"))
        key = lambda length, rank: length.astype(np.int64) << 48 | rank
        length, rank, sequence, offset = moves.value.T
        at = np.searchsorted(key(length, rank), key(lengths, ranks), "right") - 1
        return {c: batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")} | {
            "sequence_id": sequence[at] + ranks - rank[at], "offset": offset[at]}

    ranked = rows.join(starts, ["length", "part"]).withColumn("rank", F.col("before") + F.col("seq"))
    return map_batches(ranked.drop("part", "seq", "before"), kernel, "doc_id long, piece int, start long, length long, "
                       "ids_crc32 long, sequence_id long, offset long")


def read_tokenizer(folder: str | None = None) -> str:
    """The JSON of the word-splitting tokenizer in ``folder``, by default TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` packed into sequences of 2,048 tokens."""
    return pack_documents(documents(spark, folder), read_tokenizer())
