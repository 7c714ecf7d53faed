"""Scoring texts with prediction by partial matching (PPM) over bytes.

The model is a trie of byte contexts: how often each byte followed each run of up to ORDER bytes in the
training texts. A byte is predicted by its longest known context. Where the byte never followed it, the
model pays for an escape, estimated from the number of different bytes seen there, and tries the next
shorter context, without the bytes that the longer one has already excluded.

Every task has the whole trie where it has at most MOST_NODES runs. For a larger one, tasks have the
results of the most frequent runs, and those of the others are joined: they are computed from all runs,
dealt out by the end of their contexts. Scores are the same either way. So it is with words: frequent ones
are looked up in a table of bounded size, the others are joined with the counts of all words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm.texts import (
    Remembered, corpus_counts, distinct_counts, documents, encoded, map_batches, most_frequent, portions, stored,
    word_hashes)

#: Bytes in the longest context.
ORDER = 5
#: Runs whose results every task has; the others are joined.
MOST_NODES = 2_500_000
#: Words whose counts every task has; the others are joined.
MOST_WORDS = 1 << 19
END = b"\n"
#: Marks the keys of words, whose counts share a table with those of byte runs.
WORD_BIT = np.uint64(1 << 63)
END_KEY = WORD_BIT
WINDOW = 1 << 18
BYTE = np.uint64(8)


def low_bytes(n: int) -> np.uint64:
    return np.uint64((1 << (8 * n)) - 1)


def as_bytes(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text with single spaces and an end, after ORDER ends that stand for its start; the starts."""
    data = [END * ORDER + b" ".join(words) + END for words in texts]
    return np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data[:-1])])


def runs(data: np.ndarray, first: int, end: int) -> np.ndarray:
    """For each byte from ``first`` to ``end``, that byte and the ORDER before it as one number, the byte lowest."""
    part = data[first - ORDER:end].astype(np.uint64)
    keys = part[ORDER:].copy()
    for i in range(1, ORDER + 1):
        keys |= part[ORDER - i:-i] << np.uint64(8 * i)
    return keys


def word_keys(words: list[bytes]) -> np.ndarray:
    keys = (word_hashes(words) >> np.uint64(1)) | WORD_BIT
    return np.where(keys == END_KEY, keys + np.uint64(1), keys)


def counted(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the words, ends and byte runs of texts."""
    split = [t.lower().split() for t in texts]
    data, starts = as_bytes(split)
    real = np.ones(len(data), bool)
    for i in range(ORDER):
        real[starts + i] = False
    found = [distinct_counts(np.concatenate([word_keys(w) for w in split])),
             (np.array([END_KEY]), np.array([len(texts)]))]
    for lo in range(ORDER, len(data), WINDOW):
        hi = min(lo + WINDOW, len(data))
        found.append(distinct_counts(runs(data, lo, hi)[real[lo:hi]]))
    return np.concatenate([k for k, _ in found]), np.concatenate([n for _, n in found])


class Trie:
    """Byte contexts with the log10 probability of each next byte."""

    def __init__(self, orders: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> None:
        """``keys`` are runs of ``orders`` + 1 bytes; with a run, all runs that end it are there."""
        self.levels = []
        for k in range(ORDER + 1):
            at = np.flatnonzero(orders == k)
            at = at[np.argsort(keys[at])]
            grams, n = keys[at], counts[at].astype(np.float64)
            contexts, total = distinct_counts(grams >> BYTE, n)
            _, kinds = distinct_counts(grams >> BYTE)
            left_n, left_kinds = np.zeros(len(contexts)), np.zeros(len(contexts))
            if k and len(grams):  # what the shorter context has besides the bytes seen here
                shorter, shorter_n, shorter_contexts, shorter_total, shorter_kinds, _, _ = self.levels[-1]
                same = shorter_n[np.searchsorted(shorter, grams & low_bytes(k))]
                _, seen = distinct_counts(grams >> BYTE, same)
                up = np.searchsorted(shorter_contexts, contexts & low_bytes(k - 1))
                left_n, left_kinds = shorter_total[up] - seen, shorter_kinds[up] - kinds
            self.levels.append((grams, n, contexts, total, kinds.astype(np.float64), left_n, left_kinds))
        self.unseen = 256 - len(self.levels[0][0])

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of the lowest byte of each key after the other ORDER bytes."""
        out = np.zeros(len(keys))
        rest = np.arange(len(keys))  # keys whose byte is not found yet
        entered = np.zeros(len(keys), bool)  # whether a longer context was there
        n_left, kinds_left = np.zeros(len(keys)), np.zeros(len(keys))
        for k in range(ORDER, -1, -1):
            grams, n, contexts, total, kinds, left_n, left_kinds = self.levels[k]
            if not len(grams) or not len(rest):
                continue
            context = (keys[rest] >> BYTE) & low_bytes(k)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            known = contexts[at] == context
            all_n = np.where(entered[rest], n_left[rest], total[at])
            all_kinds = np.where(entered[rest], kinds_left[rest], kinds[at])
            gram = keys[rest] & low_bytes(k + 1)
            place = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
            found = known & (grams[place] == gram)
            share = np.where(found, n[place], all_kinds)
            paid = known & (all_n > 0)
            out[rest[paid]] += np.log10(share[paid] / (all_n + all_kinds)[paid])
            entered[rest[known]] = True
            n_left[rest[known]], kinds_left[rest[known]] = left_n[at[known]], left_kinds[at[known]]
            rest = rest[~found]
        out[rest] -= np.log10(self.unseen)
        return out


class Listed:
    """The values that a table (key, value) has for 64-bit keys; nan for those it does not have."""

    def __init__(self, rows: pa.Table) -> None:
        keys = rows.column(0).to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self._keys, self._values = keys[order], rows.column(1).to_numpy()[order]

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.full(len(keys), np.nan)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._values[at], np.nan)


def trie_nodes(counts: DataFrame) -> DataFrame:
    """How often each run of up to ORDER + 1 bytes occurs, from ``counts`` (key, n): bytes (of its context), key, n."""
    level = lambda k: F.struct(F.lit(k).alias("bytes"), F.col("key").bitwiseAND(F.lit(int(low_bytes(k + 1)))).alias("key"))
    nodes = (counts.where("key >= 0").select("n", F.explode(F.array(*map(level, range(ORDER + 1)))).alias("node"))
             .groupBy("node.bytes", "node.key").agg(F.sum("n").alias("n")))
    return stored(nodes, "trie-nodes")


def as_trie(nodes: pa.Table) -> Trie:
    return Trie(nodes.column("bytes").to_numpy(), nodes.column("key").to_numpy().view(np.uint64),
                nodes.column("n").to_numpy())


def run_logs(keys: DataFrame, nodes: DataFrame) -> DataFrame:
    """What a trie of all ``nodes`` returns for each of the distinct ``keys``: key, log.

    Keys and runs are dealt out by the last two bytes of their contexts. Runs with shorter contexts, at
    most 256 for each byte, go to all the keys that they can serve.
    """
    end = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFF))
    keys = keys.select(F.col("key").alias("run"), end.alias("end"))
    ends = keys.select("end").distinct()
    short = nodes.where("bytes < 2").withColumn("last", F.shiftright("key", 8))
    served = nodes.where("bytes >= 2").withColumn("end", end).join(ends, "end", "left_semi").select(
        "end", "bytes", "key", "n").unionByName(
            short.join(F.broadcast(ends), F.expr("bytes = 0 or last = end & 255")).select("end", "bytes", "key", "n"))

    def look_up(wanted: pa.Table, known: pa.Table) -> pa.Table:
        found = wanted.column("run").to_numpy()
        return pa.table({"key": found, "log": as_trie(known).log_probabilities(found.view(np.uint64))})

    return keys.groupBy("end").cogroup(served.groupBy("end")).applyInArrow(look_up, "key long, log double")


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores each text of ``docs`` (doc_id, text) with models trained on the rows that are not ``held_out``.

    Texts are words, A-Z in lower case, and one end. Returns doc_id, held_out, n_tokens (words and end), n_known
    (those that occur in training texts), train_tokens, base_score (log10 probability by word counts alone,
    half a count added to each) and score (that of the byte model). A null text is empty: an end alone.
    Repeated rows count and are scored each; other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    counts = stored(corpus_counts(rows.where(~F.col("held_out")), counted), "word-and-byte-counts")
    words = counts.where("key < 0")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    nodes = trie_nodes(counts)
    if nodes.count() <= MOST_NODES:
        of_runs = as_trie(nodes.toArrow()).log_probabilities
    else:
        of_runs = Listed(run_logs(most_frequent(nodes.where(F.col("bytes") == ORDER), MOST_NODES), nodes).toArrow())
    of_counts = Listed(most_frequent(words, MOST_WORDS).select("key", F.log10(F.col("n") + 0.5)).toArrow())
    model = spark.sparkContext.broadcast((of_runs, of_counts))
    made: dict[str, Remembered] = {}

    def lookups() -> tuple[Remembered, Remembered]:
        if not made:
            of_runs, of_counts = model.value
            made["words"], made["bytes"] = Remembered(of_counts, 18), Remembered(of_runs, 20)
        return made["words"], made["bytes"]

    def kernel(batch: pa.RecordBatch) -> dict:
        of_words, of_bytes = lookups()
        out = {c: [] for c in ("n_tokens", "n_frequent", "frequent_log", "rare", "rare_runs", "score")}
        for texts in portions(encoded(batch.column("text"))):
            split = [t.lower().split() for t in texts]
            for text in split:
                keys = np.append(word_keys(text), END_KEY)
                logs = of_words(keys)
                rare = np.isnan(logs)
                out["n_tokens"].append(len(keys))
                out["n_frequent"].append(len(keys) - int(rare.sum()))
                out["frequent_log"].append(float(logs[~rare].sum()))
                out["rare"].append(keys[rare].view(np.int64))
            data, starts = as_bytes(split)
            logs = np.zeros(len(data))
            places, rare_runs = [], []
            for lo in range(ORDER, len(data), WINDOW):
                hi = min(lo + WINDOW, len(data))
                keys = runs(data, lo, hi)
                logs[lo:hi] = of_bytes(keys)
                places.append(lo + np.flatnonzero(np.isnan(logs[lo:hi])))
                rare_runs.append(keys[places[-1] - lo])
            for i in range(ORDER):
                logs[starts + i] = 0
            places, rare_runs = np.concatenate(places), np.concatenate(rare_runs).view(np.int64)
            real = np.isnan(logs[places])
            places, rare_runs = places[real], rare_runs[real]
            logs[places] = 0
            out["rare_runs"] += np.split(rare_runs, np.searchsorted(places, starts[1:]))
            out["score"] += np.add.reduceat(logs, starts).tolist()
        return out | {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out")}

    scored = map_batches(rows, kernel, "doc_id long, held_out boolean, n_tokens long, n_frequent long, "
                         "frequent_log double, rare array<long>, rare_runs array<long>, score double")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left").groupBy("row")
            .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log")))
    if isinstance(of_runs, Listed):
        met = scored.select("row", F.explode("rare_runs").alias("key"))
        logs = stored(run_logs(met.select("key").distinct(), nodes), "rare-runs")
        rest = met.join(logs, "key").groupBy("row").agg(F.sum("log").alias("rest"))
        scored = scored.join(rest, "row", "left").withColumn("score", F.col("score") + F.coalesce("rest", F.lit(0.0)))
    each = float(np.log10(tokens + 0.5 * (kinds + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_log") + F.coalesce("rare_log", F.lit(0.0)) - F.col("n_tokens") * each).alias("base_score"), "score")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document of ``folder``; a fifth of them, by doc_id, is held out of the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 5 == 1
    return score_texts(documents(spark, folder), held_out)
