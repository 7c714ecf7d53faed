"""Finding secrets in texts: fixed patterns, and character models that tell random strings from words.

Two Markov models give the likelihood of a string character by character, one trained on random
strings, one on ordinary identifiers. A string whose likelihood ratio favours randomness clearly is
taken for a secret even where no pattern names it.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm.texts import documents, encoded, map_batches

#: Each kind of pattern, the group that holds the secret, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
KINDS = [kind for kind, *_ in PATTERNS] + ["random"]
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CODES = np.full(256, len(ALPHABET), np.uint8)
CODES[list(ALPHABET)] = np.arange(len(ALPHABET))
SIZE = len(ALPHABET) + 1
#: Mean log-likelihood ratio per character from which a string counts as random. Keys score 3 to 6; long names in
#: code, paths and rows of one character stay below 2.
LEAST_RATIO = 2.5
#: Random strings in the labelled sample, and the alphabets they are drawn from.
RANDOM_SAMPLES = 20_000
RANDOM_ALPHABETS = (b"0123456789abcdef", ALPHABET[:62], ALPHABET[:64], ALPHABET[:26] + b"234567", ALPHABET[26:62])


def random_samples(seed: int = 7) -> list[bytes]:
    """Strings of 16 to 64 characters drawn evenly from the alphabets that keys use."""
    rng = np.random.default_rng(seed)
    return [bytes(rng.choice(np.frombuffer(RANDOM_ALPHABETS[i % len(RANDOM_ALPHABETS)], np.uint8),
                             rng.integers(16, 65))) for i in range(RANDOM_SAMPLES)]


def transitions(strings: list[bytes]) -> np.ndarray:
    """How often each character follows each other one; white space stands before and after a string."""
    codes = CODES[np.frombuffer(b" " + b" ".join(strings) + b" ", np.uint8)].astype(np.int64)
    return np.bincount(codes[:-1] * SIZE + codes[1:], minlength=SIZE * SIZE)


def log_likelihood(counts: np.ndarray) -> np.ndarray:
    """Log probability of each transition, with half a count added to each."""
    table = counts.reshape(SIZE, SIZE) + 0.5
    return np.log(table / table.sum(1, keepdims=True)).ravel()


def ordinary_transitions(docs: DataFrame) -> np.ndarray:
    """Transition counts over the words of all texts in which no pattern finds a secret."""

    def kernel(batch: pa.RecordBatch) -> dict:
        texts = [t for t in encoded(batch.column("text")) if not pattern_spans(t)]
        counts = transitions(texts)
        seen = np.flatnonzero(counts)
        return {"transition": seen, "n": counts[seen]}

    total = np.zeros(SIZE * SIZE)
    rows = map_batches(docs.select("text"), kernel, "transition int, n long")
    for row in rows.groupBy("transition").agg(F.sum("n").alias("n")).collect():
        total[row["transition"]] = row["n"]
    return total


def train(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each transition: random strings against the ordinary words of ``docs``."""
    return log_likelihood(transitions(random_samples())) - log_likelihood(ordinary_transitions(docs))


def pattern_spans(data: bytes) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the strings that the patterns find, in code points."""
    text = data.decode("utf-8", "replace")
    return [(m.start(), kind, m.end()) for kind, (_, pattern, group, least) in enumerate(PATTERNS)
            for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def random_spans(data: bytes, ratio: np.ndarray, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of random strings, but for those that lie within a known span.

    A pattern may find only part of a key, such as the hexadecimal digits in its middle; the whole key is kept then.
    """
    found = []
    for m in CANDIDATE.finditer(data):
        codes = CODES[np.frombuffer(m[0], np.uint8)].astype(np.int64)
        if ratio[codes[:-1] * SIZE + codes[1:]].mean() >= LEAST_RATIO:
            start = len(data[:m.start()].decode("utf-8", "replace"))
            end = start + len(m[0])
            if not any(s <= start and end <= e for s, _, e in known):
                found.append((start, len(PATTERNS), end))
    return found


def named(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets in each text of ``docs`` (doc_id, text).

    Returns doc_id, n_assign, n_access, n_hex (strings that the patterns find), base_sha256 (of these
    spans), spans (all, as kind:start:end in code points, by start and then kind) and n_random. A null
    or empty text has no spans. Each row is scanned by itself, so repeated rows repeat their result;
    other columns are ignored.
    """
    ratio = train(docs)

    def kernel(batch: pa.RecordBatch) -> dict:
        out = {c: [] for c in ("n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")}
        for data in encoded(batch.column("text")):
            base = pattern_spans(data)
            more = random_spans(data, ratio, base)
            for kind in range(3):
                out[f"n_{KINDS[kind]}"].append(sum(k == kind for _, k, _ in base))
            out["base_sha256"].append(hashlib.sha256(named(base).encode()).hexdigest())
            out["spans"].append(named(base + more))
            out["n_random"].append(len(more))
        return out | {"doc_id": batch.column("doc_id")}

    return map_batches(docs.select("doc_id", "text"), kernel, "doc_id long, n_assign long, n_access long, "
                       "n_hex long, base_sha256 string, spans string, n_random long")


def redacted(data: bytes, ratio: np.ndarray, mark: str = "[secret]") -> str:
    """The text with each secret replaced by ``mark``; spans that overlap are replaced as one."""
    text, out, at = data.decode("utf-8", "replace"), [], 0
    base = pattern_spans(data)
    for start, _, end in sorted(base + random_spans(data, ratio, base)):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by a mark; n_chars, if there, follows. Null texts stay null."""
    ratio = train(docs)

    def run(batches):
        for whole in batches:
            for lo in range(0, len(whole), 500):  # so that a task holds few texts twice
                batch = whole.slice(lo, 500)
                at, valid = batch.schema.get_field_index("text"), batch.column("text").is_valid().to_pylist()
                texts = [redacted(t, ratio) if v else None
                         for t, v in zip(encoded(batch.column("text")), valid, strict=True)]
                yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    clean = docs.mapInArrow(run, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else clean


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of ``folder``."""
    return find_secrets(documents(spark, folder))
