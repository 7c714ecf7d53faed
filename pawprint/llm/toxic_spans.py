"""Finding toxic spans with a linear-chain conditional random field.

Each word is toxic or not; the field weighs the word's own features (the word and its beginnings, as
stems carry the meaning in inflected languages) and the step from one word's state to the next.
Forward-backward gives each word's probability of being toxic. A document's score follows from these.

Labels are given for documents, not for words. The words to learn from are labelled first: in a toxic
document, a word counts as toxic if it or a beginning of it occurs in toxic documents so much more
often than in others that chance cannot explain it.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm.texts import (
    LearnedWords, distinct, distinct_counts, documents, encoded, map_batches, portions, shingles)

#: Labelled documents that the field is fitted on at most; which ones depends on their ids alone.
TRAINING_DOCUMENTS = 12_000
#: Characters of the beginnings of a word that are features beside the word itself.
BEGINNINGS = range(3, 9)
WIDTH = len(BEGINNINGS) + 1
FEATURE_BITS = 20
STEPS, RATE, L2 = 40, 0.5, 1e-4
#: Evidence, in natural logarithms of the odds against chance, from which a feature marks toxic words.
LEAST_EVIDENCE = 16.0
WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGES = ".,;:!?\"'()[]{}<>*#$%&|_-~`"


def features(word: bytes) -> tuple[int, ...]:
    """The numbers of a word's features; 0 stands for a beginning that the word is too short for."""
    text = word.decode("utf-8", "replace").lower().strip(EDGES)
    number = lambda kind, part: 1 + xxhash.xxh3_64_intdigest(f"{kind}{part}") % (2**FEATURE_BITS - 1)
    return number("=", text), *[number("^", text[:n]) if len(text) >= n else 0 for n in BEGINNINGS]


class Field:
    """Weights of the features and of the steps between states (from clean and from toxic, to clean and to toxic)."""

    def __init__(self) -> None:
        self.weights = np.zeros(2**FEATURE_BITS)
        self.bias = -4.0
        self.steps = np.zeros((2, 2))
        self.scale = np.array([0.0, 1.0])  # from the documents' evidence to log odds

    def odds(self, found: np.ndarray) -> np.ndarray:
        """What a word's features alone say: the odds of toxic, for rows of feature numbers."""
        return np.exp(np.clip(self.weights[found].sum(1) + self.bias, -30, 30))

    def messages(self, odds: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward odds of each word; the texts lie one after the other and advance together."""
        (a00, a01), (a10, a11) = np.exp(self.steps)
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        most = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(most + 1), "left")  # texts longer than each place
        forward, backward = odds.copy(), np.ones(len(odds))
        for t in range(1, most):
            at = starts[:active[t]] + t
            before = forward[at - 1]
            forward[at] *= (a01 + a11 * before) / (a00 + a10 * before)
        for t in range(most - 1, 0, -1):
            at = starts[:active[t]] + t
            after = odds[at] * backward[at]
            backward[at - 1] = (a10 + a11 * after) / (a00 + a01 * after)
        return forward, backward

    def toxic(self, odds: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The probability of each word of being toxic."""
        forward, backward = self.messages(odds, lengths)
        both = forward * backward
        return both / (1 + both)

    def fit(self, words: np.ndarray, found: np.ndarray, labels: np.ndarray, lengths: np.ndarray) -> None:
        """Climbs the conditional likelihood of the ``labels`` of texts.

        ``words`` numbers each word of the texts, ``found`` has the features of each number.
        """
        first = np.zeros(len(words) + 1, bool)
        first[np.cumsum(lengths)] = True
        inner = np.flatnonzero(~first[1:-1])  # words that another one of the same text follows
        pairs = np.bincount(2 * labels[inner] + labels[inner + 1], minlength=4).reshape(2, 2)
        weight_sum, step_sum, bias_sum = np.full(len(self.weights), 1e-3), np.full((2, 2), 1e-3), 1e-3
        n = max(len(lengths), 1)
        for _ in range(STEPS):
            odds = self.odds(found)[words]
            forward, backward = self.messages(odds, lengths)
            both = forward * backward
            missing = np.bincount(words, labels - both / (1 + both), len(found)) / n
            slope = np.bincount(found.ravel(), np.repeat(missing, WIDTH), len(self.weights)) - L2 * self.weights
            slope[0] = 0
            r, x, a = forward[inner], (odds * backward)[inner + 1], np.exp(self.steps)
            joint = np.stack([np.full(len(r), a[0, 0]), a[0, 1] * x, a[1, 0] * r, a[1, 1] * r * x])
            step_slope = (pairs - (joint / joint.sum(0)).sum(1).reshape(2, 2)) / n
            step_slope[0, 0] = 0
            weight_sum += slope**2
            step_sum += step_slope**2
            bias_sum += missing.sum()**2
            self.weights += RATE * slope / np.sqrt(weight_sum)
            self.steps += 0.2 * step_slope / np.sqrt(step_sum)
            self.bias += 0.2 * missing.sum() / np.sqrt(bias_sum)

    def evidence(self, toxic: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log odds, for each text, that at least one of its words is toxic."""
        sums = np.concatenate(([0.0], np.cumsum(-np.log1p(-np.minimum(toxic, 1 - 1e-12)))))
        ends = np.cumsum(lengths)
        return np.log(np.expm1(np.clip(sums[ends] - sums[ends - lengths], 1e-9, 50)))

    def fit_scale(self, evidence: np.ndarray, labels: np.ndarray) -> None:
        """Fits the documents' scores to their labels: a logistic curve over the evidence, by Newton's method."""
        if not 0 < labels.sum() < len(labels):
            return
        x, w = np.column_stack((np.ones(len(evidence)), evidence)), self.scale.copy()
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (labels - p) - 0.1 * (w - [0, 1])
            w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
            w[1] = max(w[1], 0.05)
        self.scale = w

    def scores(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale[0] + self.scale[1] * evidence)))


def toxic_marks(of_texts: list[np.ndarray], found: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Whether each word number has a feature that marks toxic documents; texts are lists of word numbers."""
    def texts_with(which: np.ndarray) -> np.ndarray:
        count = np.zeros(2**FEATURE_BITS)
        for i in np.flatnonzero(which):
            count[distinct(found[of_texts[i]].ravel())] += 1
        return count

    bad, good = texts_with(labels == 1), texts_with(labels == 0)
    base = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    share = np.clip((bad + 1e-9) / (bad + good + 1e-9), 1e-9, 1 - 1e-9)
    evidence = bad * np.log(share / base) + good * np.log((1 - share) / (1 - base))
    marks = (share >= 0.8) & (evidence >= LEAST_EVIDENCE)
    marks[0] = False
    return marks[found].any(1)


def train(texts: list[bytes], labels: np.ndarray) -> Field:
    """A field fitted to texts and their labels. Of near copies, the first text counts alone."""
    field, numbers = Field(), {}
    seen, of_texts, kept = set(), [], []
    for i, text in enumerate(texts):
        words = text.split()
        if words and (copy := int(shingles(words, 5)[0])) not in seen:
            seen.add(copy)
            of_texts.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
            kept.append(i)
    labels = labels[kept]
    if not 0 < labels.sum() < len(labels):
        field.scale = np.array([30.0 if labels.sum() else -30.0, 0.0]) if len(labels) else np.zeros(2)
        return field
    found = np.array([features(w) for w in numbers])
    marks = toxic_marks(of_texts, found, labels)
    bad = np.flatnonzero(labels == 1)
    chosen = np.concatenate((bad, np.flatnonzero(labels == 0)[:2 * len(bad)]))
    words = np.concatenate([of_texts[i] for i in chosen])
    lengths = np.array([len(of_texts[i]) for i in chosen])
    used, _ = distinct_counts(words)
    truth = (marks[words] & np.repeat(labels[chosen] == 1, lengths)).astype(np.int64)
    field.fit(np.searchsorted(used, words), found[used], truth, lengths)
    words, lengths = np.concatenate(of_texts), np.array(list(map(len, of_texts)))
    field.fit_scale(field.evidence(field.toxic(field.odds(found)[words], lengths), lengths), labels)
    return field


def tag_toxic(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """The toxicity of each text of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, toxic 0 or 1).

    Only labels of rows that are not ``held_out`` are used, of TRAINING_DOCUMENTS of them at most. Returns doc_id,
    held_out, score (0 to 1, higher: toxic is likelier), predicted (1 from 0.5) and spans: the toxic runs of words,
    as start:end in code points. A null or empty text has no words and the lowest evidence. Null labels are
    skipped; without any label, scores are 0.5. Repeated rows are scored each; other columns are ignored; an
    empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    chosen = (rows.where(~F.col("held_out")).select("doc_id").join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id")
              .distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_DOCUMENTS))
    sample = rows.join(chosen, "doc_id").select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    field = docs.sparkSession.sparkContext.broadcast(
        train(encoded(sample.column("text").combine_chunks()), sample.column("toxic").to_numpy().astype(np.int64)))
    tables: list[LearnedWords] = []

    def kernel(batch: pa.RecordBatch) -> dict:
        model = field.value
        if not tables:
            tables.append(LearnedWords(lambda words: model.odds(np.array([features(w) for w in words])).tolist()))
        scores, spans = [], []
        for texts in portions(encoded(batch.column("text")), 1 << 22):
            split = [t.split() for t in texts]
            tables[0].learn(split)
            each = [np.fromiter(map(tables[0].__getitem__, words), float, len(words)) for words in split]
            lengths = np.array(list(map(len, each)))
            toxic = model.toxic(np.concatenate(each), lengths)
            scores.append(model.scores(model.evidence(toxic, lengths)))
            ends = np.cumsum(lengths)
            for text, first, end in zip(texts, ends - lengths, ends, strict=True):
                marked = toxic[first:end] >= 0.5
                spans.append(marked_spans(text, marked) if marked.any() else "")
        scores = np.concatenate(scores) if scores else np.zeros(0)
        return {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "score": scores,
                "predicted": (scores >= 0.5).astype(np.int32), "spans": spans}

    return map_batches(rows, kernel, "doc_id long, held_out boolean, score double, predicted int, spans string")


def marked_spans(text: bytes, marked: np.ndarray) -> str:
    """The runs of marked words as start:end in code points."""
    spans, follows = [], False
    for m, mark in zip(WORD.finditer(text.decode("utf-8", "replace")), marked.tolist(), strict=True):
        if mark and follows:
            spans[-1][1] = m.end()
        elif mark:
            spans.append([m.start(), m.end()])
        follows = mark
    return ",".join(f"{start}:{end}" for start, end in spans)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document of ``folder``; a fifth of them, by doc_id, is held out of the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 5 == 0
    return tag_toxic(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"), held_out)
