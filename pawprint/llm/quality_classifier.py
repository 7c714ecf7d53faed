"""Classifying documents by quality with boosted trees over statistics of their texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm.boosted_trees import BoostedTrees
from pawprint.llm.quality_rules import repeated_words
from pawprint.llm.texts import distinct, documents, encoded, map_batches, stored, word_hashes

#: Labelled rows that the trees are fitted on at most; which ones depends on their ids alone.
TRAINING_ROWS = 40_000

KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:'\"-", "!?",
         "#*$%&|<>", "()[]{}/\\@+=_~^`")
KIND_OF = np.zeros((256, len(KINDS) + 1))
for _i, _characters in enumerate(KINDS):
    KIND_OF[list(_characters.encode()), _i] = 1
KIND_OF[128:, len(KINDS)] = 1


def statistics(text: bytes) -> list[float]:
    """Sizes and shares that describe a text in UTF-8; an empty text has only zeros."""
    words = text.split()
    if not words:
        return [0.0] * N_STATISTICS
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ KIND_OF / len(text)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [np.log1p(len(words)), lengths.mean(), lengths.max(), len(distinct(word_hashes(words))) / len(words),
            repeated_words(words) / len(words), 1 - len(set(lines)) / len(lines), len(words) / len(lines),
            sum(line.rstrip()[-1:] in b".!?" for line in lines) / len(lines), *kinds]


N_STATISTICS = 8 + len(KINDS) + 1


def classify_quality(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """The quality of each text of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, quality 0 or 1).

    Only labels of rows that are not ``held_out`` are used, of TRAINING_ROWS of them at most. Returns doc_id,
    held_out, score (0 to 1, higher: 1 is likelier) and predicted (1 from 0.5). A null text is empty and
    scored like one. Null labels are skipped; without any label, scores are 0.5. Repeated rows are scored
    each; other columns are ignored; an empty table gives an empty result.
    """

    def measure(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "x": [statistics(t) for t in encoded(batch.column("text"))]}

    rows = stored(map_batches(docs.select("doc_id", "text", held_out.alias("held_out")), measure,
                              "doc_id long, held_out boolean, x array<double>"), "text-statistics")
    known = rows.where(~F.col("held_out")).join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS).select("x", "quality").distinct().toArrow()
    order = lambda x: np.lexsort(x.T)  # the same trees, whatever the order in which rows arrive
    x = sample.column("x").combine_chunks().flatten().to_numpy().reshape(-1, N_STATISTICS)
    y = sample.column("quality").to_numpy().astype(float)
    at = order(np.column_stack((x, y)))
    trees = BoostedTrees().fit(x[at], y[at])

    def score(batch: pa.RecordBatch) -> dict:
        scores = trees.scores(batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS))
        return {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "score": scores,
                "predicted": (scores >= 0.5).astype(np.int32)}

    return map_batches(rows, score, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document of ``folder``; a third of them, by doc_id, is held out of the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 3 == 1
    return classify_quality(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"), held_out)
