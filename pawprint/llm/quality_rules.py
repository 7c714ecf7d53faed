"""Quality rules whose thresholds adapt to each language and source.

Each document gets a few shares, such as symbols per character. A quantile sketch of every share is
kept for each language and source; sketches merge, so a language and the whole corpus get theirs
from the same rows. A document is rejected when a share lies far above the median of its group,
measured in that group's own spread. Small groups use their language's figures, then the corpus's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm.texts import documents, encoded, map_batches, mixed, stored, unused_name, word_hashes

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
WINDOW = 8
#: Each share and the least distance from the median at which it can reject a document. The distance
#: keeps groups whose documents are all alike from rejecting a document over a trifle.
MARGINS = {"symbols": 0.03, "capitals": 0.02, "repeated_lines": 0.4}
#: Beyond the margin, a share is rejected at so many times the distance from the median to the 75 % quantile. Up
#: to a quarter of a group's documents may be bad without widening its limits.
SPREADS = 12.0
#: Rows from which a group's own sketch counts.
LEAST_ROWS = 200

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "symbols double, capitals double, repeated_lines double")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of WINDOW words found twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    h = word_hashes(words)
    for step in (1, 2, 4):  # runs of 2, 4 and 8 words
        h = mixed(h[:-step] * np.uint64(0xD6E8FEB86659FD93) + h[step:])
    ordered = np.sort(h)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    twice = (again[np.minimum(np.searchsorted(again, h), len(again) - 1)] == h).astype(np.int64)
    edges[:n] += twice
    edges[WINDOW:WINDOW + n] -= twice
    return int((np.cumsum(edges) > 0).sum())


def text_measures(text: bytes) -> tuple:
    """The values of MEASURES for a text in UTF-8."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    joined = b"".join(words)
    chars = len(joined.decode("utf-8", "replace"))
    n_symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    capitals = len(joined) - len(joined.translate(None, CAPITALS))
    repeated, again = repeated_words(words), len(lines) - len(set(lines))
    return (len(words), chars, n_symbols, again, repeated, n_symbols / max(chars, 1), capitals / max(chars, 1),
            again / max(len(lines), 1))


def measured(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct column ``name`` that holds the MEASURES of the text."""
    fields = [f.split()[0] for f in MEASURES.split(", ")]

    def kernel(batch: pa.RecordBatch) -> dict:
        rows = [dict(zip(fields, text_measures(t), strict=True)) for t in encoded(batch.column("text"))]
        return {name: rows}

    return map_batches(docs, kernel, f"{name} struct<{MEASURES.replace(' ', ':').replace(',:', ',')}>", keep=True)


def group_limits(measures: DataFrame) -> DataFrame:
    """The greatest allowed share of each kind for each (lang, source) of ``measures``.

    A group of fewer than LEAST_ROWS rows gets the limits of its language, or of all rows where that is small too.
    """
    sketches = stored(measures.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(c).alias(c) for c in MARGINS]), "share-sketches")

    def merged(*keys: str) -> DataFrame:
        return sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(c).alias(c) for c in MARGINS])

    def limits(df: DataFrame, level: str) -> DataFrame:
        at = lambda c, q: F.kll_sketch_get_quantile_double(c, F.lit(q))
        limit = lambda c: at(c, 0.5) + F.greatest(F.lit(MARGINS[c]), SPREADS * (at(c, 0.75) - at(c, 0.5)))
        keys = [c for c in ("lang", "source") if c in df.columns]
        return df.select(*keys, F.struct("n", *[limit(c).alias(c) for c in MARGINS]).alias(level))

    of_lang = limits(merged("lang"), "by_lang").withColumnRenamed("lang", "of_lang")
    best = (limits(sketches, "own").join(of_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
            .join(limits(merged(), "overall"), F.lit(True)))
    chosen = F.when(F.col("own.n") >= LEAST_ROWS, F.col("own")).when(
        F.col("by_lang.n") >= LEAST_ROWS, F.col("by_lang")).otherwise(F.col("overall"))
    return stored(best.select("lang", "source", chosen.alias("limits")), "share-limits")


def _judged(rows: DataFrame, limits: DataFrame, name: str, verdict: str) -> DataFrame:
    """``rows`` with a boolean column ``verdict``: within the limits of its group, and no base rule broken."""
    m = lambda c: F.col(f"`{name}`.{c}")
    failed = (m("n_words") < 20) | (100 * m("n_repeat_words") > 30 * m("n_words"))
    group = limits.select(F.struct("lang", "source", "limits").alias(verdict))
    within = F.lit(True)
    for c in MARGINS:
        within &= m(c) <= F.col(f"`{verdict}`.limits.{c}")
    return (rows.join(group, rows["lang"].eqNullSafe(F.col(f"`{verdict}`.lang"))
                      & rows["source"].eqNullSafe(F.col(f"`{verdict}`.source")), "left")
            .withColumn(verdict, F.struct(failed.alias("base_failed"), (~failed & within).alias("kept"))))


def rate_documents(docs: DataFrame) -> DataFrame:
    """The measures and verdict of each document of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (under 20
    words, or over 30 % of the words in repeated runs), kept, and the shares. A null text has no
    words and fails. Null languages and sources are groups of their own. Repeated rows are each
    rated; other columns are ignored; an empty table gives an empty result.
    """
    rows = stored(measured(docs.select("doc_id", "text", "lang", "source"), "m").drop("text"), "text-measures")
    limits = group_limits(rows.select("lang", "source", "m.*"))
    return (_judged(rows, limits, "m", "v")
            .select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                    "v.base_failed", "v.kept", *[f"m.{c}" for c in MARGINS]))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns.

    The limits come from one pass over the texts and are joined to the rows of a second one, so
    no text is shuffled while the table of limits is small enough to broadcast.
    """
    measures = measured(docs.select("text", "lang", "source"), "m").select("lang", "source", "m.*")
    limits = group_limits(measures)
    name, verdict = unused_name(docs, "measures"), unused_name(docs, "verdict")
    return _judged(measured(docs, name), limits, name, verdict).where(F.col(f"`{verdict}`.kept")).select(
        *[docs_column(c) for c in docs.columns])


def docs_column(name: str):
    """A column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document of ``folder``."""
    return rate_documents(documents(spark, folder))
