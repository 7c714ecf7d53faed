"""The steps that prepare a corpus on odd documents: nulls, empty texts, repeated rows and clashing column names."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from pawprint.llm.quality_rules import group_limits, keep_good_documents
from pawprint.llm.secret_scan import redact_secrets
from pawprint.llm.similarity_join import keep_one_of_each
from pawprint.llm.source_mixing import repeat_documents

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key string, copy int, Size int, rank string"
WORDS = ["ran", "vos", "dekan", "lom", "ter", "mista", "kali", "no", "pur", "sela", "wim", "tora"]


def made_up(n: int) -> list[str]:
    rng = random.Random(9)
    return [" ".join(rng.choices(WORDS, k=40)) + f" {i}." for i in range(n)]


def documents(spark, texts):
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "web", "books"][i % 3], len(t or "")) for i, t in enumerate(texts)]
    rows += [(None, "a text without an id", None, None, 20), rows[0], rows[0], rows[-1]]
    return spark.createDataFrame([(*r, "k", 1, 2, "r") for r in rows], COLUMNS).repartition(3)


@pytest.mark.parametrize("stage", [keep_good_documents, keep_one_of_each, redact_secrets, repeat_documents])
def test_columns_stay_whatever_the_rows(spark, stage):
    docs = documents(spark, [*made_up(12), None, "", " \n", "x" * 50_000, None])
    got = stage(docs)
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in docs.schema]
    known = {r.doc_id for r in docs.collect()}
    assert {r.doc_id for r in got.collect()} <= known
    assert stage(docs.limit(0)).count() == 0


def test_one_of_each_group_stays(spark):
    texts = made_up(6)
    docs = documents(spark, [*texts, texts[2], f"{texts[4]} end", None, "", ""])
    got = sorted((r.doc_id is None, r.doc_id, r.text) for r in keep_one_of_each(docs).collect() if r.text)
    assert [g[1] for g in got] == [0, 1, 2, 3, 4, 5, None]


def test_secrets_leave_the_text(spark):
    secret = "password = Zq8LmX2pT77aQ"  # made up for the test
    docs = documents(spark, [f"before {secret} after", None, "nothing here"])
    got = {r.doc_id: r for r in redact_secrets(docs).collect()}
    assert got[0].text == "before [secret] after" and got[0].n_chars == len(got[0].text)
    assert got[1].text is None and got[2].text == "nothing here"


def test_the_stages_follow_each_other(spark, tmp_path):
    documents(spark, [*made_up(80), None, ""]).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = run(spark, str(tmp_path))
    assert len(STAGES) == 5 and {"doc_id", "sequence_id", "offset", "length"} <= set(pieces.columns)
    assert pieces.count() > 0


def test_keys_that_a_pattern_finds_in_part_leave_the_text_whole(spark):
    key = "Zq8LmX2pTb03f9d2c4e5a6b7c8Kd9WvRtB5yHn"  # made up for the test, with hexadecimal digits inside
    ordinary = [f"{t} {t.title()} {t.upper()}" for t in made_up(2000)]
    got = {r.doc_id: r.text for r in redact_secrets(documents(spark, [f"see {key} there", *ordinary])).collect()}
    assert got[0] == "see [secret] there" and got[1] == ordinary[0]


def test_limits_follow_the_habits_of_each_source(spark):
    def limits(shares):
        rows = [("en", source, n / 300 * most, 0.0) for source, most in shares.items() for n in range(300)]
        df = spark.createDataFrame(rows, "lang string, source string, capitals double, other double").select(
            "lang", "source", "capitals", *[F.col("other").alias(c) for c in ("symbols", "repeated_lines")])
        return {r.source: r.limits for r in group_limits(df).collect()}

    found = limits({"plain": 0.02, "titles": 0.2})
    assert 0.06 < found["plain"].capitals < 0.08 and 0.6 < found["titles"].capitals < 0.8
    assert found["plain"].symbols == found["titles"].symbols == 0.03
