"""Importance resampling against a plain recount; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from pawprint.llm.target_sampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", " \n", "one", "two words", "A_b\x00C É-é 日本 x1", "same " * 30, "same " * 30, "\n" * 50, "end\n", "long text, " * 20000]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain(docs, target, percent, least_words, longest, buckets):
    def found(text):
        words = WORD.findall(lower(text))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    of = [(i, *found(t)) for i, t in docs]
    s, t = (Counter(b for f in texts for b in f) for texts in ([f for *_, f in of], [found(x)[1] for x in target]))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for i, n_words, f in of:
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows.append((i, n_words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((-r[4], r[0]) for r in rows if r[1] >= least_words)
    ranks = {i: n for n, (_, i) in enumerate(able[:len(able) * percent // 100], 1)}
    return {(i, n, weight, score, ranks.get(i)) for i, _, n, weight, score in rows}


@pytest.mark.parametrize(("longest", "buckets", "percent"), [(1, 10_000, 10), (3, 50, 45)])
def test_equals_a_plain_recount(spark, longest, buckets, percent):
    rng = random.Random(7)
    words = ["dog", "cat", "Vet", "é", "12", "walk-ing", "the", "a", "purr"]
    texts = ODD + [" ".join(rng.choices(words, rng.choices(range(1, 9), k=9), k=rng.randrange(50))) for _ in range(200)]
    docs, target = [(3 * i, t) for i, t in enumerate(texts)], [None, *texts[40:50]]
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank int, Score string").repartition(5)
    got = resample(df, spark.createDataFrame([(t,) for t in target], "text string"), percent, 20, longest, buckets)
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(docs) and set(got) == plain(docs, target, percent, 20, longest, buckets)


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
    rows = [(1, "word " * 30)] * 6 + [(None, "word " * 30)] * 4
    got = resample(spark.createDataFrame(rows, none.schema), none, 50).collect()
    assert len(got) == 10 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4, 5]
