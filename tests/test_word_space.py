"""Related words of a made-up corpus in which some words are used alike."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from pawprint.operators import word_space as ws

ALIKE = {"dog": ["dog", "hound", "pooch"], "cat": ["cat", "kitty", "mog"], "food": ["kibble", "treats"], "act": ["naps", "sleeps"]}


def made_up(spark):
    rng = random.Random(12)
    rows = []
    for i in range(3000):
        pet = rng.choice(["dog", "cat"])
        around = ["leash", "barks", "fetch", "park"] if pet == "dog" else ["purrs", "litter", "sofa", "mouse"]
        rows.append((rng.sample(around, 2) + [rng.choice(ALIKE[pet])] + rng.sample(around, 2) + [rng.choice(["so", "the", "my"])],))
    return spark.createDataFrame([*rows, ([],), (["alone"],), (["rare", "dog"],)], "tokens array<string>").repartition(4)


def test_words_used_alike_are_nearest(spark, monkeypatch):
    vectors = ws.word_vectors(made_up(spark), dims=8)
    near = {}
    for r in ws.related_words(vectors, 2).orderBy("word", "rank").collect():
        near.setdefault(r.word, []).append(r.related)
    for pet in ("dog", "cat"):
        for word in ALIKE[pet]:
            assert set(near[word]) == set(ALIKE[pet]) - {word}
    assert "alone" not in near and "rare" not in near
    monkeypatch.setattr(ws, "BLOCK_WORDS", 4)  # several blocks
    again = {}
    for r in ws.related_words(vectors, 2).orderBy("word", "rank").collect():
        again.setdefault(r.word, []).append(r.related)
    assert again == near


def test_vectors_factorise_the_pair_table(spark):
    comments = made_up(spark)
    weights = {(r.word, r.context): r.weight for r in ws.word_pairs(comments).collect()}
    vectors = {r.word: np.array(r.vector) for r in ws.word_vectors(comments, dims=30).collect()}
    words = sorted({w for w, _ in weights})
    assert sorted(vectors) == words
    table = np.array([[weights.get((a, b), 0.0) for b in words] for a in words])
    assert np.allclose(table, table.T)
    sizes = np.sort(np.abs(np.linalg.eigvalsh(table)))[::-1]
    got = np.sort((np.array([vectors[w] for w in words]) ** 2).sum(0))[::-1]
    assert np.allclose(got[:len(words)], sizes[:len(got)], atol=1e-6)


def test_pairs_are_counted_in_chunks_and_read_the_comments_once(spark, monkeypatch):
    comments = spark.createDataFrame(
        [(["a", "b", "a", "a"],), (["c"],), ([],), (None,), (["b", "c", "b"],)] * 30, "tokens array<string>").repartition(2)
    expected = Counter()
    for (tokens,) in comments.collect():
        for i, word in enumerate(tokens or []):
            expected[word, None] += 1
            for other in tokens[i + 1:i + 3]:
                expected[min(word, other), max(word, other)] += 1
    for chunk in (ws.CHUNK_TOKENS, 1):
        monkeypatch.setattr(ws, "CHUNK_TOKENS", chunk)
        got = Counter()
        for r in ws.near_words(comments, 2).collect():
            got[(r.word, None) if r.context is None else tuple(sorted((r.word, r.context)))] += r.n
        assert got == expected


def test_no_comments(spark):
    none = spark.createDataFrame([], "tokens array<string>")
    assert ws.related_words(ws.word_vectors(none, dims=4)).count() == 0
