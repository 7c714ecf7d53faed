"""The similarity join against comparing every pair of documents."""

from __future__ import annotations

import random

import pytest

from pawprint.llm import similarity_join
from pawprint.llm.components import connected_components
from pawprint.llm.similarity_join import similar_documents
from tests.helpers import rows_of, sorted_rows

SCHEMA = "doc_id long, text string, digest string"


def brute_force(rows, size, percent):
    """(doc_id, set size, component, links) by comparing all pairs."""
    sets = []
    for _, text, _ in rows:
        words = (text or "").encode().lower().split()
        k = min(size, len(words))
        sets.append({tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if k else set())
    parent, links = list(range(len(rows))), [0] * len(rows)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[root(i)] = root(j)
                links[i] += 1
                links[j] += 1
    least = {}
    for i, (doc_id, _, _) in enumerate(rows):
        least.setdefault(root(i), []).append(doc_id)
    return [(d, len(s), min((x for x in least[root(i)] if x is not None), default=None), links[i])
            for i, ((d, _, _), s) in enumerate(zip(rows, sets, strict=True))]


def family_rows(seed):
    """Texts made up for the test: families of edited copies, copies, short and empty texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    common = rng.choices(vocabulary, k=12)
    texts = [None, "", " \t\n", "one", "One", "one two", "ONE  two", "one two three", "é É", "É é"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([4, 12, 40, 90]))
        for _ in range(12):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 6])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words + common * rng.choice([0, 0, 1])))
    rng.shuffle(texts)
    return [(i, t, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 60)])
def test_components_equal_comparing_all_pairs(spark, size, percent):
    rows = family_rows(size)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert rows_of(similar_documents(df, size, percent)) == sorted_rows(brute_force(rows, size, percent))


@pytest.mark.parametrize("block_sets", [2, 3])
def test_links_across_blocks_of_a_large_family(spark, monkeypatch, block_sets):
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(similarity_join, "COLUMNS", 16)
    rows = family_rows(7)
    assert rows_of(similar_documents(spark.createDataFrame(rows, SCHEMA), 1, 60)) == sorted_rows(brute_force(rows, 1, 60))


def test_repeated_rows_and_ids_and_null_ids(spark):
    text = " ".join(f"t{i}" for i in range(30))
    rows = [(5, text, "a"), (5, text, "a"), (3, text, "b"), (None, text, "c"), (3, "quite another text", "d"),
            (None, "alone here", "e"), (9, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert rows_of(similar_documents(df, 3, 90)) == sorted_rows(brute_force(rows, 3, 90))


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, 7), (3, 9), (9, 3), (3, 9)]
    df = spark.createDataFrame(links, "a long, b long")
    assert rows_of(connected_components(df)) == sorted_rows(
        [(i, 100) for i in range(100, 141)] + [(3, 3), (9, 3)])
