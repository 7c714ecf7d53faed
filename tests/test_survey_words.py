"""Words picked from survey answers equal a plain search over users' word sets."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from pawprint.operators.survey import pick_words
from pawprint.plans import terms


def plain_picks(users, n_words):
    """Greedy search over (owner, set of words) of each user."""
    picked, best, out = set(), Fraction(0), []
    while len(out) < n_words:
        options = []
        for word in {w for _, words in users for w in words} - picked:
            found = [owner for owner, words in users if words & (picked | {word})]
            tp, fp = sum(found), len(found) - sum(found)
            fn = sum(owner for owner, _ in users) - tp
            options.append((-Fraction(2 * tp, 2 * tp + fp + fn) if tp else Fraction(0), word, tp, fp, fn))
        if not options or -min(options)[0] <= best:
            break
        f1, word, tp, fp, fn = min(options)
        best = -f1
        picked.add(word)
        out.append((len(out) + 1, word, tp, fp, fn, float(best)))
    return out


def test_picks_equal_a_plain_search(spark):
    rng = np.random.default_rng(5)
    users = [(bool(rng.integers(2)), {f"w{i}" for i in rng.integers(0, 12, 3)}) for _ in range(60)] + [(True, set())]
    rows = [(i, owner, [w, w]) for i, (owner, words) in enumerate(users) for w in words] + [(60, True, [])]
    comments = spark.createDataFrame(rows, "user_id long, owner boolean, tokens array<string>")
    assert [tuple(r) for r in pick_words(comments, 5).collect()] == plain_picks(users, 5)


def test_no_owner_gives_no_word(spark):
    comments = spark.createDataFrame([(1, False, ["a"])], "user_id long, owner boolean, tokens array<string>")
    assert pick_words(comments).collect() == [] and pick_words(comments.limit(0)).collect() == []


def test_words_of_surveyed_commenters(spark, data_dir):
    rows = terms.survey_owner_words(spark, f"{data_dir}/sf0.01").collect()
    assert rows and all(a.f1 < b.f1 and a.tp + a.fn == b.tp + b.fn for a, b in zip(rows, rows[1:], strict=False))
