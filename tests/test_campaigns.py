"""Channel plans and shared owners against plain searches over small made-up tables, and over the comment feed."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from pawprint.operators import campaigns as cp
from pawprint.plans import campaigns
from tests.helpers import rows_of, sorted_rows


def greedy(pairs, n_channels):
    owners, reached, found = {}, set(), []
    for o, c in pairs:
        owners.setdefault(c, set()).add(o)
    while len(found) < n_channels and owners:
        new, name = min((-len(o - reached), c) for c, o in owners.items())
        if not new:
            break
        reached |= owners[name]
        found.append((len(found) + 1, name, len(owners.pop(name)), -new, len(reached)))
    return found


@pytest.mark.parametrize(("seed", "leading"), [(1, 1000), (2, 1000), (3, 3), (4, 1)])
def test_plan_equals_plain_greedy_choice(spark, monkeypatch, seed, leading):
    monkeypatch.setattr(cp, "LEADING_CHANNELS", leading)  # small ones make other channels win
    rng = random.Random(seed)
    names = ["a", "B", "é", "zz", "狗", "b c", "a'", "🐶", "d", "e"]
    pairs = {(rng.randrange(25), c) for c in names for _ in range(rng.choice([1, 4, 4, 9, 15]))}
    df = spark.createDataFrame(sorted(pairs), "owner long, channel string")
    assert [tuple(r) for r in cp.plan_channels(df, 7).collect()] == greedy(pairs, 7)


def test_plan_of_no_owners(spark):
    none = spark.createDataFrame([], "owner long, channel string")
    assert cp.plan_channels(none).count() == 0 and cp.shared_owners(none).count() == 0


def test_plan_of_the_feed(spark, duck, data_dir):
    pairs = duck.sql(campaigns.OWNER_CHANNELS_SQL + "SELECT owner, channel FROM pairs").fetchall()
    got = [tuple(r) for r in campaigns.campaign_channel_plan(spark, f"{data_dir}/sf0.01").collect()]
    assert len(got) == 20 and got == greedy(pairs, 20)


@pytest.mark.parametrize("together", [64, 3])
def test_shared_owners_with_a_very_active_one(spark, monkeypatch, together):
    monkeypatch.setattr(cp, "CHANNELS_TOGETHER", together)
    rng = random.Random(8)
    pairs = {(0, f"c{i}") for i in range(150)} | {(o, f"c{rng.randrange(12)}") for o in range(1, 40) for _ in range(o % 6)}
    channels = {}
    for o, c in pairs:
        channels.setdefault(o, []).append(c)
    expected = Counter(p for cs in channels.values() for p in combinations(sorted(cs), 2))
    df = spark.createDataFrame(sorted(pairs), "owner long, channel string").repartition(3)
    got = {(r.creator_a, r.creator_b): r.n_shared_owners for r in cp.shared_owners(df).collect()}
    assert got == expected


def test_shared_owners_match_the_sql_statement(spark, duck, odd_duck, data_dir):
    for root, con in ((f"{data_dir}/sf0.01", duck), odd_duck):
        assert rows_of(campaigns.creator_owner_overlap(spark, root)) == sorted_rows(
            con.sql(campaigns.CREATOR_OWNER_OVERLAP_SQL).fetchall())
