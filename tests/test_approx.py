"""Approximate jobs stay within their error bounds of the exact jobs."""

from __future__ import annotations

from pawprint.operators.approx import frequent_terms
from pawprint.plans import approx, audience, terms


def test_distinct_estimates_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r.creator_name: (r.n_commenters, r.n_owners) for r in audience.creator_owner_audience(spark, root).collect()}
    est_users = {r.creator_name: r.n_commenters_est for r in approx.approx_distinct_commenters(spark, root).collect()}
    est_owners = {r.creator_name: r.n_owners_est for r in approx.approx_creator_owner_audience(spark, root).collect()}
    assert est_users.keys() == exact.keys() == est_owners.keys()
    for k, (users, owners) in exact.items():
        assert abs(est_users[k] - users) <= 0.1 * users
        assert (est_owners[k] == 0) == (owners == 0)
        assert abs(est_owners[k] - owners) <= 0.1 * owners


def test_frequent_terms_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r.term: r.n for r in terms.owner_term_counts(spark, root).collect()}
    total = sum(exact.values())
    got = {r.term: r.n_est for r in approx.approx_top_owner_terms(spark, root, k=50).collect()}
    kth = sorted(exact.values(), reverse=True)[49]
    assert all(abs(exact[t] - n) <= 0.001 * total for t, n in got.items())
    assert all(t in got for t, n in exact.items() if n > kth + 0.002 * total)
    assert all(exact[t] >= kth - 0.002 * total for t in got)


def test_few_tracked_terms_still_find_the_frequent_ones(spark):
    words = ["a"] * 500 + ["b"] * 300 + [f"w{i}" for i in range(400)]
    df = spark.createDataFrame([(w,) for w in [*words, None]], "term string").repartition(4)
    got = {r.term: r.n_est for r in frequent_terms(df, k=2, tracked=40).collect()}
    bound = 3.5 / 64 * len(words)  # a sketch of 40 terms has a table of 64 places
    assert set(got) == {"a", "b"} and abs(got["a"] - 500) <= bound and abs(got["b"] - 300) <= bound
    assert frequent_terms(df.limit(0)).count() == 0
