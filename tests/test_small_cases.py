"""Hand-made tables for the quirks: case-sensitive labels, null keys, ties and ranking order."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from pawprint.functions import text
from pawprint.operators import audience as aud
from pawprint.operators import terms as tm
from pawprint.operators.labeling import label_comments

# Comments made up for the test: case, substring, apostrophe, punctuation-only and null-key cases.
COMMENTS = [
    (1, "A", "1", "my dog naps", 1.0, 1),
    (2, "A", "1", "Nice video", 0.0, 2),
    (3, "A", "2", "My Dog naps", 0.0, 0),
    (4, "B", "2", "my puppy naps, naps", 1.0, 3),
    (5, "B", "3", "great vacation", 0.0, 4),
    (6, "B", "2", "I didn't see my kitty", 1.0, 5),
    (7, "C", "4", "!!!", 0.0, 6),
    (9, None, None, "café video", 1.0, 7),
    (10, "C", "4", "a puppy video", 1.0, 8),
]


@pytest.fixture()
def scored(spark):
    df = spark.createDataFrame(
        COMMENTS, "comment_id long, creator_name string, userid string, comment string, prediction double, t int"
    )
    return label_comments(df.withColumn("posted_at", F.timestamp_seconds("t")))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_keyword_label_is_case_sensitive_substring(scored):
    assert as_dict(scored, "comment_id", "label") == {1: 1, 2: 0, 3: 0, 4: 1, 5: 1, 6: 1, 7: 0, 9: 0, 10: 0}


def test_label_variants(spark):
    # Made-up comments for the test.
    df = spark.createDataFrame([(1, "my dog."), (2, "dogs"), (3, "hotdog"), (4, "My Dog"), (5, "my puppy"),
                                (6, "Vacation"), (7, "CAT")], "comment_id long, comment string")
    whole = as_dict(label_comments(df, whole_word=True), "comment_id", "label")
    assert whole == {1: 1, 2: 0, 3: 0, 4: 0, 5: 1, 6: 0, 7: 0}
    nocase = as_dict(label_comments(df, ignore_case=True), "comment_id", "label")
    assert nocase == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1}


def test_tokens_and_terms(spark):
    df = spark.createDataFrame([("I didn't see my Café, ok?",), ("",), ("!!!",)], "comment string")
    toks = [r.t for r in df.select(text.tokens("comment").alias("t")).collect()]
    assert toks == [["i", "didn", "t", "see", "my", "caf", "ok"], [], []]
    words = text.stop_words()
    terms = [r.t for r in df.select(text.remove_stop_words(text.tokens("comment"), words).alias("t")).collect()]
    assert terms == [["didn", "caf", "ok"], [], []]


def test_stop_words_equal_spark_defaults(spark):
    assert list(text.ENGLISH_STOP_WORDS) == list(StopWordsRemover.loadDefaultStopWords("english"))
    assert len(text.stop_words()) == 181 + 24  # the custom words are not in the default list


def test_owner_counts(scored):
    # Keyword owners: users 1, 2 and 3 ("vacation" matches "cat"); null is one of five users.
    assert aud.owner_share(scored).first().asDict() == {"n_users": 5, "n_owners": 3, "fraction": 0.6}
    assert aud.owner_users_first(scored, ("posted_at", "comment_id")).first()[0] == 2


def test_predicted_owner_counts(scored):
    pred = scored.withColumn("p", (F.col("prediction") == 1.0).cast("int"))
    assert aud.owner_share(pred, flag_col="p").first().asDict() == {"n_users": 5, "n_owners": 4, "fraction": 0.8}
    assert aud.owner_users_first(pred, ("comment_id",), flag_col="p").first()[0] == 2


def test_term_counts_both_scopes(scored):
    owners = tm.with_terms(scored.where(F.col("label") == 1))
    assert as_dict(tm.term_counts(owners), "term", "n") == {"naps": 3, "puppy": 1, "didn": 1, "vacation": 1,
                                                             "great": 1}
    allt = tm.with_terms(scored)
    union = as_dict(tm.term_counts(allt, weight=F.lit(1) + F.col("label")), "term", "n")
    assert union["naps"] == 7 and union["video"] == 3 and union["nice"] == 1


def test_creator_audience_counts_owner_elsewhere(scored):
    got = {r.creator_name: (r.n_commenters, r.n_owners) for r in aud.key_owner_audience(scored).collect()}
    assert got == {"A": (2, 2), "B": (2, 2), "C": (1, 0), None: (1, 0)}


def test_top_creators_order_nulls_last(spark):
    df = spark.createDataFrame([(None, 3), ("b", 3), ("a", 3), ("c", 5)], "creator_name string, n long")
    ranked = aud.rank_top(df, [F.col("n").desc(), F.col("creator_name").asc_nulls_last()], 3).collect()
    assert [(r["rank"], r.creator_name) for r in ranked] == [(1, "c"), (2, "a"), (3, "b")]


TIE_ROWS = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.6), (0, 0.5), (1, 0.3), (0, 0.2), (0, 0.1)]


@pytest.fixture()
def tie_scores(spark):
    return spark.createDataFrame([("m", l, s, float(s > 0.5)) for l, s in TIE_ROWS],
                                 "model_name string, label int, score double, prediction double")


def test_video_owner_growth_days_and_owner_elsewhere(spark):
    # Made-up comments: user 1 is an owner through a comment on another video; a null user is
    # one user; days are UTC calendar days, so one second before and at midnight differ.
    day = 86_400
    rows = [
        ("v1", "1", "nice", 3600),
        ("v1", "2", "fun", day - 1),
        ("v1", None, "my cat", day),
        ("v1", "1", "again", 3 * day),
        ("v1", "3", "ok", 5 * day + 7),
        ("v2", "1", "my dog", 100),
    ]
    df = label_comments(
        spark.createDataFrame(rows, "video_id string, userid string, comment string, t long")
        .withColumn("posted_at", F.timestamp_seconds("t"))
    )
    got = sorted(tuple(r) for r in aud.key_owner_growth(df, ("video_id",)).collect())
    assert got == [
        ("v1", 0, 2, 1, 2, 1),
        ("v1", 1, 1, 1, 3, 2),
        ("v1", 5, 1, 0, 4, 2),
        ("v2", 0, 1, 1, 1, 1),
    ]
    audience = {r.video_id: (r.n_commenters, r.n_owners) for r in aud.key_owner_audience(df, ("video_id",)).collect()}
    assert audience == {"v1": (4, 2), "v2": (1, 1)}


def test_owner_retention_months_and_owner_elsewhere(spark):
    # Made-up comments: user 1 returns to c1 in a later UTC month and is an owner through c2;
    # user 2 posts twice within one month; the null user is one user and returns; user 3 has
    # no posting time on its second row, which never makes a return.
    day = 86_400
    rows = [
        ("c1", "1", "nice", 0),
        ("c1", "1", "again", 40 * day),
        ("c1", "2", "my cat", 2 * day),
        ("c1", "2", "fun", 20 * day),
        ("c1", None, "ok", 31 * day - 1),
        ("c1", None, "ok", 31 * day),
        ("c1", "3", "hi", 5 * day),
        ("c1", "3", "hi", None),
        ("c2", "1", "my dog", 100),
        (None, "4", "my pup", 100),
    ]
    df = label_comments(
        spark.createDataFrame(rows, "creator_name string, userid string, comment string, t long")
        .withColumn("posted_at", F.timestamp_seconds("t"))
    )
    got = sorted((tuple(r) for r in aud.key_owner_retention(df).collect()), key=lambda r: (r[0] is None, r[0]))
    assert got == [
        ("c1", 4, 2, 0.5, 2, 1, 0.5),
        ("c2", 1, 0, 0.0, 1, 0, 0.0),
        (None, 1, 0, 0.0, 1, 0, 0.0),
    ]
    no_owners = aud.key_owner_retention(df.where("userid = '3'")).collect()[0]
    assert (no_owners.n_owners, no_owners.owner_retention) == (0, None)


def test_monthly_churn_last_month_and_untimed_owner(spark):
    # Made-up comments: user 1 is active in January and March (leaves in March); user 2 only in
    # January and is an owner through a comment without a posting time; the null user is one
    # user, active in February; user 3 is an owner active in January and February.
    day = 86_400
    rows = [
        ("1", "nice", 0),
        ("1", "again", 65 * day),
        ("2", "fun", 10 * day),
        ("2", "my dog", None),
        (None, "ok", 40 * day),
        ("3", "my cat", 3 * day),
        ("3", "hi", 31 * day),
    ]
    df = label_comments(
        spark.createDataFrame(rows, "userid string, comment string, t long")
        .withColumn("posted_at", F.timestamp_seconds("t"))
    )
    got = sorted((r.month.isoformat(), *tuple(r)[1:]) for r in aud.monthly_churn(df).collect())
    assert got == [
        ("1970-01-01", 3, 1, 0.333, 2, 1, 0.5),
        ("1970-02-01", 2, 2, 1.0, 1, 1, 1.0),
        ("1970-03-01", 1, 1, 1.0, 0, 0, None),
    ]


def test_monthly_reactivation_needs_a_silent_month(spark):
    # Made-up comments: user 1 is active in January, February and April (back in April); the
    # null user is one user, active in January and March (back in March) and an owner through a
    # comment without a posting time; user 2 starts in February as an owner.
    day = 86_400
    rows = [
        ("1", "nice", 0),
        ("1", "again", 32 * day),
        ("1", "later", 95 * day),
        (None, "ok", 31 * day - 1),
        (None, "ok", 60 * day),
        (None, "my kitty", None),
        ("2", "my dog", 45 * day),
    ]
    df = label_comments(
        spark.createDataFrame(rows, "userid string, comment string, t long")
        .withColumn("posted_at", F.timestamp_seconds("t"))
    )
    got = sorted((r.month.isoformat(), *tuple(r)[1:]) for r in aud.monthly_reactivation(df).collect())
    assert got == [
        ("1970-01-01", 2, 2, 0, 1, 1, 0),
        ("1970-02-01", 2, 1, 0, 1, 1, 0),
        ("1970-03-01", 1, 0, 1, 1, 0, 1),
        ("1970-04-01", 1, 0, 1, 0, 0, 0),
    ]


def test_first_touch_orders_by_time_then_id_nulls_last(spark):
    # Made-up comments: user 1 starts on c2 (earlier time) and is an owner through c1; user 2's
    # two first rows tie on time, so the lower comment id (c1) wins; user 3's row without a time
    # sorts after its timed row on c3; the null user is one user and starts on a null creator.
    rows = [
        (10, "c1", "1", "my dog", 50),
        (11, "c2", "1", "hi", 40),
        (21, "c2", "2", "fun", 5),
        (20, "c1", "2", "ok", 5),
        (30, "c1", "3", "my cat", None),
        (31, "c3", "3", "hey", 70),
        (40, None, None, "nice", 1),
        (41, "c1", None, "nice", 2),
    ]
    df = label_comments(
        spark.createDataFrame(rows, "comment_id long, creator_name string, userid string, comment string, t long")
        .withColumn("posted_at", F.timestamp_seconds("t"))
    )
    got = sorted((tuple(r) for r in aud.key_first_touch(df).collect()), key=lambda r: (r[0] is None, r[0]))
    assert got == [
        ("c1", 1, 0, 0.0),
        ("c2", 1, 1, 1.0),
        ("c3", 1, 1, 1.0),
        (None, 1, 0, 0.0),
    ]


def test_first_owner_row_ignores_missing_times(spark):
    # Made-up comments: user 1's row without a time is an owner row but not its first; user 2's
    # rows tie on time and the lower comment id (an owner row) comes first.
    rows = [(1, "1", "my cat", None), (2, "1", "hi", 9), (3, "2", "my dog", 5), (4, "2", "ok", 5)]
    df = label_comments(
        spark.createDataFrame(rows, "comment_id long, userid string, comment string, t long")
        .withColumn("posted_at", F.timestamp_seconds("t"))
    )
    assert aud.owner_users_first(df).collect()[0].n_owners_first == 1


def test_corrected_owner_share(spark):
    from pawprint.operators.survey import corrected_owner_share

    # Made-up commenters and survey answers: users 1-2 flagged, 3-5 not; 1, 3 and 4 say they own
    # a pet, 2 and 5 do not, so precision is 1/2 and recall 1/3.
    lab = spark.createDataFrame([("1", 1), ("2", 1), ("3", 0), ("4", 0), ("5", 0), (None, 0)],
                                "userid string, label int")
    answers = spark.createDataFrame([(1, True), (2, False), (3, True), (4, True), (5, False)],
                                    "user_id long, owner boolean")
    r = corrected_owner_share(lab, answers).collect()[0]
    assert (r.n_users, r.n_owners, r.tp, r.fp, r.fn, r.tn) == (6, 2, 1, 1, 2, 1)
    assert r.keyword_share == 0.333 and r.corrected_share == 0.5
    # Recall 1/3 with precision 1 would give 2 * 3 / 6 = 1.0; more flagged users cap the share at 1.
    lab2 = spark.createDataFrame([("1", 1), ("3", 0), ("4", 0), ("6", 1)], "userid string, label int")
    r2 = corrected_owner_share(lab2, answers.where("user_id != 2")).collect()[0]
    assert r2.corrected_share == 1.0
    # No surveyed owner is flagged: recall 0, so no estimate.
    r3 = corrected_owner_share(lab.where("userid != '1'"), answers).collect()[0]
    assert r3.recall == 0.0 and r3.corrected_share is None
