"""Audience jobs: how many commenters are owners, who they are and which channels they follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.operators import audience as aud
from pawprint.operators.labeling import class_filter
from pawprint.operators.sql_views import CREATOR_UNION_COUNTS_SPARK_SQL, query_view
from pawprint.operators.feed import preview
from pawprint.plans.common import LABELED_COMMENTS_SQL, labeled
from pawprint.sources.sinks import publish_table
from pawprint.sources.tables import read_table
from pawprint.functions.values import rounded_ratio, utc_month
from pawprint.workspace import job_folder


def keyword_labels(spark: SparkSession, root: str) -> DataFrame:
    """comment_id, creator_name, userid and the keyword label of every current comment with text."""
    return labeled(spark, root, ("creator_name", "userid")).select("comment_id", "creator_name", "userid", "label")


def write_keyword_labels(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the labeled comments table and returns it as written."""
    base = job_folder(spark, "keyword_labels", out_dir)
    return spark.read.parquet(publish_table(keyword_labels(spark, root), base))


def keyword_labels_whole_word(spark: SparkSession, root: str) -> DataFrame:
    """Keyword label where each phrase must stand as whole words (case-sensitive)."""
    return labeled(spark, root, (), whole_word=True).select("comment_id", "label")


def keyword_labels_ignore_case(spark: SparkSession, root: str) -> DataFrame:
    """Keyword label with letter case ignored on both sides."""
    return labeled(spark, root, (), ignore_case=True).select("comment_id", "label")


def positive_comments(spark: SparkSession, root: str, value: int = 1) -> DataFrame:
    """Comments of one keyword class (default the owner class) with their raw columns."""
    cols = ["comment_id", "creator_name", "userid", "comment"]
    return class_filter(labeled(spark, root, ("creator_name", "userid", "comment")), "label", value, cols)


def comment_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` current comments with text in comment_id order."""
    df = labeled(spark, root, ("creator_name", "userid", "comment")).select("comment_id", "creator_name", "userid", "comment")
    return preview(df, ["comment_id"], n)


def distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw commenter ids among current comments with text (null is one user)."""
    return aud.distinct_users(labeled(spark, root, ("userid",)))


def owner_users(spark: SparkSession, root: str) -> DataFrame:
    """Commenters with at least one owner comment."""
    return aud.owner_users(labeled(spark, root, ("userid",)))


def owner_users_first(spark: SparkSession, root: str) -> DataFrame:
    """Commenters whose first comment (by posting time, then id) is an owner comment."""
    return aud.owner_users_first(labeled(spark, root, ("userid", "posted_at")))


def owner_share(spark: SparkSession, root: str) -> DataFrame:
    """Commenters, owners and the owner share rounded to 3 places."""
    return aud.owner_share(labeled(spark, root, ("userid",)))


def owner_segment(spark: SparkSession, root: str) -> DataFrame:
    """The segment itself: every owner with owner-comment and comment counts and first owner time."""
    return aud.owner_segment(labeled(spark, root, ("userid", "posted_at")))


def write_owner_segment(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the segment table and returns it as written."""
    base = job_folder(spark, "owner_segment", out_dir)
    return spark.read.parquet(publish_table(owner_segment(spark, root), base))


def creator_comment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Owner comments per raw creator_name."""
    return aud.key_counts(labeled(spark, root, ("creator_name",)), scope="owners")


def creator_comment_counts_union(spark: SparkSession, root: str) -> DataFrame:
    """Comments per creator plus owner comments again, as SQL over the labeled-comments view."""
    return query_view(labeled(spark, root, ("creator_name",)), "labeled_comments", CREATOR_UNION_COUNTS_SPARK_SQL)


def top_creators_by_union_counts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """First ``k`` creators by union counts (all comments plus owner comments again)."""
    counts = creator_comment_counts_union(spark, root)
    order = [F.col("n").desc(), F.col("creator_name").asc_nulls_last()]
    return aud.rank_top(counts, order, k).select("rank", "creator_name", "n")


def creator_owner_audience(spark: SparkSession, root: str) -> DataFrame:
    """Per raw creator_name: distinct commenters and how many of them are owners anywhere."""
    return aud.key_owner_audience(labeled(spark, root, ("creator_name", "userid")))


def write_creator_owner_audience(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the creator audience table and returns it as written."""
    base = job_folder(spark, "creator_owner_audience", out_dir)
    return spark.read.parquet(publish_table(creator_owner_audience(spark, root), base))


def top_owner_creators(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """First ``k`` creators by distinct owners among their commenters."""
    order = [F.col("n_owners").desc(), F.col("creator_name").asc_nulls_last()]
    ranked = aud.rank_top(creator_owner_audience(spark, root), order, k)
    return ranked.select("rank", "creator_name", "n_owners", "n_commenters")


def video_owner_audience(spark: SparkSession, root: str) -> DataFrame:
    """Per video: distinct commenters, owners among them and owner comments."""
    df = labeled(spark, root, ("video_id", "userid"))
    return aud.key_owner_audience(df, ("video_id",), with_owner_rows=True)


def video_owner_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per video and UTC day since its first comment: commenters and owners joining, and to date.

    Shows how quickly owners gather on a video, to time campaigns around the videos they favour.
    """
    df = labeled(spark, root, ("video_id", "userid", "posted_at"))
    return aud.key_owner_growth(df, ("video_id",))


def monthly_owner_share(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month of posting: commenters, those with an owner comment that month, and the share."""
    df = labeled(spark, root, ("userid", "posted_at")).withColumn("month", utc_month("posted_at"))
    per_user_month = df.groupBy("month", "userid").agg(F.max("label").alias("_o"))
    out = per_user_month.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        F.sum("_o").cast("bigint").alias("n_owners"),
    )
    return out.select("month", "n_users", "n_owners", rounded_ratio(F.col("n_owners"), F.col("n_users")).alias("fraction"))


def category_owner_audience(spark: SparkSession, root: str) -> DataFrame:
    """Distinct commenters and owners per channel category of known channels.

    Owner status comes from all comments; pairs are then kept for profiled creators only.
    """
    pairs = aud.owner_pairs(labeled(spark, root, ("creator_name", "userid")), ["creator_name"])
    profiles = read_table(spark, root, "creator_profiles").select("creator_name", "category")
    per_cat_user = pairs.join(profiles, "creator_name").groupBy("category", "userid").agg(
        F.max("is_owner").alias("is_owner")
    )
    return per_cat_user.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_commenters"),
        F.sum("is_owner").cast("bigint").alias("n_owners"),
    )


def creator_audience_profile(spark: SparkSession, root: str) -> DataFrame:
    """Creator audience of known channels with their profile and owner share."""
    profiles = read_table(spark, root, "creator_profiles").select(
        "creator_name", "channel_id", "category", "country", "subscribers"
    )
    return creator_owner_audience(spark, root).join(profiles, "creator_name").select(
        "creator_name", "channel_id", "category", "country", "subscribers", "n_commenters", "n_owners",
        rounded_ratio(F.col("n_owners"), F.col("n_commenters")).alias("owner_share"),
    )


def _scored_by_model(spark: SparkSession, root: str, model_name: str) -> DataFrame:
    scores = (
        read_table(spark, root, "model_scores")
        .where(F.col("model_name") == model_name)
        .groupBy("comment_id")
        .agg(F.max("prediction").alias("prediction"))
    )
    return labeled(spark, root, ("creator_name", "userid")).join(scores, "comment_id", "left").withColumn(
        "predicted", (F.col("prediction") == 1.0).cast("int")
    )


def predicted_owner_share(spark: SparkSession, root: str, model_name: str = "logistic_regression") -> DataFrame:
    """Share of scored commenters that an exported model predicts to be owners."""
    scored = _scored_by_model(spark, root, model_name).where(F.col("prediction").isNotNull())
    return aud.owner_share(scored, flag_col="predicted")


def predicted_creator_owner_audience(spark: SparkSession, root: str,
                                     model_name: str = "logistic_regression") -> DataFrame:
    """Per creator: distinct commenters and those an exported model predicts to be owners."""
    scored = _scored_by_model(spark, root, model_name).withColumn("predicted", F.coalesce("predicted", F.lit(0)))
    return aud.key_owner_audience(scored, ("creator_name",), flag_col="predicted")


DISTINCT_USERS_SQL = LABELED_COMMENTS_SQL + "SELECT count(DISTINCT userid) + max(CASE WHEN userid IS NULL THEN 1 ELSE 0 END) AS n_users FROM lab"

OWNER_USERS_SQL = LABELED_COMMENTS_SQL + """
SELECT count(*) AS n_owners FROM (SELECT userid FROM lab GROUP BY userid HAVING max(label) = 1)"""

OWNER_USERS_FIRST_SQL = LABELED_COMMENTS_SQL + """
SELECT count(*) FILTER (WHERE label = 1) AS n_owners_first FROM (
  SELECT userid, label, row_number() OVER (PARTITION BY userid ORDER BY posted_at, comment_id) AS rn FROM lab)
WHERE rn = 1"""

OWNER_SHARE_SQL = LABELED_COMMENTS_SQL + """
SELECT n_users, n_owners, round(n_owners::DOUBLE / nullif(n_users, 0), 3) AS fraction FROM (
  SELECT count(*) AS n_users, count(*) FILTER (WHERE o = 1) AS n_owners
  FROM (SELECT userid, max(label) AS o FROM lab GROUP BY userid))"""

OWNER_SEGMENT_SQL = LABELED_COMMENTS_SQL + """
SELECT userid, count(*) FILTER (WHERE label = 1) AS n_owner_comments, count(*) AS n_comments,
       min(posted_at) FILTER (WHERE label = 1) AS first_owner_at
FROM lab GROUP BY userid HAVING count(*) FILTER (WHERE label = 1) > 0"""

KEYWORD_LABEL_SQL = LABELED_COMMENTS_SQL + "SELECT comment_id, creator_name, userid, label FROM lab"

KEYWORD_LABEL_WHOLE_WORD_SQL = LABELED_COMMENTS_SQL + r"""
SELECT comment_id, CASE WHEN regexp_matches(comment,
  '(^|[^A-Za-z0-9_])(dog|I have a dog|cat|I have a cat|my puppy|my pup|my kitty)($|[^A-Za-z0-9_])')
  THEN 1 ELSE 0 END::INTEGER AS label FROM txt"""

KEYWORD_LABEL_IGNORE_CASE_SQL = LABELED_COMMENTS_SQL + """
SELECT comment_id, CASE WHEN contains(lower(comment), 'dog') OR contains(lower(comment), 'cat')
  OR contains(lower(comment), 'my pup') OR contains(lower(comment), 'my kitty')
  OR contains(lower(comment), 'i have a dog') OR contains(lower(comment), 'i have a cat')
  OR contains(lower(comment), 'my puppy') THEN 1 ELSE 0 END::INTEGER AS label FROM txt"""

POSITIVE_COMMENTS_SQL = LABELED_COMMENTS_SQL + "SELECT comment_id, creator_name, userid, comment FROM lab WHERE label = 1"

COMMENT_PREVIEW_SQL = LABELED_COMMENTS_SQL + """
SELECT comment_id, creator_name, userid, comment FROM lab ORDER BY comment_id LIMIT 20"""

CREATOR_COMMENT_COUNTS_SQL = LABELED_COMMENTS_SQL + """
SELECT creator_name, count(*) AS n_comments FROM lab WHERE label = 1 GROUP BY creator_name"""

CREATOR_COMMENT_COUNTS_UNION_SQL = LABELED_COMMENTS_SQL + """
SELECT creator_name, sum(1 + label)::BIGINT AS n FROM lab GROUP BY creator_name"""

TOP_CREATORS_BY_UNION_COUNTS_SQL = LABELED_COMMENTS_SQL + """
SELECT row_number() OVER (ORDER BY n DESC, creator_name ASC NULLS LAST)::INTEGER AS rank, creator_name, n FROM (
  SELECT creator_name, sum(1 + label)::BIGINT AS n FROM lab GROUP BY creator_name)
ORDER BY rank LIMIT 20"""

# Owners per user over all comments, then distinct commenters and owners per key.
_OWNERS_SQL = ", owners AS (SELECT userid, max(label) AS o FROM lab GROUP BY userid)\n"

CREATOR_OWNER_AUDIENCE_SQL = LABELED_COMMENTS_SQL + _OWNERS_SQL + """
SELECT p.creator_name, count(*) AS n_commenters, count(*) FILTER (WHERE o.o = 1) AS n_owners
FROM (SELECT DISTINCT creator_name, userid FROM lab) p
JOIN owners o ON p.userid IS NOT DISTINCT FROM o.userid GROUP BY p.creator_name"""

TOP_OWNER_CREATORS_SQL = "SELECT * FROM (SELECT row_number() OVER (ORDER BY n_owners DESC, creator_name ASC NULLS LAST)::INTEGER AS rank, creator_name, n_owners, n_commenters FROM (" + CREATOR_OWNER_AUDIENCE_SQL + ")) WHERE rank <= 20"

VIDEO_OWNER_AUDIENCE_SQL = LABELED_COMMENTS_SQL + _OWNERS_SQL + """
SELECT p.video_id, count(*) AS n_commenters, count(*) FILTER (WHERE o.o = 1) AS n_owners,
       sum(p.k)::BIGINT AS n_owner_comments
FROM (SELECT video_id, userid, sum(label) AS k FROM lab GROUP BY video_id, userid) p
JOIN owners o ON p.userid IS NOT DISTINCT FROM o.userid GROUP BY p.video_id"""

VIDEO_OWNER_GROWTH_SQL = LABELED_COMMENTS_SQL + _OWNERS_SQL + """,
pairs AS (SELECT video_id, userid, (min(posted_at) AT TIME ZONE 'UTC')::DATE AS joined_on FROM lab GROUP BY ALL),
per_day AS (
  SELECT p.video_id, p.joined_on, count(*) AS n_new_commenters, count(*) FILTER (WHERE o.o = 1) AS n_new_owners
  FROM pairs p JOIN owners o ON p.userid IS NOT DISTINCT FROM o.userid GROUP BY 1, 2)
SELECT video_id, (joined_on - min(joined_on) OVER (PARTITION BY video_id))::INTEGER AS day,
       n_new_commenters, n_new_owners,
       sum(n_new_commenters) OVER w::BIGINT AS n_commenters_to_date,
       sum(n_new_owners) OVER w::BIGINT AS n_owners_to_date
FROM per_day WINDOW w AS (PARTITION BY video_id ORDER BY joined_on ROWS UNBOUNDED PRECEDING)"""

MONTHLY_OWNER_SHARE_SQL = LABELED_COMMENTS_SQL + """
SELECT month, count(*) AS n_users, sum(o)::BIGINT AS n_owners, round(sum(o)::DOUBLE / count(*), 3) AS fraction
FROM (SELECT date_trunc('month', (posted_at AT TIME ZONE 'UTC'))::DATE AS month, userid, max(label) AS o
      FROM lab GROUP BY ALL) GROUP BY month"""

CATEGORY_OWNER_AUDIENCE_SQL = LABELED_COMMENTS_SQL + _OWNERS_SQL + """
SELECT category, count(*) AS n_commenters, count(*) FILTER (WHERE o = 1) AS n_owners FROM (
  SELECT DISTINCT p.category, l.userid, o.o
  FROM lab l JOIN creator_profiles p ON l.creator_name = p.creator_name
  JOIN owners o ON l.userid IS NOT DISTINCT FROM o.userid)
GROUP BY category"""

CREATOR_AUDIENCE_PROFILE_SQL = """
SELECT a.creator_name, p.channel_id, p.category, p.country, p.subscribers, a.n_commenters, a.n_owners,
       round(a.n_owners::DOUBLE / a.n_commenters, 3) AS owner_share
FROM (""" + CREATOR_OWNER_AUDIENCE_SQL + """) a JOIN creator_profiles p ON a.creator_name = p.creator_name"""

_SCORED_SQL = """, sc AS (SELECT DISTINCT comment_id, prediction FROM model_scores WHERE model_name = 'logistic_regression')
"""

PREDICTED_OWNER_SHARE_SQL = LABELED_COMMENTS_SQL + _SCORED_SQL + """
SELECT n_users, n_owners, round(n_owners::DOUBLE / nullif(n_users, 0), 3) AS fraction FROM (
  SELECT count(*) AS n_users, count(*) FILTER (WHERE o) AS n_owners FROM (
    SELECT l.userid, bool_or(s.prediction = 1.0) AS o FROM lab l JOIN sc s USING (comment_id) GROUP BY l.userid))"""

PREDICTED_CREATOR_OWNER_AUDIENCE_SQL = LABELED_COMMENTS_SQL + _SCORED_SQL + """
, pl AS (SELECT l.creator_name, l.userid, coalesce(s.prediction = 1.0, false) AS p FROM lab l LEFT JOIN sc s USING (comment_id))
, po AS (SELECT userid, bool_or(p) AS o FROM pl GROUP BY userid)
SELECT x.creator_name, count(*) AS n_commenters, count(*) FILTER (WHERE po.o) AS n_owners
FROM (SELECT DISTINCT creator_name, userid FROM pl) x JOIN po ON x.userid IS NOT DISTINCT FROM po.userid
GROUP BY x.creator_name"""


def owner_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per channel market: distinct commenters on known channels of that country, owners among
    them (owner status from all comments) and the share, to compare markets."""
    pairs = aud.owner_pairs(labeled(spark, root, ("creator_name", "userid")), ["creator_name"])
    profiles = read_table(spark, root, "creator_profiles").select("creator_name", "country")
    per_user = pairs.join(profiles, "creator_name").groupBy("country", "userid").agg(F.max("is_owner").alias("o"))
    out = per_user.groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_commenters"), F.sum("o").cast("bigint").alias("n_owners")
    )
    return out.select("country", "n_commenters", "n_owners",
                      rounded_ratio(F.col("n_owners"), F.col("n_commenters")).alias("owner_share"))


def creator_monthly_owner_audience(spark: SparkSession, root: str) -> DataFrame:
    """Per creator and UTC month of posting: distinct commenters and owners among them (owner
    status from all comments), to see which channels gain owner viewers."""
    df = labeled(spark, root, ("creator_name", "userid", "posted_at")).withColumn("month", utc_month("posted_at"))
    return aud.key_owner_audience(df, ("creator_name", "month")).select(
        "creator_name", "month", "n_commenters", "n_owners")


OWNER_SHARE_BY_COUNTRY_SQL = LABELED_COMMENTS_SQL + _OWNERS_SQL + """
SELECT country, count(*) AS n_commenters, count(*) FILTER (WHERE o = 1) AS n_owners,
       round(count(*) FILTER (WHERE o = 1) / count(*)::DOUBLE, 3) AS owner_share FROM (
  SELECT DISTINCT p.country, l.userid, o.o
  FROM lab l JOIN creator_profiles p ON l.creator_name = p.creator_name
  JOIN owners o ON l.userid IS NOT DISTINCT FROM o.userid)
GROUP BY country"""

CREATOR_MONTHLY_OWNER_AUDIENCE_SQL = LABELED_COMMENTS_SQL + _OWNERS_SQL + """
SELECT p.creator_name, p.month, count(*) AS n_commenters, count(*) FILTER (WHERE o.o = 1) AS n_owners
FROM (SELECT DISTINCT creator_name, date_trunc('month', (posted_at AT TIME ZONE 'UTC'))::DATE AS month, userid FROM lab) p
JOIN owners o ON p.userid IS NOT DISTINCT FROM o.userid GROUP BY p.creator_name, p.month"""


def creator_owner_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per creator: commenters and owners (owners anywhere), how many of each comment on the
    channel again in a later UTC month, and the shares, to find channels that keep their owner
    audience rather than drawing it once."""
    df = labeled(spark, root, ("creator_name", "userid", "posted_at"))
    return aud.key_owner_retention(df, ("creator_name",))


CREATOR_OWNER_RETENTION_SQL = LABELED_COMMENTS_SQL + _OWNERS_SQL + """,
pairs AS (SELECT creator_name, userid,
                 min(date_trunc('month', (posted_at AT TIME ZONE 'UTC'))::DATE) AS first_month,
                 max(date_trunc('month', (posted_at AT TIME ZONE 'UTC'))::DATE) AS last_month
          FROM lab GROUP BY ALL),
c AS (SELECT p.creator_name, count(*) AS n_commenters,
             count(*) FILTER (WHERE p.last_month > p.first_month) AS n_returning,
             count(*) FILTER (WHERE o.o = 1) AS n_owners,
             count(*) FILTER (WHERE o.o = 1 AND p.last_month > p.first_month) AS n_returning_owners
      FROM pairs p JOIN owners o ON p.userid IS NOT DISTINCT FROM o.userid GROUP BY p.creator_name)
SELECT creator_name, n_commenters, n_returning, round(n_returning::DOUBLE / nullif(n_commenters, 0), 3) AS retention,
       n_owners, n_returning_owners, round(n_returning_owners::DOUBLE / nullif(n_owners, 0), 3) AS owner_retention
FROM c"""


def owner_churn_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month: active commenters and owners (owners anywhere), how many of each never
    comment again after it, and the shares, to see when the owner segment is lost."""
    return aud.monthly_churn(labeled(spark, root, ("userid", "posted_at")))


OWNER_CHURN_BY_MONTH_SQL = LABELED_COMMENTS_SQL + """,
um AS (SELECT userid, date_trunc('month', (posted_at AT TIME ZONE 'UTC'))::DATE AS month, max(label) AS o
       FROM lab GROUP BY ALL),
u AS (SELECT userid, max(o) AS o, max(month) AS last_month FROM um GROUP BY userid),
m AS (SELECT um.month, um.month = u.last_month AS leaves, u.o = 1 AS owner
      FROM um JOIN u ON um.userid IS NOT DISTINCT FROM u.userid WHERE um.month IS NOT NULL),
c AS (SELECT month, count(*) AS n_commenters, count(*) FILTER (WHERE leaves) AS n_leaving,
             count(*) FILTER (WHERE owner) AS n_owners, count(*) FILTER (WHERE owner AND leaves) AS n_leaving_owners
      FROM m GROUP BY month)
SELECT month, n_commenters, n_leaving, round(n_leaving::DOUBLE / nullif(n_commenters, 0), 3) AS churn,
       n_owners, n_leaving_owners, round(n_leaving_owners::DOUBLE / nullif(n_owners, 0), 3) AS owner_churn
FROM c"""


def owner_reactivation_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month: active commenters and owners (owners anywhere), how many are new and how
    many come back after at least one silent month, to size win-back campaigns."""
    return aud.monthly_reactivation(labeled(spark, root, ("userid", "posted_at")))


OWNER_REACTIVATION_BY_MONTH_SQL = LABELED_COMMENTS_SQL + """,
um AS (SELECT userid, date_trunc('month', (posted_at AT TIME ZONE 'UTC'))::DATE AS month, max(label) AS o
       FROM lab GROUP BY ALL),
u AS (SELECT userid, max(o) AS o FROM um GROUP BY userid),
m AS (SELECT userid, month, lag(month) OVER (PARTITION BY userid ORDER BY month) AS prev
      FROM um WHERE month IS NOT NULL),
x AS (SELECT m.month, m.prev IS NULL AS is_new, coalesce(m.prev + INTERVAL 2 MONTH <= m.month, false) AS back,
             u.o = 1 AS owner
      FROM m JOIN u ON m.userid IS NOT DISTINCT FROM u.userid)
SELECT month, count(*) AS n_commenters, count(*) FILTER (WHERE is_new) AS n_new,
       count(*) FILTER (WHERE back) AS n_reactivated, count(*) FILTER (WHERE owner) AS n_owners,
       count(*) FILTER (WHERE owner AND is_new) AS n_new_owners,
       count(*) FILTER (WHERE owner AND back) AS n_reactivated_owners
FROM x GROUP BY month"""


def creator_owner_acquisition(spark: SparkSession, root: str) -> DataFrame:
    """Per creator: commenters whose first comment anywhere (by posting time, then comment id) is
    on the channel, and how many of them are owners anywhere, to find channels that bring owners in."""
    df = labeled(spark, root, ("creator_name", "userid", "posted_at"))
    return aud.key_first_touch(df, ("creator_name",))


CREATOR_OWNER_ACQUISITION_SQL = LABELED_COMMENTS_SQL + """,
f AS (SELECT userid, creator_name, row_number() OVER (PARTITION BY userid ORDER BY posted_at, comment_id) AS rn
      FROM lab),
o AS (SELECT userid, max(label) AS o FROM lab GROUP BY userid)
SELECT f.creator_name, count(*) AS n_first_commenters, count(*) FILTER (WHERE o.o = 1) AS n_first_owners,
       round(count(*) FILTER (WHERE o.o = 1)::DOUBLE / count(*), 3) AS owner_share
FROM f JOIN o ON f.userid IS NOT DISTINCT FROM o.userid WHERE f.rn = 1 GROUP BY f.creator_name"""
