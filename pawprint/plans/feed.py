"""Feed jobs: the cleaned current-state table, input checks, id maps and feed-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.operators import feed as fd
from pawprint.operators import quality as q
from pawprint.operators import survey as sv
from pawprint.plans.common import LABELED_COMMENTS_SQL, labeled
from pawprint.sources.sinks import publish_table, read_published
from pawprint.sources.tables import read_comment_log, read_table
from pawprint.workspace import job_folder

CURRENT_COLUMNS = ["comment_id", "video_id", "creator_name", "userid", "comment", "posted_at", "ingested_at"]


def comment_feed_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every comment (latest copy, deletions removed) and its version count."""
    cur = fd.current_comments(read_comment_log(spark, root), with_version_count=True)
    return cur.select(*CURRENT_COLUMNS, "n_versions")


def write_comment_feed_current(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the cleaned comments table (atomic replace on rerun) and returns it."""
    base = job_folder(spark, "comments_current", out_dir)
    return spark.read.parquet(publish_table(comment_feed_current(spark, root), base))


def comment_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Current comments failing the input rules, with the failed checks in order."""
    cur = fd.current_comments(read_comment_log(spark, root), ["creator_name", "userid", "comment"])
    _, failed = q.split_quarantine(cur)
    return failed.select("comment_id", "creator_name", "userid", "comment", "reasons")


def write_comment_feed_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes failing rows to the quarantine table and passing rows to the cleaned table."""
    cur = fd.current_comments(read_comment_log(spark, root), with_version_count=True)
    passed, failed = q.split_quarantine(cur)
    publish_table(passed, job_folder(spark, "comments_clean", out_dir))
    qbase = job_folder(spark, "comments_quarantine", out_dir)
    publish_table(failed.select("comment_id", "creator_name", "userid", "comment", "reasons"), qbase)
    return read_published(spark, qbase)


def write_comment_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publishes every version of each comment with the time it was valid, and returns the table."""
    base = job_folder(spark, "comment_history", out_dir)
    return spark.read.parquet(publish_table(fd.comment_history(read_comment_log(spark, root)), base))


def model_survey_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How well each exported classifier finds the users who say that they own a pet."""
    scored = labeled(spark, root, ("userid",)).join(read_table(spark, root, "model_scores"), "comment_id")
    return sv.model_survey_agreement(scored, survey_owner_labels(spark, root))


def feed_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows, current comments, those with text and deleted comments."""
    return fd.feed_row_counts(read_comment_log(spark, root))


def commenter_id_map(spark: SparkSession, root: str) -> DataFrame:
    """Integer user id (or null) of every raw commenter id in current comments."""
    return q.commenter_id_map(fd.current_comments(read_comment_log(spark, root), ["userid"]))


def creator_profile_match(spark: SparkSession, root: str) -> DataFrame:
    """Which raw creator names match a channel profile exactly."""
    cur = fd.current_comments(read_comment_log(spark, root), ["creator_name"])
    return q.creator_profile_match(cur, read_table(spark, root, "creator_profiles"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Comments per first-arrival delay band, for choosing how long streams wait."""
    return q.late_arrival_report(read_comment_log(spark, root))


def feed_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: rows, repeats, new comments, re-deliveries and deletions."""
    return q.feed_delivery_report(read_comment_log(spark, root))


def creator_comment_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per creator: comments re-delivered, deleted or edited after first delivery."""
    return q.creator_comment_changes(read_comment_log(spark, root))


def survey_latest(spark: SparkSession, root: str) -> DataFrame:
    """Each surveyed user's latest answer and number of answers."""
    return sv.survey_latest(read_table(spark, root, "owner_survey"))


def survey_owner_labels(spark: SparkSession, root: str) -> DataFrame:
    """Owner label (true, false or unknown) from each user's latest answer."""
    return sv.owner_label(survey_latest(spark, root))


def keyword_survey_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of keyword owners with surveyed owners: counts, precision, recall."""
    return sv.keyword_survey_agreement(labeled(spark, root, ("userid",)), survey_owner_labels(spark, root))


_LATEST_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at DESC) AS rn
    FROM comment_log) WHERE rn = 1),
cur AS (SELECT * EXCLUDE (is_deleted) FROM latest WHERE NOT is_deleted)
"""

COMMENT_FEED_CURRENT_SQL = _LATEST_SQL + """
SELECT c.comment_id, video_id, creator_name, userid, comment, posted_at, ingested_at, v.n AS n_versions
FROM cur c JOIN (SELECT comment_id, count(DISTINCT ingested_at) AS n FROM comment_log GROUP BY comment_id) v
USING (comment_id)"""

COMMENT_FEED_QUARANTINE_SQL = _LATEST_SQL + r"""
SELECT * FROM (
  SELECT comment_id, creator_name, userid, comment,
         list_filter([CASE WHEN comment IS NULL THEN 'null_comment' END,
                      CASE WHEN userid IS NULL OR NOT regexp_full_match(userid, '[ \t]*[0-9]+[ \t]*')
                           THEN 'bad_userid' END,
                      CASE WHEN creator_name IS NULL OR creator_name = '' THEN 'no_creator' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM cur) WHERE len(reasons) > 0"""

FEED_ROW_COUNTS_SQL = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at DESC) AS rn
    FROM comment_log) WHERE rn = 1)
SELECT (SELECT count(*) FROM comment_log) AS n_raw_rows,
       count(*) FILTER (WHERE NOT is_deleted) AS n_current,
       count(*) FILTER (WHERE NOT is_deleted AND comment IS NOT NULL) AS n_with_text,
       count(*) FILTER (WHERE is_deleted) AS n_deleted
FROM latest"""

COMMENTER_ID_MAP_SQL = _LATEST_SQL + r"""
SELECT userid AS raw_userid,
       CASE WHEN regexp_full_match(userid, '[ \t]*[0-9]{1,18}[ \t]*') THEN trim(userid, ' ' || chr(9))::BIGINT END AS user_id,
       coalesce(regexp_full_match(userid, '[ \t]*[0-9]{1,18}[ \t]*'), false) AS valid,
       count(*) AS n_comments
FROM cur GROUP BY userid"""

CREATOR_PROFILE_MATCH_SQL = _LATEST_SQL + """
SELECT c.creator_name, p.channel_id, p.channel_id IS NOT NULL AS matched, c.n AS n_comments
FROM (SELECT creator_name, count(*) AS n FROM cur GROUP BY creator_name) c
LEFT JOIN creator_profiles p ON c.creator_name = p.creator_name"""

LATE_ARRIVAL_REPORT_SQL = """
WITH first AS (
  SELECT comment_id, arg_min(posted_at, ingested_at) AS posted_at, min(ingested_at) AS ingested_at
  FROM comment_log GROUP BY comment_id),
d AS (SELECT (epoch_us(ingested_at) - epoch_us(posted_at)) / 3600000000.0 AS h FROM first),
b AS (SELECT CASE WHEN h < 1 THEN 1 WHEN h < 24 THEN 2 WHEN h < 168 THEN 3 WHEN h < 720 THEN 4 ELSE 5 END AS band_order, h FROM d),
names AS (SELECT * FROM (VALUES ('under_1h', 1), ('1h_to_1d', 2), ('1d_to_7d', 3), ('7d_to_30d', 4), ('30d_plus', 5)) t(band, band_order))
SELECT n.band, n.band_order::INTEGER AS band_order, count(b.h) AS n_comments,
       count(b.h) / (SELECT count(*) FROM first)::DOUBLE AS share, max(b.h) AS max_delay_hours
FROM names n LEFT JOIN b USING (band_order) GROUP BY n.band, n.band_order"""

FEED_DELIVERY_REPORT_SQL = """
WITH v AS (SELECT comment_id, ingested_at, count(*) AS n_rows, bool_or(is_deleted) AS is_deleted
           FROM comment_log GROUP BY comment_id, ingested_at),
f AS (SELECT *, ingested_at = min(ingested_at) OVER (PARTITION BY comment_id) AS is_first FROM v)
SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS day, sum(n_rows)::BIGINT AS n_rows,
       (sum(n_rows) - count(*))::BIGINT AS n_repeats,
       count(*) FILTER (WHERE is_first) AS n_new, count(*) FILTER (WHERE NOT is_first) AS n_redelivered,
       count(*) FILTER (WHERE is_deleted) AS n_deletions
FROM f GROUP BY day"""

CREATOR_COMMENT_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT * FROM comment_log),
r AS (SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at) AS up,
             row_number() OVER (PARTITION BY comment_id ORDER BY ingested_at DESC) AS down,
             count(*) OVER (PARTITION BY comment_id) AS nv FROM v),
c AS (SELECT f.comment_id, f.creator_name, f.comment AS first_comment, l.comment AS last_comment,
             l.is_deleted AS deleted, f.nv
      FROM (SELECT * FROM r WHERE up = 1) f JOIN (SELECT * FROM r WHERE down = 1) l USING (comment_id))
SELECT creator_name, count(*) AS n_comments, count(*) FILTER (WHERE nv > 1) AS n_redelivered,
       count(*) FILTER (WHERE deleted) AS n_deleted,
       count(*) FILTER (WHERE NOT deleted AND first_comment IS DISTINCT FROM last_comment) AS n_edited
FROM c GROUP BY creator_name"""

SURVEY_LATEST_SQL = """
SELECT user_id, responded_at, owns_dog, owns_cat, pets_count, n_responses FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY responded_at DESC) AS rn,
         count(*) OVER (PARTITION BY user_id) AS n_responses
  FROM owner_survey) WHERE rn = 1"""

SURVEY_OWNER_LABELS_SQL = """
SELECT user_id, CASE WHEN owns_dog OR owns_cat THEN true WHEN NOT owns_dog AND NOT owns_cat THEN false END AS owner
FROM (""" + SURVEY_LATEST_SQL + ")"

KEYWORD_SURVEY_AGREEMENT_SQL = LABELED_COMMENTS_SQL + r"""
, kw AS (SELECT trim(userid, ' ' || chr(9))::BIGINT AS user_id, max(label) AS k FROM lab
         WHERE regexp_full_match(userid, '[ \t]*[0-9]{1,18}[ \t]*') GROUP BY 1)
, s AS (""" + SURVEY_OWNER_LABELS_SQL + """)
SELECT count(*) FILTER (WHERE k = 1 AND owner) AS tp, count(*) FILTER (WHERE k = 1 AND NOT owner) AS fp,
       count(*) FILTER (WHERE k = 0 AND owner) AS fn, count(*) FILTER (WHERE k = 0 AND NOT owner) AS tn,
       tp / nullif(tp + fp, 0)::DOUBLE AS precision, tp / nullif(tp + fn, 0)::DOUBLE AS recall
FROM kw JOIN s USING (user_id) WHERE owner IS NOT NULL"""


def survey_owner_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of surveyed users whose latest answer says they own a dog or a cat, beside the
    keyword owner share of the same users, as a check on the size of the segment."""
    labels = survey_owner_labels(spark, root)
    kw = sv.keyword_owner_users(labeled(spark, root, ("userid",)))
    joined = labels.join(kw, "user_id", "left")
    return joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_surveyed"),
        F.count("owner").cast("bigint").alias("n_answered"),
        F.count(F.when(F.col("owner"), 1)).cast("bigint").alias("n_survey_owners"),
        F.count(F.when(F.col("owner").isNotNull() & (F.col("kw") == 1), 1)).cast("bigint").alias("n_keyword_owners"),
    ).select(
        "n_surveyed", "n_answered", "n_survey_owners", "n_keyword_owners",
        F.round(F.col("n_survey_owners") / F.nullif(F.col("n_answered"), F.lit(0)), 3).alias("survey_share"),
        F.round(F.col("n_keyword_owners") / F.nullif(F.col("n_answered"), F.lit(0)), 3).alias("keyword_share"),
    )


def survey_weighted_owner_share(spark: SparkSession, root: str) -> DataFrame:
    """The keyword owner share of all commenters corrected by the rule's survey precision and
    recall, as a less biased estimate of the segment's size."""
    return sv.corrected_owner_share(labeled(spark, root, ("userid",)), survey_owner_labels(spark, root))


SURVEY_WEIGHTED_OWNER_SHARE_SQL = LABELED_COMMENTS_SQL + r"""
, kw AS (SELECT trim(userid, ' ' || chr(9))::BIGINT AS user_id, max(label) AS k FROM lab
         WHERE regexp_full_match(userid, '[ \t]*[0-9]{1,18}[ \t]*') GROUP BY 1)
, s AS (""" + SURVEY_OWNER_LABELS_SQL + """)
, a AS (SELECT count(*) FILTER (WHERE k = 1 AND owner) AS tp, count(*) FILTER (WHERE k = 1 AND NOT owner) AS fp,
               count(*) FILTER (WHERE k = 0 AND owner) AS fn, count(*) FILTER (WHERE k = 0 AND NOT owner) AS tn
        FROM kw JOIN s USING (user_id) WHERE owner IS NOT NULL)
, u AS (SELECT count(*) AS n_users, count(*) FILTER (WHERE o = 1) AS n_owners
        FROM (SELECT userid, max(label) AS o FROM lab GROUP BY userid))
, one AS (SELECT (SELECT n_users FROM u) AS n_users, (SELECT n_owners FROM u) AS n_owners, a.*,
                 tp / nullif(tp + fp, 0)::DOUBLE AS precision, tp / nullif(tp + fn, 0)::DOUBLE AS recall FROM a)
SELECT n_users, n_owners, round(n_owners::DOUBLE / nullif(n_users, 0), 3) AS keyword_share, tp, fp, fn, tn,
       precision, recall,
       round(CASE WHEN e IS NOT NULL THEN least(1.0, e) END, 3) AS corrected_share
FROM (SELECT *, n_owners::DOUBLE / nullif(n_users, 0) * precision / nullif(recall, 0) AS e FROM one)"""


SURVEY_OWNER_SHARE_SQL = LABELED_COMMENTS_SQL + r"""
, kw AS (SELECT trim(userid, ' ' || chr(9))::BIGINT AS user_id, max(label) AS k FROM lab
         WHERE regexp_full_match(userid, '[ \t]*[0-9]{1,18}[ \t]*') GROUP BY 1)
, s AS (""" + SURVEY_OWNER_LABELS_SQL + """)
SELECT count(*) AS n_surveyed, count(owner) AS n_answered, count(*) FILTER (WHERE owner) AS n_survey_owners,
       count(*) FILTER (WHERE owner IS NOT NULL AND k = 1) AS n_keyword_owners,
       round(count(*) FILTER (WHERE owner) / nullif(count(owner), 0)::DOUBLE, 3) AS survey_share,
       round(count(*) FILTER (WHERE owner IS NOT NULL AND k = 1) / nullif(count(owner), 0)::DOUBLE, 3) AS keyword_share
FROM s LEFT JOIN kw USING (user_id)"""
