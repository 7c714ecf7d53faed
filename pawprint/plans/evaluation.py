"""Evaluation jobs over the exported model scores, and the labeled splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.operators import evaluation as ev
from pawprint.operators import sampling as sp
from pawprint.plans.common import LABELED_COMMENTS_SQL, labeled
from pawprint.sources.tables import read_table


def scored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exported scores of current comments with text, with the comment's keyword label.

    The labeled comments come out of an aggregation on comment_id, so the join reuses that
    partitioning, and removing copies of a (comment_id, model_name) row needs no new shuffle.
    """
    scores = read_table(spark, root, "model_scores").select("comment_id", "model_name", "score", "prediction")
    lab = labeled(spark, root, ()).select("comment_id", "label")
    return scores.join(lab, "comment_id").dropDuplicates(["comment_id", "model_name"])


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """tp, fp, tn, fn of each exported model against the keyword label."""
    return ev.confusion_counts(scored_rows(spark, root))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision and recall of each exported model."""
    return ev.classification_metrics(scored_rows(spark, root))


def threshold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and metrics of each exported model at thresholds 0.1 to 0.9."""
    return ev.threshold_metrics(scored_rows(spark, root))


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Rows, mean score and keyword-label rate per tenth of the score range, per model."""
    return ev.score_calibration(scored_rows(spark, root))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact area under the ROC curve of each exported model."""
    return ev.roc_auc(scored_rows(spark, root))


def roc_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of each exported model from at most 1,000 score bins."""
    return ev.roc_auc_binned(scored_rows(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """False and true positive rates of each exported model at every distinct score."""
    return ev.roc_curve(scored_rows(spark, root))


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Recall and precision of each exported model at every distinct score."""
    return ev.pr_curve(scored_rows(spark, root))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """The exported models' AUC and metrics side by side, ranked to pick one."""
    return ev.compare_models(scored_rows(spark, root))


def model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How often each pair of exported models agrees on the comments both scored."""
    scores = read_table(spark, root, "model_scores").dropDuplicates(["comment_id", "model_name"])
    return ev.model_agreement(scores)


def model_auc_difference(spark: SparkSession, root: str) -> DataFrame:
    """How certain one exported classifier's lead in AUC over another is."""
    return ev.auc_differences(scored_rows(spark, root))


def stratified_split(spark: SparkSession, root: str, seed: int = 100) -> DataFrame:
    """Train, test or unused per labeled comment by the fixed downsampling shares."""
    df = labeled(spark, root, ()).select("comment_id", "label")
    return sp.stratified_split(df, sp.DOWNSAMPLING_SHARES, seed=seed)


def train_test_split(spark: SparkSession, root: str, weights=(0.7, 0.3), seed: int = 100) -> DataFrame:
    """Part index per current comment with text by normalised ``weights``."""
    df = labeled(spark, root, ()).select("comment_id")
    return sp.weighted_split(df, list(weights), seed=seed)


def split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Comments per split and class, including empty combinations."""
    counts = stratified_split(spark, root).groupBy("split", "label").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    grid = spark.createDataFrame([(s, l) for s in ("train", "test", "unused") for l in (0, 1)], "split string, label int")
    return grid.join(counts, ["split", "label"], "left").select(
        "split", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


SCORED_SQL = LABELED_COMMENTS_SQL + """
, s AS (SELECT DISTINCT m.comment_id, m.model_name, m.score, m.prediction, l.label
        FROM model_scores m JOIN lab l USING (comment_id))
"""

CONFUSION_COUNTS_SQL = SCORED_SQL + """
SELECT model_name, count(*) FILTER (WHERE label = 1 AND prediction = 1.0) AS tp,
       count(*) FILTER (WHERE label = 0 AND prediction = 1.0) AS fp,
       count(*) FILTER (WHERE label = 0 AND prediction <> 1.0) AS tn,
       count(*) FILTER (WHERE label = 1 AND prediction <> 1.0) AS fn
FROM s GROUP BY model_name"""

CLASSIFICATION_METRICS_SQL = """
SELECT model_name, (tp + tn) / nullif(tp + fp + tn + fn, 0)::DOUBLE AS accuracy,
       tp / nullif(tp + fp, 0)::DOUBLE AS precision, tp / nullif(tp + fn, 0)::DOUBLE AS recall
FROM (""" + CONFUSION_COUNTS_SQL + ")"

THRESHOLD_METRICS_SQL = SCORED_SQL + """
, c AS (SELECT model_name, t AS threshold,
          count(*) FILTER (WHERE label = 1 AND score >= t) AS tp, count(*) FILTER (WHERE label = 0 AND score >= t) AS fp,
          count(*) FILTER (WHERE label = 0 AND score < t) AS tn, count(*) FILTER (WHERE label = 1 AND score < t) AS fn
        FROM s, (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]) AS t) GROUP BY ALL)
SELECT model_name, threshold, tp, fp, tn, fn, tp / nullif(tp + fp, 0)::DOUBLE AS precision,
       tp / nullif(tp + fn, 0)::DOUBLE AS recall, (tp + tn) / nullif(tp + fp + tn + fn, 0)::DOUBLE AS accuracy FROM c"""

SCORE_CALIBRATION_SQL = SCORED_SQL + """
SELECT model_name, ((score >= 0.1)::INT + (score >= 0.2)::INT + (score >= 0.3)::INT + (score >= 0.4)::INT
        + (score >= 0.5)::INT + (score >= 0.6)::INT + (score >= 0.7)::INT + (score >= 0.8)::INT
        + (score >= 0.9)::INT)::INTEGER AS band,
       count(*) AS n, avg(score) AS mean_score, avg(label::DOUBLE) AS label_rate
FROM s WHERE score >= 0 AND score <= 1 GROUP BY ALL"""

_PAIRS_SQL = SCORED_SQL + """
, pairs AS (SELECT a.model_name, sum(CASE WHEN a.label = 1 AND b.label = 0 THEN
                  CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END END) AS w,
                  (SELECT count(*) FROM s x WHERE x.model_name = a.model_name AND x.label = 1) *
                  (SELECT count(*) FROM s x WHERE x.model_name = a.model_name AND x.label = 0) AS np
            FROM s a JOIN s b ON a.model_name = b.model_name GROUP BY a.model_name)
"""

ROC_AUC_SQL = _PAIRS_SQL + "SELECT model_name, w / nullif(np, 0) AS auc FROM pairs"

ROC_CURVE_SQL = SCORED_SQL + """
, t AS (SELECT model_name, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM s GROUP BY 1)
, d AS (SELECT DISTINCT model_name, score AS threshold FROM s)
SELECT d.model_name, d.threshold,
       (SELECT count(*) FROM s WHERE s.model_name = d.model_name AND label = 0 AND score >= d.threshold) / nullif(t.n, 0)::DOUBLE AS fpr,
       (SELECT count(*) FROM s WHERE s.model_name = d.model_name AND label = 1 AND score >= d.threshold) / nullif(t.p, 0)::DOUBLE AS tpr
FROM d JOIN t USING (model_name)
UNION ALL SELECT model_name, NULL, CASE WHEN n > 0 THEN 0.0 END, CASE WHEN p > 0 THEN 0.0 END FROM t"""

PR_CURVE_SQL = SCORED_SQL + """
, t AS (SELECT model_name, count(*) FILTER (WHERE label = 1) AS p FROM s GROUP BY 1)
, d AS (SELECT DISTINCT model_name, score AS threshold FROM s)
, c AS (SELECT d.model_name, d.threshold,
          (SELECT count(*) FROM s WHERE s.model_name = d.model_name AND label = 1 AND score >= d.threshold) AS tp,
          (SELECT count(*) FROM s WHERE s.model_name = d.model_name AND score >= d.threshold) AS k
        FROM d)
SELECT c.model_name, c.threshold, tp / nullif(t.p, 0)::DOUBLE AS recall, tp / k::DOUBLE AS precision
FROM c JOIN t USING (model_name)
UNION ALL SELECT model_name, NULL, CASE WHEN max(t.p) > 0 THEN 0.0 END, arg_max(tp / k::DOUBLE, threshold)
FROM c JOIN t USING (model_name) GROUP BY model_name"""

COMPARE_MODELS_SQL = """
WITH a AS (""" + ROC_AUC_SQL + """), m AS (""" + CLASSIFICATION_METRICS_SQL + """)
SELECT model_name, auc, accuracy, precision, recall,
       row_number() OVER (ORDER BY auc DESC NULLS LAST, accuracy DESC NULLS LAST, model_name)::INTEGER AS rank
FROM a JOIN m USING (model_name)"""

MODEL_AGREEMENT_SQL = """
WITH s AS (SELECT DISTINCT comment_id, model_name, score, prediction FROM model_scores)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_common,
       count(*) FILTER (WHERE a.prediction = b.prediction) AS n_agree,
       count(*) FILTER (WHERE a.prediction = b.prediction) / count(*)::DOUBLE AS agreement,
       avg(abs(a.score - b.score)) AS mean_abs_score_diff
FROM s a JOIN s b ON a.comment_id = b.comment_id AND a.model_name < b.model_name GROUP BY ALL"""

_HASH_SQL = "('0x' || substr(md5('100:split:' || comment_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0"

STRATIFIED_SPLIT_SQL = LABELED_COMMENTS_SQL + f"""
SELECT comment_id, label, CASE
  WHEN label = 1 AND {_HASH_SQL} < 0.7 THEN 'train' WHEN label = 1 AND {_HASH_SQL} < 1.0 THEN 'test'
  WHEN label = 0 AND {_HASH_SQL} < 0.003 THEN 'train' WHEN label = 0 AND {_HASH_SQL} < 0.003 + 0.000997 THEN 'test'
  ELSE 'unused' END AS split FROM lab"""

TRAIN_TEST_SPLIT_SQL = LABELED_COMMENTS_SQL + f"""
SELECT comment_id, CASE WHEN {_HASH_SQL} < 0.7 THEN 0 ELSE 1 END::INTEGER AS part FROM lab"""

SPLIT_COUNTS_SQL = """
WITH x AS (""" + STRATIFIED_SPLIT_SQL + """),
g AS (SELECT * FROM (VALUES ('train'), ('test'), ('unused')) a(split), (VALUES (0), (1)) b(label))
SELECT g.split, g.label::INTEGER AS label, count(x.comment_id) AS n FROM g LEFT JOIN x USING (split, label) GROUP BY ALL"""

MODEL_AUC_DIFFERENCE_SQL = SCORED_SQL + """
, c AS (SELECT a.model_name AS ma, b.model_name AS mb, comment_id, a.label, a.score AS sa, b.score AS sb
        FROM s a JOIN s b USING (comment_id) WHERE a.model_name < b.model_name)
, p AS (SELECT x.ma, x.mb, x.comment_id, x.label,
               avg(0.5 + 0.5 * sign((x.sa - y.sa) * (2 * x.label - 1))) AS pa,
               avg(0.5 + 0.5 * sign((x.sb - y.sb) * (2 * x.label - 1))) AS pb
        FROM c x LEFT JOIN c y ON x.ma = y.ma AND x.mb = y.mb AND x.label <> y.label GROUP BY ALL)
SELECT ma, mb, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg,
       avg(pa) FILTER (label = 1) AS auc_a, avg(pb) FILTER (label = 1) AS auc_b,
       sqrt(var_samp(pa - pb) FILTER (label = 1) / nullif(n_pos, 0) + var_samp(pa - pb) FILTER (label = 0) / nullif(n_neg, 0))
FROM p GROUP BY ma, mb"""
