"""Model jobs: features, fits, searches, scoring and the whole classifier workflow.

Features are the comment averages of the pretrained word vectors unless a job learns its own.
Training rows are a stratified split of the labeled comments: all positives and about as many
negatives, drawn by hash of comment_id, so a rerun trains on exactly the same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.functions.values import parse_user_id
from pawprint.operators import audience as aud
from pawprint.operators import evaluation as ev
from pawprint.operators import features as ft
from pawprint.operators import models as md
from pawprint.operators import sampling as sp
from pawprint.operators import terms as tm
from pawprint.operators.skip_gram import skip_gram_vectors
from pawprint.operators.survey import owner_label, survey_latest
from pawprint.plans.common import LABELED_COMMENTS_SQL, labeled
from pawprint.sources.sinks import publish_table
from pawprint.sources.tables import read_table
from pawprint.workspace import checkpointed, fresh_folder, job_folder

SEED = 100
CLASSIFIERS = ("logistic_regression", "random_forest", "boosted_trees")


def comment_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Average pretrained word vector of each current comment with text."""
    vectors = read_table(spark, root, "word_vectors")
    toks = tm.with_tokens(labeled(spark, root, ("comment",))).select("comment_id", "tokens")
    return ft.mean_word_vectors(toks, vectors, ft.vector_dims(vectors))


def labeled_features(spark: SparkSession, root: str) -> DataFrame:
    """comment_id, label and averaged word-vector features of every current comment with text."""
    vectors = read_table(spark, root, "word_vectors")
    lab = tm.with_tokens(labeled(spark, root, ("comment",))).select("comment_id", "label", "tokens")
    return ft.mean_word_vectors(lab, vectors, ft.vector_dims(vectors), keep=["label"])


def index_categorical_dimensions(spark: SparkSession, root: str, max_categories: int = 4) -> DataFrame:
    """Comment embeddings with few-valued dimensions replaced by category indices."""
    return ft.index_categorical(comment_embeddings(spark, root), max_categories)


def fit_owner_logistic_regression(spark: SparkSession, root: str, reg: float = 0.001) -> DataFrame:
    """Coefficients of the converged L2 logistic regression on all current comments with text."""
    model = md.fit_converged_logistic(labeled_features(spark, root), reg)
    return md.coefficient_table(model, spark)


def score_all_comments(spark: SparkSession, root: str, reg: float = 0.001) -> DataFrame:
    """Scores every current comment with text with the owner logistic regression."""
    data = labeled_features(spark, root)
    model = md.fit_converged_logistic(data, reg)
    return md.score(model, data)


def write_score_all_comments(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the scored comments table and returns it as written."""
    base = job_folder(spark, "comment_scores", out_dir)
    return spark.read.parquet(publish_table(score_all_comments(spark, root), base))


def training_split(spark: SparkSession, root: str, neg_per_pos: float = 1.0, part: str | None = None) -> DataFrame:
    """Labeled features with a stratified 'train' / 'test' / 'unused' split of balanced classes.

    With ``part``, only the rows of that part; features are then computed for these alone.
    """
    counts = labeled(spark, root, ()).agg(F.sum("label").alias("p"), F.count(F.lit(1)).alias("n")).first()
    pos, neg = int(counts["p"] or 0), int(counts["n"]) - int(counts["p"] or 0)
    shares = sp.balanced_shares(pos, neg, neg_per_pos=neg_per_pos)
    rows = sp.stratified_split(labeled(spark, root, ("comment",)), shares, seed=SEED)
    if part:
        rows = rows.where(F.col("split") == part)
    vectors = read_table(spark, root, "word_vectors")
    rows = tm.with_tokens(rows).select("comment_id", "label", "split", "tokens")
    return ft.mean_word_vectors(rows, vectors, ft.vector_dims(vectors), keep=["label", "split"]).select(
        "comment_id", "label", "features", "split")


_FITTED: dict[tuple, tuple] = {}


def feature_files(spark: SparkSession, root: str) -> tuple:
    """Number and a hash of the files that features come from; it changes when a file is written anew."""
    found = ()
    for name in ("comment_log", "word_vectors"):
        files = read_table(spark, root, name).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        found += tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first())
    return found


def classifier_suite(spark: SparkSession, root: str, folds: int = 5, names: Sequence[str] = CLASSIFIERS) -> dict[str, tuple]:
    """Owner classifiers fitted on the training split by name, each with the table of its search (None without one).

    Logistic regression is tuned by a search over maxIter {10, 100, 1000} x reg {0.1, 0.01}, the
    forest has 10 untuned trees, and the boosted trees are tuned over depth {2, 4, 6} x bins
    {20, 60} x rounds {10, 20}. A fit is kept for the session until the files it learned from change. Those
    that are missing learn from one copy of the training rows.
    """
    files = feature_files(spark, root)
    key = lambda name: (spark.sparkContext.applicationId, root, name, folds)
    missing = [name for name in names if _FITTED.get(key(name), (None,))[0] != files]
    if missing:
        train = training_split(spark, root, part="train").persist()
        try:
            for name in missing:
                _FITTED[key(name)] = (files, *_fit_classifier(name, train, folds))
        finally:
            train.unpersist()
    return {name: _FITTED[key(name)][1:] for name in names}


def _fit_classifier(name: str, train: DataFrame, folds: int) -> tuple:
    if name == "random_forest":
        return md.random_forest(10, SEED).fit(md.as_training(train)), None
    if name == "boosted_trees":
        return md.tune_boosted_trees(train, md.GBT_GRID, folds=folds, seed=SEED)
    search, table = md.tune(md.logistic_regression(), train, md.LR_GRID, folds=folds, seed=SEED)
    return search.bestModel, table


def fitted_classifier(spark: SparkSession, root: str, name: str, folds: int = 5) -> tuple:
    """One classifier of :func:`classifier_suite` and the table of its search."""
    return classifier_suite(spark, root, folds, [name])[name]


def fitted_models(spark: SparkSession, root: str, folds: int = 5) -> dict:
    """The three owner classifiers by name."""
    return {name: model for name, (model, _) in classifier_suite(spark, root, folds).items()}


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """10-tree forest on the training split, untuned; returns its feature importances."""
    model = fitted_classifier(spark, root, "random_forest")[0]
    return md.feature_importances("random_forest", model, spark)


def fit_boosted_trees(spark: SparkSession, root: str, max_iter: int = 10) -> DataFrame:
    """Boosted trees (logistic loss, ``max_iter`` rounds) on the training split; returns its
    feature importances."""
    train = training_split(spark, root, part="train")
    data = md.as_training(train).persist()
    try:
        md.require_both_classes(data, "_y")
        model = md.boosted_trees(max_iter, SEED).fit(data)
    finally:
        data.unpersist()
    return md.feature_importances("boosted_trees", model, spark)


def tune_logistic_regression(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """5-fold search over maxIter {10, 100, 1000} x reg {0.1, 0.01}; one row per setting."""
    return fitted_classifier(spark, root, "logistic_regression", folds)[1]


def tune_boosted_trees(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """5-fold search over depth {2, 4, 6} x bins {20, 60} x rounds {10, 20}; one row per setting."""
    return fitted_classifier(spark, root, "boosted_trees", folds)[1]


def model_summary(spark: SparkSession, root: str) -> DataFrame:
    """Chosen settings of the three models: logistic maxIter, reg and mix; ensembles' sizes."""
    fitted = fitted_models(spark, root)
    rows = [r for name, m in fitted.items() for r in md.model_settings(name, m)]
    return spark.createDataFrame(rows, "model_name string, setting string, value double")


def score_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Each fitted classifier applied to the test split: label, score and prediction per comment."""
    out = md.score_each(fitted_models(spark, root), training_split(spark, root, part="test"))
    return out.select("model_name", "comment_id", "label", "score", "prediction")


def fitted_model_curves(spark: SparkSession, root: str, points: int = 2000) -> DataFrame:
    """ROC and precision-recall points and the exact AUC of each fitted classifier, on the rows it was fitted on
    ('train') and on all other comments ('holdout'); a model that does much better on the first has overfitted."""
    part = F.when(F.col("split") == "train", "train").otherwise("holdout")
    rows = checkpointed(training_split(spark, root).withColumn("split", part).select("features", "label", "split"))
    scored = md.score_each(fitted_models(spark, root), rows, keep=("label", "split"))
    return ev.reduced_curves(scored, ("model_name", "split"), points)


def survey_owner_scores(spark: SparkSession, root: str, reg: float = 0.1) -> DataFrame:
    """The estimated probability that each commenter owns a pet, learned from what surveyed commenters say.

    A commenter's features are the mean of its comments' averaged word vectors; commenters without a usable
    integer id are left out. The keyword rule plays no part. ``owner`` is the survey answer, null without one.
    """
    vectors = read_table(spark, root, "word_vectors")
    dims = ft.vector_dims(vectors)
    comments = tm.with_tokens(labeled(spark, root, ("userid", "comment"))).select(
        "comment_id", "tokens", parse_user_id("userid").alias("user_id")).where(F.col("user_id").isNotNull())
    embedded = ft.mean_word_vectors(comments, vectors, dims, keep=["user_id"])
    users = embedded.groupBy("user_id").agg(F.array(*[F.avg(F.col("features")[i]) for i in range(dims)]).alias("features"))
    answers = owner_label(survey_latest(read_table(spark, root, "owner_survey")))
    users = checkpointed(users.join(answers, "user_id", "left"))
    known = users.where(F.col("owner").isNotNull()).withColumn("label", F.col("owner").cast("int"))
    return md.score(md.fit_converged_logistic(known, reg), users.withColumn("label", F.lit(0)),
                    keep=("user_id", "owner")).drop("prediction")


def train_word_vectors(spark: SparkSession, root: str, size: int = 100, min_count: int = 5) -> DataFrame:
    """100-dimensional skip-gram vectors learned from the tokens of all comments with text."""
    toks = tm.with_tokens(labeled(spark, root, ("comment",))).select("tokens")
    vectors = skip_gram_vectors(toks, size, min_count, SEED, spark.sparkContext.defaultParallelism)
    return vectors.select("word", F.col("vector").cast("array<double>").alias("vector"))


def comment_feature_model(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fits and saves the tokenizer + word-vector pipeline, then applies the saved model.

    The comments are stored first, so the feed is reduced once for both.
    """
    texts = fresh_folder(spark, "feature-comments")
    labeled(spark, root, ("comment",)).select("comment_id", "comment").write.parquet(texts)
    comments = spark.read.parquet(texts)
    model = ft.feature_pipeline(partitions=spark.sparkContext.defaultParallelism).fit(comments)
    path = f"{job_folder(spark, 'feature_models', out_dir)}/model-{uuid.uuid4().hex[:12]}"
    model.save(path)
    loaded = ft.load_feature_model(path)
    return loaded.transform(comments).select("comment_id", vector_to_array("features").alias("features"))


def owner_classifier_workflow(spark: SparkSession, root: str, folds: int = 5,
                              out_dir: str | None = None) -> DataFrame:
    """Raw comments to a chosen classifier and scores for every comment.

    Labels, features, a balanced stratified split, a tuned logistic regression, an untuned
    forest and tuned boosted trees (:func:`classifier_suite`); the models are compared on the
    test split by AUC, then accuracy, then name, and the winner scores every comment into the
    published scores table. Returns the comparison with the chosen model at rank 1.
    """
    fitted = fitted_models(spark, root, folds)
    holdout = md.score_each(fitted, training_split(spark, root, part="test"))
    comparison = checkpointed(ev.compare_models(holdout))
    chosen = comparison.where(F.col("rank") == 1).first()["model_name"]
    scores = md.score(fitted[chosen], labeled_features(spark, root)).withColumn("model_name", F.lit(chosen))
    publish_table(scores, job_folder(spark, "workflow_scores", out_dir))
    return comparison


def owner_audience_report(spark: SparkSession, root: str, k_terms: int = 100, k_creators: int = 20) -> DataFrame:
    """Owner share, top owner terms and top owner creators, with owners from the classifier.

    The owner logistic regression scores every comment with text; a predicted positive is an
    owner comment. Returns one long table: report, rank, name, n and value.
    """
    data = labeled_features(spark, root)
    model = md.fit_converged_logistic(data)
    preds = md.score(model, data, keep=("comment_id",)).select("comment_id", F.col("prediction").cast("int").alias("owner"))
    comments = labeled(spark, root, ("creator_name", "userid", "comment")).join(preds, "comment_id")
    comments = comments.persist()
    share = aud.owner_share(comments, flag_col="owner").select(
        F.lit("owner_share").alias("report"), F.lit(1).alias("rank"), F.lit(None).cast("string").alias("name"),
        F.col("n_owners").alias("n"), F.col("fraction").alias("value"))
    owner_terms = tm.with_terms(comments.where(F.col("owner") == 1))
    terms = tm.top_terms(tm.term_counts(owner_terms), k_terms).select(
        F.lit("top_owner_terms").alias("report"), "rank", F.col("term").alias("name"), "n",
        F.lit(None).cast("double").alias("value"))
    creators = aud.rank_top(aud.key_owner_audience(comments, ("creator_name",), flag_col="owner"),
                            [F.col("n_owners").desc(), F.col("creator_name").asc_nulls_last()], k_creators)
    creators = creators.select(F.lit("top_owner_creators").alias("report"), "rank", "creator_name", "n_owners",
                               (F.col("n_owners") / F.col("n_commenters")).alias("value"))
    return share.unionByName(terms).unionByName(creators.toDF(*terms.columns))


def _embedding_sql(dims: int = 24) -> str:
    cols = ", ".join(f"coalesce(sum(v.vector[{i + 1}]::DOUBLE) / max(t.n), 0.0)" for i in range(dims))
    return LABELED_COMMENTS_SQL + f"""
, tok AS (SELECT comment_id, regexp_extract_all(lower(comment), '[a-z0-9_]+') AS tokens FROM lab)
, occ AS (SELECT comment_id, unnest(tokens) AS word FROM tok)
, t AS (SELECT comment_id, len(tokens) AS n FROM tok)
SELECT t.comment_id, CASE WHEN max(t.n) = 0 OR count(v.word) = 0 THEN [{', '.join(['0.0'] * dims)}]::DOUBLE[]
                          ELSE [{cols}] END AS features
FROM t LEFT JOIN occ o USING (comment_id) LEFT JOIN word_vectors v ON o.word = v.word
GROUP BY t.comment_id"""


COMMENT_EMBEDDINGS_SQL = _embedding_sql()
