"""Model properties: converged logistic fit, single-class errors, searches and splits."""

from __future__ import annotations

import numpy as np
import pytest
from pawprint.plans import evaluation, models
from tests.helpers import rows_of


def test_logistic_fit_is_the_minimiser(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    reg = 0.001
    coefs = {r.term: r.coefficient for r in models.fit_owner_logistic_regression(spark, root, reg).collect()}
    data = models.labeled_features(spark, root).collect()
    x = np.array([r.features for r in data])
    y = np.array([r.label for r in data], dtype=float)
    w = np.array([coefs[f"f{i}"] for i in range(x.shape[1])])
    b = coefs["intercept"]
    s = x.std(axis=0, ddof=1)
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = x.T @ (p - y) / len(y) + reg * w * s**2
    grad_b = np.mean(p - y)
    assert abs(grad_b) < 1e-5
    assert np.max(np.abs(grad_w[s > 0])) < 1e-5


def test_scores_are_sigmoid_of_margin(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    scored = models.score_all_comments(spark, root)
    rows = scored.collect()
    assert all((r.prediction == 1.0) == (r.score > 0.5) for r in rows)
    assert len(rows) == models.labeled_features(spark, root).count()


def test_weighted_split_seed_changes_assignment(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    a = {r.comment_id: r.part for r in evaluation.train_test_split(spark, root, seed=1).collect()}
    b = {r.comment_id: r.part for r in evaluation.train_test_split(spark, root, seed=2).collect()}
    assert a != b and a.keys() == b.keys()


def test_embeddings_have_fixed_length(spark, data_dir):
    rows = models.comment_embeddings(spark, f"{data_dir}/sf0.001").collect()
    assert rows and all(len(r.features) == 24 and None not in r.features for r in rows)


def test_word_vectors_learn_exactly_the_vocabulary(spark, data_dir):
    from pawprint.plans import terms

    root = f"{data_dir}/sf0.001"
    learned = {r.word for r in models.train_word_vectors(spark, root, size=8).collect()}
    vocab = {r.token for r in terms.embedding_vocabulary(spark, root).collect()}
    assert learned == vocab


def test_fitted_classifier_follows_its_table(spark, data_dir, tmp_path):
    for name in ("comment_log", "word_vectors"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    root = str(tmp_path)
    first = models.fitted_classifier(spark, root, "random_forest")[0]
    assert models.fitted_classifier(spark, root, "random_forest")[0] is first
    comments = spark.read.parquet(f"{data_dir}/sf0.001/comment_log.parquet")
    comments.limit(10).write.mode("append").parquet(f"{root}/comment_log.parquet")
    assert models.fitted_classifier(spark, root, "random_forest")[0] is not first


def test_holdout_scores_every_test_comment_with_each_model(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    monkeypatch.setattr(models, "_FITTED", {})
    for grid in ("LR_GRID", "GBT_GRID"):  # one setting each, to keep the search short
        monkeypatch.setattr(models.md, grid, {k: v[:1] for k, v in getattr(models.md, grid).items()})
    test = {r.comment_id for r in models.training_split(spark, root).where("split = 'test'").collect()}
    scored = models.score_holdout(spark, root).collect()
    for name in ("logistic_regression", "random_forest", "boosted_trees"):
        assert {r.comment_id for r in scored if r.model_name == name} == test
    assert len(scored) == 3 * len(test)
    assert {r.model_name for r in models.model_summary(spark, root).collect()} == {r.model_name for r in scored}


def test_curves_of_fitted_models_cover_every_comment(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    monkeypatch.setattr(models, "_FITTED", {})
    for grid in ("LR_GRID", "GBT_GRID"):  # one setting each, to keep the search short
        monkeypatch.setattr(models.md, grid, {k: v[:1] for k, v in getattr(models.md, grid).items()})
    split = models.training_split(spark, root).collect()
    fitted_on = [r.label for r in split if r.split == "train"]
    rows = models.fitted_model_curves(spark, root, points=50).collect()
    for name in ("logistic_regression", "random_forest", "boosted_trees"):
        for part, labels in (("train", fitted_on), ("holdout", [r.label for r in split if r.split != "train"])):
            curve = [r for r in rows if (r.model_name, r.split) == (name, part)]
            lowest = min(curve, key=lambda r: r.threshold)
            assert len(curve) <= 50 and (lowest.tp, lowest.fp) == (sum(labels), len(labels) - sum(labels))
            assert 0 <= curve[0].auc <= 1 and lowest.tpr == lowest.fpr == 1


def test_survey_scores_minimise_the_loss_over_surveyed_users(spark, data_dir):
    from pawprint.functions.values import parse_user_id
    from pawprint.plans.common import labeled
    from pawprint.plans.feed import survey_owner_labels

    root, reg = f"{data_dir}/sf0.01", 0.1
    vectors = {r.comment_id: np.array(r.features) for r in models.comment_embeddings(spark, root).collect()}
    owner = {r.user_id: r.owner for r in survey_owner_labels(spark, root).collect()}
    of = {}
    for r in labeled(spark, root, ("userid",)).select("comment_id", parse_user_id("userid").alias("u")).collect():
        if r.u is not None:
            of.setdefault(r.u, []).append(vectors[r.comment_id])
    got = {r.user_id: r for r in models.survey_owner_scores(spark, root, reg).collect()}
    assert got.keys() == of.keys() and all(got[u].owner == owner.get(u) for u in of)
    users = sorted(of)
    x = np.array([np.mean(of[u], axis=0) for u in users])
    p = np.array([got[u].score for u in users])
    wb, *_ = np.linalg.lstsq(np.column_stack((x, np.ones(len(x)))), np.log(p / (1 - p)), rcond=None)
    assert np.allclose(1 / (1 + np.exp(-(x @ wb[:-1] + wb[-1]))), p, atol=1e-6)
    known = np.array([owner.get(u) is not None for u in users])
    y = np.array([bool(owner.get(u)) for u in users], float)[known]
    error, s = p[known] - y, x[known].std(axis=0, ddof=1)
    assert abs(error.mean()) < 1e-5
    assert np.abs(x[known].T @ error / len(y) + reg * wb[:-1] * s**2).max() < 1e-5


def test_training_features_are_computed_for_training_rows_alone(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    whole = models.training_split(spark, root).where("split = 'train'")
    embedded = []
    mean = models.ft.mean_word_vectors
    monkeypatch.setattr(models.ft, "mean_word_vectors", lambda rows, *a, **k: embedded.append(rows.count()) or mean(rows, *a, **k))
    part = models.training_split(spark, root, part="train")
    assert embedded == [whole.count()]
    assert rows_of(part) == rows_of(whole)


def test_all_classifiers_learn_from_one_copy_of_the_training_rows(spark, data_dir, monkeypatch):
    monkeypatch.setattr(models, "_FITTED", {})
    monkeypatch.setattr(models, "_fit_classifier", lambda name, train, folds: (name, folds))
    read = []
    split = models.training_split
    monkeypatch.setattr(models, "training_split", lambda *a, **k: read.append(k) or split(*a, **k))
    for _ in range(2):
        assert list(models.fitted_models(spark, f"{data_dir}/sf0.001")) == list(models.CLASSIFIERS)
    assert read == [{"part": "train"}]


def test_workflow_compares_on_test_rows_and_scores_every_comment(spark, data_dir, tmp_path, monkeypatch):
    root = f"{data_dir}/sf0.001"
    monkeypatch.setattr(models, "_FITTED", {})
    forest = models._fit_classifier
    monkeypatch.setattr(models, "_fit_classifier", lambda name, train, folds: forest("random_forest", train, folds))
    read = []
    mean = models.ft.mean_word_vectors
    monkeypatch.setattr(models.ft, "mean_word_vectors", lambda rows, *a, **k: read.append(rows.count()) or mean(rows, *a, **k))
    table = models.owner_classifier_workflow(spark, root, out_dir=str(tmp_path)).collect()
    assert sorted(r.model_name for r in table) == sorted(models.CLASSIFIERS)
    every = models.labeled(spark, root, ()).count()
    train, test, scored = read
    assert train + test < every == scored
