"""Model jobs with a small learner (the production settings take minutes per fit):
folds, fold AUCs, out-of-fold scores, metrics, save/load, scoring and importances."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnflow import config
from churnflow.operators.folds import stratified_folds
from churnflow.operators.model import BoostingSettings, fit_churn_model, score
from churnflow.operators.ranking import exact_auc
from churnflow.plans import training
from churnflow.plans.features import feature_table_job
from churnflow.plans.master import master_table
from churnflow.plans.screening import roc_auc_of_feature_job

SMALL = BoostingSettings(n_estimators=8)


@pytest.fixture(scope="module")
def run(spark, data_root):
    return training.train_churn_model(spark, os.path.join(data_root, "sf0.01"), SMALL)


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_folds_are_stratified_and_seeded(spark):
    rows = [(f"p{i}", 1) for i in range(10)] + [(f"n{i}", 0) for i in range(40)]
    df = spark.createDataFrame(rows, "msno string, is_churn long")
    folds = stratified_folds(df, 5, 42, buckets=3).collect()
    sizes = {}
    for r in folds:
        sizes[(r.is_churn, r.fold)] = sizes.get((r.is_churn, r.fold), 0) + 1
    assert all(sizes[(1, f)] == 2 and sizes[(0, f)] == 8 for f in range(1, 6))
    again = {(r.msno, r.fold) for r in stratified_folds(df.repartition(7), 5, 42, buckets=5).collect()}
    assert again == {(r.msno, r.fold) for r in folds}
    other = {(r.msno, r.fold) for r in stratified_folds(df, 5, 7).collect()}
    assert other != again


def test_report_has_every_name(spark, run):
    report = {r.name: r.value for r in run.report(spark).collect()}
    assert set(report) == set(training.REPORT_NAMES)
    assert report["n_splits"] == 5 and report["random_state"] == 42
    master_rows = run.master(spark).count()
    assert report["input_rows"] + report["rejected_rows"] == master_rows
    folds = [report[f"fold_{i}_auc"] for i in range(1, 6)]
    assert report["mean_auc"] == pytest.approx(sum(folds) / 5)


def test_fold_auc_equals_auc_of_held_out_scores(spark, run):
    oof = run.out_of_fold(spark)
    folds = {r.fold: r for r in run.folds(spark).collect()}
    total = oof.count()
    assert sum(r.test_rows for r in folds.values()) == total
    for f, r in folds.items():
        rows = [(x.is_churn, x.score) for x in oof.where(F.col("fold") == f).collect()]
        assert r.auc == pytest.approx(_brute_auc(rows))
        assert r.train_rows + r.test_rows == total


def test_metrics_from_out_of_fold_scores(spark, run):
    oof = run.out_of_fold(spark)
    cm = training.confusion_matrix_of(oof).collect()
    assert len(cm) == 4 and sum(r.rows for r in cm) == oof.count()
    p = training.precision_at(oof).first()
    assert p.positives == oof.where("is_churn = 1").count()
    assert p.precision is None or 0 <= p.precision <= 1
    pts = sorted(training.roc_points(oof, "score", config.LABEL).collect(), key=lambda r: -r.threshold)
    xs = [0.0] + [r.fpr for r in pts]
    ys = [0.0] + [r.tpr for r in pts]
    area = sum((xs[i + 1] - xs[i]) * (ys[i + 1] + ys[i]) / 2 for i in range(len(xs) - 1))
    assert area == pytest.approx(_brute_auc([(r.is_churn, r.score) for r in oof.collect()]))
    assert pts[-1].tpr == 1.0 and pts[-1].fpr == 1.0
    mean = training.mean_fold_auc_of(run.folds(spark)).first()
    assert mean.folds == 5


def test_importances_sum_to_one(spark, run):
    imp = training.feature_importance_of(spark, run.model()).collect()
    assert len(imp) == 30
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert sorted(r.rank for r in imp) == list(range(1, 31))


def test_training_rejects_unlabelled_rows(spark, tables):
    bad = master_table(spark, tables).where("is_churn = -1").limit(1).unionByName(
        master_table(spark, tables).where("is_churn IN (0, 1)").limit(20))
    with pytest.raises(ValueError):
        fit_churn_model(bad, SMALL)


def test_training_beats_best_single_feature(spark, run, tables):
    best = max(r.auc for r in roc_auc_of_feature_job(spark, tables).collect() if r.auc is not None)
    train = training.training_scores(spark, run)
    auc = exact_auc(train, "train_score", config.LABEL).first().auc
    assert auc > best


def test_unseen_category_levels_score(spark, run, tables):
    rows = master_table(spark, tables).limit(5).withColumn("city", F.lit("never-seen-city"))
    out = score(run.model(), rows, [config.KEY]).collect()
    assert len(out) == 5 and all(0 <= r.churn_probability <= 1 for r in out)


def test_history_appends(spark, run):
    hist = spark.read.parquet(training.history_path(run.store))
    assert hist.where(F.col("run_id") == run.run_id).count() == len(training.REPORT_NAMES)
