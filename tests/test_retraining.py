"""Retraining, scoring of open outcomes and explained scores, with a small learner."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnflow import config
from churnflow.operators.boosting import Trees, fit_trees
from churnflow.operators.model import BoostingSettings, explain, hash_sample, score
from churnflow.plans import retraining, training
from churnflow.plans.master import master_table
from churnflow.sources.tables import read_table

SMALL = BoostingSettings(n_estimators=6, learning_rate=0.3)


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_retraining_adds_each_landing_row_once(spark, tables):
    saved = training.saved_run(spark, tables, SMALL)
    first, again = [{r.model: r for r in retraining.retrain(spark, tables, SMALL).collect()} for _ in range(2)]
    assert first == again and [r.chosen for r in first.values()].count(True) == 1
    assert training.saved_run(spark, tables, SMALL) == saved
    # The new labels come from one landing file whose subscribers no other table has.
    master = master_table(spark, tables).where("is_churn in (0, 1)").count()
    assert first["current"].train_rows == master
    lines = read_table(spark, tables, "raw_csv_lines").where("source_file like '%train_v2.csv' and line_no > 1")
    new = sorted({line.strip('"').split(",")[0].strip('"') for (line,) in lines.select("line").collect() if line.split(",")[1] in ("0", "1", "0.0", "1.0")})
    assert first["current"].test_rows >= len(new) // 5 > 0
    assert first["retrained"].train_rows + first["retrained"].test_rows >= master + len(new)
    production = PipelineModel.load(retraining.production_model_path(spark, tables))
    assert score(production, master_table(spark, tables).limit(3)).count() == 3


def test_every_fifth_in_byte_order(spark, scratch):
    keys = [f"{i * 7919 % 1000}é"[: 1 + i % 5] + str(i) for i in range(503)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(9)
    got = {r.k for r in retraining.every_fifth(df, scratch + "/keys").collect()}
    assert got == set(sorted(keys, key=lambda k: k.encode())[4::5])


def test_new_rows_do_not_retrain_the_saved_model(spark, tables, tmp_path):
    folder = str(tmp_path / "tables")
    for t in training.INPUT_TABLES:
        read_table(spark, tables, t).write.parquet(f"{folder}/{t}.parquet")
    saved = training.saved_run(spark, folder, SMALL)
    read_table(spark, tables, "user_logs").limit(5).write.mode("append").parquet(f"{folder}/user_logs.parquet")
    assert training.saved_run(spark, folder, SMALL) == saved
    # Reports on the training describe the present tables, and one table keeps all runs.
    assert training.latest_run(spark, folder, SMALL) != saved
    history = spark.read.parquet(training.history_path(saved.store))
    assert {r["count"] for r in history.groupBy("run_id").count().collect()} == {len(training.REPORT_NAMES)}
    assert history.select("run_id").distinct().count() == 2


def test_contributions_add_up_to_the_score(spark, tables):
    model = training.saved_run(spark, tables, SMALL).model()
    master = master_table(spark, tables)
    rows = explain(model, master, [config.KEY]).collect()
    used = {name for name, gain in training.feature_importance_of(spark, model).select("feature", "importance").collect() if gain > 0}
    assert len(rows) == master.count() and len({r.base for r in rows}) == 1
    for r in rows:
        parts = [(c.feature, c.contribution) for c in r.contributions]
        assert r.base + sum(c for _, c in parts) == pytest.approx(math.log(r.churn_probability / (1 - r.churn_probability)), abs=1e-6)
        assert parts == sorted(parts, key=lambda p: (-p[1], p[0])) and all(c == 0 for f, c in parts if f not in used)


def test_contributions_by_hand():
    # One split of ten rows: 6 go left, 4 right.
    trees = Trees(roots=np.array([0]), feature=np.array([1, -1, -1]), threshold=np.array([2.0, 0, 0]), left=np.array([1, 0, 0]),
                  right=np.array([2, 0, 0]), value=np.array([0.0, -1.0, 1.5]), rows=np.array([10, 6, 4]), gains=np.array([0.0, 1.0]), base=0.5)
    assert trees.expected().tolist() == [0.0, -1.0, 1.5]
    assert trees.contributions(np.array([[9.0, 2.0], [0.0, 3.0]]), trees.expected()).tolist() == [[0, -1.0], [0, 1.5]]
    x = np.random.default_rng(0).normal(size=(300, 3))
    grown = fit_trees(x, (x[:, 0] > 0).astype(float), 3, 0.1, 4, 20)
    assert grown.rows[grown.roots].tolist() == [300] * 3


def test_hash_sample_takes_the_first_rows(spark):
    rows = spark.range(20_000)
    order = F.xxhash64("id")
    assert {r.id for r in hash_sample(rows, order, 20_000, 500).collect()} == {r.id for r in rows.orderBy(order).limit(500).collect()}
    assert hash_sample(rows, order, 20_000, 20_000).count() == 20_000
