"""Training and evaluation of the churn model, and the jobs that read its results.

One training run (:func:`train_churn_model`):

1. builds the master table and writes it under the run's folder (this cuts the plan's
   lineage: every fit below reads the written table, and a lost executor recomputes
   from it, not from the raw tables);
2. keeps rows labelled 0 or 1 (the others are counted as rejected), assigns five
   seeded stratified folds and writes the folded rows;
3. fits the five fold models (feature step and classifier, each on the other four
   folds) and the final model side by side: the trees of all six grow in one Spark job,
   each on a bounded, seeded sample of its labelled rows;
4. scores every held-out fold, computes exact fold AUCs and their unweighted mean;
5. saves the final model (feature step, category codes and trees as one
   ``PipelineModel``) with one example input row, writes the run's report and appends
   it to the run-history table.

The runs of one table folder and one set of learner settings share a model store, and all
runs of the folder one history table.  Scoring takes the last saved model, whatever the
tables hold by now.  Jobs that report on the training itself take the last run on the
present input files.  Either trains only if there is no such run.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow import config
from churnflow.operators.folds import stratified_folds
from churnflow.operators.model import BoostingSettings, fit_churn_models, labelled_rows, score
from churnflow.operators.ranking import exact_auc, roc_points
from churnflow.plans.common import folder_key, input_fingerprint, log
from churnflow.storage import list_names, touch
from churnflow.plans.master import example_row, master_table, write_master
from churnflow.session import stable_dir
from churnflow.sources.tables import table_path

INPUT_TABLES = ["churn_labels", "members", "payments", "user_logs"]
REPORT_NAMES = (["input_rows", "rejected_rows", "n_splits", "random_state", "n_estimators",
                 "learning_rate", "num_leaves"] + [f"fold_{i}_auc" for i in range(1, 6)] + ["mean_auc"])

# Models fitted in this process, by run folder, so a job can compare a freshly fitted
# model with its saved copy.
_FITTED: dict[str, PipelineModel] = {}


@dataclass(frozen=True)
class TrainingRun:
    """Where one completed run keeps its results."""

    run_id: str
    store: str

    @property
    def run_dir(self) -> str:
        return f"{self.store}/runs/{self.run_id}"

    @property
    def model_path(self) -> str:
        return f"{self.run_dir}/model"

    def model(self) -> PipelineModel:
        return self.fitted() or PipelineModel.load(self.model_path)

    def fitted(self) -> PipelineModel | None:
        """The model as it was fitted, if this process did it."""
        return _FITTED.get(self.run_dir)

    def report(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.run_dir}/report.parquet")

    def folds(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.run_dir}/folds.parquet")

    def out_of_fold(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.run_dir}/out_of_fold.parquet")

    def master(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.run_dir}/master.parquet")

    def training_rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.run_dir}/folded.parquet")


def model_store(spark: SparkSession, tables_dir: str, settings: BoostingSettings,
                k: int = config.N_SPLITS, seed: int = config.RANDOM_STATE) -> str:
    """The model store of one table folder and learner settings."""
    return f"{stable_dir(spark, 'models', folder_key(tables_dir))}/{folder_key(repr((settings.identity(), k, seed)))}"


def history_path(store: str) -> str:
    """The history table of all runs on one table folder."""
    return f"{store.rpartition('/')[0]}/run_history.parquet"


def _inputs(spark: SparkSession, tables_dir: str) -> str:
    """What the input files are like now."""
    return input_fingerprint(spark, [table_path(tables_dir, t) for t in INPUT_TABLES])


def _completed(spark: SparkSession, store: str, inputs: str | None = None) -> TrainingRun | None:
    """The last completed run of a store (on the given inputs)."""
    names = [n.split("-") for n in sorted(list_names(spark, f"{store}/completed"))]
    runs = [run_id for _, run_id, of in names if inputs in (None, of)]
    return TrainingRun(runs[-1], store) if runs else None


def train_churn_model(spark: SparkSession, tables_dir: str, settings: BoostingSettings = BoostingSettings(),
                      k: int = config.N_SPLITS, seed: int = config.RANDOM_STATE,
                      history: str | None = None) -> TrainingRun:
    """Cross-validate, refit, save and report one training run (see the module docstring)."""
    return train_on_master(spark, master_table(spark, tables_dir), model_store(spark, tables_dir, settings, k, seed),
                           _inputs(spark, tables_dir), settings, k, seed, history)


def train_on_master(spark: SparkSession, master: DataFrame, store: str, inputs: str, settings: BoostingSettings = BoostingSettings(),
                    k: int = config.N_SPLITS, seed: int = config.RANDOM_STATE, history: str | None = None) -> TrainingRun:
    """One training run on a master table, kept in ``store``; ``inputs`` tells its input files apart."""
    run = TrainingRun(uuid.uuid4().hex, store)
    total_rows, _ = write_master(master, f"{run.run_dir}/master.parquet")
    used = labelled_rows(run.master(spark))
    stratified_folds(used, k, seed).write.mode("overwrite").parquet(f"{run.run_dir}/folded.parquet")
    folded = run.training_rows(spark).persist()
    try:
        input_rows = folded.count()
        if input_rows == 0:
            raise ValueError("no master row is labelled 0 or 1")

        final, *held_out = fit_churn_models(
            [folded.drop("fold")] + [folded.where(F.col("fold") != i).drop("fold") for i in range(1, k + 1)], settings)
        fold_models = dict(enumerate(held_out, 1))

        scored = None
        for i, model in fold_models.items():
            part = score(model, folded.where(F.col("fold") == i), [config.KEY, config.LABEL, "fold"])
            part = part.select(config.KEY, config.LABEL, "fold", F.col("churn_probability").alias("score"))
            scored = part if scored is None else scored.unionByName(part)
        scored.write.mode("overwrite").parquet(f"{run.run_dir}/out_of_fold.parquet")
        oof = run.out_of_fold(spark)
        sizes = folded.groupBy("fold").agg(F.count(F.lit(1)).alias("test_rows"))
        fold_auc = exact_auc(oof, "score", config.LABEL, ["fold"]).select("fold", "auc")
        folds = (sizes.join(fold_auc, "fold", "left")
                 .select(F.col("fold").cast("long").alias("fold"),
                         (F.lit(input_rows) - F.col("test_rows")).cast("long").alias("train_rows"),
                         F.col("test_rows").cast("long").alias("test_rows"), "auc"))
        folds.write.mode("overwrite").parquet(f"{run.run_dir}/folds.parquet")
        aucs = {r.fold: r.auc for r in run.folds(spark).collect()}

        final.write().overwrite().save(run.model_path)
        _FITTED[run.run_dir] = final
        features = [c for c in run.master(spark).columns if c not in config.UNUSED_COLUMNS]
        example_row(used, features).write.mode("overwrite").parquet(f"{run.run_dir}/input_example.parquet")
    finally:
        folded.unpersist()

    values = {"input_rows": input_rows, "rejected_rows": total_rows - input_rows, "n_splits": k,
              **settings.as_report(), "random_state": seed}
    for i in range(1, k + 1):
        values[f"fold_{i}_auc"] = aucs.get(i)
    fold_values = [aucs.get(i) for i in range(1, k + 1)]
    values["mean_auc"] = (sum(fold_values) / k) if all(v is not None for v in fold_values) else None
    report = spark.createDataFrame([(n, None if v is None else float(v)) for n, v in values.items()],
                                   "name STRING, value DOUBLE")
    report.write.mode("overwrite").parquet(f"{run.run_dir}/report.parquet")
    report.select(F.lit(run.run_id).alias("run_id"), "name", "value").write.mode("append").parquet(
        history or history_path(store))
    # The completion marker is created last, in one atomic step: a run is visible to
    # readers only once complete, and markers are never rewritten.
    touch(spark, f"{store}/completed/{time.time_ns():020d}-{run.run_id}-{inputs}")
    log.info("training run %s: mean AUC %s over %d rows", run.run_id, values["mean_auc"], input_rows)
    return run


def latest_run(spark: SparkSession, tables_dir: str, settings: BoostingSettings = BoostingSettings(),
               k: int = config.N_SPLITS, seed: int = config.RANDOM_STATE) -> TrainingRun:
    """The last completed run on the present input files, training one if needed."""
    done = _completed(spark, model_store(spark, tables_dir, settings, k, seed), _inputs(spark, tables_dir))
    return done or train_churn_model(spark, tables_dir, settings, k, seed)


def saved_run(spark: SparkSession, tables_dir: str, settings: BoostingSettings = BoostingSettings(),
              k: int = config.N_SPLITS, seed: int = config.RANDOM_STATE) -> TrainingRun:
    """The run that saved the last model, whatever the tables hold now; trains only if no
    model was ever saved."""
    return _completed(spark, model_store(spark, tables_dir, settings, k, seed)) or train_churn_model(spark, tables_dir, settings, k, seed)


# -- jobs ------------------------------------------------------------------------------


def train_churn_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run one training and return its report (parameters, row counts, fold AUCs)."""
    return train_churn_model(spark, tables_dir).report(spark)


def training_run_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report rows of every training run on this table folder, tagged with the run id (a
    run is made first if there is none)."""
    return spark.read.parquet(history_path(saved_run(spark, tables_dir).store)).select("run_id", "name", "value")


def stratified_folds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled master rows with their fold (five folds, seed 42)."""
    used = labelled_rows(master_table(spark, tables_dir))
    return stratified_folds(used).select(config.KEY, config.LABEL, "fold")


def cross_validate_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows used and held-out exact ROC AUC of each fold of the latest run."""
    return latest_run(spark, tables_dir).folds(spark)


def out_of_fold_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each labelled row's churn probability from the fold model that never saw it."""
    return latest_run(spark, tables_dir).out_of_fold(spark)


def mean_fold_auc_of(folds: DataFrame) -> DataFrame:
    """The plain mean of the fold AUCs, each fold weighted equally."""
    return folds.agg(F.count(F.lit(1)).alias("folds"), F.avg("auc").alias("mean_auc"))


def mean_fold_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unweighted mean of the five fold AUCs."""
    return mean_fold_auc_of(latest_run(spark, tables_dir).folds(spark))


def confusion_matrix_of(scored: DataFrame, score_col: str = "score", threshold: float = config.THRESHOLD) -> DataFrame:
    """Rows per true label (0, 1) and predicted class (0, 1), zero cells included."""
    pred = F.when(F.col(score_col) > threshold, 1).otherwise(0).cast("long")
    counts = scored.groupBy(F.col(config.LABEL).cast("long").alias(config.LABEL), pred.alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows"))
    cells = scored.sparkSession.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)],
                                                f"{config.LABEL} BIGINT, prediction BIGINT")
    return (cells.join(counts, [config.LABEL, "prediction"], "left")
            .select(config.LABEL, "prediction", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The confusion matrix of the out-of-fold churn scores at threshold 0.5."""
    return confusion_matrix_of(latest_run(spark, tables_dir).out_of_fold(spark))


def precision_at_threshold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of the out-of-fold predictions at threshold 0.5."""
    return precision_at(latest_run(spark, tables_dir).out_of_fold(spark))


def precision_at(oof: DataFrame, t: float = config.THRESHOLD) -> DataFrame:
    """tp, fp, positives, precision and recall of ``score > t``."""
    pos = F.col("score") > t
    agg = oof.agg(F.count_if(pos & (F.col(config.LABEL) == 1)).alias("tp"),
                  F.count_if(pos & (F.col(config.LABEL) == 0)).alias("fp"),
                  F.count_if(F.col(config.LABEL) == 1).alias("positives"))
    return agg.select(F.lit(t).alias("threshold"), "tp", "fp", "positives",
                      F.try_divide(F.col("tp"), (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
                      F.try_divide(F.col("tp"), F.col("positives").cast("double")).alias("recall"))


def model_roc_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC curve of the pooled out-of-fold scores."""
    return roc_points(latest_run(spark, tables_dir).out_of_fold(spark), "score", config.LABEL).select(
        "threshold", "fpr", "tpr")


def feature_importance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final model's features ranked by their share of the total split gain."""
    return feature_importance_of(spark, latest_run(spark, tables_dir).model())


def feature_importance_of(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Model features with their importance and rank (ties broken by name)."""
    from churnflow.operators.model import feature_importances
    pairs = feature_importances(model)
    ordered = sorted(pairs, key=lambda p: (-p[1], p[0]))
    rows = [(name, weight, i + 1) for i, (name, weight) in enumerate(ordered)]
    return spark.createDataFrame(rows, "feature STRING, importance DOUBLE, rank BIGINT")


def train_boosted_trees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final model's churn probability for every row it was trained on."""
    return training_scores(spark, latest_run(spark, tables_dir))


def training_scores(spark: SparkSession, run: TrainingRun) -> DataFrame:
    """The run's final model applied to its own training rows."""
    rows = run.training_rows(spark).drop("fold")
    return score(run.model(), rows, [config.KEY, config.LABEL]).select(
        config.KEY, config.LABEL, F.col("churn_probability").alias("train_score"))


def input_example_of_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The example input row saved with the latest model."""
    run = latest_run(spark, tables_dir)
    return spark.read.parquet(f"{run.run_dir}/input_example.parquet")
