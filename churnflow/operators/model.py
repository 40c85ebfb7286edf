"""The churn model: feature step, category indexing and a boosted-tree classifier.

The pipeline is ``ChurnFeatureStep`` -> ``CategoryLevels`` -> ``StringIndexer`` ->
``MissingAsConstant`` -> ``BoostedTrees``; it is fitted and saved
as one ``PipelineModel``, so scoring with a loaded model repeats every learned step
(median age, category codes, trees).  Category codes are assigned in ascending text
order and a level not seen in training gets its own code instead of failing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow import config
from churnflow.operators.boosting import BoostedTrees, fit_side_by_side
from churnflow.operators.features import (
    DERIVED_COLUMNS, CategoryLevels, ChurnFeatureStep, MissingAsConstant)

LABEL_COL = "label"


@dataclass(frozen=True)
class BoostingSettings:
    """Settings of the boosted-tree learner.

    A model is fitted on at most ``max_rows`` labelled rows, taken in the order of a seeded
    hash; everything else (features, folds, scores, metrics) covers all rows.
    """

    n_estimators: int = config.N_ESTIMATORS
    learning_rate: float = config.LEARNING_RATE
    num_leaves: int = config.NUM_LEAVES
    random_state: int = config.RANDOM_STATE
    min_rows_per_leaf: int = config.MIN_ROWS_PER_LEAF
    max_bins: int = config.MAX_BINS
    max_rows: int = config.MAX_TRAINING_ROWS

    def identity(self) -> tuple:
        """The settings that change the fitted model (not how the fit is executed)."""
        return (self.n_estimators, self.learning_rate, self.num_leaves, self.random_state,
                self.min_rows_per_leaf, self.max_bins, self.max_rows)

    def as_report(self) -> dict[str, float]:
        return {"n_estimators": float(self.n_estimators), "learning_rate": float(self.learning_rate),
                "num_leaves": float(self.num_leaves), "random_state": float(self.random_state)}


@dataclass(frozen=True)
class ModelColumns:
    """Which columns feed the model, split into categories and numbers."""

    categorical: list[str] = field(default_factory=list)
    numeric: list[str] = field(default_factory=list)

    @property
    def features(self) -> list[str]:
        return self.categorical + self.numeric


def model_columns(master_columns: list[str]) -> ModelColumns:
    """Model inputs for a master table: its columns minus key, label and dates, plus the
    derived columns of the feature step (those whose inputs are present)."""
    base = [c for c in master_columns if c not in config.UNUSED_COLUMNS]
    derived = [c for c in DERIVED_COLUMNS if _derivable(c, master_columns)]
    features = base + [c for c in derived if c not in base]
    categorical = [c for c in features if c in config.CATEGORICAL_COLUMNS]
    numeric = [c for c in features if c not in config.CATEGORICAL_COLUMNS]
    return ModelColumns(categorical, numeric)


_DERIVED_INPUTS = {
    "age_group": ["bd"],
    "avg_payment_value": ["total_payment", "total_transactions"],
    "cancel_rate": ["total_cancel_count", "total_transactions"],
    "promo_ratio": ["promo_transaction_count", "total_transactions"],
    "avg_secs_played_daily": ["total_secs_played", "active_days"],
    "avg_unique_songs_daily": ["total_unique_songs", "active_days"],
    "completion_rate": ["total_songs_100_percent", "total_songs_played"],
    "uniqueness_rate": ["total_unique_songs", "total_songs_played"],
    "secs_trend_ratio": ["total_secs_second_half", "total_secs_first_half"],
    "activity_trend_abs": ["active_days_second_half", "active_days_first_half"],
}


def _derivable(name: str, columns: list[str]) -> bool:
    return all(c in columns for c in _DERIVED_INPUTS[name])


def with_label(df: DataFrame, label: str = config.LABEL) -> DataFrame:
    """Adds the learner's double label column."""
    return df.withColumn(LABEL_COL, F.col(label).cast("double"))


def labelled_rows(master: DataFrame, label: str = config.LABEL) -> DataFrame:
    """Master rows whose label is 0 or 1; the rest cannot train or evaluate a model."""
    return master.where(F.col(label).isin(0, 1))


def _prefix_stages(cols: ModelColumns) -> list:
    levels = [c + "__level" for c in cols.categorical]
    return [
        ChurnFeatureStep(),
        CategoryLevels(inputCols=cols.categorical),
        StringIndexer(inputCols=levels, outputCols=[c + "__code" for c in cols.categorical],
                      stringOrderType="alphabetAsc", handleInvalid="keep"),
        MissingAsConstant(inputCols=cols.numeric, value=-1.0),
    ]


def hash_sample(rows: DataFrame, order: Column, total: int, size: int) -> DataFrame:
    """The ``size`` rows that come first by the hash ``order``, of ``total``.

    Hashes are spread evenly, so the rows below a threshold a little over the wanted share hold
    them all; only those are sorted.
    """
    if total <= size:
        return rows
    share = (size + 8 * size**0.5 + 50) / total
    near = rows.where(order < F.lit(int(-(2**63) + min(share, 1.0) * (2**64 - 2**12)))) if share < 1 else rows
    return near.orderBy(order).limit(size)


def fit_churn_models(trains: list[DataFrame], settings: BoostingSettings = BoostingSettings(),
                     label: str = config.LABEL) -> list[PipelineModel]:
    """Fit the whole pipeline on each of the given sets of labelled rows."""
    return [models[0] for models in fit_variants(trains, [settings], label)]


def fit_variants(trains: list[DataFrame], variants: list[BoostingSettings],
                 label: str = config.LABEL) -> list[list[PipelineModel]]:
    """For each set of labelled rows one model per learner setting, in the order of ``variants``.

    The feature steps are fitted by Spark over all rows of a set, once for all its models; the
    trees of all models are then grown at the same time, each in a task of one job.  The
    variants of a set learn from the same rows, so they share ``random_state`` and ``max_rows``.
    """
    common = variants[0]
    if any((v.random_state, v.max_rows) != (common.random_state, common.max_rows) for v in variants):
        raise ValueError("variants must share random_state and max_rows")

    def prepare(i: int) -> tuple[PipelineModel, list[str], DataFrame]:
        train = trains[i]
        if not train.where(~F.col(label).isin(0, 1) | F.col(label).isNull()).isEmpty():
            raise ValueError(f"training rows must have {label} 0 or 1")
        cols = model_columns([c for c in train.columns if c != LABEL_COL])
        prefix = Pipeline(stages=_prefix_stages(cols)).fit(with_label(train))
        inputs = [c + "__code" for c in cols.categorical] + [c + "__in" for c in cols.numeric]
        rows = prefix.transform(with_label(train)).select(
            F.array(*[F.col(c).cast("double") for c in inputs]).alias("x"), F.col(LABEL_COL).alias("y"))
        sample = hash_sample(rows, F.xxhash64(F.lit(common.random_state), "x", "y"), train.count(), common.max_rows)
        # Fits are numbered by variant first, so that costly variants can be started first.
        fits = F.array(*[F.lit(v * len(trains) + i) for v in range(len(variants))])
        return prefix, inputs, sample.select(F.explode(fits).alias("fit"), "x", "y")

    with ThreadPoolExecutor(max_workers=len(trains)) as pool:
        parts = list(pool.map(prepare, range(len(trains))))
    models = fit_side_by_side(reduce(DataFrame.unionByName, [rows for _, _, rows in parts]), [
        {"n_trees": v.n_estimators, "rate": v.learning_rate, "num_leaves": v.num_leaves, "min_rows": v.min_rows_per_leaf,
         "max_bins": v.max_bins} for v in variants for _ in trains])
    return [[PipelineModel(stages=[*prefix.stages, BoostedTrees(inputCols=inputs, trees=models[v * len(trains) + i])])
             for v in range(len(variants))] for i, (prefix, inputs, _) in enumerate(parts)]


def fit_churn_model(train: DataFrame, settings: BoostingSettings = BoostingSettings(),
                    label: str = config.LABEL) -> PipelineModel:
    """Fit the whole pipeline on labelled rows and return it as one ``PipelineModel``."""
    return fit_churn_models([train], settings, label)[0]


def score(model: PipelineModel, df: DataFrame, keep: list[str] | None = None,
          threshold: float = config.THRESHOLD) -> DataFrame:
    """``keep`` columns of ``df`` plus ``churn_probability`` (class 1) and ``prediction``
    (1 when the probability is above ``threshold``)."""
    keep = list(keep if keep is not None else df.columns)
    scored = model.transform(df)
    p = F.col("churn_probability")
    return scored.select(*keep, p,
                         F.when(p > threshold, 1).otherwise(0).cast("long").alias("prediction"))


def score_by_size(model: PipelineModel, df: DataFrame, keep: list[str], tree_counts: list[int]) -> DataFrame:
    """``keep`` columns of ``df``, ``n_estimators`` and ``score``: each row's churn probability by the
    first trees of the model, one row for each of ``tree_counts``."""
    scored = model.stages[-1].after_trees(PipelineModel(stages=model.stages[:-1]).transform(df), tree_counts)
    return scored.select(*keep, F.explode(F.arrays_zip(
        F.array(*[F.lit(n).cast("long") for n in tree_counts]).alias("n_estimators"), F.col("probabilities").alias("score"))).alias("_by")
    ).select(*keep, "_by.*")


def _feature_names(learner: BoostedTrees) -> list[str]:
    return [c.removesuffix("__code").removesuffix("__in") for c in learner.getOrDefault(learner.inputCols)]


def explain(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``df``, ``churn_probability``, ``base`` and ``contributions``: by how much
    each feature moved the row's log-odds of churn from ``base``, largest first."""
    learner = model.stages[-1]
    names = F.array(*[F.lit(n) for n in _feature_names(learner)])
    explained = learner.explain(model.transform(df))
    pairs = F.zip_with(names, "contributions", lambda n, c: F.struct((-c).alias("down"), n.alias("feature"), c.alias("contribution")))
    return explained.select(*keep, "churn_probability", "base", F.transform(
        F.array_sort(pairs), lambda p: F.struct(p["feature"].alias("feature"), p["contribution"].alias("contribution"))).alias("contributions"))


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Each model input with its share of the total split gain (sums to 1)."""
    learner = model.stages[-1]
    names = _feature_names(learner)
    gains = learner.fitted().gains
    return [(n, float(g / (gains.sum() or 1))) for n, g in zip(names, gains)]
