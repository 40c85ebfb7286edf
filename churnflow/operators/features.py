"""The model's feature step as a ``pyspark.ml`` Estimator / Model pair.

``ChurnFeatureStep.fit`` learns one number, the exact median of plausible ages, with a
distributed rank selection.  ``ChurnFeatureModel.transform`` then imputes ages, bins
them, cleans gender and adds eight ratio and two trend columns, all as built-in Column
expressions.  Derived columns whose inputs are absent are skipped and extra columns
pass through.  Both classes save and load with the rest of a ``PipelineModel``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow import config
from churnflow.functions.columns import (
    age_group, clean_gender, clip, impute_age, missing_as_null, ratio, valid_age)
from churnflow.operators.ranking import exact_median

DERIVED_COLUMNS = ["age_group", "avg_payment_value", "cancel_rate", "promo_ratio",
                   "avg_secs_played_daily", "avg_unique_songs_daily", "completion_rate",
                   "uniqueness_rate", "secs_trend_ratio", "activity_trend_abs"]

# (output, numerator, denominator, clipped to [0, 1])
RATIO_FEATURES = [
    ("avg_payment_value", "total_payment", "total_transactions", False),
    ("cancel_rate", "total_cancel_count", "total_transactions", True),
    ("promo_ratio", "promo_transaction_count", "total_transactions", True),
    ("avg_secs_played_daily", "total_secs_played", "active_days", False),
    ("avg_unique_songs_daily", "total_unique_songs", "active_days", False),
    ("completion_rate", "total_songs_100_percent", "total_songs_played", True),
    ("uniqueness_rate", "total_unique_songs", "total_songs_played", True),
]


class _FeatureParams(Params):
    ageMin = Param(Params._dummy(), "ageMin", "smallest plausible age", TypeConverters.toFloat)
    ageMax = Param(Params._dummy(), "ageMax", "largest plausible age", TypeConverters.toFloat)
    defaultAge = Param(Params._dummy(), "defaultAge", "age used when none is plausible",
                       TypeConverters.toFloat)
    epsilon = Param(Params._dummy(), "epsilon", "added to every ratio denominator",
                    TypeConverters.toFloat)
    trendCap = Param(Params._dummy(), "trendCap", "upper bound of the listening trend ratio",
                     TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(ageMin=config.AGE_MIN, ageMax=config.AGE_MAX, defaultAge=config.DEFAULT_AGE,
                         epsilon=config.EPSILON, trendCap=10.0)


class ChurnFeatureModel(Model, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies the fitted feature step."""

    medianAge = Param(Params._dummy(), "medianAge", "learned median of plausible ages",
                      TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, medianAge: float = config.DEFAULT_AGE, ageMin: float = config.AGE_MIN,
                 ageMax: float = config.AGE_MAX, defaultAge: float = config.DEFAULT_AGE,
                 epsilon: float = config.EPSILON, trendCap: float = 10.0):
        super().__init__()
        self._setDefault(medianAge=config.DEFAULT_AGE)
        self._set(**self._input_kwargs)

    def getMedianAge(self) -> float:
        return self.getOrDefault(self.medianAge)

    def _transform(self, df: DataFrame) -> DataFrame:
        return feature_columns(df, self.getMedianAge(), self.getOrDefault(self.ageMin),
                               self.getOrDefault(self.ageMax), self.getOrDefault(self.epsilon),
                               self.getOrDefault(self.trendCap))


class ChurnFeatureStep(Estimator, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the median plausible age; its model derives the feature columns."""

    @keyword_only
    def __init__(self, *, ageMin: float = config.AGE_MIN, ageMax: float = config.AGE_MAX,
                 defaultAge: float = config.DEFAULT_AGE, epsilon: float = config.EPSILON,
                 trendCap: float = 10.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> ChurnFeatureModel:
        lo, hi = self.getOrDefault(self.ageMin), self.getOrDefault(self.ageMax)
        default = self.getOrDefault(self.defaultAge)
        median = default
        if "bd" in df.columns:
            row = fitted_median_age(df, lo, hi, default).first()
            median = float(row["median_age"])
        return self._copyValues(ChurnFeatureModel(medianAge=median))


def fitted_median_age(df: DataFrame, lo: float = config.AGE_MIN, hi: float = config.AGE_MAX,
                      default: float = config.DEFAULT_AGE) -> DataFrame:
    """One row: ``median_age`` (exact, interpolated) of plausible ``bd`` and ``valid_rows``."""
    valid = df.where(valid_age("bd", lo, hi)).select(missing_as_null("bd").alias("bd"))
    return exact_median(valid, "bd", default).select(
        F.col("median").alias("median_age"), F.col("rows").alias("valid_rows"))


def feature_columns(df: DataFrame, median_age: float, lo: float = config.AGE_MIN,
                    hi: float = config.AGE_MAX, epsilon: float = config.EPSILON,
                    trend_cap: float = 10.0) -> DataFrame:
    """The feature step's output for a given median age (see the module docstring)."""
    cols = set(df.columns)
    replaced: dict = {}
    if "bd" in cols:
        replaced["bd"] = impute_age("bd", median_age, lo, hi)
    if "gender" in cols:
        replaced["gender"] = clean_gender("gender")
    # Two projections: the imputed age is computed once (it may hold a scalar subquery)
    # and the age band reads the projected column.
    base = df.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in df.columns])
    added: list = []
    if "bd" in cols:
        added.append(age_group("bd").alias("age_group"))
    for name, num, den, clipped in RATIO_FEATURES:
        if num in cols and den in cols:
            r = ratio(num, den, epsilon)
            added.append((clip(r, 0.0, 1.0) if clipped else r).alias(name))
    if {"total_secs_second_half", "total_secs_first_half"} <= cols:
        r = clip(ratio("total_secs_second_half", "total_secs_first_half", epsilon), upper=trend_cap)
        added.append(F.coalesce(r, F.lit(0.0)).alias("secs_trend_ratio"))
    if {"active_days_second_half", "active_days_first_half"} <= cols:
        added.append((F.col("active_days_second_half") - F.col("active_days_first_half"))
                     .alias("activity_trend_abs"))
    return base.select("*", *added)


class MissingAsConstant(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Writes ``<c><suffix>`` = ``c`` with NULL and NaN replaced by a constant.

    The tree learner rejects missing numbers, so they are given an out-of-range value
    in the model inputs only; the feature table itself keeps them missing.
    """

    inputCols = Param(Params._dummy(), "inputCols", "numeric columns", TypeConverters.toListString)
    suffix = Param(Params._dummy(), "suffix", "suffix of the output columns", TypeConverters.toString)
    value = Param(Params._dummy(), "value", "replacement for missing values", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, suffix: str = "__in", value: float = -1.0):
        super().__init__()
        self._setDefault(inputCols=[], suffix="__in", value=-1.0)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        v = F.lit(self.getOrDefault(self.value))
        sfx = self.getOrDefault(self.suffix)
        return df.select("*", *[F.coalesce(missing_as_null(c), v).alias(c + sfx)
                                for c in self.getOrDefault(self.inputCols)])


class CategoryLevels(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Writes ``<c><suffix>`` = ``c`` as text with NULL spelled ``nan``, for indexing."""

    inputCols = Param(Params._dummy(), "inputCols", "category columns", TypeConverters.toListString)
    suffix = Param(Params._dummy(), "suffix", "suffix of the output columns", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, suffix: str = "__level"):
        super().__init__()
        self._setDefault(inputCols=[], suffix="__level")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        sfx = self.getOrDefault(self.suffix)
        return df.select("*", *[F.coalesce(F.col(c).cast("string"), F.lit(config.CATEGORY_MISSING))
                                .alias(c + sfx) for c in self.getOrDefault(self.inputCols)])
