"""Feature screening and segment jobs: single-feature ROC AUC (exact and approximate),
the ROC curve of payment recency and churn rates by segment.  Each job takes
``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow import config
from churnflow.functions.columns import category_level
from churnflow.operators.anchors import as_scalar, snapshot_date
from churnflow.operators.model import labelled_rows
from churnflow.operators.ranking import binned_auc, exact_auc, roc_points
from churnflow.plans.features import FEATURES_CTE, feature_table_job
from churnflow.plans.master import MASTER_CTE, master_table
from churnflow.sources.tables import read_table

# Numeric columns of the feature table, in table order (everything but the key, the
# label and the four category columns).
NUMERIC_FEATURES = [
    "bd", "registration_init_time", "total_transactions", "total_payment", "avg_plan_days",
    "total_cancel_count", "promo_transaction_count", "days_since_last_transaction",
    "total_secs_played", "total_unique_songs", "total_songs_played", "total_songs_100_percent",
    "active_days", "active_days_first_half", "total_secs_first_half", "active_days_second_half",
    "total_secs_second_half", "avg_payment_value", "cancel_rate", "promo_ratio",
    "avg_secs_played_daily", "avg_unique_songs_daily", "completion_rate", "uniqueness_rate",
    "secs_trend_ratio", "activity_trend_abs",
]
SEGMENT_DIMENSIONS = ["city", "registered_via", "gender", "age_group"]


def long_features(df: DataFrame, features: list[str], label: str = config.LABEL) -> DataFrame:
    """One row per input row and feature: ``feature``, ``value`` (double) and the label.

    A single projection (``explode`` of an array), so the wide table is read once and
    the ranking that follows shuffles by feature and value.
    """
    return df.select(F.col(label), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features
    ])).alias("_f")).select("_f.feature", "_f.value", label)


def _labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_rows(feature_table_job(spark, tables_dir))


def _for_every_feature(found: DataFrame) -> DataFrame:
    """``feature, rows, auc`` with a row for each numeric feature, also for one without values."""
    names = found.sparkSession.createDataFrame([(c,) for c in NUMERIC_FEATURES], "feature string")
    return names.join(found, "feature", "left").select("feature", F.coalesce("rows", F.lit(0)).alias("rows"), "auc")


def roc_auc_of_feature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of each numeric feature used alone as a churn score."""
    long = long_features(_labelled_features(spark, tables_dir), NUMERIC_FEATURES)
    return _for_every_feature(exact_auc(long, "value", config.LABEL, ["feature"]))


def approx_roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC of each numeric feature from per-feature score quantile bins; ``rows`` is
    exact, ``auc`` approximate, for tables where the exact ranking is too costly."""
    return _for_every_feature(binned_auc(_labelled_features(spark, tables_dir), NUMERIC_FEATURES, config.LABEL))


_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS v, is_churn FROM lab" for c in NUMERIC_FEATURES)

ROC_AUC_OF_FEATURE_SQL = f"""
WITH {FEATURES_CTE},
lab AS (SELECT * FROM features WHERE is_churn IN (0, 1)),
long AS ({_LONG}),
c AS (SELECT feature, v, count(*) FILTER (WHERE is_churn = 1) AS pos, count(*) FILTER (WHERE is_churn = 0) AS neg
      FROM long WHERE v IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY feature ORDER BY v
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM c)
SELECT feature, CAST(coalesce(sum(pos + neg), 0) AS BIGINT) AS rows,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (nb + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc
FROM (VALUES {", ".join(f"('{c}')" for c in NUMERIC_FEATURES)}) AS f(feature) LEFT JOIN w USING (feature)
GROUP BY feature
"""


def roc_curve_of_feature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC curve of days since the last payment used as a churn score."""
    master = labelled_rows(master_table(spark, tables_dir))
    pts = roc_points(master, "days_since_last_transaction", config.LABEL)
    return pts.select(F.col("threshold").cast("long").alias("threshold"), "fpr", "tpr")


ROC_CURVE_OF_FEATURE_SQL = f"""
WITH {MASTER_CTE},
c AS (SELECT days_since_last_transaction AS t, count(*) FILTER (WHERE is_churn = 1) AS pos,
             count(*) FILTER (WHERE is_churn = 0) AS neg
      FROM master WHERE is_churn IN (0, 1) GROUP BY 1),
s AS (SELECT t, sum(pos) OVER (ORDER BY t DESC) AS pge, sum(neg) OVER (ORDER BY t DESC) AS nge,
             sum(pos) OVER () AS p, sum(neg) OVER () AS n FROM c)
SELECT t AS threshold, CASE WHEN n > 0 THEN nge / n::DOUBLE END AS fpr,
       CASE WHEN p > 0 THEN pge / p::DOUBLE END AS tpr
FROM s
"""


def segment_levels(df: DataFrame, dimensions: list[str] = SEGMENT_DIMENSIONS, keep: list[str] | None = None) -> DataFrame:
    """One row per input row and dimension: ``dimension`` and ``level`` (text, NULL
    spelled ``nan``), plus the ``keep`` columns."""
    keep = keep or []
    return df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), category_level(d).alias("level")) for d in dimensions
    ])).alias("_s")).select("_s.dimension", "_s.level", *keep)


def churn_rate_by_segment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate of labelled rows by city, sign-up channel, cleaned gender and age band."""
    rows = segment_levels(_labelled_features(spark, tables_dir), keep=[config.LABEL])
    return (rows.groupBy("dimension", "level")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(config.LABEL) == 1).alias("churners"))
            .withColumn("churn_rate", F.col("churners") / F.col("rows")))


_SEGMENTS = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, coalesce(CAST({d} AS VARCHAR), 'nan') AS level, is_churn FROM lab"
    for d in SEGMENT_DIMENSIONS)

CHURN_RATE_BY_SEGMENT_SQL = f"""
WITH {FEATURES_CTE},
lab AS (SELECT * FROM features WHERE is_churn IN (0, 1)),
s AS ({_SEGMENTS})
SELECT dimension, level, count(*) AS rows, count(*) FILTER (WHERE is_churn = 1) AS churners,
       (count(*) FILTER (WHERE is_churn = 1)) / count(*)::DOUBLE AS churn_rate
FROM s GROUP BY 1, 2
"""


# Tenure bands in whole days from sign-up to the payment snapshot: [lower, upper) and label.
TENURE_BANDS = [(0, 365, "0-1y"), (365, 730, "1-2y"), (730, 1826, "2-5y"), (1826, 3652, "5-10y")]
TENURE_LONG = "10y+"
TENURE_UNKNOWN = "unknown"


def tenure_band(days: Column) -> Column:
    """Band of a tenure in days; missing or negative tenures are ``unknown``."""
    out = F.when(days.isNull() | (days < 0), F.lit(TENURE_UNKNOWN))
    for lower, upper, label in TENURE_BANDS:
        out = out.when((days >= lower) & (days < upper), F.lit(label))
    return out.otherwise(F.lit(TENURE_LONG))


def churn_rate_by_tenure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate of labelled master rows by time since sign-up, measured in days from
    the registration date to the payment snapshot date.  Registration dates that are not
    real calendar dates (or missing) fall in the ``unknown`` band."""
    snapshot = as_scalar(snapshot_date(read_table(spark, tables_dir, "payments")), "snapshot_date")
    master = labelled_rows(master_table(spark, tables_dir))
    reg = F.col("registration_init_time")
    text = F.when(reg == F.floor(reg), reg.cast("long").cast("string"))
    days = F.datediff(snapshot, F.try_to_date(text, "yyyyMMdd"))
    return (master.withColumn("tenure_band", tenure_band(days))
            .groupBy("tenure_band")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(config.LABEL) == 1).alias("churners"))
            .withColumn("churn_rate", F.col("churners") / F.col("rows")))


CHURN_RATE_BY_TENURE_SQL = f"""
WITH {MASTER_CTE},
snap2 AS (SELECT max(CASE WHEN CAST(transaction_date AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE transaction_date END)
                 AS m FROM payments),
t AS (SELECT is_churn,
             date_diff('day', try_strptime(CAST(CAST(registration_init_time AS BIGINT) AS VARCHAR), '%Y%m%d')::DATE,
                       strptime(CAST(CAST(m AS BIGINT) AS VARCHAR), '%Y%m%d')::DATE) AS d
      FROM master, snap2 WHERE is_churn IN (0, 1)),
b AS (SELECT is_churn, CASE WHEN d IS NULL OR d < 0 THEN 'unknown' WHEN d < 365 THEN '0-1y' WHEN d < 730 THEN '1-2y'
                            WHEN d < 1826 THEN '2-5y' WHEN d < 3652 THEN '5-10y' ELSE '10y+' END AS tenure_band FROM t)
SELECT tenure_band, count(*) AS rows, count(*) FILTER (WHERE is_churn = 1) AS churners,
       (count(*) FILTER (WHERE is_churn = 1)) / count(*)::DOUBLE AS churn_rate
FROM b GROUP BY 1
"""


def usual_payment_method(payments: DataFrame) -> DataFrame:
    """Per subscriber, the payment method used most often (ties to the smaller code as
    text); subscribers whose payments all lack a method are absent."""
    counts = (payments.where(F.col(config.KEY).isNotNull() & F.col("payment_method_id").isNotNull())
              .groupBy(config.KEY, "payment_method_id").agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy(config.KEY).agg(
        F.min_by("payment_method_id", F.struct(-F.col("n"), F.col("payment_method_id"))).alias("payment_method"))


def churn_rate_by_payment_method_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn rate of labelled master rows by the subscriber's most used payment method
    (``nan`` for subscribers without one)."""
    master = labelled_rows(master_table(spark, tables_dir)).select(config.KEY, config.LABEL)
    method = usual_payment_method(read_table(spark, tables_dir, "payments"))
    rows = master.join(method, config.KEY, "left").select(
        category_level("payment_method").alias("payment_method"), config.LABEL)
    return (rows.groupBy("payment_method")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(config.LABEL) == 1).alias("churners"))
            .withColumn("churn_rate", F.col("churners") / F.col("rows")))


CHURN_RATE_BY_PAYMENT_METHOD_SQL = f"""
WITH {MASTER_CTE},
c AS (SELECT msno, payment_method_id, count(*) AS n FROM payments
      WHERE payment_method_id IS NOT NULL GROUP BY 1, 2),
u AS (SELECT msno, payment_method_id AS payment_method,
             row_number() OVER (PARTITION BY msno ORDER BY n DESC, payment_method_id) AS k FROM c),
r AS (SELECT coalesce(u.payment_method, 'nan') AS payment_method, m.is_churn
      FROM master m LEFT JOIN u ON m.msno = u.msno AND u.k = 1 WHERE m.is_churn IN (0, 1))
SELECT payment_method, count(*) AS rows, count(*) FILTER (WHERE is_churn = 1) AS churners,
       (count(*) FILTER (WHERE is_churn = 1)) / count(*)::DOUBLE AS churn_rate
FROM r GROUP BY 1
"""
