"""Jobs of the feature step: ages, gender, ratios, trends, the feature table and its
category codes.  Each job takes ``(spark, tables_dir)`` and returns a DataFrame; the SQL
constants state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnflow import config
from churnflow.functions.columns import (
    age_group, category_level, clean_gender, impute_age, label_to_integer, missing_as_null, valid_age)
from churnflow.operators.features import feature_columns, fitted_median_age
from churnflow.operators.master import join_members
from churnflow.operators.model import labelled_rows
from churnflow.plans.common import sql_num
from churnflow.plans.master import MASTER_CTE, master_table
from churnflow.sources.tables import read_inputs, read_table

CATEGORY_FEATURES = ["city", "gender", "registered_via", "age_group"]


def median_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The age used for imputation, learned over the label-member rows."""
    inputs = read_inputs(spark, tables_dir)
    return fitted_median_age(join_members(inputs.labels, inputs.members).select("bd"))


_VALID_BD = f"{sql_num('bd')} BETWEEN 10 AND 90"

MEDIAN_AGE_SQL = f"""
SELECT CAST(coalesce(median(m.bd) FILTER (WHERE {_VALID_BD.replace('bd', 'm.bd')}), 28.0) AS DOUBLE) AS median_age,
       count(*) FILTER (WHERE {_VALID_BD.replace('bd', 'm.bd')}) AS valid_rows
FROM churn_labels l LEFT JOIN members m ON l.msno = m.msno
"""


def approx_median_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median of plausible ages over the label-member rows (rank error at
    most 1/10000 of the rows), for tables too large for an exact selection."""
    inputs = read_inputs(spark, tables_dir)
    rows = join_members(inputs.labels, inputs.members).where(valid_age("bd"))
    return rows.agg(
        F.coalesce(F.percentile_approx(missing_as_null("bd"), 0.5, 10000),
                   F.lit(config.DEFAULT_AGE)).cast("double").alias("approx_median_age"),
        F.count(F.lit(1)).alias("valid_rows"))


def valid_ages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member rows with a plausible age (10 to 90 inclusive)."""
    return read_table(spark, tables_dir, "members").where(valid_age("bd")).select(
        "msno", "city", "bd", "gender", "registered_via", "registration_init_time")


VALID_AGES_SQL = f"""
SELECT msno, city, bd, gender, registered_via, registration_init_time FROM members WHERE {_VALID_BD}
"""


def _member_median(members: DataFrame):
    return fitted_median_age(members).select("median_age").scalar()


def impute_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member row with its age imputed by the median of plausible member ages."""
    members = read_table(spark, tables_dir, "members")
    return members.select("msno", "bd", impute_age("bd", _member_median(members)).alias("bd_imputed"))


_MEMBER_MEDIAN = f"""
med AS (SELECT CAST(coalesce(median(bd) FILTER (WHERE {_VALID_BD}), 28.0) AS DOUBLE) AS m FROM members),
imp AS (SELECT members.*, CASE WHEN {_VALID_BD} THEN bd ELSE m END AS bd_imputed FROM members, med)"""

IMPUTE_AGE_SQL = f"""
WITH {_MEMBER_MEDIAN}
SELECT msno, bd, bd_imputed FROM imp
"""


def age_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member row's imputed age and its age band."""
    members = read_table(spark, tables_dir, "members")
    imputed = impute_age("bd", _member_median(members))
    return members.select("msno", imputed.alias("bd_imputed"), age_group(imputed).alias("age_group"))


def _sql_age_group(c: str) -> str:
    return (f"CASE WHEN {c} >= 0 AND {c} < 18 THEN '0-18' WHEN {c} >= 18 AND {c} < 25 THEN '19-25' "
            f"WHEN {c} >= 25 AND {c} < 35 THEN '26-35' WHEN {c} >= 35 AND {c} < 50 THEN '36-50' "
            f"WHEN {c} >= 50 AND {c} < 80 THEN '51-80' ELSE 'Unknown' END")


AGE_GROUP_SQL = f"""
WITH {_MEMBER_MEDIAN}
SELECT msno, bd_imputed, {_sql_age_group('bd_imputed')} AS age_group FROM imp
"""


def clean_gender_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member row's gender lower-cased, ``unknown`` when missing."""
    members = read_table(spark, tables_dir, "members")
    return members.select("msno", clean_gender("gender").alias("gender_clean"))


CLEAN_GENDER_SQL = """
SELECT msno, lower(coalesce(gender, 'unknown')) AS gender_clean FROM members
"""

# -- the feature table ---------------------------------------------------------------------


def feature_table(master: DataFrame) -> DataFrame:
    """The feature step fitted and applied on the same rows (median over all of them)."""
    return feature_columns(master, fitted_median_age(master).select("median_age").scalar())


def master_ages(spark: SparkSession, tables_dir: str, labelled_only: bool = False) -> DataFrame:
    """The ``bd`` column of the master rows, from labels and members alone.

    The master table left-joins one-row-per-subscriber rollups onto the label-member
    rows, so its ages are exactly those of the label-member join; the median needs no
    rollup.
    """
    inputs = read_inputs(spark, tables_dir)
    rows = join_members(inputs.labels, inputs.members)
    if labelled_only:
        rows = rows.where(label_to_integer("is_churn").isin(0, 1))
    return rows.select("bd")


def feature_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master table with imputed ages, age bands, clean gender, ratios and trends."""
    median = fitted_median_age(master_ages(spark, tables_dir)).select("median_age").scalar()
    return feature_columns(master_table(spark, tables_dir), median)


def _r(a: str, b: str) -> str:
    return f"(CAST({a} AS DOUBLE) / (CAST({b} AS DOUBLE) + 0.000001::DOUBLE))"


def _clip01(e: str) -> str:
    return f"(CASE WHEN {e} < 0 THEN 0.0 WHEN {e} > 1 THEN 1.0 ELSE {e} END)"


_RATIOS = f"""
       {_r('total_payment', 'total_transactions')} AS avg_payment_value,
       {_clip01(_r('total_cancel_count', 'total_transactions'))} AS cancel_rate,
       {_clip01(_r('promo_transaction_count', 'total_transactions'))} AS promo_ratio,
       {_r('total_secs_played', 'active_days')} AS avg_secs_played_daily,
       {_r('total_unique_songs', 'active_days')} AS avg_unique_songs_daily,
       {_clip01(_r('total_songs_100_percent', 'total_songs_played'))} AS completion_rate,
       {_clip01(_r('total_unique_songs', 'total_songs_played'))} AS uniqueness_rate,
       coalesce(CASE WHEN {_r('total_secs_second_half', 'total_secs_first_half')} > 10 THEN 10.0
                     ELSE {_r('total_secs_second_half', 'total_secs_first_half')} END, 0.0) AS secs_trend_ratio,
       active_days_second_half - active_days_first_half AS activity_trend_abs"""

FEATURES_CTE = f"""{MASTER_CTE},
fmed AS (SELECT CAST(coalesce(median(bd) FILTER (WHERE {_VALID_BD}), 28.0) AS DOUBLE) AS m FROM master),
features AS (
  SELECT msno, is_churn, city, bd_new AS bd, lower(coalesce(gender, 'unknown')) AS gender, registered_via,
         registration_init_time, total_transactions, total_payment, avg_plan_days, total_cancel_count,
         promo_transaction_count, days_since_last_transaction, total_secs_played, total_unique_songs,
         total_songs_played, total_songs_100_percent, active_days, active_days_first_half,
         total_secs_first_half, active_days_second_half, total_secs_second_half,
         {_sql_age_group('bd_new')} AS age_group, {_RATIOS}
  FROM (SELECT master.*, CASE WHEN {_VALID_BD} THEN bd ELSE m END AS bd_new FROM master, fmed))"""

FEATURE_TABLE_SQL = f"""
WITH {FEATURES_CTE}
SELECT * FROM features
"""


def payment_ratios_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per master row: payment per transaction, cancellation rate, promotion ratio."""
    return feature_columns(master_table(spark, tables_dir), config.DEFAULT_AGE).select(
        "msno", "avg_payment_value", "cancel_rate", "promo_ratio")


PAYMENT_RATIOS_SQL = f"""
WITH {FEATURES_CTE}
SELECT msno, avg_payment_value, cancel_rate, promo_ratio FROM features
"""


def usage_ratios_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per master row: seconds and unique songs per active day, completion and
    uniqueness rates."""
    return feature_columns(master_table(spark, tables_dir), config.DEFAULT_AGE).select(
        "msno", "avg_secs_played_daily", "avg_unique_songs_daily", "completion_rate", "uniqueness_rate")


USAGE_RATIOS_SQL = f"""
WITH {FEATURES_CTE}
SELECT msno, avg_secs_played_daily, avg_unique_songs_daily, completion_rate, uniqueness_rate FROM features
"""


def trend_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per master row: recent-over-older listening ratio (capped at 10) and the signed
    change in active days."""
    return feature_columns(master_table(spark, tables_dir), config.DEFAULT_AGE).select(
        "msno", "secs_trend_ratio", "activity_trend_abs")


TREND_FEATURES_SQL = f"""
WITH {FEATURES_CTE}
SELECT msno, secs_trend_ratio, activity_trend_abs FROM features
"""

# -- categories ------------------------------------------------------------------------------


def category_levels(features: DataFrame, columns: list[str] = CATEGORY_FEATURES) -> DataFrame:
    """Rows per (column, level), levels being text with NULL spelled ``nan``."""
    stacked = features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), category_level(c).alias("level")) for c in columns
    ])).alias("_cl")).select("_cl.*")
    return stacked.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))


def encode_categories(features: DataFrame, columns: list[str] = CATEGORY_FEATURES) -> DataFrame:
    """Category codes: each column's levels numbered from 0 in ascending text order
    (byte order of UTF-8, the same as code point order).  An unseen level later gets
    the column's level count."""
    levels = category_levels(features, columns)
    code = F.row_number().over(Window.partitionBy("column_name").orderBy("level")) - 1
    return levels.select("column_name", "level", code.cast("long").alias("category_index"), "rows")


def encode_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category codes of city, gender, registered_via and age_group on the feature table."""
    return encode_categories(feature_table_job(spark, tables_dir))


ENCODE_CATEGORIES_SQL = f"""
WITH {FEATURES_CTE},
lv AS (
  SELECT 'city' AS column_name, coalesce(city, 'nan') AS level FROM features
  UNION ALL SELECT 'gender', coalesce(gender, 'nan') FROM features
  UNION ALL SELECT 'registered_via', coalesce(registered_via, 'nan') FROM features
  UNION ALL SELECT 'age_group', coalesce(age_group, 'nan') FROM features),
c AS (SELECT column_name, level, count(*) AS rows FROM lv GROUP BY 1, 2)
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS BIGINT) AS category_index,
       rows
FROM c
"""


def fitted_feature_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the feature step learns on the labelled master rows: the median age and the
    number of levels of each category column."""
    rows = labelled_rows(master_table(spark, tables_dir))
    median = fitted_median_age(master_ages(spark, tables_dir, labelled_only=True)).select("median_age").scalar()
    feats = feature_columns(rows.select(*CATEGORY_FEATURES[:3], "bd"), median)
    counts = feats.agg(*[F.count_distinct(category_level(c)).alias(f"{c}_levels")
                         for c in CATEGORY_FEATURES])
    return counts.select(median.alias("median_age"), *[f"{c}_levels" for c in CATEGORY_FEATURES])


FITTED_FEATURE_STATE_SQL = f"""
WITH {MASTER_CTE},
lab AS (SELECT * FROM master WHERE is_churn IN (0, 1)),
med AS (SELECT CAST(coalesce(median(bd) FILTER (WHERE {_VALID_BD}), 28.0) AS DOUBLE) AS m FROM lab),
f AS (SELECT lab.*, lower(coalesce(gender, 'unknown')) AS g,
             {_sql_age_group(f'CASE WHEN {_VALID_BD} THEN bd ELSE m END')} AS ag
      FROM lab, med)
SELECT (SELECT m FROM med) AS median_age,
       count(DISTINCT coalesce(city, 'nan')) AS city_levels,
       count(DISTINCT g) AS gender_levels,
       count(DISTINCT coalesce(registered_via, 'nan')) AS registered_via_levels,
       count(DISTINCT ag) AS age_group_levels
FROM f
"""


def select_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's input columns: master columns minus key, label and date columns."""
    columns = master_table(spark, tables_dir).columns
    kept = [c for c in columns if c not in config.UNUSED_COLUMNS]
    rows = [(i + 1, c, c in config.MASTER_CATEGORICAL) for i, c in enumerate(kept)]
    return spark.createDataFrame(rows, "position BIGINT, column_name STRING, categorical BOOLEAN")
