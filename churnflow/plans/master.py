"""Jobs over the four churn inputs of a table folder: anchors, rollups, joins and the
master table.  Each job takes ``(spark, tables_dir)`` and returns a DataFrame.

The SQL constants state the same results for DuckDB over views named like the tables;
the test suite compares each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from churnflow import config
from churnflow.functions.columns import daily_song_total, label_to_integer, missing_as_null, promo_flag
from churnflow.operators.anchors import as_scalar, cutoff_number, snapshot_date, usage_cutoff
from churnflow.operators.master import build_master, fill_and_cast, join_members, join_unfilled
from churnflow.operators.rollups import (
    days_since, parse_log_dates, parse_payment_dates, period_rollup, period_split,
    transaction_rollup, usage_rollup)
from churnflow.plans.common import folder_key, log, sql_num
from churnflow.session import stable_dir
from churnflow.sources.tables import read_inputs, read_table

# -- anchors ------------------------------------------------------------------------


def snapshot_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment snapshot date: the latest payment date of the whole table."""
    return snapshot_date(read_table(spark, tables_dir, "payments"))


SNAPSHOT_DATE_SQL = f"""
SELECT strptime(CAST(CAST(max({sql_num('transaction_date')}) AS BIGINT) AS VARCHAR),
                '%Y%m%d')::DATE AS snapshot_date
FROM payments
"""


def usage_cutoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest log date and the listening cutoff 15 days before it."""
    return usage_cutoff(read_table(spark, tables_dir, "user_logs"))


USAGE_CUTOFF_SQL = f"""
WITH d AS (
  SELECT max(strptime(CAST(CAST({sql_num('date')} AS BIGINT) AS VARCHAR), '%Y%m%d')::DATE) AS latest
  FROM user_logs)
SELECT latest AS latest_log_date, CAST(latest - 15 AS DATE) AS cutoff_date FROM d
"""

# -- per-row columns ------------------------------------------------------------------


def promo_flag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment with ``is_promo`` = 1 when nothing was paid."""
    p = read_table(spark, tables_dir, "payments")
    return p.select("msno", "transaction_date", "actual_amount_paid",
                    promo_flag("actual_amount_paid").alias("is_promo"))


PROMO_FLAG_SQL = f"""
SELECT msno, transaction_date, actual_amount_paid,
       CAST(CASE WHEN {sql_num('actual_amount_paid')} = 0 THEN 1 ELSE 0 END AS BIGINT) AS is_promo
FROM payments
"""


def daily_song_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log row with the sum of its five play-length counters."""
    logs = read_table(spark, tables_dir, "user_logs")
    return logs.select("msno", "date", daily_song_total().alias("total_songs_daily"))


DAILY_SONG_TOTAL_SQL = f"""
SELECT msno, date,
       {sql_num('num_25')} + {sql_num('num_50')} + {sql_num('num_75')}
       + {sql_num('num_985')} + {sql_num('num_100')} AS total_songs_daily
FROM user_logs
"""


def label_to_integer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label row with its label as an integer, -1 when missing."""
    labels = read_table(spark, tables_dir, "churn_labels")
    return labels.select("msno", label_to_integer("is_churn").alias("is_churn"))


LABEL_TO_INTEGER_SQL = f"""
SELECT msno, CAST(coalesce(trunc({sql_num('is_churn')}), -1) AS BIGINT) AS is_churn
FROM churn_labels
"""


def parse_yyyymmdd_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct log and payment date number with its calendar date."""
    logs = read_table(spark, tables_dir, "user_logs")
    payments = read_table(spark, tables_dir, "payments")
    return (parse_log_dates(logs).select(F.lit("user_logs.date").alias("source"), "value", "parsed")
            .unionByName(parse_payment_dates(payments)
                         .select(F.lit("payments.transaction_date").alias("source"), "value", "parsed")))


PARSE_YYYYMMDD_SQL = f"""
WITH v AS (
  SELECT DISTINCT 'user_logs.date' AS source, {sql_num('date')} AS value FROM user_logs
  UNION
  SELECT DISTINCT 'payments.transaction_date', {sql_num('transaction_date')} FROM payments)
SELECT source, value, strptime(CAST(CAST(value AS BIGINT) AS VARCHAR), '%Y%m%d')::DATE AS parsed
FROM v WHERE value IS NOT NULL
"""


def period_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated log row tagged ``older`` or ``recent`` around the usage cutoff."""
    logs = read_table(spark, tables_dir, "user_logs")
    return period_split(logs, cutoff_number(logs)).select("msno", "date", "total_secs", "period")


_LOG_DATES = f"""
logs AS (
  SELECT *, strptime(CAST(CAST({sql_num('date')} AS BIGINT) AS VARCHAR), '%Y%m%d')::DATE AS d
  FROM user_logs),
cut AS (SELECT max(d) - 15 AS cutoff FROM logs)"""

PERIOD_SPLIT_SQL = f"""
WITH {_LOG_DATES}
SELECT msno, date, total_secs, CASE WHEN d < cutoff THEN 'older' ELSE 'recent' END AS period
FROM logs, cut WHERE d IS NOT NULL
"""

# -- rollups --------------------------------------------------------------------------


def transaction_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-subscriber payment rollup."""
    return transaction_rollup(read_table(spark, tables_dir, "payments"))


PAYMENTS_CTE = f"""
pay AS (
  SELECT msno, payment_method_id,
         {sql_num('payment_plan_days')} AS plan_days,
         {sql_num('actual_amount_paid')} AS paid,
         {sql_num('is_cancel')} AS cancel,
         {sql_num('transaction_date')} AS tdate
  FROM payments),
snap AS (SELECT strptime(CAST(CAST(max(tdate) AS BIGINT) AS VARCHAR), '%Y%m%d')::DATE AS snapshot FROM pay),
tx AS (
  SELECT msno, count(payment_method_id) AS total_transactions, coalesce(sum(paid), 0) AS total_payment,
         avg(plan_days) AS avg_plan_days, coalesce(sum(cancel), 0) AS total_cancel_count,
         count(*) FILTER (WHERE paid = 0) AS promo_transaction_count,
         strptime(CAST(CAST(max(tdate) AS BIGINT) AS VARCHAR), '%Y%m%d')::DATE AS last_transaction_date
  FROM pay GROUP BY msno)"""

TRANSACTION_ROLLUP_SQL = f"""
WITH {PAYMENTS_CTE}
SELECT msno, total_transactions, CAST(total_payment AS DOUBLE) AS total_payment, avg_plan_days,
       CAST(total_cancel_count AS DOUBLE) AS total_cancel_count, promo_transaction_count,
       last_transaction_date
FROM tx
"""


def days_since_last_payment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber, days from their last payment to the snapshot date."""
    payments = read_table(spark, tables_dir, "payments")
    snapshot = as_scalar(snapshot_date(payments), "snapshot_date")
    return transaction_rollup(payments).select(
        "msno", days_since(snapshot).alias("days_since_last_transaction"))


DAYS_SINCE_LAST_PAYMENT_SQL = f"""
WITH {PAYMENTS_CTE}
SELECT msno, CAST(date_diff('day', last_transaction_date, snapshot) AS BIGINT) AS days_since_last_transaction
FROM tx, snap
"""


def usage_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-subscriber listening rollup."""
    return usage_rollup(read_table(spark, tables_dir, "user_logs"))


USAGE_CTE = f"""
{_LOG_DATES},
usage AS (
  SELECT msno,
         coalesce(sum({sql_num('total_secs')}), 0) AS total_secs_played,
         coalesce(sum({sql_num('num_unq')}), 0) AS total_unique_songs,
         coalesce(sum({sql_num('num_25')} + {sql_num('num_50')}
                      + {sql_num('num_75')} + {sql_num('num_985')}
                      + {sql_num('num_100')}), 0) AS total_songs_played,
         coalesce(sum({sql_num('num_100')}), 0) AS total_songs_100_percent,
         count(d) AS active_days,
         count(*) FILTER (WHERE d < cutoff) AS active_days_first_half,
         coalesce(sum({sql_num('total_secs')}) FILTER (WHERE d < cutoff), 0) AS total_secs_first_half,
         count(*) FILTER (WHERE d >= cutoff) AS active_days_second_half,
         coalesce(sum({sql_num('total_secs')}) FILTER (WHERE d >= cutoff), 0) AS total_secs_second_half
  FROM logs, cut GROUP BY msno)"""

USAGE_ROLLUP_SQL = f"""
WITH {USAGE_CTE}
SELECT msno, CAST(total_secs_played AS DOUBLE) AS total_secs_played,
       CAST(total_unique_songs AS DOUBLE) AS total_unique_songs,
       CAST(total_songs_played AS DOUBLE) AS total_songs_played,
       CAST(total_songs_100_percent AS DOUBLE) AS total_songs_100_percent, active_days
FROM usage
"""


def older_period_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-subscriber activity before the usage cutoff."""
    logs = read_table(spark, tables_dir, "user_logs")
    return period_rollup(logs, cutoff_number(logs), "older")


OLDER_PERIOD_ROLLUP_SQL = f"""
WITH {USAGE_CTE}
SELECT msno, active_days_first_half, CAST(total_secs_first_half AS DOUBLE) AS total_secs_first_half
FROM usage WHERE active_days_first_half > 0
"""


def recent_period_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-subscriber activity on or after the usage cutoff."""
    logs = read_table(spark, tables_dir, "user_logs")
    return period_rollup(logs, cutoff_number(logs), "recent")


RECENT_PERIOD_ROLLUP_SQL = f"""
WITH {USAGE_CTE}
SELECT msno, active_days_second_half, CAST(total_secs_second_half AS DOUBLE) AS total_secs_second_half
FROM usage WHERE active_days_second_half > 0
"""

# -- joins and the master table --------------------------------------------------------


def join_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels with member profiles attached, repeated member rows multiplying."""
    inputs = read_inputs(spark, tables_dir)
    return join_members(inputs.labels, inputs.members).select(
        "msno", "is_churn", "city", "bd", "gender", "registered_via", "registration_init_time")


JOIN_MEMBERS_SQL = f"""
SELECT l.msno, l.is_churn, m.city, m.bd, m.gender, m.registered_via, m.registration_init_time
FROM churn_labels l LEFT JOIN members m ON l.msno = m.msno
"""


def payment_summary_per_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label row: total paid, cancellations and days since the last payment."""
    labels = read_table(spark, tables_dir, "churn_labels")
    payments = read_table(spark, tables_dir, "payments")
    snapshot = as_scalar(snapshot_date(payments), "snapshot_date")
    tx = transaction_rollup(payments).select(
        "msno", "total_payment", "total_cancel_count",
        days_since(snapshot).alias("days_since_last_transaction"))
    joined = labels.select("msno", "is_churn").join(tx, "msno", "left")
    return fill_and_cast(joined)


PAYMENT_SUMMARY_PER_LABEL_SQL = f"""
WITH {PAYMENTS_CTE}
SELECT l.msno, CAST(coalesce(trunc({sql_num('l.is_churn')}), -1) AS BIGINT) AS is_churn,
       CAST(coalesce(tx.total_payment, 0) AS DOUBLE) AS total_payment,
       CAST(trunc(coalesce(tx.total_cancel_count, 0)) AS BIGINT) AS total_cancel_count,
       CAST(coalesce(date_diff('day', tx.last_transaction_date, snap.snapshot), -1) AS BIGINT)
         AS days_since_last_transaction
FROM churn_labels l LEFT JOIN tx ON l.msno = tx.msno CROSS JOIN snap
"""


def master_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master table of a folder's four inputs, as a lazy plan (not written)."""
    return build_master(read_inputs(spark, tables_dir))


def write_master(master: DataFrame, path: str) -> tuple[int, int]:
    """Write the master table as Parquet, replacing any earlier one; returns the row and
    column counts, counted while writing (no second pass)."""
    obs = Observation("master_shape")
    master.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    rows = int(obs.get["rows"])
    log.info("master table %s: %d rows, %d columns", path, rows, len(master.columns))
    return rows, len(master.columns)


def build_master_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the master table, write it to the shared folder and return it read back."""
    path = stable_dir(spark, "master", folder_key(tables_dir), "master.parquet")
    write_master(master_table(spark, tables_dir), path)
    return spark.read.parquet(path)


MASTER_TABLE_SQL = f"""
WITH {PAYMENTS_CTE}, {USAGE_CTE}
SELECT l.msno,
       CAST(coalesce(trunc({sql_num('l.is_churn')}), -1) AS BIGINT) AS is_churn,
       m.city, m.bd, m.gender, m.registered_via, m.registration_init_time,
       CAST(coalesce(tx.total_transactions, 0) AS BIGINT) AS total_transactions,
       CAST(coalesce(tx.total_payment, 0) AS DOUBLE) AS total_payment,
       CAST(coalesce(tx.avg_plan_days, 0) AS DOUBLE) AS avg_plan_days,
       CAST(trunc(coalesce(tx.total_cancel_count, 0)) AS BIGINT) AS total_cancel_count,
       CAST(coalesce(tx.promo_transaction_count, 0) AS BIGINT) AS promo_transaction_count,
       CAST(coalesce(date_diff('day', tx.last_transaction_date, snap.snapshot), -1) AS BIGINT)
         AS days_since_last_transaction,
       CAST(coalesce(u.total_secs_played, 0) AS DOUBLE) AS total_secs_played,
       CAST(trunc(coalesce(u.total_unique_songs, 0)) AS BIGINT) AS total_unique_songs,
       CAST(trunc(coalesce(u.total_songs_played, 0)) AS BIGINT) AS total_songs_played,
       CAST(trunc(coalesce(u.total_songs_100_percent, 0)) AS BIGINT) AS total_songs_100_percent,
       CAST(coalesce(u.active_days, 0) AS BIGINT) AS active_days,
       CAST(coalesce(u.active_days_first_half, 0) AS BIGINT) AS active_days_first_half,
       CAST(coalesce(u.total_secs_first_half, 0) AS DOUBLE) AS total_secs_first_half,
       CAST(coalesce(u.active_days_second_half, 0) AS BIGINT) AS active_days_second_half,
       CAST(coalesce(u.total_secs_second_half, 0) AS DOUBLE) AS total_secs_second_half
FROM churn_labels l
LEFT JOIN members m ON l.msno = m.msno
LEFT JOIN tx ON l.msno = tx.msno
LEFT JOIN usage u ON l.msno = u.msno
CROSS JOIN snap
"""

# The master table as a named CTE, for statements built on top of it.
MASTER_CTE = f"master AS ({MASTER_TABLE_SQL})"


def fill_and_cast_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master fill and integer rules applied to the unfilled joined rows."""
    joined = join_unfilled(read_inputs(spark, tables_dir))
    keep = ["msno", "is_churn", "total_transactions", "total_payment", "avg_plan_days",
            "total_cancel_count", "promo_transaction_count", "days_since_last_transaction",
            "total_secs_played", "total_unique_songs", "total_songs_played",
            "total_songs_100_percent", "active_days", "active_days_first_half",
            "total_secs_first_half", "active_days_second_half", "total_secs_second_half"]
    return fill_and_cast(joined.select(*keep))


FILL_AND_CAST_MASTER_SQL = f"""
WITH {MASTER_CTE}
SELECT msno, is_churn, total_transactions, total_payment, avg_plan_days, total_cancel_count,
       promo_transaction_count, days_since_last_transaction, total_secs_played, total_unique_songs,
       total_songs_played, total_songs_100_percent, active_days, active_days_first_half,
       total_secs_first_half, active_days_second_half, total_secs_second_half
FROM master
"""


def input_example_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The example feature row kept with the model: the master row with the smallest
    key in byte order, without its label."""
    master = master_table(spark, tables_dir)
    features = [c for c in master.columns if c not in config.UNUSED_COLUMNS]
    return example_row(master, features)


def example_row(master: DataFrame, features: list[str]) -> DataFrame:
    """One row: the smallest key and a row holding it.  ``min_by`` keeps this a
    partial aggregate (one candidate per task), not a sort of the whole table."""
    best = F.min_by(F.struct(*[F.col(c) for c in features]), F.col(config.KEY))
    return master.agg(F.min(config.KEY).alias(config.KEY), best.alias("_row")).where(
        F.col(config.KEY).isNotNull()).select(config.KEY, "_row.*")


INPUT_EXAMPLE_SQL = f"""
WITH {MASTER_CTE}
SELECT msno, city, bd, gender, registered_via, registration_init_time, total_transactions,
       total_payment, avg_plan_days, total_cancel_count, promo_transaction_count,
       days_since_last_transaction, total_secs_played, total_unique_songs, total_songs_played,
       total_songs_100_percent, active_days, active_days_first_half, total_secs_first_half,
       active_days_second_half, total_secs_second_half
FROM master ORDER BY msno LIMIT 1
"""


def payment_plan_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subscriber, how they pay: payments counted, share on auto-renew and share
    bought below list price (each over the payments where the flag can be told), and the
    most frequent plan length (ties to the shorter plan; NULL without any plan length).

    The plan-length counts are a grouped aggregate per (subscriber, plan length), so a
    subscriber with very many payments adds one row per plan length, not per payment.
    """
    p = read_table(spark, tables_dir, "payments").where(F.col("msno").isNotNull())
    paid, price = missing_as_null("actual_amount_paid"), missing_as_null("plan_list_price")
    renew = missing_as_null("is_auto_renew")
    shares = p.groupBy("msno").agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg(F.when(renew.isNotNull(), (renew == 1.0).cast("double"))).alias("auto_renew_share"),
        F.avg(F.when(paid.isNotNull() & price.isNotNull(), (paid < price).cast("double"))).alias("discount_share"))
    plans = (p.select("msno", missing_as_null("payment_plan_days").alias("plan_days"))
             .where(F.col("plan_days").isNotNull())
             .groupBy("msno", "plan_days").agg(F.count(F.lit(1)).alias("n")))
    top = plans.groupBy("msno").agg(
        F.min_by("plan_days", F.struct(-F.col("n"), F.col("plan_days"))).alias("usual_plan_days"))
    return shares.join(top, "msno", "left").select(
        "msno", "payments", "auto_renew_share", "discount_share", "usual_plan_days")


PAYMENT_PLAN_MIX_SQL = f"""
WITH p AS (
  SELECT msno, {sql_num('actual_amount_paid')} AS paid, {sql_num('plan_list_price')} AS price,
         {sql_num('is_auto_renew')} AS renew, {sql_num('payment_plan_days')} AS plan_days
  FROM payments),
s AS (
  SELECT msno, count(*) AS payments,
         avg(CASE WHEN renew IS NOT NULL THEN CAST(renew = 1 AS DOUBLE) END) AS auto_renew_share,
         avg(CASE WHEN paid IS NOT NULL AND price IS NOT NULL THEN CAST(paid < price AS DOUBLE) END)
           AS discount_share
  FROM p GROUP BY msno),
c AS (SELECT msno, plan_days, count(*) AS n FROM p WHERE plan_days IS NOT NULL GROUP BY 1, 2),
t AS (SELECT msno, plan_days AS usual_plan_days,
             row_number() OVER (PARTITION BY msno ORDER BY n DESC, plan_days) AS k FROM c)
SELECT s.msno, s.payments, s.auto_renew_share, s.discount_share, t.usual_plan_days
FROM s LEFT JOIN t ON s.msno = t.msno AND t.k = 1
"""
