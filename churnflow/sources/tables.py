"""Readers for the processed source tables.

A table folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.  The
four churn inputs go by two sets of names: the names of the processed tables
(``churn_labels``, ``members``, ``payments``, ``user_logs``) and the names the ingest
job gives the landing files (``train``, ``members``, ``transactions``, ``user_logs``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Required columns of each source table and their Spark types.
LABELS_SCHEMA = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("is_churn", T.DoubleType()),
])
MEMBERS_SCHEMA = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("bd", T.DoubleType()),
    T.StructField("gender", T.StringType()),
    T.StructField("registered_via", T.StringType()),
    T.StructField("registration_init_time", T.DoubleType()),
])
PAYMENTS_SCHEMA = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("payment_method_id", T.StringType()),
    T.StructField("payment_plan_days", T.DoubleType()),
    T.StructField("plan_list_price", T.DoubleType()),
    T.StructField("actual_amount_paid", T.DoubleType()),
    T.StructField("is_auto_renew", T.DoubleType()),
    T.StructField("transaction_date", T.DoubleType()),
    T.StructField("membership_expire_date", T.DoubleType()),
    T.StructField("is_cancel", T.DoubleType()),
])
LOGS_SCHEMA = T.StructType([
    T.StructField("msno", T.StringType()),
    T.StructField("date", T.DoubleType()),
    T.StructField("num_25", T.DoubleType()),
    T.StructField("num_50", T.DoubleType()),
    T.StructField("num_75", T.DoubleType()),
    T.StructField("num_985", T.DoubleType()),
    T.StructField("num_100", T.DoubleType()),
    T.StructField("num_unq", T.DoubleType()),
    T.StructField("total_secs", T.DoubleType()),
])
RAW_LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Columns the jobs depend on, per table (payments may carry more, which pass through).
REQUIRED_COLUMNS = {
    "churn_labels": ["msno", "is_churn"],
    "members": ["msno", "city", "bd", "gender", "registered_via", "registration_init_time"],
    "payments": ["msno", "payment_method_id", "payment_plan_days", "actual_amount_paid",
                 "is_cancel", "transaction_date"],
    "user_logs": ["msno", "date", "num_25", "num_50", "num_75", "num_985", "num_100",
                  "num_unq", "total_secs"],
}

# Landing file name -> ingested table name.
LANDING_FILES = {
    "train_v2.csv": "train",
    "members_v3.csv": "members",
    "transactions_v2.csv": "transactions",
    "user_logs_v2.csv": "user_logs",
}
# Ingested table name -> schema of its typed columns.
LANDING_SCHEMAS = {
    "train": LABELS_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "transactions": PAYMENTS_SCHEMA,
    "user_logs": LOGS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class ChurnInputs:
    """The four inputs of the master table."""

    labels: DataFrame
    members: DataFrame
    payments: DataFrame
    logs: DataFrame


def read_inputs(spark: SparkSession, folder: str, labels: str = "churn_labels",
                members: str = "members", payments: str = "payments",
                logs: str = "user_logs") -> ChurnInputs:
    """The four churn inputs of a table folder, under the given table names."""
    return ChurnInputs(
        labels=read_table(spark, folder, labels),
        members=read_table(spark, folder, members),
        payments=read_table(spark, folder, payments),
        logs=read_table(spark, folder, logs),
    )


def read_ingested(spark: SparkSession, folder: str) -> ChurnInputs:
    """The four inputs as written by the ingest job (``train``, ``transactions``, ...)."""
    return read_inputs(spark, folder, labels="train", payments="transactions")
