"""Table-wide anchor dates.

Both anchors come from whole tables, before any join or key filter, so subscribers
without a label still move them.  Each is a one-row DataFrame; :func:`as_scalar`
turns one into an uncorrelated scalar subquery that Spark evaluates once and inlines
as a constant, so no anchor value passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow import config
from churnflow.functions.columns import date_to_yyyymmdd, missing_as_null, parse_yyyymmdd


def snapshot_date(payments: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """One row: the calendar date of the latest non-null payment date (NULL if none).

    Only the maximum is parsed, so an impossible date elsewhere does not matter, but
    an impossible maximum fails the job.
    """
    return payments.agg(parse_yyyymmdd(F.max(missing_as_null(date_col))).alias("snapshot_date"))


def usage_cutoff(logs: DataFrame, lookback_days: int = config.LOOKBACK_DAYS,
                 date_col: str = "date", by: list[str] | None = None) -> DataFrame:
    """One row (per ``by`` group): the latest log date and that date minus
    ``lookback_days``.

    Every distinct log date is parsed, so an impossible calendar date anywhere fails the
    job; this also validates the numeric date comparisons the period rollups use.  The
    dates are made distinct first (a partial aggregate in every task), so the parsing
    costs a few values per task rather than one per row.
    """
    by = list(by or [])
    dates = logs.select(*by, missing_as_null(date_col).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    latest = F.max(parse_yyyymmdd("_d"))
    grouped = dates.groupBy(*by) if by else dates
    return grouped.agg(latest.alias("latest_log_date"), F.date_sub(latest, lookback_days).alias("cutoff_date"))


def cutoff_number(logs: DataFrame, lookback_days: int = config.LOOKBACK_DAYS) -> Column:
    """The usage cutoff as a scalar yyyymmdd number, for comparing raw log dates."""
    return as_scalar(usage_cutoff(logs, lookback_days)
                     .select(date_to_yyyymmdd("cutoff_date").alias("cutoff_num")), "cutoff_num")


def as_scalar(one_row: DataFrame, column: str) -> Column:
    """A one-row, one-value DataFrame as a scalar subquery Column."""
    return one_row.select(column).scalar()
