"""Per-subscriber rollups of payments and listening logs.

Each rollup is one ``groupBy(key).agg(...)``: Spark aggregates partially inside every
map task before the shuffle, so a hot key (the shared demo account holds about a tenth
of all log rows) sends one partial row per task instead of its raw rows.

Conventions shared with the master table: NaN counts as missing and is skipped, a sum
over nothing is 0, counts are of non-missing values (never distinct), repeated rows
count again and rows with a NULL key are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow import config
from churnflow.functions.columns import (
    daily_song_total, date_to_yyyymmdd, missing_as_null, parse_yyyymmdd, promo_flag)


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def transaction_rollup(payments: DataFrame, key: str = config.KEY, by: list[str] | None = None) -> DataFrame:
    """Per subscriber (within each ``by`` group, if any): payments, amount paid, mean
    plan length, cancellations, promotions and the date of the last payment."""
    return (payments.where(F.col(key).isNotNull())
            .groupBy(*(by or []), key)
            .agg(F.count("payment_method_id").alias("total_transactions"),
                 _zero_if_null(F.sum(missing_as_null("actual_amount_paid"))).alias("total_payment"),
                 F.avg(missing_as_null("payment_plan_days")).alias("avg_plan_days"),
                 _zero_if_null(F.sum(missing_as_null("is_cancel"))).alias("total_cancel_count"),
                 F.sum(promo_flag("actual_amount_paid")).alias("promo_transaction_count"),
                 parse_yyyymmdd(F.max(missing_as_null("transaction_date"))).alias("last_transaction_date")))


def days_since(snapshot: Column, last_date: str | Column = "last_transaction_date") -> Column:
    """Whole days from ``last_date`` to ``snapshot``; NULL when there is no last date."""
    return F.datediff(snapshot, last_date if isinstance(last_date, Column) else F.col(last_date)).cast("long")


def _usage_aggregates() -> list[Column]:
    return [
        _zero_if_null(F.sum(missing_as_null("total_secs"))).alias("total_secs_played"),
        _zero_if_null(F.sum(missing_as_null("num_unq"))).alias("total_unique_songs"),
        _zero_if_null(F.sum(daily_song_total())).alias("total_songs_played"),
        _zero_if_null(F.sum(missing_as_null("num_100"))).alias("total_songs_100_percent"),
        F.count(missing_as_null("date")).alias("active_days"),
    ]


_CUT = "_cutoff_num"


def _with_cutoff(logs: DataFrame, cutoff_num: Column) -> DataFrame:
    """The logs with the cutoff projected once as a column, so a scalar-subquery cutoff
    is planned and evaluated once however many conditions use it."""
    return logs.withColumn(_CUT, cutoff_num)


def _period_conditions() -> tuple[Column, Column]:
    """``date < cutoff`` and ``date >= cutoff`` on the numeric yyyymmdd dates.

    The cutoff is the yyyymmdd number projected by :func:`_with_cutoff`.  Numeric order
    of valid yyyymmdd numbers is calendar order, so rows are compared without parsing
    each date (computing the cutoff validates every date).  Undated rows are in neither
    period.
    """
    d = missing_as_null("date")
    return d < F.col(_CUT), d >= F.col(_CUT)


def cutoff_as_number(cutoff_date: Column) -> Column:
    """A cutoff DATE as the yyyymmdd number the period conditions compare against."""
    return date_to_yyyymmdd(cutoff_date)


def _period_aggregates(which: str) -> list[Column]:
    older, recent = _period_conditions()
    secs = missing_as_null("total_secs")
    out = []
    if which in ("older", "both"):
        out += [F.count_if(older).alias("active_days_first_half"),
                _zero_if_null(F.sum(F.when(older, secs))).alias("total_secs_first_half")]
    if which in ("recent", "both"):
        out += [F.count_if(recent).alias("active_days_second_half"),
                _zero_if_null(F.sum(F.when(recent, secs))).alias("total_secs_second_half")]
    return out


def usage_rollup(logs: DataFrame, key: str = config.KEY) -> DataFrame:
    """Per subscriber: seconds played, unique songs (daily counts added), songs played
    (rows with all five counters), songs finished and dated rows."""
    return logs.where(F.col(key).isNotNull()).groupBy(key).agg(*_usage_aggregates())


def usage_activity(logs: DataFrame, cutoff_num: Column, key: str = config.KEY,
                   by: list[str] | None = None) -> DataFrame:
    """The overall usage rollup and both period rollups in one pass over the logs.

    ``cutoff_num`` is a scalar (one cutoff for the table) or a column of ``logs``
    (one cutoff per ``by`` group).
    """
    return (_with_cutoff(logs.where(F.col(key).isNotNull()), cutoff_num).groupBy(*(by or []), key)
            .agg(*_usage_aggregates(), *_period_aggregates("both")))


def period_rollup(logs: DataFrame, cutoff_num: Column, which: str, key: str = config.KEY) -> DataFrame:
    """Activity of one period: dated rows and seconds played before (``older``) or on
    and after (``recent``) the cutoff.  Subscribers without rows in it are absent."""
    older, recent = _period_conditions()
    cond = older if which == "older" else recent
    return (_with_cutoff(logs.where(F.col(key).isNotNull()), cutoff_num).where(cond).groupBy(key)
            .agg(*_period_aggregates(which)))


def period_split(logs: DataFrame, cutoff_num: Column) -> DataFrame:
    """Each dated log row with its period, ``older`` or ``recent``."""
    older, _ = _period_conditions()
    return (_with_cutoff(logs.where(missing_as_null("date").isNotNull()), cutoff_num)
            .withColumn("period", F.when(older, F.lit("older")).otherwise(F.lit("recent")))
            .drop(_CUT))


def parse_log_dates(logs: DataFrame) -> DataFrame:
    """Distinct non-null log dates with their parsed calendar date."""
    v = missing_as_null("date")
    return (logs.select(v.alias("value")).where(F.col("value").isNotNull()).distinct()
            .select("value", parse_yyyymmdd("value").alias("parsed")))


def parse_payment_dates(payments: DataFrame) -> DataFrame:
    """Distinct non-null payment dates with their parsed calendar date."""
    v = missing_as_null("transaction_date")
    return (payments.select(v.alias("value")).where(F.col("value").isNotNull()).distinct()
            .select("value", parse_yyyymmdd("value").alias("parsed")))
