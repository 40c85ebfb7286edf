"""The master table: one row per label row and matching member row.

Plan shape: the two anchors are scalar subqueries over the whole payments and logs
tables; payments and logs are each rolled up once per subscriber (the overall and both
period rollups are fused into one aggregate); then labels are left-joined to members
and to the two rollups on ``msno``.  Aggregating before joining keeps the joins at one
row per subscriber on the rollup side, and all four join inputs are hash-partitioned on
``msno`` with the same partition count, so the joins reuse the aggregates' shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnflow import config
from churnflow.functions.columns import date_to_yyyymmdd, label_to_integer
from churnflow.operators.anchors import as_scalar, cutoff_number, snapshot_date, usage_cutoff
from churnflow.operators.broadcast import broadcast_if_small
from churnflow.operators.rollups import days_since, transaction_rollup, usage_activity
from churnflow.sources.tables import ChurnInputs

MEMBER_COLUMNS = ["city", "bd", "gender", "registered_via", "registration_init_time"]
PAYMENT_COLUMNS = ["total_transactions", "total_payment", "avg_plan_days", "total_cancel_count",
                   "promo_transaction_count", "days_since_last_transaction"]
USAGE_COLUMNS = ["total_secs_played", "total_unique_songs", "total_songs_played",
                 "total_songs_100_percent", "active_days", "active_days_first_half",
                 "total_secs_first_half", "active_days_second_half", "total_secs_second_half"]
MASTER_COLUMNS = [config.KEY, config.LABEL] + MEMBER_COLUMNS + PAYMENT_COLUMNS + USAGE_COLUMNS

# Count, sum and mean columns: no matching activity means 0.
FILL_ZERO_COLUMNS = [
    "total_transactions", "total_payment", "total_cancel_count", "promo_transaction_count",
    "avg_plan_days", "total_secs_played", "total_unique_songs", "total_songs_played",
    "total_songs_100_percent", "active_days", "active_days_first_half", "total_secs_first_half",
    "active_days_second_half", "total_secs_second_half",
]
# No payment means recency -1.
FILL_MINUS_ONE_COLUMNS = ["days_since_last_transaction"]
# Integer columns: a remaining NULL becomes -1, fractions truncate toward zero.
INTEGER_COLUMNS = [
    "total_transactions", "total_cancel_count", "promo_transaction_count", "total_unique_songs",
    "total_songs_played", "total_songs_100_percent", "active_days", "active_days_first_half",
    "active_days_second_half", "days_since_last_transaction", "is_churn",
]


def join_members(labels: DataFrame, members: DataFrame, key: str = config.KEY,
                 by: list[str] | None = None) -> DataFrame:
    """Every label row with every member row of the same key (fan-out kept); a label
    without a member row keeps one row with NULL member columns."""
    return labels.join(members, on=[*(by or []), key], how="left")


def payment_features(payments: DataFrame, key: str = config.KEY, by: list[str] | None = None) -> DataFrame:
    """The payment rollup with recency against the snapshot date: one date for the
    whole table, or one per ``by`` group (then joined from a one-row-per-group table)."""
    rollup = transaction_rollup(payments, key, by)
    if by:
        snaps = snapshot_date(payments.groupBy(*by), "transaction_date")
        rollup = rollup.join(broadcast_if_small(snaps), on=by)
        snapshot = F.col("snapshot_date")
    else:
        snapshot = as_scalar(snapshot_date(payments), "snapshot_date")
    return (rollup.withColumn("days_since_last_transaction", days_since(snapshot))
            .drop("last_transaction_date", "snapshot_date"))


def usage_features(logs: DataFrame, lookback_days: int = config.LOOKBACK_DAYS,
                   key: str = config.KEY, by: list[str] | None = None) -> DataFrame:
    """Overall and period usage rollups around the cutoff, in one pass.  The cutoff is
    one date for the whole table, or one per ``by`` group."""
    if by:
        cuts = usage_cutoff(logs, lookback_days, by=by).select(
            *by, date_to_yyyymmdd("cutoff_date").alias("_group_cutoff"))
        # A group without a dated row has no cutoff, but its totals count.
        return usage_activity(logs.join(broadcast_if_small(cuts), on=by, how="left"), F.col("_group_cutoff"), key, by)
    return usage_activity(logs, cutoff_number(logs, lookback_days), key)


def join_unfilled(inputs: ChurnInputs, lookback_days: int = config.LOOKBACK_DAYS,
                  key: str = config.KEY, by: list[str] | None = None) -> DataFrame:
    """Labels left-joined to members and both rollups, before any fill."""
    keys = [*(by or []), key]
    return (join_members(inputs.labels, inputs.members, key, by)
            .join(payment_features(inputs.payments, key, by), on=keys, how="left")
            .join(usage_features(inputs.logs, lookback_days, key, by), on=keys, how="left"))


def fill_and_cast(df: DataFrame) -> DataFrame:
    """Fill rules and integer casts of the master table, for the columns present.

    Activity columns become 0 when NULL, recency -1; then the label and every count
    become BIGINT, with a NULL (or NaN label) giving -1.  Member columns stay as they are.
    """
    out = {}
    for c in df.columns:
        e = F.col(c)
        if c in FILL_ZERO_COLUMNS:
            e = F.coalesce(e, F.lit(0))
        if c in FILL_MINUS_ONE_COLUMNS:
            e = F.coalesce(e, F.lit(-1))
        if c == config.LABEL:
            e = label_to_integer(e)
        elif c in INTEGER_COLUMNS:
            e = F.coalesce(e.cast("long"), F.lit(-1).cast("long"))
        elif c in FILL_ZERO_COLUMNS:
            e = e.cast("double")
        out[c] = e.alias(c)
    return df.select(*out.values())


def build_master(inputs: ChurnInputs, lookback_days: int = config.LOOKBACK_DAYS,
                 key: str = config.KEY, by: list[str] | None = None) -> DataFrame:
    """The 22-column master table (plus any extra label or member columns).

    With ``by`` (for instance a landing batch column present in all four inputs), each
    group is built on its own: keys match within a group and both anchor dates come
    from the group's own rows.
    """
    return fill_and_cast(join_unfilled(inputs, lookback_days, key, by))
