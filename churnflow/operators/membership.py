"""Unbroken membership spells from payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow import config
from churnflow.functions.columns import missing_as_null

# Days after the end of a membership within which a payment still continues it.
GRACE_DAYS = 30


def as_date(c: str) -> Column:
    """A yyyymmdd number as a date; NULL when it is missing or no real calendar date."""
    v = missing_as_null(c)
    whole = (v == F.floor(v)) & v.between(10000101, 99991231)
    return F.try_to_date(F.when(whole, v.cast("long").cast("string")), "yyyyMMdd")


def renewals(payments: DataFrame, key: str = config.KEY) -> DataFrame:
    """``key, start, expiry`` of the payments that buy membership: not a cancellation, both dates
    there and in order."""
    return (payments.where(F.col(key).isNotNull() & F.coalesce(missing_as_null("is_cancel") != 1, F.lit(True)))
            .select(key, as_date("transaction_date").alias("start"), as_date("membership_expire_date").alias("expiry"))
            .where(F.col("expiry") >= F.col("start")))


def membership_spells(payments: DataFrame, grace_days: int = GRACE_DAYS, key: str = config.KEY) -> DataFrame:
    """Each subscriber's spells: payments that start at most ``grace_days`` after all earlier ones
    expired belong together.  ``is_churn`` is 1 if that many days have passed since the end.

    Payments of one day are combined first, so a subscriber has at most one row a day to sort.
    """
    days = renewals(payments, key).groupBy(key, "start").agg(F.max("expiry").alias("expiry"), F.count("*").alias("payments"))
    by_start = Window.partitionBy(key).orderBy("start")
    paid_until = F.max("expiry").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.datediff("start", paid_until) <= grace_days, 0).otherwise(1)
    spells = (days.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(by_start))
              .groupBy(key, "spell").agg(F.min("start").alias("spell_start"), F.max("expiry").alias("spell_end"),
                                         F.sum("payments").alias("payments")))
    latest = payments.agg(F.max(as_date("transaction_date")).alias("latest")).scalar()
    ended = F.datediff(latest, F.col("spell_end")) > grace_days
    return spells.select(key, "spell_start", "spell_end", "payments", ended.cast("long").alias("is_churn"))


def retention(spells: DataFrame) -> DataFrame:
    """Share of each month's new members still subscribed after so many days (Kaplan-Meier).

    Spells are counted by length first; a cohort has at most as many rows as there are days.
    """
    length = F.datediff("spell_end", "spell_start").cast("long")
    month = (F.year("spell_start") * 100 + F.month("spell_start")).cast("long")
    counts = spells.groupBy(month.alias("cohort"), length.alias("days")).agg(
        F.count("*").alias("spells"), F.sum("is_churn").alias("churned"))
    longer = Window.partitionBy("cohort").orderBy(F.col("days").desc())
    at_risk = counts.withColumn("at_risk", F.sum("spells").over(longer)).where("churned > 0")
    until = Window.partitionBy("cohort").orderBy("days")
    stays = 1 - F.col("churned") / F.col("at_risk")
    # A product by logarithms; once nobody is left it stays 0.
    retained = F.when(F.min(stays).over(until) <= 0, 0.0).otherwise(F.exp(F.sum(F.when(stays > 0, F.log(stays))).over(until)))
    return at_risk.select("cohort", "days", "at_risk", "churned", retained.alias("retained"))
