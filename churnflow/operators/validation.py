"""Rules for the values of the source tables, and how far two tables' values lie apart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow.functions.columns import missing_as_null
from churnflow.operators.membership import as_date
from churnflow.operators.ranking import prefix_sums
from churnflow.session import shared_dir

BROKEN, PLACE = "broken_rules", "place"
COPY, KEPT, QUARANTINE = "copy", "kept", "quarantine"
LISTENING = ["num_25", "num_50", "num_75", "num_985", "num_100", "num_unq", "total_secs"]


def _wrong_label(c: str) -> Column:
    return ~missing_as_null(c).isin(0, 1)


def _wrong_date(c: str) -> Column:
    return missing_as_null(c).isNotNull() & as_date(c).isNull()


def _negative(c: str) -> Column:
    return missing_as_null(c) < 0


# Rules of each table: name, test and the columns that must pass it.  Missing values break no rule.
RULES = {
    "churn_labels": [("label", _wrong_label, ["is_churn"])],
    "members": [("date", _wrong_date, ["registration_init_time"])],
    "payments": [("date", _wrong_date, ["transaction_date"]), ("negative", _negative, ["actual_amount_paid"])],
    "user_logs": [("date", _wrong_date, ["date"]), ("negative", _negative, LISTENING)],
}


def mark_broken_rules(table: DataFrame, name: str) -> DataFrame:
    """Every row of ``table`` with ``broken_rules``, the names of all rules that it breaks, and
    ``place``: 'kept' without any, else 'quarantine'.

    Of rows equal in every column, missing equal to missing, all but one break the rule 'copy'.
    Equal rows are counted before they meet, and only their numbers are compared.
    """
    columns = table.columns
    counted = table.groupBy(*columns).agg(F.count("*").alias("_n"))
    # NULL and NaN are different groups above, but both are missing.
    alike = [missing_as_null(c) if kind in ("double", "float") else F.col(c) for c, kind in table.dtypes]
    first = F.row_number().over(Window.partitionBy(*alike).orderBy(*columns)) == 1
    rows = (counted.withColumn("_first", first).withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int")))))
    rules = [F.when(reduce(Column.__or__, [F.coalesce(test(c), F.lit(False)) for c in of]), F.lit(rule)) for rule, test, of in RULES[name]]
    rules.append(F.when(~(F.col("_first") & (F.col("_i") == 1)), F.lit(COPY)))
    broken = F.array_compact(F.array(*rules))
    return rows.withColumn(BROKEN, broken).select(
        *columns, BROKEN, F.when(F.size(BROKEN) == 0, KEPT).otherwise(QUARANTINE).alias(PLACE))


def _value_counts(table: DataFrame, group: str, columns: list[str], kind: str) -> DataFrame:
    """Rows of each group, column and distinct value; missing values are NULL."""
    values = [missing_as_null(c) if kind == "double" else F.col(c).cast("string") for c in columns]
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), v.alias("value")) for c, v in zip(columns, values)])
    return table.select(group, F.inline(pairs)).groupBy(group, "feature", "value").agg(F.count("*").alias("n"))


def _shares(counts: DataFrame, by: list[str]) -> DataFrame:
    return counts.groupBy(*by).agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("valued"))


def drift(model_rows: DataFrame, batches: DataFrame, numeric: list[str], texts: list[str], group: str = "batch") -> DataFrame:
    """``group, feature, master_missing, batch_missing, drift`` for every group of ``batches``.

    ``drift`` lies between 0 and 1.  For numbers it is the largest difference of the two shares
    at or below a threshold, for texts half the sum of the differences of their shares; it is
    NULL if one side has no values.  Both sides are counted per distinct value first.
    """
    found = []
    for kind, columns in (("double", numeric), ("string", texts)):
        old = _value_counts(model_rows.withColumn(group, F.lit("")), group, columns, kind).drop(group)
        new = _value_counts(batches, group, columns, kind)
        old_sizes = _shares(old, ["feature"]).withColumnsRenamed({"rows": "old_rows", "valued": "old_valued"})
        sizes = _shares(new, [group, "feature"]).join(F.broadcast(old_sizes), "feature").select(
            group, "feature", "valued", "old_valued", (1 - F.col("old_valued") / F.col("old_rows")).alias("master_missing"),
            (1 - F.col("valued") / F.col("rows")).alias("batch_missing"))
        # Each group is compared with the values of the model's rows.
        every = old.join(F.broadcast(sizes.select(group, "feature")), "feature").select(
            group, "feature", "value", F.lit(0).alias("n"), F.col("n").alias("old_n"))
        both = (every.unionByName(new.withColumn("old_n", F.lit(0))).where(F.col("value").isNotNull())
                .groupBy(group, "feature", "value").agg(F.sum("n").alias("n"), F.sum("old_n").alias("old_n")))
        if kind == "double":
            shared_dir(both.sparkSession)
            both = prefix_sums(both.checkpoint(), "value", ["n", "old_n"], [group, "feature"]).withColumns(
                {"n": F.col("n") + F.col("n_before"), "old_n": F.col("old_n") + F.col("old_n_before")})
        apart = F.abs(F.try_divide("n", "valued") - F.try_divide("old_n", "old_valued"))
        gaps = (both.join(F.broadcast(sizes), [group, "feature"]).groupBy(group, "feature")
                .agg((F.max(apart) if kind == "double" else F.sum(apart) / 2).alias("drift")))
        found.append(sizes.join(gaps, [group, "feature"], "left").select(group, "feature", "master_missing", "batch_missing", "drift"))
    return found[0].unionByName(found[1])
