"""Exact rank statistics without a single-task sort.

Exact medians, ROC AUC and ROC curves all need, for each distinct value, how many rows
have a smaller value.  A plain ``Window.orderBy`` would move every distinct value into
one task.  Instead :func:`prefix_sums` splits the ordered values into ranges at
approximate quantiles (a small, bounded table), sums each range, turns the range totals
into offsets (one small window over at most ``buckets`` rows per group) and adds each
row's running sum within its range.  The quantiles only decide how work is split; the
sums are exact whatever they are.

Inputs are first aggregated to one row per distinct value, so a value shared by a third
of all rows is still a single row here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnflow.functions.columns import missing_as_null
from churnflow.session import shared_dir

_BUCKET = "_range_bucket"


ROWS_PER_RANGE = 200_000


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(1024, 2 * parts))


def range_buckets(df: DataFrame, order_col: str, group_cols: list[str], buckets: int | None = None,
                  accuracy: int = 10000) -> DataFrame:
    """``df`` with a bucket number that never decreases as ``order_col`` grows.

    Split points are approximate quantiles of ``order_col`` per group: one row per
    group with at most ``buckets - 1`` values, joined back by broadcast (its size is
    bounded by groups x buckets, not by the data).  A row's bucket is the number of
    split points below its value, found by a binary search of log2(buckets) steps
    (a built-in ``aggregate`` over the step widths), not by a scan of all split points.
    """
    n = _bucket_count(df, buckets)
    if n == 1:
        return df.withColumn(_BUCKET, F.lit(0))
    probs = [i / n for i in range(1, n)]
    splits = (df.groupBy(*group_cols)
              .agg(F.array_distinct(F.percentile_approx(order_col, probs, accuracy)).alias("_splits")))
    if group_cols:
        joined = df.join(F.broadcast(splits), on=group_cols)
    else:
        joined = df.withColumn("_splits", splits.select("_splits").scalar())
    value = F.col(order_col)
    bits = max(1, (n - 1).bit_length())
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(bits))])

    def step(found: Column, width: Column) -> Column:
        candidate = found + width
        below = F.try_element_at(F.col("_splits"), candidate) < value
        return F.when(below, candidate).otherwise(found)

    return joined.withColumn(_BUCKET, F.aggregate(steps, F.lit(0), step)).drop("_splits")


def _written_once(counts: DataFrame) -> DataFrame:
    """``counts`` from the checkpoint folder.  The distinct-value table feeds several branches
    (totals, split points, range totals, running sums), which would each run its upstream plan."""
    shared_dir(counts.sparkSession)
    return counts.checkpoint(eager=True)


def prefix_sums(df: DataFrame, order_col: str, sum_cols: list[str], group_cols: list[str] | None = None,
                buckets: int | None = None) -> DataFrame:
    """Add ``<c>_before``: the sum of ``c`` over rows of the same group with a smaller
    ``order_col``, for each ``c`` in ``sum_cols``.

    ``df`` should hold one row per group and distinct ``order_col`` value (aggregate
    first); rows with equal values would otherwise see each other in arbitrary order.
    When the whole table has at most ``ROWS_PER_RANGE`` rows (and no bucket count is
    forced) one ordered window per group does the job; otherwise the ordered ranges do.
    """
    group_cols = list(group_cols or [])
    if buckets is None and df.count() <= ROWS_PER_RANGE:
        # Few distinct values in all: one ordered window per group is bounded and cheap.
        whole = Window.partitionBy(*group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        return df.select("*", *[F.coalesce(F.sum(c).over(whole), F.lit(0)).alias(f"{c}_before")
                                for c in sum_cols])
    b = range_buckets(df, order_col, group_cols, buckets)
    totals = b.groupBy(*group_cols, _BUCKET).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    before_bucket = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, _BUCKET, *[
        F.coalesce(F.sum(f"_tot_{c}").over(before_bucket), F.lit(0)).alias(f"_off_{c}")
        for c in sum_cols])
    within = Window.partitionBy(*group_cols, _BUCKET).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    out = b.join(F.broadcast(offsets), on=group_cols + [_BUCKET])
    out = out.select(*b.columns, *[
        (F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"{c}_before")
        for c in sum_cols])
    return out.drop(_BUCKET)


def exact_median(values: DataFrame, value_col: str, default: float, group_cols: list[str] | None = None,
                 buckets: int | None = None) -> DataFrame:
    """Exact median of ``value_col`` (NULL and NaN skipped) per group, interpolated as the
    mean of the two middle values for an even count, ``default`` when there is none.

    Returns ``group_cols`` (if any), ``median`` and ``rows`` (non-missing values).  Values
    are counted per distinct value first, so one value holding many rows costs one row.
    Without groups the result is exactly one row, also for empty input.
    """
    group_cols = list(group_cols or [])
    v = missing_as_null(value_col)
    counts = (values.select(*group_cols, v.alias("_v")).where(F.col("_v").isNotNull())
              .groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c")))
    counts = _written_once(counts)
    ranked = prefix_sums(counts, "_v", ["_c"], group_cols, buckets)
    if not group_cols:
        total = counts.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("n")).scalar()
        ranked = ranked.withColumn("_n", total)
    else:
        totals = counts.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
        ranked = ranked.join(totals, on=group_cols)
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.floor(F.col("_n") / 2)
    start, end = F.col("_c_before"), F.col("_c_before") + F.col("_c")
    picked = ranked.where(((lo >= start) & (lo < end)) | ((hi >= start) & (hi < end)))
    med = picked.groupBy(*group_cols).agg(
        ((F.max(F.when((lo >= start) & (lo < end), F.col("_v")))
          + F.max(F.when((hi >= start) & (hi < end), F.col("_v")))) / 2).alias("median"),
        F.max("_n").alias("rows"))
    if group_cols:
        return med
    # A global aggregate yields one row even when nothing is valid.
    return med.select("median", "rows").unionByName(
        values.sparkSession.range(1).select(F.lit(None).cast("double").alias("median"),
                                            F.lit(0).cast("long").alias("rows"))
    ).agg(F.coalesce(F.max("median"), F.lit(float(default))).alias("median"),
          F.coalesce(F.max("rows"), F.lit(0)).cast("long").alias("rows"))


def score_counts(df: DataFrame, score_col: str, label_col: str, group_cols: list[str] | None = None) -> DataFrame:
    """Positive and negative rows per group and distinct score (labels 0/1 only,
    NULL and NaN scores skipped)."""
    group_cols = list(group_cols or [])
    s = missing_as_null(score_col)
    label = F.col(label_col).cast("double")
    clean = (df.select(*group_cols, s.alias("_score"), label.alias("_label"))
             .where(F.col("_score").isNotNull() & F.col("_label").isin(0.0, 1.0)))
    return clean.groupBy(*group_cols, "_score").agg(
        F.count_if(F.col("_label") == 1.0).alias("pos"),
        F.count_if(F.col("_label") == 0.0).alias("neg"))


def exact_auc(df: DataFrame, score_col: str, label_col: str, group_cols: list[str] | None = None,
              buckets: int | None = None) -> DataFrame:
    """Exact ROC AUC per group: over all positive/negative pairs, the share where the
    positive scores higher, ties counting half (the Mann-Whitney statistic).

    Returns ``group_cols``, ``rows``, ``positives``, ``negatives`` and ``auc`` (NULL when a
    class is absent).
    """
    group_cols = list(group_cols or [])
    counts = _written_once(score_counts(df, score_col, label_col, group_cols))
    ranked = prefix_sums(counts, "_score", ["neg"], group_cols, buckets)
    contrib = F.col("pos").cast("double") * (F.col("neg_before").cast("double") + F.col("neg") / 2.0)
    agg = ranked.groupBy(*group_cols).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("rows"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(contrib).alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select(*group_cols, "rows", "positives", "negatives", auc.alias("auc"))


def roc_points(df: DataFrame, score_col: str, label_col: str, group_cols: list[str] | None = None,
               buckets: int | None = None) -> DataFrame:
    """ROC curve: for each distinct score t, ``tpr`` and ``fpr`` = shares of positives
    and negatives scoring ``>= t`` (NULL when that class is absent)."""
    group_cols = list(group_cols or [])
    counts = _written_once(score_counts(df, score_col, label_col, group_cols))
    ranked = prefix_sums(counts, "_score", ["pos", "neg"], group_cols, buckets)
    if group_cols:
        totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"))
        ranked = ranked.join(totals, on=group_cols)
    else:
        ranked = ranked.withColumn("_p", counts.agg(F.sum("pos")).scalar()).withColumn(
            "_n", counts.agg(F.sum("neg")).scalar())
    tpr = F.when(F.col("_p") > 0, (F.col("_p") - F.col("pos_before")) / F.col("_p").cast("double"))
    fpr = F.when(F.col("_n") > 0, (F.col("_n") - F.col("neg_before")) / F.col("_n").cast("double"))
    return ranked.select(*group_cols, F.col("_score").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))


def binned_auc(wide: DataFrame, features: list[str], label_col: str, bins: int = 1024,
               relative_error: float = 1e-3) -> DataFrame:
    """Approximate ROC AUC of each of ``features`` used alone as a score.

    ``QuantileDiscretizer`` cuts every feature at approximate quantiles (one pass over
    the table; only ``bins`` split points per feature reach the driver) and its
    ``Bucketizer`` assigns bins by binary search in the JVM.  Only per-bin class counts
    are shuffled; pairs inside one bin count half.  ``rows`` is exact.
    """
    from pyspark.ml.feature import QuantileDiscretizer

    label = F.col(label_col).cast("double")
    data = wide.select(*[missing_as_null(c).alias(c) for c in features], label.alias("_label")).where(
        F.col("_label").isin(0.0, 1.0))
    # Fitting the bins and applying them are two passes; the scores are written to the
    # checkpoint folder once so the (expensive) upstream table is computed once.
    shared_dir(data.sparkSession)
    data = data.checkpoint(eager=True)
    disc = QuantileDiscretizer(numBuckets=bins, inputCols=features, outputCols=[f"{c}__bin" for c in features],
                               relativeError=relative_error, handleInvalid="keep")
    binned = disc.fit(data).transform(data)
    long = binned.select("_label", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), F.col(f"{c}__bin").alias("bin"))
        for c in features])).alias("_f")).select("_f.*", "_label").where(F.col("value").isNotNull())
    counts = long.groupBy("feature", "bin").agg(
        F.count_if(F.col("_label") == 1.0).alias("pos"),
        F.count_if(F.col("_label") == 0.0).alias("neg"))
    before = Window.partitionBy("feature").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("neg_before", F.coalesce(F.sum("neg").over(before), F.lit(0)))
    contrib = F.col("pos").cast("double") * (F.col("neg_before").cast("double") + F.col("neg") / 2.0)
    agg = ranked.groupBy("feature").agg(
        F.sum(F.col("pos") + F.col("neg")).alias("rows"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(contrib).alias("_wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return agg.select("feature", "rows", "positives", "negatives", auc.alias("auc"))
