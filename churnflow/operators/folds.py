"""Seeded, stratified k-fold assignment without a single-task sort.

Rows are ordered within each label by a seeded hash of their content; the i-th row of a
label (from 0) goes to fold ``i % k + 1``, so within each label fold sizes differ by at
most one and the assignment does not depend on row order or partitioning.

The order is the 64-bit hash itself.  Its top bits split it into ordered ranges
(buckets): each (label, bucket) group is ranked on its own and shifted by the rows of
the label's earlier buckets, taken from a small table of group counts (at most
2 x ``buckets`` rows, broadcast).  The result equals ranking each label in one window,
without moving a label's rows into one task, and does not depend on the bucket count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnflow import config

STRETCH = 10_000


def stratified_folds(df: DataFrame, k: int = config.N_SPLITS, seed: int = config.RANDOM_STATE,
                     label: str = config.LABEL, buckets: int | None = None,
                     fold_col: str = "fold", by: list[str] | None = None) -> DataFrame:
    """``df`` with ``fold`` in 1..k, stratified by ``label`` and seeded by ``seed``.

    Identical rows are counted first (a partial aggregate before the shuffle), so a
    group of copies - even a third of all rows - is one row while ranks are assigned;
    its copies then take consecutive ranks and so spread over the folds.

    ``by`` names the columns that order the rows.  By default floating-point columns are
    left out: the last digits of sums depend on how the rows were partitioned.
    """
    if buckets is None:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        buckets = max(1, 2 * parts)
    bits = max(1, (int(buckets) - 1).bit_length())
    columns = df.columns
    copies = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    exact = by or [c for c, kind in df.dtypes if kind not in ("double", "float")] or columns
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in exact])
    # An arithmetic shift keeps the order of the signed hash: bucket order = hash order.
    base = copies.withColumn("_fold_hash", h).withColumn("_fold_bucket", F.shiftright(F.col("_fold_hash"), 64 - bits))
    counts = base.groupBy(label, "_fold_bucket").agg(F.sum("_copies").alias("_n"))
    earlier = Window.partitionBy(label).orderBy("_fold_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "_fold_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    order = [F.col("_fold_hash")] + [F.col(c) for c in exact]
    within = Window.partitionBy(label, "_fold_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = base.join(F.broadcast(offsets), [label, "_fold_bucket"]).withColumn(
        "_start", F.col("_offset") + F.coalesce(F.sum("_copies").over(within), F.lit(0)))
    # Very many copies become stretches first, which spread over the tasks before they expand.
    stretches = ranked.withColumn("_low", F.explode(F.expr(f"sequence(0L, _copies - 1, {STRETCH}L)"))).repartition("_fold_hash", "_low")
    expanded = stretches.withColumn("_i", F.explode(F.sequence("_low", F.least(F.col("_low") + STRETCH, "_copies") - 1)))
    rank = F.col("_start") + F.col("_i")
    return expanded.select(*columns, (F.pmod(rank, F.lit(k)) + 1).cast("long").alias(fold_col))
