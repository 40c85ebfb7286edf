"""Properties: results do not depend on partitioning, period counts add up, rates stay
in range, and the rank statistics agree with brute force on random inputs."""

from __future__ import annotations

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnflow.operators.ranking import exact_auc, exact_median
from churnflow.plans.features import feature_table_job
from churnflow.plans.master import master_table


def test_master_does_not_depend_on_partitioning(spark, sf_mid):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(map(tuple, master_table(spark, sf_mid).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(map(tuple, master_table(spark, sf_mid).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert len(few) == len(many)
    for a, b in zip(few, many):
        for x, y in zip(a, b):
            assert x == y or (isinstance(x, float) and abs(x - y) <= 1e-9 * max(1.0, abs(x)))


def test_period_counts_add_up_and_rates_in_range(spark, sf_mid):
    ft = feature_table_job(spark, sf_mid)
    bad = ft.where((F.col("active_days_first_half") + F.col("active_days_second_half")) != F.col("active_days"))
    assert bad.count() == 0
    for c in ["cancel_rate", "promo_ratio", "completion_rate", "uniqueness_rate"]:
        assert ft.where((F.col(c) < 0) | (F.col(c) > 1)).count() == 0
    assert ft.where(F.col("secs_trend_ratio") > 10).count() == 0
    assert ft.where((F.col("bd") < 10) | (F.col("bd") > 90) | F.col("bd").isNull()).count() == 0


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 1), st.integers(-5, 5)), min_size=2, max_size=40),
       st.integers(1, 6))
def test_exact_auc_equals_pair_count(spark, rows, buckets):
    df = spark.createDataFrame([(y, float(s)) for y, s in rows], "label int, score double")
    got = exact_auc(df, "score", "label", buckets=buckets).first()
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        assert got.auc is None
    else:
        want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
        assert abs(got.auc - want) < 1e-12


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 20), min_size=0, max_size=30), st.integers(1, 5))
def test_exact_median_equals_statistics_median(spark, values, buckets):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = exact_median(df, "v", 28.0, buckets=buckets).first()
    assert got.rows == len(values)
    assert got.median == (statistics.median(values) if values else 28.0)
