"""Physical plans: no Python UDFs in the hot paths, fact tables scanned at most twice,
pruned scans, and the rollup joins reusing the aggregates' partitioning."""

from __future__ import annotations

import re

from churnflow.plans.features import feature_table_job
from churnflow.plans.master import master_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_master_plan_has_no_python_and_two_scans_per_fact_table(spark, sf_mid):
    plan = _plan(master_table(spark, sf_mid))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert len(re.findall(r"FileScan parquet [^\n]*payments\.parquet", plan)) <= 2
    assert len(re.findall(r"FileScan parquet [^\n]*user_logs\.parquet", plan)) <= 2


def test_feature_plan_has_no_python(spark, sf_mid):
    plan = _plan(feature_table_job(spark, sf_mid))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_anchor_scans_read_one_column(spark, sf_mid):
    plan = _plan(master_table(spark, sf_mid))
    assert "ReadSchema: struct<transaction_date:double>" in plan
    assert "ReadSchema: struct<date:double>" in plan


def test_large_joins_need_no_extra_shuffle(spark, sf_mid):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(master_table(spark, sf_mid))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # labels, members, payments and logs: one hash exchange each, shared by all three
    # joins (the anchor subqueries only shuffle single rows and distinct dates).
    assert len(re.findall(r"Exchange hashpartitioning\(msno", plan)) == 4
    assert plan.count("SortMergeJoin") == 3
