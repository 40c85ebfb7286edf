"""Quality and screening jobs against their SQL statements, plus brute-force checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnflow.plans import quality, screening
from churnflow.sources.tables import read_table
from tests.oracle import assert_matches

CASES = [
    (quality.check_input_schemas_job, quality.CHECK_INPUT_SCHEMAS_SQL),
    (quality.label_distribution_job, quality.LABEL_DISTRIBUTION_SQL),
    (quality.label_coverage_job, quality.LABEL_COVERAGE_SQL),
    (quality.repeated_member_keys_job, quality.REPEATED_MEMBER_KEYS_SQL),
    (quality.input_table_shapes_job, quality.INPUT_TABLE_SHAPES_SQL),
    (screening.roc_auc_of_feature_job, screening.ROC_AUC_OF_FEATURE_SQL),
    (screening.roc_curve_of_feature_job, screening.ROC_CURVE_OF_FEATURE_SQL),
    (screening.churn_rate_by_segment_job, screening.CHURN_RATE_BY_SEGMENT_SQL),
    (screening.churn_rate_by_tenure_job, screening.CHURN_RATE_BY_TENURE_SQL),
    (screening.churn_rate_by_payment_method_job, screening.CHURN_RATE_BY_PAYMENT_METHOD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    assert_matches(job(spark, tables), tables, sql)


def test_schema_check_reports_and_fails(spark, sf_mid):
    report = quality.check_input_schemas_job(spark, sf_mid).collect()
    assert len(report) == 23
    assert all(r.found and r.found_type == r.expected_type for r in report)
    labels = read_table(spark, sf_mid, "churn_labels")
    nulls = labels.where("is_churn IS NULL OR isnan(is_churn)").count()
    row = [r for r in report if (r.table_name, r.column_name) == ("churn_labels", "is_churn")][0]
    assert row.missing_count == nulls
    tables = {t: read_table(spark, sf_mid, t) for t in quality.REQUIRED_COLUMNS}
    tables["members"] = tables["members"].drop("bd")
    with pytest.raises(quality.SchemaMismatch):
        quality.schema_report(tables)
    # bd held as text instead of a number
    tables["members"] = read_table(spark, sf_mid, "members").withColumn("bd", F.col("city"))
    with pytest.raises(quality.SchemaMismatch):
        quality.schema_report(tables)


def test_approx_auc_within_one_percent(spark, sf_mid):
    exact = {r.feature: (r.rows, r.auc) for r in screening.roc_auc_of_feature_job(spark, sf_mid).collect()}
    approx = {r.feature: (r.rows, r.auc) for r in screening.approx_roc_auc_job(spark, sf_mid).collect()}
    assert exact.keys() == approx.keys() and len(exact) == 26
    for f, (rows, auc) in exact.items():
        assert approx[f][0] == rows
        if auc is None:
            assert approx[f][1] is None
        else:
            assert abs(approx[f][1] - auc) <= 0.01 * auc, f
