"""Feature-step jobs against their SQL statements, plus the edge cases of the rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnflow.functions.columns import age_group, clean_gender, clip, parse_yyyymmdd, ratio
from churnflow.operators.features import fitted_median_age
from churnflow.plans import features as jobs
from tests.oracle import assert_matches

CASES = [
    (jobs.median_age_job, jobs.MEDIAN_AGE_SQL),
    (jobs.valid_ages_job, jobs.VALID_AGES_SQL),
    (jobs.impute_age_job, jobs.IMPUTE_AGE_SQL),
    (jobs.age_group_job, jobs.AGE_GROUP_SQL),
    (jobs.clean_gender_job, jobs.CLEAN_GENDER_SQL),
    (jobs.feature_table_job, jobs.FEATURE_TABLE_SQL),
    (jobs.payment_ratios_job, jobs.PAYMENT_RATIOS_SQL),
    (jobs.usage_ratios_job, jobs.USAGE_RATIOS_SQL),
    (jobs.trend_features_job, jobs.TREND_FEATURES_SQL),
    (jobs.encode_categories_job, jobs.ENCODE_CATEGORIES_SQL),
    (jobs.fitted_feature_state_job, jobs.FITTED_FEATURE_STATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    assert_matches(job(spark, tables), tables, sql)


def test_age_bands_are_left_closed(spark):
    ages = [10, 17, 18, 25, 35, 50, 79, 80, 90]
    df = spark.createDataFrame([(float(a),) for a in ages], "bd double")
    got = [r[0] for r in df.select(age_group("bd")).collect()]
    assert got == ["0-18", "0-18", "19-25", "26-35", "36-50", "51-80", "51-80", "Unknown", "Unknown"]


def test_median_is_exact_and_interpolated(spark):
    df = spark.createDataFrame([(v,) for v in [20.0, 30.0, 40.0, 50.0, 9.0, 91.0, None]], "bd double")
    row = fitted_median_age(df).first()
    assert (row.median_age, row.valid_rows) == (35.0, 4)
    none = fitted_median_age(df.where("bd > 95")).first()
    assert (none.median_age, none.valid_rows) == (28.0, 0)


def test_ratio_and_clip_keep_missing(spark):
    df = spark.createDataFrame([(None, 3.0), (1.0, 1.0), (5.0, 0.0)], "a double, b double")
    rows = df.select(clip(ratio("a", "b"), 0.0, 1.0).alias("c"),
                     F.coalesce(clip(ratio("a", "b"), upper=10.0), F.lit(0.0)).alias("t")).collect()
    assert rows[0].c is None and rows[0].t == 0.0
    assert rows[1].c == pytest.approx(0.999999)
    assert rows[2].c == 1.0 and rows[2].t == 10.0


def test_parse_yyyymmdd_rejects_impossible_dates(spark):
    import datetime
    ok = spark.createDataFrame([(20170331.0,), (None,), (float("nan"),)], "d double")
    assert [r[0] for r in ok.select(parse_yyyymmdd("d")).collect()] == [datetime.date(2017, 3, 31), None, None]
    bad = spark.createDataFrame([(20170231.0,)], "d double")
    with pytest.raises(Exception):
        bad.select(parse_yyyymmdd("d")).collect()


def test_clean_gender_lowercases_unicode_and_keeps_spaces(spark):
    # Made-up gender spellings, including full-width letters.
    df = spark.createDataFrame([("ＭＡＬＥ",), (" Female",), (None,)], "gender string")
    assert [r[0] for r in df.select(clean_gender()).collect()] == ["ｍａｌｅ", " female", "unknown"]


def test_select_features_lists_twenty_columns(spark, sf_small):
    rows = jobs.select_features_job(spark, sf_small).orderBy("position").collect()
    assert len(rows) == 20
    assert rows[0].column_name == "city" and rows[0].categorical
    assert rows[-1].column_name == "total_secs_second_half"


def test_approx_median_is_close(spark, sf_mid):
    approx = jobs.approx_median_age_job(spark, sf_mid).first()
    exact = jobs.median_age_job(spark, sf_mid).first()
    assert approx.valid_rows == exact.valid_rows
    assert abs(approx.approx_median_age - exact.median_age) <= 0.05 * exact.median_age
