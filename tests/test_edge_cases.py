"""Hand-worked cases: a tiny invented set of tables run through the master table and the
feature step, and one complete feature row run through the feature step alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnflow.operators.features import ChurnFeatureStep, feature_columns
from churnflow.plans.features import feature_table_job
from churnflow.plans.master import master_table
from churnflow.sources.tables import LABELS_SCHEMA, LOGS_SCHEMA, MEMBERS_SCHEMA

# Invented subscribers a to d; z has no label but sets both anchor dates.
LABELS = [("a", 0.0), ("b", 1.0), ("c", 1.0), ("d", None)]
MEMBERS = [("a", "05", 18.0, "Male", "3", 20131223.0), ("b", "1", 0.0, None, "7", 20150101.0),
           ("d", None, 80.0, "female", "9", 20160229.0)]
PAYMENTS = [("a", "41", 30.0, 149.0, 0.0, 20170201.0), ("a", "41", 7.0, 0.0, 1.0, 20170321.0),
            ("a", "41", None, None, 0.0, 20170301.0), ("b", None, 30.0, 99.0, 1.0, 20170228.0),
            ("z", "36", 30.0, 149.0, 0.0, 20170331.0)]
LOGS = [("a", 20170315.0, 1.0, 1.0, 1.0, 1.0, 6.0, 8.0, 100.0),
        ("a", 20170316.0, 0.0, 0.0, 0.0, 0.0, 5.0, 5.0, 200.0),
        ("a", 20170316.0, 2.0, None, 0.0, 0.0, 20.0, 4.0, 50.0),
        ("a", None, 0.0, 0.0, 0.0, 0.0, 1.0, 1.0, 10.0),
        ("b", 20170330.0, 1.0, 0.0, 0.0, 0.0, 1.0, 2.0, 30.0),
        ("z", 20170331.0, 0.0, 0.0, 0.0, 0.0, 1.0, 1.0, 5.0)]

EXPECTED = {
    "is_churn": [0, 1, 1, -1], "city": ["05", "1", None, None], "bd": [18, 49, 49, 80],
    "gender": ["male", "unknown", "unknown", "female"],
    "age_group": ["19-25", "36-50", "36-50", "Unknown"],
    "total_transactions": [3, 0, 0, 0], "total_payment": [149, 99, 0, 0], "avg_plan_days": [18.5, 30, 0, 0],
    "total_cancel_count": [1, 1, 0, 0], "promo_transaction_count": [1, 0, 0, 0],
    "days_since_last_transaction": [10, 31, -1, -1], "total_secs_played": [360, 30, 0, 0],
    "total_unique_songs": [18, 2, 0, 0], "total_songs_played": [16, 2, 0, 0],
    "total_songs_100_percent": [32, 1, 0, 0], "active_days": [3, 1, 0, 0],
    "active_days_first_half": [1, 0, 0, 0], "total_secs_first_half": [100, 0, 0, 0],
    "active_days_second_half": [2, 1, 0, 0], "total_secs_second_half": [250, 30, 0, 0],
    "avg_payment_value": [49.66665, 99000000, 0, 0], "cancel_rate": [0.333333, 1, 0, 0],
    "promo_ratio": [0.333333, 0, 0, 0], "avg_secs_played_daily": [119.99996, 29.99997, 0, 0],
    "avg_unique_songs_daily": [5.999998, 1.999998, 0, 0], "completion_rate": [1, 0.5, 0, 0],
    "uniqueness_rate": [1, 1, 0, 0], "secs_trend_ratio": [2.5, 10, 0, 0], "activity_trend_abs": [1, 1, 0, 0],
}


@pytest.fixture()
def edge_tables(spark, tmp_path):
    folder = str(tmp_path / "edge")
    pay_schema = ("msno STRING, payment_method_id STRING, payment_plan_days DOUBLE, actual_amount_paid DOUBLE, "
                  "is_cancel DOUBLE, transaction_date DOUBLE")
    spark.createDataFrame(LABELS, LABELS_SCHEMA).write.parquet(f"{folder}/churn_labels.parquet")
    spark.createDataFrame(MEMBERS, MEMBERS_SCHEMA).write.parquet(f"{folder}/members.parquet")
    spark.createDataFrame(PAYMENTS, pay_schema).write.parquet(f"{folder}/payments.parquet")
    spark.createDataFrame(LOGS, LOGS_SCHEMA).write.parquet(f"{folder}/user_logs.parquet")
    return folder


def test_edge_tables_through_master_and_features(spark, edge_tables):
    rows = {r.msno: r for r in feature_table_job(spark, edge_tables).collect()}
    assert sorted(rows) == ["a", "b", "c", "d"]
    for col, values in EXPECTED.items():
        for key, want in zip("abcd", values):
            got = rows[key][col]
            if isinstance(want, str) or want is None:
                assert got == want, (key, col)
            else:
                assert got == pytest.approx(want, rel=1e-6, abs=1e-6), (key, col, got)
    # Before the feature step, missing member values are still missing.
    master = {r.msno: r for r in master_table(spark, edge_tables).collect()}
    assert master["c"].bd is None and master["b"].gender is None and master["d"].city is None


# The one complete feature row a fitted model was saved with.
GOLDEN = {"msno": "g", "city": "5", "bd": 28.0, "gender": "male", "registered_via": "3",
          "registration_init_time": 20131223.0, "total_transactions": 0, "total_payment": 0.0,
          "avg_plan_days": 0.0, "total_cancel_count": 0, "promo_transaction_count": 0,
          "days_since_last_transaction": -1, "total_secs_played": 80598.557, "total_unique_songs": 348,
          "total_songs_played": 550, "total_songs_100_percent": 318, "active_days": 11,
          "active_days_first_half": 4, "total_secs_first_half": 30569.455, "active_days_second_half": 7,
          "total_secs_second_half": 50029.102}
GOLDEN_DERIVED = {"age_group": "26-35", "avg_payment_value": 0.0, "cancel_rate": 0.0, "promo_ratio": 0.0,
                  "avg_secs_played_daily": 7327.140879, "avg_unique_songs_daily": 31.636361,
                  "completion_rate": 0.578182, "uniqueness_rate": 0.632727, "secs_trend_ratio": 1.636572,
                  "activity_trend_abs": 3}


def test_golden_row_through_feature_step(spark):
    df = spark.createDataFrame([tuple(GOLDEN.values())], list(GOLDEN))
    model = ChurnFeatureStep().fit(df)
    assert model.getMedianAge() == 28.0
    out = model.transform(df).first()
    for col, want in GOLDEN_DERIVED.items():
        if isinstance(want, str):
            assert out[col] == want
        else:
            assert round(out[col], 6) == pytest.approx(want, abs=1e-6), col
    # Fitting does not change the input rows.
    assert df.first().asDict() == GOLDEN


def test_feature_step_skips_absent_inputs(spark):
    df = spark.createDataFrame([("x", 10.0)], "msno string, total_payment double")
    out = feature_columns(df, 30.0)
    assert out.columns == ["msno", "total_payment"]
    no_bd = spark.createDataFrame([("x", "F", 2.0, 1.0)], "msno string, gender string, total_payment double, "
                                                          "total_transactions double")
    cols = feature_columns(no_bd, 30.0).columns
    assert "age_group" not in cols and "avg_payment_value" in cols
    assert feature_columns(no_bd, 30.0).select(F.col("gender")).first()[0] == "f"
