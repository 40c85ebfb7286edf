"""Master tables of earlier days and membership spells, against SQL and hand-worked answers."""

from __future__ import annotations

import os
from datetime import date

import pytest

from churnflow.operators.membership import membership_spells, retention
from churnflow.plans import membership
from churnflow.sources.tables import  PAYMENTS_SCHEMA
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [
    (membership.membership_spells_job, membership.MEMBERSHIP_SPELLS_SQL),
    (membership.retention_by_cohort_job, membership.RETENTION_BY_COHORT_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_jobs_match_sql(spark, data_root, job, sql, folder):
    tables = os.path.join(data_root, folder)
    assert_matches(job(spark, tables), tables, sql, rel=1e-7)


def payments_of(spark, *rows):
    """Rows of msno, transaction_date, membership_expire_date and is_cancel."""
    full = [(k, "41", 30.0, 149.0, 149.0, 1.0, a and float(a), b and float(b), c) for k, a, b, c in rows]
    return spark.createDataFrame(full, PAYMENTS_SCHEMA)


def test_spells_join_within_the_grace_period(spark):
    payments = payments_of(
        spark, ("a", 20230101, 20230131, 0.0), ("a", 20230302, 20230331, 0.0),  # 30 days apart
        ("b", 20230101, 20230131, 0.0), ("b", 20230303, 20230401, None), ("b", 20230303, 20230401, None),  # 31 days
        ("c", 20230101, 20230601, 0.0), ("c", 20230105, 20230110, 0.0), ("c", 20230620, 20230630, 0.0),  # one inside another
        ("d", 20230101, 20230131, 1.0), ("d", 20230101, 19700101, 0.0), ("d", None, 20230131, 0.0), ("d", 20230231, 20230401, 0.0))
    got = sorted(tuple(r) for r in membership_spells(payments).collect())
    assert got == [("a", date(2023, 1, 1), date(2023, 3, 31), 2, 1), ("b", date(2023, 1, 1), date(2023, 1, 31), 1, 1),
                   ("b", date(2023, 3, 3), date(2023, 4, 1), 2, 1), ("c", date(2023, 1, 1), date(2023, 6, 30), 3, 0)]
    assert membership_spells(payments.limit(0)).count() == 0


def test_retention_by_hand(spark):
    day = date(2023, 1, 1)
    rows = [("a", day, date(2023, 1, 11), 1), ("b", day, date(2023, 1, 11), 0), ("c", day, date(2023, 1, 21), 1),
            ("d", day, date(2023, 1, 31), 0), ("e", date(2023, 2, 1), date(2023, 2, 2), 1), ("f", date(2023, 3, 1), date(2023, 3, 2), 0)]
    spells = spark.createDataFrame(rows, "msno string, spell_start date, spell_end date, is_churn long")
    got = {(r.cohort, r.days): (r.at_risk, r.churned, pytest.approx(r.retained)) for r in retention(spells).collect()}
    assert got == {(202301, 10): (4, 1, 0.75), (202301, 20): (2, 1, 0.375), (202302, 1): (1, 1, 0.0)}
