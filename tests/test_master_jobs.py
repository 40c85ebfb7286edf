"""Anchor, rollup and master-table jobs against their SQL statements."""

from __future__ import annotations

import os

import pytest

from churnflow.plans import master as jobs
from tests.oracle import assert_matches

CASES = [
    (jobs.snapshot_date_job, jobs.SNAPSHOT_DATE_SQL),
    (jobs.usage_cutoff_job, jobs.USAGE_CUTOFF_SQL),
    (jobs.promo_flag_job, jobs.PROMO_FLAG_SQL),
    (jobs.daily_song_total_job, jobs.DAILY_SONG_TOTAL_SQL),
    (jobs.label_to_integer_job, jobs.LABEL_TO_INTEGER_SQL),
    (jobs.parse_yyyymmdd_job, jobs.PARSE_YYYYMMDD_SQL),
    (jobs.period_split_job, jobs.PERIOD_SPLIT_SQL),
    (jobs.transaction_rollup_job, jobs.TRANSACTION_ROLLUP_SQL),
    (jobs.days_since_last_payment_job, jobs.DAYS_SINCE_LAST_PAYMENT_SQL),
    (jobs.usage_rollup_job, jobs.USAGE_ROLLUP_SQL),
    (jobs.older_period_rollup_job, jobs.OLDER_PERIOD_ROLLUP_SQL),
    (jobs.recent_period_rollup_job, jobs.RECENT_PERIOD_ROLLUP_SQL),
    (jobs.join_members_job, jobs.JOIN_MEMBERS_SQL),
    (jobs.payment_summary_per_label_job, jobs.PAYMENT_SUMMARY_PER_LABEL_SQL),
    (jobs.master_table, jobs.MASTER_TABLE_SQL),
    (jobs.fill_and_cast_master_job, jobs.FILL_AND_CAST_MASTER_SQL),
    (jobs.payment_plan_mix_job, jobs.PAYMENT_PLAN_MIX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    assert_matches(job(spark, tables), tables, sql)


def test_build_master_table_writes_and_reads_back(spark, sf_small):
    first = jobs.build_master_table_job(spark, sf_small)
    n = first.count()
    again = jobs.build_master_table_job(spark, sf_small)
    assert again.count() == n
    assert len(again.columns) == 22
    assert_matches(again, sf_small, jobs.MASTER_TABLE_SQL)


def test_input_example_is_smallest_key(spark, sf_mid):
    row = jobs.input_example_job(spark, sf_mid).collect()
    assert len(row) == 1
    master = jobs.master_table(spark, sf_mid)
    smallest = min(r.msno for r in master.select("msno").collect())
    assert row[0].msno == smallest
    assert "is_churn" not in row[0].asDict()
    assert len(row[0]) == 21
