"""Jobs over the payment history of a table folder: membership spells and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnflow.operators.membership import membership_spells, retention
from churnflow.sources.tables import read_table


def membership_spells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subscriber's unbroken membership spells and whether they ended in churn."""
    return membership_spells(read_table(spark, tables_dir, "payments"))


MEMBERSHIP_SPELLS_SQL = """
WITH p AS (
  SELECT msno, try_strptime(CAST(CAST(transaction_date AS BIGINT) AS VARCHAR), '%Y%m%d')::DATE AS a,
         try_strptime(CAST(CAST(membership_expire_date AS BIGINT) AS VARCHAR), '%Y%m%d')::DATE AS b, is_cancel FROM payments),
s AS (SELECT *, max(b) OVER (PARTITION BY msno ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until
      FROM p WHERE a <= b AND is_cancel IS DISTINCT FROM 1),
n AS (SELECT *, sum(CASE WHEN a - until <= 30 THEN 0 ELSE 1 END) OVER (PARTITION BY msno ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS k FROM s)
SELECT msno, min(a) AS spell_start, max(b) AS spell_end, count(*) AS payments,
       CAST((SELECT max(a) FROM p) - max(b) > 30 AS BIGINT) AS is_churn
FROM n GROUP BY msno, k
"""


def retention_by_cohort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each month in which memberships began, the share still subscribed after so many days."""
    return retention(membership_spells_job(spark, tables_dir))


RETENTION_BY_COHORT_SQL = f"""
WITH s AS (SELECT CAST(strftime(spell_start, '%Y%m') AS BIGINT) AS cohort, spell_end - spell_start AS days, is_churn
           FROM ({MEMBERSHIP_SPELLS_SQL})),
c AS (SELECT cohort, days, sum(is_churn) AS churned FROM s GROUP BY 1, 2 HAVING sum(is_churn) > 0),
r AS (SELECT c.*, (SELECT count(*) FROM s WHERE s.cohort = c.cohort AND s.days >= c.days) AS at_risk FROM c)
SELECT cohort, CAST(days AS BIGINT) AS days, at_risk, CAST(churned AS BIGINT) AS churned,
       product(1 - churned / at_risk) OVER (PARTITION BY cohort ORDER BY days) AS retained
FROM r
"""
