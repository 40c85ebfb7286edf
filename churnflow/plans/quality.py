"""Data-quality jobs: schema checks, label coverage and balance, repeated member keys and
table shapes.  Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnflow import config
from churnflow.functions.columns import label_to_integer, missing_as_null
from churnflow.operators.anchors import cutoff_number
from churnflow.plans.common import sql_num
from churnflow.plans.master import MASTER_CTE, master_table
from churnflow.sources.tables import REQUIRED_COLUMNS, read_table

_TYPE_NAMES = {
    T.StringType: "STRING", T.DoubleType: "DOUBLE", T.LongType: "BIGINT", T.IntegerType: "INT",
    T.FloatType: "FLOAT", T.BooleanType: "BOOLEAN", T.DateType: "DATE", T.TimestampType: "TIMESTAMP",
    T.ShortType: "SMALLINT", T.ByteType: "TINYINT", T.BinaryType: "BINARY",
}


def _type_name(dt: T.DataType) -> str:
    for cls, name in _TYPE_NAMES.items():
        if isinstance(dt, cls):
            return name
    return dt.simpleString().upper()


def _expected_type(column: str) -> str:
    return "STRING" if column in config.TEXT_COLUMNS else "DOUBLE"


class SchemaMismatch(ValueError):
    """A source table lacks a required column or holds it with another type."""


def schema_report(tables: dict[str, DataFrame], fail: bool = True) -> DataFrame:
    """One row per required column: whether it is there, its type and missing values.

    Column names match after lower-casing and trimming.  Missing counts (NULL or NaN)
    are one aggregate per table.  With ``fail`` the report is checked before it is
    returned and a missing or mistyped column raises :class:`SchemaMismatch`.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    problems = []
    for table, required in REQUIRED_COLUMNS.items():
        df = tables[table]
        by_norm = {c.strip().lower(): c for c in df.columns}
        fields = {f.name: f.dataType for f in df.schema.fields}
        present = [(c, by_norm[c]) for c in required if c in by_norm]
        if present:
            aggs = []
            for c, actual in present:
                v = F.col(f"`{actual}`")
                is_missing = v.isNull()
                if isinstance(fields[actual], (T.DoubleType, T.FloatType)):
                    is_missing = missing_as_null(v).isNull()
                aggs.append(F.count_if(is_missing).alias(c))
            counts_df = df.agg(*aggs)
        rows = []
        for c in required:
            expected = _expected_type(c)
            if c in by_norm:
                found_type = _type_name(fields[by_norm[c]])
                if found_type != expected:
                    problems.append(f"{table}.{c} is {found_type}, expected {expected}")
                rows.append((table, c, expected, True, found_type))
            else:
                problems.append(f"{table}.{c} is absent")
                rows.append((table, c, expected, False, None))
        meta = spark.createDataFrame(rows, "table_name STRING, column_name STRING, expected_type STRING, "
                                           "found BOOLEAN, found_type STRING")
        if present:
            stacked = counts_df.select(F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("missing_count"))
                for c, _ in present])).alias("m")).select("m.*")
            meta = meta.join(stacked, "column_name", "left")
        else:
            meta = meta.withColumn("missing_count", F.lit(None).cast("long"))
        parts.append(meta.select("table_name", "column_name", "expected_type", "found", "found_type",
                                 "missing_count"))
    if fail and problems:
        raise SchemaMismatch("; ".join(problems))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_input_schemas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the four source tables' required columns and types, with missing counts;
    fails the run when a column is absent or mistyped."""
    tables = {t: read_table(spark, tables_dir, t) for t in REQUIRED_COLUMNS}
    return schema_report(tables)


def label_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class balance of the churn labels (missing labels as -1)."""
    labels = read_table(spark, tables_dir, "churn_labels")
    total = labels.agg(F.count(F.lit(1))).scalar()
    return (labels.select(label_to_integer("is_churn").alias("label"), "msno")
            .groupBy("label")
            .agg(F.count(F.lit(1)).alias("label_rows"), F.count_distinct("msno").alias("subscribers"))
            .select("label", "label_rows", "subscribers", (F.col("label_rows") / total).alias("share")))


LABEL_DISTRIBUTION_SQL = f"""
SELECT CAST(coalesce(trunc({sql_num('is_churn')}), -1) AS BIGINT) AS label, count(*) AS label_rows,
       count(DISTINCT msno) AS subscribers,
       count(*) / (SELECT count(*) FROM churn_labels)::DOUBLE AS share
FROM churn_labels GROUP BY 1
"""


def label_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled subscribers lacking member rows, payments or logs, and those active in
    only one listening period.

    Every input is reduced to its distinct keys (logs to per-key period flags) before
    the joins, so the joins are one row per subscriber on both sides.
    """
    key = config.KEY
    labels = read_table(spark, tables_dir, "churn_labels").select(key).distinct()
    members = read_table(spark, tables_dir, "members").select(key).distinct().withColumn("_m", F.lit(1))
    payments = read_table(spark, tables_dir, "payments").select(key).distinct().withColumn("_p", F.lit(1))
    logs = read_table(spark, tables_dir, "user_logs")
    cut = cutoff_number(logs)
    d = missing_as_null("date")
    activity = logs.groupBy(key).agg(F.max(F.when(d < cut, 1).otherwise(0)).alias("_older"),
                                     F.max(F.when(d >= cut, 1).otherwise(0)).alias("_recent"))
    j = (labels.join(members, key, "left").join(payments, key, "left").join(activity, key, "left"))
    older, recent = F.coalesce(F.col("_older"), F.lit(0)), F.coalesce(F.col("_recent"), F.lit(0))
    return j.agg(F.count(F.lit(1)).alias("labelled"),
                 F.count_if(F.col("_m").isNull()).alias("no_member"),
                 F.count_if(F.col("_p").isNull()).alias("no_payments"),
                 F.count_if(F.col("_older").isNull()).alias("no_logs"),
                 F.count_if((recent == 1) & (older == 0)).alias("only_recent"),
                 F.count_if((older == 1) & (recent == 0)).alias("only_older"))


LABEL_COVERAGE_SQL = f"""
WITH logs AS (
  SELECT msno, strptime(CAST(CAST({sql_num('date')} AS BIGINT) AS VARCHAR), '%Y%m%d')::DATE AS d FROM user_logs),
cut AS (SELECT max(d) - 15 AS c FROM logs),
act AS (SELECT msno, max(CASE WHEN d < c THEN 1 ELSE 0 END) AS older, max(CASE WHEN d >= c THEN 1 ELSE 0 END) AS recent
        FROM logs, cut GROUP BY msno),
lab AS (SELECT DISTINCT msno FROM churn_labels)
SELECT count(*) AS labelled,
       count(*) FILTER (WHERE msno NOT IN (SELECT msno FROM members)) AS no_member,
       count(*) FILTER (WHERE msno NOT IN (SELECT msno FROM payments)) AS no_payments,
       count(*) FILTER (WHERE msno NOT IN (SELECT msno FROM user_logs)) AS no_logs,
       count(*) FILTER (WHERE coalesce(a.recent, 0) = 1 AND coalesce(a.older, 0) = 0) AS only_recent,
       count(*) FILTER (WHERE coalesce(a.older, 0) = 1 AND coalesce(a.recent, 0) = 0) AS only_older
FROM lab LEFT JOIN act a USING (msno)
"""


def repeated_member_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers with more than one member row and how many master rows they get."""
    key = config.KEY
    members = read_table(spark, tables_dir, "members")
    labels = read_table(spark, tables_dir, "churn_labels")
    repeated = members.groupBy(key).agg(F.count(F.lit(1)).alias("member_rows")).where("member_rows > 1")
    label_rows = labels.groupBy(key).agg(F.count(F.lit(1)).alias("label_rows"))
    return (repeated.join(label_rows, key, "left")
            .select(key, "member_rows", F.coalesce("label_rows", F.lit(0)).alias("label_rows"))
            .withColumn("master_rows", F.col("member_rows") * F.col("label_rows")))


REPEATED_MEMBER_KEYS_SQL = """
WITH r AS (SELECT msno, count(*) AS member_rows FROM members GROUP BY msno HAVING count(*) > 1),
l AS (SELECT msno, count(*) AS label_rows FROM churn_labels GROUP BY msno)
SELECT r.msno, r.member_rows, coalesce(l.label_rows, 0) AS label_rows,
       r.member_rows * coalesce(l.label_rows, 0) AS master_rows
FROM r LEFT JOIN l ON r.msno = l.msno
"""

SOURCE_TABLES = ["churn_labels", "members", "payments", "user_logs", "raw_csv_lines"]


def input_table_shapes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the source tables and of the master table."""
    frames = {t: read_table(spark, tables_dir, t) for t in SOURCE_TABLES}
    frames["master"] = master_table(spark, tables_dir)
    out = None
    for name, df in frames.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("long").alias("column_count"))
        out = one if out is None else out.unionByName(one)
    return out


INPUT_TABLE_SHAPES_SQL = f"""
WITH {MASTER_CTE}
SELECT 'churn_labels' AS table_name, count(*) AS row_count, 2::BIGINT AS column_count FROM churn_labels
UNION ALL SELECT 'members', count(*), 6 FROM members
UNION ALL SELECT 'payments', count(*), 9 FROM payments
UNION ALL SELECT 'user_logs', count(*), 9 FROM user_logs
UNION ALL SELECT 'raw_csv_lines', count(*), 3 FROM raw_csv_lines
UNION ALL SELECT 'master', count(*), 22 FROM master
"""


_REQUIRED_ROWS = ", ".join(
    f"('{t}', '{c}', '{_expected_type(c)}')" for t, cols in REQUIRED_COLUMNS.items() for c in cols)
_MISSING = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE "
    + (f"{c} IS NULL" if _expected_type(c) == "STRING" else f"{sql_num(c)} IS NULL")
    + f") AS missing_count FROM {t}"
    for t, cols in REQUIRED_COLUMNS.items() for c in cols)

CHECK_INPUT_SCHEMAS_SQL = f"""
WITH req(table_name, column_name, expected_type) AS (VALUES {_REQUIRED_ROWS}),
cols AS (
  SELECT table_name, lower(trim(column_name)) AS column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'STRING' ELSE data_type END AS found_type
  FROM information_schema.columns),
missing AS ({_MISSING})
SELECT r.table_name, r.column_name, r.expected_type, c.found_type IS NOT NULL AS found, c.found_type,
       m.missing_count
FROM req r
LEFT JOIN cols c ON r.table_name = c.table_name AND r.column_name = c.column_name
LEFT JOIN missing m ON r.table_name = m.table_name AND r.column_name = m.column_name
"""
