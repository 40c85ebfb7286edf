"""Landing CSV jobs against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import os

import duckdb
import pandas as pd
import pytest

from churnflow import config
from churnflow.plans import landing
from churnflow.plans.master import MASTER_TABLE_SQL
from churnflow.sources.tables import LANDING_SCHEMAS, read_table
from pyspark.sql import types as T

FILES = {"train": "train_v2.csv", "members": "members_v3.csv",
         "transactions": "transactions_v2.csv", "user_logs": "user_logs_v2.csv"}


def _files(spark, tables):
    rows = read_table(spark, tables, "raw_csv_lines").collect()
    files: dict = {}
    for r in rows:
        files.setdefault(r.source_file, []).append((r.line_no, r.line))
    return {f: [line for _, line in sorted(v)] for f, v in files.items()}


def _python_parse(files, table):
    schema = LANDING_SCHEMAS[table]
    out = []
    for name, lines in files.items():
        if not name.endswith("/" + FILES[table]):
            continue
        parsed = list(csv.reader(lines))
        header = [h.strip().lower() for h in parsed[0]]
        for i, fields in enumerate(parsed[1:], start=2):
            row = [name, i]
            for f in schema.fields:
                v = fields[header.index(f.name)] if f.name in header and header.index(f.name) < len(fields) else None
                if v is None or v in config.MISSING_TOKENS:
                    v = None
                elif not isinstance(f.dataType, T.StringType) and f.name not in config.TEXT_COLUMNS:
                    v = float(v)
                row.append(v)
            out.append(tuple(row))
    return out


def _file_line(row):
    return row[0], row[1]


def _rounded(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


@pytest.mark.parametrize("job,table", [
    (landing.csv_typed_scan_job, "user_logs"), (landing.members_csv_scan_job, "members"),
    (landing.labels_csv_scan_job, "train"), (landing.payments_csv_scan_job, "transactions")])
def test_scan_matches_python_csv(spark, tables, job, table):
    got = job(spark, tables)
    assert got.columns == ["source_file", "line_no"] + LANDING_SCHEMAS[table].fieldNames()
    expected = _python_parse(_files(spark, tables), table)
    assert sorted(map(tuple, got.collect()), key=_file_line) == sorted(expected, key=_file_line)


def test_normalize_headers(spark, tables):
    got = {(r.source_file, r.position): (r.raw_name, r.column_name)
           for r in landing.normalize_headers_job(spark, tables).collect()}
    expected = {}
    for name, lines in _files(spark, tables).items():
        for i, h in enumerate(next(csv.reader([lines[0]])), start=1):
            expected[(name, i)] = (h, h.strip().lower())
    assert got == expected


def test_ingest_report_and_rerun(spark, tables):
    files = _files(spark, tables)
    first = {(r.batch, r.table_name): (r.status, r.rows) for r in landing.ingest_raw_files_job(spark, tables).collect()}
    batches = {f.rsplit("/", 1)[0] for f in files}
    for b in batches:
        for t, fname in FILES.items():
            lines = files.get(f"{b}/{fname}")
            assert first[(b, t)] == (("written", len(lines) - 1) if lines else ("skipped", None))
    second = {(r.batch, r.table_name): (r.status, r.rows) for r in landing.ingest_raw_files_job(spark, tables).collect()}
    assert first == second


def test_restart_after_stop(spark, tables):
    report = landing.restart_ingest_after_stop_job(spark, tables).collect()
    assert {r.status for r in report} <= {"written", "skipped"}


def _master_oracle(files, tmp_path):
    """Per batch, the master table of that batch's parsed files, by the DuckDB statement."""
    expected = []
    names = {"train": "churn_labels", "members": "members", "transactions": "payments", "user_logs": "user_logs"}
    for b in sorted({f.rsplit("/", 1)[0] for f in files}):
        if f"{b}/train_v2.csv" not in files:
            continue
        con = duckdb.connect()
        for t, view in names.items():
            sub = {k: v for k, v in files.items() if k.startswith(b + "/")}
            rows = [r[2:] for r in _python_parse(sub, t)]
            pdf = pd.DataFrame(rows, columns=LANDING_SCHEMAS[t].fieldNames())
            for f in LANDING_SCHEMAS[t].fields:
                pdf[f.name] = pdf[f.name].astype("object" if isinstance(f.dataType, T.StringType) else "float64")
            con.register(f"{view}_df", pdf)
            con.execute(f"CREATE TABLE {view} AS SELECT * FROM {view}_df")
        expected += [(b, *r) for r in con.sql(MASTER_TABLE_SQL).fetchall()]
    return expected


def test_master_for_landing_batch_matches_sql(spark, tables, tmp_path):
    got = landing.master_for_landing_batch_job(spark, tables)
    expected = _master_oracle(_files(spark, tables), tmp_path)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(expected)
    assert sorted(map(_rounded, rows), key=str) == sorted(map(_rounded, expected), key=str)


def test_each_batch_uses_its_own_files_and_anchors(spark, data_root, tmp_path):
    import pyspark.sql.functions as F
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "raw_csv_lines")
    # A second, made-up batch with fewer log and payment lines (so other anchor dates)
    # and a third without a label file.
    second = (raw.withColumn("source_file", F.regexp_replace("source_file", "batch_000", "batch_small"))
              .where(~(F.col("source_file").endswith("user_logs_v2.csv") & (F.col("line_no") > 120)))
              .where(~(F.col("source_file").endswith("transactions_v2.csv") & (F.col("line_no") % 3 == 0))))
    third = (raw.withColumn("source_file", F.regexp_replace("source_file", "batch_000", "batch_nolabels"))
             .where(~F.col("source_file").endswith("train_v2.csv")))
    lines = raw.unionByName(second).unionByName(third)
    got = landing.master_for_landing_batches(spark, lines, str(tmp_path / "out"))
    files: dict = {}
    for r in lines.collect():
        files.setdefault(r.source_file, []).append((r.line_no, r.line))
    files = {f: [line for _, line in sorted(v)] for f, v in files.items()}
    expected = _master_oracle(files, tmp_path)
    rows = [tuple(r) for r in got.collect()]
    assert {r[0] for r in rows} == {"landing/batch_000", "landing/batch_small"}
    assert sorted(map(_rounded, rows), key=str) == sorted(map(_rounded, expected), key=str)


def test_parquet_zstd_sink_round_trip(spark, tables):
    from tests.oracle import assert_matches
    first = landing.parquet_zstd_sink_job(spark, tables)
    assert_matches(first, tables, landing.PARQUET_ZSTD_SINK_SQL)
    rows = first.count()
    again = landing.parquet_zstd_sink_job(spark, tables)
    assert again.count() == rows
    files = [f for f in again.inputFiles() if f.endswith(".parquet")]
    assert files and all(".zstd." in f for f in files)


def test_storage_saving_counts_csv_text(spark, tables):
    files = _files(spark, tables)
    rows = {r.table_name: r for r in landing.ingest_storage_saving_job(spark, tables).collect()}
    for t, fname in FILES.items():
        text = sum(len(line.encode()) + 1 for f, lines in files.items() if f.endswith("/" + fname) for line in lines)
        if text:
            assert rows[t].csv_bytes == text
            assert rows[t].parquet_bytes > 0


def test_absent_file_is_skipped_and_old_output_kept(spark, data_root, tmp_path):
    import pyspark.sql.functions as F
    from churnflow.sources.ingest import ingest_landing, read_ingested_table
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "raw_csv_lines")
    # A second, made-up batch: a copy of the first under another folder name.
    copy = raw.withColumn("source_file", F.regexp_replace("source_file", "batch_000", "batch_copy"))
    both = raw.unionByName(copy)
    out = str(tmp_path / "ingest")
    ingest_landing(spark, both, out)
    before = read_ingested_table(spark, out, "train").where("batch = 'landing/batch_copy'").count()
    assert before > 0
    # The copy's label file goes missing; the rerun skips it and leaves its old output.
    without = both.where(~F.col("source_file").endswith("batch_copy/train_v2.csv"))
    report = {(r.batch, r.table_name): (r.status, r.rows) for r in ingest_landing(spark, without, out).collect()}
    assert report[("landing/batch_copy", "train")] == ("skipped", None)
    assert report[("landing/batch_000", "train")][0] == "written"
    assert read_ingested_table(spark, out, "train").where("batch = 'landing/batch_copy'").count() == before
    # Files present in both runs were replaced, not appended to.
    logs = read_ingested_table(spark, out, "user_logs").groupBy("batch").count().collect()
    lines = raw.where("source_file LIKE '%user_logs_v2.csv' AND line_no > 1").count()
    assert {r["count"] for r in logs} == {lines}


# Made-up landing lines for the tests below.
def _lines(spark, files):
    return spark.createDataFrame([(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)],
                                 "source_file string, line_no long, line string")


def test_header_only_rerun_replaces_old_rows(spark, scratch):
    from churnflow.sources.ingest import ingest_landing, read_ingested_table
    full = {"007/train_v2.csv": ["msno,is_churn", "a,1", "b,0"], "in/x/train_v2.csv": ["msno,is_churn", "c,1"]}
    ingest_landing(spark, _lines(spark, full), scratch)
    assert {(r.batch, r.msno) for r in read_ingested_table(spark, scratch, "train").collect()} == {
        ("007", "a"), ("007", "b"), ("in/x", "c")}
    ingest_landing(spark, _lines(spark, full | {"in/x/train_v2.csv": ["msno,is_churn"]}), scratch)
    assert {r.msno for r in read_ingested_table(spark, scratch, "train").collect()} == {"a", "b"}


def test_master_of_batches_reads_this_run_and_undated_logs(spark, scratch):
    logs = ["msno,date,num_25,num_50,num_75,num_985,num_100,num_unq,total_secs", "a,,1,0,0,0,2,3,100"]
    batch = {"train_v2.csv": ["msno,is_churn", "a,1"], "user_logs_v2.csv": logs,
             "members_v3.csv": ["msno,city,bd,gender,registered_via,registration_init_time", "a,1,30,male,9,20150101"],
             "transactions_v2.csv": ["msno,payment_method_id,payment_plan_days,plan_list_price,actual_amount_paid,"
                                     "is_auto_renew,transaction_date,membership_expire_date,is_cancel",
                                     "a,41,30,149,149,1,20170301,20170401,0"]}
    both = {f"{b}/{name}": lines for b in ("007", "008") for name, lines in batch.items()}
    assert landing.master_for_landing_batches(spark, _lines(spark, both), scratch).count() == 2
    one = {name: lines for name, lines in both.items() if name.startswith("007")}
    rows = landing.master_for_landing_batches(spark, _lines(spark, one), scratch).collect()
    assert [(r.batch, r.total_secs_played, r.active_days_first_half) for r in rows] == [("007", 100.0, 0)]
