"""Jobs over the landing CSV lines of a table folder (table ``raw_csv_lines``): typed scans
of each file kind, header normalisation, the ingest with its report, a restarted
ingest, and per-batch master tables.  Each job takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.operators.master import MASTER_COLUMNS, build_master
from churnflow.plans.common import folder_key, log
from churnflow.session import stable_dir, work_dir
from churnflow.sources.ingest import (
    IngestStopped, TABLES, ingest_landing, read_ingested_table, write_zstd_parquet)
from churnflow.sources.landing import header_fields, landing_table, with_batch
from churnflow.sources.tables import LANDING_FILES, ChurnInputs, read_table
from churnflow.storage import find_folders


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_csv_lines")


def _scan(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return landing_table(_raw(spark, tables_dir), table).drop("batch")


def csv_typed_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing ``user_logs_v2.csv`` file parsed into typed listening-log rows."""
    return _scan(spark, tables_dir, "user_logs")


def members_csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing ``members_v3.csv`` file parsed into typed member rows."""
    return _scan(spark, tables_dir, "members")


def labels_csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing ``train_v2.csv`` file parsed into typed label rows."""
    return _scan(spark, tables_dir, "train")


def payments_csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing ``transactions_v2.csv`` file parsed into typed payment rows."""
    return _scan(spark, tables_dir, "transactions")


def normalize_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing file's header fields with their normalised names."""
    return header_fields(_raw(spark, tables_dir))


def ingest_raw_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every landing file into ZSTD Parquet under the shared folder and report,
    per batch and expected table, whether it was written or skipped and its rows."""
    out = stable_dir(spark, "landing", folder_key(tables_dir))
    return ingest_landing(spark, _raw(spark, tables_dir), out)


def _cancelled_attempt(spark: SparkSession, raw: DataFrame, out: str, after_seconds: float) -> None:
    """Start an ingest and cancel its Spark jobs after ``after_seconds``, as a stop in
    the middle of a write would."""
    group = f"churnflow-ingest-{uuid.uuid4().hex}"
    errors: list = []

    def attempt() -> None:
        spark.sparkContext.setJobGroup(group, "ingest attempt to be stopped", interruptOnCancel=True)
        try:
            ingest_landing(spark, raw, out)
        except Exception as err:
            errors.append(err)

    worker = threading.Thread(target=attempt)
    worker.start()
    time.sleep(after_seconds)
    spark.sparkContext.cancelJobGroup(group)
    worker.join()
    log.info("stopped ingest attempt: %s", errors[0] if errors else "finished before the stop")


def restart_ingest_after_stop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest into a fresh folder, stop it twice - once between tables, once in the middle
    of a write - then run it to the end and check that every table holds the values of its
    files' data lines, each exactly once."""
    raw = _raw(spark, tables_dir)
    out = work_dir(spark, "landing-restart")
    try:
        ingest_landing(spark, raw, out, stop_after=2)
    except IngestStopped as stop:
        log.info("first ingest attempt stopped: %s", stop)
    _cancelled_attempt(spark, raw, out, after_seconds=1.0)
    report = ingest_landing(spark, raw, out)
    for table in TABLES:
        written = read_ingested_table(spark, out, table)
        differ = _batch_sums(written).exceptAll(_batch_sums(landing_table(raw, table).select(written.columns)))
        if not differ.isEmpty():
            raise RuntimeError(f"restarted ingest of {table} differs from one run: {differ.first()}")
    return report


def _batch_sums(table: DataFrame) -> DataFrame:
    """Rows of each batch and the sum of their hashes."""
    return table.groupBy("batch").agg(
        F.count("*").alias("rows"), F.sum(F.xxhash64(*sorted(table.columns)).cast("decimal(38,0)")).alias("hashes"))


def landing_inputs(spark: SparkSession, raw: DataFrame) -> ChurnInputs:
    """The four parsed landing tables of all batches, each with its ``batch`` column."""
    def parsed(table: str) -> DataFrame:
        return landing_table(raw, table).drop("source_file", "line_no")
    return ChurnInputs(labels=parsed("train"), members=parsed("members"),
                       payments=parsed("transactions"), logs=parsed("user_logs"))


def master_for_landing_batches(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Ingest the landing files, build each batch's master table from that batch's own
    files (keys matched and anchor dates taken within the batch), write it partitioned
    by batch (replacing earlier output of the batches written) and read it back.  Output
    of earlier runs that ``raw`` has no lines for is left alone and not read."""
    ingest_landing(spark, raw, out_dir)
    lines = with_batch(raw.where("line_no > 1"))
    names = {table: name for name, table in LANDING_FILES.items()}

    def of_this_run(df: DataFrame, table: str) -> DataFrame:
        return df.join(lines.where(F.col("file_name") == names[table]).select("batch").distinct(), "batch", "left_semi")

    inputs = ChurnInputs(*[of_this_run(read_ingested_table(spark, out_dir, t), t) for t in TABLES])
    master = build_master(inputs, by=["batch"]).select("batch", *MASTER_COLUMNS)
    path = f"{out_dir.rstrip('/')}/master.parquet"
    write_zstd_parquet(master, path, partition_by=["batch"])
    # A batch name stays text even if it looks like a number.
    return of_this_run(spark.read.schema(master.schema).parquet(path), "train").select("batch", *MASTER_COLUMNS)


def master_for_landing_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing batch, the 22-column master table built from its raw CSV lines alone."""
    out = stable_dir(spark, "landing-master", folder_key(tables_dir))
    return master_for_landing_batches(spark, _raw(spark, tables_dir), out)


def parquet_zstd_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the listening logs as ZSTD Parquet into a folder (replacing what it held)
    and return the folder read back."""
    logs = read_table(spark, tables_dir, "user_logs")
    path = stable_dir(spark, "sink", folder_key(tables_dir), "user_logs.parquet")
    write_zstd_parquet(logs, path)
    return spark.read.parquet(path)


PARQUET_ZSTD_SINK_SQL = "SELECT * FROM user_logs"


def _folder_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def ingest_storage_saving_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage of each ingested table kind: bytes of its landing CSV text (lines plus
    line breaks) against bytes of its ZSTD Parquet output, and the share saved."""
    raw = _raw(spark, tables_dir)
    out = stable_dir(spark, "landing", folder_key(tables_dir))
    ingest_landing(spark, raw, out)
    mapping = F.create_map(*[x for k, v in LANDING_FILES.items() for x in (F.lit(k), F.lit(v))])
    csv = (with_batch(raw).select(mapping[F.col("file_name")].alias("table_name"),
                                  (F.octet_length("line") + 1).alias("bytes"))
           .where(F.col("table_name").isNotNull())
           .groupBy("table_name").agg(F.sum("bytes").cast("long").alias("csv_bytes")))
    sizes = spark.createDataFrame([(t, sum(_folder_bytes(spark, p) for p in find_folders(spark, out, f"{t}.parquet"))) for t in TABLES],
                                  "table_name STRING, parquet_bytes BIGINT")
    return (csv.join(sizes, "table_name")
            .withColumn("saving", 1 - F.col("parquet_bytes") / F.col("csv_bytes")))
