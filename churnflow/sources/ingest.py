"""Ingest landing CSV files into typed, ZSTD-compressed Parquet tables.

Every file becomes one table, ``<out>/<batch>/<table>.parquet``.  All files of one kind are
parsed in one Spark job; with several batches the parsed rows are staged by batch and each
batch's part is then written to its place.  So

* a file that is present replaces its table as a whole (a rerun never duplicates a line, and
  a file with nothing but a header leaves an empty table),
* an absent file writes nothing, and its earlier table stays untouched,
* rows become visible when a table's write commits, so readers never see a partly written one
  and a stopped attempt leaves nothing behind that a rerun does not replace.

Any parse or write error fails the run; only absent files are skipped (and reported).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnflow.session import work_dir
from churnflow.sources.landing import landing_table, with_batch
from churnflow.sources.tables import LANDING_FILES, LANDING_SCHEMAS
from churnflow.storage import find_folders, log

TABLES = ["train", "members", "transactions", "user_logs"]
WRITERS = 4


class IngestStopped(RuntimeError):
    """Raised when an ingest run is told to stop part-way (used to rehearse restarts)."""


def write_zstd_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as ZSTD Parquet with no index column.

    Unpartitioned output replaces the folder's earlier content; partitioned output
    replaces only the partitions written (dynamic partition overwrite).
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def ingest_report(raw: DataFrame) -> DataFrame:
    """One row per batch and expected table: ``status`` ('written' when the batch has the
    file, else 'skipped') and ``rows`` (its data lines; NULL when skipped)."""
    files = with_batch(raw).groupBy("batch", "file_name").agg(
        F.count_if(F.col("line_no") > 1).alias("rows"))
    mapping = F.create_map(*[x for k, v in LANDING_FILES.items() for x in (F.lit(k), F.lit(v))])
    present = files.select("batch", mapping[F.col("file_name")].alias("table_name"), "rows").where(
        F.col("table_name").isNotNull())
    batches = with_batch(raw).select("batch").distinct()
    expected = batches.select("batch", F.explode(F.array(*[F.lit(t) for t in TABLES])).alias("table_name"))
    return (expected.join(present, ["batch", "table_name"], "left")
            .select("batch", "table_name",
                    F.when(F.col("rows").isNotNull(), F.lit("written")).otherwise(F.lit("skipped")).alias("status"),
                    F.col("rows").cast("long").alias("rows")))


def _stored_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField("batch", T.StringType()), *LANDING_SCHEMAS[table].fields])


def ingest_landing(spark: SparkSession, raw: DataFrame, out_dir: str, stop_after: int | None = None) -> DataFrame:
    """Parse every landing file of ``raw`` and write its table.

    Returns the report of :func:`ingest_report`.  ``stop_after`` stops the run after that
    many table kinds, as an interrupted run would.
    """
    report = ingest_report(raw)
    present = [(r.table_name, r.batch) for r in report.where("status = 'written'").select("table_name", "batch").collect()]
    for i, table in enumerate(TABLES):
        if stop_after is not None and i >= stop_after:
            raise IngestStopped(f"stopped after {i} tables")
        batches = [b for t, b in present if t == table]
        schema = _stored_schema(table)
        parsed = landing_table(raw, table).select(*schema.names)
        if len(batches) > 1:
            staged = work_dir(spark, "landing-staged")
            write_zstd_parquet(parsed, staged, partition_by=["batch"])
            parsed = spark.read.schema(schema).parquet(staged)

        def write(batch: str) -> None:
            write_zstd_parquet(parsed.where(F.col("batch") == batch).select(*schema.names), f"{out_dir.rstrip('/')}/{batch}/{table}.parquet")

        with ThreadPoolExecutor(WRITERS) as pool:
            list(pool.map(write, batches))
        log.info("ingested %s of %d batches into %s", table, len(batches), out_dir)
    return report


def read_ingested_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """One ingested table, all batches, with its ``batch`` column; empty if no batch had its file."""
    schema = _stored_schema(table)
    folders = find_folders(spark, out_dir, f"{table}.parquet")
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
