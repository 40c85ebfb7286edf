"""Monthly retraining: new landing batches join the stored tables, and a new model goes into
production if it is at least as good as the one in use.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnflow import config
from churnflow.operators.model import BoostingSettings, fit_churn_model, labelled_rows, score
from churnflow.operators.ranking import exact_auc
from churnflow.plans.common import folder_key, log
from churnflow.plans.master import master_table, write_master
from churnflow.plans.training import saved_run
from churnflow.session import stable_dir, work_dir
from churnflow.sources.ingest import ingest_landing, read_ingested_table, write_zstd_parquet
from churnflow.sources.tables import LANDING_SCHEMAS, read_table, table_path

# Ingested table name -> stored table it adds to.
STORED_TABLES = {"train": "churn_labels", "members": "members", "transactions": "payments", "user_logs": "user_logs"}


def add_landing_batches(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Ingest the landing files into ``<out>/landing`` and write the stored tables with their rows
    to ``<out>/tables``; returns the ingest report.

    Both are replaced as a whole, so each landing row is in them once however often this runs.
    """
    report = ingest_landing(spark, read_table(spark, tables_dir, "raw_csv_lines"), f"{out_dir}/landing")
    for new, stored in STORED_TABLES.items():
        columns = LANDING_SCHEMAS[new].names
        rows = read_table(spark, tables_dir, stored).select(*columns).unionByName(
            read_ingested_table(spark, f"{out_dir}/landing", new).select(*columns))
        write_zstd_parquet(rows, table_path(f"{out_dir}/tables", stored))
    return report


def every_fifth(keys: DataFrame, path: str, step: int = 5) -> DataFrame:
    """The 5th, 10th, ... of the distinct ``keys`` in byte order.

    The keys are written in ordered ranges; a key's place is its place in its range plus the
    sizes of the ranges before it.
    """
    key = keys.columns[0]
    ranges = keys.repartitionByRange(key).sortWithinPartitions(key).withColumn("at", F.monotonically_increasing_id())
    ranges.write.mode("overwrite").parquet(path)
    # The number holds the range in its upper bits and the place in the lower 33.
    placed = (keys.sparkSession.read.schema(ranges.schema).parquet(path)
              .select(key, F.shiftright("at", 33).alias("range"), F.col("at").bitwiseAND(2**33 - 1).alias("place")))
    sizes = placed.groupBy("range").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = F.broadcast(sizes.select("range", before.alias("before")))
    return placed.join(offsets, "range").where((F.col("before") + F.col("place") + 1) % step == 0).select(key)


def production_model_path(spark: SparkSession, tables_dir: str) -> str:
    return stable_dir(spark, "production-model", folder_key(tables_dir))


def retrain(spark: SparkSession, tables_dir: str, settings: BoostingSettings = BoostingSettings()) -> DataFrame:
    """Compare the saved model with one that also learned from the landing batches, on every fifth
    of the new subscribers, and save the better one (the new one if equal) as production model.

    Each step reads what the one before it wrote, and a failure stops the run.  The saved model
    itself is left as it is.
    """
    out = work_dir(spark, "retraining")
    current = saved_run(spark, tables_dir, settings)
    add_landing_batches(spark, tables_dir, out)
    write_master(master_table(spark, f"{out}/tables"), f"{out}/master.parquet")
    used = labelled_rows(spark.read.parquet(f"{out}/master.parquet"))
    known = read_table(spark, tables_dir, "churn_labels").select(config.KEY)
    tests = every_fifth(used.select(config.KEY).distinct().join(known, config.KEY, "left_anti"), f"{out}/new_subscribers.parquet")
    test, train = [used.join(tests, config.KEY, how) for how in ("left_semi", "left_anti")]

    models = {"current": PipelineModel.load(current.model_path), "retrained": fit_churn_model(train, settings)}
    learned = current.report(spark).where("name = 'input_rows'").first()["value"]
    train_rows = {"current": int(learned), "retrained": train.count()}
    scored = [score(m, test, [config.LABEL]).withColumn("model", F.lit(name)) for name, m in models.items()]
    auc = {r.model: r.auc for r in exact_auc(scored[0].unionByName(scored[1]), "churn_probability", config.LABEL, ["model"]).collect()}
    old, new = auc.get("current"), auc.get("retrained")
    chosen = "retrained" if old is not None and new is not None and new >= old else "current"
    model = fit_churn_model(used, settings) if chosen == "retrained" else models["current"]
    model.write().overwrite().save(production_model_path(spark, tables_dir))
    log.info("production model of %s: %s (AUC %s, current %s)", tables_dir, chosen, new, old)
    test_rows = test.count()
    return spark.createDataFrame([(m, train_rows[m], test_rows, auc.get(m), m == chosen) for m in models],
                                 "model STRING, train_rows BIGINT, test_rows BIGINT, auc DOUBLE, chosen BOOLEAN")


def retrain_with_new_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain with the landing batches and put the better model into production."""
    return retrain(spark, tables_dir)
