"""churnflow: subscription churn analytics on Apache Spark.

The library turns raw subscription data (labels, member profiles, payments and daily
listening logs) into one feature row per labelled subscriber, trains and evaluates a
boosted-tree churn model with ``pyspark.ml`` and scores subscribers with it.  Every
stage is a DataFrame plan, so it runs distributed on a cluster the same way it runs in
local mode.

Packages:

* ``churnflow.sources``   -- table readers, the landing-CSV parser, Parquet sinks, ingest.
* ``churnflow.functions`` -- Column expressions (dates, ratios, clipping, age bands, ...).
* ``churnflow.operators`` -- DataFrame -> DataFrame building blocks (rollups, joins,
  exact rank statistics, ROC AUC, stratified folds, the feature estimator, ...).
* ``churnflow.plans``     -- jobs that read tables from a folder and return results.
* ``churnflow.streaming`` -- Structured Streaming versions of the ingest, rollups,
  master-table upsert and scoring.
"""

__version__ = "0.1.0"
