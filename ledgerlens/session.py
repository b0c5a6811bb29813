"""Spark session settings that suit the job, and shared-storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerlens import config

# Settings the job relies on or benefits from:
#  - UTC session time zone: landing times are UTC instants.
#  - AQE: joins whose sides turn out small at run time are broadcast, others
#    stay sort-merge; skewed partitions are split; shuffle partitions coalesce.
#  - LAST_WIN map keys: a repeated key never fails the task.
#  - small Arrow batches: one HTML document can be large, so the HTML job
#    hands Python a few hundred documents at a time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerlens", extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs and tests)."""
    b = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_code() -> None:
    """Send this package's code with Python steps by value, so executors
    need no installed copy of it."""
    import ledgerlens
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(ledgerlens)


def as_of_column(spark: SparkSession, as_of=None) -> Column:
    """The look-back anchor as a DATE literal.

    Explicit argument first, then the session conf ``spark.ledgerlens.asOf``, then
    the configured default.
    """
    if as_of is None:
        as_of = spark.conf.get(config.AS_OF_CONF, None) or config.DEFAULT_AS_OF
    return F.lit(str(as_of)).cast("date")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder on shared storage for this run's outputs or state.

    Uses the session conf ``spark.ledgerlens.outputDir`` if set, else the cluster's
    ``spark.checkpoint.dir``, else the SQL warehouse folder. Never a
    machine-local temporary folder.
    """
    base = (
        spark.conf.get("spark.ledgerlens.outputDir", None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{base.rstrip('/')}/ledgerlens/{purpose}/{uuid.uuid4().hex}"
