"""SparkSession setup and concurrent job execution."""

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this type has min/max statistics for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Loads run the same plans for every batch; the default cache size would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Tables are partitioned by day, and the default would launch one listing task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Unattended runs do not need the Spark UI; use the event log to inspect them.
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Results do not depend on this config."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_CONFIG, **(overrides or {})}).getOrCreate()


def set_worker_pythonpath(spark: SparkSession) -> None:
    """Add this package's location on the driver to the workers' `PYTHONPATH`.

    This is sufficient in local mode. On a cluster, install the package or use `--py-files`.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently and return their results in submission order.

    Running small writes sequentially leaves most of a cluster idle. If a job fails, its exception
    is raised after the remaining jobs finish.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
