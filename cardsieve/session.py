"""Spark session setup and helpers for running actions concurrently."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8
LOCAL_MEMORY = "6g"

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share many 30-column stages; a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Jobs build many plans, so reduce the overhead of capturing Python call sites and rendering plans for the UI.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
}


def start_session(master: str | None = None) -> SparkSession:
    """Get or create a Spark session for the CLI. The jobs themselves accept any session."""
    builder = SparkSession.builder.appName("cardsieve").config(map=SPARK_CONF)
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        # Without spark-submit, this process launches the JVM, whose default heap is too small for a random forest.
        builder = builder.config("spark.driver.memory", LOCAL_MEMORY)
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.sparkContext.master.startswith("local") and not spark.conf.get(
        "spark.sql.shuffle.partitions", None
    ):
        spark.conf.set("spark.sql.shuffle.partitions", get_task_slots(spark))
    return spark


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_width(spark: SparkSession) -> int:
    """Return the number of partitions to use for expensive stages."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(
        get_task_slots(spark),
        int(shuffle_partitions) if shuffle_partitions.isdigit() else 1,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so that short stages do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
