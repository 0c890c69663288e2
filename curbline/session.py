"""Spark session defaults and helpers for parallelism and shipping code to executors."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One geocoding run generates more classes than the default codegen cache holds, so every
    # micro-batch and work unit would otherwise repeat compilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``.

    The master, shuffle partition count and ``spark.checkpoint.dir`` come from the cluster config.
    """
    config = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("curbline").config(map=config).getOrCreate()


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    return max(int(configured), spark.sparkContext.defaultParallelism)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before work that costs far more than a shuffle.

    A Parquet row group can't be split, so most tasks in a small scan are empty. A scan with more
    partitions than cores is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() <= n_cores else df


def get_observed_metrics(executed_df: DataFrame, name: str) -> list:
    """Return the named ``DataFrame.observe`` metrics from executing this exact DataFrame.

    This avoids ``Observation``, which in Spark 4.1 leaves the session unserializable and causes
    fitted MLlib models to fail in that session.
    """
    metrics = executed_df._jdf.queryExecution().observedMetrics().apply(name)
    return [metrics.get(i) for i in range(metrics.size())]


def run_in_background(spark: SparkSession, func: Callable, *args) -> Future:
    """Run independent Spark work in a background thread, sharing cores with the caller's jobs."""
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(inheritable_thread_target(spark)(func), *args)
    pool.shutdown(wait=False)
    return future


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
