"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from functools import cached_property
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession

from curbline.session import get_observed_metrics

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every node can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all nodes share"
            )
        shared_dir = tempfile.mkdtemp(prefix="curbline-")
    if active_dir is None or urlsplit(shared_dir).path not in active_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so later steps reuse it without recomputing."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and return it with aggregate metrics observed in the same job."""
    observed_df = df.observe(
        "totals", *[metric.alias(name) for name, metric in metrics.items()]
    )
    return materialize(observed_df), dict(
        zip(metrics, get_observed_metrics(observed_df, "totals"))
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet for compression, pruning and size statistics.

    Upstream shuffle files are cleaned up immediately. The output is retained until it is expired.
    """
    spark = df.sparkSession
    path = Workspace(spark, "stored").path("rows")
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_setting)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Per-run paths and table names under a unique subdirectory of the shared directory."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._name = f"{label}_{uuid.uuid4().hex}"
        self._root = f"{shared_folder(spark)}/{self._name}"

    def path(self, name: str) -> str:
        """Return the path of this run's file or directory ``name``."""
        return f"{self._root}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified name of this run's catalog table ``name``."""
        return f"{self._database}.{name}"

    @cached_property
    def _database(self) -> str:
        location = self.path("tables").replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(f"CREATE DATABASE {self._name} LOCATION '{location}'")
        return self._name
