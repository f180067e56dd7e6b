"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is stored there outlives any executor.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lapsewatch.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = files.make_temp_folder(spark, tempfile.gettempdir())
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that multiple actions can reuse the result."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    aliased_metrics = [
        metric.alias(f"figure_{index}") for index, metric in enumerate(metrics)
    ]
    return materialize(df.observe(observation, *aliased_metrics)), list(
        observation.get.values()
    )


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, optionally in another session.

    Unlike :func:`materialize`, this allows column pruning and gives the optimiser accurate size
    statistics, so estimation errors don't compound across loop iterations. The staged files are
    deleted when the application exits.
    """
    spark = spark or df.sparkSession
    staging_dir = files.make_temp_folder(spark, get_checkpoint_dir(spark))
    df.write.parquet(staging_dir, mode="append")
    return spark.read.schema(df.schema).parquet(staging_dir)


def stage_with_metrics(
    df: DataFrame, *metrics: Column, spark: SparkSession | None = None
) -> tuple[DataFrame, list]:
    """Like :func:`stage`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    aliased_metrics = [
        metric.alias(f"figure_{index}") for index, metric in enumerate(metrics)
    ]
    return stage(df.observe(observation, *aliased_metrics), spark), list(
        observation.get.values()
    )


def stage_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`stage`, but also return the row count."""
    staged_df, (count,) = stage_with_metrics(df, F.count("*"))
    return staged_df, count
