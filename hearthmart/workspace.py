"""Shared storage for job checkpoints and, by default, job outputs."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from hearthmart.sources.folders import create_temp_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session falls back to a temporary folder. On a cluster such a folder would be
    visible to one machine, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="hearthmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for this run under the shared folder."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    _log.info("Writing to %s", folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a reliable checkpoint that survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Materialize ``df`` to a temporary Parquet table that lasts until the application ends.

    Unlike :func:`materialize`, this enables column pruning and partition pruning on
    ``partition_by`` in later scans.
    """
    spark = df.sparkSession
    folder = f"{create_temp_folder(spark, get_shared_folder(spark), purpose)}/table"
    df.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
