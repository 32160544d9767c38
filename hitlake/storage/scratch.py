"""Intermediate data that has to outlive an executor, kept under ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from hitlake.session import is_local_mode, using_settings
from hitlake.storage.folder import HadoopFolder, TemporaryFolder, escape_glob


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all nodes. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every node of the cluster can reach"
            )
        folder = tempfile.mkdtemp(prefix="hitlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique location for intermediate tables that back a job's result."""
    return HadoopFolder(
        spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    ).uri


def temporary_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Return a temporary folder for data that a job no longer needs once it has written its result."""
    return TemporaryFolder(spark, get_shared_folder(spark), prefix)


def materialized(rows: DataFrame, folder: HadoopFolder | None = None) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage, in a way that survives executor loss.

    The data is written as Parquet under ``folder``, which defaults to the shared folder. Unlike an RDD checkpoint,
    Parquet is compressed, supports column pruning and gives the optimizer accurate size statistics. Shuffle files are
    cleaned up immediately, as they cannot be needed again.
    """
    spark = rows.sparkSession
    location = (
        f"{folder.uri}/{uuid.uuid4().hex}" if folder else new_work_folder(spark, "rows")
    )
    with using_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(escape_glob(location))
