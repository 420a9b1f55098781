"""Materialize intermediate results in the cluster's shared checkpoint folder."""

import tempfile
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import prepare
from ledgerloom.sources.folders import HadoopFolder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    active_folder = sc.getCheckpointDir() or ""
    folder = spark.conf.get("spark.checkpoint.dir", None) or active_folder
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="ledgerloom-")
    # Spark reads this setting only at startup, so apply later changes explicitly.
    if not active_folder or urlsplit(folder).path.rstrip("/") not in active_folder:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty subfolder of the checkpoint folder that lasts for the lifetime of the application."""
    return HadoopFolder(spark, get_checkpoint_folder(prepare(spark))).temporary_child()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, so it is computed once and survives executor loss."""
    get_checkpoint_folder(prepare(rows.sparkSession))
    return rows.checkpoint()


def write_through(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in a scratch folder and read it back, for use in iterative self-joins.

    A checkpoint retains the optimizer's size estimate, which each self-join multiplies until query
    planning spends minutes computing it. Reading from Parquet resets the estimate to the actual size.
    """
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
