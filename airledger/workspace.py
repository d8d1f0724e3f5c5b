"""Working folders on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from airledger.session import is_local
from airledger.sources import filesystem


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airledger-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_job_folder(spark: SparkSession, parent: str | None, name: str) -> str:
    """Return a job's table folder: ``<parent>/<name>``, or a new work folder without a parent."""
    return f"{parent}/{name}" if parent else new_work_folder(spark, name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder. This is the cheapest way to reuse an aggregate."""
    folder = get_shared_folder(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet, in the shared folder by default, and read it back.

    Unlike a checkpoint, the output is columnar and Spark plans later joins using its actual size.
    """
    spark = df.sparkSession
    path = path or new_work_folder(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class ScratchSpace(ExitStack):
    """Context manager that stores intermediate tables in a dedicated folder deleted on exit."""

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._folder = self.enter_context(
            filesystem.scratch_folder(spark, get_shared_folder(spark))
        )

    def new_path(self) -> str:
        """Return a unique path in the scratch folder."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in the scratch folder."""
        return materialize(df, self.new_path())
