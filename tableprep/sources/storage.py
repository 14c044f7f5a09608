"""Where jobs put what they write.

Jobs never write next to their input and never reuse a folder: each output
goes to a new folder under a shared root.  The root is the cluster's
``spark.checkpoint.dir`` (a shared file system on a real cluster).  Only a
local-mode session without one -- a laptop or a test run -- gets a fresh
local folder, registered as its checkpoint folder; on a cluster a missing
setting is an error, since executors cannot share a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    return str(master).startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts."""
    root = None
    try:
        root = spark.conf.get(_CHECKPOINT_KEY, None)
    except Exception:
        root = None
    if not root:
        root = _context_checkpoint_dir(spark)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on a file system shared by the driver and executors"
            )
        root = tempfile.mkdtemp(prefix="tableprep-")
        try:
            spark.conf.set(_CHECKPOINT_KEY, root)
        except Exception:
            pass
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, for one job's output."""
    return f"{work_root(spark)}/tableprep/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise a DataFrame as a Parquet table in the shared folder and read it back.

    Used between iterations of iterative jobs so that plans stay short and a
    lost executor costs one iteration, not the whole history.  One job writes
    the table; the read-back carries file statistics that adaptive execution
    uses to size the next round's joins.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table in a folder, or None if there is no such folder; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that match a path pattern and whose write finished, by name.

    Spark leaves a marker file in a folder once all of a write's files are in place.
    """
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern.rstrip('/')}/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers)
    return sorted(status.getPath().getParent().toString() for status in found or [])


class RoundTables:
    """The tables that successive rounds of an iterative job leave in the shared folder.

    A round reads only the table before it, so once a new table is written
    the one before the last is removed.  Only folders that this object itself
    wrote are ever removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._name, self._made = spark, name, []

    def cut(self, df: DataFrame) -> DataFrame:
        """Write the round's result and read it back, without its history."""
        path = new_folder(self._spark, self._name)
        df.write.parquet(path)
        self._made.append(path)
        while len(self._made) > 1:
            old = self._spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(0))
            old.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(old, True)
        return self._spark.read.parquet(path)
