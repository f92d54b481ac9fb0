"""Result folders in the cluster's shared storage.

Jobs that publish results, write interchange text or cut lineage place their output under
the folder the session names in ``spark.checkpoint.dir`` (shared by all executors). Every
run takes a fresh sub-folder, so nothing is ever overwritten. Only a computation's own
:class:`Scratch` tables are removed, once nothing needs them any more.
"""

from __future__ import annotations

import functools
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RESULTS_SUBDIR = "ratelens-results"

# Session setting naming the shared folder when the session has no checkpoint folder and
# none can be set (for example on a Spark Connect session).
RESULTS_DIR_CONF = "ratelens.results.dir"


@functools.cache
def _local_dir(application_id: str) -> str:
    """One temporary folder per local application: driver and tasks share the machine."""
    return tempfile.mkdtemp(prefix=f"ratelens-{application_id}-")


def _unnamed_dir(spark: SparkSession) -> str:
    """Where results go when the session names no folder."""
    if re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master", "")):
        return _local_dir(spark.conf.get("spark.app.id", "application"))
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files = jvm.org.apache.hadoop.fs.FileSystem.get(conf)
    if files.getUri().getScheme() == "file":
        raise RuntimeError(
            "executors share no folder: set spark.checkpoint.dir (or ratelens.results.dir)"
        )
    return files.getHomeDirectory().toString() + "/ratelens"


def shared_dir(spark: SparkSession) -> str:
    """The folder for results, as the first of these that is set: ``spark.checkpoint.dir``,
    the context's checkpoint folder, ``ratelens.results.dir``.

    Without any, local sessions use a temporary folder and clusters the user's home on their
    default file system; a cluster whose default file system is local raises an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    return (path or spark.conf.get(RESULTS_DIR_CONF, None) or _unnamed_dir(spark)).rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/{RESULTS_SUBDIR}/{name}-{uuid.uuid4().hex}"


def save_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder (failing if it exists) and scan it back.

    Reading the written table back cuts the lineage, so later writes of the same result
    (text layouts, reports) do not recompute the whole job.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Save a result under a fresh folder; returns the saved table and its folder."""
    folder = new_output_dir(df.sparkSession, name)
    return save_parquet(df, f"{folder}/table"), folder


class Scratch:
    """Tables that one step of a longer computation writes for itself, removed together."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = new_output_dir(spark, name)
        self._count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and scan it back, so that what follows does not recompute it."""
        self._count += 1
        path = f"{self._folder}/{self._count}"
        df.write.option("compression", "zstd").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Remove this object's own tables; nothing that is still to be computed may read them."""
        if self._count:
            context = self._spark.sparkContext
            path = context._jvm.org.apache.hadoop.fs.Path(self._folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
            self._count = 0
