"""Intermediate tables in the folder that driver and executors share.

A written table cuts a plan's lineage, so a lost executor costs one stage and
not the whole job.  The folder is the one named in ``spark.checkpoint.dir``.
Tables written here are removed when the process ends, if the session still
runs then.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

_written: list[str] = []
_own_folder: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; a new local folder only where none is configured."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not _own_folder:
            _own_folder.append(tempfile.mkdtemp(prefix="shopscope-"))
        folder = _own_folder[0]
    return folder.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """An unused path in the shared folder, removed when the process ends."""
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    if not _written:
        atexit.register(_remove_written)
    _written.append(path)
    return path


def write_shared(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it as read back."""
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _remove_written() -> None:
    context = SparkContext._active_spark_context
    if context is None or context._jsc is None:
        return
    for path in _written:
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)
