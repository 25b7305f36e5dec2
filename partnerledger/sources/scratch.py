"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

A materialized table survives executor loss, freezes nondeterministic values, and gives the
optimizer accurate size statistics, so that a small table can be broadcast in joins.
"""

import atexit
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from partnerledger.sources import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` or by ``setCheckpointDir``.

    Only a session whose tasks all run in its own process may name none. It gets a temporary folder.
    """
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = TemporaryDirectory(prefix="partnerledger-", ignore_cleanup_errors=True)
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/partnerledger-{purpose}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the enclosing ``scratch_scope`` ends, or else on application exit."""
    if not (scratch_dir := _scope.get()):
        scratch_dir = new_shared_path(spark, "scratch")
        fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{scratch_dir}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` once to a ``new_scratch_path`` and read it back, using ``spark`` if provided."""
    spark = spark or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. Required for long-running jobs."""
    scratch_dir = new_shared_path(spark, "scratch")
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)
