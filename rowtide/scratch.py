"""Working space in the cluster's shared folder, which ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rowtide.files import OwnedPaths

_temporary_paths: ContextVar[OwnedPaths | None] = ContextVar(
    "temporary_steps", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    Only a local-mode session may leave ``spark.checkpoint.dir`` unset, in which case a temporary
    folder is used.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_and_read(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and return a DataFrame that reads from it."""
    rows.write.partitionBy(*partition_by).parquet(folder)
    reloaded = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return reloaded.select(*rows.columns) if partition_by else reloaded


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and write the result to the shared folder for reuse.

    Unlike caching, this survives executor loss, truncates the lineage and gives the optimizer
    accurate size statistics.
    """
    folder = new_folder(rows.sparkSession, "step")
    materialized = write_and_read(rows, folder)
    if temp_paths := _temporary_paths.get():
        temp_paths.add(folder)
    return materialized


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so it doesn't accumulate in long runs."""
    temp_paths = OwnedPaths(spark)
    token = _temporary_paths.set(temp_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        temp_paths.remove_all()
