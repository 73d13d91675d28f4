"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.files import Location, ManagedDirectory

_SCOPED_TEMP_DIRS: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "short_lived", default=None
)


def scratch_root(spark: SparkSession) -> Location:
    """Return the shared scratch directory. Only local mode may fall back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def resolve_output_dir(spark: SparkSession, target: str | None) -> str:
    """Return a job's output directory: ``target`` if given, otherwise a new scratch directory."""
    return (
        str(target)
        if target
        else ManagedDirectory(scratch_root(spark), "reelmart-output").path
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once by writing it to scratch storage and reading it back.

    The copy survives executor loss. Unlike a Spark checkpoint, it is columnar and has a known size,
    so downstream queries can prune columns and choose join strategies from accurate statistics. It
    is deleted when the application exits.
    """
    return IterationCheckpointer().materialize(df)


@contextmanager
def short_lived_copies() -> Iterator[None]:
    """On exit, delete the data this thread materialized in the block, e.g. for a micro-batch."""
    temp_dirs = []
    token = _SCOPED_TEMP_DIRS.set(temp_dirs)
    try:
        yield
    finally:
        _SCOPED_TEMP_DIRS.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


class IterationCheckpointer:
    """Checkpoints a loop in which each iteration depends only on the previous one."""

    def __init__(self):
        self._previous: ManagedDirectory | None = None

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize this iteration as in :func:`materialize` and delete the previous one."""
        spark = df.sparkSession
        iteration_dir = ManagedDirectory(scratch_root(spark), "reelmart-step")
        df.write.parquet(iteration_dir.path)
        if (scoped_dirs := _SCOPED_TEMP_DIRS.get()) is None:
            iteration_dir.remove_at_exit()
        else:
            scoped_dirs.append(iteration_dir)
        if self._previous:
            self._previous.remove()
        self._previous = iteration_dir
        return spark.read.schema(df.schema).parquet(iteration_dir.path)
