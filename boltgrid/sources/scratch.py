"""Stage intermediate tables in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from boltgrid.sources.files import SharedPath, TemporaryFolder

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory that is deleted when the enclosing :func:`scratch_scope`, or the application, exits."""
    temp_dir = TemporaryFolder(SharedPath(spark, _get_scratch_root(spark)), label)
    if (temp_dirs := _scope.get()) is not None:
        temp_dirs.append(temp_dir)
    return str(temp_dir.path)


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in scratch space and read it back.

    This truncates lineage, avoids recomputation across consumers, and gives the planner accurate size statistics.
    """
    return _write_and_read(df, create_scratch_folder(df.sparkSession, "stage"))


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and clean up any intermediate data it staged."""
    staging_dir = create_scratch_folder(spark, "stage")
    with scratch_scope():
        return _write_and_read(compute(), staging_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in this context, so long-running jobs do not leak them."""
    temp_dirs: list[TemporaryFolder] = []
    token = _scope.set(temp_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def _write_and_read(df: DataFrame, staging_dir: str) -> DataFrame:
    df.write.parquet(f"{staging_dir}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{staging_dir}/rows")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="boltgrid-"))
    return sc.getCheckpointDir()
