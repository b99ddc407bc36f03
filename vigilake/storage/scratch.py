"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from vigilake.errors import VigilakeError
from vigilake.storage import files

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch folders created in the block. They must not be read afterwards."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(exit_stack))
        yield


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` for the current scope or the application."""
    return _create_temp_folder(spark, label).path


def _create_temp_folder(spark: SparkSession, label: str) -> files.TemporaryFolder:
    sc = spark.sparkContext
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_root:
        if not sc.master.startswith("local"):
            raise VigilakeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_root = tempfile.gettempdir()
    folder = files.TemporaryFolder(spark, scratch_root, f"vigilake-{label}")
    if exit_stack := _SCRATCH_SCOPE.get():
        exit_stack.callback(folder.remove)
    return folder


def resolve_output_root(spark: SparkSession, root: str | None) -> str:
    """Return ``root`` if given, otherwise a new scratch folder for temporary output tables."""
    return root or create_scratch_folder(spark, "tables")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back so it is computed only once.

    This truncates lineage and survives executor loss. Unlike a checkpoint, it also gives the
    optimizer accurate size statistics.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, "stage"))


class IterationCheckpointer:
    """Materializes each iteration's DataFrame and deletes the previous checkpoint."""

    def __init__(self) -> None:
        self._folder: files.TemporaryFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, _create_temp_folder(
            df.sparkSession, "pass"
        )
        materialized_df = _write_and_reload(df, self._folder.path)
        if previous_folder:
            previous_folder.remove()
        return materialized_df


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(files.verbatim(folder))
