"""Intermediate results in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage import folders

# Slower than the default codec, but produces smaller files.
COMPACT_CODEC = "zstd"

_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", context.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(
        folders.create_temp_folder(spark, f"file:{tempfile.gettempdir()}")
    )
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return folders.create_temp_folder(spark, shared_folder(spark))


def _write_and_read(
    spark: SparkSession, df: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    df.write.mode("append").parquet(folder, compression=compression)
    return spark.read.schema(df.schema).parquet(folder)


def _result_folder(spark: SparkSession) -> str:
    working_folder = _working_folder.get()
    return (
        f"{working_folder}/{uuid.uuid4().hex}"
        if working_folder
        else scratch_folder(spark)
    )


def materialise(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimiser the
    actual size of the result, so that it is broadcast only when small. The table is deleted when
    the enclosing `working_space` exits or, if there is none, when the application does.
    """
    return _write_and_read(
        df.sparkSession, df, _result_folder(df.sparkSession), compression
    )


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialised within this context when it exits."""
    with folders.temporary(spark, shared_folder(spark)) as folder:
        token = _working_folder.set(folder)
        try:
            yield
        finally:
            _working_folder.reset(token)


@contextmanager
def staged(spark: SparkSession, df: DataFrame) -> Iterator[DataFrame]:
    """Materialise `df` in a `working_space`, so that batches do not fill up the shared folder.

    The result is read back in `spark`, since a streaming micro-batch belongs to another session.
    """
    with working_space(spark):
        yield _write_and_read(spark, df, _result_folder(spark), COMPACT_CODEC)


def materialise_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `compute` and delete any intermediate results it materialised."""
    folder = _result_folder(spark)
    with working_space(spark):
        return _write_and_read(spark, compute(), folder)


def iterate(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame, int], bool],
) -> DataFrame:
    """Apply `step` repeatedly to a materialised DataFrame until `until(df, iterations)` is true.

    Each result is materialised, then deleted once the next one has been written.
    """
    spark, iterations = df.sparkSession, 0
    with ExitStack() as previous_stack:
        while not until(df, iterations):
            with ExitStack() as current_stack, working_space(spark):
                folder = current_stack.enter_context(
                    folders.temporary(spark, shared_folder(spark))
                )
                df = _write_and_read(spark, step(df), folder)
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
            iterations += 1
        return materialise(df) if iterations else df
