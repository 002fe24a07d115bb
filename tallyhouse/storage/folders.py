"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop client, so they work on any storage that Spark can read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _locate(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, with its file system and absolute path."""
    file_system, path = _locate(spark, folder)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder exists."""
    file_system, path = _locate(spark, folder)
    return file_system.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the folder's direct children, or an empty list if it does not exist."""
    file_system, path = _locate(spark, folder)
    if not file_system.exists(path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    # Join the paths into one string to avoid a JVM round trip per path.
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return [child.rpartition("/")[2] for child in listing.splitlines()]


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the URI of each input file in a `value` column, including zero-byte files."""
    spark = df.sparkSession
    uris = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(spark._jsparkSession.createDataset(uris, encoder).toDF(), spark)


def create(spark: SparkSession, folder: str) -> None:
    """Create the folder if it does not exist."""
    file_system, path = _locate(spark, folder)
    file_system.mkdirs(path)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent}/tallyhouse-{uuid.uuid4().hex}"
    file_system, path = _locate(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a folder from `create_temp_folder` and delete it when the context exits."""
    folder = create_temp_folder(spark, parent)
    try:
        yield folder
    finally:
        file_system, path = _locate(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
