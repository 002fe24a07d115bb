"""Access to input tables, each stored as a Parquet file or directory under a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage import folders


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Check whether the named table exists in `data_dir`."""
    return folders.exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))
