"""Ingest delivered files into the bronze layer as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.layers.bronze import FILE_LOG, land
from tallyhouse.sources.deliveries import FILE_SCHEMA
from tallyhouse.sources.parsed_files import parse_files
from tallyhouse.sources.tables import table_path
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.inbox import for_each_batch, replay


def keep_bronze(files: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a stream writer that appends each incoming CSV file to bronze exactly once.

    Each micro-batch is a load with its own partitions, so a replay overwrites its earlier output.
    """
    warehouse.create(FILE_LOG)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        land(warehouse, parse_files(batch), load_id=f"stream-{batch_id}")

    return for_each_batch(files, warehouse, "bronze", process_batch)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files into bronze, and return the log of rows ingested per file."""
    warehouse = replay(
        spark, table_path(data_dir, "feed_files"), FILE_SCHEMA, keep_bronze
    )
    return warehouse.read(FILE_LOG).drop("load_id", "sheet_no")
