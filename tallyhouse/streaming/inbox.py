"""Helpers for streaming Parquet files from a directory and replaying a table as a stream.

A job is a function that takes an input stream and a warehouse and returns a stream writer. Its
checkpoint is stored inside the warehouse, so it resumes with the tables that it wrote.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.layers.silver import validate_lines
from tallyhouse.sources.feeds import DAILY_FEED, harmonise_schema
from tallyhouse.sources.tables import table_path
from tallyhouse.storage.scratch import scratch_folder, working_space
from tallyhouse.storage.warehouse import Warehouse, is_too_small_for_daily_partitions

StreamJob = Callable[[DataFrame, Warehouse], DataStreamWriter]

DUMP_SCHEMA = (
    "line_id bigint, invoiceno string, stockcode string, description string, quantity string, "
    "invoicedate string, unitprice string, customerid string, country string, dump_date date, "
    "landed_at timestamp"
)
_FILES_PER_BATCH_OF_COPY = 8


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream, including late-arriving files."""
    # By default Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def check_dump_lines(dumps: DataFrame) -> DataFrame:
    """Cast and validate `DUMP_SCHEMA` rows using the same rules as the batch pipeline."""
    return validate_lines(harmonise_schema(dumps, DAILY_FEED))


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a checkpointed writer that calls `batch_fn` at least once per micro-batch."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with working_space(warehouse.spark):
            batch_fn(batch_df, batch_id)

    checkpoint_dir = f"{warehouse.location}/_streams/{name}"
    return stream.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", checkpoint_dir
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that arrived since the job last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_one_batch(writer: DataStreamWriter) -> None:
    """Process a single micro-batch, then stop. Input data must already be available."""
    query = writer.trigger(processingTime="1000 days").start()
    try:
        while not query.awaitTermination(0.1) and not query.lastProgress:
            pass
    finally:
        query.stop()


def _prepare_replay_source(
    spark: SparkSession, path: str, schema: str, num_batches: int
) -> tuple[str, int]:
    """Return the source path and file count, using a split copy if the table has too few files."""
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < 2 * num_batches:
        path = scratch_folder(spark)
        rows_per_file = math.ceil(df.count() / num_batches / _FILES_PER_BATCH_OF_COPY)
        df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    return path, len(df.inputFiles())


def replay(
    spark: SparkSession, path: str, schema: str, job: StreamJob, num_batches: int = 3
) -> Warehouse:
    """Stream a stored table through a job, and return the new warehouse that the job wrote.

    The job stops after its first micro-batch and restarts from its checkpoint, as after an upgrade.
    """
    df = spark.read.schema(schema).parquet(path)
    warehouse = Warehouse.scratch(spark, is_too_small_for_daily_partitions(df))
    source_dir, file_count = _prepare_replay_source(spark, path, schema, num_batches)
    stream = read_file_stream(
        spark, source_dir, schema, math.ceil(file_count / num_batches)
    )
    if file_count:
        run_one_batch(job(stream, warehouse))
    run_available_now(job(stream, warehouse))
    return warehouse


def replay_dumps(spark: SparkSession, data_dir: str, job: StreamJob) -> Warehouse:
    """Run `replay` on the daily feed in `data_dir`."""
    return replay(spark, table_path(data_dir, DAILY_FEED), DUMP_SCHEMA, job)
