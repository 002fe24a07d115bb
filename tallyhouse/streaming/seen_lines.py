"""Persist line keys to deduplicate across micro-batches, however late the duplicates arrive."""

from pyspark.sql import DataFrame

from tallyhouse.layers.silver import LINE_KEY
from tallyhouse.storage.warehouse import Table, Warehouse


def seen_lines_table(job_name: str) -> Table:
    """Return the definition of the table that stores the line keys a job has seen."""
    schema = (
        "invoice_no string, stock_code string, customer_id bigint, invoice_date timestamp, "
        "quantity int"
    )
    return Table("silver", f"{job_name}_seen_lines", schema, daily_by="invoice_date")


def distinct_line_keys(batch_df: DataFrame) -> DataFrame:
    """Return the distinct line keys in a micro-batch."""
    return batch_df.select(*LINE_KEY).distinct()


def record_seen_keys(warehouse: Warehouse, table: Table, keys: DataFrame) -> list[str]:
    """Append unseen keys to `table`, and return the partition days of all input keys.

    `keys` must be the materialised output of `distinct_line_keys`.
    """
    days = table.days_of(keys)
    warehouse.append_new(table, keys, LINE_KEY, among=warehouse.read_days(table, days))
    return days
