"""A distributed matrix, too large for one machine, stored as a table of row pages.

A row is addressed by its `page` and its slot within that page. Each page's `weights` are a single
binary value, so Spark shuffles a few large values instead of one record per row.
"""

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Batches, map_batches

# Weights are stored and shuffled in single precision; all arithmetic uses double precision.
WEIGHT = np.dtype("<f4")
SLOT = np.dtype("<i4")
PAGE_SCHEMA = "page long, weights binary, totals array<double>"
PAGE_UPDATE_SCHEMA = "page long, slots binary, weights binary"


def unpack_weights(weights: bytes, width: int) -> np.ndarray:
    """Deserialise binary weights into a matrix with `width` columns."""
    return np.frombuffer(weights, WEIGHT).reshape(-1, width)


def make_page_record(page: int, weights: np.ndarray) -> dict:
    """Build a `PAGE_SCHEMA` record, with column `totals` computed from the stored weights."""
    stored = weights.astype(WEIGHT)
    return {
        "page": page,
        "weights": stored.tobytes(),
        "totals": stored.sum(0, float).tolist(),
    }


def make_page_update(page: int, slots: np.ndarray, weights: np.ndarray) -> dict:
    """Build a `PAGE_UPDATE_SCHEMA` record of weights to add to distinct slots of a page."""
    slots = slots.astype(SLOT)
    weights = weights.astype(WEIGHT)
    return {"page": page, "slots": slots.tobytes(), "weights": weights.tobytes()}


def map_pages(
    df: DataFrame, func: Callable[[int, Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each page's records through `func`, with non-null `weights` first."""

    def process_partition(batches: Batches) -> Batches:
        records = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for page, page_records in groupby(records, lambda record: record["page"]):
            yield from (
                pa.RecordBatch.from_pylist([result])
                for result in func(page, page_records)
            )

    partitioned_df = df.repartition("page").sortWithinPartitions(
        "page", F.isnull("weights")
    )
    return map_batches(partitioned_df, process_partition, schema)


def lookup_weights(
    pages_df: DataFrame, requests_df: DataFrame, width: int
) -> DataFrame:
    """Return the `weights` of the requested `slots` for each `block` and `page`."""

    def lookup_slots(page: int, records: Iterator[dict]) -> Iterator[dict]:
        weights = unpack_weights(next(records)["weights"], width)
        for request in records:
            slot_weights = weights[np.frombuffer(request["slots"], SLOT)]
            yield {
                "block": request["block"],
                "page": page,
                "weights": slot_weights.tobytes(),
            }

    slots_df = requests_df.select("block", "page", "slots")
    combined_df = pages_df.select("page", "weights").unionByName(
        slots_df, allowMissingColumns=True
    )
    return map_pages(combined_df, lookup_slots, "block long, page long, weights binary")


def sum_page_updates(updates_df: DataFrame, width: int, constant: float) -> DataFrame:
    """Build pages by summing their updates and adding `constant` to every weight."""

    def aggregate_page(page: int, records: Iterator[dict]) -> Iterator[dict]:
        sums = np.zeros((0, width))
        for update in records:
            slots = np.frombuffer(update["slots"], SLOT)
            if (n_missing := slots.max() + 1 - len(sums)) > 0:
                sums = np.pad(sums, [(0, n_missing), (0, 0)])
            sums[slots] += unpack_weights(update["weights"], width)
        yield make_page_record(page, sums + constant)

    return map_pages(updates_df, aggregate_page, PAGE_SCHEMA)
