"""Test helpers for inspecting Parquet writes and the shuffles in their physical plans."""

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Write:
    """The output path, columns and physical plan of a Parquet write."""

    path: str
    columns: list[str]
    plan: str


def count_shuffles(writes: list[Write], column: str, table: str = "") -> int:
    """Count the hash shuffles in writes that include `column`, optionally filtered by table."""
    plans = (w.plan for w in writes if column in w.columns and w.path.endswith(table))
    # Exclude repartitioning by source_row, which only increases parallelism for small inputs.
    return sum(
        len(re.findall(r"Exchange hashpartitioning\((?!source_row)", plan))
        for plan in plans
    )
