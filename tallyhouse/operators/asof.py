"""As-of join: match each row to the state in effect at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import OrderedGroups, last_before


def asof_join(
    rows: DataFrame,
    states: DataFrame,
    key: Sequence[str],
    *,
    at: str,
    since: str,
    name: str,
    tie_break: Sequence[Column | str] = (),
) -> DataFrame:
    """Add a struct column `name` with the latest state for the row's key where `since` <= `at`.

    The struct is null if no state matches. Timestamp ties resolve to the highest `tie_break`.
    Rows and states are sorted into one timeline and the state is forward-filled, so the cost is
    that of a sort, regardless of how many rows and states share a key.
    """
    state_cols = [column for column in states.columns if column not in key]
    changes = states.dropna(subset=[*key, since]).select(
        *key,
        F.col(since).alias("_time"),
        F.struct(since, *tie_break, F.struct(*state_cols).alias("fields")).alias(
            "_change"
        ),
    )
    probe_rows = rows.withColumns(
        {"_time": F.col(at), "_scatter": F.xxhash64(*rows.columns)}
    )
    timeline = OrderedGroups.of(
        probe_rows.unionByName(changes, allowMissingColumns=True),
        key,
        ["_time", F.asc_nulls_last("_change"), "_scatter"],
    )
    return (
        timeline.scan(_state=last_before(F.col("_change")))
        .rows.filter(F.col("_change").isNull())
        .select(*rows.columns, F.col("_state.fields").alias(name))
    )
