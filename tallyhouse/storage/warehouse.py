"""Parquet tables under one location, with idempotent writes."""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.dates import SECONDS_PER_DAY, month_start, utc_date
from tallyhouse.operators.frames import keep_last_with_aggregates
from tallyhouse.operators.joins import (
    is_safe_to_broadcast,
    estimated_bytes,
    fits_broadcast_threshold,
    join_null_safe,
)
from tallyhouse.operators.periods import SHUFFLE_KEY, ROWS_PER_TASK, repartition_by_time
from tallyhouse.storage import folders
from tallyhouse.storage.scratch import (
    COMPACT_CODEC,
    materialise,
    scratch_folder,
    working_space,
)

PERIOD_START = "period_start"
_STATE_PARTITION, _CURRENT = "state", "current"
_CHANGE_FLAGS = ("_changes", "_replaces")
# Spread over a few years of sales, this size yields about one megabyte per daily file.
_DAILY_PARTITIONING_MIN_BYTES = 1 << 30
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 48


@dataclass(frozen=True)
class Table:
    """A table's location, schema and partitioning.

    It is partitioned by the column `partition_by`, or by the UTC day or month of the date or
    timestamp column `daily_by` or `monthly_by`. Any other table is stored in a single partition,
    which Spark can swap on overwrite. A partitioned or incrementally loaded table must declare its
    `schema`, because it may have no files to infer it from.
    """

    layer: str
    name: str
    schema: str | None = None
    partition_by: str | None = None
    daily_by: str | None = None
    monthly_by: str | None = None

    @property
    def dated_by(self) -> str | None:
        """The source date or timestamp column, if the table is partitioned by time."""
        return self.daily_by or self.monthly_by

    @property
    def is_split(self) -> bool:
        """Whether the table is partitioned."""
        return bool(self.partition_by or self.dated_by)

    @property
    def partition_column(self) -> str:
        """The name of the physical partition column."""
        return PERIOD_START if self.dated_by else self.partition_by or _STATE_PARTITION

    @property
    def stored_schema(self) -> str | None:
        """The declared schema, plus the period column if the table is partitioned by time."""
        return f"{self.schema}, {PERIOD_START} date" if self.dated_by else self.schema

    @property
    def has_time_of_day(self) -> bool:
        """Whether the `dated_by` column is a timestamp rather than a date."""
        return f"{self.dated_by} date" not in self.schema.split(", ")

    @property
    def day(self) -> Column:
        """A row's UTC date."""
        return utc_date(self.dated_by) if self.has_time_of_day else F.col(self.dated_by)

    def days_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct dates of the rows as strings."""
        return collect_distinct_strings(rows, self.day)

    def is_on(self, days: Collection[str]) -> Column:
        """Return a predicate matching rows whose date is in `days`."""
        return self.day.isin(*(str(day) for day in days if day))


def collect_distinct_strings(rows: DataFrame, column: Column) -> list[str]:
    """Collect the distinct values of a low-cardinality column, such as a feed or date, as strings.

    Sentinel dates, such as those in the year 1, would not survive conversion to Python dates.
    """
    values = (
        rows.select(column.alias("name"))
        .distinct()
        .select(F.col("name").cast("string"))
    )
    return [value for (value,) in values.collect()]


def is_in_strings(column: Column, values: Collection) -> Column:
    """Return a predicate matching the column against `values` from `collect_distinct_strings`."""
    return column.cast("string").isin(*map(str, values))


def is_too_small_for_daily_partitions(lines: DataFrame) -> bool:
    """Return whether partitioning these lines by day would produce too many small files."""
    return estimated_bytes(lines) < _DAILY_PARTITIONING_MIN_BYTES


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema written as `name type, name type`."""
    return [field.split()[0] for field in schema.split(", ")]


def _resolve_upsert(
    rows: DataFrame,
    columns: list[str],
    key: Sequence[str],
    order: Sequence[Column],
    measures: dict,
) -> DataFrame:
    """Keep the latest row per key among the new and existing rows from `repartition_by_time`.

    Flags mark whether the key is in the incoming data (`_arrived`), is an insert or update
    (`_changes`), and updates an existing row (`_replaces`).
    """
    latest_first = Window.partitionBy(*key, *SHUFFLE_KEY).orderBy(
        *map(F.desc_nulls_last, order)
    )
    per_key = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = F.struct(F.lit(True), *(name for name in columns if name not in key))
    ranked = rows.withColumns(
        {
            "_place": F.row_number().over(latest_first),
            "_arrived": F.max("is_new").over(per_key),
            "_stored": F.first(F.when(~F.col("is_new"), values), ignorenulls=True).over(
                per_key
            ),
            **{name: measure(per_key) for name, measure in measures.items()},
        }
    )
    is_changed = ~values.eqNullSafe(F.col("_stored"))
    is_update = is_changed & F.isnotnull("_stored")
    flags = ("_arrived", is_changed.alias("_changes"), is_update.alias("_replaces"))
    return ranked.filter("_place = 1").select(*columns, *flags)


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Let a task write to several partitions at once, unless the session already configures this.

    By default a task first sorts all its rows by partition. Spark has no per-write option for this.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)


@dataclass(frozen=True)
class Warehouse:
    """The tables under `location/<layer>/<name>`. Supports one writer at a time.

    The files are the only state, so any session can resume where another stopped. In Spark's
    catalog, a layer is the database `<namespace_prefix><layer>`. A warehouse that is small or never
    updated may set `whole_months` to partition by month instead of by day, for fewer, larger files.
    It holds the same rows after every step, but restating a day then rewrites its whole month.
    """

    spark: SparkSession
    location: str
    namespace_prefix: str = ""
    whole_months: bool = False

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, namespace_prefix: str = ""
    ) -> "Warehouse":
        """Return the warehouse at a path or URI, which need not exist yet."""
        return cls(spark, folders.qualify_path(spark, location), namespace_prefix)

    @classmethod
    def scratch(cls, spark: SparkSession, whole_months: bool = True) -> "Warehouse":
        """Create an empty temporary warehouse that is deleted when the application exits."""
        location = folders.qualify_path(spark, scratch_folder(spark))
        return cls(spark, location, f"scratch_{uuid.uuid4().hex[:12]}_", whole_months)

    def path(self, table: Table) -> str:
        """Return the path to read the table from."""
        return self._root(table) if table.is_split else self._folder(table, _CURRENT)

    def partition_of(self, table: Table) -> Column:
        """Return the expression that computes a row's partition value."""
        if not table.dated_by:
            return F.col(table.partition_by) if table.partition_by else F.lit(_CURRENT)
        return month_start(table.day) if self._is_monthly(table) else table.day

    def elapsed_in_period(self, table: Table) -> Column:
        """Return the fraction of the day or month that has elapsed at a row's timestamp."""
        seconds = F.unix_seconds(table.dated_by) if table.has_time_of_day else F.lit(0)
        frac = F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_DAY
        return (
            (F.dayofmonth(table.day) - 1 + frac) / 31
            if self._is_monthly(table)
            else frac
        )

    def deal(
        self,
        table: Table,
        rows: DataFrame,
        key: Sequence[str],
        pre_aggregate: Callable[[DataFrame], DataFrame],
        rows_per_task: int = ROWS_PER_TASK,
    ) -> DataFrame:
        """Apply `repartition_by_time` to materialised rows so per-key results need no reshuffle."""

        def with_period(df: DataFrame) -> DataFrame:
            return df.withColumn("_period", self.partition_of(table))

        elapsed = self.elapsed_in_period(table) if table.dated_by in key else F.lit(0)
        return repartition_by_time(
            rows, with_period, key, pre_aggregate, elapsed, rows_per_task
        )

    def exists(self, table: Table) -> bool:
        """Return whether the table has been created or written to."""
        return folders.exists(self.spark, self.path(table))

    def create(self, *tables: Table) -> None:
        """Create each table, empty, if it does not exist."""
        for table in tables:
            folders.create(self.spark, self.path(table))

    def create_namespaces(self, *layers: str) -> None:
        """Create each layer's database if it does not exist."""
        for layer in layers:
            folder = f"{self.location}/{layer}".replace("\\", "\\\\").replace(
                "'", "\\'"
            )
            database = self.namespace_prefix + layer
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'"
            )

    def publish(self, *tables: Table) -> None:
        """Register tables in Spark's catalog as `<layer>.<name>`, raising on a name conflict."""
        self.create_namespaces(*{table.layer for table in tables})
        for table in tables:
            name = f"`{self.namespace_prefix}{table.layer}`.`{table.name}`"
            if self._published_location(name) not in (None, self.path(table)):
                raise ValueError(
                    f"{name} is not this warehouse's table; use a namespace prefix"
                )
            columns = f"({table.stored_schema})" if table.schema else ""
            partitioning = (
                f"PARTITIONED BY ({table.partition_column})" if table.is_split else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} {columns} "
                f"USING parquet {partitioning} LOCATION {{folder}}",
                folder=self.path(table),
            )
            if table.is_split:
                self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
            self.spark.catalog.refreshTable(name)

    def read(
        self, table: Table, partitions: Collection | Column | None = None
    ) -> DataFrame:
        """Read the table, optionally selecting `partitions` by predicate or by value.

        When they are selected by value, the files of other partitions are not even listed.
        """
        reader = (
            self.spark.read.schema(table.stored_schema)
            if table.schema
            else self.spark.read
        )
        if partitions is None:
            rows = reader.parquet(self.path(table))
        elif isinstance(partitions, Column):
            rows = reader.parquet(self.path(table)).filter(partitions)
        else:
            existing = sorted(self._partitions(table) & set(map(str, partitions)))
            options = {"basePath": self._root(table)} if existing else {}
            rows = reader.options(**options).parquet(
                *(self._folder(table, p) for p in existing)
            )
        return rows.select(column_names(table.schema)) if table.schema else rows

    def read_days(self, table: Table, days: Collection[str]) -> DataFrame:
        """Read the rows for the given days."""
        rows = self.read(table, self._periods(table, days))
        return rows.filter(table.is_on(days)) if self._is_monthly(table) else rows

    def read_since(self, table: Table, day: str) -> DataFrame:
        """Read the rows dated on or after `day`."""
        (period,) = self._periods(table, [day])
        rows = self.read(table, F.col(PERIOD_START) >= F.lit(period).cast("date"))
        return rows.filter(table.day >= F.lit(day).cast("date"))

    def replace(
        self, table: Table, rows: DataFrame, *, regroup: bool = True, **metrics: Column
    ) -> dict:
        """Overwrite the whole table, even if `rows` is empty. See `replace_partitions`."""
        partitions = self._partitions(table) if table.is_split else [_CURRENT]
        return self.replace_partitions(
            table, rows, partitions, regroup=regroup, **metrics
        )

    def store(
        self, table: Table, rows: DataFrame, *, regroup: bool = True
    ) -> DataFrame:
        """Overwrite the whole table and read it back."""
        self.replace(table, rows, regroup=regroup)
        if table.schema:
            return self.read(table)
        return self.spark.read.schema(rows.schema).parquet(self.path(table))

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection,
        *,
        regroup: bool = True,
        **metrics: Column,
    ) -> dict:
        """Overwrite the given partitions with `rows`, leaving all others unchanged.

        Spark writes to a staging folder and swaps the partitions in only after every task has
        finished, so a failed write preserves the old rows and the new ones may be derived from
        them. Dynamic overwrite skips partitions that receive no rows, so these are emptied here.

        `metrics` are aggregates over the rows, observed during the write and returned by name.
        Set `regroup=False` to skip the shuffle if each task already holds rows of few partitions.
        """
        column = table.partition_column
        target_partitions = set(map(str, partitions))
        for value in target_partitions:
            if not re.fullmatch(r"[\w+-]+", value):
                raise ValueError(f"{value!r} is not a partition of {table.name}")
        metrics[column] = F.collect_set(column).cast("array<string>")
        metric_values = dict(self._write(table, rows, "overwrite", metrics, regroup))
        for value in target_partitions - set(metric_values.pop(column)):
            if not table.is_split or folders.exists(
                self.spark, self._folder(table, value)
            ):
                projected = (
                    rows.select(column_names(table.schema)) if table.schema else rows
                )
                empty = projected.drop(column).limit(0)
                empty.write.mode("overwrite").parquet(self._folder(table, value))
        return metric_values

    def replace_days(
        self,
        table: Table,
        rows: DataFrame,
        days: Collection[str],
        *,
        regroup: bool = True,
    ) -> None:
        """Overwrite the rows for the given days, leaving all other days unchanged."""
        periods = self._periods(table, days)
        if self._is_monthly(table):
            other_days = self.read(table, periods).filter(~table.is_on(days))
            rows = other_days.unionByName(rows.select(other_days.columns))
        self.replace_partitions(
            table, rows, periods, regroup=regroup or fits_broadcast_threshold(rows)
        )

    def upsert(
        self, table: Table, rows: DataFrame, key: Sequence[str], days: Collection[str]
    ) -> None:
        """Upsert materialised rows, which must fall on the given `days`, by `key`.

        The key must be unique within `rows` and determine their date; key matching is null-safe.
        New keys are appended as new files, and a day is rewritten only if an existing row changes.
        Repeating an upsert therefore writes nothing.
        """
        with working_space(self.spark):
            self.merge(table, rows, key, days)

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        key: Sequence[str],
        days: Collection[str],
        order: Sequence[Column] = (),
        rows_per_task: int = ROWS_PER_TASK,
        **measures: Callable[[WindowSpec], Column],
    ) -> DataFrame:
        """Upsert rows that may have duplicate keys, and return the resulting rows for those keys.

        The greatest row per key by `order` is kept, with ties going to the new row. `measures`
        compute columns of that row over a window of all rows with its key. Each row in the window
        has an `is_new` flag and a `copies` count of the duplicates it represents.

        The incoming rows are shuffled once. So are the existing rows for their days, unless the
        incoming keys are small enough to broadcast, in which case only matching rows are shuffled.
        """
        columns = column_names(table.schema)
        keys = rows.select(*key)
        can_broadcast = is_safe_to_broadcast(keys)
        existing = self.read_days(table, days)
        if can_broadcast:
            existing = join_null_safe(existing, F.broadcast(keys), key, "left_semi")
            if not fits_broadcast_threshold(existing):
                # Until materialised, the size estimate covers whole days, which sampling rescans.
                existing = materialise(existing, COMPACT_CODEC)
        candidates = rows.withColumn("is_new", F.lit(True)).unionByName(
            existing.withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )
        order = [*order, F.col("is_new")]

        def deduplicate(df: DataFrame) -> DataFrame:
            return keep_last_with_aggregates(
                df, [*key, "is_new"], order, copies=F.sum("copies")
            )

        with_counts = candidates.withColumn("copies", F.lit(1).cast("bigint"))
        shuffled = self.deal(table, with_counts, key, deduplicate, rows_per_task)
        day = table.day.cast("string")
        observation = Observation()
        metrics = (
            F.collect_set(F.when(F.col(flag), day)).alias(flag)
            for flag in _CHANGE_FLAGS
        )
        observed = _resolve_upsert(shuffled, columns, key, order, measures).observe(
            observation, *metrics
        )
        merged = materialise(observed, COMPACT_CODEC)
        changed_days, updated_days = (observation.get[flag] for flag in _CHANGE_FLAGS)
        written_days = updated_days
        if updated_days and can_broadcast:
            periods = self._periods(table, updated_days)
            written_days = [
                day for day in changed_days if self._periods(table, [day]) <= periods
            ]
            updated_keys = F.broadcast(merged.filter("_replaces").select(*key))
            unchanged = join_null_safe(
                self.read(table, periods), updated_keys, key, "left_anti"
            )
            changes = merged.filter(F.col("_changes") & table.is_on(written_days))
            restated = unchanged.unionByName(changes.select(columns))
            self.replace_partitions(
                table, restated, periods, regroup=fits_broadcast_threshold(restated)
            )
        elif updated_days:
            restated = merged.filter(table.is_on(updated_days)).select(columns)
            self.replace_days(table, restated, updated_days, regroup=False)
        if len(changed_days) > len(written_days):
            inserts = merged.filter(F.col("_changes") & ~table.is_on(written_days))
            self.append(table, inserts, regroup=fits_broadcast_threshold(inserts))
        return merged.filter("_arrived").select(columns)

    def append(self, table: Table, rows: DataFrame, *, regroup: bool = True) -> None:
        """Append the rows to the table."""
        self._write(table, rows, "append", {}, regroup)

    def append_new(
        self,
        table: Table,
        rows: DataFrame,
        key: Sequence[str],
        among: DataFrame | None = None,
    ) -> None:
        """Append rows whose key is not yet in the table, or in its subset `among` if given."""
        self.create(table)
        existing = self.read(table) if among is None else among
        self.append(
            table, join_null_safe(rows, existing.select(*key), key, "left_anti")
        )

    def _root(self, table: Table) -> str:
        return f"{self.location}/{table.layer}/{table.name}"

    def _folder(self, table: Table, partition: str) -> str:
        return f"{self._root(table)}/{table.partition_column}={partition}"

    def _partitions(self, table: Table) -> set[str]:
        prefix = f"{table.partition_column}="
        names = folders.list_folder(self.spark, self._root(table))
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def _is_monthly(self, table: Table) -> bool:
        return self.whole_months or not table.daily_by

    def _periods(self, table: Table, days: Collection[str]) -> set[str]:
        return {f"{day[:-2]}01" if self._is_monthly(table) else day for day in days}

    def _published_location(self, name: str) -> str | None:
        if not self.spark.catalog.tableExists(name):
            return None
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        locations = [row.data_type for row in details if row.col_name == "Location"]
        return folders.qualify_path(self.spark, locations[-1]) if locations else ""

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        mode: str,
        metrics: dict,
        regroup: bool = True,
    ) -> dict:
        column = table.partition_column
        rows = rows.withColumn(column, self.partition_of(table))
        if table.is_split and regroup:
            # Rebalancing gives each partition a few large files and splits skewed partitions.
            rows = rows.hint("rebalance", column)
        observation = Observation()
        if metrics:
            # Observe in the write stage, where Spark counts a retried task only once.
            rows = rows.observe(
                observation, *(m.alias(name) for name, m in metrics.items())
            )
        if table.schema:
            rows = rows.select(*dict.fromkeys([*column_names(table.schema), column]))
        _enable_concurrent_writers(rows.sparkSession)
        writer = rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._root(table), partitionBy=column, compression=COMPACT_CODEC)
        return observation.get if metrics else {}
