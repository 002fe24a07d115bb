"""Drop folder reader that processes CSV files of any size in splits.

Each CSV file is read as blocks of lines. A block's starting quote state is unknown in isolation,
so its end state is computed for both cases and then propagated from block to block. When a record
spans a block boundary, its remainder is appended to the block where it started. Each part then
holds only complete records and can use the same parser as a file stored in a single column value.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.ordered import OrderedGroups, sum_before
from tallyhouse.sources import csv_text
from tallyhouse.storage.folders import list_input_files
from tallyhouse.storage.scratch import materialise

LINES_PER_BLOCK = 10_000

_BLOCK_KEY = ["path", "block"]


def _uri_to_path(uri: Column) -> Column:
    """Convert a URI to the path format used by the `binaryFile` source."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^(\w+:)///", "$1/")


def _blocks(spark: SparkSession, folder: str, lines_per_block: int) -> DataFrame:
    """Read CSV lines into blocks of undecoded `content`. Sorting by `block` gives file order."""
    lines = spark.read.text(
        folder, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    indexed_lines = lines.select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("counter"),
        "value",
    )
    block_id = F.struct(
        "split", F.expr(f"counter div {lines_per_block}").alias("number")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("counter", "value")))["value"]
    content = (
        F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n"))
        .cast("binary")
        .alias("content")
    )
    blocks = indexed_lines.groupBy("uri", block_id.alias("block")).agg(content)
    return materialise(
        blocks.select(_uri_to_path(F.col("uri")).alias("path"), "block", "content")
    )


def _resolve_block_boundaries(blocks: DataFrame) -> DataFrame:
    """Find each block's file `encoding` and, if it starts mid-record, that record's first block."""
    # Quotes, commas and line endings have the same bytes in both encodings.
    text = F.decode("content", csv_text.LATIN_1)
    block_flags = blocks.select(
        *_BLOCK_KEY,
        F.is_valid_utf8(F.col("content").cast("string")).alias("is_utf8"),
        csv_text.ends_inside_quotes(text).alias("opens"),
        csv_text.ends_inside_quotes(F.concat(F.lit('"'), text)).alias("stays_open"),
        (F.length(csv_text.extract_record_continuation(text)) < F.length(text)).alias(
            "closes"
        ),
    )
    # The window functions only process one narrow row per block.
    by_file = Window.partitionBy("path")
    preceding = by_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Each block either resets the quote state to a fixed value, preserves it or toggles it.
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    toggle_count = F.count_if(opens & ~stays_open).over(preceding)
    reset_state = F.when(opens == stays_open, opens.cast("int") + F.col("flips"))
    in_quotes = (
        F.zeroifnull(F.last(reset_state, True).over(preceding)) + F.col("flips")
    ) % 2 == 1
    start_block = F.when(~F.col("is_inside") | F.col("closes"), F.col("block"))
    encoding = F.when(F.bool_and("is_utf8").over(by_file), csv_text.UTF_8).otherwise(
        csv_text.LATIN_1
    )
    return materialise(
        block_flags.withColumn("flips", toggle_count)
        .withColumn("is_inside", in_quotes)
        .select(
            *_BLOCK_KEY,
            encoding.alias("encoding"),
            F.when(F.col("is_inside"), F.max(start_block).over(preceding)).alias(
                "begun_in"
            ),
        )
    )


def _align_blocks_to_records(blocks: DataFrame) -> DataFrame:
    """Align each block's `text` to record boundaries and add `header` and `records_before`."""
    text = F.col("text")
    in_quotes = F.isnotnull("begun_in")
    decoded = (
        blocks.join(_resolve_block_boundaries(blocks), _BLOCK_KEY)
        .withColumn("text", csv_text.decode(F.col("content"), F.col("encoding")))
        .withColumn(
            "rest",
            F.when(in_quotes, csv_text.extract_record_continuation(text)).otherwise(""),
        )
    )
    fragments = F.sort_array(F.collect_list(F.struct("block", "rest")))["rest"]
    remainders = (
        decoded.filter(in_quotes)
        .groupBy("path", "begun_in")
        .agg(F.array_join(fragments, ""))
    )
    aligned_text = F.concat_ws(
        "", F.substr(text, F.length("rest") + 1), "ending"
    ).alias("text")
    parts = materialise(
        decoded.join(
            materialise(remainders.toDF(*_BLOCK_KEY, "ending")), _BLOCK_KEY, "left"
        ).select(*_BLOCK_KEY, "encoding", aligned_text)
    )
    by_file = Window.partitionBy("path")
    part_metadata = parts.select(
        *_BLOCK_KEY,
        F.size(csv_text.split_records(text)).alias("records"),
        csv_text.first_record(text).alias("first"),
    ).select(
        *_BLOCK_KEY,
        (F.row_number().over(by_file.orderBy("block")) == 1).alias("opens_file"),
        F.min_by("first", F.when(F.col("records") > 0, F.col("block")))
        .over(by_file)
        .alias("header"),
        (F.sum("records").over(by_file.orderBy("block")) - F.col("records")).alias(
            "records_before"
        ),
    )
    return parts.join(materialise(part_metadata), _BLOCK_KEY).drop("block")


def read_drop_folder(
    spark: SparkSession, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Read the files in `<folder>/<feed>/`, assigning IDs by modification time and path.

    A `.csv` file yields one row per `part`. An `.xlsx` file is not splittable and is read whole
    into `file_bytes`. Other files are listed without content. Empty files are numbered last.
    """
    all_files, workbooks = (
        spark.read.format("binaryFile").load(
            folder, pathGlobFilter=glob, recursiveFileLookup=True
        )
        for glob in ("*", "*.xlsx")
    )
    arrival_times = all_files.select(
        "path", F.col("modificationTime").alias("arrived_at")
    )
    listing = list_input_files(all_files).select(
        _uri_to_path(F.col("value")).alias("path")
    )
    sort_order = [F.asc_nulls_last("arrived_at"), "path"]
    ordered_files = OrderedGroups.of(
        listing.join(arrival_times, "path", "left"), [], sort_order
    )
    files = materialise(ordered_files.scan(earlier=sum_before(F.lit(1))).rows)

    parts = _align_blocks_to_records(_blocks(spark, folder, lines_per_block))
    csv_parts = parts.select(
        "path", F.struct(*parts.drop("path").columns).alias("part")
    )
    contents = csv_parts.unionByName(
        workbooks.select("path", "content"), allowMissingColumns=True
    )
    other_files = files.join(contents.select("path").distinct(), "path", "left_anti")
    rows = salted_join(contents, files, ["path"]).unionByName(
        other_files, allowMissingColumns=True
    )
    path_parts = F.split("path", "/")
    return rows.select(
        (F.col("earlier") + 1).alias("file_id"),
        F.element_at(path_parts, -2).alias("feed"),
        F.element_at(path_parts, -1).alias("file_name"),
        "arrived_at",
        F.coalesce("content", F.lit(b"")).alias("file_bytes"),
        "part",
    )
