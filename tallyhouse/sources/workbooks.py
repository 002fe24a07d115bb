"""Read the sheets of Office Open XML workbooks (.xlsx) as records of strings.

XML blocks are parsed in parallel and shared strings are resolved with a join, so a large workbook
is distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import salted_join
from tallyhouse.sources.workbook_blocks import extract_xml_blocks
from tallyhouse.storage.scratch import materialise, materialise_with_cleanup

_SHEET_KEY = ["file_id", "sheet_no"]
_BLOCK_KEY = [*_SHEET_KEY, "first"]
_ROW_KEY = [*_BLOCK_KEY, "row_no"]
_RICH_TEXT_SCHEMA = "struct<t: array<string>, r: array<struct<t: array<string>>>>"
_CELL_SCHEMA = (
    f"struct<_r: string, _s: string, _t: string, v: string, is: {_RICH_TEXT_SCHEMA}>"
)
_XML_OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"}
_SECONDS_PER_DAY = 86_400


def _explode_elements(tag: str, schema: str) -> Column:
    """Explode an XML block into one row per element (`col`) with its position (`pos`)."""
    return F.posexplode(F.from_xml("xml", f"{tag} array<{schema}>", _XML_OPTIONS)[tag])


def _extract_rich_text(element: Column) -> Column:
    runs = F.transform(element["r"], lambda run: F.concat_ws("", run["t"]))
    text = F.concat_ws("", element["t"], runs)
    # XML cannot contain control characters, so the format escapes them.
    escape_pattern = "_x00[01][0-9A-F]_"
    tokens = F.regexp_extract_all(text, F.lit(f"{escape_pattern}|[^_]+|_"), 0)

    def unescape(token: Column) -> Column:
        character = F.char(F.conv(token.substr(3, 4), 16, 10).cast("int"))
        return F.when(token.rlike(escape_pattern), character).otherwise(token)

    unescaped = F.concat_ws("", F.transform(tokens, unescape))
    return F.when(text.contains("_x00"), unescaped).otherwise(text)


def _format_decimal(number: Column) -> Column:
    """Format a finite number as a spreadsheet does: 15 significant digits and no exponent."""
    scientific = F.format_string("%.14e", F.abs(number))
    digits = F.concat(scientific.substr(1, 1), scientific.substr(3, 14))
    exponent = scientific.substr(18, 4).cast("int")
    zero = F.lit("0")
    padded = F.concat(F.repeat(zero, -exponent), digits, F.repeat(zero, exponent - 14))
    fixed_point = F.overlay(padded, F.lit("."), F.greatest(exponent, F.lit(0)) + 2, 0)
    sign = F.when(number.cast("string").startswith("-"), "-")
    return F.concat_ws("", sign, F.regexp_replace(fixed_point, r"\.?0*$", ""))


def _format_numeric_cell(value: Column, is_date: Column, epoch: Column) -> Column:
    """Format a numeric cell as a timestamp if date-styled and in range, otherwise as a number."""
    number = F.when(~value.rlike(r"[xX]|[\d.][dDfF]"), value.try_cast("double"))
    seconds = F.rint(number * _SECONDS_PER_DAY).cast("long")
    day = F.date_add(epoch, F.floor(seconds / _SECONDS_PER_DAY).cast("int")).cast(
        "string"
    )
    time_parts = (
        F.floor(seconds / 3600) % 24,
        F.floor(seconds / 60) % 60,
        seconds % 60,
    )
    is_timestamp = (
        is_date & (number >= 0) & (number < F.datediff(F.lit("9999-12-31"), epoch))
    )
    return (
        F.when(is_timestamp, F.format_string("%s %02d:%02d:%02d", day, *time_parts))
        .when(number.isNull() | value.rlike(r"^\d+\z"), value)
        .when(F.abs(number) < float("inf"), _format_decimal(number))
        .otherwise(number.cast("string"))
    )


def _column_index(address: Column) -> Column:
    """Return a cell address's zero-based column index, null if missing, or -1 if invalid."""
    letters = F.lpad(F.regexp_extract(address, "[A-Z]{1,3}", 0), 3, "@")
    index = sum(
        (F.ascii(letters.substr(3 - power, 1)) - 64) * 26**power for power in range(3)
    )
    return F.when(address != "", index - 1)


def _parse_cells(blocks: DataFrame) -> DataFrame:
    """Parse each cell into its `pos` in the row, optional `column`, and `text` or `string_no`."""
    cell = F.col("col")
    dtype = F.coalesce(cell["_t"], F.lit("n"))
    value = F.coalesce(cell["v"], F.lit(""))
    is_date = F.array_contains("date_styles", F.coalesce(cell["_s"], F.lit("0")))
    text = (
        F.when(dtype == "inlineStr", _extract_rich_text(cell["is"]))
        .when(value == "", value)
        .when(dtype == "b", F.when(value == "1", "TRUE").otherwise("FALSE"))
        .when(
            dtype == "n",
            _format_numeric_cell(value, is_date, F.col("day_zero").cast("date")),
        )
        .when(dtype != "s", value)
    )
    return (
        blocks.filter("kind = 'rows'")
        .select("*", _explode_elements("row", f"struct<c: array<{_CELL_SCHEMA}>>"))
        .withColumn("row_no", F.col("first") + F.col("pos"))
        .select(*_ROW_KEY, "date_styles", "day_zero", F.posexplode("col.c"))
        .select(
            *_ROW_KEY,
            "pos",
            _column_index(cell["_r"]).alias("column"),
            text.alias("text"),
            F.when(dtype == "s", value.try_cast("long")).alias("string_no"),
        )
    )


def _parse_rows(blocks: DataFrame) -> DataFrame:
    """Parse each non-empty row into `fields`.

    `is_broken` flags rows with an unresolved shared string or an invalid cell address.
    """
    cells = materialise(_parse_cells(blocks))
    text = F.col("text")
    pos = F.col("pos")
    shared_strings = materialise(
        blocks.filter("kind = 'strings'")
        .select("file_id", "first", _explode_elements("si", _RICH_TEXT_SCHEMA))
        .select("file_id", F.col("first") + pos, _extract_rich_text(F.col("col")))
        .toDF("file_id", "string_no", "text")
    )
    unresolved = cells.filter(text.isNull()).drop("text")
    resolved = salted_join(unresolved, shared_strings, ["file_id", "string_no"], "left")
    # A cell without an address takes the column after the previous cell.
    offset = F.last(F.col("column") - pos, True).over(
        Window.partitionBy(*_ROW_KEY).orderBy(pos)
    )
    non_empty_cell = F.when(text != "", F.struct("index", pos, text))
    indices, texts = F.col("indices"), F.col("texts")

    def get_cell_text(index: Column) -> Column:
        return F.coalesce(
            F.get(texts, F.array_position(indices, index).cast("int") - 1), F.lit("")
        )

    fields = F.transform(F.sequence(F.lit(0), F.array_max(indices)), get_cell_text)
    return (
        cells.filter(text.isNotNull())
        .unionByName(resolved)
        .withColumn("index", pos + F.coalesce(offset, F.lit(0)))
        .groupBy(*_ROW_KEY)
        .agg(
            F.sort_array(F.collect_list(non_empty_cell), asc=False).alias("cells"),
            F.bool_or(text.isNull() | F.col("column").eqNullSafe(-1)).alias(
                "is_broken"
            ),
        )
        .filter("is_broken OR size(cells) > 0")
        .select(
            "*",
            F.stack(F.lit(1), "cells.index", "cells.text").alias("indices", "texts"),
        )
        .select(*_ROW_KEY, "is_broken", fields.alias("fields"))
    )


def _build_records(blocks: DataFrame) -> DataFrame:
    rows = materialise(_parse_rows(blocks))
    row_no = F.col("row_no")
    summaries = rows.groupBy(*_SHEET_KEY).agg(
        F.min(row_no).alias("header_no"),
        F.min_by(F.when(~F.col("is_broken"), F.col("fields")), row_no).alias("header"),
        F.min(F.when(F.col("is_broken"), row_no)).alias("broken_no"),
    )
    sheets = materialise(
        blocks.filter(F.col("kind").isin("sound", "damaged"))
        .select(*_SHEET_KEY, "feed", "file_name", "kind")
        .join(summaries, _SHEET_KEY, "left")
        .withColumn("header", F.coalesce("header", F.array()))
    )
    data_rows = materialise(
        salted_join(rows, sheets, _SHEET_KEY)
        .filter("row_no > header_no AND (broken_no IS NULL OR row_no < broken_no)")
        .withColumn("fields", F.slice("fields", 1, F.size("header")))
        .filter(F.array_join("fields", "") != "")
    )
    cumsum = F.sum("count").over(Window.partitionBy(*_SHEET_KEY).orderBy("first"))
    counts = (
        data_rows.groupBy(*_BLOCK_KEY)
        .count()
        .withColumn("before", cumsum - F.col("count"))
    )
    block_row_no = F.row_number().over(Window.partitionBy(*_BLOCK_KEY).orderBy(row_no))
    records = data_rows.join(counts, _BLOCK_KEY).withColumns(
        {"is_damaged": F.lit(False), "record_no": F.col("before") + block_row_no}
    )
    is_damaged = (F.col("kind") == "damaged") | F.isnotnull("broken_no")
    status_records = sheets.withColumns(
        {"is_damaged": is_damaged, "record_no": F.lit(0), "fields": F.array()}
    )
    columns = (
        "file_id feed file_name sheet_no is_damaged header record_no fields".split()
    )
    return records.select(columns).union(status_records.select(columns))


def read_sheet_records(workbooks: DataFrame) -> DataFrame:
    """Return one row per record of every sheet, with its `fields` and its sheet's `header`.

    Sheets are numbered from 1 in tab order. The header is the first non-empty row; cells beyond
    its last column are ignored. Dates are formatted as `yyyy-MM-dd HH:mm:ss`, and a date-styled
    number outside the valid date range stays a number.

    Every sheet has a status record 0, whose `is_damaged` flags corruption after the returned
    records. A file that cannot be opened has only a status record, as sheet 0.
    """
    return materialise_with_cleanup(
        workbooks.sparkSession,
        lambda: _build_records(materialise(extract_xml_blocks(workbooks))),
    )
