"""Extract workbooks into XML blocks that tasks can parse independently.

Spark cannot open a zip archive, so Python streams the parts and splits them at element boundaries.
It parses no cells and buffers at most one block of a sheet or of the shared strings.
"""

import codecs
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame

from tallyhouse.session import set_worker_pythonpath

_SCHEMA = (
    "file_id bigint, feed string, file_name string, kind string, sheet_no int, first bigint, "
    "xml string, date_styles array<string>, day_zero string"
)
_BLOCK_BYTES = 1 << 18
_BLOCKS_PER_BATCH = 32
# IDs of the standard's built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), 45, 46, 47}
# Quoted, bracketed and escaped parts of a number format, whose letters are not date tokens.
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    expat.ExpatError,
    EOFError,
    LookupError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _date_styles(archive: zipfile.ZipFile) -> list[str]:
    """Return the indices of date cell styles. Only the style marks a number as a date."""
    if "xl/styles.xml" not in archive.namelist():
        return []
    styles = ElementTree.fromstring(archive.read("xl/styles.xml"))
    date_formats = _DATE_FORMAT_IDS | {
        int(custom.attrib["numFmtId"])
        for custom in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[dyh]", _FORMAT_LITERAL.sub("", custom.get("formatCode", "")).lower()
        )
    }
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return [
        str(index)
        for index, format_id in enumerate(format_ids)
        if format_id in date_formats
    ]


def _detect_xml_encoding(prefix: bytes) -> str:
    if prefix.startswith((codecs.BOM_UTF16_LE, b"<\0")):
        return "utf-16-le"
    if prefix.startswith((codecs.BOM_UTF16_BE, b"\0<")):
        return "utf-16-be"
    declaration = re.match(rb"<\?xml[^>]*encoding\s*=\s*.([\w.-]+)", prefix)
    return declaration[1].decode() if declaration else "utf-8"


def _stream_validated_xml(archive: zipfile.ZipFile, part: str) -> Iterator[str]:
    """Stream an XML part. If it is malformed, yield the text before the error, then raise."""
    parser = expat.ParserCreate(namespace_separator="}")
    bytes_read = 0
    with archive.open(part) as stream:
        decoder = codecs.getincrementaldecoder(_detect_xml_encoding(stream.peek(512)))(
            "replace"
        )
        while chunk := stream.read1(_BLOCK_BYTES):
            try:
                parser.Parse(chunk)
            except expat.ExpatError:
                yield decoder.decode(
                    chunk[: max(parser.ErrorByteIndex - bytes_read, 0)]
                )
                raise
            bytes_read += len(chunk)
            yield decoder.decode(chunk)
    parser.Parse(b"", True)


def _blocks(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[tuple[int, str]]:
    """Yield the part's `tag` elements in blocks, each with the offset of its first element."""
    tag_pattern = re.compile(
        r"<(?:!--.*?(?:-->|\Z)|!\[CDATA\[.*?(?:]]>|\Z)|\?.*?(?:\?>|\Z)"
        rf"""|(/?)(?:[\w.-]+:)?{tag}(?=[\s/>])(?:"[^"]*"|'[^']*'|[^"'>])*>)""",
        re.DOTALL,
    )
    buffer, offset = "", 0
    for chunk in _stream_validated_xml(archive, part):
        buffer = buffer + chunk
        elements = []
        start = 0
        end = 0
        for match in tag_pattern.finditer(buffer):
            if match[1] == "":
                start = match.start()
            if match[1] == "/" or match[1] == "" and match[0].endswith("/>"):
                end = match.end()
                elements.append(buffer[start:end])
        if elements:
            yield offset, f"<block>{''.join(elements)}</block>"
        buffer = buffer[end:]
        offset = offset + len(elements)


def _unzip(content: bytes) -> Iterator[tuple]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        targets = {
            rel.get("Id"): posixpath.join("xl", rel.attrib["Target"]) for rel in rels
        }
        sheets = book.iterfind("{*}sheets/{*}sheet")
        parts = [
            targets[v]
            for sheet in sheets
            for k, v in sheet.items()
            if k.endswith("}id")
        ]
        uses_1904 = any(
            p.get("date1904") in ("1", "true") for p in book.iterfind("{*}workbookPr")
        )
        date_metadata = _date_styles(archive), (
            "1904-01-01" if uses_1904 else "1899-12-30"
        )
        if "xl/sharedStrings.xml" in archive.namelist():
            for block in _blocks(archive, "xl/sharedStrings.xml", "si"):
                yield "strings", 0, *block, [], None
    except _CORRUPT_FILE_ERRORS:
        parts = []
    if not parts:
        yield "damaged", 0, 0, None, [], None
    for sheet_no, part in enumerate(parts, 1):
        status = "sound"
        try:
            for block in _blocks(archive, part.lstrip("/"), "row"):
                yield "rows", sheet_no, *block, *date_metadata
        except _CORRUPT_FILE_ERRORS:
            status = "damaged"
        yield status, sheet_no, 0, None, [], None


def _unzip_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    files = (file for batch in batches for file in batch.itertuples(index=False))
    blocks = (
        (*metadata, *block) for *metadata, content in files for block in _unzip(content)
    )
    while batch := list(islice(blocks, _BLOCKS_PER_BATCH)):
        yield pd.DataFrame(batch)


def extract_xml_blocks(workbooks: DataFrame) -> DataFrame:
    """Extract the workbooks' `xml` in blocks, partitioned evenly regardless of source file.

    A block's `kind` is "strings" or "rows", and `first` is the offset of its first element. Row
    blocks include their workbook's `date_styles` and epoch (`day_zero`). Each sheet also gets a
    status row of kind "sound" or "damaged"; an unreadable file is reported as a damaged sheet 0.
    """
    set_worker_pythonpath(workbooks.sparkSession)
    files = workbooks.select("file_id", "feed", "file_name", "file_bytes")
    # Spark sizes these partitions by bytes, and makes them smaller if cores would be left idle.
    blocks = files.hint("rebalance", "file_id").mapInPandas(_unzip_batches, _SCHEMA)
    return blocks.hint("rebalance", "file_id", "sheet_no", "first")
