"""Reference feed file ingestion using Python's csv module, and minimal XLSX workbook builders."""

import csv
import io
import zipfile

import pyarrow.parquet as pq
from pandas.io.parsers.readers import STR_NA_VALUES

from tallyhouse.sources.feeds import FEED_COLUMNS, FEEDS, HEADER_ALIASES


def _read_file(feed: str, file_name: str, content: bytes) -> tuple[tuple, list, list]:
    """Return (status, encoding, column count), numbered lines and row numbers with extra fields."""
    if feed not in FEEDS or not file_name.endswith((".csv", ".xlsx")):
        return ("skipped", None, None), [], []
    if file_name.endswith(".xlsx") and content.startswith(b"PK"):
        return ("workbook", None, None), [], []
    is_utf8 = (
        file_name.endswith(".csv")
        and content.decode(errors="ignore").encode() == content
    )
    encoding = "UTF-8" if is_utf8 else "ISO-8859-1"
    text = content.decode("utf-8-sig" if is_utf8 else encoding)
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    if not records:
        return ("empty", encoding, None), [], []
    columns = [HEADER_ALIASES.get(name, name.lower()) for name in records[0]]
    if sorted(name for name in columns if name != "index") != sorted(FEED_COLUMNS):
        return ("bad_header", encoding, len(columns)), [], []
    lines, malformed_row_numbers = [], []
    for row_number, record in enumerate(records[1:], 1):
        cells = {
            name: cell
            for name, cell in zip(columns, record)
            if cell not in STR_NA_VALUES
        }
        if len(record) > len(columns):
            malformed_row_numbers.append(row_number)
        else:
            lines.append((row_number, *map(cells.get, FEED_COLUMNS)))
    return ("accepted", encoding, len(columns)), lines, malformed_row_numbers


def reference_ingest(data_dir: str) -> dict[str, list[tuple]]:
    """Return the expected `manifest`, ingested `lines` and file `log` for a data directory."""
    expected = {"manifest": [], "lines": [], "log": []}
    for file in (
        pq.read_table(f"{data_dir}/feed_files.parquet").sort_by("file_id").to_pylist()
    ):
        file_id, feed, file_name = file["file_id"], file["feed"], file["file_name"]
        metadata, lines, malformed_row_numbers = _read_file(
            feed, file_name, file["file_bytes"]
        )
        expected["manifest"].append((file_id, feed, file_name, *metadata))
        expected["lines"] += [(feed, file_id, *line) for line in lines]
        expected["log"].append(
            (file_id, feed, metadata[0], len(lines), len(malformed_row_numbers))
        )
    expected["lines"].sort(key=lambda line: line[:3])
    return expected


def make_workbook(
    rows: str,
    shared_strings: str = "",
    properties: str = "",
    second_sheet_rows: str | None = None,
) -> bytes:
    """Build a one- or two-sheet workbook from XML rows. Styles 1 and 2 are dates; 3 is currency."""
    second_sheet_tag = (
        "" if second_sheet_rows is None else '<sheet name="More" r:id="a"/>'
    )
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "workbook.xml": f'<workbook {xmlns} xmlns:r="{rels_ns}"><workbookPr {properties}/>'
        f'<sheets><sheet name="Sales" r:id="b"/>{second_sheet_tag}</sheets></workbook>',
        "_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="notes.xml"/>'
        '<Relationship Id="b" Target="worksheets/sheet2.xml"/></Relationships>',
        "styles.xml": f'<styleSheet {xmlns}><numFmts><numFmt numFmtId="164" formatCode="D/M/YY"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.00 &quot;USD&quot;"/></numFmts><cellXfs>'
        '<xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/>'
        "</cellXfs></styleSheet>",
        "sharedStrings.xml": f"<sst {xmlns}>{shared_strings}</sst>",
        "worksheets/sheet2.xml": f"<worksheet {xmlns}><sheetData>{rows}</sheetData></worksheet>",
        "notes.xml": f"<worksheet {xmlns}><sheetData>{second_sheet_rows}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def make_text_row(csv_line: str) -> str:
    """Build a worksheet row with one inline string cell per comma-separated value."""
    cells = (
        f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in csv_line.split(",")
    )
    return f"<row>{''.join(cells)}</row>"
