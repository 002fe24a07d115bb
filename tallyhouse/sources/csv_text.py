"""Column expressions for parsing CSV text (RFC 4180) stored in a column.

Spark's CSV source assumes one encoding and column order for all files and does not number records.
Delivered files vary in both, and record order determines which line takes precedence.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Quoting only begins at the start of a field, so an inch mark in unquoted text is a literal. All
# quantifiers are possessive to avoid backtracking and stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = f"(?:{_QUOTED_PATTERN})?+{_UNQUOTED_PATTERN}"
_COMPLETE_FIELD_PATTERN = f'(?:{_QUOTED_PATTERN}|(?!")){_UNQUOTED_PATTERN}'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def detect_encoding(content: Column) -> Column:
    """Return UTF-8 if the content is valid UTF-8, otherwise Latin-1, which accepts any bytes."""
    return F.when(F.is_valid_utf8(content.cast("string")), UTF_8).otherwise(LATIN_1)


def strip_bom(content: Column, encoding: Column) -> Column:
    """Remove the leading byte order mark (BOM) from UTF-8 content, if present."""
    has_bom = (encoding == UTF_8) & (F.substring(content, 1, 3) == _BYTE_ORDER_MARK)
    return F.when(has_bom, F.substr(content, F.lit(4))).otherwise(content)


def decode(content: Column, encoding: Column) -> Column:
    """Decode bytes to text, returning null if the encoding is null."""
    return F.when(encoding == UTF_8, content.cast("string")).when(
        encoding == LATIN_1, F.decode(content, LATIN_1)
    )


def first_record(text: Column) -> Column:
    """Return the first record as defined by `split_records`, or an empty string if none exists."""
    return F.regexp_extract(text, _RECORD_PATTERN, 0)


def split_records(text: Column) -> Column:
    """Split text into an array of records, preserving quoted newlines and skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text that starts at a record boundary ends in an unterminated quoted field."""
    return text.contains('"') & text.rlike(
        rf'\A(?:{_COMPLETE_FIELD_PATTERN}(?:,|\r?\n))*+"'
    )


def extract_record_continuation(text: Column) -> Column:
    """Extract the remainder of a record from text that starts inside a quoted field.

    Returns the entire text if the record does not end within it.
    """
    pattern = rf"\A{_COMPLETE_FIELD_PATTERN}(?:,{_COMPLETE_FIELD_PATTERN})*+(?=\r?\n)|(?s:.++)"
    return F.substr(F.regexp_extract(F.concat(F.lit('"'), text), pattern, 0), F.lit(2))


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))
