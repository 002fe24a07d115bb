"""Text normalisation for manually entered codes and descriptions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property. SQL's trim only removes spaces by default.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(name: str) -> Column:
    """Trim leading and trailing whitespace from the named column."""
    text = F.col(name)
    # Fast path: trimming a character set is slow, and nearly all values start and end in visible ASCII.
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def normalise(name: str) -> Column:
    """Trim and uppercase the named column."""
    return F.upper(strip(name))


def match_code(code: Column | str) -> Column:
    """Build the catalogue join key by uppercasing the code and removing all whitespace."""
    return F.regexp_replace(F.upper(code), f"[{WHITE_SPACE}]", "")


def has_text(name: str) -> Column:
    """Return whether the column is neither null nor empty. The result is never null."""
    return F.coalesce(F.col(name) != "", F.lit(False))
