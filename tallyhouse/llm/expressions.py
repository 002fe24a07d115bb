"""Column expressions over arrays and spans that stay fast on very long texts.

A span is a struct of zero-based offsets: an inclusive `start` and an exclusive `end`.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def _descending_powers_of_two(values: Column) -> Column:
    """Return the powers of two up to the array's length, in descending order."""
    max_exponent = F.length(F.bin(F.size(values))) - 1
    exponents = F.sequence(max_exponent, F.lit(0), F.lit(-1))
    return F.transform(exponents, lambda n: F.call_function("shiftleft", F.lit(1), n))


def count_below(sorted_values: Column, thresholds: Column) -> Column:
    """Count the values of an ascending array below each threshold, using binary search."""

    def binary_search(threshold: Column, strides: Column) -> Column:
        def advance(count: Column, stride: Column) -> Column:
            is_below = F.get(sorted_values, count + stride - 1) < threshold
            return F.when(is_below, count + stride).otherwise(count)

        return F.aggregate(strides, F.lit(0), advance)

    return let(
        _descending_powers_of_two(sorted_values),
        lambda strides: F.transform(thresholds, lambda t: binary_search(t, strides)),
    )


def running_totals(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in a logarithmic number of passes."""

    def add_lagged(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return let(
        values, lambda arr: F.aggregate(_descending_powers_of_two(arr), arr, add_lagged)
    )


def span(start: Column, end: Column, **extra_fields: Column) -> Column:
    """Build a span struct with optional extra fields."""
    fields = {"start": start, "end": end, **extra_fields}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, returning them in ascending order."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts, merged_ends, lambda start, end: span(start, end)
        )

    return let(
        F.sort_array(spans["start"]),
        lambda starts: let(
            F.sort_array(spans["end"]), lambda ends: merge_sorted(starts, ends)
        ),
    )


def encode_utf32(text: Column) -> Column:
    """Encode text with four bytes per code point so `slice_utf32` can index it without a scan."""
    return F.encode(text, "UTF-32")


def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
    """Decode code points [`start`, `end`) of `encode_utf32` output, clamped to the text bounds."""
    clamped_start = F.greatest(start, F.lit(0))
    slice_bytes = F.substring(encoded, clamped_start * 4 + 1, (end - clamped_start) * 4)
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Merge the code point spans and replace each resulting range of text with `replacement`."""

    def apply_replacement(encoded: Column, merged: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), merged["end"])
        ends = F.concat(merged["start"], F.array(F.length(text)))
        return F.array_join(
            F.zip_with(
                starts, ends, lambda start, end: slice_utf32(encoded, start, end)
            ),
            replacement,
        )

    replaced = let(
        encode_utf32(text),
        lambda encoded: let(
            merge_spans(spans), lambda merged: apply_replacement(encoded, merged)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
