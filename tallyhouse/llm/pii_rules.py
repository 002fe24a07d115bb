"""Regex rules for detecting PII: email and IP addresses, card and phone numbers.

The patterns use possessive quantifiers and only match from the start of a character run. They match
the same text as their naive equivalents, but in linear time and without recursion on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import let, running_totals, span


@dataclass(frozen=True)
class Rule:
    """A rule that finds the leftmost, non-overlapping matches of `pattern` that pass `is_valid`.

    `clue` is a cheap prefilter regex present in every match, used to skip most texts.
    """

    kind: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda _: F.lit(True)

    def spans(self, text: Column) -> Column:
        """Return valid matches in order, as code point spans with `kind` and `value`."""

        def locate_matches(values: Column) -> Column:
            gaps = F.split(text, self.pattern)
            lengths = F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            )
            ends = running_totals(F.array_compact(lengths))
            return F.zip_with(values, ends, build_span)

        def build_span(value: Column, end: Column) -> Column:
            return span(end - F.length(value), end, kind=F.lit(self.kind), value=value)

        matches = let(
            F.regexp_extract_all(text, F.lit(self.pattern), 0), locate_matches
        )
        valid_matches = F.filter(matches, lambda match: self.is_valid(match["value"]))
        return F.when(text.rlike(self.clue), valid_matches).otherwise(F.array())


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), compute_luhn_term
    )
    luhn_sum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(F.length(_extract_digits(value)).between(14, 19), luhn_sum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


_MAILBOX = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"

RULES = [
    Rule("email", "@", rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}(?:\.{_LABEL})++"),
    Rule("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address),
    Rule("card", "[0-9](?:[ -]?[0-9]){13}", "[0-9](?:[ -]?[0-9])++", _is_card_number),
    Rule("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
]
