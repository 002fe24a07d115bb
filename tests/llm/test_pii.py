"""Tests for PII detection. All addresses, numbers and identifiers are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.pii import BootstrapConfig, find_pii, redact
from tallyhouse.llm.queries import personal_data
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    read_sample_rows,
    table,
    sort_null_safe,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_result(doc_id, text, *_) -> tuple:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    spans_str = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = (
        sum(span[0] == pii_type for span in spans) for pii_type in REFERENCE_RULES
    )
    return doc_id, *counts, hashlib.sha256(spans_str.encode()).hexdigest(), spans_str


def test_rule_based_detection_matches_reference_regexes(spark, tmp_path, small_dir):
    rng = random.Random(6)
    fragments = [
        *"a@.+- (é🙂\n1",
        "a@b.cd",
        "4111 1111 1111 1111",
        "1.2.3.",
        "0000255",
        "256",
        "+1555",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for n in range(1000, 2500)
    ]
    rows += [
        *edge_case_rows(),
        *read_sample_rows(small_dir),
        (-1, "7 " * 20_000),
        (-2, "é x@y.z" * 3000),
    ]
    pq.write_table(
        table([*rows, (-3, "a@b" + ".c" * 20_000)]), tmp_path / "documents.parquet"
    )
    results = personal_data(spark, str(tmp_path)).collect()
    rule_based_results = [
        (*row[:-1], ",".join(s for s in row.spans.split(",") if s[:2] != "id"))
        for row in results
    ]
    assert sort_null_safe(rule_based_results) == sort_null_safe(
        reference_pii_result(*row) for row in read_sample_rows(str(tmp_path))
    )


@pytest.mark.parametrize(("iterations", "far"), [(1, "ZQ-90009"), (2, "#")])
def test_bootstrapping_from_seeds_detects_unseen_identifiers(
    as_if_large, iterations, far
):
    texts = [f"Reach me at user{n}@example.org" for n in range(100)]
    texts += [
        f"{prefix} handle_{n}" for n in range(8) for prefix in ("reach me at", "Badge:")
    ]
    texts += [f"See part AX-{n}0000" for n in range(9)] + ["See part 10.0.0.1"] * 50
    expected = {
        "🙂 Reach me at (020) 555-0199.": "🙂 Reach me at #.",
        "\ufeffBadge ZQ-90009, thanks": f"\ufeffBadge {far}, thanks",
        "See part ZQ-70007 and reach me at home": "See part ZQ-70007 and reach me at home",
        "+4111111111111111@a.bc or 1.1.1.1": "# or #",
        None: None,
    }
    docs_df = make_documents_df(
        as_if_large, [*enumerate(expected), *((None, text) for text in texts)]
    )
    redacted_df = redact(docs_df, find_pii(docs_df, BootstrapConfig(iterations)), "#")
    rows = redacted_df.orderBy("doc_id").collect()
    assert [row.text for row in rows[len(texts) :]] == list(expected.values())
    assert redacted_df.columns == docs_df.columns


def test_empty_input_returns_no_rows(spark):
    assert find_pii(make_documents_df(spark, [])).collect() == []
