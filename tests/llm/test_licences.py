"""Tests for licence lookup by canonical digest. The copyright holders are fictional."""

import hashlib
import textwrap

from tallyhouse.llm.known_licences import ALL_RIGHTS_RESERVED, TEXTS
from tallyhouse.llm.licences import scan_licences
from tests.llm.corpora import make_documents_df, edge_case_rows, sort_null_safe


def test_matches_licences_on_normalised_text(spark):
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    commented_mit = textwrap.indent(textwrap.fill(mit.upper(), 37), " * ").replace(
        "\n", "\r\n"
    )
    british_mit = mit.replace("sublicense", "sub-licence").replace("HOLDERS", "OWNERS")
    reformatted_bsd = (
        bsd.replace("1.", "(a)").replace("2.", "*").replace(" and use", " & use")
    )
    expected = {
        f"The MIT License (MIT)\n\nCopyright (c) 2031 Zed Quill\n\n{mit}": (
            "MIT",
            ["MIT"],
        ),
        f"/* © Quill Ltd\r\n{commented_mit}\r\n */": ("MIT", ["MIT"]),
        british_mit: ("MIT", ["MIT"]),
        f"Copyright 1999 Q\nAll rights reserved.\n{reformatted_bsd}": (
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        mit.replace("free of charge", "for a fee"): (None, []),
        f"{mit} Not for evil.": (None, []),
        f"def f(): pass\n\n{TEXTS['MPL-2.0']}\n\nmore code": (None, ["MPL-2.0"]),
        "A story.\nLicenced under CC BY-NC 4.0!\nAll rights reserved.": (
            None,
            ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
        ),
        "It was not released under the MIT License.": (None, []),
    }
    actual = (
        scan_licences(make_documents_df(spark, enumerate(expected)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licence, row.licences) for row in actual] == list(expected.values())


def test_handles_edge_cases_with_non_broadcast_licence_table(as_if_large):
    rows = edge_case_rows()
    licence_rows = [
        ("B", rows[3][1].upper()),
        ("A", rows[3][1]),
        ("Blank", "..."),
        ("Null", None),
    ]
    licences_df = as_if_large.createDataFrame(
        [*licence_rows, (None, rows[4][1])], "licence string, text string"
    )
    actual = scan_licences(make_documents_df(as_if_large, rows), licences_df).collect()
    assert sort_null_safe(
        (row.doc_id, row.licence, row.licences) for row in actual
    ) == sort_null_safe(
        [
            (-4, "A", ["A", "B"]),
            *((n, None, []) for n in (1, 2, 3, 5, 6, 6, None, None)),
        ]
    )
    assert {row.digest for row in actual if row.doc_id in (1, 2, 3)} == {
        hashlib.sha256().hexdigest()
    }
    assert (
        scan_licences(make_documents_df(as_if_large, []), licences_df).collect() == []
    )
