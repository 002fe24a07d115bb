"""Tests for reading workbooks in blocks. All files, including the corrupt ones, are synthetic."""

from tallyhouse.sources.workbook_blocks import extract_xml_blocks
from tallyhouse.sources.workbooks import read_sheet_records
from tests import shop
from tests.plain_files import make_text_row, make_workbook


def make_files_df(spark, *contents: bytes):
    return shop.make_df(
        spark,
        "feed_files",
        [shop.make_delivery("a.xlsx", content) for content in contents],
    )


def shared_row(number: int) -> str:
    return f'<row><c t="s"><v>{number}</v></c></row>'


def test_workbook_is_split_across_partitions_and_preserves_row_order(as_if_large):
    texts = [f"{n} {'ñ' * 30}" for n in range(20_000)]
    shared_strings_xml = "".join(f"<si><t>{text}</t></si>" for text in texts)
    rows_xml = "<row/>".join(map(shared_row, reversed(range(len(texts)))))
    files_df = make_files_df(
        as_if_large, make_workbook(make_text_row("name") + rows_xml, shared_strings_xml)
    )
    block_partitions = (
        extract_xml_blocks(files_df)
        .selectExpr("kind", "spark_partition_id()")
        .collect()
    )
    for expected_kind in ("rows", "strings"):
        assert (
            len(
                {
                    partition_id
                    for kind, partition_id in block_partitions
                    if kind == expected_kind
                }
            )
            > 1
        )
    records_df = (
        read_sheet_records(files_df)
        .filter("record_no > 0")
        .selectExpr("record_no", "fields[0]")
    )
    assert sorted(map(tuple, records_df.collect())) == list(
        enumerate(reversed(texts), 1)
    )


def test_preserves_cell_text_and_records_before_corrupt_row(spark):
    shared_strings_xml = '<si/><si><r><t>a</t></r><r><t xml:space="preserve"> </t></r><r><t>b </t></r></si>'
    valid_xml = make_text_row("x,y,z") + "<!-- <row> -->" + shared_row(1)
    valid_xml += make_text_row("<![CDATA[</row>]]>, ,&lt;_x000A_&amp;")
    suffixes = ("", shared_row(2) + shared_row(1), "<row><c></row>" + shared_row(1))
    files_df = make_files_df(
        spark,
        *(make_workbook(valid_xml + suffix, shared_strings_xml) for suffix in suffixes),
    )
    records_df = (
        read_sheet_records(files_df)
        .orderBy("file_id", "record_no")
        .select("is_damaged", "fields")
    )
    valid_records = [(False, ["a b "]), (False, ["</row>", " ", "<\n&"])]
    expected = [
        record for suffix in suffixes for record in [(bool(suffix), []), *valid_records]
    ]
    assert list(map(tuple, records_df.collect())) == expected
