"""Test each corpus pipeline stage on known cases. The texts and email address are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.storage.scratch import materialise
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    random_words,
    table,
    sort_null_safe,
)

ORIGINAL = " ".join(random_words(1, 200))
QUESTION = " ".join(random_words(2, 30))
PLANTED_DOCUMENTS = [
    (10, ORIGINAL, "xx"),
    (11, ORIGINAL, "xx"),
    (12, f"{ORIGINAL} and more", None),
    (13, f"Quiz: {QUESTION}", "xx"),
    (14, "Write to ann@example.org today", "en"),
    (15, "12345 !!!", "en"),
]


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(table(PLANTED_DOCUMENTS), tmp_path / "documents.parquet")
    benchmark_items = table([(1, QUESTION)]).rename_columns({"doc_id": "item_id"})
    pq.write_table(benchmark_items, tmp_path / "benchmark.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_its_target_rows(spark, data_dir, tokenization):
    docs_df = make_documents_df(spark, [*PLANTED_DOCUMENTS, *edge_case_rows()])
    input_schema = docs_df.schema.simpleString()
    final_ids = [-4, 5, 6, 6, None, 10, 14]
    ids_by_stage = [[*final_ids, 5, 11, 12, 13], [*final_ids, 13], final_ids, final_ids]
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], ids_by_stage, strict=True
    ):
        docs_df = materialise(stage(spark, docs_df, data_dir))
        assert docs_df.schema.simpleString() == input_schema
        assert sort_null_safe(docs_df.select("doc_id")) == sort_null_safe(
            zip(expected_ids)
        )
    changed_rows = set(sort_null_safe(docs_df.select("doc_id", "text"))) - {
        *edge_case_rows(),
        (10, ORIGINAL),
    }
    assert changed_rows == {(14, "Write to [PII] today")}
    assert docs_df.filter("doc_id = 14").first().n_chars == 20
    pieces_df = corpus_pipeline.pack(spark, docs_df, data_dir)
    assert sort_null_safe(
        pieces_df.filter("piece = 0").select("doc_id")
    ) == sort_null_safe(zip(final_ids))


@pytest.mark.parametrize("name", ["jaccard_join", "decontamination", "pii"])
def test_downstream_stage_preserves_clean_edge_case_rows(spark, data_dir, name):
    docs_df = make_documents_df(spark, edge_case_rows())
    is_dedup_stage = name == "jaccard_join"
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert sort_null_safe(result_df) == sort_null_safe(
        docs_df.distinct() if is_dedup_stage else docs_df
    )


def test_run_packs_documents_that_pass_all_stages(spark, data_dir, plain_ids):
    packed_df = corpus_pipeline.run(spark, data_dir).select(
        "doc_id", "length", "sequence_id"
    )
    texts = {10: ORIGINAL, 14: "Write to [PII] today"}
    assert sort_null_safe(packed_df) == [
        (n, len(plain_ids(text)), 0) for n, text in texts.items()
    ]


def test_empty_input_returns_no_rows(spark, data_dir, tokenization):
    pq.write_table(table([]), f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
