"""The duplicates, benchmark contamination and PII injected in these tests are synthetic."""

import pytest

import corpus_pipeline
from navledger.llm.bpe import read_ranks
from navledger.llm.reports import BPE_FILE, tokenizer_file
from tests.llm.brute_force import build_tiktoken_encoding
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    write_text_tables,
)

BENCHMARK_ITEM = generate_text(5000, 20)
CLEAN_DOCS = {n: generate_text(n, 100 + n) for n in range(200)} | {
    200: generate_text(200, 4000)
}
LOW_QUALITY_DOCS = {
    n: " | ".join(generate_text(n, n - 200).split()) for n in range(300, 400)
}
DUPLICATE_DOCS = {500: CLEAN_DOCS[1], 501: f"{CLEAN_DOCS[200]} ending"}
CONTAMINATED_DOCS = {
    600: f"{generate_text(600, 100)} {BENCHMARK_ITEM} {generate_text(601, 100)}"
}
PII_DOCS = {700: f"{generate_text(700, 200)} someone@mail.example"}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    return write_text_tables(
        tmp_path_factory.mktemp("planted"),
        documents=list(
            (
                CLEAN_DOCS
                | LOW_QUALITY_DOCS
                | DUPLICATE_DOCS
                | CONTAMINATED_DOCS
                | PII_DOCS
            ).items()
        ),
        labels=[(n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | LOW_QUALITY_DOCS],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_pipeline_removes_injected_defects_and_keeps_clean_documents(
    spark, planted_dir
):
    rows = corpus_pipeline.run_pipeline(spark, planted_dir).collect()
    decode = build_tiktoken_encoding(read_ranks(tokenizer_file(BPE_FILE))).decode
    expected = CLEAN_DOCS | {700: f"{generate_text(700, 200)} [EMAIL]"}
    assert sorted((row.doc_id, decode(row.token_ids)) for row in rows) == sorted(
        expected.items()
    )
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_preserves_schema(
    spark, planted_dir, name, stage
):
    docs_df = documents(spark, make_edge_case_documents())
    result_df = stage(spark, docs_df, planted_dir)
    result_table = result_df.toArrow()
    if name == corpus_pipeline.STAGES[-1][0]:
        assert result_table["round_trips"].to_pylist() == [True] * len(
            make_edge_case_documents()
        )
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert {tuple(row.values()) for row in result_table.to_pylist()} <= set(
            docs_df.collect()
        )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write_text_tables(tmp_path)).isEmpty()
