import pytest

import corpus_pipeline
from brewatlas.llm.bpe import Tokenizer
from tests.llm import brute_force
from tests.llm.corpus import DOC_SCHEMA, generate_text, write_corpus
from tests.support import frame, collect_rows


def test_pipeline_matches_brute_force_stages(spark, corpus_dir, documents, items):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    filtered = dict(
        collect_rows(
            corpus_pipeline.apply_quality_rules(spark, docs_df, corpus_dir).select(
                "doc_id", "text"
            )
        )
    )
    cleaned = {
        doc_id: text for doc_id, _, _, text in brute_force.common_lines(filtered)
    }
    deduplicated = {
        doc_id: cleaned[doc_id]
        for doc_id, _, component_id in brute_force.cluster_near_duplicates(cleaned)
        if doc_id == component_id
    }
    decontaminated = {
        row[0]: deduplicated[row[0]]
        for row in brute_force.measure_contamination(deduplicated, items)
        if not row[-1]
    }
    assert (
        len(documents) > len(filtered) > len(deduplicated) > len(decontaminated) > 100
        and cleaned != filtered
    )

    result_df = corpus_pipeline.run(spark, corpus_dir)
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
    tokens_by_id = {rank: token for token, rank in Tokenizer.load().ranks.items()}
    assert [
        (
            doc_id,
            b"".join(map(tokens_by_id.get, token_ids)).decode(),
            n_chars,
            n_tokens - len(token_ids),
            round_trip,
        )
        for doc_id, _, _, n_chars, token_ids, n_tokens, round_trip in collect_rows(
            result_df
        )
    ] == [
        (doc_id, text, len(text), 0, True)
        for doc_id, text in sorted(decontaminated.items())
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, corpus_dir, name, stage
):
    rows = [
        (1, generate_text(101, 30)),
        (1, generate_text(101, 30)),
        (None, generate_text(102, 30)),
        (2, ""),
        (3, None),
    ]
    extra_columns = ["n_words", "n_lines", "component_id", "contaminated", "decoded"]
    docs_df = frame(spark, rows, DOC_SCHEMA).selectExpr(
        "*", *(f"'mine' AS {column}" for column in extra_columns)
    )
    expected_ids = [1, 1, None] if name == "quality_rules" else [1, 1, 2, 3, None]
    assert collect_rows(
        stage(spark, docs_df, corpus_dir).select("doc_id", *extra_columns)
    ) == [(doc_id, *["mine"] * 5) for doc_id in expected_ids]
