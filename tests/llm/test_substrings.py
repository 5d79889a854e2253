import pytest

from brewatlas.llm.queries import repeated_passage_report
from brewatlas.llm.substrings import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import DOC_SCHEMA, generate_repetitive_texts
from tests.support import frame, collect_rows


def test_repeated_passage_report_matches_brute_force(spark, corpus_dir, documents):
    expected = [
        (*counts, brute_force.sha256(cleaned_text))
        for *counts, cleaned_text in brute_force.repeated_passages(documents)
    ]
    assert sum(0 < n_removed < n_words for _, n_words, n_removed, _ in expected) > 5
    assert collect_rows(repeated_passage_report(spark, corpus_dir)) == sorted(expected)


@pytest.mark.parametrize("size", [1, 9])
def test_nested_and_overlapping_repeats_match_brute_force(spark, any_limits, size):
    texts = generate_repetitive_texts(size) | {99: "alone"}
    rows = collect_rows(
        remove_repeated_passages(frame(spark, texts.items(), DOC_SCHEMA), size).drop(
            "spans"
        )
    )
    actual = [
        (doc_id, n_words, n_removed, " ".join(text.split()))
        for doc_id, text, n_words, n_removed in rows
    ]
    assert actual == sorted(brute_force.repeated_passages(texts, size))


def test_removes_maximal_span_and_preserves_surrounding_whitespace(spark):
    docs_df = frame(spark, [(1, "é\tp q r s t\nend"), (2, "p  q r s\nt")], DOC_SCHEMA)
    assert collect_rows(remove_repeated_passages(docs_df, 3)) == [
        (1, "é\t\nend", 7, 5, [{"start": 3, "stop": 12}]),
        (2, "", 5, 5, [{"start": 0, "stop": 10}]),
    ]


def test_detects_self_overlapping_repeat_in_single_word_run(spark):
    docs_df = frame(spark, [(1, "x " + "ha " * 36 + "y"), (2, "ho " * 35)], DOC_SCHEMA)
    assert collect_rows(
        remove_repeated_passages(docs_df).select("doc_id", "n_removed")
    ) == [(1, 36), (2, 0)]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (1, "x y z"),
        (2, None),
        (None, "x y z"),
    ]
    result_df = remove_repeated_passages(frame(spark, rows, DOC_SCHEMA), 3).select(
        "doc_id", "text", "n_removed"
    )
    unchanged_rows = [
        (1, "x y z", 0),
        (2, None, 0),
        (None, "a b c", 0),
        (None, "x y z", 0),
    ]
    assert collect_rows(result_df) == [(1, "", 3), (1, "", 3), *unchanged_rows]
