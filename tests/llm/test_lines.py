from brewatlas.llm.lines import remove_common_lines
from brewatlas.llm.queries import common_line_report
from tests.llm import brute_force
from tests.llm.corpus import DOC_SCHEMA
from tests.support import frame, collect_rows


def test_common_line_report_matches_brute_force(spark, corpus_dir, documents, any_size):
    expected = [
        (*counts, brute_force.sha256(cleaned_text))
        for *counts, cleaned_text in brute_force.common_lines(documents)
    ]
    assert sum(n_dropped > 0 for _, _, n_dropped, _ in expected) >= 10
    assert collect_rows(common_line_report(spark, corpus_dir)) == sorted(expected)


def test_counts_distinct_doc_ids_and_normalizes_only_ascii(spark):
    rows = [
        (1, "Menu\nown\nown\n\n\x0b\x0cMENU \r\nÉ\nab"),
        (1, "own\nmenu"),
        (1, "own\nmenu"),
        (2, "menu"),
        (3, "é\n\n menu\nab"),
        (4, None),
        (None, "own\nmenu"),
    ]
    assert collect_rows(
        remove_common_lines(
            frame(spark, rows, DOC_SCHEMA), min_documents=2, min_length=3
        )
    ) == [
        (1, "own", 2, 1),
        (1, "own", 2, 1),
        (1, "own\nown\n\nÉ\nab", 7, 2),
        (2, "", 1, 1),
        (3, "é\n\n menu\nab", 4, 0),
        (4, None, 1, 0),
        (None, "own\nmenu", 2, 0),
    ]
