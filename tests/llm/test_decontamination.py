import numpy as np
import pyarrow as pa

from brewatlas.llm import arrays, decontamination
from brewatlas.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from brewatlas.llm.queries import contamination_report
from tests.llm import brute_force
from tests.llm.corpus import DOC_SCHEMA, ITEM_SCHEMA, generate_repetitive_texts
from tests.support import frame, collect_rows


def test_contamination_report_matches_brute_force(spark, corpus_dir, documents, items):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            brute_force.sha256(",".join(sorted(map(str, item_ids)))),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in brute_force.measure_contamination(
            documents, items
        )
    ]
    assert {row[-1] for row in expected if row[2]} == {True, False}
    assert collect_rows(contamination_report(spark, corpus_dir)) == sorted(expected)


def test_chunked_benchmark_matches_brute_force(spark, any_limits):
    texts = generate_repetitive_texts(1)
    items = dict(list(generate_repetitive_texts(1).items())[:3]) | {
        70: "AB, ab",
        71: "é é é",
    }
    result_df = find_contamination(
        frame(spark, texts.items(), DOC_SCHEMA),
        frame(spark, items.items(), ITEM_SCHEMA),
        5,
    )
    assert collect_rows(result_df.drop("text", "spans")) == sorted(
        brute_force.measure_contamination(texts, items, 5)
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        arrays.Words,
        "fingerprints",
        lambda words: np.zeros(len(words.starts), np.uint64),
    )
    ngram_set = decontamination._NgramSet.of([7], [b"b c"], 2)
    _, match_starts, _ = ngram_set.occurrences(
        arrays.Texts.of(pa.array(["a b c d b", "c"])).words()
    )
    assert match_starts.tolist() == [1]


def test_removes_contaminated_spans_or_documents(spark):
    docs_df = frame(
        spark,
        [(1, "Él: TWO + two, he said"), (None, "two two"), (3, None), (4, "five")],
        DOC_SCHEMA,
    )
    items_df = frame(
        spark, [(None, "two two"), (8, "five"), (8, "five"), (9, None)], ITEM_SCHEMA
    )
    assert collect_rows(remove_contaminated_spans(docs_df, items_df)) == [
        (1, "Él: , he said"),
        (3, None),
        (4, ""),
        (None, ""),
    ]
    assert collect_rows(drop_contaminated(docs_df, items_df, percent=50)) == [
        (1, "Él: TWO + two, he said"),
        (3, None),
    ]
    assert collect_rows(
        find_contamination(docs_df, items_df).filter("n_hit > 0").select("item_ids")
    ) == [([],), ([],), ([8],)]
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 4
