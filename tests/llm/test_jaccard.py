import random

import pytest

from brewatlas.llm import jaccard
from brewatlas.llm.jaccard import drop_near_duplicates, find_near_duplicates
from brewatlas.llm.queries import near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpus import DOC_SCHEMA, make_near_duplicate, generate_text
from tests.support import frame, collect_rows


def find_duplicate_groups(spark, texts, *args):
    return collect_rows(
        find_near_duplicates(frame(spark, texts.items(), DOC_SCHEMA), *args).drop(
            "text"
        )
    )


def test_near_duplicate_groups_match_brute_force(spark, corpus_dir, documents):
    expected = sorted(brute_force.cluster_near_duplicates(documents))
    assert (
        sum(
            documents[doc_id] != documents[component_id]
            for doc_id, _, component_id in expected
        )
        > 5
    )
    assert collect_rows(near_duplicate_groups(spark, corpus_dir)) == expected


@pytest.mark.parametrize(("shingle", "percent"), [(2, 80), (3, 62)])
def test_edit_chains_near_threshold_match_brute_force(
    spark, any_limits, shingle, percent
):
    rng = random.Random(percent)
    variants = [generate_text(seed, 10 + 12 * seed) for seed in range(4)]
    while len(variants) < 240:
        variants.append(
            make_near_duplicate(rng, rng.choice(variants), rng.randrange(6))
        )
    texts = dict(enumerate(rng.sample(variants, 160)))
    expected = sorted(brute_force.cluster_near_duplicates(texts, shingle, percent))
    assert 15 < len({component_id for _, _, component_id in expected}) < 120
    assert find_duplicate_groups(spark, texts, shingle, percent) == expected


def test_similarity_threshold_is_inclusive(spark):
    texts = {1: "a b c d", 2: "a b c d e", 3: "p q r", 4: "p q r s"}
    assert find_duplicate_groups(spark, texts, 1) == [
        (1, 4, 1),
        (2, 5, 1),
        (3, 3, 3),
        (4, 4, 4),
    ]


def test_large_cluster_generates_few_candidate_pairs_per_document(spark, monkeypatch):
    rng = random.Random(5)
    pair_counts = []
    original_links = jaccard._OrderedSets.links

    def links_spy(ordered_sets, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_links(ordered_sets, pairs_df)

    monkeypatch.setattr(jaccard._OrderedSets, "links", links_spy)
    texts = {
        doc_id: make_near_duplicate(rng, generate_text(1, 120), rng.randrange(7))
        for doc_id in range(600)
    }
    assert find_duplicate_groups(spark, texts) == sorted(
        brute_force.cluster_near_duplicates(texts)
    )
    assert sum(pair_counts) < 5 * len(texts)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b"),
        (2, "A  b"),
        (2, "x"),
        (3, "x"),
        (3, "x"),
        (4, " "),
        (5, " "),
        (6, None),
        (None, "x"),
    ]
    docs_df = frame(spark, rows, DOC_SCHEMA)
    assert collect_rows(find_near_duplicates(docs_df).drop("text")) == [
        *[(doc_id, 1, 1) for doc_id in (1, 2, 2, 3, 3)],
        *[(doc_id, 0, doc_id) for doc_id in (4, 5, 6)],
        (None, None, None),
    ]
    assert collect_rows(drop_near_duplicates(docs_df)) == [
        (1, "a b"),
        (4, " "),
        (5, " "),
        (6, None),
        (None, "x"),
    ]
