"""The insults in these tests, such as "grümpf", are made up."""

import pytest

from brewatlas.errors import InputError
from brewatlas.llm.insults import ENGLISH_INSULTS, build_insult_lexicon, learn_insults
from brewatlas.llm.quality import RULES, compute_quality_metrics
from brewatlas.llm.tables import read_documents, read_labels
from tests.llm.corpus import DOC_SCHEMA, generate_text
from tests.support import frame, collect_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
TOXIC_TEXTS = [f"the Grümpf, a{n} and zorblat!" for n in range(12)]
CLEAN_TEXTS = [f"the b{n} and c{n}" for n in range(12)]


def run_learn_insults(spark, toxic_texts, clean_texts, **limits):
    labels = enumerate([1] * len(toxic_texts) + [0] * len(clean_texts))
    docs_df = frame(spark, enumerate([*toxic_texts, *clean_texts]), DOC_SCHEMA)
    return learn_insults(docs_df, frame(spark, labels, LABEL_SCHEMA), **limits)


def test_excludes_common_words_when_most_examples_are_toxic(spark, any_size):
    assert run_learn_insults(
        spark, [f"{text} {'x ' * 900}" for text in TOXIC_TEXTS], ["the x and"]
    ) == ("grümpf", "zorblat")


def test_duplicate_toxic_texts_do_not_inflate_lexicon(spark):
    assert run_learn_insults(spark, [generate_text(1, 100)] * 50, CLEAN_TEXTS) == ()
    assert (
        len(
            run_learn_insults(
                spark, [f"{generate_text(1, 100)} {n}" for n in range(50)], CLEAN_TEXTS
            )
        )
        == 2
    )


def test_enforces_max_terms_and_max_examples(spark):
    assert run_learn_insults(spark, TOXIC_TEXTS, CLEAN_TEXTS, max_terms=1) == (
        "grümpf",
    )
    assert run_learn_insults(spark, TOXIC_TEXTS, CLEAN_TEXTS, max_examples=3) == ()
    with pytest.raises(InputError):
        run_learn_insults(spark, TOXIC_TEXTS, CLEAN_TEXTS, max_examples=-1)


@pytest.mark.parametrize(
    ("toxic", "clean"),
    [([], []), (TOXIC_TEXTS, []), ([], CLEAN_TEXTS), ([None, ""], CLEAN_TEXTS)],
)
def test_returns_no_terms_when_either_class_is_missing(spark, toxic, clean):
    assert run_learn_insults(spark, toxic, clean) == ()


def test_lexicon_is_unaffected_by_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        *enumerate([*TOXIC_TEXTS, *CLEAN_TEXTS, None, ""]),
        (0, TOXIC_TEXTS[0]),
        (None, "zorblat"),
    ]
    labels = [
        *enumerate([1] * 12 + [0] * 12 + [1, 1]),
        (0, 0),
        (13, None),
        (None, 0),
        (99, 1),
    ]
    docs_df = frame(spark, rows, DOC_SCHEMA).selectExpr(
        "*", "1 AS toxic", "2 AS example", "3 AS term"
    )
    assert build_insult_lexicon(docs_df, frame(spark, labels, LABEL_SCHEMA)) == (
        *ENGLISH_INSULTS,
        "grümpf",
        "zorblat",
    )


def test_insult_count_matches_whole_words_case_insensitively(spark):
    docs_df = frame(
        spark,
        enumerate(["GRÜMPF,grümpf-zorblat", "grümpfe zorblat2", None]),
        DOC_SCHEMA,
    )
    metrics_df = compute_quality_metrics(docs_df, ["Grümpf", "zorblat"])
    assert collect_rows(metrics_df.select("doc_id", "n_insults")) == [
        (0, 3),
        (1, 0),
        (2, 0),
    ]


def test_learned_lexicon_flags_held_out_toxic_texts_across_languages(spark, data_root):
    docs_df = read_documents(spark, f"{data_root}/sf0.1")
    labels_df = read_labels(spark, f"{data_root}/sf0.1")
    held_out_df = docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    metrics_df = compute_quality_metrics(
        held_out_df, build_insult_lexicon(docs_df, labels_df.filter("doc_id % 4 <> 0"))
    ).filter("n_words >= 20")
    false_positive_rate, recall, non_english_recall = metrics_df.selectExpr(
        *(
            f"avg(int({RULES['insults']})) FILTER (WHERE {predicate})"
            for predicate in ("toxic = 0", "toxic = 1", "toxic = 1 AND lang <> 'en'")
        )
    ).first()
    assert false_positive_rate <= 0.002 and recall >= 0.85 and non_english_recall >= 0.6
