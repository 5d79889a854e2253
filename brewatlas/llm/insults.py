"""The word list behind the quality rule `insults`: a fixed English one, and more learnt from labelled documents.

A word that is common in toxic examples and rare in the others may still be a bystander: long toxic texts, and ones with
many near copies, are full of such words. So each toxic example votes only for the few words that explain its label
best, and a word needs several votes. Built-in functions only.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, xxhash64

from brewatlas.errors import InputError
from brewatlas.workspace import save

# Common English terms of abuse. Most have harmless uses too, so the rule asks for several and for a share of the text.
ENGLISH_INSULTS = (
    "bastard",
    "clown",
    "cretin",
    "dimwit",
    "disgusting",
    "dumbass",
    "halfwit",
    "idiot",
    "imbecile",
    "jackass",
    "jerk",
    "loser",
    "lowlife",
    "moron",
    "nitwit",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "vermin",
    "worthless",
)
MIN_INSULTS = 2
WORDS_PER_INSULT = 200

MAX_EXAMPLES = 20_000
MAX_TERMS = 2_000
MAX_TERM_CHARS = 40
MIN_TOXIC_EXAMPLES = 3
MIN_TOXIC_TO_CLEAN_RATIO = 3
MIN_VOTES = 2


def extract_terms(text: str) -> str:
    """SQL for a text's runs of letters and digits, in lower case."""
    return rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{M}}\p{{N}}]+', 0)"


def build_insult_lexicon(docs: DataFrame, labels: DataFrame | None) -> tuple[str, ...]:
    """The English list, and what the labels add to it if there are any."""
    return (
        ENGLISH_INSULTS
        if labels is None
        else (*ENGLISH_INSULTS, *learn_insults(docs, labels))
    )


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> tuple[str, ...]:
    """Up to `max_terms` words that mark the toxic documents, in any language, the one with most votes first.

    `labels` has `doc_id` and `toxic`, 0 or 1. At most `max_examples` of its ids are used, drawn by their hash, each
    with its whole text. Rows with a null id, label or text are no examples. Equal texts are one example, which is toxic
    if any of their labels says so. Without toxic examples, or without others to compare with, nothing is learnt.
    """
    if max_examples < 0 or max_terms < 0:
        raise InputError("the numbers of examples and of terms can't be negative")
    examples = save(
        _get_labelled_examples(docs, labels, max_examples), toxic="count_if(toxic)"
    )
    if examples.metrics["toxic"] in (0, examples.rows):
        return ()
    uses = examples.frame.selectExpr(
        "example", "toxic", f"explode(array({extract_terms('text')})) AS terms"
    )
    uses = uses.selectExpr(
        "example", "toxic", "size(terms) AS n_terms", "array_distinct(terms) AS terms"
    )
    uses = uses.selectExpr("* EXCEPT (terms)", "explode(terms) AS term").filter(
        f"length(term) <= {MAX_TERM_CHARS}"
    )
    # Where most examples are toxic, every common word would otherwise pass.
    clean_weight = max(
        1.0, examples.metrics["toxic"] / (examples.rows - examples.metrics["toxic"])
    )
    candidates = (
        uses.groupBy("term")
        .agg(
            expr("count_if(toxic) AS n_toxic"),
            (expr("count_if(NOT toxic)") * clean_weight).alias("n_clean"),
        )
        .filter(
            f"n_toxic >= {MIN_TOXIC_EXAMPLES} AND n_toxic >= {MIN_TOXIC_TO_CLEAN_RATIO} * n_clean"
        )
        .selectExpr("term", "(n_clean + 1) / n_toxic AS doubt")
    )
    elected = (
        uses.filter("toxic")
        .join(save(candidates).for_join(), "term")
        .groupBy("example", "n_terms")
        .agg(expr("sort_array(collect_list(struct(doubt, term))).term AS ranked"))
        .selectExpr(
            f"explode(slice(ranked, 1, {MIN_INSULTS} + int(n_terms div {WORDS_PER_INSULT}))) AS term"
        )
        .groupBy("term")
        .agg(expr("count(1) AS votes"))
        .filter(f"votes >= {MIN_VOTES}")
    )
    return tuple(
        row.term for row in elected.orderBy(desc("votes"), "term").take(max_terms)
    )


def _get_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """The distinct labelled texts: example, toxic, text."""
    drawn = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("bool_or(boolean(toxic)) AS toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(save(drawn).for_join(), "doc_id")
        .groupBy(xxhash64("text").alias("example"))
        .agg(expr("bool_or(toxic) AS toxic"), expr("min(text) AS text"))
    )
