import pytest

from brewatlas.errors import InputError
from brewatlas.llm import quality
from brewatlas.llm.quality import (
    POLICIES,
    RULES,
    QualityPolicy,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
)
from brewatlas.llm.queries import quality_verdicts
from tests.llm import brute_force
from tests.llm.corpus import DOC_SCHEMA, generate_text
from tests.support import frame, collect_rows

# Synthetic low-quality texts, each of which fails exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{generate_text(1, 8)} {generate_text(2, 37)} {generate_text(1, 8)}",
    "symbols": generate_text(1, 30) + " a# b$ c% d&",
    "repeated_lines": generate_text(1, 40) + "\nmenu" * 4,
    "word_length": " ".join(
        generate_text(seed, 5).replace(" ", "") for seed in range(20)
    ),
    "few_letters": " ".join(map(str, range(1000, 1030))),
    "shouting": generate_text(1, 30).upper(),
    "stuttering": " ".join(f"{word} {word}" for word in generate_text(1, 15).split()),
    "bullet_list": "\n".join(f"- {generate_text(seed, 6)}" for seed in range(5)),
    "cut_off_lines": "\n".join(f"{generate_text(seed, 6)}..." for seed in range(5)),
    "insults": f"Idiot, {generate_text(1, 30)} MORON!",
}


def test_quality_metrics_match_brute_force(spark, corpus_dir, documents):
    verdicts = collect_rows(quality_verdicts(spark, corpus_dir))
    assert [row[:7] for row in verdicts] == sorted(
        brute_force.compute_base_quality(documents)
    )
    assert {row[6:8] for row in verdicts} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_each_rule_sets_a_distinct_failure_bit(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        None,
        "",
        generate_text(1, 20),
        f"{generate_text(1, 30)} trash day, oxymoron",
    ]
    verdicts_df = apply_policy(
        compute_quality_metrics(frame(spark, enumerate(texts), DOC_SCHEMA))
    )
    assert [
        row[1:]
        for row in collect_rows(
            verdicts_df.select("doc_id", "failed_bits", "reasons", "kept")
        )
    ] == [
        *((1 << bit, [rule], False) for bit, rule in enumerate(RULES)),
        *[(1, ["too_short"], False)] * 2,
        *[(0, [], True)] * 2,
    ]


def test_verdicts_agree_with_labels(spark, data_root):
    """Toxicity is checked for English only, as this dataset has too few labels to learn insults in other languages."""
    labels_df, docs_df = (
        spark.read.parquet(f"{data_root}/sf0.01/{table}.parquet")
        for table in ("labels", "documents")
    )
    labeled_verdicts_df = (
        quality_verdicts(spark, f"{data_root}/sf0.01")
        .join(labels_df, "doc_id")
        .join(docs_df, "doc_id")
    )
    clean_pass_rate, low_quality_pass_rate, toxic_pass_rate = (
        labeled_verdicts_df.filter("NOT base_failed")
        .selectExpr(
            "avg(int(kept)) FILTER (WHERE quality = 1 AND toxic = 0)",
            "avg(int(kept)) FILTER (WHERE quality = 0)",
            "avg(int(kept)) FILTER (WHERE toxic = 1 AND lang = 'en')",
        )
        .first()
    )
    assert (
        clean_pass_rate >= 0.99
        and low_quality_pass_rate <= 0.1
        and toxic_pass_rate <= 0.1
    )


def test_ablations_match_leave_one_out_policies(spark):
    metrics = [
        (0, 10),
        (0, 11),
        (1, 3),
        (2, 50),
        (2, 60),
        (6, 70),
        (2 | 8 | 128, 80),
        (1024, 90),
    ]
    expected = []
    for policy in POLICIES:
        for rule in policy.rules:
            rule_mask = QualityPolicy("", (rule,)).mask
            other_rules = [
                other for other in RULES if other in policy.rules and other != rule
            ]
            failures = [bits for bits, _ in metrics if bits & rule_mask]
            recovered_word_counts = [
                n_words
                for bits, n_words in metrics
                if bits & rule_mask
                and not bits & QualityPolicy("", tuple(other_rules)).mask
            ]
            subsuming_rules = [
                other
                for other in other_rules
                if failures
                and all(bits & QualityPolicy("", (other,)).mask for bits in failures)
            ]
            n_kept = sum(not bits & policy.mask for bits, _ in metrics)
            expected.append(
                (
                    policy.version,
                    rule,
                    n_kept,
                    len(failures),
                    len(recovered_word_counts),
                    sum(recovered_word_counts),
                    ",".join(subsuming_rules),
                )
            )
    assert collect_rows(
        compute_rule_ablations(
            frame(spark, metrics, "failed_bits bigint, n_words bigint")
        )
    ) == sorted(expected)


def test_older_policy_is_less_strict_and_preserves_duplicate_rows(spark):
    docs_df = frame(spark, [(None, LOW_QUALITY_TEXTS["shouting"])] * 2, DOC_SCHEMA)
    assert [
        quality.filter_by_quality(docs_df, policy).count() for policy in POLICIES
    ] == [2, 0, 0]
    with pytest.raises(InputError):
        QualityPolicy("4", ("no_such_rule",))
