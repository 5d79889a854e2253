"""Quality rules, kept as a ledger of failure bits. Built-in functions only.

Reading the texts is what costs, so it is done once: the ledger stores each document's measurements, and one bit for
each rule that it fails. A policy is a mask over those bits. Trying another policy, or asking what a rule contributes,
needs the ledger alone.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from brewatlas.errors import InputError
from brewatlas.functions.evaluation import let, once
from brewatlas.functions.text import quoted
from brewatlas.llm.documents import (
    restore_columns,
    alias_passthrough_columns,
    split_on_whitespace,
)
from brewatlas.llm.insults import (
    ENGLISH_INSULTS,
    MIN_INSULTS,
    WORDS_PER_INSULT,
    extract_terms,
)

REPEAT_WORDS = 8

# When each rule fails. A rule's bit is its place here, so add new ones at the end to keep stored ledgers valid.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "stuttering": "100 * n_stutter_words > 20 * n_words",
    "bullet_list": "n_lines >= 5 AND 100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "n_lines >= 5 AND 100 * n_ellipsis_lines > 30 * n_lines",
    "insults": f"n_insults >= {MIN_INSULTS} AND {WORDS_PER_INSULT} * n_insults > n_words",
}


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass to be kept."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - set(RULES):
            raise InputError(
                f"policy {self.version} names unknown rules: {sorted(unknown)}"
            )

    @property
    def mask(self) -> int:
        return sum(1 << bit for bit, rule in enumerate(RULES) if rule in self.rules)

    @property
    def keeps(self) -> str:
        """SQL for the verdict on a row of the ledger."""
        return f"(failed_bits & {self.mask}L) = 0"


BASE_POLICY = QualityPolicy("1", ("too_short", "repeated_passages"))
PROSE_POLICY = QualityPolicy(
    "2",
    (
        *BASE_POLICY.rules,
        "symbols",
        "repeated_lines",
        "word_length",
        "few_letters",
        "shouting",
        "stuttering",
    ),
)
CURRENT_POLICY = QualityPolicy(
    "3", (*PROSE_POLICY.rules, "bullet_list", "cut_off_lines", "insults")
)
POLICIES = (BASE_POLICY, PROSE_POLICY, CURRENT_POLICY)


def compute_quality_metrics(
    docs: DataFrame, insults: Sequence[str] = ENGLISH_INSULTS
) -> DataFrame:
    """Add the measurements, each a bigint column, and `failed_bits`.

    Each row is judged by its own text, so ids play no part, and repeated rows get equal results. A null or empty text
    measures 0 throughout and fails `too_short` alone. `insults` are single words of letters and digits.
    """
    measurements = _metric_expressions(insults)
    measured = let(
        f"array(struct({', '.join(f'bigint({sql}) AS {name}' for name, sql in measurements.items())}))",
        body="coalesce(text, '')",
        words=split_on_whitespace("text"),
        lines=r"filter(split(body, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')",
        characters="array_join(words, '')",
        unusual="regexp_replace(characters, '[a-z]+', '')",
    )
    bits = " | ".join(
        f"if({failure}, {1 << bit}L, 0L)" for bit, failure in enumerate(RULES.values())
    )
    rows = (
        alias_passthrough_columns(docs)
        .selectExpr("*", f"inline({measured})")
        .selectExpr("*", once(failed_bits=bits))
    )
    return restore_columns(
        rows, docs, **{name: name for name in (*measurements, "failed_bits")}
    )


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the verdict `kept`, the `policy_version` behind it, and `reasons`, the policy's rules that were failed."""
    reasons = [
        f"if(getbit(failed_bits, {list(RULES).index(rule)}) = 1, '{rule}', NULL)"
        for rule in policy.rules
    ]
    return ledger.withColumns(
        {
            "kept": expr(policy.keeps),
            "policy_version": lit(policy.version),
            "reasons": expr(
                f"array_compact(CAST(array({', '.join(reasons)}) AS array<string>))"
            ),
        }
    )


def filter_by_quality(
    docs: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    insults: Sequence[str] = ENGLISH_INSULTS,
) -> DataFrame:
    """The rows that the policy keeps, with their columns unchanged."""
    return restore_columns(
        compute_quality_metrics(alias_passthrough_columns(docs), insults).filter(
            policy.keeps
        ),
        docs,
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """What each rule of each policy contributes. An empty ledger gives no rows.

    `n_kept` documents pass the policy, and `n_failed` fail the rule. Without the rule, `n_regained` more documents with
    `words_regained` words would be kept. `covered_by` names the policy's other rules that reject all that this one
    does.
    """
    patterns = ledger.groupBy("failed_bits").agg(
        expr("count(1) AS documents"), expr("sum(n_words) AS words")
    )
    cases = [
        struct(
            *map(lit, (policy.version, rule)),
            expr(f"{policy.mask}L"),
            expr(f"{1 << bit}L"),
        )
        for policy in policies
        for bit, rule in enumerate(RULES)
        if rule in policy.rules
    ]
    names = ", ".join(f"'{rule}'" for rule in RULES)
    return (
        patterns.select(
            "*", inline(array(*cases)).alias("policy_version", "rule", "mask", "bit")
        )
        .groupBy("policy_version", "rule")
        .agg(
            expr("sum(if(failed_bits & mask = 0, documents, 0)) AS n_kept"),
            expr("sum(if(failed_bits & bit = bit, documents, 0)) AS n_failed"),
            expr("sum(if(failed_bits & mask = bit, documents, 0)) AS n_regained"),
            expr("sum(if(failed_bits & mask = bit, words, 0)) AS words_regained"),
            expr(
                "bit_and(failed_bits & mask & ~bit) FILTER (WHERE failed_bits & bit = bit) AS along"
            ),
        )
        .selectExpr(
            "* EXCEPT (along)",
            f"array_join(filter(array({names}), (name, bit) -> getbit(along, bit) = 1), ',') AS covered_by",
        )
    )


def _metric_expressions(insults: Sequence[str]) -> dict[str, str]:
    """SQL over the text (`body`), its `words`, its `lines` that have a word, and the `characters` of its words.

    Kinds of characters are counted among the few `unusual` ones, those other than a to z.
    """
    return {
        "n_words": "size(words)",
        "word_chars": "length(characters)",
        "n_symbols": "regexp_count(unusual, '[#*$%&|<>]')",
        "n_letters": r"length(characters) - regexp_count(unusual, r'[^\p{L}\p{M}]')",
        "n_capitals": r"regexp_count(unusual, r'\p{Lu}')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": "size(filter(lines, line -> left(ltrim(line), 2) IN ('- ', '* ', '• ')))",
        "n_ellipsis_lines": "size(filter(lines, line -> endswith(rtrim(line), '...') OR endswith(rtrim(line), '…')))",
        "n_repeat_words": f"if(size(words) > {REPEAT_WORDS}, {_count_repeated_words()}, 0)",
        "n_stutter_words": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
        "n_insults": _count_terms(insults),
    }


def _count_repeated_words() -> str:
    """The words inside windows that the text has twice.

    Each window gets one number: a hash of three of its words, above its place. Sorting those finds the few windows that
    are worth comparing word for word.
    """
    sketch = f"hash(words[at - 1], words[at + {REPEAT_WORDS // 2 - 1}], words[at + {REPEAT_WORDS - 2}])"
    return let(
        f"aggregate(transform(starts, (at, i) -> least({REPEAT_WORDS}, at - get(starts, i - 1))), 0L, (a, b) -> a + b)",
        keys=f"""sort_array(transform(sequence(1, size(words) - {REPEAT_WORDS - 1}),
                                      at -> shiftleft(bigint({sketch}), 32) + at))""",
        suspects="""transform(filter(keys, (key, i) -> shiftright(key ^ get(keys, i - 1), 32) = 0
                                                    OR shiftright(key ^ get(keys, i + 1), 32) = 0),
                              key -> int(key & 2147483647))""",
        windows=f"""sort_array(transform(suspects, at ->
                        named_struct('spelled', array_join(slice(words, at, {REPEAT_WORDS}), ' '), 'at', at)))""",
        starts="""sort_array(filter(windows, (it, i) -> it.spelled = get(windows, i - 1).spelled
                                                     OR it.spelled = get(windows, i + 1).spelled).at)""",
    )


def _count_terms(terms: Sequence[str]) -> str:
    """How often the terms stand in the text as whole words, in either case. A longer list costs no more per word."""
    if not terms:
        return "0"
    listed = ", ".join(map(quoted, sorted({term.lower() for term in terms})))
    return f"size(filter({extract_terms('body')}, term -> term IN ({listed})))"
