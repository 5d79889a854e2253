import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from brewatlas.errors import InputError
from brewatlas.llm.bpe import Tokenizer, decode, encode
from brewatlas.llm.queries import token_round_trip
from brewatlas.llm.word_split import build_character_classes, split_words
from tests.llm.brute_force import sha256
from tests.llm.corpus import DOC_SCHEMA
from tests.support import frame, collect_rows

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHAR_CLASSES = build_character_classes()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.none()
        | st.text("'''   \n\x1c\x85\xa0strevmldé啤1½.\u0301\U0001f37a", max_size=12),
        min_size=1,
    )
)
def test_split_words_matches_pretokenizer_regex(texts):
    expected = [regex.findall(PRETOKENIZE_PATTERN, text or "") for text in texts]
    counts, words = split_words(pa.array(texts, pa.string()), CHAR_CLASSES)
    assert counts.tolist() == list(map(len, expected))
    assert words.to_pylist() == [
        word.encode() for doc_words in expected for word in doc_words
    ]


def test_token_ids_match_tiktoken_and_round_trip(
    spark, corpus_dir, documents, expected_ids
):
    expected = []
    for doc_id, text in documents.items():
        ids = expected_ids(text or "")
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text or ""))
        )
    assert collect_rows(token_round_trip(spark, corpus_dir)) == sorted(expected)


def test_repeats_and_mixed_scripts_match_tiktoken_with_and_without_lookup_table(
    spark, any_limits, tokenizer, expected_ids
):
    rng = random.Random(3)
    subwords = [token.decode(errors="ignore") for token in tokenizer.ranks]
    texts = [
        "".join(
            rng.choice(subwords).strip() * rng.choice([1, 1, 2, 7]) for _ in range(8)
        )
        for _ in range(300)
    ]
    texts += ["".join(rng.choices("ab.' \n s1é", k=40)) for _ in range(200)] + [
        "<|endoftext|>"
    ] * 2
    encoded_df = encode(frame(spark, enumerate(texts), DOC_SCHEMA), tokenizer)
    assert collect_rows(encoded_df.drop("text")) == [
        (doc_id, expected_ids(text)) for doc_id, text in enumerate(texts)
    ]


def test_decode_preserves_partial_utf8_and_returns_null_for_unknown_ids(
    spark, tokenizer
):
    rows = [
        (1, [tokenizer.ranks[b"\xc3"]]),
        (2, []),
        (3, None),
        (4, [0, 10**6]),
        (5, [-1]),
        (6, [None]),
    ]
    decoded_df = decode(
        frame(spark, rows, "doc_id int, token_ids array<int>"), tokenizer
    ).drop("token_ids")
    assert collect_rows(decoded_df) == [
        (1, b"\xc3"),
        (2, b""),
        (3, None),
        (4, None),
        (5, None),
        (6, None),
    ]


def test_vocabulary_is_not_inlined_in_plan_or_copied_per_row(spark, corpus_dir, capsys):
    token_round_trip(spark, corpus_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert len(plan) < 50_000 and "Subquery subquery" in plan
    assert not regex.search(r"Subquery subquery#\d+, \[id=#\d+\] AS", plan)


def test_rejects_vocabulary_with_missing_bytes_or_merges():
    with pytest.raises(InputError, match="256 bytes"):
        Tokenizer({b"a": 0})
    with pytest.raises(InputError, match="no merge"):
        list(
            Tokenizer(
                {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
            ).merges()
        )
