"""Test corpus. All texts, including credentials and junk content, are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import to_arrow_table

DOC_SCHEMA = "doc_id bigint, text string"
ITEM_SCHEMA = "item_id bigint, text string"


def generate_text(seed: int, num_words: int) -> str:
    """Generate a random word sequence that is unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghiklmnoprstuü", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def make_near_duplicate(
    rng: random.Random, text: str, num_edits: int, vocabulary: str = "abc"
) -> str:
    """Return a near duplicate of the text with random words replaced, deleted or inserted."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = rng.choices(
            vocabulary, k=rng.randrange(2)
        )
    return " ".join(words)


def generate_repetitive_texts(seed: int, count: int = 40) -> dict[int, str]:
    """Generate short texts from a tiny vocabulary to produce nested, overlapping and adjacent repeats."""
    rng = random.Random(seed)
    base_texts = [
        " ".join(rng.choices(["a", "b", "é", "ab"], k=rng.randrange(50)))
        for _ in range(8)
    ]
    base_texts += ["a " * 70, "a b é " * 30, "a" * 90]
    return {
        doc_id: make_near_duplicate(rng, rng.choice(base_texts), rng.randrange(4))
        for doc_id in rng.sample(range(-50, 50), count)
    }


_PASSAGE = generate_text(1, 60)

EDGE_CASE_ITEMS = {
    9000: None,
    9001: "",
    9002: "?!",
    9003: "Zyx, ÜBER-wort",
    10_000: generate_text(2, 30),
    999: generate_text(2, 14),
}

EDGE_CASE_TEXTS = dict(
    enumerate(
        [
            None,
            "",
            " \t\n\v\f\r ",
            "one",
            "ONE\n",
            "Énorme ÉCOLE non breaking \u0085 \x1c\x00 \U0001f37a\U0001f37a 啤酒，很好。 é ٣٤ İ ſ",
            "don't  I'LL 'sa ''s we've\r\n\r\n  x  \t 1234567890 　y",
            "a" * 30_000,
            "la " * 3000,
            generate_text(3, 40_000),
            f"{generate_text(4, 20)} {_PASSAGE} {generate_text(5, 20)}",
            _PASSAGE.replace(" ", " \n\t"),
            *(
                f"{_PASSAGE} {generate_text(11, num_words)}"
                for num_words in (14, 31, 60)
            ),
            f"{generate_text(6, 35)} x {generate_text(6, 35)} y {generate_text(7, 34)} z {generate_text(7, 34)}",
            f"{generate_text(8, 57)} zyx Über WORT",
            f"{generate_text(9, 58)} zyx Über WORT zyx über wort",
            f"{generate_text(10, 30)} {generate_text(2, 30).replace(' ', ', ').replace('a', 'A')}",
            "password: short token=ab=token=abcdefgh API_KEY\" = 'x-y_z.123' ſecret=abcdefgh toKen:abcdef é",
            f"\U0001f37a AKIAKIA{'Z' * 13} AKIA{'Z' * 15} {'a' * 23} X{'0f' * 12} secret={'ab' * 12}",
            *(
                f"{generate_text(20 + n, 25)}\n{' ' * n}{'Mm'[n % 2]}enú\r\n{'Éé'[n % 2]}\n\nnine{n // 9}"
                for n in range(10)
            ),
        ],
        start=10**12,
    )
) | {-5: _PASSAGE}


def read_texts(data_dir: Path, table_name: str) -> dict[int, str | None]:
    table = pq.read_table(data_dir / f"{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))


def write_corpus(
    data_dir: Path, documents: Iterable[tuple], items: Iterable[tuple] = ()
) -> str:
    """Write the documents and benchmark tables from (id, text) pairs and return their directory."""
    rows = [
        (doc_id, text, "en", "test", text and len(text) or 0)
        for doc_id, text in documents
    ]
    columns = {
        "doc_id": pa.int64(),
        "text": "str",
        "lang": "str",
        "source": "str",
        "n_chars": pa.int64(),
    }
    pq.write_table(
        to_arrow_table(rows, pa.schema(columns)), data_dir / "documents.parquet"
    )
    pq.write_table(
        to_arrow_table(items, pa.schema({"item_id": pa.int64(), "text": "str"})),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)
