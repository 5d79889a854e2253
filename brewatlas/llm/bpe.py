"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Each text is split into words, and a fold applies the ranked merges to each word's bytes using a literal map of ranks.
The fold runs on distinct words only: once per corpus for frequent words, whose token ids are broadcast in a
size-bounded lookup table, and once per document for all other words. The texts are never shuffled.
"""

import base64
import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, expr, lit, make_valid_utf8

from brewatlas.errors import InputError
from brewatlas.functions.evaluation import let, once
from brewatlas.llm.arrays import lengths_to_offsets, to_list_array
from brewatlas.llm.documents import restore_columns, alias_passthrough_columns
from brewatlas.llm.vocabulary import select_frequent_words
from brewatlas.llm.word_split import build_character_classes, split_words

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# A word has at most one token id per byte, so the broadcast table stays under five times this size.
FREQUENT_WORD_BYTES = 12 * 2**20

_MERGES_PER_MAP = 4

# The fold represents each token as a *symbol*: one 4-byte character whose code point is the token id plus this offset.
_SYMBOLS = 0x10000


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary that maps each token's bytes to its rank, which is also its id."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise InputError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(
        cls, name: str = MULTILINGUAL_RANKS, folder: str | None = None
    ) -> "Tokenizer":
        """Read a file with a base64 token and its rank on each line. The folder defaults to $TOKENIZER_DIR."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if folder is None:
            raise InputError("name the folder of the rank files, or set TOKENIZER_DIR")
        with open(os.path.join(folder, name), "rb") as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, lines)
                }
            )

    def merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield (left id, right id, merged id) for each multi-byte token, found by replaying lower-ranked merges."""
        for token, rank in self.ranks.items():
            parts = [bytes([byte]) for byte in token]
            while len(parts) > 2:
                min_rank, pos = min(
                    (self.ranks.get(a + b, rank), pos)
                    for pos, (a, b) in enumerate(pairwise(parts))
                )
                if min_rank >= rank:
                    raise InputError(f"token {rank} is no merge of two earlier tokens")
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            if len(parts) == 2:
                yield self.ranks[parts[0]], self.ranks[parts[1]], rank


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `token_ids`, without special tokens. Null or empty text gives none. Each row is encoded independently."""
    sc = docs.sparkSession.sparkContext
    rank_maps = _build_rank_maps(docs.sparkSession, tokenizer)
    rows = alias_passthrough_columns(docs).withColumn(
        "valid_text", make_valid_utf8("text")
    )
    char_classes = sc.broadcast(build_character_classes())

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                split_words(batch[0], char_classes.value)[1].value_counts().flatten(),
                ["word", "count"],
            )

    word_counts = rows.select("valid_text").mapInArrow(
        count_words, "word binary, count bigint"
    )
    frequent_words = select_frequent_words(word_counts, FREQUENT_WORD_BYTES).hint(
        "rebalance", "word"
    )
    frequent_words = _with_column_using_literal(
        frequent_words.select("word"),
        "ids",
        _apply_merges_sql("word", tokenizer),
        ranks=rank_maps,
    )
    lookup_table = sc.broadcast(frequent_words.toArrow())

    @arrow_udf("runs array<array<int>>, rare array<binary>, gaps array<int>")
    def lookup_words(texts: pa.Array) -> pa.Array:
        return _lookup_token_ids(
            *split_words(texts, char_classes.value), lookup_table.value
        )

    token_ids_sql = let(
        "zip_with(found.runs, found.gaps, (run, gap) -> nvl2(gap, array(run, rare_ids[gap]), array(run)))",
        rare_ids=f"transform(found.rare, word -> {_apply_merges_sql('word', tokenizer)})",
    )
    encoded = _with_column_using_literal(
        rows.withColumn("found", lookup_words("valid_text")),
        "nested",
        token_ids_sql,
        ranks=rank_maps,
    )
    return restore_columns(
        encoded.selectExpr("*", once(ids="flatten(flatten(nested))")),
        docs,
        token_ids="ids",
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add `decoded`, the bytes that `token_ids` encode. It is null if the array is null or has a null or unknown id."""
    token_by_rank = {
        rank: base64.b64encode(token).decode()
        for token, rank in tokenizer.ranks.items()
    }
    pieces = [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 2)]
    unused_ids = ", ".join(
        str(rank) for rank, piece in enumerate(pieces) if piece is None
    )
    is_valid_sql = (
        f"nvl(array_min(token_ids) >= 0 AND array_max(token_ids) < {len(pieces)}, true)"
        f" AND NOT arrays_overlap(token_ids, array({unused_ids}))"
    )
    # Casts between binary and string preserve the bytes, even for partial UTF-8 characters.
    decoded_sql = "binary(concat_ws('', transform(token_ids, id -> pieces[id])))"
    pieces_literal = _large_literal(
        encoded.sparkSession,
        pieces,
        "CAST(from_json(json, 'array<binary>') AS array<string>)",
    )
    return _with_column_using_literal(
        encoded,
        "decoded",
        f"if({is_valid_sql}, {decoded_sql}, NULL)",
        pieces=pieces_literal,
    )


def _large_literal(spark: SparkSession, value: list, parsed: str) -> Column:
    """Return a large constant as a scalar subquery. `parsed` is the SQL that parses it from a `json` column.

    Spark would print a plain literal into every version of the query plan, which takes hundreds of megabytes. An array
    of binary values isn't printed, and indexing it by the row id prevents constant folding. The subquery then parses
    it once.
    """
    serialized = array(
        lit(json.dumps(value, separators=(",", ":"), ensure_ascii=False).encode())
    )
    json_df = spark.range(1, numPartitions=1).select(
        serialized[col("id")].cast("string").alias("json")
    )
    return json_df.selectExpr(f"{parsed} AS value").scalar()


def _with_column_using_literal(
    rows: DataFrame, column: str, expression: str, **literal: Column
) -> DataFrame:
    """Add a column whose SQL expression references a single `_large_literal` by name.

    A subquery can't be written inside a higher-order function. Because it is referenced only once, the optimizer
    inlines it there, so the value is not copied into each row.
    """
    ((name, value),) = literal.items()
    return rows.withColumn(column, value).withColumn(
        column, expr(let(expression, **{name: column}))
    )


def _ids_to_symbols(*ids: int) -> str:
    return "".join(chr(_SYMBOLS + token_id) for token_id in ids)


def _build_rank_maps(spark: SparkSession, tokenizer: Tokenizer) -> Column:
    """Map each symbol pair to its merge: the merged symbol, so that merges sort by rank, followed by the pair.

    Map lookups in Spark are linear scans, so the pairs are hash-bucketed into many small maps.
    """
    buckets: list[dict[str, str]] = [
        {} for _ in range(len(tokenizer.ranks) // _MERGES_PER_MAP)
    ]
    for left, right, rank in tokenizer.merges():
        pair = _ids_to_symbols(left, right)
        buckets[zlib.crc32(pair.encode()) % len(buckets)][pair] = (
            _ids_to_symbols(rank) + pair
        )
    return _large_literal(
        spark, buckets, "from_json(json, 'array<map<string, string>>')"
    )


def _apply_merges_sql(word: str, tokenizer: Tokenizer) -> str:
    """Return SQL that encodes a word's bytes as token ids. It requires `ranks` to be in scope.

    The accumulator holds the word's symbols, initially one per byte. Each step applies the lowest-ranked merge to all
    its occurrences, left to right, so the vocabulary size bounds the number of steps even for very long words. A
    leading dot marks a fully merged word.
    """
    all_bytes = "".join(f"\\u{byte:04X}" for byte in range(256))
    byte_symbols = _ids_to_symbols(
        *(tokenizer.ranks[bytes([byte])] for byte in range(256))
    )
    pair = "substring(symbols, at, 8)"
    merge_lookup = f"ranks[crc32({pair}) % {len(tokenizer.ranks) // _MERGES_PER_MAP}][string({pair})]"
    merge_step = let(
        "replace(state, substring(best, 2), substring(best, 1, 1))",
        symbols="binary(state)",
        best=f"array_min(transform(sequence(1, length(symbols), 4), at -> {merge_lookup}))",
    )
    return f"""aggregate(
        sequence(1, least(length({word}), {len(tokenizer.ranks)})),
        translate(decode({word}, 'ISO-8859-1'), '{all_bytes}', '{byte_symbols}'),
        (state, turn) -> if(startswith(state, '.'), state, coalesce({merge_step}, '.' || state)),
        state -> transform(split(replace(state, '.'), ''), symbol -> ascii(symbol) - {_SYMBOLS}))"""


def _lookup_token_ids(
    word_counts: np.ndarray, words: pa.Array, lookup_table: pa.Table
) -> pa.StructArray:
    """Look up the token ids of each text's words.

    Returns per text the `runs` of ids found in the table, the distinct `rare` words missing from it, and `gaps`: the
    index of the rare word between each two consecutive runs.
    """
    table_idx = pc.index_in(words, lookup_table["word"])
    ids = lookup_table["ids"].take(table_idx).combine_chunks()
    missing_idx = np.flatnonzero(table_idx.is_null().to_numpy(zero_copy_only=False))
    text_bounds = lengths_to_offsets(word_counts)
    text_idx = np.searchsorted(text_bounds, missing_idx, "right") - 1
    gap_counts = np.bincount(text_idx, minlength=len(word_counts))

    id_bounds = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    runs = to_list_array(
        np.diff(id_bounds[np.sort(np.concatenate([text_bounds, missing_idx]))]),
        ids.flatten(),
    )

    word_codes = words.take(missing_idx).dictionary_encode().indices.to_numpy()
    _, first_idx, inverse = np.unique(
        text_idx << 32 | word_codes, return_index=True, return_inverse=True
    )
    rare_counts = np.bincount(text_idx[first_idx], minlength=len(word_counts))
    rare_idx = (inverse - lengths_to_offsets(rare_counts)[text_idx]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [
            to_list_array(gap_counts + 1, runs),
            to_list_array(rare_counts, words.take(missing_idx[first_idx])),
            to_list_array(gap_counts, rare_idx),
        ],
        ["runs", "rare", "gaps"],
    )
