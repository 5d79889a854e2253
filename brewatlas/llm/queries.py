"""Run each operator on a data directory with its production settings and report per-document counts and digests."""

from pyspark.sql import DataFrame, SparkSession

from brewatlas.llm import (
    bpe,
    decontamination,
    jaccard,
    lines,
    quality,
    sharding,
    substrings,
    suffix_arrays,
)
from brewatlas.llm.documents import split_on_whitespace
from brewatlas.llm.insults import build_insult_lexicon
from brewatlas.llm.tables import read_benchmark, read_documents, read_labels
from brewatlas.workspace import save, new_scratch_path

NUM_SHARDS = 16


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing passages of 35 or more words that also occur elsewhere."""
    normalized_text = f"array_join({split_on_whitespace('text')}, ' ')"
    return substrings.remove_repeated_passages(
        read_documents(spark, data_dir)
    ).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing lines that appear in ten or more documents."""
    return lines.remove_common_lines(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which benchmark items match."""
    contamination = decontamination.find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the corpus, write it as 16 shards with equal row counts, and return each document's shard and slot."""
    sharded_docs = sharding.write_shards(
        read_documents(spark, data_dir), new_scratch_path(spark, "shards"), NUM_SHARDS
    )
    return sharded_docs.selectExpr(
        "doc_id",
        "nvl(octet_length(text), 0) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual tokenizer, and report token counts and digests."""
    tokenizer = bpe.Tokenizer.load()
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), tokenizer), tokenizer
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 5-word shingles and a Jaccard similarity of at least 0.8."""
    return jaccard.find_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, its failure bitmask, and whether it passes the current policy."""
    return quality.apply_policy(
        _materialize_quality_metrics(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"NOT {quality.BASE_POLICY.keeps} AS base_failed",
        "kept",
        "failed_bits",
        "policy_version",
        "array_join(reasons, ',') AS reasons",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per policy version, how many documents each rule rejects and how many more would pass without it."""
    return quality.compute_rule_ablations(_materialize_quality_metrics(spark, data_dir))


def later_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing substrings of 100 or more bytes that occur earlier in the corpus."""
    return suffix_arrays.remove_later_repeats(
        read_documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeat_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every occurrence of each maximal repeat of 100 or more bytes, with the position of its first occurrence."""
    return suffix_arrays.find_repeat_groups(read_documents(spark, data_dir))


def _materialize_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return save(
        quality.compute_quality_metrics(
            docs, build_insult_lexicon(docs, read_labels(spark, data_dir))
        ).drop("text")
    ).frame
