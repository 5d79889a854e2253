"""Convert raw documents to token ids for training in five stages, each written to Parquet and read by the next."""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from brewatlas.llm import bpe, decontamination, jaccard, lines, quality
from brewatlas.llm.documents import restore_columns, alias_passthrough_columns
from brewatlas.llm.insults import build_insult_lexicon
from brewatlas.llm.tables import read_benchmark, read_documents, read_labels
from brewatlas.session import build_session
from brewatlas.sources.stores import write_table
from brewatlas.workspace import new_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text.

    If the data directory contains labels, they are used to extend the policy's insult lexicon.
    """
    return quality.filter_by_quality(
        docs, insults=build_insult_lexicon(docs, read_labels(spark, sf_dir))
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and recompute `n_chars`. All rows are kept, even if left empty."""
    cleaned_df = restore_columns(
        lines.remove_common_lines(alias_passthrough_columns(docs)), docs
    )
    return (
        cleaned_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else cleaned_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of exact and near duplicates. Rows with no words or a null id are kept."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` (null treated as empty) with `token_ids`, `n_tokens` and a `round_trip` decoding check."""
    tokenizer = bpe.Tokenizer.load()
    return restore_columns(
        bpe.decode(bpe.encode(alias_passthrough_columns(docs), tokenizer), tokenizer),
        docs,
        token_ids="token_ids",
        n_tokens="bigint(size(token_ids))",
        round_trip="decoded <=> binary(coalesce(text, ''))",
    ).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_common_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each writes a table under `output_dir` or a shared scratch path."""
    docs = read_documents(spark, sf_dir)
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, benchmark.parquet and maybe labels.parquet",
    )
    parser.add_argument("output", help="new folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)
